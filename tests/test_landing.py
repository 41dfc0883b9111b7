"""Tests for jobs that ingest landing files for the smaller datasets. The corrupt files are synthetic."""

import json
import shutil
import zipfile
from collections import Counter
from datetime import date, datetime, timedelta
from hashlib import sha256
from mirante.plans.employment.ledger import SOURCE_HEADINGS
from mirante.plans.landing.code_lists import import_code_lists
from mirante.plans.landing.contents import archive_members, workbook_cells
from mirante.plans.landing.imports import import_deliveries
from mirante.plans.landing.inventory import (
    archive_folder_check,
    landing_inventory,
    workbook_sheet_inventory,
)
from mirante.plans.landing.sql import LANDING_INVENTORY
from mirante.plans.revenue.outputs import revenue_by_municipality
from mirante.plans.services.index import Selection, services_index_from_files
from mirante.plans.wellbeing.indicators import wellbeing_from_files
from mirante.sources.tables import read_table
from tests.builders import (
    BOM,
    CODE_LISTS,
    GUIDES_FILE_NAME,
    NOON,
    answer,
    build_zip,
    write_daily_deliveries,
    movements,
    published,
    to_row_multiset,
    workbook,
    write_files,
)
from tests.compare import assert_matches_sql


def test_latin_1_indicators_are_published_as_utf_8_with_their_region(
    spark, tables, tmp_path
):
    text = "Ano;CODIBGE;Área;Nome_Mun;Categoria;Variável;Valor\n"
    text += '2022;5200011;1;Goiânia;Serviços;"Água; luz";0,5\n?;9;2;;;;\n'
    files = {"wellbeing/a.csv": text.encode("latin-1"), "wellbeing/b.csv": "Ano\n1\n"}
    landing_dir = write_files(tmp_path / "landing", files)

    assert to_row_multiset(
        wellbeing_from_files(spark, tables(), landing_dir, str(tmp_path))
    ) == Counter(
        [
            (
                "wellbeing/a.csv",
                "Goiânia",
                "Água; luz",
                "0,5",
                2022,
                5200011,
                "Serviços",
                "Centro",
            ),
            ("wellbeing/a.csv", None, None, None, None, 9, None, None),
        ]
    )
    assert published(tmp_path / "wellbeing_by_region")[0]["Variável"] == "Água; luz"
    assert [
        r["file_path"] for r in published(tmp_path / "rejected" / "wellbeing_by_region")
    ] == ["wellbeing/b.csv"]


def test_survey_responses_are_combined_with_common_territory_columns(spark, tmp_path):
    country = {"place": "1", "place_name": "Brasil", "value": "..."}
    files = {
        "survey/t8694_n3_a.json": answer({"month": "202412"}, {"month": "202501"}),
        "survey/_old/t8694_n1_b.json": answer(country, territory="Brasil", first_key=3),
        "survey/t8694_n3_c.json": "Consulta recusada",
        "survey/t7001_n3_d.json": answer({}),
        "survey/notes.json": answer({}),
    }
    services_index_from_files(
        spark,
        write_daily_deliveries(tmp_path, files),
        str(tmp_path),
        Selection(last_month=202412),
    )

    columns = ("Brasil e Unidade da Federação", "Mês (Código)", "Variável", "Valor")
    assert sorted(
        tuple(map(record.get, columns))
        for record in published(tmp_path / "services_index")
    ) == [
        ("Brasil", "202401", "Variação mês a mês anterior", "..."),
        ("Goiás", "202412", "Variação mês a mês anterior", "1.5"),
    ]
    assert [
        record["response_id"]
        for record in published(tmp_path / "rejected" / "services_index")
    ] == ["3"]


def test_archive_members_are_stored_with_binary_content(spark, tables, tmp_path):
    files = {"a.zip": build_zip({"é.txt": "olá"}), "b.zip": b"", "c.txt": b"x"}
    data_dir = tables(
        landing_files=[(name, NOON, content) for name, content in files.items()]
    )
    digest = sha256("olá".encode()).hexdigest()
    members_df = archive_members(spark, data_dir, str(tmp_path))
    assert to_row_multiset(members_df) == Counter(
        [("a.zip", 1, "é.txt", 4, digest), ("b.zip", 0, None, None, None)]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/archive_members")
        .where("member_no = 1")
        .first()
        .content
        == "olá".encode()
    )


def test_workbook_cells_reads_only_selected_sheets(spark, tables, tmp_path):
    xlsx_bytes = workbook({"Capa": [["x"]], "Dados": [[], [None, " y "]]})
    data_dir = tables(
        landing_files=[("a.xlsx", NOON, xlsx_bytes), ("b.xlsx", NOON, xlsx_bytes[:50])]
    )
    cells_df = workbook_cells(spark, data_dir, str(tmp_path), ["Dados"])
    assert to_row_multiset(cells_df) == Counter([("a.xlsx", 2, 2, 2, "Dados", " y ")])
    assert [
        record["file_path"]
        for record in published(tmp_path / "rejected" / "workbook_cells")
    ] == ["b.xlsx"]


def test_deliveries_are_imported_in_arrival_order(spark, tmp_path):
    headers = ["Nome Fantasia", "Número do Certificado"]
    registry_xlsx = workbook(
        {"Lista": [headers, ["Sol", " 07"], [None, "?"], ["Lua", "?"]]}
    )
    files = {
        "employment/_1234567 MOV202402.txt": ";".join(SOURCE_HEADINGS.values())
        + "\n202401;52\n\n;x",
        "registry/z.zip": build_zip({"POUSADAS.xlsx": registry_xlsx}),
        "registry/a.zip": build_zip({GUIDES_FILE_NAME: registry_xlsx}),
        "registry/.BARES.csv": "Leitos;Nome Fantasia\n9;NA\n;Mar",
        "revenue/z/posto.xlsx": workbook({"Capa": [[], [None, "x"]]}),
        "revenue/blank.xlsx": workbook({"CNAE": []}),
        "revenue/a/posto.xlsx": workbook({"CNAE": [["y"]]}),
        "wellbeing/a.csv": "CODIBGE;Ano;Variável;Valor;Nome_Mun;Categoria\n5200011;2022;Luz;0,5".encode(
            "latin-1"
        ),
        "survey/t1_n1_latin.json": "é".encode("latin-1"),
        "survey/t8694_n3_.json": f"{BOM}[",
        "survey/t7_n1_empty.json": "",
        "employment/EXC.txt": "uf\n52\n",
    }
    landing_dir = write_daily_deliveries(tmp_path, files, datetime(2024, 3, 29))
    first_arrival = datetime(2024, 3, 29)
    for _ in range(2):
        imported_df = import_deliveries(spark, str(tmp_path), landing_dir)
    assert sorted(to_row_multiset(imported_df, "target", "id", "record")) == [
        ("job_movements", 1, "202402|202401|52" + "|" * 20),
        ("job_movements", 2, "202402" + "|" * 22),
        ("provider_rows", 1, "2023-12-31|POUSADAS.xlsx|7|Sol||||||"),
        ("provider_rows", 2, "2023-12-31|POUSADAS.xlsx||Lua||||||"),
        ("provider_rows", 3, f"2024-03-31|{GUIDES_FILE_NAME}|7|Sol||||||"),
        ("provider_rows", 4, f"2024-03-31|{GUIDES_FILE_NAME}||Lua||||||"),
        ("provider_rows", 5, "2024-03-31|.BARES.xlsx||Mar||||||"),
        ("revenue_sheet_rows", 1, "posto.xlsx|Capa|2||x"),
        ("revenue_sheet_rows", 2, "posto.xlsx|CNAE|1|y"),
        ("survey_responses", 1, "8694|3|["),
        ("survey_responses", 2, "7|1|"),
        ("wellbeing_indicators", None, "|Luz|0,5|2022|5200011|"),
    ]
    arrival_times = {
        name: first_arrival + timedelta(day) for day, name in enumerate(files)
    }
    assert set(to_row_multiset(imported_df, "file_path", "received_at")) < set(
        arrival_times.items()
    )
    assert read_table(spark, str(tmp_path), "provider_rows").where(
        "row_id = 1"
    ).first().edition == date(2023, 12, 31)
    for table, name in {
        "job_movements": "employment/EXC.txt",
        "survey_responses": "survey/t1_n1_latin.json",
    }.items():
        assert [
            record["file_path"] for record in published(tmp_path / "rejected" / table)
        ] == [name]


def build_code_list_files(**overrides):
    code_lists = CODE_LISTS | overrides

    def to_csv(header, rows):
        return "\n".join(
            [header, *(";".join(str(value or "") for value in row) for row in rows)]
        )

    def build_sheet(name):
        return [
            ["Código", "Descrição"],
            *([str(code), label] for code, label in code_lists[name]),
        ]

    municipalities_csv = to_csv(
        "CODIBGE;CDIBGE6D;Nome_Mun;Regiao_Turistica", code_lists["municipalities"]
    )
    subclasses_csv = to_csv(
        "Subclasse;Descrição;Setor", code_lists["activity_subclasses"]
    )
    tourism_csv = to_csv(
        "Código CNAE;Atividade;Descrição",
        [row[1:] for row in code_lists["tourism_activities"]],
    )
    outline_header = ["Seção", "Divisão", "Grupo", "Classe", "Subclasse", "Denominação"]
    outline_rows = [
        outline_header,
        *(row[1:] for row in code_lists["activity_outline"]),
    ]
    layout_sheets = {
        "cbo2002ocupação": build_sheet("occupations"),
        "tipomovimentação": build_sheet("movement_types"),
    }
    return {
        "lists/regioes.csv": municipalities_csv.encode("latin-1"),
        "lists/subclasses.csv": BOM + subclasses_csv.replace("0111301", "111301"),
        "lists/turismo.csv": BOM + tourism_csv,
        "lists/estrutura.xlsx": workbook({"Estrutura": outline_rows}),
        "lists/layout.xlsx": workbook(layout_sheets),
    }


def test_code_lists_round_trip_through_source_formats(spark, tmp_path):
    import_code_lists(
        spark, str(tmp_path), write_files(tmp_path / "landing", build_code_list_files())
    )
    for name, rows in CODE_LISTS.items():
        assert to_row_multiset(
            spark.read.parquet(f"{tmp_path}/{name}.parquet")
        ) == Counter(rows)


def test_code_list_import_uses_latest_valid_version(spark, tmp_path):
    header = "Subclasse;Descrição;Setor"
    files = {
        "lists/b/subclasses.csv": f"{header}\n1;Old;",
        "lists/a/subclasses.csv": f"Cód. Novo;;{header}\n;;;;\n\nNA;unheaded;2; New ",
        "lists/1/subclasses.csv": f"{header}\n3;;\n003;;",
        "lists/2/subclasses.csv": f"{header}\n;A footnote",
        "lists/3/subclasses.csv": f"{header};SETOR\n4",
        "lists/4/subclasses.csv": "Subclasse;Setor\n5",
        "lists/5/subclasses.csv": header,
        "lists/6/subclasses.csv": "",
        "lists/7/subclasses.csv": f'{header}\n6;"cut off',
        "lists/layout.xlsx": workbook({"tipomovimentação": [[], [" 010"]]}),
        "lists/~$layout.xlsx": "lock",
    }
    cells_df = import_code_lists(
        spark, str(tmp_path), write_daily_deliveries(tmp_path, files)
    )
    old_record = {"subclasse": "0000001", "descricao": "Old", "setor": None}
    new_record = {
        "subclasse": "0000002",
        "descricao": " New ",
        "setor": None,
        "Cód. Novo": "NA",
    }
    assert to_row_multiset(cells_df.drop("list_name")) == Counter(
        [("lists/b/subclasses.csv", 1, *cell, False) for cell in old_record.items()]
        + [("lists/a/subclasses.csv", 1, *cell, True) for cell in new_record.items()]
        + [
            ("lists/layout.xlsx", 1, "codigo", "10", True),
            ("lists/layout.xlsx", 1, "descricao", None, True),
        ]
    )
    report = published(tmp_path / "rejected/code_lists")
    rejected = sorted(
        (record["list_name"], record["file_path"].split("/")[1]) for record in report
    )
    assert rejected == [
        *(("activity_subclasses", str(n)) for n in range(1, 8)),
        ("occupations", "layout.xlsx"),
    ]
    assert (
        spark.read.parquet(f"{tmp_path}/activity_subclasses.parquet").first().asDict()
        == new_record
    )


def test_services_index_preserves_unexpected_columns(spark, tmp_path):
    header, first_row, second_row = json.loads(answer({}, {"month": "202402"}))
    payload = [
        header | {"n": "Nota", "v": "VALOR", "x": "a.`b`"},
        first_row | {"n": "revisto", "x": "7"},
        second_row,
    ]
    files = {
        "survey/t8694_n3_a.json": json.dumps(payload),
        "survey/t8694_n3_b.json": answer({"month": "202403"}),
    }
    services_index_from_files(
        spark, write_daily_deliveries(tmp_path, files), str(tmp_path)
    )

    records = {
        record["Mês (Código)"]: record
        for record in published(tmp_path / "services_index")
    }
    assert list(records["202401"].items())[-3:] == [
        ("Nota", "revisto"),
        ("VALOR (2)", ""),
        ("a.`b`", "7"),
    ]
    assert [records[month]["Nota"] for month in ("202402", "202403")] == ["", ""]


def test_integer_parsing_trims_only_spaces(spark, tables, tmp_path):
    text = "Ano;CODIBGE;Nome_Mun;Categoria;Variável;Valor\n 2022 ;\t5200011\n2022\x01;+5200011\n"
    layout = workbook(
        {"tipomovimentação": [[], ["10\t"]], "cbo2002ocupação": [[], [" 10 "]]}
    )
    landing_dir = write_daily_deliveries(
        tmp_path,
        {"wellbeing/a.csv": text.encode("latin-1"), "lists/layout.xlsx": layout},
    )
    indicators_df = wellbeing_from_files(spark, tables(), landing_dir)
    assert to_row_multiset(indicators_df, "ano", "codibge") == Counter(
        [(2022, None), (None, 5200011)]
    )
    assert set(
        to_row_multiset(
            import_code_lists(spark, str(tmp_path), landing_dir), "list_name"
        )
    ) == {("occupations",)}


def test_inventories_list_landing_files_archive_members_and_sheets(
    spark, tables, tmp_path
):
    xlsx_bytes = workbook({"Capa": [["x"]], "Dados": [["a", None, "b"], [], ["c"]]})
    zip_bytes = build_zip(
        {"d/A.xlsx": xlsx_bytes, "~$A.xlsx": "lock", "b.txt": "original"},
        zipfile.ZIP_STORED,
    )
    files = {
        "registry/_old/a.zip": zip_bytes.replace(b"original", b"tampered"),
        "registry/cut.zip": b"",
        "revenue/v1.0/b.xlsx": xlsx_bytes,
        "revenue/v1.0/c.xlsx": b"?",
        ".notes": b"x",
    }
    first_arrival = datetime(2024, 1, 29)
    landing_dir = write_daily_deliveries(tmp_path, files, first_arrival)
    data_dir = tables(
        landing_files=[
            (name, first_arrival + timedelta(day), files[name])
            for day, name in enumerate(files)
        ]
    )
    assert_matches_sql(
        landing_inventory(spark, landing_dir), LANDING_INVENTORY, data_dir
    )

    members = to_row_multiset(
        archive_folder_check(spark, landing_dir), "member_no", "size_bytes", "is_sound"
    )
    assert members == Counter(
        [(1, len(xlsx_bytes), True), (2, 4, True), (3, 8, False), (0, None, False)]
    )
    sheet_stats = [(1, "Capa", 1, 1, 1), (2, "Dados", 2, 3, 3)]
    sheets_df = workbook_sheet_inventory(spark, landing_dir).drop("file_path")
    assert to_row_multiset(
        sheets_df.withColumn("problem", sheets_df.problem.isNotNull())
    ) == Counter(
        [
            (*source, *stats, False)
            for source in [(1, "A.xlsx"), (0, "b.xlsx")]
            for stats in sheet_stats
        ]
        + [(0, "c.xlsx", None, None, 0, 0, None, True)]
    )
