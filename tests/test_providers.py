"""Provider registry tests with hand-computed expected results. All names, addresses and contacts are synthetic."""

from collections import Counter
from datetime import date

from mirante.plans.providers import sql
from mirante.plans.providers.files import (
    provider_csv_stack,
    provider_registry_from_archives,
    provider_text_import,
)
from mirante.plans.providers.masters import provider_master_records
from mirante.plans.providers.registry import (
    DIRECTORY_HEADINGS,
    provider_registry,
    provider_text_export,
    read_providers,
)
from mirante.plans.providers.stored import (
    CurrentProviders,
    ProviderHistory,
    provider_history,
)
from tests.builders import (
    GUIDES_FILE_NAME,
    build_zip,
    providers,
    published,
    to_row_multiset,
    workbook,
    write_files,
)
from tests.compare import assert_matches_sql

ENTRIES = [
    ("POUSADA ESTRELA DO SUL 123", "Bom Jesus"),
    ("HOTEL OLHO D'ÁGUA", "São João D'Aliança"),
    ("ECO-PARK", "Bom Jesus de Goiás"),
    ("24 HORAS", "Anhangüera"),
    ("HOTEL A", None),
    ("HOTEL B", "Salvador"),
]
EXPECTED_DIRECTORY = [
    ("Pousada Estrela do Sul", "Meios de Hospedagem", "Lagos"),
    ("Hotel Olho D'Água", "Meios de Hospedagem", "Chapada"),
    ("Eco-Park", "Meios de Hospedagem", "Lagos"),
    ("24 Horas", "Meios de Hospedagem", None),
    ("", "Guia de Turismo - Pessoa Física", "Centro"),
]


def assert_directory(directory_df, output_dir):
    assert to_row_multiset(
        directory_df, "nome_fantasia", "categoria", "regiao_turistica"
    ) == Counter(EXPECTED_DIRECTORY)
    records = published(output_dir / "provider_registry")
    assert [list(record) for record in records] == [
        list(DIRECTORY_HEADINGS.values())
    ] * len(EXPECTED_DIRECTORY)
    assert {record["Data da atualização"] for record in records} == {"2025/01/02"}
    assert "fulana" not in str(records).lower()


def test_directory_normalizes_names_and_redacts_guide_pii(spark, tables, tmp_path):
    guide = {
        "member_name": GUIDES_FILE_NAME,
        "nome_fantasia": "Fulana",
        "email": "fulana@guia.example",
    }
    rows = providers(
        *(
            {"nome_fantasia": name, "municipio": municipality}
            for name, municipality in ENTRIES
        ),
        guide,
    )
    assert_directory(
        provider_registry(
            spark, tables(provider_rows=rows), str(tmp_path), date(2025, 1, 2)
        ),
        tmp_path,
    )


def test_archive_ingestion_produces_same_directory(spark, tables, tmp_path):
    lodgings = workbook(
        {
            "Lista": [["Nome Fantasia", "Município"], *ENTRIES],
            "Outra": [["Município"], ["Goiânia"]],
        }
    )
    guides = workbook(
        {
            "Lista": [
                ["Idiomas", "Município", None, "Nome Fantasia"],
                ["pt", "Goiânia", "x", "Fulana"],
            ]
        }
    )
    members = {
        "a/MEIOS DE HOSPEDAGEM.xlsx": lodgings,
        GUIDES_FILE_NAME: guides,
        "a/~$MEIOS.xlsx": lodgings,
        "RUIM.xlsx": "?",
    }
    landing_dir = write_files(
        tmp_path / "landing",
        {"registry/a.zip": build_zip(members), "registry/cut.zip": "PK"},
    )

    directory_df = provider_registry_from_archives(
        spark, tables(), landing_dir, str(tmp_path), date(2025, 1, 2)
    )
    assert_directory(directory_df, tmp_path)
    rejected = published(tmp_path / "rejected" / "provider_registry")
    rejected_members = {
        record["file_path"]: record["member_name"] for record in rejected
    }
    assert (
        rejected_members == {"registry/a.zip": "RUIM.xlsx", "registry/cut.zip": ""}
        and len(rejected) == 2
    )
    assert sorted(path.name for path in (tmp_path / "landing").rglob("*")) == [
        "a.zip",
        "cut.zip",
        "registry",
    ]


def test_csv_union_preserves_unexpected_columns(spark, tmp_path):
    files = {
        "registry/A.B.csv": 'Leitos;Nome Fantasia\n010;" Sol\n "\nNA;\n',
        "registry/C.csv": "Nº de U.H.;CATEGORIA\n4;Luxo\n",
    }
    combined_df = provider_csv_stack(
        spark, write_files(tmp_path / "landing", files), str(tmp_path)
    )

    actual = to_row_multiset(
        combined_df, "categoria", "record_no", "nome_fantasia", "leitos"
    )
    assert actual == Counter(
        [("A.B", 1, " Sol\n ", "010"), ("A.B", 2, None, None), ("C", 1, None, None)]
    )
    stored_row = (
        spark.read.parquet(f"{tmp_path}/provider_csv_stack")
        .where("categoria = 'C'")
        .first()
        .asDict()
    )
    assert (stored_row["Nº de U.H."], stored_row["CATEGORIA (2)"]) == ("4", "Luxo")


def test_provider_upsert_is_independent_of_batching(spark, awkward_dir, tmp_path):
    providers_df = read_providers(spark, awkward_dir)
    table = CurrentProviders(spark, str(tmp_path))
    for batch_id in (2, 0, 0, 1):
        table.upsert(batch_id, providers_df.where(f"row_id % 3 = {batch_id}"))
    assert_matches_sql(table.read(), sql.PROVIDER_CURRENT_UPSERT, awkward_dir)
    assert to_row_multiset(table.quarantine.read(), "row_id") == to_row_multiset(
        providers_df.where("certificado IS NULL"), "row_id"
    )


def test_history_is_independent_of_delivery_order_and_batching(
    spark, awkward_dir, tmp_path
):
    history = ProviderHistory(spark, f"{tmp_path}/provider_history")
    for predicate in ("quarter(edition) = 4", "row_id % 2 = 1", "quarter(edition) = 4"):
        history.extend(read_providers(spark, awkward_dir).where(predicate))
    assert_matches_sql(
        provider_history(spark, awkward_dir, str(tmp_path)),
        sql.PROVIDER_HISTORY,
        awkward_dir,
    )


def test_late_arriving_edition_splits_validity_interval(spark, tables, tmp_path):
    march = date(2023, 3, 31)
    june = date(2023, 6, 30)
    september = date(2023, 9, 30)
    rows = providers(
        {"certificado": 1, "edition": march},
        {"certificado": 1, "edition": september},
        {"certificado": 1, "edition": june, "municipio": "Anhanguera"},
        {"certificado": 2, "edition": march},
    )
    for batch in (rows[:2], rows[2:]):
        history_df = provider_history(spark, tables(provider_rows=batch), str(tmp_path))
    assert sorted(
        to_row_multiset(
            history_df, "certificado", "version", "municipio", "valid_from", "valid_to"
        )
    ) == [
        (1, 1, "Goiânia", march, june),
        (1, 2, "Anhanguera", june, september),
        (1, 3, "Goiânia", september, None),
        (2, 1, "Goiânia", march, None),
    ]


def test_master_record_merge_requires_two_matching_attributes(spark, tables, tmp_path):
    old_edition = date(2023, 6, 30)
    phone = "(00) 1234-5678"
    shared_email = "contas@escritorio.example"
    rows = providers(
        {
            "nome_fantasia": "POUSADA ESTRELA DO SUL",
            "telefone": phone,
            "website": "www.sul.example",
            "edition": old_edition,
        },
        {
            "certificado": 1,
            "nome_fantasia": "POUSADA ESTRELA DO SUL",
            "telefone": "-",
            "endereco": "RUA A, Nº 1",
        },
        {
            "nome_fantasia": "Pousada Estrela do Sul II",
            "telefone": "0012345678",
            "municipio": "GOIANA",
            "edition": old_edition,
        },
        {
            "certificado": None,
            "nome_fantasia": "Lua",
            "telefone": phone,
            "endereco": "Rua A nº 1; B",
            "edition": old_edition,
        },
        {"nome_fantasia": "Pousada Estrela do Sul"},
        {
            "nome_fantasia": "Pousada Estrela do Sul",
            "telefone": phone,
            "municipio": "Bom Jesus",
        },
        {
            "nome_fantasia": "Cantina da Praça",
            "email": shared_email,
            "endereco": "RUA A, Nº 1",
        },
        {"nome_fantasia": "Viagens Cerrado", "email": shared_email},
        {
            "nome_fantasia": "VIAGENS CERRADO",
            "email": shared_email,
            "member_name": "AGÊNCIAS.xlsx",
        },
        {
            "nome_fantasia": "Viagens Cerrado",
            "email": shared_email,
            "member_name": GUIDES_FILE_NAME,
        },
        {"municipio": None},
    )
    masters_df = provider_master_records(
        spark, tables(provider_rows=rows), str(tmp_path)
    )
    masters = {row.master_id: row for row in masters_df.collect()}

    assert {master_id: row.entries for master_id, row in masters.items()} == {
        1: 4,
        5: 1,
        6: 1,
        7: 1,
        8: 2,
        10: 1,
        11: 1,
    }
    merged = masters[1]
    assert (
        merged.certificado,
        merged.registrations,
        merged.first_edition,
        merged.codibge,
    ) == (1, 3, old_edition, 5200011)
    assert (merged.nome_fantasia, merged.telefone, merged.website) == (
        "Pousada Estrela do Sul",
        phone,
        "www.sul.example",
    )
    assert (masters[10].nome_fantasia, masters[10].email) == (None, None)
    keys_df = spark.read.parquet(f"{tmp_path}/provider_master_keys").where(
        "master_id = 1"
    )
    assert to_row_multiset(keys_df, "certificado", "row_id") == Counter(
        [(1, None), (3, None), (None, 4)]
    )


def test_every_entry_belongs_to_one_master_record(spark, awkward_dir):
    masters = provider_master_records(spark, awkward_dir).collect()
    assert len({row.master_id for row in masters}) == len(masters)
    assert (
        sum(row.entries for row in masters)
        == read_providers(spark, awkward_dir).count()
    )


def test_text_export_round_trips_when_read_in_blocks(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("mirante.sources.lines.BLOCK_BYTES", 200)
    provider_text_export(spark, awkward_dir, str(tmp_path))
    export_dir = write_files(
        tmp_path / "provider_text_export", {"stray.csv": "row_id\n1"}
    )
    assert_matches_sql(
        provider_text_import(spark, str(tmp_path), export_dir),
        sql.PROVIDER_TEXT_EXPORT,
        awkward_dir,
    )
    assert [
        record["file_path"]
        for record in published(tmp_path / "rejected/provider_text_import")
    ] == ["stray.csv"]
