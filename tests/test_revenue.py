"""Tests for the revenue jobs and their output files, with hand-computed expected results."""

from collections import Counter
from decimal import Decimal

from mirante.plans.activities.hierarchy import activity_hierarchy
from mirante.plans.revenue import sql
from mirante.plans.revenue.outputs import revenue_by_tax, revenue_from_workbooks
from mirante.plans.revenue.sheets import read_sheet_rows
from mirante.plans.revenue.stored import CurrentRevenue, revenue_resend_replace
from mirante.sources.tables import read_table
from tests.builders import (
    ACTIVITY_HEADER,
    published,
    to_row_multiset,
    sheet_rows,
    workbook,
    write_files,
)
from tests.compare import assert_matches_sql

SHEETS = {
    "CNAE": [
        ["202401"],
        [],
        ACTIVITY_HEADER,
        ["5510801", "Hotéis", "100.50", "3"],
        ["111301", "Arroz", "20", "1"],
        [None, "Soma:", "120.50", "4"],
        ["202402"],
        ACTIVITY_HEADER,
        ["5590602", "Campings", "7", "2"],
    ],
    "Município": [
        [None, "202401", "202402", "Soma:"],
        ["GOIANIA", "10", None, "10"],
        ["BOM JESUS", "1", "2", "3"],
        ["ESTADO DA BAHIA", "5", "5", "10"],
        ["ESTADO DO ACRE", "4", "4", "8"],
        ["Soma:", "20", "11", "31"],
    ],
    "Receita": [
        ["Tributo", "202401", "202402"],
        ["IPVA", "3"],
        ["ICMS", "10", "20"],
        ["Soma:", "13", "20"],
    ],
}


def lines(output_dir):
    records = published(output_dir)
    return [
        ";".join(records[0]),
        *sorted(";".join(record.values()) for record in records),
    ]


def test_activity_hierarchy_maps_each_subclass_to_its_ancestors(spark, tables):
    section = ("I", "Alojamento e alimentação", "55", "Alojamento")
    hotels = (
        *section,
        "55.1",
        "Hotelaria",
        "55.10-8",
        "Hotéis e similares",
        "5510801",
        "Hotéis",
    )
    camping = (
        *section,
        "55.9",
        "Outros",
        "55.90-6",
        "Outros tipos",
        "5590602",
        "Campings",
    )
    assert to_row_multiset(activity_hierarchy(spark, tables())) == Counter(
        [hotels, camping]
    )


def test_workbook_ingestion_produces_three_revenue_tables(spark, tables, tmp_path):
    incomplete_workbook = workbook({"CNAE": SHEETS["CNAE"]})
    workbooks = {
        "revenue/a.xlsx": workbook(SHEETS),
        "revenue/b.xlsx": incomplete_workbook,
        "revenue/c.xlsx": "?",
    }
    combined_df = revenue_from_workbooks(
        spark, tables(), write_files(tmp_path / "landing", workbooks), str(tmp_path)
    )

    assert to_row_multiset(combined_df, "sheet") == {
        ("CNAE",): 3,
        ("Município",): 6,
        ("Receita",): 3,
    }
    assert lines(tmp_path / "revenue_by_activity") == [
        "Cód Subclasse Atual;Subclasse Atual;Valor Total;Qtd Contribuintes;Data;Atividade",
        "0111301;Arroz;20.00;1;202401;",
        "5510801;Hotéis;100.50;3;202401;Alojamento e alimentação",
        "5590602;Campings;7.00;2;202402;Alojamento e alimentação",
    ]
    assert lines(tmp_path / "revenue_by_municipality") == [
        "Município;Ano-Mês;Valor;CODIBGE;CDIBGE6D;Nome_Mun;Regiao_Turistica",
        "BOM JESUS DE GOIAS;202401;1.00;5200022;520002;Bom Jesus de Goiás;Lagos",
        "BOM JESUS DE GOIAS;202402;2.00;5200022;520002;Bom Jesus de Goiás;Lagos",
        "ESTADO DO ACRE;202401;4.00;;;;",
        "ESTADO DO ACRE;202402;4.00;;;;",
        "GOIANIA;202401;10.00;5200011;520001;Goiânia;Centro",
        "GOIANIA;202402;;5200011;520001;Goiânia;Centro",
    ]
    assert lines(tmp_path / "revenue_by_tax") == [
        "Planilha;Ano-Mês;IPVA;ICMS",
        "revenue/a.xlsx;202401;3.00;10.00",
        "revenue/a.xlsx;202402;;20.00",
    ]
    rejected = published(tmp_path / "rejected" / "revenue_from_workbooks")
    assert sorted(record["file_path"] for record in rejected) == [
        "revenue/b.xlsx",
        "revenue/c.xlsx",
    ]


def test_tax_sheet_that_cannot_be_transposed_is_rejected_with_reason(
    spark, tables, tmp_path
):
    invalid_sheets = {
        "repeated tax": [[None, "202401"], ["ICMS", "1"], ["ICMS", "2"]],
        "repeated period": [[None, "202401", "202401"], ["ICMS", "1", "2"]],
        "no tax": [[None, "202401"], ["Soma:", "0"]],
        "no period": [[None, "Soma:"], ["ICMS", "0"]],
    }
    rows = [
        row
        for workbook_id, sheet in enumerate(invalid_sheets.values())
        for row in sheet_rows(workbook_id, {"Receita": sheet})
    ]
    assert revenue_by_tax(
        spark, tables(revenue_sheet_rows=rows), str(tmp_path)
    ).isEmpty()
    assert lines(tmp_path / "rejected" / "revenue_by_tax")[1:] == [
        f"{n};{reason}" for n, reason in enumerate(invalid_sheets)
    ]


def test_empty_resend_deletes_workbook_rows_and_stale_resend_is_ignored(
    spark, tables, tmp_path
):
    report = {"CNAE": [["202401"], ["5510801", "Hotéis", "5", "1"]]}
    batches = [
        sheet_rows(1, report, "a.xlsx", day=1) + sheet_rows(2, report, "b.xlsx"),
        sheet_rows(3, {"Notas": [["sem movimento"]]}, "a.xlsx", day=9),
        sheet_rows(4, report, "a.xlsx", day=5),
    ]
    for batch_id, rows in enumerate(batches):
        stored_df = revenue_resend_replace(
            spark, tables(revenue_sheet_rows=rows), str(tmp_path), batch_id
        )
    assert to_row_multiset(
        stored_df, "workbook_id", "file_name", "valor_total"
    ) == Counter([(2, "b.xlsx", Decimal(5))])


def test_stored_revenue_is_independent_of_batching(spark, awkward_dir, tmp_path):
    table = CurrentRevenue(
        spark, str(tmp_path), read_table(spark, awkward_dir, "activity_outline")
    )
    for batch_id, parity in enumerate((1, 0, 1)):
        table.replace(
            batch_id,
            read_sheet_rows(spark, awkward_dir).where(f"workbook_id % 2 = {parity}"),
        )
    assert_matches_sql(table.read(), sql.REVENUE_RESEND_REPLACE, awkward_dir)


def test_transpose_handles_two_thousand_tax_columns(spark, tables, tmp_path):
    large_sheet = [
        [None, "202401", "202402"],
        *([f"T{n}", str(n), "-"] for n in range(2000)),
    ]
    small_sheet = [[None, "202403"], ["T1999", "1"], ["NEW", "2"], ["T7", "3"]]
    rows = sheet_rows(1, {"Receita": large_sheet}) + sheet_rows(
        2, {"Receita": small_sheet}
    )
    cells_df = revenue_by_tax(spark, tables(revenue_sheet_rows=rows), str(tmp_path))
    assert cells_df.count() == 3 * 2001
    last_month_rows = to_row_multiset(
        cells_df.where("ano_mes = 202403").dropna(), "imposto", "column_no", "valor"
    )
    assert last_month_rows == Counter(
        [("T1999", 2000, 1), ("NEW", 2001, 2), ("T7", 8, 3)]
    )

    records_by_month = {
        record.pop("Ano-Mês"): record
        for record in published(tmp_path / "revenue_by_tax")
    }
    assert list(records_by_month["202401"].items())[1:] == [
        *((f"T{n}", f"{n}.00") for n in range(2000)),
        ("NEW", ""),
    ]
    assert set(records_by_month["202402"].values()) == {"1", ""}
