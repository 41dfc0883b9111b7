"""Tests for restating job movements as code lists change. The lists are synthetic, and one is deliberately invalid."""

from datetime import datetime

from mirante.plans.employment.restatement import code_list_restatement
from tests.builders import assert_rows, movements


def build_municipality_delivery(subdir: str, month: int, *csv_rows: str) -> tuple:
    text = "\n".join(["CODIBGE;CDIBGE6D;Regiao_Turistica;Nome_Mun", *csv_rows])
    return (
        f"lists/{subdir}/regioes.csv",
        datetime(2024, month, 1),
        text.encode("latin-1"),
    )


def test_movements_are_classified_by_point_in_time_and_current_code_lists(
    spark, tables, as_if_large
):
    code_lists = [
        build_municipality_delivery("a", 2, "1;520001;Outranked"),
        build_municipality_delivery(
            "b", 2, "10;520001;Second", "9;520001;Águas", "2;520002;Lagos"
        ),
        build_municipality_delivery("c", 4, "1;520001;Rejected", "1;520002;Rejected"),
        build_municipality_delivery("d", 6, "1;520001;Serra"),
        (
            "lists/subclasses.csv",
            datetime(2024, 5, 1),
            "Subclasse;Descrição;Setor\n111301;Arroz;Campo".encode(),
        ),
    ]
    rows = movements(
        *({"received_at": datetime(2024, month, 1)} for month in (1, 2, 5, 6)),
        {
            "received_at": datetime(2024, 3, 1),
            "municipio": 520002,
            "subclasse": "111301",
            "feed": "EXC",
        },
        {
            "received_at": datetime(2024, 7, 1),
            "municipio": 520002,
            "competenciamov": None,
            "saldomovimentacao": None,
        },
        {"feed": "MOV_FOR"},
    )
    assert_rows(
        code_list_restatement(
            spark, tables(job_movements=rows, code_list_files=code_lists)
        ),
        (202401, "Águas", None, "Serra", None, 3, 3),
        (202401, "Serra", None, "Serra", None, 1, 1),
        (202401, "Lagos", "Campo", None, "Campo", 1, -1),
        (None, None, None, None, None, 1, 0),
    )


def test_movements_are_retained_unclassified_without_code_lists(spark, tables):
    assert_rows(
        code_list_restatement(spark, tables(job_movements=movements({}, {}))),
        (202401, *[None] * 4, 2, 2),
    )
