"""Tests for the employment analyses, using small inputs and hand-computed expected results."""

from datetime import datetime

import pytest

from mirante.jobs import JOBS
from tests.builders import BOM, assert_rows, movements, write_files

SEPARATION = {"tipomovimentacao": 31, "saldomovimentacao": -1}
HEADER = (
    "competênciamov;uf;município;subclasse;saldomovimentação;categoria;cbo2002ocupação;graudeinstrução;idade;"
    "horascontratuais;raçacor;sexo;tipoestabelecimento;tipomovimentação;tipodedeficiência;indtrabintermitente;"
    "indtrabparcial;salário;indicadoraprendiz;tamestabjan;origemdainformação;indicadordeforadoprazo"
)


@pytest.fixture
def run(spark, tables):
    return lambda job, *rows, **extra_tables: JOBS[job](
        spark, tables(job_movements=movements(*rows), **extra_tables)
    )


def test_partial_year_is_compared_with_same_months_of_prior_year(run):
    hotel = {"municipio": 520001}
    bar = {"municipio": 520002, "subclasse": "5611201"}
    rows = (
        [{**hotel, "competenciamov": 202301}] * 2
        + [{**hotel, "competenciamov": 202307}] * 9
        + [hotel] * 5
    )
    rows += [{**bar, "competenciamov": 202301}] * 2 + [
        bar,
        {**bar, "subclasse": "5510801"},
        SEPARATION,
    ]
    groups = [(1, "5510801", "Hospedagem", None), (2, "5611201", "Alimentação", None)]
    # Year over year, January hirings went from 4 to 7 overall: 2 to 6 in hotels and 2 to 1 in bars.
    assert_rows(
        run("tourism_shift_share", *rows, tourism_activities=groups),
        ("Centro", 2024, 1, 5, 2, 1.5, 2.5, -1),
        ("Lagos", 2024, 1, 2, 2, 1.5, -2.5, 1),
    )


def test_release_check_flags_undelivered_feed_as_missing(run):
    rows = [{}] * 2 + [{"competenciadec": 202403}] * 4
    rows += [{"feed": "FOR"}] * 2 + [{"feed": "FOR", "competenciadec": 202402}]
    assert_rows(
        run("employment_release_check", *rows),
        *[
            ("MOV", 202401, 2, None, "ok"),
            ("MOV", 202402, 0, 2, "missing"),
            ("MOV", 202403, 4, 2, "high"),
        ],
        *[
            ("FOR", 202401, 2, None, "ok"),
            ("FOR", 202402, 1, 2, "low"),
            ("FOR", 202403, 0, 1.5, "missing"),
        ],
        *[("EXC", month, 0, None, "missing") for month in (202401, 202402, 202403)],
    )


def test_unknown_codes_are_reported_with_first_and_last_release(run):
    rows = [
        {"sexo": 1},
        {"sexo": 7},
        {"sexo": 7, "competenciadec": 202305},
        {"uf": 77, "competenciadec": 202313},
    ]
    assert_rows(
        run("unknown_movement_codes", *rows),
        ("sexo", 7, 2, 202305, 202401),
        ("uf", 77, 1, None, None),
    )


def test_wage_pressure_compares_medians(run):
    rows = [{"salario": wage} for wage in ("1000", "3000", "90000", "0")]
    rows += [{**SEPARATION, "salario": "2000"}, {"subclasse": "111301"}]
    assert_rows(
        run("tourism_wage_pressure", *rows),
        ("Hospedagem", 202401, 3000, 2000, 1.5),
        (None, 202401, 1412.5, None, None),
    )


def test_nowcast_applies_historical_growth_to_recent_months(run):
    rows = [{}] * 4 + [
        {"feed": "FOR", "competenciadec": 202402},
        {"feed": "EXC", "competenciadec": 202402},
    ]
    rows += [{"competenciamov": 202402, "competenciadec": 202402, "uf": 53}] * 2
    assert_rows(
        run("late_report_nowcast", *rows),
        (52, 202401, 1, 5, 5),
        (53, 202402, 0, 2, 2.5),
    )


def test_raw_and_occupation_adjusted_wage_gap(run):
    hirings = [
        (1, 1, "1000"),
        (1, 1, "3000"),
        (3, 1, "1800"),
        (1, 2, "8000"),
        (3, 3, "1200"),
        (9, 1, "5"),
    ]
    rows = [
        {"sexo": sex, "cbo2002ocupacao": occupation, "salario": wage}
        for sex, occupation, wage in hirings
    ]
    rows += [{"sexo": 1, "uf": 53}]
    assert_rows(run("wage_gap_by_sex", *rows), (52, 2024, 2, 3, 0.375, 0.9))


def test_distinct_wages_groups_by_parsed_value(run):
    rows = [
        {"salario": wage} for wage in ("1500", "1500", " 1500,00 ", "nan", None, "-1")
    ]
    assert_rows(run("distinct_wages", *rows), (1500, 3, 2), (None, 2, 1), (-1, 1, 1))


def test_wage_outliers_differ_from_lower_median_more_than_tenfold(run):
    rows = [
        {"salario": wage}
        for wage in ("99,99", "100", "1000", "2000", "10000", "10000,01")
    ]
    assert_rows(
        run("wage_outliers", *rows).drop("source_file"),
        (1, 513405, 2024, 99.99, 1000, "low"),
        (6, 513405, 2024, 10000.01, 1000, "high"),
    )


def test_column_profile_breaks_ties_lexicographically(run):
    profile_df = run("movement_column_profile", {"sexo": 10}, {"sexo": 9}, {})
    assert profile_df.count() == 22
    assert_rows(
        profile_df.where("column_name IN ('sexo', 'idade')"),
        ("MOV", "sexo", 3, 1, 2, "10", 1),
        ("MOV", "idade", 3, 3, 0, None, 0),
    )


def test_lookup_losses_reports_unmatched_codes(run):
    rows = [
        {},
        {"subclasse": "111301"},
        {"subclasse": "7", "municipio": None},
        {"municipio": None},
    ]
    assert_rows(
        run(
            "lookup_losses",
            *rows,
            wellbeing_indicators=[(1, None, "Luz", "1", 2022, 9, None)],
        ),
        *[
            ("activity", "0000007", 1, 0.25),
            ("town", None, 2, 0.5),
            ("wellbeing_town", "9", 1, 1),
        ],
    )


def test_tourism_jobs_net_of_cancellations(run):
    rows = [{}, {}, {}, {"feed": "EXC"}, SEPARATION, {"subclasse": "5510802"}]
    assert_rows(
        run("tourism_jobs_by_group", *rows), ("Hospedagem", 520001, 202401, 2, 1)
    )


def test_cube_distinguishes_subtotals_from_nulls(run):
    cube_df = run(
        "workforce_profile_cube",
        {"idade": "17"},
        {"idade": "17.5"},
        {**SEPARATION, "idade": "0"},
    )
    assert cube_df.count() == 8 * 3 + 8
    assert_rows(
        cube_df.where("summed_over >= 14").select(
            "summed_over", "age_band", "movements", "saldo"
        ),
        *[(14, 1, 1, 1), (14, 2, 1, 1), (14, None, 1, -1), (15, None, 3, 1)],
    )


def test_balance_rolls_up_activity_hierarchy(run):
    rollup_df = run(
        "activity_tree_balance",
        {},
        {**SEPARATION, "subclasse": "5590602"},
        {"subclasse": "1"},
    )
    assert_rows(
        rollup_df.where("level IN ('secao', 'grupo')").drop("ano"),
        *[("secao", "I", 2, 0), ("secao", None, 1, 1)],
        *[("grupo", "55.1", 1, 1), ("grupo", "55.9", 1, -1), ("grupo", None, 1, 1)],
    )


def test_running_balances_across_year_boundary(run):
    balances_df = run(
        "cumulative_job_balance",
        *[{"competenciamov": 202301}] * 3,
        {"competenciamov": 202312},
        SEPARATION,
    )
    assert_rows(
        balances_df.drop("municipio"),
        (202301, 3, 3, 3, 3, None),
        *[(month, 0, 3, 3, 3, None) for month in range(202302, 202312)],
        *[(202312, 1, 4, 4, 4, None), (202401, -1, 3, -1, 0, 3)],
    )


def test_balance_is_revised_across_releases(run):
    rows = [
        {},
        {},
        *[{"feed": "FOR", "competenciadec": 202403}] * 3,
        {"feed": "EXC", "competenciadec": 202403},
    ]
    releases_df = run("balance_by_release", *rows)
    assert_rows(
        releases_df,
        (52, 202401, 202401, 0, 2, 0, 0, 2),
        (52, 202401, 202403, 2, 0, 3, -1, 4),
    )


def test_top_occupations_handles_ties_and_cancellations(run):
    rows = [
        {},
        {},
        *({"cbo2002ocupacao": code} for code in (8, 7, 6)),
        {"cbo2002ocupacao": 6, "feed": "EXC"},
    ]
    assert_rows(
        run("top_occupations_by_region", *rows),
        *[
            ("Centro", 2024, 1, 513405, "Garçom", 2),
            ("Centro", 2024, 2, 7, None, 1),
            ("Centro", 2024, 3, 8, None, 1),
        ],
    )


def test_seasonal_factor_requires_thirteen_months(run):
    rows = [{"competenciamov": 202301}, *[{"competenciamov": 202307}] * 3, {}]
    assert_rows(run("tourism_seasonality", *rows), ("Hospedagem", 7, 1, 9))


def test_frequent_job_kinds_excludes_rare_pairs(run):
    rows = [{}] * 2500 + [{"subclasse": "111301"}] * 3 + [{"cbo2002ocupacao": 1}]
    assert_rows(
        run("frequent_job_kinds", *rows),
        ("5510801", 513405, 2500),
        ("0111301", 513405, 3),
    )


def test_file_validation_is_consistent_with_load(spark, run, tmp_path):
    files = {
        "employment/_old/.MOV.txt": f"{BOM}{HEADER};extra\r\n{';' * 22}\r\n\r\n  \r\n1;2",
        "employment/FOR.txt": "uf;x\n52;1\n",
        "employment/EXC.txt": "",
        "employment/MOVEXC.txt": HEADER,
        "employment/MOV/mov.txt": HEADER,
    }
    landing_dir = write_files(tmp_path, files)
    rows = [(name, datetime.min, text.encode()) for name, text in files.items()]
    for report_df in (
        run("movement_file_check", landing_files=rows),
        JOBS["movement_folder_check"](spark, landing_dir),
    ):
        assert_rows(
            report_df,
            ("employment/_old/.MOV.txt", "ok", 0, 1, 3, 2),
            ("employment/FOR.txt", "missing_columns", 21, 1, 1, 0),
            ("employment/EXC.txt", "empty", None, None, None, None),
            ("employment/MOVEXC.txt", "ambiguous", None, None, None, None),
            ("employment/MOV/mov.txt", "ignored", None, None, None, None),
        )
    assert JOBS["employment_ledger_from_files"](spark, landing_dir).count() == 3
