"""Test the remaining subject-area analyses on small inputs with hand-computed results. All contacts are synthetic."""

import json
from datetime import date, datetime

import pytest

from mirante.jobs import JOBS
from mirante.plans.dashboard.star import check_referential_integrity
from mirante.sinks.releases import get_current_release
from tests.builders import (
    GUIDES_FILE_NAME,
    answer,
    assert_rows,
    frame,
    movements,
    providers,
    published,
    sheet_rows,
)

MARCH = date(2023, 3, 31)
JUNE = date(2023, 6, 30)
SEPTEMBER = date(2023, 9, 30)
EDITIONS = providers(
    *(
        {
            "certificado": certificate,
            "edition": edition,
            "situacao_cadastral": status,
            "member_name": "A.xlsx",
        }
        for certificate, edition, status in [
            *[
                (1, MARCH, "on"),
                (1, JUNE, "on"),
                (1, JUNE, "off"),
                (2, SEPTEMBER, "on"),
                (3, JUNE, "on"),
            ],
            *[(3, SEPTEMBER, "on"), (None, JUNE, "on"), (2, MARCH, "old")],
        ]
    )
)
MUNICIPALITY_SHEET = [
    [None, "202301", "202401", "202402", "Soma:"],
    ["GOIANIA", "10", "15", "-", "25"],
    ["BOM JESUS", None, "0", "45"],
    ["Soma:", "10", "16"],
]


@pytest.fixture
def run(spark, tables):
    return lambda job_name, *args, **table_rows: JOBS[job_name](
        spark, tables(**table_rows), *args
    )


def build_responses(*bodies: str, days: tuple = (1, 2, 3, 4)) -> list[tuple]:
    return [
        (n, datetime(2024, 7, day), 8694, 3, body)
        for n, (body, day) in enumerate(zip(bodies, days), start=1)
    ]


def test_detects_provider_changes_between_editions(run):
    assert_rows(
        run("provider_edition_changes", provider_rows=EDITIONS),
        *[
            (JUNE, 1, "status", "on", "off"),
            (JUNE, 2, "left", "old", None),
            (JUNE, 3, "entered", None, "on"),
        ],
        *[(SEPTEMBER, 1, "left", "off", None), (SEPTEMBER, 2, "returned", None, "on")],
    )


def test_cohort_survival_counts_returning_providers(run):
    assert_rows(
        run("provider_survival", provider_rows=EDITIONS).drop("member_name"),
        *[
            (MARCH, MARCH, 2, 2, 1),
            (MARCH, JUNE, 2, 1, 0.5),
            (MARCH, SEPTEMBER, 2, 1, 0.5),
        ],
        *[(JUNE, JUNE, 1, 1, 1), (JUNE, SEPTEMBER, 1, 1, 1)],
    )


def test_late_arriving_edition_does_not_replace_current_record(run, tmp_path):
    for batch_id, rows in enumerate([EDITIONS[:-1], EDITIONS[-1:]]):
        current_df = run(
            "provider_current_upsert", str(tmp_path), batch_id, provider_rows=rows
        )
    assert_rows(
        current_df.select(
            "certificado", "row_id", "situacao_cadastral", "first_edition", "listed"
        ),
        *[
            (1, 3, "off", MARCH, False),
            (2, 4, "on", MARCH, True),
            (3, 6, "on", JUNE, True),
        ],
    )


def test_rollup_sums_entries_and_counts_distinct_providers(run):
    rows = providers(
        {"certificado": 1},
        {"certificado": 1, "municipio": "Anhanguera"},
        {"municipio": "Salvador"},
    )
    assert_rows(
        run("provider_counts_rollup", provider_rows=rows)
        .where("depth < 3")
        .drop("edition", "categoria"),
        *[(0, None, None, 2, 1), (1, "Centro", None, 1, 1), (1, None, None, 1, 1)],
        *[(2, "Centro", 5200011, 1, 1), (2, None, 5200044, 1, 1)],
    )


def test_literal_rules_match_inside_words(run):
    record = {"nome_fantasia": "ESTRELA DO SUL 12", "municipio": "Bom Jesus de Goiás"}
    rows = providers(record, {"nome_fantasia": "ﬁlial"})
    assert_rows(
        run("provider_names_literal_rules", provider_rows=rows),
        (1, "estrela do Sul", "MEIos de Hospedagem", "Bom Jesus de Goiás de Goiás"),
        (2, "Filial", "MEIos de Hospedagem", "Goiânia"),
    )


def test_export_preserves_values_except_empty_strings_become_null(run):
    rows = providers({"endereco": ' Rua "A";\n1\\ ', "telefone": "007", "email": ""})
    exported_df = run("provider_text_export", provider_rows=rows)
    assert_rows(
        exported_df.select("endereco", "telefone", "email"),
        (' Rua "A";\n1\\ ', "007", None),
    )


def test_groups_businesses_transitively_by_shared_contacts(run):
    rows = providers(
        {"telefone": "(00) 1234-5678"},
        {"telefone": "0012345678", "email": "A@sol.example"},
        {"telefone": "123", "email": " a@sol.example"},
        {"telefone": "123"},
        {"telefone": "0012345678", "member_name": GUIDES_FILE_NAME},
    )
    assert_rows(
        run("provider_business_groups", provider_rows=rows),
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
    )


def test_blank_months_are_zero_filled_and_forward_filled(run):
    filled_df = run(
        "revenue_filled_months",
        revenue_sheet_rows=sheet_rows(1, {"Município": MUNICIPALITY_SHEET}),
    )
    assert_rows(
        filled_df.select("row_no", "col_no", "valor_or_zero", "valor_carried"),
        *[
            (2, 2, 10, 10),
            (2, 3, 15, 15),
            (2, 4, 0, 15),
            (3, 2, 0, None),
            (3, 3, 0, 0),
            (3, 4, 45, 45),
        ],
    )


def test_reconciles_reported_and_computed_totals(run):
    totals_df = run(
        "revenue_total_check",
        revenue_sheet_rows=sheet_rows(1, {"Município": MUNICIPALITY_SHEET}),
    )
    assert_rows(
        totals_df.drop("workbook_id", "sheet"),
        *[
            (2, "202301", 10, 10, "ok"),
            (3, "202401", 15, 16, "differs"),
            (4, "202402", 45, None, "no_total"),
        ],
    )


def test_growth_and_concentration_use_the_latest_workbook(run):
    superseded_rows = sheet_rows(
        2, {"Município": [[None, "202401"], ["GOIANIA", "999"]]}, "a.xlsx", day=1
    )
    rows = (
        sheet_rows(1, {"Município": MUNICIPALITY_SHEET}, "a.xlsx", day=2)
        + superseded_rows
    )
    assert_rows(
        run("regional_revenue_growth", revenue_sheet_rows=rows).where(
            "ano_mes > 202301"
        ),
        *[("Centro", 202401, 15, 15, 10, 0.5), ("Centro", 202402, 0, 15, None, None)],
        *[("Lagos", 202401, 0, 0, 0, None), ("Lagos", 202402, 45, 45, None, None)],
    )
    assert_rows(
        run("revenue_concentration", revenue_sheet_rows=rows),
        *[
            (2023, 5200011, 10, 1, 1, 1),
            (2024, 5200022, 45, 1, 0.75, 0.75),
            (2024, 5200011, 15, 2, 0.25, 1),
        ],
    )


def test_computes_tourism_revenue_share(run):
    report = [
        ["5510801", "before any month", "9"],
        ["202401"],
        ["5510801", "a", "30", "2"],
        ["111301", "b", "90"],
    ]
    assert_rows(
        run(
            "tourism_revenue_share", revenue_sheet_rows=sheet_rows(1, {"CNAE": report})
        ),
        *[("202401", "Hospedagem", 30, 2, 0.25), ("202401", None, 90, 0, 0.75)],
    )


def test_resubmitted_workbook_rewrites_only_affected_file(run, tmp_path, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    report = {"CNAE": [["202401"], *[["5510801", "a", "1"]] * 20]}
    initial_rows = [row for office in range(8) for row in sheet_rows(office, report)]
    initial_files = set(
        run(
            "revenue_resend_replace", str(tmp_path), 1, revenue_sheet_rows=initial_rows
        ).inputFiles()
    )
    updated_df = run(
        "revenue_resend_replace",
        str(tmp_path),
        2,
        revenue_sheet_rows=sheet_rows(9, report, "office3.xlsx"),
    )
    assert (
        len(initial_files) > 2
        and len(initial_files - set(updated_df.inputFiles())) == 1
    )


def test_ranks_municipalities_within_region(run):
    municipalities = [(1, 1, "A", "Centro"), (2, 2, "B", "Centro")]
    values = [
        (1, "0,2", 2016),
        (1, "0,4", 2022),
        (1, "0,4", 2022),
        (1, "1", 2022),
        (2, "0.65", 2022),
        (3, "1", 2022),
    ]
    rows = [
        (1, None, "Luz", value, year, municipality, "Rede")
        for municipality, value, year in values
    ]
    assert_rows(
        run(
            "wellbeing_ranking",
            wellbeing_indicators=rows,
            municipalities=municipalities,
        ).drop("categoria", "regiao_turistica"),
        *[(2016, 1, 0.2, 1, None), (2022, 1, 0.7, 1, 0.2), (2022, 2, 0.65, 2, None)],
    )


def test_upsert_keeps_latest_fetch_regardless_of_batch_order(run, tmp_path):
    bodies = (
        answer({}, {"month": "202402"}),
        answer({"value": "..."}),
        answer({"value": "7"}, {"month": "202403"}),
    )
    rows = build_responses(*bodies, days=(2, 3, 1))
    for batch_id in (0, 1, 2, 0):
        series_df = run(
            "services_index_upsert",
            str(tmp_path),
            batch_id,
            survey_responses=[rows[batch_id]],
        )
    assert_rows(
        series_df.select("mes", "valor", "response_id"),
        (202401, None, 2),
        (202402, 1.5, 1),
        (202403, 1.5, 3),
    )


def test_only_numeric_changes_count_as_revisions(run):
    rows = build_responses(
        *(answer({"value": value}) for value in ("1.5", "X", "1.50", "-1"))
    )
    assert_rows(
        run("services_revisions", survey_responses=rows),
        ("52", 11623, 56728, 202401, 1, 4, 1.5, -1, -2.5),
    )


def test_lists_distinct_filter_labels(run):
    rows = build_responses(answer({}, {"place": "53"}, {"kind_name": None}))
    assert_rows(
        run("services_distinct_labels", survey_responses=rows),
        ("variavel", "Variação mês a mês anterior", 3, 2),
        *[("tipo_indice", "Volume", 2, 2), ("tipo_indice", None, 1, 1)],
    )


def test_chained_index_resets_after_missing_month(run):
    rates = {"202401": "25", "202402": "-20", "202404": "-10"}
    rows = build_responses(
        answer(*({"month": month, "value": rate} for month, rate in rates.items()))
    )
    assert_rows(
        run("services_chained_index", survey_responses=rows).drop(
            "territorio_codigo", "tipo_codigo"
        ),
        *[
            (202401, 202401, 125, 1),
            (202402, 202401, 100, 0.8),
            (202404, 202404, 90, 0.9),
        ],
    )


def test_job_balance_correlates_with_survey_at_one_month_lag(run):
    rates = {"202401": "1", "202402": "3", "202403": "2"}
    rows = build_responses(
        answer(
            *(
                {"month": month, "value": rate, "variable": "11624"}
                for month, rate in rates.items()
            )
        )
    )
    movement_rows = movements(
        *(
            {"competenciamov": month}
            for month in (202402, 202403, 202403, 202403, 202404, 202404)
        )
    )
    assert_rows(
        run(
            "jobs_services_correlation",
            survey_responses=rows,
            job_movements=movement_rows,
        ),
        *[(52, 0, 2, None), (52, 1, 3, 1), (52, 2, 2, None), (52, 3, 1, None)],
    )


def test_request_extract_preserves_all_labelled_columns(run, tmp_path):
    other_table_body = [
        {"b": "Nota", "a": "Nota", "c": None, "d": "x.y"},
        {"a": "1", "b": "2", "c": "3", "e": "4"},
    ]
    rows = build_responses(answer({"place": "35"}, {}, {"month": "201412"}), "[]x")
    rows += [(3, datetime.min, 8694, 1, answer({"place": "1"}, territory="Brasil"))]
    rows += [(4, datetime.min, 7001, 3, json.dumps(other_table_body))]
    cells_df = run("survey_request_extract", str(tmp_path), survey_responses=rows)

    assert_rows(
        cells_df.groupBy("request", "response_id", "element_no").count(),
        *[("centre_west", 1, 2, 8), ("country", 3, 1, 8), ("other_table", 4, 1, 2)],
    )
    assert_rows(
        cells_df.where("response_id = 4").select("label", "value"),
        ("Nota", "1"),
        ("x.y", None),
    )
    (record,) = published(tmp_path / "survey_requests/other_table")
    assert record == {"response_id": "4", "element_no": "1", "Nota": "1", "x.y": ""}
    assert [
        record["response_id"]
        for record in published(tmp_path / "rejected/survey_requests/centre_west")
    ] == ["2"]


ALL_SUBJECT_TABLES = {
    "job_movements": movements(
        {},
        {},
        {"subclasse": "5"},
        {"municipio": 9, "subclasse": "x", "competenciamov": 13},
    ),
    "provider_rows": providers(
        *[{"edition": date(2024, 3, 31)}] * 2, {"edition": date(2023, 12, 31)}
    ),
    "revenue_sheet_rows": sheet_rows(
        1,
        {
            "Município": [[None, "202401"], ["GOIANIA", "7,5"], ["FORA", "-"]],
            "CNAE": [["111301", "Arroz", "4"]],
        },
    ),
    "wellbeing_indicators": [
        (1, None, "Luz", "0,5", 2016, 5200011, None),
        (1, None, "Luz", "?", 2022, 5200011, None),
    ],
}


def test_scorecard_avoids_join_fan_out_across_subjects(run):
    assert_rows(
        run("municipality_scorecard", **ALL_SUBJECT_TABLES).drop(
            "nome_mun", "regiao_turistica"
        ),
        (5200011, 3, 2, 2, 7.5, 0.5),
        *[
            (municipality, 0, 0, 0, 0, None)
            for municipality in (5200022, 5200033, 5200044)
        ],
    )


def test_star_schema_facts_use_conformed_dimensions(spark, run, tmp_path):
    assert_rows(
        run("dashboard_star_schema", str(tmp_path), **ALL_SUBJECT_TABLES),
        ("jobs", 1, 3, 2, 5200011, "5510801", 202401, 2, 2),
        ("jobs", 1, 1, 2, 5200011, "0000005", 202401, 1, 1),
        ("jobs", 0, 0, 0, None, None, None, 1, 1),
        ("providers", 1, -1, 1, 5200011, None, 202312, 1, 1),
        ("providers", 1, -1, 4, 5200011, None, 202403, 2, 2),
        ("town_revenue", 1, -1, 2, 5200011, None, 202401, 1, 7.5),
        ("town_revenue", 0, -1, 2, None, None, 202401, 1, 0),
        ("activity_revenue", -1, 2, 0, None, "0111301", None, 1, 4),
    )
    release = get_current_release(spark, f"{tmp_path}/star_schema")
    dim_month_df = spark.read.parquet(release.path("dim_month"))
    assert_rows(
        dim_month_df,
        (-1, None),
        (0, None),
        (1, 202312),
        (2, 202401),
        (3, 202402),
        (4, 202403),
    )
    fact_jobs_df = spark.read.parquet(release.path("fact_jobs"))
    assert fact_jobs_df.columns == [
        "town_key",
        "activity_key",
        "month_key",
        "records",
        "amount",
    ]


@pytest.mark.parametrize("members", [[(2,)], [(1,), (1,)]])
def test_foreign_key_must_match_exactly_one_dimension_row(spark, members):
    facts_df = frame(spark, "fact string, town_key int", [("jobs", 1)])
    with pytest.raises(ValueError, match="exactly one town"):
        check_referential_integrity(
            facts_df, {"town": frame(spark, "town_key int", members)}
        )
