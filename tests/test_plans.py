"""Tests for the physical plan properties that jobs need to scale on a large cluster."""

import re

import pytest

from mirante.jobs import JOBS
from mirante.operators import sizing
from mirante.operators.lookups import lookup
from mirante.plans.employment.ledger import read_ledger
from mirante.sources.tables import read_table


def get_executed_plan(df) -> str:
    """Execute the query and return its final physical plan after adaptive query execution."""
    df.toArrow()
    return re.split(
        r"\n\+- == Initial Plan ==", df._jdf.queryExecution().executedPlan().toString()
    )[0]


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


@pytest.mark.parametrize("name", ["employment_ledger", "wellbeing_by_region"])
def test_publishing_jobs_avoid_shuffles_and_python_udfs(spark, data_root, name):
    plan = get_executed_plan(JOBS[name](spark, str(data_root / "sf0.001")))
    assert count_shuffles(plan) == 0
    assert not re.search("Python|Arrow|Pandas", plan)


def test_net_jobs_scans_five_columns_and_shuffles_once(spark, data_dir):
    plan = get_executed_plan(JOBS["net_jobs_by_region_month"](spark, data_dir))
    assert count_shuffles(plan) == 1
    (scanned_columns,) = re.findall(r"FileScan parquet \[(source_file[^\]]*)\]", plan)
    assert len(scanned_columns.split(",")) == 5


def test_state_filter_is_pushed_down_to_parquet(spark, data_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    assert "EqualTo(uf,52)" in get_executed_plan(
        read_ledger(spark, data_dir).where("uf = 52").select("tipo")
    )


@pytest.mark.parametrize(
    "name", ["hiring_wage_percentiles", "tourism_location_quotient"]
)
def test_two_level_aggregations_scan_ledger_once(spark, data_dir, name):
    assert (
        get_executed_plan(JOBS[name](spark, data_dir)).count(
            "FileScan parquet [source_file"
        )
        == 1
    )


@pytest.mark.parametrize("name", ["services_series_gaps", "services_state_vs_national"])
def test_json_responses_are_parsed_once(spark, data_dir, name):
    assert get_executed_plan(JOBS[name](spark, data_dir)).count("from_json") == 1


@pytest.mark.parametrize(
    "name",
    ["similar_provider_names", "similar_municipalities", "place_name_suggestions"],
)
def test_similarity_searches_use_only_equi_joins(spark, data_root, name):
    assert not re.search(
        "Cartesian|NestedLoop",
        get_executed_plan(JOBS[name](spark, str(data_root / "sf0.001"))),
    )


@pytest.mark.parametrize(
    "name", ["report_lines_renumbered", "revenue_cross_sheet_check"]
)
def test_sheet_windows_are_partitioned_by_block(spark, data_dir, name):
    windows = re.findall(
        r"windowspecdefinition\(([^(]*)", get_executed_plan(JOBS[name](spark, data_dir))
    )
    assert windows and all("_block" in window for window in windows)


def test_dimension_is_broadcast_only_below_size_threshold(
    spark, data_dir, as_if_large, monkeypatch
):
    facts_df, municipalities_df = (
        read_table(spark, data_dir, name)
        for name in ("wellbeing_indicators", "municipalities")
    )
    assert "Broadcast" not in get_executed_plan(
        lookup(facts_df, municipalities_df.select("codibge"), "codibge", "inner")
    )
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 2**20)
    assert "BroadcastHashJoin" in get_executed_plan(
        lookup(facts_df, municipalities_df.select("codibge"), "codibge", "inner")
    )
