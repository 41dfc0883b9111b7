"""Check that each streaming job matches its batch SQL query after incremental input and a micro-batch replay."""

import json
import shutil
from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest

from mirante.plans.employment.sql import EMPLOYMENT_LEDGER
from mirante.streaming import employment, sql
from mirante.streaming.intake import stream_file_intake
from mirante.streaming.providers import stream_provider_status
from mirante.streaming.runner import TriggerConfig
from mirante.streaming.services import stream_services_latest
from tests.builders import movements, providers, to_row_multiset
from tests.compare import assert_matches_sql, run_query


@pytest.fixture
def feed(spark, awkward_dir, tmp_path):
    """Stream a table as three files, deleting the checkpoint commit log after the first to force a replay."""

    def run_stream(job, table, split_expr):
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()

        def write_split(split_id):
            rows = run_query(
                awkward_dir, f"SELECT * FROM {table} WHERE {split_expr} = {split_id}"
            )
            pq.write_table(rows, input_dir / f"{split_id}.parquet")

        run_job = partial(
            job,
            spark,
            inbox=str(input_dir),
            output_dir=str(tmp_path),
            pace=TriggerConfig(files_per_batch=1),
        )
        write_split(0)
        run_job()
        for commit_file in tmp_path.glob("*/checkpoint/commits/*"):
            commit_file.unlink()
        write_split(1)
        write_split(2)
        return run_job()

    return run_stream


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(employment.stream_ledger_append, EMPLOYMENT_LEDGER, id="ledger"),
        pytest.param(
            employment.stream_arrival_windows, sql.STREAM_ARRIVAL_WINDOWS, id="windows"
        ),
        pytest.param(
            employment.stream_open_cancellations,
            sql.STREAM_OPEN_CANCELLATIONS,
            id="cancellations",
        ),
    ],
)
def test_employment_streams_match_sql(feed, awkward_dir, job, statement):
    assert_matches_sql(
        feed(job, "job_movements", "line_no % 3"), statement, awkward_dir
    )


def test_open_cancellations_update_each_batch_without_state_store(
    spark, tables, tmp_path
):
    (tmp_path / "inbox").mkdir()
    batches = [
        ([("MOV", 1), ("MOV", 1), ("MOV", 3), ("MOV", 4)], []),
        (
            [("EXC", 1), ("EXC", 2), ("EXC", None), ("EXC", 5), ("FOR", 5)],
            [(2, 0, 1), (None, 0, 1)],
        ),
        ([("FOR", 2)], [(None, 0, 1)]),
        ([("EXC", 1), ("EXC", 1), ("EXC", 3), ("MOV", None)], [(1, 2, 3)]),
    ]
    for batch_id, (rows, expected_open) in enumerate(batches):
        batch_dir = tables(
            job_movements=movements(
                *(
                    {"feed": feed, "municipio": municipality}
                    for feed, municipality in rows
                )
            )
        )
        shutil.copy(
            f"{batch_dir}/job_movements.parquet",
            tmp_path / "inbox" / f"{batch_id}.parquet",
        )
        result_df = employment.stream_open_cancellations(
            spark, f"{tmp_path}/inbox", str(tmp_path)
        )
        assert to_row_multiset(
            result_df, "municipio", "reported", "cancelled"
        ) == dict.fromkeys(expected_open, 1)
    assert not list(tmp_path.glob("*/checkpoint/state/*"))


def test_region_balance_matches_sql(feed, awkward_dir):
    job = partial(employment.stream_region_balance, data_dir=awkward_dir)
    assert_matches_sql(
        feed(job, "job_movements", "line_no % 3"),
        sql.STREAM_REGION_BALANCE,
        awkward_dir,
    )


def test_batch_evicted_from_cache_is_not_double_counted(
    spark, feed, awkward_dir, monkeypatch
):
    def evaluate_without_caching(df):
        df.write.format("noop").mode("overwrite").save()

    monkeypatch.setattr(type(spark.range(0)), "persist", evaluate_without_caching)
    windows_df = feed(employment.stream_arrival_windows, "job_movements", "line_no % 3")
    assert_matches_sql(windows_df, sql.STREAM_ARRIVAL_WINDOWS, awkward_dir)


def test_status_alerts_match_sql(feed, awkward_dir):
    alerts_df = feed(
        stream_provider_status, "provider_rows", "greatest(quarter(edition) - 2, 0)"
    )
    assert_matches_sql(alerts_df, sql.STREAM_PROVIDER_STATUS, awkward_dir)


def test_single_provider_batch_rewrites_only_affected_file(spark, tables, tmp_path):
    (tmp_path / "inbox").mkdir()
    for month, certificate in [(3, 1), (6, 2), (9, 2)]:
        batch_dir = tables(
            provider_rows=providers(
                {"certificado": certificate, "edition": date(2023, month, 30)}
            )
        )
        shutil.copy(
            f"{batch_dir}/provider_rows.parquet",
            tmp_path / "inbox" / f"{month}.parquet",
        )
        stream_provider_status(spark, f"{tmp_path}/inbox", str(tmp_path))
    latest_manifest = json.loads(
        max(tmp_path.glob("*/statuses/versions/0*.json")).read_text()
    )
    assert {file.partition("-")[0] for file in latest_manifest["replaced"]} == {"2"}
    assert any(file.startswith("1-") for file in latest_manifest["files"])


def test_keeps_latest_values_and_quarantines_malformed_responses(
    spark, feed, awkward_dir, tmp_path
):
    latest_df = feed(stream_services_latest, "survey_responses", "response_id % 3")
    assert_matches_sql(latest_df, sql.STREAM_SERVICES_LATEST, awkward_dir)

    quarantined_df = spark.read.parquet(
        f"{tmp_path}/stream_services_latest/unreadable"
    ).select("response_id")
    malformed_query = """SELECT response_id FROM survey_responses WHERE table_code = 8694 AND territorial_level <> 2
                    AND coalesce(json_array_length(TRY_CAST(body AS JSON)), 0) = 0"""
    assert_matches_sql(quarantined_df, malformed_query, awkward_dir)


def test_intake_deduplicates_files_by_content_hash(spark, feed, awkward_dir, tmp_path):
    catalog_df = feed(stream_file_intake, "landing_files", "hash(file_path) % 3")
    assert_matches_sql(catalog_df, sql.STREAM_FILE_INTAKE, awkward_dir)

    contents_df = spark.read.parquet(f"{tmp_path}/stream_file_intake/contents")
    assert to_row_multiset(
        contents_df.selectExpr("sha2(content, 256)")
    ) == to_row_multiset(catalog_df, "sha256")
