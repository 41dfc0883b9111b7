"""Tests for dashboard refresh failure recovery and the CLI."""

from datetime import date

import pytest

from mirante.cli import build_parser, main
from mirante.jobs import JOBS
from mirante.plans.dashboard import refresh, sql
from tests.builders import published
from tests.compare import assert_matches_sql

RUN_DATE = date(2024, 7, 31)


def list_files_by_output(output_dir):
    return {
        output.name: sorted(output.glob("*.csv"))
        for output in output_dir.iterdir()
        if output.name != "rejected"
    }


def test_restart_refreshes_only_incomplete_outputs(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_publish = refresh.revenue_by_municipality

    def publish_then_fail(*args):
        original_publish(*args)
        raise OSError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped for the test"
    ):
        patch.setattr(refresh, "revenue_by_municipality", publish_then_fail)
        refresh.dashboard_refresh(spark, awkward_dir, str(tmp_path), RUN_DATE)
    after_failure = list_files_by_output(tmp_path)
    assert set(after_failure) == {
        "provider_registry",
        "revenue_by_activity",
        "revenue_by_municipality",
    }

    counts_df = refresh.dashboard_refresh(spark, awkward_dir, str(tmp_path), RUN_DATE)
    assert_matches_sql(counts_df, sql.DASHBOARD_REFRESH, awkward_dir)
    after_restart = list_files_by_output(tmp_path)
    assert {
        name for name in after_failure if after_failure[name] != after_restart[name]
    } == {"revenue_by_municipality"}

    refresh.dashboard_refresh(spark, awkward_dir, str(tmp_path), RUN_DATE)
    assert list_files_by_output(tmp_path) == after_restart


def test_new_run_date_removes_previous_refresh_marker(spark, awkward_dir, tmp_path):
    for day in (1, 2):
        next(
            refresh.refresh_stale_outputs(
                spark, awkward_dir, str(tmp_path), date(2024, 8, day)
            )
        )
    assert [marker.name for marker in tmp_path.glob("*/_REFRESHED_*")] == [
        "_REFRESHED_2024-08-02"
    ]


def test_every_job_has_cli_help(capsys):
    parser = build_parser()
    assert all(name in parser.format_help() for name in JOBS)
    for name in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--result" in capsys.readouterr().out


def test_cli_option_types_are_inferred_from_job():
    parser = build_parser()
    assert (
        parser.parse_args(["provider_registry", "--data-dir", "x"]).run_date
        == date.today()
    )
    assert parser.parse_args(
        ["workbook_cells", "--data-dir", "x", "--sheets", "1", "CNAE"]
    ).sheets == [1, "CNAE"]


def test_cli_runs_job_and_writes_result(spark, awkward_dir, tmp_path):
    options = f"--output-dir {tmp_path} --variables 11624 --result {tmp_path}/result --result-format csv"
    main(["services_index", "--data-dir", awkward_dir, *options.split()])
    assert {record["variavel_codigo"] for record in published(tmp_path / "result")} == {
        "11624"
    }
    assert len(published(tmp_path / "services_index")) == len(
        published(tmp_path / "result")
    )
