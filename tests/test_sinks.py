from collections import Counter
from datetime import date
from decimal import Decimal
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error, udf

from mirante import folders, workspace
from mirante.sinks.publish import read_published, write_dated_snapshot, sink_delimited
from mirante.sinks.stored import AppendTable, MergedTable
from tests.builders import BOM, frame, published, to_row_multiset

SCHEMA = "key string, total bigint"


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("total").alias("total"))


def failing(rows):
    return rows.withColumn("total", raise_error("stopped for the test").cast("bigint"))


def test_delimited_output_round_trips_exactly(spark, tmp_path):
    texts = [
        " a ",
        'say "x";',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "c:\\",
        '\\"',
        '"',
        '""',
        "#1",
        "007",
        "NA",
        None,
    ]
    texts.append("é" * 50_000)
    rows = [(text, text, Decimal("12345678901.50")) for text in texts]
    schema = "first string, middle string, amount decimal(18,2)"
    sink_delimited(spark.range(50), str(tmp_path))
    sink_delimited(frame(spark, schema, rows).coalesce(1), str(tmp_path))

    assert to_row_multiset(read_published(spark, str(tmp_path), schema)) == Counter(
        rows
    )
    csv_rows = [tuple(record.values()) for record in published(tmp_path)]
    assert csv_rows == [(text or "", text or "", "12345678901.50") for text in texts]


def test_every_part_file_starts_with_bom_and_display_headers(spark, tmp_path):
    df = spark.range(0, 4, 1, 2).selectExpr("id", "id AS copy", "id AS hidden")
    sink_delimited(df, str(tmp_path), {"copy": "Salário", "id": "SALÁRIO"}, bom=True)
    headers = [
        part_file.read_text("utf-8").splitlines()[0]
        for part_file in tmp_path.glob("*.csv")
    ]
    assert headers == [f"{BOM}Salário;SALÁRIO (2)"] * 2


def test_sink_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            sink_delimited(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_snapshot_replicas_on_same_volume_are_hard_linked(spark, tmp_path):
    destinations = [f"{tmp_path}/here", f"{tmp_path}/there"]
    run_date = date(2024, 7, 1)
    write_dated_snapshot(spark.range(0, 4, 1, 2), destinations, run_date)
    assert list(
        Counter(
            part_file.stat().st_ino for part_file in tmp_path.glob("*/*/*.csv")
        ).values()
    ) == [2, 2]

    write_dated_snapshot(spark.range(1), destinations[:1], run_date)
    assert [
        len(published(tmp_path / name / "run_date=2024-07-01"))
        for name in ("here", "there")
    ] == [1, 4]


def test_rerun_overwrites_only_its_date_partition_even_when_empty(spark, tmp_path):
    destinations = [tmp_path / "here", tmp_path / "there"]
    for day, row_count in [(1, 2), (2, 3), (2, 0)]:
        write_dated_snapshot(
            spark.range(row_count), list(map(str, destinations)), date(2024, 7, day)
        )
    for destination in destinations:
        assert [
            len(published(destination / f"run_date=2024-07-0{day}")) for day in (1, 2)
        ] == [2, 0]


def test_snapshot_is_computed_once_for_all_destinations(spark, tmp_path):
    rows_computed = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda value: rows_computed.add(1) or value, "bigint")
    destinations = [tmp_path / name for name in ("a b", "é+%", "c")]
    df = spark.range(10).select(counting_udf("id").alias("n"))
    write_dated_snapshot(df, list(map(str, destinations)), date(2024, 7, 1))
    assert rows_computed.value == 10
    for destination in destinations:
        assert published(destination / "run_date=2024-07-01") == [
            {"n": str(n)} for n in range(10)
        ]


@pytest.mark.parametrize("dated", [False, True])
def test_failed_rerun_preserves_previous_output(spark, tmp_path, dated):
    def write(rows):
        (
            write_dated_snapshot(rows, [str(tmp_path)], date(2024, 7, 1))
            if dated
            else sink_delimited(rows, str(tmp_path))
        )

    df = frame(spark, SCHEMA, [("a", 1)]).repartition(1)
    write(df)
    with pytest.raises(Exception, match="stopped for the test"):
        write(failing(df))
    assert published(tmp_path / "run_date=2024-07-01" if dated else tmp_path) == [
        {"key": "a", "total": "1"}
    ]


def test_append_is_idempotent_and_uncommitted_batches_are_ignored(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert table.read().isEmpty()
    table.append(1, frame(spark, SCHEMA, [("a", 1)]))
    table.append(1, frame(spark, SCHEMA, [("a", 99)]))
    table.append(2, frame(spark, SCHEMA, [("b", 99)]))
    (tmp_path / "batch=2" / "_SUCCESS").unlink()
    assert to_row_multiset(table.read()) == Counter([("a", 1, "1")])

    table.append(2, frame(spark, SCHEMA, [("b", 2)]))
    assert to_row_multiset(table.read()) == Counter([("a", 1, "1"), ("b", 2, "2")])


def test_merge_is_atomic_and_idempotent(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.merge(1, frame(spark, SCHEMA, [("a", 1), (None, 1)]), add_up)
    second_batch_df = frame(spark, SCHEMA, [("b", 2), (None, 2)])
    with pytest.raises(Exception, match="stopped for the test"):
        table.merge(2, second_batch_df, failing)
    assert to_row_multiset(table.read()) == Counter([("a", 1), (None, 1)])

    for _ in range(2):
        MergedTable(spark, str(tmp_path), SCHEMA, ["key"]).merge(
            2, second_batch_df, add_up
        )
    assert to_row_multiset(table.read()) == Counter([("a", 1), ("b", 2), (None, 3)])


def test_upsert_rewrites_only_files_with_matching_keys(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), SCHEMA, ["key"])
    for batch_id, rows in enumerate(
        [[("a", 1)], [(None, 1), (None, 2), ("b", 1)], [(None, 5)]]
    ):
        table.upsert(batch_id, frame(spark, SCHEMA, rows))

    assert to_row_multiset(table.read()) == Counter([("a", 1), ("b", 1), (None, 5)])
    assert table.unused_files() and all(
        "/data/2-" in path for path in table.unused_files()
    )
    table.upsert(3, frame(spark, SCHEMA, [("c", 1)]))
    assert table.unused_files() == []


def test_cleanup_removes_only_paths_created_by_current_run(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path / "notes.txt", tmp_path):
        folders.remove_if_owned(spark, str(path))
    assert (tmp_path / "notes.txt").exists()

    materialized_df = workspace.materialize(spark.range(3), "numbers")
    workspace.release_materialized(materialized_df)
    assert not folders.exists(spark, materialized_df.inputFiles()[0])


def test_version_file_is_never_overwritten(spark, tmp_path):
    folders.create_text_file(spark, f"{tmp_path}/version", "first")
    with pytest.raises(FileExistsError):
        folders.create_text_file(spark, f"{tmp_path}/version", "second")
    assert folders.read_text(spark, f"{tmp_path}/version") == "first"


def test_intermediate_results_are_written_to_shared_workspace(spark):
    root = folders.qualify_path(
        spark, workspace.get_workspace_root(spark)
    ).removeprefix("file:")
    materialized_df = workspace.materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    assert all(
        file.startswith(f"file://{root}/") for file in materialized_df.inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_workspace_root(cluster_session)
