"""Tests for how often a release scans its file listing and decoded rows. Inputs and corruption are synthetic."""

import json
from collections import Counter
from datetime import date
from mirante.plans.services import index
from mirante.sinks import seals
from mirante.sinks.publish import sink_delimited
from mirante.sinks.releases import ReleaseDraft
from mirante.workspace import materialize
from tests.builders import answer, write_daily_deliveries, published, with_read_counter

RUN_DATE = date(2024, 7, 31)


def test_table_and_rejection_report_share_one_scan_for_malformed_responses(
    spark, tmp_path, monkeypatch
):
    responses = {
        "survey/t8694_n3_a.json": answer({}, {}, {"value": None}),
        "survey/t8694_n3_b.json": "Consulta recusada",
    }
    rows_read = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        index,
        "materialize",
        lambda df, label: with_read_counter(materialize(df, label), rows_read),
    )
    index.services_index_from_files(
        spark, write_daily_deliveries(tmp_path, responses), str(tmp_path)
    )

    assert sorted(
        record["Valor"] for record in published(tmp_path / "services_index")
    ) == ["", "1.5", "1.5"]
    assert [
        record["response_id"]
        for record in published(tmp_path / "rejected" / "services_index")
    ] == ["2"]
    assert rows_read.value == 2 * 4


def publish_test_release(spark, destinations: list[str], **tables) -> None:
    draft = ReleaseDraft(spark, destinations, RUN_DATE)
    for table, df in tables.items():
        draft.add(table, lambda root: sink_delimited(df, f"{root}/{table}"))
    draft.publish(list(tables))


def test_source_is_not_rehashed_when_new_replica_is_valid(spark, tmp_path, monkeypatch):
    hash_counts = Counter()
    original_file_digests = seals.file_digests

    def spy_file_digests(tree):
        hash_counts[tree.root.split("/")[-3]] += tree.part("a", ".csv").listing.count()
        return original_file_digests(tree)

    monkeypatch.setattr(seals, "file_digests", spy_file_digests)
    publish_test_release(
        spark, [f"{tmp_path}/own", f"{tmp_path}/mirror"], a=spark.range(3).coalesce(1)
    )
    assert hash_counts == {"own": 1, "mirror": 1}
