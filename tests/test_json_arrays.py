"""Tests for splitting saved JSON responses across tasks. All responses, including the corrupt ones, are synthetic."""

import json
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from mirante.plans.landing.inventory import survey_folder_check
from mirante.plans.landing.sql import SURVEY_FOLDER_CHECK
from mirante.plans.services.index import (
    Selection,
    publish_index,
    services_index_from_files,
)
from mirante.sources import lines
from mirante.sources.json_arrays import plan_array_splits, read_array_splits
from mirante.sources.responses import scan_saved_responses
from mirante.sources.tree import FileTree
from tests.builders import (
    BOM,
    NOON,
    answer,
    write_daily_deliveries,
    published,
    to_row_multiset,
    write_files,
)
from tests.compare import assert_matches_sql

LONG_RESPONSE = answer(
    *(
        {"month": f"2023{n % 12 + 1:02d}", "value": str(n) if n % 4 else "..."}
        for n in range(60)
    )
)
SAVED_RESPONSES = {
    "survey/t8694_n3_long.json": (BOM + LONG_RESPONSE).encode(),
    "survey/t8694_n3_latin.json": LONG_RESPONSE.replace('"41"', '"é"').encode(
        "latin-1"
    ),
    "survey/t8694_n3_flawed.json": LONG_RESPONSE.replace('"41"', "4 1").encode(),
    "survey/t8694_n3_cut.json": LONG_RESPONSE[:-100].encode(),
    "survey/t8694_n3_twice.json": LONG_RESPONSE.encode() * 2,
    "survey/_old/t8694_n1_short.json": answer(
        {"place": "1"}, territory="Brasil"
    ).encode(),
    "survey/t8694_n3_labels.json": answer().encode(),
    "survey/t8694_n3_none.json": b"[]",
    "survey/t8694_n3_empty.json": b"",
    "survey/t1_n3_other.json": answer({}).encode(),
    "survey/misnamed.json": answer({}).encode(),
}


def generate_json_value(rng: Random, depth: int = 0) -> object:
    def generate_string() -> str:
        return "".join(
            rng.choices('"\\\\,[]{}: \né\N{GRINNING FACE}a', k=rng.randint(0, 6))
        )

    member_indices = range(rng.randint(0, 3) if depth < 3 else 0)
    match rng.randrange(4):
        case 0:
            return [generate_json_value(rng, depth + 1) for _ in member_indices]
        case 1:
            return {
                generate_string(): generate_json_value(rng, depth + 1)
                for _ in member_indices
            }
    return rng.choice([generate_string(), generate_string(), -1.5, None])


def parse_json_array(content: bytes) -> list | None:
    try:
        value = json.loads(content.decode())
    except ValueError:
        return None
    return value if isinstance(value, list) else None


@pytest.mark.parametrize("block_bytes", [1, 7, 64, 2**20])
def test_splits_preserve_elements_and_expose_malformed_files(
    spark, tmp_path, monkeypatch, block_bytes
):
    monkeypatch.setattr(lines, "BLOCK_BYTES", block_bytes)
    rng, files = Random(block_bytes), {}
    for i in range(150):
        elements = [generate_json_value(rng) for _ in range(rng.randint(0, 12))]
        content = json.dumps(
            elements, ensure_ascii=i % 3 == 0, indent=i % 2 or None
        ).encode()
        pos = rng.randrange(len(content))
        replacement = rng.choice([b"", b'"', b"\\", b",", b"][", b"}", b"\xff"])
        files |= {
            f"{i}": content,
            f"{i} changed": content[:pos] + replacement + content[pos + 1 :],
        }
    tree = FileTree(spark, write_files(tmp_path, files), "")
    splits_by_file = defaultdict(list)
    for split in (
        read_array_splits(tree, plan_array_splits(tree))
        .sort("elements_before")
        .collect()
    ):
        splits_by_file[split.file_path].append(
            (split.elements_before, parse_json_array(split.body.encode()))
        )

    for name, content in files.items():
        expected, splits = parse_json_array(content), splits_by_file[name]
        assert splits and (expected is None) == any(
            elements is None for _, elements in splits
        )
        if expected is not None:
            assert [
                element for _, elements in splits for element in elements[1:]
            ] == expected[1:]
            assert all(
                elements == expected[:1] + expected[offset + 1 : offset + len(elements)]
                for offset, elements in splits
            )


def test_splits_span_tasks_and_stay_small_for_truncated_response(
    spark, tmp_path, monkeypatch, configure
):
    monkeypatch.setattr(lines, "BLOCK_BYTES", 300)
    configure({"spark.sql.shuffle.partitions": "4"})
    tree = FileTree(
        spark,
        write_files(tmp_path, {"whole": LONG_RESPONSE, "cut": LONG_RESPONSE[3:]}),
        "",
    )
    splits = (
        read_array_splits(tree, plan_array_splits(tree))
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert len({split.task for split in splits if split.file_path == "whole"}) == 4
    assert max(len(split.body) for split in splits) < len(LONG_RESPONSE) / 10


def test_split_and_whole_file_reads_produce_same_index(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lines, "BLOCK_BYTES", 500)
    landing_dir = write_daily_deliveries(tmp_path, SAVED_RESPONSES)
    responses_df = scan_saved_responses(FileTree(spark, landing_dir, "survey")).where(
        "problem IS NULL"
    )
    expected = to_row_multiset(
        publish_index(responses_df, Selection(), f"{tmp_path}/whole")
    )
    assert len(expected) == 61
    assert (
        to_row_multiset(
            services_index_from_files(spark, landing_dir, f"{tmp_path}/pieces")
        )
        == expected
    )
    for folder in ("whole", "pieces"):
        rejected = published(tmp_path / folder / "rejected" / "services_index")
        assert sorted(record["response_id"] for record in rejected) == [
            "2",
            "3",
            "4",
            "7",
            "8",
        ]


def test_survey_folder_check_reports_file_statistics(
    spark, tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(lines, "BLOCK_BYTES", 500)
    report_df = survey_folder_check(
        spark, write_daily_deliveries(tmp_path, SAVED_RESPONSES)
    )
    assert to_row_multiset(
        report_df.where("is_sound"), "elements", "withheld", "first_month", "last_month"
    ) == Counter(
        [(60, 15, 202301, 202312), (0, 0, None, None)] + [(1, 0, 202401, 202401)] * 2
    )
    input_dir = tables(
        landing_extras=[
            (path, NOON, content) for path, content in SAVED_RESPONSES.items()
        ]
    )
    assert_matches_sql(report_df, SURVEY_FOLDER_CHECK, input_dir)
