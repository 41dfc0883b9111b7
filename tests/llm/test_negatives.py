import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from mirante.llm import negatives, sql
from mirante.llm.jobs import hard_negatives
from mirante.llm.negatives import mine_hard_negatives
from mirante.llm.threshold_search import HIGHEST, LOWEST, SortedLists
from tests.builders import to_row_multiset
from tests.llm.compare import assert_matches_sql
from tests.llm.corpus import table


def embeddings(spark, rows, label_type=pa.int32()):
    df = table(
        spark,
        rows,
        vec_id=pa.int64(),
        label=label_type,
        embedding=pa.list_(pa.float64()),
    )
    return df.withColumns(
        {
            name: lit("extra")
            for name in ("vector", "is_anchor", "bucket", "rank", "positives")
        }
    )


def reference_negatives(
    rows, anchor_stride, num_positives=5, num_negatives=5, percent_range=(80, 100)
) -> Counter:
    def clamp_to_bigint(value):
        return min(max(value, LOWEST), HIGHEST)

    vectors = {
        vec_id: (label, [clamp_to_bigint(math.floor(256 * x)) for x in vector])
        for vec_id, label, vector in rows
    }
    expected = Counter()
    for anchor_id, (anchor_label, anchor) in vectors.items():
        if anchor_id % anchor_stride:
            continue
        scores = {
            vec_id: clamp_to_bigint(sum(a * b for a, b in zip(anchor, row[1])))
            for vec_id, row in vectors.items()
        }
        ranked = sorted(vectors, key=lambda vec_id: (-scores[vec_id], vec_id))
        for positive_id in [
            vec_id
            for vec_id in ranked
            if vectors[vec_id][0] == anchor_label and vec_id != anchor_id
        ][:num_positives]:
            low, high = (percent * scores[positive_id] for percent in percent_range)
            candidates = [
                vec_id
                for vec_id in ranked
                if vectors[vec_id][0] != anchor_label
                and low <= 100 * scores[vec_id] <= high
            ]
            for rank, negative_id in enumerate(candidates[:num_negatives], start=1):
                expected[
                    anchor_id,
                    positive_id,
                    rank,
                    negative_id,
                    scores[positive_id],
                    scores[negative_id],
                ] += 1
    return expected


def generate_embedding_rows(seed, count, dimensions, values):
    rng = Random(seed)
    return [
        (vec_id, rng.choice([0, 0, 1, 2]), rng.choices(values, k=dimensions))
        for vec_id in range(-9, count)
    ]


@settings(deadline=None)
@given(
    st.integers(0, 2**32),
    st.integers(0, 300),
    st.integers(1, 5),
    st.sampled_from([1, 3, 50_000, 2**40]),
)
def test_threshold_search_matches_brute_force(seed, size, dimensions, max_abs):
    rng = np.random.default_rng(seed)
    vectors, anchor = (
        rng.integers(-max_abs, max_abs + 1, shape)
        for shape in [(size, dimensions), dimensions]
    )
    scores = [
        min(max(score, LOWEST), HIGHEST)
        for score in vectors.astype(object) @ anchor.astype(object)
    ]
    bounds = [LOWEST, HIGHEST, 0, *scores]
    eligible = rng.random(size) < 0.7
    windows = [
        (LOWEST, HIGHEST),
        *(
            (bounds[low], bounds[high])
            for low, high in rng.integers(0, len(bounds), (4, 2))
        ),
    ]

    result = SortedLists(vectors).search(anchor, windows, 3, eligible)
    for (low, high), rows, values in zip(windows, result.rows, result.scores):
        in_window = [
            (row, score)
            for row, score in enumerate(scores)
            if eligible[row] and low <= score <= high
        ]
        assert (
            list(zip(rows, values))
            == sorted(in_window, key=lambda hit: (-hit[1], hit[0]))[:3]
        )


def test_threshold_search_terminates_early():
    vectors = np.random.default_rng(1).integers(-1000, 1000, (20_000, 3))
    all_eligible = np.ones(20_000, bool)
    index = SortedLists(vectors)
    anchor = np.array([5, -3, 0])
    assert index.search(anchor, [(LOWEST, HIGHEST)], 5, all_eligible).scored < 2000
    assert index.search(anchor, [(9000, HIGHEST)], 5, all_eligible).scored <= 16
    assert index.search(anchor, [(1, 0)], 5, all_eligible).scored == 0


def test_search_continues_when_threshold_equals_kth_score():
    result = SortedLists(np.ones((100, 2), np.int64)).search(
        np.array([1, 1]), [(0, 9)], 2, np.ones(100, bool)
    )
    assert result.rows[0].tolist() == [0, 1]


def test_job_matches_reference_sql(spark, data_dir):
    triplets_df = hard_negatives(spark, data_dir)
    assert triplets_df.count() > 50
    assert_matches_sql(triplets_df, sql.HARD_NEGATIVES, data_dir)


@pytest.mark.parametrize(
    "dimensions, values",
    [(2, [-1 / 256, 0, 1 / 256, 2 / 256]), (12, np.linspace(-1, 1, 99))],
)
def test_triplets_match_reference_with_many_tiles_and_tied_scores(
    spark, monkeypatch, dimensions, values
):
    monkeypatch.setattr(negatives, "SHARD_ROWS", 60)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 15)
    rows = generate_embedding_rows(1, 400, dimensions, list(values))
    expected = reference_negatives(rows, 9)
    assert len(expected) > 300
    assert (
        to_row_multiset(
            mine_hard_negatives(embeddings(spark, rows), col("vec_id") % 9 == 0)
        )
        == expected
    )


def test_supports_custom_counts_score_windows_and_string_labels(spark):
    rows = [
        (vec_id, "abc"[label], vector)
        for vec_id, label, vector in generate_embedding_rows(
            2, 100, 4, [-0.3, 0.1, 0.2, 0.9]
        )
    ]
    triplets_df = mine_hard_negatives(
        embeddings(spark, rows, pa.string()), lit(True), 2, 7, (50, 95)
    )
    assert to_row_multiset(triplets_df) == reference_negatives(rows, 1, 2, 7, (50, 95))


def test_handles_edge_case_rows(spark):
    ragged = [
        (1, 0, [1.0]),
        (2, 0, [1.0, 1.0]),
        (3, 1, [0.9, 0.1, 5.0]),
        (4, 1, []),
        (5, 1, [0.0]),
        (6, 2, [-1, 0.5]),
    ]
    overflowing = [(7, 0, [1e9, 1.0]), (8, 1, [1e300, -1e300]), (9, 0, [1e300])]
    valid = ragged + overflowing
    duplicates = [(1, 0, [1.0]), (2, 0, [0.5, 1.0])]
    invalid = [(None, 1, [1.0]), (10, None, [1.0]), (11, 1, None)]
    invalid += [
        (12 + i, 1, [1.0, x])
        for i, x in enumerate([None, math.nan, math.inf, -math.inf])
    ]
    triplets_df = mine_hard_negatives(
        embeddings(spark, valid + duplicates + invalid), lit(True)
    )
    assert to_row_multiset(triplets_df) == reference_negatives(valid, 1)

    for rows, is_anchor in [
        ([], lit(True)),
        (valid, lit(None).cast("boolean")),
        (ragged[:2], lit(True)),
    ]:
        assert mine_hard_negatives(embeddings(spark, rows), is_anchor).isEmpty()
