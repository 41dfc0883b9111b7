import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from mirante.llm import bloom, line_dedup, sql
from mirante.llm.arrays import mix
from mirante.llm.jobs import repeated_lines
from mirante.llm.line_dedup import remove_repeated_lines, find_duplicate_line_candidates
from tests.builders import to_row_multiset
from tests.llm.compare import assert_matches_sql
from tests.llm.corpus import documents, generate_text

NOTICE = "All rights to this made-up notice are reserved."

parametrize_join_strategy = pytest.mark.parametrize(
    "filter_bytes", [line_dedup.MAX_FILTER_BYTES, 1]
)


def reference_line_dedup(
    texts: dict, least_chars=40, least_documents=5, keep="last"
) -> Counter:
    def normalize_line(line):
        return re.sub(
            "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\v\f\r")
        )

    doc_ids_by_key = defaultdict(set)
    expected = Counter()
    for doc_id, text in texts.items():
        for line in (text or "").split("\n"):
            doc_ids_by_key[normalize_line(line)].add(doc_id)
    retained_doc_by_key = {
        key: (max if keep == "last" else min)(ids)
        for key, ids in doc_ids_by_key.items()
        if len(key) >= least_chars and len(ids) >= least_documents
    }
    for doc_id, text in texts.items():
        lines = (text or "").split("\n")
        keep_mask = [
            retained_doc_by_key.get(normalize_line(line), doc_id) == doc_id
            for line in lines
        ]
        dropped = tuple(index for index, kept in enumerate(keep_mask) if not kept)
        expected[
            doc_id,
            len(lines),
            dropped,
            "\n".join(line for line, kept in zip(lines, keep_mask) if kept),
        ] += 1
    return expected


def run_line_dedup(rows, **options) -> Counter:
    result = remove_repeated_lines(rows, **options).collect()
    return Counter(
        (row.doc_id, row.n_lines, tuple(row.dropped), row.text) for row in result
    )


def generate_corpus(seed: int, size: int = 300) -> dict[int, str]:
    rng = Random(seed)
    line_pool = [generate_text(rng, rng.randint(1, 14)) for _ in range(size // 2)] + [
        "",
        " ",
        "É" * 40,
        "é" * 40,
        "é" * 39,
    ]

    def generate_line():
        text = rng.choice(line_pool) if rng.random() < 0.5 else generate_text(rng, 12)
        text = text.encode().upper().decode() if rng.random() < 0.2 else text
        return (
            rng.choice(["", "", " \t", "\N{NO-BREAK SPACE}"])
            + text
            + rng.choice(["", "", "\r", "\v\f"])
        )

    return {
        doc_id * 7 - 50: "\n".join(generate_line() for _ in range(rng.randint(0, 12)))
        for doc_id in range(size)
    }


def test_job_matches_reference_sql(spark, data_dir):
    assert_matches_sql(repeated_lines(spark, data_dir), sql.REPEATED_LINES, data_dir)


@pytest.mark.parametrize(
    "options", [{}, {"least_chars": 0, "least_documents": 2, "keep": "first"}]
)
def test_line_dedup_matches_reference(spark, options):
    texts = generate_corpus(1)
    expected = reference_line_dedup(texts, **options)
    assert sum(bool(dropped) for _, _, dropped, _ in expected) > 50
    assert run_line_dedup(documents(spark, texts).repartition(5), **options) == expected


@pytest.mark.parametrize("filter_bytes", [1, 64, 128])
def test_saturated_filters_and_many_slices_do_not_affect_result(
    spark, monkeypatch, filter_bytes
):
    monkeypatch.setattr(bloom, "SLICE_BITS", 2**10)
    monkeypatch.setattr(bloom, "TASK_HASHES", 1)
    texts = generate_corpus(2)
    assert run_line_dedup(
        documents(spark, texts).repartition(3), filter_bytes=filter_bytes
    ) == reference_line_dedup(texts)


@parametrize_join_strategy
def test_distinguishes_lines_with_colliding_hashes(spark, monkeypatch, filter_bytes):
    monkeypatch.setattr(
        line_dedup,
        "span_hashes",
        lambda data, starts, ends: np.ones(len(starts), np.uint64),
    )
    texts = generate_corpus(3, 100)
    assert run_line_dedup(
        documents(spark, texts), filter_bytes=filter_bytes
    ) == reference_line_dedup(texts)


def test_merged_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom, "SLICE_BITS", 2**16)

    def iter_hashes(batch):
        yield mix(batch["id"].to_numpy().astype(np.uint64))

    cross_task_duplicates_df = spark.range(500)
    same_task_duplicates_df = spark.range(-500, 0, 1, 1).selectExpr("-(-id div 2) - 1")
    ids_df = (
        spark.range(0, 100_000, 1, 4)
        .union(cross_task_duplicates_df)
        .union(same_task_duplicates_df)
    )
    duplicate_filter = bloom.build_duplicate_filter(ids_df, iter_hashes, 100_000, 2**20)
    assert duplicate_filter.slices.shape == (25, 2**10)
    assert duplicate_filter.suspects(mix(np.r_[-250:-1, 0:500].astype(np.uint64))).all()
    assert (
        duplicate_filter.suspects(mix(np.arange(500, 100_000, dtype=np.uint64))).mean()
        < 0.03
    )
    assert (
        bloom.build_duplicate_filter(ids_df, iter_hashes, 100_000, 1000).slices.nbytes
        <= 1000
    )


def test_id_filter_has_no_false_negatives_and_few_false_positives(spark):
    ids_df = spark.range(-300_000, 300_000)
    filtered_df = ids_df.where(
        bloom.bloom_might_contain(col("id"), ids_df.where("id % 10 = 0"), 2**20)
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id % 10 = 0)", "count_if(id % 10 != 0)"
    ).first()
    assert true_positives == 60_000 and false_positives < 5400


def test_documents_without_confirmed_duplicates_are_not_shuffled(spark, configure):
    texts = {
        doc_id: f"{NOTICE} {doc_id // 2}" if doc_id >= 5 else NOTICE
        for doc_id in range(200)
    }
    result_df = remove_repeated_lines(documents(spark, texts))
    configure({"spark.sql.adaptive.enabled": "false"})
    assert len(result_df.collect()) == 200
    plan_node = result_df._jdf.queryExecution().executedPlan()
    while plan_node.nodeName() != "SortMergeJoin":
        plan_node = plan_node.children().head()
    assert plan_node.longMetric("numOutputRows").value() == 4


def test_sliced_filter_handles_many_hashes_without_hot_key_skew(spark, monkeypatch):
    monkeypatch.setattr(bloom, "SLICE_BITS", 2**16)
    screened_count = spark.sparkContext.accumulator(0)
    original_screen = bloom._screen_slice
    monkeypatch.setattr(
        bloom,
        "_screen_slice",
        lambda entries: screened_count.add(len(entries)) or original_screen(entries),
    )

    def iter_id_hash_pairs(batch):
        hashes = mix(batch["line"].to_numpy().astype(np.uint64))
        yield np.column_stack([batch["id"], hashes.view(np.int64)])

    lines_df = spark.range(0, 90_000, 1, 3).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 89700) AS line"
    )
    candidate_ids = {
        row.owner
        for row in bloom.find_candidate_duplicate_hashes(
            lines_df, iter_id_hash_pairs, 60_000
        ).collect()
    }
    duplicate_ids = {*range(0, 90_000, 3), *range(300), *range(89_700, 90_000)}
    assert duplicate_ids <= candidate_ids and len(candidate_ids - duplicate_ids) < 600
    assert screened_count.value == 60_000 + 3


@parametrize_join_strategy
def test_only_lines_shared_across_documents_are_candidates(spark, filter_bytes):
    rng = Random(4)
    texts = {
        doc_id: "\n".join([generate_text(rng, 20)] * 3) for doc_id in range(200)
    } | {200: NOTICE, 201: f"a\n{NOTICE} "}
    candidates_df = find_duplicate_line_candidates(
        documents(spark, texts), 40, filter_bytes
    ).selectExpr("doc_id", "inline(suspects)")
    key = NOTICE.lower().encode()
    assert sorted(map(tuple, candidates_df.collect())) == [
        (200, key, [0]),
        (201, key, [1]),
    ]


@parametrize_join_strategy
def test_handles_edge_case_rows(spark, filter_bytes):
    long_line = "x" * 2_000_000
    many_lines = f"{NOTICE}\nshort\n" * 50_000
    texts = {
        1: None,
        2: "",
        3: "\n",
        4: NOTICE,
        5: many_lines,
        6: f"{long_line}\n{NOTICE}",
        7: NOTICE,
        8: NOTICE * 2,
    }
    below_threshold_rows = [*texts.items(), (4, NOTICE), (7, ""), (None, NOTICE)]
    assert run_line_dedup(
        documents(spark, below_threshold_rows), filter_bytes=filter_bytes
    ) == reference_line_dedup(texts)

    texts[9] = f"{NOTICE}\n{NOTICE}"
    actual = run_line_dedup(documents(spark, texts), filter_bytes=filter_bytes)
    assert actual == reference_line_dedup(texts)
    assert {
        (1, 1, (), ""),
        (4, 1, (0,), ""),
        (6, 2, (1,), long_line),
        (9, 2, (), texts[9]),
    } <= set(actual)
    assert (
        to_row_multiset(
            remove_repeated_lines(documents(spark, []), filter_bytes=filter_bytes)
        )
        == Counter()
    )
