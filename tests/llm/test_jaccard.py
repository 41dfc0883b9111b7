from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from mirante.llm import jaccard, jobs, sql
from mirante.llm.jaccard import (
    bitmap_of,
    drop_near_duplicates,
    jaccard_join,
    shingle_sets,
    sorted_intersection_size,
)
from mirante.llm.texts import to_text_batch
from tests.llm.compare import assert_matches_sql
from tests.llm.corpus import documents, edited, generate_text


def shingles(text: str | None, width: int = 5) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(texts: dict, width: int, threshold_percent: int) -> dict:
    shingles_by_id = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    component_by_id = {doc_id: doc_id for doc_id in texts}
    for left_id, right_id in combinations(texts, 2):
        if shingles_by_id[left_id] and 100 * len(
            shingles_by_id[left_id] & shingles_by_id[right_id]
        ) >= threshold_percent * len(
            shingles_by_id[left_id] | shingles_by_id[right_id]
        ):
            min_label, max_label = sorted(
                [component_by_id[left_id], component_by_id[right_id]]
            )
            component_by_id = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in component_by_id.items()
            }
    return {
        doc_id: (len(shingles_by_id[doc_id]), component_by_id[doc_id])
        for doc_id in texts
    }


def generate_adversarial_corpus() -> dict:
    rng = Random(1)
    texts = [
        None,
        "",
        " \n",
        "one two",
        "ONE\ttwo",
        "one two three",
        "É a b c d",
        "é a b c d",
        "ha " * 50,
        "ha " * 9,
    ]
    boilerplate = generate_text(rng, 60)
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(1, 40))}" for _ in range(40)
    ]
    for num_words in (12, 40, 150):
        original = generate_text(rng, num_words)
        texts += [
            edited(rng, original, rng.randint(0, 1 + num_words // 25))
            for _ in range(30)
        ]
    chain_words = generate_text(rng, 400).split()
    texts += [
        " ".join(chain_words[:num_words])
        for num_words in (34, 44, 57, 74, 97, 128, 169, 225)
    ]
    texts += [
        " ".join(chain_words[start : start + 74]) for start in range(200, 320, 10)
    ]
    texts += [long_text := generate_text(rng, 30_000), edited(rng, long_text, 300)]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(("width", "percent"), [(5, 75), (2, 55)])
def test_connected_components_match_brute_force(spark, monkeypatch, width, percent):
    monkeypatch.setattr(jaccard, "BLOCK_MEMBERS", 7)
    texts = generate_adversarial_corpus()
    components_df, edges_df = jaccard_join(documents(spark, texts), width, percent)
    assert {
        doc_id: (size, label) for doc_id, size, label in components_df.collect()
    } == brute_force_clusters(texts, width, percent)
    for left_id, right_id, similarity in edges_df.collect():
        left_shingles = shingles(texts[left_id], width)
        right_shingles = shingles(texts[right_id], width)
        assert (
            similarity
            == len(left_shingles & right_shingles) / len(left_shingles | right_shingles)
            >= percent / 100
        )


def test_large_near_duplicate_cluster_produces_few_edges(spark):
    rng = Random(2)
    original = generate_text(rng, 300)
    components_df, edges_df = jaccard_join(
        documents(spark, {doc_id: edited(rng, original, 2) for doc_id in range(400)})
    )
    assert {row.component_id for row in components_df.collect()} == {0}
    assert edges_df.count() < 10 * 400


def test_identical_shingle_sets_inherit_component_from_representative(
    spark, as_if_large
):
    rng = Random(4)
    original = generate_text(rng, 100)
    unrelated = generate_text(rng, 100)
    texts = {
        1: f"{original} more",
        2: unrelated,
        3: unrelated.replace(" ", "\n"),
        4: generate_text(rng, 100),
    }
    texts |= {doc_id: original + " " * doc_id for doc_id in range(10, 60)}
    components_df, edges_df = jaccard_join(documents(spark, texts).repartition(5))
    assert sorted(
        (row.doc_id, row.component_id) for row in components_df.collect()
    ) == [
        *[(1, 1), (2, 2), (3, 2), (4, 4)],
        *((doc_id, 1) for doc_id in range(10, 60)),
    ]
    assert sorted(sorted(edge[:2]) for edge in edges_df.collect()) == [
        [1, 10],
        [2, 3],
        *([10, doc_id] for doc_id in range(11, 60)),
    ]


def test_handles_null_and_duplicate_ids(spark):
    text = generate_text(Random(3), 30)
    documents_df = documents(
        spark, [(1, text), (1, text), (2, text), (2, ""), (None, text), (3, None)]
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert sorted(str(row.doc_id) for row in deduplicated_df.collect()) == [
        "1",
        "1",
        "3",
        "None",
    ]


def test_retained_documents_are_not_shuffled(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = Random(5)
    original = generate_text(rng, 200)
    deduplicated_df = drop_near_duplicates(
        documents(
            spark,
            {1: original, 2: edited(rng, original, 1), 3: generate_text(rng, 200)},
        )
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 3]
    assert (
        "Exchange hashpartitioning"
        not in deduplicated_df._jdf.queryExecution().executedPlan().toString()
    )


@given(
    st.lists(st.text("abAÉé \n\x0b\x1c\xa0", max_size=30), max_size=6),
    st.integers(1, 5),
)
def test_shingle_set_sizes_match_python_reference(texts, width):
    sizes = np.diff(shingle_sets(width, to_text_batch(texts)).offsets)
    assert sizes.tolist() == [len(shingles(text, width)) for text in texts]


@given(st.lists(st.sets(st.integers(-300, 300), min_size=1), min_size=2, max_size=2))
def test_bitmap_popcount_gives_upper_bound_on_intersection_size(sets):
    left, right = (np.array(sorted(values)) for values in sets)
    left_bitmap, right_bitmap = jaccard._fold_bitmaps(
        [bitmap_of(left), bitmap_of(right)]
    )
    upper_bound = (
        len(left) + len(right) - int(np.bitwise_count(left_bitmap ^ right_bitmap).sum())
    ) // 2
    assert (
        sorted_intersection_size(left, right) == len(sets[0] & sets[1]) <= upper_bound
    )


def test_job_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        jobs.near_copy_groups(spark, data_dir), sql.NEAR_COPY_GROUPS, data_dir
    )
