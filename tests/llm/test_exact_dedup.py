from collections import Counter, defaultdict
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import length

from mirante.llm import exact_dedup, jobs, sql
from mirante.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.compare import assert_matches_sql
from tests.llm.corpus import documents

LONG_TEXT = "word " * 300_000
ROWS = [
    (1, "a"),
    (5, "a"),
    (3, "A"),
    (4, "a "),
    (6, None),
    (2, ""),
    (7, LONG_TEXT),
    (8, LONG_TEXT),
    (9, LONG_TEXT + "!"),
]
ROWS += [
    (None, "a"),
    (None, "z"),
    (20, "twice"),
    (20, "twice"),
    *((100 + i, "hot") for i in range(60)),
]


@pytest.fixture
def scattered(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "PARTITIONS_PER_SALT", 2)
    return documents(spark, ROWS).repartition(7)


@pytest.mark.parametrize(
    "digest",
    [exact_dedup.sha256, lambda text: length(text) % 2],
    ids=["sha256", "colliding"],
)
def test_deduplicates_by_content_regardless_of_hash_collisions(scattered, digest):
    actual = Counter(
        map(tuple, find_exact_duplicates(scattered, digest).drop("digest").collect())
    )
    expected = [
        (1, 5, 3, False),
        (5, 5, 3, True),
        (None, 5, 3, False),
        (3, 3, 1, True),
        (4, 4, 1, True),
    ]
    expected += [
        (6, 6, 2, True),
        (2, 6, 2, False),
        (7, 8, 2, False),
        (8, 8, 2, True),
        (9, 9, 1, True),
    ]
    expected += [(None, None, 1, True), (20, 20, 2, True), (20, 20, 2, False)]
    assert actual == Counter(
        expected + [(100 + i, 159, 60, i == 59) for i in range(60)]
    )

    deduplicated_df = drop_exact_duplicates(scattered, digest)
    assert deduplicated_df.columns == scattered.columns
    expected_texts = {
        5: "a",
        3: "A",
        4: "a ",
        6: None,
        8: LONG_TEXT,
        9: LONG_TEXT + "!",
        None: "z",
        20: "twice",
        159: "hot",
    }
    assert Counter(
        (row.doc_id, row.text, row.digest) for row in deduplicated_df.collect()
    ) == Counter((doc_id, text, "extra") for doc_id, text in expected_texts.items())


def test_duplicate_groups_match_python_reference(spark):
    rng, ids_by_text = Random(1), defaultdict(list)
    rows = [
        (doc_id, "".join(rng.choices("aAé \n", k=rng.randint(0, 3))) or None)
        for doc_id in range(-50, 400)
    ]
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    assert sorted(
        map(
            tuple,
            find_exact_duplicates(documents(spark, rows).repartition(20)).collect(),
        )
    ) == sorted(
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()


def test_plan_uses_partial_aggregation_and_no_python_udfs(scattered):
    plan = (
        drop_exact_duplicates(scattered)._jdf.queryExecution().executedPlan().toString()
    )
    assert plan.count("partial_max_by") == 2
    assert "Python" not in plan and "Arrow" not in plan


def test_job_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        jobs.exact_copy_groups(spark, data_dir), sql.EXACT_COPY_GROUPS, data_dir
    )
