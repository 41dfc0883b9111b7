from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from mirante.llm import tallies
from mirante.llm.jaccard import _iter_set_chunks


@pytest.mark.parametrize(
    ("members", "documents"), [(200, 7), (10**6, 1), (10**6, 1000)]
)
def test_shared_counts_match_reference_for_any_batch_size(
    spark, monkeypatch, members, documents
):
    monkeypatch.setattr(tallies, "PARCEL_MEMBERS", members)
    monkeypatch.setattr(tallies, "PARCEL_DOCUMENTS", documents)
    monkeypatch.setattr(tallies, "BUCKET_MEMBERS", 100)
    rng = Random(1)
    pool = [rng.getrandbits(64) - 2**63 for _ in range(900)]
    sets = {
        doc_id: {*rng.sample(pool, doc_id % 9), *pool[: doc_id % 3 * 4]}
        for doc_id in range(-90, 90)
    }
    postings = {
        member: frozenset(doc_id for doc_id in sets if member in sets[doc_id])
        for member in pool
    }
    shared = {
        doc_id: Counter(postings[m] for m in doc_members if len(postings[m]) > 1)
        for doc_id, doc_members in sets.items()
    }
    rows = [(doc_id, sorted(doc_members)) for doc_id, doc_members in sets.items()]
    df = spark.createDataFrame(rows, "doc_id bigint, members array<bigint>")

    counts = tallies.count_shared_members(df, _iter_set_chunks, 1500).collect()
    assert sorted(map(tuple, counts)) == [
        (doc_id, len(doc_members), shared[doc_id].total())
        for doc_id, doc_members in sets.items()
    ]

    passages = tallies.find_shared_passages(df, _iter_set_chunks, 1500).collect()
    doc_ids_by_passage = defaultdict(frozenset)
    for row in passages:
        doc_ids_by_passage[row.passage] |= {row.doc_id}
    frequencies = [
        len(doc_ids_by_passage[passage]) for passage in sorted(doc_ids_by_passage)
    ]
    assert frequencies == sorted(frequencies)
    for doc_id in sets:
        doc_passages = sorted(
            (row.passage, row.rest) for row in passages if row.doc_id == doc_id
        )
        lengths = -np.diff([remaining for _, remaining in doc_passages], append=0)
        assert (
            dict(
                zip(
                    (doc_ids_by_passage[passage] for passage, _ in doc_passages),
                    lengths,
                )
            )
            == shared[doc_id]
        )
