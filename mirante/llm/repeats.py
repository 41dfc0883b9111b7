"""Finds duplicate fingerprints in a corpus, shuffling only a few bytes per fingerprint.

Most of a corpus is unique, so deduplication jobs use this as a prefilter. It has no false negatives, and its
false positives (about one fingerprint in two thousand) only cause a little extra work downstream.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from mirante.llm.arrays import to_list_array, differs_from_previous, mix
from mirante.llm.tables import compute_bucket_count, group_by_bucket, total
from mirante.llm.texts import TextBatch, iter_text_slices
from mirante.operators.tasks import register_pickle_by_value

FINGERPRINTS_PER_BUCKET = 2**20
SLICES_PER_SHUFFLE_BLOCK = 16
SHUFFLE_BLOCK_SCHEMA = "bucket int, owners binary, notes binary"


class Fingerprints(NamedTuple):
    """64-bit fingerprint ``values``, split into texts by ``offsets``. ``notes`` holds a numeric payload for each."""

    values: np.ndarray
    notes: np.ndarray
    offsets: np.ndarray


def _get_duplicate_masks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of duplicated values, and all but one occurrence of each."""
    order = np.argsort(values)
    equals_previous = ~differs_from_previous(values[order])
    is_redundant = np.zeros(len(values), bool)
    is_redundant[order[equals_previous]] = True
    is_duplicate = is_redundant.copy()
    is_duplicate[order[:-1][equals_previous[1:]]] = True
    return is_duplicate, is_redundant


def _pack_by_bucket(
    hashes: np.ndarray, buckets: int, **columns: np.ndarray
) -> pa.Table:
    """Partition the columns by the high 32 bits of ``hashes`` and pack one shuffle block per non-empty bucket."""
    bucket_ids = ((hashes >> 32) * np.uint64(buckets) >> 32).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bucket_starts = np.flatnonzero(differs_from_previous(bucket_ids[order]))
    offsets = np.append(bucket_starts, len(order))
    packed_columns = {
        name: TextBatch(column[order].tobytes(), offsets * column.itemsize)
        .to_arrow()
        .cast(pa.binary())
        for name, column in columns.items()
    }
    return pa.table(
        {"bucket": bucket_ids[order[bucket_starts]].astype(np.int32), **packed_columns}
    )


def _unpack_columns(blocks: pa.Table, **dtypes: type) -> list[np.ndarray]:
    return [
        np.frombuffer(b"".join(blocks[name].to_pylist()), dtype)
        for name, dtype in dtypes.items()
    ]


def _bucket_fingerprints(
    fingerprint: Callable[[TextBatch], Fingerprints],
    buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Fingerprint the texts and bucket by the high 32 bits, so that only the low bits (``tails``) are shuffled.

    The lowest bit of a tail flags a known duplicate. The fingerprint's bucket needs only one such occurrence;
    the rest are partitioned by document id hash, so that frequent fingerprints do not cause skew.
    """

    def iter_slice_fingerprints() -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for rows, texts in iter_text_slices(batch["text"]):
                result = fingerprint(texts)
                yield np.repeat(
                    batch["doc_id"][rows].to_numpy(), np.diff(result.offsets)
                ), result.values, result.notes

    for slices in batched(iter_slice_fingerprints(), SLICES_PER_SHUFFLE_BLOCK):
        doc_ids, hashes, payloads = map(np.concatenate, zip(*slices))
        is_duplicate, is_redundant = _get_duplicate_masks(hashes)
        tails = hashes.astype(np.uint32) << 1 | is_duplicate
        hashes[is_redundant] = mix(doc_ids[is_redundant].view(np.uint64))
        yield from _pack_by_bucket(
            hashes, buckets, owners=doc_ids, notes=payloads, tails=tails
        ).to_batches()


def find_duplicate_fingerprints(
    texts: DataFrame,
    fingerprint: Callable[[TextBatch], Fingerprints],
    payload_dtype: type,
    bytes_per_fingerprint: float,
) -> DataFrame:
    """Return each ``doc_id`` that has duplicate fingerprints, with their payloads in ``notes``.

    ``bytes_per_fingerprint`` is the expected text length per fingerprint, used to choose the number of buckets.
    """
    register_pickle_by_value(__package__)
    buckets = compute_bucket_count(
        texts.sparkSession,
        total(texts, "octet_length(text)") / bytes_per_fingerprint,
        FINGERPRINTS_PER_BUCKET,
    )

    def select_duplicates(blocks: pa.Table) -> pa.Table:
        doc_ids, payloads, tails = _unpack_columns(
            blocks, owners=np.int64, notes=payload_dtype, tails=np.uint32
        )
        is_duplicate = _get_duplicate_masks(tails >> 1)[0] | (tails & 1).astype(bool)
        return _pack_by_bucket(
            mix(doc_ids[is_duplicate].view(np.uint64)),
            buckets,
            owners=doc_ids[is_duplicate],
            notes=payloads[is_duplicate],
        )

    def collect_by_doc_id(blocks: pa.Table) -> pa.Table:
        doc_ids, payloads = _unpack_columns(
            blocks, owners=np.int64, notes=payload_dtype
        )
        order = np.argsort(doc_ids)
        doc_starts = np.flatnonzero(differs_from_previous(doc_ids[order]))
        payload_lists = to_list_array(
            payloads[order], np.append(doc_starts, len(order))
        )
        return pa.table({"doc_id": doc_ids[order[doc_starts]], "notes": payload_lists})

    # Sort so that a retried task produces the same shuffle blocks.
    sorted_texts = texts.sortWithinPartitions("doc_id")
    bucketed = sorted_texts.mapInArrow(
        partial(_bucket_fingerprints, fingerprint, buckets),
        f"{SHUFFLE_BLOCK_SCHEMA}, tails binary",
    )
    duplicates = group_by_bucket(bucketed).applyInArrow(
        select_duplicates, SHUFFLE_BLOCK_SCHEMA
    )
    payload_sql_type = from_arrow_type(
        pa.from_numpy_dtype(payload_dtype)
    ).simpleString()
    return group_by_bucket(duplicates).applyInArrow(
        collect_by_doc_id, f"doc_id bigint, notes array<{payload_sql_type}>"
    )
