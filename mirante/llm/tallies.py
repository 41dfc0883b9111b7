"""Counts how many members of each document's set occur in other documents, without shuffling a row per member.

Each task sorts the members of a group of documents into a postings block (``parcel``) and shuffles one row per bucket,
holding that bucket's slice of the block. Members are deduplicated within a block, so frequent members do not cause
bucket skew. The buckets' responses are then combined with the block's metadata (``roster``), which lists its documents.

Members are 64-bit hashes, and a bucket sees only some of their bits. Collisions can therefore cause false positives,
for about one in a thousand members, but there are no false negatives.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from mirante.llm.arrays import (
    differs_from_previous,
    mix,
    counts_to_offsets,
    sum_segments,
)
from mirante.llm.tables import compute_bucket_count, group_by_bucket
from mirante.llm.texts import TextBatch
from mirante.operators.tasks import register_pickle_by_value

PARCEL_MEMBERS = 2**20
BUCKET_MEMBERS = 2**21

# A document's index within its block is packed into the low 16 bits of its member hashes.
PARCEL_DOCUMENTS = 2**16

# Yields the sets of a batch in chunks of (document ids, set sizes, concatenated unsigned member hashes).
SetExtractor = Callable[
    [pa.RecordBatch], Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]
]


class PostingsBlock(NamedTuple):
    """Sorted distinct ``keys``, their document ``counts``, and their postings as indices (``places``) into ``ids``."""

    ids: np.ndarray
    sizes: np.ndarray
    keys: np.ndarray
    counts: np.ndarray
    places: np.ndarray


def _build_postings_blocks(
    ids: np.ndarray, sizes: np.ndarray, members: np.ndarray
) -> Iterator[PostingsBlock]:
    offsets = counts_to_offsets(sizes)
    for start in range(0, len(ids), PARCEL_DOCUMENTS):
        end = min(start + PARCEL_DOCUMENTS, len(ids))
        doc_indices = np.repeat(
            np.arange(end - start, dtype=np.uint16), sizes[start:end]
        )
        postings = np.sort(
            members[offsets[start] : offsets[end]] >> 16 << 16 | doc_indices
        )
        run_starts = np.flatnonzero(differs_from_previous(keys := postings >> 16))
        counts = np.diff(run_starts, append=len(keys))
        yield PostingsBlock(
            ids[start:end],
            sizes[start:end],
            keys[run_starts],
            counts,
            postings.astype(np.uint16),
        )


def _iter_postings_blocks(
    extract_sets: SetExtractor, batches: Iterator[pa.RecordBatch]
) -> Iterator[PostingsBlock]:
    buffer, buffer_size = [], 0
    for ids, sizes, members in (
        chunk for batch in batches for chunk in extract_sets(batch)
    ):
        buffer.append((ids, sizes, members))
        if (buffer_size := buffer_size + len(ids) + len(members)) >= PARCEL_MEMBERS:
            yield from _build_postings_blocks(*map(np.concatenate, zip(*buffer)))
            buffer, buffer_size = [], 0
    if buffer:
        yield from _build_postings_blocks(*map(np.concatenate, zip(*buffer)))


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return (
        TextBatch(values.tobytes(), offsets * values.itemsize)
        .to_arrow()
        .cast(pa.binary())
    )


def _from_binary_array(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column built by ``_to_binary_array`` back into its values and offsets."""
    rows = column.to_numpy().tolist()
    return (
        np.frombuffer(b"".join(rows), dtype),
        counts_to_offsets(list(map(len, rows))) // np.dtype(dtype).itemsize,
    )


def _split_by_bucket(
    parcel: PostingsBlock,
    num_buckets: int,
    roster: bytes,
    columns: dict[str, np.ndarray],
) -> pa.RecordBatch:
    """Split the per-key ``columns`` into one row per bucket, followed by a row with the block metadata."""
    bucket_ids = (parcel.keys >> 16) * np.uint64(num_buckets) >> 32
    starts = np.flatnonzero(differs_from_previous(bucket_ids))
    metadata_bucket = mix(parcel.ids[:1].view(np.uint64)) % num_buckets
    header_columns = {
        "bucket": np.concatenate([bucket_ids[starts], metadata_bucket]).astype(
            np.int32
        ),
        "parcel": np.full(len(starts) + 1, parcel.ids[0]),
        "roster": pa.array([b""] * len(starts) + [roster]),
    }
    offsets = np.append(starts, [len(bucket_ids)] * 2)
    return pa.record_batch(
        header_columns
        | {name: _to_binary_array(values, offsets) for name, values in columns.items()}
    )


def _query_buckets(
    rows: DataFrame,
    extract_sets: SetExtractor,
    expected_members: float,
    build_request: Callable[[PostingsBlock], tuple],
    build_response: Callable[[pa.Table], pa.Array],
    *request_columns: str,
) -> GroupedData:
    """Return each ``bucket``'s response (``answer``) and the block metadata (``roster``), grouped by block.

    ``build_request`` returns a block's metadata, followed by one array for each name in ``request_columns``.
    """
    register_pickle_by_value(__package__)
    num_buckets = compute_bucket_count(
        rows.sparkSession, expected_members, BUCKET_MEMBERS
    )
    key_schema = "bucket int, parcel bigint"

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_postings_blocks(extract_sets, batches):
            metadata, *columns = build_request(block)
            yield _split_by_bucket(
                block,
                num_buckets,
                metadata,
                dict(zip(request_columns, columns, strict=True)),
            )

    def process_bucket(requests: pa.Table) -> pa.Table:
        return requests.drop_columns(list(request_columns)).append_column(
            "answer", build_response(requests)
        )

    # Sort so that a retried task builds the same blocks.
    sorted_df = rows.sortWithinPartitions("doc_id")
    requests_df = sorted_df.mapInArrow(
        emit_requests,
        ", ".join(
            [key_schema, *(f"{name} binary" for name in ("roster", *request_columns))]
        ),
    )
    return (
        group_by_bucket(requests_df)
        .applyInArrow(process_bucket, f"{key_schema}, roster binary, answer binary")
        .groupBy("parcel")
    )


def _sort_and_mark_runs(tails: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the argsort of 32-bit values and a mask, in sorted order, of where each run of equal values starts."""
    packed = np.sort(
        tails.astype(np.uint64) << 32 | np.arange(len(tails), dtype=np.uint32)
    )
    return packed.astype(np.uint32), differs_from_previous(packed >> 32)


def count_shared_members(
    rows: DataFrame, extract_sets: SetExtractor, expected_members: float
) -> DataFrame:
    """Return each ``doc_id`` with its set ``size`` and an upper bound on the members ``shared`` with other documents.

    Ids must be unique. ``expected_members`` is an estimate of the sum of the set sizes.
    """

    def build_request(parcel: PostingsBlock) -> tuple:
        """Count members shared within the block locally, and flag them in the lowest bit of their truncated hash."""
        is_repeated = parcel.counts > 1
        local_counts = np.bincount(
            parcel.places[np.repeat(is_repeated, parcel.counts)],
            minlength=len(parcel.ids),
        )
        metadata = np.concatenate([parcel.ids, parcel.sizes, local_counts]).tobytes()
        return (
            metadata,
            parcel.keys.astype(np.uint32) << 1 | is_repeated,
            parcel.places[counts_to_offsets(parcel.counts)[:-1]],
        )

    def build_response(requests: pa.Table) -> pa.Array:
        (hashes, offsets), (doc_indices, _) = _from_binary_array(
            requests["tails"], np.uint32
        ), _from_binary_array(requests["places"], np.uint16)
        (order, is_run_start), is_shared = _sort_and_mark_runs(hashes >> 1), np.zeros(
            len(hashes), bool
        )
        is_shared[order[~is_run_start]] = is_shared[order[:-1][~is_run_start[1:]]] = (
            True
        )
        is_shared &= hashes & 1 == 0
        return _to_binary_array(
            doc_indices[is_shared], counts_to_offsets(sum_segments(is_shared, offsets))
        )

    def merge_responses(responses: pa.Table) -> pa.Table:
        ids, sizes, local_counts = _from_binary_array(responses["roster"], np.int64)[
            0
        ].reshape(3, -1)
        cross_block_counts = np.bincount(
            _from_binary_array(responses["answer"], np.uint16)[0], minlength=len(ids)
        )
        return pa.table(
            {"doc_id": ids, "size": sizes, "shared": local_counts + cross_block_counts}
        )

    responses_by_block = _query_buckets(
        rows,
        extract_sets,
        expected_members,
        build_request,
        build_response,
        "tails",
        "places",
    )
    return responses_by_block.applyInArrow(
        merge_responses, "doc_id bigint, size bigint, shared bigint"
    )


def find_shared_passages(
    rows: DataFrame, extract_sets: SetExtractor, expected_members: float
) -> DataFrame:
    """Return one row per ``doc_id`` and ``passage``, a group of its members that occur in the same other documents.

    A member has the same passage id in every document, and passage ids increase with document frequency. ``rest`` is
    how many of the set's ``size`` members are in this passage or a later one. Arguments are as for
    ``count_shared_members``.
    """

    def build_request(parcel: PostingsBlock) -> tuple:
        doc_hashes = mix(parcel.ids.view(np.uint64)).astype(np.uint32)
        counts = parcel.counts.astype(np.uint32)
        fingerprints = np.bitwise_xor.reduceat(
            doc_hashes[parcel.places], counts_to_offsets(counts)[:-1]
        )
        metadata = (
            np.array([len(parcel.ids)], np.int64),
            parcel.ids,
            parcel.sizes,
            counts,
            parcel.places,
        )
        return (
            b"".join(part.tobytes() for part in metadata),
            parcel.keys.astype(np.uint32),
            counts,
            fingerprints,
        )

    def build_response(requests: pa.Table) -> pa.Array:
        """Assign a passage id to each member, or 0 if it occurs in only one document."""
        hashes, offsets = _from_binary_array(requests["tails"], np.uint32)
        order, is_run_start = _sort_and_mark_runs(hashes)
        counts, fingerprints = (
            _from_binary_array(requests[name], np.uint32)[0][order]
            for name in ("counts", "holders")
        )
        run_starts = np.flatnonzero(is_run_start)
        passages = np.empty(len(hashes), np.int64)
        doc_frequency = np.add.reduceat(counts, run_starts, dtype=np.int64)
        run_passages = np.where(
            doc_frequency > 1,
            doc_frequency << 32 | np.bitwise_xor.reduceat(fingerprints, run_starts),
            0,
        )
        passages[order] = run_passages[np.cumsum(is_run_start) - 1]
        return _to_binary_array(passages, offsets)

    def merge_responses(responses: pa.Table) -> pa.Table:
        key_passages, _ = _from_binary_array(
            responses.sort_by("bucket")["answer"], np.int64
        )
        metadata, _ = _from_binary_array(responses["roster"], np.uint8)
        section_lengths = [
            8,
            16 * metadata[:8].view(np.int64)[0],
            4 * len(key_passages),
        ]
        _, documents, counts, doc_indices = np.split(
            metadata, np.cumsum(section_lengths)
        )
        ids, sizes = documents.view(np.int64).reshape(2, -1)

        passages, ranks = np.unique(key_passages, return_inverse=True)
        postings = np.sort(
            doc_indices.view(np.uint16).astype(np.int64) << 32
            | np.repeat(ranks, counts.view(np.uint32))
        )
        run_starts = np.flatnonzero(differs_from_previous(postings))
        doc_index = postings[run_starts] >> 32
        passage = passages[postings[run_starts].astype(np.uint32)]
        remaining = np.cumsum(sizes)[doc_index] - run_starts
        result = pa.table(
            {
                "doc_id": ids[doc_index],
                "size": sizes[doc_index],
                "passage": passage,
                "rest": remaining,
            }
        )
        return result.filter(passage != 0)

    responses_by_block = _query_buckets(
        rows,
        extract_sets,
        expected_members,
        build_request,
        build_response,
        "tails",
        "counts",
        "holders",
    )
    return responses_by_block.applyInArrow(
        merge_responses, "doc_id bigint, size bigint, passage bigint, rest bigint"
    )
