"""Find candidate duplicates among the 64-bit hashes of a corpus using a pair of Bloom filters.

Each hash sets ``NUM_PROBES`` bits in the *once* filter, and any bit set a second time is also set in the *twice*
filter. Each task builds its own pair. Pairs merge as ``once = once₁ | once₂`` and
``twice = twice₁ | twice₂ | (once₁ & once₂)``, so merge order does not matter and there are no false negatives.

The filters grow with the corpus, so no process holds them in full. They are partitioned into slices, with all bits
of a hash in the same slice, and each task stores and shuffles only the bits it has set. The twice filter is sparse,
so each merged slice is compressed by folding (ORing equal-sized segments together). Only the folded filter is
collected to the driver, and it never exceeds a given size.

Too much folding would saturate the filter and make every hash a candidate. When the filter does not fit, the slices
stay in the tasks that build them and the hashes are shuffled to those tasks to be checked.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, collect_list

from mirante.llm.arrays import to_list_array, mix
from mirante.llm.tables import compute_bucket_count, group_by_bucket, stored
from mirante.llm.texts import broadcast_cached
from mirante.operators.tasks import register_pickle_by_value
from mirante.workspace import release_materialized

NUM_PROBES = 3
BITS_PER_HASH = 16
SLICE_BITS = 2**22

# At this fold factor, the twice filter uses two bits per hash and has a false positive rate of about 2%.
MIN_FOLDS = 8

# At this fold factor, it uses half a bit per hash and has a false positive rate of about 12%.
MAX_FOLDS = 32

# A task flushes its partial filters and starts new ones after adding this many hashes.
TASK_HASHES = 2**19


def _get_bit_positions(hashes: np.ndarray, slices: int, slice_bits: int) -> np.ndarray:
    """Return each hash's bit positions, one row per probe. Folding keeps the low bits of the offset in a slice."""
    mixed_hashes = mix(hashes)
    probes = np.arange(NUM_PROBES, dtype=np.uint64)[:, None]
    bit_offsets = (mixed_hashes + probes * (mixed_hashes >> 32 | 1)) & slice_bits - 1
    return (hashes % slices * slice_bits + bit_offsets).view(np.int64)


class DuplicateBloomFilter(NamedTuple):
    """The folded twice filter, stored as one row of bytes per slice."""

    slices: np.ndarray

    def suspects(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask that is True for every hash added at least twice, plus some false positives."""
        num_slices, slice_bytes = self.slices.shape
        bits = _get_bit_positions(hashes, num_slices, 8 * slice_bytes)
        return (self.slices.reshape(-1)[bits >> 3] >> (bits & 7) & 1).all(axis=0)


def _build_partial_filters(hashes: list[np.ndarray], slices: int) -> pa.RecordBatch:
    once, counts = np.unique(
        _get_bit_positions(np.concatenate(hashes), slices, SLICE_BITS),
        return_counts=True,
    )
    slice_ids = np.unique(once // SLICE_BITS)

    def group_by_slice(bits: np.ndarray) -> pa.ListArray:
        offsets = np.append(np.searchsorted(bits, slice_ids * SLICE_BITS), len(bits))
        return to_list_array((bits % SLICE_BITS).astype(np.int32), offsets)

    return pa.record_batch(
        {
            "bucket": slice_ids,
            "once": group_by_slice(once),
            "twice": group_by_slice(once[counts > 1]),
        }
    )


def _accumulate_hashes(
    hashes_of: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    pass_on: Callable[[list[np.ndarray]], pa.RecordBatch],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer, count = [], 0
    for batch in batches:
        for hashes in hashes_of(batch):
            buffer.append(hashes)
            if (count := count + len(hashes)) >= TASK_HASHES:
                yield pass_on(buffer)
                buffer, count = [], 0
    if count:
        yield pass_on(buffer)


def filter_fits_in_bytes(expected_count: int, max_bytes: int) -> bool:
    """Check whether the twice filter can be folded to ``max_bytes`` with an acceptable false positive rate."""
    return expected_count * BITS_PER_HASH <= 8 * max_bytes * MAX_FOLDS


def build_duplicate_filter(
    rows: DataFrame,
    hashes_of: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    expected_count: int,
    max_bytes: int,
) -> DuplicateBloomFilter:
    """Build a twice filter of at most ``max_bytes`` from the hashes ``hashes_of`` yields for each batch of ``rows``.

    ``expected_count`` sizes the filters. An underestimate, or too few bytes, only raises the false positive rate.
    """
    slices = min(
        max(math.ceil(expected_count * BITS_PER_HASH / SLICE_BITS), 1), max_bytes
    )
    slice_bytes = min(
        SLICE_BITS // 8 // MIN_FOLDS, 1 << (max_bytes // slices).bit_length() - 1
    )

    def merge_slice(
        bucket: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros((2, SLICE_BITS), bool)
        for batch in batches:
            bits, counts = np.unique(batch["once"].flatten(), return_counts=True)
            twice[bits[once[bits] | (counts > 1)]] = twice[
                batch["twice"].flatten().to_numpy()
            ] = True
            once[bits] = True
        folded = np.packbits(
            twice.reshape(-1, 8 * slice_bytes).any(axis=0), bitorder="little"
        )
        yield pa.record_batch(
            {"slice": [bucket[0].as_py()], "folded": [folded.tobytes()]}
        )

    register_pickle_by_value(__package__)
    build_partials = partial(
        _accumulate_hashes, hashes_of, partial(_build_partial_filters, slices=slices)
    )
    partial_filters_df = rows.mapInArrow(
        build_partials, "bucket bigint, once array<int>, twice array<int>"
    )
    merged = np.zeros((slices, slice_bytes), np.uint8)
    for slice_id, folded in (
        group_by_bucket(partial_filters_df)
        .applyInArrow(merge_slice, "slice bigint, folded binary")
        .collect()
    ):
        merged[slice_id] = np.frombuffer(folded, np.uint8)
    return DuplicateBloomFilter(merged)


def bloom_might_contain(number: Column, members: DataFrame, max_bytes: int) -> Column:
    """Test whether ``number`` may be in ``members``, a materialized DataFrame with a single bigint column.

    Each member is added twice, so the twice filter contains them all. The false positive rate is under 1%, but rises
    if the filter has to be folded further to fit in ``max_bytes``.
    """

    def hash_values(values: pa.Array) -> np.ndarray:
        return mix(values.to_numpy().astype(np.uint64))

    def might_contain(values: pa.Array) -> pa.Array:
        return pa.array(get_broadcast_filter().suspects(hash_values(values)))

    bloom_filter = build_duplicate_filter(
        members,
        lambda batch: [hash_values(batch[0])] * 2,
        members.count() * MIN_FOLDS,
        max_bytes,
    )
    get_broadcast_filter = broadcast_cached(members.sparkSession, bloom_filter)
    return arrow_udf(might_contain, "boolean")(number)


def _aggregate_hash_occurrences(pairs: list[np.ndarray]) -> pa.RecordBatch:
    owners, hashes = np.concatenate(pairs).T
    _, first_indices, inverse, counts = np.unique(
        hashes, return_index=True, return_inverse=True, return_counts=True
    )
    is_first = first_indices[inverse] == np.arange(len(hashes))
    return pa.record_batch(
        {
            "owner": owners,
            "hash": hashes,
            "repeated": counts[inverse] > 1,
            "leads": is_first,
        }
    )


def _screen_slice(sightings: pa.Table) -> pa.Table:
    hashes = sightings["hash"].to_numpy()
    is_repeated = sightings["repeated"].to_numpy()
    bits = _get_bit_positions(hashes.view(np.uint64), 1, SLICE_BITS)
    (once, counts), twice = np.unique(bits, return_counts=True), np.zeros(
        SLICE_BITS, bool
    )
    twice[once[counts > 1]] = twice[bits[:, is_repeated]] = True
    return sightings.filter(twice[bits].all(axis=0) & ~is_repeated).select(
        ["owner", "hash"]
    )


def find_candidate_duplicate_hashes(
    rows: DataFrame,
    pairs_of: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    expected_count: int,
) -> DataFrame:
    """Return each ``owner`` with its candidate duplicate ``hashes``, using distributed Bloom filters.

    ``pairs_of`` yields arrays of (owner, hash) rows. The filters are not folded, so the false positive rate stays
    under 1% regardless of the number of hashes. A hash repeated within a task is marked as a candidate locally, and
    only its first occurrence is shuffled to its slice. This prevents very frequent hashes from causing skew.
    """
    register_pickle_by_value(__package__)
    schema = "owner bigint, hash bigint, repeated boolean, leads boolean"
    occurrences_df = stored(
        rows.mapInArrow(
            partial(_accumulate_hashes, pairs_of, _aggregate_hash_occurrences), schema
        ),
        "sightings",
    )
    slices = compute_bucket_count(
        rows.sparkSession, expected_count, SLICE_BITS // BITS_PER_HASH
    )
    first_occurrences_df = occurrences_df.where("leads").selectExpr(
        "owner", "hash", "repeated", f"pmod(hash, {slices}) AS bucket"
    )
    cross_task_candidates_df = group_by_bucket(first_occurrences_df).applyInArrow(
        _screen_slice, "owner bigint, hash bigint"
    )
    candidates_df = cross_task_candidates_df.union(
        occurrences_df.where("repeated").select("owner", "hash")
    )
    hashes_by_owner_df = stored(
        candidates_df.groupBy("owner").agg(collect_list("hash").alias("hashes")),
        "suspected-hashes",
    )
    release_materialized(occurrences_df)
    return hashes_by_owner_df
