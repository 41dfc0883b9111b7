"""Benchmark decontamination using word-level Wu-Manber (1994) multi-pattern matching.

The patterns are the word n-grams (windows) of the benchmark items. The trailing words of the search window, called a
*block*, are looked up in a shift table that gives how far the window can advance without skipping a match. When the
shift is zero, the block's hash selects the candidate patterns, which are verified word by word. Words are first
encoded as exact IDs in the benchmark vocabulary, so hash collisions cannot affect the results.

Documents are searched without shuffling their text. Tasks build an index for each size-bounded part of the benchmark
and write it to shared storage. Each pass over the corpus broadcasts the indexes of a few parts, materializes only the
matches, and releases the broadcast before the next pass.
"""

import math
import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    exists,
    expr,
    lit,
    nvl,
    sha2,
    size,
    struct,
    xxhash64,
)

from mirante.llm.arrays import (
    GOLDEN,
    to_list_array,
    to_struct_array,
    counts_to_offsets,
    concat_ranges,
    find_segment_indices,
)
from mirante.llm.tables import stored, total
from mirante.llm.texts import (
    ALPHANUMERIC_SPLIT_TABLE,
    TextBatch,
    Words,
    map_text_column,
    split_words,
    to_text_batch,
)
from mirante.operators.lookups import lookup
from mirante.operators.tasks import register_pickle_by_value
from mirante.workspace import release_materialized

# Bytes of benchmark text indexed per task, and the number of parts broadcast together. An index is about 16x the size
# of its text for prose, and at most 50x for any input.
PART_BYTES = 4 * 2**20
PARTS_PER_PASS = 4

# Target slightly less than a full part per task, since a task that exceeds the limit produces two parts.
PART_FILL_RATIO = 0.9

# Serialized indexes are stored in chunks of this size, one per row.
PIECE_BYTES = 2**20

# The search is vectorized across lanes, each covering this many words.
LANE_WORDS = 512

BLOCK_WORDS = 3
SEARCH_BYTES = 2 * 2**20
MATCH_RESULTS_TYPE = (
    "array<struct<n_words: bigint, hit_words: array<int>, item_ids: array<string>>>"
)


class PatternTable(NamedTuple):
    """Distinct windows of one length, stored as rows of word IDs and sorted by the hash slot of their last block."""

    windows: np.ndarray
    shifts: np.ndarray
    slot_offsets: np.ndarray
    items: np.ndarray
    item_offsets: np.ndarray


class BenchmarkIndex(NamedTuple):
    vocabulary: pa.Array
    item_ids: pa.Array
    patterns: list[PatternTable]


def _get_block_size(length: int) -> int:
    return min(BLOCK_WORDS, (length + 1) // 2)


def _hash_blocks_to_slots(
    word_ids: np.ndarray, ends: np.ndarray, block_size: int, n_slots: int
) -> np.ndarray:
    """Return the hash table slot of the block ending at each position in ``ends``."""
    hashes = np.zeros(len(ends), np.uint64)
    for offset in range(block_size):
        hashes = (hashes + word_ids[ends - offset].astype(np.uint64)) * GOLDEN
    return ((hashes >> 32) * np.uint64(n_slots) >> 32).astype(np.int64)


def _compile_patterns(windows: np.ndarray, items: np.ndarray) -> PatternTable:
    windows, inverse = np.unique(windows, axis=0, return_inverse=True)
    n_windows, length = windows.shape
    block_size = _get_block_size(length)
    n_slots = max(8 * n_windows, 2**16)
    shifts = np.full(n_slots, length - block_size + 1, np.min_scalar_type(length))
    for block_end in range(block_size - 1, length):
        slots = _hash_blocks_to_slots(
            windows.ravel(),
            np.arange(n_windows) * length + block_end,
            block_size,
            n_slots,
        )
        shifts[slots] = length - 1 - block_end
    order = np.argsort(slots)
    inverse = np.argsort(order)[inverse.ravel()]
    slot_offsets = counts_to_offsets(np.bincount(slots, minlength=n_slots)).astype(
        np.int32
    )
    return PatternTable(
        windows[order],
        shifts,
        slot_offsets,
        items[np.argsort(inverse)],
        counts_to_offsets(np.bincount(inverse)),
    )


def build_benchmark_index(
    items: list[tuple[str | None, bytes]], window: int
) -> BenchmarkIndex:
    """Build a search index from ``(item_id, text)`` pairs.

    Each pattern length gets its own table; otherwise a single short item would reduce every shift.
    """
    words = split_words(
        to_text_batch(text for _, text in items), ALPHANUMERIC_SPLIT_TABLE
    )
    encoded = words.to_arrow().dictionary_encode()
    n_words = np.diff(words.offsets)
    lengths = np.minimum(n_words, window)
    patterns = []
    for length in np.unique(lengths[lengths > 0]).tolist():
        item_indices = np.flatnonzero(lengths == length).astype(np.int32)
        counts = n_words[item_indices] - length + 1
        all_windows = np.lib.stride_tricks.sliding_window_view(
            encoded.indices.to_numpy(), length
        )
        patterns.append(
            _compile_patterns(
                all_windows[concat_ranges(words.offsets[item_indices], counts)],
                np.repeat(item_indices, counts),
            )
        )
    return BenchmarkIndex(
        encoded.dictionary,
        pa.array([item_id for item_id, _ in items], pa.string()),
        patterns,
    )


def find_occurrences(
    word_ids: np.ndarray, offsets: np.ndarray, patterns: PatternTable
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and window index of every match. Matches never cross text boundaries."""
    length = patterns.windows.shape[1]
    n_lanes = -(-np.maximum(np.diff(offsets) - length + 1, 0) // LANE_WORDS)
    ends = concat_ranges(offsets[:-1] + length - 1, n_lanes, LANE_WORDS)
    limits = np.minimum(ends + LANE_WORDS, np.repeat(offsets[1:], n_lanes))
    candidate_ends = [ends[:0]]
    while len(ends):
        shifts = patterns.shifts[
            _hash_blocks_to_slots(
                word_ids, ends, _get_block_size(length), len(patterns.shifts)
            )
        ]
        candidate_ends.append(ends[shifts == 0])
        ends = ends + np.maximum(shifts, 1)
        ends, limits = ends[ends < limits], limits[ends < limits]

    ends = np.concatenate(candidate_ends)
    slots = _hash_blocks_to_slots(
        word_ids, ends, _get_block_size(length), len(patterns.shifts)
    )
    starts = ends - length + 1
    candidates = patterns.slot_offsets[slots]
    limits = patterns.slot_offsets[slots + 1]
    matches = [(starts[:0], candidates[:0])]
    while len(starts):
        is_match = (
            word_ids[starts[:, None] + np.arange(length)]
            == patterns.windows[candidates]
        ).all(axis=1)
        matches.append((starts[is_match], candidates[is_match]))
        pending = ~is_match & (candidates + 1 < limits)
        starts = starts[pending]
        candidates = candidates[pending] + 1
        limits = limits[pending]
    return tuple(map(np.concatenate, zip(*matches)))


def search(index: BenchmarkIndex, words: Words) -> pa.StructArray:
    word_ids = (
        pc.index_in(words.to_arrow(), index.vocabulary)
        .fill_null(len(index.vocabulary))
        .to_numpy()
    )
    is_hit = np.zeros(len(word_ids), bool)
    text_item_pairs = [np.empty(0, np.int64)]
    for patterns in index.patterns:
        starts, windows = find_occurrences(word_ids, words.offsets, patterns)
        for offset in range(patterns.windows.shape[1]):
            is_hit[starts + offset] = True
        text_indices, windows = np.divmod(
            np.unique(find_segment_indices(words.offsets, starts) << 32 | windows),
            2**32,
        )
        counts = patterns.item_offsets[windows + 1] - patterns.item_offsets[windows]
        items = patterns.items[concat_ranges(patterns.item_offsets[windows], counts)]
        text_item_pairs.append(np.repeat(text_indices, counts) << 32 | items)

    hits = np.flatnonzero(is_hit)
    positions = (
        hits - words.offsets[find_segment_indices(words.offsets, hits)]
    ).astype(np.int32)
    text_indices, items = np.divmod(np.unique(np.concatenate(text_item_pairs)), 2**32)
    return to_struct_array(
        n_words=np.diff(words.offsets),
        hit_words=to_list_array(positions, np.searchsorted(hits, words.offsets)),
        item_ids=to_list_array(
            index.item_ids.take(items),
            np.searchsorted(text_indices, np.arange(len(words.offsets))),
        ),
    )


def _split_into_parts(
    items: Iterable[tuple[str | None, bytes]],
) -> Iterator[list[tuple[str | None, bytes]]]:
    """Group items into parts of at most ``PART_BYTES``. An oversized item gets its own part."""
    part, part_size = [], 0
    for item_id, text in items:
        item_size = len(text) + len(item_id or "")
        if part_size and item_size and part_size + item_size > PART_BYTES:
            yield part
            part, part_size = [], 0
        part.append((item_id, text))
        part_size += item_size
    if part:
        yield part


def _build_serialized_indexes(
    window: int, tasks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    items = (item for batch in batches for item in zip(*batch.to_pydict().values()))
    for i, part in enumerate(_split_into_parts(items)):
        part_id = i * tasks + TaskContext.get().partitionId()
        payload = zlib.compress(
            cloudpickle.dumps(build_benchmark_index(part, window)), 1
        )
        for start in range(0, len(payload), PIECE_BYTES):
            yield pa.record_batch(
                {
                    "part": [part_id],
                    "start": [start],
                    "piece": [payload[start : start + PIECE_BYTES]],
                }
            )


def _materialize_indexes(benchmark: DataFrame, window: int) -> DataFrame:
    """Materialize each part's serialized index in chunks. An empty placeholder item guarantees at least one part."""
    register_pickle_by_value(__package__)
    items = benchmark.selectExpr(
        "CAST(item_id AS string) AS item_id", "CAST(text AS binary) AS text"
    )
    placeholder = benchmark.sparkSession.sql("SELECT CAST(NULL AS string), X''")
    items = items.dropna(subset="text").union(placeholder).distinct()
    total_bytes = total(items, "length(text) + coalesce(length(item_id), 0)")
    tasks = (
        1
        if total_bytes <= PART_BYTES
        else math.ceil(total_bytes / (PART_FILL_RATIO * PART_BYTES))
    )
    indexes = items.repartition(tasks).mapInArrow(
        partial(_build_serialized_indexes, window, tasks),
        "part long, start long, piece binary",
    )
    return stored(indexes, "benchmark-tables")


def _broadcast_indexes(indexes: DataFrame, part_ids: Sequence[int]) -> Broadcast:
    chunks = indexes.where(col("part").isin(*part_ids)).toArrow().sort_by("start")
    payloads = [
        b"".join(chunks.filter(pc.field("part") == part_id)["piece"].to_pylist())
        for part_id in part_ids
    ]
    return indexes.sparkSession.sparkContext.broadcast({"packed": payloads})


def _find_benchmark_matches(broadcast: Broadcast) -> Column:
    """Search the ``text`` column with each broadcast index. Each Python worker deserializes the indexes once."""

    def search_batch(texts: TextBatch) -> pa.ListArray:
        if "packed" in broadcast.value:
            broadcast.value["parts"] = [
                cloudpickle.loads(zlib.decompress(payload))
                for payload in broadcast.value.pop("packed")
            ]
        words = split_words(texts, ALPHANUMERIC_SPLIT_TABLE)
        indexes = broadcast.value["parts"]
        matches = pa.concat_arrays([search(index, words) for index in indexes])
        text_order = np.arange(len(matches)).reshape(len(indexes), -1).T.ravel()
        return to_list_array(
            matches.take(text_order), np.arange(texts.count + 1) * len(indexes)
        )

    return map_text_column(col("text"), search_batch, MATCH_RESULTS_TYPE, SEARCH_BYTES)


def _has_hits(matches: Column | str) -> Column:
    return exists(matches, lambda result: size(result["hit_words"]) > 0)


def _row_key() -> Column:
    """Return a join key that determines the row's text. Including the ID avoids skew from heavily duplicated texts."""
    return sha2(
        concat(xxhash64("doc_id").cast("string"), lit(" "), nvl("text", lit(""))), 256
    )


def _search_in_passes(
    documents: DataFrame, benchmark: DataFrame, window: int
) -> tuple[Column, DataFrame | None]:
    """Return the final pass's matches as a column, and a ``(key, found)`` DataFrame of hits from any earlier passes."""
    indexes = _materialize_indexes(benchmark, window)
    prior_hits = []
    part_ids = sorted(
        row.part for row in indexes.where("start = 0").select("part").collect()
    )
    *prior_passes, final_pass = batched(part_ids, PARTS_PER_PASS)
    for pass_part_ids in prior_passes:
        broadcast = _broadcast_indexes(indexes, pass_part_ids)
        hits = documents.select(
            "doc_id", "text", _find_benchmark_matches(broadcast).alias("found")
        ).where(_has_hits("found"))
        prior_hits.append(
            stored(
                hits.select(_row_key().alias("key"), "found").dropDuplicates(["key"]),
                "benchmark-hits",
            )
        )
        broadcast.destroy()
    broadcast = _broadcast_indexes(indexes, final_pass)
    release_materialized(indexes)
    return _find_benchmark_matches(broadcast), (
        reduce(DataFrame.union, prior_hits) if prior_hits else None
    )


def compute_benchmark_overlap(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words`` (zero-based positions) and the matched ``item_ids`` for each row.

    A word is a hit if it falls within a match of ``window`` consecutive words of a benchmark item, or of an entire
    item shorter than that. Words are runs of ASCII letters, digits and non-ASCII characters, and matching ignores
    ASCII case. Null texts have no words. Item IDs are deduplicated and sorted as strings; an item with a null ID
    still produces hits but is not listed.
    """
    matches, prior_hits = _search_in_passes(documents, benchmark, window)
    results = documents.select(
        "doc_id", _row_key().alias("key"), matches.alias("found")
    )
    if prior_hits is not None:
        hits_by_key = (
            prior_hits.groupBy("key")
            .agg(expr("flatten(collect_list(found)) AS before"))
            .hint("merge")
        )
        results = results.join(hits_by_key, "key", "left").withColumn(
            "found", expr("nvl(concat(found, before), found)")
        )
    hit_words = "sort_array(array_distinct(flatten(found.hit_words))) AS hit_words"
    item_ids = (
        "sort_array(array_distinct(array_compact(flatten(found.item_ids)))) AS item_ids"
    )
    return results.selectExpr(
        "doc_id", "found[0].n_words AS n_words", hit_words, item_ids
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop rows that overlap the benchmark, preserving all columns."""
    matches, prior_hits = _search_in_passes(documents, benchmark, window)
    clean = documents.where(~_has_hits(matches))
    if prior_hits is None:
        return clean
    keyed = clean.select(_row_key().alias("key"), struct("*").alias("row"))
    return lookup(keyed, prior_hits.select("key"), "key", "anti").select("row.*")
