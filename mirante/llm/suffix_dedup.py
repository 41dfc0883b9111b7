"""Removes repeated passages with a sparse suffix array, built by a distributed merge sort.

A *window* is a substring of ``length`` bytes. Each window has an *anchor* (its minimizer), a position that depends
only on the window's content, so equal windows have the same anchor and about thirty adjacent windows share one. The
suffix at an anchor, together with the bytes preceding it, represents all of those windows, so sorting these suffixes
finds every repeated window exactly.

1. Anchors whose leading bytes, the *core*, are unique in the corpus are filtered out.
2. Each task sorts its suffixes, deduplicates identical ones locally, and emits a front-coded run for each bucket.
   The core is the partition key, so suffixes with the same core are co-located. Fan-out is capped at a few hundred
   runs. If there are more buckets, runs are first shuffled to coarse buckets, where they are merged and split
   again, so that runs stay long regardless of corpus size.
3. Each bucket merges its runs with a loser tree. This yields its part of the suffix array and the longest common
   prefix (LCP) array, from which the repeated windows are derived.

A core that occurs in many different contexts would skew its bucket. Skewed buckets are expanded to one suffix per
window and repartitioned with the whole window as the key.
"""

import math
import zlib
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from mirante.llm.arrays import (
    GOLDEN,
    to_list_array,
    to_struct_array,
    differs_from_previous,
    sliding_uint64_view,
    counts_to_offsets,
    find_segment_indices,
    span_hashes,
)
from mirante.llm.repeats import Fingerprints, find_duplicate_fingerprints
from mirante.llm.suffix_runs import (
    Suffix,
    compute_lcp_array,
    front_code,
    merge_runs,
    read_run,
)
from mirante.llm.tables import (
    compute_bucket_count,
    group_by_bucket,
    deduplicate_by_doc_id,
    get_shuffle_partitions,
    stored,
    total,
)
from mirante.llm.texts import TextBatch, iter_text_slices
from mirante.operators.lookups import lookup
from mirante.workspace import release_materialized

# Number of suffixes a task sorts at a time, and the target bucket size.
RUN_SUFFIXES = 100_000

# Maximum number of runs that each sorted chunk is split into.
FAN_OUT = 256

# A bucket is skewed if it exceeds this multiple of the target size.
BUCKET_OVERLOAD_FACTOR = 3

# Anchors are chosen in blocks small enough for a position to fit in 16 bits.
WINDOWS_PER_BLOCK = 2**16 - 256

SPANS_SCHEMA = pa.schema({"doc_id": pa.int64(), "start": pa.int64(), "end": pa.int64()})
RUNS_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "suffixes": pa.int64(),
        "windows": pa.int64(),
        "heads": pa.binary(),
        "text": pa.binary(),
    }
)
RUNS_OR_SPANS_SCHEMA = pa.unify_schemas([RUNS_SCHEMA, SPANS_SCHEMA])


def _get_core_length(length: int) -> int:
    return length // 3


def choose_anchors(data: bytes, length: int) -> np.ndarray:
    """Return each window's anchor: the leftmost position with the lowest 8-byte hash, among those where a core fits."""
    num_candidates = length - _get_core_length(length) + 1
    kgrams = sliding_uint64_view(data)
    anchors = np.empty(max(len(data) - length + 1, 0), np.int32)
    for block_start in range(0, len(anchors), WINDOWS_PER_BLOCK):
        block_end = min(block_start + WINDOWS_PER_BLOCK, len(anchors))
        keys = (
            kgrams[block_start : block_end + num_candidates - 1] * GOLDEN >> 48
        ).astype(np.uint32) << 16
        keys |= np.arange(len(keys), dtype=np.uint32)
        covered = 1
        while step := min(covered, num_candidates - covered):
            keys = np.minimum(keys[:-step], keys[step:])
            covered = covered + step
        anchors[block_start:block_end] = (keys & 0xFFFF) + block_start
    return anchors


def _fingerprint_anchors(length: int, texts: TextBatch) -> Fingerprints:
    """Hash each anchor's core. The payload packs the anchor's position and its windows' extent in each direction."""
    anchors = choose_anchors(texts.data, length)
    is_group_start = differs_from_previous(anchors)
    is_group_start[texts.offsets[texts.offsets < len(anchors)]] = True
    starts = np.flatnonzero(is_group_start)
    text_indices = find_segment_indices(texts.offsets, starts)
    ends = np.minimum(
        np.append(starts, len(anchors))[1:] - 1 + length,
        texts.offsets[text_indices + 1],
    )
    has_full_window = ends - starts >= length
    starts = starts[has_full_window]
    text_indices = text_indices[has_full_window]
    ends = ends[has_full_window]
    positions = anchors[starts].astype(np.int64)
    payloads = (
        (positions - texts.offsets[text_indices]) << 16
        | (positions - starts) << 8
        | (ends - positions)
    )
    core_hashes = span_hashes(
        texts.data, positions, positions + _get_core_length(length)
    )
    return Fingerprints(core_hashes, payloads, np.searchsorted(starts, texts.offsets))


def _iter_anchor_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[Suffix]:
    for batch in batches:
        for doc_id, content, payloads in zip(
            batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()), batch["notes"]
        ):
            text = content.as_py()
            for payload in payloads.values.to_numpy().tolist():
                pos = payload >> 16
                behind_len = payload >> 8 & 0xFF
                ahead_len = payload & 0xFF
                yield Suffix(
                    text[pos : pos + ahead_len],
                    text[pos - behind_len : pos][::-1],
                    doc_id,
                    pos,
                )


def _iter_window_suffixes(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Suffix]:
    """Expand each suffix in the runs into one suffix per window that it represents."""
    for batch in batches:
        for headers, text in zip(batch["heads"], batch["text"]):
            for _, (ahead, behind, doc_id, position) in read_run(
                headers.as_py(), text.as_py()
            ):
                passage = behind[::-1] + ahead
                for start in range(len(passage) - length + 1):
                    yield Suffix(
                        passage[start : start + length],
                        b"",
                        doc_id,
                        position - len(behind) + start,
                    )


def merge_spans(
    owners: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[np.ndarray]:
    """Merge overlapping or adjacent spans per document (``owners``), returning sorted owners, starts and ends."""
    order = np.lexsort([starts, owners])
    owners = owners[order]
    starts = starts[order]
    ends = ends[order]
    doc_offsets = np.cumsum(differs_from_previous(owners)) << 32
    running_max_end = np.maximum.accumulate(doc_offsets + ends)
    group_starts = np.flatnonzero(
        doc_offsets + starts > np.append(0, running_max_end)[:-1]
    )
    return [
        owners[group_starts],
        starts[group_starts],
        np.maximum.reduceat(ends, group_starts),
    ]


def _split_into_runs(
    sorted_suffixes: Iterable[Suffix], length: int, key_bytes: int, buckets: int
) -> pa.Table:
    suffixes_by_bucket = {}
    for suffix in sorted_suffixes:
        suffixes_by_bucket.setdefault(
            zlib.crc32(suffix.ahead[:key_bytes]) % buckets, []
        ).append(suffix)
    runs = [
        (
            bucket,
            len(run),
            sum(len(s.behind) + len(s.ahead) - length + 1 for s in run),
            *front_code(run),
        )
        for bucket, run in suffixes_by_bucket.items()
    ]
    return pa.table(list(zip(*runs)), schema=RUNS_SCHEMA)


def _build_sorted_runs(
    suffixes: Iterable[Suffix], length: int, key_bytes: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield front-coded runs by bucket, plus the spans of suffixes that duplicate an earlier one in their chunk."""
    for chunk in batched(suffixes, RUN_SUFFIXES):
        distinct, duplicate_spans = [], []
        for (ahead, behind), group in groupby(sorted(chunk), itemgetter(0, 1)):
            distinct.append(next(group))
            duplicate_spans += (
                (doc_id, pos - len(behind), pos + len(ahead))
                for _, _, doc_id, pos in group
            )
        spans = pa.table(
            merge_spans(*np.array(duplicate_spans, np.int64).reshape(-1, 3).T),
            schema=SPANS_SCHEMA,
        )
        runs = _split_into_runs(distinct, length, key_bytes, min(buckets, FAN_OUT))
        yield from pa.concat_tables(
            [runs, spans], promote_options="default"
        ).to_batches()


def _rebucket_runs(
    length: int, key_bytes: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    """Merge each coarse bucket's runs, a bounded number of suffixes at a time, and split them into finer buckets."""
    rows = (
        row
        for batch in batches
        for row in zip(*batch.select(["bucket", "suffixes", "heads", "text"]))
    )
    for _, runs in groupby(rows, itemgetter(0)):
        while True:
            readers, chunk_size = [], 0
            while chunk_size < RUN_SUFFIXES and (run := next(runs, None)):
                _, num_suffixes, headers, text = (value.as_py() for value in run)
                readers.append(read_run(headers, text))
                chunk_size += num_suffixes
            if not readers:
                break
            merged = (suffix for _, suffix in merge_runs(readers))
            yield from _split_into_runs(merged, length, key_bytes, buckets).to_batches()


def _relayed(
    runs: DataFrame, length: int, key_bytes: int, buckets: int
) -> list[DataFrame]:
    """Rebucket the runs in stages until there are at least ``buckets``, returning each stage's materialized output."""
    stages, current_buckets = [], FAN_OUT
    while current_buckets < buckets:
        current_buckets *= min(FAN_OUT, math.ceil(buckets / current_buckets))
        sort_keys = ["bucket", xxhash64("heads")]
        repartitioned = runs.repartitionByRange(
            get_shuffle_partitions(runs.sparkSession), *sort_keys
        ).sortWithinPartitions(*sort_keys)
        runs = stored(
            repartitioned.mapInArrow(
                partial(_rebucket_runs, length, key_bytes, current_buckets), runs.schema
            ),
            "finer-runs",
        )
        stages.append(runs)
    return stages


def _find_repeated_windows(length: int, runs: pa.Table) -> pa.Table:
    """Merge a bucket's runs and return the spans of windows that have an earlier occurrence.

    Two windows that start ``offset`` bytes before their anchors are equal if their suffixes match in the first
    ``length - offset`` bytes and their preceding contexts match in ``offset`` bytes. Each condition corresponds to
    a contiguous range (an LCP interval) in the respective sort order.
    """
    encoded_runs = zip(runs["heads"].to_pylist(), runs["text"].to_pylist())
    lcp_ahead, suffixes = zip(
        *merge_runs([read_run(headers, text) for headers, text in encoded_runs])
    )
    aheads, behinds, doc_ids, positions = zip(*suffixes)
    behind_order = sorted(range(len(behinds)), key=behinds.__getitem__)
    lcp_behind = np.array(
        compute_lcp_array(behinds[index] for index in behind_order), np.uint8
    )
    lcp_ahead = np.array(lcp_ahead, np.uint8)

    rank_ahead = np.lexsort([positions, doc_ids])
    rank_behind = np.argsort(behind_order)[rank_ahead]
    doc_ids = np.array(doc_ids)[rank_ahead]
    positions = np.array(positions)[rank_ahead]
    ahead_lens, behind_lens = (
        np.fromiter(map(len, texts), np.uint8)[rank_ahead]
        for texts in (aheads, behinds)
    )
    starts, ends = positions.copy(), positions.copy()
    for offset in range(int(behind_lens.max()) + 1):
        candidates = np.flatnonzero(
            (behind_lens >= offset) & (ahead_lens >= length - offset)
        )
        interval_ahead = np.cumsum(lcp_ahead < length - offset)[rank_ahead[candidates]]
        interval_behind = np.cumsum(lcp_behind < offset)[rank_behind[candidates]]
        duplicates = np.delete(
            candidates,
            np.unique(interval_ahead << 32 | interval_behind, return_index=True)[1],
        )
        starts[duplicates] = positions[duplicates] - offset
        ends[duplicates] = np.maximum(ends[duplicates], starts[duplicates] + length)
    is_repeated = ends > starts
    return pa.table(
        merge_spans(doc_ids[is_repeated], starts[is_repeated], ends[is_repeated]),
        schema=SPANS_SCHEMA,
    )


def _merged_spans(
    sorted_runs: DataFrame, length: int, key_bytes: int, buckets: int
) -> list[DataFrame]:
    """Return the repeated spans in the runs as a list of DataFrames: one, plus more if any buckets were skewed."""
    runs_and_spans = stored(sorted_runs, "suffix-runs")
    runs = runs_and_spans.where("bucket IS NOT NULL").select(*RUNS_SCHEMA.names)
    stages = _relayed(runs, length, key_bytes, buckets)
    runs = stages[-1] if stages else runs
    bucket_sizes = runs.groupBy("bucket").agg(
        F.sum("suffixes").alias("suffixes"), F.sum("windows").alias("windows")
    )
    skewed_buckets = stored(
        bucket_sizes.where(col("suffixes") > BUCKET_OVERLOAD_FACTOR * RUN_SUFFIXES),
        "crowded-buckets",
    )

    unskewed_runs = group_by_bucket(lookup(runs, skewed_buckets, "bucket", "anti"))
    repeated_spans = unskewed_runs.applyInArrow(
        lambda bucket: _find_repeated_windows(length, bucket),
        from_arrow_schema(SPANS_SCHEMA),
    )
    span_dfs = [
        stored(
            repeated_spans.union(
                runs_and_spans.where("bucket IS NULL").select(*SPANS_SCHEMA.names)
            ),
            "repeated-spans",
        )
    ]
    if num_windows := total(skewed_buckets, "windows"):
        dense_buckets = -(-num_windows // RUN_SUFFIXES)
        skewed_runs = (
            lookup(runs, skewed_buckets, "bucket", "semi")
            .repartition(dense_buckets, "heads")
            .sortWithinPartitions("heads")
        )
        dense_runs = skewed_runs.mapInArrow(
            lambda batches: _build_sorted_runs(
                _iter_window_suffixes(length, batches), length, length, dense_buckets
            ),
            from_arrow_schema(RUNS_OR_SPANS_SCHEMA),
        )
        span_dfs += _merged_spans(dense_runs, length, length, dense_buckets)
    release_materialized(runs_and_spans, skewed_buckets, *stages)
    return span_dfs


def _find_repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """Return possibly overlapping spans that together cover exactly the bytes to remove."""
    duplicates = find_duplicate_fingerprints(
        texts,
        partial(_fingerprint_anchors, length),
        np.int64,
        (length - _get_core_length(length)) / 2,
    )
    anchors = stored(duplicates, "anchors")
    buckets = compute_bucket_count(
        texts.sparkSession, total(anchors, "size(notes)"), RUN_SUFFIXES
    )
    # Sort so that a retried task produces the same runs.
    sorted_runs = (
        texts.join(anchors, "doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(
            lambda batches: _build_sorted_runs(
                _iter_anchor_suffixes(batches),
                length,
                _get_core_length(length),
                buckets,
            ),
            from_arrow_schema(RUNS_OR_SPANS_SCHEMA),
        )
    )
    span_dfs = _merged_spans(sorted_runs, length, _get_core_length(length), buckets)
    release_materialized(anchors)
    return reduce(DataFrame.union, span_dfs)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"]):
            spans = batch["spans"][rows]
            text_indices = np.repeat(
                np.arange(texts.count), spans.value_lengths().fill_null(0).to_numpy()
            )
            text_indices, starts, ends = merge_spans(
                text_indices, *(field.to_numpy() for field in spans.flatten().flatten())
            )
            span_offsets = np.searchsorted(text_indices, np.arange(texts.count + 1))
            text_starts = texts.offsets[text_indices]
            retained_ranges = zip(
                [0, *(ends + text_starts).tolist()],
                [*(starts + text_starts).tolist(), None],
            )
            retained_bytes = b"".join(
                texts.data[start:end] for start, end in retained_ranges
            )
            columns = {
                "doc_id": batch["doc_id"][rows],
                "n_bytes": np.diff(texts.offsets),
                "spans": to_list_array(
                    to_struct_array(start=starts, end=ends), span_offsets
                ),
                "kept": TextBatch(
                    retained_bytes,
                    texts.offsets - counts_to_offsets(ends - starts)[span_offsets],
                )
                .to_arrow()
                .cast(pa.binary()),
            }
            yield pa.record_batch(columns)


def remove_repeated_passages(documents: DataFrame, length: int = 100) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that has an earlier occurrence in the corpus.

    An occurrence is earlier if it is in a document with a smaller id, or starts at a smaller offset in the same
    document, even if the two overlap. The result has ``doc_id``, ``n_bytes``, the removed ``spans`` (``start`` and
    ``end`` byte offsets, sorted, never overlapping or adjacent), and the remaining bytes as ``kept``. That column
    is binary because a span boundary may fall inside a multi-byte character.

    Null text is treated as empty. Rows with a null id are dropped, and rows with the same id are deduplicated,
    keeping the lexicographically greatest text.
    """
    if not 24 <= length <= 255:
        raise ValueError("The length must be between 24 and 255 bytes.")
    texts = deduplicate_by_doc_id(documents)
    spans = (
        _find_repeated_spans(texts, length)
        .groupBy("doc_id")
        .agg(expr("collect_list(struct(start, end)) AS spans"))
    )
    schema = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
    return texts.join(spans, "doc_id", "left").mapInArrow(_remove_spans, schema)
