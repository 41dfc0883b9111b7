"""Deduplicates lines shared by many documents, such as notices and menus, keeping them in only one document.

Two Bloom filters identify candidate lines, whose hash may occur in more than one document. Only candidates are
shuffled, and they are counted by their full key, so hash collisions and false positives cost time but never drop a
line. The duplicate filter is broadcast if it fits the size limit. Otherwise, hashes are checked against a partitioned
filter and the candidate hashes are joined back to the documents. Before each join, a Bloom filter on ids selects the
affected documents, so the rest are not shuffled.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    sort_array,
)

from mirante.llm.arrays import (
    to_list_array,
    to_struct_array,
    differs_from_previous,
    find_segment_indices,
    span_hashes,
)
from mirante.llm.bloom import (
    filter_fits_in_bytes,
    bloom_might_contain,
    find_candidate_duplicate_hashes,
    build_duplicate_filter,
)
from mirante.llm.tables import deduplicate_by_doc_id, stored, total
from mirante.llm.texts import (
    TextBatch,
    iter_text_slices,
    map_text_column,
    broadcast_cached,
)
from mirante.operators.lookups import NUM_SALTS
from mirante.workspace import release_materialized

# Broadcast size limit. Handles 270 million lines at full accuracy, or a billion with a 12% false positive rate.
MAX_FILTER_BYTES = 64 * 2**20

_CANDIDATES_TYPE = "array<struct<key: binary, lines: array<int>>>"
_KEEP_AGGREGATES = {"first": F.min, "last": F.max}


class Lines(NamedTuple):
    """Lines whose normalized ``keys`` meet the minimum length, each with its ``text`` index and line ``number``."""

    keys: pa.LargeStringArray
    hashes: np.ndarray
    text: np.ndarray
    number: np.ndarray

    def where(self, mask: np.ndarray) -> "Lines":
        return Lines(self.keys.filter(mask), *(values[mask] for values in self[1:]))


def extract_long_lines(texts: TextBatch, least_chars: int) -> Lines:
    split_lines = pc.split_pattern(
        TextBatch(texts.data.lower(), texts.offsets).to_arrow(), "\n"
    )
    keys = pc.ascii_trim_whitespace(split_lines.values.view(pa.large_string()))
    line_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= least_chars)
    offsets = split_lines.offsets.to_numpy()
    keys, text_indices = keys.take(line_indices), find_segment_indices(
        offsets, line_indices
    )
    hashes = [
        span_hashes(chunk.data, chunk.offsets[:-1], chunk.offsets[1:])
        for _, chunk in iter_text_slices(keys)
    ]
    return Lines(
        keys,
        np.concatenate([np.zeros(0, np.uint64), *hashes]),
        text_indices,
        line_indices - offsets[text_indices],
    )


def _group_by_text_and_key(lines: Lines) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order that groups lines by text and key, and the start of each group in that order."""
    group_ids = (
        lines.text * len(lines.keys) + lines.keys.dictionary_encode().indices.to_numpy()
    )
    order = np.argsort(group_ids, kind="stable")
    return order, np.flatnonzero(differs_from_previous(group_ids[order]))


def _iter_distinct_keys(
    least_chars: int, column: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and key hashes, deduplicated per text so repeats within a document are not candidates."""
    for rows, texts in iter_text_slices(column):
        lines = extract_long_lines(texts, least_chars)
        order, starts = _group_by_text_and_key(lines)
        yield rows.start + lines.text[order[starts]], lines.hashes[order[starts]]


def _iter_key_hashes(least_chars: int, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    return (hashes for _, hashes in _iter_distinct_keys(least_chars, batch["text"]))


def _iter_id_hash_pairs(
    least_chars: int, batch: pa.RecordBatch
) -> Iterator[np.ndarray]:
    for rows, hashes in _iter_distinct_keys(least_chars, batch["text"]):
        yield np.column_stack([batch["doc_id"].to_numpy()[rows], hashes.view(np.int64)])


def _find_candidate_lines(
    suspected: Callable[[np.ndarray], np.ndarray], least_chars: int, texts: TextBatch
) -> pa.Array:
    lines = extract_long_lines(texts, least_chars)
    lines = lines.where(suspected(lines.hashes))
    order, starts = _group_by_text_and_key(lines)
    line_numbers = to_list_array(
        lines.number[order].astype(np.int32), np.append(starts, len(order))
    )
    candidates = to_struct_array(
        key=lines.keys.take(order[starts]).cast(pa.binary()), lines=line_numbers
    )
    return to_list_array(
        candidates,
        np.searchsorted(lines.text[order[starts]], np.arange(texts.count + 1)),
    )


def _find_candidates_by_join(
    texts: DataFrame, least_chars: int, expected_lines: int, filter_bytes: int
) -> DataFrame:
    def find_candidates(column: pa.Array, hashes: pa.Array) -> pa.Array:
        """Find candidate lines, pooling hashes per slice: a hash is a candidate in all of its documents or in none."""
        results = []
        for rows, chunk in iter_text_slices(column):
            pooled_hashes = hashes[rows].flatten().to_numpy().view(np.uint64)
            results.append(
                _find_candidate_lines(
                    partial(np.isin, test_elements=pooled_hashes), least_chars, chunk
                )
            )
        return pa.concat_arrays(results)

    hashes_df = find_candidate_duplicate_hashes(
        texts, partial(_iter_id_hash_pairs, least_chars), expected_lines
    )
    prefiltered_df = texts.where(
        bloom_might_contain(col("doc_id"), hashes_df.select("owner"), filter_bytes)
    )
    joined_df = prefiltered_df.join(
        hashes_df.hint("merge"), col("doc_id") == col("owner")
    )
    candidates = arrow_udf(find_candidates, _CANDIDATES_TYPE).asNondeterministic()(
        "text", "hashes"
    )
    return joined_df.select("doc_id", candidates.alias("suspects"))


def find_duplicate_line_candidates(
    texts: DataFrame, least_chars: int, filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return ``doc_id`` and ``suspects``: each ``key`` another document may share, with line numbers in ``lines``."""
    line_count = r"octet_length(text) - octet_length(replace(text, '\n')) + 1"
    expected_lines = total(
        texts, f"least({line_count}, octet_length(text) div {max(least_chars, 1)})"
    )
    if not filter_fits_in_bytes(expected_lines, filter_bytes):
        return _find_candidates_by_join(
            texts.select("doc_id", "text"), least_chars, expected_lines, filter_bytes
        )
    duplicate_filter = build_duplicate_filter(
        texts.select("text"),
        partial(_iter_key_hashes, least_chars),
        expected_lines,
        filter_bytes,
    )
    get_filter = broadcast_cached(texts.sparkSession, duplicate_filter)
    find_candidates = partial(
        _find_candidate_lines, lambda hashes: get_filter().suspects(hashes), least_chars
    )
    return texts.select(
        "doc_id",
        map_text_column(col("text"), find_candidates, _CANDIDATES_TYPE).alias(
            "suspects"
        ),
    )


def _find_lines_to_drop(
    suspected: DataFrame, least_documents: int, keep: str
) -> DataFrame:
    """Return the line numbers to drop from each document.

    Keys are partially aggregated before the shuffle. The join back is salted to avoid skew: each duplicate key is
    replicated once per salt it occurs with, so documents sharing a very common line are spread over many tasks.
    """
    salted_df = suspected.selectExpr(
        "doc_id", f"pmod(xxhash64(doc_id), {NUM_SALTS}) AS salt", "inline(suspects)"
    )
    key_stats_df = salted_df.groupBy("key").agg(
        count("*").alias("documents"),
        _KEEP_AGGREGATES[keep]("doc_id").alias("keeper"),
        collect_set("salt").alias("salts"),
    )
    duplicate_keys_df = key_stats_df.where(
        col("documents") >= least_documents
    ).selectExpr("key", "keeper", "explode(salts) AS salt")
    duplicates_df = salted_df.join(
        duplicate_keys_df.hint("merge"), ["key", "salt"]
    ).where("doc_id != keeper")
    return duplicates_df.groupBy("doc_id").agg(
        sort_array(flatten(collect_list("lines"))).alias("dropped")
    )


def remove_repeated_lines(
    documents: DataFrame,
    least_chars: int = 40,
    least_documents: int = 5,
    keep: Literal["first", "last"] = "last",
    filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_lines``, ``dropped`` line numbers and remaining ``text``.

    Lines are split on line feeds and numbered from 0. A line's key is the line with ASCII whitespace trimmed and A-Z
    lowercased. If a key has at least ``least_chars`` code points and occurs in at least ``least_documents`` documents,
    the document with the ``"first"`` or ``"last"`` id keeps all its occurrences and the others drop theirs.

    A null or empty text counts as one empty line, and dropping every line leaves an empty text. Texts and lines may
    have any length. Rows with a null id are excluded, and rows with the same id are deduplicated by keeping the
    maximum text. ``filter_bytes`` limits the size of each broadcast filter and never affects the result.
    """
    if keep not in _KEEP_AGGREGATES:
        raise ValueError(f"keep must be one of {list(_KEEP_AGGREGATES)}.")
    texts = deduplicate_by_doc_id(documents)
    candidates_df = stored(
        find_duplicate_line_candidates(texts, least_chars, filter_bytes).where(
            "size(suspects) > 0"
        ),
        "suspected-lines",
    )
    drops_df = stored(
        _find_lines_to_drop(candidates_df, least_documents, keep), "dropped-lines"
    )
    release_materialized(candidates_df)

    may_have_drops = bloom_might_contain(
        col("doc_id"), drops_df.select("doc_id"), filter_bytes
    )
    joined_df = texts.where(may_have_drops).join(
        drops_df.hint("merge"), "doc_id", "left"
    )
    lines_df = joined_df.selectExpr(
        "doc_id", r"split(text, '\n') AS lines", "nvl(dropped, array()) AS dropped"
    )
    kept_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), dropped), number -> lines[number])"
    deduplicated_df = lines_df.selectExpr(
        "doc_id",
        "bigint(size(lines))",
        "dropped",
        rf"array_join({kept_lines_expr}, '\n')",
    )
    unchanged_df = texts.where(~may_have_drops).selectExpr(
        "doc_id", r"size(split(text, '\n'))", "array()", "text"
    )
    return deduplicated_df.union(unchanged_df).toDF(
        "doc_id", "n_lines", "dropped", "text"
    )
