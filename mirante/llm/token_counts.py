"""Counts tokens without a shuffle, using a two-tier lookup of the token count of each pre-token.

The first tier is a compact broadcast hash table of frequent pre-tokens. Misses fall through to the second tier, a
per-worker cache, and only cache misses reach the tokenizer. The tiers affect performance only, never the resulting
counts.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length

from mirante.llm.arrays import sum_segments, span_hashes
from mirante.llm.pretokens import CachingEncoder
from mirante.llm.texts import (
    TextBatch,
    iter_text_slices,
    map_text_column,
    broadcast_cached,
)

# The table allocates four 9-byte slots per entry, 9 MB in total.
MAX_TABLE_ENTRIES = 2**18

# Longer pre-tokens are too rare to be worth an entry, and each slot stores its token count in a single byte.
MAX_ENTRY_BYTES = 64
MAX_ENTRY_TOKENS = 255

COUNT_BYTES = 2**20

# The table is built from ``SAMPLE_BYTES`` of text from each of up to ``SAMPLE_PARTITIONS`` evenly spaced partitions.
# Together they return at most ``REPORTED_ENTRIES`` hashes (15 MB) to the driver.
SAMPLE_BYTES, SAMPLE_PARTITIONS = 2 * 2**20, 32
REPORTED_ENTRIES = 2**20


class LengthTable(NamedTuple):
    """A linear-probing hash table from 64-bit pre-token hash to token count. Key 0 marks an empty slot."""

    keys: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, lengths: np.ndarray) -> "LengthTable":
        capacity = 4 << max(len(keys) - 1, 0).bit_length()
        table = cls(np.zeros(capacity, np.int64), np.zeros(capacity, np.uint8))
        slots = keys >> 1 & capacity - 1
        while len(keys):
            is_empty = table.keys[slots] == 0
            table.keys[slots[is_empty]] = keys[is_empty]
            inserted = table.keys[slots] == keys
            table.lengths[slots[inserted]] = lengths[inserted]
            keys = keys[~inserted]
            lengths = lengths[~inserted]
            slots = slots[~inserted] + 1 & capacity - 1
        return table

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the token count for each key, or -1 if the key is missing."""
        result = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        slots = keys >> 1
        while len(pending):
            slots &= len(self.keys) - 1
            slot_keys = self.keys[slots]
            is_hit = slot_keys == keys
            result[pending[is_hit]] = self.lengths[slots[is_hit]]
            is_collision = ~is_hit & (slot_keys != 0)
            pending = pending[is_collision]
            keys = keys[is_collision]
            slots = slots[is_collision] + 1
        return result


def _keys(pretokens: TextBatch) -> np.ndarray:
    return (
        span_hashes(pretokens.data, pretokens.offsets[:-1], pretokens.offsets[1:]).view(
            np.int64
        )
        | 1
    )


def _count_tokens_per_pretoken(
    encoder: CachingEncoder, pretokens: pa.Array
) -> np.ndarray:
    ids = encoder.ids(pretokens)
    return pc.binary_length(ids.dictionary).to_numpy()[ids.indices.to_numpy()] // 4


def _top_k_by_count(partial_counts: pa.Table, keys: list[str], count: int) -> pa.Table:
    totals = (
        partial_counts.group_by(keys, use_threads=False)
        .aggregate([("counts", "sum")])
        .rename_columns([*keys, "counts"])
    )
    return totals.sort_by([("counts", "descending"), (keys[0], "ascending")])[:count]


def _sample_frequent_pretokens(
    encoder: Callable[[], CachingEncoder],
    stride: int,
    entries: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the most frequent pre-tokens in a sample from the start of the partition, without reading the rest."""
    if TaskContext.get().partitionId() % stride:
        return
    partial_counts, sampled_bytes = [], 0
    for _, texts in (
        text_slice
        for batch in batches
        for text_slice in iter_text_slices(batch["text"], COUNT_BYTES)
    ):
        pretokens, _ = encoder().pretokens(texts)
        short_pretokens = pretokens.to_arrow().filter(
            np.diff(pretokens.offsets) <= MAX_ENTRY_BYTES
        )
        partial_counts.append(
            pa.Table.from_struct_array(short_pretokens.value_counts())
        )
        if (sampled_bytes := sampled_bytes + len(texts.data)) >= SAMPLE_BYTES:
            break
    for frequent in (
        _top_k_by_count(
            pa.concat_tables(partial_counts), ["values"], entries
        ).to_batches()
        if partial_counts
        else ()
    ):
        for rows, pretokens in iter_text_slices(frequent["values"]):
            lengths = _count_tokens_per_pretoken(encoder(), pretokens.to_arrow())
            yield pa.record_batch(
                {
                    "key": _keys(pretokens),
                    "length": lengths,
                    "counts": frequent["counts"][rows],
                }
            )


def build_length_table(
    documents: DataFrame, encoder: Callable[[], CachingEncoder], entries: int
) -> LengthTable:
    """Build a table of the ``entries`` most frequent pre-tokens in a bounded sample, pre-aggregated per partition."""
    texts_df = documents.selectExpr("CAST(text AS string) AS text")
    num_partitions = max(texts_df.rdd.getNumPartitions(), 1)
    stride = math.ceil(num_partitions / SAMPLE_PARTITIONS)
    entries_per_partition = REPORTED_ENTRIES // min(num_partitions, SAMPLE_PARTITIONS)
    counts_df = texts_df.mapInArrow(
        partial(_sample_frequent_pretokens, encoder, stride, entries_per_partition),
        "key bigint, length bigint, counts bigint",
    )
    eligible_df = counts_df.where(col("length") <= MAX_ENTRY_TOKENS).selectExpr(
        "key", "smallint(length)", "int(counts)"
    )
    top_entries = _top_k_by_count(
        eligible_df.toDF(*counts_df.columns).toArrow(), ["key", "length"], entries
    )
    return LengthTable.of(
        top_entries["key"].to_numpy(), top_entries["length"].to_numpy()
    )


def count_tokens(
    documents: DataFrame, tokenizer: str | Path, table_entries: int = MAX_TABLE_ENTRIES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row's full text, using the given ``tokenizer`` file.

    No special tokens are added. A null text counts as zero bytes and zero tokens. Ids may be null or duplicated.
    """
    spark = documents.sparkSession
    get_encoder = broadcast_cached(spark, CachingEncoder(tokenizer))
    get_table = broadcast_cached(
        spark, build_length_table(documents, get_encoder, table_entries)
    )

    def count_batch_tokens(texts: TextBatch) -> pa.Array:
        pretokens, offsets = get_encoder().pretokens(texts)
        lengths = get_table().find(_keys(pretokens))
        is_miss = lengths < 0
        lengths[is_miss] = _count_tokens_per_pretoken(
            get_encoder(), pretokens.to_arrow().filter(is_miss)
        )
        return pa.array(sum_segments(lengths, offsets))

    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    n_tokens = map_text_column(col("text"), count_batch_tokens, "bigint", COUNT_BYTES)
    return documents.select(
        "doc_id", n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens")
    )
