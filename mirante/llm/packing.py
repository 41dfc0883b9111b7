"""Best-fit packing of documents into training sequences (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024), planned from a histogram of piece lengths.

Pieces of equal length are interchangeable, as are identically filled sequences, so best-fit decreasing can assign
pieces to groups of sequences in bulk. The size of the plan depends only on the sequence length, not on the corpus
size. Each piece is then mapped to its slot by its rank among pieces of the same length.
"""

import bisect
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from mirante.llm.arrays import counts_to_offsets, concat_ranges
from mirante.llm.pretokens import CachingEncoder
from mirante.llm.tables import get_shuffle_partitions, stored
from mirante.llm.texts import TextBatch, iter_text_slices, broadcast_cached
from mirante.operators.ordered import add_row_number

ENCODE_BATCH_BYTES = 2 * 2**20

# Pieces are ranked in blocks of about this size to avoid skew, since most of them may have the same length.
RANK_BLOCK_SIZE = 2**14


class SlotRange(NamedTuple):
    """A range of ``count`` slots for pieces of one ``length``, starting at ``first_rank``.

    Starting at ``first_sequence``, each sequence holds ``per_sequence`` contiguous slots from ``first_offset``.
    """

    length: int
    first_rank: int
    count: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Run best-fit decreasing on a length histogram. The result is the same as placing pieces one at a time."""
    # Sequence groups as (free space, first sequence id, count), sorted by free space; the last holds unused sequences.
    groups = [(capacity, 0, sum(histogram.values()))]
    plan = []
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            free_space, first_sequence, num_available = groups.pop(
                bisect.bisect_left(groups, (length,))
            )
            per_sequence = min(free_space // length, count - rank)
            num_used = min(num_available, (count - rank) // per_sequence)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    num_used * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += num_used * per_sequence
            bisect.insort(
                groups, (free_space - per_sequence * length, first_sequence, num_used)
            )
            if num_used < num_available:
                bisect.insort(
                    groups,
                    (free_space, first_sequence + num_used, num_available - num_used),
                )
    return plan


def _tokenize_and_split(
    encoder: Callable[[], CachingEncoder],
    capacity: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"], ENCODE_BATCH_BYTES):
            pretokens, pretoken_offsets = encoder().pretokens(texts)
            _, offsets_buffer, data_buffer = (
                encoder().ids(pretokens.to_arrow()).dictionary_decode().buffers()
            )
            offsets = np.frombuffer(offsets_buffer, np.int64)[pretoken_offsets] // 4
            token_ids = np.insert(
                np.frombuffer(data_buffer or b"", "<u4", offsets[-1]),
                offsets[1:],
                end_id,
            )

            num_tokens = np.diff(offsets) + 1
            num_pieces = -(-num_tokens // capacity)
            ends = concat_ranges(
                num_tokens - (num_pieces - 1) * capacity, num_pieces, capacity
            )
            lengths = np.minimum(ends, capacity)
            columns = {
                "doc_id": batch["doc_id"][rows].take(
                    np.repeat(np.arange(texts.count), num_pieces)
                ),
                "piece": concat_ranges(np.zeros_like(num_pieces), num_pieces).astype(
                    np.int32
                ),
                "start": ends - lengths,
                "length": lengths,
                "ids": TextBatch(token_ids.tobytes(), 4 * counts_to_offsets(lengths))
                .to_arrow()
                .cast(pa.binary()),
            }
            yield pa.record_batch(columns)


def tokenize_into_pieces(
    documents: DataFrame, tokenizer: str | Path, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split it if it exceeds ``capacity``, with the remainder first.

    The result has ``doc_id``, a zero-based ``piece`` index, ``start``, ``length`` and ``ids`` as little-endian uint32
    values. A null or empty text yields only ``end_id``. Rows with null or duplicate ids are processed like any other.
    """
    tokenize_batches = partial(
        _tokenize_and_split,
        broadcast_cached(documents.sparkSession, CachingEncoder(tokenizer)),
        capacity,
        end_id,
    )
    texts_df = documents.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", "CAST(text AS string) AS text"
    )
    return texts_df.mapInArrow(
        tokenize_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def best_fit_pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within that sequence, leaving no gaps.

    Each piece must have a ``length`` from 1 to ``capacity``. All other columns are carried through the shuffle, so
    drop unneeded ones first. The assignment is deterministic and independent of the input partitioning.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    row = struct("*")
    hashed_df = stored(
        pieces.select("length", xxhash64(row).alias("draw"), row.alias("row")), "pieces"
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(hashed_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]:,} pieces have no length from 1 to {capacity}."
        )

    num_blocks = max(
        get_shuffle_partitions(spark),
        max(histogram.values(), default=0) // RANK_BLOCK_SIZE,
    )
    hashed_df = hashed_df.withColumn("block", pmod("draw", lit(num_blocks)))
    ranked_df = add_row_number(
        hashed_df, ["length"], ["block", "draw"], col("block"), "number"
    )
    slot_ranges = np.array(plan_slots(histogram, capacity), np.int64).reshape(
        -1, len(SlotRange._fields)
    )
    plan_df = spark.createDataFrame(pa.table(list(slot_ranges.T), SlotRange._fields))
    joined_df = ranked_df.join(broadcast(plan_df), "length").withColumn(
        "slot", expr("number - 1 - first_rank")
    )
    return joined_df.where("slot >= 0 AND slot < count").selectExpr(
        "row.*",
        "first_sequence + slot div per_sequence AS sequence_id",
        "first_offset + slot % per_sequence * length AS offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (packed_df.groupBy("sequence_id").agg(pieces)).selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )
