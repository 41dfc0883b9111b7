"""Splits a file containing a single JSON array into smaller arrays that can be parsed in parallel.

A block read in isolation does not reveal whether it starts inside a string, or at what nesting depth. Statistics are
therefore computed for both cases, with depths relative to the block start. A prefix sum of quote counts selects the
case, and a prefix sum of brackets gives the absolute depth. This locates the top-level commas and counts the elements
before each split.

The first element of such an array often describes the others, so it is repeated at the start of every split.
"""

import re
from codecs import BOM_UTF8
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, greatest, lead, lit, when, zeroifnull

from mirante.sources.lines import compute_block_ranges
from mirante.sources.tree import FileTree

_ESCAPE_PATTERN = re.compile(rb"\\.", re.DOTALL)
_NESTING_TYPE = (
    "struct<rise: bigint, comma_depth: bigint, first_comma: bigint, commas: bigint>"
)
_BLOCK_STATS_SCHEMA = f"quotes bigint, is_utf8 boolean, from_outside {_NESTING_TYPE}, from_inside {_NESTING_TYPE}"


def _find_safe_boundary(stream: BinaryIO, offset: int) -> int:
    """Return the first position at or after ``offset`` that splits neither a backslash escape nor a UTF-8 character."""
    if offset:
        stream.seek(offset - 1)
        prev_byte = stream.read(1)
        while (byte := stream.read(1)) and (
            prev_byte == b"\\" or byte[0] & 0xC0 == 0x80
        ):
            prev_byte, offset = byte, offset + 1
    return offset


def _summarize_nesting(tokens: np.ndarray, offsets: np.ndarray) -> dict:
    """Return the net depth change and stats on the shallowest commas, the only possible top-level separators."""
    depth_deltas = np.isin(tokens, list(b"[{")).astype(np.int64) - np.isin(
        tokens, list(b"]}")
    )
    depths = np.cumsum(depth_deltas)[tokens == ord(",")]
    comma_offsets = offsets[tokens == ord(",")]
    nesting = {"rise": int(depth_deltas.sum())}
    if len(comma_offsets):
        outermost = comma_offsets[depths == depths.min()]
        nesting |= {
            "comma_depth": int(depths.min()),
            "first_comma": int(outermost[0]),
            "commas": len(outermost),
        }
    return nesting


def _compute_block_stats(stream: BinaryIO, start: int, end: int) -> Iterator[dict]:
    start = _find_safe_boundary(stream, start)
    end = _find_safe_boundary(stream, end)
    stream.seek(start)
    content = stream.read(end - start)
    byte_values = np.frombuffer(_ESCAPE_PATTERN.sub(b"__", content), np.uint8)
    quote_offsets = np.flatnonzero(byte_values == ord('"'))
    token_offsets = np.flatnonzero(np.isin(byte_values, list(b"[]{},")))
    is_quoted = np.searchsorted(quote_offsets, token_offsets) % 2 == 1
    yield {
        "quotes": len(quote_offsets),
        "is_utf8": content.decode(errors="ignore").encode() == content,
        "from_outside": _summarize_nesting(
            byte_values[token_offsets[~is_quoted]], start + token_offsets[~is_quoted]
        ),
        "from_inside": _summarize_nesting(
            byte_values[token_offsets[is_quoted]], start + token_offsets[is_quoted]
        ),
    }


def plan_array_splits(tree: FileTree) -> DataFrame:
    """Return one row per split, with its offsets and the file's ``file_path``, ``received_at`` and ``is_utf8``.

    A split consists of the bytes before ``head``, which end with the first element, and the bytes from ``cut`` to
    ``next_cut``. ``elements_before`` counts the elements between the two ranges. A file is a well-formed array if and
    only if all its splits are. A file with unbalanced quotes or brackets gets a single empty split, so it is never
    loaded whole. The prefix sums sort only one small row per block.
    """
    blocks = compute_block_ranges(
        tree.listing.withColumn("size", greatest("size", lit(1)))
    )
    block_stats = tree.read(
        blocks, _compute_block_stats, _BLOCK_STATS_SCHEMA, "start", "end"
    )
    file_window = Window.partitionBy("file_path")
    ordered_window = file_window.orderBy("start")

    def sum_preceding(value: Column) -> Column:
        return F.sum(value).over(ordered_window) - value

    nesting = when(sum_preceding(col("quotes")) % 2 == 1, col("from_inside")).otherwise(
        col("from_outside")
    )
    nesting_df = block_stats.withColumns(
        {"own": nesting, "is_utf8": bool_and("is_utf8").over(file_window)}
    ).select("*", "own.*")
    is_splittable = (
        col("is_utf8")
        & (F.sum("quotes").over(file_window) % 2 == 0)
        & (F.sum("rise").over(file_window) == 0)
    )
    split_offset = when(
        is_splittable & (sum_preceding(col("rise")) + col("comma_depth") == 1),
        col("first_comma"),
    )
    splits_df = nesting_df.withColumns(
        {"paired": is_splittable, "cut": split_offset}
    ).withColumn("head", F.min("cut").over(file_window))
    return splits_df.where("cut IS NOT NULL OR head IS NULL AND start = 0").select(
        "file_path",
        "received_at",
        "is_utf8",
        *(zeroifnull(column).alias(column) for column in ("head", "cut")),
        when(col("paired"), lead("first_comma").over(ordered_window))
        .otherwise(0)
        .alias("next_cut"),
        zeroifnull(sum_preceding(col("commas"))).alias("elements_before"),
    )


def _piece(
    stream: BinaryIO, head: int, cut: int, next_cut: int | None
) -> Iterator[dict]:
    prefix = stream.read(head)
    stream.seek(cut)
    remainder = (
        stream.read()
        if next_cut is None
        else stream.read(next_cut - cut) + b"]" * bool(next_cut)
    )
    yield {"body": (prefix + remainder).removeprefix(BOM_UTF8)}


def read_array_splits(tree: FileTree, splits_df: DataFrame) -> DataFrame:
    """Read the splits from ``plan_array_splits``, replacing their offsets with ``body``, a standalone JSON array."""
    offset_columns = ("head", "cut", "next_cut")
    fetched_df = tree.read(splits_df, _piece, "body binary", *offset_columns).drop(
        *offset_columns
    )
    return fetched_df.withColumn("body", col("body").cast("string"))
