"""Find record boundaries in delimited files so that they can be read in parallel.

When quoted fields can contain line breaks, a block's content alone does not show whether it starts inside quotes.
Each block is therefore scanned under both possible quote states, giving a transition function from its start state
to its end state. A prefix scan over a file's blocks composes these functions and accumulates the record counts.
"""

import csv
import io
import re
from codecs import BOM_UTF8
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, last, lit, nvl, when

from mirante.sources.lines import has_multiple_blocks, read_lines_in_range
from mirante.sources.tree import FileTree

SEPARATOR = ";"
QUOTED_FIELD_REGEX = r'"(?:[^"]++|"")*+"'

# A quote only opens a quoted field at the start of a field. An unterminated quote extends to the end of the input.
_RECORD_PATTERN = re.compile(rb'(?:(?<![^;\r\n])"(?:[^"]++|"")*+"?|[^"\r\n]++|")++')
_FIELD_PATTERN = re.compile(rf"(?:({QUOTED_FIELD_REGEX})|([^;]*+));")

_BLOCK_STATS_TYPE = "struct<first_byte: bigint, records: bigint, ends_inside: boolean>"


def read_records(
    stream: BinaryIO, encoding: str, strict: bool = False
) -> Iterator[list[str]]:
    """Yield the fields of each record from the current stream position, skipping empty lines.

    With ``strict``, undecodable bytes and unterminated quotes raise an error.
    """
    csv.field_size_limit(2**31 - 1)
    codec = "utf-8-sig" if encoding == "UTF-8" and not stream.tell() else encoding
    text_stream = io.TextIOWrapper(
        stream, codec, "strict" if strict else "replace", newline=""
    )
    try:
        yield from filter(
            None, csv.reader(text_stream, delimiter=SEPARATOR, strict=strict)
        )
    finally:
        text_stream.detach()


def _fields(line: str) -> list[str]:
    if '"' not in line:
        return line.split(SEPARATOR)
    return [
        quoted[1:-1].replace('""', '"') or unquoted
        for quoted, unquoted in _FIELD_PATTERN.findall(line + SEPARATOR)
    ]


@dataclass(frozen=True)
class SingleLineLayout:
    """Layout for files with one record per non-empty line."""

    encoding: str

    def _lines(self, stream: BinaryIO, start: int, end: int) -> list[str]:
        text = read_lines_in_range(stream, start, end)[1].decode(
            self.encoding, "replace"
        )
        return list(
            filter(None, text.removesuffix("\r").replace("\r\n", "\n").split("\n"))
        )

    def survey(self, stream: BinaryIO, start: int, end: int) -> Iterator[dict]:
        stats = {"records": len(self._lines(stream, start, end)), "ends_inside": False}
        yield {"from_outside": stats, "from_inside": stats}

    def data_records(self, stream: BinaryIO, block: dict) -> pa.ListArray:
        lines = self._lines(stream, block["start"], block["end"])[block["start"] == 0 :]
        if any('"' in line for line in lines):
            return pa.array(map(_fields, lines), pa.list_(pa.string()))
        return pc.split_pattern(pa.array(lines, pa.string()), SEPARATOR)


@dataclass(frozen=True)
class MultilineLayout:
    """Layout for files whose quoted fields may span lines. A record belongs to the block in which it starts."""

    encoding: str

    def survey(self, stream: BinaryIO, start: int, end: int) -> Iterator[dict]:
        offset, content = read_lines_in_range(stream, start, end, b"\r\n")
        if start == 0 and self.encoding == "UTF-8":
            content = content.removeprefix(BOM_UTF8)

        def compute_stats(prefix: bytes) -> dict:
            """Compute block statistics, using ``prefix`` to set the initial quote state.

            Blocks end with a line break, so a record that extends to the end of one is still inside a quoted field.
            """
            record_ends = [
                match.end() - len(prefix)
                for match in _RECORD_PATTERN.finditer(prefix + content)
            ]
            first_byte, count = (
                (offset + record_ends[0], len(record_ends) - 1)
                if prefix
                else (offset, len(record_ends))
            )
            return {
                "first_byte": first_byte,
                "records": count,
                "ends_inside": len(content) in record_ends[-1:],
            }

        yield {"from_outside": compute_stats(b""), "from_inside": compute_stats(b'"')}

    def data_records(self, stream: BinaryIO, block: dict) -> pa.ListArray:
        stream.seek(block["first_byte"])
        records = islice(
            read_records(stream, self.encoding), block["before"] == 0, block["records"]
        )
        return pa.array(list(records), pa.list_(pa.string()))


def get_record_layout(
    encoding: str, multiline: bool
) -> SingleLineLayout | MultilineLayout:
    return MultilineLayout(encoding) if multiline else SingleLineLayout(encoding)


def index_blocks(
    tree: FileTree,
    blocks: DataFrame,
    layout: SingleLineLayout | MultilineLayout,
    any_split: bool,
) -> DataFrame:
    """Index the blocks in which at least one record starts.

    Adds the first record's offset (``first_byte``), the record count (``records``) and the number of preceding
    records (``before``). Single-block files are not opened here: their ``records`` is null, meaning the whole file
    should be read. ``any_split`` indicates whether any file may span multiple blocks.
    """
    defaults = ("0L AS first_byte", "bigint(NULL) AS records", "0L AS before")
    unsplit = blocks.where(~has_multiple_blocks()).selectExpr("*", *defaults)
    return (
        unsplit.unionByName(
            _prefix_scan(tree, blocks.where(has_multiple_blocks()), layout)
        )
        if any_split
        else unsplit
    )


def _prefix_scan(
    tree: FileTree, blocks: DataFrame, layout: SingleLineLayout | MultilineLayout
) -> DataFrame:
    """Compute block statistics and resolve each block's initial quote state.

    A block either toggles the state, preserves it, or resets it to a fixed value. The state after a block is
    therefore the value of the last reset, inverted once for each toggle since. The scan sorts one small row per
    block, or about a million rows for a 1 TB file.
    """
    block_stats = tree.read(
        blocks,
        layout.survey,
        f"from_outside {_BLOCK_STATS_TYPE}, from_inside {_BLOCK_STATS_TYPE}",
        "start",
        "end",
    )
    window = Window.partitionBy("file_path").orderBy("start")
    end_if_outside = col("from_outside.ends_inside")
    end_if_inside = col("from_inside.ends_inside")

    with_parity = block_stats.withColumn(
        "flipped", count_if(end_if_outside & ~end_if_inside).over(window) % 2 == 1
    )
    base_state = last(
        when(end_if_outside == end_if_inside, end_if_inside != col("flipped")),
        ignorenulls=True,
    ).over(window)
    with_end_state = with_parity.withColumn(
        "ends_inside", nvl(base_state, lit(False)) != col("flipped")
    )
    selected_stats = when(
        lag("ends_inside").over(window), col("from_inside")
    ).otherwise(col("from_outside"))
    resolved = with_end_state.withColumn("own", selected_stats).select(
        *blocks.columns, "own.first_byte", "own.records"
    )
    return resolved.withColumn(
        "before", F.sum("records").over(window) - col("records")
    ).where("records > 0")
