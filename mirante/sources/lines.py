"""Split text files into line-aligned blocks so that large files can be processed in parallel."""

import re
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    decode,
    endswith,
    explode,
    expr,
    left,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    when,
)

from mirante.sources.tree import FileTree

BLOCK_BYTES = 2**20


def decode_text(content: Column | str, encoding: str = "UTF-8") -> Column:
    """Decode bytes to text. A file truncated mid-character must not fail the job."""
    content = col(content) if isinstance(content, str) else content
    return (
        make_valid_utf8(content.cast("string"))
        if encoding == "UTF-8"
        else decode(content, encoding)
    )


def _strip_carriage_return(line: Column | str) -> Column:
    return left(line, length(line) - endswith(line, lit("\r")).cast("int"))


def extract_first_line(text: Column | str) -> Column:
    """Return the first line without its byte order mark, or null if the text is empty."""
    line = regexp_replace(substring_index(text, "\n", 1), r"\A\uFEFF|\r\z", "")
    return when(octet_length(text) > 0, line)


def read_first_lines(tree: FileTree, encoding: str = "UTF-8") -> DataFrame:
    """Add each file's first line to the listing as ``header``, without reading the rest of the file."""
    first_lines = tree.read(
        tree.listing, lambda stream: [{"content": stream.readline()}], "content binary"
    )
    return first_lines.withColumn(
        "header", extract_first_line(decode_text("content", encoding))
    ).drop("content")


def _read_rest_of_line(stream: BinaryIO, terminators: bytes) -> bytes:
    remainder = bytearray()
    line_pattern = re.compile(b"[^%b]*+(.?)" % terminators, re.DOTALL)
    while chunk := stream.read(2**12):
        remainder += (match := line_pattern.match(chunk))[0]
        if match[1]:
            break
    return bytes(remainder)


def read_lines_in_range(
    stream: BinaryIO, start: int, end: int, terminators: bytes = b"\n"
) -> tuple[int, bytes]:
    """Return the offset and bytes of the complete lines that start within a byte range.

    Any byte in ``terminators`` ends a line.
    """
    stream.seek(max(start - 1, 0))
    content = stream.read(end - stream.tell())
    skip_bytes = (
        re.match(b"[^%b]*+.?" % terminators, content, re.DOTALL).end() if start else 0
    )
    offset = max(start - 1, 0) + skip_bytes
    content = content[skip_bytes:]
    return offset, (
        content
        if content[-1:] in terminators
        else content + _read_rest_of_line(stream, terminators)
    )


def has_multiple_blocks() -> Column:
    return col("size") > BLOCK_BYTES


def compute_block_ranges(files: DataFrame) -> DataFrame:
    """Explode a file listing into one row per block, with ``start`` and ``end`` byte offsets."""
    block_starts = files.where("size > 0").withColumn(
        "start", expr(f"explode(sequence(0, size - 1, {BLOCK_BYTES}))")
    )
    return block_starts.withColumn("end", col("start") + BLOCK_BYTES)


def read_blocks(tree: FileTree, files: DataFrame, encoding: str = "UTF-8") -> DataFrame:
    """Read the listed files as one row per block, with its ``start`` offset and decoded ``text``."""

    def read_block(stream: BinaryIO, start: int, end: int) -> Iterator[dict]:
        yield {"content": read_lines_in_range(stream, start, end)[1]}

    blocks = tree.read(
        compute_block_ranges(files), read_block, "content binary", "start", "end"
    )
    return blocks.withColumn("text", decode_text("content", encoding)).drop(
        "content", "end"
    )


def split_into_blocks(files: DataFrame) -> DataFrame:
    """Explode each file's ``text`` into blocks and rebalance them across partitions."""
    blocks = regexp_extract_all("text", lit(rf"(?s).{{1,{BLOCK_BYTES}}}+[^\n]*+\n?"), 0)
    return files.withColumn("text", explode(blocks)).hint("rebalance")


def filled_lines(blocks: DataFrame) -> DataFrame:
    """Explode each block's ``text`` into one row per non-empty ``line``, with its ``index`` among those lines."""
    lines = array_remove(
        split(replace(_strip_carriage_return("text"), lit("\r\n"), lit("\n")), "\n"), ""
    )
    return blocks.select("*", posexplode(lines).alias("index", "line")).drop("text")
