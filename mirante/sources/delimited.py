"""Reader for semicolon-delimited files with header rows and schemas that vary between files."""

from collections.abc import Collection, Iterator, Mapping
from functools import cached_property, partial
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    concat,
    contains,
    count_if,
    isnull,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from mirante.operators.reshape import find_heading_positions, collect_pivot_labels
from mirante.operators.tasks import repartition_for_compute
from mirante.sources.lines import (
    compute_block_ranges,
    read_first_lines,
    has_multiple_blocks,
)
from mirante.sources.pushdown import load_blocks
from mirante.sources.records import (
    QUOTED_FIELD_REGEX,
    SEPARATOR,
    read_records,
    get_record_layout,
    index_blocks,
)
from mirante.sources.tree import FileTree
from mirante.workspace import materialize

CSV_OPTIONS = {"sep": SEPARATOR, "quote": '"', "escape": '"', "header": True}
RECORD_SCHEMA = "row_no bigint, cells array<string>"

# Approximate maximum bytes read per task, and the estimated cost in bytes of opening a file.
TASK_BYTES = 64 * 2**20
HEADER_READ_BYTES = 8 * 2**10


def split_fields(line: Column | str) -> Column:
    """Split a line into an array of unquoted fields."""
    fields = regexp_extract_all(
        concat(line, lit(SEPARATOR)), lit(rf"({QUOTED_FIELD_REGEX}|[^;]*+);"), 1
    )

    def unquote(field: Column) -> Column:
        unescaped = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(
            field.startswith('"') & field.rlike(rf"\A{QUOTED_FIELD_REGEX}\z"), unescaped
        ).otherwise(field)

    return when(contains(line, lit('"')), transform(fields, unquote)).otherwise(
        split(line, SEPARATOR)
    )


def parse_records(
    stream: BinaryIO, encoding: str, strict: bool = False
) -> Iterator[dict]:
    """Parse a whole file into ``RECORD_SCHEMA`` rows numbered from 1. Empty fields become null."""
    for row_no, fields in enumerate(read_records(stream, encoding, strict), start=1):
        yield {"row_no": row_no, "cells": [field or None for field in fields]}


def missing_headings(required: Collection[str]) -> Column:
    """Return the required column names that are missing from a file's ``headings``."""
    return array_except(lit(list(required)), "headings")


def validate_header(required: Collection[str]) -> Column:
    """Return the validation error for a file in ``DelimitedFiles.headers``, or null if it can be loaded."""
    missing = missing_headings(required)
    return when(isnull("headings"), "empty file").when(
        size(missing) > 0, concat(lit("missing headings: "), array_join(missing, ", "))
    )


class DelimitedFiles:
    """Reads a tree of delimited files, resolving columns by header name.

    Each file's header is read first. The positions of the selected columns are then attached to the read requests
    for the file's blocks, so a single plan reads any number of layouts in one pass without a join.

    Set ``multiline`` if quoted fields may contain line breaks. Such files are still split across tasks, at the cost
    of an extra pass to find record boundaries.
    """

    def __init__(
        self, tree: FileTree, encoding: str = "UTF-8", multiline: bool = False
    ):
        self._tree = tree
        self._encoding = encoding
        self._multiline = multiline
        self._sizes = Observation()

    @cached_property
    def headers(self) -> DataFrame:
        """The file listing with each file's column names in ``headings``, which is null for an empty file."""
        if self._multiline:
            parse = partial(parse_records, encoding=self._encoding)
            first_records = self._tree.read(
                self._tree.listing,
                lambda stream: [next(parse(stream), {})],
                RECORD_SCHEMA,
            )
        else:
            first_records = read_first_lines(self._tree, self._encoding).withColumn(
                "cells", split_fields("header")
            )
        headers = first_records.select(
            *self._tree.listing.columns, col("cells").alias("headings")
        )
        estimated_bytes = zeroifnull(F.sum(col("size") + HEADER_READ_BYTES)).alias(
            "work"
        )
        split_file_count = count_if(has_multiple_blocks()).alias("split_files")
        return materialize(
            headers.hint("rebalance").observe(
                self._sizes, estimated_bytes, split_file_count
            ),
            "headers",
        )

    def all_headings(self) -> list[str]:
        """Return the distinct column names across all files, in order of first appearance."""
        headings = self.headers.select(
            "file_path", posexplode("headings").alias("position", "heading")
        )
        return collect_pivot_labels(
            headings.where("heading != ''"), "heading", ["file_path", "position"]
        )

    def read(
        self,
        headings: Mapping[str, str],
        files: DataFrame | None = None,
        null_tokens: Collection[str] = (),
        numbered: bool = False,
        types: Mapping[str, str] | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read one row per record, with a column for each key in ``headings``. Only empty lines are skipped.

        ``files`` is a subset of ``headers``; any columns added to it are propagated to every record of the file.
        Missing columns, missing or empty fields and ``null_tokens`` become null, and extra fields are ignored.
        ``numbered`` adds ``record_no``, starting at 1 in each file; ``multiline`` files always include it.

        Columns are strings unless ``types`` casts them to int or bigint, in which case non-integer and out-of-range
        values become null. ``where`` filters the records and is pushed down to the reader where possible.
        """
        files = self.headers if files is None else files
        positions = find_heading_positions("headings", headings.values())
        blocks = compute_block_ranges(
            files.dropna(subset="headings")
            .withColumn("positions", positions)
            .drop("headings")
        )
        column_defs = [
            f"`{name}` {(types or {}).get(name, 'string')}" for name in headings
        ]
        if self._multiline or numbered:
            layout = get_record_layout(self._encoding, self._multiline)
            blocks = index_blocks(
                self._tree, blocks, layout, any_split=self._sizes.get["split_files"] > 0
            )
            column_defs.append("record_no bigint")

        file_columns = files.drop("size", "headings").columns
        repartitioned_df = repartition_for_compute(
            blocks,
            "file_path",
            "start",
            least_tasks=self._sizes.get["work"] // TASK_BYTES + 1,
        )
        return load_blocks(
            repartitioned_df.select(
                *file_columns,
                struct(*blocks.drop(*file_columns).columns).alias("_block"),
            ),
            StructType.fromDDL(", ".join(column_defs)),
            where,
            root=self._tree.root,
            fields=list(headings),
            encoding=self._encoding,
            multiline=self._multiline,
            null_tokens=list(null_tokens),
        )
