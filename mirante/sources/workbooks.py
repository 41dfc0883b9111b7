"""Read stored cell values from XLSX workbooks (ECMA-376). Styles are ignored and formulas are not recalculated.

A workbook is an archive of parts. One task reads only the sheet list, then each sheet is fetched with a range read and
decoded in its own task. Most text cells hold an index into the *shared strings* part. That part is treated like a
dimension table: each sheet task loads it directly when it is small, and otherwise it is joined to the sheets.

A task that fetches a large sheet or shared strings part only decompresses and splits it. Chunks are parsed in parallel.
"""

import math
import posixpath
from collections.abc import Callable, Collection, Iterator, Sequence
from functools import partial
from itertools import batched
from typing import BinaryIO
from xml.etree.ElementTree import Element, XMLPullParser
from zipfile import ZipFile

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from mirante.operators.lookups import lookup
from mirante.operators.tasks import observe_row_count, repartition_for_compute
from mirante.sources.archives import (
    SOURCE_TYPE,
    ensure_source_column,
    build_member_source,
    open_source,
)
from mirante.sources.unpacking import (
    CORRUPTION_ERRORS,
    format_error,
    capture_decode_errors,
    unpack,
)
from mirante.sources.xml_pieces import split_xml_items
from mirante.workspace import materialize

FIRST_SHEET = (1,)

# Up to this size, each sheet task loads the shared strings itself instead of joining them.
SMALL_STRINGS_BYTES = 2**20

# Rows per block. Shared string lookups are deduplicated per block, so a string repeated down a column needs few.
BLOCK_ROWS = 256

# Parts with more XML than this are split into chunks of this size, which take about a second each to parse.
PIECE_BYTES = 8 * 2**20

_SHEET_SCHEMA = "sheet_no int, sheet string"
_PART_SCHEMA = f"part struct<source: {SOURCE_TYPE}, strings: {SOURCE_TYPE}, before: bigint, problem: string>"
_ROW_SCHEMA = "row_no bigint, cells array<string>"
_BLOCK_SCHEMA = "block_no int, wanted array<bigint>, rows array<struct<row_no bigint, cells array<string>, asks array<int>>>"


def _elements(part: BinaryIO, name: str) -> Iterator[Element]:
    """Stream the elements with the given name from a part without keeping the full tree in memory."""
    parser = XMLPullParser()
    suffix = "}" + name
    data = True
    while data:
        if data := part.read(2**14):
            parser.feed(data)
        else:
            parser.close()
        for _, element in parser.read_events():
            if (tag := element.tag).endswith(suffix) or tag == name:
                yield element
                element.clear()


def _read_relationships(book: ZipFile, part: str) -> dict[str, str]:
    """Return the paths of the parts that ``part`` references, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in _elements(
        book.open(posixpath.join(folder, "_rels", f"{name}.rels")), "Relationship"
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            target
        )
    return targets


def _size(source: dict) -> int:
    return source["members"][-1]["size"]


def _validate_index(value: str | int) -> int:
    """Parse a row number or shared string index and check that it is in range."""
    if not 0 <= (index := int(value)) < 2**32:
        raise ValueError(f"bad row or string number {value}")
    return index


def _locate_sheet_parts(
    sheets: Collection | None, required: Collection[str], small: float, source: dict
) -> Iterator[dict]:
    """Yield the locations of the selected sheets. Shared strings to be ``joined`` are yielded as sheet number 0."""
    with open_source(source, seeking=True) as stream:
        book = ZipFile(stream)
        main_part = (
            _read_relationships(book, "")["officeDocument"]
            if "_rels/.rels" in book.namelist()
            else "xl/workbook.xml"
        )
        part_paths = _read_relationships(book, main_part)
        sheet_elements = _elements(book.open(main_part), "sheet")
        tabs = [
            {key.rpartition("}")[2]: text for key, text in tab.items()}
            for tab in sheet_elements
        ]
        if missing := set(required) - {tab["name"] for tab in tabs}:
            raise LookupError(f"missing sheets: {', '.join(sorted(missing))}")

        def locate_part(rel_key: str) -> dict:
            return build_member_source(
                source, stream, book.getinfo(part_paths[rel_key])
            )

        strings = (
            locate_part("sharedStrings") if "sharedStrings" in part_paths else None
        )
        if needs_join := bool(strings) and _size(strings) > small:
            yield {
                "sheet_no": 0,
                "joined": True,
                "size": _size(strings),
                "part": {"strings": strings, "before": 0},
            }
        for sheet_no, tab in enumerate(tabs, start=1):
            if sheets is None or sheet_no in sheets or tab["name"] in sheets:
                sheet = locate_part(tab["id"])
                part = {
                    "source": sheet,
                    "strings": None if needs_join else strings,
                    "before": 0,
                }
                yield {
                    "sheet_no": sheet_no,
                    "sheet": tab["name"],
                    "joined": needs_join,
                    "size": _size(sheet),
                    "part": part,
                }


def _split_part(size: int, part: dict) -> Iterator[dict]:
    """Split a large part into chunks with a row or string offset in ``before``. Corruption yields a final error chunk."""
    source_key, *split_args = (
        ("source", "sheetData", "row", size, "r")
        if part["source"]
        else ("strings", "sst", "si", size)
    )
    try:
        with open_source(part[source_key]) as stream:
            for chunk_no, (document, before) in enumerate(
                split_xml_items(stream, *split_args), start=1
            ):
                chunk = {
                    source_key: {"content": document, "members": []},
                    "before": _validate_index(before),
                }
                yield {"piece_no": chunk_no, "part": part | chunk}
    except CORRUPTION_ERRORS as error:
        yield {"piece_no": 0, "part": {"problem": format_error(error)}}


def _extract_text(item: Element) -> str:
    """Return a string item's plain text or concatenated rich text runs, excluding phonetic hints."""
    if len(item) == 1 and item[0].tag.endswith("}t"):
        return item[0].text or ""
    return "".join(
        node.text or "" for node in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )


def _shared_strings(part: dict) -> Iterator[dict]:
    with open_source(part["strings"]) as stream:
        for index, item in enumerate(_elements(stream, "si"), start=part["before"]):
            yield {"number": index, "text": _extract_text(item)}


def _parse_cell_value(cell: Element) -> str | int | None:
    """Return a cell's inline value or its shared string index."""
    for child in cell:
        if child.tag.endswith("}is"):
            return _extract_text(child) or None
        if child.tag.endswith("}v") and child.text:
            return _validate_index(child.text) if cell.get("t") == "s" else child.text
    return None


def _parse_column_number(address: str, cache: dict[str, int]) -> int:
    """Return the 1-based column number of a cell address. Results are cached because every row repeats the letters."""
    letters = address.rstrip("0123456789")
    if letters in cache:
        return cache[letters]
    if not (letters.isascii() and letters.isalpha() and len(letters) <= 3):
        raise ValueError(f"bad cell address {address!r}")
    number = 0
    for letter in letters.upper():
        number = 26 * number + ord(letter) - ord("A") + 1
    cache[letters] = number
    return number


def _stored_rows(part: dict) -> Iterator[tuple[int, list[str | int | None]]]:
    """Yield each row's number and raw values, skipping ``row`` elements that anchor buttons and embedded objects."""
    row_no, column_cache = part["before"], {}
    with open_source(part["source"]) as stream:
        for row in (
            row
            for row in _elements(stream, "row")
            if not row.tag.endswith("spreadsheetDrawing}row")
        ):
            row_no, column, values = _validate_index(row.get("r", row_no + 1)), 0, {}
            for cell in row:
                column = (
                    column + 1
                    if (address := cell.get("r")) is None
                    else _parse_column_number(address, column_cache)
                )
                if (value := _parse_cell_value(cell)) is not None:
                    values[column] = value
            yield row_no, [
                values.get(number) for number in range(1, max(values, default=0) + 1)
            ]


def _read_resolved_rows(part: dict) -> Iterator[dict]:
    """Yield a sheet's rows, loading and resolving the shared strings in the same task."""
    shared_strings = (
        [string["text"] or None for string in _shared_strings(part)]
        if part["strings"]
        else []
    )
    for row_no, values in _stored_rows(part):
        cells = [
            shared_strings[value] if isinstance(value, int) else value
            for value in values
        ]
        while cells and cells[-1] is None:
            cells.pop()
        yield {"row_no": row_no, "cells": cells}


def _read_unresolved_blocks(size: int, part: dict) -> Iterator[dict]:
    """Yield a sheet's rows in blocks, leaving shared strings unresolved.

    ``wanted`` lists the block's distinct shared string indexes, and ``asks`` maps each cell to a position in that list.
    """
    for block_no, block in enumerate(batched(_stored_rows(part), size)):
        string_positions, rows = {}, []
        for row_no, values in block:
            refs = [
                (
                    string_positions.setdefault(value, len(string_positions))
                    if isinstance(value, int)
                    else None
                )
                for value in values
            ]
            cells = [None if isinstance(value, int) else value for value in values]
            rows.append({"row_no": row_no, "cells": cells, "asks": refs})
        yield {"block_no": block_no, "wanted": list(string_positions), "rows": rows}


def _decode_parts(
    parts: DataFrame,
    has_large_parts: bool,
    decode: Callable[[dict], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Repartition the parts and decode them in parallel. Large parts are first split into chunks in a separate stage."""

    def decode_chunk(part: dict) -> Iterator[dict]:
        yield from [{"problem": part["problem"]}] if part["problem"] else decode(part)

    columns = ["workbook", "sheet_no", "sheet", "part"]
    is_large = col("size") > PIECE_BYTES
    chunks = parts.where(~is_large).select(*columns, lit(1).alias("piece_no"))
    if has_large_parts:
        large_parts = repartition_for_compute(
            parts.where(is_large).select(*columns), "workbook", "sheet_no"
        )
        chunks = chunks.unionByName(
            unpack(
                large_parts,
                partial(_split_part, PIECE_BYTES),
                f"piece_no int, {_PART_SCHEMA}",
                "part",
            )
        )
    repartitioned = repartition_for_compute(chunks, "workbook", "sheet_no", "piece_no")
    return unpack(
        repartitioned,
        capture_decode_errors(decode_chunk),
        f"{schema}, problem string",
        "part",
    )


def _join_shared_strings(parts: DataFrame, has_large_parts: bool) -> DataFrame:
    """Return sheet rows with shared strings resolved by a join. Each part is decoded once; no cells are materialized.

    Only a block's first string reference carries its rows. Errors in the shared strings part have a null join key and
    match no reference, so a full outer join is needed to keep them.
    """
    strings = _decode_parts(
        parts.where("sheet_no = 0"),
        has_large_parts,
        _shared_strings,
        "number bigint, text string",
    )
    blocks = _decode_parts(
        parts.where("sheet_no > 0"),
        has_large_parts,
        partial(_read_unresolved_blocks, BLOCK_ROWS),
        _BLOCK_SCHEMA,
    )
    block_keys = ["workbook", "sheet_no", "sheet", "piece_no", "block_no"]
    refs = blocks.selectExpr("*", "posexplode_outer(wanted) AS (place, number)")
    refs = refs.selectExpr(
        *block_keys, "place", "number", "if(place > 0, NULL, rows) AS rows", "problem"
    )
    string_lookup = strings.selectExpr(
        "workbook", "number", "text", "problem AS damage"
    )
    joined = refs.join(string_lookup, ["workbook", "number"], "full").where(
        "sheet_no > 0 OR damage IS NOT NULL"
    )
    missing_string_sql = (
        "if(place >= 0 AND text IS NULL, 'no shared string ' || number, NULL)"
    )
    resolved = joined.groupBy(*block_keys).agg(
        expr("flatten(collect_list(rows)) AS rows"),
        expr("sort_array(collect_list((place, text))).text AS texts"),
        expr(f"min(coalesce(problem, damage, {missing_string_sql})) AS problem"),
    )
    cells_sql = "transform(cells, (cell, at) -> nvl(cell, nullif(texts[asks[at]], '')))"
    last_non_null_sql = (
        "nvl(array_max(transform(cells, (cell, at) -> nvl2(cell, at + 1, 0))), 0)"
    )
    rows = resolved.selectExpr(
        "*", "inline_outer(if(problem IS NULL, rows, NULL))"
    ).withColumn("cells", expr(cells_sql))
    return rows.selectExpr(
        *block_keys[:3],
        "row_no",
        f"slice(cells, 1, {last_non_null_sql}) AS cells",
        "problem",
    )


def scan_workbook_sheets(
    workbooks: DataFrame,
    sheets: Collection[str | int] | None = None,
    required: Collection[str] = (),
) -> DataFrame:
    """Return one row per stored sheet row: sheet_no, sheet, row_no, cells (null when blank) and problem.

    ``workbooks`` needs a ``source`` or ``content`` column, plus columns that identify each workbook. ``sheets`` selects
    sheets by name or 1-based position; None selects all. Rows are emitted as they are read, so a workbook that is corrupt
    or lacks a ``required`` sheet gets a ``problem`` row, which ``filter_valid_workbooks`` uses to drop its other rows.
    """
    sources = ensure_source_column(workbooks)
    keyed_sources = sources.select(
        struct(*sources.drop("source").columns).alias("workbook"), "source"
    )
    parts_schema = (
        f"{_SHEET_SCHEMA}, joined boolean, size bigint, {_PART_SCHEMA}, problem string"
    )
    find_parts = capture_decode_errors(
        partial(_locate_sheet_parts, sheets, required, SMALL_STRINGS_BYTES)
    )
    parts, get_joined_count = observe_row_count(
        unpack(keyed_sources, find_parts, parts_schema, "source"), col("joined")
    )
    parts, get_large_count = observe_row_count(parts, col("size") > PIECE_BYTES)
    parts = materialize(parts, "workbook-parts")

    has_large_parts = get_large_count() > 0
    rows = _decode_parts(
        parts.where("NOT joined"), has_large_parts, _read_resolved_rows, _ROW_SCHEMA
    ).drop("piece_no")
    if get_joined_count():
        rows = rows.union(_join_shared_strings(parts.where("joined"), has_large_parts))
    open_errors = parts.dropna(subset="problem").select("workbook", "problem")
    return rows.unionByName(open_errors, allowMissingColumns=True).select(
        "workbook.*", *rows.columns[1:]
    )


def sheet_rows(content: bytes, sheets: Collection[str | int] | None) -> Iterator[dict]:
    """Yield the rows of a small workbook that the calling task already has in memory."""
    for sheet in _locate_sheet_parts(
        sheets, (), math.inf, {"content": content, "members": []}
    ):
        yield from _read_resolved_rows(sheet["part"])


def materialize_workbook_errors(
    rows: DataFrame, workbook_keys: Sequence[str]
) -> DataFrame:
    """Materialize each ``problem`` and its workbook keys as a small table for reports and ``filter_valid_workbooks``."""
    problems = rows.dropna(subset="problem").select(*workbook_keys, "problem")
    return materialize(problems.hint("rebalance"), "failed-workbooks")


def filter_valid_workbooks(
    rows: DataFrame, workbook_keys: Sequence[str], problems: DataFrame | None = None
) -> DataFrame:
    """Return only the rows of workbooks that have no ``problem``.

    Unless ``problems`` from ``materialize_workbook_errors`` is passed, ``rows`` is scanned twice, so materialize it first.
    """
    failed_workbooks = (
        materialize_workbook_errors(rows, workbook_keys)
        if problems is None
        else problems
    )
    return lookup(
        rows, failed_workbooks.select(*workbook_keys), list(workbook_keys), "anti"
    ).drop("problem")
