"""Tests for parsing a single large sheet in parallel. All workbooks, including the corrupt ones, are synthetic."""

import io
import zipfile
from collections import Counter
from random import Random
from xml.etree.ElementTree import fromstring

import pytest
from pyspark.sql.functions import spark_partition_id

from mirante.sources import workbooks, xml_pieces
from mirante.sources.archives import list_file_sources
from mirante.sources.tree import FileTree
from mirante.sources.unpacking import CORRUPTION_ERRORS
from mirante.sources.workbooks import (
    scan_workbook_sheets,
    sheet_rows,
    filter_valid_workbooks,
)
from mirante.sources.xml_pieces import XmlChunk, split_xml_items
from tests.builders import build_zip, frame, workbook, write_files
from tests.test_large_deliveries import build_shared_strings_workbook, collect_cells

ROW_LIKE_MARKUP = [
    "<!-- <row r='9'> -->",
    "<![CDATA[</row><row>]]>",
    "<?note <row/> ?>",
    "<!--</list>-->",
    "&lt;row>é",
    "",
]


def generate_xml_list(rng: Random) -> bytes:
    prefix = rng.choice(["", "x:"])

    def generate_row() -> str:
        row_no = rng.randrange(1000)
        attributes = rng.choice(
            [
                "",
                "",
                f' r="{row_no}"',
                f"\nr = '{row_no}'",
                ' r="&#55;"',
                """ n=' r="4">'""",
            ]
        )
        text = "".join(
            rng.choices([*ROW_LIKE_MARKUP, f"<{prefix}rows/>"], k=rng.randint(0, 3))
        )
        return (
            f"<{prefix}row{attributes}>{text}</{prefix}row>"
            if text
            else f"<{prefix}row{attributes}/>"
        )

    items = "".join(
        rng.choice(ROW_LIKE_MARKUP) + generate_row() for _ in range(rng.randint(0, 30))
    )
    sibling = f"<other><{prefix}row/><{prefix}row/></other>"
    return f'<?xml version="1.0"?><top xmlns:x="x">{sibling}<{prefix}list>{items}</{prefix}list >{sibling}</top>'.encode()


def parse_chunk_items(chunks) -> list[tuple[int, str]]:
    items = []
    for document, row_no in chunks:
        for row in fromstring(document).findall("{*}list/{*}row"):
            items.append(
                (row_no := int(row.get("r", row_no + 1)), "".join(row.itertext()))
            )
    return items


def cut(document: bytes, chunk_size: int) -> list[XmlChunk]:
    return list(split_xml_items(io.BytesIO(document), "list", "row", chunk_size, "r"))


@pytest.mark.parametrize("size", [1, 17, 200, 10_000])
def test_chunking_preserves_items_and_row_numbers(monkeypatch, size):
    monkeypatch.setattr(xml_pieces, "_READ_BYTES", size)
    for seed in range(300):
        document = generate_xml_list(Random(seed))
        chunks = cut(document, size)
        expected = parse_chunk_items([(document, 0)])
        assert parse_chunk_items(chunks) == expected
        assert size > 1 or len(chunks) == max(len(expected), 1)


def test_malformed_document_fails_chunked_parsing():
    malformed_count = 0
    for seed in range(2000):
        document = generate_xml_list(rng := Random(seed))
        start = rng.randrange(len(document))
        corrupted = (
            document[:start] + document[start + rng.choice([1, 6, 40, len(document)]) :]
        )
        try:
            fromstring(corrupted)
        except CORRUPTION_ERRORS:
            malformed_count += 1
            with pytest.raises(CORRUPTION_ERRORS):
                parse_chunk_items(cut(corrupted, 30))
    assert malformed_count > 1000


@pytest.mark.parametrize("encoding, count", [("utf-16", 1), ("iso-8859-1", 2)])
def test_chunking_handles_non_utf_8_encodings(encoding, count):
    document = f'<?xml version="1.0" encoding="{encoding}"?><top><list><row>é</row><row>ã</row></list></top>'
    chunks = cut(document.encode(encoding), 1)
    assert (len(chunks), parse_chunk_items(chunks)) == (count, [(1, "é"), (2, "ã")])


def test_stream_read_ahead_is_bounded():
    stream = io.BytesIO(
        b"<top><list>" + b"<row>text</row>" * 100_000 + b"</list></top>"
    )
    for chunk_no, chunk in enumerate(
        split_xml_items(stream, "list", "row", 15_000), start=1
    ):
        assert len(chunk.document) < 15_100 and stream.tell() <= 15_000 * (chunk_no + 2)


@pytest.mark.parametrize(
    "strings_bytes", [0, 2**20], ids=["joined strings", "own strings"]
)
def test_single_sheet_is_parsed_in_parallel(
    spark, tmp_path, monkeypatch, configure, strings_bytes
):
    rows_xml, expected, row_no = [], Counter(), 0
    for index in range(600):
        row_no += 5 if (has_row_number := index % 97 == 50) else 1
        rows_xml.append(
            f"""<row{f' r="{row_no}"' * has_row_number}><c t="s"><v>{index % 200}</v></c></row>"""
        )
        expected["Lista", row_no, (f"texto {index % 200}",)] += 1
    large_xlsx = workbook(
        {"Lista": "".join(rows_xml)},
        "".join(f"<si><t>texto {i}</t></si>" for i in range(200)),
    )
    small_xlsx, expected_small = build_shared_strings_workbook(1)
    sources_df = list_file_sources(
        FileTree(
            spark,
            write_files(tmp_path, {"in/large": large_xlsx, "in/small": small_xlsx}),
            "in",
        )
    )
    configure({"spark.sql.shuffle.partitions": "6"})
    monkeypatch.setattr(workbooks, "PIECE_BYTES", 800)
    monkeypatch.setattr(workbooks, "SMALL_STRINGS_BYTES", strings_bytes)

    actual_rows = (
        scan_workbook_sheets(sources_df)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert collect_cells(actual_rows, file_path="in/large") == expected
    assert collect_cells(actual_rows, file_path="in/small") == expected_small
    if strings_bytes:
        assert (
            max(
                Counter(
                    row.task for row in actual_rows if row.file_path == "in/large"
                ).values()
            )
            < 300
        )


def repack_uncompressed(xlsx_bytes: bytes, old: bytes = b"", new: bytes = b"") -> bytes:
    archive = zipfile.ZipFile(io.BytesIO(xlsx_bytes))
    return build_zip(
        {name: archive.read(name).replace(old, new) for name in archive.namelist()},
        zipfile.ZIP_STORED,
    )


@pytest.mark.parametrize(
    "strings_bytes", [0, 2**20], ids=["joined strings", "own strings"]
)
def test_corruption_in_any_chunk_invalidates_entire_workbook(
    spark, monkeypatch, strings_bytes
):
    rows_xml = '<row><c t="s"><v>7</v></c></row>' * 300
    strings_xml = "<si><t>one</t></si>" * 300
    files = {
        "sound": workbook({"A": rows_xml}, strings_xml),
        "open row": workbook({"A": f"{rows_xml}<row>{rows_xml}"}, strings_xml),
        "open string": workbook({"A": rows_xml}, f"{strings_xml}<si>{strings_xml}"),
        "endless row number": workbook(
            {"A": f'{rows_xml}<row r="{10**30}"/>{rows_xml}'}, strings_xml
        ),
        "changed byte": repack_uncompressed(
            workbook({"A": rows_xml}, strings_xml)
        ).replace(b"<v>7", b"<v>8", 1),
    }
    monkeypatch.setattr(workbooks, "PIECE_BYTES", 1000)
    monkeypatch.setattr(workbooks, "SMALL_STRINGS_BYTES", strings_bytes)
    df = scan_workbook_sheets(
        frame(spark, "name string, content binary", files.items())
    )
    valid_rows = filter_valid_workbooks(df, ["name"]).collect()
    assert (
        collect_cells(valid_rows)
        == collect_cells(valid_rows, name="sound")
        == Counter(("A", n + 1, ("one",)) for n in range(300))
    )


def test_control_anchor_is_not_parsed_as_data_row():
    anchor = b'<row xmlns="http://schemas.openxmlformats.org/drawingml/2006/spreadsheetDrawing">4</row>'
    xlsx_bytes = repack_uncompressed(
        workbook({"A": [["x"]]}),
        b"</sheetData>",
        b"</sheetData><controls>%b</controls>" % anchor,
    )
    assert list(sheet_rows(xlsx_bytes, None)) == [{"row_no": 1, "cells": ["x"]}]
