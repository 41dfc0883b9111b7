"""Tests for the raw file readers. All corrupt files are synthetic."""

import zipfile
from collections import Counter

import pyarrow as pa
import pytest

from mirante.sources import lines, unpacking
from mirante.sources.archives import scan_zip_members
from mirante.sources.delimited import DelimitedFiles, validate_header
from mirante.sources.responses import parse_responses
from mirante.sources.tree import FileTree
from mirante.sources.workbooks import (
    FIRST_SHEET,
    scan_workbook_sheets,
    sheet_rows,
    filter_valid_workbooks,
)
from tests.builders import BOM, build_zip, frame, to_row_multiset, workbook, write_files


def binaries(spark, **contents):
    return frame(spark, "name string, content binary", contents.items())


def test_columns_are_mapped_by_header_name_per_file(spark, tmp_path):
    files = {
        "in/a+b 100%/é.txt": f"{BOM}a;b\r\n1;2\r\n\r\n3\r\n",
        "in/deep/er/swapped.txt": '"b";"x;y";a\n"p;""q""";-; 07 ;surplus\nNA;;\n',
        "in/lacking.txt": "a\n9",
        "in/header only.txt": "a;b\n",
        "in/empty.txt": "",
        "in/other.bak": "a;b\n0;0\n",
    }
    reader = DelimitedFiles(
        FileTree(spark, write_files(tmp_path / "my root", files), "in", "*.txt")
    )

    records_df = reader.read({"one": "a", "two": "b"}, null_tokens=["NA"])
    assert to_row_multiset(records_df, "file_path", "one", "two") == Counter(
        [
            ("in/a+b 100%/é.txt", "1", "2"),
            ("in/a+b 100%/é.txt", "3", None),
            ("in/deep/er/swapped.txt", " 07 ", 'p;"q"'),
            ("in/deep/er/swapped.txt", None, None),
            ("in/lacking.txt", "9", None),
        ]
    )
    assert reader.all_headings() == ["a", "b", "x;y"]
    errors_df = reader.headers.select("file_path", validate_header(["a", "b"])).dropna()
    assert to_row_multiset(errors_df) == Counter(
        [("in/lacking.txt", "missing headings: b"), ("in/empty.txt", "empty file")]
    )


def test_reads_hidden_files_and_whitespace_only_lines(spark, tmp_path):
    paths = [
        "in/_old/1.txt",
        "in/a/_2.txt",
        "in/a/.3.txt",
        "in/.b/_c/4.txt",
        "in/_5.txt",
    ]
    tree = FileTree(
        spark, write_files(tmp_path, dict.fromkeys(paths, "a;b\n  \n\r\n1;2")), "in"
    )
    records_df = DelimitedFiles(tree).read({"a": "a", "b": "b"})
    expected = Counter(
        (path, *fields) for path in paths for fields in [("  ", None), ("1", "2")]
    )
    assert to_row_multiset(records_df, "file_path", "a", "b") == expected


@pytest.mark.parametrize("multiline", [False, True])
def test_reads_long_header_without_full_scan_and_rows_in_one_pass(
    spark, tmp_path, monkeypatch, multiline
):
    long_name = "b" * 200_000
    original_read = FileTree.read
    bytes_read = spark.sparkContext.accumulator(0)

    def counting_read(tree, files_df, decode, *read_args):
        def counting_decode(stream, *decode_args):
            yield from decode(stream, *decode_args)
            bytes_read.add(stream.tell())

        return original_read(tree, files_df, counting_decode, *read_args)

    monkeypatch.setattr(FileTree, "read", counting_read)
    root = write_files(tmp_path, {"in/big.csv": f"a;{long_name}\n" + "1;2\n" * 500_000})
    reader = DelimitedFiles(FileTree(spark, root, "in"), multiline=multiline)
    assert reader.headers.first().headings == ["a", long_name]
    assert bytes_read.value < 2 * len(long_name)

    plan = reader.read({"a": "a"})._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BatchScan") == 1 and "Sort" not in plan and "Join" not in plan


def test_preserves_header_line_breaks_and_quoted_carriage_returns(spark, tmp_path):
    files = {"in/1.csv": '"two\r\nlines";a;b\r\n-;"x\r";"y\r"\r\n'}
    reader = DelimitedFiles(
        FileTree(spark, write_files(tmp_path, files), "in"), multiline=True
    )
    assert reader.all_headings() == ["two\r\nlines", "a", "b"]
    assert to_row_multiset(reader.read({"a": "a", "b": "b"}), "a", "b") == Counter(
        [("x\r", "y\r")]
    )


@pytest.mark.parametrize("block_bytes", [5, 700])
def test_splitting_large_file_drops_only_the_header(
    spark, tmp_path, monkeypatch, as_if_large, block_bytes
):
    monkeypatch.setattr(lines, "BLOCK_BYTES", block_bytes)
    text = "".join(f"São {number};{number}\r\n" for number in range(300))
    root = write_files(
        tmp_path, {"in/big.csv": f"Município;n\n{text}".encode("latin-1")}
    )
    tree = FileTree(spark, root, "in")
    reader = DelimitedFiles(tree, "ISO-8859-1")
    column_mapping = {"n": "n", "town": "Município"}

    assert lines.read_blocks(tree, tree.listing).count() > 3
    assert to_row_multiset(reader.read(column_mapping), "n", "town") == Counter(
        (str(n), f"São {n}") for n in range(300)
    )
    numbered_df = reader.read(column_mapping, numbered=True)
    assert to_row_multiset(numbered_df, "n", "record_no") == Counter(
        (str(n), n + 1) for n in range(300)
    )


def test_multiline_records_are_numbered_per_file(spark, tmp_path, as_if_large):
    crlf_text = f'{BOM}a;b\r\n"x\ny";\\\r\n\r\n;"z\r\n""q"""\r\n5" pipe;\r\n"";""\r\n'
    files = {
        "in/1.csv": crlf_text,
        "in/2.csv": "\nb\n" + "\n".join("123456789"),
        "in/3.csv": "\r\na\r\nlast",
    }
    reader = DelimitedFiles(
        FileTree(spark, write_files(tmp_path, files), "in"), multiline=True
    )
    records_df = reader.read({"a": "a", "b": "b"}, numbered=True)

    expected = [
        ("in/1.csv", 1, "x\ny", "\\"),
        ("in/1.csv", 2, None, 'z\r\n"q"'),
        ("in/1.csv", 3, '5" pipe', None),
    ]
    expected += [("in/1.csv", 4, None, None), ("in/3.csv", 1, "last", None)]
    expected += [("in/2.csv", n, None, str(n)) for n in range(1, 10)]
    assert to_row_multiset(records_df, "file_path", "record_no", "a", "b") == Counter(
        expected
    )


def test_scans_zip_members_and_handles_corrupt_archives(spark):
    valid_zip = build_zip({"pasta/": "", "pasta/é.txt": "olá", "vazio.bin": ""})
    bad_crc_zip = build_zip(
        {"good.txt": "fine", "bad.txt": "original"}, zipfile.ZIP_STORED
    ).replace(b"original", b"tampered")
    no_utf8_flag_zip = build_zip({"XX.txt": "a"}).replace(b"XX", "é".encode())
    files_df = binaries(
        spark,
        sound=valid_zip,
        cut=valid_zip[:40],
        flipped=bad_crc_zip,
        unflagged=no_utf8_flag_zip,
        bare=build_zip({}),
    )

    def collect_members(**options):
        members_df = scan_zip_members(files_df, **options).selectExpr(
            "name", "member_no", "member_name", "string(content)"
        )
        return set(to_row_multiset(members_df))

    common_rows = {
        ("sound", 1, "pasta/é.txt", "olá"),
        ("cut", 0, None, None),
        ("unflagged", 1, "é.txt", "a"),
    }
    assert collect_members(all_or_nothing=True) == common_rows | {
        ("sound", 2, "vazio.bin", ""),
        ("flipped", 0, None, None),
    }
    assert collect_members(suffix=".txt") == common_rows | {
        ("flipped", 1, "good.txt", "fine"),
        ("flipped", 2, "bad.txt", None),
    }


def test_workbook_cells_preserve_raw_text_and_position(spark):
    rich_text_runs = "<r><t> two </t></r><r><t>runs &amp;</t></r><rPh><t>hint</t></rPh>"
    shared_strings = f"<si><t>plain</t></si><si>{rich_text_runs}</si><si><t/></si>"
    sparse_sheet = (
        '<row r="2"><c r="B2" t="s"><v>1</v></c><c t="s"><v>0</v></c><c t="s"><v>2</v></c><c r="F2" s="1"/></row>'
        '<row><c r="AB3"><f>1+1</f><v>2.50</v></c></row>'
    )
    files_df = binaries(
        spark,
        book=workbook(
            {"Capa": [["x", None, "007"]], "Dados": sparse_sheet}, shared_strings
        ),
    )

    def read_rows(*args):
        return [
            tuple(row)[1:5] for row in scan_workbook_sheets(files_df, *args).collect()
        ]

    cover_rows = [(1, "Capa", 1, ["x", None, "007"])]
    data_rows = [
        (2, "Dados", 2, [None, " two runs &", "plain"]),
        (2, "Dados", 3, [None] * 27 + ["2.50"]),
    ]
    assert (read_rows(), read_rows(FIRST_SHEET), read_rows(["Dados"])) == (
        cover_rows + data_rows,
        cover_rows,
        data_rows,
    )


def test_corrupt_or_incomplete_workbook_yields_only_an_error(spark):
    files_df = binaries(
        spark,
        cut=workbook({"A": [["x"]]})[:99],
        empty=b"",
        no_workbook=build_zip({"a.txt": "a"}),
        bad_second_sheet=workbook({"A": [["x"]], "B": "<row>"}),
        bad_string=workbook({"A": '<row><c t="s"><v>5</v></c></row>'}),
        lacks_sheet=workbook({"B": [["x"]]}),
    )
    result_df = scan_workbook_sheets(files_df, required=["A"])
    assert to_row_multiset(
        result_df.dropna(subset="problem"), "name"
    ) == to_row_multiset(files_df, "name")
    assert filter_valid_workbooks(result_df, ["name"]).isEmpty()


def test_large_workbook_is_decoded_lazily_in_batches(monkeypatch):
    monkeypatch.setattr(unpacking, "BATCH_ROWS", 10)
    input_batch = pa.record_batch({"content": [workbook({"A": [["x"]] * 95})]})
    decoded_rows = []

    def decode(content):
        return (decoded_rows.append(row) or row for row in sheet_rows(content, None))

    batches = unpacking._decode_batches(
        input_batch, "content", decode, pa.struct({"row_no": pa.int64()})
    )
    assert [len(decoded_rows) for _ in batches] == [*range(10, 100, 10), 95]


def test_response_fields_are_mapped_by_label(spark):
    valid_bodies = [
        '[{"V": "Valor", "M": "M\\u00eas"}, {"V": "1", "M": "jan"}, {"M": "fev"}]'
        + " " * 99,
        '[{"M": "Valor"}, {"M": "2", "V": "ignored"}]',
        '[{"V": "Valor"}]',
    ]
    header = '{"V": "Valor"}'
    malformed_bodies = [
        None,
        "",
        "[]",
        header,
        f'[{header}, {{"V": "1',
        f"[{header}, 3]",
        f"[{header}] x",
    ]
    body = f'[{header}, {{"V": "1"}}]'
    malformed_bodies += [
        body * 2,
        f"{body},{body}",
        f"{body}]",
        body.replace('"', "'"),
        f"{body} junk{' ' * 70}",
    ]
    responses_df = frame(
        spark, "id int, body string", enumerate(valid_bodies + malformed_bodies)
    )
    parsed_df = parse_responses(responses_df, {"value": "Valor", "month": "Mês"})

    valid_rows = to_row_multiset(
        parsed_df.where("problem IS NULL"), "id", "element_no", "value", "month"
    )
    assert valid_rows == Counter(
        [(0, 1, "1", "jan"), (0, 2, None, "fev"), (1, 1, "2", None)]
    )
    assert sorted(
        row.id for row in parsed_df.dropna(subset="problem").collect()
    ) == list(range(3, 15))
