"""Tests for parallel reads of a large directory, text file, archive or workbook. The corrupt files are synthetic."""

import csv
import io
import os
import zipfile
from collections import Counter
from random import Random

import pytest
from pyspark import TaskContext
from pyspark.accumulators import AccumulatorParam
from pyspark.sql.functions import col, expr, get, lit, nullif, spark_partition_id

from mirante.functions.numbers import parse_integer
from mirante.sources import archives, lines, storage, tree, workbooks
from mirante.sources.archives import (
    list_zip_members,
    scan_zip_members,
    list_file_sources,
)
from mirante.sources.delimited import DelimitedFiles, split_fields
from mirante.sources.tree import FileTree
from mirante.sources.workbooks import scan_workbook_sheets, filter_valid_workbooks
from tests.builders import BOM, build_zip, frame, to_row_multiset, workbook, write_files


class ListAccumulatorParam(AccumulatorParam):
    def zero(self, value):
        return []

    def addInPlace(self, acc, items):
        return acc + items


@pytest.fixture
def calls_of(spark, monkeypatch):
    """Patch an executor-side function with a spy that records each call's task attempt ID and last argument."""

    def install_spy(module, name):
        calls = spark.sparkContext.accumulator([], ListAccumulatorParam())
        original_func = getattr(module, name)

        def spy(*args):
            calls.add([(TaskContext.get().taskAttemptId(), args[-1])])
            return original_func(*args)

        monkeypatch.setattr(module, name, spy)
        return lambda: calls.value

    return install_spy


@pytest.fixture
def many_tasks(configure):
    configure({"spark.sql.shuffle.partitions": "6"})


def count_nonempty_partitions(df) -> int:
    return df.select(spark_partition_id()).distinct().count()


@pytest.mark.parametrize("turn", [1, 32])
def test_single_root_tree_is_listed_in_parallel(
    spark, tmp_path, monkeypatch, calls_of, many_tasks, turn
):
    paths = [
        f"in/only/_one/{month}/.day {day}/{day}.txt"
        for month in range(50)
        for day in range(2)
    ] + ["in/top.txt"]
    root = write_files(
        tmp_path, dict.fromkeys([*paths, "in/only/other.bak", "beside/1.txt"], "x")
    )
    (tmp_path / "in" / "empty").mkdir()
    monkeypatch.setattr(tree, "FOLDERS_PER_TURN", turn)
    list_calls = calls_of(tree, "FileSelector")

    listing_df = FileTree(spark, root, "in", "*.txt").listing
    assert to_row_multiset(listing_df, "file_path", "size") == {
        (path, 1): 1 for path in paths
    }
    assert sorted(folder for _, folder in list_calls()) == sorted(
        folder for folder, _, _ in os.walk(f"{root}/in")
    )
    assert (
        max(Counter(task_id for task_id, _ in list_calls()).values())
        < len(list_calls()) / 3
    )


def test_subtree_reuses_parent_listing(spark, tmp_path, calls_of):
    root = write_files(
        tmp_path, dict.fromkeys(["a/1.x", "a/2.y", "ab/3.x", "c/4.x"], "")
    )
    file_tree = FileTree(spark, root, ["a", "ab"])
    list_calls = calls_of(tree, "FileSelector")
    assert [
        to_row_multiset(file_tree.part(subdir, ".x").listing, "file_path")
        for subdir in "ac"
    ] == [{("a/1.x",): 1}, {}]
    assert len(list_calls()) == 2


def parse_with_csv_module(files: dict[str, bytes], encoding: str) -> Counter:
    expected = Counter()
    for name, content in files.items():
        stream = io.StringIO(content.decode(encoding, "replace"), newline="")
        for record_no, fields in list(
            enumerate(filter(None, csv.reader(stream, delimiter=";")))
        )[1:]:
            expected[
                name, record_no, *(field or None for field in [*fields, "", ""][:3])
            ] += 1
    return expected


@pytest.mark.parametrize(
    "block_bytes, encoding", [(1, "UTF-8"), (7, "ISO-8859-1"), (40, "UTF-8")]
)
def test_split_reads_match_csv_module_for_random_quotes_and_newlines(
    spark, tmp_path, monkeypatch, block_bytes, encoding
):
    rng = Random(block_bytes)
    tokens = [
        *(text.encode() for text in ['"', '""', ';"', "é", BOM, *'";\n\n\rx']),
        b"\xc3",
    ]
    headers = [
        "a;b;c\n",
        "\r\n\na;b;c\r",
        *([f'{BOM}"a";b;c;"d\ne"\r\n', f"{BOM}\na;b;c\n"] * (encoding == "UTF-8")),
    ]
    files = {
        f"in/{i}.csv": rng.choice(headers).encode()
        + b"".join(rng.choices(tokens, k=rng.randint(0, 120)))
        for i in range(40)
    }
    files |= {"in/empty.csv": b"", "in/blank.csv": b"\n\r\n"}
    monkeypatch.setattr(lines, "BLOCK_BYTES", block_bytes)
    reader = DelimitedFiles(
        FileTree(spark, write_files(tmp_path, files), "in"), encoding, multiline=True
    )
    actual = to_row_multiset(
        reader.read(dict(zip("abc", "abc"))), "file_path", "record_no", *"abc"
    )
    assert actual == parse_with_csv_module(
        files, "utf-8-sig" if encoding == "UTF-8" else encoding
    )


def test_single_multiline_csv_is_read_in_parallel(
    spark, tmp_path, monkeypatch, many_tasks
):
    buffer = io.StringIO()
    record_like_field = "1;2;3\n" * 900
    rows = [
        (n, f'Rua {n};\n"fundos"\r\n', record_like_field if n == 500 else '5" pipe')
        for n in range(1500)
    ]
    csv.writer(buffer, delimiter=";").writerows(["abc", *rows])
    files = {"in/one.csv": buffer.getvalue().encode()}
    monkeypatch.setattr(lines, "BLOCK_BYTES", 1000)
    reader = DelimitedFiles(
        FileTree(spark, write_files(tmp_path, files), "in"), multiline=True
    )

    df = reader.read(dict(zip("abc", "abc")))
    assert to_row_multiset(
        df, "file_path", "record_no", *"abc"
    ) == parse_with_csv_module(files, "utf-8")
    assert count_nonempty_partitions(df) == 6


def test_reader_matches_column_expressions_for_field_and_integer_parsing(
    spark, tmp_path
):
    rng = Random(5)
    raw_lines = [
        "".join(rng.choices(['"', '"', ";", " ", "7", "0", "-", "+", "\t", "x"], k=6))
        for _ in range(2000)
    ]
    raw_lines += [
        str(2**31 - 1),
        str(2**31),
        str(-(2**31)),
        "0" * 5000 + "1",
        "9" * 5000,
        "٣",
        "1.0",
        "1_0",
        "\0" "1",
    ]
    root = write_files(tmp_path, {"in/1.txt": "\n".join(["a;b", *raw_lines])})
    actual_df = DelimitedFiles(FileTree(spark, root, "in")).read(
        {"n": "a", "a": "a", "b": "b"}, types={"n": "int"}
    )

    col_a, col_b = (
        nullif(get(split_fields("line"), index), lit("")) for index in (0, 1)
    )
    expected_df = frame(spark, "line string", zip(raw_lines)).select(
        parse_integer(col_a, "int"), col_a, col_b
    )
    assert to_row_multiset(actual_df, "n", "a", "b") == to_row_multiset(expected_df)


@pytest.fixture(scope="module")
def two_files(spark, tmp_path_factory):
    files = {
        "in/x.txt": "uf;name\n52;Sol\n 052;Lua\n29;Mar\n;Sol\n52x;\n",
        "in/y.txt": "name;uf\nRio;52\nÉden;35\nNA",
    }
    reader = DelimitedFiles(
        FileTree(spark, write_files(tmp_path_factory.mktemp("landing"), files), "in")
    )
    return lambda **options: reader.read(
        {"uf": "uf", "name": "name"}, None, ["NA"], types={"uf": "int"}, **options
    )


def count_scan_output_rows(df) -> int:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .longMetric("numOutputRows")
        .value()
    )


@pytest.mark.parametrize(
    "condition",
    [
        "uf = 52",
        "uf NOT IN (29, 35) AND name > 'Lua'",
        "NOT uf <=> 52 AND name IS NULL",
        "uf IN (29, NULL) AND name LIKE '%a%' AND name LIKE 'M%'",
        "file_path LIKE '%y.txt' AND record_no BETWEEN 2 AND 3 AND uf < 52",
    ],
)
def test_predicates_are_pushed_down_to_reader(two_files, condition):
    filtered_df = two_files(numbered=True, where=expr(condition))
    expected = to_row_multiset(two_files(numbered=True).where(condition))
    assert to_row_multiset(filtered_df.select("*")) == expected
    assert count_scan_output_rows(filtered_df) == expected.total() > 0


def test_unsupported_predicates_are_applied_after_scan(two_files):
    condition = "uf = 52 AND length(name) + uf > 0 AND (name = 'Sol' OR name = 'Rio') AND received_at > '2000-01-01'"
    df = two_files(where=expr(condition))
    assert (count_scan_output_rows(df), df.count()) == (3, 2)


def test_file_path_filter_prunes_other_files(spark, tmp_path):
    reader = DelimitedFiles(
        FileTree(spark, write_files(tmp_path, {"in/1": "a\n1", "in/2": "a\n2"}), "in")
    )
    df = reader.read({"a": "a"}, where=col("file_path") == "in/1")
    (tmp_path / "in" / "2").unlink()
    assert to_row_multiset(df, "a") == {("1",): 1}


def test_filters_do_not_leak_between_queries(two_files):
    df = two_files()
    assert [df.where("uf = 29").count(), df.count()] == [1, 8]
    assert to_row_multiset(df.where("uf = 29").union(df.where("uf = 35")), "name") == {
        ("Mar",): 1,
        ("Éden",): 1,
    }


@pytest.mark.parametrize(
    "method", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_LZMA]
)
def test_no_task_reads_entire_archive(spark, tmp_path, monkeypatch, many_tasks, method):
    members = {f"pasta/{i} é.bin": Random(i).randbytes(100_000) for i in range(40)}
    zip_bytes = b"a program that unpacks what follows" + build_zip(members, method)
    sources_df = list_file_sources(
        FileTree(spark, write_files(tmp_path, {"in/big 100%.zip": zip_bytes}), "in")
    )
    bytes_read = spark.sparkContext.accumulator([], ListAccumulatorParam())

    class CountingFileIO(io.FileIO):
        def readinto(self, buffer):
            bytes_read.add(
                [
                    {
                        TaskContext.get().taskAttemptId(): (
                            num_bytes := super().readinto(buffer)
                        )
                    }
                ]
            )
            return num_bytes

    monkeypatch.setattr(
        archives,
        "open_file",
        lambda _, path: io.BufferedReader(CountingFileIO(tmp_path / path)),
    )
    assert to_row_multiset(
        scan_zip_members(sources_df), "member_name", "content"
    ) == Counter(members.items())
    task_bytes = sum(map(Counter, bytes_read.value), Counter())
    assert max(task_bytes.values()) < len(zip_bytes) / 2 and len(
        zip_bytes
    ) < task_bytes.total() < 1.2 * len(zip_bytes)


def test_file_and_binary_sources_yield_same_members_and_errors(spark, tmp_path):
    valid_zip = build_zip({"a.txt": "first", "b.txt": "second"}, zipfile.ZIP_STORED)
    files = {
        "in/sound": valid_zip,
        "in/cut": valid_zip[:-9],
        "in/empty": b"",
        "in/changed": valid_zip.replace(b"second", b"sekond"),
        "in/moved": valid_zip.replace(b"PK\3\4", b"PK\0\0", 1),
        "in/encrypted": valid_zip.replace(
            b"PK\1\2\x14\3\x14\0\0", b"PK\1\2\x14\3\x14\0\1", 1
        ),
    }
    input_dfs = [list_file_sources(FileTree(spark, write_files(tmp_path, files), "in"))]
    input_dfs.append(frame(spark, "file_path string, content binary", files.items()))
    for sources_df in input_dfs:
        members_df = scan_zip_members(sources_df)
        assert set(
            to_row_multiset(
                members_df.dropna(subset="problem"), "file_path", "member_no"
            )
        ) == {
            *[
                ("in/cut", 0),
                ("in/empty", 0),
                ("in/changed", 2),
                ("in/moved", 1),
                ("in/encrypted", 1),
            ]
        }
        assert to_row_multiset(members_df.where("problem IS NULL"), "content") == {
            (b"first",): 2,
            (b"second",): 3,
        }


def test_storage_error_is_not_treated_as_file_corruption(spark, tmp_path):
    sources_df = list_file_sources(
        FileTree(
            spark, write_files(tmp_path, {"in/a.zip": build_zip({"a": "a"})}), "in"
        )
    )
    (tmp_path / "in" / "a.zip").unlink()
    with pytest.raises(Exception, match=storage.StorageError.__name__):
        list_zip_members(sources_df).collect()


def build_shared_strings_workbook(seed: int) -> tuple[bytes, Counter]:
    rng = Random(seed)
    strings = ["", "Regular", *(f"texto {i}" for i in range(40))]
    sheets, expected = {}, Counter()
    for sheet in "ABCDEFGH":
        sheets[sheet] = ""
        for row_no in range(1, 20, 2):
            cells = rng.choices(
                [None, "7.50", "Regular", "", rng.choice(strings)], k=rng.randint(0, 5)
            )
            cells_xml = (
                (
                    f't="s"><v>{strings.index(text)}'
                    if text in strings
                    else f"><v>{text or ''}"
                )
                for text in cells
            )
            sheets[
                sheet
            ] += f'<row r="{row_no}">{"".join(f"<c {cell}</v></c>" for cell in cells_xml)}</row>'
            while cells and not cells[-1]:
                cells.pop()
            expected[sheet, row_no, tuple(text or None for text in cells)] += 1
    return (
        workbook(sheets, "".join(f"<si><t>{text}</t></si>" for text in strings)),
        expected,
    )


def collect_cells(rows, **filters) -> Counter:
    matching_rows = (
        row
        for row in rows
        if all(row[column] == value for column, value in filters.items())
    )
    return Counter((row.sheet, row.row_no, tuple(row.cells)) for row in matching_rows)


def test_parses_sheets_in_parallel_and_shared_strings_once(
    spark, tmp_path, calls_of, many_tasks, as_if_large
):
    content, expected = build_shared_strings_workbook(1)
    sources_df = list_file_sources(
        FileTree(spark, write_files(tmp_path, {"in/book.xlsx": content}), "in")
    )
    sheet_reads = calls_of(workbooks, "_stored_rows")
    shared_string_reads = calls_of(workbooks, "_shared_strings")

    assert collect_cells(scan_workbook_sheets(sources_df).collect()) == expected
    assert (
        len(sheet_reads()) == 8 and len({task_id for task_id, _ in sheet_reads()}) > 2
    )
    assert len(shared_string_reads()) == 1


@pytest.mark.parametrize("method", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED])
def test_shared_strings_are_resolved_per_workbook_in_mixed_size_archive(
    spark, tmp_path, monkeypatch, method
):
    cases = {f"{seed}.xlsx": build_shared_strings_workbook(seed) for seed in (2, 3)}
    small_xlsx = workbook(
        {"A": '<row><c t="s"><v>0</v></c></row>'}, "<si><t>own</t></si>"
    )
    cases["small.xlsx"] = small_xlsx, {("A", 1, ("own",)): 1}
    zip_bytes = build_zip(
        {name: content for name, (content, _) in cases.items()}, method
    )
    monkeypatch.setattr(workbooks, "SMALL_STRINGS_BYTES", 500)
    monkeypatch.setattr(archives, "BUFFERED_BYTES", len(small_xlsx))

    members_df = list_zip_members(
        list_file_sources(
            FileTree(spark, write_files(tmp_path, {"in/a.zip": zip_bytes}), "in")
        )
    )
    rows = scan_workbook_sheets(members_df.select("member_name", "source")).collect()
    for name, (_, expected) in cases.items():
        assert collect_cells(rows, member_name=name) == expected


def test_corruption_is_detected_when_shared_strings_are_joined(spark, as_if_large):
    format_row = '<row><c t="s"><v>{}</v></c></row>'.format
    strings_xml = "<si><t>one</t></si>"
    files = {
        "sound": workbook({"A": format_row(0), "B": ""}, strings_xml),
        "unlisted string": workbook(
            {"A": format_row(0) * 9 + format_row(1)}, strings_xml
        ),
        "negative string": workbook({"A": format_row(-1)}, strings_xml),
        "broken strings": workbook({"A": format_row(0)}, f"{strings_xml}<si>"),
        "broken sheet": workbook({"A": format_row(0), "B": "<row>"}, strings_xml),
    }
    df = scan_workbook_sheets(
        frame(spark, "name string, content binary", files.items())
    )
    assert {row.name for row in df.dropna(subset="problem").collect()} == set(files) - {
        "sound"
    }
    assert [
        (row.name, row.cells) for row in filter_valid_workbooks(df, ["name"]).collect()
    ] == [("sound", ["one"])]
