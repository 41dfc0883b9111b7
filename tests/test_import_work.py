"""Tests that imports avoid redundant work. All input files, including the corrupt ones, are synthetic."""

from collections import Counter

import pytest

from mirante.plans.landing.imports import load_registry_entries, import_deliveries
from mirante.plans.providers.files import scan_registry_archives
from mirante.sources import lines, records, storage, tree
from mirante.sources.delimited import DelimitedFiles
from mirante.sources.responses import scan_saved_responses
from mirante.sources.workbooks import sheet_rows
from mirante.workspace import materialize
from tests.builders import (
    BOM,
    build_zip,
    write_daily_deliveries,
    published,
    to_row_multiset,
    with_read_counter,
    workbook,
    write_files,
)


@pytest.mark.parametrize("multiline", [False, True])
def test_only_multi_block_files_are_prescanned(spark, tmp_path, monkeypatch, multiline):
    prescan_count = spark.sparkContext.accumulator(0)
    layout_cls = type(records.get_record_layout("UTF-8", multiline))
    original_survey = layout_cls.survey
    monkeypatch.setattr(
        layout_cls,
        "survey",
        lambda *args: prescan_count.add(1) or original_survey(*args),
    )
    monkeypatch.setattr(lines, "BLOCK_BYTES", 10)
    files = {
        "empty": b"",
        "blank": b"\n\r\n",
        "header": b"n",
        "full": b"n\n7\n\n7\r\n99",
        "split": b"n\n1\n2\n3\nx\n5",
    }
    reader = DelimitedFiles(
        tree.FileTree(spark, write_files(tmp_path, files), ""), multiline=multiline
    )
    result_df = reader.read(
        {"n": "n"}, null_tokens=["99"], numbered=True, types={"n": "int"}
    )

    expected = {"full": [7, 7, None], "split": [1, 2, 3, None, 5]}
    assert to_row_multiset(result_df, "file_path", "record_no", "n") == Counter(
        (name, *record)
        for name, values in expected.items()
        for record in enumerate(values, start=1)
    )
    assert prescan_count.value == 2


def test_file_system_is_opened_once_per_root(tmp_path, monkeypatch):
    root = "file:" + write_files(tmp_path, {"a": b"1", "b": b"2"})
    opened_roots = []
    open_file_system = storage.open_file_system
    monkeypatch.setattr(
        storage,
        "open_file_system",
        lambda uri: opened_roots.append(uri) or open_file_system(uri),
    )
    assert [storage.open_file(root, name).read() for name in "aba"] == [
        b"1",
        b"2",
        b"1",
    ]
    assert opened_roots == [root]


def test_repeated_missing_and_invalid_cell_addresses():
    row_xml = '<row><c r="B1"><v>1</v></c><c><v>2</v></c><c r="a1"><v>3</v></c></row>'
    assert [row["cells"] for row in sheet_rows(workbook({"a": row_xml * 2}), None)] == [
        ["3", "1", "2"]
    ] * 2
    with pytest.raises(ValueError, match="bad cell address ''"):
        list(sheet_rows(workbook({"a": row_xml + '<row><c r=""/></row>'}), None))


def test_import_lists_files_once_and_preserves_edge_case_values(
    spark, tmp_path, monkeypatch
):
    listings = []
    monkeypatch.setattr(
        tree,
        "materialize",
        lambda df, label: listings.append(label) or materialize(df, label),
    )
    bodies = ["", BOM, f"{BOM}{BOM}é", f"a|{BOM}"]
    files = {f"survey/t1_n1_{i}.json": body.encode() for i, body in enumerate(bodies)}
    files["survey/t1_n1_cut.json"] = BOM.encode()[:2]
    files["revenue/a.xlsx"] = workbook(
        {"Capa": [[None, "x", None, "y"], [], [None, "x", None, "y"]]}
    )
    files["wellbeing/a.bak"] = files["other/survey/t1_n1_.json"] = b"[]"
    imported_df = import_deliveries(
        spark, str(tmp_path), write_daily_deliveries(tmp_path, files)
    )

    assert to_row_multiset(imported_df, "id", "record") == Counter(
        [(1, "a.xlsx|Capa|1||x||y"), (1, "a.xlsx|Capa|3||x||y")]
        + [(1, "1|1|"), (2, "1|1|"), (3, f"1|1|{BOM}é"), (4, f"1|1|a|{BOM}")]
    )
    assert len(listings) == 1


def test_registry_load_scans_for_corrupt_workbooks_once(spark, tmp_path):
    valid_workbook = workbook({"a": [["Nome Fantasia"], ["Sol"], ["Sol"], [None]]})
    files = {
        "registry/a.zip": build_zip({"good.xlsx": valid_workbook, "bad.xlsx": "junk"}),
        "registry/b.zip": "junk",
    }
    file_tree = tree.FileTree(
        spark, write_daily_deliveries(tmp_path, files), "registry"
    )
    raw_df = materialize(scan_registry_archives(file_tree), "sheet-rows")
    rows_read = spark.sparkContext.accumulator(0)
    entries_df = load_registry_entries(
        file_tree, with_read_counter(raw_df, rows_read), str(tmp_path)
    )

    assert rows_read.value == raw_df.count()
    assert to_row_multiset(entries_df, "nome_fantasia") == {("Sol",): 2}
    rejected = published(tmp_path / "rejected" / "provider_rows")
    assert sorted(record["member_name"] for record in rejected) == ["", "bad.xlsx"]


@pytest.mark.parametrize("is_large", [False, True])
def test_responses_are_shuffled_only_if_ids_cannot_be_broadcast(
    spark, tmp_path, request, configure, is_large
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    if is_large:
        request.getfixturevalue("as_if_large")
    files = {
        "t1_n1_z.json": b"[]",
        "other.json": b"[]",
        "t1_n1_cut.json": b"\xc3",
        "t1_n1_b.json": b"",
    }
    files["again/t1_n1_z.json"] = b"[]"
    responses_df = scan_saved_responses(
        tree.FileTree(spark, write_daily_deliveries(tmp_path, files), "")
    )

    assert (
        "Exchange hashpartitioning"
        in responses_df._jdf.queryExecution().executedPlan().toString()
    ) == is_large
    expected = zip(files, [1, None, None, 2, 3], ["[]", "[]", None, "", "[]"])
    assert to_row_multiset(responses_df, "file_path", "response_id", "body") == Counter(
        expected
    )
