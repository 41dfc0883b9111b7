"""Tests for auditing, repairing and withdrawing releases. Tables and corruption are synthetic."""

import shutil
from collections import Counter
from hashlib import sha256
from pathlib import Path
from random import Random

import pytest

from mirante.plans.dashboard.upkeep import (
    dashboard_release_audit,
    dashboard_release_repair,
    dashboard_release_withdrawal,
)
from mirante.sinks import seals
from mirante.sinks.publish import sink_delimited
from mirante.sinks.releases import (
    ReleaseDraft,
    get_current_release,
    list_published_releases,
    withdraw_release,
)
from mirante.sinks.seals import (
    UnrecoverableFileError,
    file_digests,
    inspect_copies,
    repair_copies,
    seal,
)
from mirante.sources.tree import FileTree
from tests.builders import to_row_multiset, write_files
from tests.test_releases import (
    MONDAY,
    TUESDAY,
    local,
    publish,
    shown,
    stopping_at_rename,
    read_visible_files,
)


def read_active_files(directory: Path) -> dict[Path, bytes]:
    return {
        path: content
        for path, content in read_visible_files(directory).items()
        if path.parts[0] != "_replaced"
    }


def editions(spark, destination: str) -> list[tuple]:
    return [
        (release.run_date, release.revision)
        for release in list_published_releases(spark, destination)
    ]


def test_digest_covers_all_blocks_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(seals, "DIGEST_BLOCK_BYTES", 10)
    files = {
        f"t/part {size}": Random(size).randbytes(size) for size in (0, 1, 10, 11, 995)
    }

    def compute_digest(content: bytes) -> str:
        block_digests = (
            sha256(content[start : start + 10]).hexdigest()
            for start in range(0, len(content) or 1, 10)
        )
        return sha256("".join(block_digests).encode()).hexdigest()

    tree = FileTree(
        spark,
        write_files(tmp_path, files | {"t/.part.crc": "x", "_replaced/1/t/part": "x"}),
        "",
    )
    assert to_row_multiset(file_digests(tree)) == Counter(
        (path, len(data), compute_digest(data)) for path, data in files.items()
    )


def test_repair_succeeds_when_no_replica_is_fully_intact(spark, tmp_path):
    first_dir, second_dir, missing_dir = (
        tmp_path / name for name in ("first", "second copy", "gone")
    )
    part_files = {f"t/part-{i}": f"row {i}" for i in range(4)}
    seal_digests = seal(spark, write_files(first_dir, part_files), drafts=str(tmp_path))
    shutil.copytree(first_dir, second_dir)
    original_files = read_active_files(first_dir)
    replicas = [
        f"file:{directory}" for directory in (first_dir, second_dir, missing_dir)
    ]
    (listing_path,) = (path for path in seal_digests if path.endswith(".parquet"))
    write_files(
        first_dir,
        {"t/part-0": "row 9", listing_path: "cut", "t/part-1 (copy)": "row 1"},
    )
    (second_dir / "t/part-2").rename(second_dir / "t/part-7")

    assert to_row_multiset(
        repair_copies(spark, replicas, seal_digests),
        "copy",
        "file_path",
        "state",
        "outcome",
    ) == Counter(
        [
            (replicas[0], "t/part-0", "damaged", "restored"),
            (replicas[0], listing_path, "damaged", "restored"),
            (replicas[0], "t/part-1 (copy)", "stray", "set_aside"),
            (replicas[1], "t/part-2", "missing", "restored"),
            (replicas[1], "t/part-7", "stray", "set_aside"),
            *(
                (replicas[2], str(path), "missing", "restored")
                for path in original_files
            ),
        ]
    )
    assert (
        read_active_files(first_dir)
        == read_active_files(second_dir)
        == read_active_files(missing_dir)
        == original_files
    )
    assert sorted(read_visible_files(first_dir / "_replaced").values()) == [
        b"cut",
        b"row 1",
        b"row 9",
    ]

    write_files(missing_dir, {listing_path: "cut"})
    with pytest.raises(UnrecoverableFileError):
        inspect_copies(spark, replicas[2:], seal_digests)


def test_audit_is_read_only_and_repair_skips_unrecoverable_files(spark, tmp_path):
    destinations = [f"{tmp_path}/own", f"{tmp_path}/mirror"]
    publish(spark, destinations, MONDAY, "first")
    primary, mirror = (
        local(get_current_release(spark, destination).folder)
        for destination in destinations
    )
    write_files(primary, {"a/part-0.csv": "edited", "b/part-0.csv": "edited here"})
    write_files(
        mirror,
        {"a/part-0 (conflict).csv": "version\nfirst", "b/part-0.csv": "and there"},
    )
    files_before = read_visible_files(tmp_path)
    key_columns = ("destination", "folder")

    audit_df = dashboard_release_audit(spark, destinations).where("folder != 'seal'")
    assert to_row_multiset(
        audit_df, *key_columns, "sound", "damaged", "missing", "stray"
    ) == Counter(
        [
            ("own", "a", 2, 1, 0, 0),
            ("own", "b", 2, 1, 0, 0),
            ("mirror", "a", 3, 0, 0, 1),
            ("mirror", "b", 2, 1, 0, 0),
        ]
    )
    assert read_visible_files(tmp_path) == files_before
    assert to_row_multiset(
        dashboard_release_repair(spark, destinations),
        *key_columns,
        "restored",
        "set_aside",
        "lost",
    ) == Counter(
        [
            ("own", "a", 1, 0, 0),
            ("own", "b", 0, 0, 1),
            ("mirror", "a", 0, 1, 0),
            ("mirror", "b", 0, 0, 1),
        ]
    )
    assert (
        read_active_files(primary / "a") == read_active_files(mirror / "a")
        and (primary / "b/part-0.csv").read_text() == "edited here"
    )
    with pytest.raises(FileNotFoundError):
        dashboard_release_audit(spark, destinations, since=TUESDAY)


def test_replica_corrupted_after_crash_is_repaired_before_publish(spark, tmp_path):
    destinations = [f"{tmp_path}/own", f"{tmp_path}/mirror"]
    with stopping_at_rename(5):
        publish(spark, destinations, MONDAY, "first")
    (part_file,) = tmp_path.glob("mirror/releases/*/a/part-0.csv")
    part_file.write_text("version\nfirsT")
    publish(spark, destinations, MONDAY, "first", written_tables := [])
    assert shown(spark, destinations[1]) == {"first"} and not written_tables


def test_unrecoverable_release_is_not_replicated_and_does_not_block_retry(
    spark, tmp_path
):
    primary = f"{tmp_path}/own"
    new_mirror = f"{tmp_path}/late"
    publish(spark, [primary], MONDAY, "first")
    with stopping_at_rename(5):
        publish(spark, [primary], TUESDAY, "second")
    for part_file in tmp_path.glob("own/releases/*/a/part-0.csv"):
        part_file.write_text("edited")
    with pytest.raises(UnrecoverableFileError, match="a/part-0.csv"):
        publish(spark, [primary, new_mirror], TUESDAY, "second")
    assert editions(spark, new_mirror) == []

    publish(spark, [primary, new_mirror], TUESDAY, "second")
    assert editions(spark, new_mirror) == [(TUESDAY, 2)] and shown(
        spark, new_mirror
    ) == {"second"}


def test_repair_rejects_different_releases_with_same_name(spark, tmp_path):
    destinations = [f"{tmp_path}/one", f"{tmp_path}/other"]
    for destination in destinations:
        publish(spark, [destination], MONDAY, destination)
    with pytest.raises(ValueError, match="different releases"):
        dashboard_release_repair(spark, destinations)


def test_next_publish_completes_interrupted_withdrawal(spark, tmp_path):
    destinations = [f"{tmp_path}/own", f"{tmp_path}/mirror"]
    publish(spark, destinations, MONDAY, "right")
    publish(spark, destinations, TUESDAY, "wrong")
    with stopping_at_rename(1):
        withdraw_release(spark, destinations, f"{TUESDAY}.0001")
    assert [shown(spark, destination) for destination in destinations] == [
        {"right"},
        {"wrong"},
    ]

    publish(spark, destinations, TUESDAY, "wrong", written_tables := [])
    assert written_tables == ["a", "b"]
    assert [editions(spark, destination) for destination in destinations] == [
        [(MONDAY, 1), (TUESDAY, 2)]
    ] * 2


def test_withdrawal_rolls_back_to_previous_release(spark, tmp_path):
    destinations = [f"{tmp_path}/own"]
    for run_date, row_count in [(MONDAY, 2), (TUESDAY, 5)]:
        draft = ReleaseDraft(spark, destinations, run_date)
        draft.add("t", lambda root: sink_delimited(spark.range(row_count), f"{root}/t"))
        draft.publish(["t"])
    release_dir = local(get_current_release(spark, destinations[0]).folder)
    files_before = read_visible_files(release_dir)

    for _ in range(2):
        summary_df = dashboard_release_withdrawal(
            spark, destinations, f"{TUESDAY}.0001"
        )
        assert to_row_multiset(summary_df) == {("own", "t", MONDAY, 2, 0): 1}
    assert read_visible_files(release_dir) == files_before
    with pytest.raises(ValueError, match="no release"):
        withdraw_release(spark, destinations, f"{MONDAY}.0001")
    with pytest.raises(FileNotFoundError):
        withdraw_release(spark, destinations, f"{MONDAY}.0002")
