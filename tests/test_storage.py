"""Tests for the storage report that identifies prunable files. All destinations are synthetic."""

import os
from collections import Counter
from datetime import date, datetime
from pathlib import Path

from mirante.plans.dashboard.storage import dashboard_storage
from tests.builders import to_row_multiset, write_files


def written(root: Path, modified_date: str, *paths: str) -> None:
    write_files(root, dict.fromkeys(paths, "12345"))
    for path in paths:
        os.utime(
            root / path,
            (datetime.fromisoformat(f"{modified_date} 12:00").timestamp(),) * 2,
        )


def test_counts_each_file_once_and_marks_only_obsolete_files_prunable(spark, tmp_path):
    primary_dir = tmp_path / "own"
    mirror_dir = tmp_path / "mirror"
    releases = {
        "2024-04-02.0001": ("manifests", "expired", True),
        "2024-04-09.0001": (None, "abandoned", True),
        "2024-04-09.0002": (None, "unfinished", False),
        "2024-04-09.0003": ("manifests", "month end", False),
        "2024-04-30.0001": ("withdrawn", "withdrawn", True),
        "2024-05-01.0001": (None, "unfinished", False),
        "2024-07-01.0001": ("manifests", "recent", False),
        "2024-07-25.0001": ("manifests", "current", False),
        "2024-07-26.0001": ("withdrawn", "withdrawn", False),
    }
    for name, (manifest_dir, _, _) in releases.items():
        written(
            primary_dir,
            name[:10],
            f"begun/{name}",
            f"releases/{name}/a/part-0",
            f"releases/{name}/seal/part-0",
        )
        written(
            primary_dir,
            name[:10],
            *([f"{manifest_dir}/{name}.json"] if manifest_dir else []),
        )
    written(
        mirror_dir,
        "2024-04-09",
        "manifests/2024-04-09.0002.json",
        "releases/2024-04-09.0002/a/part-0",
    )
    other_files = {
        "ledger/run_date=2024-01-01/part-0": ("ledger", "in use", False),
        "ledger/_replaced/1/_pending-run_date.json": (
            "ledger/_replaced/1",
            "replaced",
            True,
        ),
        "ledger/_draft-1/_temporary/part-0": ("ledger/_draft-1", "draft", True),
        "releases/2024-07-25.0001/_replaced/2/a/part-0": (
            "releases/2024-07-25.0001/_replaced/2",
            "replaced",
            True,
        ),
        "_draft-2/part-0": ("_draft-2", "pending", False),
        "_pending-registry.json": ("_pending-registry.json", "pending", False),
        "my_draft-notes/_replaced.txt": ("my_draft-notes", "in use", False),
    }
    written(primary_dir, "2024-01-01", *other_files)
    written(primary_dir, "2024-07-30", "ledger/_draft-3/part-0")

    assert to_row_multiset(
        dashboard_storage(
            spark,
            [str(primary_dir), str(mirror_dir), f"{primary_dir}/"],
            date(2024, 7, 31),
            10,
        )
    ) == Counter(
        [
            *(
                ("own", f"releases/{name}", state, 2, 10, prunable)
                for name, (_, state, prunable) in releases.items()
            ),
            *(
                ("own", folder, state, 1, 5, prunable)
                for folder, state, prunable in other_files.values()
            ),
            ("own", "ledger/_draft-3", "draft", 1, 5, False),
            ("own", "begun", "in use", 9, 45, False),
            ("own", "manifests", "in use", 4, 20, False),
            ("own", "withdrawn", "in use", 2, 10, False),
            ("mirror", "manifests", "in use", 1, 5, False),
            ("mirror", "releases/2024-04-09.0002", "current", 1, 5, False),
        ]
    )


def test_empty_destination_returns_empty_report(spark, tmp_path):
    assert dashboard_storage(spark, [str(tmp_path)]).isEmpty()
