"""Crash-safe, all-or-nothing replacement of output folders.

New data is first written in full to hidden staging folders next to the targets. An intent log listing the renames is
then written next to every target, and the renames are applied. They are idempotent, so any run that finds a pending
log can complete the swap without recomputing anything. Assumes a single writer per folder.

Nothing is deleted: a replaced folder is moved to a sibling ``_replaced`` folder for later cleanup. A target is briefly
absent between its two renames. Readers that cannot tolerate this should use a release.
"""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

from mirante import folders


def _sibling_path(target: str, name: str) -> str:
    return f"{target.rpartition('/')[0]}/{name}"


def _intent_log_path(target: str) -> str:
    """Return the intent log path. A table's ``column=value`` partitions share one log, so any day's run finds it."""
    return _sibling_path(
        target, f"_pending-{target.rpartition('/')[2].partition('=')[0]}.json"
    )


def _require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if the folder holds anything but a previous output, so a mistyped path cannot replace unrelated files."""
    has_success_marker = folders.exists(spark, f"{path}/_SUCCESS")
    if not has_success_marker and any(
        not re.match(r"part-|\w+=", name) for name in folders.list_folder(spark, path)
    ):
        raise FileExistsError(f"{path} holds something other than an earlier output.")


def _move_to_backup(spark: SparkSession, path: str, intent: dict) -> None:
    if folders.exists(spark, path):
        folders.move(
            spark,
            path,
            _sibling_path(path, f"_replaced/{intent['id']}/{path.rpartition('/')[2]}"),
        )


def _read_pending_intent(spark: SparkSession, target: str) -> dict | None:
    log_path = _intent_log_path(target)
    return (
        json.loads(folders.read_text(spark, log_path))
        if folders.exists(spark, log_path)
        else None
    )


def _apply_intent(spark: SparkSession, intent: dict) -> None:
    """Apply the renames and archive the intent logs. A missing staging folder has already been swapped in."""
    for target, staging_path in intent["drafts"].items():
        if folders.exists(spark, staging_path):
            _move_to_backup(spark, target, intent)
            folders.move(spark, staging_path, target)
            spark.catalog.refreshByPath(target)
    for target in intent["drafts"]:
        if _read_pending_intent(spark, target) == intent:
            _move_to_backup(spark, _intent_log_path(target), intent)


def recover_pending_swaps(spark: SparkSession, *targets: str) -> list[str]:
    """Complete any interrupted swaps of the given folders, and return all target folders involved in those swaps."""
    recovered = []
    for target in targets:
        if intent := _read_pending_intent(spark, folders.qualify_path(spark, target)):
            _apply_intent(spark, intent)
            recovered += intent["drafts"]
    return recovered


@contextmanager
def replacing(spark: SparkSession, *targets: str) -> Iterator[list[str]]:
    """Yield an empty staging folder for each target, and swap them in if the block exits without an error."""
    targets = [folders.qualify_path(spark, target) for target in targets]
    if len(set(targets)) < len(targets):
        raise ValueError(f"A folder is named twice among {targets}.")
    recover_pending_swaps(spark, *targets)
    for target in targets:
        _require_replaceable(spark, target)
    staging_paths = [
        folders.create_folder(
            spark, _sibling_path(target, ""), "_draft", temporary=False
        )
        for target in targets
    ]
    try:
        yield staging_paths
    except BaseException:
        for staging_path in staging_paths:
            folders.remove_if_owned(spark, staging_path)
        raise

    if len(targets) == 1 and not folders.exists(spark, targets[0]):
        folders.move(spark, staging_paths[0], targets[0])
        return
    intent = {"id": uuid4().hex, "drafts": dict(zip(targets, staging_paths))}
    for log_path in dict.fromkeys(map(_intent_log_path, targets)):
        folders.create_text_file(spark, log_path, json.dumps(intent))
    _apply_intent(spark, intent)
