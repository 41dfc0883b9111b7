"""Versioned sets of tables, published atomically to each of one or more destinations.

Releases are named by run date and revision, e.g. ``2025-03-31.0002`` for the second one. A destination contains:

- ``releases/NAME/TABLE``: the tables, which are immutable once published;
- ``releases/NAME/seal``: the checksum manifest, with the digest of each table file;
- ``manifests/NAME.json``: each table's record count, the digests of the checksum manifest (``imprint``) and the input
  fingerprint. Creating this single file commits the release;
- ``withdrawn/NAME.json``: where the manifest is moved if the release is withdrawn;
- ``begun/NAME``: the input fingerprint, stored only in the destination where the release was written.

Readers use the manifest whose name sorts last. As a result, no table is renamed or deleted during a read, readers see
a complete release even if a writer fails, and a rerun supersedes only its own run date. Assumes a single writer.
"""

import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

from mirante import folders
from mirante.sinks.mirrors import equal_outputs, mirror
from mirante.sinks.publish import read_write_metadata
from mirante.sinks.seals import (
    UnrecoverableFileError,
    ManifestDigests,
    repair_copies,
    seal,
)

log = logging.getLogger(__name__)

ProgressCallback = Callable[[str, str], None]

# Marks a draft as corrupt so that a restart does not resume it.
_ABANDONED_MARKER = ".abandoned"


def log_progress(step: str, subject: str) -> None:
    log.info("%s: %s", step, subject)


class Release(NamedTuple):
    """A published release in one destination. ``records`` maps each table to its record count."""

    folder: str
    run_date: date
    revision: int
    records: dict[str, int]
    imprint: ManifestDigests
    inputs: str | None

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}"


def _list_published_names(spark: SparkSession, destination: str) -> list[str]:
    return [
        name.removesuffix(".json")
        for name in folders.list_folder(spark, f"{destination}/manifests")
    ]


def _list_withdrawn_names(spark: SparkSession, destinations: Sequence[str]) -> set[str]:
    listings = (
        folders.list_folder(spark, f"{destination}/withdrawn")
        for destination in destinations
    )
    return {name.removesuffix(".json") for names in listings for name in names}


def _manifest_path(destination: str, name: str) -> str:
    return f"{destination}/manifests/{name}.json"


def _load_release(spark: SparkSession, destination: str, name: str) -> Release:
    day, revision = name.split(".")
    folder = f"{destination}/releases/{name}"
    manifest = json.loads(folders.read_text(spark, _manifest_path(destination, name)))
    manifest_fields = manifest["records"], manifest["imprint"], manifest.get("inputs")
    return Release(folder, date.fromisoformat(day), int(revision), *manifest_fields)


def list_published_releases(spark: SparkSession, destination: str) -> list[Release]:
    """Return all published releases in a destination, ordered by run date and revision."""
    return [
        _load_release(spark, destination, name)
        for name in _list_published_names(spark, destination)
    ]


def get_current_release(
    spark: SparkSession, destination: str, as_of: date = date.max
) -> Release:
    """Return the latest revision of the latest run date on or before ``as_of``."""
    names = [
        name
        for name in _list_published_names(spark, destination)
        if name.partition(".")[0] <= as_of.isoformat()
    ]
    if not names:
        raise FileNotFoundError(f"{destination} has no such release.")
    return _load_release(spark, destination, names[-1])


def find_identical_tables(
    spark: SparkSession, left: Release, right: Release
) -> set[str]:
    """Return the tables whose columns and current file contents are identical in both releases."""
    if left.folder == right.folder:
        return set(left.records)

    def get_columns(release: Release, table: str) -> list[str]:
        return list(read_write_metadata(spark, release.path(table)).headings)

    candidates = [
        table
        for table in left.records
        if table in right.records
        and get_columns(left, table) == get_columns(right, table)
    ]
    return equal_outputs(spark, left.folder, right.folder, candidates)


def _withdraw_manifests(
    spark: SparkSession, destinations: Sequence[str], names: set[str]
) -> None:
    for destination in destinations:
        for name in names.intersection(_list_published_names(spark, destination)):
            folders.move(
                spark,
                _manifest_path(destination, name),
                f"{destination}/withdrawn/{name}.json",
            )


def withdraw_release(
    spark: SparkSession, destinations: Sequence[str], name: str
) -> None:
    """Withdraw a release with one rename per destination. A destination's only release cannot be withdrawn.

    If interrupted between destinations, the withdrawal is completed by a retry or by publishing any other release.
    """
    published = [
        _list_published_names(spark, destination) for destination in destinations
    ]
    if name not in _list_withdrawn_names(spark, destinations).union(*published):
        raise FileNotFoundError(f"There is no release {name}.")
    if [name] in published:
        raise ValueError(f"Without {name} a destination would have no release.")
    _withdraw_manifests(spark, destinations, {name})


class ReleaseDraft:
    """An in-progress release, written to the first destination and replicated to the others.

    ``inputs`` is a fingerprint: any string that changes whenever the tables would. If the run date's latest release
    has the same fingerprint but is not yet published to all destinations, it is resumed. Otherwise, and always when
    ``inputs`` is omitted, a new revision is started. ``progress`` is called with "written" for each table and with
    "published" for each destination.
    """

    def __init__(
        self,
        spark: SparkSession,
        destinations: Sequence[str],
        run_date: date,
        inputs: str | None = None,
        progress: ProgressCallback = log_progress,
    ):
        if not destinations:
            raise ValueError("A release needs a destination.")
        self._spark = spark
        self._inputs = inputs
        self._progress = progress
        self._destinations = list(
            dict.fromkeys(
                folders.qualify_path(spark, folder) for folder in destinations
            )
        )
        self._name = self._resume_or_begin(run_date.isoformat(), inputs or uuid4().hex)
        self.folder = f"{self._destinations[0]}/releases/{self._name}"

    def _resume_or_begin(self, day: str, inputs: str) -> str:
        spark = self._spark
        marker_folder = f"{self._destinations[0]}/begun"
        search_paths = (
            f"{destination}/{subfolder}"
            for destination in self._destinations
            for subfolder in ("begun", "releases")
        )
        names = [
            name
            for folder in search_paths
            for name in folders.list_folder(spark, folder)
            if name.startswith(day)
        ]
        latest = max(names, default=f"{day}.0000")
        is_fully_published = all(
            folders.exists(spark, _manifest_path(destination, latest))
            for destination in self._destinations
        )
        is_finalized = is_fully_published or latest in _list_withdrawn_names(
            spark, self._destinations
        )
        is_abandoned = folders.exists(
            spark, f"{self._destinations[0]}/releases/{latest}/{_ABANDONED_MARKER}"
        )
        if (
            not is_finalized
            and not is_abandoned
            and folders.exists(spark, f"{marker_folder}/{latest}")
        ):
            if folders.read_text(spark, f"{marker_folder}/{latest}") == inputs:
                return latest
        name = f"{day}.{int(latest.partition('.')[2]) + 1:04d}"
        folders.create_text_file(spark, f"{marker_folder}/{name}", inputs)
        return name

    def lacks(self, *tables: str) -> bool:
        """Return whether any of the given tables has not been fully written yet."""
        return not all(
            folders.exists(self._spark, f"{self.folder}/{table}/_FINISHED")
            for table in tables
        )

    def add(self, table: str, write: Callable[[str], object]) -> None:
        """Call ``write`` with the release folder to write the table, unless the table is already complete."""
        if self.lacks(table):
            write(self.folder)
            self._progress("written", table)
            folders.create_text_file(self._spark, f"{self.folder}/{table}/_FINISHED")

    def publish(self, tables: Sequence[str]) -> None:
        """Publish the completed tables to all destinations, and backfill earlier releases missing from any of them.

        All files are copied and verified against the checksum manifest before the first release manifest is created,
        so destinations are only briefly out of sync. An earlier release that raises ``UnrecoverableFileError`` is
        skipped. If this release raises it, the error propagates and the next run starts a new revision.
        """
        spark = self._spark
        if unfinished := [table for table in tables if self.lacks(table)]:
            raise ValueError(f"The release lacks {', '.join(unfinished)}.")
        _withdraw_manifests(
            spark, self._destinations, _list_withdrawn_names(spark, self._destinations)
        )
        published = {
            destination: set(_list_published_names(spark, destination))
            for destination in self._destinations
        }
        source_by_name = {
            name: destination
            for destination, names in published.items()
            for name in names
        }

        manifests = {}
        for name, source in sorted(
            (source_by_name | {self._name: self._destinations[0]}).items()
        ):
            if missing_from := [
                destination
                for destination, names in published.items()
                if name not in names
            ]:
                manifest_json = (
                    folders.read_text(spark, _manifest_path(source, name))
                    if name in source_by_name
                    else self._describe(tables)
                )
                try:
                    self._copy(
                        name, source, missing_from, json.loads(manifest_json)["imprint"]
                    )
                except UnrecoverableFileError as error:
                    if name != self._name:
                        log.warning("Release %s is not passed on: %s", name, error)
                        continue
                    folders.create_text_file(
                        spark, f"{self.folder}/{_ABANDONED_MARKER}"
                    )
                    raise
                manifests |= {
                    (destination, name): manifest_json for destination in missing_from
                }
        for (destination, name), manifest_json in manifests.items():
            folders.create_text_file(
                spark, _manifest_path(destination, name), manifest_json
            )
            self._progress("published", f"{destination}/releases/{name}")

    def _copy(
        self,
        name: str,
        source: str,
        missing_from: Sequence[str],
        manifest_digests: ManifestDigests,
    ) -> None:
        """Replicate and verify a release. A fresh full copy with valid checksums avoids rereading the source."""
        copies = {
            destination: f"{destination}/releases/{name}"
            for destination in self._destinations
        }
        if targets := [
            copies[destination] for destination in missing_from if destination != source
        ]:
            has_fresh_copy = not all(
                folders.exists(self._spark, target) for target in targets
            )
            mirror(self._spark, copies[source], targets)
            if has_fresh_copy and self._need_no_repair(
                [copy for destination, copy in copies.items() if destination != source],
                manifest_digests,
            ):
                return
            if (
                lost_file := repair_copies(
                    self._spark, list(copies.values()), manifest_digests
                )
                .where("outcome = 'lost'")
                .first()
            ):
                raise UnrecoverableFileError(lost_file.file_path)

    def _need_no_repair(
        self, copies: Sequence[str], manifest_digests: ManifestDigests
    ) -> bool:
        try:
            return repair_copies(self._spark, copies, manifest_digests).isEmpty()
        except (UnrecoverableFileError, FileNotFoundError):
            return False

    def _describe(self, tables: Sequence[str]) -> str:
        record_counts = {
            table: read_write_metadata(self._spark, f"{self.folder}/{table}").records
            for table in tables
        }
        manifest_digests = seal(self._spark, self.folder, drafts=self._destinations[0])
        manifest = {
            "folder": f"releases/{self._name}",
            "records": record_counts,
            "imprint": manifest_digests,
            "inputs": self._inputs,
        }
        return json.dumps(manifest, indent=2)
