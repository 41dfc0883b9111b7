"""Maintenance jobs for published releases: integrity audit, repair and rollback."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit

from mirante import folders
from mirante.functions.numbers import sum_or_zero
from mirante.plans.dashboard.release import release_figures
from mirante.sinks.releases import list_published_releases, withdraw_release
from mirante.sinks.seals import inspect_copies, repair_copies


def _group_files_by_table(
    spark: SparkSession,
    destinations: Sequence[str],
    since: date,
    process_copies: Callable[..., DataFrame],
) -> GroupedData:
    """Apply ``process_copies`` to each release's published copies and group by destination, release and table.

    Destinations are identified by their folder names.
    """
    copies, fingerprints = {}, {}
    for destination in dict.fromkeys(
        folders.qualify_path(spark, folder) for folder in destinations
    ):
        for release in list_published_releases(spark, destination):
            if release.run_date >= since:
                copies.setdefault(
                    release_key := (release.run_date, release.revision), []
                ).append(release.folder)
                if (
                    fingerprints.setdefault(release_key, release.imprint)
                    != release.imprint
                ):
                    raise ValueError(
                        f"{' and '.join(copies[release_key])} are different releases, not copies."
                    )
    if not copies:
        raise FileNotFoundError(
            f"There is no such release in {', '.join(destinations)}."
        )

    files = (
        process_copies(spark, paths, fingerprints[day, revision]).withColumns(
            {"run_date": lit(day), "revision": lit(revision)}
        )
        for (day, revision), paths in copies.items()
    )
    destination = expr("split_part(copy, '/', -3) AS destination")
    table = expr("split_part(file_path, '/', 1)")
    return reduce(DataFrame.union, files).groupBy(
        destination, "run_date", "revision", table.alias("folder")
    )


def dashboard_release_audit(
    spark: SparkSession, destinations: Sequence[str], since: date = date.min
) -> DataFrame:
    """Verify the full contents of published releases against their checksums. This job is read-only.

    Shared folders get edited, synced and cleaned up, and readers would not notice a missing or duplicated part file.
    For each destination, release on or after ``since``, and ``folder``, returns the total size and the number of
    ``sound``, ``damaged``, ``missing`` and ``stray`` files.
    """
    counts = (
        count_if(col("state") == state).alias(state)
        for state in ("sound", "damaged", "missing", "stray")
    )
    files = _group_files_by_table(spark, destinations, since, inspect_copies)
    return files.agg(sum_or_zero(col("size")).alias("size_bytes"), *counts)


def dashboard_release_repair(
    spark: SparkSession, destinations: Sequence[str], since: date = date.min
) -> DataFrame:
    """Repair each destination's published releases from the other destinations, without recomputing any table.

    For each affected ``folder``, counts the files that were ``restored``, ``set_aside`` (unexpected files, now
    quarantined) or ``lost`` (no destination has an intact copy). To recover lost files, rerun that run date.
    """
    counts = (
        count_if(col("outcome") == outcome).alias(outcome)
        for outcome in ("restored", "set_aside", "lost")
    )
    return _group_files_by_table(spark, destinations, since, repair_copies).agg(*counts)


def dashboard_release_withdrawal(
    spark: SparkSession, destinations: Sequence[str], release: str
) -> DataFrame:
    """Withdraw a release (e.g. 2025-03-31.0001) so that readers fall back to the previous one.

    Its files are kept for in-flight readers, but later runs never republish it. If the job is interrupted at any
    point, rerunning it completes the withdrawal. Returns the destinations' ``release_figures`` after the rollback.
    """
    withdraw_release(spark, destinations, release)
    return release_figures(spark, destinations)
