"""Incremental dashboard release that processes only the inputs changed since the previous release.

Every release records a fingerprint of the code lists and of each landing folder. A subject whose input fingerprints
are unchanged is copied (*carried*). If each of a subject's rows depends on a single file, and the files up to the
previous run date still match the recorded fingerprint, rows from newer files are appended (*extended*). All other
subjects are fully recomputed (*rebuilt*).
"""

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_from_arrays

from mirante import folders
from mirante.operators.tasks import run_concurrently
from mirante.plans.dashboard.release import (
    CODE_LISTS,
    SUBJECTS,
    TABLES,
    Run,
    Subject,
    arrived_by,
    describe_inputs,
    open_landing,
    release_figures,
)
from mirante.plans.employment.codebooks import HOME_STATE
from mirante.sinks.carrying import ReleaseTableCopier
from mirante.sinks.publish import DEFAULT_RUN_DATE
from mirante.sinks.releases import (
    ProgressCallback,
    Release,
    ReleaseDraft,
    get_current_release,
    log_progress,
)
from mirante.sinks.seals import UnrecoverableFileError
from mirante.workspace import create_temp_folder

log = logging.getLogger(__name__)

CARRIED = "carried"
EXTENDED = "extended"
REBUILT = "rebuilt"
RESUMED = "resumed"


class _BaseRelease:
    """The baseline release for an incremental run. Its fingerprints are compared with the run's ``inputs``."""

    def __init__(self, run: Run, release: Release, inputs: str):
        self._run = run
        self._run_date = release.run_date
        self._carrier = ReleaseTableCopier(run.spark, release)
        inputs_as_of_base = describe_inputs(
            run.spark,
            run.data_dir,
            run.landing.where(arrived_by(self._run_date)),
            run.state,
        )
        self._recorded, self._now, self._up_to_then = map(
            json.loads, (release.inputs or "{}", inputs, inputs_as_of_base)
        )

    def origin_of(self, subject: Subject) -> str:
        def matches_recorded(inputs: dict) -> bool:
            names = (subject.area, *subject.settings, *CODE_LISTS)
            return all((name, inputs[name]) in self._recorded.items() for name in names)

        if subject.shows_run_date and self._run_date != self._run.run_date:
            return REBUILT
        if matches_recorded(self._now):
            return CARRIED
        return (
            EXTENDED
            if subject.is_additive and matches_recorded(self._up_to_then)
            else REBUILT
        )

    def carry(self, subject: Subject, additions: str | None = None) -> None:
        """Copy the rejection report, then the tables, because a subject counts as complete once its tables are."""
        copy_table = partial(self._carrier.carry, additions=additions)
        run = self._run
        copy_table(f"rejected/{subject.report}", run.folder)
        run.add_all(**{table: partial(copy_table, table) for table in subject.tables})

    def extend(self, subject: Subject) -> None:
        additions = create_temp_folder(self._run.spark, "additions")
        new_files = self._run.landing.where(~arrived_by(self._run_date))

        def write_additions(_: str, write: Callable[[str], object]) -> None:
            write(additions)

        subject.build(
            replace(self._run, landing=new_files, folder=additions, add=write_additions)
        )
        self.carry(subject, additions)
        folders.remove_if_owned(self._run.spark, additions)


def _add_subject_tables(
    run: Run, predecessor: _BaseRelease | None, subject: Subject
) -> str:
    """Add a subject's tables using the cheapest valid strategy, and return the strategy used."""
    origin = predecessor.origin_of(subject) if predecessor else REBUILT
    if origin != REBUILT:
        try:
            (predecessor.carry if origin == CARRIED else predecessor.extend)(subject)
            return origin
        except UnrecoverableFileError as error:
            log.warning("The tables from %s are rebuilt: %s", subject.area, error)
    subject.build(run)
    return REBUILT


def update_dashboard(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    destinations: Sequence[str],
    run_date: date,
    state: int | None,
    progress: ProgressCallback = log_progress,
) -> dict[str, str]:
    """Publish the release for ``run_date`` incrementally and return each table's origin.

    The baseline is the first destination's latest release on or before ``run_date``.
    """
    landing = open_landing(spark, landing_dir, run_date)
    inputs = describe_inputs(spark, data_dir, landing, state)
    draft = ReleaseDraft(spark, destinations, run_date, inputs, progress)
    run = Run(spark, data_dir, landing, run_date, state, draft.folder, draft.add)
    try:
        predecessor = _BaseRelease(
            run, get_current_release(spark, destinations[0], run_date), inputs
        )
    except (FileNotFoundError, UnrecoverableFileError) as error:
        log.warning("All tables are rebuilt: %s", error)
        predecessor = None

    pending_subjects = [subject for subject in SUBJECTS if draft.lacks(*subject.tables)]
    origins = run_concurrently(
        spark,
        *(
            partial(_add_subject_tables, run, predecessor, subject)
            for subject in pending_subjects
        ),
    )
    draft.publish(TABLES)
    origin_by_table = {
        table: origin
        for subject, origin in zip(pending_subjects, origins)
        for table in subject.tables
    }
    return dict.fromkeys(TABLES, RESUMED) | origin_by_table


def dashboard_release_update(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    destinations: Sequence[str],
    run_date: date = DEFAULT_RUN_DATE,
    state: int | None = HOME_STATE,
) -> DataFrame:
    """Publish the same records as ``dashboard_release``, processing only inputs changed since the last release.

    Returns ``release_figures`` with each table's ``origin``: "carried" (copied unchanged), "extended" (rows from new
    files appended), "rebuilt", or "resumed" (already completed by an interrupted run). A table is rebuilt if a code
    list or an earlier file has changed, a file was removed or backdated, or the last release is corrupt. Files are
    compared by path, size and timestamp. After upgrading the library, run ``dashboard_release`` once.
    """
    origins = update_dashboard(
        spark, data_dir, landing_dir, destinations, run_date, state
    )
    origin = map_from_arrays(lit(list(origins)), lit(list(origins.values())))[
        col("job")
    ]
    return release_figures(spark, destinations).withColumn("origin", origin)
