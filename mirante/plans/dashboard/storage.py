"""Report storage usage per destination and identify folders that can be pruned.

Publishing never deletes data, so replaced tables, drafts from killed runs and old releases accumulate. Whether they
are safe to delete depends on manifests and intent records elsewhere in the tree, making manual cleanup error-prone.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    desc,
    expr,
    isnotnull,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    substring,
    substring_index,
    to_date,
    when,
)

from mirante import folders
from mirante.sinks.publish import DEFAULT_RUN_DATE
from mirante.sources.tree import FileTree
from mirante.workspace import materialize

PRUNABLE_STATES = ("replaced", "draft", "abandoned", "withdrawn", "expired")

_RELEASE_NAME_PATTERN = r"\d{4}-\d\d-\d\d\.\d{4}"

# Each file is grouped under the folder captured by the first matching pattern. The fallback is its first path segment.
_STORAGE_UNIT_PATTERNS = (
    r"^((?:[^/]+/)*?(?:_replaced/[^/]+|_draft-[^/]+|_pending-[^/]+))",
    rf"^((?:releases|manifests|withdrawn|begun)/{_RELEASE_NAME_PATTERN})(?:\.json$|/|$)",
    r"^([^/]+)",
)


def _regexp_extract_or_null(column: str, pattern: str) -> Column:
    return nullif(regexp_extract(column, pattern, 1), lit(""))


def _summarize_storage_units(spark: SparkSession, destination: str) -> DataFrame:
    unit = coalesce(
        *(
            _regexp_extract_or_null("file_path", pattern)
            for pattern in _STORAGE_UNIT_PATTERNS
        )
    )
    files = FileTree(spark, destination, "").listing.groupBy(
        lit(destination).alias("root"), unit.alias("folder")
    )
    return files.agg(
        *map(
            expr,
            (
                "count(*) AS files",
                "sum(size) AS size_bytes",
                "max(received_at) AS changed",
            ),
        )
    )


def _get_release_states(units: DataFrame, cutoff_date: date) -> DataFrame:
    """Return the ``state`` of each release per destination. Releases are dated, so the row count stays small."""
    records = units.select(
        "root",
        "changed",
        substring_index("folder", "/", 1).alias("record"),
        _regexp_extract_or_null(
            "folder",
            rf"^(?:releases|manifests|withdrawn|begun)/({_RELEASE_NAME_PATTERN})$",
        ).alias("name"),
    )
    grouped = records.dropna(subset="name").groupBy("root", "name")
    releases = grouped.agg(
        expr("bool_or(record = 'manifests') AS published"),
        expr("bool_or(record = 'withdrawn') AS withdrawn"),
        F.max("changed").alias("changed"),
    )

    def is_latest(condition: str, *period: Column) -> Column:
        return col("name") == F.max(when(expr(condition), col("name"))).over(
            Window.partitionBy("root", *period)
        )

    day = substring("name", 1, 10)
    month = substring("name", 1, 7)
    release_window = Window.partitionBy("name")
    newer_releases_window = (
        Window.partitionBy("root")
        .orderBy(desc("name"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    superseded_date = F.min(when(col("standing"), to_date("changed"))).over(
        newer_releases_window
    )
    state = (
        when(is_latest("published"), "current")
        .when(col("withdrawn"), "withdrawn")
        .when(
            ~col("published")
            & (is_latest("true", day) | bool_or("published").over(release_window)),
            "unfinished",
        )
        .when(~col("published"), "abandoned")
        .when(is_latest("standing", month), "month end")
        .when(superseded_date < cutoff_date, "expired")
        .otherwise("recent")
    )
    flagged = releases.withColumn(
        "standing", col("published") & ~bool_or("withdrawn").over(release_window)
    )
    return flagged.select(
        "root", concat(lit("releases/"), "name").alias("folder"), state.alias("state")
    )


def dashboard_storage(
    spark: SparkSession,
    destinations: Sequence[str],
    run_date: date = DEFAULT_RUN_DATE,
    keep_days: int = 30,
) -> DataFrame:
    """Report folder sizes in destinations or output directories and flag prunable folders. This job is read-only.

    Returns ``files``, ``size_bytes`` and ``state`` per ``folder``. A release is "current", "month end" (the last of its
    month), "recent", or "expired" (superseded more than ``keep_days`` ago). A release without a manifest is
    "withdrawn", "unfinished" (a run may still resume it), or "abandoned". Other folders are "replaced", "draft",
    "pending" (still needed by an interrupted replacement), or "in use". Unneeded folders become ``prunable`` once
    their files are older than ``keep_days``. Withdraw an expired release before deleting its folder.
    """
    roots = {folders.qualify_path(spark, path) for path in destinations}
    cutoff_date = run_date - timedelta(keep_days)
    units = materialize(
        reduce(
            DataFrame.union, (_summarize_storage_units(spark, root) for root in roots)
        ),
        "storage-units",
    )
    folder = col("folder")
    parent = regexp_replace("folder", "[^/]+$", "").alias("parent")
    pending_parents = units.where(folder.rlike("(^|/)_pending-[^/]+$")).select(
        "root", parent, lit(True).alias("awaited")
    )
    joined = units.select("*", parent).join(
        pending_parents.distinct(), ["root", "parent"], "left"
    )
    joined = joined.join(
        _get_release_states(units, cutoff_date), ["root", "folder"], "left"
    )

    state = (
        when(isnotnull("state"), col("state"))
        .when(folder.rlike("(^|/)_replaced/[^/]+$"), "replaced")
        .when(
            folder.rlike("(^|/)_(draft|pending)-[^/]+$"),
            expr("if(awaited, 'pending', 'draft')"),
        )
        .otherwise("in use")
    )
    display_folder = regexp_replace(
        folder, rf"^(manifests|withdrawn|begun)/{_RELEASE_NAME_PATTERN}$", "$1"
    ).alias("folder")
    totals = joined.groupBy("root", display_folder, state.alias("state")).agg(
        F.sum("files").alias("files"),
        F.sum("size_bytes").alias("size_bytes"),
        F.max("changed").alias("changed"),
    )
    prunable = col("state").isin(*PRUNABLE_STATES) & (to_date("changed") < cutoff_date)
    destination = substring_index("root", "/", -1).alias("destination")
    return totals.select(
        destination,
        "folder",
        "state",
        "files",
        "size_bytes",
        prunable.alias("prunable"),
    )
