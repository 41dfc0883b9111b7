"""Versioned history (SCD Type 2) for entities observed on a series of dates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    min_by,
    struct,
    to_date,
)

from mirante.operators.ordered import forward_fill


def observations_to_spans(
    observations_df: DataFrame, key: str, attributes: Sequence[str], date_col: str
) -> DataFrame:
    """Convert observations, one per entity and date, to spans that start and end on that date."""
    return observations_df.select(
        key,
        *attributes,
        col(date_col).alias("valid_from"),
        col(date_col).alias("last_seen")
    )


def collapse_spans(
    spans_df: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Merge each entity's consecutive spans with equal attributes into versions, using null-safe comparison.

    Returns key, version, attributes, valid_from, valid_to (exclusive, null for the current version) and
    last_seen. Versions are also spans, so a stored history can be extended by collapsing it with new observations.
    Spans do not overlap, so an entity's window partition is bounded by the number of dates.
    """
    entity_window = Window.partitionBy(key).orderBy("valid_from")
    state = struct(*attributes)
    flagged_df = spans_df.withColumn(
        "_starts", ~state.eqNullSafe(lag(state).over(entity_window))
    )
    numbered_df = flagged_df.withColumn(
        "version", count_if("_starts").over(entity_window).cast("int")
    )
    versions_df = numbered_df.groupBy(key, "version", *attributes).agg(
        F.min("valid_from").alias("valid_from"), F.max("last_seen").alias("last_seen")
    )
    valid_to = lead("valid_from").over(entity_window).alias("valid_to")
    return versions_df.select(
        key, "version", *attributes, "valid_from", valid_to, "last_seen"
    )


def join_versions_as_of(
    timestamps_df: DataFrame, releases_df: DataFrame, time_col: str, version_col: str
) -> DataFrame:
    """As-of join each of the distinct timestamps to the latest version released at or before it.

    If several versions share a release time, the greatest is used. Timestamps before the first release get that
    release's version, and the version is null if there are no releases. Both inputs are unioned into one timeline,
    which is forward-filled in daily blocks.
    """
    versions_df = releases_df.groupBy(time_col).agg(
        F.max(version_col).alias(version_col)
    )
    initial_version_df = versions_df.agg(
        lit(None).cast(timestamps_df.schema[time_col].dataType).alias(time_col),
        min_by(version_col, time_col),
    )
    timeline_df = versions_df.union(initial_version_df).unionByName(
        timestamps_df.select(time_col), allowMissingColumns=True
    )
    with_sort_key_df = timeline_df.withColumn(
        "_place", struct(time_col, isnull(version_col).alias("is_moment"))
    )
    filled_df = forward_fill(
        with_sort_key_df, [], "_place", [version_col], block=to_date(time_col)
    )
    return filled_df.where(col("_place.is_moment") & isnotnull(time_col)).select(
        time_col, version_col
    )
