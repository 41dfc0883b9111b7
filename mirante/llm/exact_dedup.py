"""Exact deduplication with skew-safe salted aggregation, using only DataFrame operations.

Duplicates are aggregated in three stages: per input partition, per salt, and globally. A salt covers a few adjacent
partitions, so each task shuffles a text once regardless of how often it occurs there, and the global stage sees at
most one row per text and salt. Every stage groups by the full text as well as its digest, so digest collisions never
merge different texts.

Null text is treated as the empty string. Among duplicates, the row with the largest ``doc_id`` is kept; null IDs rank
lowest, and exactly one row is kept on ties.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc_nulls_last,
    floor,
    isnotnull,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from mirante.llm.tables import stored

PARTITIONS_PER_SALT = 8


def sha256(text: Column) -> Column:
    return sha2(text, 256)


def _aggregate_by_salt(
    documents: DataFrame,
    digest: Callable[[Column], Column],
    member: Column,
    agg_expr: Column,
):
    """Run the first two stages: partial aggregation per partition, then a shuffle by digest, salt and text."""
    content = coalesce(col("text"), lit(""))
    salt = floor(spark_partition_id() / PARTITIONS_PER_SALT)
    salted = documents.select(digest(content), salt, content, member).toDF(
        "digest", "salt", "content", "member"
    )
    return salted.groupBy("digest", "salt", "content").agg(agg_expr)


def find_exact_duplicates(
    documents: DataFrame, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Return each row's ``doc_id``, its duplicate group's ``keep_id`` and ``group_size``, ``kept`` and ``digest``.

    Member IDs are materialized per salt and only each salt's top candidate enters the global stage, so no single task
    receives all the IDs of a large group.
    """
    members = sort_array(collect_list("member"), asc=False).alias("members")
    salt_groups = _aggregate_by_salt(documents, digest, struct("doc_id"), members)
    salt_groups = stored(
        salt_groups.withColumn("winner", monotonically_increasing_id()), "salt-winners"
    )

    best_id = col("members")[0]["doc_id"]
    candidates = salt_groups.select(
        "digest",
        "content",
        "winner",
        best_id.alias("best_id"),
        size("members").alias("copies"),
    )
    rank_window = Window.partitionBy("digest", "content").orderBy(
        desc_nulls_last("best_id"), "winner"
    )
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    group_stats = candidates.select(
        "winner",
        F.max("best_id").over(group_window).alias("keep_id"),
        F.sum("copies").over(group_window).alias("group_size"),
        (row_number().over(rank_window) == 1).alias("won"),
    )
    joined = salt_groups.select("winner", "digest", "members").join(
        group_stats, "winner"
    )
    exploded = joined.select("*", posexplode("members").alias("place", "member"))
    return exploded.selectExpr(
        "member.doc_id", "keep_id", "group_size", "won AND place = 0 AS kept", "digest"
    )


def drop_exact_duplicates(
    documents: DataFrame, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Deduplicate rows by text, preserving all columns. Full rows pass through the aggregation, avoiding a join."""
    # The text is already shuffled as a grouping key, so the row only needs a placeholder recording whether it was null.
    row = struct("*").withField("text", when(isnotnull("text"), lit("")))
    max_id_row = max_by("member", struct("member.doc_id")).alias("member")
    deduplicated = (
        _aggregate_by_salt(documents, digest, row, max_id_row)
        .groupBy("digest", "content")
        .agg(max_id_row)
    )
    restored_row = col("member").withField(
        "text", when(isnotnull("member.text"), col("content"))
    )
    return deduplicated.select(restored_row.alias("row")).select("row.*")
