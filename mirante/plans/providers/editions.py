"""Provider change detection and cohort retention. Each registry edition is a dated full snapshot."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    collect_list,
    explode,
    expr,
    first,
    lag,
    lead,
    map_from_entries,
    sort_array,
    struct,
)

from mirante.operators.ordered import keep_last
from mirante.plans.providers.registry import read_providers


def appearances(providers: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate by certificate and edition, keeping the last ingested row.

    This leaves at most one row per edition for each provider, so per-provider window partitions stay small.
    """
    keyed_entries = providers.dropna(subset="certificado").select(
        "certificado", "edition", "row_id", *columns
    )
    return keep_last(keyed_entries, ["certificado", "edition"], ["row_id"]).drop(
        "row_id"
    )


def get_latest_entries(providers: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the last row of each certificate's latest edition, even if an older workbook was ingested later."""
    keyed_entries = providers.dropna(subset="certificado").select(
        "certificado", "edition", "row_id", *columns
    )
    return keep_last(keyed_entries, ["certificado"], ["edition", "row_id"])


def _get_edition_dates(providers: DataFrame) -> Column:
    """Return the sorted edition dates as a scalar subquery. Dates have low cardinality, so the array stays small."""
    return (
        providers.select("edition")
        .distinct()
        .agg(sort_array(collect_list("edition")))
        .scalar()
    )


def provider_edition_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return change events for providers that entered, returned, left or changed status between editions."""
    providers = read_providers(spark, data_dir)
    provider_window = Window.partitionBy("certificado").orderBy("edition")
    status_history = (
        appearances(providers, ["situacao_cadastral"])
        .withColumnRenamed("situacao_cadastral", "status")
        .withColumns(
            {
                "before": lag("edition").over(provider_window),
                "after": lead("edition").over(provider_window),
            }
        )
        .withColumn("earlier_status", lag("status").over(provider_window))
        .withColumn("editions", _get_edition_dates(providers))
        .withColumn("place", expr("int(array_position(editions, edition)) - 1"))
        .withColumns(
            {
                "previous": expr("get(editions, place - 1)"),
                "next": expr("get(editions, place + 1)"),
            }
        )
    )
    upsert_event_sql = """struct(
        edition,
        CASE WHEN previous IS NULL THEN NULL
             WHEN before IS NULL THEN 'entered'
             WHEN before != previous THEN 'returned'
             WHEN NOT status <=> earlier_status THEN 'status' END AS change,
        if(before = previous, earlier_status, NULL) AS old_status,
        status AS new_status
    )"""
    delete_event_sql = """struct(
        next AS edition, if(after <=> next, NULL, 'left') AS change, status AS old_status, string(NULL) AS new_status
    )"""
    events = status_history.selectExpr(
        "certificado", f"inline(array({upsert_event_sql}, {delete_event_sql}))"
    ).dropna(subset="change")
    return events.select("edition", "certificado", "change", "old_status", "new_status")


def provider_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention rate per edition for each cohort, defined by a provider's first edition and category."""
    providers = read_providers(spark, data_dir)
    provider_window = Window.partitionBy("certificado").orderBy("edition")
    cohort_counts = (
        appearances(providers, ["member_name"])
        .withColumn("cohort", first("edition").over(provider_window))
        .withColumn("member_name", first("member_name").over(provider_window))
        .groupBy("cohort", "member_name", "edition")
        .count()
    )
    # One entry per edition, so the map stays small.
    counts_by_edition = map_from_entries(collect_list(struct("edition", "count")))
    return (
        cohort_counts.groupBy("cohort", "member_name")
        .agg(counts_by_edition.alias("listed"))
        .withColumn("editions", _get_edition_dates(providers))
        .withColumn("edition", explode("editions"))
        .where("edition >= cohort")
        .withColumns(
            {
                "cohort_size": expr("listed[cohort]"),
                "present": expr("nvl(listed[edition], 0)"),
            }
        )
        .selectExpr(
            "cohort",
            "member_name",
            "edition",
            "cohort_size",
            "present",
            "present / cohort_size AS rate",
        )
    )
