"""Streaming jobs for incoming employment records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    isnotnull,
    struct,
    when,
    window,
)

from mirante.functions.months import is_valid_month
from mirante.functions.numbers import sum_columns
from mirante.operators.sizing import is_broadcastable
from mirante.plans.activities.tourism import with_tourism_group
from mirante.plans.employment.codebooks import LATE
from mirante.plans.employment.ledger import (
    LEDGER_COLUMNS,
    LEDGER_SCHEMA,
    ROW_ID,
    record_fingerprint,
    build_signed_ledger,
    tag_feeds,
)
from mirante.plans.employment.measures import (
    net_balance,
    filter_valid_months,
    is_cancellation,
    with_region,
)
from mirante.sinks.stored import AppendTable, MergedTable
from mirante.sources.tables import read_table
from mirante.streaming.runner import (
    SMALL_STATE_CONF,
    TriggerConfig,
    upsert_streaming_aggregate,
)
from mirante.workspace import materialize, release_materialized

_RECORD_KEYS = ["hash_1", "hash_2"]
_FIRST_ARRIVAL_TYPE = "struct<received_at timestamp_ntz, source_file string, line_no bigint, competenciamov int, municipio bigint>"
_ARRIVAL_SCHEMA = (
    f"hash_1 bigint, hash_2 bigint, cancels boolean, first {_FIRST_ARRIVAL_TYPE}"
)
_COUNTS_SCHEMA = f"hash_1 bigint, hash_2 bigint, reported bigint, cancelled bigint, first {_FIRST_ARRIVAL_TYPE}"


def stream_ledger_append(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append incoming records to the signed ledger. The file sink's metadata log provides exactly-once semantics."""
    folder = f"{output_dir}/stream_ledger_append"
    ledger = build_signed_ledger(pace.read(spark, inbox, "job_movements")).select(
        *LEDGER_COLUMNS
    )
    pace.run(
        ledger.writeStream.format("parquet").option("path", f"{folder}/ledger"), folder
    )
    return spark.read.schema(LEDGER_SCHEMA).parquet(f"{folder}/ledger")


def stream_region_balance(
    spark: SparkSession,
    data_dir: str,
    inbox: str,
    output_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the total and tourism job balances per region and month. The only state is this small aggregate."""
    folder = f"{output_dir}/stream_region_balance"
    keys = ["regiao_turistica", "competenciamov"]
    ledger = filter_valid_months(
        build_signed_ledger(pace.read(spark, inbox, "job_movements"))
    )
    regional_ledger = with_region(ledger, read_table(spark, data_dir, "municipalities"))
    enriched_ledger = with_tourism_group(
        regional_ledger, read_table(spark, data_dir, "tourism_activities")
    )
    balances = enriched_ledger.groupBy(*keys).agg(
        net_balance().alias("saldo"),
        net_balance(isnotnull("atividade")).alias("tourism_saldo"),
        F.max("received_at").alias("last_received"),
    )
    return upsert_streaming_aggregate(balances, keys, folder, pace, SMALL_STATE_CONF)


def stream_arrival_windows(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Monitor record volume and lateness per state (``uf``) over four-week windows that slide by one week.

    The stream counts each record once, in a weekly tumbling window. The sliding windows are derived from those totals.
    """
    month = col("competenciamov")
    weekly_counts = (
        tag_feeds(pace.read(spark, inbox, "job_movements"))
        .groupBy(window("received_at", "7 days")["start"].alias("week"), "uf")
        .agg(
            count("*").alias("movements"),
            count_if(col("tipo") == LATE).alias("late"),
            count_if(is_cancellation()).alias("cancelled"),
            F.min(when(is_valid_month(month), month)).alias("oldest_month"),
        )
    )
    stored_counts = upsert_streaming_aggregate(
        weekly_counts,
        ["week", "uf"],
        f"{output_dir}/stream_arrival_windows",
        pace,
        SMALL_STATE_CONF,
    )
    windows = stored_counts.groupBy(
        window("week", "28 days", "7 days")["start"].alias("window_start"), "uf"
    )
    return windows.agg(
        *sum_columns("movements", "late", "cancelled"),
        F.min("oldest_month").alias("oldest_month"),
    )


def _find_matching_reports(arrivals: DataFrame, record_keys: DataFrame) -> DataFrame:
    """Return the reports matching the distinct ``record_keys``.

    The keys are much smaller than the reports, so a hash join is used to avoid sorting the reports.
    """
    build_side = (
        broadcast(record_keys)
        if is_broadcastable(record_keys)
        else record_keys.hint("shuffle_hash")
    )
    return (
        arrivals.where("NOT cancels")
        .select(*_RECORD_KEYS, "cancels")
        .join(build_side, _RECORD_KEYS, "semi")
    )


def _aggregate_counts(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy(*_RECORD_KEYS).agg(
        *sum_columns("reported", "cancelled"), F.min("first").alias("first")
    )


def stream_open_cancellations(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Track records that have more cancellations than reports, regardless of arrival order.

    Any report may be cancelled at any time, but few are. So only each row's 16-byte fingerprint is appended to a log,
    and counts are maintained only for records with a cancellation. Each micro-batch adds its own rows to the counts
    and backfills earlier reports from the log for records that are cancelled for the first time.
    """
    folder = f"{output_dir}/stream_open_cancellations"
    detail_columns = (*ROW_ID, "competenciamov", "municipio")
    arrival_log = AppendTable(spark, f"{folder}/arrivals", _ARRIVAL_SCHEMA)
    counts_table = MergedTable(spark, f"{folder}/table", _COUNTS_SCHEMA, _RECORD_KEYS)

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        if counts_table.has_batch(batch_id):
            return
        arrival_log.append(batch_id, rows)
        batch_arrivals = arrival_log.read([batch_id])
        tracked_keys = counts_table.read().select(*_RECORD_KEYS)
        cancellations = batch_arrivals.where("cancels")
        new_keys = materialize(
            cancellations.select(*_RECORD_KEYS)
            .distinct()
            .join(tracked_keys, _RECORD_KEYS, "anti"),
            "newly-cancelled",
        )
        reports = _find_matching_reports(batch_arrivals, tracked_keys.union(new_keys))
        if batch_id and not new_keys.isEmpty():
            reports = reports.union(
                _find_matching_reports(arrival_log.read(range(batch_id)), new_keys)
            )
        changes = cancellations.unionByName(
            reports, allowMissingColumns=True
        ).selectExpr(
            *_RECORD_KEYS,
            "bigint(NOT cancels) AS reported",
            "bigint(cancels) AS cancelled",
            "first",
        )
        counts_table.merge(
            batch_id,
            changes := materialize(_aggregate_counts(changes), "tally-changes"),
            _aggregate_counts,
        )
        release_materialized(new_keys, changes)

    cancellation_details = when(
        is_cancellation(), struct("received_at", *detail_columns)
    )
    columns = {
        **record_fingerprint(),
        "cancels": is_cancellation(),
        "first": cancellation_details,
    }
    records = (
        tag_feeds(pace.read(spark, inbox, "job_movements"))
        .withColumns(columns)
        .select(*columns)
    )
    pace.run(records.writeStream.foreachBatch(process_batch), folder)
    open_cancellations = counts_table.read().where("cancelled > reported")
    return open_cancellations.select(
        *(f"first.{name}" for name in detail_columns), "reported", "cancelled"
    )
