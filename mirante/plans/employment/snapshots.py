"""Point-in-time ledger snapshots, partitioned by run date and written to multiple destinations."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from mirante.plans.employment.ledger import (
    LEDGER_COLUMNS,
    LEDGER_SCHEMA,
    read_movements,
    build_signed_ledger,
)
from mirante.plans.employment.measures import net_balance
from mirante.sinks.publish import recover_snapshots, write_dated_snapshot, write_table


def compute_snapshot_totals(
    spark: SparkSession, destinations: Sequence[str]
) -> DataFrame:
    """Return the stored row count and net balance per destination (by directory name), run date and feed."""
    snapshots = (
        spark.read.schema(f"{LEDGER_SCHEMA}, run_date date")
        .parquet(destination)
        .withColumn("destination", lit(destination.rstrip("/").rpartition("/")[2]))
        for destination in destinations
    )
    grouped = reduce(DataFrame.union, snapshots).groupBy(
        "destination", "run_date", "tipo"
    )
    return grouped.agg(count("*").alias("movements"), net_balance().alias("saldo"))


def ledger_dated_snapshots(
    spark: SparkSession,
    data_dir: str,
    destinations: Sequence[str],
    run_date: date,
    state: int | None = None,
) -> DataFrame:
    """Write the ledger rows received by the end of ``run_date`` to every destination as Parquet.

    A rerun overwrites only its own date partition. Returns the snapshot totals for all destinations.
    """
    next_day = lit(run_date + timedelta(days=1)).cast("timestamp_ntz")
    movements = read_movements(spark, data_dir).where(col("received_at") < next_day)
    write_dated_snapshot(
        build_signed_ledger(movements, state).select(*LEDGER_COLUMNS),
        destinations,
        run_date,
        write_table,
    )
    return compute_snapshot_totals(spark, destinations)


def ledger_snapshot_recovery(
    spark: SparkSession, destinations: Sequence[str]
) -> DataFrame:
    """Complete a snapshot commit that was interrupted during its rename phase, without rereading the movements.

    This is a no-op if no run was interrupted. Returns the snapshot totals for all destinations.
    """
    recover_snapshots(spark, destinations)
    return compute_snapshot_totals(spark, destinations)
