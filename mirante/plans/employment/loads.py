"""Incrementally loaded employment tables, updated per batch instead of being rebuilt from all source files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from mirante.operators.lookups import filter_by_keys
from mirante.operators.sizing import is_broadcastable
from mirante.plans.employment.codebooks import ON_TIME
from mirante.plans.employment.ledger import (
    LEDGER_SCHEMA,
    read_movements,
    build_signed_ledger,
    tag_feeds,
)
from mirante.plans.employment.measures import net_balance
from mirante.sinks.stored import AppendTable, MergedTable


class StoredLedger:
    """A persisted ledger that ingests each source file exactly once, identifying files by their full path.

    A load writes its rows and then commits by recording its files in a manifest. Rows only become visible
    after that commit, so a load interrupted between the two steps is safe to retry.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._rows = AppendTable(spark, f"{path}/rows", LEDGER_SCHEMA)
        self._files = AppendTable(
            spark, f"{path}/loaded_files", "source_file string, movements bigint"
        )

    def _not_loaded(self, movements: DataFrame) -> DataFrame:
        """Filter out rows from already loaded files, in a single scan if the manifest can be broadcast.

        Joining a larger manifest would shuffle every input row, so in that case the new file paths are found first.
        """
        loaded_files = self._files.read()
        if is_broadcastable(loaded_files):
            return filter_by_keys(movements, loaded_files, "source_file", invert=True)
        input_files = tag_feeds(movements.select("source_file").distinct())
        return filter_by_keys(
            movements,
            input_files.join(loaded_files, "source_file", "anti"),
            "source_file",
        )

    def store_rows(self, load_id: int, movements: DataFrame) -> None:
        """Write the rows of the input files that no committed load has ingested."""
        if not self._files.has_batch(load_id):
            self._rows.write(load_id, build_signed_ledger(self._not_loaded(movements)))

    def finish(self, load_id: int) -> None:
        if not self._files.has_batch(load_id):
            self._files.write(
                load_id,
                self._rows.read([load_id])
                .groupBy("source_file")
                .agg(count("*").alias("movements")),
            )

    def load(self, load_id: int, movements: DataFrame) -> None:
        self.store_rows(load_id, movements)
        self.finish(load_id)

    def read(self) -> DataFrame:
        """Return the rows of all committed loads, with the load ID in the ``load`` column."""
        return (
            self._rows.read(self._files.batches())
            .withColumn("load", col("batch").cast("int"))
            .drop("batch")
        )

    def file_totals(self) -> DataFrame:
        """Return the feed, load ID, row count and net balance of each loaded file."""
        by_file = self.read().groupBy("source_file", "tipo", "load")
        return by_file.agg(count("*").alias("movements"), net_balance().alias("saldo"))


class MonthlyBalances:
    """Net job balance per municipality and month. Late and cancelled rows adjust the month they refer to."""

    KEYS = ("municipio", "competenciamov")
    SCHEMA = (
        "municipio bigint, competenciamov int, saldo bigint, movements bigint, corrections bigint, "
        "first_batch int, last_batch int"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergedTable(spark, path, self.SCHEMA, self.KEYS)

    def merge(self, batch: int, movements: DataFrame) -> None:
        """Merge a batch into the balances. Batch IDs must increase; replaying a merged batch is a no-op."""
        deltas = (
            build_signed_ledger(movements)
            .groupBy(*self.KEYS)
            .agg(
                net_balance().alias("saldo"),
                count("*").alias("movements"),
                count_if(col("tipo") != ON_TIME).alias("corrections"),
                lit(batch).alias("first_batch"),
                lit(batch).alias("last_batch"),
            )
        )
        self._table.merge(batch, deltas, self._add_up)

    def _add_up(self, balances: DataFrame) -> DataFrame:
        return balances.groupBy(*self.KEYS).agg(
            *(
                F.sum(name).alias(name)
                for name in ("saldo", "movements", "corrections")
            ),
            F.min("first_batch").alias("first_batch"),
            F.max("last_batch").alias("last_batch"),
        )

    def read(self) -> DataFrame:
        return self._table.read()


def ledger_incremental_load(
    spark: SparkSession, data_dir: str, output_dir: str, batch: int
) -> DataFrame:
    """Load new employment files into the stored ledger and return the totals for every loaded file."""
    ledger = StoredLedger(spark, f"{output_dir}/stored_ledger")
    ledger.load(batch, read_movements(spark, data_dir))
    return ledger.file_totals()


def monthly_balance_merge(
    spark: SparkSession, data_dir: str, output_dir: str, batch: int
) -> DataFrame:
    """Merge one batch of movements into the stored monthly balances."""
    balances = MonthlyBalances(spark, f"{output_dir}/monthly_balances")
    balances.merge(batch, read_movements(spark, data_dir))
    return balances.read()
