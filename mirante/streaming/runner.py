"""Trigger, checkpoint and upsert helpers for streaming queries."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from mirante.session import overridden
from mirante.sinks.stored import MergedTable
from mirante.sources.tables import stream_table

# State keyed by calendar periods and code lists stays small, so it needs few partitions regardless of cluster size.
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "2"}


@dataclass(frozen=True)
class TriggerConfig:
    """Batch size and trigger settings for a streaming job.

    By default a job processes all available files and stops. With ``every``, such as "5 minutes", it keeps running.
    """

    files_per_batch: int | None = None
    every: str | None = None

    def read(self, spark: SparkSession, inbox: str, table: str) -> DataFrame:
        return stream_table(spark, inbox, table, self.files_per_batch)

    def start(self, writer: DataStreamWriter, folder: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def run(self, writer: DataStreamWriter, folder: str) -> None:
        self.start(writer, folder).awaitTermination()


def upsert_streaming_aggregate(
    aggregate: DataFrame,
    keys: Sequence[str],
    folder: str,
    pace: TriggerConfig,
    state_conf: Mapping[str, str],
) -> DataFrame:
    """Run a streaming aggregate, upsert the groups that each batch changes, and return the stored table."""
    spark = aggregate.sparkSession
    table = MergedTable(
        spark, f"{folder}/table", aggregate.schema.toNullable().toDDL(), keys
    )

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # A replayed batch must still be computed, since that is what commits the query's state store.
            updates.write.format("noop").mode("overwrite").save()
        else:
            table.upsert(batch_id, updates)

    # A query copies the session config when it starts, so the overrides are only needed during startup.
    with overridden(spark, state_conf):
        query = pace.start(
            aggregate.writeStream.outputMode("update").foreachBatch(upsert_batch),
            folder,
        )
    query.awaitTermination()
    return table.read()
