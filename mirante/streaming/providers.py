"""Streaming alerts for changes in provider registry status."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import lag, trim, upper

from mirante.operators.history import observations_to_spans, collapse_spans
from mirante.plans.providers.editions import appearances
from mirante.sinks.stored import AppendTable, MergedTable
from mirante.streaming.runner import TriggerConfig
from mirante.workspace import persisted

ALERT_SCHEMA = "certificado bigint, edition date, old_status string, new_status string, held_since date"
STATUS_SCHEMA = "certificado bigint, status string, valid_from date, last_seen date"


def stream_provider_status(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Write an alert whenever a provider's status differs from the last edition it appeared in.

    Editions must arrive complete and in order, and ``files_per_batch`` must not split one across batches. The comparison
    ignores case and surrounding spaces. Alerts are written before statuses are upserted, so a batch replay loses none.
    """
    folder = f"{output_dir}/stream_provider_status"
    alerts_table = AppendTable(spark, f"{folder}/alerts", ALERT_SCHEMA)
    status_table = MergedTable(
        spark, f"{folder}/statuses", STATUS_SCHEMA, ["certificado"]
    )
    provider_window = Window.partitionBy("certificado").orderBy("valid_from")

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        observations = appearances(
            rows.withColumn("status", upper(trim("situacao_cadastral"))), ["status"]
        )
        previous_statuses = status_table.read().join(
            observations, "certificado", "semi"
        )
        spans = previous_statuses.unionByName(
            observations_to_spans(observations, "certificado", ["status"], "edition")
        )
        history = collapse_spans(spans, "certificado", ["status"]).withColumns(
            {
                "old_status": lag("status").over(provider_window),
                "held_since": lag("valid_from").over(provider_window),
            }
        )
        with persisted(history):
            changes = history.where("version > 1").withColumnsRenamed(
                {"valid_from": "edition", "status": "new_status"}
            )
            alerts_table.append(batch_id, changes)
            status_table.upsert(batch_id, history.where("valid_to IS NULL"))

    pace.run(
        pace.read(spark, inbox, "provider_rows").writeStream.foreachBatch(
            process_batch
        ),
        folder,
    )
    return alerts_table.read().drop("batch")
