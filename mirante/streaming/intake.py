"""Ingest delivered files, deduplicating by content regardless of path or number of deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, sha2

from mirante.operators.lookups import lookup
from mirante.operators.ordered import keep_first
from mirante.sinks.stored import AppendTable, MergedTable
from mirante.streaming.runner import TriggerConfig
from mirante.workspace import persisted

CATALOGUE_SCHEMA = "sha256 string, size_bytes bigint, file_path string, received_at timestamp_ntz, deliveries bigint"
CONTENT_SCHEMA = "sha256 string, content binary"


def _deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    return keep_first(
        deliveries,
        ["sha256"],
        ["received_at", "file_path"],
        deliveries=F.sum("deliveries"),
    )


def stream_file_intake(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Store each distinct file content once and maintain a catalogue of its first delivery and delivery count.

    Duplicates are counted by digest alone, so the bytes of a frequently resent file are never shuffled into a
    single task. Contents are written before the catalogue is updated, which makes batch replays idempotent.
    """
    folder = f"{output_dir}/stream_file_intake"
    catalogue = MergedTable(spark, f"{folder}/catalogue", CATALOGUE_SCHEMA, ["sha256"])
    contents_table = AppendTable(spark, f"{folder}/contents", CONTENT_SCHEMA)

    def process_batch(files: DataFrame, batch_id: int) -> None:
        digests = files.select(
            sha2("content", 256).alias("sha256"),
            length("content").alias("size_bytes"),
            "file_path",
            "received_at",
            lit(1).alias("deliveries"),
        )
        with persisted(_deduplicate_deliveries(digests)) as unique_digests:
            new_digests = unique_digests.join(catalogue.read(), "sha256", "anti")
            contents_table.append(
                batch_id,
                lookup(files, new_digests, ["file_path", "received_at"], "inner"),
            )
            catalogue.merge(batch_id, unique_digests, _deduplicate_deliveries)

    pace.run(
        pace.read(spark, inbox, "landing_files").writeStream.foreachBatch(
            process_batch
        ),
        folder,
    )
    return catalogue.read()
