"""Helpers for reading corpus tables and for materializing and bucketing the operators' intermediate tables."""

import math

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from mirante.session import overridden
from mirante.sources.tables import table_path
from mirante.workspace import materialize

# Shuffle files are as large as the corpus, and Spark would otherwise keep them until the next garbage collection.
DISK_SAVING_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of ``documents``, ``pages``, ``labels``, ``benchmark`` or ``embeddings`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` to shared storage, which survives executor loss, and clean up upstream shuffle files."""
    with overridden(rows.sparkSession, DISK_SAVING_CONF):
        return materialize(rows, label)


def total(rows: DataFrame, expression: str) -> int:
    return rows.selectExpr(f"coalesce(sum({expression}), 0)").first()[0]


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_bucket_count(
    spark: SparkSession, num_items: float, items_per_bucket: int
) -> int:
    """Return enough buckets for at most ``items_per_bucket`` each, as a multiple of the shuffle partition count."""
    num_partitions = get_shuffle_partitions(spark)
    return num_partitions * max(
        math.ceil(num_items / items_per_bucket / num_partitions), 1
    )


def group_by_bucket(rows: DataFrame) -> GroupedData:
    """Group by ``bucket``, assigning buckets to partitions round-robin. Hash partitioning would spread them unevenly."""
    bucketed = rows.withColumn("bucket", col("bucket").cast("int"))
    return bucketed.repartitionById(
        get_shuffle_partitions(rows.sparkSession), "bucket"
    ).groupBy("bucket")


def deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    """Return one ``doc_id`` and ``text`` row per document, for operators that need a unique key.

    Null text becomes empty, rows with a null id are dropped, and duplicate ids keep the lexicographically greatest
    text. The check for duplicates shuffles only the ids.
    """
    texts = documents.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", "coalesce(text, '') AS text"
    )
    texts = texts.dropna(subset="doc_id")
    if texts.groupBy("doc_id").count().where("count > 1").isEmpty():
        return texts
    return texts.groupBy("doc_id").agg(F.max("text").alias("text"))
