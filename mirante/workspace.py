"""Shared storage for intermediate results that survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from mirante import folders

# Maps each DataFrame returned by ``materialize`` to its backing folder.
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_workspace_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a session without separate executors may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="mirante-"))
    return sc.getCheckpointDir()


def create_temp_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary workspace folder that lasts for the lifetime of the application."""
    return folders.create_folder(
        spark, get_workspace_root(spark), f"mirante-{label}", temporary=True
    )


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` once, write the result to a Parquet table in the workspace, and return that table.

    This truncates the lineage. It also replaces Spark's size estimate with the actual size, so
    that a small aggregate of a huge table can be broadcast before the other join side is shuffled.
    """
    spark = rows.sparkSession
    folder = create_temp_folder(spark, label)
    rows.write.parquet(f"{folder}/rows")
    table = spark.read.schema(rows.schema).parquet(f"{folder}/rows")
    _MATERIALIZED_PATHS[table] = folder
    return table


def release_materialized(*tables: DataFrame) -> None:
    """Delete the files backing tables returned by ``materialize``. The tables must not be read again."""
    for table in tables:
        folders.remove_if_owned(table.sparkSession, _MATERIALIZED_PATHS.pop(table))


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
