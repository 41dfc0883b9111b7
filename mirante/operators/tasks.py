"""Execution helpers for serialization, predicate pushdown, metrics, partitioning and concurrency."""

import sys
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_if, explode_outer


def register_pickle_by_value(*module_names: str) -> None:
    """Pickle these modules' functions by value, so executors do not need the library installed."""
    for module_name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[module_name])


def with_column_no_pushdown(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add a column like ``withColumn``, but block predicate pushdown for later filters on it.

    Spark would otherwise inline the expression into the filter and evaluate it again for the output. Filters on
    generator output cannot be pushed down, so the expression is evaluated once, after all cheaper filters.
    """
    return df.withColumn(name, expression).withColumn(name, explode_outer(array(name)))


def observe_row_count(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, Callable[[], int]]:
    """Count all rows, or those matching ``condition``, with an ``Observation`` to avoid an extra scan.

    Returns the observed DataFrame and a function that returns the count once an action on it has completed.
    """
    observation = Observation()
    count = F.count("*") if condition is None else count_if(condition)
    return df.observe(observation, count.alias("rows")), lambda: observation.get["rows"]


def repartition_for_compute(
    df: DataFrame, *keys: str, least_tasks: int = 1, by_range: bool = False
) -> DataFrame:
    """Repartition a small but compute-heavy DataFrame, which AQE would coalesce into one partition based on size."""
    num_partitions = max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), least_tasks
    )
    return (
        df.repartitionByRange(num_partitions, *keys)
        if by_range
        else df.repartition(num_partitions, *keys)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently and return their results, or raise the first failure."""
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
