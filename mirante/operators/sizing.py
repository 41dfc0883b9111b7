"""Size checks that select a physical plan without affecting results."""

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast

# Broadcast threshold for on-disk size; the same data can be about 20 times larger in memory.
BROADCAST_BYTES = 10 * 2**20

# Spark's default minimum file split size.
MIN_SPLIT_BYTES = 4 * 2**20


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's file-based size estimate. It ignores filter selectivity and is very large if sizes are unknown."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(rows: DataFrame) -> bool:
    return estimate_size_bytes(rows) <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small enough; otherwise let AQE choose the join strategy."""
    return broadcast(rows) if is_broadcastable(rows) else rows


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result, such as labels or model parameters. Raises above ``limit`` rows instead of truncating."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"The input has more than {limit:,} {description}.")
    return collected


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan across all cores when it is too small to split but expensive per row.

    A large scan already has enough partitions and is returned unchanged.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism, *keys)
        if estimate_size_bytes(rows) < parallelism * MIN_SPLIT_BYTES
        else rows
    )
