"""Exact counts, order statistics and sampling that avoid processing an entire group in a single task."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    expr,
    floor,
    get,
    isnotnull,
    lit,
    log1p,
    posexplode,
    row_number,
    shiftright,
    signum,
    when,
    xxhash64,
)

from mirante.operators.lookups import join_null_safe
from mirante.operators.sizing import broadcast_if_small
from mirante.workspace import materialize

# Each bucket's width is about 6% of its lower bound, so roughly 23,000 buckets cover all doubles.
BUCKETS_PER_LOG_UNIT = 16

# Number of leading bits of the sampling hash used as its bucket ID.
LOT_BITS = 12


def value_counts(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count the occurrences of each value per column. Returns ``keys``, column_name, value (as a string) and count.

    Columns of the same type share one scan, and values are cast to string only after aggregation.
    """
    columns_by_type = defaultdict(list)
    for name, data_type in rows.select(*columns).dtypes:
        columns_by_type["bigint" if data_type == "int" else data_type].append(name)

    def count_values(column_names: list[str]) -> DataFrame:
        values_df = rows.select(
            *keys, posexplode(array(*column_names)).alias("index", "value")
        )
        counts_df = values_df.groupBy(*keys, "index", "value").count()
        return counts_df.select(
            *keys,
            get(lit(column_names), "index").alias("column_name"),
            col("value").cast("string"),
            "count",
        )

    return reduce(DataFrame.unionByName, map(count_values, columns_by_type.values()))


def _rows_before_bucket(keys: Sequence[str]) -> Column:
    return F.sum("_size").over(Window.partitionBy(*keys).orderBy("_bucket")) - col(
        "_size"
    )


def compute_order_statistics(
    rows: DataFrame, keys: Sequence[str], value: str, ranks: Mapping[str, Column]
) -> DataFrame:
    """Return the ``count``, ``total`` and exact value at each named rank for each group.

    Ranks are 1-based expressions over ``count``. A log-scale histogram locates the bucket containing
    each rank, so only the distinct values in those buckets are sorted.
    """
    counts_df = (
        rows.where(isnotnull(value))
        .groupBy(*keys, value)
        .agg(count("*").alias("_times"))
    )
    counts_df = counts_df.withColumn(
        "_bucket", floor(signum(value) * log1p(F.abs(value)) * BUCKETS_PER_LOG_UNIT)
    )
    histogram_df = counts_df.groupBy(*keys, "_bucket").agg(
        F.sum("_times").alias("_size"), F.sum(col(value) * col("_times")).alias("total")
    )
    group_window = Window.partitionBy(*keys)
    histogram_df = histogram_df.withColumns(
        {
            "_before": _rows_before_bucket(keys),
            "count": F.sum("_size").over(group_window),
            "total": F.sum("total").over(group_window),
        }
    )
    first_rank = expr("_before + 1")
    last_rank = expr("_before + _size")
    target_buckets_df = histogram_df.where(
        reduce(or_, (rank.between(first_rank, last_rank) for rank in ranks.values()))
    )

    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(value)
    ranked_df = join_null_safe(counts_df, target_buckets_df, [*keys, "_bucket"])
    ranked_df = ranked_df.withColumn(
        "_reached", col("_before") + F.sum("_times").over(bucket_window)
    )
    cumulative_count = col("_reached")
    candidate = col(value)
    return ranked_df.groupBy(*keys, "count").agg(
        F.max("total").alias("total"),
        *(
            F.min(when(cumulative_count >= rank, candidate)).alias(name)
            for name, rank in ranks.items()
        ),
    )


def compute_exact_percentiles(
    rows: DataFrame, keys: Sequence[str], value: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Return the ``count``, ``total`` and named percentiles for each group, using linear interpolation."""
    offsets = {
        name: expr(f"(count - 1) * {fraction!r}D")
        for name, fraction in fractions.items()
    }
    ranks = {f"{name}_below": floor(offset) + 1 for name, offset in offsets.items()}
    ranks |= {f"{name}_above": ceil(offset) + 1 for name, offset in offsets.items()}
    percentile_cols = [
        (
            col(f"{name}_below")
            + (offset - floor(offset)) * expr(f"{name}_above - {name}_below")
        ).alias(name)
        for name, offset in offsets.items()
    ]
    return compute_order_statistics(rows, keys, value, ranks).select(
        *keys, "count", "total", *percentile_cols
    )


def stratified_sample(
    rows: DataFrame,
    strata: Sequence[str],
    id_cols: Sequence[str],
    one_in: int,
    seed: int = 0,
) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` rows from each stratum of size n, adding ``stratum_rows`` and ``weight``.

    Selects the rows with the lowest hash of ``id_cols``, so the sample is independent of row order and
    partitioning. Rows are first counted per hash bucket, so only rows in the selected buckets are
    shuffled and each sort is limited to one bucket.
    """
    hashed_df = rows.withColumn("_lot", xxhash64(lit(seed), *id_cols))
    hashed_df = hashed_df.withColumn("_bucket", shiftright("_lot", 64 - LOT_BITS))
    buckets_df = (
        hashed_df.groupBy(*strata, "_bucket")
        .agg(count("*").alias("_size"))
        .withColumn("_before", _rows_before_bucket(strata))
        .withColumn("stratum_rows", F.sum("_size").over(Window.partitionBy(*strata)))
        .withColumn("_quota", expr(f"(stratum_rows + {one_in - 1}) div {one_in}"))
    )
    selected_buckets_df = materialize(
        buckets_df.where("_before < _quota"), "winning-lots"
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(*strata, "_bucket").orderBy("_lot", *id_cols)
    )
    return (
        join_null_safe(
            hashed_df, broadcast_if_small(selected_buckets_df), [*strata, "_bucket"]
        )
        .withColumn("_place", rank_in_bucket)
        .where("_before + _place <= _quota")
        .select(*rows.columns, "stratum_rows", expr("stratum_rows / _quota AS weight"))
    )
