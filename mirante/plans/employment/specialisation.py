"""Regional employment specialisation metrics. A job kind is an (activity, occupation) pair."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    row_number,
    xxhash64,
)

from mirante.functions.codes import pad_code
from mirante.functions.numbers import safe_divide, sum_columns
from mirante.operators.lookups import lookup
from mirante.plans.activities.tourism import with_tourism_group
from mirante.plans.employment.ledger import read_ledger
from mirante.plans.employment.measures import (
    filter_valid_months,
    is_hiring,
    net_count,
    reported,
    filter_reported_hirings,
    with_region,
)
from mirante.sources.tables import read_table
from mirante.workspace import materialize

JOB_KIND_COLUMNS = ("subclasse", "cbo2002ocupacao")

# HyperLogLog precision: 2^14 registers give a standard error below 1% in 16 KB.
SKETCH_BITS = 14


def top_occupations_by_region(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the top occupations by tourism hirings, net of cancellations, per region and year."""
    hirings = filter_valid_months(read_ledger(spark, data_dir)).where(is_hiring())
    tourism_hirings = with_tourism_group(
        hirings, read_table(spark, data_dir, "tourism_activities"), "inner"
    )
    rank_window = Window.partitionBy("regiao_turistica", "ano").orderBy(
        desc("admissoes"), "cbo2002ocupacao"
    )
    top_occupations = (
        with_region(tourism_hirings, read_table(spark, data_dir, "municipalities"))
        .dropna(subset=["regiao_turistica", "cbo2002ocupacao"])
        .groupBy("regiao_turistica", "ano", "cbo2002ocupacao")
        .agg(net_count().alias("admissoes"))
        .where("admissoes > 0")
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top)
    )
    occupation_names = read_table(spark, data_dir, "occupations").selectExpr(
        "codigo AS cbo2002ocupacao", "descricao AS cbo"
    )
    labelled = lookup(top_occupations, occupation_names, "cbo2002ocupacao")
    return labelled.select(
        "regiao_turistica", "ano", "place", "cbo2002ocupacao", "cbo", "admissoes"
    )


def tourism_location_quotient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tourism group's share of a municipality's hirings and its ratio to the state share (1 is average)."""
    hirings = filter_reported_hirings(read_ledger(spark, data_dir)).dropna(
        subset=["uf", "municipio"]
    )
    tagged_hirings = with_tourism_group(
        hirings, read_table(spark, data_dir, "tourism_activities")
    )
    municipality_counts = tagged_hirings.groupBy("uf", "municipio", "atividade").agg(
        count("*").alias("hirings")
    )
    state_counts = municipality_counts.groupBy("uf", "atividade").agg(
        F.sum("hirings").alias("hirings")
    )

    def share_within(*partition_cols: str) -> Column:
        return col("hirings") / F.sum("hirings").over(
            Window.partitionBy(*partition_cols)
        )

    state_shares = state_counts.select(
        "uf", "atividade", share_within("uf").alias("state_share")
    )
    return (
        municipality_counts.withColumn("local_share", share_within("uf", "municipio"))
        .join(state_shares, ["uf", "atividade"])
        .selectExpr(
            "uf",
            "municipio",
            "atividade",
            "hirings",
            "local_share",
            "local_share / state_share AS quotient",
        )
    )


def tourism_shift_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each region's year-over-year change in tourism hirings into three additive shift-share components.

    ``overall`` is the change expected from growth across all regions, ``mix`` is the effect of the region's mix of
    tourism groups, and ``local`` is the residual: its performance relative to the same groups elsewhere. Only the
    calendar ``months`` with tourism hirings in both years are included, so partial years are compared like for like.
    """
    hirings = filter_valid_months(filter_reported_hirings(read_ledger(spark, data_dir)))
    tourism_hirings = with_tourism_group(
        hirings, read_table(spark, data_dir, "tourism_activities"), "inner"
    )
    regional_hirings = with_region(
        tourism_hirings, read_table(spark, data_dir, "municipalities")
    ).dropna(subset="regiao_turistica")
    group_keys = ["regiao_turistica", "atividade"]
    monthly_counts = materialize(
        regional_hirings.groupBy(*group_keys, "month").count(), "tourism-hirings"
    )
    months_in_both_years = monthly_counts.select("month").intersect(
        monthly_counts.selectExpr("month + 12")
    )
    comparable_months = months_in_both_years.selectExpr(
        "month", "int(month div 12) AS ano"
    )
    comparable_months = comparable_months.withColumn(
        "months", count("*").over(Window.partitionBy("ano"))
    )

    def growth_rate(*partition_cols: str) -> Column:
        window = Window.partitionBy("ano", *partition_cols)
        return (
            safe_divide(
                F.sum("hirings").over(window), F.sum("year_before").over(window)
            )
            - 1
        )

    return (
        monthly_counts.selectExpr(
            *group_keys,
            "stack(2, month, count, 0L, month + 12, 0L, count) AS (month, hirings, year_before)"
        )
        .join(comparable_months, "month")
        .withColumns(
            {
                "of_all": growth_rate(),
                "of_group": coalesce(growth_rate("atividade"), growth_rate()),
            }
        )
        .withColumns(
            {
                "overall": expr("year_before * of_all"),
                "mix": expr("year_before * (of_group - of_all)"),
            }
        )
        .groupBy("regiao_turistica", "ano", "months")
        .agg(*sum_columns("hirings", "year_before", "overall", "mix"))
        .withColumn("local", expr("hirings - year_before - overall - mix"))
    )


def _normalize_job_kind(movements: DataFrame) -> DataFrame:
    return movements.dropna(subset=JOB_KIND_COLUMNS).withColumn(
        "subclasse", pad_code("subclasse")
    )


def frequent_job_kinds(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Return the job kinds that account for at least ``1 / one_in`` of all hirings.

    Counts are exact: key cardinality is bounded by two code lists, so partial aggregation keeps the shuffle small.
    """
    hirings = _normalize_job_kind(filter_reported_hirings(read_ledger(spark, data_dir)))
    kind_counts = hirings.groupBy(*JOB_KIND_COLUMNS).agg(count("*").alias("hirings"))
    return kind_counts.where(
        col("hirings") * one_in >= kind_counts.agg(F.sum("hirings")).scalar()
    )


def approx_distinct_job_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct job kinds at municipality, state and country level by merging per-municipality HLL sketches."""
    movements = _normalize_job_kind(reported(read_ledger(spark, data_dir))).dropna(
        subset=["uf", "municipio"]
    )
    municipality_sketches = movements.groupBy("uf", "municipio").agg(
        count("*").alias("movements"),
        hll_sketch_agg(xxhash64(*JOB_KIND_COLUMNS), SKETCH_BITS).alias("sketch"),
    )
    rolled_up = municipality_sketches.rollup("uf", "municipio").agg(
        expr(
            "CASE grouping_id() WHEN 0 THEN 'town' WHEN 1 THEN 'state' ELSE 'country' END AS level"
        ),
        F.sum("movements").alias("movements"),
        hll_union_agg("sketch").alias("sketch"),
    )
    # An unmerged sketch's estimate depends on input order. A union with itself removes that dependence.
    distinct_estimate = hll_sketch_estimate(hll_union("sketch", "sketch"))
    return rolled_up.select(
        "level", "uf", "municipio", "movements", distinct_estimate.alias("kinds")
    )
