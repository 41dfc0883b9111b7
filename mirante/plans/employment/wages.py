"""Wage statistics for new hires. Cancellations are ignored, and outliers are not removed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    isnotnull,
    log,
    percentile_approx,
    when,
)

from mirante.functions.numbers import safe_divide
from mirante.operators.lookups import lookup
from mirante.operators.matrices import fit_two_way_effects
from mirante.operators.statistics import (
    compute_exact_percentiles,
    compute_order_statistics,
)
from mirante.plans.activities.tourism import with_tourism_group
from mirante.plans.employment.codebooks import FEMALE, MALE
from mirante.plans.employment.ledger import ROW_ID, read_ledger
from mirante.plans.employment.measures import (
    filter_valid_months,
    is_hiring,
    is_separation,
    filter_paid_hirings,
    reported,
    filter_positive_wages,
)
from mirante.sources.tables import read_table
from mirante.workspace import materialize

OUTLIER_FACTOR = 10

# The rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY of the group's row count.
QUANTILE_ACCURACY = 500


def _read_dated_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_paid_hirings(filter_valid_months(read_ledger(spark, data_dir)))


def hiring_wage_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and exact p10, p50 and p90 of hiring wages by municipality, year and tourism flag."""
    hirings = with_tourism_group(
        _read_dated_wages(spark, data_dir),
        read_table(spark, data_dir, "tourism_activities"),
    )
    group_keys = ["municipio", "ano", "tourism"]
    percentiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    summary = compute_exact_percentiles(
        hirings.withColumn("tourism", isnotnull("atividade")),
        group_keys,
        "salario",
        percentiles,
    )
    return summary.selectExpr(
        *group_keys,
        "count AS hirings",
        "double(total) / count AS mean_wage",
        *percentiles,
    )


def approx_wage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate wage quantiles by state and year with mergeable sketches. Rows with a null state cover all states."""
    percentiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
    wages = (
        _read_dated_wages(spark, data_dir)
        .dropna(subset="uf")
        .select("uf", "ano", col("salario").cast("double"))
    )
    summary = wages.groupingSets([("uf", "ano"), ("ano",)], "uf", "ano").agg(
        count("*").alias("hirings"),
        percentile_approx(
            "salario", list(percentiles.values()), QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    quantile_columns = (
        get("quantiles", index).alias(name) for index, name in enumerate(percentiles)
    )
    return summary.select("uf", "ano", "hirings", *quantile_columns)


def wage_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hirings with a wage over ten times, or under a tenth of, the median for their occupation and year.

    These are mostly hourly rates and amounts with a missing decimal comma.
    """
    group_keys = ["cbo2002ocupacao", "ano"]
    hirings = _read_dated_wages(spark, data_dir).dropna(subset="cbo2002ocupacao")
    medians = compute_order_statistics(
        hirings, group_keys, "salario", {"median_wage": expr("(count + 1) div 2")}
    )
    median_lookup = materialize(
        medians.select(*group_keys, "median_wage"), "median-wages"
    )
    wage = col("salario")
    median = col("median_wage")
    outlier_side = when(wage > median * OUTLIER_FACTOR, "high").when(
        wage * OUTLIER_FACTOR < median, "low"
    )
    flagged = lookup(hirings, median_lookup, group_keys, "inner").select(
        *ROW_ID, *group_keys, wage, median, outlier_side.alias("side")
    )
    return flagged.dropna(subset="side")


def wage_gap_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of women's to men's mean hiring wages by state and year, raw and adjusted for occupation."""
    sex_codes = {"women": FEMALE, "men": MALE}
    occupation_totals = (
        _read_dated_wages(spark, data_dir)
        .where(col("sexo").isin(*sex_codes.values()))
        .groupBy("uf", "ano", "cbo2002ocupacao")
        .agg(
            *(
                expr(f"count_if(sexo = {code}) AS {sex}")
                for sex, code in sex_codes.items()
            ),
            *(
                expr(f"double(sum(salario) FILTER (WHERE sexo = {code})) AS {sex}_pay")
                for sex, code in sex_codes.items()
            ),
        )
    )
    is_comparable = expr("cbo2002ocupacao IS NOT NULL AND women > 0 AND men > 0")
    womens_pay = F.sum(when(is_comparable, col("women_pay")))
    pay_at_mens_rates = F.sum(
        when(is_comparable, col("women") * safe_divide("men_pay", "men"))
    )
    womens_mean, mens_mean = (
        safe_divide(F.sum(f"{sex}_pay"), F.sum(sex)) for sex in sex_codes
    )
    state_ratios = occupation_totals.groupBy("uf", "ano").agg(
        *(F.sum(sex).alias(sex) for sex in sex_codes),
        safe_divide(womens_mean, mens_mean).alias("raw_ratio"),
        safe_divide(womens_pay, pay_at_mens_rates).alias("like_for_like_ratio"),
    )
    return state_ratios.where("women > 0 AND men > 0")


def tourism_wage_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of the median hiring wage to the median separation wage by tourism group and month.

    A ratio above 1 means employers pay new hires more than the people they replace, a sign that labour is scarce.
    The null group covers all non-tourism activities.
    """
    movements = reported(filter_valid_months(read_ledger(spark, data_dir))).where(
        is_hiring() | is_separation()
    )
    enriched = with_tourism_group(
        filter_positive_wages(movements),
        read_table(spark, data_dir, "tourism_activities"),
    )
    group_keys = ["atividade", "competenciamov"]
    medians = compute_exact_percentiles(
        enriched.withColumn("hired", is_hiring()),
        [*group_keys, "hired"],
        "salario",
        {"wage": 0.5},
    )
    pivoted = medians.groupBy(*group_keys).agg(
        expr("max(wage) FILTER (WHERE hired) AS hiring_wage"),
        expr("max(wage) FILTER (WHERE NOT hired) AS leaving_wage"),
    )
    return pivoted.withColumn("pressure", col("hiring_wage") / col("leaving_wage"))


def wage_place_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each municipality's wage premium as a multiplicative factor, controlling for occupation.

    Log wages are modelled as a municipality effect plus an occupation effect, with a ridge penalty that shrinks
    effects with few observations towards zero.
    """
    hirings = filter_paid_hirings(read_ledger(spark, data_dir))
    municipality_effects, _ = fit_two_way_effects(
        hirings, "municipio", "cbo2002ocupacao", log("salario"), penalty=1
    )
    return municipality_effects.selectExpr(
        "municipio", "count AS hirings", "exp(effect) AS wage_factor"
    )
