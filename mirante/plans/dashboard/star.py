"""Star schema of job, provider and tax revenue facts, with conformed dimensions so one dashboard filter applies to all."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    nvl,
    sequence,
    when,
    year,
)

from mirante.functions.codes import pad_code
from mirante.functions.months import is_month_text, from_month_index, to_month_index
from mirante.functions.numbers import sum_or_zero
from mirante.operators.lookups import lookup
from mirante.operators.ordered import add_row_number
from mirante.operators.tasks import run_concurrently
from mirante.plans.employment.ledger import read_ledger
from mirante.plans.providers.registry import join_municipalities, read_providers
from mirante.plans.revenue.sheets import (
    extract_activity_lines,
    read_current_rows,
    town_revenue,
)
from mirante.sinks.publish import DEFAULT_RUN_DATE, resolve_output_root, sink_table
from mirante.sinks.releases import ReleaseDraft
from mirante.sources.tables import read_table
from mirante.workspace import materialize

AMOUNT_TYPE = "decimal(28,2)"

# Reserved surrogate keys: for a null or unmatched value, and for a dimension that does not apply to a fact.
UNKNOWN, NOT_APPLICABLE = 0, -1

# Maps each dimension to its natural key column and the facts it does not apply to.
DIMENSIONS = {
    "town": ("codibge", ["activity_revenue"]),
    "activity": ("subclasse", ["providers", "town_revenue"]),
    "month": ("mes", []),
}
KEYS = [f"{name}_key" for name in DIMENSIONS]
FACTS = ("jobs", "providers", "town_revenue", "activity_revenue")


def _aggregate_fact(
    fact: str,
    rows: DataFrame,
    measure: Column | str,
    month: Column | str,
    *members: str,
) -> DataFrame:
    totals_df = rows.groupBy(month, *members).agg(
        count("*"), F.sum(measure).cast(AMOUNT_TYPE)
    )
    month_text = col("mes").cast("string")
    renamed_df = totals_df.toDF("mes", *members, "records", "amount")
    return renamed_df.withColumns(
        {
            "fact": lit(fact),
            "mes": when(is_month_text(month_text), month_text.try_cast("int")),
        }
    )


def _aggregate_all_facts(
    spark: SparkSession, data_dir: str, towns: DataFrame
) -> DataFrame:
    """Aggregate record counts and amounts for all facts by natural key, to avoid a surrogate key lookup per source row."""
    sheets_df = read_current_rows(spark, data_dir)
    providers_df = join_municipalities(read_providers(spark, data_dir), towns)
    ledger_df = read_ledger(spark, data_dir)
    jobs_df = _aggregate_fact(
        "jobs",
        ledger_df,
        "saldomovimentacao",
        "competenciamov",
        "municipio",
        "subclasse",
    )
    town_codes_df = towns.groupBy(col("cdibge6d").alias("municipio")).agg(
        F.min("codibge").alias("codibge")
    )
    fact_dfs = (
        lookup(jobs_df, town_codes_df, "municipio")
        .drop("municipio")
        .withColumn("subclasse", pad_code("subclasse")),
        _aggregate_fact(
            "providers",
            providers_df,
            lit(1),
            year("edition") * 100 + F.month("edition"),
            "codibge",
        ),
        _aggregate_fact(
            "town_revenue",
            town_revenue(sheets_df, towns),
            "valor",
            "ano_mes",
            "codibge",
        ),
        _aggregate_fact(
            "activity_revenue",
            extract_activity_lines(sheets_df),
            "valor_total",
            "periodo",
            "subclasse",
        ),
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), fact_dfs
    )


def _build_dimension_members(
    totals_df: DataFrame, towns: DataFrame, activities_df: DataFrame
) -> dict[str, DataFrame]:
    activity_codes_df = (
        activities_df.select("subclasse")
        .union(totals_df.select("subclasse"))
        .distinct()
    )
    months_df = totals_df.agg(
        sequence(to_month_index(F.min("mes")), to_month_index(F.max("mes"))).alias(
            "all"
        )
    )
    return {
        "town": towns.select("codibge", "nome_mun", "regiao_turistica"),
        "activity": lookup(
            activity_codes_df.where(col("subclasse").rlike(r"\A\d{7}\z")),
            activities_df,
            "subclasse",
        ),
        "month": months_df.select(explode("all").alias("index")).select(
            from_month_index(col("index")).alias("mes")
        ),
    }


def _build_dimension(name: str, members: DataFrame) -> DataFrame:
    natural_key, _ = DIMENSIONS[name]
    keyed_df = add_row_number(
        members,
        [],
        [natural_key],
        expr(f"bigint({natural_key}) div 10000"),
        into=f"{name}_key",
    )
    reserved_keys_df = members.sparkSession.range(
        NOT_APPLICABLE, UNKNOWN + 1, numPartitions=1
    ).toDF(f"{name}_key")
    return reserved_keys_df.unionByName(keyed_df, allowMissingColumns=True).withColumn(
        f"{name}_key", expr(f"int({name}_key)")
    )


def _write_release_tables(
    spark: SparkSession, draft: ReleaseDraft, kind: str, tables: dict[str, DataFrame]
) -> dict:
    """Write the tables to the draft release and return them as read back from storage."""

    def write_and_reload(name: str, rows: DataFrame) -> DataFrame:
        draft.add(
            f"{kind}_{name}", lambda root: sink_table(rows, f"{root}/{kind}_{name}")
        )
        return spark.read.schema(rows.schema).parquet(f"{draft.folder}/{kind}_{name}")

    return dict(
        zip(
            tables,
            run_concurrently(
                spark, *(partial(write_and_reload, *table) for table in tables.items())
            ),
        )
    )


def _with_keys(totals_df: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    for name, (natural_key, inapplicable_facts) in DIMENSIONS.items():
        surrogate_key = when(
            col("fact").isin(inapplicable_facts), NOT_APPLICABLE
        ).otherwise(nvl(f"{name}_key", lit(UNKNOWN)))
        totals_df = lookup(
            totals_df, dimensions[name].select(natural_key, f"{name}_key"), natural_key
        ).withColumn(f"{name}_key", surrogate_key)
    amount = sum_or_zero("amount").cast(AMOUNT_TYPE).alias("amount")
    return totals_df.groupBy("fact", *KEYS).agg(
        F.sum("records").alias("records"), amount
    )


def check_referential_integrity(
    facts_df: DataFrame, dimensions: dict[str, DataFrame]
) -> None:
    """Raise ``ValueError`` unless every foreign key in the facts matches exactly one dimension row."""
    for name, dimension_df in dimensions.items():
        unique_keys_df = dimension_df.groupBy(f"{name}_key").count().where("count = 1")
        if invalid_row := lookup(
            facts_df, unique_keys_df, f"{name}_key", "anti"
        ).first():
            raise ValueError(
                f"Key {invalid_row[f'{name}_key']} of {invalid_row['fact']} does not find exactly one {name}."
            )


def dashboard_star_schema(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Write the town, activity and month dimensions, and four fact tables containing only keys and measures.

    No rows are dropped: unknown values get key 0, and dimensions that do not apply to a fact get key -1. Revenue comes
    from the latest version of each workbook. Surrogate keys are not stable across runs, so the seven tables are published
    as one release, only after the referential integrity check passes. Returns the written facts with their natural keys.
    """
    draft = ReleaseDraft(
        spark, [f"{resolve_output_root(spark, output_dir)}/star_schema"], run_date
    )
    towns = read_table(spark, data_dir, "municipalities")
    totals_df = materialize(_aggregate_all_facts(spark, data_dir, towns), "fact-totals")
    dimension_members = _build_dimension_members(
        totals_df, towns, read_table(spark, data_dir, "activity_subclasses")
    )
    dimensions = _write_release_tables(
        spark,
        draft,
        "dim",
        {name: _build_dimension(name, df) for name, df in dimension_members.items()},
    )
    keyed_df = _with_keys(totals_df, dimensions)
    fact_tables = _write_release_tables(
        spark,
        draft,
        "fact",
        {fact: keyed_df.where(keyed_df.fact == fact).drop("fact") for fact in FACTS},
    )

    facts_df = reduce(
        DataFrame.union,
        (df.withColumn("fact", lit(fact)) for fact, df in fact_tables.items()),
    )
    check_referential_integrity(facts_df, dimensions)
    draft.publish(
        [
            *(f"dim_{name}" for name in dimensions),
            *(f"fact_{name}" for name in fact_tables),
        ]
    )
    for name, (natural_key, _) in DIMENSIONS.items():
        facts_df = lookup(
            facts_df, dimensions[name].select(f"{name}_key", natural_key), f"{name}_key"
        )
    return facts_df.select(
        "fact",
        *KEYS,
        *(natural_key for natural_key, _ in DIMENSIONS.values()),
        "records",
        "amount",
    )
