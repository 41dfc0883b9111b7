"""Build and publish the tourism provider directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, count_distinct, grouping_id, lit, lower

from mirante.functions.text import replace_in_order, replace_whole_value, title_case
from mirante.operators.lookups import lookup
from mirante.operators.sizing import spread
from mirante.plans.providers.cleaning import (
    TOWN_ALIASES,
    redact_guides,
    extract_category,
    clean_trade_name,
)
from mirante.sinks.publish import (
    DEFAULT_RUN_DATE,
    resolve_output_root,
    read_published,
    sink_delimited,
)
from mirante.sources.tables import SCHEMAS, read_table

# Maps column names to the registry workbook headers, which the published directory reuses.
ENTRY_HEADINGS = {
    "nome_fantasia": "Nome Fantasia",
    "situacao_cadastral": "Situação Cadastral",
    "municipio": "Município",
    "endereco": "Endereço Completo Comercial",
    "telefone": "Telefone Comercial",
    "email": "E-mail Comercial",
    "website": "Website",
}
DIRECTORY_HEADINGS = {
    **ENTRY_HEADINGS,
    "categoria": "Nome",
    "data_atualizacao": "Data da atualização",
    "valor": "Valor",
    "regiao_turistica": "Regiao_Turistica",
}


def read_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "provider_rows")


def join_municipalities(providers: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Inner join entries to municipalities on exact name after aliasing, adding ``codibge`` and ``regiao_turistica``.

    The registry has no state column, so an entry fans out to every municipality with that name.
    """
    town_lookup = municipalities.selectExpr(
        "nome_mun AS municipio", "codibge", "regiao_turistica"
    )
    normalized = providers.withColumn(
        "municipio", replace_whole_value("municipio", TOWN_ALIASES)
    )
    return lookup(normalized, town_lookup, "municipio", "inner")


def build_directory(
    providers: DataFrame, municipalities: DataFrame, run_date: date, keep: Sequence[str]
) -> DataFrame:
    """Clean the entries that match a municipality and select the ``keep`` columns, then the directory columns."""
    cleaned = join_municipalities(redact_guides(providers), municipalities).withColumns(
        {
            "nome_fantasia": clean_trade_name(),
            "endereco": title_case("endereco"),
            "email": lower("email"),
            "categoria": extract_category(),
            "data_atualizacao": lit(f"{run_date:%Y/%m/%d}"),
            "valor": lit(1),
        }
    )
    return cleaned.select(*keep, *DIRECTORY_HEADINGS)


def publish_directory(directory: DataFrame, output_root: str) -> None:
    sink_delimited(directory, f"{output_root}/provider_registry", DIRECTORY_HEADINGS)


def provider_registry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Publish the providers in known municipalities with their cleaned name, category and tourism region."""
    providers = spread(read_providers(spark, data_dir), "row_id")
    municipalities = read_table(spark, data_dir, "municipalities")
    directory = build_directory(
        providers, municipalities, run_date, keep=["row_id", "codibge", "edition"]
    )
    publish_directory(directory, resolve_output_root(spark, output_dir))
    return directory


def provider_names_literal_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy name formatting to reconcile earlier directories with the current one.

    The legacy rules also matched substrings of words and names: "Estrela" became "estrela" and "Meios" became "MEIos".
    """
    return spread(read_providers(spark, data_dir), "row_id").select(
        "row_id",
        clean_trade_name(replace_in_order).alias("nome_fantasia"),
        extract_category(replace_in_order).alias("categoria"),
        replace_in_order("municipio", TOWN_ALIASES.items()).alias("municipio"),
    )


def provider_counts_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count directory entries and distinct providers per edition, rolled up by region, municipality and category.

    ``depth`` is the number of levels a row is grouped by, which distinguishes a subtotal from a null region.
    """
    levels = ("regiao_turistica", "codibge", "categoria")
    entries = join_municipalities(
        read_providers(spark, data_dir), read_table(spark, data_dir, "municipalities")
    )
    entry_counts = entries.groupBy(
        "edition", "regiao_turistica", "codibge", "member_name", "certificado"
    ).count()
    grouping_sets = [("edition", *levels[:depth]) for depth in range(len(levels) + 1)]
    rollup_counts = (
        entry_counts.withColumn("categoria", extract_category())
        .groupingSets(grouping_sets, "edition", *levels)
        .agg(
            (len(levels) - bit_count(grouping_id())).alias("depth"),
            F.sum("count").alias("entries"),
            count_distinct("certificado").alias("providers"),
        )
    )
    return rollup_counts.select("edition", "depth", *levels, "entries", "providers")


def provider_text_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the CSV export of the raw registry rows and return the data read back from it.

    The export is for internal use: unlike the directory, it includes tour guides' contact details.
    """
    path = f"{resolve_output_root(spark, output_dir)}/provider_text_export"
    sink_delimited(read_providers(spark, data_dir), path)
    return read_published(spark, path, SCHEMAS["provider_rows"])
