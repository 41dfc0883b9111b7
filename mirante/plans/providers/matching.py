"""Fuzzy matching and record linkage for registry entries with variant spellings or multiple certificates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, explode, trim, upper

from mirante.functions.text import strip_marks, trigrams
from mirante.operators.components import connected_components, build_star_edges
from mirante.operators.similarity import find_similar_items
from mirante.operators.spelling import fuzzy_match_names
from mirante.plans.providers.cleaning import email_key, is_guide, match_key, phone_key
from mirante.plans.providers.editions import get_latest_entries
from mirante.plans.providers.registry import read_providers
from mirante.sources.tables import read_table

MAX_TOWN_EDIT_DISTANCE = 2


def normalize_town_name(name: Column | str) -> Column:
    return trim(upper(strip_marks(name)))


def suggest_towns(town_names: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Fuzzy match each distinct ``municipio`` to a municipality, adding ``codibge``, ``nome_mun`` and ``distance``.

    The edit distance ignores case, accents and surrounding spaces. All three columns are null if no municipality
    is within ``MAX_TOWN_EDIT_DISTANCE``.
    """
    normalized = town_names.withColumn("plain", normalize_town_name("municipio"))
    reference_names = municipalities.select(
        normalize_town_name("nome_mun").alias("plain"), "codibge", "nome_mun"
    )
    best_matches = fuzzy_match_names(
        normalized, reference_names, "plain", MAX_TOWN_EDIT_DISTANCE, ties=["codibge"]
    )
    return normalized.join(best_matches, "plain", "left").drop("plain")


def place_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry's unmatched municipality names with their row counts and suggested corrections."""
    municipalities = read_table(spark, data_dir, "municipalities")
    grouped_by_name = (
        read_providers(spark, data_dir).dropna(subset="municipio").groupBy("municipio")
    )
    name_counts = grouped_by_name.agg(count("*").alias("provider_count"))
    return suggest_towns(
        name_counts.join(
            municipalities.selectExpr("nome_mun AS municipio"), "municipio", "anti"
        ),
        municipalities,
    )


def similar_provider_names(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Find provider pairs in the same municipality with similar latest trade names, by trigram Jaccard similarity."""
    latest_entries = get_latest_entries(
        read_providers(spark, data_dir), ["member_name", "nome_fantasia", "municipio"]
    )
    candidates = latest_entries.where(~is_guide()).dropna(
        subset=["municipio", "nome_fantasia"]
    )
    tokenized = candidates.withColumns(
        {"item": col("certificado"), "tokens": trigrams(match_key("nome_fantasia"))}
    )
    pairs = find_similar_items(tokenized, ["municipio"], threshold)
    return pairs.selectExpr(
        "item_a AS certificado_a", "item_b AS certificado_b", "municipio", "similarity"
    )


def provider_business_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group providers into connected components linked by a shared phone number or email address in any edition.

    Tour guides are excluded because their contact details are private.
    """
    providers = (
        read_providers(spark, data_dir).dropna(subset="certificado").where(~is_guide())
    )
    raw_contacts = providers.select("certificado", "telefone", "email").distinct()
    contacts = raw_contacts.select(
        "certificado", explode(array(phone_key(), email_key())).alias("contact")
    )
    components = connected_components(
        build_star_edges(contacts, "certificado", ["contact"])
    )
    return (
        providers.select("certificado")
        .distinct()
        .join(
            components.withColumnRenamed("node", "certificado"), "certificado", "left"
        )
        .selectExpr(
            "certificado",
            "nvl(component, certificado) AS group_id",
            "nvl(size, 1) AS group_size",
        )
    )
