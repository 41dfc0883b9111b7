"""Entity resolution that builds one master (golden) record per establishment.

Entries that share a certificate number form one registration, and each entry without a number is its own
registration. Two registrations in the same municipality match if they agree on two of three features: a
similar name, the street address, or a contact. One feature is not enough, since neighbours share addresses,
unrelated businesses share a bookkeeper's email, and common names recur.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, expr, struct

from mirante.functions.text import replace_whole_value, title_case, trigrams
from mirante.operators.components import connected_components, build_star_edges
from mirante.operators.lookups import lookup, with_group_stats
from mirante.operators.similarity import find_similar_sets
from mirante.plans.providers.cleaning import (
    TOWN_ALIASES,
    redact_guides,
    extract_category,
    email_key,
    match_key,
    phone_key,
    street_key,
    clean_trade_name,
    website_key,
)
from mirante.plans.providers.matching import normalize_town_name, suggest_towns
from mirante.plans.providers.registry import ENTRY_HEADINGS, read_providers
from mirante.sinks.publish import resolve_output_root, write_parquet_tables
from mirante.sources.tables import read_table
from mirante.workspace import materialize

NAME_SIMILARITY_THRESHOLD = 0.6
FIELDS = ("member_name", *ENTRY_HEADINGS)


def _aggregate_registrations(providers: DataFrame) -> DataFrame:
    """Aggregate entries into one row per registration.

    ``latest`` holds each field's most recent non-blank value with its ``edition`` and ``row_id``.
    """
    latest_values = (
        expr(
            f"max(struct(edition, row_id, {field} AS value)) FILTER (WHERE trim({field}) NOT IN ('', '-'))"
        )
        for field in FIELDS
    )
    return (
        redact_guides(providers)
        .groupBy(
            "certificado", expr("if(certificado IS NULL, row_id, NULL) AS own_row")
        )
        .agg(
            F.min("row_id").alias("item"),
            count("*").alias("entries"),
            F.min("edition").alias("first_edition"),
            F.max("edition").alias("last_edition"),
            struct(
                *(value.alias(field) for field, value in zip(FIELDS, latest_values))
            ).alias("latest"),
        )
    )


def _expand_latest_values(df: DataFrame, town_lookup: DataFrame) -> DataFrame:
    """Flatten the ``latest`` struct into columns and look up the canonical municipality."""
    flattened = df.withColumns(
        {field: col(f"latest.{field}.value") for field in FIELDS}
    )
    return lookup(
        flattened.withColumn(
            "municipio", replace_whole_value("municipio", TOWN_ALIASES)
        ),
        town_lookup,
        "municipio",
    )


def _build_match_features(registrations: DataFrame) -> DataFrame:
    """Build the features used to match registrations: ``town``, name ``tokens``, ``street`` and ``contacts``."""
    features = registrations.dropna(subset="municipio").select(
        "item",
        coalesce(col("codibge").cast("string"), normalize_town_name("municipio")).alias(
            "town"
        ),
        trigrams(match_key("nome_fantasia")).alias("tokens"),
        street_key().alias("street"),
        array(phone_key(), email_key(), website_key()).alias("contacts"),
    )
    return materialize(features, "signs")


def _build_match_edges(features: DataFrame) -> DataFrame:
    """Build edges between registrations that agree on at least two features."""
    contacts = features.withColumn("contact", explode("contacts"))
    street_contact_edges = build_star_edges(
        contacts, "item", ["town", "street", "contact"]
    )

    # Only compare names within blocks that already share a street or a contact.
    blocking_key = ["town", "sign"]
    exploded = features.withColumn(
        "sign", expr("explode(array_union(contacts, array(street)))")
    )
    candidates = with_group_stats(exploded, blocking_key, "item").where(
        "group_size > 1"
    )
    exact_matches, fuzzy_matches = find_similar_sets(
        candidates, blocking_key, NAME_SIMILARITY_THRESHOLD
    )
    name_edges = exact_matches.select("item", "set_id").union(
        fuzzy_matches.select("set_a", "set_b")
    )
    return street_contact_edges.union(name_edges)


def resolve_establishments(
    providers: DataFrame, municipalities: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the master records and a crosswalk from each certificate (or row without one) to its ``master_id``."""
    registrations = materialize(_aggregate_registrations(providers), "registrations")
    town_names = registrations.select(
        replace_whole_value("latest.municipio.value", TOWN_ALIASES).alias("municipio")
    )
    town_lookup = materialize(
        suggest_towns(town_names.distinct(), municipalities), "town-spellings"
    )

    edges = _build_match_edges(
        _build_match_features(_expand_latest_values(registrations, town_lookup))
    )
    components = connected_components(edges).withColumnRenamed("node", "item")
    resolved = registrations.join(components, "item", "left").withColumn(
        "master_id", coalesce("component", "item")
    )
    merged = resolved.groupBy("master_id").agg(
        expr(
            "max_by(certificado, struct(certificado IS NOT NULL, last_edition, item)) AS certificado"
        ),
        count("*").alias("registrations"),
        F.sum("entries").alias("entries"),
        F.min("first_edition").alias("first_edition"),
        F.max("last_edition").alias("last_edition"),
        struct(*(F.max(f"latest.{field}").alias(field) for field in FIELDS)).alias(
            "latest"
        ),
    )
    enriched = lookup(
        _expand_latest_values(merged, town_lookup),
        municipalities.select("codibge", "regiao_turistica"),
        "codibge",
    )
    master_records = enriched.select(
        "master_id",
        "certificado",
        clean_trade_name().alias("nome_fantasia"),
        extract_category().alias("categoria"),
        "situacao_cadastral",
        coalesce("nome_mun", "municipio").alias("municipio"),
        "codibge",
        "regiao_turistica",
        title_case("endereco").alias("endereco"),
        "telefone",
        email_key().alias("email"),
        "website",
        "first_edition",
        "last_edition",
        "registrations",
        "entries",
    )
    return master_records, resolved.select(
        "certificado", col("own_row").alias("row_id"), "master_id"
    )


def provider_master_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one master record per establishment, taking each field's latest non-blank value across its entries.

    ``master_id`` is the establishment's lowest ``row_id``. Tour guides are not merged and their contacts are redacted.
    """
    municipalities = read_table(spark, data_dir, "municipalities")
    master_records, crosswalk = resolve_establishments(
        read_providers(spark, data_dir), municipalities
    )
    output_root = resolve_output_root(spark, output_dir)
    written_records, _ = write_parquet_tables(
        spark,
        {
            f"{output_root}/provider_master_records": master_records,
            f"{output_root}/provider_master_keys": crosswalk,
        },
    )
    return written_records
