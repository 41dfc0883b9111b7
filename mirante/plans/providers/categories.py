"""Predict a provider's category from its trade name to detect entries filed in the wrong workbook."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    lit,
    raise_error,
    regexp_extract_all,
    sort_array,
    upper,
)

from mirante.functions.text import strip_marks
from mirante.operators.bayes import predict_naive_bayes
from mirante.operators.lookups import lookup
from mirante.plans.providers.cleaning import is_guide
from mirante.plans.providers.editions import get_latest_entries
from mirante.plans.providers.registry import read_providers
from mirante.workspace import materialize

SMOOTHING = 0.05

# Hold out one in every N providers from training to measure accuracy.
HOLD_OUT_ONE_IN = 5


def provider_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each named provider's actual workbook and the one naive Bayes predicts from its trade name tokens."""
    latest_entries = get_latest_entries(
        read_providers(spark, data_dir), ["member_name", "nome_fantasia"]
    )
    tokens = regexp_extract_all(strip_marks(upper("nome_fantasia")), lit(r"\p{L}+"), 0)
    tokenized = latest_entries.where(
        ~is_guide() & col("nome_fantasia").rlike(r"\p{L}")
    ).select(
        "certificado",
        "member_name",
        (col("certificado") % HOLD_OUT_ONE_IN == 0).alias("held_out"),
        sort_array(array_distinct(tokens)).alias("words"),
    )
    providers = materialize(tokenized, "provider-words")
    training_set = providers.where("NOT held_out").selectExpr(
        "words", "member_name AS label"
    )
    predictions = materialize(
        predict_naive_bayes(training_set, providers, SMOOTHING), "predictions"
    )
    predicted_label = coalesce(
        "predicted", raise_error("There is no provider to learn from.")
    ).alias("predicted")
    return lookup(providers, predictions, "words").select(
        "certificado", "member_name", "held_out", predicted_label
    )
