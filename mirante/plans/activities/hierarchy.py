"""Flattens the five-level activity classification from its published outline format."""

from pyspark.sql import DataFrame, SparkSession

from mirante.functions.codes import strip_code_punctuation
from mirante.functions.text import sentence_case
from mirante.operators.reshape import flatten_outline
from mirante.sources.tables import read_table

LEVELS = ("secao", "divisao", "grupo", "classe", "subclasse")


def _level_name_column(level: str) -> str:
    return f"{level}_nome"


def flatten_activities(outline_df: DataFrame) -> DataFrame:
    """Return one row per subclass (digits-only code), with the code and name of each of the five levels."""
    normalized_df = outline_df.withColumn(
        "subclasse", strip_code_punctuation("subclasse")
    )
    flattened_df = flatten_outline(
        normalized_df, LEVELS, "denominacao", _level_name_column
    )
    return flattened_df.withColumns(
        {name: sentence_case(name) for name in map(_level_name_column, LEVELS)}
    )


def activity_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every activity subclass with its class, group, division and section."""
    return flatten_activities(read_table(spark, data_dir, "activity_outline"))
