"""Enriches rows with the tourism group of their activity."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, min_by

from mirante.functions.codes import pad_code
from mirante.operators.lookups import lookup


def with_tourism_group(
    df: DataFrame, tourism_activities_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Pad ``subclasse`` and add its tourism group as ``atividade``; an "inner" join keeps only tourism rows.

    Codes listed in multiple groups are deduplicated to the first to avoid double counting. Codes match exactly,
    not by prefix: a five-digit class may include non-tourism subclasses, such as freight alongside passenger transport.
    """
    groups_df = tourism_activities_df.groupBy(col("codigo").alias("subclasse")).agg(
        min_by("atividade", "row_no").alias("atividade")
    )
    return lookup(
        df.withColumn("subclasse", pad_code("subclasse")), groups_df, "subclasse", how
    )
