"""Exact nearest-match search by edit distance, implemented as an equi-join.

If a reference name is split into k + 1 segments, k edits leave at least one segment intact and shifted by at most
k positions (Li, Deng, Wang and Feng, VLDB 2012). Only names that share such a segment need to be compared.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, length, levenshtein, lit, sequence

from mirante.operators.lookups import lookup
from mirante.operators.ordered import keep_first


def _explode_range(start: int, end: int) -> Column:
    return explode(sequence(lit(start), lit(end)))


def _explode_segments(df: DataFrame, text_col: str, num_segments: int) -> DataFrame:
    """Emit one row per segment (``_part``) of a name of ``_length``, with its text (``_piece``) offset by ``_shift``."""
    start = f"(_length * _part div {num_segments})"
    end = f"(_length * (_part + 1) div {num_segments})"
    segment = expr(
        f"substr({text_col}, int(greatest({start} + _shift, 0) + 1), int({end} - {start}))"
    )
    return (
        df.withColumn("_part", _explode_range(0, num_segments - 1))
        .withColumn("_piece", segment)
        .drop("_shift")
    )


def fuzzy_match_names(
    names_df: DataFrame,
    reference_df: DataFrame,
    name_col: str,
    max_edits: int,
    ties: Sequence[str],
) -> DataFrame:
    """Return the closest ``reference_df`` row within ``max_edits`` for each distinct name, with its ``distance``.

    Both DataFrames must contain ``name_col``. Unmatched names are dropped.
    """
    entries_df = reference_df.withColumns(
        {"_length": length(name_col), "_shift": lit(0)}
    ).withColumnRenamed(name_col, "_listed")
    alignments_df = (
        names_df.select(
            name_col, _explode_range(-max_edits, max_edits).alias("_longer")
        )
        .withColumn("_length", length(name_col) + col("_longer"))
        .withColumn("_shift", _explode_range(-max_edits, max_edits))
        .where(f"abs(_shift) + abs(_shift + _longer) <= {max_edits}")
    )
    probes_df = _explode_segments(alignments_df, name_col, max_edits + 1)
    index_df = _explode_segments(entries_df, "_listed", max_edits + 1)
    candidates_df = lookup(probes_df, index_df, ["_length", "_part", "_piece"], "inner")
    distances_df = candidates_df.select(
        *reference_df.columns,
        levenshtein(name_col, "_listed", max_edits).alias("distance"),
    )
    return keep_first(
        distances_df.where("distance >= 0"), [name_col], ["distance", *ties]
    )
