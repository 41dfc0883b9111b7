"""Exact Jaccard set-similarity join, with no limit on the number of candidates.

Uses prefix and positional filtering (Xiao, Wang, Lin and Yu, WWW 2008): with tokens ordered rarest first, two
similar sets must share a token early enough to still reach the required overlap. Only those candidate pairs
are verified against their full token sets.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array_intersect, desc, explode, expr, row_number, size

from mirante.operators.lookups import with_group_stats
from mirante.operators.tasks import repartition_for_compute
from mirante.workspace import materialize

# Approximate maximum number of right-side rows per join key and salt value in a many-to-many join.
SALT_ROWS = 500

# Floating-point tolerance, so that products such as 0.7 * 10 do not end up just above an integer.
_EPSILON_SQL = "1e-9D"


def _min_overlap_sql(threshold: float, size_a: str, size_b: str) -> str:
    """Return SQL for the minimum overlap that two sets of the given sizes need to reach the threshold."""
    return f"{threshold / (1 + threshold)}D * ({size_a} + {size_b}) - {_EPSILON_SQL}"


def _salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    right_count_col: str,
    right_id_col: str,
) -> DataFrame:
    """Run a many-to-many join, salting the join keys to distribute skewed keys across tasks.

    Both sides must have ``right_count_col``, the number of right-side rows for the key. Adaptive query
    execution (AQE) cannot detect this skew because the join input is small and only its output is large.
    """
    num_salts_sql = f"int(ceil({right_count_col} / {SALT_ROWS}))"
    salted_keys = [*keys, "_salt"]
    replicated_left_df = repartition_for_compute(
        left_df.withColumn("_salt", expr(f"explode(sequence(0, {num_salts_sql} - 1))")),
        *salted_keys,
    )
    salted_right_df = right_df.withColumn(
        "_salt", expr(f"pmod(hash({right_id_col}), {num_salts_sql})")
    ).drop(right_count_col)
    return replicated_left_df.join(salted_right_df, salted_keys).drop(
        "_salt", right_count_col
    )


def _find_candidate_pairs(
    sets_df: DataFrame, keys: Sequence[str], threshold: float
) -> DataFrame:
    """Return the candidate pairs ``(set_a, set_b)`` that pass the prefix and positional filters."""
    tokens_df = sets_df.select(
        *keys, "set_id", size("tokens").alias("size"), explode("tokens").alias("token")
    )
    frequencies_df = with_group_stats(
        tokens_df, [*keys, "token"], "set_id"
    ).withColumnRenamed("group_size", "frequency")
    # "rest" is the suffix length in rarest-first order: the token itself plus all later tokens in its set.
    frequency_window = Window.partitionBy(*keys, "set_id").orderBy(
        desc("frequency"), "token"
    )
    ranked_df = frequencies_df.drop("group_first").withColumn(
        "rest", row_number().over(frequency_window)
    )
    prefixes_df = materialize(
        ranked_df.where(
            f"frequency > 1 AND rest >= {threshold}D * size - {_EPSILON_SQL}"
        ),
        "rare-tokens",
    )

    larger_df = prefixes_df.withColumnsRenamed(
        {"set_id": "set_a", "size": "size_a", "rest": "rest_a"}
    )
    smaller_df = prefixes_df.where(
        f"rest >= {_min_overlap_sql(threshold, 'size', 'size')}"
    )
    return (
        _salted_join(
            larger_df,
            smaller_df.withColumnRenamed("set_id", "set_b"),
            [*keys, "token"],
            "frequency",
            "set_b",
        )
        .where("size < size_a OR (size = size_a AND set_b < set_a)")
        .where(
            f"least(rest_a, rest) >= {_min_overlap_sql(threshold, 'size_a', 'size')}"
        )
        .select(*keys, "set_a", "set_b")
        .distinct()
    )


def find_similar_sets(
    items_df: DataFrame, keys: Sequence[str], threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Find similar token sets among items (``item``) with the same ``keys``; ``tokens`` must be sorted and distinct.

    Items with identical tokens are deduplicated into one set, identified by its smallest item. Returns the set
    membership ``(keys, item, set_id, members)`` and all pairs of distinct sets ``(set_a, set_b, similarity)``
    with a Jaccard similarity of at least ``threshold``.
    """
    items_df = materialize(
        items_df.select(*keys, "item", "tokens"), "token-items"
    ).where("size(tokens) > 0")
    grouped_df = with_group_stats(items_df, [*keys, "tokens"], "item")
    members_df = materialize(
        grouped_df.withColumnsRenamed(
            {"group_first": "set_id", "group_size": "members"}
        ),
        "token-sets",
    )
    sets_df = members_df.where("item = set_id")
    pairs_df = (
        _find_candidate_pairs(sets_df, keys, threshold)
        .join(
            sets_df.selectExpr(*keys, "set_id AS set_a", "tokens AS tokens_a"),
            [*keys, "set_a"],
        )
        .join(
            sets_df.selectExpr(*keys, "set_id AS set_b", "tokens AS tokens_b"),
            [*keys, "set_b"],
        )
        .withColumn("shared", size(array_intersect("tokens_a", "tokens_b")))
        .where(
            f"shared >= {_min_overlap_sql(threshold, 'size(tokens_a)', 'size(tokens_b)')}"
        )
        .selectExpr(
            "set_a",
            "set_b",
            "shared / (size(tokens_a) + size(tokens_b) - shared) AS similarity",
        )
    )
    return members_df.drop("tokens"), pairs_df


def find_similar_items(
    items_df: DataFrame, keys: Sequence[str], threshold: float
) -> DataFrame:
    """Expand ``find_similar_sets`` on distinct items into item pairs: ``keys``, item_a < item_b and similarity."""
    members_df, pairs_df = find_similar_sets(items_df, keys, threshold)
    member_counts_df = members_df.where("item = set_id").selectExpr(
        "set_id AS set_b", "members"
    )
    self_pairs_df = member_counts_df.where("members > 1").selectExpr(
        "set_b AS set_a", "set_b", "1D AS similarity", "members"
    )
    set_pairs_df = pairs_df.join(member_counts_df, "set_b").unionByName(self_pairs_df)
    left_df = set_pairs_df.join(
        members_df.selectExpr("set_id AS set_a", "item AS one"), "set_a"
    )
    return (
        _salted_join(
            left_df,
            members_df.withColumnRenamed("set_id", "set_b"),
            ["set_b"],
            "members",
            "item",
        )
        .where("set_a != set_b OR one < item")
        .selectExpr(
            *keys,
            "least(one, item) AS item_a",
            "greatest(one, item) AS item_b",
            "similarity",
        )
    )
