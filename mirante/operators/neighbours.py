"""Exact nearest neighbours by cosine similarity, using tiled matrix multiplication instead of a cross join."""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import approx_count_distinct, col, desc, expr, row_number

from mirante.operators.tasks import repartition_for_compute, register_pickle_by_value
from mirante.workspace import materialize

# Approximate items per tile and features per chunk. Together they need about 40 MB of matrices per task.
TILE_ITEMS = 1024
TILE_FEATURES = 4096

# Four blocks produce six tiles, which keeps several cores busy even on small inputs.
MIN_BLOCKS = 4


def _find_tile_neighbours(tile: pa.Table, count: int, decimals: int) -> pa.Table:
    """Return each item's nearest neighbours within one tile, accumulating dot products over chunks of features."""
    items, row_indices = np.unique(tile["item"], return_inverse=True)
    col_indices = (
        tile["feature"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    weights = tile["weight"].to_numpy()
    dot_products = np.zeros((len(items), len(items)))
    for start in range(0, col_indices.max() + 1, TILE_FEATURES):
        chunk_mask = (col_indices >= start) & (col_indices < start + TILE_FEATURES)
        dense = np.zeros((len(items), col_indices[chunk_mask].max() - start + 1))
        dense[row_indices[chunk_mask], col_indices[chunk_mask] - start] = weights[
            chunk_mask
        ]
        dot_products += dense @ dense.T
    norms = np.sqrt(dot_products.diagonal())
    similarities = dot_products / np.outer(norms, norms)
    np.fill_diagonal(similarities, 0)
    scores = np.where(similarities > 0, similarities.round(decimals), -1)
    top_k = np.argsort(-scores, axis=1, kind="stable")[:, :count]
    item_idx = np.repeat(np.arange(len(items)), top_k.shape[1])
    peer_idx = top_k.ravel()
    return pa.table(
        {
            "item": items[item_idx],
            "peer": items[peer_idx],
            "similarity": similarities[item_idx, peer_idx],
            "score": scores[item_idx, peer_idx],
        }
    )


def find_cosine_neighbours(
    features_df: DataFrame, count: int, decimals: int = 9
) -> DataFrame:
    """Return each item's top ``count`` neighbours with positive cosine similarity: item, place, peer, similarity.

    ``features_df`` has one row per bigint ``item`` and ``feature``, with a non-zero ``weight``. Items are
    hashed into blocks, and each pair of blocks forms a tile that one task multiplies, returning only each
    item's top neighbours. Similarities are ranked after rounding to ``decimals``; ties go to the lower ``peer``.
    """
    features_df = materialize(
        features_df.select("item", "feature", col("weight").cast("double")), "profiles"
    )
    num_items = features_df.agg(approx_count_distinct("item")).first()[0]
    num_blocks = max(MIN_BLOCKS, ceil(2 * num_items / TILE_ITEMS))
    tiled_df = (
        features_df.withColumn(
            "block", expr(f"int(pmod(xxhash64(item), {num_blocks}))")
        )
        .withColumn(
            "partner",
            expr(f"explode(array_remove(sequence(0, {num_blocks - 1}), block))"),
        )
        .selectExpr(
            "item",
            "feature",
            "weight",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
        )
    )
    register_pickle_by_value(__name__)
    tiles = repartition_for_compute(tiled_df, "low", "high").groupBy("low", "high")
    candidates_df = tiles.applyInArrow(
        lambda tile: _find_tile_neighbours(tile, count, decimals),
        "item bigint, peer bigint, similarity double, score double",
    )
    deduplicated_df = (
        candidates_df.where("similarity > 0")
        .repartition("item")
        .dropDuplicates(["item", "peer"])
    )
    rank = row_number().over(Window.partitionBy("item").orderBy(desc("score"), "peer"))
    return deduplicated_df.select(
        "item", rank.alias("place"), "peer", "similarity"
    ).where(col("place") <= count)
