"""Mines hard negatives for embedding training: rows with a different label that score almost as high as a positive.

The search is exact. Rows are hash-partitioned by id into shards of bounded size, independent of label or vector, and
anchors are partitioned into blocks. Each (shard, block) pair forms a *tile*, in which the threshold algorithm finds
the shard's top-k rows for every anchor. Only these top-k results are merged across shards.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    desc,
    expr,
    floor,
    lit,
    row_number,
    struct,
    transform,
)

from mirante.llm.tables import group_by_bucket, stored
from mirante.llm.threshold_search import HIGHEST, LOWEST, SortedLists
from mirante.operators.tasks import register_pickle_by_value

SHARD_ROWS = 2**14
BLOCK_ANCHORS = 2**14

_HITS_SCHEMA = "anchor_id bigint, positive_id bigint, positive_score bigint, vec_id bigint, score bigint"


class Vectors(NamedTuple):
    """The rows of a tile. ``labels`` are dictionary-encoded, so they are only comparable within the tile."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def where(self, mask: np.ndarray) -> "Vectors":
        return Vectors(*(values[mask] for values in self))


def quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Return ``vec_id``, ``label``, the quantised ``vector`` and ``is_anchor`` for valid rows, deduplicated by id."""
    rows = embeddings.select(
        col("vec_id").cast("bigint"),
        "label",
        col("embedding").cast("array<double>"),
        is_anchor.alias("is_anchor"),
    )
    valid_df = rows.dropna(subset=["vec_id", "label"]).where(
        "forall(embedding, x -> abs(x) < double('Infinity'))"
    )
    content = struct(
        "label", transform("embedding", lambda x: floor(x * scale)).alias("vector")
    )
    deduplicated_df = valid_df.groupBy("vec_id").agg(
        F.max(content).alias("content"), bool_or("is_anchor").alias("is_anchor")
    )
    return deduplicated_df.selectExpr(
        "vec_id", "content.*", "is_anchor IS TRUE AS is_anchor"
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _search_positives(
    count: int, shard: Vectors, anchors: Vectors, _: list
) -> Iterator[tuple]:
    for label in np.intersect1d(shard.labels, anchors.labels):
        candidates = shard.where(shard.labels == label)
        index = SortedLists(candidates.vectors)
        for anchor_id, _, anchor in zip(*anchors.where(anchors.labels == label)):
            result = index.search(
                anchor, [(LOWEST, HIGHEST)], count, candidates.ids != anchor_id
            )
            yield (anchor_id, 0, 0), candidates.ids[result.rows[0]], result.scores[0]


def _search_negatives(
    count: int,
    percents: tuple[int, int],
    shard: Vectors,
    anchors: Vectors,
    positives: list[list[dict]],
) -> Iterator[tuple]:
    index, (min_percent, max_percent) = SortedLists(shard.vectors), percents
    for anchor_id, label, anchor, anchor_positives in zip(*anchors, positives):
        score_ranges = [
            (
                -(-min_percent * positive["score"] // 100),
                max_percent * positive["score"] // 100,
            )
            for positive in anchor_positives
        ]
        result = index.search(anchor, score_ranges, count, shard.labels != label)
        for positive, rows, scores in zip(anchor_positives, result.rows, result.scores):
            yield (anchor_id, positive["vec_id"], positive["score"]), shard.ids[
                rows
            ], scores


def _search_tile(search_fn: Callable[..., Iterator[tuple]], tile: pa.Table) -> pa.Table:
    """Run ``search_fn`` on one tile, sorting the rows first so that ties are broken by id."""
    tile = tile.sort_by("vec_id")
    labels = tile["label"].combine_chunks().dictionary_encode().indices.to_numpy()
    rows = Vectors(tile["vec_id"].to_numpy(), labels, _to_matrix(tile["vector"]))
    is_query = tile["asking"].to_numpy()
    results = search_fn(
        rows.where(~is_query),
        rows.where(is_query),
        tile["positives"].filter(is_query).to_pylist(),
    )
    hits = [
        np.stack(np.broadcast_arrays(*query_key, ids, scores))
        for query_key, ids, scores in results
    ]
    columns = np.concatenate([np.zeros((5, 0), np.int64), *hits], axis=1)
    return pa.table(
        list(columns), [column.split()[0] for column in _HITS_SCHEMA.split(",")]
    )


class Tiling(NamedTuple):
    shards: int
    blocks: int

    @classmethod
    def of(cls, rows: DataFrame) -> "Tiling":
        """Choose shard and block counts that bound the tile size and give at least one tile per core."""
        num_rows, num_anchors = rows.selectExpr(
            "count(*)", "count_if(is_anchor)"
        ).first()
        num_shards = max(math.ceil(num_rows / SHARD_ROWS), 1)
        num_cores = rows.sparkSession.sparkContext.defaultParallelism
        return cls(
            num_shards,
            max(
                math.ceil(num_anchors / BLOCK_ANCHORS),
                math.ceil(num_cores / num_shards),
            ),
        )

    def best(
        self,
        rows: DataFrame,
        anchors: DataFrame,
        search_fn: Callable[..., Iterator],
        count: int,
    ) -> DataFrame:
        """Run ``search_fn`` on every tile and keep the top ``count`` hits per (anchor, positive), with a ``rank``."""
        shard, block = (
            f"pmod(xxhash64(vec_id), {num_partitions})" for num_partitions in self
        )
        shard_tile_ids = expr(
            f"explode(sequence({shard}, {self.shards * self.blocks - 1}L, {self.shards}L))"
        )
        block_tile_ids = expr(
            f"explode(sequence({block} * {self.shards}, ({block} + 1) * {self.shards} - 1))"
        )
        tiles_df = rows.withColumns(
            {"bucket": shard_tile_ids, "asking": lit(False)}
        ).unionByName(
            anchors.withColumns({"bucket": block_tile_ids, "asking": lit(True)}),
            allowMissingColumns=True,
        )
        hits_df = group_by_bucket(tiles_df).applyInArrow(
            lambda tile: _search_tile(search_fn, tile), _HITS_SCHEMA
        )
        rank_window = Window.partitionBy("anchor_id", "positive_id").orderBy(
            desc("score"), "vec_id"
        )
        return hits_df.withColumn("rank", row_number().over(rank_window)).where(
            col("rank") <= count
        )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    percents: tuple[int, int] = (80, 100),
    scale: int = 256,
) -> DataFrame:
    """Return (anchor, positive, negative) training triplets.

    The columns are ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``.

    Input rows have a ``vec_id``, a ``label`` and an ``embedding``, whose components ``x`` are quantised to
    ``floor(scale * x)``. Rows are ranked by descending inner product with the anchor, with ties going to the smaller
    id. An anchor's positives are the top other rows with the same label. A positive's negatives are the top rows with
    a different label that score within the inclusive ``percents`` range of the positive's score, so a positive that
    scores below 0 has no negatives.

    Rows with a null id, label or embedding, or with a null or non-finite component, are dropped. Rows with the same
    id are deduplicated by keeping the maximum (label, vector). Shorter vectors are zero-padded, and values outside
    the bigint range are clamped.
    """
    register_pickle_by_value(__package__)
    vectors_df = stored(quantise_embeddings(embeddings, is_anchor, scale), "vectors")
    tiling = Tiling.of(vectors_df)
    anchors_df = vectors_df.where("is_anchor")
    positives_df = tiling.best(
        vectors_df,
        anchors_df.withColumn("positives", lit(0)),
        partial(_search_positives, positives),
        positives,
    )
    anchor_positives_df = positives_df.groupBy(col("anchor_id").alias("vec_id")).agg(
        expr("collect_list((vec_id, score)) AS positives")
    )
    queries_df = anchors_df.join(anchor_positives_df.hint("merge"), "vec_id")
    triplets_df = tiling.best(
        vectors_df,
        queries_df,
        partial(_search_negatives, negatives, percents),
        negatives,
    )
    return triplets_df.selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )
