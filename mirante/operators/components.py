"""Connected components by randomised contraction (based on Bögeholz, Brand and Todor, ICDE 2020).

Every node gets a pseudo-random rank. Each iteration contracts the components within a batch of edges into their
lowest-ranked node. A node that appears in several batches links its roots from those batches; these links are the
edges of the next iteration, and the loop ends when no edges remain. The first iteration uses the input partitioning.
Later ones repartition the edges by node, so that a long path loses most of its nodes each time. The result does not
depend on how edges are batched, so Spark can split the edges of a high-degree node across tasks.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, first, row_number, xxhash64

from mirante.operators.lookups import with_group_stats
from mirante.operators.tasks import register_pickle_by_value
from mirante.workspace import materialize, release_materialized


def build_star_edges(df: DataFrame, node_col: str, keys: Sequence[str]) -> DataFrame:
    """Build edges ``(a, b)`` connecting nodes with equal ``keys``, as one star per group rather than all pairs."""
    members_df = with_group_stats(
        df.select(col(node_col).alias("a"), *keys).distinct(), keys, "a"
    )
    return members_df.where("group_size > 1").selectExpr("a", "group_first AS b")


def _find_roots_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find per batch: link each root to its lowest adjacent root and compress paths until convergence."""
    for batch in batches:
        endpoints = pa.concat_arrays([batch["a"], batch["b"]]).dictionary_encode()
        node_indices = endpoints.indices.to_numpy()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[node_indices] = np.concatenate([batch["rank_a"], batch["rank_b"]])
        rank_order = np.argsort(ranks)
        a, b = np.argsort(rank_order)[node_indices].reshape(2, -1)
        root = np.arange(len(ranks))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        nodes = endpoints.dictionary.take(rank_order)
        yield pa.record_batch({"node": nodes, "root": nodes.take(root)})


def _partition_edges_by_node(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    ).hint("rebalance", "a")


def _contract_edges(edges_df: DataFrame) -> DataFrame:
    """Run one contraction iteration and return every ``root`` assigned to each ``node``.

    ``leader`` is the node's lowest-ranked root, and ``first`` flags one row per node.
    """
    node_type = edges_df.schema["a"].dataType.simpleString()
    # Sort on both columns so that a retried task produces the same batches.
    sorted_df = edges_df.sortWithinPartitions("a", "b")
    ranked_df = sorted_df.selectExpr(
        "a", "b", "xxhash64(a) AS rank_a", "xxhash64(b) AS rank_b"
    )
    roots_df = ranked_df.mapInArrow(
        _find_roots_per_batch, f"node {node_type}, root {node_type}"
    )
    rank_window = Window.partitionBy("node").orderBy(xxhash64("root"), "root")
    return roots_df.withColumns(
        {
            "leader": first("root").over(rank_window),
            "first": row_number().over(rank_window) == 1,
        }
    )


def find_component_representatives(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` of the edges ``(a, b)`` with its component's representative node as ``leader``.

    The result is materialised. Nodes are numbers or strings. Self-loops and edges with a null endpoint are ignored.
    """
    register_pickle_by_value(__name__)
    iterations = [materialize(_contract_edges(edges_df.where("a != b")), "roots")]
    while not (
        remaining_edges_df := iterations[-1]
        .where("root != leader")
        .selectExpr("root AS a", "leader AS b")
    ).isEmpty():
        iterations.append(
            materialize(
                _contract_edges(_partition_edges_by_node(remaining_edges_df)), "roots"
            )
        )

    *earlier_mappings, labels_df = (
        roots_df.where("first").select("node", "leader") for roots_df in iterations
    )
    for mapping_df in reversed(earlier_mappings):
        joined_df = mapping_df.join(labels_df.toDF("leader", "next"), "leader", "left")
        labels_df = joined_df.select("node", coalesce("next", "leader").alias("leader"))
    labels_df = materialize(labels_df, "components")
    release_materialized(*iterations)
    return labels_df


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Like ``find_component_representatives``, but return the minimum node as ``component``, with its ``size``."""
    components_df = with_group_stats(
        find_component_representatives(edges_df), ["leader"], "node"
    )
    return components_df.selectExpr(
        "node", "group_first AS component", "group_size AS size"
    )
