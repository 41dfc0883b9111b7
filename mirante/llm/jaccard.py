"""Exact Jaccard similarity join on word shingles, using size-banded tiles, bitmap signatures and sorted arrays.

1. Documents that share too few shingles with the rest of the corpus cannot match and are filtered out. Identical
   sets are deduplicated: the smallest id represents them, and the duplicates inherit its component at the end.
2. Shingles are ordered from rare to frequent (prefix filtering). Two similar sets have their first common shingle
   in the prefix of both, and their sizes fall in the same or adjacent bands. A *tile* is a bucket of the documents
   that share a prefix shingle and belong to one band or the next, so every similar pair shares at least one tile.
3. Within a tile, each set is represented by a bitmap of its hashed shingles. A bit set in only one of two bitmaps
   implies a shingle that the other set lacks, so a popcount gives an upper bound on the overlap.
4. The remaining candidate pairs are verified by intersecting their sorted arrays.

Tiles are searched in two passes. The first compares each member with the tile's pivot, which connects a cluster of
near-duplicates in linear time. The second compares all remaining pairs that are still in different components, in
blocks of bounded size. Links within a component may therefore be omitted, but no link between components is missed.
"""

import hashlib
import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    lit,
    log,
    max_by,
    when,
    xxhash64,
)

from mirante.llm.arrays import (
    to_list_array,
    differs_from_previous,
    hash_ngrams,
    counts_to_offsets,
    concat_ranges,
    sum_segments,
)
from mirante.llm.repeats import Fingerprints
from mirante.llm.tables import deduplicate_by_doc_id, stored, total
from mirante.llm.tallies import count_shared_members, find_shared_passages
from mirante.llm.texts import (
    WHITESPACE_SPLIT_TABLE,
    TextBatch,
    iter_text_slices,
    split_words,
)
from mirante.operators.components import find_component_representatives
from mirante.operators.lookups import filter_by_keys, with_group_stats
from mirante.operators.sizing import broadcast_if_small
from mirante.workspace import release_materialized

BYTES_PER_WORD = 6
BITS_PER_SHINGLE = 4
MAX_BITMAP_SIZE = 8192
BLOCK_MEMBERS = 256
SETS_PER_CHUNK = 64


class JaccardJoinResult(NamedTuple):
    """Connected components and similarity links produced by ``jaccard_join``.

    ``members`` has ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the document's component.
    ``links`` has similar documents ``a`` and ``b`` with their ``similarity``, enough to connect every component.
    """

    members: DataFrame
    links: DataFrame


def meets_jaccard_threshold(overlap, size, other_size, percent: int):
    """Return whether the Jaccard similarity is at least ``percent``. Accepts scalars, arrays or columns."""
    return 100 * overlap >= percent * (size + other_size - overlap)


def shingle_sets(width: int, texts: TextBatch) -> Fingerprints:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with at least one word but fewer than ``width`` is padded to a single shingle.
    """
    words = split_words(texts, WHITESPACE_SPLIT_TABLE)
    n_words = np.diff(words.offsets)
    starts = counts_to_offsets(n_words + width - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = words.hashes()
    counts = np.maximum(n_words - width + 1, n_words > 0)
    shingles = hash_ngrams(padded, width)[concat_ranges(starts[:-1], counts)]
    offsets = counts_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].view(np.int64).sort()
    distinct = differs_from_previous(shingles)
    distinct[offsets[:-1][counts > 0]] = True
    return Fingerprints(
        shingles[distinct],
        np.zeros(distinct.sum(), np.int8),
        counts_to_offsets(sum_segments(distinct, offsets)),
    )


def bitmap_of(shingles: np.ndarray) -> bytes:
    """Build a bitmap signature with one bit set per hashed shingle.

    Widths are powers of two so that a wide bitmap can be OR-folded into a narrower one.
    """
    width = min(
        max(64, 1 << (BITS_PER_SHINGLE * len(shingles)).bit_length()), MAX_BITMAP_SIZE
    )
    bits = np.zeros(width, bool)
    bits[shingles % width] = True
    return np.packbits(bits).tobytes()


def _iter_shingle_sets(
    width: int, batch: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, ...]]:
    for rows, texts in iter_text_slices(batch["text"]):
        shingles, _, offsets = shingle_sets(width, texts)
        yield np.array(batch["doc_id"][rows]), np.diff(offsets), shingles


def _iter_set_chunks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
    for start in range(0, len(batch), SETS_PER_CHUNK):
        ids, sets = batch.slice(start, SETS_PER_CHUNK).columns
        yield np.array(ids), np.asarray(
            sets.value_lengths(), np.int64
        ), sets.flatten().to_numpy().view(np.uint64)


def _describe(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, sizes, hashes in _iter_shingle_sets(width, batch):
            shingles, offsets = hashes.view(np.int64), counts_to_offsets(sizes)
            sets = [shingles[start:end] for start, end in pairwise(offsets.tolist())]
            columns = {
                "doc_id": ids,
                "size": sizes,
                "shingles": to_list_array(shingles, offsets),
                "bitmap": pa.array(map(bitmap_of, sets), pa.binary()),
                "digest": pa.array(
                    [hashlib.sha256(shingle_set).digest() for shingle_set in sets],
                    pa.binary(),
                ),
            }
            yield pa.record_batch(columns)


def _prefilter_documents(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Compute each document's set ``size`` and a ``may_link`` flag for those that share enough shingles to match."""
    counts = count_shared_members(
        texts,
        partial(_iter_shingle_sets, width),
        total(texts, "octet_length(text)") / BYTES_PER_WORD,
    )
    may_link = f"size > 0 AND 100 * shared >= {percent} * size AS may_link"
    return stored(counts.selectExpr("doc_id", "size", may_link), "set-sizes")


def _build_shingle_sets(
    texts: DataFrame, doc_stats: DataFrame, width: int
) -> DataFrame:
    """Compute ``size``, ``shingles``, ``bitmap`` and ``digest`` for the documents that passed the prefilter."""
    schema = "doc_id bigint, size bigint, shingles array<bigint>, bitmap binary, digest binary"
    candidates = filter_by_keys(texts, doc_stats.where("may_link"), "doc_id")
    return stored(
        candidates.mapInArrow(partial(_describe, width), schema), "shingle-sets"
    )


def _deduplicate_sets(sets: DataFrame) -> DataFrame:
    """Deduplicate sets by digest, keeping the smallest id. With partial aggregation, a task shuffles one row per set."""
    set_columns = (F.first(name).alias(name) for name in ("size", "shingles", "bitmap"))
    return stored(
        sets.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), *set_columns),
        "distinct-sets",
    )


def _assign_tiles(sets: DataFrame, percent: int) -> DataFrame:
    """Return one row per document and ``tile``, where ``rest`` counts the shingles from the tile's shingle onward.

    Shingles that occur in the same documents, such as those of a shared passage, would produce identical tiles and
    are grouped. A document is assigned to its own size band (``home`` is true) and replicated to the band below.
    """
    passages = find_shared_passages(
        sets.select("doc_id", "shingles"), _iter_set_chunks, total(sets, "size")
    )
    prefix_passages = passages.where(f"100 * rest >= {percent} * size")

    band = floor(log("size") / math.log(100.1 / percent))
    replicated = prefix_passages.withColumn(
        "home", explode(array(lit(True), lit(False)))
    )
    tile = xxhash64("passage", when(col("home"), band).otherwise(band - 1))
    return stored(
        replicated.select(tile.alias("tile"), "doc_id", "size", "rest", "home"),
        "tile-seats",
    )


def _prune_tile_members(tile_members: DataFrame, percent: int) -> DataFrame:
    """Keep members with enough remaining shingles to match, adding the tile's size (``members``) and pivot (``typical``).

    The result is materialized and ``tile_members`` is released. Otherwise a later per-tile aggregation would reuse
    this join's partitioning, which prevents Spark from splitting a skewed tile.
    """
    tile_stats = tile_members.groupBy("tile").agg(
        count("*").alias("members"),
        F.min("size").alias("smallest"),
        F.max("home").alias("inhabited"),
        expr("max_by(doc_id, struct(rest / size, doc_id)) AS typical"),
    )
    candidate_tiles = stored(tile_stats.where("members > 1 AND inhabited"), "tiles")
    may_link = meets_jaccard_threshold(
        col("rest"), col("size"), col("smallest"), percent
    )
    pruned = stored(
        tile_members.join(candidate_tiles, "tile")
        .where(may_link)
        .drop("smallest", "inhabited"),
        "hopeful-seats",
    )
    release_materialized(tile_members, candidate_tiles)
    return pruned


def _mark_pivot_probes(tile_members: DataFrame) -> DataFrame:
    return tile_members.selectExpr(
        "*", "doc_id AS component", "doc_id = typical AS probe", "1 AS probes"
    )


def _mark_remaining_probes(
    tile_members: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Keep the tiles that still span several components, and mark members outside the largest one as probes.

    The pivot has already been compared with every other member and is dropped, which resolves all two-member tiles.
    """
    tile_members = _with_component(
        tile_members.where("members > 2 AND doc_id != typical"), representatives
    )
    component_sizes = tile_members.groupBy("tile", "component").count()
    tile_stats = component_sizes.groupBy("tile").agg(
        expr("sum(count) - max(count) AS probes"),
        max_by("component", "count").alias("largest"),
    )
    unresolved = tile_members.join(
        stored(tile_stats.where("probes > 0"), "open-tiles"), "tile"
    )
    return unresolved.withColumn("probe", col("component") != col("largest"))


def _blocks(tile_members: DataFrame, sets: DataFrame) -> DataFrame:
    """Partition each tile into a grid of blocks, each with a subset of probes as rows and of members as columns."""
    with_grid = tile_members.join(sets.select("doc_id", "bitmap"), "doc_id").selectExpr(
        "tile",
        "struct(doc_id, component, size, rest, home, probe, bitmap) AS member",
        f"ceil(probes / {BLOCK_MEMBERS}) AS n_rows",
        f"ceil(members / {BLOCK_MEMBERS}) AS n_columns",
        "xxhash64(doc_id) AS draw",
    )
    column_cells = "transform(sequence(0, n_rows - 1), r -> struct(r, pmod(draw, n_columns) AS c, false AS in_row))"
    row_cells = "transform(sequence(0, n_columns - 1), c -> struct(pmod(draw, n_rows) AS r, c, true AS in_row))"
    cells = with_grid.selectExpr(
        "tile",
        "member",
        f"inline(concat({column_cells}, if(member.probe, {row_cells}, array())))",
    )
    member = col("member").withField("in_row", col("in_row"))
    return (
        cells.groupBy("tile", "r", "c")
        .agg(collect_list(member).alias("block"))
        .select("block")
    )


def _fold_bitmaps(bitmaps: list[bytes]) -> np.ndarray:
    """OR-fold the bitmaps to the width of the narrowest and return them as rows of 64-bit words."""
    n_words = min(map(len, bitmaps)) // 8
    return np.array(
        [
            np.bitwise_or.reduce(np.frombuffer(bitmap, np.uint64).reshape(-1, n_words))
            for bitmap in bitmaps
        ]
    )


def _generate_candidate_pairs(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the pairs in each block whose popcount upper bound on the overlap meets the threshold."""
    for batch in batches:
        *scalar_fields, bitmaps, in_row = batch["block"].flatten().flatten()
        doc_id, component, size, rest, home, probe, in_row = (
            np.asarray(field) for field in (*scalar_fields, in_row)
        )
        a_ids = [np.empty(0, np.int64)]
        b_ids = [np.empty(0, np.int64)]
        for start, end in pairwise(
            counts_to_offsets(batch["block"].value_lengths().to_numpy()).tolist()
        ):
            rows = start + np.flatnonzero(in_row[start:end])
            columns = start + np.flatnonzero(~in_row[start:end])
            a, b = rows[:, None], columns[None, :]
            eligible = (
                (component[a] != component[b])
                & (home[a] | home[b])
                & (~probe[b] | (doc_id[a] < doc_id[b]))
            )
            row, column = np.nonzero(
                eligible
                & meets_jaccard_threshold(
                    np.minimum(rest[a], rest[b]), size[a], size[b], percent
                )
            )
            if len(row):
                a = rows[row]
                b = columns[column]
                bits = _fold_bitmaps(bitmaps[start:end].to_pylist())
                hamming_distance = np.bitwise_count(
                    bits[a - start] ^ bits[b - start]
                ).sum(axis=1, dtype=np.int64)
                is_candidate = meets_jaccard_threshold(
                    (size[a] + size[b] - hamming_distance) // 2,
                    size[a],
                    size[b],
                    percent,
                )
                a_ids.append(doc_id[a[is_candidate]])
                b_ids.append(doc_id[b[is_candidate]])
        yield pa.record_batch({"a": np.concatenate(a_ids), "b": np.concatenate(b_ids)})


def sorted_intersection_size(first: np.ndarray, second: np.ndarray) -> int:
    """Count the values common to two sorted arrays of distinct values."""
    return np.count_nonzero(
        first.take(np.searchsorted(first, second), mode="clip") == second
    )


def _verify_candidate_pairs(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(
            batch["set_a"].to_numpy(zero_copy_only=False),
            batch["set_b"].to_numpy(zero_copy_only=False),
        )
        overlap = np.array(
            [sorted_intersection_size(set_a, set_b) for set_a, set_b in pairs], np.int64
        )
        size_a, size_b = (
            np.asarray(batch[name].value_lengths(), np.int64)
            for name in ("set_a", "set_b")
        )
        links = pa.record_batch(
            {
                "a": batch["a"],
                "b": batch["b"],
                "similarity": overlap / (size_a + size_b - overlap),
            }
        )
        yield links.filter(meets_jaccard_threshold(overlap, size_a, size_b, percent))


def _search_tiles(tile_members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Find the links between each tile's probes and its members in other components."""
    pairs = (
        _blocks(tile_members, sets)
        .mapInArrow(partial(_generate_candidate_pairs, percent), "a bigint, b bigint")
        .distinct()
    )
    # A probe can appear in very many pairs. Join its set last so that the replicated arrays are never shuffled.
    for side in ("b", "a"):
        pairs = pairs.join(
            sets.select("doc_id", "shingles").toDF(side, f"set_{side}"), side
        )
    return stored(
        pairs.mapInArrow(
            partial(_verify_candidate_pairs, percent),
            "a bigint, b bigint, similarity double",
        ),
        "links",
    )


def _with_component(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a ``component`` column from a (node, label) table. Unlinked documents default to their own id."""
    labelled = rows.join(labels.toDF("doc_id", "component"), "doc_id", "left")
    return labelled.withColumn("component", coalesce("component", "doc_id"))


def _merge_components(representatives: DataFrame, further: DataFrame) -> DataFrame:
    """Merge the components connected by the ``further`` links and return each linked document's representative."""
    if further.isEmpty():
        return representatives
    component_edges = further.select("a", "b")
    for side in ("a", "b"):
        component_edges = component_edges.join(
            representatives.toDF(side, "leader"), side, "left"
        )
        component_edges = component_edges.withColumn(
            side, coalesce("leader", side)
        ).drop("leader")
    merged = find_component_representatives(component_edges)
    remapped = representatives.join(merged.toDF("leader", "next"), "leader", "left")
    return merged.join(representatives, "node", "anti").union(
        remapped.selectExpr("node", "coalesce(next, leader)")
    )


def _assign_components(
    doc_stats: DataFrame,
    sets: DataFrame,
    distinct_sets: DataFrame,
    representatives: DataFrame,
) -> DataFrame:
    """Label every document with the smallest id in its component. Those that failed the prefilter are not shuffled.

    Duplicate sets get their component through a plain join on digest, so that Spark can split a skewed key.
    """
    min_ids = with_group_stats(representatives, ["leader"], "node").select(
        "node", "group_first"
    )
    by_digest = _with_component(distinct_sets.select("doc_id", "digest"), min_ids).drop(
        "doc_id"
    )
    candidates = (
        sets.select("doc_id", "size", "digest")
        .join(by_digest, "digest")
        .select("doc_id", "size", "component")
    )
    singletons = doc_stats.where("NOT may_link").selectExpr(
        "doc_id", "size", "doc_id AS component"
    )
    return candidates.union(singletons).toDF("doc_id", "n_shingles", "component_id")


def jaccard_join(
    documents: DataFrame, width: int = 5, percent: int = 75
) -> JaccardJoinResult:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    Words are split on ASCII whitespace and ASCII letters are case-folded. A null text or one without words has no
    shingles and never matches. Shingles are compared by 64-bit hash. Rows with a null id are dropped, and rows with
    the same id are deduplicated, keeping the maximum text.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "The width must be positive and the percentage between 1 and 100."
        )
    texts = deduplicate_by_doc_id(documents)
    doc_stats = _prefilter_documents(texts, width, percent)
    sets = _build_shingle_sets(texts, doc_stats, width)
    distinct_sets = _deduplicate_sets(sets)
    tile_members = _prune_tile_members(_assign_tiles(distinct_sets, percent), percent)

    pivot_links = _search_tiles(
        _mark_pivot_probes(tile_members), distinct_sets, percent
    )
    representatives = find_component_representatives(pivot_links)
    unresolved = _mark_remaining_probes(tile_members, representatives)
    extra_links = _search_tiles(
        unresolved,
        filter_by_keys(distinct_sets, unresolved.select("doc_id").distinct(), "doc_id"),
        percent,
    )

    digest_pairs = distinct_sets.selectExpr("digest", "doc_id AS a").join(
        sets.selectExpr("digest", "doc_id AS b"), "digest"
    )
    exact_links = digest_pairs.where("a != b").selectExpr("a", "b", "1D AS similarity")
    members = _assign_components(
        doc_stats, sets, distinct_sets, _merge_components(representatives, extra_links)
    )
    return JaccardJoinResult(members, exact_links.union(pivot_links).union(extra_links))


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the document with the smallest id in each component, with all its columns. Rows with a null id are kept."""
    members = jaccard_join(documents, width, percent).members
    # Without a size estimate for these ids, Spark would shuffle all texts for the anti join.
    duplicate_ids = broadcast_if_small(
        stored(members.where("doc_id != component_id").select("doc_id"), "near-copies")
    )
    return documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "anti"
    )
