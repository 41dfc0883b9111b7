"""Main text extraction from web pages using wrapper induction.

Each page is reduced, without a shuffle, to an *outline*: its layout tree shape plus the hashes and lengths of its
texts. Each distinct shape on a host is aligned once against the host's seed layout. Parts are then classified as
template, menu or content from aggregates over all of the host's pages, following the rules in
``wrappers.extract_site_texts``. No step collects a host's pages in a single task. Pages are parsed a second time to
extract their text, because storing it would take about as much space as the input.
"""

from collections.abc import Callable, Iterator
from hashlib import blake2b
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    explode,
    expr,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    posexplode,
    sha2,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mirante.llm.layouts import parse_layout, walk
from mirante.llm.tables import stored
from mirante.llm.tree_matching import Tree
from mirante.llm.urls import extract_host
from mirante.llm.wrappers import (
    MENU_RATIO_THRESHOLD,
    TEXTS_PER_OCCURRENCE,
    stable_hash,
    extract_layout_text,
    assign_slots,
    layout_to_tree,
)
from mirante.operators.lookups import NUM_SALTS, lookup
from mirante.operators.tasks import register_pickle_by_value
from mirante.workspace import release_materialized

PAGES_PER_BATCH = 256

_PART_SCHEMA = "size: int, text: bigint, characters: int, length: int, linked: int, has_title: boolean"
_OUTLINE_SCHEMA = f"page binary, site bigint, shape binary, layout binary, content binary, parts array<struct<{_PART_SCHEMA}>>"


def _map_rows(df: DataFrame, func: Callable[..., tuple], schema_ddl: str) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    batch_size = PAGES_PER_BATCH

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            func(*(value.as_py() for value in row))
            for batch in batches
            for row in zip(*batch.columns)
        )
        yield from (
            pa.record_batch(list(zip(*chunk)), schema=schema)
            for chunk in batched(results, batch_size)
        )

    return df.mapInArrow(map_batches, schema_ddl)


def _build_outline(page: bytes, site: int, html: str) -> tuple:
    """Build a page's outline. Within a site, equal shapes share a ``layout`` hash and duplicates a ``content`` hash."""
    tree = layout_to_tree(root := parse_layout(html))
    parts = [
        (
            size,
            stable_hash(part.text) if part.text else None,
            len(part.text),
            part.length,
            part.linked,
            part.has_title,
        )
        for size, part in zip(tree.sizes, walk(root))
    ]
    layout_hash = blake2b(b"%d %b" % (site, tree.pack()), digest_size=16).digest()
    content_hash = blake2b(
        b"%b %a" % (layout_hash, [part[1] for part in parts]), digest_size=16
    ).digest()
    return page, site, tree.pack(), layout_hash, content_hash, parts


def _align_layout(
    layout: bytes, salts: list[int], site: int, shape: bytes, seed: bytes
) -> tuple:
    return layout, salts, assign_slots(Tree.unpack(shape), Tree.unpack(seed), site)


def _assign_part_slots(outlines: DataFrame) -> DataFrame:
    """Materialize one row per ``page`` with its ``content`` hash, its ``parts`` and their ``slots``.

    Both joins (seeds to layouts, and slots to pages) are salted, replicating the small side once per salt in use.
    This prevents a very large host or a very common layout from landing in a single task.
    """
    pages = outlines.withColumn("salt", pmod(xxhash64("page"), lit(NUM_SALTS)))
    layouts = pages.groupBy("layout", "site", "shape").agg(
        count_distinct("content"), collect_set("salt")
    )
    layouts = stored(
        layouts.toDF("layout", "site", "shape", "pages", "salts"), "layouts"
    )
    salted = layouts.withColumn("salt", pmod(xxhash64("layout"), lit(NUM_SALTS)))
    seeds = salted.groupBy("site").agg(
        expr("max((pages, length(shape), shape)).shape AS seed"),
        explode(collect_set("salt")).alias("salt"),
    )
    with_seeds = salted.join(seeds.hint("merge"), ["site", "salt"]).select(
        "layout", "salts", "site", "shape", "seed"
    )
    aligned = _map_rows(
        with_seeds,
        _align_layout,
        "layout binary, salts array<bigint>, slots array<bigint>",
    )
    slots = aligned.selectExpr("layout", "slots", "explode(salts) AS salt").hint(
        "merge"
    )
    unique_pages = pages.join(slots, ["layout", "salt"]).dropDuplicates(
        ["layout", "salt", "page"]
    )
    page_slots = stored(
        unique_pages.select("page", "content", "parts", "slots"), "placed-parts"
    )
    release_materialized(layouts)
    return page_slots


def _classify_parts(placed: DataFrame) -> DataFrame:
    """Classify each page's parts from site-wide statistics and compute the ``varying`` text length of each subtree."""
    deduplicated = placed.dropDuplicates(["content"]).select(
        inline(arrays_zip("slots", "parts"))
    )
    by_text = (
        deduplicated.selectExpr("slots AS slot", "parts.*")
        .dropna(subset="text")
        .groupBy("slot", "text")
    )
    text_stats = stored(
        by_text.agg(
            *map(expr, ["count(*) shown", "sum(length) length", "sum(linked) linked"])
        ),
        "texts",
    )
    slot_aggs = [
        "count(*) n_texts",
        "sum(shown) filled",
        f"sum(linked) >= {MENU_RATIO_THRESHOLD}D * sum(length) in_menu",
    ]
    slot_stats = stored(text_stats.groupBy("slot").agg(*map(expr, slot_aggs)), "slots")
    recurring = lookup(text_stats.where("shown > 1"), slot_stats, "slot")
    constant_rows = recurring.where(
        f"n_texts <= {TEXTS_PER_OCCURRENCE} * shown AND 2 * n_texts <= filled"
    )
    constant_texts = stored(
        constant_rows.selectExpr("slot", "text", "n_texts > 1 AS rotates"),
        "constant-texts",
    )

    parts = placed.selectExpr("page", "content", "posexplode(arrays_zip(slots, parts))")
    parts = parts.selectExpr(
        "page", "content", "pos", "col.slots AS slot", "col.parts.*"
    )
    labeled = lookup(
        lookup(parts, slot_stats.where("in_menu"), "slot"),
        constant_texts,
        ["slot", "text"],
    )
    labeled = labeled.withColumn(
        "is_menu", expr("in_menu IS NOT NULL AND NOT has_title")
    )
    labeled = labeled.withColumn(
        "own", expr("if(is_menu OR rotates IS NOT NULL, 0, characters)")
    )
    cumulative = labeled.withColumn(
        "so_far", expr("sum(own) OVER (PARTITION BY page, content ORDER BY pos)")
    )
    sorted_parts = "sort_array(collect_list((pos, slot, size, own, so_far, rotates, is_menu))) AS parts"
    varying_expr = (
        "parts[part.pos + part.size - 1].so_far - part.so_far + part.own AS varying"
    )
    parts_expr = f"transform(parts, part -> (part.slot, part.rotates, part.is_menu, {varying_expr})) AS parts"
    by_page = (
        cumulative.groupBy("page", "content")
        .agg(expr(sorted_parts))
        .withColumn("parts", explode(array("parts")))
    )
    classified = stored(
        by_page.selectExpr("page", "content", parts_expr), "judged-parts"
    )
    release_materialized(text_stats, slot_stats, constant_texts)
    return classified


def _add_slot_weights(judged: DataFrame) -> DataFrame:
    """Materialize one row per page, adding each part's slot ``weight``: its varying text length across all pages."""
    deduplicated = judged.dropDuplicates(["content"]).select(inline("parts"))
    weights = stored(
        deduplicated.groupBy("slot").agg(F.sum("varying").alias("weight")),
        "slot-weights",
    )
    parts = lookup(
        judged.select("page", posexplode("parts")).select("page", "pos", "col.*"),
        weights,
        "slot",
    )
    sorted_labels = expr(
        "sort_array(collect_list((pos, rotates, is_menu, weight))) AS verdicts"
    )
    page_labels = stored(parts.groupBy("page").agg(sorted_labels), "page-verdicts")
    release_materialized(weights)
    return page_labels


def _extract_page_text(
    page_id: int | None, url: str | None, html: str, verdicts: list[dict]
) -> tuple:
    layout = parse_layout(html)
    for part, label in zip(walk(layout), verdicts, strict=True):
        part.is_constant, part.rotates = label["rotates"] is not None, bool(
            label["rotates"]
        )
        part.is_menu, part.weight = label["is_menu"], label["weight"]
    return page_id, url, extract_layout_text(layout)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and ``text``: the article's blocks in document order, joined by spaces.

    Null or empty HTML yields an empty string, and there is no limit on page size, width or depth. A page without a
    host has no other pages to be compared with, so it is classified from its markup alone. The seed is the host's most
    common layout, with ties going to the larger one. IDs may be null or duplicated. A page's text depends only on the
    pages of the same host, not on partitioning. The input is read twice and must be deterministic.
    """
    register_pickle_by_value(__package__)
    host = extract_host(col("url"))
    row_hash = xxhash64("page_id", "url")
    keyed = pages.select(
        col("page_id").cast("bigint"),
        make_valid_utf8("url").alias("url"),
        make_valid_utf8(coalesce("html", lit(""))).alias("html"),
        when(host == "", row_hash).otherwise(xxhash64(host)).alias("site"),
    )
    keyed = keyed.withColumn(
        "page", unhex(sha2(concat_ws(" ", "site", row_hash, "html"), 256).substr(1, 32))
    )
    stage_df = stored(
        _map_rows(
            keyed.select("page", "site", "html"), _build_outline, _OUTLINE_SCHEMA
        ),
        "page-outlines",
    )
    for step in (_assign_part_slots, _classify_parts, _add_slot_weights):
        stage_df, previous_df = step(stage_df), stage_df
        release_materialized(previous_df)
    # Force a sort-merge join: the labels grow with the input and are much larger in memory than on disk, so they must
    # not be broadcast.
    labeled = keyed.join(stage_df.hint("merge"), "page", "left").select(
        "page_id", "url", "html", "verdicts"
    )
    return _map_rows(
        labeled, _extract_page_text, "page_id bigint, url string, text string"
    )
