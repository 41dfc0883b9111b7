"""Redirect-aware URL filtering: blocking a URL also blocks the other URLs of the same page.

Redirects and canonical links form the edges of a URL graph, in which each connected component holds the aliases of
one page. A rule that matches a URL directly always takes precedence, so an explicit allow overrides a blocked alias.
A URL with no matching rule is blocked if a rule blocks any of its aliases. Allow rules do not propagate, since any
page could otherwise bypass the filter by declaring an allowed URL as its canonical.
"""

import re
from collections.abc import Iterator
from contextlib import suppress
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    isnotnull,
    lit,
    size,
    split,
    substring_index,
)

from mirante.llm.markup import parse_attributes, iter_start_tags
from mirante.llm.tables import stored
from mirante.llm.urls import extract_host, extract_path, normalize_url
from mirante.operators.components import find_component_representatives
from mirante.operators.lookups import lookup
from mirante.operators.tasks import register_pickle_by_value
from mirante.session import overridden

REFRESH_TARGET_PATTERN = re.compile(
    r"""\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']*)""", re.IGNORECASE
)


def extract_url_aliases(url: str, html: str) -> Iterator[str]:
    """Yield the absolute target URLs of a page's canonical links and meta refresh redirects, skipping malformed ones."""
    for tag, markup in iter_start_tags(html):
        attrs = parse_attributes(markup) if tag in ("base", "link", "meta") else {}
        with suppress(ValueError):
            if tag == "base":
                url = urljoin(url, attrs.get("href", ""))
            elif "canonical" in attrs.get("rel", "").lower().split() and attrs.get(
                "href"
            ):
                yield urljoin(url, attrs["href"])
            elif attrs.get("http-equiv", "").lower() == "refresh":
                if (
                    target := REFRESH_TARGET_PATTERN.match(attrs.get("content", ""))
                ) and target[1].strip():
                    yield urljoin(url, target[1].strip())


def _extract_alias_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = zip(batch["url"].to_pylist(), batch["html"])
        edges = [
            {"a": url, "b": alias}
            for url, html in pages
            for alias in extract_url_aliases(url, html.as_py())
        ]
        yield pa.RecordBatch.from_pylist(
            edges, pa.schema({"a": pa.string(), "b": pa.string()})
        )


def extract_page_redirects(pages: DataFrame) -> DataFrame:
    """Return edges ``(a, b)`` from each page's URL to the aliases declared in its HTML."""
    register_pickle_by_value(__package__)
    candidates_df = pages.where(
        isnotnull("url") & col("html").rlike("(?i)canonical|refresh")
    )
    sanitized_df = candidates_df.selectExpr(
        "make_valid_utf8(url) AS url", "make_valid_utf8(html) AS html"
    )
    return sanitized_df.mapInArrow(_extract_alias_edges, "a string, b string")


def match_url_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each matched ``url`` with its longest matching ``rule`` and that rule's ``action``. Allow wins ties."""
    rules = rules.select(
        extract_host(concat(lit("://"), "host")).alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
        "action",
    ).where("domain != '' AND action IN ('allow', 'block')")
    max_labels = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    host_suffixes = array_distinct(
        array(
            *(
                substring_index("host", ".", -num_labels)
                for num_labels in range(1, max_labels + 1)
            )
        )
    )
    parsed_df = urls.select(
        "url",
        extract_host(col("url")).alias("host"),
        extract_path(col("url")).alias("path"),
    )
    domain_matches_df = lookup(
        parsed_df.withColumn("domain", explode(host_suffixes)), rules, "domain", "inner"
    )
    ranked_df = domain_matches_df.where("startswith(path, prefix)").selectExpr(
        "url",
        "struct(length(domain || prefix), action = 'allow', domain || prefix AS rule, action) AS match",
    )
    return (
        ranked_df.groupBy("url")
        .agg(F.max("match").alias("match"))
        .select("url", "match.rule", "match.action")
    )


def _propagate_blocks(matched_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Extend ``matched_df`` by blocking each unmatched URL that shares a component with a blocked URL (``via``)."""
    components_df = find_component_representatives(edges_df).toDF("url", "component")
    blocked_df = components_df.join(matched_df.where("action = 'block'"), "url")
    block_sources_df = blocked_df.groupBy("component").agg(F.min("url").alias("via"))
    blocked_aliases_df = components_df.join(
        stored(block_sources_df, "blocked-pages"), "component"
    )
    inherited_df = blocked_aliases_df.join(matched_df, "url", "anti").selectExpr(
        "url", "'block' AS action", "via"
    )
    return stored(
        matched_df.unionByName(inherited_df, allowMissingColumns=True), "url-verdicts"
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and blocking alias (``blocked_via``).

    A rule has a ``host``, which also matches its subdomains, a ``path`` prefix, and an ``action`` of allow or block.
    Invalid rules are ignored. ``redirects`` optionally adds (``url``, ``target``) pairs observed by a crawler, which
    may include URLs that are not in ``pages``. URLs with the same ``normalize_url`` result are treated as aliases.

    A null or malformed URL has an empty host and path and is allowed. Ids may be null or duplicated.
    """
    edges_df = stored(extract_page_redirects(pages), "redirects")
    if redirects is not None:
        edges_df = edges_df.union(redirects.select("url", "target"))
    urls_df = stored(
        pages.select("url")
        .union(edges_df.selectExpr("explode(array(a, b))"))
        .dropna()
        .distinct(),
        "urls",
    )
    matched_df = stored(match_url_rules(urls_df, rules), "url-rules")

    normalization_edges_df = urls_df.select("url", normalize_url(col("url")))
    # Disable auto-broadcast: these tables have a row per URL, but Spark would estimate them by their compressed size.
    with overridden(pages.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        verdicts_df = _propagate_blocks(
            matched_df, edges_df.union(normalization_edges_df)
        )

    return (
        pages.select("page_id", "url").join(verdicts_df.hint("merge"), "url", "left")
    ).select(
        "page_id",
        extract_host(col("url")).alias("host"),
        extract_path(col("url")).alias("path"),
        "rule",
        coalesce("action", lit("allow")).alias("verdict"),
        col("via").alias("blocked_via"),
    )
