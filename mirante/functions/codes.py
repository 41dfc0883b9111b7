"""Code lookups, classification and binning as column expressions, avoiding joins. Unknown values map to null."""

from collections.abc import Collection, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    greatest,
    length,
    lit,
    lpad,
    translate,
    try_element_at,
    when,
)


def decode_labels(code: Column | str, codebook: Mapping) -> Column:
    """Look up the label for a code in ``codebook``."""
    return try_element_at(
        create_map(*map(lit, chain.from_iterable(codebook.items()))), code
    )


def classify_by_sets(code: Column, codes_by_label: Mapping[str, Collection]) -> Column:
    """Return the label of the first set that contains the code."""
    return coalesce(
        *(when(code.isin(*codes), label) for label, codes in codes_by_label.items())
    )


def bin_values(value: Column, edges: Sequence[float], labels: Sequence) -> Column:
    """Return the label of the right-closed interval ``(edges[i], edges[i + 1]]`` that contains the value."""
    bin_label = when(value <= edges[0], None)
    for upper, label in zip(edges[1:], labels, strict=True):
        bin_label = bin_label.when(value <= upper, label)
    return bin_label


def pad_code(code: Column | str, width: int = 7) -> Column:
    """Left-pad a code to restore leading zeros dropped by spreadsheets. Longer codes are not truncated."""
    return lpad(code, greatest(length(code), lit(width)), "0")


def strip_code_punctuation(code: Column | str) -> Column:
    """Remove hyphens and slashes, e.g. ``5510-8/01`` becomes ``5510801``."""
    return translate(code, "-/", "")
