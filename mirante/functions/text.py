"""Text cleaning expressions. All functions return null for null input."""

import unicodedata
from collections.abc import Iterable, Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    concat,
    initcap,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    substr,
    substring,
    substring_index,
    transform,
    translate,
)

from mirante.functions.codes import decode_labels

ReplacementRules = Iterable[tuple[str, str]]


def base_name(path: Column | str) -> Column:
    """Return the part of a path after the last slash."""
    return substring_index(path, "/", -1)


def strip_suffix(text: Column | str, suffix: str) -> Column:
    return regexp_replace(text, rf"\Q{suffix}\E\z", "")


def sentence_case(text: Column | str) -> Column:
    """Convert the first character to title case and the rest to lower case."""
    return concat(initcap(substring(text, 1, 1)), lower(substr(text, lit(2))))


def title_case(text: Column | str) -> Column:
    """Capitalise each sequence of letters, e.g. ``olho d'água`` becomes ``Olho D'Água``.

    Applying ``initcap`` to the whole string is not enough, because it only treats spaces as word boundaries.
    """
    tokens = regexp_extract_all(text, lit(r"\p{L}+\P{L}*|\P{L}+"), 0)
    return array_join(transform(tokens, initcap), "")


def replace_in_order(text: Column | str, rules: ReplacementRules) -> Column:
    """Replace literal substrings, including within words. Each rule applies to the output of the previous one."""
    for old, new in rules:
        text = replace(text, lit(old), lit(new))
    return text


def replace_words(text: Column | str, rules: ReplacementRules) -> Column:
    """Replace whole words preceded by whitespace. A word at the start of the string is never replaced."""
    for old, new in rules:
        escaped_replacement = new.replace("\\", "\\\\").replace("$", "\\$")
        text = regexp_replace(
            text, rf"(?U)\Q{old}\E(?<=\s\Q{old}\E)(?!\S)", escaped_replacement
        )
    return text


def replace_whole_value(text: Column | str, replacements: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key in ``replacements``."""
    return coalesce(decode_labels(text, replacements), text)


def strip_number_runs(text: Column | str) -> Column:
    """Remove each digit sequence preceded by whitespace, along with that one whitespace character."""
    return regexp_replace(text, r"(?U)\s\d+", "")


def fold_accents(text: Column | str) -> Column:
    """Strip accents from upper-case letters to match the tax office's spelling of town names."""
    return translate(text, "ÁÂÃÉÊÍÓÔÕÚÇ", "AAAEEIOOOUC")


@cache
def _build_accent_map() -> tuple[str, str]:
    """Return the precomposed characters of alphabetic scripts and their base characters, for ``F.translate``."""
    base_by_char = {}
    for char in map(chr, range(0xC0, 0x3100)):
        decomposed = unicodedata.normalize("NFD", char)
        base = "".join(
            part
            for part in decomposed
            if not unicodedata.category(part).startswith("M")
        )
        if len(base) == 1 and base != char:
            base_by_char[char] = base
    return "".join(base_by_char), "".join(base_by_char.values())


def strip_marks(text: Column | str) -> Column:
    """Remove all accents, whether precomposed or written as combining marks."""
    return translate(regexp_replace(text, r"\p{M}+", ""), *_build_accent_map())


def trigrams(text: Column | str) -> Column:
    """Return the sorted, distinct character trigrams of a string."""
    return sort_array(
        array_distinct(regexp_extract_all(text, lit(r"(?s)(?=(.{3}))."), 1))
    )
