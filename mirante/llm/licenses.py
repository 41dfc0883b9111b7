"""Detects licenses in text, using winnowing fingerprints to find candidates and banded alignment to score them.

Templates are fingerprinted with winnowing (Schleimer, Wilkerson and Aiken, 2003) and stored in an inverted index.
Every word n-gram of a text is looked up in that index. Hits on the same template that imply a similar start position
form a candidate, which is verified with a word-level Smith-Waterman local alignment in a band around the hits. The
alignment tolerates substitutions, deletions and insertions, and yields the template coverage and the matched span.

The index is broadcast, so the texts are never shuffled.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_type

from mirante.llm.arrays import (
    differs_from_previous,
    hash_ngrams,
    concat_ranges,
    find_segment_indices,
)
from mirante.llm.license_templates import TEMPLATES, Template
from mirante.llm.texts import (
    ALPHANUMERIC_SPLIT_TABLE,
    TextBatch,
    Words,
    map_text_column,
    broadcast_cached,
    split_words,
    to_text_batch,
)

# Any GRAM + WINDOW - 1 consecutive words of a template contain one of its fingerprints.
GRAM, WINDOW = 3, 3

# Padding around the hits, in words, capped at half the template length. Hits further apart than this form separate
# candidates.
BAND_PADDING = 24

# Maximum number of words a single match may drift ahead of or behind its template.
MAX_BAND_DRIFT = 256

# Minimum fraction of a template's fingerprints that a candidate must hit.
MIN_HIT_RATIO = 0.1

MATCH, MISMATCH, GAP = 2, -1, -1

# Limit on the total size of the template text. The index is less than four times that size.
MAX_TEMPLATE_BYTES = 32 * 2**20

MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "coverage": pa.float64(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)


class CompiledTemplate(NamedTuple):
    """A template's word hashes, required phrases (which must match contiguously) and fingerprint positions."""

    license: str
    words: np.ndarray
    required: list[range]
    fingerprints: np.ndarray


class FingerprintIndex(NamedTuple):
    """Inverted index of sorted ``fingerprints``, each with its template id and position.

    ``seen`` is a bitmap over the low hash bits that filters out most misses before the lookup.
    """

    wordings: list[CompiledTemplate]
    fingerprints: np.ndarray
    templates: np.ndarray
    places: np.ndarray
    seen: np.ndarray


class Match(NamedTuple):
    score: int
    coverage: float
    license: str
    first_word: int
    last_word: int


def winnow(hashes: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Return the positions of each window's minimum hash, rightmost on ties. A short input forms a single window."""
    window = min(window, len(hashes))
    reversed_windows = np.lib.stride_tricks.sliding_window_view(hashes, window)[:, ::-1]
    return np.unique(
        np.arange(len(reversed_windows)) + window - 1 - reversed_windows.argmin(axis=1)
    )


def _compile_template(template: Template) -> CompiledTemplate:
    words = split_words(
        to_text_batch(re.split(r"[\[\]]", template.text)), ALPHANUMERIC_SPLIT_TABLE
    )
    if len(words.starts) < GRAM:
        raise ValueError(
            f"A template of {template.license} has fewer than {GRAM} words."
        )
    required = list(map(range, words.offsets[1:-1:2], words.offsets[2::2]))
    return CompiledTemplate(
        template.license,
        words.hashes(),
        required,
        winnow(hash_ngrams(words.hashes(), GRAM)),
    )


def build_index(templates: Sequence[Template]) -> FingerprintIndex:
    if not 0 < sum(len(template.text) for template in templates) <= MAX_TEMPLATE_BYTES:
        raise ValueError(
            f"There must be templates, with at most {MAX_TEMPLATE_BYTES:,} characters in all."
        )
    compiled = [_compile_template(template) for template in templates]
    fingerprints = np.concatenate(
        [
            hash_ngrams(template.words, GRAM)[template.fingerprints]
            for template in compiled
        ]
    ).view(np.int64)
    template_ids = np.repeat(
        np.arange(len(compiled)), [len(template.fingerprints) for template in compiled]
    )
    positions = np.concatenate([template.fingerprints for template in compiled])
    order = np.argsort(fingerprints)
    bitmap = np.zeros(2**20, bool)
    bitmap[fingerprints & len(bitmap) - 1] = True
    return FingerprintIndex(
        compiled, fingerprints[order], template_ids[order], positions[order], bitmap
    )


def _find_candidates(
    index: FingerprintIndex, hashes: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[int, CompiledTemplate, int, int]]:
    """Yield each candidate's text index, template and band (the template's lowest and highest start position)."""
    ngrams = hash_ngrams(hashes, GRAM).view(np.int64)
    positions = np.flatnonzero(index.seen[ngrams & len(index.seen) - 1])
    left, right = (
        np.searchsorted(index.fingerprints, ngrams[positions], side)
        for side in ("left", "right")
    )
    postings, positions = concat_ranges(left, right - left), np.repeat(
        positions, right - left
    )
    hits = np.stack(
        [
            postings,
            positions - index.places[postings],
            index.templates[postings],
            find_segment_indices(offsets, positions),
        ]
    )
    postings, starts, template_ids, text_indices = hits[:, np.lexsort(hits)]
    padding = np.array(
        [min(BAND_PADDING, len(template.words) // 2) for template in index.wordings]
    )[template_ids]
    is_band_start = (
        differs_from_previous(text_indices)
        | differs_from_previous(template_ids)
        | (np.diff(starts, prepend=0) > padding)
    )
    # Cap the band width so that a heavily repeated phrase cannot grow it without bound.
    is_band_start |= differs_from_previous(
        (starts - starts[is_band_start][np.cumsum(is_band_start) - 1]) // MAX_BAND_DRIFT
    )
    bounds = np.append(np.flatnonzero(is_band_start), len(is_band_start))
    distinct_hits = np.bincount(
        np.unique(np.cumsum(is_band_start) - 1 << 32 | postings) >> 32
    )
    min_hits = (
        MIN_HIT_RATIO
        * np.array([len(template.fingerprints) for template in index.wordings])[
            template_ids[is_band_start]
        ]
    )
    for first, end in zip(
        bounds[:-1][distinct_hits >= min_hits], bounds[1:][distinct_hits >= min_hits]
    ):
        low = int(starts[first] - padding[first])
        high = int(starts[end - 1] + padding[first])
        yield int(text_indices[first]), index.wordings[template_ids[first]], low, high


def align_in_band(
    template: np.ndarray, text: np.ndarray, low: int, high: int
) -> tuple[int, list[tuple[int, int]]]:
    """Find the best local alignment, restricting template word ``i`` to text words ``i + low`` to ``i + high``.

    Return the score and the (template position, text position) pairs of the matching words, in order.
    """
    width = high - low + 1
    positions = np.arange(len(template))[:, None] + np.arange(low, high + 1)
    is_match = (
        (text.take(positions, mode="clip") == template[:, None])
        & (positions >= 0)
        & (positions < len(text))
    )
    match_scores = np.where(is_match, MATCH, MISMATCH)
    gap_penalties = GAP * np.arange(width)
    scores = np.zeros((len(template) + 1, width + 1), np.int64)
    for row, prev_scores in enumerate(scores[:-1]):
        best = np.maximum(
            np.maximum(prev_scores[:-1] + match_scores[row], prev_scores[1:] + GAP), 0
        )
        scores[row + 1, :-1] = (
            np.maximum.accumulate(best - gap_penalties) + gap_penalties
        )

    row, column = divmod(int(scores.argmax()), width + 1)
    pairs = []
    while score := scores[row, column]:
        if score == scores[row - 1, column] + match_scores[row - 1, column]:
            row -= 1
            pairs += [(row, row + low + column)] if is_match[row, column] else []
        elif score == scores[row - 1, column + 1] + GAP:
            row, column = row - 1, column + 1
        else:
            column -= 1
    return int(scores.max()), pairs[::-1]


def match_template(
    template: CompiledTemplate, text: np.ndarray, low: int, high: int
) -> Match | None:
    """Return the best match in the band, or None if nothing aligns or a required phrase is missing or interrupted."""
    if not all(
        template.words[position] in text
        for phrase in template.required
        for position in phrase
    ):
        return None
    score, pairs = align_in_band(template.words, text, low, high)
    shifts = {template_pos: text_pos - template_pos for template_pos, text_pos in pairs}
    shifts_per_phrase = (set(map(shifts.get, phrase)) for phrase in template.required)
    if not pairs or any(
        len(phrase_shifts) > 1 or None in phrase_shifts
        for phrase_shifts in shifts_per_phrase
    ):
        return None
    return Match(
        score,
        len(pairs) / len(template.words),
        template.license,
        pairs[0][1],
        pairs[-1][1],
    )


def _find_matches(
    index: FingerprintIndex, min_coverage: float, words: Words
) -> list[Match]:
    """Return the matches in text order, keeping only the best one where several templates match the same span."""
    hashes, matches = words.hashes(), []
    for text_index, template, low, high in _find_candidates(
        index, hashes, words.offsets
    ):
        start = max(low, words.offsets[text_index])
        region = hashes[
            start : min(high + len(template.words), words.offsets[text_index + 1])
        ]
        if (
            match := match_template(template, region, low - start, high - start)
        ) and match.coverage >= min_coverage:
            matches.append(
                match._replace(
                    first_word=start + match.first_word,
                    last_word=start + match.last_word,
                )
            )
    is_covered = np.zeros(len(hashes), bool)
    best_matches = []
    for match in sorted(matches, reverse=True):
        if (span := is_covered[match.first_word : match.last_word + 1]).mean() < 0.5:
            span[:] = True
            best_matches.append(match)
    return sorted(best_matches, key=lambda match: match.first_word)


def scan_texts(
    index: FingerprintIndex, min_coverage: float, texts: TextBatch
) -> pa.Array:
    words = split_words(texts, ALPHANUMERIC_SPLIT_TABLE)
    continuation_offsets = np.flatnonzero(
        np.frombuffer(texts.data, np.uint8) >> 6 == 0b10
    )
    matches_per_text = [[] for _ in range(texts.count)]
    for match in _find_matches(index, min_coverage, words):
        text_index = find_segment_indices(words.offsets, match.first_word)
        byte_offsets = np.array(
            [
                texts.offsets[text_index],
                words.starts[match.first_word],
                words.ends[match.last_word],
            ]
        )
        text_start, start, end = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
        ).tolist()
        matches_per_text[text_index].append(
            (match.license, match.coverage, start - text_start, end - text_start)
        )
    return pa.array(matches_per_text, MATCHES_TYPE)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Return each row's ``doc_id``, its distinct ``licenses`` sorted by name, and its ``matches`` in text order.

    Each match has a ``license``, a ``coverage`` (the fraction of template words matched), and ``start`` and ``end``
    character offsets. Matching ignores case, punctuation and line breaks. Null or empty texts have no matches, and
    ids may be null or duplicated. When several templates match the same span, the highest score wins, with ties
    broken by higher coverage and then by the license name that sorts last.
    """
    get_index = broadcast_cached(documents.sparkSession, build_index(templates))
    result_type = from_arrow_type(MATCHES_TYPE).simpleString()
    matches = map_text_column(
        col("text"),
        lambda texts: scan_texts(get_index(), min_coverage, texts),
        result_type,
    )
    matches_df = documents.select("doc_id", matches.alias("matches"))
    return matches_df.selectExpr(
        "doc_id", "sort_array(array_distinct(matches.license)) AS licenses", "matches"
    )
