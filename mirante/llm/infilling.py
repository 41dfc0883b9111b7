"""Fill-in-the-middle (FIM): split a text in three and move the middle to the end, to train a model for infilling.

Split points fall on code point boundaries, but texts are stored as UTF-8. A sparse index of multibyte characters
converts between code point and byte offsets, so no text is decoded and Spark slices the bytes at the returned offsets.
There is no shuffle, and all random choices derive from a hash of the ID, so task retries produce identical rows.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import product
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    concat_ws,
    lit,
    sha2,
    substr,
    substring_index,
    when,
)

from mirante.llm.arrays import to_struct_array, counts_to_offsets
from mirante.llm.texts import TextBatch, iter_text_slices
from mirante.operators.tasks import register_pickle_by_value

# Segment order for each FIM format. A third format, "plain", leaves the text unchanged.
FIM_FORMATS = {
    "psm": ("prefix", "suffix", "middle"),
    "spm": ("suffix", "prefix", "middle"),
}

_SPLITS_SCHEMA = "n bigint, prefix_chars bigint, middle_chars bigint, prefix_bytes bigint, middle_bytes bigint"
_IS_LETTER_TABLE = bytes(bytes([code]).isalpha() for code in range(256))


@dataclass(frozen=True)
class SentinelTokens:
    """The sentinel token inserted before each segment.

    Tokens must not overlap; otherwise the end of a segment and the next token could combine into a spurious token.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        for (i, token), (j, other) in product(enumerate(astuple(self)), repeat=2):
            overlaps = any(
                token.endswith(other[:length]) for length in range(1, len(other))
            )
            if overlaps or i != j and token in other:
                raise ValueError(
                    f"The markers {token!r} and {other!r} cannot be told apart."
                )


class MultibyteIndex(NamedTuple):
    """Start offsets of the multibyte characters in a UTF-8 buffer, in both bytes and code points.

    ``excess[i]`` is the total number of continuation bytes in the first ``i`` multibyte characters. The text between
    consecutive entries is ASCII, so byte and code point offsets differ by a constant there. A pure ASCII buffer has
    no entries.
    """

    byte_starts: np.ndarray
    char_starts: np.ndarray
    excess: np.ndarray

    @classmethod
    def of(cls, data: bytes) -> "MultibyteIndex":
        byte_values = np.frombuffer(data, np.uint8)
        starts = np.flatnonzero(byte_values >= 0xC0)
        excess = counts_to_offsets(
            1 + (byte_values[starts] >= 0xE0) + (byte_values[starts] >= 0xF0)
        )
        return cls(starts, starts - excess[:-1], excess)

    def to_bytes(self, char_offsets: np.ndarray) -> np.ndarray:
        return (
            char_offsets + self.excess[np.searchsorted(self.char_starts, char_offsets)]
        )

    def to_chars(self, byte_offsets: np.ndarray) -> np.ndarray:
        return (
            byte_offsets - self.excess[np.searchsorted(self.byte_starts, byte_offsets)]
        )


def _token_start_mask(data: bytes) -> np.ndarray:
    byte_values = np.frombuffer(data, np.uint8)
    is_letter = np.frombuffer(data.translate(_IS_LETTER_TABLE), bool)
    return (byte_values[1:] & 0xC0 != 0x80) & ~(is_letter[1:] & is_letter[:-1])


def _line_start_mask(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8)[:-1] == ord("\n")


# Each function returns a mask of the bytes that start a unit, excluding the first byte. Code points need no scan.
_UNIT_BOUNDARY_FUNCS = {
    "token": _token_start_mask,
    "line": _line_start_mask,
    "char": None,
}


def find_split_points(
    texts: TextBatch, random_values: np.ndarray, unit: str
) -> pa.StructArray:
    """Return each text's unit count ``n`` and its prefix and middle sizes, given two rows of ``random_values``."""
    index = MultibyteIndex.of(texts.data)
    unit_offsets = char_offsets = index.to_chars(texts.offsets)
    if boundary_func := _UNIT_BOUNDARY_FUNCS[unit]:
        is_unit_start = np.zeros(len(texts.data) + 1, bool)
        is_unit_start[1:-1] = boundary_func(texts.data)
        is_unit_start[texts.offsets] = True
        unit_starts = np.flatnonzero(is_unit_start)
        unit_offsets = np.searchsorted(unit_starts, texts.offsets)
    counts = np.diff(unit_offsets)
    unit_splits = unit_offsets[:-1] + np.sort(random_values % (counts + 1), axis=0)
    char_splits = (
        index.to_chars(unit_starts[unit_splits]) if boundary_func else unit_splits
    )
    prefix_chars, middle_chars = np.diff([char_offsets[:-1], *char_splits], axis=0)
    prefix_bytes, middle_bytes = np.diff(
        [texts.offsets[:-1], *index.to_bytes(char_splits)], axis=0
    )
    sizes = {"prefix_chars": prefix_chars, "middle_chars": middle_chars}
    return to_struct_array(
        n=counts, **sizes, prefix_bytes=prefix_bytes, middle_bytes=middle_bytes
    )


def _split_points_column(
    text: Column, split_rand_1: Column, split_rand_2: Column, unit: str
) -> Column:
    def compute_splits(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for text_array, *random_arrays in batches:
            random_values = np.stack(random_arrays)
            yield pa.concat_arrays(
                [
                    find_split_points(texts, random_values[:, rows], unit)
                    for rows, texts in iter_text_slices(text_array)
                ]
            )

    register_pickle_by_value(__package__)
    return arrow_udf(compute_splits, _SPLITS_SCHEMA)(text, split_rand_1, split_rand_2)


def _format_fim_output(markers: SentinelTokens) -> Column:
    data = col("text").cast("binary")
    suffix_start = F.expr("cuts.prefix_bytes + cuts.middle_bytes + 1")
    segments = {
        "prefix": substr(data, lit(1), "cuts.prefix_bytes"),
        "middle": substr(data, F.expr("cuts.prefix_bytes + 1"), "cuts.middle_bytes"),
        "suffix": substr(data, suffix_start),
    }
    output = when(col("form") == "plain", col("text"))
    for fim_format, order in FIM_FORMATS.items():
        exprs = (
            expr
            for name in order
            for expr in (lit(getattr(markers, name)), segments[name].cast("string"))
        )
        output = output.when(col("form") == fim_format, concat(*exprs))
    return output


def fill_in_middle(
    documents: DataFrame,
    unit: Literal["token", "line", "char"] = "token",
    percent: int = 90,
    spm_percent: int = 20,
    seed: int = 1,
    markers: SentinelTokens = SentinelTokens(),
) -> DataFrame:
    """Apply FIM to each row, returning ``doc_id``, ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``n`` is the number of units. A token is a run of ASCII letters or any other single code point; a line includes its
    line feed. Four 32-bit random values are derived from the SHA-256 of ``seed:doc_id``. The first two pick the split
    points among the ``n + 1`` unit boundaries, the third samples ``percent`` percent of texts for transformation, and
    the fourth assigns ``spm_percent`` percent of those to the suffix-first (SPM) format.

    Texts that are null, empty or contain a sentinel token use the plain format, whose segment sizes are null. There
    is no limit on text length, and invalid UTF-8 bytes are replaced with U+FFFD. Rows with the same ID get the same
    random values, and a null ID is hashed as an empty string.
    """
    if unit not in _UNIT_BOUNDARY_FUNCS:
        raise ValueError(f"unit must be one of {list(_UNIT_BOUNDARY_FUNCS)}.")
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    hashed = documents.select(
        "doc_id",
        F.expr("make_valid_utf8(nvl(text, '')) AS text"),
        digest.alias("digest"),
    )
    split_rand_1, split_rand_2, fim_rand, spm_rand = (
        F.expr(f"bigint(conv(substr(digest, {start}, 8), 16, 10))")
        for start in (1, 9, 17, 25)
    )

    text = col("text")
    is_plain = (text == "") | (fim_rand % 100 >= percent)
    for marker in astuple(markers):
        is_plain |= text.contains(marker)
    fim_format = (
        when(is_plain, "plain")
        .when(spm_rand % 100 < spm_percent, "spm")
        .otherwise("psm")
    )
    with_splits = hashed.withColumns(
        {
            "cuts": _split_points_column(text, split_rand_1, split_rand_2, unit),
            "form": fim_format,
        }
    )
    sizes = (
        F.expr(f"if(form = 'plain', NULL, cuts.{name}) AS {name}")
        for name in ("prefix_chars", "middle_chars")
    )
    return with_splits.select(
        "doc_id", "cuts.n", "form", *sizes, _format_fim_output(markers).alias("output")
    )


def restored(
    output: Column, fim_format: Column, markers: SentinelTokens = SentinelTokens()
) -> Column:
    """Reconstruct the original text from the ``output`` and ``form`` columns returned by ``fill_in_middle``."""
    text = when(fim_format == "plain", output)
    for format_name, order in FIM_FORMATS.items():
        first, second, third = (getattr(markers, name) for name in order)
        extracted = (
            substring_index(substring_index(output, second, 1), first, -1),
            substring_index(substring_index(output, third, 1), second, -1),
            substring_index(output, third, -1),
        )
        segments = dict(zip(order, extracted))
        text = text.when(
            fim_format == format_name,
            concat(segments["prefix"], segments["middle"], segments["suffix"]),
        )
    return text
