"""Splits texts into pre-tokens that a tokenizer encodes independently, and caches their encodings.

A corpus reuses a small set of words, so cache lookups are many times faster than encoding whole texts.
"""

from itertools import batched, chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa

from mirante.llm.texts import TextBatch, to_text_batch
from mirante.llm.vocabularies import Vocabulary

# Per-worker cache size limit, and Python's memory overhead per cache entry.
CACHE_BYTES = 32 * 2**20
CACHE_ENTRY_BYTES = 120

# Number of pre-tokens encoded per tokenizer call.
PRETOKENS_PER_CALL = 256

_SPACE, _ALPHANUMERIC, _STOP = 1, 2, 4
_BYTE_CLASSES = bytes(
    _SPACE * (code in b" \t\n\r")
    + _ALPHANUMERIC * bytes([code]).isalnum()
    + _STOP * (code in b'.,;:!?")#$%&*')
    for code in range(256)
)

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)

# Covers every kind of boundary that ``cut`` produces, to check whether a tokenizer is compatible with the splitting.
_PROBE_TEXT = 'One two,  three.\n\nIt\'s 42% (or 4.2)!\tÉté   ΟΔΟΣ: a\r\nb; "c"? #1 d&e* f$ g#  \n '


def cut(texts: TextBatch) -> np.ndarray:
    """Return pre-token boundaries: text boundaries, the start of each whitespace run, and punctuation after a word."""
    codes = np.frombuffer(texts.data, np.uint8)
    byte_classes = np.frombuffer(texts.data.translate(_BYTE_CLASSES), np.uint8)
    is_boundary = np.zeros(len(codes) + 1, bool)
    is_boundary[1:-1] = (byte_classes[1:] == _SPACE) & (codes[:-1] > ord(" ")) | (
        byte_classes[1:] == _STOP
    ) & (byte_classes[:-1] == _ALPHANUMERIC)
    after_multibyte = np.flatnonzero(is_boundary[1:] & (codes > 127)) + 1
    is_boundary[
        after_multibyte[np.isin(codes[after_multibyte - 2], _UNICODE_SPACE_BYTES)]
    ] = False
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def _size(entries: dict[bytes, bytes]) -> int:
    return (
        sum(map(len, entries))
        + sum(map(len, entries.values()))
        + CACHE_ENTRY_BYTES * len(entries)
    )


class CachingEncoder:
    """A tokenizer loaded from a file, with a cache of pre-token encodings.

    If the tokenizer's output depends on context across pre-token boundaries, each text is treated as one pre-token.
    """

    def __init__(self, path: str | Path) -> None:
        self.vocabulary = Vocabulary(path)
        self.cache = {}
        self.cache_bytes = 0
        probe = to_text_batch([_PROBE_TEXT])
        split_ids = np.concatenate(
            [
                self.vocabulary.ids(pretoken)
                for pretoken in TextBatch(probe.data, cut(probe)).to_list()
            ]
        )
        self.may_cut = np.array_equal(split_ids, self.vocabulary.ids(probe.data))

    def _encode(self, pretokens: tuple[bytes, ...]) -> list[bytes]:
        """Encode pre-tokens, batching them into one call if there is a separator that none of them contains.

        Batching is preferred because tokenizer calls are expensive.
        """
        if self.may_cut and self.vocabulary.separator:
            separator, separator_id = self.vocabulary.separator
            ids = self.vocabulary.ids(separator.join([*pretokens, b""]))
            if len(ends := np.flatnonzero(ids == separator_id)) == len(pretokens):
                return TextBatch(
                    np.delete(ids, ends).tobytes(),
                    4 * np.append(0, ends - np.arange(len(ends))),
                ).to_list()
        return [self.vocabulary.ids(pretoken).tobytes() for pretoken in pretokens]

    def pretokens(self, texts: TextBatch) -> tuple[TextBatch, np.ndarray]:
        """Return the pre-tokens of all texts, and each text's offset into them."""
        boundaries = cut(texts) if self.may_cut else np.unique(texts.offsets)
        return TextBatch(texts.data, boundaries), np.searchsorted(
            boundaries, texts.offsets
        )

    def ids(self, pretokens: pa.Array) -> pa.DictionaryArray:
        """Return each pre-token's token ids as little-endian 32-bit integers, encoding only cache misses."""
        if self.cache_bytes > CACHE_BYTES:
            # Evict the newer half: frequent pre-tokens are seen early, so the older entries are more valuable.
            self.cache = dict(islice(self.cache.items(), len(self.cache) // 2))
            self.cache_bytes = _size(self.cache)
        dictionary_array = pretokens.dictionary_encode()
        distinct = dictionary_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        cached_ids = list(map(self.cache.get, distinct))
        misses = [
            pretoken for pretoken, ids in zip(distinct, cached_ids) if ids is None
        ]
        new_entries = dict(
            zip(
                misses,
                chain.from_iterable(
                    map(self._encode, batched(misses, PRETOKENS_PER_CALL))
                ),
            )
        )
        self.cache.update(new_entries)
        self.cache_bytes += _size(new_entries)
        encodings = pa.array(
            map(new_entries.get, distinct, cached_ids), pa.large_binary()
        )
        return pa.DictionaryArray.from_arrays(dictionary_array.indices, encodings)
