"""Loads tokenizer files and encodes with the fastest backend that gives identical ids. Backends are imported lazily."""

import json
import os
from collections.abc import Callable
from functools import cached_property, partial
from importlib import import_module
from pathlib import Path

import numpy as np

# The pre-tokenization regex used by byte-level tokenizers.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Rank-based merging is quadratic in word length, so longer texts fall back to the tokenizer's native library.
MAX_RANK_ENCODE_LENGTH = 2**14


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of ``name`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def _is_plain_token(added_token: dict) -> bool:
    """Return whether a special token is matched literally, regardless of the surrounding text."""
    return not any(
        added_token[option]
        for option in ("lstrip", "rstrip", "single_word", "normalized")
    )


def _is_rank_ordered_bpe(config: dict, tokenize: Callable[[str], list]) -> bool:
    """Return whether this is a plain byte-level BPE that always merges the pair forming the token with the lowest id.

    This holds if token ids follow the merge order and every merged token encodes to itself.
    """
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex"),
    ]
    unsupported_options += map(
        model.get, ["dropout", "continuing_subword_prefix", "end_of_word_suffix"]
    )
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        return False
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ids = [model["vocab"][token] for token in merged_tokens]
    all_round_trip = all(len(tokenize(token)) == 1 for token in merged_tokens)
    return (
        all_round_trip
        and ids == sorted(set(ids))
        and all(map(_is_plain_token, config["added_tokens"]))
    )


def _build_rank_encoder(config: dict) -> Callable[[str], list[int]]:
    """Build a ``tiktoken`` encoder from a byte-level vocabulary.

    Such a vocabulary maps printable non-space bytes to themselves and all other bytes to code points from 256 up.
    """
    remapped_bytes = [
        code for code in range(256) if not chr(code).isprintable() or code == ord(" ")
    ]
    byte_decoder = dict(enumerate(remapped_bytes, 256))
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    vocabulary = config["model"]["vocab"].items()
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in vocabulary
        if token not in special_tokens
    }
    options = {
        "pat_str": BYTE_LEVEL_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": special_tokens,
    }
    return partial(
        import_module("tiktoken").Encoding("byte-level", **options).encode,
        allowed_special="all",
    )


class Vocabulary:
    """A ``tokenizers`` (.json) or SentencePiece (.model) file, read on the driver.

    Encoding adds no special tokens and applies no padding or truncation. ``separator`` is the text and id of a
    special token that can delimit concatenated texts, or ``None`` if there is no such token.
    """

    def __init__(self, path: str | Path) -> None:
        self.definition = Path(path).read_bytes()
        self.is_json = Path(path).suffix == ".json"
        config = json.loads(self.definition) if self.is_json else {"added_tokens": []}
        plain_tokens = [
            (token["content"].encode(), token["id"])
            for token in config["added_tokens"]
            if _is_plain_token(token)
        ]
        self.separator = plain_tokens[0] if plain_tokens else None
        self.by_rank = self.is_json and _is_rank_ordered_bpe(
            config, self._load_json().model.tokenize
        )

    def _load_json(self):
        return import_module("tokenizers").Tokenizer.from_buffer(self.definition)

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in self.__dict__.items()
            if not name.startswith("_")
        }

    @cached_property
    def _own_library(self) -> Callable[[str], list[int]]:
        if not self.is_json:
            return (
                import_module("sentencepiece")
                .SentencePieceProcessor(model_proto=self.definition)
                .encode
            )
        # Disable tokenizer parallelism, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = self._load_json()
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return lambda text: tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )[0].ids

    @cached_property
    def _by_rank(self) -> Callable[[str], list[int]]:
        return _build_rank_encoder(json.loads(self.definition))

    def ids(self, text: bytes) -> np.ndarray:
        encode = (
            self._by_rank
            if self.by_rank and len(text) <= MAX_RANK_ENCODE_LENGTH
            else self._own_library
        )
        return np.array(encode(text.decode(errors="replace")), "<u4")
