"""Test token counting and packing against whole-text encoding by the tokenizer libraries."""

import json
import subprocess
import sys
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from mirante.llm import jobs, pretokens, token_counts
from mirante.llm.packing import (
    assemble_sequences,
    best_fit_pack,
    plan_slots,
    tokenize_into_pieces,
)
from mirante.llm.pretokens import CachingEncoder
from mirante.llm.texts import broadcast_cached, to_text_batch
from mirante.llm.token_counts import (
    LengthTable,
    _keys,
    count_tokens,
    build_length_table,
)
from mirante.llm.vocabularies import Vocabulary, resolve_tokenizer_path
from tests.llm.corpus import documents, generate_text, read_sample_texts

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0   　​́aesZİΣ1٣'.!<|*\x00🙂ﬁ",
    "'s",
    "'ll",
    "  ",
    "word",
]
EDGE_CASE_FRAGMENTS += ["<|endoftext|>", "<|startoftext|>"]
ROWS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (4, "It's <|endoftext|> ÉTÉ 2024!"),
    (4, "again"),
    (None, "no id"),
]
ROWS += [
    (5, generate_text(Random(1), 20_000)),
    (6, "x" * 3000),
    (7, "twice"),
    (7, "twice"),
]

get_encoder = cache(lambda name: CachingEncoder(resolve_tokenizer_path(name)))


@cache
def library(name: str):
    if name.endswith(".model"):
        return SentencePieceProcessor(
            model_file=str(resolve_tokenizer_path(name))
        ).encode
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=20
    ).map("".join)
)
def test_pretoken_encoding_matches_whole_text_encoding(name, text):
    encoder = get_encoder(name)
    assert encoder.may_cut == name.endswith(".json")
    ids = b"".join(
        encoder.ids(encoder.pretokens(to_text_batch([text]))[0].to_arrow()).to_pylist()
    )
    assert np.frombuffer(ids, "<u4").tolist() == library(name)(text)


def test_rank_based_encoding_is_used_only_when_ids_match(tmp_path):
    assert [get_encoder(name).vocabulary.by_rank for name in TOKENIZER_FILES] == [
        False,
        True,
        False,
    ]
    config = json.loads(resolve_tokenizer_path(TOKENIZER_FILES[1]).read_bytes())
    config["model"]["merges"].reverse()
    (tmp_path / "reordered.json").write_text(json.dumps(config))
    assert not Vocabulary(tmp_path / "reordered.json").by_rank


def test_jobs_module_imports_without_tokenizer_libraries():
    block_imports = "import sys; sys.modules.update(dict.fromkeys(['sentencepiece', 'tiktoken', 'tokenizers']))"
    subprocess.check_call(
        [sys.executable, "-c", f"{block_imports}; import mirante.llm.jobs"],
        cwd=Path(__file__).parents[2],
    )


def test_full_cache_retains_oldest_entries(monkeypatch):
    monkeypatch.setattr(pretokens, "CACHE_BYTES", 1000)
    encoder = CachingEncoder(resolve_tokenizer_path(TOKENIZER_FILES[0]))
    for i in range(100):
        encoder.ids(to_text_batch([f"word{i}"]).to_arrow())
    assert len(encoder.cache) < 10 and b"word0" in encoder.cache


@given(
    st.dictionaries(
        st.integers(-40, 40).map(lambda key: 64 * key + 1), st.integers(0, 255)
    )
)
def test_length_table_handles_slot_collisions(lengths):
    table = LengthTable.of(
        np.array(list(lengths), np.int64), np.array(list(lengths.values()), np.int64)
    )
    lookup_keys = 64 * np.arange(-50, 50) + 1
    assert table.find(lookup_keys).tolist() == [
        lengths.get(key, -1) for key in lookup_keys.tolist()
    ]


@pytest.mark.parametrize(
    ("name", "entries"),
    [(TOKENIZER_FILES[0], 500), (TOKENIZER_FILES[1], 0), (TOKENIZER_FILES[2], 500)],
)
def test_counts_tokens_in_edge_case_rows_without_shuffle(spark, name, entries):
    spark.sparkContext.setJobGroup(group := f"counting with {name}", "")
    counts_df = count_tokens(
        documents(spark, ROWS), resolve_tokenizer_path(name), entries
    )
    expected = [
        (doc_id, len((text or "").encode()), len(library(name)(text or "")))
        for doc_id, text in ROWS
    ]
    assert Counter(map(tuple, counts_df.collect())) == Counter(expected)
    tracker = spark.sparkContext.statusTracker()
    assert [
        len(tracker.getJobInfo(job).stageIds)
        for job in tracker.getJobIdsForGroup(group)
    ] == [1, 1]


def test_small_sample_limits_table_size_without_affecting_counts(spark, monkeypatch):
    for name, value in {
        "SAMPLE_BYTES": 1,
        "COUNT_BYTES": 1,
        "SAMPLE_PARTITIONS": 3,
        "REPORTED_ENTRIES": 12,
    }.items():
        monkeypatch.setattr(token_counts, name, value)
    texts = {doc_id: generate_text(Random(doc_id), 50) for doc_id in range(60)}
    corpus_df = documents(spark, texts).repartition(8)
    path = resolve_tokenizer_path(TOKENIZER_FILES[0])
    assert (
        0
        < np.count_nonzero(
            build_length_table(
                corpus_df, broadcast_cached(spark, CachingEncoder(path)), 500
            ).keys
        )
        <= 12
    )
    counts_df = count_tokens(corpus_df, path).select("doc_id", "n_tokens")
    assert dict(counts_df.collect()) == {
        doc_id: len(library(TOKENIZER_FILES[0])(text)) for doc_id, text in texts.items()
    }
    assert count_tokens(documents(spark, []), path).isEmpty()


def test_length_table_contains_most_frequent_pretokens_across_partitions(spark):
    texts = [" red" * 9, " green" * 8, " blue" * 3 + " pink" * 4]
    rows = [(text + " all" * 2,) for text in texts]
    corpus_df = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 8), "text string"
    )
    table = build_length_table(
        corpus_df,
        broadcast_cached(
            spark, CachingEncoder(resolve_tokenizer_path(TOKENIZER_FILES[0]))
        ),
        3,
    )
    frequent = [" red", " green", " all"]
    actual = table.find(_keys(to_text_batch([*frequent, " pink", " blue"])))
    assert actual.tolist() == [
        *(len(library(TOKENIZER_FILES[0])(word)) for word in frequent),
        -1,
        -1,
    ]


def test_token_count_job_on_sample_table(spark, data_dir):
    expected = {
        doc_id: len(library(TOKENIZER_FILES[0])(text))
        for doc_id, text in read_sample_texts(data_dir).items()
    }
    actual = jobs.document_token_counts(spark, data_dir).collect()
    assert {row.doc_id: (row.n_tokens, row.over_limit) for row in actual} == {
        doc_id: (count, count > 2048) for doc_id, count in expected.items()
    }


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[int]:
    """Pack pieces one at a time with best-fit decreasing and return the sorted sequence lengths."""
    seq_lengths = []
    for length in sorted(lengths, reverse=True):
        best_fit = max(
            (used for used in seq_lengths if used + length <= capacity), default=0
        )
        seq_lengths = [*seq_lengths, length] if not best_fit else seq_lengths
        if best_fit:
            seq_lengths[seq_lengths.index(best_fit)] += length
    return sorted(seq_lengths)


@given(st.dictionaries(st.integers(1, 20), st.integers(1, 30)))
def test_histogram_plan_matches_best_fit_decreasing(histogram):
    seq_lengths = Counter()
    for slots in plan_slots(histogram, 20):
        for sequence_id in range(
            slots.first_sequence,
            slots.first_sequence + slots.count // slots.per_sequence,
        ):
            assert seq_lengths[sequence_id] == slots.first_offset
            seq_lengths[sequence_id] += slots.per_sequence * slots.length
    assert sorted(seq_lengths) == list(range(len(seq_lengths)))
    assert sorted(seq_lengths.values()) == best_fit_decreasing(
        list(Counter(histogram).elements()), 20
    )


def test_edge_case_rows_round_trip_through_packing(spark):
    packed_df = best_fit_pack(
        tokenize_into_pieces(
            documents(spark, ROWS), resolve_tokenizer_path(TOKENIZER_FILES[1]), 64, 2
        ),
        64,
    )
    assembled = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in assembled
    }
    assert max(map(len, sequences.values())) == 64
    actual = Counter(
        (
            row.doc_id,
            row.start,
            *sequences[row.sequence_id][row.offset : row.offset + row.length],
        )
        for row in packed_df.collect()
    )
    expected = Counter()
    for doc_id, text in ROWS:
        ids = [*library(TOKENIZER_FILES[1])(text or ""), 2]
        expected.update(
            (doc_id, max(end - 64, 0), *ids[max(end - 64, 0) : end])
            for end in range(len(ids), 0, -64)
        )
    assert actual == expected


def test_handles_empty_input_and_rejects_invalid_piece_lengths(spark):
    empty_df = documents(spark, [])
    assert (
        count_tokens(empty_df, resolve_tokenizer_path(TOKENIZER_FILES[0])).collect()
        == []
    )
    assert (
        best_fit_pack(
            tokenize_into_pieces(
                empty_df, resolve_tokenizer_path(TOKENIZER_FILES[1]), 8, 2
            ),
            8,
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="2 pieces"):
        best_fit_pack(spark.range(10).toDF("length"), 8)


def test_packing_job_on_sample_table(spark, data_dir):
    ids = {
        doc_id: [*library(TOKENIZER_FILES[1])(text), 2]
        for doc_id, text in read_sample_texts(data_dir).items()
    }
    pieces = jobs.packed_pieces(spark, data_dir).collect()
    seq_lengths = Counter()
    piece_lengths = defaultdict(list)
    for row in sorted(pieces, key=lambda row: row.offset):
        assert row.offset == seq_lengths[row.sequence_id]
        seq_lengths[row.sequence_id] += row.length
    for row in sorted(pieces, key=lambda row: row.piece):
        assert (row.piece, row.start) == (
            len(piece_lengths[row.doc_id]),
            sum(piece_lengths[row.doc_id]),
        )
        assert row.piece == 0 or row.length == 1024
        assert row.ids_crc32 == zlib.crc32(
            np.array(ids[row.doc_id][row.start : row.start + row.length], "<u4")
        )
        piece_lengths[row.doc_id].append(row.length)
    assert {doc_id: sum(lengths) for doc_id, lengths in piece_lengths.items()} == {
        doc_id: len(token_ids) for doc_id, token_ids in ids.items()
    }
    assert sorted(seq_lengths.values()) == best_fit_decreasing(
        [row.length for row in pieces], 1024
    )
