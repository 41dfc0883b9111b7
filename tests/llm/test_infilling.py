import re
from collections import Counter
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from mirante.llm import sql
from mirante.llm.infilling import (
    SentinelTokens,
    MultibyteIndex,
    fill_in_middle,
    restored,
)
from mirante.llm.jobs import infilling_samples
from tests.builders import to_row_multiset
from tests.llm.compare import assert_matches_sql
from tests.llm.corpus import documents

UNIT_PATTERNS = {
    "token": "[A-Za-z]+|[^A-Za-z]",
    "line": "[^\n]*\n|[^\n]+",
    "char": "(?s).",
}


def reference_infill(
    doc_id,
    text,
    unit="token",
    percent=90,
    spm_percent=20,
    seed=1,
    markers=SentinelTokens(),
) -> tuple:
    text, digest = (
        text or "",
        sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest(),
    )
    units = re.findall(UNIT_PATTERNS[unit], text)
    hash_values = [int(digest[offset : offset + 8], 16) for offset in (0, 8, 16, 24)]
    if (
        not text
        or any(marker in text for marker in vars(markers).values())
        or hash_values[2] % 100 >= percent
    ):
        return doc_id, len(units), "plain", None, None, text
    middle_start, middle_end = sorted(
        value % (len(units) + 1) for value in hash_values[:2]
    )
    prefix, middle, suffix = map(
        "".join,
        (units[:middle_start], units[middle_start:middle_end], units[middle_end:]),
    )
    fim_format = "spm" if hash_values[3] % 100 < spm_percent else "psm"
    context_parts = [markers.prefix + prefix, markers.suffix + suffix]
    output = (
        "".join(reversed(context_parts) if fim_format == "spm" else context_parts)
        + markers.middle
        + middle
    )
    return doc_id, len(units), fim_format, len(prefix), len(middle), output


def assert_matches_reference(spark, rows, **options):
    samples_df = fill_in_middle(documents(spark, rows), **options)
    restored_text = restored(
        col("output"), col("form"), options.get("markers", SentinelTokens())
    )
    assert to_row_multiset(samples_df.withColumn("original", restored_text)) == Counter(
        (*reference_infill(doc_id, text, **options), text or "")
        for doc_id, text in rows
    )


def generate_mixed_texts(seed: int) -> list[tuple]:
    rng = Random(seed)
    fragments = [
        "word",
        "A",
        " ",
        "\n",
        "\r\n",
        "é",
        "é",
        "語",
        "😀",
        "\0",
        "7",
        "<",
        "<S",
        "P>",
        "M>",
        "[",
        "`",
    ]
    return [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(0, 30))))
        for doc_id in range(-20, 600)
    ]


@given(st.text())
def test_index_round_trips_offsets_and_stores_only_multibyte_characters(text):
    index = MultibyteIndex.of(text.encode())
    char_offsets = np.arange(len(text) + 1)
    byte_offsets = np.array([len(text[:offset].encode()) for offset in char_offsets])
    assert np.array_equal(
        index.to_bytes(char_offsets), byte_offsets
    ) and np.array_equal(index.to_chars(byte_offsets), char_offsets)
    assert len(index.byte_starts) == sum(not char.isascii() for char in text)


def test_job_matches_reference_sql_in_single_pass_without_shuffle(spark, data_dir):
    samples_df = infilling_samples(spark, data_dir)
    assert_matches_sql(samples_df, sql.INFILLING_SAMPLES, data_dir)
    plan = samples_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("cut(") == 1


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
def test_splits_match_unicode_reference_and_are_reversible(spark, unit):
    assert_matches_reference(spark, generate_mixed_texts(1), unit=unit)


def test_supports_custom_rates_seed_and_sentinel_tokens(spark):
    assert_matches_reference(
        spark,
        generate_mixed_texts(2),
        percent=50,
        spm_percent=50,
        seed=9,
        markers=SentinelTokens("⟦pre⟧", "<|suffix|>", "§"),
    )


def test_handles_edge_case_rows(spark):
    long_texts = [(2, "Olá, 世界! 😀 " * 300_000), (3, "a" * 3_000_000)]
    short_texts = [
        (4, None),
        (5, ""),
        (6, "a <M> b"),
        (7, "é"),
        (7, "é"),
        (7, "other"),
        (None, "none"),
        (2**62, "big"),
    ]
    assert_matches_reference(spark, long_texts + short_texts)
    assert_matches_reference(spark, [(1, None)])
    assert_matches_reference(spark, [])


def test_replaces_invalid_utf8_bytes(spark):
    # The text is deliberately invalid UTF-8.
    malformed_df = spark.sql(
        "SELECT 1L AS doc_id, CAST(X'80618062E2' AS string) AS text"
    )
    assert to_row_multiset(fill_in_middle(malformed_df)) == Counter(
        [reference_infill(1, "�a�b�")]
    )


@pytest.mark.parametrize(
    "markers",
    [("<P>", "<P>", "<M>"), ("ab", "bc", "x"), ("aa", "b", "c"), ("", "b", "c")],
)
def test_rejects_ambiguous_sentinel_tokens(markers):
    with pytest.raises(ValueError, match="told apart"):
        SentinelTokens(*markers)
