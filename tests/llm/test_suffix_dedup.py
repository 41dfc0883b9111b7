import re
from hashlib import sha256
from itertools import chain
from os.path import commonprefix
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from mirante.llm import jobs, suffix_dedup, suffix_runs
from mirante.llm.suffix_dedup import remove_repeated_passages
from mirante.llm.suffix_runs import Suffix, front_code, merge_runs, read_run
from tests.llm.corpus import documents, edited, generate_text, read_sample_texts


def brute_force_dedup(texts: dict, length: int) -> dict:
    """Return the removed spans and remaining bytes for each document ID."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        text = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if (window := text[start : start + length]) in seen:
                removal_mask[start : start + length] = b"x" * length
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        results[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
    return results


def run_suffix_dedup(df, length: int) -> dict:
    rows = remove_repeated_passages(df, length).collect()
    return {row.doc_id: (list(map(tuple, row.spans)), bytes(row.kept)) for row in rows}


def generate_adversarial_corpus(length: int) -> dict:
    rng = Random(1)
    passage = generate_text(rng, 90)
    original = generate_text(rng, 300)
    letters = "".join(rng.choices("abcdefgh", k=3 * length))
    texts = [
        None,
        "",
        "short",
        "a" * length,
        "a" * (length + 1),
        "ab" * 400,
        "é" * 150,
        passage * 3,
    ]
    texts += [
        f"<{letters[: length - 1]}>",
        f"[{letters[: length - 1]}]",
        f"1{letters[-length:]}2",
        f"3{letters[-length:]}4",
    ]
    middle = letters[length : 2 * length]
    texts += [middle[: length // 2], middle[length // 2 :], middle]
    texts += [
        f"{generate_text(rng, 9)} {passage[rng.randrange(200) :]} {generate_text(rng, 9)}"
        for _ in range(25)
    ]
    texts += [edited(rng, original, rng.randint(0, 20)) for _ in range(15)]
    texts += ["".join(rng.choices("ab", [40, 1], k=600)) for _ in range(10)]
    texts += [
        f"{generate_text(rng, 8)} {passage[: length * 2 // 3]} {generate_text(rng, 8)}"
        for _ in range(200)
    ]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize("length", [100, 24])
def test_suffix_dedup_matches_brute_force(spark, length):
    rng = Random(2)
    texts = generate_adversarial_corpus(length) | {
        1000: (long_text := generate_text(rng, 40_000)),
        1001: edited(rng, long_text, 400),
    }
    assert run_suffix_dedup(
        documents(spark, texts).repartition(3), length
    ) == brute_force_dedup(texts, length)


def test_skewed_buckets_are_repartitioned(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "RUN_SUFFIXES", 50)
    merge_calls = []
    original_merge = suffix_dedup._merged_spans
    monkeypatch.setattr(
        suffix_dedup,
        "_merged_spans",
        lambda *args: merge_calls.append(1) or original_merge(*args),
    )
    rng = Random(3)
    shared_text = generate_text(rng, 3)[:14]
    texts = {
        n: f"{''.join(rng.choices('xy', k=7))}{shared_text}{''.join(rng.choices('xy', k=7))}"
        for n in range(400)
    }
    assert run_suffix_dedup(documents(spark, texts), 24) == brute_force_dedup(texts, 24)
    assert len(merge_calls) > 1


def test_runs_stay_long_when_buckets_far_outnumber_suffixes_per_task(
    spark, monkeypatch
):
    monkeypatch.setattr(suffix_dedup, "RUN_SUFFIXES", 40)
    monkeypatch.setattr(suffix_dedup, "FAN_OUT", 4)
    avg_run_lengths = []
    original_relay = suffix_dedup._relayed

    def record_run_lengths(*args):
        stages = original_relay(*args)
        avg_run_lengths.extend(
            runs_df.selectExpr("avg(suffixes)").first()[0] for runs_df in stages
        )
        return stages

    monkeypatch.setattr(suffix_dedup, "_relayed", record_run_lengths)
    texts = {
        1: (text := generate_text(Random(5), 12_000)),
        2: edited(Random(6), text, 200),
    }
    assert run_suffix_dedup(documents(spark, texts), 100) == brute_force_dedup(
        texts, 100
    )
    assert len(avg_run_lengths) == 3 and min(avg_run_lengths) > 9


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    text = generate_text(Random(4), 40)
    df = documents(spark, [(2, text), (2, text), (None, text), (5, text), (5, "")])
    assert run_suffix_dedup(df, 100) == brute_force_dedup({2: text, 5: text}, 100)
    assert run_suffix_dedup(documents(spark, []), 100) == {}


@given(
    st.lists(
        st.lists(st.text("ab", max_size=8).map(str.encode), max_size=8),
        min_size=1,
        max_size=7,
    )
)
def test_merge_sorts_without_recomparing_known_prefixes(strings):
    runs = [
        sorted(Suffix(text, b"before", run_id, 7) for text in run)
        for run_id, run in enumerate(strings)
    ]
    encoded_runs = [front_code(run) for run in runs]
    matched_bytes = []
    original_common_prefix = suffix_runs.common_prefix

    def common_prefix_spy(first, second, known):
        matched_bytes.append(original_common_prefix(first, second, known) - known)
        return matched_bytes[-1] + known

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_runs, "common_prefix", common_prefix_spy)
        merged = list(merge_runs([read_run(*run) for run in encoded_runs]))
    ordered = [suffix.ahead for _, suffix in merged]
    assert ordered == sorted(ordered) and sorted(
        suffix for _, suffix in merged
    ) == sorted(chain(*runs))
    assert [lcp for lcp, _ in merged] == [
        len(commonprefix(pair)) for pair in zip([b"", *ordered], ordered)
    ]
    input_lcp_total = sum(lcp for run in encoded_runs for lcp, _ in read_run(*run))
    assert sum(matched_bytes) == sum(lcp for lcp, _ in merged) - input_lcp_total


def test_job_matches_brute_force_on_sample_table(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = read_sample_texts(data_dir)
    expected = {
        doc_id: (
            len(texts[doc_id].encode()),
            sum(b - a for a, b in spans),
            len(spans),
            sha256(kept).hexdigest(),
        )
        for doc_id, (spans, kept) in brute_force_dedup(texts, 100).items()
    }
    assert {
        row.doc_id: row[1:5]
        for row in jobs.repeated_passages(spark, data_dir).collect()
    } == expected
