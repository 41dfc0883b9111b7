from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from mirante.llm import jobs
from mirante.llm.license_templates import (
    FULL_TEXT_TEMPLATES,
    GNU_HEADER,
    MIT,
    NOTICE_TEMPLATES,
    TEMPLATES,
    Template,
)
from mirante.llm.licenses import (
    align_in_band,
    build_index,
    match_template,
    scan_texts,
    scan_licenses,
    winnow,
)
from mirante.llm.texts import ALPHANUMERIC_SPLIT_TABLE, split_words, to_text_batch
from tests.llm.corpus import documents, edited, generate_text, read_sample_texts

INDEX = build_index(TEMPLATES)
TOKEN_LISTS = st.lists(st.integers(0, 3), min_size=1, max_size=12)


def plain(template: str) -> str:
    return " ".join(template.replace("[", "").replace("]", "").split())


def matches(text: str) -> list[dict]:
    return scan_texts(
        INDEX, 0.5, to_text_batch(["ñ before", text, "after"])
    ).to_pylist()[1]


def reference_best_score(template: list, text: list, low: int, high: int) -> int:
    scores = Counter()
    for i, word in enumerate(template):
        for j in range(max(i + low, 0), min(i + high + 1, len(text))):
            diagonal_score = scores[i - 1, j - 1] + (2 if word == text[j] else -1)
            scores[i, j] = max(
                0, diagonal_score, scores[i - 1, j] - 1, scores[i, j - 1] - 1
            )
    return max(scores.values(), default=0)


@given(TOKEN_LISTS, TOKEN_LISTS, st.integers(-12, 5), st.integers(0, 24))
def test_banded_alignment_matches_reference(template, text, low, width):
    score, pairs = align_in_band(np.array(template), np.array(text), low, low + width)
    assert (
        score
        == reference_best_score(template, text, low, low + width)
        <= 2 * len(pairs)
    )
    assert all(template[i] == text[j] and low <= j - i <= low + width for i, j in pairs)


@given(TOKEN_LISTS, st.integers(1, 5))
def test_winnowing_selects_minimum_of_every_window(hashes, window):
    selected = winnow(np.array(hashes), window).tolist()
    for start in range(max(len(hashes) - window + 1, 1)):
        assert min(
            hashes[pos] for pos in selected if start <= pos < start + window
        ) == min(hashes[start:][:window])


def test_each_template_matches_only_its_own_license():
    for license, template in TEMPLATES:
        text = f"Él dijo 🙂: {plain(template).upper()} Y más."
        (match,) = matches(text)
        assert (match["license"], match["coverage"]) == (license, 1)
        assert text[match["start"] : match["end"]] == plain(template).upper().rstrip(
            "./!>)"
        )


@pytest.mark.parametrize(
    ("text", "licenses"),
    [
        (plain(GNU_HEADER.format(name="Library General", version=2)), ["LGPL-2.0"]),
        (plain(GNU_HEADER.format(name="Unknown General", version=2)), []),
        (
            "Licensed under a Creative Commons Attribution-Share Alike 3.0 license.",
            ["CC-BY-SA-3.0"],
        ),
        (
            "// SPDX-License-Identifier: MIT\n# SPDX-License-Identifier: LGPL-2.1-or-later",
            ["MIT", "LGPL-2.1"],
        ),
    ],
)
def test_distinguishes_license_names_that_differ_by_one_word(text, licenses):
    assert [match["license"] for match in matches(text)] == licenses


def test_edited_full_text_matches_once_and_ignores_embedded_notices():
    for license, text in FULL_TEXT_TEMPLATES:
        (match,) = matches(edited(Random(1), plain(text), 30))
        assert match["license"] == license and 0.97 < match["coverage"] < 1


def test_ties_resolve_to_last_license_name_in_sort_order():
    index = build_index([Template(name, "the very same words") for name in "BCA"])
    assert (
        scan_texts(index, 0.5, to_text_batch(["The very same words."]))[0][0][
            "license"
        ].as_py()
        == "C"
    )


def test_fingerprint_recall_is_at_least_90_percent_of_exhaustive_alignment():
    rng = Random(2)
    templates = build_index(NOTICE_TEMPLATES).wordings
    hits = []
    for _, notice in NOTICE_TEMPLATES * 3:
        text = f"{generate_text(rng, 9)} {edited(rng, plain(notice), 1 + len(notice) // 80)} {generate_text(rng, 9)}"
        words = split_words(to_text_batch([text]), ALPHANUMERIC_SPLIT_TABLE).hashes()
        candidates = (
            match_template(template, words, -len(template.words), len(words))
            for template in templates
        )
        if best := max(
            (match for match in candidates if match and match.coverage >= 0.5),
            default=None,
        ):
            hits.append(best.license in [match["license"] for match in matches(text)])
    assert len(hits) > 80 and np.mean(hits) >= 0.9, np.mean(hits)


def test_coverage_of_edited_and_partial_texts():
    (edited_match,) = matches(edited(Random(5), plain(MIT), 15))
    assert edited_match["license"] == "MIT" and 0.88 < edited_match["coverage"] < 1
    (truncated_match,) = matches(" ".join(plain(MIT).split()[:100]))
    assert truncated_match["coverage"] == pytest.approx(0.62, abs=0.02)
    assert matches(" ".join(plain(MIT).split()[:30])) == []
    assert matches("Released under the Other License. Some rights reserved.") == []


def test_repeated_phrase_causes_no_false_positives_or_negatives():
    phrase = "in connection with the software or the use " * 20_000
    assert [
        match["license"] for match in matches(f"{phrase}{plain(MIT)} {phrase}")
    ] == ["MIT"]


def test_handles_edge_case_rows(spark):
    notice = "All rights reserved."
    rows = [
        (1, None),
        (2, ""),
        (None, notice),
        (3, f"{notice} " * 3),
        (4, "All rights"),
        (4, "reserved"),
    ]
    rows += [
        (
            5,
            f"{generate_text(Random(1), 200_000)} Licensed under CC BY-SA 4.0. {notice}",
        )
    ]
    actual = scan_licenses(documents(spark, rows)).collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [len(row.matches) for row in actual] == [0, 0, 1, 3, 0, 0, 2]
    assert actual[-1].licenses == ["CC-BY-SA-4.0", "LicenseRef-All-Rights-Reserved"]
    assert scan_licenses(documents(spark, [])).collect() == []


def test_job_detects_notices_in_sample_documents(spark, data_dir):
    notices = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public",
    }
    notices |= {
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "MIT License",
    }
    expected = {
        doc_id: [license for license, notice in notices.items() if notice in text]
        for doc_id, text in read_sample_texts(data_dir).items()
    }
    assert {
        row.doc_id: row.licenses
        for row in jobs.document_licenses(spark, data_dir).collect()
    } == expected
