"""Test revenue cell suppression against a brute-force search over suppression patterns."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest

from mirante.plans.revenue.disclosure import revenue_disclosure_control
from tests.builders import assert_rows, published, sheet_rows

CODES = [
    "5510801",
    "5510802",
    "5510803",
    "5510901",
    "5590601",
    "5590602",
    "5611201",
    "0111301",
    "x",
]


def build_subtotal_groups(nodes) -> list[list[str]]:
    """Return one ``[parent, *children]`` list of codes per subtotal."""
    children = defaultdict(list)
    for code in set(nodes) - {"total"}:
        children[
            (
                code[: {7: 5, 5: 3, 3: 2}[len(code)]]
                if code.isdecimal() and len(code) > 2
                else "total"
            )
        ].append(code)
    return [[parent, *codes] for parent, codes in children.items()]


def min_suppressed_count(taxpayers: dict[str, int], min_taxpayers: int) -> int:
    primary = {code for code in taxpayers if taxpayers[code] < min_taxpayers}
    groups = build_subtotal_groups(taxpayers)
    candidates = set(taxpayers) - primary - {"total"}
    patterns = (
        primary | set(secondary)
        for size in range(len(candidates) + 1)
        for secondary in combinations(candidates, size)
    )
    return next(
        len(suppressed)
        for suppressed in patterns
        if all(len(suppressed & set(group)) != 1 for group in groups)
    )


def is_derivable(code: str, suppressed: list[str], groups: list[list[str]]) -> bool:
    """Return whether a linear combination of the subtotal equations has this cell as its only unknown."""
    equations = [
        [(other == parent) - (other in children) for other in suppressed]
        for parent, *children in groups
    ]
    return np.linalg.matrix_rank(
        [*equations, [other == code for other in suppressed]]
    ) == np.linalg.matrix_rank(equations)


@pytest.mark.parametrize("least", [3, 6])
def test_suppression_is_minimal_and_no_suppressed_cell_is_derivable(
    spark, tables, as_if_large, least
):
    rng, rows = Random(least), []
    for workbook_id in range(150):
        codes = rng.sample(CODES, rng.randint(1, 6))
        lines = [
            [code, "Ramo", str(rng.randint(1, 99)), str(rng.choice([0, 1, 2, 3, 9, 9]))]
            for code in codes
        ]
        rows += sheet_rows(workbook_id, {"CNAE": [["202401"], *lines]})
    cells_by_workbook = defaultdict(dict)
    for cell in revenue_disclosure_control(
        spark, tables(revenue_sheet_rows=rows), least_taxpayers=least
    ).collect():
        cells_by_workbook[cell.workbook_id][cell.code] = cell

    assert len(cells_by_workbook) == 150
    for cells in cells_by_workbook.values():
        suppressed, groups = [
            code for code, cell in cells.items() if cell.hidden
        ], build_subtotal_groups(cells)
        assert all(cell.hidden for cell in cells.values() if cell.taxpayers < least)
        assert all((cell.revenue is None) == cell.hidden for cell in cells.values())
        assert cells["total"].hidden == (cells["total"].taxpayers < least)
        assert len(suppressed) == min_suppressed_count(
            {code: cell.taxpayers for code, cell in cells.items()}, least
        )
        assert not any(is_derivable(code, suppressed, groups) for code in suppressed)


def test_small_cell_and_sibling_are_suppressed_in_published_file(
    spark, tables, tmp_path
):
    lines = [
        ["5510801", "a", "777", "2"],
        ["5510801", "a", "1", "2"],
        ["5510802", "b", "888", "5"],
    ]
    lines += [
        ["5510803", "c", "-", "4"],
        [None, "d", "5", "3"],
        ["55-1", "e", "6", None],
    ]
    rows = sheet_rows(
        1, {"CNAE": [["202401"], ["5510801", "old", "1", "1"]]}, "a.xlsx", day=1
    )
    rows += sheet_rows(
        2,
        {"CNAE": [["5510801", "undated", "1", "1"], ["202401"], *lines]},
        "a.xlsx",
        day=2,
    )
    assert_rows(
        revenue_disclosure_control(
            spark, tables(revenue_sheet_rows=rows), str(tmp_path)
        ).drop("periodo"),
        *[
            (2, "5510801", 2, True, None),
            (2, "5510802", 5, True, None),
            (2, "5510803", 4, False, 0),
        ],
        *[(2, code, 11, False, 1666) for code in ("55108", "551", "55")],
        *[(2, "other", 3, False, 11), (2, "total", 14, False, 1677)],
    )
    amounts = Counter(
        record["Valor Total"]
        for record in published(tmp_path / "revenue_disclosure_control")
    )
    assert amounts == {"": 2, "0.00": 1, "1666.00": 3, "11.00": 1, "1677.00": 1}
