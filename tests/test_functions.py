import unicodedata
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from mirante.functions import codes, months, numbers, text
from mirante.plans.employment import codebooks
from mirante.plans.providers.cleaning import CATEGORY_WORDS, TRADE_NAME_WORDS
from tests.builders import frame


def evaluate(spark, column_fn, values, data_type="string"):
    df = frame(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


CASES = {
    "title case": (
        text.title_case,
        {"olho d'água": "Olho D'Água", "ECO-PARK 24h": "Eco-Park 24H", "": ""},
    ),
    "sentence case": (
        text.sentence_case,
        {"ÁGUA E SAL": "Água e sal", "(OUTROS)": "(outros)", "": ""},
    ),
    "substring rules": (
        lambda value: text.replace_in_order(value, CATEGORY_WORDS),
        {
            "Meios De Hospedagem": "MEIos de Hospedagem",
            "Espaços Em Geral": "espaços em Geral",
        },
    ),
    "word rules": (
        lambda value: text.replace_words(value, TRADE_NAME_WORDS),
        {
            "Do Estrela Do Sul": "Do Estrela do Sul",
            "A\xa0E E E": "A\xa0e e e",
            "Sol E-Mail De,": "Sol E-Mail De,",
        },
    ),
    "word rules are literal": (
        lambda value: text.replace_words(value, [("(a.)", "$1\\")]),
        {"x (a.)": "x $1\\"},
    ),
    "whole values": (
        lambda value: text.replace_whole_value(
            value, {"Bom Jesus": "Bom Jesus de Goiás"}
        ),
        {"Bom Jesus": "Bom Jesus de Goiás", "Bom Jesus de Goiás": "Bom Jesus de Goiás"},
    ),
    "number runs": (
        text.strip_number_runs,
        {"Bar 12": "Bar", "Bar\xa012": "Bar", "24 Horas 7B": "24 HorasB"},
    ),
    "folded accents": (
        text.fold_accents,
        {"GOIÂNIA": "GOIANIA", "ANHANGÜERA À": "ANHANGÜERA À"},
    ),
    "trigrams": (text.trigrams, {"ababa": ["aba", "bab"], "ab": []}),
    "suffix": (
        lambda value: text.strip_suffix(value, ".csv"),
        {"a.csv.csv": "a.csv", "abcsv": "abcsv"},
    ),
    "code punctuation": (codes.strip_code_punctuation, {"0111-3/01": "0111301"}),
    "padding": (
        codes.pad_code,
        {"111301": "0111301", "12345678": "12345678", "": "0000000"},
    ),
    "money": (
        numbers.parse_money,
        {
            **{"1412,5": Decimal("1412.50"), " ,5 ": Decimal("0.5")},
            **{"1.005": Decimal("1.01"), "-1,005": Decimal("-1.01")},
            **dict.fromkeys(
                ["1.234,56", "nan", "-", "", ",", "1e3", "5\n", "\t5", "1 2", "9" * 17]
            ),
        },
    ),
    "age": (
        numbers.to_number,
        {
            "17.5": 17.5,
            " 33 ": 33.0,
            "17,5": None,
            "NaN": None,
            "Infinity": None,
            "1d": None,
        },
    ),
    "month text": (
        months.is_month_text,
        {"190001": True, "209912": True, "111301": False, "202401\n": False},
    ),
    "period start": (
        months.period_start,
        {202401: date(2024, 1, 1), 202413: None, 202400: None, 2023: None, -1: None},
    ),
    "next month": (
        lambda month: months.from_month_index(months.to_month_index(month) + 1),
        {202312: 202401, 202401: 202402},
    ),
    "code book": (
        lambda code: codes.decode_labels(code, codebooks.CODEBOOKS["graudeinstrucao"]),
        {9: "10-Superior Completo", 80: "13-Pós-Graduação completa", 12: None},
    ),
    "classes": (
        lambda code: codes.classify_by_sets(code, {"a": [1, 2], "b": [2, 3]}),
        {2: "a", 3: "b", 4: None},
    ),
    "age bands": (
        lambda age: codes.bin_values(
            age, codebooks.AGE_EDGES, codebooks.AGE_BAND_NUMBERS
        ),
        {0.0: None, 17: 1, 17.5: 2, 18: 2, 64: 6, 65: 7, 1000: 7, 1001: None},
    ),
    "hours bands": (
        lambda hours: codes.bin_values(hours, codebooks.HOURS_EDGES, range(1, 6)),
        {-1.0: None, 0: 1, 14: 1, 39.5: 3, 44: 3, 48: 4, 49: 5},
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_returns_expected_values_and_propagates_null(spark, case):
    column_fn, expected = CASES[case]
    data_type = {str: "string", int: "int", float: "double"}[type(next(iter(expected)))]
    assert evaluate(spark, column_fn, [*expected, None], data_type) == [
        *expected.values(),
        None,
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.text("aeoznAEOZNáãçÁÃÇüÜ '-.,\n\xa0019\N{COMBINING ACUTE ACCENT}"),
        min_size=40,
        max_size=40,
    )
)
def test_title_case_matches_python(spark, values):
    assert evaluate(spark, text.title_case, values) == [
        value.title() for value in values
    ]


def test_strip_marks_matches_unicode_decomposition(spark):
    values = [
        "São João",
        unicodedata.normalize("NFD", "Anhangüera"),
        "Ångström ệ ß ø Ωά",
    ]
    decomposed = (unicodedata.normalize("NFD", value) for value in values)
    expected = [
        "".join(char for char in value if not unicodedata.combining(char))
        for value in decomposed
    ]
    assert evaluate(spark, text.strip_marks, values) == expected
