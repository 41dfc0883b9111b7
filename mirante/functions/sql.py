"""DuckDB SQL equivalents of the column expressions, used in the reference queries that validate the jobs."""

from collections.abc import Iterable, Mapping


def literal(value: object) -> str:
    return (
        "'" + value.replace("'", "''") + "'" if isinstance(value, str) else str(value)
    )


def format_literals(values: Iterable) -> str:
    return ", ".join(map(literal, values))


def number(text: str, data_type: str = "DOUBLE", marks: str = ".,") -> str:
    pattern = f"[+-]?([0-9]+[{marks}]?[0-9]*|[{marks}][0-9]+)"
    cast_expr = f"TRY_CAST(replace(trim({text}, ' '), ',', '.') AS {data_type})"
    return f"CASE WHEN regexp_full_match(trim({text}, ' '), '{pattern}') THEN {cast_expr} END"


def money(text: str) -> str:
    return number(text, "DECIMAL(18,2)")


def is_valid_month_sql(month: str) -> str:
    return f"regexp_full_match(CAST({month} AS VARCHAR), '(19|20)[0-9][0-9](0[1-9]|1[0-2])')"


def month_start_sql(month: str) -> str:
    return f"CASE WHEN {is_valid_month_sql(month)} THEN try_strptime(CAST({month} AS VARCHAR), '%Y%m')::DATE END"


def date_to_month_sql(date_expr: str) -> str:
    return f"strftime({date_expr}, '%Y%m')::INT"


def pad_code_sql(code: str) -> str:
    return f"CASE WHEN length({code}) < 7 THEN lpad({code}, 7, '0') ELSE {code} END"


def decode_labels_sql(code: str, labels: Mapping, otherwise: str = "NULL") -> str:
    branches = " ".join(
        f"WHEN {literal(key)} THEN {literal(label)}" for key, label in labels.items()
    )
    return f"CASE {code} {branches} ELSE {otherwise} END"


def bin_values_sql(value: str, edges: Iterable, labels: Iterable) -> str:
    bins = zip(edges, list(edges)[1:], map(literal, labels))
    branches = " ".join(
        f"WHEN {value} > {low} AND {value} <= {high} THEN {label}"
        for low, high, label in bins
    )
    return f"CASE {branches} END"


def sentence_case_sql(text: str) -> str:
    return f"upper({text}[1]) || lower({text}[2:])"


def title_case_sql(text: str) -> str:
    tokens = rf"regexp_extract_all({text}, '\p{{L}}+|\P{{L}}+')"
    joined = f"array_to_string(list_transform({tokens}, lambda run: {sentence_case_sql('run')}), '')"
    return f"CASE WHEN {text} = '' THEN '' ELSE {joined} END"


def replaced(text: str, rules: Iterable[tuple[str, str]]) -> str:
    for old, new in rules:
        text = f"replace({text}, {literal(old)}, {literal(new)})"
    return text


WHITESPACE_CHARS = r"\s\x0B\x{85}\p{Z}"


def replace_words_sql(text: str, rules: Iterable[tuple[str, str]]) -> str:
    """Replace whole words. Each rule runs twice because a match consumes the whitespace before the next word."""
    for old, new in rules:
        for _ in range(2):
            text = rf"regexp_replace({text}, '([{WHITESPACE_CHARS}]){old}([{WHITESPACE_CHARS}]|$)', '\1{new}\2', 'g')"
    return text
