"""Cleaning, PII redaction and match key normalization for registry entries."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    contains,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    trim,
    when,
)

from mirante.functions.text import (
    ReplacementRules,
    replace_words,
    strip_marks,
    strip_number_runs,
    strip_suffix,
    title_case,
)

# Tour guides register as individuals, so these fields of their workbook are PII and are never published.
GUIDE_CATEGORY = "GUIA DE TURISMO - PESSOA FÍSICA"
PRIVATE_FIELDS = ("nome_fantasia", "endereco", "telefone", "email", "website")

# Maps registry spellings to the canonical names in the municipalities table.
TOWN_ALIASES = {
    "Bom Jesus": "Bom Jesus de Goiás",
    "São João D'Aliança": "São João d'Aliança",
    "Anhangüera": "Anhanguera",
    "São Luiz do Norte": "São Luíz do Norte",
}

# Portuguese title case exceptions for trade names and categories.
TRADE_NAME_WORDS = tuple(
    (word, word.lower()) for word in ("E", "Na", "De", "Dos", "Em", "Da", "Do")
)
CATEGORY_WORDS = (
    ("De", "de"),
    ("Ao", "ao"),
    ("E", "e"),
    ("À", "a"),
    ("Ou", "ou"),
    ("Em", "em"),
    ("Mei", "MEI"),
)

MIN_PHONE_DIGITS = 10

Replace = Callable[[Column, ReplacementRules], Column]


def is_guide() -> Column:
    return col("member_name") == f"{GUIDE_CATEGORY}.xlsx"


def redact_guides(providers: DataFrame) -> DataFrame:
    """Replace the name and contact details of tour guides with empty strings."""
    is_guide_row = is_guide()
    return providers.withColumns(
        {name: when(is_guide_row, "").otherwise(col(name)) for name in PRIVATE_FIELDS}
    )


def clean_trade_name(replace_fn: Replace = replace_words) -> Column:
    """Title-case the trade name and strip the tax IDs that sole traders append to it."""
    return replace_fn(strip_number_runs(title_case("nome_fantasia")), TRADE_NAME_WORDS)


def extract_category(replace_fn: Replace = replace_words) -> Column:
    """Derive the provider's category from the workbook file name, the only place it is recorded."""
    return replace_fn(title_case(strip_suffix("member_name", ".xlsx")), CATEGORY_WORDS)


def match_key(text: Column | str) -> Column:
    """Normalize text to lowercase ASCII letters and digits for name and address matching."""
    return regexp_replace(lower(strip_marks(text)), "[^a-z0-9]+", "")


def phone_key() -> Column:
    """Return the digits of the phone number, or null if there are fewer than ``MIN_PHONE_DIGITS``."""
    digits = regexp_replace("telefone", "[^0-9]+", "")
    return when(length(digits) >= MIN_PHONE_DIGITS, digits)


def email_key() -> Column:
    return when(contains("email", lit("@")), lower(trim("email")))


def website_key() -> Column:
    normalized_url = regexp_replace(
        lower(trim("website")), r"^(https?://)?(www\.)?|/$", ""
    )
    return when(contains("website", lit(".")), normalized_url)


def street_key() -> Column:
    """Return the normalized street and house number without trailing directions, or null if there is no number."""
    return nullif(match_key(regexp_extract("endereco", r"^[^;\\\n]*\d", 0)), lit(""))
