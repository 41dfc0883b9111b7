"""Helpers for calendar months in yyyyMM format. Valid months fall in the years 1900 to 2099."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, make_date, rlike, when

# Maximum length of a series of valid months, which bounds the size of any window over a single series.
VALID_MONTH_COUNT = 200 * 12


def is_valid_month(month: Column) -> Column:
    return month.between(190001, 209912) & (month % 100).between(1, 12)


def is_month_text(text: Column | str) -> Column:
    """Check whether a string is exactly a valid six-digit yyyyMM month."""
    return rlike(text, lit(r"^(?:19|20)\d\d(?:0[1-9]|1[0-2])\z"))


def extract_year(month: Column) -> Column:
    return (month / 100).cast("int")


def period_start(month: Column) -> Column:
    """Return the first day of the month, or null if the month is invalid."""
    return when(
        is_valid_month(month), make_date(extract_year(month), month % 100, lit(1))
    )


def to_month_index(month: Column) -> Column:
    """Convert to months since January of year 0, so consecutive months differ by 1 across year boundaries."""
    return extract_year(month) * 12 + month % 100 - 1


def to_month_index_scalar(month: int) -> int:
    """Apply the ``to_month_index`` conversion to a Python int."""
    return month // 100 * 12 + month % 100 - 1


def from_month_index(index: Column) -> Column:
    """Convert a month index back to yyyyMM. Inverse of ``to_month_index``."""
    return (index / 12).cast("int") * 100 + index % 12 + 1
