"""Strict number parsing: malformed input returns null, never NaN or an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    replace,
    rlike,
    trim,
    try_divide,
    when,
)

MONEY_TYPE = "decimal(18,2)"


def _is_number(text: Column | str, separators: str) -> Column:
    return rlike(
        text, lit(rf"^ *+[+-]?(?:\d++(?:[{separators}]\d*+)?|[{separators}]\d++) *+\z")
    )


def parse_decimal_comma(text: Column | str, data_type: str = "double") -> Column:
    """Parse a number with at most one decimal comma or point. ``1.234,56`` and ``1e3`` return null."""
    return when(
        _is_number(text, ".,"), replace(text, lit(","), lit(".")).try_cast(data_type)
    )


def parse_money(text: Column | str) -> Column:
    """Parse an amount, rounding half up to the cent. The decimal type keeps sums independent of row order."""
    return parse_decimal_comma(text, MONEY_TYPE)


def to_number(text: Column | str) -> Column:
    """Parse a double, accepting only a point as the decimal separator."""
    return when(_is_number(text, "."), trim(text).try_cast("double"))


def parse_integer(text: Column | str, data_type: str = "bigint") -> Column:
    """Parse optionally signed, space-padded ASCII digits. A plain cast would also accept tabs and line breaks."""
    return when(rlike(text, lit(r"^ *+[+-]?\d++ *+\z")), trim(text).try_cast(data_type))


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp a value to ``[lower, upper]``. The value must not be null."""
    return greatest(lit(lower), least(value, lit(upper)))


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(column), lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Return a sum of each column aliased to its original name, for merging partial aggregates."""
    return [F.sum(name).alias(name) for name in names]


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, since decimal division would lose precision. Return null on division by zero."""
    operands = [
        (col(operand) if isinstance(operand, str) else operand).cast("double")
        for operand in (numerator, denominator)
    ]
    return try_divide(*operands)
