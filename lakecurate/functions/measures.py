"""Casting raw measure text to numbers without raising on text that does not fit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

# Plain decimal number text: optional sign, digits with optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_INT_MIN = -2147483648
_INT_MAX = 2147483647


def text_to_double(text: Column) -> Column:
    """Decimal text to double; 'NaN' to NaN; anything else to null."""
    return F.when(text == F.lit("NaN"), F.lit(float("nan"))).when(
        text.rlike(DECIMAL_TEXT), text.try_cast("double")
    )


def text_to_int_truncated(text: Column) -> Column:
    """Numeric text to int, surrounding spaces ignored, truncated toward zero.

    Null when the text is not a number or the truncated value falls outside the int range:
    '3' -> 3, ' 3' -> 3, '3.0' -> 3, '2.7' -> 2, '-1' -> -1, '3000000000' -> null, '' -> null.
    """
    trimmed = F.trim(text)
    return truncate_to_int(F.when(trimmed.rlike(DECIMAL_TEXT), trimmed.try_cast("double")))


def truncate_to_int(value: Column) -> Column:
    """A double truncated toward zero to int; null when NaN, infinite or out of int range."""
    truncated = F.when(value >= 0, F.floor(value)).otherwise(F.ceil(value))
    return F.when(
        (truncated >= F.lit(_INT_MIN)) & (truncated <= F.lit(_INT_MAX)), truncated.cast("int")
    )


def double_expr(name: str, dtype: DataType) -> Column:
    """A measure column as double, whether it arrives as text or as a number."""
    col = F.col(name)
    if isinstance(dtype, StringType):
        return text_to_double(col)
    if isinstance(dtype, NumericType):
        return col.cast("double")
    return text_to_double(col.cast("string"))


def int_expr(name: str, dtype: DataType) -> Column:
    """A count column as int, whether it arrives as text or as a number."""
    col = F.col(name)
    if isinstance(dtype, StringType):
        return text_to_int_truncated(col)
    if isinstance(dtype, NumericType):
        return truncate_to_int(col.cast("double"))
    return text_to_int_truncated(col.cast("string"))
