"""Lenient reading of numbers stored as text.

Raw feeds deliver heights as text such as "184", "184.0", " 181 ", "1.84",
"n/a" or "". The reports read such text as a decimal number and truncate it
toward zero; anything unreadable becomes NULL instead of failing the job. All
expressions are built-in Spark functions, so they stay inside whole-stage
code generation and behave the same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. Surrounding white space is stripped first.
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

_INT_LOW = -2147483649.0  # exclusive bounds of values that truncate into int
_INT_HIGH = 2147483648.0


def _stripped(col: Column) -> Column:
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def _as_double(col: Column, source_type: DataType | None) -> Column:
    if isinstance(source_type, NumericType):
        return col.cast("double")
    text = _stripped(col.cast("string"))
    return F.when(text.rlike(DECIMAL_TEXT), text).try_cast("double")


def is_readable_number(col: Column, source_type: DataType | None = None) -> Column:
    """True when the value reads as a finite decimal number, else False (NULL stays NULL)."""
    value = _as_double(col, source_type)
    readable = value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf"))
    return F.when(col.isNull(), None).otherwise(readable)


def whole_number(col: Column, source_type: DataType | None = None) -> Column:
    """Truncate a numeric or decimal-text value toward zero into a 32-bit int.

    NULL, empty or non-numeric text, NaN, infinity and values outside the int
    range give NULL.
    """
    value = _as_double(col, source_type)
    in_range = ~F.isnan(value) & (value > F.lit(_INT_LOW)) & (value < F.lit(_INT_HIGH))
    return F.when(in_range, value.cast("int"))


def numeric_measure(col: Column, source_type: DataType | None) -> Column:
    """A measure ready to be summed: text is read leniently, numbers pass through."""
    if isinstance(source_type, StringType):
        return _as_double(col, source_type)
    return col
