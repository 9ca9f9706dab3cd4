"""Numeric column expressions. Throughout the library, missing numbers are represented as null, never NaN."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nanvl,
    regexp_extract,
    rint,
    try_divide,
    when,
)

NOISE_TOLERANCE = 1e-9
ZERO_RANGE_TOLERANCE = 1e-12

_TIE_SCALE = 1e10
_LARGEST_EXACT_INTEGER = 2.0**53
_DECIMAL_PATTERN = (
    r"\A\p{IsWhite_Space}*+"
    r"([+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)"
    r"\p{IsWhite_Space}*+\z"
)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    # Infinity times zero is NaN. Unlike a conditional, this form evaluates an expensive argument only once.
    return nanvl(value + value * 0.0, lit(None).cast("double"))


def parse_decimal(text: Column | str) -> Column:
    """Parse a finite decimal with optional sign, exponent and surrounding whitespace; return null otherwise.

    A plain cast would also accept ``NaN``, ``Infinity``, ``1d`` and hexadecimal forms.
    """
    return finite(regexp_extract(text, _DECIMAL_PATTERN, 1).try_cast("double"))


def clip(value: Column | str, low: float, high: float) -> Column:
    """Clip the value to [low, high]. Preserves nulls, unlike ``least`` and ``greatest``."""
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def snap_to_zero(value: Column | str) -> Column:
    """Set values within ``NOISE_TOLERANCE`` of zero to zero, removing floating-point error."""
    value = as_column(value)
    return when(F.abs(value) <= NOISE_TOLERANCE, 0.0).otherwise(value)


def tie_value(value: Column | str) -> Column:
    """Round to ten decimal places so that summation order cannot break ties in a ranking."""
    value = as_column(value)
    is_roundable = F.abs(value) < _LARGEST_EXACT_INTEGER / _TIE_SCALE
    return when(is_roundable, rint(value * _TIE_SCALE) / _TIE_SCALE + 0.0).otherwise(
        value
    )


def rank_to_percentile(mean_rank: Column, row_count: Column) -> Column:
    """Convert a rank to a percentile, rounded half to even at two decimal places."""
    return rint(mean_rank / row_count * 100 * 100) / 100


def fill_null(value: Column | str, default: object) -> Column:
    """Replace nulls with the literal ``default``."""
    return coalesce(as_column(value), lit(default))


def total(terms: Iterable[Column]) -> Column:
    """Sum the terms from left to right. Requires at least one term."""
    return reduce(operator.add, terms)


def count_non_null(columns: Sequence[str]) -> Column:
    """Count the non-null values across ``columns`` in each row."""
    return total(col(name).isNotNull().cast("long") for name in columns)


def row_mean(columns: Sequence[str]) -> Column:
    """Return the row-wise mean of ``columns``, ignoring nulls; null if all values are null."""
    return try_divide(
        total(fill_null(name, 0.0) for name in columns), count_non_null(columns)
    )
