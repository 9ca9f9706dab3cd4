"""Value, profitability and sector factor expressions over the fundamentals and profile columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, log, when

from basinrank.functions.numeric import fill_null

UNKNOWN = "UNK"


def book_to_market() -> Column:
    """Return the log book-to-market ratio, or null unless price-to-book is positive."""
    return when(col("pb") > 0, -log("pb"))


def profitability() -> Column:
    """Return ROE, falling back to profit margin when it is null."""
    return coalesce("roe", "profit_margin")


def fill_unknown(category: str) -> Column:
    """Replace nulls in a categorical column with ``UNKNOWN``."""
    return fill_null(category, UNKNOWN)
