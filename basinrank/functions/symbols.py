"""Column expressions for ticker symbols."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import length, substr, substring_index

from basinrank.functions.numeric import as_column

_VALID_SYMBOL_PATTERN = r"\A[A-Za-z0-9.][A-Za-z0-9.-]{0,11}\z"
# Matches preferred shares, warrants and units.
_NON_COMMON_STOCK_PATTERN = r"(?i)-P-|\.WT|\.PR|-(?:U|W|WS|WT)\z"


def is_usable(symbol: Column | str) -> Column:
    """Check whether the symbol looks like a valid common stock ticker, and so is worth a vendor request."""
    symbol = as_column(symbol)
    return symbol.rlike(_VALID_SYMBOL_PATTERN) & ~symbol.rlike(
        _NON_COMMON_STOCK_PATTERN
    )


def symbol_root(symbol: Column | str) -> Column:
    """Return the part before the first dot, or the whole symbol if there is no dot."""
    return substring_index(symbol, ".", 1)


def symbol_suffix(symbol: Column | str) -> Column:
    """Return the suffix starting at the first dot, or an empty string if there is no dot."""
    return substr(symbol, length(symbol_root(symbol)) + 1)
