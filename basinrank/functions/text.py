"""Text and date column expressions."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    date_from_unix_date,
    floor,
    lit,
    nullif,
    unix_seconds,
    when,
)

from basinrank.functions.numeric import as_column, fill_null

# All characters with the Unicode White_Space property. Spark's built-in trim only removes ASCII spaces.
WHITE_SPACE = "".join(
    chr(code_point)
    for code_point in (
        *range(0x09, 0x0E),
        0x20,
        0x85,
        0xA0,
        0x1680,
        *range(0x2000, 0x200B),
        0x2028,
        0x2029,
        0x202F,
        0x205F,
        0x3000,
    )
)

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_SECONDS_PER_DAY = 86_400


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def contains_word(text: Column | str, words: Sequence[str]) -> Column:
    """Check whether the text contains any of ``words`` as a whole word, ignoring case.

    Any character other than an ASCII letter is a word boundary. Returns false for null input.
    """
    if not words:
        return lit(False)
    alternatives = "|".join(re.escape(word) for word in words)
    return fill_null(
        as_column(text).rlike(f"(?i)(?<![a-z])(?:{alternatives})(?![a-z])"), False
    )


def iso_date(text: Column | str) -> Column:
    """Parse a date in strict YYYY-MM-DD format; return null if it is invalid."""
    text = as_column(text)
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )
