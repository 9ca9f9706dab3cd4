"""Strict JSON payload parsing using only native Spark functions (no Python UDFs)."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    from_json,
    get,
    json_array_length,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType, StringType, StructField, StructType, VariantType

from basinrank.functions.numeric import as_column, parse_decimal
from basinrank.functions.text import null_if_empty, strip

_CORRUPT_RECORD_COLUMN = "_corrupt"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
# Possible prefixes of a non-string JSON value. Spark renders a number that overflows a double as "Infinity", in quotes.
_NON_NULL_VALUE_PATTERN = r'\A(?:[-0-9\[{"]|true|false)'

# Builds a field from a value's raw text and a flag indicating whether it was a JSON string.
FieldReader = Callable[[Column, Column], Column]


def parse_json_object(
    payload: Column | str, keys: Mapping[str, str], field_reader: FieldReader
) -> Column:
    """Extract selected values into a struct; return null unless the payload is exactly one valid JSON object.

    ``keys`` maps each field name to a top-level JSON key, and ``field_reader`` builds the field. Values are
    extracted as strings, which cannot fail, so their contents do not affect the payload's validity.

    Spark ignores anything after a document's first value, so the payload is parsed inside a wrapper object and
    also checked to be the only element of a wrapper array. Trailing text can close one wrapper early, but never both.
    """
    payload = as_column(payload)

    def is_string(text: Column, key: str) -> Column:
        # Only strings that look like another JSON type, such as "7", need the extra variant parse.
        # String is the only variant type that can be cast to binary.
        as_binary = _with_parsed_object(
            payload, [key], VariantType(), lambda values: values[key].try_cast("binary")
        )
        return ~text.rlike(_NON_NULL_VALUE_PATTERN) | as_binary.isNotNull()

    def build_struct(raw_values: Column) -> Column:
        is_single_value = json_array_length(concat(lit("["), payload, lit("]"))) == 1
        fields = (
            field_reader(raw_values[key], is_string(raw_values[key], key)).alias(name)
            for name, key in keys.items()
        )
        return when(is_single_value, struct(*fields))

    # Parse errors are expensive, so skip payloads that are clearly not objects.
    has_outer_braces = btrim(payload, lit(" \t\r\n")).like("{%}")
    return when(
        has_outer_braces,
        _with_parsed_object(payload, keys.values(), StringType(), build_struct),
    )


def json_text(text: Column, is_string: Column) -> Column:
    """Return the trimmed JSON string, or null if the value is blank or not a string."""
    return when(text.isNotNull() & is_string, null_if_empty(strip(text)))


def json_number(text: Column, is_string: Column) -> Column:
    """Parse a finite JSON number, quoted or unquoted; return null otherwise."""
    return parse_decimal(text)


def _with_parsed_object(
    payload: Column,
    keys: Iterable[str],
    value_type: DataType,
    func: Callable[[Column], Column],
) -> Column:
    """Parse ``keys`` from the payload into a struct and apply ``func`` to it; return null if parsing fails."""
    schema = (
        StructType()
        .add("item", StructType([StructField(key, value_type) for key in keys]))
        .add(_CORRUPT_RECORD_COLUMN, "string")
    )
    parsed = from_json(
        concat(lit('{"item":'), payload, lit("}")), schema, _STRICT_JSON_OPTIONS
    )
    # Bind the document to a lambda variable so it is parsed only once, however often it is referenced.
    return get(
        transform(
            array(parsed),
            lambda doc: when(doc[_CORRUPT_RECORD_COLUMN].isNull(), func(doc["item"])),
        ),
        0,
    )
