"""Strict JSON parsing.

Spark's parsers stop after the first value, so they accept ``{"a": 1} junk`` as valid JSON. To detect this,
the input is wrapped in an envelope, ``{"SENTINEL": [TEXT, {"SENTINEL": ""}]}``. Truncated input or trailing
content causes a syntax error or displaces the second sentinel. The key is random, so input can't spoof it.

The SQL below wraps each parse result in a one-element array and accesses it through a lambda. This lets
an expression reference the result several times while parsing only once.
"""

import re
from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    expr,
    get,
    lit,
    map_contains_key,
    map_keys,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from tillhouse.functions.text import ascii_lower

_STRICT_JSON_OPTIONS = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'"
_SENTINEL_KEY = f"seal_{uuid4().hex[:12]}"
_FIELD_PATH_PATTERN = re.compile(r"[\w-]+(\.[\w-]+)*")
_DECIMAL_PATTERN = r"^[+-]?\d+(?:\.\d+)?\z"


def build_string_schema(paths: Iterable[str]) -> str:
    """Build a struct schema that reads each dotted path as a string. Non-string values are read as JSON text."""
    subpaths_by_field: dict[str, list[str]] = {}
    for path in paths:
        if not _FIELD_PATH_PATTERN.fullmatch(path):
            raise ValueError(f"Not a dotted path of member names: {path!r}")
        name, _, subpath = path.partition(".")
        subpaths_by_field.setdefault(name, []).extend([subpath] if subpath else [])
    fields = (
        f"`{name}`: {build_string_schema(subpaths) if subpaths else 'string'}"
        for name, subpaths in subpaths_by_field.items()
    )
    return f"struct<{', '.join(fields)}>"


def _wrap_in_envelope(column: str) -> str:
    return f"""concat('{{"{_SENTINEL_KEY}":[', `{column}`, ',{{"{_SENTINEL_KEY}":""}}]}}')"""


def _parse_envelope(column: str, value_type: str) -> str:
    """Build the SQL that parses the envelope. ``flagged`` is set on both syntax errors and field type mismatches."""
    schema = f"{_SENTINEL_KEY} array<{value_type}>, flagged string"
    return f"array(from_json({_wrap_in_envelope(column)}, '{schema}', map({_STRICT_JSON_OPTIONS}, 'columnNameOfCorruptRecord', 'flagged')))"


def _is_json(column: str) -> str:
    has_sentinel = f"contains(get(envelope.{_SENTINEL_KEY}, 1), '{_SENTINEL_KEY}')"
    return f"exists({_parse_envelope(column, 'string')}, envelope -> {has_sentinel} AND envelope.flagged IS NULL)"


def is_json(column: str) -> Column:
    """Check whether the column contains exactly one valid JSON value of any type."""
    return expr(f"{_is_json(column)} IS TRUE")


def with_json_object(
    df: DataFrame, column: str, object_type: str, output_col: str
) -> DataFrame:
    """Parse ``column`` into ``output_col``, which is null unless the input is exactly one valid JSON object.

    ``object_type`` is a map of strings or a struct; a struct gains an empty sentinel field. A field with
    a mismatched JSON type becomes null without affecting the other fields.
    """
    envelope = _parse_envelope(
        column, re.sub("^struct<", f"struct<{_SENTINEL_KEY}: string, ", object_type)
    )
    is_valid = f"get(envelope.{_SENTINEL_KEY}, 1)['{_SENTINEL_KEY}'] IS NOT NULL AND (envelope.flagged IS NULL OR {_is_json(column)})"
    parsed = f"transform({envelope}, envelope -> IF({is_valid}, envelope.{_SENTINEL_KEY}[0], NULL))"
    return df.selectExpr("*", f"explode({parsed}) AS `{output_col}`")


def with_variant(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Parse ``column`` into the variant ``output_col``; null unless the input is exactly one valid JSON value."""
    is_valid = (
        f"variant_get(envelope, '$.{_SENTINEL_KEY}[1].{_SENTINEL_KEY}') IS NOT NULL"
    )
    unwrapped = f"IF({is_valid}, variant_get(envelope, '$.{_SENTINEL_KEY}[0]'), NULL)"
    parsed = f"transform(array(try_parse_json({_wrap_in_envelope(column)})), envelope -> {unwrapped})"
    return df.selectExpr("*", f"explode({parsed}) AS `{output_col}`")


def find_key_ignore_case(map_col: str, key_name: str) -> Column:
    """Find a map key, ignoring ASCII case. Ties resolve to the greatest key by code point, preferring lowercase."""
    lowercase_key = lit(key_name.lower())
    matching_keys = F.filter(
        map_keys(map_col), lambda key: ascii_lower(key) == lowercase_key
    )
    return when(map_contains_key(map_col, lowercase_key), lowercase_key).otherwise(
        array_max(matching_keys)
    )


def get_quoted_string(json_text: Column, path: Column) -> Column:
    """Return the quoted JSON string at a path such as ``$.order.tax``, or null if the value is not a string.

    Unlike parsing with ``build_string_schema``, this distinguishes ``"1"`` from ``1``. It reparses
    the JSON, so use it only in a branch that few rows reach.
    """
    text = to_json(try_variant_get(try_parse_json(json_text), path, "variant"))
    return get(F.filter(array(text), lambda text: text.startswith('"')), 0)


def get_array_field_json(record: Column, path: str, text: Column) -> Column:
    """Return the JSON of an expected array field, given its ``text`` as parsed with ``build_string_schema``.

    Parsed strings lose their quotes and can be mistaken for arrays. The record is therefore reparsed unless
    the field looks like an array and no string in the record can start with a bracket. That scan stops at
    every quote, but most records skip it: a JSON string can't contain a quote without a backslash escape.
    """
    has_valid_escaping = ~text.contains('"') | record.contains("\\")
    may_be_string = ~text.startswith("[") | (
        has_valid_escaping & (record.contains('"[') | record.contains(r'"\u005'))
    )
    return coalesce(
        when(
            text.isNotNull() & may_be_string,
            get_quoted_string(record, lit(f"$.{path}")),
        ),
        text,
    )


def parse_array(column: str, element_type: str) -> Column:
    """Parse a JSON array of objects. Non-object elements become null, and non-array input returns null.

    ``from_json`` rejects the whole array if any element is not an object, so such arrays are parsed per element.
    """
    quoted_col = f"`{column}`"
    parsed_array = (
        f"from_json({quoted_col}, 'array<{element_type}>', map({_STRICT_JSON_OPTIONS}))"
    )
    objects = f"try_variant_get(try_parse_json({quoted_col}), '$', 'array<map<string, variant>>')"
    parse_element = f"(element, object) -> IF(object IS NULL, NULL, from_json(element, '{element_type}'))"
    fallback = f"zip_with(from_json({quoted_col}, 'array<string>'), {objects}, {parse_element})"
    return expr(
        f"IF(startswith({quoted_col}, '['), coalesce({parsed_array}, {fallback}), NULL)"
    )


def parse_number(
    text: Column, json_text: Column, path: Column, as_type: str = "double"
) -> Column:
    """Cast the ``text`` read at ``path`` if it is a JSON number or a decimal string such as "-12.5"; otherwise null."""
    # Use CASE because AND doesn't short-circuit on null, which would reparse the JSON for every missing number.
    has_exponent = text.rlike(r"^-?[\d.]+[eE]")
    is_number = when(text.rlike(_DECIMAL_PATTERN), True).when(
        has_exponent, get_quoted_string(json_text, path).isNull()
    )
    return when(is_number, text.try_cast(as_type))


def parse_whole_number(text: Column, json_text: Column, path: Column) -> Column:
    """Parse like ``parse_number`` and round to an integer, with halves rounded away from zero."""
    return parse_number(text, json_text, path, "decimal(19,0)").try_cast("long")
