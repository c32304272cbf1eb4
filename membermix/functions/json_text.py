"""Strict parsing of JSON objects in string columns.

``from_json`` is lenient enough to let malformed messages through: it accepts single quotes and
NaN, ignores trailing content after the first value, and reformats numbers read as strings.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    explode_outer,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    transform,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "dateFormat": "yyyy-MM-dd",
    "enableDateTimeParsingFallback": "false",
    "columnNameOfCorruptRecord": "damage",
}

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
# Matches from the end of the previous match through the next numeric value.
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:[^"0-9-]++|{_STRING_PATTERN})*+)({NUMBER_PATTERN})(?=\s*+[,\]}}])'
)
# Matches from the end of the previous match through the next string value, skipping keys.
_NEXT_STRING_PATTERN = rf'\G((?:[^"]++|{_STRING_PATTERN}\s*+:)*+){_STRING_PATTERN}'

# Fast path for most messages: a flat object of unescaped strings, nulls and positive integers.
_SIMPLE_STRING_PATTERN = r'"[^"\\\x00-\x1f]*+"'
_SIMPLE_FIELD_PATTERN = rf"{_SIMPLE_STRING_PATTERN}: ?+(?:{_SIMPLE_STRING_PATTERN}|null|[1-9][0-9]{{0,30}}+)"
_SIMPLE_OBJECT_PATTERN = (
    rf"\A\{{{_SIMPLE_FIELD_PATTERN}(?:, ?+{_SIMPLE_FIELD_PATTERN})*+\}}\z"
)


def parse_raw_fields(text: Column, field_names: Iterable[str]) -> Column:
    """Like `parse_object`, but read all fields as strings, keeping numbers like 1.500 verbatim."""
    fields_ddl = ", ".join(f"`{name}` string" for name in field_names)
    numbers_quoted = regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"')
    strictly_parsed = bind_once(
        numbers_quoted, lambda quoted: parse_object(quoted, fields_ddl)
    )
    return when(
        text.rlike(_SIMPLE_OBJECT_PATTERN), from_json(text, fields_ddl)
    ).otherwise(strictly_parsed)


def clear_string_values(text: Column) -> Column:
    """Empty all JSON string values so none can be mistaken for an array, object or number."""
    return regexp_replace(text, _NEXT_STRING_PATTERN, '$1""')


def is_falsy_field(text: Column, field_name: str, raw_value: Column) -> Column:
    """Return whether a field is missing, null, false, zero, or an empty string, array or object.

    `raw_value` is the field as returned by `parse_raw_fields`. `text` is parsed again only when
    that value looks falsy, to distinguish 0 from "0".
    """
    looks_falsy = raw_value.isin("false", "[]", "{}") | (
        raw_value.try_cast("double") == 0
    )
    is_non_string = (
        from_json(clear_string_values(text), f"`{field_name}` string")[field_name] != ""
    )
    return when(looks_falsy, is_non_string).otherwise(
        raw_value.isNull() | (raw_value == "")
    )


def parse_object(text: Column, fields_ddl: str) -> Column:
    """Parse `text` into a struct with schema `fields_ddl`; null unless it is one JSON object.

    A type mismatch also yields null, although string fields accept any value. Field names are
    case-sensitive, unknown fields are ignored, and duplicate keys resolve to the last value.
    """
    # Wrap the text in an array, followed by a sentinel element. The sentinel is parsed intact only
    # if the parser consumed the entire text as a single value.
    sentinel = xxhash64(text)
    wrapped_json = concat(
        lit('{"items":['), text, lit(',{"_seal":'), sentinel.cast("string"), lit("}]}")
    )
    schema = f"items array<struct<{fields_ddl}, _seal string>>, damage string"

    def unwrap_if_valid(parsed: Column) -> Column:
        items = parsed["items"]
        sentinel_matches = (size(items) == 2) & (
            get(items, 1)["_seal"] == sentinel.cast("string")
        )
        return when(
            parsed["damage"].isNull() & sentinel_matches,
            get(items, 0).dropFields("_seal"),
        )

    return bind_once(
        from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS), unwrap_if_valid
    )


def bind_once(value: Column, expression: Callable[[Column], Column]) -> Column:
    """Return ``expression(value)``, evaluating `value` once however often it is referenced."""
    return get(transform(array(value), expression), 0)


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap `value` in a generator to block predicate pushdown. Use it in a separate ``select``.

    Spark inlines a regular column's expression into every downstream filter on it, which would
    parse the same text repeatedly. Generator output is not inlined.
    """
    return explode_outer(array(value))
