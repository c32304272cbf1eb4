"""Column expressions for text. Whitespace means U+0020 and U+0009 to U+000D throughout."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    coalesce,
    col,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    split,
    transform,
    translate,
    when,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_or_empty(column_name: str = "text") -> Column:
    return coalesce(col(column_name), lit(""))


def sanitize_utf8(column_name: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so Python can decode it."""
    return make_valid_utf8(text_or_empty(column_name))


def split_words(text: Column) -> Column:
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def split_lines(text: Column) -> Column:
    return split(text, "\n")


def strip_whitespace(text: Column) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z only. Pure ASCII text uses `lower`, which is equivalent and much faster."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if an array function's lambda uses it."""
    return transform(array(value), lambda bound_value: func(bound_value))[0]
