"""Predicates and normalization for manually entered text."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, translate, trim


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def is_blank(text: Column) -> Column:
    """Return whether `text` is empty or contains only Unicode whitespace."""
    return ~text.rlike(r"(?U)\S")


def is_member(member_id: Column) -> Column:
    """Return whether a member card was used: the id has a character besides U+0020. Never null."""
    return member_id.isNotNull() & (trim(member_id) != "")


def normalize_code(code: Column) -> Column:
    """Trim spaces and uppercase ASCII letters so inconsistently typed codes match."""
    return translate(trim(code), string.ascii_lowercase, string.ascii_uppercase)
