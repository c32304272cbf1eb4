"""Helpers for combining boolean conditions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR, as a balanced tree that still supports predicate pushdown."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else lit(False)
    middle = len(conditions) // 2
    return any_of(conditions[:middle]) | any_of(conditions[middle:])
