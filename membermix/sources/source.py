"""Readers for the chain's source tables, backed by Parquet files or a relational database."""

import re
from abc import ABC, abstractmethod
from collections.abc import Mapping
from datetime import date, datetime, timedelta
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from membermix.config import DEFAULT_RULES, ChainRules
from membermix.dates import ONE_DAY, DayRange, DayRanges, to_day_ranges
from membermix.functions.calendar import timestamp_ntz_literal
from membermix.operators.mix import aggregate_store_day_totals
from membermix.operators.orders import filter_business_days, extract_sales
from membermix.operators.stores import build_store_directory
from membermix.runtime import run_concurrently
from membermix.sources.schemas import SOURCE_TABLES, STORE_TABLES, Schema, to_ddl

# Maps each declared type to the other source types that can be safely cast to it.
# Databases often store flags as small integers and coordinates as decimals.
_COMPATIBLE_TYPE_PATTERNS = {
    "bigint": r"tinyint|smallint|int|decimal\(\d+,0\)",
    "int": r"boolean|tinyint|smallint|bigint",
    "double": r"float|decimal\(\d+,\d+\)",
    "decimal(18,2)": r"tinyint|smallint|int|bigint|decimal\(\d+,[012]\)",
}

# Only time-range predicates are sent to the database. Strings are compared in Spark, because a
# database's collation may ignore case and padding, so '20 ' would match the status '20'.
_EXACT_READ_OPTIONS = {"pushDownPredicate": "false", "preferTimestampNTZ": "true"}

_LONG_RANGE_DAYS = 3660

# JDBC connect and read timeout properties for each database dialect, in that order, mapped to
# the multiplier that converts seconds to the property's unit.
_TIMEOUT_PROPERTIES = {
    "mysql": {"connectTimeout": 1000, "socketTimeout": 1000},
    "mariadb": {"connectTimeout": 1000, "socketTimeout": 1000},
    "postgresql": {"connectTimeout": 1, "socketTimeout": 1},
    "sqlserver": {"loginTimeout": 1, "socketTimeout": 1000},
    "oracle": {"oracle.net.CONNECT_TIMEOUT": 1000, "oracle.jdbc.ReadTimeout": 1000},
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a source table or has an incompatible type."""


class Source(ABC):
    """Base class that provides the source tables in their declared schemas, and the chain rules."""

    def __init__(self, spark: SparkSession, rules: ChainRules = DEFAULT_RULES):
        self.spark = spark
        self.rules = rules

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Read a full source table. Raises SchemaError if it does not match its declared schema."""

    def orders(
        self, days: DayRanges | None = None, since: datetime | None = None
    ) -> DataFrame:
        """Return orders of any status and store.

        Optionally filter to the business days in `days` and to orders received at or after `since`.
        """
        orders_df = self.table("pos_orders")
        if since is not None:
            orders_df = orders_df.filter(
                col("received_at") >= timestamp_ntz_literal(since)
            )
        return (
            orders_df
            if days is None
            else filter_business_days(orders_df, days, self.rules)
        )

    def sales(self, days: DayRanges | None = None) -> DataFrame:
        """Return the orders that count as sales; see `extract_sales`."""
        return extract_sales(self.orders(days), self.rules)

    def store_days(self, days: DayRanges | None = None) -> DataFrame:
        """Return sales totals per business day and store."""
        return aggregate_store_day_totals(self.sales(days))

    def stores(self) -> DataFrame:
        """Return one row per known store; see `build_store_directory`."""
        dfs = run_concurrently(
            self.spark, *(partial(self.table, name) for name in STORE_TABLES)
        )
        return build_store_directory(*dfs)

    def with_tables(self, **tables: DataFrame) -> "Source":
        """Return a source that overrides the given tables, for example with corrected orders."""
        return _OverlaySource(self, tables)


class FileSource(Source):
    """Reads each table from a Parquet file or dataset named ``<table>.parquet`` in a directory."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: ChainRules = DEFAULT_RULES
    ):
        super().__init__(spark, rules)
        self.folder = folder
        self._stored_schemas: dict[str, Schema] = {}

    def path(self, name: str) -> str:
        """Return the path of a table's Parquet file or dataset."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in self._stored_schemas:
            self._stored_schemas[name] = self._stored_schema(name)
        df = self.spark.read.schema(to_ddl(self._stored_schemas[name])).parquet(
            self.path(name)
        )
        return conform_to_schema(name, df)

    def _stored_schema(self, name: str) -> Schema:
        # Reading with the declared schema alone would fill a missing column with nulls. Parquet
        # stores time-zone-aware timestamps in UTC, so they can be read as timestamp_ntz.
        return {
            column: "timestamp_ntz" if dtype == "timestamp" else dtype
            for column, dtype in self.spark.read.parquet(self.path(name)).dtypes
        }


class JdbcSource(Source):
    """Reads source tables from a relational database over JDBC.

    Args:
        url: the JDBC URL.
        options: connection properties such as user and password. These override the timeouts.
        table_names: overrides for tables with a different name or schema in the database. Each
            value is a table name or a subquery such as ``(SELECT id AS row_id, ... FROM sites) t``.
        slice_hours: hours of orders per partition. Partitions are read in parallel.
        connect_seconds, read_seconds: the connection timeout and the read timeout.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        table_names: Mapping[str, str] | None = None,
        slice_hours: float = 24,
        rules: ChainRules = DEFAULT_RULES,
        connect_seconds: int = 15,
        read_seconds: int = 120,
    ):
        super().__init__(spark, rules)
        if slice_hours <= 0:
            raise ValueError("slice_hours must be positive")
        self._url = url
        timeouts = build_timeout_options(url, connect_seconds, read_seconds)
        self._options = {
            "fetchsize": "10000",
            **timeouts,
            **(options or {}),
            **_EXACT_READ_OPTIONS,
        }
        self._table_names = dict(table_names or {})
        self._slice = timedelta(hours=slice_hours)

    def table(self, name: str) -> DataFrame:
        return self.orders() if name == "pos_orders" else self._read(name)

    def orders(
        self, days: DayRanges | None = None, since: datetime | None = None
    ) -> DataFrame:
        if days is None:
            predicates = [
                *self._slices(DayRange(date.min, date.max)),
                "created_at IS NULL",
            ]
        else:
            predicates = [
                p for day_range in to_day_ranges(days) for p in self._slices(day_range)
            ]
        if since is not None:
            predicates = [
                f"{p} AND received_at >= {{ts '{since}'}}" for p in predicates
            ]
        return self._read("pos_orders", predicates or ["1 = 0"])

    def _slices(self, days: DayRange) -> list[str]:
        """Build non-overlapping JDBC partition predicates that cover `days`.

        For an unbounded or very long range, everything before the chain's first day goes into a
        single partition, as does everything after today.
        """
        if days.first > days.last:
            return []
        rules = self.rules
        lower = rules.day_start(days.first) if days.first > date.min else datetime.min
        upper = rules.day_start(days.end) if days.last < date.max else datetime.max
        start, end = lower, upper
        if days.day_count > _LONG_RANGE_DAYS:
            start = max(lower, rules.day_start(rules.first_day))
            end = min(upper, rules.day_start(rules.today() + ONE_DAY))
        splits = (
            start + n * self._slice for n in range((end - start) // self._slice + 1)
        )

        def build_predicate(start_ts: datetime, end_ts: datetime) -> str:
            clauses = (
                [f"created_at >= {{ts '{start_ts}'}}"]
                if start_ts > datetime.min
                else []
            )
            clauses += (
                [f"created_at < {{ts '{end_ts}'}}"] if end_ts < datetime.max else []
            )
            return " AND ".join(clauses) or "created_at IS NOT NULL"

        return [
            build_predicate(*bounds)
            for bounds in pairwise(sorted({lower, *splits, upper}))
        ]

    def _read(self, name: str, predicates: list[str] | None = None) -> DataFrame:
        table = self._table_names.get(name, name)
        reader = self.spark.read
        return conform_to_schema(
            name,
            reader.jdbc(
                self._url, table, predicates=predicates, properties=self._options
            ),
        )


class _OverlaySource(Source):
    def __init__(self, base: Source, tables: Mapping[str, DataFrame]):
        super().__init__(base.spark, base.rules)
        self._base = base
        self._tables = {
            name: conform_to_schema(name, df) for name, df in tables.items()
        }

    def table(self, name: str) -> DataFrame:
        return self._tables[name] if name in self._tables else self._base.table(name)

    def orders(
        self, days: DayRanges | None = None, since: datetime | None = None
    ) -> DataFrame:
        delegate = super() if "pos_orders" in self._tables else self._base
        return delegate.orders(days, since)


def build_timeout_options(
    url: str, connect_seconds: int, read_seconds: int
) -> dict[str, str]:
    """Build JDBC options for the query timeout and, for known dialects, connect/read timeouts."""
    multipliers = _TIMEOUT_PROPERTIES.get(
        url.removeprefix("jdbc:").partition(":")[0], {}
    )
    timeouts = zip(multipliers.items(), (connect_seconds, read_seconds))
    driver_options = {
        name: str(multiplier * seconds) for (name, multiplier), seconds in timeouts
    }
    return {"queryTimeout": str(read_seconds), **driver_options}


def conform_to_schema(name: str, df: DataFrame) -> DataFrame:
    """Select and cast `df` to a source table's declared schema, matching names case-insensitively.

    Raises SchemaError listing every missing or incompatible column.
    """
    source_columns = {column.lower(): (column, dtype) for column, dtype in df.dtypes}
    select_exprs, errors = [], []
    for column, expected in SOURCE_TABLES[name].items():
        source_name, actual = source_columns.get(column, (None, None))
        if actual is None:
            errors.append(f"column {column} is missing")
        elif actual != expected and not re.fullmatch(
            _COMPATIBLE_TYPE_PATTERNS.get(expected, ""), actual
        ):
            errors.append(f"column {column} is {actual}, not {expected}")
        select_exprs.append(f"CAST(`{source_name}` AS {expected}) AS {column}")
    if errors:
        raise SchemaError(f"table {name}: {'; '.join(errors)}")
    return df.selectExpr(*select_exprs)
