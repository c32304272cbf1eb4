"""Helpers for building test tables and comparing results."""

import math
import os
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from membermix.operators.orders import extract_sales
from membermix.plans.common_sql import MONTH_START, SALES
from membermix.sources.schemas import SOURCE_TABLES, Schema, to_ddl

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "array<int>": pa.list_(pa.int32()),
}
_STRING_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal(18,2)": Decimal,
}


def get_sample_data_dir(scale: str) -> str:
    """Return the directory of the sample source tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            f"set TEST_DATA_DIR to the folder that holds the sample tables {scale}"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_arrow_table(schema: Schema, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts.

    Missing values become null. Dates, timestamps and decimals may be given as strings.
    """
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]

    def build_column(name: str, dtype: str) -> pa.Array:
        values = [record.get(name) for record in records]
        if dtype in _STRING_PARSERS:
            values = [
                None if value is None else _STRING_PARSERS[dtype](str(value))
                for value in values
            ]
        return pa.array(values, _ARROW_TYPES[dtype])

    return pa.table({name: build_column(name, dtype) for name, dtype in schema.items()})


def make_df(spark: SparkSession, schema: Schema, rows: list) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), to_ddl(schema))


def with_ids(rows: list[tuple], start: int = 1) -> list[tuple]:
    """Prepend a sequential ID to each row."""
    return [(row_id, *row) for row_id, row in enumerate(rows, start)]


def make_sales_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build completed sales from (UTC timestamp, store, member ID, price) tuples."""
    orders = with_ids(
        [(ts, store, "20", member_id, price) for ts, store, member_id, price in rows]
    )
    return extract_sales(make_df(spark, SOURCE_TABLES["pos_orders"], orders))


def write_source(data_dir: Path, **tables: list) -> str:
    """Write all source tables to `data_dir` as Parquet. Tables not provided are empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in SOURCE_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_streamable_source(data_dir: Path, **tables: list) -> str:
    """Like `write_source`, but write each table as a directory so files can be appended."""
    for name, schema in SOURCE_TABLES.items():
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        table = make_arrow_table(schema, tables.get(name, []))
        pq.write_table(table, data_dir / f"{name}.parquet" / "first.parquet")
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(table_path)).create_view(table_path.stem)
        return conn.sql(sql).to_arrow_table()


def load_sales_pandas(data_dir: str) -> pd.DataFrame:
    """Load sales into pandas via DuckDB, for computing expected values independently of Spark."""
    sql = f"""
        SELECT order_id, created_at, shop_code, price::DOUBLE AS price, biz_date, is_member,
               if(is_member, member_id, NULL) AS card, {MONTH_START} AS month_start,
               hour(created_at + INTERVAL 8 HOUR) AS local_hour
        FROM {SALES}
    """
    return run_sql(sql, data_dir).to_pandas()


def rows_of(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return rows as sorted tuples, with dates and timestamps as strings and decimals as floats."""

    def normalize(value):
        if isinstance(value, date):
            return str(value)
        return float(value) if isinstance(value, Decimal) else value

    table = result if isinstance(result, pa.Table) else result.toArrow()
    selected = table.select(columns or table.schema.names)
    return [tuple(map(normalize, row)) for row in _sorted_rows(selected)]


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that schema and rows match the query, within float tolerance; return the row count."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names, expected.schema.names
    assert actual.schema.types == expected.schema.types, expected.schema
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"
    return len(actual)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-12, abs_tol=1e-11)
    return found == expected
