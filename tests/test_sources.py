"""Tests for reading and extracting tables from file and JDBC sources."""

import json
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from membermix import ChainRules, DayRange
from membermix.cli import main
from membermix.jobs.extract import extract_range
from membermix.sources.schemas import POS_ORDERS, STORE_TABLES
from membermix.sources.source import (
    FileSource,
    JdbcSource,
    SchemaError,
    build_timeout_options,
)
from tests.support import make_arrow_table, make_df, rows_of

JUNE = DayRange.through("2026-06-01", "2026-06-04")


@pytest.fixture(scope="module")
def database_url(small):
    """Load the small dataset into Spark's bundled in-memory Derby and return its JDBC URL."""
    url = "jdbc:derby:memory:chain;create=true"
    for name in ("pos_orders", *STORE_TABLES):
        df = small.table(name)
        df = df.toDF(*map(str.upper, df.columns))
        db_table = "sales" if name == "pos_orders" else name
        df.write.jdbc(url, db_table)
    return url


def make_jdbc_source(spark, url, **options):
    rules = ChainRules(first_day=date(2026, 6, 1))
    return JdbcSource(
        spark, url, table_names={"pos_orders": "sales"}, rules=rules, **options
    )


@pytest.mark.parametrize(
    "days",
    [
        JUNE,
        None,
        DayRange.before(JUNE.last),
        DayRange.since(JUNE.last),
        DayRange(JUNE.last, JUNE.first),
        DayRange.through("1000-01-01", "9000-01-01"),
        DayRange.runs([JUNE.first, JUNE.last, JUNE.end]),
    ],
)
def test_jdbc_and_file_sources_return_same_orders(spark, small, database_url, days):
    jdbc_source = make_jdbc_source(spark, database_url, slice_hours=1000)
    assert rows_of(jdbc_source.orders(days)) == rows_of(small.orders(days))


def test_jdbc_range_extract_uses_partitioned_reads(
    spark, small, database_url, tmp_path
):
    jdbc_source = make_jdbc_source(spark, database_url, slice_hours=12)
    assert jdbc_source.orders(JUNE).rdd.getNumPartitions() == 8
    extract = extract_range(jdbc_source, JUNE, str(tmp_path))
    assert rows_of(extract.orders(), "order_id") == [(n,) for n in range(2, 16)]
    assert rows_of(extract.stores()) == rows_of(small.stores())


def test_live_query_uses_database_from_config_file(spark, database_url, tmp_path):
    config_path = tmp_path / "database.json"
    config_path.write_text(
        json.dumps({"url": database_url, "table_names": {"pos_orders": "sales"}})
    )
    date_args = ["--from=2026-06-01", "--through=2026-06-04"]
    main(
        ["live", f"--database={config_path}", *date_args, f"--output={tmp_path}/answer"]
    )
    (response,) = (
        json.loads(part.read_bytes()) for part in tmp_path.glob("answer/part-*")
    )
    assert response["query"] == {"from": "2026-06-01", "to": "2026-06-04"}
    assert response["overall"] == {"ta": 601310, "ma": 600447, "mr": 99.86, "oc": 11}
    store_rows = [
        (store["sn"], store["mr"], store["lon"]) for store in response["stores"]
    ]
    assert store_rows[:3] == [
        ("東店", 0, None),
        ("中店", 7.13, 120.68),
        ("北店", 60, 121.565),
    ]


def test_late_arrival_filter_is_pushed_down_to_database(spark, database_url, capsys):
    orders = [
        (n, "2026-06-01", "A", "20", None, 1, f"2026-06-0{n} 12:00:00")
        for n in (1, 2, 3)
    ]
    orders_df = make_df(spark, POS_ORDERS, orders).toDF(*map(str.upper, POS_ORDERS))
    orders_df.write.jdbc(database_url, "late")
    jdbc_source = JdbcSource(spark, database_url, table_names={"pos_orders": "late"})
    late_orders_df = jdbc_source.orders([JUNE], since=datetime(2026, 6, 2, 12))
    assert rows_of(late_orders_df, "order_id") == [(2,), (3,)]
    late_orders_df.explain()
    assert "Filter (" not in capsys.readouterr().out


def test_timeout_options_use_driver_specific_units():
    assert build_timeout_options("jdbc:mysql://made-up/chain", 15, 120) == {
        "queryTimeout": "120",
        "connectTimeout": "15000",
        "socketTimeout": "120000",
    }
    assert (
        build_timeout_options("jdbc:postgresql://made-up/chain", 1, 2)["socketTimeout"]
        == "2"
    )
    assert build_timeout_options("jdbc:derby:memory:chain", 1, 2) == {
        "queryTimeout": "2"
    }


def test_string_comparison_is_exact_regardless_of_database_collation(
    spark, database_url
):
    orders = [(1, "2026-06-01", "A", "20 "), (2, "2026-06-01", "TWI000 ", "20")]
    orders_df = make_df(spark, POS_ORDERS, orders).toDF(*map(str.upper, POS_ORDERS))
    column_types = "STATUS VARCHAR(8), SHOP_CODE VARCHAR(8)"
    orders_df.write.option("createTableColumnTypes", column_types).jdbc(
        database_url, "pos_orders"
    )
    assert rows_of(JdbcSource(spark, database_url).sales(JUNE), "order_id") == [(2,)]


def test_extract_does_not_overwrite_existing_output(small, tmp_path):
    extract_range(small, JUNE, str(tmp_path))
    with pytest.raises(AnalysisException, match="already exists"):
        extract_range(small, JUNE, str(tmp_path))


def test_schema_error_lists_missing_columns_and_type_mismatches(spark, tmp_path):
    schema = {**POS_ORDERS, "price": "double"}
    del schema["status"]
    pq.write_table(make_arrow_table(schema, []), tmp_path / "pos_orders.parquet")
    with pytest.raises(SchemaError, match="status is missing; column price is double"):
        FileSource(spark, str(tmp_path)).orders()


def test_file_source_widens_narrower_column_types(spark, tmp_path):
    shop_config = make_arrow_table(
        {"shop_code": "string", "digital": "boolean"}, [("A", True)]
    )
    pq.write_table(shop_config, tmp_path / "shop_config.parquet")
    assert rows_of(FileSource(spark, str(tmp_path)).table("shop_config")) == [("A", 1)]


def test_stores_use_latest_location_record(small):
    assert ("TWI001", "甲市") in rows_of(small.stores(), "shop_code", "addr1")
