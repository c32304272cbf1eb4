"""Scalability tests: scan pruning, join strategies and correctness across partitions."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql.functions import spark_partition_id

from membermix.operators.components import assign_components
from membermix.operators.network import compute_member_overlap, count_store_transitions
from membermix.operators.orders import make_order_id_filter
from membermix.operators.ranking import compute_value_ranks
from membermix.operators.skew import broadcast_if_small, salted_join
from membermix.plans import audits, geo, geo_sql, history, live, reports, sync
from tests.support import (
    assert_matches_sql,
    make_df,
    rows_of,
    make_sales_df,
    write_source,
)


@pytest.fixture
def many_small_tasks(spark):
    """Keep small test data in multiple partitions and Arrow batches to mimic large inputs."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(scope="module")
def skewed_orders():
    """Return orders where about half belong to one card, many with identical timestamps."""
    rng = random.Random(1)
    timestamps = [datetime(2026, 6, 1) + timedelta(hours=hours) for hours in range(4)]
    cards = ["HOUSE"] * 150 + [f"M{i}" for i in range(150)]
    return [(*map(rng.choice, (timestamps, "ABCDEFG", cards)), 1) for _ in range(900)]


def get_physical_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_scan_pushes_down_filters_and_prunes_columns(spark, small_dir, capsys):
    plan = get_physical_plan(sync.store_daily_mix(spark, small_dir), capsys)
    assert "GreaterThanOrEqual(created_at,2025-12-31T16:00)" in plan
    assert "LessThan(created_at,2026-06-30T16:00)" in plan
    assert "EqualTo(status,20)" in plan
    assert "order_id" not in plan and "received_at" not in plan


@pytest.mark.parametrize(
    "report",
    [
        sync.store_daily_mix,
        live.live_request_batch,
        audits.double_submitted_orders,
        history.mix_by_type_as_of,
        history.digital_conversion_uplift,
        reports.store_trading_gaps,
    ],
)
def test_range_and_as_of_lookups_use_equi_joins_without_python_udfs(
    spark, small_dir, capsys, report
):
    plan = get_physical_plan(report(spark, small_dir), capsys)
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "Python")
    )


def test_transitions_are_counted_across_partitions_of_hot_key(
    spark, skewed_orders, many_small_tasks
):
    expected, last_store = Counter(), {}
    for _, store, card, _ in sorted(skewed_orders, key=lambda order: order[0]):
        expected[last_store.get(card), store] += 1
        last_store[card] = store
    actual = rows_of(count_store_transitions(make_sales_df(spark, skewed_orders)))
    assert {
        (origin, target): order_count for origin, target, order_count in actual
    } == expected


def test_member_overlap_is_exact_across_blocks(spark, skewed_orders, many_small_tasks):
    cards_by_store = {
        code: {o[2] for o in skewed_orders if o[1] == code} for code in "ABCDEFG"
    }
    assert rows_of(
        compute_member_overlap(make_sales_df(spark, skewed_orders)).drop("jaccard")
    ) == [
        (
            a,
            b,
            len(cards_by_store[a] & cards_by_store[b]),
            len(cards_by_store[a]),
            len(cards_by_store[b]),
        )
        for a, b in combinations(cards_by_store, 2)
    ]


def test_ranks_are_exact_across_signs_and_magnitudes(spark, many_small_tasks):
    rng = random.Random(2)
    values = [
        rng.randint(-(10**digits), 10**digits)
        for digits in range(18)
        for _ in range(20)
    ]
    df = make_df(
        spark, {"key": "string", "value": "bigint"}, [("k", value) for value in values]
    )
    assert rows_of(compute_value_ranks(df, ["key"], "value")) == [
        (
            "k",
            value,
            values.count(value),
            sum(other < value for other in values),
            len(values),
        )
        for value in sorted(set(values))
    ]


def test_connected_components_span_long_paths(spark):
    paths = [[f"{prefix}{i:02}" for i in range(40)] for prefix in "ab"] + [["alone"]]
    nodes_df = make_df(
        spark, {"node": "string"}, [(node,) for path in paths for node in path]
    )
    edges = [edge for path in paths for edge in zip(path, path[1:])]
    edges_df = make_df(spark, {"a": "string", "b": "string"}, edges)
    groups = (
        assign_components(nodes_df, "node", edges_df).toPandas().groupby("component")
    )
    assert sorted(sorted(group.node) for _, group in groups) == sorted(paths)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_distributes_hot_keys_and_matches_plain_join(
    spark, many_small_tasks, how
):
    keys = [1] * 200 + [2] * 200 + [None] * 200 + [3, 3, 4]
    skewed_df = make_df(spark, {"id": "bigint", "key": "bigint"}, list(enumerate(keys)))
    lookup_df = make_df(
        spark, {"key": "bigint", "name": "string"}, [(1, "a"), (3, "b")]
    ).hint("merge")
    joined_df = salted_join(skewed_df, lookup_df, "key", "id", how, hot_key_rows=50)
    assert rows_of(joined_df) == rows_of(skewed_df.join(lookup_df, "key", how))
    partition_assignments = joined_df.withColumn(
        "task", spark_partition_id()
    ).toPandas()
    assert (
        partition_assignments.groupby(["key", "task"], dropna=False).size().max() < 120
    )


@pytest.mark.parametrize("scattered", [0, 1, 3, 120])
def test_spatial_grid_searches_match_brute_force(spark, tmp_path, scattered):
    rng = random.Random(scattered)
    points = [(121.5, 25.0)] * (1 + scattered // 3)
    for centre, spread in [
        ((121.5, 25.0), 0.1),
        ((121.5, 25.0), 0.00003),
        ((179.95, 84.9), 0.1),
    ]:
        points += [
            [x + rng.uniform(-spread, spread) for x in centre] for _ in range(scattered)
        ]
    points += [(rng.uniform(-180, 180), rng.uniform(-85, 85)) for _ in range(scattered)]
    locations = [
        {"row_id": n, "shopcode": f"S{n}", "lon": (lon + 180) % 360 - 180, "lat": lat}
        for n, (lon, lat) in enumerate(points)
    ]
    orders = [
        (n, "2026-06-01", f"S{n}", "20", "M" * (n % 2), n) for n in range(len(points))
    ]
    data_dir = write_source(tmp_path, shops_area=locations, pos_orders=orders)

    neighbours_df = geo.nearest_store_benchmark(spark, data_dir)
    assert assert_matches_sql(
        neighbours_df, geo_sql.NEIGHBOUR_BENCHMARK, data_dir
    ) == len(points)
    assert_matches_sql(
        geo.store_trade_zones(spark, data_dir), geo_sql.TRADE_ZONES, data_dir
    )


def test_order_ids_are_broadcast_only_within_row_limit(spark, capsys):
    orders_df = spark.range(10).toDF("order_id")
    batch_df = make_df(spark, {"order_id": "bigint"}, [(3,), (3,), (None,), (7,)])
    for limit, expect_broadcast in ((4, True), (3, False)):
        filter_orders = make_order_id_filter(batch_df, max_broadcast=limit)
        filter_orders(orders_df).explain("extended")
        assert ("strategy=broadcast" in capsys.readouterr().out) == expect_broadcast
        assert rows_of(filter_orders(orders_df)) == [(3,), (7,)]


def test_store_table_is_broadcast_only_within_row_limit(spark, capsys):
    for limit, expect_broadcast in ((4, True), (3, False)):
        spark.range(10).join(broadcast_if_small(spark.range(4), limit), "id").explain(
            "extended"
        )
        assert ("strategy=broadcast" in capsys.readouterr().out) == expect_broadcast
