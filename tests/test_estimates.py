"""Tests comparing sketch- and sample-based estimates with exact results."""

import numpy as np
import pytest

from membermix.operators.estimates import find_frequent_members, in_sample
from membermix.plans import estimates
from membermix.plans.live_sql import VALIDATED_REQUESTS
from membermix.sources.source import FileSource
from tests.support import rows_of, run_sql, load_sales_pandas, get_sample_data_dir


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, awkward_dir):
    return get_sample_data_dir("sf0.1") if request.param == "sample" else awkward_dir


@pytest.fixture(scope="module")
def sales(data_dir):
    return load_sales_pandas(data_dir)


def assert_close_counts(estimated, exact):
    estimated = np.asarray(estimated)
    exact = np.asarray(exact)
    error = np.abs(estimated - exact)
    assert (error <= np.maximum(0.05 * exact, 2)).mean() >= 0.99
    assert (error <= np.maximum(0.15 * exact, 4)).all()
    assert ((estimated == 0) == (exact == 0)).all()


def test_approx_distinct_members_per_store_and_month(spark, data_dir, sales):
    keys = ["shop_code", "month_start"]
    actual = (
        estimates.approx_store_members(spark, data_dir)
        .toPandas()
        .set_index(keys)
        .sort_index()
    )
    member_ids = sales.groupby(keys).card
    assert actual.member_orders.to_dict() == member_ids.count().to_dict()
    assert_close_counts(actual.members_estimate, member_ids.nunique())


def test_approx_distinct_members_per_requested_range(spark, data_dir, sales):
    actual = estimates.approx_range_members(spark, data_dir).toPandas()
    valid_requests = run_sql(
        f"FROM ({VALIDATED_REQUESTS}) WHERE outcome = 'ok'", data_dir
    )
    assert sorted(actual.request_id) == sorted(valid_requests["request_id"].to_pylist())

    member_sales = sales[sales.is_member].sort_values("biz_date")
    dates = member_sales.biz_date.to_numpy()
    member_ids = member_sales.card.factorize()[0]
    ranges = actual.drop(columns="request_id").drop_duplicates()
    assert not ranges.duplicated(["date_from", "date_to"]).any()
    ids_per_range = [
        member_ids[dates.searchsorted(date_from) : dates.searchsorted(date_to, "right")]
        for date_from, date_to in zip(ranges.date_from, ranges.date_to)
    ]
    assert list(ranges.member_orders) == [len(ids) for ids in ids_per_range]
    assert_close_counts(
        ranges.members_estimate,
        [np.count_nonzero(np.bincount(ids)) for ids in ids_per_range],
    )


def test_ticket_quantiles_are_observed_prices_within_rank_error(spark, data_dir, sales):
    prices_by_group = dict(
        list(sales[sales.price > 0].groupby(["month_start", "is_member"]).price)
    )
    actual = estimates.approx_ticket_quantiles(spark, data_dir).collect()
    assert len(actual) == len(prices_by_group)
    for month, is_member, order_count, *quantiles in actual:
        prices = prices_by_group[month, is_member]
        assert order_count == len(prices) and quantiles == sorted(quantiles)
        for probability, price in zip((0.25, 0.5, 0.9, 0.99), map(float, quantiles)):
            assert (prices == price).any()
            assert (prices < price).sum() <= (probability + 0.005) * order_count + 1
            assert (prices <= price).sum() >= (probability - 0.005) * order_count - 1


def test_finds_all_frequent_members_across_partitions(spark, data_dir, sales):
    repartitioned_df = FileSource(spark, data_dir).sales().repartition(20)
    actual = find_frequent_members(repartitioned_df).toPandas().set_index("member_id")
    exact = sales.card.value_counts()
    total = exact.sum()
    assert set(actual.total_orders) == {total}
    assert set(exact[exact >= 0.002 * total].index) <= set(actual.index)
    assert (exact[actual.index] >= 0.001 * total).all()
    assert (actual.orders_estimate - exact[actual.index]).abs().max() <= 0.001 * total


def test_ten_percent_sample_estimates_monthly_mix(spark, data_dir, sales):
    sales_by_month = dict(list(sales.fillna({"price": 0}).groupby("month_start")))
    actual = estimates.sampled_monthly_mix(spark, data_dir).collect()
    assert len(actual) == len(sales_by_month)
    for month, order_count, sample_size, estimate in actual:
        price = sales_by_month[month].price
        member_price = price * sales_by_month[month].is_member
        assert order_count == len(price)
        assert abs(sample_size - order_count / 10) <= 2 * order_count**0.5
        if order_count >= 1000:
            share = member_price.sum() / price.sum()
            standard_error = (
                300 * np.linalg.norm(member_price - share * price) / price.sum()
            )
            assert abs(estimate - 100 * share) <= 6 * standard_error


def test_sampling_is_independent_of_row_order(spark, awkward_dir):
    orders_df = FileSource(spark, awkward_dir).orders()
    reordered_df = spark.createDataFrame(
        orders_df.toArrow().sort_by("price"), orders_df.schema
    )
    assert rows_of(orders_df.where(in_sample(0.1))) == rows_of(
        reordered_df.where(in_sample(0.1))
    )
