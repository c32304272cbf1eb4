"""Test models against reference solutions, and predictions against held-out data."""

from datetime import date, datetime, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from membermix import DayRange
from membermix.models.dayparts import cluster_stores_by_daypart
from membermix.models.explanations import explain_mix_drops
from membermix.models.flow_rank import compute_store_pagerank
from membermix.models.forecast import forecast_stores
from membermix.models.member_outlook import predict_lapse_risk, predict_lifetime_value
from membermix.models.propensity import predict_member_propensity
from membermix.operators.mix import aggregate_store_day_totals
from membermix.sources.source import FileSource
from tests.chains import generate_patterned_chain
from tests.support import (
    rows_of,
    make_sales_df,
    load_sales_pandas,
    get_sample_data_dir,
    write_source,
)

START = date(2026, 6, 1)


@pytest.fixture(scope="module")
def sample_dir():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module", params=["habitual", "sf0.01", "sf0.1"])
def large_dir(request, tmp_path_factory):
    if request.param == "habitual":
        return write_source(
            tmp_path_factory.mktemp("habitual"), **generate_patterned_chain()
        )
    return get_sample_data_dir(request.param)


def to_pandas_by_store(df):
    return df.toPandas().set_index("shop_code").sort_index()


def between(sales, first_day, num_days):
    return sales[
        (sales.biz_date >= first_day)
        & (sales.biz_date < first_day + timedelta(num_days))
    ]


def test_pagerank_teleports_from_dangling_nodes(spark):
    orders = [
        ("2026-06-01", "A", "M", 1),
        ("2026-06-02", "B", "M", 1),
        ("2026-06-01", "C", "N", 1),
    ]
    ranks = to_pandas_by_store(
        compute_store_pagerank(make_sales_df(spark, orders), damping=0.1)
    )
    np.testing.assert_allclose(ranks.score, np.array([1, 1.1, 1]) / 3.1)


def check_kmeans_cost_ratio(spark, data_dir):
    """Assert that k-means converged and return its cost relative to a single-cluster baseline."""
    sales = load_sales_pandas(data_dir)
    counts = pd.crosstab(sales.shop_code, sales.local_hour)
    weights = counts.sum(axis=1).to_numpy()
    profiles = counts.to_numpy() / weights[:, None]

    clusters = to_pandas_by_store(
        cluster_stores_by_daypart(FileSource(spark, data_dir).sales())
    )
    cluster_counts = counts.groupby(clusters.cluster_id).sum().to_numpy()
    distances = np.linalg.norm(
        profiles[:, None] - cluster_counts / cluster_counts.sum(axis=1, keepdims=True),
        axis=2,
    )
    assert list(clusters.cluster_id.drop_duplicates()) == [0, 1, 2, 3]
    assert list(clusters.order_count) == list(weights)
    assigned_distances = distances[np.arange(len(distances)), clusters.cluster_id]
    np.testing.assert_allclose(clusters.distance, assigned_distances, atol=1e-9)
    np.testing.assert_allclose(clusters.distance, distances.min(axis=1), atol=1e-9)
    baseline_distances = np.linalg.norm(
        profiles - cluster_counts.sum(axis=0) / cluster_counts.sum(), axis=1
    )
    return (weights @ clusters.distance**2) / (weights @ baseline_distances**2)


def test_kmeans_converges_to_low_cost_solution(spark, sample_dir):
    assert check_kmeans_cost_ratio(spark, sample_dir) <= 0.5


def test_kmeans_converges_on_data_without_cluster_structure(spark, awkward_dir):
    assert check_kmeans_cost_ratio(spark, awkward_dir) < 1


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    hours = {"A": [1], "B": [1, 1], "C": [1, 2]}
    orders = [
        (datetime(2026, 6, 1, hour), code, None, 1)
        for code in hours
        for hour in hours[code]
    ]
    clusters_df = cluster_stores_by_daypart(make_sales_df(spark, orders))
    assert rows_of(clusters_df) == [("A", 1, 0, 0), ("B", 2, 0, 0), ("C", 2, 1, 0)]


def test_forecast_is_exact_for_constant_sales_and_uses_only_past_data(spark):
    days = [START - timedelta(days_ago) for days_ago in range(1, 22)]
    orders = [
        (day, "A", card, price)
        for day in days
        for card, price in (("M", 30), (None, 70))
    ]
    orders += [(START, "A", "M", 10**6), (START - timedelta(29), "CLOSED", "M", None)]
    orders += [(days[0], "REFUNDS", "M", -5), (days[1], "REFUNDS", None, None)]
    forecast = forecast_stores(
        aggregate_store_day_totals(make_sales_df(spark, orders)), START
    ).toPandas()
    assert len(forecast) == 28
    assert set(forecast.drop(columns="biz_date").round(9).itertuples(index=False)) == {
        ("A", 100, 30),
        ("REFUNDS", 0, 30),
    }


def test_forecast_uses_full_history_with_exponential_decay(spark):
    orders = [
        (START - timedelta(1), "A", None, 10),
        (START - timedelta(200), "A", "M", 10),
    ]
    forecast = forecast_stores(
        aggregate_store_day_totals(make_sales_df(spark, orders)), START
    ).toPandas()
    decay_weight = 0.5 ** (199 / 14)
    np.testing.assert_allclose(
        forecast.mix_forecast, 100 * decay_weight / (1 + decay_weight)
    )


def test_propensity_has_no_label_leakage_and_handles_cold_start(spark, small):
    scoring_df = make_sales_df(
        spark, [("2026-06-01", "NEW", card, None) for card in ("M", None)]
    )
    for history in ([], [("2026-05-01", "A", "M", 5)] * 3):
        training_df = make_sales_df(spark, history)
        predictions_df = predict_member_propensity(
            training_df, scoring_df, small.table("shop_config"), START
        )
        ((probability,),) = set(rows_of(predictions_df, "probability"))
        assert 0 < probability < 1


def test_propensity_is_robust_when_a_third_of_orders_are_duplicates(spark, sample_dir):
    source = FileSource(spark, sample_dir)
    order_df = make_sales_df(spark, [("2026-03-03 04:00:00", "TWI042", "HOUSE", 100)])
    duplicates_df = order_df.withColumn(
        "copy", expr("explode(sequence(1, 20000))")
    ).drop("copy")
    training_df = source.sales(DayRange.before(START)).unionByName(duplicates_df)
    scoring_df = source.sales(DayRange.since(START))
    predictions = predict_member_propensity(
        training_df, scoring_df, source.table("shop_config"), START
    ).toPandas()
    likelihood = np.where(
        predictions.is_member, predictions.probability, 1 - predictions.probability
    )
    assert -np.log(likelihood).mean() < np.log(2)


def test_lapse_probability_ignores_future_orders(spark, sample_dir):
    source = FileSource(spark, sample_dir)
    with_future_orders, without_future_orders = (
        rows_of(
            predict_lapse_risk(source.sales(days), START), "member_id", "probability"
        )
        for days in (None, DayRange.before(START))
    )
    assert with_future_orders == without_future_orders


@pytest.mark.parametrize("periods", [2, 3])
def test_lifetime_value_beats_naive_baselines_on_held_out_months(
    spark, large_dir, periods
):
    cutoff = date(2026, 6, 30) - timedelta(30 * periods)
    training_df = FileSource(spark, large_dir).sales(DayRange.before(cutoff))
    predictions = (
        predict_lifetime_value(training_df, cutoff, periods)
        .toPandas()
        .set_index("member_id")
    )
    sales = load_sales_pandas(large_dir)

    def sum_member_spend(first_day, num_days):
        totals = between(sales, first_day, num_days).groupby("card").price.sum()
        return totals.reindex(predictions.index, fill_value=0)

    actual = sum_member_spend(cutoff, 30 * periods)
    for months in (1, 3):
        baseline = (
            sum_member_spend(cutoff - timedelta(30 * months), 30 * months)
            * periods
            / months
        )
        assert (predictions.future_value - actual).abs().sum() < (
            baseline - actual
        ).abs().sum()
    order_count = (
        between(sales, cutoff, 30 * periods).card.isin(predictions.index).sum()
    )
    assert (
        predictions.future_value / predictions.expected_ticket
    ).sum() == pytest.approx(order_count, rel=0.25)


def test_survival_is_higher_for_regular_members_than_new_members(spark):
    orders = []
    for i in range(60):
        order_ages = {f"regular{i}": range(1 + i % 5, 120, 5)}
        order_ages[f"drifter{i}"] = [70, 40] + [10] * (i % 4 == 0)
        order_ages[f"newcomer{i}"] = [10]
        orders += [
            (START - timedelta(age), "A", card, 10)
            for card in order_ages
            for age in order_ages[card]
        ]
    predictions = (
        predict_lifetime_value(make_sales_df(spark, orders), START)
        .toPandas()
        .set_index("member_id")
    )
    assert predictions.survival["regular0"] == pytest.approx(1, abs=0.05)
    assert predictions.survival["newcomer0"] == pytest.approx(0.25, abs=0.05)


def explain_simulated_drop(source, is_affected, days=(1, 8, 15)):
    """Simulate three weeks of sales at six stores and explain the drop in member mix.

    In the second week, orders matching `is_affected(store, hour, card)` have no member card.
    """
    orders = []
    for day, store_index, hour in product(days, range(6), range(6)):
        store = f"S{store_index}"
        card = f"C{(store_index + hour) % 6}"
        recorded_card = (
            None if 8 <= day < 15 and is_affected(store, hour, card) else card
        )
        created_at = datetime(2026, 6, day, hour)
        orders += [
            (created_at, store, recorded_card, 10),
            (created_at, store, None, 10),
        ]
    store_dfs = source.table("shop_config"), source.table("shops_area")
    return (
        explain_mix_drops(make_sales_df(source.spark, orders), *store_dfs, 3)
        .sort("place")
        .collect()
    )


@pytest.mark.parametrize(
    ("lost", "culprit"),
    [
        (lambda store, hour, card: store == "S3", ("store", "S3")),
        (lambda store, hour, card: hour == 2, ("hour", "10")),
        (lambda store, hour, card: card == "C1", ("card", "C1")),
    ],
)
def test_simulated_drop_is_attributed_only_to_affected_segment(small, lost, culprit):
    (cause,) = explain_simulated_drop(small, lost)
    assert (cause.week_start, cause.dimension, cause.segment) == (
        date(2026, 6, 8),
        *culprit,
    )
    assert cause.chain_change == pytest.approx(-50 / 6)
    assert cause.contribution == pytest.approx(cause.chain_change)
    assert cause.partial_week and (cause.order_count, cause.previous_order_count) == (
        72,
        72,
    )


def test_two_root_causes_rank_first_and_second(small):
    card, store = explain_simulated_drop(
        small, lambda s, _, c: s == "S3" or c == "C1", range(1, 22)
    )
    assert (card.place, card.segment, card.mix_before, card.share_after) == (
        1,
        "C1",
        None,
        0,
    )
    assert (store.place, store.segment, store.mix_after) == (2, "S3", 0)
    assert card.share_before == pytest.approx(100 / 12)
    assert store.contribution + card.contribution == pytest.approx(store.chain_change)
    assert not store.partial_week


def test_drop_in_sparse_week_is_reported_and_flagged_as_partial(spark, small):
    orders = [(datetime(2026, 6, day), "A", "M", 10) for day in range(1, 8)] * 10
    sales_df = make_sales_df(spark, [*orders, (datetime(2026, 6, 9), "A", None, 10)])
    drops_df = explain_mix_drops(
        sales_df, small.table("shop_config"), small.table("shops_area"), 1
    )
    assert rows_of(drops_df, "chain_change", "order_count", "partial_week") == [
        (-100, 1, True)
    ]
