"""Tests for store views, filters, cohorts and panels on the small chain dataset."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, when

from membermix import DayRange
from membermix.jobs.dashboard import Dashboard
from membermix.operators import panels, segments, views
from membermix.operators.live import build_live_stores
from membermix.operators.mix import aggregate_totals
from membermix.operators.segments import Segment
from membermix.plans import audits, live
from membermix.plans.dashboard import load_snapshot_rows
from membermix.runtime import checkpoint_eagerly
from membermix.sources.schemas import SAVED_VIEWS
from tests.support import make_df, rows_of

JUNE = DayRange.through("2026-06-01", "2026-06-04")
DATES = {"date_from": JUNE.first, "date_to": JUNE.last}
ALL_STORES = ["POPUP", "TWI001", "TWI002", "TWI003", "TWI010"]


@pytest.fixture(scope="module")
def store_days(small):
    return checkpoint_eagerly(load_snapshot_rows(small, JUNE.last))


@pytest.fixture(scope="module")
def view(store_days):
    return checkpoint_eagerly(views.build_snapshot_store_view(store_days, JUNE))


def ids(df):
    return [store_id for (store_id,) in rows_of(df, "store_id")]


def test_snapshot_view_averages_over_days_with_data(view):
    columns = ("row_pos", "store_id", "mix", "amt_daily", "address", "store_type")
    assert rows_of(views.rank_by_mix(view), *columns) == [
        (1, "TWI003", 0, -10, "南店", "2"),
        (2, "TWI010", 0, 0, "丁市", ""),
        (3, "TWI002", 7.12, 800 / 3, "丙市2號", "數位店"),
        (4, "TWI001", 60, 500 / 3, "甲市乙區1號", "一般店"),
        (5, "POPUP", 100, 200000, "", ""),
    ]


def test_live_view_averages_over_calendar_days(spark, small_dir):
    view = live.live_store_view(spark, small_dir, **DATES)
    assert rows_of(
        view, "row_pos", "store_id", "mix", "amt_daily", "address", "lat"
    ) == [
        (1, "TWI010", 0, 0, "丁市", None),
        (2, "TWI002", 7.13, 200, "丙市", 24.14),
        (3, "TWI001", 60, 125, "甲市", 25.045),
        (4, "POPUP", 100, 150000, "", None),
        (5, "TWI003", 100, -7.5, "南店", None),
    ]


def test_reconciliation_classifies_snapshot_and_live_mismatches(spark, small_dir):
    reconciliation_df = audits.snapshot_live_reconciliation(spark, small_dir, **DATES)
    assert rows_of(
        reconciliation_df.filter("verdict <> 'equal'"), "store_id", "verdict"
    ) == [
        ("TWI002", "rounding"),
        ("TWI003", "negative_sales"),
    ]


def test_live_totals_include_blank_stores_and_are_zero_without_orders(spark, small_dir):
    full_range_df = live.live_overall_query(spark, small_dir, **DATES)
    assert rows_of(full_range_df) == [
        ("2026-06-01", "2026-06-04", 601310, 600447, 99.86, 11)
    ]
    no_orders_df = live.live_overall_query(
        spark, small_dir, date_from="2026-06-03", date_to="2026-06-03"
    )
    assert rows_of(no_orders_df) == [("2026-06-03", "2026-06-03", 0, 0, 0, 0)]


def test_live_query_fails_on_duplicate_store_code(small):
    dup_source = small.with_tables(shop=small.table("shop").union(small.table("shop")))
    with pytest.raises(PySparkException, match="more than once"):
        build_live_stores(
            aggregate_totals(small.sales(), "shop_code"), dup_source.stores()
        ).collect()


def test_store_attributes_come_from_first_day_even_if_null(store_days):
    updated_df = store_days.withColumn("sn", when(col("d") > "2026-06-01", "later"))
    view = views.build_snapshot_store_view(updated_df, JUNE)
    assert ("TWI001", "") in rows_of(view, "store_id", "shop_name")


@pytest.mark.parametrize(
    ("segment", "expected"),
    [
        (Segment(), ALL_STORES),
        (Segment(store_type="", hardware=""), ALL_STORES),
        (Segment(bands=[]), []),
        (Segment(bands=[9, 6, 12]), ["POPUP", "TWI001"]),
        (Segment(number_from=2, number_to=3), ["POPUP", "TWI002", "TWI003"]),
        (Segment(number_from=4), ["POPUP", "TWI010"]),
        (Segment(store_type="數位店"), ["TWI002"]),
        (Segment(hardware="T2"), []),
    ],
)
def test_filters(view, segment, expected):
    assert ids(segments.filter_stores(view, segment)) == expected


def test_panels(view):
    ((store_count, weighted_mix, max_mix, min_mix),) = rows_of(
        panels.compute_headline_metrics(view)
    )
    assert (store_count, round(weighted_mix, 2), max_mix, min_mix) == (5, 99.85, 100, 0)
    assert rows_of(panels.compute_headline_metrics(view.filter("false"))) == [
        (0, 0, 0, 0)
    ]
    assert rows_of(panels.get_store_type_options(view)) == [
        ("2", 1),
        ("一般店", 2),
        ("數位店", 3),
    ]
    assert ids(panels.heat_points(view)) == ["TWI001", "TWI002", "TWI003"]
    markers_df = panels.markers(view, scale=20)
    assert rows_of(markers_df, "color", "radius", "mix_text", "amount_text") == [
        ("#aaee00", 500 / 3 / 20, "60.0%", "NT$ 500"),
        ("#ffffff", 6, "0.0%", "NT$ -30"),
        ("#ffffff", 800 / 3 / 20, "7.1%", "NT$ 800"),
    ]


def test_locked_cohort_persists_across_date_ranges(store_days, view):
    cohort_df = segments.lock_cohort(view, Segment(bands=[0]))
    second_day_df = views.build_snapshot_store_view(
        store_days, DayRange.through("2026-06-02", "2026-06-02")
    )
    assert ids(cohort_df) == ["TWI002", "TWI003", "TWI010"]
    assert ids(segments.apply_cohort(second_day_df, cohort_df)) == ["TWI010"]


def test_stored_cohorts_ignore_new_data_until_view_is_edited(
    spark, store_days, tmp_path
):
    dashboard = Dashboard(spark, str(tmp_path))
    lock_range = {"lock_from": JUNE.first, "lock_to": JUNE.last}

    def refresh(df, third_view_bands):
        saved_views = [
            {"view_id": 1, "bands": [6], **lock_range},
            {"view_id": 2, "bands": [5], **lock_range},
            {"view_id": 3, "bands": third_view_bands, **lock_range},
            {"view_id": 4, "bands": [5]},
        ]
        settings = segments.resolve_view_settings(
            make_df(spark, SAVED_VIEWS, saved_views), JUNE
        )
        dashboard.refresh(
            settings, checkpoint_eagerly(views.build_snapshot_store_views(df, settings))
        )
        return rows_of(dashboard.headlines.read(), "view_id", "locked", "store_count")

    assert refresh(store_days, [9]) == [
        (1, True, 1),
        (2, True, 0),
        (3, True, 1),
        (4, False, 0),
    ]
    half_mix_df = store_days.withColumn("ma", col("ta") / 2)
    assert refresh(half_mix_df, [0]) == [
        (1, True, 1),
        (2, True, 0),
        (3, True, 2),
        (4, False, 3),
    ]
    assert rows_of(
        dashboard.store_lists.read().filter("view_id = 4"), "row_pos", "store_id"
    ) == [
        (1, "TWI001"),
        (2, "TWI002"),
        (3, "POPUP"),
    ]
    for layer in (dashboard.heat_points, dashboard.markers):
        assert ids(layer.read().filter("view_id = 4")) == ["TWI001", "TWI002"]


def test_hardware_filter_matches_caller_supplied_labels(view):
    labelled_df = view.withColumn("hardware", when(col("store_id") == "TWI002", "T2"))
    assert ids(segments.filter_stores(labelled_df, Segment(hardware="T2"))) == [
        "TWI002"
    ]
