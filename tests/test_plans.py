"""Compare every plan that can be expressed in SQL with its reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from membermix.plans import (
    archive,
    archive_sql,
    audits,
    audits_sql,
    dashboard,
    dashboard_sql,
    geo,
    geo_sql,
    history,
    history_sql,
    ingest,
    ingest_sql,
    live,
    live_sql,
    members,
    members_sql,
    reports,
    reports_sql,
    snapshot,
    snapshot_sql,
    sync,
    sync_sql,
)
from tests.support import assert_matches_sql, run_sql, get_sample_data_dir

REFERENCE_SQL = {
    sync.store_daily_mix: sync_sql.STORE_DAILY,
    sync.overall_daily_mix: sync_sql.OVERALL_DAILY,
    sync.sync_full: sync_sql.STORE_DAILY,
    sync.sync_overall_daily: sync_sql.STORED_OVERALL_DAILY,
    sync.sync_run_log: sync_sql.RUN_LOG,
    sync.sync_restart: sync_sql.DAILY_TABLE_RECONCILIATION,
    sync.source_range_extract: sync_sql.EXTRACTED_ORDERS,
    snapshot.snapshot_export: snapshot_sql.COMPACT_STORE_DAYS,
    snapshot.snapshot_document_export: snapshot_sql.COMPACT_STORE_DAYS,
    snapshot.snapshot_export_overall: snapshot_sql.COMPACT_OVERALL_DAYS,
    snapshot.sync_then_export: snapshot_sql.SNAPSHOT_META,
    snapshot.snapshot_store_view: snapshot_sql.RANKED_RECENT_VIEW,
    dashboard.dashboard_segment_filter: dashboard_sql.MATCHING_STORES,
    dashboard.store_type_facet: dashboard_sql.STORE_TYPE_OPTIONS,
    dashboard.dashboard_cohort_lock: dashboard_sql.COHORT_STORES,
    dashboard.cohort_store_locations: dashboard_sql.COHORT_LOCATIONS,
    dashboard.dashboard_refresh: dashboard_sql.VIEW_HEADLINES,
    dashboard.dashboard_headline: dashboard_sql.PERIOD_HEADLINE,
    dashboard.map_heat_points: dashboard_sql.HEAT_POINTS,
    dashboard.map_marker_features: dashboard_sql.MARKERS,
    live.live_store_query: live_sql.LIVE_STORES,
    live.live_overall_query: live_sql.LIVE_OVERALL,
    live.live_answer: live_sql.LIVE_RESPONSE,
    live.live_store_view: live_sql.LIVE_VIEW,
    live.store_list: live_sql.STORE_LIST,
    live.mix_band_legend: live_sql.BAND_LEGEND,
    live.live_dashboard_refresh: live_sql.LIVE_VIEW_HEADLINES,
    live.live_request_validation: live_sql.VALIDATED_REQUESTS,
    live.live_request_batch: live_sql.REQUEST_TOTALS,
    live.live_request_stores: live_sql.REQUESTED_STORES,
    archive.snapshot_document_load: archive_sql.DOCUMENT_ROWS,
    archive.snapshot_archive_merge: archive_sql.MERGED_HISTORY,
    archive.warehouse_restore: archive_sql.RESTORED_STORE_DAILY,
    archive.snapshot_document_rollup: archive_sql.DOCUMENT_STORE_VIEWS,
    archive.snapshot_document_check: archive_sql.DOCUMENT_VERDICTS,
    ingest.order_feed_quarantine: ingest_sql.REJECTED_MESSAGES,
    ingest.order_feed_load: ingest_sql.INSERTED_ORDERS,
    ingest.order_changes_merge: ingest_sql.MERGED_ORDERS,
    ingest.corrected_days_repair: ingest_sql.STORE_DAY_REPAIRS,
    audits.order_exclusion_audit: audits_sql.ORDER_OUTCOMES,
    audits.store_dimension_audit: audits_sql.STORE_CODES,
    audits.double_submitted_orders: audits_sql.REPEATED_ORDERS,
    audits.missed_late_orders: audits_sql.MISSED_LATE_ORDERS,
    audits.snapshot_live_reconciliation: audits_sql.RECONCILED_VIEWS,
    reports.daily_mix_ranking: reports_sql.DAILY_RANKING,
    reports.mix_by_area_type_month: reports_sql.AREA_TYPE_MONTH_CUBE,
    reports.mix_by_weekday_hour: reports_sql.WEEKDAY_HOUR_MIX,
    reports.area_best_worst_stores: reports_sql.TOP_AND_BOTTOM_STORES,
    reports.store_rolling_mix: reports_sql.ROLLING_MIX,
    reports.store_weekly_change: reports_sql.WEEKLY_CHANGE,
    reports.band_migration: reports_sql.BAND_MIGRATION,
    reports.cohort_weekly_trend: reports_sql.COHORT_TREND,
    reports.mix_change_breakdown: reports_sql.MIX_CHANGE_EFFECTS,
    reports.low_mix_streaks: reports_sql.LOW_MIX_STREAKS,
    reports.store_trading_gaps: reports_sql.TRADING_GAPS,
    reports.store_day_mix_outliers: reports_sql.MIX_OUTLIERS,
    history.store_history_periods: history_sql.PERIOD_SALES,
    history.mix_by_type_as_of: history_sql.MONTHLY_MIX_BY_TYPE,
    history.digital_conversion_uplift: history_sql.CONVERSION_UPLIFT,
    history.store_details_backfill: history_sql.RESTATED_STORE_DAILY,
    geo.map_tile_mix: geo_sql.TILE_TOTALS,
    geo.nearest_store_benchmark: geo_sql.NEIGHBOUR_BENCHMARK,
    geo.store_trade_zones: geo_sql.TRADE_ZONES,
    members.member_ticket_comparison: members_sql.TICKET_COMPARISON,
    members.member_activity_profile: members_sql.ACTIVITY_PROFILES,
    members.member_retention_cohorts: members_sql.RETENTION_COHORTS,
    members.new_returning_member_sales: members_sql.SALES_BY_BUYER_TYPE,
    members.shared_card_inflation: members_sql.SHARED_CARDS,
    members.store_member_overlap: members_sql.MEMBER_OVERLAP,
}

MAIN_FLOWS = [
    sync.sync_full,
    snapshot.snapshot_export,
    dashboard.dashboard_refresh,
    live.live_store_view,
    ingest.order_feed_load,
    archive.snapshot_document_load,
    geo.nearest_store_benchmark,
    geo.store_trade_zones,
]


def submit_comparisons(spark, plans, data_dir):
    """Yield a dict mapping each plan to the future of its comparison with the reference SQL.

    The comparisons run concurrently because small Spark jobs spend most of their time waiting.
    """

    def compare_with_sql(plan):
        return assert_matches_sql(plan(spark, data_dir), REFERENCE_SQL[plan], data_dir)

    pool = ThreadPoolExecutor(4)
    yield {plan: pool.submit(compare_with_sql, plan) for plan in plans}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def on_awkward_rows(spark, awkward_dir):
    yield from submit_comparisons(spark, REFERENCE_SQL, awkward_dir)


@pytest.fixture(scope="module")
def on_sample_tables(spark):
    yield from submit_comparisons(spark, MAIN_FLOWS, get_sample_data_dir("sf0.01"))


@pytest.mark.parametrize("plan", REFERENCE_SQL)
def test_matches_sql_on_edge_cases(on_awkward_rows, plan):
    assert on_awkward_rows[plan].result() > 0


@pytest.mark.parametrize("plan", MAIN_FLOWS)
def test_matches_sql_on_sample_tables(on_sample_tables, plan):
    assert on_sample_tables[plan].result() > 0


@pytest.mark.parametrize(
    ("plan", "order"),
    [
        (sync.store_daily_mix, ["biz_date", "member_ratio", "shop_code"]),
        (sync.overall_daily_mix, ["biz_date"]),
        (live.live_answer, ["row_pos", "sc"]),
    ],
)
def test_output_has_expected_sort_order(spark, awkward_dir, plan, order):
    sorted_sql = f"SELECT {', '.join(order)} FROM ({REFERENCE_SQL[plan]}) ORDER BY ALL NULLS FIRST"
    actual = plan(spark, awkward_dir).toArrow().select(order)
    assert actual.to_pylist() == run_sql(sorted_sql, awkward_dir).to_pylist()
