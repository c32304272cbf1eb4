"""Live queries computed directly from the raw orders. Date ranges are inclusive at both ends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from membermix.dates import DayRange
from membermix.functions.calendar import day_literal
from membermix.functions.text import is_blank
from membermix.jobs.requests import (
    run_live_query,
    process_requests,
    write_live_response,
    get_rejected_requests_table,
)
from membermix.operators import live, panels, segments, views
from membermix.operators.mix import aggregate_totals
from membermix.operators.ranges import get_bounding_range
from membermix.operators.requests import (
    get_accepted_ranges,
    compute_range_totals_by_store,
    validate_requests,
)
from membermix.plans.dashboard import open_dashboard, load_view_settings
from membermix.plans.period import FIRST_DAY, LAST_DAY, DateLike
from membermix.runtime import (
    checkpoint_eagerly,
    new_scratch_path,
    materialize_to_parquet,
)
from membermix.sources.source import FileSource


def live_store_query(
    spark: SparkSession,
    data_dir: str,
    *,
    date_from: DateLike = FIRST_DAY,
    date_to: DateLike = LAST_DAY,
) -> DataFrame:
    """Return each store's sales and mix for a date range, with its name, type and coordinates."""
    source = FileSource(spark, data_dir)
    sales = source.sales(DayRange.through(date_from, date_to))
    return live.build_live_stores(aggregate_totals(sales, "shop_code"), source.stores())


def live_overall_query(
    spark: SparkSession,
    data_dir: str,
    *,
    date_from: DateLike = FIRST_DAY,
    date_to: DateLike = LAST_DAY,
) -> DataFrame:
    """Return chain-wide sales and mix for a date range, always as a single row."""
    date_range = DayRange.through(date_from, date_to)
    return live.build_live_overall(
        aggregate_totals(FileSource(spark, data_dir).sales(date_range)), date_range
    )


def live_answer(
    spark: SparkSession,
    data_dir: str,
    *,
    date_from: DateLike = FIRST_DAY,
    date_to: DateLike = LAST_DAY,
    out: str | None = None,
) -> DataFrame:
    """Return the chain total and stores sorted by mix, and write them as a single JSON response."""
    response = run_live_query(
        FileSource(spark, data_dir), DayRange.through(date_from, date_to)
    )
    write_live_response(response, out or new_scratch_path(spark, "answer"))
    return response.orderBy("row_pos")


def live_store_view(
    spark: SparkSession,
    data_dir: str,
    *,
    date_from: DateLike = FIRST_DAY,
    date_to: DateLike = LAST_DAY,
) -> DataFrame:
    """Build the dashboard's store view from a live query, ranked by ascending mix."""
    stores = live_store_query(spark, data_dir, date_from=date_from, date_to=date_to)
    return views.rank_by_mix(
        views.build_live_store_view(stores, DayRange.through(date_from, date_to))
    )


def store_list(
    spark: SparkSession,
    data_dir: str,
    *,
    date_from: DateLike = FIRST_DAY,
    date_to: DateLike = LAST_DAY,
) -> DataFrame:
    """List a live query's stores by store number, with type, date range label and formatted mix."""
    date_range = DayRange.through(date_from, date_to)
    store_view = live_store_view(spark, data_dir, date_from=date_from, date_to=date_to)
    range_columns = {
        "date_from": day_literal(date_range.first),
        "date_to": day_literal(date_range.last),
    }
    return panels.build_store_list(store_view.withColumns(range_columns))


def mix_band_legend(
    spark: SparkSession,
    data_dir: str,
    *,
    date_from: DateLike = FIRST_DAY,
    date_to: DateLike = LAST_DAY,
) -> DataFrame:
    """Aggregate a date range's stores, orders and sales into the map legend's ten mix bands."""
    sales = FileSource(spark, data_dir).sales(DayRange.through(date_from, date_to))
    return panels.build_band_legend(
        aggregate_totals(sales, "shop_code").filter(~is_blank(col("shop_code")))
    )


def live_dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    today: DateLike = LAST_DAY,
    out: str | None = None,
) -> DataFrame:
    """Refresh every saved view's panels from a single scan of the orders; return the headline metrics."""
    source = FileSource(spark, data_dir)
    settings = load_view_settings(source, today)
    ranges = segments.get_required_ranges(settings)
    store_days = checkpoint_eagerly(source.store_days(get_bounding_range(ranges)))
    store_views = views.build_live_store_views(store_days, source.stores(), ranges)
    dashboard = open_dashboard(spark, out)
    dashboard.refresh(settings, checkpoint_eagerly(store_views))
    return dashboard.headlines.read()


def live_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged request's validation outcome, HTTP status and, if accepted, UTC range."""
    return validate_requests(FileSource(spark, data_dir).table("range_requests"))


def live_request_batch(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Return chain-wide sales and mix for each accepted request, and write rejected ones to a table."""
    rejected_table = get_rejected_requests_table(
        spark, out or new_scratch_path(spark, "requests")
    )
    return process_requests(FileSource(spark, data_dir), rejected_table)


def live_request_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's sales and mix for every distinct date range in the accepted requests."""
    source = FileSource(spark, data_dir)
    ranges = materialize_to_parquet(
        get_accepted_ranges(validate_requests(source.table("range_requests")))
    )
    store_days = checkpoint_eagerly(source.store_days(get_bounding_range(ranges)))
    return compute_range_totals_by_store(ranges, store_days, source.stores())
