"""Dashboard filters, cohorts, metrics and map layers, computed from snapshot data.

`dashboard_refresh` reads the exported files. The other plans compute the same compact rows
directly from the source, unless `snapshot` points to the directory of an existing export.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from membermix.dates import DayRange
from membermix.functions.stores import mix_band
from membermix.jobs.dashboard import Dashboard
from membermix.jobs.sync import materialize_store_days
from membermix.operators import panels, segments, views
from membermix.operators.compact import compact_store_days
from membermix.operators.mix import store_daily
from membermix.plans.period import FIRST_DAY, LAST_DAY, DateLike
from membermix.plans.snapshot import publish_and_load_snapshot
from membermix.runtime import checkpoint_eagerly, new_scratch_path
from membermix.sources.snapshot import read_snapshot
from membermix.sources.source import FileSource, Source


def load_snapshot_rows(
    source: Source,
    today: DateLike,
    days: DayRange | None = None,
    snapshot: str | None = None,
) -> DataFrame:
    """Read compact store-days from `snapshot`, or compute them from the source as of `today`.

    The result may include rows outside `days`.
    """
    if snapshot:
        return read_snapshot(source.spark, snapshot, days).store_daily
    load_range = DayRange.through(source.rules.first_day, today)
    if days is not None:
        load_range = DayRange(
            max(load_range.first, days.first), min(load_range.last, days.last)
        )
    return compact_store_days(store_daily(*materialize_store_days(source, load_range)))


def load_snapshot_view(
    source: Source, today: DateLike, days: DayRange, snapshot: str | None = None
) -> DataFrame:
    """Load the store view for `days`; see `load_snapshot_rows`."""
    return views.build_snapshot_store_view(
        load_snapshot_rows(source, today, days, snapshot), days
    )


def load_view_settings(source: Source, today: DateLike) -> DataFrame:
    """Load the source's saved views, with default dates resolved relative to `today`."""
    return segments.resolve_view_settings(
        source.table("saved_views"), DayRange.recent(today)
    )


def open_dashboard(spark: SparkSession, out: str | None) -> Dashboard:
    """Open the dashboard tables in `out`, or in a new scratch directory in shared storage."""
    return Dashboard(spark, out or new_scratch_path(spark, "dashboard"))


def dashboard_segment_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    today: DateLike = LAST_DAY,
    snapshot: str | None = None,
) -> DataFrame:
    """Return the stores in each saved view's date range that match its four filters."""
    source = FileSource(spark, data_dir)
    settings = load_view_settings(source, today)
    store_days = load_snapshot_rows(source, today, snapshot=snapshot)
    store_views = views.build_snapshot_store_views(store_days, settings)
    return segments.get_matching_stores(settings, store_views).select(
        "view_id",
        "store_id",
        mix_band(col("mix")).alias("band"),
        "store_type",
        "mix",
        "amt",
    )


def store_type_facet(
    spark: SparkSession,
    data_dir: str,
    *,
    today: DateLike = LAST_DAY,
    snapshot: str | None = None,
) -> DataFrame:
    """Return the store type filter options available in each saved view's date range."""
    source = FileSource(spark, data_dir)
    settings = load_view_settings(source, today)
    store_days = load_snapshot_rows(source, today, snapshot=snapshot)
    store_views = views.build_snapshot_store_views(store_days, settings)
    return panels.get_store_type_options(
        segments.join_store_views(settings, store_views), "view_id"
    )


def dashboard_cohort_lock(
    spark: SparkSession,
    data_dir: str,
    *,
    today: DateLike = LAST_DAY,
    out: str | None = None,
) -> DataFrame:
    """Freeze each locked view's cohort and return its stores' metrics for the display range."""
    settings, store_views, cohorts = _load_views_and_freeze_cohorts(
        spark, data_dir, today, out
    )
    return segments.get_cohort_stores(settings, store_views, cohorts).select(
        "view_id", "store_id", "locked_mix", "mix", "amt", "tc"
    )


def cohort_store_locations(
    spark: SparkSession,
    data_dir: str,
    *,
    today: DateLike = LAST_DAY,
    out: str | None = None,
) -> DataFrame:
    """List each locked view's cohort by store number, with coordinates from the display range."""
    settings, store_views, cohorts = _load_views_and_freeze_cohorts(
        spark, data_dir, today, out
    )
    stores_in_range = segments.join_store_views(settings, store_views)
    return panels.locate_stores(
        cohorts.filter("store_id IS NOT NULL"), stores_in_range, "view_id"
    )


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    today: DateLike = LAST_DAY,
    out: str | None = None,
) -> DataFrame:
    """Sync, export and write every saved view's panels, then return each view's headline metrics."""
    snapshot = publish_and_load_snapshot(spark, data_dir, (today,), out)
    saved_views = FileSource(spark, data_dir).table("saved_views")
    dashboard = open_dashboard(spark, out)
    dashboard.refresh_from_snapshot(snapshot, saved_views, today)
    return dashboard.headlines.read()


def dashboard_headline(
    spark: SparkSession,
    data_dir: str,
    *,
    date_from: DateLike = FIRST_DAY,
    date_to: DateLike = LAST_DAY,
    segment: segments.Segment = segments.Segment(),
    snapshot: str | None = None,
) -> DataFrame:
    """Return one row with the store count and weighted, max and min mix for a range and segment."""
    days = DayRange.through(date_from, date_to)
    view = load_snapshot_view(FileSource(spark, data_dir), days.last, days, snapshot)
    return panels.compute_headline_metrics(segments.filter_stores(view, segment))


def map_heat_points(
    spark: SparkSession,
    data_dir: str,
    *,
    date_from: DateLike = FIRST_DAY,
    date_to: DateLike = LAST_DAY,
    snapshot: str | None = None,
) -> DataFrame:
    """Return a date range's heat map: one point per store with coordinates, weighted by its mix."""
    days = DayRange.through(date_from, date_to)
    return panels.heat_points(
        load_snapshot_view(FileSource(spark, data_dir), days.last, days, snapshot)
    )


def map_marker_features(
    spark: SparkSession,
    data_dir: str,
    *,
    date_from: DateLike | None = None,
    date_to: DateLike | None = None,
    today: DateLike = LAST_DAY,
    snapshot: str | None = None,
) -> DataFrame:
    """Return the map's store markers and tooltips. The range defaults to the last eight days."""
    days = DayRange.recent(today, date_from, date_to)
    return panels.markers(
        load_snapshot_view(FileSource(spark, data_dir), today, days, snapshot)
    )


def _load_views_and_freeze_cohorts(
    spark: SparkSession, data_dir: str, today: DateLike, out: str | None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    source = FileSource(spark, data_dir)
    settings = load_view_settings(source, today).filter("lock_key IS NOT NULL")
    ranges = segments.get_required_ranges(settings)
    store_views = checkpoint_eagerly(
        views.build_snapshot_store_views(load_snapshot_rows(source, today), ranges)
    )
    return (
        settings,
        store_views,
        open_dashboard(spark, out).freeze_cohorts(settings, store_views),
    )
