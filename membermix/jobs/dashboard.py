"""Materialize the dashboard panels for every saved view as tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from membermix.dates import DayRange
from membermix.operators import panels, segments
from membermix.operators.views import build_snapshot_store_views
from membermix.runtime import run_concurrently, checkpoint_eagerly
from membermix.sources.snapshot import Snapshot
from membermix.sources.table import Table

_STORE_KEY_FIELDS = {"view_id": "bigint", "store_id": "string"}
_STORE_LOCATION_FIELDS = {**_STORE_KEY_FIELDS, "lat": "double", "lng": "double"}

COHORTS_SCHEMA = {**_STORE_KEY_FIELDS, "lock_key": "string", "locked_mix": "double"}
HEADLINES_SCHEMA = {
    "view_id": "bigint",
    "locked": "boolean",
    "store_count": "bigint",
    "weighted_mix": "double",
    "max_mix": "double",
    "min_mix": "double",
}
HEAT_POINTS_SCHEMA = {**_STORE_LOCATION_FIELDS, "weight": "double"}
MARKERS_SCHEMA = {
    **_STORE_LOCATION_FIELDS,
    "store_type": "string",
    "hardware": "string",
    "address": "string",
    "color": "string",
    "radius": "double",
    "bar_width": "double",
    "mix_text": "string",
    "amount_text": "string",
}
STORE_LISTS_SCHEMA = {
    **_STORE_KEY_FIELDS,
    "row_pos": "bigint",
    "store_type": "string",
    "range_label": "string",
    "mix_text": "string",
}


class Dashboard:
    """Cohort and panel tables for all saved views, under one directory."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.cohorts = Table(
            spark,
            f"{base_dir}/cohorts",
            COHORTS_SCHEMA,
            key=("view_id", "lock_key", "store_id"),
        )
        self.headlines = Table(spark, f"{base_dir}/headlines", HEADLINES_SCHEMA)
        self.heat_points = Table(spark, f"{base_dir}/heat_points", HEAT_POINTS_SCHEMA)
        self.markers = Table(spark, f"{base_dir}/markers", MARKERS_SCHEMA)
        self.store_lists = Table(spark, f"{base_dir}/store_lists", STORE_LISTS_SCHEMA)

    def freeze_cohorts(
        self, settings_df: DataFrame, store_views_df: DataFrame
    ) -> DataFrame:
        """Write a cohort for each lock that has none yet, and return the cohorts for all locks.

        A stored cohort, even an empty one, is never recomputed, so later data cannot change it.
        `store_views_df` must cover the locks' date ranges.
        """
        locks_df = segments.get_lock_settings(settings_df)
        new_locks_df = locks_df.join(
            self.cohorts.read(), ["view_id", "lock_key"], "left_anti"
        )
        self.cohorts.write(segments.build_cohorts(new_locks_df, store_views_df))
        return self.cohorts.read().join(locks_df, ["view_id", "lock_key"], "left_semi")

    def refresh_from_snapshot(
        self, snapshot: Snapshot, saved_views_df: DataFrame, today: date | str
    ) -> None:
        """Rebuild every saved view's panels from `snapshot` as of `today`."""
        settings_df = segments.resolve_view_settings(
            saved_views_df, DayRange.recent(today)
        )
        ranges = segments.get_required_ranges(settings_df)
        self.refresh(
            settings_df,
            checkpoint_eagerly(
                build_snapshot_store_views(
                    checkpoint_eagerly(snapshot.store_daily), ranges
                )
            ),
        )

    def refresh(self, settings_df: DataFrame, store_views_df: DataFrame) -> None:
        """Overwrite all panels. `store_views_df` must cover the displayed and locked ranges."""
        cohorts_df = self.freeze_cohorts(settings_df, store_views_df)
        visible_stores_df = checkpoint_eagerly(
            segments.get_visible_stores(settings_df, store_views_df, cohorts_df)
        )
        all_views_df = settings_df.selectExpr(
            "view_id", "lock_key IS NOT NULL AS locked"
        )
        headlines_df = panels.compute_headline_metrics(
            all_views_df.join(visible_stores_df, "view_id", "left"), "view_id", "locked"
        )
        run_concurrently(
            self.spark,
            partial(self.headlines.replace, headlines_df),
            partial(
                self.heat_points.replace,
                panels.heat_points(visible_stores_df, "view_id"),
            ),
            partial(self.markers.replace, panels.markers(visible_stores_df, "view_id")),
            partial(
                self.store_lists.replace,
                panels.build_store_list(visible_stores_df, "view_id"),
            ),
        )
