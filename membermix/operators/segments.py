"""Select stores by segment filters or by a cohort locked in another period."""

from collections.abc import Sequence
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, coalesce, col, expr, lit

from membermix.dates import DayRange
from membermix.functions.calendar import day_literal
from membermix.functions.stores import mix_band, store_number
from membermix.functions.text import null_to_empty
from membermix.operators.ranges import RANGE_COLUMNS
from membermix.runtime import checkpoint_eagerly


@dataclass(frozen=True)
class Segment:
    """The dashboard's four filters. Each is a literal or a column; null disables the filter.

    Attributes:
        bands: the mix bands to include. An empty list matches no stores.
        number_from, number_to: inclusive bounds on the store number. IDs without a number pass.
        store_type, hardware: a label that must match exactly. An empty string disables the filter.
    """

    bands: Column | list[int] | None = None
    number_from: Column | int | None = None
    number_to: Column | int | None = None
    store_type: Column | str | None = None
    hardware: Column | str | None = None

    def in_bands(self) -> Column:
        """Return whether a store's mix is in one of the selected bands."""
        bands = lit(self.bands).cast("array<int>")
        return bands.isNull() | array_contains(bands, mix_band(col("mix")))

    def in_number_range(self) -> Column:
        """Return whether a store's number, if it has one, is within the bounds."""
        number = store_number(col("store_id"))
        in_range = (number >= lit(self.number_from)) & (number <= lit(self.number_to))
        return coalesce(in_range, lit(True))

    def has_store_type(self) -> Column:
        """Return whether a store has the selected type label."""
        return _matches_filter("store_type", self.store_type)

    def has_hardware(self) -> Column:
        """Return whether a store has the selected hardware."""
        return _matches_filter("hardware", self.hardware)


def filter_stores(view: DataFrame, segment: Segment) -> DataFrame:
    """Return the stores in `view` that match all four filters."""
    matches_labels = segment.has_store_type() & segment.has_hardware()
    return view.filter(segment.in_bands() & segment.in_number_range() & matches_labels)


def lock_cohort(view: DataFrame, segment: Segment) -> DataFrame:
    """Checkpoint the matching store IDs so that later data changes cannot affect the cohort."""
    return checkpoint_eagerly(
        filter_stores(view, segment).select("store_id").distinct()
    )


def apply_cohort(
    view: DataFrame, cohort: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Inner join `view` to `cohort`, adding the cohort's columns. No segment filters are applied."""
    return view.join(cohort, [*keys, "store_id"])


def resolve_view_settings(saved_views: DataFrame, default_range: DayRange) -> DataFrame:
    """Fill in missing dates on saved views and add `lock_key`, which is null for unlocked views.

    The key serializes the lock's dates and filters, so changing either requires a new cohort.
    """
    lock_struct = "struct(lock_from, lock_to, bands, number_from, number_to, store_type, hardware)"
    return saved_views.select(
        "view_id",
        coalesce("date_from", day_literal(default_range.first)).alias("date_from"),
        coalesce("date_to", day_literal(default_range.last)).alias("date_to"),
        expr("struct(bands, number_from, number_to, store_type, hardware) AS filters"),
        "lock_from",
        "lock_to",
        expr(
            f"IF(lock_from IS NULL OR lock_to IS NULL, NULL, to_json({lock_struct})) AS lock_key"
        ),
    )


def get_lock_settings(settings: DataFrame) -> DataFrame:
    """Return the locked views in `settings`, with the lock range replacing the display range."""
    return settings.filter("lock_key IS NOT NULL").selectExpr(
        "view_id", "lock_key", "lock_from AS date_from", "lock_to AS date_to", "filters"
    )


def get_required_ranges(settings: DataFrame) -> DataFrame:
    """Return the union of the saved views' display ranges and lock ranges."""
    return settings.select(*RANGE_COLUMNS).union(
        get_lock_settings(settings).select(*RANGE_COLUMNS)
    )


def join_store_views(settings: DataFrame, store_views: DataFrame) -> DataFrame:
    """Join saved views to store views on date range, without applying filters or locks."""
    return store_views.join(settings, list(RANGE_COLUMNS))


def get_matching_stores(settings: DataFrame, store_views: DataFrame) -> DataFrame:
    """Return one row per saved view and store in its range that matches the view's filters."""
    view_filters = Segment(*(col(f"filters.{field.name}") for field in fields(Segment)))
    return filter_stores(join_store_views(settings, store_views), view_filters)


def build_cohorts(locks: DataFrame, store_views: DataFrame) -> DataFrame:
    """Return each lock's stores and `locked_mix`. An empty cohort is one row with a null store."""
    cohort_stores = get_matching_stores(locks, store_views).selectExpr(
        "view_id", "store_id", "mix AS locked_mix"
    )
    return locks.select("view_id", "lock_key").join(cohort_stores, "view_id", "left")


def get_cohort_stores(
    settings: DataFrame, store_views: DataFrame, cohorts: DataFrame
) -> DataFrame:
    """Return one row per locked view and cohort store that has data in the display range."""
    return apply_cohort(
        join_store_views(settings, store_views), cohorts, ["view_id", "lock_key"]
    )


def get_visible_stores(
    settings: DataFrame, store_views: DataFrame, cohorts: DataFrame
) -> DataFrame:
    """Return each saved view's stores: its cohort if locked, otherwise those matching its filters."""
    filtered = get_matching_stores(settings.filter("lock_key IS NULL"), store_views)
    locked = get_cohort_stores(settings, store_views, cohorts)
    return filtered.unionByName(locked.drop("locked_mix")).select(
        "view_id", *store_views.columns
    )


def _matches_filter(column: str, value: Column | str | None) -> Column:
    filter_value = null_to_empty(lit(value))
    return (filter_value == "") | (col(column) == filter_value)
