"""DuckDB SQL equivalents of the plans in `membermix.plans.dashboard`."""

from collections.abc import Callable

from membermix.functions.stores import BAND_COLORS
from membermix.plans.common_sql import MIX_TEXT, STORE_NUMBER, mix_band
from membermix.plans.snapshot_sql import PERIOD_VIEW, RECENT_VIEW, store_views

_SHOWN_RANGES = """
    SELECT view_id, coalesce(date_from, '2026-06-23') AS lo, coalesce(date_to, '2026-06-30') AS hi
    FROM saved_views
"""
_LOCK_RANGES = "SELECT view_id, lock_from AS lo, lock_to AS hi FROM saved_views"

_HEADLINE_METRICS = """
    count(store_id) AS store_count,
    if(sum(amt::DECIMAL(18, 2)) <> 0, sum(amt * mix) / sum(amt), 0) AS weighted_mix,
    coalesce(max(mix), 0) AS max_mix, coalesce(min(mix), 0) AS min_mix
"""


def _matching_stores_sql(views_sql: str) -> str:
    return f"""(
        SELECT s.*, {mix_band("mix")} AS band FROM {views_sql} s JOIN saved_views v USING (view_id)
        WHERE (bands IS NULL OR list_contains(bands, band))
          AND coalesce({STORE_NUMBER} >= number_from, true)
          AND coalesce({STORE_NUMBER} <= number_to, true)
          AND coalesce(v.store_type, '') IN ('', s.store_type)
          AND coalesce(v.hardware, '') IN ('', s.hardware)
    )"""


def view_headlines_sql(build_views_sql: Callable[[str], str]) -> str:
    """Build the query for each saved view's headline metrics.

    `build_views_sql` maps a date range query to a store view subquery.
    """
    return f"""
        WITH shown AS {build_views_sql(_SHOWN_RANGES)},
        settings AS (
            SELECT view_id, lock_from IS NOT NULL AND lock_to IS NOT NULL AS locked FROM saved_views
        ), chosen AS (
            SELECT view_id, store_id, false AS locked FROM {_matching_stores_sql("shown")}
            UNION ALL SELECT view_id, store_id, true FROM {_matching_stores_sql(build_views_sql(_LOCK_RANGES))}
        )
        SELECT view_id, locked, {_HEADLINE_METRICS}
        FROM settings
        LEFT JOIN (FROM chosen JOIN shown USING (view_id, store_id)) USING (view_id, locked)
        GROUP BY ALL
    """


_DISPLAYED_VIEWS = store_views(_SHOWN_RANGES)
_COHORTS = _matching_stores_sql(store_views(_LOCK_RANGES))

MATCHING_STORES = f"SELECT view_id, store_id, band, store_type, mix, amt FROM {_matching_stores_sql(_DISPLAYED_VIEWS)}"

STORE_TYPE_OPTIONS = f"""
    SELECT *, row_number() OVER (PARTITION BY view_id ORDER BY store_type) AS row_pos
    FROM (SELECT DISTINCT view_id, store_type FROM {_DISPLAYED_VIEWS} WHERE store_type <> '')
"""

COHORT_STORES = f"""
    SELECT view_id, store_id, c.mix AS locked_mix, s.mix, s.amt, s.tc
    FROM {_COHORTS} c JOIN {_DISPLAYED_VIEWS} s USING (view_id, store_id)
"""

COHORT_LOCATIONS = f"""
    SELECT view_id, store_id,
           row_number() OVER (PARTITION BY view_id ORDER BY {STORE_NUMBER}, store_id) AS row_pos,
           s.lat, s.lng
    FROM {_COHORTS} c
    LEFT JOIN (FROM {_DISPLAYED_VIEWS} WHERE lat + lng IS NOT NULL) s USING (view_id, store_id)
"""

VIEW_HEADLINES = view_headlines_sql(store_views)

PERIOD_HEADLINE = f"SELECT {_HEADLINE_METRICS} FROM {PERIOD_VIEW}"

HEAT_POINTS = f"""
    SELECT store_id, lat, lng, mix / 100 AS weight
    FROM {PERIOD_VIEW} WHERE isfinite(lat) AND isfinite(lng)
"""

MARKERS = rf"""
    SELECT store_id, lat, lng, store_type, hardware, address,
           {list(BAND_COLORS)}[{mix_band("mix")} + 1] AS color,
           least(20, greatest(6, amt_daily / 15000)) AS radius,
           least(100, greatest(0, mix)) AS bar_width, {MIX_TEXT} AS mix_text,
           'NT$ ' || if(amt < 0, '-', '') || format('{{:,}}', trunc(abs(amt))::BIGINT)
               || rtrim(regexp_extract(amt::DECIMAL(18, 2)::VARCHAR, '\..*'), '0.') AS amount_text
    FROM {RECENT_VIEW} WHERE isfinite(lat) AND isfinite(lng)
"""
