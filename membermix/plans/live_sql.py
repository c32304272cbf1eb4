"""The results of `membermix.plans.live` in DuckDB SQL.

DuckDB takes the first of a repeated JSON field, so the request statements hold for bodies that
name each field once.
"""

from membermix.functions.stores import BAND_COLORS
from membermix.plans.common_sql import (
    LATEST_LOCATIONS,
    MEMBER_SUM,
    MIX,
    MIX_TEXT,
    NULL_CHANNEL_MIXES,
    PERIOD_PREDICATE,
    SALES,
    SALES_FIGURES,
    SALES_SUM,
    STORE_NUMBER,
    TYPE_LABEL,
    mix_band,
    is_blank,
)
from membermix.plans.dashboard_sql import view_headlines_sql

_LIVE_MEASURES = f"""
    {SALES_SUM}::DOUBLE AS ta, {MEMBER_SUM}::DOUBLE AS ma, coalesce({MIX}, 0)::DOUBLE AS mr,
    count(order_id) AS oc
"""
_FULL_PERIOD_RANGE = (
    "SELECT 0 AS view_id, DATE '2026-01-01' AS lo, DATE '2026-06-30' AS hi"
)


def _live_stores_sql(ranges: str) -> str:
    return f"""(
        SELECT view_id, hi - lo + 1 AS days, sc, coalesce(digital::VARCHAR, '') AS st,
               coalesce(shop_name, '') AS sn, ta, ma, mr, oc, coalesce(addr1, '') AS addr,
               if(isfinite(lon) AND lon <> 0, lon, NULL) AS lon,
               if(isfinite(lat) AND lat <> 0, lat, NULL) AS lat
        FROM (
            SELECT view_id, lo, hi, shop_code AS sc, {_LIVE_MEASURES}
            FROM ({ranges}) JOIN {SALES} ON biz_date BETWEEN lo AND hi
            WHERE NOT {is_blank("shop_code")} GROUP BY ALL
        )
        LEFT JOIN shop ON shop.shop_code = sc
        LEFT JOIN shop_config ON shop_config.shop_code = sc
        LEFT JOIN {LATEST_LOCATIONS} ON shopcode = sc
    )"""


def _live_views_sql(ranges: str) -> str:
    return f"""(
        SELECT view_id, sc AS store_id,
               row_number() OVER (PARTITION BY view_id ORDER BY mr, sc) AS row_pos,
               if(addr = '', sn, addr) AS address, {TYPE_LABEL} AS store_type, '' AS hardware,
               sn AS shop_name, oc AS tc, lat, lon AS lng, mr AS mix, oc / days AS tc_daily,
               ta AS amt, ta / days AS amt_daily, {NULL_CHANNEL_MIXES}
        FROM {_live_stores_sql(ranges)}
    )"""


LIVE_STORES = (
    f"SELECT * EXCLUDE (view_id, days) FROM {_live_stores_sql(_FULL_PERIOD_RANGE)}"
)

LIVE_OVERALL = f"""
    SELECT DATE '2026-01-01' AS date_from, DATE '2026-06-30' AS date_to, {_LIVE_MEASURES}
    FROM {SALES} WHERE biz_date {PERIOD_PREDICATE}
"""

LIVE_RESPONSE = f"""
    SELECT 'store' AS section, row_number() OVER (ORDER BY ta <> 0, mr, sc) AS row_pos,
           DATE '2026-01-01' AS date_from, DATE '2026-06-30' AS date_to, *
    FROM ({LIVE_STORES})
    UNION ALL BY NAME SELECT 'overall' AS section, 0 AS row_pos, * FROM ({LIVE_OVERALL})
"""

LIVE_VIEW = f"SELECT * EXCLUDE (view_id) FROM {_live_views_sql(_FULL_PERIOD_RANGE)}"

LIVE_VIEW_HEADLINES = view_headlines_sql(_live_views_sql)

STORE_LIST = f"""
    SELECT store_id, row_number() OVER (ORDER BY {STORE_NUMBER}, store_id) AS row_pos, store_type,
           '2026-01-01～2026-06-30' AS range_label, {MIX_TEXT} AS mix_text
    FROM ({LIVE_VIEW})
"""

BAND_LEGEND = f"""
    WITH stores AS (
        SELECT {SALES_FIGURES} FROM {SALES}
        WHERE biz_date {PERIOD_PREDICATE} AND NOT {is_blank("shop_code")} GROUP BY shop_code
    )
    SELECT n::INTEGER AS band, concat(10 * n, ' – ', 10 * n + 10, '%') AS label,
           {list(BAND_COLORS)}[n + 1] AS color, count(sales) AS store_count,
           coalesce(sum(order_count), 0)::BIGINT AS order_count,
           coalesce(sum(sales), 0)::DECIMAL(18, 2) AS sales
    FROM range(10) bands (n) LEFT JOIN stores ON n = {mix_band("mix")} GROUP BY n
"""


def _parse_request_date(text: str) -> str:
    written_right = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')"
    return f"if({written_right} AND {text} NOT LIKE '0000%', try_cast({text} AS DATE), NULL)"


def _is_unset(field: str) -> str:
    value = f"coalesce((j -> '{field}')::VARCHAR, 'null')"
    empty = """('null', 'false', '""', '[]', '{}')"""
    return f"({value} IN {empty} OR try_cast({value} AS DOUBLE) = 0)"


VALIDATED_REQUESTS = f"""
    WITH fields AS (
        SELECT request_id, try_cast(body AS JSON) AS j, j ->> 'from' AS f, j ->> 'to' AS t
        FROM range_requests
    ), checked AS (
        SELECT request_id, {_parse_request_date("f")} AS lo, {_parse_request_date("t")} AS hi,
               CASE WHEN coalesce(len(json_keys(j)), 0) = 0 THEN 'no_body'
                    WHEN {_is_unset("password")} THEN 'no_password'
                    WHEN {_is_unset("from")} OR {_is_unset("to")} THEN 'no_dates'
                    WHEN lo IS NULL OR hi IS NULL THEN 'bad_date' ELSE 'ok' END AS outcome
        FROM fields
    )
    SELECT request_id, outcome,
           CASE outcome WHEN 'ok' THEN 200 WHEN 'no_password' THEN 401 WHEN 'bad_date' THEN 500
                        ELSE 400 END AS http_status,
           if(outcome = 'ok', lo, NULL) AS date_from, if(outcome = 'ok', hi, NULL) AS date_to,
           date_from - INTERVAL 8 HOUR AS utc_from, date_to + INTERVAL 16 HOUR AS utc_to,
           if(outcome = 'ok', greatest(1, hi - lo + 1), NULL)::INTEGER AS day_count
    FROM checked
"""

REQUEST_TOTALS = f"""
    WITH accepted AS (
        SELECT request_id, date_from, date_to FROM ({VALIDATED_REQUESTS}) WHERE outcome = 'ok'
    )
    FROM accepted JOIN (
        SELECT date_from, date_to, {_LIVE_MEASURES}
        FROM (SELECT DISTINCT date_from, date_to FROM accepted)
        LEFT JOIN {SALES} ON biz_date BETWEEN date_from AND date_to GROUP BY ALL
    ) USING (date_from, date_to)
"""

_REQUESTED_RANGES = f"""
    SELECT DISTINCT [date_from, date_to] AS view_id, date_from AS lo, date_to AS hi
    FROM ({VALIDATED_REQUESTS}) WHERE outcome = 'ok'
"""

REQUESTED_STORES = f"""
    SELECT view_id[1] AS date_from, view_id[2] AS date_to, * EXCLUDE (view_id, days)
    FROM {_live_stores_sql(_REQUESTED_RANGES)}
"""
