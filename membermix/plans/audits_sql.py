"""DuckDB reference queries for `membermix.plans.audits`."""

from string import ascii_lowercase, ascii_uppercase

from membermix.plans.common_sql import (
    LATEST_LOCATIONS,
    MIX,
    SALES,
    SALES_SUM,
    is_blank,
    mix_where,
    sales_where,
)
from membermix.plans.live_sql import LIVE_VIEW
from membermix.plans.snapshot_sql import PERIOD_VIEW

ORDER_OUTCOMES = f"""
    SELECT (created_at + INTERVAL 8 HOUR)::DATE AS biz_date,
           CASE WHEN created_at IS NULL THEN 'no_time'
                WHEN status IS DISTINCT FROM '20' THEN 'other_status'
                WHEN shop_code IS NULL THEN 'no_store'
                WHEN shop_code = 'TWI000' THEN 'excluded_store'
                WHEN shop_code = '' THEN 'empty_store'
                WHEN {is_blank("shop_code")} THEN 'blank_store' ELSE 'reported' END AS fate,
           count(*) AS order_count, {SALES_SUM} AS sales,
           count(*) FILTER (price IS NULL) AS null_prices,
           count(*) FILTER (price < 0) AS negative_prices
    FROM pos_orders GROUP BY ALL
"""


def _normalize_code(code: str) -> str:
    return f"translate(trim({code}, ' '), '{ascii_lowercase}', '{ascii_uppercase}')"


STORE_CODES = f"""
    WITH codes (code) AS (
        SELECT shop_code FROM pos_orders UNION SELECT shop_code FROM shop
        UNION SELECT shop_code FROM shop_config UNION SELECT shopcode FROM shops_area
    )
    SELECT code AS shop_code,
           (SELECT count(*) FROM pos_orders o WHERE o.shop_code = code) AS order_rows,
           (SELECT {SALES_SUM} FROM pos_orders o WHERE o.shop_code = code) AS sales,
           code IN (SELECT shop.shop_code FROM shop) AS in_shop,
           code IN (SELECT c.shop_code FROM shop_config c) AS in_config,
           (SELECT count(*) FROM shops_area WHERE shopcode = code) AS area_rows,
           EXISTS (
               FROM {LATEST_LOCATIONS} WHERE shopcode = code
               AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND lat <> 0 AND lon <> 0
           ) AS located,
           if(code IN (SELECT shop.shop_code FROM shop), NULL, (
               SELECT min(s.shop_code) FROM shop s WHERE {_normalize_code("s.shop_code")} = {_normalize_code("code")}
           )) AS likely_code
    FROM codes WHERE code IS NOT NULL
"""

REPEATED_ORDERS = f"""
    SELECT order_id, min(order_id) OVER copies AS original_id, biz_date, shop_code, price,
           count(*) OVER copies AS group_size
    FROM {SALES} WINDOW copies AS (PARTITION BY created_at, shop_code, member_id, price)
    QUALIFY order_id > original_id
"""

MISSED_LATE_ORDERS = f"""
    SELECT biz_date, shop_code, count(*) FILTER (missed) AS missed_orders,
           {sales_where("missed")} AS missed_sales, max(days_late)::INTEGER AS max_days_late,
           {mix_where("NOT missed")} AS stored_mix, {MIX} AS true_mix
    FROM (
        SELECT *, (received_at + INTERVAL 8 HOUR)::DATE - biz_date AS days_late,
               coalesce(days_late >= 2, false) AS missed
        FROM {SALES}
    ) GROUP BY ALL HAVING missed_orders > 0
"""

RECONCILED_VIEWS = f"""
    SELECT store_id,
           CASE WHEN l.tc IS NULL THEN 'snapshot_only' WHEN s.tc IS NULL THEN 'live_only'
                WHEN s.amt <> l.amt OR s.tc <> l.tc THEN 'totals_differ'
                WHEN abs(s.mix - l.mix) < 0.005 THEN 'equal'
                WHEN s.amt < 0 THEN 'negative_sales' ELSE 'rounding' END AS verdict,
           s.amt AS snapshot_amt, l.amt AS live_amt, s.tc AS snapshot_tc, l.tc AS live_tc,
           s.mix AS snapshot_mix, l.mix AS live_mix,
           s.amt_daily AS snapshot_amt_daily, l.amt_daily AS live_amt_daily
    FROM {PERIOD_VIEW} s FULL JOIN ({LIVE_VIEW}) l USING (store_id)
"""
