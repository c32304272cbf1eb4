"""DuckDB SQL equivalents of the queries in `membermix.plans.sync`."""

from membermix.plans.common_sql import (
    LATEST_LOCATIONS,
    MEASURES,
    MEMBER_SUM,
    MIX,
    PERIOD_PREDICATE,
    SALES,
    SALES_SUM,
)


def store_daily(date_predicate: str) -> str:
    """Return SQL for the daily store rows whose `biz_date` satisfies `date_predicate`."""
    return f"""
        SELECT biz_date, d.shop_code, digital::VARCHAR AS store_type, shop_name,
               total_amount, member_amount, member_ratio, order_count,
               area, addr1, addr2, addr3, phone, openingtime AS opening_time, lon, lat,
               isenable AS is_enable, isdelivery AS is_delivery, sms_addr
        FROM (
            SELECT biz_date, shop_code, {MEASURES} FROM {SALES} WHERE biz_date {date_predicate} GROUP BY ALL
        ) d
        LEFT JOIN shop ON shop.shop_code = d.shop_code
        LEFT JOIN shop_config ON shop_config.shop_code = d.shop_code
        LEFT JOIN {LATEST_LOCATIONS} ON shopcode = d.shop_code
    """


STORE_DAILY = store_daily(PERIOD_PREDICATE)

OVERALL_DAILY = f"SELECT biz_date, {MEASURES} FROM {SALES} WHERE biz_date {PERIOD_PREDICATE} GROUP BY ALL"

STORED_OVERALL_DAILY = f"""
    SELECT biz_date, {SALES_SUM} AS total_amount, {MEMBER_SUM} AS member_amount,
           coalesce({MIX}, 0) AS member_ratio, count(*) AS order_count
    FROM {SALES} WHERE biz_date {PERIOD_PREDICATE} GROUP BY ALL
"""

RUN_LOG = f"""
    WITH first_run AS (
        SELECT coalesce(max(biz_date), DATE '2026-01-01') AS last_day
        FROM {SALES} WHERE biz_date BETWEEN '2026-01-01' AND '2026-03-31'
    ), runs (id, date_from, date_to) AS (
        VALUES (1, DATE '2026-01-01', DATE '2026-04-01'),
               (2, (FROM first_run), DATE '2026-07-01'),
               (3, DATE '2026-06-01', DATE '2026-06-09'),
               (4, DATE '2026-06-26', DATE '2026-06-27'),
               (5, DATE '2026-01-01', DATE '2026-07-01')
    )
    SELECT id::BIGINT AS id, date_from, date_to,
           count(shop_code) AS store_rows, count(DISTINCT biz_date) AS overall_rows
    FROM runs LEFT JOIN (SELECT DISTINCT biz_date, shop_code FROM {SALES})
      ON biz_date >= date_from AND biz_date < date_to
    GROUP BY ALL
"""

DAILY_TABLE_RECONCILIATION = f"""
    SELECT biz_date, {SALES_SUM} AS sales, {MEMBER_SUM} AS member_sales, count(*) AS order_count,
           count(DISTINCT shop_code) AS store_rows, {SALES_SUM} AS store_sales,
           count(*) AS store_orders
    FROM {SALES} WHERE biz_date {PERIOD_PREDICATE} GROUP BY ALL
"""

EXTRACTED_ORDERS = f"""
    SELECT order_id, (created_at + INTERVAL 8 HOUR)::DATE AS biz_date, created_at, shop_code,
           status, member_id, price
    FROM pos_orders WHERE biz_date {PERIOD_PREDICATE}
"""
