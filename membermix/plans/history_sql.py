"""DuckDB SQL equivalents of the plans in `membermix.plans.history`."""

from membermix.plans.common_sql import (
    MEMBER_SUM,
    MONTH_START,
    SALES,
    SALES_FIGURES,
    SALES_SUM,
    mix_where,
)
from membermix.plans.sync_sql import STORE_DAILY

_VERSIONS = """(
    FROM shop_history WHERE shop_code IS NOT NULL AND valid_from IS NOT NULL
    QUALIFY version_id = max(version_id) OVER (PARTITION BY shop_code, valid_from)
)"""
_STORE_HISTORY_WINDOW = "OVER (PARTITION BY shop_code ORDER BY valid_from)"

PERIOD_SALES = f"""
    WITH starts AS (
        FROM {_VERSIONS}
        QUALIFY row_number() {_STORE_HISTORY_WINDOW} = 1 OR shop_name IS DISTINCT FROM lag(shop_name) {_STORE_HISTORY_WINDOW}
             OR digital IS DISTINCT FROM lag(digital) {_STORE_HISTORY_WINDOW}
    ), periods AS (SELECT *, lead(valid_from) {_STORE_HISTORY_WINDOW} AS valid_to FROM starts)
    SELECT p.shop_code, valid_from, valid_to, shop_name, digital, count(order_id) AS order_count,
           {SALES_SUM} AS sales, {MEMBER_SUM} AS member_sales
    FROM periods p LEFT JOIN {SALES} s ON s.shop_code = p.shop_code AND created_at >= valid_from
     AND created_at < coalesce(valid_to, 'infinity')
    GROUP BY ALL
"""

MONTHLY_MIX_BY_TYPE = f"""
    SELECT {MONTH_START} AS month_start, coalesce(digital::VARCHAR, '') AS store_type,
           count(DISTINCT s.shop_code) AS store_count, {SALES_FIGURES}
    FROM {SALES} s ASOF LEFT JOIN {_VERSIONS} v
      ON v.shop_code = s.shop_code AND s.created_at >= v.valid_from
    GROUP BY ALL
"""

CONVERSION_UPLIFT = f"""
    WITH conversions AS (
        SELECT shop_code, (min(valid_from) + INTERVAL 8 HOUR)::DATE AS conversion_day
        FROM (FROM {_VERSIONS} QUALIFY digital = 1 AND lag(digital) {_STORE_HISTORY_WINDOW} = 0) GROUP BY ALL
    ), controls AS (
        SELECT shop_code FROM {_VERSIONS} GROUP BY shop_code
        HAVING count(*) = count(*) FILTER (digital = 0)
    ), around AS (
        SELECT c.*, price, is_member, biz_date - conversion_day AS shift,
               s.shop_code = c.shop_code AS own, s.shop_code IN (FROM controls) AS control
        FROM conversions c
        LEFT JOIN {SALES} s ON biz_date BETWEEN conversion_day - 28 AND conversion_day + 28
    )
    SELECT *,
           ((mix_after - mix_before) - (control_after - control_before))::DECIMAL(18, 2) AS uplift
    FROM (
        SELECT shop_code, conversion_day,
               {mix_where("own AND shift < 0")} AS mix_before,
               {mix_where("own AND shift > 0")} AS mix_after,
               {mix_where("control AND shift < 0")} AS control_before,
               {mix_where("control AND shift > 0")} AS control_after
        FROM around GROUP BY ALL
    )
"""

RESTATED_STORE_DAILY = f"""
    WITH dated AS (
        SELECT d.*, if(version_id IS NULL, store_type, digital::VARCHAR) AS type_then,
               if(version_id IS NULL, d.shop_name, v.shop_name) AS name_then
        FROM ({STORE_DAILY}) d ASOF LEFT JOIN {_VERSIONS} v
          ON v.shop_code = d.shop_code AND biz_date + INTERVAL 16 HOUR > valid_from
    )
    SELECT biz_date, shop_code, type_then AS store_type, name_then AS shop_name,
           total_amount, member_amount, member_ratio, order_count,
           [type_then, name_then] IS DISTINCT FROM [dated.store_type, dated.shop_name] AS restated
    FROM dated
"""
