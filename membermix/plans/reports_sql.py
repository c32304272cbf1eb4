"""DuckDB SQL equivalents of the queries in `membermix.plans.reports`."""

from membermix.plans.common_sql import (
    LATEST_LOCATIONS,
    MEASURES,
    MEMBER_SUM,
    MIX,
    MONTH_START,
    PERIOD_PREDICATE,
    SALES,
    SALES_FIGURES,
    SALES_SUM,
    WEEK_START,
    mix_band,
    mix_where,
    sales_where,
)

STORE_DAYS = f"SELECT biz_date, shop_code, {SALES_FIGURES} FROM {SALES} GROUP BY ALL"

_STORE_MONTHS = f"""(
    SELECT {MONTH_START} AS month_start, shop_code, {SALES_FIGURES}, {MEMBER_SUM} AS member_sales
    FROM {SALES} GROUP BY ALL
)"""

DAILY_RANKING = f"""
    SELECT *, row_number() OVER (ORDER BY biz_date, member_ratio NULLS FIRST, shop_code) AS row_pos,
           row_number() OVER (PARTITION BY biz_date ORDER BY member_ratio NULLS FIRST, shop_code)
               AS day_pos
    FROM (SELECT biz_date, shop_code, {MEASURES} FROM {SALES} GROUP BY ALL)
"""

AREA_TYPE_MONTH_CUBE = f"""
    SELECT grouping(a) = 1 AS all_areas, grouping(t) = 1 AS all_types,
           grouping(m) = 1 AS all_months,
           coalesce(a, '') AS area, coalesce(t, '') AS store_type, coalesce(m, '') AS biz_month,
           count(DISTINCT shop_code) AS store_count, {SALES_FIGURES}
    FROM (
        SELECT s.*, coalesce(area, '') AS a, coalesce(digital::VARCHAR, '') AS t,
               strftime(biz_date, '%Y-%m') AS m
        FROM {SALES} s LEFT JOIN shop_config USING (shop_code)
        LEFT JOIN {LATEST_LOCATIONS} ON shopcode = s.shop_code
    ) GROUP BY CUBE (a, t, m) HAVING count(*) > 0
"""

WEEKDAY_HOUR_MIX = f"""
    WITH timed AS (
        SELECT *, isodow(biz_date)::INTEGER AS iso_weekday,
               hour(created_at + INTERVAL 8 HOUR)::INTEGER AS local_hour
        FROM {SALES}
    )
    FROM (SELECT shop_code, iso_weekday, local_hour, {SALES_FIGURES} FROM timed GROUP BY ALL)
    JOIN (SELECT iso_weekday, local_hour, {MIX} AS chain_mix FROM timed GROUP BY ALL)
    USING (iso_weekday, local_hour)
"""

TOP_AND_BOTTOM_STORES = f"""
    WITH stores AS (
        SELECT m.*, coalesce(area, '') AS area
        FROM {_STORE_MONTHS} m LEFT JOIN {LATEST_LOCATIONS} ON shopcode = shop_code WHERE sales > 0
    ), placed AS (
        SELECT *, 'best' AS side, row_number() OVER (
            PARTITION BY month_start, area ORDER BY mix DESC, sales DESC, shop_code
        ) AS n FROM stores
        UNION ALL SELECT *, 'worst', row_number() OVER (
            PARTITION BY month_start, area ORDER BY mix, sales DESC, shop_code
        ) FROM stores
    )
    SELECT month_start, area, side, n::INTEGER AS place, shop_code, sales, mix
    FROM placed WHERE n <= 5
"""

ROLLING_MIX = f"""
    SELECT shop_code, day AS biz_date, {mix_where("age = 0")} AS mix,
           {sales_where("age <= 7")} AS sales_8d, {mix_where("age <= 7")} AS mix_8d,
           {mix_where("age <= 27")} AS mix_28d, {mix_where("age < dayofmonth(day)")} AS mix_month
    FROM (
        SELECT shop_code, day, day - biz_date AS age, price, is_member
        FROM (SELECT DISTINCT shop_code, biz_date AS day FROM {SALES})
        JOIN {SALES} USING (shop_code)
        WHERE age BETWEEN 0 AND 30
    ) GROUP BY ALL
"""

WEEKLY_CHANGE = f"""
    WITH weeks AS (
        SELECT shop_code, {WEEK_START} AS week_start, {SALES_SUM} AS sales, {MIX} AS mix
        FROM {SALES} GROUP BY ALL
    ), changes AS (
        SELECT w.*, p.mix AS previous_mix, (w.mix - p.mix)::DECIMAL(18, 2) AS mix_change
        FROM weeks w
        LEFT JOIN weeks p ON p.shop_code = w.shop_code AND p.week_start = w.week_start - 7
    )
    SELECT *, if(mix_change IS NULL, NULL, 1 + (
        SELECT count(*) FROM changes o
        WHERE o.week_start = c.week_start AND o.mix_change < c.mix_change
    )) AS fall_rank
    FROM changes c
"""

BAND_MIGRATION = f"""
    WITH months AS (SELECT *, {mix_band("mix")} AS band FROM {_STORE_MONTHS})
    SELECT m.month_start, coalesce(p.band, -1) AS from_band, m.band AS to_band,
           count(*) AS store_count, sum(m.sales)::DECIMAL(18, 2) AS sales
    FROM months m LEFT JOIN months p
      ON p.shop_code = m.shop_code AND p.month_start = m.month_start - INTERVAL 1 MONTH
    GROUP BY ALL
"""

COHORT_TREND = f"""
    WITH cohorts AS (
        SELECT shop_code, {mix_band("mix")} AS cohort_band,
               count(*) OVER (PARTITION BY cohort_band) AS cohort_size
        FROM {_STORE_MONTHS} WHERE month_start = '2026-01-01'
    )
    SELECT cohort_band, {WEEK_START} AS week_start, cohort_size,
           count(DISTINCT shop_code) AS active_stores, {SALES_SUM} AS sales, {MIX} AS mix
    FROM {SALES} JOIN cohorts USING (shop_code) WHERE biz_date >= '2026-02-01' GROUP BY ALL
"""

MIX_CHANGE_EFFECTS = f"""
    WITH later AS (
        SELECT month_start, shop_code, 100 * member_sales::DOUBLE / sales AS r,
               sales / sum(sales) OVER (PARTITION BY month_start) AS w
        FROM {_STORE_MONTHS} WHERE sales > 0
    ), earlier AS (
        SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM later
    )
    SELECT month_start, shop_code,
           (coalesce(e.w, 0) + coalesce(l.w, 0)) / 2 * coalesce(l.r - e.r, 0) AS rate_effect,
           coalesce((e.r + l.r) / 2, e.r, l.r) * (coalesce(l.w, 0) - coalesce(e.w, 0))
               AS share_effect
    FROM earlier e FULL JOIN later l USING (month_start, shop_code)
    WHERE month_start IN (SELECT month_start FROM earlier INTERSECT SELECT month_start FROM later)
"""

LOW_MIX_STREAKS = f"""
    WITH low AS (FROM ({STORE_DAYS}) WHERE mix < 10),
    runs AS (
        SELECT a.shop_code, a.biz_date AS first_day, min(z.biz_date) AS last_day
        FROM low a JOIN low z ON z.shop_code = a.shop_code AND z.biz_date >= a.biz_date
        WHERE NOT EXISTS (FROM low WHERE shop_code = a.shop_code AND biz_date = a.biz_date - 1)
          AND NOT EXISTS (FROM low WHERE shop_code = z.shop_code AND biz_date = z.biz_date + 1)
        GROUP BY ALL
    )
    SELECT shop_code, first_day, last_day, (last_day - first_day + 1)::INTEGER AS day_count,
           {SALES_FIGURES}
    FROM runs JOIN {SALES} USING (shop_code)
    WHERE biz_date BETWEEN first_day AND last_day AND day_count >= 3 GROUP BY ALL
"""

TRADING_GAPS = f"""
    WITH traded AS (FROM ({STORE_DAYS}) WHERE biz_date {PERIOD_PREDICATE}),
    calendar AS (
        SELECT shop_code, unnest((SELECT list(DISTINCT biz_date) FROM traded)) AS biz_date
        FROM shop WHERE shop_code <> 'TWI000'
    ), gaps AS (
        SELECT shop_code, min(biz_date) AS first_day, max(biz_date) AS last_day,
               count(*)::INTEGER AS missed_days
        FROM (
            SELECT *, count(order_count) OVER (PARTITION BY shop_code ORDER BY biz_date) AS run
            FROM calendar LEFT JOIN traded USING (shop_code, biz_date)
        ) WHERE order_count IS NULL GROUP BY shop_code, run HAVING count(*) >= 2
    )
    SELECT *, CASE WHEN missed_days = (SELECT count(DISTINCT biz_date) FROM traded) THEN 'never'
                   WHEN first_day = (SELECT min(biz_date) FROM traded) THEN 'leading'
                   WHEN last_day = (SELECT max(biz_date) FROM traded) THEN 'trailing'
                   ELSE 'between' END AS gap_kind
    FROM gaps
"""

MIX_OUTLIERS = f"""
    WITH rated AS (
        SELECT shop_code, biz_date, mix, (mix * 100)::BIGINT AS points,
               median(points) OVER (PARTITION BY shop_code) AS middle
        FROM ({STORE_DAYS}) WHERE order_count >= 3 AND mix IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY shop_code) >= 10
    )
    SELECT shop_code, biz_date, mix, middle / 100 AS median_mix, usual / 100 AS spread
    FROM (SELECT *, median(abs(points - middle)) OVER (PARTITION BY shop_code) AS usual FROM rated)
    WHERE usual > 0 AND abs(points - middle) > 3 * usual
"""
