"""DuckDB SQL equivalents of the plans in `membermix.plans.members`."""

from membermix.plans.common_sql import (
    MIX,
    MONTH_START,
    SALES,
    SALES_SUM,
    exact_mix,
    sales_where,
)

TICKET_COMPARISON = f"""
    SELECT shop_code, is_member, count(*) AS order_count, avg(price) AS mean_price,
           median(price::DOUBLE) AS median_price
    FROM {SALES} WHERE price > 0 GROUP BY ALL
"""


def _quintile_score(column: str) -> str:
    return (
        f"(1 + 5 * (rank() OVER (ORDER BY {column}) - 1) // count(*) OVER ())::INTEGER"
    )


ACTIVITY_PROFILES = f"""
    WITH orders AS (
        SELECT *, count(*) OVER (PARTITION BY member_id, shop_code) AS at_store
        FROM {SALES} WHERE is_member AND biz_date <= '2026-06-30'
    )
    SELECT *, {_quintile_score("last_day")} AS recency_score, {_quintile_score("order_count")} AS frequency_score,
           {_quintile_score("sales")} AS spend_score
    FROM (
        SELECT member_id, min(biz_date) AS first_day, max(biz_date) AS last_day,
               count(*) AS order_count, {SALES_SUM} AS sales,
               count(DISTINCT shop_code) AS store_count,
               first(shop_code ORDER BY at_store DESC, shop_code) AS home_store
        FROM orders GROUP BY ALL
    )
"""

RETENTION_COHORTS = f"""
    WITH orders AS (
        SELECT *, min({MONTH_START}) OVER (PARTITION BY member_id) AS cohort_month
        FROM {SALES} WHERE is_member
    ), sizes AS (
        SELECT cohort_month, count(DISTINCT member_id) AS cohort_size FROM orders GROUP BY ALL
    )
    SELECT cohort_month, date_diff('month', cohort_month, biz_date)::INTEGER AS months_since,
           cohort_size, count(DISTINCT member_id) AS active_members,
           active_members / cohort_size AS retention, {SALES_SUM} AS sales
    FROM orders JOIN sizes USING (cohort_month) GROUP BY 1, 2, 3
"""

SALES_BY_BUYER_TYPE = f"""
    WITH pauses AS (
        SELECT *, biz_date - lag(biz_date) OVER (PARTITION BY member_id ORDER BY biz_date) AS pause
        FROM (SELECT DISTINCT member_id, biz_date FROM {SALES} WHERE is_member)
    )
    SELECT shop_code, {MONTH_START} AS month_start,
           CASE WHEN NOT is_member THEN 'guest' WHEN pause IS NULL THEN 'new'
                WHEN pause > 60 THEN 'won_back' ELSE 'returning' END AS buyer,
           count(*) AS order_count, {SALES_SUM} AS sales,
           count(DISTINCT member_id) FILTER (is_member) AS member_count
    FROM {SALES} LEFT JOIN pauses USING (member_id, biz_date) GROUP BY ALL
"""

SHARED_CARDS = f"""
    WITH marked AS (
        SELECT *, is_member AND count(*) OVER (PARTITION BY shop_code, member_id, biz_date) >= 4
                      AS suspect
        FROM {SALES}
    ), counted AS (
        SELECT *, count(*) FILTER (suspect) OVER (PARTITION BY shop_code, member_id) AS uses
        FROM marked
    )
    SELECT shop_code, count(*) FILTER (suspect) AS suspect_orders,
           count(DISTINCT member_id) FILTER (suspect) AS suspect_cards, {MIX} AS mix,
           {exact_mix(sales_where("is_member AND NOT suspect"), SALES_SUM)} AS clean_mix,
           first(member_id ORDER BY uses DESC, member_id) FILTER (suspect) AS top_card
    FROM counted GROUP BY ALL
"""

MEMBER_OVERLAP = f"""
    WITH visited AS (
        SELECT *, count(*) OVER (PARTITION BY shop_code) AS members
        FROM (SELECT DISTINCT member_id, shop_code FROM {SALES} WHERE is_member)
    )
    SELECT a.shop_code AS shop_a, b.shop_code AS shop_b, count(*) AS shared_members,
           a.members AS members_a, b.members AS members_b,
           count(*) / (a.members + b.members - count(*)) AS jaccard
    FROM visited a JOIN visited b ON a.member_id = b.member_id AND a.shop_code < b.shop_code
    GROUP BY 1, 2, 4, 5
"""
