"""The results of `membermix.plans.ingest` in DuckDB SQL.

DuckDB rewrites JSON numbers and takes the first of a repeated field, so the feed's statements hold
for messages with plainly written numbers that name each field once.
"""

from membermix.plans.common_sql import MEASURES, SALES, select_sales

_MESSAGES = r"""(
    SELECT *, try_cast(payload AS JSON) AS j,
           try_cast(j ->> 'created_at' AS TIMESTAMP) AS created_at,
           CASE WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                WHEN regexp_full_match(j ->> 'order_id', '[0-9]{1,18}') IS NOT TRUE
                     THEN 'bad_order_id'
                WHEN (strftime(created_at, '%Y-%m-%d %H:%M:%S') = (j ->> 'created_at')) IS NOT TRUE
                     THEN 'bad_time'
                WHEN NOT regexp_full_match(j ->> 'price', '-?[0-9]{1,16}(\.[0-9]{1,2})?')
                     THEN 'bad_price' END AS reason
    FROM (SELECT DISTINCT * FROM order_feed)
)"""

REJECTED_MESSAGES = (
    f"SELECT message_id, reason, payload FROM {_MESSAGES} WHERE reason IS NOT NULL"
)

FEED_ORDERS = f"""
    SELECT try_cast(j ->> 'order_id' AS BIGINT) AS order_id, created_at,
           j ->> 'shop_code' AS shop_code, j ->> 'status' AS status, j ->> 'member_id' AS member_id,
           try_cast(j ->> 'price' AS DECIMAL(18, 2)) AS price, received_at
    FROM {_MESSAGES} WHERE reason IS NULL
    QUALIFY message_id = min(message_id) OVER (PARTITION BY order_id)
"""

INSERTED_ORDERS = f"FROM ({FEED_ORDERS}) ANTI JOIN pos_orders USING (order_id)"

MERGED_ORDERS = """
    SELECT order_id, created_at, shop_code,
           if(change_id IS NULL, o.status, c.status) AS status,
           if(change_id IS NULL, o.member_id, c.member_id) AS member_id,
           if(change_id IS NULL, o.price, c.price) AS price,
           received_at, change_id AS last_change_id
    FROM pos_orders o LEFT JOIN (
        FROM order_changes
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1
    ) c USING (order_id)
    WHERE deleted IS NOT TRUE
"""

CORRECTED_SALES = select_sales(f"({MERGED_ORDERS})")

STORE_DAY_REPAIRS = f"""
    SELECT biz_date, shop_code,
           CASE WHEN o.order_count IS NULL THEN 'insert' WHEN n.order_count IS NULL THEN 'delete'
                ELSE 'update' END AS repair,
           n.total_amount, n.member_amount, n.member_ratio, n.order_count,
           o.order_count AS old_order_count
    FROM (SELECT biz_date, shop_code, {MEASURES} FROM {SALES} GROUP BY ALL) o
    FULL JOIN (SELECT biz_date, shop_code, {MEASURES} FROM {CORRECTED_SALES} GROUP BY ALL) n
    USING (biz_date, shop_code)
    WHERE o.total_amount IS DISTINCT FROM n.total_amount
       OR o.member_amount IS DISTINCT FROM n.member_amount
       OR o.order_count IS DISTINCT FROM n.order_count
"""
