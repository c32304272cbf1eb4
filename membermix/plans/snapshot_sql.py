"""DuckDB SQL equivalents of the queries in `membermix.plans.snapshot`."""

from membermix.plans.common_sql import NULL_CHANNEL_MIXES, TYPE_LABEL
from membermix.plans.sync_sql import STORE_DAILY, STORED_OVERALL_DAILY

_COMPACT_MEASURES = """
    total_amount::DOUBLE AS ta, member_amount::DOUBLE AS ma, member_ratio::DOUBLE AS mr,
    order_count AS oc
"""

COMPACT_STORE_DAYS = f"""
    SELECT biz_date AS d, shop_code AS sc, store_type AS st, shop_name AS sn, {_COMPACT_MEASURES},
           if(isfinite(lat), printf('%.2f', lat), NULL)::DOUBLE AS lat,
           if(isfinite(lon), printf('%.2f', lon), NULL)::DOUBLE AS lon,
           concat(addr1, addr2, addr3) AS addr
    FROM ({STORE_DAILY}) WHERE shop_code <> ''
"""

COMPACT_OVERALL_DAYS = (
    f"SELECT biz_date AS d, {_COMPACT_MEASURES} FROM ({STORED_OVERALL_DAILY})"
)

SNAPSHOT_META = f"""
    SELECT min(d) AS min_date, max(d) AS max_date, count(DISTINCT sc) AS store_count,
           count(DISTINCT d) AS day_count, count(*) AS store_rows
    FROM ({COMPACT_STORE_DAYS})
"""


def store_rollup_sql(relation: str, group_key: str, order_by: str) -> str:
    """Return SQL that aggregates the compact rows in `relation` by `group_key` and store.

    Store attributes come from the row with the lowest `order_by` value.
    """
    return f"""(
        WITH kept AS (SELECT *, count(DISTINCT d) OVER (PARTITION BY {group_key}) AS days FROM {relation}),
        summed AS (
            SELECT *, coalesce(sum(ta::DECIMAL(18, 2)) OVER store, 0)::DOUBLE AS amt,
                   coalesce(sum(ma::DECIMAL(18, 2)) OVER store, 0)::DOUBLE AS member_amt,
                   coalesce(sum(oc) OVER store, 0)::BIGINT AS tc
            FROM kept WHERE sc <> ''
            WINDOW store AS (PARTITION BY {group_key}, sc)
            QUALIFY {order_by} = min({order_by}) OVER store
        )
        SELECT {group_key}, sc AS store_id, coalesce(nullif(addr, ''), sn, '') AS address,
               {TYPE_LABEL} AS store_type, '' AS hardware, coalesce(sn, '') AS shop_name, tc,
               lat, lon AS lng, if(amt > 0, floor(member_amt / amt * 10000 + 0.5) / 100, 0) AS mix,
               tc / days AS tc_daily, amt, amt / days AS amt_daily, {NULL_CHANNEL_MIXES}
        FROM summed
    )"""


def store_views(ranges: str) -> str:
    """Return SQL that builds a store view for each (`view_id`, `lo`, `hi`) row of the `ranges` query."""
    relation = f"(FROM ({ranges}) JOIN ({COMPACT_STORE_DAYS}) ON d BETWEEN lo AND hi)"
    return store_rollup_sql(relation, "view_id", "d")


RECENT_VIEW = store_views(
    "SELECT 0 AS view_id, DATE '2026-06-23' AS lo, DATE '2026-06-30' AS hi"
)
PERIOD_VIEW = store_views(
    "SELECT 0 AS view_id, DATE '2026-01-01' AS lo, DATE '2026-06-30' AS hi"
)

RANKED_RECENT_VIEW = f"""
    SELECT store_id, row_number() OVER (ORDER BY mix, store_id) AS row_pos,
           * EXCLUDE (view_id, store_id)
    FROM {RECENT_VIEW}
"""
