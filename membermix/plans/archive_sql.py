"""DuckDB reference queries for `membermix.plans.archive`, assuming no duplicate JSON keys."""

from membermix.plans.snapshot_sql import store_rollup_sql
from membermix.plans.sync_sql import store_daily

_DOCUMENTS = """(
    SELECT export_id, try_cast(payload AS JSON) AS j, j -> 'meta' AS meta,
           coalesce(json_type(j -> 'store_daily') = 'ARRAY', false) AS readable
    FROM snapshot_archive
)"""


def _parse_date_sql(expr: str) -> str:
    return f"if(try_cast({expr} AS DATE)::VARCHAR = ({expr}), try_cast({expr} AS DATE), NULL)"


DOCUMENT_ROWS = f"""
    SELECT export_id, row_pos, exported_at, {_parse_date_sql("e ->> 'd'")} AS d,
           e ->> 'sc' AS sc, e ->> 'st' AS st, e ->> 'sn' AS sn,
           try_cast(e ->> 'ta' AS DOUBLE) AS ta, try_cast(e ->> 'ma' AS DOUBLE) AS ma,
           try_cast(e ->> 'mr' AS DOUBLE) AS mr, try_cast(e ->> 'oc' AS BIGINT) AS oc,
           try_cast(e ->> 'lat' AS DOUBLE) AS lat, try_cast(e ->> 'lon' AS DOUBLE) AS lon,
           e ->> 'addr' AS addr
    FROM (
        SELECT export_id, exported_at, unnest(elements) AS e,
               generate_subscripts(elements, 1) AS row_pos
        FROM (
            SELECT export_id, json_extract(j, '$.store_daily[*]') AS elements,
                   try_strptime(meta ->> 'exported_at', '%Y-%m-%d %H:%M:%S') AS exported_at
            FROM {_DOCUMENTS} WHERE readable
        )
    )
"""

DOCUMENT_STORE_VIEWS = f"""
    SELECT export_id, store_id, shop_name, store_type, address, lat, lng, amt, tc, mix, amt_daily
    FROM {store_rollup_sql(f"(FROM ({DOCUMENT_ROWS}) WHERE d IS NOT NULL)", "export_id", "row_pos")}
"""

DOCUMENT_VERDICTS = f"""
    WITH found AS (
        SELECT export_id, min(d) AS lo, max(d) AS hi, count(DISTINCT sc) AS stores,
               count(DISTINCT d) AS days, sum(n) AS keyed, count(*) FILTER (n > 1) AS repeated
        FROM (
            SELECT export_id, d, sc, count(*) AS n FROM ({DOCUMENT_ROWS})
            WHERE d IS NOT NULL AND sc <> '' GROUP BY ALL
        ) GROUP BY ALL
    )
    SELECT export_id,
           CASE WHEN NOT readable THEN 'unreadable'
                WHEN json_type(meta) IS DISTINCT FROM 'OBJECT' THEN 'no_meta'
                WHEN {_parse_date_sql("meta ->> 'min_date'")} IS DISTINCT FROM lo
                  OR {_parse_date_sql("meta ->> 'max_date'")} IS DISTINCT FROM hi
                  OR try_cast(meta ->> 'store_count' AS BIGINT) IS DISTINCT FROM coalesce(stores, 0)
                  OR try_cast(meta ->> 'day_count' AS BIGINT) IS DISTINCT FROM coalesce(days, 0)
                THEN 'meta_mismatch' ELSE 'ok' END AS verdict,
           if(readable, json_array_length(j, 'store_daily'), NULL)::BIGINT AS store_rows,
           (store_rows - coalesce(keyed, 0))::BIGINT AS unkeyed_rows,
           if(readable, coalesce(repeated, 0), NULL) AS repeated_keys
    FROM {_DOCUMENTS} LEFT JOIN found USING (export_id)
"""

MERGED_HISTORY = f"""
    SELECT d, sc, st, sn, ta, ma, mr, oc, lat, lon, addr, export_id,
           count(*) OVER (PARTITION BY d, sc) AS versions
    FROM ({DOCUMENT_ROWS}) WHERE d IS NOT NULL AND sc <> ''
    QUALIFY 1 = row_number() OVER (
        PARTITION BY d, sc ORDER BY exported_at DESC NULLS LAST, export_id DESC, row_pos DESC
    )
"""

_RESUMED_DAYS_PREDICATE = """
    BETWEEN (SELECT coalesce(max(d), '2026-01-01') FROM archived WHERE d <= '2026-06-30')
    AND '2026-06-30'
"""

RESTORED_STORE_DAILY = f"""
    WITH archived AS ({MERGED_HISTORY})
    FROM (
        SELECT biz_date, shop_code, store_type, shop_name, total_amount, member_amount,
               member_ratio, order_count, addr1, lon, lat, false AS restored
        FROM ({store_daily(_RESUMED_DAYS_PREDICATE)})
        UNION ALL
        SELECT d, sc, st, sn, ta::VARCHAR::DECIMAL(18, 2), ma::VARCHAR::DECIMAL(18, 2),
               mr::VARCHAR::DECIMAL(18, 2), oc, addr, lon, lat, true
        FROM archived
    ) QUALIFY restored = min(restored) OVER (PARTITION BY biz_date, shop_code)
"""
