"""DuckDB SQL equivalents of the plans in `membermix.plans.geo`, using brute-force pairwise distances."""

from membermix.plans.common_sql import exact_mix
from membermix.plans.live_sql import LIVE_STORES

_STORES = f"""(
    SELECT sc, lat, lon, oc,
           ta::DECIMAL(18, 2) AS ta, ma::DECIMAL(18, 2) AS ma, mr::DECIMAL(18, 2) AS mr
    FROM ({LIVE_STORES}) WHERE lat BETWEEN -85 AND 85 AND lon BETWEEN -180 AND 180
)"""

_HAVERSINE_METRES = """
    round(2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
    ))))::BIGINT
"""

TILE_TOTALS = f"""
    SELECT zoom::INTEGER AS zoom,
           least(floor((lon + 180) / 360 * 2 ** zoom), 2 ** zoom - 1)::INTEGER AS tile_x,
           floor((1 - asinh(tan(radians(lat))) / pi()) / 2 * 2 ** zoom)::INTEGER AS tile_y,
           count(*) AS store_count, sum(oc)::BIGINT AS order_count,
           sum(ta)::DECIMAL(18, 2) AS sales,
           100 * sum(ma) / nullif(sum(ta), 0) AS mix, sum(mr) / 100 AS heat
    FROM (SELECT *, unnest(range(8, 14)) AS zoom FROM {_STORES}) GROUP BY ALL
"""

NEIGHBOUR_BENCHMARK = f"""
    WITH stores AS {_STORES}, nearest AS (
        SELECT a.sc AS shop_code, a.mr AS mix, b.sc, b.ta, b.ma,
               if(b.sc IS NULL, NULL, {_HAVERSINE_METRES}) AS metres
        FROM stores a LEFT JOIN stores b ON a.sc <> b.sc
        QUALIFY row_number() OVER (PARTITION BY a.sc ORDER BY metres, b.sc) <= 5
    )
    SELECT shop_code, mix, first(sc ORDER BY metres, sc) AS nearest_code, max(metres) AS farthest_m,
           {exact_mix("sum(ma)", "sum(ta)")} AS neighbour_mix,
           (mix - neighbour_mix)::DECIMAL(18, 2) AS mix_gap
    FROM nearest GROUP BY shop_code, mix
"""

TRADE_ZONES = f"""
    WITH RECURSIVE stores AS MATERIALIZED {_STORES},
    links AS MATERIALIZED (
        SELECT a.sc AS here, b.sc AS there FROM stores a JOIN stores b ON {_HAVERSINE_METRES} <= 2000
    ), reachable (sc, other) AS (
        SELECT sc, sc FROM stores UNION SELECT sc, there FROM reachable JOIN links ON here = other
    ), zoned AS (SELECT sc, min(other) AS zone_code FROM reachable GROUP BY ALL)
    SELECT sc AS shop_code, zone_code, zone_stores, zone_sales, zone_mix
    FROM zoned JOIN (
        SELECT zone_code, count(*) AS zone_stores, sum(ta)::DECIMAL(18, 2) AS zone_sales,
               {exact_mix("sum(ma)", "sum(ta)")} AS zone_mix
        FROM zoned JOIN stores USING (sc) GROUP BY ALL
    ) USING (zone_code)
"""
