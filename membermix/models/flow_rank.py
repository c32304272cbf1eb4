"""Rank stores by how they attract members from others, using weighted PageRank on transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from membermix.models.fixed_point import solve
from membermix.operators.network import count_store_transitions
from membermix.runtime import materialize_to_parquet

_TOLERANCE = 2e-11


def compute_store_pagerank(sales: DataFrame, damping: float = 0.85) -> DataFrame:
    """Return `moves_in`, `moves_out` and the PageRank `score` of each store that members use.

    A move is two consecutive orders by one member at different stores. Scores sum to 1 and form the
    stationary distribution of a random walk that follows a random move with probability `damping`.
    Otherwise, or at a store with no outgoing moves, the walk teleports to a random store.
    """
    transitions = materialize_to_parquet(count_store_transitions(sales))
    move_count = "IF(origin <> target, orders, 0)"
    stores = materialize_to_parquet(
        transitions.selectExpr(
            f"stack(2, target, {move_count}, 0L, origin, 0L, {move_count}) AS (shop_code, i, o)"
        )
        .filter("shop_code IS NOT NULL")
        .groupBy("shop_code")
        .agg(F.sum("i").alias("moves_in"), F.sum("o").alias("moves_out"))
    )
    edges = (
        transitions.filter("origin <> target")
        .join(stores, expr("origin = shop_code"))
        .selectExpr("origin AS source", "target AS node", "orders / moves_out AS share")
        .withColumn("weight", damping * col("share"))
    )
    # Teleports are uniform, so scores are proportional to the expected visits between teleports.
    nodes = stores.selectExpr("shop_code AS node", "1 AS constant", "1 AS value")
    visits = solve(nodes, edges, _TOLERANCE).toDF("shop_code", "visits")
    score = col("visits") / visits.agg(F.sum("visits")).scalar()
    return stores.join(visits, "shop_code").select(
        *stores.columns, score.alias("score")
    )
