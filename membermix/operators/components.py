"""Connected components for graphs whose node ids are of any orderable Spark type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, lit, when

from membermix.runtime import materialize_to_parquet


def assign_components(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add `component`: the smallest node connected to each row's `node_col` by `edges` (`a`, `b`)."""
    labelled = df.join(
        find_component_roots(edges).toDF(node_col, "component"), node_col, "left"
    )
    return labelled.withColumn("component", coalesce("component", node_col))


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to the smallest node in its component, returned as `parent`.

    In each iteration, a node takes its smallest neighbour as its parent. The edge to that parent is
    redirected to the grandparent (pointer jumping), and its other edges are rewired to the parents
    of both endpoints, until every component is a star. Each iteration halves the length of a path
    and never increases the edge count.

    Both sides of each join are materialized first, so the planner knows their size and adaptive
    query execution can split the skewed partition of a high-degree parent.
    """
    current_edges = _deduplicate_edges(edges, col("a"), col("b"), lit(True))
    while not current_edges.filter("moved").isEmpty():
        parents = materialize_to_parquet(
            current_edges.groupBy("node").agg(F.min("parent").alias("smallest"))
        )
        joined = current_edges.join(parents, "node").join(
            parents.toDF("parent", "above"), "parent", "left"
        )
        is_parent_edge = col("parent") == col("smallest")
        current_edges = _deduplicate_edges(
            joined,
            when(is_parent_edge, col("node")).otherwise(col("smallest")),
            coalesce("above", "parent"),
            ~is_parent_edge | col("above").isNotNull(),
        )
    return current_edges.select("node", "parent")


def _deduplicate_edges(
    df: DataFrame, src: Column, dst: Column, changed: Column
) -> DataFrame:
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    return materialize_to_parquet(
        df.filter(src != dst).groupBy(*endpoints).agg(bool_or(changed).alias("moved"))
    )
