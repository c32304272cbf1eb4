"""Cluster stores by hourly order profile, using k-means weighted by order count.

Several restarts run in parallel within the same Spark jobs. Only their centroids, an array of
shape (restarts, clusters, hours), are collected to the driver.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, from_json, lit, posexplode

from membermix.models.fixed_point import ConvergenceError
from membermix.runtime import checkpoint_eagerly

HOURS = range(24)

# Each k-means++ restart runs a few trial steps; the lowest-cost one then runs to convergence.
_NUM_RESTARTS = 12
_TRIAL_STEPS = 3


def cluster_stores_by_daypart(
    sales: DataFrame, n_clusters: int = 4, max_steps: int = 300
) -> DataFrame:
    """Return each store's `cluster_id` and the `distance` from its hourly profile to the centroid.

    A profile is the fraction of orders in each local hour. Clusters are numbered from 0 in order of
    their smallest store code. Raises ConvergenceError if assignments still change after `max_steps`.
    """
    profiles = checkpoint_eagerly(_build_hourly_profiles(sales))
    if profiles.isEmpty():
        return profiles.selectExpr(
            "shop_code", "order_count", "0 AS cluster_id", "0D AS distance"
        )
    centroids = _init_centroids(profiles, n_clusters)
    for _ in range(_TRIAL_STEPS):
        centroids, costs = _run_lloyd_step(profiles, centroids)
    assigned = _assign_clusters(
        profiles,
        _iterate_until_converged(profiles, centroids[[costs.argmin()]], max_steps),
    )
    cluster_order = (
        assigned.groupBy("cluster")
        .agg(F.min("shop_code").alias("least"))
        .selectExpr("sort_array(collect_list(struct(least, cluster))).cluster")
    )
    cluster_id = array_position(cluster_order.scalar(), col("cluster")) - 1
    return assigned.select(
        "shop_code",
        "order_count",
        cluster_id.cast("int").alias("cluster_id"),
        "distance",
    )


def _build_hourly_profiles(sales: DataFrame) -> DataFrame:
    counts_by_hour = expr(
        "map_from_entries(collect_list(struct(local_hour, count))) AS by_hour"
    )
    return (
        sales.groupBy("shop_code", "local_hour")
        .count()
        .groupBy("shop_code")
        .agg(F.sum("count").alias("order_count"), counts_by_hour)
        .selectExpr(
            "shop_code",
            "order_count",
            f"transform(sequence(0, {HOURS[-1]}), hour -> coalesce(by_hour[hour], 0)) AS orders",
        )
        .selectExpr("*", "transform(orders, n -> n / order_count) AS profile")
    )


def _assign_clusters(profiles: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Assign each profile its nearest `cluster` per `attempt`, or null if there are no centroids."""
    centroids_literal = from_json(
        lit(str(centroids.tolist())), "array<array<array<double>>>"
    )
    squared_diffs = "zip_with(profile, centre, (a, b) -> (a - b) * (a - b))"
    squared_distances = (
        f"transform(centres, centre -> aggregate({squared_diffs}, 0D, (a, b) -> a + b))"
    )
    return (
        profiles.select("*", posexplode(centroids_literal).alias("attempt", "centres"))
        .selectExpr("*", f"{squared_distances} AS gaps")
        .selectExpr(
            "*",
            "array_position(gaps, array_min(gaps)) - 1 AS cluster",
            "sqrt(array_min(gaps)) AS distance",
        )
    )


def _init_centroids(profiles: DataFrame, n_clusters: int) -> np.ndarray:
    """Initialise centroids with k-means++, stopping early if no distinct profiles remain.

    Profiles are sampled with weight equal to order count times squared distance, by drawing an
    exponential key with that rate for each profile and taking the smallest.
    """
    centroids = np.empty((_NUM_RESTARTS, 0, len(HOURS)))
    for cluster_index in range(n_clusters):
        uniform = f"(pmod(xxhash64(shop_code, attempt, {cluster_index}), {2**52}) + 1) / {2**52}"
        sampling_key = (
            f"-ln({uniform}) / order_count / coalesce(distance * distance, 1)"
        )
        candidates = _assign_clusters(profiles, centroids).filter(
            "distance IS DISTINCT FROM 0"
        )
        sampled = (
            candidates.groupBy("attempt")
            .agg(expr(f"min_by(profile, {sampling_key})"))
            .collect()
        )
        if not sampled:
            break
        centroids = np.append(
            centroids, [[profile] for _, profile in sorted(sampled)], axis=1
        )
    return centroids


def _run_lloyd_step(
    profiles: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each restart's updated centroids and current cost.

    Empty clusters are reseeded with the profile farthest from its centroid.
    """
    cluster_stats = (
        _assign_clusters(profiles, centroids)
        .groupBy("attempt", "cluster")
        .agg(
            expr(
                f"array({', '.join(f'sum(orders[{hour}])' for hour in HOURS)}) AS orders"
            ),
            expr("sum(order_count * distance * distance) AS cost"),
            expr("max(struct(distance, profile)) AS farthest"),
        )
        .collect()
    )
    orders = np.zeros_like(centroids)
    costs = np.zeros(centroids.shape[:2])
    for row in sorted(cluster_stats, key=lambda row: row.farthest):
        orders[row.attempt] = row.farthest.profile
    for row in cluster_stats:
        orders[row.attempt, row.cluster], costs[row.attempt, row.cluster] = (
            row.orders,
            row.cost,
        )
    return orders / orders.sum(axis=2, keepdims=True), costs.sum(axis=1)


def _iterate_until_converged(
    profiles: DataFrame, centroids: np.ndarray, max_steps: int
) -> np.ndarray:
    for _ in range(max_steps):
        previous, (centroids, _) = centroids, _run_lloyd_step(profiles, centroids)
        if np.allclose(centroids, previous, rtol=0, atol=1e-12):
            return centroids
    raise ConvergenceError(f"the clusters have not settled after {max_steps} steps")
