"""Approximate aggregations from fixed-size sketches and samples, for when exact ones are too costly."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

from membermix.functions.calendar import month_start
from membermix.functions.money import from_cents
from membermix.functions.numbers import null_to_zero
from membermix.operators.mix import aggregate_by_day, aggregate_daily_totals, roll_up
from membermix.operators.ranges import (
    compute_running_totals,
    with_range_boundary_totals,
)
from membermix.runtime import checkpoint_eagerly

PRICE_QUANTILES = {"p25": 0.25, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

# HyperLogLog precision (log2 of the bucket count). The standard errors are 1.1% and 0.8%.
_STORE_SKETCH_BITS = 13
_DAY_SKETCH_BITS = 14

# Per-partition frequent-items sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 256


def estimate_monthly_store_members(sales: DataFrame) -> DataFrame:
    """Count member orders and estimate distinct members per store and month."""
    sketch = hll_sketch_agg("card", _STORE_SKETCH_BITS)
    return sales.groupBy("shop_code", month_start()).agg(
        count("card").alias("member_orders"),
        hll_sketch_estimate(sketch).alias("members_estimate"),
    )


def build_daily_member_sketches(sales: DataFrame) -> DataFrame:
    """Return each day's member order count and a HyperLogLog `sketch` of members (up to ~16 KB)."""
    aggs = [
        count("*").alias("member_orders"),
        hll_sketch_agg("member_id", _DAY_SKETCH_BITS).alias("sketch"),
    ]
    return aggregate_by_day(sales.filter("is_member"), [], aggs)


def estimate_range_members(ranges: DataFrame, sketches: DataFrame) -> DataFrame:
    """Add `member_orders` and `members_estimate` to each date range, using only daily sketches.

    Ranges that cover the same stored days are estimated once. Sketches are pre-merged into aligned
    blocks of 1, 2, 4, ... days, so a range of any length needs at most two blocks of each size.
    """
    running_totals = compute_running_totals(sketches.drop("sketch"), ["member_orders"])
    spans = checkpoint_eagerly(
        with_range_boundary_totals(
            ranges, running_totals, ["member_orders"]
        ).selectExpr(
            *ranges.columns,
            "member_orders_through - member_orders_before AS member_orders",
            "place_before + 1 AS start",
            "place_through + 1 AS stop",
        )
    )
    block_sketches = (
        sketches.join(running_totals.select("biz_date", "place"), "biz_date")
        .withColumn("stored_days", sketches.agg(count("*")).scalar())
        .select("place", "sketch", _explode_block_sizes("stored_days"))
        .groupBy("size", expr("place div size AS block"))
        .agg(hll_union_agg("sketch").alias("sketch"))
    )
    estimates = (
        _split_into_aligned_blocks(
            spans.select("start", "stop").filter("start < stop").distinct()
        )
        .join(block_sketches, ["size", "block"])
        .groupBy("start", "stop")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("estimate"))
    )
    return spans.join(estimates, ["start", "stop"], "left").select(
        *ranges.columns,
        "member_orders",
        null_to_zero("estimate").alias("members_estimate"),
    )


def estimate_ticket_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate monthly quantiles of positive order prices, separately for members and guests."""
    probabilities = list(PRICE_QUANTILES.values())
    monthly_quantiles = (
        sales.filter("price > 0")
        .groupBy(month_start(), "is_member")
        .agg(
            count("*").alias("order_count"),
            percentile_approx("cents", probabilities, _QUANTILE_ACCURACY).alias(
                "cents"
            ),
        )
    )
    quantile_cols = [
        from_cents(col("cents")[i]).alias(name)
        for i, name in enumerate(PRICE_QUANTILES)
    ]
    return monthly_quantiles.select(
        "month_start", "is_member", "order_count", *quantile_cols
    )


def find_frequent_members(sales: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all members with at least `min_share` of member orders, and none below half of that.

    Makes one pass with a frequent-items sketch per partition, so no member ids are shuffled. The
    sketch is sized for an error below a quarter of `min_share`, and members are kept if their
    estimated share is at least three quarters of it.
    """
    max_items_tracked = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    merged = (
        sales.filter("is_member")
        .select(
            "member_id", pmod(spark_partition_id(), lit(_MERGE_GROUPS)).alias("part")
        )
        .groupBy("part")
        .agg(
            expr(f"approx_top_k_accumulate(member_id, {max_items_tracked}) AS sketch"),
            expr("count(*) AS orders"),
        )
        # Unlike a global aggregate, a constant key returns no row when there are no member orders.
        .groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            expr("sum(orders) AS total_orders"),
        )
    )
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {top_k})) AS (member_id, orders_estimate)"
    return merged.selectExpr(top_k_expr, "total_orders").filter(
        col("orders_estimate") >= 0.75 * min_share * col("total_orders")
    )


def in_sample(fraction: float, seed: int = 0) -> Column:
    """Return a predicate that deterministically samples `fraction` of orders by hashing their id."""
    order_hash = shiftrightunsigned(xxhash64("order_id", lit(seed)), 11)
    return order_hash < int(fraction * 2**53)


def estimate_monthly_mix(sales: DataFrame, sample: DataFrame) -> DataFrame:
    """Return each month's exact order count, with its sample size and mix estimated from `sample`."""
    monthly_counts = roll_up(aggregate_daily_totals(sales), month_start()).select(
        "month_start", "order_count"
    )
    sample_stats = roll_up(aggregate_daily_totals(sample), month_start()).selectExpr(
        "month_start",
        "order_count AS sample_size",
        "try_divide(100D * member_cents, cents) AS mix_estimate",
    )
    return monthly_counts.join(sample_stats, "month_start", "left").fillna(
        {"sample_size": 0}
    )


def _explode_block_sizes(day_count_expr: str) -> Column:
    exponents = f"sequence(0, int(log2({day_count_expr} + 1)))"
    return expr(
        f"explode(transform({exponents}, power -> shiftleft(1L, power)))"
    ).alias("size")


def _split_into_aligned_blocks(spans: DataFrame) -> DataFrame:
    """Split each [`start`, `stop`) interval into the fewest aligned power-of-two blocks."""
    # Among the blocks of one size that fit in the interval, only an odd first block or an even
    # last block is not covered by a parent block that also fits.
    boundary_blocks = (
        "array(IF(head & 1 = 1, head, NULL), IF(tail & 1 = 0, tail, NULL))"
    )
    return (
        spans.select("*", _explode_block_sizes("stop - start"))
        .selectExpr(
            "*", "(start + size - 1) div size AS head", "stop div size - 1 AS tail"
        )
        .filter("head <= tail")
        .selectExpr("start", "stop", "size", f"explode({boundary_blocks}) AS block")
    )
