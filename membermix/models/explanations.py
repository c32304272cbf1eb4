"""Root-cause analysis of drops in the chain's mix, using a greedy search over order segments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, size, when

from membermix.functions.calendar import week_start
from membermix.operators.mix import aggregate_daily_totals, sales_mix, rollup_aggs
from membermix.operators.stores import with_area, with_store_type
from membermix.runtime import materialize_to_parquet

# Segmentation dimensions other than card, mapped to the columns that identify a segment.
DIMENSIONS = {
    "store": ["shop_code"],
    "area": ["area"],
    "type": ["store_type"],
    "hour": ["local_hour"],
    "area/type": ["area", "store_type"],
    "area/hour": ["area", "local_hour"],
    "type/hour": ["store_type", "local_hour"],
    "store/hour": ["shop_code", "local_hour"],
}

_SEGMENT_COLUMNS = ("shop_code", "area", "store_type", "local_hour")
_AMOUNT_COLUMNS = (
    "before_cents",
    "before_member_cents",
    "after_cents",
    "after_member_cents",
)

# Changes smaller than this many percentage points are treated as rounding noise.
_CHANGE_TOLERANCE = 1e-9


def explain_mix_drops(
    sales: DataFrame, shop_config: DataFrame, shops_area: DataFrame, max_causes: int = 5
) -> DataFrame:
    """Return up to `max_causes` distinct causes for each week-over-week drop in the chain's mix.

    A segment's `contribution`, in percentage points, covers changes in both its mix and its weight.
    `place` is the rank. Rank 1 is the segment with the most negative `excess`: its contribution
    beyond its share of sales, so that a segment does not rank first just for being large. Its sales
    are then excluded (a card's are reclassified as guest sales), and the next rank explains the
    residual drop, if any. No cause therefore duplicates an earlier one.

    `share_before` and `share_after` are percentages of the chain's sales; mix is null for cards.
    All weeks with positive sales are considered. `partial_week` flags that the week or the previous
    one has a day without orders, and both weeks' order counts are included.
    """
    # Materialize so the planner sees how few weeks there are and avoids shuffling orders by week.
    drop_weeks = materialize_to_parquet(_find_mix_drop_weeks(sales))
    cells = materialize_to_parquet(
        with_store_type(
            with_area(_aggregate_cells(sales, drop_weeks), shops_area), shop_config
        )
    )
    causes = materialize_to_parquet(_find_worst_segments(cells, drop_weeks, 1))
    for rank in range(2, max_causes + 1):
        unexplained = _filter_unexplained_cells(cells, causes, rank)
        causes = causes.union(
            materialize_to_parquet(_find_worst_segments(unexplained, drop_weeks, rank))
        )

    def segment_mix(period: str) -> Column:
        return when(col("dimension") != "card", sales_mix(f"{period}_")).alias(
            f"mix_{period}"
        )

    return causes.join(drop_weeks, "week_start").select(
        "week_start",
        "chain_change",
        "order_count",
        "previous_order_count",
        "partial_week",
        "place",
        "dimension",
        "segment",
        segment_mix("before"),
        segment_mix("after"),
        expr("100 * (before_cents / old_cents) AS share_before"),
        expr("100 * (after_cents / new_cents) AS share_after"),
        "contribution",
        "excess",
    )


def _find_mix_drop_weeks(sales: DataFrame) -> DataFrame:
    weeks = (
        aggregate_daily_totals(sales)
        .groupBy(week_start())
        .agg(*rollup_aggs(), expr("count(*) days"))
    )
    weeks = materialize_to_parquet(weeks.filter("cents > 0")).selectExpr(
        "week_start", "struct(*) AS week"
    )
    previous_weeks = weeks.selectExpr(
        "date_add(week_start, 7) AS week_start", "week AS old"
    )
    return (
        weeks.join(previous_weeks, "week_start")
        .selectExpr(
            "week_start",
            "100 * (week.member_cents / week.cents - old.member_cents / old.cents) AS chain_change",
            "week.order_count",
            "old.order_count AS previous_order_count",
            "least(week.days, old.days) < 7 AS partial_week",
            "week.cents AS new_cents",
            "old.cents AS old_cents",
        )
        .filter("chain_change < 0")
    )


def _aggregate_cells(sales: DataFrame, drop_weeks: DataFrame) -> DataFrame:
    """Sum the amounts by store, hour and card for each drop week and the week before it."""
    comparison_weeks = drop_weeks.selectExpr(
        "week_start AS fall_week",
        "stack(2, week_start, 'after', date_sub(week_start, 7), 'before') AS (week_start, side)",
    )
    sum_aggs = [
        expr(
            f"coalesce(sum({name}) FILTER (WHERE side = '{period}'), 0) AS {period}_{name}"
        )
        for period, name in (column.split("_", 1) for column in _AMOUNT_COLUMNS)
    ]
    return (
        sales.select("*", week_start())
        .join(comparison_weeks, "week_start")
        .groupBy(
            col("fall_week").alias("week_start"), "shop_code", "local_hour", "card"
        )
        .agg(*sum_aggs)
    )


def _segment_struct_sql(dimension: str, *columns: str) -> str:
    return f"struct('{dimension}' AS dimension, concat_ws('/', {', '.join(columns)}) AS segment)"


def _segment_array_sql() -> str:
    return f"array({', '.join(_segment_struct_sql(name, *columns) for name, columns in DIMENSIONS.items())})"


def _filter_unexplained_cells(
    cells: DataFrame, causes: DataFrame, rank: int
) -> DataFrame:
    """Return the cells of weeks with a cause at every earlier rank, with those causes removed."""
    seen_segments = expr("collect_list(struct(dimension, segment)) AS seen")
    causes_by_week = causes.groupBy("week_start").agg(seen_segments)
    is_explained_card = expr(
        f"array_contains(seen, {_segment_struct_sql('card', 'card')})"
    )
    adjusted_member_amounts = {
        name: when(is_explained_card, 0).otherwise(col(name))
        for name in _AMOUNT_COLUMNS[1::2]
    }
    return (
        cells.join(causes_by_week.filter(size("seen") == rank - 1), "week_start")
        .filter(f"NOT arrays_overlap(seen, {_segment_array_sql()})")
        .withColumns(adjusted_member_amounts)
    )


def _find_worst_segments(
    cells: DataFrame, drop_weeks: DataFrame, rank: int
) -> DataFrame:
    """Return the segment with the most negative excess for each week whose `cells` dropped in mix."""
    sum_aggs = [F.sum(name).alias(name) for name in _AMOUNT_COLUMNS]
    by_store_hour = materialize_to_parquet(
        cells.groupBy("week_start", *_SEGMENT_COLUMNS).agg(*sum_aggs)
    )
    by_card = cells.filter("card IS NOT NULL").selectExpr(
        "week_start", *_AMOUNT_COLUMNS, "'card'", "card"
    )
    segments = (
        by_store_hour.selectExpr(
            "week_start", *_AMOUNT_COLUMNS, f"inline({_segment_array_sql()})"
        )
        .union(by_card)
        .groupBy("week_start", "dimension", "segment")
        .agg(*sum_aggs)
    )
    weekly_totals = (
        by_store_hour.groupBy("week_start")
        .agg(*sum_aggs)
        .join(drop_weeks, "week_start")
        .selectExpr(
            "week_start",
            "new_cents",
            "struct(*) AS rest",
            "try_divide(before_member_cents, before_cents) AS old_rate",
            "try_divide(after_cents, before_cents) AS growth",
            "100 * (after_member_cents - old_rate * after_cents) / new_cents AS change",
        )
        .filter(f"change < -{_CHANGE_TOLERANCE}")
    )
    # Cards partition member sales only: spend that leaves a card may continue as guest sales.
    baseline_rate = "IF(dimension = 'card', 0, old_rate)"
    contribution = f"""
        100 * (after_member_cents - {baseline_rate} * after_cents
               - (before_member_cents - {baseline_rate} * before_cents) * growth) / new_cents
    """
    shares = [
        f"coalesce(try_divide({name}, rest.{name}), 0)" for name in _AMOUNT_COLUMNS
    ]
    weight = f"IF(dimension = 'card', {' + '.join(shares[1::2])}, {' + '.join(shares[::2])}) / 2"
    # Break ties on excess in favour of single-dimension segments, which are simpler to report.
    sort_key = "struct(round(excess, 9), contains(dimension, '/'), dimension, segment)"
    result_struct = f"struct(dimension, segment, {', '.join(_AMOUNT_COLUMNS)}, contribution, excess)"
    return (
        segments.join(weekly_totals, "week_start")
        .selectExpr("*", f"{contribution} AS contribution")
        .selectExpr("*", f"contribution - change * {weight} AS excess")
        .filter(f"contribution < -{_CHANGE_TOLERANCE}")
        .groupBy("week_start")
        .agg(expr(f"min_by({result_struct}, {sort_key}) AS worst"))
        .select("week_start", lit(rank).alias("place"), "worst.*")
    )
