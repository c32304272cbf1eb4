"""Order filters and the derived sales columns shared by all reports."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, window

from membermix.config import DEFAULT_RULES, ChainRules
from membermix.dates import DayRange, DayRanges, to_day_ranges
from membermix.functions.calendar import local_hour, timestamp_ntz_literal
from membermix.functions.logic import any_of
from membermix.functions.money import to_cents
from membermix.functions.text import is_member

Transformation = Callable[[DataFrame], DataFrame]

# Broadcast limit for order ids: 8 MB of values, or some tens of megabytes as a hash table.
MAX_BROADCAST_IDS = 1_000_000


def filter_business_days(
    orders: DataFrame, days: DayRanges, rules: ChainRules = DEFAULT_RULES
) -> DataFrame:
    """Keep orders placed on `days`. Shifts the bounds, not the column, to allow predicate pushdown."""

    def in_range(day_range: DayRange) -> Column:
        created_at = col("created_at")
        predicate = lit(True)
        if day_range.first > date.min:
            predicate &= created_at >= timestamp_ntz_literal(
                rules.day_start(day_range.first)
            )
        if day_range.last < date.max:
            predicate &= created_at < timestamp_ntz_literal(
                rules.day_start(day_range.end)
            )
        return predicate

    return orders.filter(
        any_of([in_range(day_range) for day_range in to_day_ranges(days)])
    )


def is_sale(rules: ChainRules = DEFAULT_RULES) -> Column:
    """Return whether an order is completed and has a timestamp and a non-null, non-excluded store.

    Blank and unknown store codes pass: they count towards chain totals, and the store views drop
    them later.
    """
    shop_code = col("shop_code")
    is_included_store = shop_code.isNotNull() & ~shop_code.isin(
        list(rules.excluded_stores)
    )
    return (
        (col("status") == rules.sale_status)
        & col("created_at").isNotNull()
        & is_included_store
    )


def extract_sales(orders: DataFrame, rules: ChainRules = DEFAULT_RULES) -> DataFrame:
    """Filter batch or streaming orders to those that count as sales, and add these columns:

    * `biz_date` and `local_hour`: the business day and the hour in store local time;
    * `day_key`: a timestamp shared by all orders of a business day, used as a cheap grouping key;
    * `is_member`, and `card`: the member id, or null for a guest;
    * `cents`, and `member_cents`: equal to `cents` for a member and 0 for a guest.
    """
    member_flag = is_member(col("member_id"))
    sales = orders.filter(is_sale(rules)).select(
        "*",
        _business_day_key(rules).alias("day_key"),
        local_hour(col("created_at"), rules).alias("local_hour"),
        member_flag.alias("is_member"),
        to_cents(col("price")).alias("cents"),
    )
    return sales.selectExpr(
        "*",
        "CAST(day_key AS date) AS biz_date",
        "IF(is_member, member_id, NULL) AS card",
        "IF(is_member, cents, 0) AS member_cents",
    )


def make_order_id_filter(
    batch: DataFrame, max_broadcast: int = MAX_BROADCAST_IDS, span: tuple | None = None
) -> Transformation:
    """Return a transformation that semi-joins a large table to `batch` on `order_id`.

    Ids increase over time, so the batch's min and max id let the scan skip older files. If the
    batch has at most `max_broadcast` rows, its ids are broadcast to avoid shuffling the table.
    Pass a precomputed `span` (min id, max id, row count) to save a pass over `batch`.
    """
    span = span or batch.agg(F.min("order_id"), F.max("order_id"), count("*")).first()
    min_id, max_id, row_count = span
    ids = batch.select("order_id")
    lookup_ids = broadcast(ids) if row_count <= max_broadcast else ids.distinct()
    in_id_range = col("order_id").between(min_id, max_id)
    return lambda df: df.filter(in_id_range).join(lookup_ids, "order_id", "left_semi")


def _business_day_key(rules: ChainRules) -> Column:
    # A tumbling window is integer arithmetic, several times cheaper per order than calendar
    # arithmetic. With a positive UTC offset the window end falls on the business date; otherwise
    # the window start does.
    start_offset = f"{-rules.utc_offset_hours % 24} hours"
    day_window = window("created_at", "1 day", "1 day", start_offset)
    return day_window["end" if rules.utc_offset_hours > 0 else "start"]
