"""DuckDB SQL fragments shared by the other ``*_sql`` modules."""

PERIOD_PREDICATE = "BETWEEN DATE '2026-01-01' AND DATE '2026-06-30'"
MONTH_START = "date_trunc('month', biz_date)::DATE"
WEEK_START = "date_trunc('week', biz_date)::DATE"


def exact_mix(member: str, total: str) -> str:
    """Return SQL for `member` as a percentage of `total`.

    Uses integer arithmetic because DuckDB divides decimals as doubles.
    """
    member_cents = f"(({member}) * 100)::HUGEINT"
    total_cents = f"(({total}) * 100)::HUGEINT"
    magnitude = f"(abs({member_cents}) * 20000 + abs({total_cents})) // nullif(2 * abs({total_cents}), 0)"
    basis_points = f"sign({member_cents}) * sign({total_cents}) * ({magnitude})"
    return f"(({basis_points})::DECIMAL(30, 0) * 0.01)::DECIMAL(18, 2)"


def sales_where(condition: str = "true") -> str:
    """Return a SQL aggregate for the total price of orders matching `condition`, or 0 if null."""
    return f"coalesce(sum(price) FILTER ({condition}), 0)::DECIMAL(18, 2)"


def mix_where(condition: str = "true") -> str:
    """Return a SQL aggregate for the mix of orders matching `condition`."""
    return exact_mix(
        sales_where(f"is_member AND ({condition})"), sales_where(condition)
    )


def mix_band(mix: str) -> str:
    """Return SQL that buckets a mix into a ten-point band from 0 to 9."""
    return f"least(9, greatest(0, floor(coalesce({mix}, 0) / 10)))::INTEGER"


def is_blank(expr: str) -> str:
    """Return a SQL predicate for whether a string is empty or contains only Unicode whitespace."""
    return rf"regexp_full_match({expr}, '[\t-\r\x{{85}}\pZ]*')"


def select_sales(orders_table: str) -> str:
    """Return a subquery of the orders that count as sales, adding `biz_date` and `is_member`."""
    return f"""(
        SELECT *, (created_at + INTERVAL 8 HOUR)::DATE AS biz_date,
               coalesce(replace(member_id, ' ', '') <> '', false) AS is_member
        FROM {orders_table} WHERE status = '20' AND created_at IS NOT NULL AND shop_code <> 'TWI000'
    )"""


SALES = select_sales("pos_orders")
SALES_SUM = sales_where()
MEMBER_SUM = sales_where("is_member")
MIX = mix_where()
SALES_FIGURES = f"count(*) AS order_count, {SALES_SUM} AS sales, {MIX} AS mix"

MEASURES = f"""
    sum(price)::DECIMAL(18, 2) AS total_amount,
    sum(if(is_member, price, 0))::DECIMAL(18, 2) AS member_amount,
    {MIX} AS member_ratio, count(*) AS order_count
"""

LATEST_LOCATIONS = (
    "(FROM shops_area QUALIFY row_id = max(row_id) OVER (PARTITION BY shopcode))"
)

TYPE_LABEL = (
    "CASE st WHEN '0' THEN '一般店' WHEN '1' THEN '數位店' ELSE coalesce(st, '') END"
)
NULL_CHANNEL_MIXES = (
    "NULL::DOUBLE AS phone_mix, NULL::DOUBLE AS qr_mix, NULL::DOUBLE AS coupon_mix"
)
STORE_NUMBER = r"nullif(regexp_extract(store_id, '[0-9]+\z'), '')::DOUBLE"
MIX_TEXT = "printf('%.1f%%', if(abs(mix) % 0.5 = 0.25, mix + sign(mix) * 0.01, mix))"
