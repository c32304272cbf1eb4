"""Tests comparing column expressions with pure-Python reference results."""

import json
import math
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from membermix import ChainRules, DayRange
from membermix.dates import parse_day
from membermix.functions import calendar, json_text, money, numbers, stores, text
from membermix.operators.orders import filter_business_days, extract_sales
from membermix.sources.schemas import POS_ORDERS
from tests.support import make_df, with_ids, rows_of

NAN, INF = float("nan"), float("inf")
few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)


def evaluate_expression(spark, expression, dtype, values):
    df = make_df(spark, {"v": dtype}, [(value,) for value in values])
    return df.select(expression(col("v"))).toArrow()[0].to_pylist()


def exact_percent(member_amount, total_amount):
    if total_amount == 0:
        return None
    ratio = Fraction(10_000 * member_amount, total_amount)
    return (
        Decimal(math.floor(abs(ratio) + Fraction(1, 2)) * (1 if ratio >= 0 else -1))
        / 100
    )


@few_examples
@given(
    st.lists(st.tuples(st.integers(-(10**13), 10**13), st.integers(-(10**18), 10**18)))
)
def test_mix_percent_is_exact_and_rounds_half_away_from_zero(spark, pairs):
    just_below_tie = (57 * 10**15 - 1, 800 * 10**15)
    pairs = [(57, 800), (-57, 800), (57, -800), (5, 0), just_below_tie, *pairs]
    df = make_df(spark, {"m": "bigint", "t": "bigint"}, pairs)
    actual = df.select(money.mix_percent(col("m"), col("t"))).toArrow()[0].to_pylist()
    assert actual == [exact_percent(*pair) for pair in pairs]


def test_dashboard_mix_uses_doubles_and_is_zero_for_non_positive_sales(spark):
    df = make_df(
        spark, {"m": "double", "t": "double"}, [(57, 800), (-30, -30), (80, 0), (3, 2)]
    )
    actual = (
        df.select(money.dashboard_mix_percent(col("m"), col("t")))
        .toArrow()[0]
        .to_pylist()
    )
    assert actual == [7.12, 0, 0, 150]


def test_two_places_matches_python_float_rounding(spark):
    ties = [n / 1000 for n in range(-20_005, 130_000, 10)] + [
        0.0005,
        0.004999,
        1e300,
        5e-324,
    ]
    assert evaluate_expression(spark, numbers.two_places, "double", ties) == [
        round(v, 2) for v in ties
    ]
    assert (
        evaluate_expression(spark, numbers.two_places, "double", [NAN, -INF, None])
        == [None] * 3
    )


def test_percent_text_rounds_exact_float_value_half_away_from_zero(spark):
    mixes = [n / 100 for n in range(-2000, 12_000)]
    expected = [f"{Decimal(v).quantize(Decimal('0.1'), ROUND_HALF_UP)}%" for v in mixes]
    assert evaluate_expression(spark, numbers.percent_text, "double", mixes) == expected
    assert evaluate_expression(
        spark, numbers.percent_text, "double", [-0.0, NAN, None]
    ) == ["0.0%", "—", "—"]


def test_amount_text(spark):
    actual = evaluate_expression(
        spark, numbers.amount_text, "double", [1234.5, -30, 0, 1e7 + 0.05, None]
    )
    assert actual == ["NT$ 1,234.5", "NT$ -30", "NT$ 0", "NT$ 10,000,000.05", "NT$ 0"]


def test_is_member_is_false_for_null_empty_or_space_only_ids(spark):
    member_ids = [None, "", "  ", "\t", "\u3000", "null", " M1 "]
    assert (
        evaluate_expression(spark, text.is_member, "string", member_ids)
        == [False] * 3 + [True] * 4
    )


def test_store_number_parses_trailing_ascii_digits(spark):
    ids = ["TWI007", "A1B20", "000", "X" + "9" * 400, "TWI1 ", "TWI１", "A9\n", ""]
    assert (
        evaluate_expression(spark, stores.store_number, "string", ids)
        == [7, 20, 0, INF] + [None] * 4
    )


def test_store_sort_order_is_exact_for_numbers_of_any_length(spark):
    ids = [
        "Z1",
        "A02",
        "B2",
        "A10",
        "B" + "9" * 29 + "8",
        "A" + "9" * 30,
        "M",
        "ｚ",
        "😀",
    ]
    df = make_df(spark, {"id": "string"}, [(i,) for i in reversed(ids)])
    assert (
        df.orderBy(*stores.store_id_sort_keys(col("id"))).toArrow()[0].to_pylist()
        == ids
    )


def test_mix_band_bar_width_and_marker_radius_are_clamped(spark):
    mixes = [None, NAN, INF, -5, 9.99, 10, 89.99, 90, 140]
    assert evaluate_expression(spark, stores.mix_band, "double", mixes) == [
        0,
        0,
        0,
        0,
        0,
        1,
        8,
        9,
        9,
    ]
    assert evaluate_expression(
        spark, stores.bar_width, "double", [None, -5, 50, 140]
    ) == [0, 0, 50, 100]
    radii = evaluate_expression(
        spark,
        lambda v: stores.marker_radius(v, lit(120_000.0)),
        "double",
        [0, 150_000, 1e9, NAN],
    )
    assert radii == [6, 10, 20, 8]


def test_parse_timestamp_returns_null_for_invalid_or_malformed_input(spark):
    texts = ["2026-03-08 02:30:00", "2026-02-29 00:00:00", "2026-01-01 24:00:00"]
    texts += ["2026-01-01 23:59:60", "2026-1-1 00:00:00"]
    texts += ["2026-01-01T00:00:00", "0000-01-01 00:00:00"]
    actual = evaluate_expression(spark, calendar.parse_timestamp, "string", texts)
    assert actual == [datetime(2026, 3, 8, 2, 30)] + [None] * 6


@pytest.mark.parametrize("offset", [8, 0, -5, 14])
def test_business_dates_respect_utc_offset(spark, offset):
    rules = ChainRules(utc_offset_hours=offset, sale_status="paid", excluded_stores=())
    starts = [datetime(1969, 12, 30), datetime(2026, 3, 7)]
    deltas = [
        timedelta(hours=hours, microseconds=micros)
        for hours in range(72)
        for micros in (-1, 0)
    ]
    utc_times = [start + delta for start in starts for delta in deltas]
    orders_df = make_df(
        spark, POS_ORDERS, with_ids([(ts, "TWI000", "paid") for ts in utc_times])
    )
    local_times = [ts + timedelta(hours=offset) for ts in utc_times]

    actual = rows_of(
        extract_sales(orders_df, rules), "order_id", "biz_date", "local_hour"
    )
    assert actual == with_ids([(str(ts.date()), ts.hour) for ts in local_times])
    single_day_df = filter_business_days(
        orders_df, DayRange.through("2026-03-08", "2026-03-08"), rules
    )
    assert (
        rows_of(extract_sales(single_day_df, rules), "biz_date")
        == [("2026-03-08",)] * 48
    )


@pytest.mark.parametrize(
    "value", [None, "", "2026/01/01", "2026-02-30", "20260101", "2026-01-01\n"]
)
def test_day_range_rejects_missing_and_malformed_dates(value):
    with pytest.raises(ValueError, match="date_to"):
        DayRange.through("2026-01-01", value)


def test_day_ranges():
    assert parse_day("2026-1-5") == date(2026, 1, 5)
    assert DayRange.recent("2026-06-30") == DayRange.until("2026-06-23", "2026-07-01")
    assert DayRange.recent("2026-06-30").day_count == 8
    assert DayRange.through("2026-06-30", "2026-06-01").day_count == 1


def parse_raw_field(document):
    def reject_constant(_):
        raise ValueError

    try:
        parsed = json.loads(
            document, parse_int=str, parse_float=str, parse_constant=reject_constant
        )
    except ValueError:
        return None
    return {"a": parsed.get("a")} if isinstance(parsed, dict) else None


def test_json_parsing_is_strict_and_preserves_raw_values(spark):
    # Synthetic JSON documents, most of them intentionally malformed.
    documents = []
    nested = r'{"x":[1,{"y":-2.5e3}], "s":"1, \"2\"\\","a":1.500}'
    for valid_json in (nested, '{"n":null, "a":107,"s": "店"}'):
        documents += [
            valid_json[:i] + valid_json[i + 1 :] for i in range(len(valid_json))
        ]
        documents += [valid_json[:i] for i in range(len(valid_json) + 1)]
        suffixes = (" \n", "x", "}", "]", "]}", ",{}", "{}", ',{"_seal":1}]}')
        documents += [valid_json + suffix for suffix in suffixes]
    documents += ["{'a':1}", '{"a":NaN}', '{"a":01}', '{"a":1,}', "{1:2}", '{"a":"\t"}']
    documents += ["[{}]", "null"]
    documents += [
        '{"a":1,"a":null}',
        '{"a":1,"a":-0}',
        '{"A":1}',
        '{"a":1E+2}',
        r'{"a":"😀"}',
    ]
    documents += ['{"a":12345678901234.5}', '{"s":"' + '\\"9' * 50_000 + '","a":7}']

    actual = evaluate_expression(
        spark, lambda v: json_text.parse_raw_fields(v, ["a"]), "string", documents
    )
    assert dict(zip(documents, actual)) == {d: parse_raw_field(d) for d in documents}
