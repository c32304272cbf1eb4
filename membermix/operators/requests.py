"""Validate live query requests and compute their results in batch."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, date_add, when

from membermix.config import DEFAULT_RULES, ChainRules
from membermix.dates import DAY_PATTERN
from membermix.functions.calendar import (
    count_calendar_days,
    parse_date,
    business_day_start_utc,
)
from membermix.functions.json_text import (
    with_pushdown_barrier,
    parse_raw_fields,
    is_falsy_field,
)
from membermix.operators.live import live_measure_columns, build_live_stores
from membermix.operators.mix import TOTALS_SCHEMA
from membermix.operators.ranges import RANGE_COLUMNS, sum_ranges_by_key, with_range_sums

# HTTP status code for each validation outcome.
HTTP_STATUS = {
    "no_body": 400,
    "no_password": 401,
    "no_dates": 400,
    "bad_date": 500,
    "ok": 200,
}

_REQUEST_FIELDS = ("from", "to", "password")


def validate_requests(
    requests: DataFrame, rules: ChainRules = DEFAULT_RULES
) -> DataFrame:
    """Return each request's first failed check or, if 'ok', its date range and UTC bounds.

    The password is only checked for presence and is not included in the output.
    """
    body = col("body")
    fields = parse_raw_fields(body, _REQUEST_FIELDS)
    parsed = requests.select(
        "request_id", "body", with_pushdown_barrier(fields).alias("asked")
    )
    raw_from = col("asked")["from"]
    raw_to = col("asked")["to"]
    no_from, no_to, no_password = (
        is_falsy_field(body, name, col("asked")[name]) for name in _REQUEST_FIELDS
    )
    with_dates = parsed.withColumns(
        {
            "date_from": parse_date(raw_from, DAY_PATTERN),
            "date_to": parse_date(raw_to, DAY_PATTERN),
        }
    )
    date_from = col("date_from")
    date_to = col("date_to")
    validated = with_dates.withColumn(
        "outcome",
        when(col("asked").isNull() | body.rlike(r"\A\s*\{\s*\}"), "no_body")
        .when(no_password, "no_password")
        .when(no_from | no_to, "no_dates")
        .when(date_from.isNull() | date_to.isNull(), "bad_date")
        .otherwise("ok"),
    )
    outcome = col("outcome")
    status = coalesce(
        *(when(outcome == name, code) for name, code in HTTP_STATUS.items())
    )
    query_params = {
        "date_from": date_from,
        "date_to": date_to,
        "utc_from": business_day_start_utc(date_from, rules),
        "utc_to": business_day_start_utc(date_add(date_to, 1), rules),
        "day_count": count_calendar_days(date_from, date_to),
    }
    return validated.select(
        "request_id",
        "outcome",
        status.alias("http_status"),
        *(
            when(outcome == "ok", value).alias(name)
            for name, value in query_params.items()
        ),
    )


def get_accepted_ranges(validated: DataFrame) -> DataFrame:
    """Return the ID and date range of each valid request."""
    return validated.filter("outcome = 'ok'").select(
        "request_id", "date_from", "date_to"
    )


def compute_range_totals(ranges: DataFrame, daily_totals: DataFrame) -> DataFrame:
    """Add the chain-wide live measures for each date range in `ranges`."""
    totals = with_range_sums(ranges, daily_totals, list(TOTALS_SCHEMA))
    return totals.select(*ranges.columns, *live_measure_columns())


def compute_range_totals_by_store(
    ranges: DataFrame, store_days: DataFrame, stores: DataFrame
) -> DataFrame:
    """Return the per-store live results for each distinct date range in `ranges`."""
    totals = sum_ranges_by_key(ranges, store_days, "shop_code", list(TOTALS_SCHEMA))
    return build_live_stores(totals, stores, *RANGE_COLUMNS)
