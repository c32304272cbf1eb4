"""Run one live query, or a whole request log, in a single pass over the orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    min_by,
    sort_array,
    struct,
    to_json,
    when,
)

from membermix.dates import DayRange
from membermix.operators.live import build_live_response
from membermix.operators.mix import aggregate_daily_totals, aggregate_totals
from membermix.operators.ranges import get_bounding_range
from membermix.operators.requests import (
    get_accepted_ranges,
    compute_range_totals,
    validate_requests,
)
from membermix.runtime import (
    run_concurrently,
    checkpoint_eagerly,
    materialize_to_parquet,
)
from membermix.sources.snapshot import JSON_OPTIONS
from membermix.sources.source import Source
from membermix.sources.table import Table

REJECTED_REQUESTS_SCHEMA = {
    "request_id": "bigint",
    "outcome": "string",
    "http_status": "int",
}


def run_live_query(source: Source, date_range: DayRange) -> DataFrame:
    """Return the `build_live_response` rows for one query, all from the same read of the source."""
    totals, stores = run_concurrently(
        source.spark,
        lambda: checkpoint_eagerly(
            aggregate_totals(source.sales(date_range), "shop_code")
        ),
        lambda: checkpoint_eagerly(source.stores()),
    )
    return build_live_response(totals, stores, date_range)


def write_live_response(response: DataFrame, path: str) -> None:
    """Write a live response (one row per store) to a new directory as a single JSON document."""
    store = struct(
        "sc", "st", "sn", "ta", "ma", "mr", "oc", "addr", "lon", "lat"
    ).alias("store")
    store_entries = collect_list(
        when(col("section") == "store", struct("row_pos", store))
    )
    document = struct(
        sort_array(store_entries)["store"].alias("stores"),
        min_by(struct("ta", "ma", "mr", "oc"), "row_pos").alias("overall"),
        struct(F.min("date_from").alias("from"), F.min("date_to").alias("to")).alias(
            "query"
        ),
    )
    response.agg(to_json(document, JSON_OPTIONS)).write.text(path)


def get_rejected_requests_table(spark: SparkSession, base_dir: str) -> Table:
    """Return the table of rejected requests. Bodies contain passwords, so they are not stored."""
    return Table(
        spark,
        f"{base_dir}/rejected_requests",
        REJECTED_REQUESTS_SCHEMA,
        key=("request_id",),
    )


def process_requests(source: Source, rejected_table: Table) -> DataFrame:
    """Record the source's rejected requests and return chain-wide totals for the accepted ones."""
    validated = materialize_to_parquet(
        validate_requests(source.table("range_requests"), source.rules)
    )
    ranges = get_accepted_ranges(validated)
    daily_totals, _ = run_concurrently(
        source.spark,
        lambda: checkpoint_eagerly(
            aggregate_daily_totals(source.sales(get_bounding_range(ranges)))
        ),
        lambda: rejected_table.write(validated.filter("outcome <> 'ok'")),
    )
    return compute_range_totals(ranges, daily_totals)
