"""Approximate reports from sketches and samples."""

from pyspark.sql import DataFrame, SparkSession

from membermix.jobs.summaries import upsert_member_sketches, write_sales_sample
from membermix.operators import estimates
from membermix.operators.orders import extract_sales
from membermix.operators.requests import get_accepted_ranges, validate_requests
from membermix.runtime import new_scratch_path
from membermix.sources.source import FileSource


def approx_store_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct member count per store and month."""
    return estimates.estimate_monthly_store_members(FileSource(spark, data_dir).sales())


def approx_range_members(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Upsert daily member sketches and use them to estimate distinct members per accepted request."""
    source = FileSource(spark, data_dir)
    sketch_table = upsert_member_sketches(
        source.sales(), out or new_scratch_path(spark, "warehouse")
    )
    ranges = get_accepted_ranges(validate_requests(source.table("range_requests")))
    return estimates.estimate_range_members(ranges, sketch_table.read())


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly order value quantiles for members and guests."""
    return estimates.estimate_ticket_quantiles(FileSource(spark, data_dir).sales())


def approx_heavy_members(
    spark: SparkSession, data_dir: str, *, share: float = 0.002
) -> DataFrame:
    """Find heavy hitters: cards with a disproportionate share of member orders, such as house cards."""
    return estimates.find_frequent_members(FileSource(spark, data_dir).sales(), share)


def sampled_monthly_mix(
    spark: SparkSession, data_dir: str, *, fraction: float = 0.1, out: str | None = None
) -> DataFrame:
    """Write a deterministic sample of the sales and estimate the monthly mix from it."""
    sales = FileSource(spark, data_dir).sales()
    sample_table = write_sales_sample(
        sales, out or new_scratch_path(spark, "sample"), fraction
    )
    return estimates.estimate_monthly_mix(sales, extract_sales(sample_table.read()))
