"""Member reports computed with exact aggregations."""

from pyspark.sql import DataFrame, SparkSession

from membermix.dates import ONE_DAY, DayRange, parse_day
from membermix.operators import members, network
from membermix.plans.period import LAST_DAY, DateLike
from membermix.sources.source import FileSource


def member_ticket_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean and median order value for members and guests at each store."""
    return members.compare_ticket_sizes(FileSource(spark, data_dir).sales())


def member_activity_profile(
    spark: SparkSession, data_dir: str, *, today: DateLike = LAST_DAY
) -> DataFrame:
    """Return each member's RFM metrics, scored 1-5, and home store as of the end of `today`."""
    history_range = DayRange.before(parse_day(today, "today") + ONE_DAY)
    return members.build_activity_profiles(
        FileSource(spark, data_dir).sales(history_range)
    )


def member_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and sales for member cohorts defined by first purchase month."""
    return members.build_retention_cohorts(FileSource(spark, data_dir).sales())


def new_returning_member_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each store's monthly sales by buyer type: guest, new, returning or won-back."""
    return members.aggregate_sales_by_buyer_type(FileSource(spark, data_dir).sales())


def shared_card_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect cards likely scanned for many guests, and compute each store's mix with and without them."""
    return members.compute_shared_card_impact(FileSource(spark, data_dir).sales())


def store_member_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the members shared by each pair of stores."""
    return network.compute_member_overlap(FileSource(spark, data_dir).sales())
