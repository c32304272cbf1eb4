"""Extract a date range of orders and the store tables to avoid repeated reads of the source."""

from functools import partial

from membermix.dates import DayRange
from membermix.functions.calendar import business_date
from membermix.runtime import run_concurrently
from membermix.sources.schemas import STORE_TABLES
from membermix.sources.source import FileSource, Source


def extract_range(source: Source, date_range: DayRange, output_dir: str) -> FileSource:
    """Write the orders in `date_range`, with `biz_date` added, and all three store tables in full.

    Values are copied unchanged, regardless of order status or store. All schemas are validated
    before anything is written, and a table that already exists in `output_dir` raises an error
    instead of being overwritten. The returned extract can be the source of any other job.
    """
    extract = FileSource(source.spark, output_dir, source.rules)
    orders = source.orders(date_range)
    tables = {name: source.table(name) for name in STORE_TABLES}
    tables["pos_orders"] = orders.withColumn(
        "biz_date", business_date(orders.created_at, source.rules)
    )
    write_tasks = [
        partial(df.write.parquet, extract.path(name)) for name, df in tables.items()
    ]
    run_concurrently(source.spark, *write_tasks)
    return extract
