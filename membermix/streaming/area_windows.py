"""Sliding-window aggregation of the sales mix per area."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, window
from pyspark.sql.streaming import StreamingQuery

from membermix.operators.mix import sales_amount, sales_mix, aggregate_totals
from membermix.operators.orders import extract_sales
from membermix.operators.stores import with_area
from membermix.sources.schemas import SALES_FIGURES
from membermix.sources.table import Table
from membermix.streaming.job import StreamingJob


class AreaWindows(StreamingJob):
    """Maintains order count, sales and mix, with one state row per area and window."""

    @property
    def windows(self) -> Table:
        """Metrics for every window that has orders, including windows that are still open."""
        key_schema = {"area": "string", "window_start": "timestamp_ntz"}
        return self._table("windows", {**key_schema, **SALES_FIGURES}, *key_schema)

    def start(
        self,
        orders_df: DataFrame,
        shops_area_df: DataFrame,
        window_duration: str = "60 minutes",
        slide_duration: str = "15 minutes",
    ) -> list[StreamingQuery]:
        """Start aggregating orders in windows of `window_duration`, one every `slide_duration`."""
        sales_df = with_area(extract_sales(orders_df, self.rules), shops_area_df)
        windows_df = aggregate_totals(
            sales_df, "area", window("created_at", window_duration, slide_duration)
        ).select(
            "area",
            col("window.start").alias("window_start"),
            "order_count",
            sales_amount(),
            sales_mix(),
        )
        return [self._on_changed_totals("windows", windows_df, self.windows.write)]
