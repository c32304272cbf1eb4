"""Row numbering and exact ranks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from membermix.runtime import checkpoint_eagerly

# Values are ranked within log-scale buckets about 6% wide, giving under 1,500 buckets in total.
_BUCKETS_PER_LOG_UNIT = 16


def position(keys: Sequence[str], order_by: Sequence[Column | str]) -> Column:
    """Return `row_pos`, the 1-based row number within `keys`.

    Each group is sorted by a single task, so use this for small groups such as store lists.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return row_number.cast("long").alias("row_pos")


def compute_value_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact distribution of a numeric column within groups of any size.

    Returns one row per `keys` and distinct `value_col`, none of which may be null, with
    `frequency`, `below` (the group's rows with a lower value) and `total` (the group's row count).
    No task processes a whole group: values are counted first and ranked within narrow buckets, and
    only the bucket sizes are combined across the group.
    """
    bucket = expr(
        f"CAST(signum({value_col}) * log1p(abs({value_col})) * {_BUCKETS_PER_LOG_UNIT} AS int) AS step"
    )
    value_counts = checkpoint_eagerly(
        df.groupBy(*keys, value_col).agg(count("*").alias("frequency"), bucket)
    )

    def frequency_before(partition_cols: Sequence[str], order_col: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("frequency").over(cumulative_window) - col("frequency")

    bucket_offsets = (
        value_counts.groupBy(*keys, "step")
        .agg(F.sum("frequency").alias("frequency"))
        .select(
            *keys,
            "step",
            frequency_before(keys, "step").alias("in_lower_steps"),
            F.sum("frequency").over(Window.partitionBy(*keys)).alias("total"),
        )
    )
    return (
        value_counts.withColumn("in_step", frequency_before([*keys, "step"], value_col))
        .join(bucket_offsets, [*keys, "step"])
        .selectExpr(
            *keys, value_col, "frequency", "in_lower_steps + in_step AS below", "total"
        )
    )
