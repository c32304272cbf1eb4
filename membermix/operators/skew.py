"""Broadcast and salted join helpers for skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

# A key with more rows than this is treated as a hot key.
HOT_KEY_ROWS = 100_000

# Maximum number of keys to salt. Any remaining key holds less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000

# Row limit for broadcasting a store table, regardless of the session's broadcast threshold.
MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if `df` has at most `max_rows` rows, to avoid skew from busy stores."""
    return broadcast(df) if df.count() <= max_rows else df


def salted_join(
    many: DataFrame,
    one: DataFrame,
    key: str,
    row_id: str,
    how: str = "inner",
    counts: DataFrame | None = None,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Run ``many.join(one, key, how)`` with salting, for when `one` may be too large to broadcast.

    Hot-key rows in `many` are salted by a hash of `row_id`, with one salt per shuffle partition,
    and the matching row of `one` is replicated for each salt. Other keys are joined as usual.
    `how` must be 'inner' or any left join type. Pass precomputed `counts` (key, count) to avoid
    recounting `many`.
    """
    counts = many.groupBy(key).count() if counts is None else counts.toDF(key, "count")
    hot_keys = counts.filter(col("count") > hot_key_rows).orderBy(desc("count"))
    hot_key_hashes = [
        key_hash for (key_hash,) in hot_keys.select(xxhash64(key)).take(_MAX_HOT_KEYS)
    ]
    if not hot_key_hashes:
        return many.join(one, key, how)
    num_partitions = int(many.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = when(xxhash64(key).isin(hot_key_hashes), num_partitions).otherwise(1)
    salted = many.withColumn("_salt", pmod(F.hash(row_id), num_salts))
    replicated = one.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")
