"""Store network analysis: member overlap and member transitions between stores.

The two `mapInArrow` functions are nested so that they are pickled by value; executors need only
NumPy and PyArrow, not this package.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, lag, lit, sort_array

from membermix.runtime import checkpoint_eagerly

RecordBatchIterator = Iterator[pa.RecordBatch]

# Arrow batches aggregated per block. Higher values emit fewer partial counts but use more memory.
_BATCHES_PER_BLOCK = 32


def compute_member_overlap(sales: DataFrame) -> DataFrame:
    """Compute the exact shared member count and Jaccard index for each overlapping pair of stores.

    Members are never exploded into store pairs. Each is reduced to its set of stores, bounded by
    the size of the chain, and identical sets are counted. Each task then multiplies its block of
    that sparse member-by-store matrix by its transpose, so only partial sums per pair are shuffled.
    """

    def count_cooccurrences(batches: RecordBatchIterator) -> RecordBatchIterator:
        for block in batched(batches, _BATCHES_PER_BLOCK):
            sets, member_counts = pa.concat_batches(block).columns
            codes = sets.flatten().dictionary_encode()
            encoded_sets = pa.ListArray.from_arrays(sets.offsets, codes.indices)
            store_indices = codes.indices.to_numpy()
            weights = member_counts.to_numpy()
            sorted_set_ids = pc.list_parent_indices(sets).to_numpy()[
                np.argsort(store_indices)
            ]
            set_ids_by_store = np.split(
                sorted_set_ids, np.cumsum(np.bincount(store_indices))[:-1]
            )
            for code, set_ids in zip(codes.dictionary, set_ids_by_store):
                matching_sets = encoded_sets.take(set_ids)
                pair_weights = np.repeat(
                    weights[set_ids], matching_sets.value_lengths()
                )
                shared_counts = np.bincount(
                    matching_sets.flatten(), pair_weights
                ).astype(np.int64)
                neighbors = np.flatnonzero(shared_counts)
                columns = [
                    pa.repeat(code, len(neighbors)),
                    codes.dictionary.take(neighbors),
                    shared_counts[neighbors],
                ]
                yield pa.record_batch(columns, ["shop_a", "shop_b", "shared_members"])

    store_sets = (
        sales.filter("is_member")
        .groupBy("member_id")
        .agg(sort_array(collect_set("shop_code")).alias("stores"))
        .groupBy("stores")
        .count()
    )
    pair_counts = (
        store_sets.mapInArrow(
            count_cooccurrences, "shop_a string, shop_b string, shared_members long"
        )
        .filter("shop_a <= shop_b")
        .groupBy("shop_a", "shop_b")
        .agg(F.sum("shared_members").alias("shared_members"))
    )
    # A store's maximum overlap is with itself (the matrix diagonal), which is its member count.
    member_count_columns = {
        f"members_{side}": F.max("shared_members").over(
            Window.partitionBy(f"shop_{side}")
        )
        for side in "ab"
    }
    return (
        pair_counts.withColumns(member_count_columns)
        .filter("shop_a < shop_b")
        .selectExpr(
            "*", "shared_members / (members_a + members_b - shared_members) AS jaccard"
        )
    )


def count_store_transitions(sales: DataFrame) -> DataFrame:
    """Count member `orders` by store (`target`) and the previous order's store (`origin`).

    `origin` is null for a member's first order. A window per member would put all of a house card's
    orders in one task. To avoid that skew, orders are range-partitioned by member and time, which
    splits large members evenly across tasks. Each task counts the transitions within its blocks,
    and only each block's first and last rows go through the per-member window.
    """
    sort_keys = ["member_id", "created_at", "order_id"]

    def count_block_transitions(batches: RecordBatchIterator) -> RecordBatchIterator:
        for block in batched(batches, _BATCHES_PER_BLOCK):
            orders = pa.Table.from_batches(block)
            last_index = len(orders) - 1
            previous = orders[:last_index]
            current = orders[1:]
            same_member = pc.equal(previous["member_id"], current["member_id"])
            origin = pc.if_else(same_member, previous["shop_code"], None)
            transitions = (
                pa.table({"origin": origin, "shop_code": current["shop_code"]})
                .group_by(["origin", "shop_code"], use_threads=False)
                .aggregate([([], "count_all")])
                .rename_columns({"count_all": "orders"})
            )
            boundary_rows = orders.take([0, last_index]).append_column(
                "opens", [[True, False]]
            )
            yield from pa.concat_tables(
                [transitions, boundary_rows], promote_options="default"
            ).to_batches()

    block_results = checkpoint_eagerly(
        sales.filter("is_member")
        .select(*sort_keys, "shop_code")
        .orderBy(*sort_keys)
        .mapInArrow(
            count_block_transitions,
            """origin string, shop_code string, orders long,
               member_id string, created_at timestamp_ntz, order_id long, opens boolean""",
        )
    )
    # Link each block's first order to the previous block's last order if the member is the same.
    member_window = Window.partitionBy("member_id").orderBy(
        *sort_keys[1:], desc("opens")
    )
    boundary_transitions = (
        block_results.filter("opens IS NOT NULL")
        .withColumns({"origin": lag("shop_code").over(member_window), "orders": lit(1)})
        .filter("opens")
    )
    return (
        block_results.filter("opens IS NULL")
        .unionByName(boundary_transitions)
        .groupBy("origin", col("shop_code").alias("target"))
        .agg(F.sum("orders").alias("orders"))
    )
