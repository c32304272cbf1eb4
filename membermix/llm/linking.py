"""Pairwise linking of similar items within candidate groups of any size.

An *item* is a row with an id (`node`), the number of exact duplicates it represents (`copies`), its
candidate `groups` (longs), its size as a count of values (`weight`), and a `payload` to compare.

Large groups are split into blocks of bounded weight, and each task processes one pair of blocks (a
*tile*) at a time. Two items are compared only in their shared group with the smallest id. A tile
emits one row per linked item, with its link count and component root, so pairs are never
materialized as rows.
"""

from collections.abc import Callable, Iterator
from itertools import combinations_with_replacement, groupby, pairwise, product
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from membermix.llm.arrays import flatten_lists, find_run_boundaries, sorted_unique
from membermix.llm.corpus import get_shuffle_partitions, checkpoint_to_storage
from membermix.operators.components import assign_components

# Target block size: the default item count or the total weight, whichever is reached first.
BLOCK_ITEMS = 512
BLOCK_WEIGHT = 600_000

# Maximum factor by which blocks are shrunk when there would be fewer tiles than tasks.
_MAX_REFINEMENT = 8

# Maximum number of items on each side of one vectorized comparison within a tile.
STRIP_ITEMS = 768

_INCIDENCE_COLUMNS = 2048
_BLOCK_COUNT_COLUMNS = ("active_blocks", "passive_blocks")

# Takes two tables of items and a mask of candidate pairs, and returns a mask of linked pairs.
Comparison = Callable[[pa.Table, pa.Table, np.ndarray], np.ndarray]


def group_by_signature(signatures: DataFrame) -> DataFrame:
    """Assign `groups` to each `node` so that any two nodes with a common `signature` share a group.

    A signature's group id is the hash of its *hub*, the node with the highest `centrality` among
    those with that signature. Similar items share many signatures but few hubs, so each item is
    replicated to only a few groups.
    """
    hub_hash = F.max(struct("centrality", xxhash64("node").alias("name")))[
        "name"
    ].alias("group")
    hubs = signatures.groupBy("signature").agg(hub_hash, count("*").alias("holders"))
    memberships = signatures.join(
        checkpoint_to_storage(hubs.filter("holders > 1").drop("holders")), "signature"
    )
    return memberships.groupBy("node").agg(collect_set("group").alias("groups"))


def all_links(
    items: DataFrame, compare: Comparison, block_items: int | None = None
) -> DataFrame:
    """Compare all items that share a group; return `node`, a connected `root` and partial `n_links`.

    Summing `n_links` per node gives the total `copies` of the other items it is linked to. If
    `compare` is cheap, increase `block_items` to replicate each item to fewer tiles.
    """
    members = items.withColumn("group", explode("groups")).withColumn(
        "active", lit(True)
    )
    return _compare_within_groups(members, compare, block_items)


def spanning_links(items: DataFrame, compare: Comparison) -> DataFrame:
    """Return enough (`node`, `root`) edges to form the same connected components as `all_links`.

    Each item is first compared with the hubs of its groups (see `group_by_signature`). Items linked
    to a hub are already connected, so only the rest are compared with the whole group. A group of
    near-duplicates therefore needs one comparison per item instead of one per pair.
    """
    members = items.withColumn("group", explode("groups"))
    is_hub = xxhash64("node") == col("group")
    hub_candidates = members.withColumns({"active": is_hub, "groups": array("group")})
    hub_links = _compare_within_groups(hub_candidates, compare)
    connected = hub_links.filter(~is_hub).select(
        "group", "node", lit(False).alias("active")
    )
    non_hubs = (
        members.filter(~is_hub)
        .join(connected, ["group", "node"], "left")
        .fillna(True, "active")
    )
    return hub_links.union(_compare_within_groups(non_hubs, compare)).select(
        "node", "root"
    )


def with_class(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add each node's `component` and, if counted, its `n_links` including its other `copies`."""
    components = assign_components(
        nodes, "node", links.selectExpr("node AS a", "root AS b")
    )
    if "n_links" not in links.columns:
        return components
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    n_links = expr("coalesce(n_links, 0) + copies - 1")
    return components.join(link_counts, "node", "left").withColumn("n_links", n_links)


def compute_intersection_sizes(
    left: pa.ChunkedArray, right: pa.ChunkedArray
) -> np.ndarray:
    """Compute the intersection size of every left/right set pair using incidence matrix products."""
    sides = flatten_lists(left), flatten_lists(right)
    common_values = np.intersect1d(
        *(sorted_unique(values) for values, _ in sides), assume_unique=True
    )
    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common_values), _INCIDENCE_COLUMNS):
        columns = common_values[start : start + _INCIDENCE_COLUMNS]
        a, b = (
            _build_incidence_matrix(*side, size, columns)
            for side, size in zip(sides, counts.shape)
        )
        counts += (a @ b.T).astype(np.int64)
    return counts


def _build_incidence_matrix(
    values: np.ndarray, rows: np.ndarray, size: int, columns: np.ndarray
) -> np.ndarray:
    in_range = np.flatnonzero((values >= columns[0]) & (values <= columns[-1]))
    column_indices = np.searchsorted(columns, values[in_range])
    is_match = columns[column_indices] == values[in_range]
    matrix = np.zeros((size, len(columns)), np.float32)
    matrix[rows[in_range[is_match]], column_indices[is_match]] = 1
    return matrix


def _compare_within_groups(
    members: DataFrame, compare: Comparison, block_items: int | None = None
) -> DataFrame:
    """Compare each `active` member of a `group` with every other member of that group."""

    def process_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tile_batches in groupby(
            _split_batches_by_tile(batches), lambda batch: batch["tile"][0].as_py()
        ):
            yield from _find_tile_links(
                pa.Table.from_batches(tile_batches), compare
            ).to_batches()

    n_partitions = get_shuffle_partitions(members)
    replicated = _replicate_to_tiles(
        members, _count_blocks(members, block_items or BLOCK_ITEMS, n_partitions)
    )
    partitioned = replicated.repartitionById(
        n_partitions, pmod("tile", lit(n_partitions)).cast("int")
    )
    tiles = partitioned.sortWithinPartitions("group", "tile", "node")
    schema = members.selectExpr("group", "node", "node AS root", "0L AS n_links").schema
    return checkpoint_to_storage(tiles.mapInArrow(process_tiles, schema.toNullable()))


def _count_blocks(members: DataFrame, block_items: int, n_partitions: int) -> DataFrame:
    """Return the active and passive block counts for each group that has a pair to compare."""
    item_load = greatest(col("weight") / BLOCK_WEIGHT, lit(1 / block_items))
    group_loads = members.groupBy("group").agg(
        count("*").alias("n_members"),
        F.sum(when(col("active"), item_load)).alias("active"),
        F.sum(when(col("active"), 0).otherwise(item_load)).alias("passive"),
    )
    group_loads = checkpoint_to_storage(
        group_loads.filter("n_members > 1 AND active > 0")
    )
    (estimated_tiles,) = group_loads.selectExpr(
        "coalesce(sum(active * (active / 2 + passive)), 1)"
    ).first()
    refinement = min(max(1, sqrt(n_partitions / estimated_tiles)), _MAX_REFINEMENT)
    active_load = refinement * col("active")
    passive_load = refinement * col("passive")
    passive_blocks = when(active_load + passive_load <= 1, 0).otherwise(
        ceil(passive_load)
    )
    return group_loads.select("group", ceil(active_load), passive_blocks).toDF(
        "group", *_BLOCK_COUNT_COLUMNS
    )


def _replicate_to_tiles(members: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Replicate each member to every tile that includes its block.

    Active blocks are numbered first. A group's tiles get consecutive ids from a hash-based offset,
    which spreads them across tasks.
    """
    member_hash = xxhash64("node", "group")
    first_passive = col("active_blocks")
    in_active_block = expr("active OR passive_blocks = 0")
    passive_block = first_passive + pmod(member_hash, "passive_blocks")
    block = when(in_active_block, pmod(member_hash, "active_blocks")).otherwise(
        passive_block
    )
    n_partners = first_passive + when(in_active_block, col("passive_blocks")).otherwise(
        0
    )
    low = least("block", "partner")
    high = greatest("block", "partner")
    triangle_size = least(high, first_passive)
    tile_index = (
        shiftright(triangle_size * (triangle_size + 1), 1)
        + (high - triangle_size) * first_passive
        + low
    )
    return (
        members.join(block_counts, "group")
        .withColumn("block", block)
        .withColumn(
            "earlier_groups",
            F.filter("groups", lambda group_id: group_id < col("group")),
        )
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .withColumn("tile", shiftright(xxhash64("group"), 2) + tile_index)
        .drop("groups", "weight", "active", *_BLOCK_COUNT_COLUMNS)
    )


def _split_batches_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in pairwise(find_run_boundaries(batch["tile"].to_numpy())):
            yield batch.slice(start, end - start)


def _find_tile_links(tile: pa.Table, compare: Comparison) -> pa.Table:
    copies = tile["copies"].to_numpy()
    n_links = np.zeros_like(copies)
    roots = np.arange(len(tile))
    for (left_rows, left), (right_rows, right) in _iter_strip_pairs(tile):
        candidate_mask = (
            compute_intersection_sizes(left["earlier_groups"], right["earlier_groups"])
            == 0
        )
        if (
            candidate_mask := (
                np.triu(candidate_mask, 1) if left is right else candidate_mask
            )
        ).any():
            a, b = np.nonzero(candidate_mask & compare(left, right, candidate_mask))
            a, b = left_rows[a], right_rows[b]
            np.add.at(n_links, np.append(a, b), copies[np.append(b, a)])
            roots = _union_components(roots, a, b)
    linked_rows = np.flatnonzero(n_links)
    linked_items = tile.select(["group", "node"]).take(linked_rows)
    root_nodes = tile["node"].take(roots[linked_rows])
    return linked_items.append_column("root", root_nodes).append_column(
        "n_links", [n_links[linked_rows]]
    )


def _iter_strip_pairs(tile: pa.Table) -> Iterator[tuple]:
    """Iterate over the pairs of strips to compare. Each strip is a (row indices, rows) tuple."""

    def split_into_strips(block: int) -> list[tuple[np.ndarray, pa.Table]]:
        rows = np.flatnonzero(tile["block"].to_numpy() == block)
        strip_indices = (
            rows[start : start + STRIP_ITEMS]
            for start in range(0, len(rows), STRIP_ITEMS)
        )
        return [(indices, tile.take(indices)) for indices in strip_indices]

    left_block = tile["block"][0].as_py()
    right_block = tile["partner"][0].as_py()
    if left_block == right_block:
        return combinations_with_replacement(split_into_strips(left_block), 2)
    return product(split_into_strips(left_block), split_into_strips(right_block))


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add edges (a, b) to the union-find array `roots`; return each row's smallest connected row."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
