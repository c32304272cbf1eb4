"""A keyed table for order-level data, partitioned so each batch accesses only the affected blocks."""

import json
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from membermix.sources.revisions import (
    glob_paths,
    new_revision_path,
    write_text_atomically,
    read_text,
)
from membermix.sources.schemas import Schema
from membermix.sources.table import (
    TOMBSTONE_COLUMN,
    resolve_latest_rows,
    scan_versions,
    with_revision,
)

# Hash partitioning by block is prone to skew, so multiply the usual partition count by this factor.
# Adaptive query execution coalesces the small partitions.
_WHOLE_BLOCK_SPREAD = 8


@dataclass(frozen=True)
class IdBlocks:
    """Buckets ids into blocks of `width` consecutive values, numbered modulo `count`.

    Ids increase over time, so a batch spans few blocks. Sparse ids produce at most `count` blocks.
    """

    width: int = 1 << 18
    count: int = 1 << 14

    def of(self, column: str) -> str:
        """Return the `blocks` SQL expression for a table partitioned on this id column."""
        return f"array(pmod({column} DIV {self.width}, {self.count}))"


def collect_block_stats(
    df: DataFrame, blocks: str, *aggregates: Column
) -> dict[int, Row]:
    """Collect statistics for each block number that the SQL expression `blocks` yields for `df`.

    Each result holds the block's row count (`size`) and `aggregates`, computed in a single pass.
    """
    by_block = df.selectExpr("*", f"explode({blocks}) _block").groupBy("_block")
    return {
        row[0]: row
        for row in by_block.agg(F.count("*").alias("size"), *aggregates).collect()
    }


@dataclass(frozen=True)
class BlockPartitionedTable:
    """Like a keyed `Table`, but with one revision per batch and each revision partitioned by block.

    `blocks` is a SQL expression that returns a row's block numbers, which must be the same for all
    versions of a key. A write commits by publishing an index of each block's directories. Reads
    scan only the requested blocks, and each block is compacted independently once it has more than
    `fold_after` directories. The number of files a batch reads therefore does not grow with the table.
    """

    spark: SparkSession
    path: str
    schema: Schema
    key: tuple[str, ...]
    blocks: str
    fold_after: int = 16

    def read(
        self,
        blocks: Collection[int] | None = None,
        through: int | None = None,
        only: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the rows in `blocks` as of revision `through`. Defaults to all current rows.

        `only` filters rows by key before the latest version of each key is resolved.
        """
        return self._rows(_get_block_folders(self._index(through), blocks), only)

    def in_stored_blocks(
        self, df: DataFrame, through: int | None = None, blocks: str | None = None
    ) -> DataFrame:
        """Explode `df` by `block`, keeping only the blocks that exist as of revision `through`.

        `blocks` overrides the table's own block expression.
        """
        # Rows with a null id are stored in a non-numeric partition and can never match a lookup.
        stored_blocks = [
            name
            for name in self._index(through)["blocks"]
            if name.lstrip("-").isdigit()
        ]
        exploded_df = df.selectExpr("*", f"explode({blocks or self.blocks}) block")
        return exploded_df.filter(
            f"block IN ({', '.join(stored_blocks)})" if stored_blocks else "false"
        )

    def read_revision(self, number: int, distinct: bool = False) -> DataFrame:
        """Read the rows written by a single revision, excluding deletes.

        Set `distinct` if the revision is known to have no duplicate keys, to avoid a shuffle.
        """
        return self._rows(self._index(number)["written"], distinct=distinct)

    def write(self, df: DataFrame, number: int, drop_repeats: bool = False) -> None:
        """Upsert `df` as revision `number`. Numbers must increase; repeating a write is a no-op.

        `drop_repeats` deduplicates by key, keeping the row that a read would return. Each block is
        then written by a single task, which suits id blocks because their width bounds their size.
        """
        if read_text(self.spark, self._index_path(number)):
            return
        index = self._index(number - 1)
        written_dirs = self._save(df, number, drop_repeats=drop_repeats)
        for block, block_dirs in written_dirs.items():
            index["blocks"][block] = index["blocks"].get(block, []) + block_dirs
        if blocks_to_compact := [
            block
            for block in written_dirs
            if len(index["blocks"][block]) > self.fold_after
        ]:
            compacted_dirs = self._save(
                self._rows(_get_block_folders(index, blocks_to_compact)),
                number,
                blocks_to_compact,
            )
            index["blocks"] |= {
                block: compacted_dirs.get(block, []) for block in blocks_to_compact
            }
        index["written"] = [block_dir for (block_dir,) in written_dirs.values()]
        write_text_atomically(self.spark, self._index_path(number), json.dumps(index))

    def superseded(self) -> list[str]:
        """List directories a retention policy may expire because the last two revisions don't use them."""
        recent_numbers = self._numbers()[-2:]
        indexes = [self._index(number) for number in recent_numbers]
        referenced = {
            name
            for index in indexes
            for name in _get_block_folders(index, None) + index["written"]
        }
        paths_by_name = {
            _relative_block_path(path): path
            for path in glob_paths(self.spark, f"{self.path}/*/block=*")
        }
        candidates = (
            name
            for name in paths_by_name
            if recent_numbers and int(name.partition("-")[0]) <= recent_numbers[-1]
        )
        return sorted(
            paths_by_name[name] for name in candidates if name not in referenced
        )

    def _numbers(self) -> list[int]:
        paths = glob_paths(self.spark, f"{self.path}/index/*.json")
        return sorted(
            int(path.rpartition("/")[2].removesuffix(".json")) for path in paths
        )

    def _index_path(self, number: int) -> str:
        return f"{self.path}/index/{number:010d}.json"

    def _index(self, number: int | None) -> dict:
        """Load the index as of revision `number`, listing index files only if there is no exact match."""
        index_json = (
            None if number is None else read_text(self.spark, self._index_path(number))
        )
        if index_json is None:
            earlier_numbers = [
                n for n in self._numbers() if number is None or n < number
            ]
            return (
                self._index(max(earlier_numbers))
                if earlier_numbers
                else {"blocks": {}, "written": []}
            )
        return json.loads(index_json)

    def _rows(
        self,
        block_dirs: list[str],
        only: Callable | None = None,
        distinct: bool = False,
    ) -> DataFrame:
        versions_df = scan_versions(
            self.spark, self.schema, [f"{self.path}/{d}" for d in block_dirs]
        )
        key = () if distinct else self.key
        return resolve_latest_rows(
            only(versions_df) if only else versions_df, self.schema, key
        )

    def _save(
        self,
        df: DataFrame,
        number: int,
        blocks_to_compact: list[str] | None = None,
        drop_repeats: bool = False,
    ) -> dict:
        """Write `df` partitioned by block and return each block's output directory.

        If `blocks_to_compact` is given, only those blocks are written.
        """
        exploded_df = with_revision(df, self.schema, number).selectExpr(
            "*", f"explode({self.blocks}) block"
        )
        if blocks_to_compact:
            exploded_df = exploded_df.filter(
                col("block").isin(list(map(int, blocks_to_compact)))
            )
        revision_path = new_revision_path(
            self.path, number, whole=bool(blocks_to_compact)
        )
        # Rebalancing keeps the file count per block low while splitting skewed blocks across tasks.
        rebalanced_df = (
            self._without_repeats(exploded_df)
            if drop_repeats
            else exploded_df.hint("rebalance", "block")
        )
        rebalanced_df.sortWithinPartitions("block", *self.key).write.partitionBy(
            "block"
        ).parquet(revision_path)
        block_paths = glob_paths(self.spark, f"{revision_path}/block=*")
        return {
            path.rpartition("=")[2]: [_relative_block_path(path)]
            for path in block_paths
        }

    def _without_repeats(self, df: DataFrame) -> DataFrame:
        """Deduplicate by block and key, reusing the shuffle and sort that the write already needs."""
        shuffle_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        num_partitions = _WHOLE_BLOCK_SPREAD * max(
            shuffle_partitions, df.rdd.getNumPartitions()
        )
        dedup_window = Window.partitionBy("block", *self.key).orderBy(TOMBSTONE_COLUMN)
        rebalanced_df = df.hint("rebalance", num_partitions, "block")
        return (
            rebalanced_df.withColumn("_nth", row_number().over(dedup_window))
            .filter("_nth = 1")
            .drop("_nth")
        )


def _relative_block_path(path: str) -> str:
    """Return a block directory's path relative to the table root."""
    return "/".join(path.split("/")[-2:])


def _get_block_folders(index: dict, blocks: Collection | None) -> list[str]:
    selected_blocks = index["blocks"] if blocks is None else map(str, blocks)
    return [
        block_dir
        for block in selected_blocks
        for block_dir in index["blocks"].get(block, [])
    ]
