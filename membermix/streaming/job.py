"""Base class and helpers for streaming jobs: input streams, tables, triggers and checkpoints."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from membermix.config import DEFAULT_RULES, ChainRules
from membermix.operators.orders import make_order_id_filter
from membermix.sources.blocked_table import (
    BlockPartitionedTable,
    IdBlocks,
    collect_block_stats,
)
from membermix.sources.schemas import SOURCE_TABLES, Schema, to_ddl
from membermix.sources.table import Table


def read_stream(
    spark: SparkSession, table: str, path: str, **options: str
) -> DataFrame:
    """Stream a source table's Parquet files from `path`, using its declared schema."""
    return (
        spark.readStream.schema(to_ddl(SOURCE_TABLES[table]))
        .options(**options)
        .parquet(path)
    )


def read_prior_rows(
    table: BlockPartitionedTable, batch_df: DataFrame, batch_number: int
) -> DataFrame:
    """Read `table` as it was before `batch_number`, filtered to the order ids in `batch_df`.

    Orders in blocks that the table does not contain yet are neither broadcast nor shuffled.
    """
    lookup_df = table.in_stored_blocks(batch_df, batch_number - 1)
    bound_aggs = F.min("order_id").alias("least"), F.max("order_id").alias("greatest")
    block_stats = collect_block_stats(lookup_df, table.blocks, *bound_aggs)
    span = (
        min((block.least for block in block_stats.values()), default=None),
        max((block.greatest for block in block_stats.values()), default=None),
        sum(block.size for block in block_stats.values()),
    )
    return table.read(
        block_stats, batch_number - 1, only=make_order_id_filter(lookup_df, span=span)
    )


class StreamingJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoints under `folder`.

    Restarting a job with the same folder resumes it. Spark replays an interrupted micro-batch, so
    every handler is idempotent: it either writes absolute values, or reads the tables as they were
    before the batch and writes revisions under the batch number.

    Args:
        every: the trigger interval, such as '1 minute'. If omitted, the job processes all
            available input and stops.
        id_blocks: the partitioning of tables with one row per order or message. It cannot be
            changed later.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: ChainRules = DEFAULT_RULES,
        every: str | None = None,
        id_blocks: IdBlocks = IdBlocks(),
    ):
        self.spark = spark
        self.folder = folder
        self.rules = rules
        self.id_blocks = id_blocks
        self._trigger = {"processingTime": every} if every else {"availableNow": True}

    @abstractmethod
    def start(self, *inputs) -> list[StreamingQuery]:
        """Start or resume the job's queries."""

    def run(self, *inputs) -> None:
        """Start the job and block until its queries terminate."""
        queries = self.start(*inputs)
        try:
            while not all([query.awaitTermination(1) for query in queries]):
                continue
        finally:
            for query in queries:
                query.stop()

    def _table(self, name: str, schema: Schema, *key: str) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", schema, key)

    def _large_table(
        self, name: str, schema: Schema, *key: str
    ) -> BlockPartitionedTable:
        """Return a table for per-order data, partitioned into blocks by its first key column."""
        blocks = self.id_blocks.of(key[0])
        return BlockPartitionedTable(
            self.spark, f"{self.folder}/{name}", schema, key, blocks
        )

    def _on_new_rows(
        self,
        name: str,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, int], object],
    ) -> StreamingQuery:
        """Start a query that calls `handler` with each micro-batch and its 1-based batch number."""
        return (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(lambda batch_df, batch_id: handler(batch_df, batch_id + 1))
            .option("checkpointLocation", f"{self.folder}/progress/{name}")
            .trigger(**self._trigger)
            .start()
        )

    def _on_changed_totals(
        self,
        name: str,
        totals_df: DataFrame,
        write_batch: Callable[[DataFrame], object],
    ) -> StreamingQuery:
        """Start a query that passes the updated rows of a streaming aggregation to `write_batch`.

        A replayed batch must be written again, not skipped: consuming it commits the state.
        """
        return self._on_new_rows(
            name, totals_df, lambda updates_df, _: write_batch(updates_df)
        )
