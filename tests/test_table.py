"""Tests for table storage and the job runtime helpers."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from membermix import runtime
from membermix.sources.blocked_table import (
    BlockPartitionedTable,
    IdBlocks,
    collect_block_stats,
)
from membermix.sources.table import TOMBSTONE_COLUMN, Table
from tests.support import make_df, rows_of

SCHEMA = {"id": "bigint", "value": "string"}


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), SCHEMA, key=("id",))


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(
        spark, {**SCHEMA, TOMBSTONE_COLUMN: "boolean"}, list(values)
    )


def test_missing_table_reads_as_empty(table):
    assert table.read().dtypes == list(SCHEMA.items())
    assert table.read().isEmpty()
    assert table.superseded() == []


def test_upserts_replace_whole_rows_and_can_delete_and_restore_keys(table, rows):
    table.write(rows((1, "a"), (2, "b"), (3, "c")))
    second_revision = table.write(rows((2, None), (3, None, True), (4, "d")))
    assert rows_of(table.read()) == [(1, "a"), (2, None), (4, "d")]
    assert rows_of(table.read_revision(second_revision)) == [(2, None), (4, "d")]
    assert rows_of(table.read(before=second_revision)) == [(1, "a"), (2, "b"), (3, "c")]
    table.write(rows((3, "back"), (3, None, True)))
    assert (3, "back") in rows_of(table.read())


def test_write_with_explicit_revision_is_idempotent(spark, tmp_path, rows):
    log_table = Table(spark, str(tmp_path), SCHEMA)
    for revision in (1, 1, 2):
        log_table.write(rows((revision, "a")), revision)
    assert rows_of(log_table.read()) == [(1, "a"), (2, "a")]


def test_uncommitted_write_is_invisible_and_can_be_retried(table, rows):
    table.write(rows((1, "a")))
    uncommitted_df = rows((1, "half", False)).withColumn(
        "_revision", lit(2).cast("long")
    )
    uncommitted_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(f"{table.path}/00000002-part-dead")
    assert rows_of(table.read()) == [(1, "a")]
    assert table.write(rows((1, "b"))) == 2
    assert rows_of(table.read()) == [(1, "b")]


def test_replace_retains_previous_files_for_existing_readers(table, rows):
    table.write(rows((1, "a")))
    previous_df = table.read()
    table.replace(rows((2, "b")))
    assert rows_of(table.read()) == [(2, "b")]
    assert rows_of(previous_df) == [(1, "a")]
    assert table.superseded() == []
    table.replace(rows((3, "c")))
    assert [Path(path).name[:8] for path in table.superseded()] == ["00000001"]


def test_upserts_are_compacted_into_one_revision(table, rows):
    table = replace(table, fold_after=2)
    for change in [(1, "a"), (2, "b"), (1, None, True), (2, "c")]:
        table.write(rows(change))
    assert len(table.superseded()) == 3
    assert rows_of(table.read()) == [(2, "c")]
    assert rows_of(table.read_revision(3)) == []
    assert rows_of(table.read(before=3)) == [(1, "a"), (2, "b")]


def test_replaying_old_write_compacts_at_latest_revision(table, rows):
    for revision in range(3):
        table.write(rows((revision, "a")), revision)
    replace(table, fold_after=2).write(rows((0, "a")), 0)
    assert rows_of(table.read(before=2), "id") == [(0,), (1,)]
    assert rows_of(table.read(), "id") == [(0,), (1,), (2,)]


def test_compaction_rewrites_only_blocks_with_too_many_revisions(spark, tmp_path, rows):
    blocks = IdBlocks(width=10).of("id")
    table = BlockPartitionedTable(
        spark, str(tmp_path), SCHEMA, ("id",), blocks, fold_after=2
    )
    assert table.read().isEmpty()
    table.write(rows((1, "a"), (2, "b"), (11, "quiet")), 1)
    unchanged_block_files = table.read([1]).inputFiles()
    for revision, change in enumerate(
        [(3, "c"), (1, None, True), (2, "B"), (4, "d")], 2
    ):
        table.write(rows(change), revision)
        table.write(rows((5, "repeated")), revision)
        assert len(table.read([0]).inputFiles()) <= 2
    assert table.read([1]).inputFiles() == unchanged_block_files
    assert rows_of(table.read()) == [(2, "B"), (3, "c"), (4, "d"), (11, "quiet")]
    assert rows_of(table.read([0, 7], through=2)) == [(1, "a"), (2, "b"), (3, "c")]
    assert rows_of(table.read_revision(5)) == [(4, "d")]
    superseded_partitions = [
        (Path(path).parent.name[:13], Path(path).name) for path in table.superseded()
    ]
    assert superseded_partitions == [
        (f"0000000{revision}-part", "block=0") for revision in (1, 2, 3)
    ]


def test_deduplication_on_write_matches_deduplication_on_read(spark, tmp_path, rows):
    table = BlockPartitionedTable(
        spark, str(tmp_path), SCHEMA, ("id",), IdBlocks(width=10).of("id")
    )
    table.write(rows((1, "a"), (2, "b"), (2, "b")), 1)
    assert rows_of(table.read_revision(1)) == [(1, "a"), (2, "b")]
    changes = [(1, None, True), (1, "A"), (2, None, True), (11, "c"), (None, "d")]
    table.write(rows(*changes * 2), 2, drop_repeats=True)
    expected = [(1, "A"), (11, "c"), (None, "d")]
    assert (
        rows_of(table.read_revision(2, distinct=True))
        == rows_of(table.read())
        == expected
    )


def test_batch_is_filtered_to_stored_blocks_and_aggregated_by_block(
    spark, tmp_path, rows
):
    table = BlockPartitionedTable(
        spark, str(tmp_path), SCHEMA, ("id",), IdBlocks(width=10).of("id")
    )
    table.write(rows((1, "a"), (None, "b")), 1)
    table.write(rows((11, "c")), 2)
    batch_df = rows((2,), (3,), (12,), (22,), (None,))
    assert rows_of(table.in_stored_blocks(batch_df, 0)) == []
    assert rows_of(table.in_stored_blocks(batch_df, 1), "id", "block") == [
        (2, 0),
        (3, 0),
    ]
    block_stats = collect_block_stats(
        table.in_stored_blocks(batch_df), table.blocks, F.max("id").alias("last")
    )
    assert {block: (row.size, row.last) for block, row in block_stats.items()} == {
        0: (2, 3),
        1: (1, 12),
    }


def test_scratch_paths_are_unique_and_under_configured_shared_dir(spark):
    first_path, second_path = (
        runtime.new_scratch_path(spark, "work") for _ in range(2)
    )
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get(runtime.CHECKPOINT_DIR_KEY, ""))


def test_cluster_requires_configured_shared_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, lambda: 1, lambda: 1 / 0)
