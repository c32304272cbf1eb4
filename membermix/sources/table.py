"""Parquet-backed tables with atomic appends, upserts and overwrites."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, row_number

from membermix.sources.revisions import (
    Revision,
    list_committed_revisions,
    writer_with_success_marker,
    new_revision_path,
)
from membermix.sources.schemas import Schema, cast_exprs, to_ddl

# Optional boolean column on written rows. True deletes the row's key from the table.
TOMBSTONE_COLUMN = "_removed"


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    columns = ", ".join(
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items()
    )
    return spark.sql(f"SELECT {columns} WHERE false")


def with_revision(df: DataFrame, schema: Schema, number: int) -> DataFrame:
    """Cast `df` to `schema` and add the revision number and tombstone columns."""
    is_deleted = (
        f"{TOMBSTONE_COLUMN} IS TRUE" if TOMBSTONE_COLUMN in df.columns else "false"
    )
    return df.selectExpr(
        *cast_exprs(schema),
        f"{number}L AS _revision",
        f"{is_deleted} AS {TOMBSTONE_COLUMN}",
    )


def scan_versions(spark: SparkSession, schema: Schema, folders: list[str]) -> DataFrame:
    """Read all row versions in `folders`, including the columns added by `with_revision`."""
    file_schema = {**schema, "_revision": "bigint", TOMBSTONE_COLUMN: "boolean"}
    return (
        spark.read.schema(to_ddl(file_schema)).parquet(*folders)
        if folders
        else create_empty_df(spark, file_schema)
    )


def resolve_latest_rows(
    df: DataFrame, schema: Schema, key: tuple[str, ...] = ()
) -> DataFrame:
    """Deduplicate row versions to the latest per key, then drop tombstones.

    Without a key, no deduplication is done.
    """
    if key:
        latest_first = Window.partitionBy(*key).orderBy(
            desc("_revision"), TOMBSTONE_COLUMN
        )
        df = df.withColumn("_age", row_number().over(latest_first)).filter("_age = 1")
    return df.filter(f"NOT {TOMBSTONE_COLUMN}").selectExpr(*schema)


@dataclass(frozen=True)
class Table:
    """A table stored as one Parquet directory per write. It reads as empty before the first write.

    Without a `key`, writes are appended. With one, the table is merge-on-read: the latest row per
    key wins, so an upsert writes only its own rows and leaves existing files untouched. Once a read
    would have to merge more than `fold_after` revisions, they are compacted into a full snapshot.
    """

    spark: SparkSession
    path: str
    schema: Schema
    key: tuple[str, ...] = ()
    fold_after: int = 48

    def read(
        self,
        before: int | None = None,
        only: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the current rows, or the table's state before revision number `before`.

        `only` filters rows by key, for example with a semi-join. It runs before deduplication, so
        the rest of the table is not shuffled to resolve versions.
        """
        revisions = self._in_force(before)
        df = only(self._scan(revisions)) if only else self._scan(revisions)
        return resolve_latest_rows(
            df, self.schema, self.key if len(revisions) > 1 else ()
        )

    def read_revision(self, number: int) -> DataFrame:
        """Return the rows written in one revision, excluding tombstones."""
        matching = [
            revision for revision in self.revisions() if revision.number == number
        ][:1]
        return resolve_latest_rows(self._scan(matching), self.schema)

    def versions(self) -> DataFrame:
        """Scan the active revisions without a shuffle, including outdated rows and tombstones."""
        return self._scan(self._in_force())

    def write(self, df: DataFrame, number: int | None = None) -> int:
        """Append `df`, or upsert it if the table has a key, and return the revision number.

        A write may contain one row per key, which takes precedence over a tombstone for that key.
        If revision `number` is already committed, `df` is skipped, so batch retries are idempotent.
        """
        committed = {revision.number for revision in self.revisions()}
        if number is None:
            number = max(committed, default=0) + 1
        if number not in committed:
            self._save(df, number, whole=False)
        if self.key and len(self._in_force()) > self.fold_after:
            self._save(self.read(), max(committed | {number}), whole=True)
        return number

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table's contents with `df`."""
        self._save(df, self.next_number(), whole=True)

    def revisions(self) -> list[Revision]:
        """List all committed revisions, oldest first."""
        return list_committed_revisions(self.spark, self.path)

    def next_number(self) -> int:
        """Return the next revision number, starting at 1."""
        return max((revision.number for revision in self.revisions()), default=0) + 1

    def superseded(self) -> list[str]:
        """List the revision directories that a retention policy can safely delete.

        They are needed neither for current reads nor for a retry of the latest write, which reads
        the table's previous state.
        """
        needed = self._in_force(before=self.next_number() - 1)
        return [
            revision.path
            for revision in self.revisions()
            if needed and revision < needed[0]
        ]

    def _in_force(self, before: int | None = None) -> list[Revision]:
        revisions = [r for r in self.revisions() if before is None or r.number < before]
        start = max(
            (i for i, revision in enumerate(revisions) if revision.whole), default=0
        )
        return revisions[start:]

    def _scan(self, revisions: list[Revision]) -> DataFrame:
        return scan_versions(
            self.spark, self.schema, [revision.path for revision in revisions]
        )

    def _save(self, df: DataFrame, number: int, whole: bool) -> None:
        df = with_revision(df, self.schema, number)
        # Sort by key so that key-range reads can skip most of a file using Parquet statistics.
        sorted_df = df.sortWithinPartitions(*self.key) if self.key else df
        writer_with_success_marker(sorted_df).parquet(
            new_revision_path(self.path, number, whole)
        )
