"""Load an archive of single-document snapshots into tables."""

from pyspark.sql import DataFrame, SparkSession

from membermix.operators.documents import (
    explode_document_rows,
    merge_history,
    parse_documents,
)
from membermix.runtime import cached, run_concurrently, repartition_if_needed
from membermix.sources import schemas
from membermix.sources.table import Table

_EXPORT_ROW_FIELDS = {
    "export_id": "bigint",
    "row_pos": "bigint",
    "exported_at": "timestamp_ntz",
}

ARCHIVED_STORE_DAYS_SCHEMA = {**_EXPORT_ROW_FIELDS, **schemas.COMPACT_STORE_DAY}
ARCHIVED_OVERALL_DAYS_SCHEMA = {**_EXPORT_ROW_FIELDS, **schemas.COMPACT_OVERALL_DAY}
ARCHIVED_META_SCHEMA = {"export_id": "bigint", **schemas.SNAPSHOT_META}
HISTORY_SCHEMA = {
    **schemas.COMPACT_STORE_DAY,
    "export_id": "bigint",
    "versions": "bigint",
}


class ArchiveTables:
    """Tables built from an archive, under one directory. Malformed documents are quarantined."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.store_daily = Table(
            spark, f"{base_dir}/store_daily", ARCHIVED_STORE_DAYS_SCHEMA
        )
        self.overall_daily = Table(
            spark, f"{base_dir}/overall_daily", ARCHIVED_OVERALL_DAYS_SCHEMA
        )
        self.meta = Table(spark, f"{base_dir}/meta", ARCHIVED_META_SCHEMA)
        self.history = Table(spark, f"{base_dir}/history", HISTORY_SCHEMA)
        self.quarantine = Table(
            spark, f"{base_dir}/quarantine", schemas.SNAPSHOT_ARCHIVE
        )

    def load(self, archive_df: DataFrame) -> None:
        """Overwrite `store_daily`, `overall_daily` and `meta` with the data from all documents."""
        with cached(parse_documents(repartition_if_needed(archive_df))) as documents_df:
            self.store_daily.replace(explode_document_rows(documents_df))
            meta_df = documents_df.filter("readable").select("export_id", "meta.*")
            run_concurrently(
                self.spark,
                lambda: self.overall_daily.replace(
                    explode_document_rows(documents_df, "overall_daily")
                ),
                lambda: self.meta.replace(meta_df),
                lambda: self.quarantine.replace(documents_df.filter("NOT readable")),
            )

    def merge(self, archive_df: DataFrame) -> None:
        """Overwrite `history` with the most recently exported row for each day and store."""
        with cached(parse_documents(repartition_if_needed(archive_df))) as documents_df:
            self.history.replace(merge_history(explode_document_rows(documents_df)))
            self.quarantine.replace(documents_df.filter("NOT readable"))
