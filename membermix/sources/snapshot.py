"""Read and write the dashboard's JSON snapshot, either as three datasets or as a single document."""

import json
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    concat,
    from_json,
    inline,
    isnull,
    lit,
    struct,
    to_json,
    trunc,
    when,
)

from membermix.dates import DayRange
from membermix.functions.calendar import TIMESTAMP_FORMAT, day_literal
from membermix.runtime import run_concurrently
from membermix.sources import schemas
from membermix.sources.revisions import (
    list_committed_revisions,
    writer_with_success_marker,
    glob_paths,
    new_revision_path,
    write_text_atomically,
)

JSON_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": TIMESTAMP_FORMAT}

# `meta` is written last, so its success marker commits the entire export.
_SUCCESS_MARKER = "meta/_SUCCESS"

# Manifest of the current export's files, in row order. The only stable path in the snapshot directory.
POINTER_FILE = "current.json"


class Snapshot(NamedTuple):
    """Daily store rows and chain-wide daily totals in the compact schemas, plus one metadata row."""

    store_daily: DataFrame
    overall_daily: DataFrame
    meta: DataFrame


def write_snapshot(snapshot: Snapshot, snapshot_dir: str) -> str:
    """Publish three sorted JSON Lines datasets as a new export in `snapshot_dir` and return its path.

    `store_daily` is partitioned by month. The export replaces the previous one atomically: until
    its last file is written, `read_snapshot` and `POINTER_FILE` still resolve to the old export.
    """
    spark = snapshot.meta.sparkSession
    exports = list_committed_revisions(spark, snapshot_dir, _SUCCESS_MARKER)
    path = new_revision_path(
        snapshot_dir, exports[-1].number + 1 if exports else 1, whole=True
    )

    def write_dataset(df: DataFrame, name: str, *partition_cols: str) -> None:
        writer_with_success_marker(df).options(**JSON_OPTIONS).partitionBy(
            *partition_cols
        ).json(f"{path}/{name}")

    def list_relative_paths(pattern: str) -> list[str]:
        export_name = path.rpartition("/")[2]
        return sorted(
            export_name + part_file.rpartition(export_name)[2]
            for part_file in glob_paths(spark, pattern)
        )

    store_daily_df = snapshot.store_daily.withColumn("month", trunc("d", "month"))
    run_concurrently(
        spark,
        lambda: write_dataset(
            store_daily_df.orderBy("month", "d", "sc"), "store_daily", "month"
        ),
        lambda: write_dataset(snapshot.overall_daily.orderBy("d"), "overall_daily"),
    )
    write_dataset(snapshot.meta, "meta")
    manifest = {
        name: list_relative_paths(f"{path}/{name}/{{,month=*/}}part-*")
        for name in Snapshot._fields
    }
    write_text_atomically(spark, f"{snapshot_dir}/{POINTER_FILE}", json.dumps(manifest))
    return path


def list_superseded_exports(
    spark: SparkSession, snapshot_dir: str, keep: int = 2
) -> list[str]:
    """List all but the latest `keep` exports in `snapshot_dir`, for a retention policy to expire."""
    if keep < 1:
        raise ValueError("the current export must be kept")
    return [
        export.path
        for export in list_committed_revisions(spark, snapshot_dir, _SUCCESS_MARKER)[
            :-keep
        ]
    ]


def read_snapshot(
    spark: SparkSession, snapshot_dir: str, days: DayRange | None = None
) -> Snapshot:
    """Load the current export in `snapshot_dir`. Raises FileNotFoundError if there is none.

    If `days` is given, `store_daily` is pruned to the month partitions that overlap the range.
    """
    exports = list_committed_revisions(spark, snapshot_dir, _SUCCESS_MARKER)
    if not exports:
        raise FileNotFoundError(
            f"no complete snapshot in {snapshot_dir}; run an export first"
        )

    def read_dataset(name: str, schema: schemas.Schema) -> DataFrame:
        reader = spark.read.schema(schemas.to_ddl(schema)).options(
            mode="FAILFAST", **JSON_OPTIONS
        )
        return reader.json(f"{exports[-1].path}/{name}")

    store_daily_df = read_dataset(
        "store_daily", {**schemas.COMPACT_STORE_DAY, "month": "date"}
    )
    if days is not None:
        bounds = map(day_literal, (days.first.replace(day=1), days.last))
        # Exports that predate monthly partitioning have a null month.
        store_daily_df = store_daily_df.filter(
            col("month").between(*bounds) | isnull("month")
        )
    return Snapshot(
        store_daily_df.drop("month"),
        read_dataset("overall_daily", schemas.COMPACT_OVERALL_DAY),
        read_dataset("meta", schemas.SNAPSHOT_META),
    )


def write_document(snapshot: Snapshot, path: str) -> None:
    """Write the snapshot to a new directory as one JSON document that a browser can load in full.

    No task holds the entire document. It is written one row per line to sorted part files, which
    must be concatenated in filename order, e.g. with ``cat part-*`` or ``hadoop fs -getmerge``.
    """

    def to_lines(df: DataFrame, section: int, *fragments: Column) -> DataFrame:
        sort_keys = [name for name in ("d", "sc") if name in df.columns]
        return df.select(
            lit(section).alias("section"), *sort_keys, concat(*fragments).alias("line")
        )

    def to_array_elements(df: DataFrame, section: int, *sort_keys: str) -> DataFrame:
        is_first = struct(*sort_keys) == df.agg(F.min(struct(*sort_keys))).scalar()
        return to_lines(df, section, when(is_first, "").otherwise(","), row_json)

    row_json = to_json(struct("*"), JSON_OPTIONS)
    document_df = to_lines(
        snapshot.meta, 0, lit('{"meta":'), row_json, lit(',"store_daily":[')
    )
    for section_df in (
        to_array_elements(snapshot.store_daily, 1, "d", "sc"),
        to_array_elements(snapshot.overall_daily, 3, "d"),
        snapshot.meta.sparkSession.sql(
            """VALUES (2, '],"overall_daily":['), (4, ']}') AS joints (section, line)"""
        ),
    ):
        document_df = document_df.unionByName(section_df, allowMissingColumns=True)
    writer_with_success_marker(
        document_df.orderBy("section", "d", "sc").select("line")
    ).text(path)


def read_document_parts(spark: SparkSession, path: str) -> DataFrame:
    """Read the daily store rows from `write_document` part files in parallel, without merging them."""
    parsed_row = from_json(
        btrim("value", lit(",")), schemas.to_ddl(schemas.COMPACT_STORE_DAY)
    )
    return (
        spark.read.text(path).select(inline(array(parsed_row))).filter("sc IS NOT NULL")
    )


def read_document(spark: SparkSession, path: str) -> Snapshot:
    """Load a snapshot from a file containing a single JSON document. Malformed input fails the read."""
    array_schemas = {
        "store_daily": schemas.COMPACT_STORE_DAY,
        "overall_daily": schemas.COMPACT_OVERALL_DAY,
    }
    document_schema = {
        name: f"array<struct<{schemas.to_ddl(schema)}>>"
        for name, schema in array_schemas.items()
    }
    document_schema["meta"] = f"struct<{schemas.to_ddl(schemas.SNAPSHOT_META)}>"
    reader = spark.read.schema(schemas.to_ddl(document_schema)).options(
        mode="FAILFAST", **JSON_OPTIONS
    )
    document_df = reader.json(path, multiLine=True)
    return Snapshot(
        *(document_df.select(inline(name)) for name in array_schemas),
        document_df.select("meta.*"),
    )
