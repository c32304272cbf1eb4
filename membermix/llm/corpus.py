"""Shared helpers for reading, checkpointing, deduplicating and sampling corpus tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length, xxhash64

from membermix.runtime import materialize_to_parquet

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir` and configure the session for long texts."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MB, unless the session sets its own limit."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def checkpoint_to_storage(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage and let Spark clean up its upstream shuffle files.

    Downstream steps read from the checkpoint, so they tolerate executor loss, and a job only needs
    enough local disk for its largest step.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize_to_parquet(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def deduplicate_by_id(df: DataFrame, id_column: str, value_column: str) -> DataFrame:
    """Return one row per non-null id, keeping the maximum of `value_column`.

    The ids are checked for duplicates first, to avoid shuffling the values when all are unique.
    """
    valid_df = df.select(col(id_column).cast("long"), value_column).dropna(
        subset=id_column
    )
    if valid_df.groupBy(id_column).count().filter("count > 1").isEmpty():
        return valid_df
    return valid_df.groupBy(id_column).agg(F.max(value_column).alias(value_column))


def count_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the `text` column in UTF-8 bytes."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def hash_sample(df: DataFrame, sample_size: int, *key_columns: str) -> DataFrame:
    """Sample up to `sample_size` rows by key hash, independent of row order and partitioning.

    A hash threshold first filters down to slightly more than `sample_size` rows. A limit alone
    would collect that many rows from every partition into a single task.
    """
    fraction = (1.1 * sample_size + 100) / max(df.count(), 1)
    key_hash = xxhash64(*key_columns)
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash, *key_columns)
        .limit(sample_size)
    )


def sample_texts(docs: DataFrame, candidates: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to `sample_size` rows of `candidates` and join `text` from `docs` on `doc_id`.

    Sampling shuffles only ids. The sample is then broadcast, so unsampled text is never shuffled.
    """
    matched = candidates.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    sampled = checkpoint_to_storage(
        hash_sample(matched, sample_size, *candidates.columns)
    )
    joined = docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    return joined.groupBy(*candidates.columns).agg(
        coalesce(F.max("text"), lit("")).alias("text")
    )
