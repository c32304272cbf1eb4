"""Versioned output directories that become visible only after Spark commits the write.

Overwriting files in place loses data if a job fails midway, and breaks concurrent readers.
Each write goes to a new directory instead, with Spark's ``_SUCCESS`` file as the commit marker.
Nothing is ever deleted. Each location supports only one writer at a time.
"""

import re
import uuid
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_REVISION_DIR_PATTERN = re.compile(r"(\d+)-(part|whole)-[0-9a-f]+")


class Revision(NamedTuple):
    """A committed write. A `whole` revision holds the full state and supersedes all earlier ones."""

    number: int
    whole: bool
    path: str


def new_revision_path(root: str, number: int, whole: bool) -> str:
    """Return a unique directory path for a revision, so retries don't collide with failed attempts."""
    return f"{root}/{number:08d}-{'whole' if whole else 'part'}-{uuid.uuid4().hex[:12]}"


def list_committed_revisions(
    spark: SparkSession, root: str, marker: str = "_SUCCESS"
) -> list[Revision]:
    """List the revisions under `root` that contain the `marker` file, oldest first.

    Returns an empty list if `root` does not exist. Other file system errors are propagated.
    """
    revisions = []
    for marker_path in glob_paths(spark, f"{root}/*/{marker}"):
        path = marker_path.removesuffix(f"/{marker}")
        if match := _REVISION_DIR_PATTERN.fullmatch(path.rpartition("/")[2]):
            revisions.append(Revision(int(match[1]), match[2] == "whole", path))
    return sorted(revisions)


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates the ``_SUCCESS`` marker even if the cluster disables it."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories matching a glob on any file system that Spark supports."""
    path, file_system = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


def read_text(spark: SparkSession, uri: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    path, file_system = _resolve_hadoop_path(spark, uri)
    if not file_system.exists(path):
        return None
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_atomically(spark: SparkSession, uri: str, text: str) -> None:
    """Write a small text file via a temporary file and rename, so readers never see a partial write."""
    path, file_system = _resolve_hadoop_path(spark, uri)
    temp_path = path.suffix(f".{uuid.uuid4().hex}")
    hadoop = spark._jvm.org.apache.hadoop.fs
    with closing(file_system.create(temp_path)) as stream:
        stream.write(text.encode())
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    file_context.rename(temp_path, path, rename_options)


def _resolve_hadoop_path(spark: SparkSession, uri: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path, path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
