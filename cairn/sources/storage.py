"""Questions about files, asked through Spark's own file systems.

Paths may be plain or name any store that Spark reads (``file://``, ``hdfs://``, ``s3a://``), and
all functions behave alike for them.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _open(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    files, where = _open(spark, path)
    return files.exists(where)


def qualified(spark: SparkSession, path: str) -> str:
    """The full path with its store, the same for every way to write it."""
    files, where = _open(spark, path)
    return files.makeQualified(where).toString()


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in a folder, in order; none if it does not exist."""
    files, where = _open(spark, folder)
    if not files.exists(where):
        return []
    return sorted(status.getPath().getName() for status in files.listStatus(where))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether a Spark job finished writing a folder."""
    return exists(spark, f"{folder}/_SUCCESS")


def complete_parts(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """The completely written folders ``<prefix><number>`` in ``root``, in order."""
    return [name for name in names_in(spark, root)
            if name.startswith(prefix) and is_complete(spark, f"{root}/{name}")]


def version_of(spark: SparkSession, path: str) -> tuple:
    """The path, size and time of change of a table's files; changes whenever they do."""
    files, where = _open(spark, path)
    status = files.getFileStatus(where)
    parts = files.listStatus(where) if status.isDirectory() else [status]
    return tuple(sorted((p.getPath().toString(), p.getLen(), p.getModificationTime()) for p in parts))


def remove(spark: SparkSession, folder: str) -> None:
    """Delete a folder; callers pass only folders that they made themselves in the same run."""
    files, where = _open(spark, folder)
    files.delete(where, True)


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark deletes the shuffle files behind a table as soon as the table is written."""
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def write(rows: DataFrame, path: str) -> DataFrame:
    """Write a table over what an unfinished job left there, keep no shuffle files, and return it as read back."""
    with freed_shuffles(rows.sparkSession):
        rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
