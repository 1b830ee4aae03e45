"""Intermediate tables of one job, written as Parquet below the shared checkpoint folder."""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from cairn.session import fresh_dir
from cairn.sources import storage


class Staging:
    """Writes a job's intermediate tables, so that they are computed once and survive the
    loss of an executor. The folder is new for each job and stays until the checkpoint
    folder is cleaned, since the job's result may still read from it. With ``free_shuffles``, Spark
    deletes the shuffle files behind a table as soon as it is written."""

    def __init__(self, spark: SparkSession, job: str, free_shuffles: bool = False):
        self.spark, self.root, self.tables = spark, fresh_dir(spark, job), 0
        self.free_shuffles, self.saved = free_shuffles, []

    def save(self, frame: DataFrame) -> DataFrame:
        """Write a table and return it as read back."""
        self.tables += 1
        path = f"{self.root}/table-{self.tables:03d}"
        with storage.freed_shuffles(self.spark) if self.free_shuffles else nullcontext():
            frame.write.parquet(path)
        self.saved.append((self.spark.read.schema(frame.schema).parquet(path), path))
        return self.saved[-1][0]

    def drop(self, frame: DataFrame) -> None:
        """Delete a table saved here that neither the job nor its result reads any more."""
        for saved, path in self.saved:
            if saved is frame:
                storage.remove(self.spark, path)
