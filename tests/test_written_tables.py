"""Tables written between the steps of a job leave no shuffle files behind."""

from __future__ import annotations

from pyspark.sql import functions as F

from cairn.session import fresh_dir
from cairn.sources import storage


def test_shuffle_files_go_once_a_table_is_written(spark):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files() -> set[str]:
        return {path for path in blocks.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in path}

    before = shuffle_files()
    rows = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    storage.write(rows, f"{fresh_dir(spark, 'written')}/rows")
    assert shuffle_files() <= before
    assert spark.conf.get(storage.FREE_SHUFFLES, "false") == "false"
