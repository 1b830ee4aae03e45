"""Relational building blocks that Spark has no single operator for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.session import checkpoint_root


def latest_by_key(df: DataFrame, key: str | list[str], version: str = "version") -> DataFrame:
    """One whole row per key: the row with the highest version.

    Each task combines its rows of a key before the shuffle, so a key that carries a
    large share of the rows sends one row per task. Rows
    equal in key and version are expected to be identical; the one kept is the
    least of them as a struct, which makes the result deterministic anyway.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = df.columns
    packed = F.struct(*[F.col(c) for c in cols])
    rank = F.struct(F.col(version), packed)
    return (
        df.groupBy(*keys)
        .agg(F.max(rank).alias("__best"))
        .select(*[F.col("__best.col2").getField(c).alias(c) for c in cols])
    )


def assign_dense_ids(df: DataFrame, order_by: list[str | Column], name: str,
                     partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... without gaps in ``order_by`` order, without a global window.

    The rows are range-partitioned and sorted within each partition, then
    written once as a checkpoint so that recomputation can never reorder them.
    The per-partition row counts (one small number per partition) give each
    partition its offset; the position within a partition comes from
    ``monotonically_increasing_id``. The work is spread over all partitions.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranged = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols).checkpoint(eager=True)
    tagged = ranged.withColumn("__pid", F.spark_partition_id()).withColumn(
        "__mono", F.monotonically_increasing_id())
    counts = (
        tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("n")).orderBy("__pid").collect()
    )
    offsets, running = {}, 0
    for row in counts:
        offsets[row["__pid"]] = running
        running += row["n"]
    if offsets:
        offset_col = F.element_at(
            F.create_map(*[x for pid, off in offsets.items() for x in (F.lit(pid), F.lit(off))]),
            F.col("__pid"))
    else:
        offset_col = F.lit(0)
    local = F.col("__mono") - (F.col("__pid").cast("long") * F.lit(1 << 33))
    return tagged.withColumn(name, (offset_col + local + 1).cast("long")).drop("__pid", "__mono")
