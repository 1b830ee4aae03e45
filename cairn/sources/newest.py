"""Tables that hold the newest version of each key and are merged part by part.

A hash of its key assigns each row to one of a fixed number of parts. A merge writes only the parts
that it changes, as a new generation ``v=<number>``, and the table is the newest copy of every part.
A merge that stops midway leaves an incomplete generation, which readers ignore and the next merge
replaces. Only names of parts reach Spark's driver.

One merge may run at a time. Older copies of parts stay, so readers are never disturbed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.relational import latest_by_key
from cairn.session import checkpoint_root
from cairn.sources import storage

PART = "key_part"


def _copies(spark: SparkSession, root: str, before: int | None) -> dict[str, str] | None:
    """The newest folder of each part, or None before the first merge was complete."""
    done = [name for name in storage.complete_parts(spark, root, "v=") if before is None or int(name[2:]) < before]
    if not done:
        return None
    return {part: f"{root}/{name}/{part}" for name in done
            for part in storage.names_in(spark, f"{root}/{name}") if part.startswith(f"{PART}=")}


def _read(spark: SparkSession, root: str, folders: list[str]) -> DataFrame:
    empty = spark.read.parquet(f"{root}/columns")
    return spark.read.schema(empty.schema).parquet(*folders) if folders else empty


def newest_rows(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The table below ``root``, optionally as it was before a generation; None if there was none."""
    copies = _copies(spark, root, before)
    return None if copies is None else _read(spark, root, list(copies.values()))


def merge_newest(updates: DataFrame, root: str, key: str = "id", version: str = "version",
                 generation: int | None = None, parts: int = 32) -> list[str]:
    """Take in the rows of ``updates`` that are newer than the one held for their key.

    Rows of a lower or equal version change nothing, and a merge without newer rows writes nothing.
    A merge that is repeated under its ``generation`` starts from the table before it. ``parts`` counts
    when the table is made: choose it so that a merge can afford to rewrite one part. Large parts are
    written by several tasks. A null key is a key like any other, and a null version the lowest.
    Returns the names of the rewritten parts.
    """
    spark = updates.sparkSession
    checkpoint_root(spark)
    copies = _copies(spark, root, generation)
    if copies is None:
        updates.limit(0).write.mode("overwrite").parquet(f"{root}/columns")
    elif copies:
        parts = int(next(iter(copies)).rpartition("-")[2])
    name = F.concat(F.pmod(F.xxhash64(key), F.lit(parts)).cast("string"), F.lit(f"-{parts}"))
    if generation is None:
        done = storage.complete_parts(spark, root, "v=")
        generation = int(done[-1][2:]) + 1 if done else 0

    rows = latest_by_key(updates, key, version)
    if copies:
        rows = rows.withColumn(PART, name).checkpoint()
        met = _folders_of(rows, copies)
        held = _read(spark, root, list(met.values())).select(
            F.col(key).alias("held_key"), F.struct(version).alias("held_version"))
        rows = rows.join(held, F.col(key).eqNullSafe(F.col("held_key")), "left") \
            .where(F.col("held_version").isNull() | (F.struct(version) > F.col("held_version"))) \
            .drop("held_key", "held_version").checkpoint()
        if rows.isEmpty():
            return []
        others = _read(spark, root, list(_folders_of(rows, copies).values())).alias("others").join(
            rows.select(F.col(key).alias("new_key")), F.col(key).eqNullSafe(F.col("new_key")), "left_anti")
        rows = rows.drop(PART).unionByName(others)
    target = f"{root}/v={generation:012d}"
    rows.withColumn(PART, name).hint("rebalance", F.col(PART)).write.mode("overwrite").partitionBy(PART).parquet(target)
    return [part for part in storage.names_in(spark, target) if part.startswith(f"{PART}=")]


def _folders_of(rows: DataFrame, copies: dict[str, str]) -> dict[str, str]:
    """The folders of those parts that ``rows`` belong to and that exist."""
    met = {f"{PART}={row[0]}" for row in rows.select(PART).distinct().collect()}
    return {part: folder for part, folder in copies.items() if part in met}
