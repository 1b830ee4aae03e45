"""Structured Streaming versions of the incremental jobs.

Each stream keeps its progress (source offsets and aggregation state) in a
checkpoint folder, so a stopped query resumes where it left off: a file is
never counted twice nor skipped. Results go to tables through ``foreachBatch``,
where every batch is merged idempotently, so a replayed batch changes nothing.
"""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cairn.sources import storage
from cairn.sources.newest import merge_newest, newest_rows


def _drain(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def pricing_summary_stream(spark: SparkSession, source: str, schema, checkpoint: str,
                           output: str, cutoff: date = date(1998, 9, 2),
                           files_per_batch: int = 1) -> StreamingQuery:
    """Keeps the pricing summary of streamed order lines current in ``output``.

    The stream aggregates exact sums and counts per return flag and line status
    in its state store; each batch rewrites the small summary table, deriving
    the means from the exact sums.
    """
    lines = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
             .parquet(source))
    disc = F.col("l_extendedprice") * (F.lit(1) - F.col("l_discount"))
    sums = (
        lines.where(F.col("l_shipdate") <= F.lit(cutoff))
        .groupBy("l_returnflag", "l_linestatus")
        .agg(F.sum("l_quantity").alias("sum_qty"), F.sum("l_extendedprice").alias("sum_base_price"),
             F.sum(disc).alias("sum_disc_price"),
             F.sum(disc * (F.lit(1) + F.col("l_tax"))).alias("sum_charge"),
             F.sum("l_discount").alias("_sum_disc"), F.count(F.lit(1)).alias("count_order"))
    )

    def publish(batch: DataFrame, _epoch: int) -> None:
        n = F.col("count_order").cast("double")
        batch.select(
            "l_returnflag", "l_linestatus", "sum_qty", "sum_base_price", "sum_disc_price",
            "sum_charge", (F.col("sum_qty").cast("double") / n).alias("avg_qty"),
            (F.col("sum_base_price").cast("double") / n).alias("avg_price"),
            (F.col("_sum_disc").cast("double") / n).alias("avg_disc"), "count_order",
        ).orderBy("l_returnflag", "l_linestatus").coalesce(1).write.mode("overwrite").parquet(output)

    return (sums.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
            .foreachBatch(publish).trigger(availableNow=True).start())


def latest_version_stream(spark: SparkSession, source: str, schema, checkpoint: str,
                          table_root: str, key: str = "id", version: str = "version",
                          files_per_batch: int = 1) -> StreamingQuery:
    """Merges streamed segment rows into a table holding the newest version per id.

    Each batch rewrites only the parts of the table that it brings newer rows for; a replayed
    epoch starts from the table before it and writes the same content.
    """
    rows = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source))

    def merge(batch: DataFrame, epoch: int) -> None:
        merge_newest(batch, table_root, key, version, generation=epoch)

    return (rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
            .trigger(availableNow=True).start())


def latest_table(spark: SparkSession, table_root: str, before: int | None = None) -> DataFrame | None:
    """The table written by ``latest_version_stream``, optionally as it was before an epoch."""
    return newest_rows(spark, table_root, before)


def drain(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything, re-raising its failure."""
    _drain(query)


def routed_results(spark: SparkSession, output_root: str, skip_epoch: int | None = None) -> DataFrame | None:
    """All completed batch results below ``output_root`` (optionally without one epoch)."""
    root = os.path.join(output_root, "results")
    done = [os.path.join(root, n) for n in storage.complete_parts(spark, root, "epoch=")
            if skip_epoch is None or n != f"epoch={skip_epoch:012d}"]
    return spark.read.parquet(*done) if done else None


def trip_routing_stream(spark: SparkSession, source: str, schema, checkpoint: str,
                        output_root: str, network, files_per_batch: int = 1) -> StreamingQuery:
    """Routes trip requests as their files arrive; travel times land in ``output_root/results``.

    Each batch drops requests already routed by an earlier batch (a retried
    request yields one row, whenever it arrives), routes the rest over the
    network and writes them to its own epoch folder. The search state of a
    batch lives in a folder named by its epoch, so a replayed batch reuses or
    rewrites exactly the same rows.
    """
    from cairn.plans.routing import route_trips, routed_times

    trips = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
             .parquet(source))

    def route(batch: DataFrame, epoch: int) -> None:
        earlier = routed_results(spark, output_root, skip_epoch=epoch)
        fresh = batch.dropDuplicates(["request_id"])
        if earlier is not None:
            fresh = fresh.join(earlier.select("request_id"), "request_id", "left_anti")
        work = os.path.join(output_root, "work", f"epoch={epoch:012d}")
        routes = route_trips(spark, fresh, network, work_dir=work, results="best")
        routed_times(spark, routes).write.mode("overwrite").parquet(
            os.path.join(output_root, "results", f"epoch={epoch:012d}"))

    return (trips.writeStream.option("checkpointLocation", checkpoint).foreachBatch(route)
            .trigger(availableNow=True).start())
