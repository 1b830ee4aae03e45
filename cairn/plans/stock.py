"""Allotting suppliers' stock to the order lines that still have to be shipped."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.sources.tables import Warehouse

OFFER = ["l_partkey", "l_suppkey"]
NO_ORDER = date(9999, 12, 31)


def allocate_stock(wh: Warehouse) -> DataFrame:
    """``l_orderkey, l_linenumber, allocated, missing`` for every open line.

    Lines of one part and supplier are served from the quantity on hand, those of older orders first
    (then by order key and line number), until nothing is left. Lines without an order come last. A
    repeated line counts once. A part that the supplier does not list, or lists with a negative
    quantity, has no stock.

    What the lines before a line take is added up in two steps, over the days before and within the
    day. So even a part that most lines ask for is worked on by day, not by a single task.
    """
    lines = wh.lineitem.where("l_linestatus = 'O'").select(
        "l_orderkey", "l_linenumber", *OFFER, "l_quantity").dropDuplicates(["l_orderkey", "l_linenumber"])
    ordered = wh.orders.select(F.col("o_orderkey").alias("l_orderkey"), F.col("o_orderdate").alias("day"))
    stock = wh.partsupp.groupBy(F.col("ps_partkey").alias("l_partkey"), F.col("ps_suppkey").alias("l_suppkey")) \
        .agg(F.greatest(F.max("ps_availqty"), F.lit(0)).alias("stock"))
    lines = lines.join(ordered, "l_orderkey", "left").withColumn("day", F.coalesce("day", F.lit(NO_ORDER)))

    earlier = Window.partitionBy(*OFFER).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = lines.groupBy(*OFFER, "day").agg(F.sum("l_quantity").alias("asked")) \
        .withColumn("before", F.coalesce(F.sum("asked").over(earlier), F.lit(0))) \
        .join(stock, OFFER, "left").select(*OFFER, "day", (F.coalesce("stock", F.lit(0)) - F.col("before")).alias("left"))
    same_day = Window.partitionBy(*OFFER, "day").orderBy("l_orderkey", "l_linenumber") \
        .rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("left") - F.coalesce(F.sum("l_quantity").over(same_day), F.lit(0))
    allocated = F.greatest(F.lit(0), F.least("l_quantity", left)).cast("decimal(15,2)")
    return lines.join(days, [*OFFER, "day"]).withColumn("allocated", allocated).select(
        "l_orderkey", "l_linenumber", "allocated",
        (F.col("l_quantity") - F.col("allocated")).cast("decimal(15,2)").alias("missing"))


def run_stock_allocation(spark: SparkSession, folder: str) -> DataFrame:
    return allocate_stock(Warehouse.from_folder(spark, folder))
