"""Approximate aggregates over the warehouse, for very large tables.

Distinct counts use HyperLogLog++ and quantiles the Greenwald-Khanna sketch,
both merged partially before the shuffle, so a group's cost does not grow with
the number of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.plans.reports import SUPPLIER_PART_SIZES, _supplier_part_groups
from cairn.sources.tables import Warehouse


def approx_parts_supplier(wh: Warehouse, brand: str = "Brand#45", type_prefix: str = "MEDIUM POLISHED",
                          sizes: tuple[int, ...] = SUPPLIER_PART_SIZES,
                          complaint: tuple[str, str] = ("Customer", "Complaints"),
                          rsd: float = 0.01) -> DataFrame:
    """The supplier-count report with HyperLogLog++ distinct counts (relative error ``rsd``)."""
    return (
        _supplier_part_groups(wh, brand, type_prefix, sizes, complaint)
        .groupBy("p_brand", "p_type", "p_size")
        .agg(F.approx_count_distinct("ps_suppkey", rsd).alias("supplier_cnt"))
        .orderBy(F.col("supplier_cnt").desc(), "p_brand", "p_type", "p_size")
    )


def price_quantiles(wh: Warehouse, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of line price per shipping mode (rank error 1/accuracy)."""
    q = F.percentile_approx("l_extendedprice", [0.5, 0.9, 0.99], accuracy)
    return wh.lineitem.groupBy("l_shipmode").agg(q.alias("q")).select(
        "l_shipmode", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))


def heavy_parts(wh: Warehouse, share: float = 0.01) -> DataFrame:
    """Parts carrying at least ``share`` of all stored lines, with their line counts.

    Counting every part is a single aggregation combined map-side, so even a
    part holding a large share of all lines is reduced to one partial count per
    task before the shuffle; the counts are exact, well inside the tolerance the
    report allows.
    """
    lines = wh.lineitem.select("l_partkey")
    total = lines.agg(F.count(F.lit(1))).scalar()
    return (
        lines.groupBy("l_partkey").agg(F.count(F.lit(1)).alias("lines"))
        .where(F.col("lines") >= total * F.lit(share))
    )


# Jobs over a folder of lake tables: (spark, folder) -> DataFrame.


def run_approx_distinct_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    return approx_parts_supplier(Warehouse.from_folder(spark, folder))


def run_lineitem_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return price_quantiles(Warehouse.from_folder(spark, folder))


def run_approx_heavy_parts(spark: SparkSession, folder: str) -> DataFrame:
    return heavy_parts(Warehouse.from_folder(spark, folder))
