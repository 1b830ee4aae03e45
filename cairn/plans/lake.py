"""Lake jobs for the warehouse: register, list, warm, load, compare and check tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from cairn.plans import reports
from cairn.sources import catalog
from cairn.sources.tables import ROAD_TABLES, WAREHOUSE_TABLES, Warehouse

LAKE_TABLES = tuple("wh_" + t for t in WAREHOUSE_TABLES) + ROAD_TABLES
MARKET_SEGMENTS = ("AUTOMOBILE", "BUILDING", "FURNITURE", "MACHINERY", "HOUSEHOLD")


def _writer(df: DataFrame, name: str) -> DataFrameWriter:
    return df.write.mode("errorifexists").format("parquet").option(
        "path", catalog.fresh_location(df.sparkSession, name))


def load_warehouse(spark: SparkSession, wh: Warehouse, namespace: str,
                   buckets: int | None = None) -> DataFrame:
    """Copy the eight tables into a freshly recreated namespace; returns ``table_name, rows``.

    ``wh_lineitem`` and ``wh_orders`` are bucketed on the order key (the same
    bucket count, so joins between them need no shuffle), one file each, and sorted by date
    within each bucket, which also lets date filters skip row groups.
    """
    catalog.reset_namespace(spark, namespace)
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    layout = {
        "lineitem": ("l_orderkey", "l_shipdate"),
        "orders": ("o_orderkey", "o_orderdate"),
    }
    counts = []
    for name, df in wh.as_dict().items():
        short = name[len("wh_"):]
        writer = _writer(df, f"{namespace}.{name}")
        if short in layout:
            key, date_col = layout[short]
            writer = _writer(df.repartition(n, key), f"{namespace}.{name}").bucketBy(n, key).sortBy(date_col)
        writer.saveAsTable(f"{namespace}.{name}")
        counts.append(spark.table(f"{namespace}.{name}").select(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def _multiset_equal(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row: both row counts and whether the two results hold the same rows."""
    diff = a.exceptAll(b).unionByName(b.exceptAll(a))
    return a.sparkSession.range(1).select(
        a.agg(F.count(F.lit(1))).scalar().alias("lake_rows"),
        b.agg(F.count(F.lit(1))).scalar().alias("local_rows"),
        (diff.agg(F.count(F.lit(1))).scalar() == 0).alias("equal"))


def storage_equivalence(lake: Warehouse, local: Warehouse) -> DataFrame:
    """Every report run on both storages; ``report, lake_rows, local_rows, equal``."""
    names = {
        reports.pricing_summary: "q01_pricing_summary",
        reports.min_cost_supplier: "q02_min_cost_supplier",
        reports.shipping_priority: "q03_shipping_priority",
        reports.order_priority: "q04_order_priority",
        reports.local_supplier_volume: "q05_local_supplier_volume",
        reports.forecast_revenue: "q06_forecast_revenue",
        reports.volume_shipping: "q07_volume_shipping",
        reports.market_share: "q08_market_share",
        reports.product_profit: "q09_product_profit",
        reports.returned_items: "q10_returned_items",
        reports.important_stock: "q11_important_stock",
        reports.shipping_modes: "q12_shipping_modes",
        reports.customer_distribution: "q13_customer_distribution",
        reports.promotion_effect: "q14_promotion_effect",
        reports.top_supplier: "q15_top_supplier",
        reports.parts_supplier: "q16_parts_supplier",
        reports.small_quantity_revenue: "q17_small_quantity_revenue",
        reports.large_volume_customer: "q18_large_volume_customer",
        reports.discounted_revenue: "q19_discounted_revenue",
        reports.part_promotion: "q20_part_promotion",
        reports.waiting_suppliers: "q21_waiting_suppliers",
        reports.sales_opportunity: "q22_sales_opportunity",
    }
    parts = [_multiset_equal(fn(lake), fn(local)).select(F.lit(name).alias("report"), "*")
             for fn, name in names.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_integrity(wh: Warehouse) -> DataFrame:
    """``check_name, violations`` for the key and consistency checks; every check has a row."""
    lines = wh.lineitem
    distinct_lines = lines.distinct()
    orders = wh.orders
    charge = F.col("l_extendedprice") * (F.lit(1) - F.col("l_discount")) * (F.lit(1) + F.col("l_tax"))
    totals = distinct_lines.groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(
        F.sum(F.round(charge, 2)).alias("computed"))
    checks = {
        "line_repeated": lines.agg(F.count(F.lit(1))).scalar()
                         - distinct_lines.agg(F.count(F.lit(1))).scalar(),
        "line_without_order": distinct_lines.join(
            orders.select(F.col("o_orderkey").alias("l_orderkey")), "l_orderkey", "left_anti"
        ).agg(F.count(F.lit(1))).scalar(),
        "line_without_partsupp": distinct_lines.join(
            wh.partsupp.select(F.col("ps_partkey").alias("l_partkey"),
                               F.col("ps_suppkey").alias("l_suppkey")),
            ["l_partkey", "l_suppkey"], "left_anti").agg(F.count(F.lit(1))).scalar(),
        "order_without_customer": orders.join(
            wh.customer.select(F.col("c_custkey").alias("o_custkey")), "o_custkey", "left_anti"
        ).agg(F.count(F.lit(1))).scalar(),
        "order_without_lines": orders.join(
            lines.select(F.col("l_orderkey").alias("o_orderkey")), "o_orderkey", "left_anti"
        ).agg(F.count(F.lit(1))).scalar(),
        "order_total_mismatch": orders.join(totals, "o_orderkey").where(
            F.col("o_totalprice") != F.col("computed")).agg(F.count(F.lit(1))).scalar(),
        "segment_nonstandard": wh.customer.where(
            ~F.coalesce(F.col("c_mktsegment").isin(*MARKET_SEGMENTS), F.lit(False))
        ).agg(F.count(F.lit(1))).scalar(),
    }
    spark = lines.sparkSession
    rows = [spark.range(1).select(F.lit(name).alias("check_name"),
                                  value.cast("bigint").alias("violations"))
            for name, value in checks.items()]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def require_clean(checks: DataFrame, names: tuple[str, ...]) -> None:
    """Raise when any of the chosen checks found violations (stops a report run)."""
    bad = checks.where(F.col("check_name").isin(*names) & (F.col("violations") > 0)).collect()
    if bad:
        found = ", ".join(f"{r['check_name']}={r['violations']}" for r in bad)
        raise ValueError(f"warehouse checks failed: {found}")


def checked_warehouse(wh: Warehouse, names: tuple[str, ...]) -> Warehouse:
    """The warehouse itself if the chosen checks find nothing; otherwise an error, so that no report runs."""
    require_clean(key_integrity(wh), names)
    return wh


# Jobs over a folder of lake tables: (spark, folder) -> DataFrame.


def run_external_table_register(spark: SparkSession, folder: str) -> DataFrame:
    names = catalog.register_folder(spark, folder, "lake", LAKE_TABLES)
    return catalog.table_columns(spark, names)


def run_lake_file_listing(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.list_files(spark, os.path.join(folder, "*.parquet"))


def run_lake_cache_warm(spark: SparkSession, folder: str) -> DataFrame:
    names = catalog.register_folder(spark, folder, "lake",
                                    tuple("wh_" + t for t in WAREHOUSE_TABLES))
    return catalog.warm(spark, names)


def run_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    return load_warehouse(spark, Warehouse.from_folder(spark, folder), "warehouse_local")


def run_report_storage_equivalence(spark: SparkSession, folder: str) -> DataFrame:
    lake = Warehouse.from_folder(spark, folder)
    load_warehouse(spark, lake, "warehouse_local").collect()
    return storage_equivalence(lake, Warehouse.from_catalog(spark, "warehouse_local"))


def run_warehouse_key_integrity(spark: SparkSession, folder: str) -> DataFrame:
    return key_integrity(Warehouse.from_folder(spark, folder))
