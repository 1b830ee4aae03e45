"""The 22 decision-support reports over the sales warehouse.

Each report is a function of a :class:`~cairn.sources.tables.Warehouse` and its
parameters, returning a lazy DataFrame. Defaults are the classic parameters.

Conventions shared by all reports:

- Money stays decimal end to end; sums are exact. Ratios are computed from the
  exact sums cast to double, so a report's double columns do not depend on the
  order in which partial sums are combined.
- Repeated (copied) line items count every time they are stored, as in the
  warehouse as delivered.
- Selective dimension filters are applied before the large joins so that the
  fact-table side shuffles as little as possible; Spark's adaptive execution
  picks broadcast or sort-merge joins from the runtime sizes and splits skewed
  join partitions (one part carries a large share of all lines).
- Scalar subqueries (a single global total or maximum) are expressed with
  ``DataFrame.scalar()``, never with a cross join.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.sources.tables import Warehouse

# Q19 bands: (brand, containers, min quantity, max quantity, max size).
DISCOUNT_BANDS = (
    ("Brand#12", ("SM CASE", "SM BOX", "SM PACK", "SM PKG"), 1, 11, 5),
    ("Brand#23", ("MED BAG", "MED BOX", "MED PKG", "MED PACK"), 10, 20, 10),
    ("Brand#34", ("LG CASE", "LG BOX", "LG PACK", "LG PKG"), 20, 30, 15),
)

# Q22 phone country codes.
SALES_COUNTRY_CODES = ("13", "31", "23", "29", "30", "18", "17")

# Q16 part sizes.
SUPPLIER_PART_SIZES = (49, 14, 23, 45, 19, 3, 36, 9)


def _add_months(d: date, months: int) -> date:
    m = d.month - 1 + months
    return date(d.year + m // 12, m % 12 + 1, d.day)


def _revenue() -> Column:
    """Discounted price of a line, exact: l_extendedprice * (1 - l_discount)."""
    return F.col("l_extendedprice") * (F.lit(1) - F.col("l_discount"))


def _in_window(col: str, start: date, end: date) -> Column:
    """Half-open date window [start, end)."""
    return (F.col(col) >= F.lit(start)) & (F.col(col) < F.lit(end))


def _ratio(numerator: Column, denominator: Column) -> Column:
    return numerator.cast("double") / denominator.cast("double")


def _mean(col: str) -> Column:
    """Mean as a double from the exact decimal sum, independent of partitioning."""
    return F.sum(col).cast("double") / F.count(col).cast("double")


def _nations_of_region(wh: Warehouse, region: str) -> DataFrame:
    regions = wh.region.where(F.col("r_name") == region).select(
        F.col("r_regionkey").alias("n_regionkey"))
    return wh.nation.join(regions, "n_regionkey", "left_semi")


def pricing_summary(wh: Warehouse, cutoff: date = date(1998, 9, 2)) -> DataFrame:
    """Q1: totals and means of shipped lines per return flag and line status."""
    disc_price = _revenue()
    charge = disc_price * (F.lit(1) + F.col("l_tax"))
    return (
        wh.lineitem.where(F.col("l_shipdate") <= F.lit(cutoff))
        .groupBy("l_returnflag", "l_linestatus")
        .agg(
            F.sum("l_quantity").alias("sum_qty"),
            F.sum("l_extendedprice").alias("sum_base_price"),
            F.sum(disc_price).alias("sum_disc_price"),
            F.sum(charge).alias("sum_charge"),
            _mean("l_quantity").alias("avg_qty"),
            _mean("l_extendedprice").alias("avg_price"),
            _mean("l_discount").alias("avg_disc"),
            F.count(F.lit(1)).alias("count_order"),
        )
        .orderBy("l_returnflag", "l_linestatus")
    )


def min_cost_supplier(wh: Warehouse, size: int = 15, type_suffix: str = "BRASS",
                      region: str = "EUROPE", limit: int = 100) -> DataFrame:
    """Q2: suppliers of a region offering a part at the region's lowest cost."""
    parts = wh.part.where(
        (F.col("p_size") == size) & F.col("p_type").endswith(type_suffix)
    ).select(F.col("p_partkey").alias("ps_partkey"), "p_mfgr")
    nations = _nations_of_region(wh, region).select(
        F.col("n_nationkey").alias("s_nationkey"), "n_name")
    suppliers = wh.supplier.join(nations, "s_nationkey").select(
        F.col("s_suppkey").alias("ps_suppkey"), "s_acctbal", "s_name", "s_address",
        "s_phone", "s_comment", "n_name")
    offers = (
        wh.partsupp.select("ps_partkey", "ps_suppkey", "ps_supplycost")
        .join(parts, "ps_partkey")
        .join(suppliers, "ps_suppkey")
    )
    lowest = offers.withColumn(
        "region_min", F.min("ps_supplycost").over(Window.partitionBy("ps_partkey")))
    return (
        lowest.where(F.col("ps_supplycost") == F.col("region_min"))
        .select("s_acctbal", "s_name", "n_name", F.col("ps_partkey").alias("p_partkey"),
                "p_mfgr", "s_address", "s_phone", "s_comment")
        .orderBy(F.col("s_acctbal").desc_nulls_first(), "n_name", "s_name", "p_partkey")
        .limit(limit)
    )


def shipping_priority(wh: Warehouse, segment: str = "BUILDING",
                      on: date = date(1995, 3, 15), limit: int = 10) -> DataFrame:
    """Q3: unshipped orders of one market segment with the highest revenue."""
    customers = wh.customer.where(F.col("c_mktsegment") == segment).select(
        F.col("c_custkey").alias("o_custkey"))
    orders = (
        wh.orders.where(F.col("o_orderdate") < F.lit(on))
        .select("o_orderkey", "o_custkey", "o_orderdate", "o_shippriority")
        .join(customers, "o_custkey", "left_semi")
        .withColumnRenamed("o_orderkey", "l_orderkey")
    )
    lines = wh.lineitem.where(F.col("l_shipdate") > F.lit(on)).select(
        "l_orderkey", _revenue().alias("rev"))
    return (
        lines.join(orders, "l_orderkey")
        .groupBy("l_orderkey", "o_orderdate", "o_shippriority")
        .agg(F.sum("rev").alias("revenue"))
        .select("l_orderkey", "revenue", "o_orderdate", "o_shippriority")
        .orderBy(F.col("revenue").desc(), "o_orderdate", "l_orderkey")
        .limit(limit)
    )


def order_priority(wh: Warehouse, start: date = date(1993, 7, 1)) -> DataFrame:
    """Q4: orders of a quarter having a line received after its commit date."""
    late = wh.lineitem.where(F.col("l_commitdate") < F.col("l_receiptdate")).select(
        F.col("l_orderkey").alias("o_orderkey"))
    return (
        wh.orders.where(_in_window("o_orderdate", start, _add_months(start, 3)))
        .select("o_orderkey", "o_orderpriority")
        .join(late, "o_orderkey", "left_semi")
        .groupBy("o_orderpriority")
        .agg(F.count(F.lit(1)).alias("order_count"))
        .orderBy("o_orderpriority")
    )


def local_supplier_volume(wh: Warehouse, region: str = "ASIA",
                          start: date = date(1994, 1, 1)) -> DataFrame:
    """Q5: revenue per nation where customer and supplier share that nation."""
    nations = _nations_of_region(wh, region).select("n_nationkey", "n_name")
    suppliers = wh.supplier.join(
        nations, wh.supplier.s_nationkey == nations.n_nationkey
    ).select(F.col("s_suppkey").alias("l_suppkey"), "s_nationkey", "n_name")
    orders = (
        wh.orders.where(_in_window("o_orderdate", start, _add_months(start, 12)))
        .select(F.col("o_orderkey").alias("l_orderkey"), F.col("o_custkey").alias("c_custkey"))
    )
    customers = wh.customer.select("c_custkey", F.col("c_nationkey").alias("s_nationkey"))
    return (
        wh.lineitem.select("l_orderkey", "l_suppkey", _revenue().alias("rev"))
        .join(suppliers, "l_suppkey")
        .join(orders, "l_orderkey")
        .join(customers, ["c_custkey", "s_nationkey"])
        .groupBy("n_name")
        .agg(F.sum("rev").alias("revenue"))
        .orderBy(F.col("revenue").desc())
    )


def forecast_revenue(wh: Warehouse, start: date = date(1994, 1, 1),
                     discount: Decimal = Decimal("0.06"), delta: Decimal = Decimal("0.01"),
                     quantity: int = 24) -> DataFrame:
    """Q6: revenue from discounted small-quantity lines of one year (closed discount range)."""
    lo, hi = Decimal(discount) - Decimal(delta), Decimal(discount) + Decimal(delta)
    return wh.lineitem.where(
        _in_window("l_shipdate", start, _add_months(start, 12))
        & F.col("l_discount").between(F.lit(lo), F.lit(hi))
        & (F.col("l_quantity") < quantity)
    ).agg(F.sum(F.col("l_extendedprice") * F.col("l_discount")).alias("revenue"))


def volume_shipping(wh: Warehouse, nation1: str = "FRANCE", nation2: str = "GERMANY",
                    start: date = date(1995, 1, 1), end: date = date(1996, 12, 31)) -> DataFrame:
    """Q7: yearly revenue shipped between two nations, each direction (closed dates)."""
    pair = wh.nation.where(F.col("n_name").isin(nation1, nation2)).select("n_nationkey", "n_name")
    suppliers = wh.supplier.join(pair, wh.supplier.s_nationkey == pair.n_nationkey).select(
        F.col("s_suppkey").alias("l_suppkey"), F.col("n_name").alias("supp_nation"))
    customers = wh.customer.join(pair, wh.customer.c_nationkey == pair.n_nationkey).select(
        F.col("c_custkey").alias("o_custkey"), F.col("n_name").alias("cust_nation"))
    orders = wh.orders.select(F.col("o_orderkey").alias("l_orderkey"), "o_custkey")
    return (
        wh.lineitem.where(F.col("l_shipdate").between(F.lit(start), F.lit(end)))
        .select("l_orderkey", "l_suppkey", F.year("l_shipdate").alias("l_year"),
                _revenue().alias("rev"))
        .join(suppliers, "l_suppkey")
        .join(orders, "l_orderkey")
        .join(customers, "o_custkey")
        .where(((F.col("supp_nation") == nation1) & (F.col("cust_nation") == nation2))
               | ((F.col("supp_nation") == nation2) & (F.col("cust_nation") == nation1)))
        .groupBy("supp_nation", "cust_nation", "l_year")
        .agg(F.sum("rev").alias("revenue"))
        .orderBy("supp_nation", "cust_nation", "l_year")
    )


def market_share(wh: Warehouse, nation: str = "BRAZIL", region: str = "AMERICA",
                 part_type: str = "ECONOMY ANODIZED STEEL",
                 start: date = date(1995, 1, 1), end: date = date(1996, 12, 31)) -> DataFrame:
    """Q8: a nation's yearly share of one part type's revenue from a region's customers."""
    parts = wh.part.where(F.col("p_type") == part_type).select(F.col("p_partkey").alias("l_partkey"))
    region_nations = _nations_of_region(wh, region).select(F.col("n_nationkey").alias("c_nationkey"))
    customers = wh.customer.join(region_nations, "c_nationkey", "left_semi").select(
        F.col("c_custkey").alias("o_custkey"))
    orders = (
        wh.orders.where(F.col("o_orderdate").between(F.lit(start), F.lit(end)))
        .join(customers, "o_custkey", "left_semi")
        .select(F.col("o_orderkey").alias("l_orderkey"), F.year("o_orderdate").alias("o_year"))
    )
    suppliers = wh.supplier.join(
        wh.nation, wh.supplier.s_nationkey == wh.nation.n_nationkey
    ).select(F.col("s_suppkey").alias("l_suppkey"), F.col("n_name").alias("supp_nation"))
    volumes = (
        wh.lineitem.join(parts, "l_partkey", "left_semi")
        .select("l_orderkey", "l_suppkey", _revenue().alias("volume"))
        .join(orders, "l_orderkey")
        .join(suppliers, "l_suppkey")
    )
    nation_volume = F.sum(F.when(F.col("supp_nation") == nation, F.col("volume")).otherwise(F.lit(0)))
    return (
        volumes.groupBy("o_year")
        .agg(_ratio(nation_volume, F.sum("volume")).alias("mkt_share"))
        .orderBy("o_year")
    )


def product_profit(wh: Warehouse, word: str = "green") -> DataFrame:
    """Q9: profit per supplier nation and order year on parts whose name contains a word."""
    parts = wh.part.where(F.col("p_name").contains(word)).select(F.col("p_partkey").alias("l_partkey"))
    supply = wh.partsupp.select(F.col("ps_partkey").alias("l_partkey"),
                                F.col("ps_suppkey").alias("l_suppkey"), "ps_supplycost")
    suppliers = wh.supplier.join(
        wh.nation, wh.supplier.s_nationkey == wh.nation.n_nationkey
    ).select(F.col("s_suppkey").alias("l_suppkey"), F.col("n_name").alias("nation"))
    orders = wh.orders.select(F.col("o_orderkey").alias("l_orderkey"),
                              F.year("o_orderdate").alias("o_year"))
    amount = _revenue() - F.col("ps_supplycost") * F.col("l_quantity")
    return (
        wh.lineitem.join(parts, "l_partkey", "left_semi")
        .select("l_orderkey", "l_partkey", "l_suppkey", "l_quantity", "l_extendedprice", "l_discount")
        .join(supply, ["l_partkey", "l_suppkey"])
        .join(suppliers, "l_suppkey")
        .join(orders, "l_orderkey")
        .groupBy("nation", "o_year")
        .agg(F.sum(amount).alias("sum_profit"))
        .orderBy("nation", F.col("o_year").desc())
    )


def returned_items(wh: Warehouse, start: date = date(1993, 10, 1), flag: str = "R",
                   limit: int = 20) -> DataFrame:
    """Q10: customers who lost most revenue to returned lines in one quarter."""
    orders = wh.orders.where(_in_window("o_orderdate", start, _add_months(start, 3))).select(
        F.col("o_orderkey").alias("l_orderkey"), F.col("o_custkey").alias("c_custkey"))
    lost = (
        wh.lineitem.where(F.col("l_returnflag") == flag)
        .select("l_orderkey", _revenue().alias("rev"))
        .join(orders, "l_orderkey")
        .groupBy("c_custkey")
        .agg(F.sum("rev").alias("revenue"))
    )
    nations = wh.nation.select(F.col("n_nationkey").alias("c_nationkey"), "n_name")
    return (
        lost.join(wh.customer, "c_custkey")
        .join(nations, "c_nationkey")
        .select("c_custkey", "c_name", "revenue", "c_acctbal", "n_name", "c_address",
                "c_phone", "c_comment")
        .orderBy(F.col("revenue").desc(), "c_custkey")
        .limit(limit)
    )


def important_stock(wh: Warehouse, nation: str = "GERMANY",
                    fraction: Decimal = Decimal("0.0001")) -> DataFrame:
    """Q11: parts holding more than a fraction of one nation's total stock value."""
    suppliers = wh.supplier.join(
        wh.nation.where(F.col("n_name") == nation),
        wh.supplier.s_nationkey == wh.nation.n_nationkey, "left_semi",
    ).select(F.col("s_suppkey").alias("ps_suppkey"))
    stock = (
        wh.partsupp.join(suppliers, "ps_suppkey", "left_semi")
        .select("ps_partkey", (F.col("ps_supplycost") * F.col("ps_availqty")).alias("v"))
    )
    threshold = stock.agg(F.sum("v") * F.lit(Decimal(fraction))).scalar()
    return (
        stock.groupBy("ps_partkey")
        .agg(F.sum("v").alias("value"))
        .where(F.col("value") > threshold)
        .orderBy(F.col("value").desc())
    )


def shipping_modes(wh: Warehouse, modes: tuple[str, ...] = ("MAIL", "SHIP"),
                   start: date = date(1994, 1, 1)) -> DataFrame:
    """Q12: late-received lines per shipping mode, split by order priority."""
    lines = wh.lineitem.where(
        F.col("l_shipmode").isin(*modes)
        & (F.col("l_commitdate") < F.col("l_receiptdate"))
        & (F.col("l_shipdate") < F.col("l_commitdate"))
        & _in_window("l_receiptdate", start, _add_months(start, 12))
    ).select("l_orderkey", "l_shipmode")
    orders = wh.orders.select(F.col("o_orderkey").alias("l_orderkey"), "o_orderpriority")
    high = F.col("o_orderpriority").isin("1-URGENT", "2-HIGH")
    return (
        lines.join(orders, "l_orderkey")
        .groupBy("l_shipmode")
        .agg(F.count(F.when(high, 1)).alias("high_line_count"),
             F.count(F.when(~high, 1)).alias("low_line_count"))
        .orderBy("l_shipmode")
    )


def customer_distribution(wh: Warehouse, word1: str = "special", word2: str = "requests") -> DataFrame:
    """Q13: number of customers per count of orders, customers without orders included."""
    counted = (
        wh.orders.where(~F.col("o_comment").like(f"%{word1}%{word2}%"))
        .groupBy(F.col("o_custkey").alias("c_custkey"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_customer = (
        wh.customer.select("c_custkey")
        .join(counted, "c_custkey", "left")
        .select(F.coalesce(F.col("n"), F.lit(0).cast("bigint")).alias("c_count"))
    )
    return (
        per_customer.groupBy("c_count")
        .agg(F.count(F.lit(1)).alias("custdist"))
        .orderBy(F.col("custdist").desc(), F.col("c_count").desc())
    )


def promotion_effect(wh: Warehouse, start: date = date(1995, 9, 1),
                     type_prefix: str = "PROMO") -> DataFrame:
    """Q14: percentage of one month's shipped revenue from promotional parts."""
    parts = wh.part.select(F.col("p_partkey").alias("l_partkey"), "p_type")
    lines = (
        wh.lineitem.where(_in_window("l_shipdate", start, _add_months(start, 1)))
        .select("l_partkey", _revenue().alias("rev"))
        .join(parts, "l_partkey")
    )
    promo = F.sum(F.when(F.col("p_type").startswith(type_prefix), F.col("rev")).otherwise(F.lit(0)))
    return lines.agg(
        (F.lit(100.0) * promo.cast("double") / F.sum("rev").cast("double")).alias("promo_revenue"))


def top_supplier(wh: Warehouse, start: date = date(1996, 1, 1)) -> DataFrame:
    """Q15: the supplier(s) with the highest shipped revenue in one quarter; ties kept."""
    revenue = (
        wh.lineitem.where(_in_window("l_shipdate", start, _add_months(start, 3)))
        .groupBy(F.col("l_suppkey").alias("s_suppkey"))
        .agg(F.sum(_revenue()).alias("total_revenue"))
    )
    best = revenue.agg(F.max("total_revenue")).scalar()
    return (
        revenue.where(F.col("total_revenue") == best)
        .join(wh.supplier, "s_suppkey")
        .select("s_suppkey", "s_name", "s_address", "s_phone", "total_revenue")
        .orderBy("s_suppkey")
    )


def _supplier_part_groups(wh: Warehouse, brand: str, type_prefix: str,
                          sizes: tuple[int, ...], complaint: tuple[str, str]) -> DataFrame:
    parts = wh.part.where(
        (F.col("p_brand") != brand)
        & ~F.col("p_type").startswith(type_prefix)
        & F.col("p_size").isin(*sizes)
    ).select(F.col("p_partkey").alias("ps_partkey"), "p_brand", "p_type", "p_size")
    complained = wh.supplier.where(
        F.col("s_comment").like(f"%{complaint[0]}%{complaint[1]}%")
    ).select(F.col("s_suppkey").alias("ps_suppkey"))
    return (
        wh.partsupp.select("ps_partkey", "ps_suppkey")
        .join(parts, "ps_partkey")
        .join(complained, "ps_suppkey", "left_anti")
    )


def parts_supplier(wh: Warehouse, brand: str = "Brand#45", type_prefix: str = "MEDIUM POLISHED",
                   sizes: tuple[int, ...] = SUPPLIER_PART_SIZES,
                   complaint: tuple[str, str] = ("Customer", "Complaints")) -> DataFrame:
    """Q16: distinct suppliers per brand, type and size, minus complained-about suppliers."""
    return (
        _supplier_part_groups(wh, brand, type_prefix, sizes, complaint)
        .groupBy("p_brand", "p_type", "p_size")
        .agg(F.count_distinct("ps_suppkey").alias("supplier_cnt"))
        .orderBy(F.col("supplier_cnt").desc(), "p_brand", "p_type", "p_size")
    )


def small_quantity_revenue(wh: Warehouse, brand: str = "Brand#23", container: str = "MED BOX",
                           factor: Decimal = Decimal("0.2"), years: float = 7.0) -> DataFrame:
    """Q17: yearly revenue of lines far below their part's mean quantity.

    The test ``quantity < factor * mean`` is evaluated exactly as
    ``quantity * count < factor * sum`` in decimals.
    """
    parts = wh.part.where((F.col("p_brand") == brand) & (F.col("p_container") == container)).select(
        F.col("p_partkey").alias("l_partkey"))
    lines = wh.lineitem.join(parts, "l_partkey", "left_semi").select(
        "l_partkey", "l_quantity", "l_extendedprice")
    stats = lines.groupBy("l_partkey").agg(F.sum("l_quantity").alias("sq"),
                                          F.count(F.lit(1)).alias("cnt"))
    kept = lines.join(stats, "l_partkey").where(
        F.col("l_quantity") * F.col("cnt") < F.lit(Decimal(factor)) * F.col("sq"))
    return kept.agg((F.sum("l_extendedprice").cast("double") / F.lit(float(years))).alias("avg_yearly"))


def large_volume_customer(wh: Warehouse, quantity: int = 300, limit: int = 100) -> DataFrame:
    """Q18: largest orders whose total quantity exceeds a threshold, with their customers."""
    big = (
        wh.lineitem.groupBy(F.col("l_orderkey").alias("o_orderkey"))
        .agg(F.sum("l_quantity").alias("sum_qty"))
        .where(F.col("sum_qty") > quantity)
    )
    customers = wh.customer.select(F.col("c_custkey").alias("o_custkey"), "c_name")
    return (
        wh.orders.select("o_orderkey", "o_custkey", "o_orderdate", "o_totalprice")
        .join(big, "o_orderkey")
        .join(customers, "o_custkey")
        .select("c_name", F.col("o_custkey").alias("c_custkey"), "o_orderkey", "o_orderdate",
                "o_totalprice", "sum_qty")
        .orderBy(F.col("o_totalprice").desc(), "o_orderdate", "o_orderkey")
        .limit(limit)
    )


def discounted_revenue(wh: Warehouse, bands=DISCOUNT_BANDS,
                       modes: tuple[str, ...] = ("AIR", "AIR REG"),
                       instruction: str = "DELIVER IN PERSON") -> DataFrame:
    """Q19: revenue of air-shipped, hand-delivered lines in any of three part bands."""
    def part_band(b):
        brand, containers, _, _, max_size = b
        return ((F.col("p_brand") == brand) & F.col("p_container").isin(*containers)
                & F.col("p_size").between(1, max_size))

    def line_band(b):
        return part_band(b) & F.col("l_quantity").between(b[2], b[3])

    any_part = part_band(bands[0])
    any_line = line_band(bands[0])
    for b in bands[1:]:
        any_part = any_part | part_band(b)
        any_line = any_line | line_band(b)
    parts = wh.part.where(any_part).select(
        F.col("p_partkey").alias("l_partkey"), "p_brand", "p_container", "p_size")
    lines = wh.lineitem.where(
        F.col("l_shipmode").isin(*modes) & (F.col("l_shipinstruct") == instruction)
    ).select("l_partkey", "l_quantity", "l_extendedprice", "l_discount")
    return lines.join(parts, "l_partkey").where(any_line).agg(F.sum(_revenue()).alias("revenue"))


def part_promotion(wh: Warehouse, name_prefix: str = "forest", nation: str = "CANADA",
                   start: date = date(1994, 1, 1), factor: Decimal = Decimal("0.5")) -> DataFrame:
    """Q20: suppliers of a nation holding surplus stock of parts named with a prefix."""
    parts = wh.part.where(F.col("p_name").startswith(name_prefix)).select(
        F.col("p_partkey").alias("ps_partkey"))
    shipped = (
        wh.lineitem.where(_in_window("l_shipdate", start, _add_months(start, 12)))
        .select(F.col("l_partkey").alias("ps_partkey"), F.col("l_suppkey").alias("ps_suppkey"),
                "l_quantity")
        .join(parts, "ps_partkey", "left_semi")
        .groupBy("ps_partkey", "ps_suppkey")
        .agg(F.sum("l_quantity").alias("shipped"))
    )
    surplus = (
        wh.partsupp.join(parts, "ps_partkey", "left_semi")
        .join(shipped, ["ps_partkey", "ps_suppkey"])
        .where(F.col("ps_availqty") > F.lit(Decimal(factor)) * F.col("shipped"))
        .select(F.col("ps_suppkey").alias("s_suppkey"))
    )
    nation_rows = wh.nation.where(F.col("n_name") == nation).select(
        F.col("n_nationkey").alias("s_nationkey"))
    return (
        wh.supplier.join(nation_rows, "s_nationkey", "left_semi")
        .join(surplus, "s_suppkey", "left_semi")
        .select("s_name", "s_address")
        .orderBy("s_name")
    )


def waiting_suppliers(wh: Warehouse, nation: str = "SAUDI ARABIA", limit: int = 100) -> DataFrame:
    """Q21: suppliers who alone kept multi-supplier orders waiting.

    Per order, the least and greatest supplier key over all lines and over late
    lines tell whether another supplier took part and whether only one was late,
    which replaces the pair of correlated EXISTS / NOT EXISTS self-joins with a
    single aggregation per order.
    """
    late = F.col("l_receiptdate") > F.col("l_commitdate")
    finished = wh.orders.where(F.col("o_orderstatus") == "F").select(
        F.col("o_orderkey").alias("l_orderkey"))
    lines = wh.lineitem.select("l_orderkey", "l_suppkey", late.alias("late")).join(
        finished, "l_orderkey", "left_semi")
    per_order = lines.groupBy("l_orderkey").agg(
        F.min("l_suppkey").alias("lo"), F.max("l_suppkey").alias("hi"),
        F.min(F.when(F.col("late"), F.col("l_suppkey"))).alias("late_lo"),
        F.max(F.when(F.col("late"), F.col("l_suppkey"))).alias("late_hi"),
    ).where((F.col("lo") != F.col("hi")) & (F.col("late_lo") == F.col("late_hi")))
    suppliers = wh.supplier.join(
        wh.nation.where(F.col("n_name") == nation),
        wh.supplier.s_nationkey == wh.nation.n_nationkey, "left_semi",
    ).select(F.col("s_suppkey").alias("l_suppkey"), "s_name")
    return (
        lines.where(F.col("late"))
        .join(suppliers, "l_suppkey")
        .join(per_order, "l_orderkey")
        .where(F.col("l_suppkey") == F.col("late_lo"))
        .groupBy("s_name")
        .agg(F.count(F.lit(1)).alias("numwait"))
        .orderBy(F.col("numwait").desc(), "s_name")
        .limit(limit)
    )


def sales_opportunity(wh: Warehouse, codes: tuple[str, ...] = SALES_COUNTRY_CODES) -> DataFrame:
    """Q22: customers per phone code above the mean positive balance who never ordered.

    The mean is compared exactly: ``balance * count > sum`` in decimals.
    """
    candidates = wh.customer.select(
        F.substring("c_phone", 1, 2).alias("cntrycode"), "c_custkey", "c_acctbal"
    ).where(F.col("cntrycode").isin(*codes))
    positive = candidates.where(F.col("c_acctbal") > F.lit(Decimal("0.00")))
    stats = positive.agg(F.struct(F.sum("c_acctbal").alias("total"),
                                  F.count(F.lit(1)).alias("n"))).scalar()
    ordered = wh.orders.select(F.col("o_custkey").alias("c_custkey"))
    return (
        candidates.where(F.col("c_acctbal") * stats["n"] > stats["total"])
        .join(ordered, "c_custkey", "left_anti")
        .groupBy("cntrycode")
        .agg(F.count(F.lit(1)).alias("numcust"), F.sum("c_acctbal").alias("totacctbal"))
        .orderBy("cntrycode")
    )


REPORT_FUNCTIONS = (
    pricing_summary, min_cost_supplier, shipping_priority, order_priority,
    local_supplier_volume, forecast_revenue, volume_shipping, market_share,
    product_profit, returned_items, important_stock, shipping_modes,
    customer_distribution, promotion_effect, top_supplier, parts_supplier,
    small_quantity_revenue, large_volume_customer, discounted_revenue,
    part_promotion, waiting_suppliers, sales_opportunity,
)


# Jobs over a folder of lake tables: (spark, folder) -> DataFrame.

def _warehouse(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse.from_folder(spark, folder)


def run_pricing_summary(spark: SparkSession, folder: str) -> DataFrame:
    return pricing_summary(_warehouse(spark, folder))


def run_min_cost_supplier(spark: SparkSession, folder: str) -> DataFrame:
    return min_cost_supplier(_warehouse(spark, folder))


def run_shipping_priority(spark: SparkSession, folder: str) -> DataFrame:
    return shipping_priority(_warehouse(spark, folder))


def run_order_priority(spark: SparkSession, folder: str) -> DataFrame:
    return order_priority(_warehouse(spark, folder))


def run_local_supplier_volume(spark: SparkSession, folder: str) -> DataFrame:
    return local_supplier_volume(_warehouse(spark, folder))


def run_forecast_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return forecast_revenue(_warehouse(spark, folder))


def run_volume_shipping(spark: SparkSession, folder: str) -> DataFrame:
    return volume_shipping(_warehouse(spark, folder))


def run_market_share(spark: SparkSession, folder: str) -> DataFrame:
    return market_share(_warehouse(spark, folder))


def run_product_profit(spark: SparkSession, folder: str) -> DataFrame:
    return product_profit(_warehouse(spark, folder))


def run_returned_items(spark: SparkSession, folder: str) -> DataFrame:
    return returned_items(_warehouse(spark, folder))


def run_important_stock(spark: SparkSession, folder: str) -> DataFrame:
    return important_stock(_warehouse(spark, folder))


def run_shipping_modes(spark: SparkSession, folder: str) -> DataFrame:
    return shipping_modes(_warehouse(spark, folder))


def run_customer_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return customer_distribution(_warehouse(spark, folder))


def run_promotion_effect(spark: SparkSession, folder: str) -> DataFrame:
    return promotion_effect(_warehouse(spark, folder))


def run_top_supplier(spark: SparkSession, folder: str) -> DataFrame:
    return top_supplier(_warehouse(spark, folder))


def run_parts_supplier(spark: SparkSession, folder: str) -> DataFrame:
    return parts_supplier(_warehouse(spark, folder))


def run_small_quantity_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return small_quantity_revenue(_warehouse(spark, folder))


def run_large_volume_customer(spark: SparkSession, folder: str) -> DataFrame:
    return large_volume_customer(_warehouse(spark, folder))


def run_discounted_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return discounted_revenue(_warehouse(spark, folder))


def run_part_promotion(spark: SparkSession, folder: str) -> DataFrame:
    return part_promotion(_warehouse(spark, folder))


def run_waiting_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    return waiting_suppliers(_warehouse(spark, folder))


def run_sales_opportunity(spark: SparkSession, folder: str) -> DataFrame:
    return sales_opportunity(_warehouse(spark, folder))
