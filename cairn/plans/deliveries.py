"""Append deliveries of orders and their lines to warehouse tables, each of them once.

The tables grow by batches. A batch is a folder with the new orders, the new lines and a ledger of
the deliveries in it. The ledger is written last, and a batch counts only once its ledger is
complete. So both tables change together, a load that stops midway changes nothing and can be run
again, and what is loaded is never rewritten. One load may run at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.sources import storage

ORDER_KEY, LINE_KEY = ["o_orderkey"], ["l_orderkey", "l_linenumber"]


@dataclass(frozen=True)
class DeliveredTables:
    """The tables ``orders`` and ``lines``, and the ``ledger`` of deliveries, below ``root``."""

    spark: SparkSession
    root: str

    @classmethod
    def create(cls, root: str, orders: DataFrame, lines: DataFrame) -> DeliveredTables:
        """Empty tables with the columns of two frames of deliveries, which have a ``delivery`` each."""
        tables = cls(orders.sparkSession, root)
        if not tables.batches():
            tables._write(orders.limit(0), lines.limit(0), lines.limit(0))
        return tables

    def batches(self) -> list[str]:
        return [f"{self.root}/{name}" for name in storage.names_in(self.spark, self.root)
                if storage.is_complete(self.spark, f"{self.root}/{name}/ledger")]

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(*[f"{batch}/{name}" for batch in self.batches()])

    def _write(self, orders: DataFrame, lines: DataFrame, delivered: DataFrame) -> None:
        batch = f"{self.root}/batch-{len(storage.names_in(self.spark, self.root)):06d}"
        storage.write(orders, f"{batch}/orders")
        storage.write(lines, f"{batch}/lines")
        written = [self.spark.read.parquet(f"{batch}/{name}").groupBy("delivery").count() for name in ("orders", "lines")]
        counts = written[0].withColumnRenamed("count", "orders") \
            .join(written[1].withColumnRenamed("count", "lines"), "delivery", "full") \
            .join(delivered.groupBy("delivery").agg(F.count("*").alias("delivered_lines")), "delivery", "full")
        counts.na.fill(0, ["orders", "lines", "delivered_lines"]).write.parquet(f"{batch}/ledger")

    def deliver(self, orders: DataFrame, lines: DataFrame) -> None:
        """Add the orders and lines of all deliveries that the ledger does not name yet.

        Rows with an equal key are copies, and one is kept: the one already held, else that of the
        earliest delivery. Rows without a delivery are not loaded.
        """
        known = self.table("ledger").select("delivery")
        orders, lines = (rows.where("delivery is not null").join(known, "delivery", "left_anti")
                         for rows in (orders, lines))
        if orders.isEmpty() and lines.isEmpty():
            return
        self._write(self._new(orders, "orders", ORDER_KEY), self._new(lines, "lines", LINE_KEY), lines)

    def _new(self, rows: DataFrame, table: str, key: list[str]) -> DataFrame:
        # All of it happens where the shuffle by key brings the rows.
        others = [c for c in rows.columns if c not in key]
        return rows.dropna(subset=key).join(self.table(table).select(*key), key, "left_anti").groupBy(*key).agg(
            F.min_by(F.struct(*others), "delivery").alias("first")).select(*key, "first.*").select(*rows.columns)


def delivery_totals(tables: DeliveredTables) -> DataFrame:
    """What the tables hold of each delivery, the lines left out as copies, and the revenue."""
    revenue = F.sum(F.col("l_extendedprice") * (1 - F.col("l_discount"))).cast("decimal(38,4)")
    sales = tables.table("lines").groupBy("delivery").agg(revenue.alias("revenue"))
    return tables.table("ledger").join(sales, "delivery", "left").select(
        "delivery", "orders", "lines", (F.col("delivered_lines") - F.col("lines")).alias("repeated_lines"),
        F.coalesce("revenue", F.lit(0).cast("decimal(38,4)")).alias("revenue"))
