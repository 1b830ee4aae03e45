"""Named lake tables: one Parquet file or folder per table below a root folder.

The warehouse tables carry a ``wh_`` prefix; the road-map tables are ``segments``,
``connectors``, ``places`` and the routing requests ``trips``. Readers return lazy
DataFrames, so projections and filters of later steps reach the Parquet scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_TABLES = ("region", "nation", "supplier", "customer", "part",
                    "partsupp", "orders", "lineitem")
ROAD_TABLES = ("segments", "connectors", "places", "trips")


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` below ``folder`` (``name.parquet``)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


@dataclass(frozen=True)
class Warehouse:
    """The eight tables of the sales warehouse."""

    region: DataFrame
    nation: DataFrame
    supplier: DataFrame
    customer: DataFrame
    part: DataFrame
    partsupp: DataFrame
    orders: DataFrame
    lineitem: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, prefix: str = "wh_") -> "Warehouse":
        return cls(**{t: read_table(spark, folder, prefix + t) for t in WAREHOUSE_TABLES})

    @classmethod
    def from_catalog(cls, spark: SparkSession, namespace: str, prefix: str = "wh_") -> "Warehouse":
        return cls(**{t: spark.table(f"{namespace}.{prefix}{t}") for t in WAREHOUSE_TABLES})

    def as_dict(self, prefix: str = "wh_") -> dict[str, DataFrame]:
        return {prefix + t: getattr(self, t) for t in WAREHOUSE_TABLES}
