"""Road segments of many regions, copied into one table that is partitioned by region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions import geometry as geo
from cairn.operators.relational import latest_by_key
from cairn.sources import catalog


def _levels(regions: DataFrame) -> list[int]:
    """The grid levels in use, a few dozen at most; cells of level n are 2**n degrees wide."""
    return sorted(r["level"] for r in regions.select("level").distinct().collect())


def segments_in_regions(segments: DataFrame, regions: DataFrame) -> DataFrame:
    """The newest version of every segment, once for each region whose extent holds its whole box.

    ``regions`` has ``region`` and ``extent``, a WKT text whose envelope counts, borders included.
    Rows without a region or a readable extent, and segments without a box, give nothing. An extent
    is looked up in a grid of cells at least as wide as itself, so it touches four cells at most,
    whatever its size.
    """
    r = regions.where("region is not null").select("region", geo.wkt_envelope("extent").alias("e")).where(
        "e.xmin is not null").distinct()
    width = F.greatest(F.col("e.xmax") - F.col("e.xmin"), F.col("e.ymax") - F.col("e.ymin"), F.lit(1e-6))
    r = r.withColumn("level", F.ceil(F.log2(width)).cast("int"))

    def cell(value, level):
        return F.floor(value / F.pow(F.lit(2.0), level)).cast("long")

    level = F.col("level")
    wanted = r.withColumn("cx", F.explode(F.sequence(cell(F.col("e.xmin"), level), cell(F.col("e.xmax"), level)))) \
        .withColumn("cy", F.explode(F.sequence(cell(F.col("e.ymin"), level), cell(F.col("e.ymax"), level))))
    levels = F.array(*[F.lit(n) for n in _levels(r)]).cast("array<int>")
    newest = latest_by_key(segments, "id").where("bbox is not null")
    box = {c: F.col(f"bbox.{c}").cast("double") for c in ("xmin", "ymin", "xmax", "ymax")}
    placed = newest.withColumn("level", F.explode(levels)) \
        .withColumn("cx", cell(box["xmin"], level)).withColumn("cy", cell(box["ymin"], level))
    inside = ((box["xmin"] >= F.col("e.xmin")) & (box["xmax"] <= F.col("e.xmax"))
              & (box["ymin"] >= F.col("e.ymin")) & (box["ymax"] <= F.col("e.ymax")))
    return placed.join(wanted, ["level", "cx", "cy"]).where(inside).select(*segments.columns, "region").distinct()


def copy_regions(spark: SparkSession, segments: DataFrame, regions: DataFrame, name: str) -> DataFrame:
    """Put the segments of each region into table ``name``, which is created when missing.

    All given regions are copied in one pass. Those copied before are replaced, also by nothing;
    the other regions of the table stay as they are.
    """
    rows = segments_in_regions(segments, regions)
    if not spark.catalog.tableExists(name):
        catalog.create_partitioned(spark, name, rows, "region")
    catalog.replace_partitions(spark, name, rows, "region", regions.select("region"))
    return spark.table(name)
