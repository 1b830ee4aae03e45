"""Per-segment jobs over the raw road segments: decoding, measuring, checking, storing.

Rows equal in (id, version) are copies of one segment version; these jobs
report each version once unless they count the copies on purpose.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions import geometry as geo
from cairn.functions import roads
from cairn.operators.relational import latest_by_key
from cairn.plans.network import network_for
from cairn.session import checkpoint_root, fresh_dir
from cairn.sources import storage
from cairn.sources.newest import merge_newest, newest_rows
from cairn.sources.tables import read_table, table_path


def versions(segments: DataFrame) -> DataFrame:
    """One row per distinct (id, version)."""
    return segments.dropDuplicates(["id", "version"])


def geometry_decode(segments: DataFrame) -> DataFrame:
    g = versions(segments).select("id", "version", geo.decode_wkb("geometry").alias("g"))
    return g.select("id", "version", "g.kind", "g.srid", "g.points")


def lengths(segments: DataFrame) -> DataFrame:
    g = versions(segments).select("id", "version", geo.decode_wkb("geometry")["points"].alias("p"))
    return g.select("id", "version", F.size("p").cast("int").alias("n_points"),
                    geo.geodesic_length("p").alias("length_m"))


def speeds(segments: DataFrame) -> DataFrame:
    return versions(segments).select("id", "version", roads.speed_kmph().alias("speed_kmph"))


def costs(segments: DataFrame) -> DataFrame:
    g = versions(segments).select(
        "id", "version", geo.geodesic_length(geo.decode_wkb("geometry")["points"]).alias("length_m"),
        roads.speed_kmph().alias("speed_kmph"))
    return g.select("id", "version", "length_m", "speed_kmph",
                    roads.travel_seconds(F.col("length_m"), F.col("speed_kmph")).alias("cost_s"))


def envelope_check(segments: DataFrame) -> DataFrame:
    """Envelope of the decoded geometry and whether the stored box contains it."""
    g = versions(segments).select("id", "version", "bbox",
                                  geo.decode_wkb("geometry")["points"].alias("p"))
    env = g.select(
        "id", "version", "bbox",
        F.array_min(geo.xs("p")).alias("xmin"), F.array_max(geo.xs("p")).alias("xmax"),
        F.array_min(geo.ys("p")).alias("ymin"), F.array_max(geo.ys("p")).alias("ymax"))
    ok = ((F.col("bbox.xmin").cast("double") <= F.col("xmin"))
          & (F.col("bbox.xmax").cast("double") >= F.col("xmax"))
          & (F.col("bbox.ymin").cast("double") <= F.col("ymin"))
          & (F.col("bbox.ymax").cast("double") >= F.col("ymax")))
    return env.select("id", "version", "xmin", "xmax", "ymin", "ymax",
                      F.when(F.col("bbox").isNull(), F.lit(None).cast("boolean"))
                      .otherwise(F.coalesce(ok, F.lit(False))).alias("bbox_ok"))


REASONS = ("no_connectors", "position_invalid", "positions_backward", "zero_speed",
           "bbox_missing", "bbox_mismatch", "bad_geometry", "duplicate_row")


def validate(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(defects, clean rows): one defect row per (id, version) and failed check.

    Clean rows are the input rows of versions passing every check, unchanged.
    """
    copies = segments.groupBy("id", "version").agg(F.count(F.lit(1)).alias("_copies"))
    g = versions(segments).join(copies, ["id", "version"]).withColumn(
        "_g", geo.decode_wkb("geometry"))
    ats = F.transform("connectors", lambda c: c["at"])
    n = F.size("connectors")
    pts = F.col("_g.points")
    outside = F.exists(pts, lambda p: (p["x"] < F.col("bbox.xmin").cast("double"))
                       | (p["x"] > F.col("bbox.xmax").cast("double"))
                       | (p["y"] < F.col("bbox.ymin").cast("double"))
                       | (p["y"] > F.col("bbox.ymax").cast("double")))
    backward = F.when(n >= 3, F.exists(F.sequence(F.lit(3), n),
                                       lambda i: F.element_at(ats, i) < F.element_at(ats, i - 1)))
    checks = {
        "no_connectors": F.col("connectors").isNull() | (n < 2),
        "position_invalid": F.exists("connectors", lambda c: c["at"].isNull() | (c["at"] < 0)
                                     | (c["at"] > 1)),
        "positions_backward": backward,
        "zero_speed": roads.first_speed_value() <= 0,
        "bbox_missing": F.col("bbox").isNull(),
        "bbox_mismatch": F.col("bbox").isNotNull() & outside,
        "bad_geometry": (F.col("_g.kind") != "LineString") | F.col("_g.kind").isNull()
                        | (F.size(pts) < 2),
        "duplicate_row": F.col("_copies") > 1,
    }
    flags = F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(name)) for name, c in checks.items()])
    defects = g.select("id", "version", F.explode(F.array_compact(flags)).alias("reason"))
    clean = segments.join(defects.select("id", "version").distinct(), ["id", "version"], "left_anti")
    return defects, clean


def rows_as_json(df: DataFrame, offset: int = 100, limit: int = 1) -> DataFrame:
    """Sample rows in (id, version) order as JSON objects, binary columns as lowercase hex."""
    cols = [F.lower(F.hex(F.col(f.name))).alias(f.name) if f.dataType.typeName() == "binary"
            else F.col(f.name) for f in df.schema.fields]
    page = df.orderBy("id", "version").offset(offset).limit(limit)
    return page.select("id", "version", F.to_json(F.struct(*cols),
                                                  {"ignoreNullFields": "false"}).alias("json"))


def with_grid_cells(segments: DataFrame, size: float = 0.01) -> DataFrame:
    return segments.withColumn(
        "cell_x", F.floor(F.col("bbox.xmin").cast("double") / F.lit(size)).cast("int")
    ).withColumn(
        "cell_y", F.floor(F.col("bbox.ymin").cast("double") / F.lit(size)).cast("int"))


def write_spatial_layout(segments: DataFrame, path: str, size: float = 0.01,
                         partitions: int | None = None) -> None:
    """Store every row with its grid cell, rows of one cell together and files ordered by cell.

    Range partitioning on (cell_x, cell_y, id) gives each file a narrow range of
    cells, so Parquet min/max statistics let box filters skip files, and a crowded
    cell may fill several files.
    """
    n = partitions or int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells = with_grid_cells(segments, size)
    (cells.repartitionByRange(n, "cell_x", "cell_y", "id")
     .sortWithinPartitions("cell_x", "cell_y", "id")
     .write.mode("overwrite").parquet(path))


def reconcile_connectors(segments: DataFrame, connectors: DataFrame) -> DataFrame:
    """Connectors named by the newest segment versions but absent, and table rows no segment names."""
    latest = latest_by_key(segments.select("id", "version", "connectors"), "id")
    named = latest.select("id", F.explode("connectors").alias("c")).select(
        F.col("c.connector_id").alias("connector_id"), "id").where(F.col("connector_id").isNotNull())
    counts = named.groupBy("connector_id").agg(F.count_distinct("id").alias("segment_count"))
    known = connectors.select(F.col("id").alias("connector_id")).distinct()
    missing = counts.join(known, "connector_id", "left_anti").select(
        "connector_id", F.lit("missing").alias("status"), "segment_count")
    ever = segments.select(F.explode("connectors").alias("c")).select(
        F.col("c.connector_id").alias("connector_id"))
    unused = known.join(ever, "connector_id", "left_anti").select(
        "connector_id", F.lit("unused").alias("status"), F.lit(0).cast("long").alias("segment_count"))
    return missing.unionByName(unused)


def change_log(segments: DataFrame) -> DataFrame:
    """What changed in each segment version: one row per attribute that differs from the version before.

    The version before is the next lower one present. Lines are equal if their coordinates are,
    whatever the byte order; other values are compared whole, and NULL equals only NULL. Only
    segments with several versions are shuffled with all their columns.
    """
    several = segments.groupBy("id").agg(F.min("version").alias("a"), F.max("version").alias("b")) \
        .where("a < b").select("id")
    rows = versions(segments.join(several, "id", "left_semi")).withColumn("_g", geo.decode_wkb("geometry"))
    line = F.when(F.col("_g.kind") == "LineString", F.col("_g.points"))
    attributes = [c for c in segments.columns if c not in ("id", "version")]
    before = F.lag(F.struct("version", "_line", *attributes)).over(Window.partitionBy("id").orderBy("version"))
    pairs = rows.withColumn("_line", line).drop("_g").withColumn("_before", before).where("_before is not null")

    def differs(name: str) -> Column:
        differ = ~F.col(name).eqNullSafe(F.col("_before")[name])
        if name == "geometry":
            return differ & F.coalesce(F.col("_line") != F.col("_before._line"), F.lit(True))
        return differ

    changed = F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in attributes]))
    return pairs.select("id", "version", F.col("_before.version").alias("previous_version"),
                        F.explode(changed).alias("attribute"))


def length_by_class(clipped: DataFrame) -> DataFrame:
    m = clipped.select("class", roads.first("road_surface")["value"].alias("surface"),
                       geo.geodesic_length(geo.decode_wkb("geometry")["points"]).alias("m"))
    return m.groupBy("class", "surface").agg(F.count(F.lit(1)).alias("segments"),
                                             (F.sum("m") / F.lit(1000.0)).alias("length_km"))


# Jobs over a folder of lake tables: (spark, folder) -> DataFrame.


def run_segment_geometry_decode(spark: SparkSession, folder: str) -> DataFrame:
    return geometry_decode(read_table(spark, folder, "segments"))


def run_segment_lengths(spark: SparkSession, folder: str) -> DataFrame:
    return lengths(read_table(spark, folder, "segments"))


def run_segment_speed_kmph(spark: SparkSession, folder: str) -> DataFrame:
    return speeds(read_table(spark, folder, "segments"))


def run_segment_cost_seconds(spark: SparkSession, folder: str) -> DataFrame:
    return costs(read_table(spark, folder, "segments"))


def run_segment_envelope_check(spark: SparkSession, folder: str) -> DataFrame:
    return envelope_check(read_table(spark, folder, "segments"))


def run_segments_validation_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    defects, clean = validate(read_table(spark, folder, "segments"))
    out = fresh_dir(spark, "segment-checks")
    defects.write.parquet(os.path.join(out, "quarantine"))
    clean.write.parquet(os.path.join(out, "clean"))
    return spark.read.parquet(os.path.join(out, "quarantine"))


def run_segment_rows_json(spark: SparkSession, folder: str) -> DataFrame:
    return rows_as_json(read_table(spark, folder, "segments"))


def run_segments_spatial_layout(spark: SparkSession, folder: str) -> DataFrame:
    path = os.path.join(fresh_dir(spark, "segments-by-cell"), "segments")
    write_spatial_layout(read_table(spark, folder, "segments"), path)
    return spark.read.parquet(path).select("id", "version", "cell_x", "cell_y")


def run_connector_table_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile_connectors(read_table(spark, folder, "segments"),
                                read_table(spark, folder, "connectors"))


def run_segments_change_log(spark: SparkSession, folder: str) -> DataFrame:
    return change_log(read_table(spark, folder, "segments"))


def run_road_length_by_class(spark: SparkSession, folder: str) -> DataFrame:
    return length_by_class(network_for(spark, folder).table(spark, "segments"))


def run_segments_latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """The table is named by a digest of the input files, so that releases of different maps do not
    mix, and a repeated run finds nothing newer to write."""
    source = hashlib.sha256(repr(storage.version_of(spark, table_path(folder, "segments"))).encode()).hexdigest()
    root = os.path.join(checkpoint_root(spark), f"segments-latest-{source[:16]}")
    merge_newest(read_table(spark, folder, "segments"), root)
    return newest_rows(spark, root)
