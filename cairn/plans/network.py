"""Build a routable road network from nested road-map segments.

Stages, each written as a table:

1. **segments**: the newest version of every segment lying wholly inside the
   extent (a road crossing the border is dropped whole).
2. **pieces**: each clipped segment cut at its connectors, with speed, surface,
   name and one-way attributes.
3. **vertices**: one numbered point per distinct connector of a drivable segment.
4. **edges**: numbered drivable pieces with both vertex ids and travel-time
   costs in each direction (``reverse_cost`` is -1 on one-way roads).

Vertices and edges are sorted by id. A second copy of each (``*_by_place``) is sorted along a
curve through the extent, so that a box query reads few files; see :func:`within`.

Rejected input goes to a quarantine table with its reason. A build writes into a
fresh folder and repoints the catalog names only after all tables are
complete, so a stopped build leaves the previous network readable and can
simply be rerun.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cairn.functions import geometry as geo
from cairn.functions import roads
from cairn.operators.relational import assign_dense_ids
from cairn.operators.spatial import Extent, curve_position, within_extent
from cairn.session import checkpoint_root
from cairn.sources import storage
from cairn.sources.tables import read_table, table_path

# The default extent: a box around the first town of the map extract.
DEFAULT_EXTENT = Extent(xmin=-123.45466, ymin=48.39195, xmax=-123.28350, ymax=48.52226)

NETWORK_NAMESPACE = "roads"
STAGES = ("segments", "pieces", "vertices", "edges")
BY_PLACE = ("vertices_by_place", "edges_by_place")

PIECE_COLUMNS = ("id", "piece", "connector_source", "connector_target", "points", "class",
                 "subclass", "surface", "speed_kmph", "primary_name", "one_way")
EDGE_COLUMNS = ("edge_id", "source_vertex_id", "target_vertex_id", "cost", "reverse_cost",
                "length", "points", "id", "piece", "connector_source", "connector_target",
                "class", "subclass", "surface", "speed_kmph", "primary_name", "one_way")


def is_drivable(col: str = "class"):
    return F.col(col).isin(*roads.DRIVABLE_CLASSES)


def clip_segments(segments: DataFrame, extent: Extent = DEFAULT_EXTENT) -> DataFrame:
    """Newest version of each segment id, kept when its box lies inside the extent.

    The box filter is pushed to the scan first; only the (id, version) pairs of
    the ids found inside are then read from the whole table to learn each id's
    newest version, so a later version that moved outside the extent still
    drops the segment.
    """
    inside = within_extent(segments, extent)
    ids = inside.select("id").distinct()
    newest = (
        segments.select("id", "version").join(ids, "id", "left_semi")
        .groupBy("id").agg(F.max("version").alias("__newest"))
    )
    return (
        inside.join(newest, "id")
        .where(F.col("version") == F.col("__newest"))
        .dropDuplicates(["id"])
        .select(*segments.columns)
    )


def with_points(df: DataFrame, geometry: str = "geometry") -> DataFrame:
    """Adds the decoded coordinate list ``points`` of a WKB geometry column."""
    return df.withColumn("points", geo.decode_wkb(geometry)["points"])


def cut_segments(clipped: DataFrame) -> DataFrame:
    """Clipped segments with their attributes and the result of cutting at connectors."""
    return with_points(clipped).select(
        "id", "class", "subclass", "connectors",
        roads.first("road_surface")["value"].alias("surface"),
        roads.speed_kmph().alias("speed_kmph"),
        F.col("names.primary").alias("primary_name"),
        roads.one_way().alias("one_way"),
        geo.cut_line("points", "connectors").alias("cut"),
    )


def pieces_of(cut: DataFrame) -> DataFrame:
    return cut.select("*", F.inline(F.col("cut.pieces"))).select(*PIECE_COLUMNS)


def rejected_segments_of(cut: DataFrame) -> DataFrame:
    return cut.where(F.col("cut.status").isin("null_position", "backward_position")).select(
        "id", F.col("cut.status").alias("reason"))


def road_vertices(clipped: DataFrame) -> DataFrame:
    """One numbered point per distinct connector named by a drivable clipped segment.

    Each connector is placed at its fraction along the segment holding its first
    eligible occurrence in (segment id, array position) order; ids follow the
    binary order of connector ids. A connector that only undecodable lines name has
    no position.
    """
    drivable = with_points(clipped.where(is_drivable())).select("id", "points", "connectors")
    located = drivable.select(
        "id", "connectors",
        geo.locate_along("points", F.transform("connectors", lambda c: c["at"])).alias("located"))
    occurrences = located.select(
        "id", "located", F.posexplode("connectors").alias("pos", "c")) \
        .select("id", "pos", F.struct("c", F.get("located", "pos").alias("p")).alias("o"))
    eligible = F.col("o.p").isNotNull()
    firsts = occurrences.groupBy(F.col("o.c.connector_id").alias("connector_id")).agg(
        F.min(F.when(eligible, F.struct(F.col("id"), F.col("pos"), F.col("o.p.x").alias("x"),
                                        F.col("o.p.y").alias("y")))).alias("first"))
    numbered = assign_dense_ids(
        firsts.select("connector_id", F.col("first.x").alias("x"), F.col("first.y").alias("y")),
        ["connector_id"], "vertex_id")
    return numbered.select("vertex_id", "connector_id", "x", "y")


def road_edges(pieces: DataFrame, vertices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Numbered drivable pieces with vertex ids and costs; also the pieces rejected for speed."""
    drivable = pieces.where(is_drivable())
    source = vertices.select(F.col("connector_id").alias("connector_source"),
                             F.col("vertex_id").alias("source_vertex_id"))
    target = vertices.select(F.col("connector_id").alias("connector_target"),
                             F.col("vertex_id").alias("target_vertex_id"))
    linked = drivable.join(source, "connector_source").join(target, "connector_target")
    speed_ok = F.col("speed_kmph") > 0
    costed = linked.where(speed_ok).withColumn("length", geo.geodesic_length("points"))
    costed = costed.withColumn("cost", roads.travel_seconds(F.col("length"), F.col("speed_kmph")))
    costed = costed.withColumn(
        "reverse_cost", F.when(F.col("one_way"), F.lit(-1.0)).otherwise(F.col("cost")))
    edges = assign_dense_ids(costed, ["id", "piece"], "edge_id").select(*EDGE_COLUMNS)
    rejected = drivable.where(~speed_ok | F.col("speed_kmph").isNull()).select(
        "id", "piece", F.lit("speed_not_positive").alias("reason"))
    return edges, rejected


@dataclass(frozen=True)
class NetworkBuild:
    """Locations of one completed build and its row counts."""

    folder: str
    counts: dict[str, int]

    def path(self, stage: str) -> str:
        return os.path.join(self.folder, stage)

    def table(self, spark: SparkSession, stage: str) -> DataFrame:
        return spark.read.parquet(self.path(stage))


def _write_counted(df: DataFrame, path: str) -> int:
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    return int(obs.get["rows"])


def _write_by_place(rows: DataFrame, box: dict[str, Column], extent: Extent, path: str) -> None:
    """Write ``rows`` along the curve, with their boxes in plain columns that have file statistics."""
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    middle = ((F.col(a) + F.col(b)) / 2 for a, b in (("xmin", "xmax"), ("ymin", "ymax")))
    rows.withColumns(box).withColumn("place", curve_position(*middle, extent)) \
        .repartitionByRange(n, "place").sortWithinPartitions("place").write.mode("errorifexists").parquet(path)


def within(spark: SparkSession, build: NetworkBuild, stage: str, extent: Extent) -> DataFrame:
    """The ``vertices`` or ``edges`` whose box meets ``extent``, borders included.

    Only files and row groups near the extent are read."""
    placed = build.table(spark, f"{stage}_by_place")
    return placed.where((F.col("xmin") <= extent.xmax) & (F.col("xmax") >= extent.xmin)
                        & (F.col("ymin") <= extent.ymax) & (F.col("ymax") >= extent.ymin)) \
        .select(build.table(spark, stage).columns)


def _register(spark: SparkSession, namespace: str, build: NetworkBuild) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    for stage in STAGES + BY_PLACE + ("quarantine",):
        name = f"{namespace}.{stage}"
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=build.path(stage), source="parquet")


def build_network(spark: SparkSession, segments: DataFrame, extent: Extent = DEFAULT_EXTENT,
                  root: str | None = None, namespace: str | None = NETWORK_NAMESPACE) -> NetworkBuild:
    """Run all four stages for ``extent`` and repoint the catalog names once all are written."""
    root = root or os.path.join(checkpoint_root(spark), "networks")
    folder = os.path.join(root, f"build-{uuid.uuid4().hex[:12]}")
    counts: dict[str, int] = {}

    counts["segments"] = _write_counted(clip_segments(segments, extent), os.path.join(folder, "segments"))
    clipped = spark.read.parquet(os.path.join(folder, "segments"))

    cut = cut_segments(clipped).persist(StorageLevel.MEMORY_AND_DISK)
    counts["pieces"] = _write_counted(pieces_of(cut), os.path.join(folder, "pieces"))
    rejected_segments = rejected_segments_of(cut).select(
        "id", F.lit(None).cast("int").alias("piece"), "reason")
    pieces = spark.read.parquet(os.path.join(folder, "pieces"))

    counts["vertices"] = _write_counted(road_vertices(clipped), os.path.join(folder, "vertices"))
    vertices = spark.read.parquet(os.path.join(folder, "vertices"))

    edges, rejected_pieces = road_edges(pieces, vertices)
    counts["edges"] = _write_counted(edges, os.path.join(folder, "edges"))

    _write_by_place(vertices, {"xmin": F.col("x"), "xmax": F.col("x"), "ymin": F.col("y"), "ymax": F.col("y")},
                    extent, os.path.join(folder, "vertices_by_place"))
    _write_by_place(spark.read.parquet(os.path.join(folder, "edges")),
                    {"xmin": F.array_min(geo.xs("points")), "xmax": F.array_max(geo.xs("points")),
                     "ymin": F.array_min(geo.ys("points")), "ymax": F.array_max(geo.ys("points"))},
                    extent, os.path.join(folder, "edges_by_place"))

    quarantine = rejected_segments.unionByName(rejected_pieces)
    _write_counted(quarantine, os.path.join(folder, "quarantine"))
    q = spark.read.parquet(os.path.join(folder, "quarantine"))
    counts["rejected_segments"] = q.where(F.col("piece").isNull()).count()
    counts["rejected_pieces"] = q.where(F.col("piece").isNotNull()).count()
    cut.unpersist()

    build = NetworkBuild(folder, counts)
    if namespace:
        _register(spark, namespace, build)
    return build


_BUILDS: dict[tuple, NetworkBuild] = {}


def _build_key(spark: SparkSession, folder: str, extent: Extent) -> tuple:
    return spark.sparkContext.applicationId, storage.version_of(spark, table_path(folder, "segments")), extent


def network_for(spark: SparkSession, folder: str, extent: Extent = DEFAULT_EXTENT) -> NetworkBuild:
    """The network of the segments in ``folder`` for ``extent``, built once per session and
    again when the segments' files have changed."""
    key = _build_key(spark, folder, extent)
    build = _BUILDS.get(key)
    if build is None or not storage.is_complete(spark, build.path("edges")):
        build = build_network(spark, read_table(spark, folder, "segments"), extent)
        _BUILDS[key] = build
    return build


def stage_counts(spark: SparkSession, build: NetworkBuild) -> DataFrame:
    order = ("segments", "pieces", "vertices", "edges", "rejected_segments", "rejected_pieces")
    return spark.createDataFrame([(s, int(build.counts.get(s, 0))) for s in order],
                                 "stage string, rows bigint")


# Jobs over a folder of lake tables: (spark, folder) -> DataFrame.


def run_road_network_build(spark: SparkSession, folder: str) -> DataFrame:
    key = _build_key(spark, folder, DEFAULT_EXTENT)
    build = build_network(spark, read_table(spark, folder, "segments"), DEFAULT_EXTENT)
    _BUILDS[key] = build
    return stage_counts(spark, build)


def run_road_segments_clip(spark: SparkSession, folder: str) -> DataFrame:
    return network_for(spark, folder).table(spark, "segments")


def run_road_pieces(spark: SparkSession, folder: str) -> DataFrame:
    return network_for(spark, folder).table(spark, "pieces")


def run_road_vertices(spark: SparkSession, folder: str) -> DataFrame:
    return network_for(spark, folder).table(spark, "vertices")


def run_road_edges(spark: SparkSession, folder: str) -> DataFrame:
    return network_for(spark, folder).table(spark, "edges")
