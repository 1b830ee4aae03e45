"""Routing whole tables of trips over a built road network.

Trips are snapped to their nearest network vertices, and a tree of separators, made
once per network, gives the best routes of all of them together. Where several
routes are equally good, a search into those destinations compares their edges. The
routes are turned into per-step rows, travel times, GeoJSON lines, street-by-street
directions and edge loads.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions import geometry as geo
from cairn.operators.components import components_by_place
from cairn.operators.graph import arcs_from_edges, nearest_sources, search_to_targets, walk_pointers
from cairn.operators.hub_labels import best_parallel
from cairn.operators.reach import within_reach
from cairn.operators.relational import assign_dense_ids
from cairn.operators.separators import SeparatorTree, written_steps
from cairn.operators.spatial import Extent, snap_to_nearest
from cairn.plans.network import DEFAULT_EXTENT, NetworkBuild, network_for
from cairn.session import checkpoint_root, fresh_dir
from cairn.sources import storage
from cairn.sources.tables import read_table, table_path


def distinct_trips(trips: DataFrame) -> DataFrame:
    """One row per request id (a retried request repeats the same row)."""
    return trips.dropDuplicates(["request_id"])


def snap_trip_ends(trips: DataFrame, vertices: DataFrame) -> DataFrame:
    """``request_id, origin_vertex_id, dest_vertex_id`` for every distinct request.

    Origins and destinations are snapped in one pass over a single table of
    points keyed by (request_id, end).
    """
    t = distinct_trips(trips)
    ends = t.select("request_id", F.lit("o").alias("end"), F.col("origin_lon").alias("x"),
                    F.col("origin_lat").alias("y")).unionByName(
        t.select("request_id", F.lit("d").alias("end"),
                 F.when(F.col("dest_lat").isNotNull(), F.col("dest_lon")).alias("x"),
                 F.when(F.col("dest_lon").isNotNull(), F.col("dest_lat")).alias("y")))
    snapped = snap_to_nearest(ends, vertices, ["request_id", "end"])
    return snapped.groupBy("request_id").agg(
        F.max(F.when(F.col("end") == "o", F.col("vertex_id"))).alias("origin_vertex_id"),
        F.max(F.when(F.col("end") == "d", F.col("vertex_id"))).alias("dest_vertex_id"),
    )


def snap_places(places: DataFrame, vertices: DataFrame) -> DataFrame:
    """Nearest vertex and its distance in degrees for every distinct place."""
    pts = places.dropDuplicates(["id"]).select(
        F.col("id").alias("place_id"), geo.decode_wkb("geometry")["points"].alias("p"))
    pts = pts.select("place_id", F.col("p")[0]["x"].alias("x"), F.col("p")[0]["y"].alias("y"))
    snapped = snap_to_nearest(pts, vertices, "place_id")
    return snapped.select("place_id", "vertex_id", F.col("distance").alias("distance_deg"))


STEPS = "request_id long, seq int, node long, edge long, cost double, agg_cost double"


@dataclass(frozen=True)
class TripRoutes:
    """Written results of routing one trips table over one network build."""

    network: NetworkBuild
    folder: str

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        rows = spark.read.parquet(os.path.join(self.folder, name))
        if name == "steps":  # most of them stay where they were unfolded
            return rows.unionByName(written_steps(spark, os.path.join(self.folder, "unfolded")))
        return rows


def network_tree(spark: SparkSession, network: NetworkBuild, folder: str | None = None) -> SeparatorTree:
    """The separator tree of a network, made once and kept beside it or in ``folder``."""
    edges = network.table(spark, "edges")
    arcs = best_parallel(arcs_from_edges(edges).join(
        edges.select(F.col("edge_id").alias("edge"), "length"), "edge"))
    return SeparatorTree(network.table(spark, "vertices"), arcs, folder or network.path("separators"))


def route_trips(spark: SparkSession, trips: DataFrame, network: NetworkBuild, work_dir: str | None = None,
                results: str = "steps", tree_dir: str | None = None) -> TripRoutes:
    """Snap, search and expand the best path of every trip.

    Writes up to the table named by ``results``: ``ends`` (the snapped trips), ``best`` (totals of
    each best route) with ``compared`` (steps of those that had equally good rivals), and ``steps``
    (the steps of all). A rerun over the same ``work_dir`` and ``tree_dir`` reuses whatever a
    stopped run had completed, and the search goes on from its last complete round.
    """
    folder = work_dir or fresh_dir(spark, "routes")
    arcs = arcs_from_edges(network.table(spark, "edges"))
    routes = TripRoutes(network, folder)

    def missing(name: str) -> bool:
        return not storage.is_complete(spark, os.path.join(folder, name))

    def save(name: str, rows: DataFrame) -> None:
        storage.write(rows, os.path.join(folder, name))

    if missing("ends"):
        save("ends", snap_trip_ends(trips, network.table(spark, "vertices")))
    if results == "ends":
        return routes
    if missing("compared"):
        requests = routes.table(spark, "ends").where("origin_vertex_id <> dest_vertex_id").select(
            "request_id", F.col("origin_vertex_id").alias("origin"), F.col("dest_vertex_id").alias("target"))
        best, _ = network_tree(spark, network, tree_dir).best(requests, folder)
        save("best", best)
        tied = routes.table(spark, "best").where("tied").select("request_id", "origin", "target")
        if tied.isEmpty():
            save("compared", spark.createDataFrame([], STEPS))
        else:
            pointers = search_to_targets(arcs, tied.select("target"), tied.select("target", "origin"),
                                         work_dir=os.path.join(folder, "search"))
            save("compared", walk_pointers(pointers, tied, arcs))
    if results == "steps" and missing("steps"):
        best = routes.table(spark, "best")
        clear = routes.table(spark, "legs").drop("tied").join(
            best.where("tied").select("request_id"), "request_id", "left_anti")
        network_tree(spark, network, tree_dir).steps(clear, os.path.join(folder, "unfolded"))
        last = best.where("not tied").select(
            "request_id", (F.col("hops") + 1).alias("seq"), F.col("target").alias("node"),
            F.lit(-1).cast("long").alias("edge"), F.lit(0.0).alias("cost"), F.col("cost").alias("agg_cost"))
        save("steps", last.unionByName(routes.table(spark, "compared")))
    return routes


def routes_for(spark: SparkSession, folder: str, extent: Extent = DEFAULT_EXTENT,
               results: str = "steps") -> TripRoutes:
    """Routes of the trips in ``folder`` over the network for ``extent``.

    The work folders are named by a digest of the input files and the extent, so a later session
    with the same checkpoint folder goes on where a stopped one ended."""
    network = network_for(spark, folder, extent)
    roads = (storage.version_of(spark, table_path(folder, "segments")), extent)
    trips = (storage.version_of(spark, table_path(folder, "trips")), *roads)
    tree_dir, work_dir = (
        os.path.join(checkpoint_root(spark), f"{name}-{hashlib.sha256(repr(key).encode()).hexdigest()[:16]}")
        for name, key in (("separators", roads), ("routes", trips)))
    return route_trips(spark, read_table(spark, folder, "trips"), network, work_dir, results, tree_dir)


def step_totals(steps: DataFrame, edges: DataFrame) -> DataFrame:
    """Seconds, metres and edge count of each routed request."""
    lengths = edges.select(F.col("edge_id").alias("edge"), "length")
    return (
        steps.join(lengths, "edge", "left")
        .groupBy("request_id")
        .agg(F.max("agg_cost").alias("seconds"),
             F.sum(F.when(F.col("edge") >= 0, F.col("length"))).alias("metres"),
             F.count_if(F.col("edge") >= 0).cast("int").alias("edges"))
    )


def with_totals(ends: DataFrame, totals: DataFrame) -> DataFrame:
    """All requests with their route's totals: zero if both ends are one vertex, null without a route."""
    same = F.col("origin_vertex_id") == F.col("dest_vertex_id")
    return ends.join(totals, "request_id", "left").select(
        "request_id", "origin_vertex_id", "dest_vertex_id",
        F.when(same, F.lit(0.0)).otherwise(F.col("seconds")).alias("seconds"),
        F.when(same, F.lit(0.0)).otherwise(F.col("metres")).alias("metres"),
        F.when(same, F.lit(0)).otherwise(F.col("edges")).alias("edges"),
    )


def travel_times(ends: DataFrame, steps: DataFrame, edges: DataFrame) -> DataFrame:
    """Seconds, metres and edge count of every request's best route."""
    return with_totals(ends, step_totals(steps, edges))


def routed_times(spark: SparkSession, r: TripRoutes) -> DataFrame:
    """The same as :func:`travel_times`, from the totals of the best routes instead of their steps."""
    clear = r.table(spark, "best").where("not tied").select(
        "request_id", F.col("cost").alias("seconds"), F.col("length").alias("metres"), F.col("hops").alias("edges"))
    compared = step_totals(r.table(spark, "compared"), r.network.table(spark, "edges"))
    return with_totals(r.table(spark, "ends"), clear.unionByName(compared))


def route_geojson(ends: DataFrame, steps: DataFrame, edges: DataFrame, decimals: int = 9) -> DataFrame:
    """GeoJSON MultiLineString of each request's route (edges in stored point order), or NULL.

    Each edge is turned into text once. Rows go to their requests in the order of the edges, so that
    equal lines lie together and the shuffle can compress them."""
    lines = edges.select(
        F.col("edge_id").alias("edge"),
        F.to_json(F.transform("points", lambda p: F.array(F.round(p["x"], decimals), F.round(p["y"], decimals))))
        .alias("line"))
    per_request = (
        steps.where(F.col("edge") >= 0).select("request_id", "edge").join(lines, "edge")
        .select("request_id", "line").repartition("request_id")
        .groupBy("request_id")
        .agg(F.concat(F.lit('{"type":"MultiLineString","coordinates":['), F.array_join(F.collect_list("line"), ","),
                      F.lit("]}")).alias("route"))
    )
    return ends.select("request_id").join(per_request, "request_id", "left")


def directions(steps: DataFrame, edges: DataFrame) -> DataFrame:
    """Consecutive arcs on the same street (NULL names equal) merged into numbered steps."""
    names = assign_dense_ids(edges.select("primary_name").distinct(), ["primary_name"], "street").persist()
    info = edges.join(names, edges.primary_name.eqNullSafe(names.primary_name)) \
        .select(F.col("edge_id").alias("edge"), F.col("street").cast("int").alias("street"), "length")
    # Numbers travel to the requests instead of names, and the shuffle by edge goes before that by request.
    arcs = storage.write(steps.where(F.col("edge") >= 0).select("request_id", "seq", "edge", "cost").join(info, "edge")
                         .drop("edge"), f"{fresh_dir(edges.sparkSession, 'directions')}/arcs")
    w = Window.partitionBy("request_id").orderBy("seq")
    new_step = (F.col("seq") == 1) | (F.col("street") != F.lag("street").over(w))
    numbered = arcs.withColumn("_new", new_step.cast("int")).withColumn(
        "step", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    return numbered.groupBy("request_id", "step").agg(
        F.first("street").alias("street"),
        F.sum("length").alias("metres"),
        F.sum("cost").alias("seconds"),
        F.count(F.lit(1)).cast("int").alias("edges"),
    ).join(names, "street").select("request_id", "step", F.col("primary_name").alias("street"), "metres", "seconds", "edges")


def edge_usage(steps: DataFrame, edges: DataFrame) -> DataFrame:
    """Per used edge: requests over it, and those travelling source to target.

    A best route takes an edge once at most, so its steps are counted as they are."""
    ends = edges.select(F.col("edge_id").alias("edge"), "source_vertex_id")
    used = steps.where(F.col("edge") >= 0).groupBy("edge", "node").agg(F.count("request_id").alias("n")).join(ends, "edge")
    return used.groupBy(F.col("edge").alias("edge_id")).agg(
        F.sum("n").alias("trips"),
        F.sum(F.when(F.col("node") == F.col("source_vertex_id"), F.col("n")).otherwise(0)).alias("forward_trips"),
    )


def network_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Per vertex, its strongly connected component (least member id) and that component's size.

    Small components expose islands and one-way traps that trips cannot leave.
    """
    comp = components_by_place(vertices, arcs_from_edges(edges))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select("vertex_id", "component", "component_size")


def places_of_category(places: DataFrame, category: str, extent: Extent) -> DataFrame:
    """Distinct places of one category whose point lies inside the extent (borders included)."""
    pts = places.where(F.col("categories.primary") == category).dropDuplicates(["id"]).select(
        F.col("id").alias("place_id"), geo.decode_wkb("geometry")["points"].alias("p"))
    pts = pts.select("place_id", F.col("p")[0]["x"].alias("x"), F.col("p")[0]["y"].alias("y"))
    return pts.where(extent.contains_point(F.col("x"), F.col("y")))


def isochrones(places: DataFrame, network: NetworkBuild, category: str = "hospital",
               budget_s: float = 300.0, extent: Extent = DEFAULT_EXTENT) -> DataFrame:
    """Vertices reachable within ``budget_s`` seconds from each place of a category.

    Each distinct snapped vertex is searched from once; places sharing a vertex share its search.
    """
    spark = places.sparkSession
    vertices = network.table(spark, "vertices")
    origins = storage.write(
        snap_to_nearest(places_of_category(places, category, extent), vertices, "place_id")
        .where(F.col("vertex_id").isNotNull()), f"{fresh_dir(spark, 'isochrones')}/origins")
    reach = within_reach(vertices, arcs_from_edges(network.table(spark, "edges")),
                         origins.select(F.col("vertex_id").alias("origin")), budget_s)
    return origins.join(reach, origins.vertex_id == reach.origin).select(
        "place_id", F.col("vertex").alias("vertex_id"), F.col("cost").alias("seconds"))


def nearest_facilities(places: DataFrame, network: NetworkBuild, category: str = "hospital",
                       extent: Extent = DEFAULT_EXTENT) -> DataFrame:
    """Per vertex, the place of a category that can be driven to soonest, and the seconds it takes.

    Ties go to the smaller place id. Both are NULL where no such place can be reached.
    """
    spark = places.sparkSession
    vertices = network.table(spark, "vertices")
    facilities = snap_to_nearest(places_of_category(places, category, extent), vertices, "place_id").where(
        F.col("vertex_id").isNotNull()).select(F.col("vertex_id").alias("vertex"), F.col("place_id").alias("source"))
    nearest = nearest_sources(arcs_from_edges(network.table(spark, "edges")), facilities).select(
        F.col("vertex").alias("vertex_id"), F.col("source").alias("place_id"), F.col("cost").alias("seconds"))
    return vertices.select("vertex_id").join(nearest, "vertex_id", "left")


# Jobs over a folder of lake tables: (spark, folder) -> DataFrame.


def run_trip_endpoint_snap(spark: SparkSession, folder: str) -> DataFrame:
    return routes_for(spark, folder, results="ends").table(spark, "ends")


def run_shortest_path_batch(spark: SparkSession, folder: str) -> DataFrame:
    return routes_for(spark, folder).table(spark, "steps")


def run_trip_travel_times(spark: SparkSession, folder: str) -> DataFrame:
    return routed_times(spark, routes_for(spark, folder, results="best"))


def run_trip_routes_geojson(spark: SparkSession, folder: str) -> DataFrame:
    r = routes_for(spark, folder)
    return route_geojson(r.table(spark, "ends"), r.table(spark, "steps"),
                         r.network.table(spark, "edges"))


def run_route_directions(spark: SparkSession, folder: str) -> DataFrame:
    r = routes_for(spark, folder)
    return directions(r.table(spark, "steps"), r.network.table(spark, "edges"))


def run_edge_usage_counts(spark: SparkSession, folder: str) -> DataFrame:
    r = routes_for(spark, folder)
    return edge_usage(r.table(spark, "steps"), r.network.table(spark, "edges"))


def run_places_snap_to_network(spark: SparkSession, folder: str) -> DataFrame:
    network = network_for(spark, folder)
    return snap_places(read_table(spark, folder, "places"), network.table(spark, "vertices"))


def run_network_components(spark: SparkSession, folder: str) -> DataFrame:
    network = network_for(spark, folder)
    return network_components(network.table(spark, "vertices"), network.table(spark, "edges"))


def run_isochrone_reach(spark: SparkSession, folder: str) -> DataFrame:
    return isochrones(read_table(spark, folder, "places"), network_for(spark, folder))


def run_nearest_facility(spark: SparkSession, folder: str) -> DataFrame:
    return nearest_facilities(read_table(spark, folder, "places"), network_for(spark, folder))
