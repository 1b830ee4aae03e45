"""The road network build and routing on a hand-worked network on the equator."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cairn.operators.graph import arcs_from_edges
from cairn.operators.spatial import Extent, snap_to_nearest
from cairn.plans import network, routing
from tests.roadkit import SEGMENT_SCHEMA, golden_segments

EXTENT = Extent(-0.01, -0.01, 0.10, 0.01)
BLOCK_30 = 133.583389


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    segs = spark.createDataFrame(golden_segments(), SEGMENT_SCHEMA)
    build = network.build_network(spark, segs, EXTENT, root=str(tmp_path_factory.mktemp("net")),
                                  namespace=None)
    return build


def test_stage_counts(golden):
    c = golden.counts
    assert (c["segments"], c["pieces"], c["vertices"], c["edges"]) == (6, 7, 8, 6)
    assert c["rejected_segments"] == 0 and c["rejected_pieces"] == 0


def test_arcs_and_costs(spark, golden):
    edges = {r["id"]: r for r in golden.table(spark, "edges").collect()}
    assert set(edges) == {"s1", "s2", "s3", "s5", "s6"}
    assert arcs_from_edges(golden.table(spark, "edges")).count() == 11
    assert math.isclose(edges["s2"]["cost"], 83.005074, abs_tol=1e-5)
    assert edges["s2"]["reverse_cost"] == -1.0
    assert math.isclose(edges["s3"]["cost"], 100.187542, abs_tol=1e-5)
    assert math.isclose(edges["s5"]["cost"], BLOCK_30, abs_tol=1e-5)
    assert edges["s5"]["reverse_cost"] == edges["s5"]["cost"]
    assert math.isclose(edges["s6"]["cost"], 100.187542, abs_tol=1e-5)
    s1 = golden.table(spark, "edges").where("id = 's1'").collect()
    assert len(s1) == 2 and all(math.isclose(r["cost"], BLOCK_30, abs_tol=1e-5) for r in s1)


def test_lookups_by_place_read_few_files(spark, small_folder, tmp_path):
    extent = network.DEFAULT_EXTENT
    build = network.build_network(spark, spark.read.parquet(f"{small_folder}/segments.parquet"), extent,
                                  root=str(tmp_path), namespace=None)
    vertices = build.table(spark, "vertices").collect()
    middle = sorted(v["x"] for v in vertices)[len(vertices) // 2], sorted(v["y"] for v in vertices)[len(vertices) // 2]
    box = Extent(middle[0] - 0.002, middle[1] - 0.002, middle[0] + 0.002, middle[1] + 0.002)
    inside = {v["vertex_id"] for v in vertices
              if box.xmin <= v["x"] <= box.xmax and box.ymin <= v["y"] <= box.ymax}
    assert inside and inside == {v["vertex_id"] for v in network.within(spark, build, "vertices", box).collect()}
    crossing = set()
    for edge in build.table(spark, "edges").collect():
        xs, ys = [p["x"] for p in edge["points"]], [p["y"] for p in edge["points"]]
        if min(xs) <= box.xmax and max(xs) >= box.xmin and min(ys) <= box.ymax and max(ys) >= box.ymin:
            crossing.add(edge["edge_id"])
    found = network.within(spark, build, "edges", box)
    assert crossing == {e["edge_id"] for e in found.collect()} and found.columns == list(network.EDGE_COLUMNS)
    # How many of the files may hold rows near a vertex, by the least and greatest values in them.
    for stage in network.BY_PLACE:
        files = build.table(spark, stage).groupBy("_metadata.file_name").agg(
            *(F.expr(f"{f}({c})").alias(c) for f, c in
              (("min", "xmin"), ("max", "xmax"), ("min", "ymin"), ("max", "ymax")))).collect()
        near = sum(f["xmin"] <= v["x"] <= f["xmax"] and f["ymin"] <= v["y"] <= f["ymax"]
                   for v in vertices for f in files)
        assert len(files) == 8 and near / len(vertices) < 3


def test_vertices_and_the_first_connector_rule(spark, golden):
    v = {r["connector_id"]: r for r in golden.table(spark, "vertices").collect()}
    assert sorted(v) == ["A", "B", "C", "D", "E", "G", "H", "X"]
    assert [v[k]["vertex_id"] for k in sorted(v)] == list(range(1, 9))
    assert math.isclose(v["G"]["x"], 0.0625, abs_tol=1e-12)
    piece = golden.table(spark, "pieces").where("id = 's6'").collect()[0]
    assert [p["x"] for p in piece["points"]] == [0.06, 0.07]
    service = golden.table(spark, "pieces").where("id = 's4'").collect()[0]
    assert math.isclose(service["speed_kmph"], 20.0)


def test_thirty_mph_is_narrowed_to_single_precision(spark, golden):
    s2 = golden.table(spark, "pieces").where("id = 's2'").collect()[0]
    assert s2["speed_kmph"] == pytest.approx(48.28020095825195, abs=1e-12)


def _trips(spark, rows):
    return spark.createDataFrame(
        rows, "request_id bigint, origin_lon double, origin_lat double, dest_lon double, dest_lat double")


def test_golden_routes(spark, golden, tmp_path):
    trips = _trips(spark, [
        (1, 0.0, 0.0, 0.04, 0.0),    # A to E
        (2, 0.02, 0.0, 0.0, 0.0),    # C to A
        (3, 0.04, 0.0, 0.0, 0.0),    # E to A: blocked by the one-way road
        (4, 0.0, 0.0, 0.0625, 0.0),  # A to G: disconnected
        (5, 0.0, 0.0, 0.0, 0.0),     # A to A
        (6, 0.0, 0.0, None, None),   # no destination
    ])
    routes = routing.route_trips(spark, trips, golden, work_dir=str(tmp_path / "routes"))
    times = {r["request_id"]: r for r in routing.travel_times(
        routes.table(spark, "ends"), routes.table(spark, "steps"),
        golden.table(spark, "edges")).collect()}
    assert math.isclose(times[1]["seconds"], 316.776005, abs_tol=1e-5)
    assert times[1]["edges"] == 3
    assert math.isclose(times[2]["seconds"], BLOCK_30, abs_tol=1e-5)
    assert times[3]["seconds"] is None and times[4]["seconds"] is None
    assert (times[5]["seconds"], times[5]["metres"], times[5]["edges"]) == (0.0, 0.0, 0)
    assert times[6]["dest_vertex_id"] is None and times[6]["seconds"] is None
    steps = routes.table(spark, "steps").where("request_id = 1").orderBy("seq").collect()
    edges = {r["edge_id"]: r["id"] for r in golden.table(spark, "edges").collect()}
    assert [edges.get(s["edge"]) for s in steps] == ["s5", "s2", "s3", None]
    assert steps[-1]["edge"] == -1 and math.isclose(steps[-1]["agg_cost"], 316.776005, abs_tol=1e-5)
    geo = {r["request_id"]: r["route"] for r in routing.route_geojson(
        routes.table(spark, "ends"), routes.table(spark, "steps"),
        golden.table(spark, "edges")).collect()}
    assert geo[3] is None and geo[5] is None and '"MultiLineString"' in geo[1]


def test_snap_ties_go_to_the_lower_vertex_id(spark, golden):
    pts = spark.createDataFrame([(1, 0.03, 0.001)], "k int, x double, y double")
    hit = snap_to_nearest(pts, golden.table(spark, "vertices"), "k").collect()[0]
    assert hit["vertex_id"] == 4


def test_clip_keeps_newest_version_only(spark, tmp_path):
    rows = golden_segments()
    moved = list(rows[0])
    moved[3] = 1
    moved[2] = (0.5, 0.6, 0.0, 0.0)
    segs = spark.createDataFrame(rows + [tuple(moved)], SEGMENT_SCHEMA)
    clipped = network.clip_segments(segs, EXTENT)
    assert sorted(r["id"] for r in clipped.collect()) == ["s2", "s3", "s4", "s5", "s6"]


def test_clip_filter_reaches_the_scan(spark, small_folder):
    df = network.clip_segments(spark.read.parquet(f"{small_folder}/segments.parquet"),
                               network.DEFAULT_EXTENT)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "bbox.xmin" in plan and "PushedFilters" in plan
