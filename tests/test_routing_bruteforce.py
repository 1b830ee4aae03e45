"""Routing and snapping on the small tables against plain Python searches."""

from __future__ import annotations

import heapq
import os
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cairn.operators.graph import arcs_from_edges, path_steps, search
from cairn.operators.spatial import snap_to_nearest
from cairn.plans import network, routing


@pytest.fixture(scope="module")
def routed(spark, tiny_folder, tmp_path_factory):
    build = network.build_network(
        spark, spark.read.parquet(f"{tiny_folder}/segments.parquet"), network.DEFAULT_EXTENT,
        root=str(tmp_path_factory.mktemp("net")), namespace=None)
    trips = spark.read.parquet(f"{tiny_folder}/trips.parquet")
    routes = routing.route_trips(spark, trips, build, work_dir=str(tmp_path_factory.mktemp("r")))
    return build, routes


def _dijkstra(adj, source):
    dist = {source: 0.0}
    heap = [(0.0, source)]
    while heap:
        d, u = heapq.heappop(heap)
        if d > dist[u]:
            continue
        for v, c in adj[u]:
            nd = d + c
            if nd < dist.get(v, math.inf):
                dist[v] = nd
                heapq.heappush(heap, (nd, v))
    return dist


def test_path_costs_equal_dijkstra(spark, routed):
    build, routes = routed
    arcs = arcs_from_edges(build.table(spark, "edges")).collect()
    adj = defaultdict(list)
    for a in arcs:
        adj[a["src"]].append((a["dst"], a["cost"]))
    ends = routes.table(spark, "ends").collect()
    steps = defaultdict(list)
    for s in routes.table(spark, "steps").collect():
        steps[s["request_id"]].append(s)
    arc_cost = {(a["edge"], a["src"]): (a["dst"], a["cost"]) for a in arcs}
    checked = 0
    for e in ends:
        o, t = e["origin_vertex_id"], e["dest_vertex_id"]
        if o is None or t is None or o == t:
            assert e["request_id"] not in steps
            continue
        best = _dijkstra(adj, o).get(t)
        rows = sorted(steps.get(e["request_id"], []), key=lambda r: r["seq"])
        if best is None:
            assert not rows
            continue
        checked += 1
        assert math.isclose(rows[-1]["agg_cost"], best, rel_tol=1e-9)
        node = o
        for r in rows[:-1]:
            assert r["node"] == node
            node, c = arc_cost[(r["edge"], r["node"])]
            assert r["cost"] == c
        assert node == t and rows[-1]["node"] == t and rows[-1]["edge"] == -1
    assert checked > 10


def test_fewest_arcs_among_equal_costs(spark):
    # Two routes of equal cost from 1 to 4: 1-2-4 (two arcs) and 1-3-5-4 (three arcs).
    edges = spark.createDataFrame(
        [(10, 1, 2, 1.0, -1.0), (11, 2, 4, 2.0, -1.0), (12, 1, 3, 1.0, -1.0),
         (13, 3, 5, 1.0, -1.0), (14, 5, 4, 1.0, -1.0), (15, 1, 4, 5.0, -1.0)],
        "edge_id bigint, source_vertex_id bigint, target_vertex_id bigint, cost double, reverse_cost double")
    arcs = arcs_from_edges(edges)
    from cairn.operators.graph import path_steps, search
    requests = spark.createDataFrame([(1, 1, 4)], "request_id bigint, origin bigint, target bigint")
    best = search(arcs, requests.select("origin"), requests.select("origin", "target"))
    rows = sorted(path_steps(best, requests, arcs).collect(), key=lambda r: r["seq"])
    assert [r["edge"] for r in rows] == [10, 11, -1]


def test_lower_edge_sequence_breaks_full_ties(spark):
    # 1-2-4 via edges 20, 21 and 1-3-4 via edges 22, 23 cost the same with the same arcs.
    edges = spark.createDataFrame(
        [(22, 1, 3, 1.0, 1.0), (23, 3, 4, 1.0, 1.0), (20, 1, 2, 1.0, 1.0), (21, 2, 4, 1.0, 1.0)],
        "edge_id bigint, source_vertex_id bigint, target_vertex_id bigint, cost double, reverse_cost double")
    arcs = arcs_from_edges(edges)
    from cairn.operators.graph import path_steps, search
    requests = spark.createDataFrame([(7, 4, 1)], "request_id bigint, origin bigint, target bigint")
    best = search(arcs, requests.select("origin"), requests.select("origin", "target"))
    rows = sorted(path_steps(best, requests, arcs).collect(), key=lambda r: r["seq"])
    assert [r["edge"] for r in rows] == [21, 20, -1]


def test_snapping_equals_brute_force(spark, routed, tiny_folder):
    build, routes = routed
    verts = [(r["vertex_id"], r["x"], r["y"]) for r in build.table(spark, "vertices").collect()
             if r["x"] is not None]
    trips = {r["request_id"]: r for r in spark.read.parquet(f"{tiny_folder}/trips.parquet").collect()}
    for e in routes.table(spark, "ends").collect():
        t = trips[e["request_id"]]
        best = min(verts, key=lambda v: (math.hypot(v[1] - t["origin_lon"], v[2] - t["origin_lat"]), v[0]))
        assert e["origin_vertex_id"] == best[0]
        if t["dest_lon"] is None or t["dest_lat"] is None:
            assert e["dest_vertex_id"] is None
        else:
            best = min(verts, key=lambda v: (math.hypot(v[1] - t["dest_lon"], v[2] - t["dest_lat"]), v[0]))
            assert e["dest_vertex_id"] == best[0]


def _reach(adj, start):
    seen, todo = {start}, [start]
    while todo:
        u = todo.pop()
        for v, _ in adj[u]:
            if v not in seen:
                seen.add(v)
                todo.append(v)
    return seen


def test_components_equal_mutual_reachability(spark, routed):
    build, _ = routed
    verts = [r["vertex_id"] for r in build.table(spark, "vertices").collect()]
    arcs = arcs_from_edges(build.table(spark, "edges")).collect()
    adj = defaultdict(list)
    for a in arcs:
        adj[a["src"]].append((a["dst"], a["cost"]))
    reach = {v: _reach(adj, v) for v in verts}
    got = {r["vertex_id"]: r for r in routing.network_components(
        build.table(spark, "vertices"), build.table(spark, "edges")).collect()}
    assert set(got) == set(verts)
    for v in verts:
        members = [u for u in verts if u in reach[v] and v in reach[u]]
        assert got[v]["component"] == min(members)
        assert got[v]["component_size"] == len(members)


def test_isochrones_equal_dijkstra(spark, routed, tiny_folder):
    build, _ = routed
    places = spark.read.parquet(f"{tiny_folder}/places.parquet")
    category = "museum"
    got = routing.isochrones(places, build, category, budget_s=300.0).collect()
    arcs = arcs_from_edges(build.table(spark, "edges")).collect()
    adj = defaultdict(list)
    for a in arcs:
        adj[a["src"]].append((a["dst"], a["cost"]))
    snapped = {r["place_id"]: r["vertex_id"] for r in routing.snap_places(
        places.where(f"categories.primary = '{category}'"), build.table(spark, "vertices")).collect()}
    inside = {r["place_id"] for r in routing.places_of_category(
        places, category, network.DEFAULT_EXTENT).collect()}
    expected = {}
    for pid in inside:
        for v, d in _dijkstra(adj, snapped[pid]).items():
            if d <= 300.0:
                expected[(pid, v)] = d
    assert {(r["place_id"], r["vertex_id"]) for r in got} == set(expected)
    for r in got:
        assert math.isclose(r["seconds"], expected[(r["place_id"], r["vertex_id"])], rel_tol=1e-9)
    assert got


def test_forward_search_gives_the_same_paths(spark, routed):
    build, routes = routed
    ends = routes.table(spark, "ends").where("origin_vertex_id != dest_vertex_id").select(
        "request_id", F.col("origin_vertex_id").alias("origin"), F.col("dest_vertex_id").alias("target"))
    arcs = arcs_from_edges(build.table(spark, "edges"))
    a = path_steps(search(arcs, ends.select("origin"), ends.select("origin", "target")), ends, arcs)
    b = routes.table(spark, "steps")
    assert a.count() == b.count() > 0
    keys = ["request_id", "seq", "node", "edge"]
    assert a.select(keys).exceptAll(b.select(keys)).count() == 0


def test_nearest_facility_equals_a_search_from_every_facility(spark, tiny_folder, routed):
    build, _ = routed
    places = spark.read.parquet(f"{tiny_folder}/places.parquet")
    got = {r["vertex_id"]: r for r in routing.nearest_facilities(places, build, "grocery_store").collect()}
    facilities = snap_to_nearest(routing.places_of_category(places, "grocery_store", network.DEFAULT_EXTENT),
                                 build.table(spark, "vertices"), "place_id").collect()
    backward, best = defaultdict(list), {}
    for r in arcs_from_edges(build.table(spark, "edges")).collect():
        backward[r["dst"]].append((r["src"], r["cost"]))
    for f in facilities:
        for v, d in _dijkstra(backward, f["vertex_id"]).items():
            best.setdefault(v, []).append((d, f["place_id"]))
    assert best and len(got) == build.table(spark, "vertices").count()
    for v, r in got.items():
        if v not in best:
            assert r["place_id"] is None and r["seconds"] is None
            continue
        least = min(best[v])[0]
        assert math.isclose(r["seconds"], least, rel_tol=1e-9)
        assert r["place_id"] == min(p for d, p in best[v] if d <= least * (1 + 1e-9))


def _pointer_steps(spark, edges_rows, request):
    from cairn.operators.graph import search_to_targets, walk_pointers

    edges = spark.createDataFrame(
        edges_rows,
        "edge_id bigint, source_vertex_id bigint, target_vertex_id bigint, cost double, reverse_cost double")
    arcs = arcs_from_edges(edges)
    requests = spark.createDataFrame([request], "request_id bigint, origin bigint, target bigint")
    labels = search_to_targets(arcs, requests.select("target"), requests.select("target", "origin"))
    return sorted(walk_pointers(labels, requests, arcs).collect(), key=lambda r: r["seq"])


def test_pointer_search_prefers_fewer_arcs(spark):
    rows = _pointer_steps(spark, [(10, 1, 2, 1.0, -1.0), (11, 2, 4, 2.0, -1.0), (12, 1, 3, 1.0, -1.0),
                                  (13, 3, 5, 1.0, -1.0), (14, 5, 4, 1.0, -1.0), (15, 1, 4, 5.0, -1.0)],
                          (1, 1, 4))
    assert [r["edge"] for r in rows] == [10, 11, -1]
    assert rows[-1]["agg_cost"] == 3.0


def test_pointer_search_prefers_the_lower_edge_sequence(spark):
    rows = _pointer_steps(spark, [(22, 1, 3, 1.0, 1.0), (23, 3, 4, 1.0, 1.0), (20, 1, 2, 1.0, 1.0),
                                  (21, 2, 4, 1.0, 1.0)], (7, 4, 1))
    assert [r["edge"] for r in rows] == [21, 20, -1]


def test_pointer_search_compares_sequences_from_the_start(spark):
    # Equal cost and arcs: 1-2-4 uses edges (5, 9) and 1-3-4 uses (6, 1); (5, 9) is smaller.
    rows = _pointer_steps(spark, [(5, 1, 2, 1.0, -1.0), (9, 2, 4, 1.0, -1.0), (6, 1, 3, 1.0, -1.0),
                                  (1, 3, 4, 1.0, -1.0)], (3, 1, 4))
    assert [r["edge"] for r in rows] == [5, 9, -1]
