"""Hub labels against a search from every vertex, with ties, one-way streets and islands."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cairn.operators import hub_labels as hubs
from cairn.operators.graph import arcs_from_edges, path_steps, search
from cairn.plans import routing
from cairn.plans.network import NetworkBuild

EDGES = "edge_id long, source_vertex_id long, target_vertex_id long, cost double, reverse_cost double, length double"


def grid(side: int, costs, seed: int = 1):
    """A made-up town: a grid with one-way streets, missing and doubled edges, and an island."""
    rng, edges = random.Random(seed), []
    for v in range(side * side):
        for w in ([v + 1] if (v + 1) % side else []) + ([v + side] if v + side < side * side else []):
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
                cost = costs(rng)
                edges.append((len(edges) + 1, v, w, cost, rng.choice([cost, cost, -1.0]), cost * 7))
    edges.append((len(edges) + 1, side * side, side * side + 1, 1.0, -1.0, 7.0))
    vertices = [(v, float(v % side), float(v // side)) for v in range(side * side)]
    return vertices + [(side * side, None, None), (side * side + 1, 50.0, 50.0), (side * side + 2, 50.0, 50.0)], edges


@pytest.mark.parametrize("costs", [lambda rng: rng.uniform(1, 5), lambda rng: 1.0], ids=["uneven", "even"])
def test_routes_equal_a_search_from_every_origin(spark, tmp_path, costs):
    vertices, edges = grid(7, costs)
    network = NetworkBuild(str(tmp_path), {})
    spark.createDataFrame(vertices, "vertex_id long, x double, y double").write.parquet(network.path("vertices"))
    spark.createDataFrame(edges, EDGES).write.parquet(network.path("edges"))
    rng, ids = random.Random(2), [v for v, *_ in vertices]
    trips = [(k, float(o % 7), float(o // 7), float(t % 7), float(t // 7))
             for k, (o, t) in enumerate((rng.choice(ids[:49]), rng.choice(ids[:49])) for _ in range(150))]
    trips = spark.createDataFrame(
        trips, "request_id long, origin_lon double, origin_lat double, dest_lon double, dest_lat double")
    routes = routing.route_trips(spark, trips, network)
    arcs = arcs_from_edges(network.table(spark, "edges"))
    requests = routes.table(spark, "ends").select(
        "request_id", F.col("origin_vertex_id").alias("origin"), F.col("dest_vertex_id").alias("target"))
    expected = path_steps(search(arcs, requests.select("origin")), requests, arcs)

    def rows(steps):
        return sorted((r.request_id, r.seq, r.node, r.edge, round(r.agg_cost, 6)) for r in steps.collect())

    assert rows(routes.table(spark, "steps")) == rows(expected)
    assert routes.table(spark, "best").where("tied").isEmpty() == (costs(random.Random()) != 1.0)


def test_a_stopped_search_goes_on_in_its_folder(spark, tmp_path, monkeypatch):
    vertices, edges = grid(5, lambda rng: rng.uniform(1, 5), seed=3)
    vertices = spark.createDataFrame(vertices, "vertex_id long, x double, y double")
    edges = spark.createDataFrame(edges, EDGES)
    arcs = hubs.best_parallel(arcs_from_edges(edges).join(edges.select(F.col("edge_id").alias("edge"), "length"), "edge"))
    whole = hubs.hub_labels(vertices, arcs, steps_per_round=1, doublings=0)
    real, calls = hubs._pass_on, []

    def stops(labels, moves):
        calls.append(1)
        if len(calls) == 4:
            raise KeyboardInterrupt
        return real(labels, moves)

    monkeypatch.setattr(hubs, "_pass_on", stops)
    with pytest.raises(KeyboardInterrupt):
        hubs.hub_labels(vertices, arcs, steps_per_round=1, doublings=0, work_dir=str(tmp_path))
    before = (tmp_path / "round=2" / "_SUCCESS").stat().st_mtime_ns
    resumed = hubs.hub_labels(vertices, arcs, steps_per_round=1, doublings=0, work_dir=str(tmp_path))
    assert (tmp_path / "round=2" / "_SUCCESS").stat().st_mtime_ns == before
    keys = ["hub", "toward", "vertex", "hops", "edge"]
    assert whole.count() == resumed.count() and resumed.select(keys).exceptAll(whole.select(keys)).isEmpty()
