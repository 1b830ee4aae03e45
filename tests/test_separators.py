"""Routes by a tree of many small nodes and regions equal a search from every origin."""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import functions as F

from cairn.operators import separators
from cairn.operators.graph import arcs_from_edges, path_steps, search
from cairn.operators.hub_labels import best_parallel
from cairn.operators.separators import SeparatorTree
from tests.test_hub_labels import EDGES, grid


def test_routes_across_regions_equal_a_search(spark):
    vertices, edges = grid(9, lambda rng: rng.uniform(1, 5), seed=4)
    edges = spark.createDataFrame(edges, EDGES)
    arcs = best_parallel(arcs_from_edges(edges).join(edges.select(F.col("edge_id").alias("edge"), "length"), "edge"))
    tree = SeparatorTree(spark.createDataFrame(vertices, "vertex_id long, x double, y double"), arcs,
                         leaf_vertices=6, region_vertices=30)
    assert tree.depth == 4 and tree.region_depth == 2
    rng = random.Random(5)
    requests = [(k, *rng.sample(range(len(vertices)), 2)) for k in range(200)]
    requests = spark.createDataFrame(requests, "request_id long, origin long, target long")
    best, legs = tree.best(requests)
    expected = path_steps(search(arcs, requests.select("origin")), requests, arcs)

    def rows(steps):
        return sorted((r.request_id, r.seq, r.node, r.edge, round(r.agg_cost, 6)) for r in steps.collect())

    assert rows(tree.steps(legs)) == rows(expected.where("edge >= 0"))
    totals = {r.request_id: (r.seq - 1, round(r.agg_cost, 6)) for r in expected.where("edge = -1").collect()}
    assert {r.request_id: (r.hops, round(r.cost, 6)) for r in best.collect()} == totals
    assert best.where("tied or abs(length - 7 * cost) > 1e-6").isEmpty()


def test_few_requests_label_few_vertices_and_look_their_ways_up(spark, monkeypatch):
    vertices, edges = grid(12, lambda rng: rng.uniform(1, 5), seed=6)
    edges = spark.createDataFrame(edges, EDGES)
    arcs = best_parallel(arcs_from_edges(edges).join(edges.select(F.col("edge_id").alias("edge"), "length"), "edge"))
    tree = SeparatorTree(spark.createDataFrame(vertices, "vertex_id long, x double, y double"), arcs,
                         leaf_vertices=6, region_vertices=len(vertices))
    nodes = spark.read.parquet(*[f"{tree.folder}/nodes={k}" for k in range(tree.depth + 1)]).toPandas()
    labelled, closest = [], separators._closest
    monkeypatch.setattr(separators, "_closest", lambda near, far: labelled.append(len(near)) or closest(near, far))
    one = pd.DataFrame({"request_id": [1], "origin": [13], "target": [130]})
    legs = separators._legs((1, 1), one, nodes)
    assert sum(labelled) < len(vertices)

    monkeypatch.setattr(separators, "_ways", None)  # the ways are known and must not be searched for again
    cost = sum(separators._measured((node, 0), some, nodes[nodes["node"] == node].reset_index())["cost"].sum()
               for node, some in legs.groupby("node"))
    ends = spark.createDataFrame(one)
    expected = path_steps(search(arcs, ends.select("origin")), ends, arcs).agg(F.max("agg_cost")).first()[0]
    assert abs(cost - expected) < 1e-6
