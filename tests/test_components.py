"""Components found neighbourhood by neighbourhood equal those found by colouring the whole network."""

from __future__ import annotations

from cairn.operators.components import components_by_place
from cairn.operators.graph import arcs_from_edges, strongly_connected
from tests.test_hub_labels import EDGES, grid


def test_components_across_neighbourhoods(spark):
    vertices, edges = grid(8, lambda rng: 1.0, seed=6)
    edges = [(e, v, w, c, -1.0 if e % 3 else back, m) for e, v, w, c, back, m in edges]  # many one-way streets
    vertices = spark.createDataFrame(vertices, "vertex_id long, x double, y double")
    arcs = arcs_from_edges(spark.createDataFrame(edges, EDGES))
    found = sorted(map(tuple, components_by_place(vertices, arcs, part_vertices=5).collect()))
    assert found == sorted(map(tuple, strongly_connected(vertices, arcs).collect()))
    assert 3 < len({c for _, c in found}) < len(found)
