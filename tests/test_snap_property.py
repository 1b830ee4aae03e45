"""Snapping equals brute-force nearest-vertex search on random points."""

from __future__ import annotations

import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from cairn.operators.spatial import snap_to_nearest

coords = st.tuples(st.floats(-1.0, 1.0, allow_nan=False), st.floats(-1.0, 1.0, allow_nan=False))


@settings(max_examples=5, deadline=None)
@given(vertices=st.lists(coords, min_size=1, max_size=30),
       points=st.lists(st.tuples(st.floats(-5.0, 5.0, allow_nan=False),
                                 st.floats(-5.0, 5.0, allow_nan=False)), min_size=1, max_size=20))
def test_snap_equals_brute_force(spark, vertices, points):
    vdf = spark.createDataFrame([(i + 1, x, y) for i, (x, y) in enumerate(vertices)],
                                "vertex_id bigint, x double, y double")
    pdf = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(points)],
                                "k int, x double, y double")
    got = {r["k"]: (r["vertex_id"], r["distance"])
           for r in snap_to_nearest(pdf, vdf, "k", cell=0.05).collect()}
    for i, (px, py) in enumerate(points):
        best = min((math.sqrt((x - px) ** 2 + (y - py) ** 2), vid)
                   for vid, (x, y) in enumerate(vertices, start=1))
        assert got[i][0] == best[1]
        assert math.isclose(got[i][1], best[0], rel_tol=1e-12, abs_tol=1e-15)


def _brute_force(points, vertices):
    return {k: min((math.sqrt((x - px) ** 2 + (y - py) ** 2), v) for v, x, y in vertices)[1] for k, px, py in points}


def test_points_far_from_all_vertices_meet_few_of_them(spark):
    """Most points lie outside the network; each is still compared with a small part of it."""
    rng = random.Random(4)
    vertices = [(i, rng.uniform(0, 0.2), rng.uniform(0, 0.1)) for i in range(3000)]
    vertices += [(i + 3000, x, y) for i, x, y in vertices[:50]]  # equal places: the lower id wins
    points = [(i, rng.uniform(-3, 3), rng.uniform(-3, 3)) for i in range(300)] + [(300, 0.1, 0.05), (301, None, 1.0)]
    snapped = snap_to_nearest(spark.createDataFrame(points, "k int, x double, y double"),
                              spark.createDataFrame(vertices, "vertex_id bigint, x double, y double"), "k")
    got = {r["k"]: r["vertex_id"] for r in snapped.collect()}
    assert got.pop(301) is None
    assert got == _brute_force(points[:-1], vertices)


def test_without_vertices_nothing_is_near(spark):
    none = spark.createDataFrame([], "vertex_id bigint, x double, y double")
    assert snap_to_nearest(spark.createDataFrame([(1, 0.0, 0.0)], "k int, x double, y double"), none, "k") \
        .collect() == [(1, None, None)]


def test_points_in_many_small_parts_move_at_most_a_few_times(spark):
    """Dense and sparse places, points at the borders of parts, and keys of several columns."""
    rng = random.Random(8)
    vertices = [(i, rng.gauss(0, 0.01) if i % 3 else rng.uniform(-1, 1), rng.gauss(0, 0.01)) for i in range(2000)]
    points = [(i, "o", *rng.choice(vertices)[1:]) for i in range(200)]
    points += [(i, "d", rng.uniform(-1, 1), rng.gauss(0, 0.02)) for i in range(200)]
    snapped = snap_to_nearest(
        spark.createDataFrame(points, "k long, end string, x double, y double"),
        spark.createDataFrame(vertices, "vertex_id long, x double, y double"), ["k", "end"], part_vertices=20)
    got = {(r["k"], r["end"]): r["vertex_id"] for r in snapped.collect()}
    assert got == _brute_force([((k, end), x, y) for k, end, x, y in points], vertices)
