"""Geometry helpers: decoding, ellipsoidal length, planar cutting."""

from __future__ import annotations

import math

import numpy as np

from cairn.functions import geometry as geo
from tests.roadkit import wkb_line, wkb_point


def test_known_lengths_on_the_ellipsoid():
    east = geo.vincenty_inverse([0.0], [0.0], [1.0], [0.0])[0]
    north = geo.vincenty_inverse([0.0], [0.0], [0.0], [1.0])[0]
    assert math.isclose(east, 111319.490793, abs_tol=1e-5)
    assert math.isclose(north, 110574.388558, abs_tol=1e-5)
    assert not math.isclose(north, 111195.080234, abs_tol=1.0)


def test_line_length_sums_legs_and_repeated_points_add_nothing():
    xs = [np.array([0.0, 0.5, 0.5, 1.0])]
    ys = [np.array([0.0, 0.0, 0.0, 0.0])]
    assert math.isclose(geo.line_lengths(xs, ys)[0], 111319.490793, abs_tol=1e-5)
    assert math.isnan(geo.line_lengths([None], [None])[0])


def test_both_byte_orders_decode_to_the_same_points():
    pts = [(-123.4, 48.4), (-123.3, 48.5), (-123.3, 48.5)]
    kind_le, le = geo.decode_wkb_bytes(wkb_line(pts))
    kind_be, be = geo.decode_wkb_bytes(wkb_line(pts, big_endian=True))
    assert kind_le == kind_be == "LineString"
    assert np.array_equal(le, be) and le.tolist() == [list(p) for p in pts]
    assert geo.decode_wkb_bytes(wkb_point(1.5, 2.5))[0] == "Point"
    assert geo.decode_wkb_bytes(b"\x01\x02\x00")[0] == "Invalid"
    assert geo.decode_wkb_bytes(b"\x01\x03\x00\x00\x00\x00\x00\x00\x00")[0] == "Other"


def test_cut_skips_repeated_positions_and_starts_at_zero():
    xy = np.array([[0.0, 0.0], [1.0, 0.0], [1.0, 1.0]])
    conns = [{"connector_id": "a", "at": 0.3}, {"connector_id": "b", "at": 0.5},
             {"connector_id": "c", "at": 0.5}, {"connector_id": "d", "at": 1.0}]
    status, pieces = geo.cut_at_connectors(xy, conns)
    assert status == "ok"
    assert [(p["connector_source"], p["connector_target"]) for p in pieces] == [("a", "b"), ("b", "d")]
    assert pieces[0]["points"] == [{"x": 0.0, "y": 0.0}, {"x": 1.0, "y": 0.0}]
    assert pieces[1]["points"] == [{"x": 1.0, "y": 0.0}, {"x": 1.0, "y": 1.0}]


def test_cut_rejects_backward_positions_and_needs_two_connectors():
    xy = np.array([[0.0, 0.0], [1.0, 0.0]])
    back = [{"connector_id": "a", "at": 0.0}, {"connector_id": "b", "at": 0.6},
            {"connector_id": "c", "at": 0.4}]
    assert geo.cut_at_connectors(xy, back) == ("backward_position", [])
    assert geo.cut_at_connectors(xy, [{"connector_id": "a", "at": 0.0}])[0] == "no_connectors"
    assert geo.cut_at_connectors(xy, None)[0] == "no_connectors"
    assert geo.cut_at_connectors(xy, [])[0] == "no_connectors"


def test_inner_vertices_strictly_between_cut_points():
    xy = np.array([[0.0, 0.0], [1.0, 0.0], [2.0, 0.0], [3.0, 0.0]])
    cum = np.array([0.0, 1.0, 2.0, 3.0])
    pts = geo.substring(xy, cum, 1 / 3, 0.9)
    assert [p["x"] for p in pts] == [1.0, 2.0, 2.7]
