"""Copies of road segments by region, against a plain comparison of every box with every extent."""

from __future__ import annotations

import uuid

import pytest

from cairn.functions import geometry as geo
from cairn.plans.extracts import copy_regions
from tests.roadkit import SEGMENT_SCHEMA, segment

ENDS = [("a", 0.0), ("b", 1.0)]


def _frame(spark, rows):
    return spark.createDataFrame(rows, SEGMENT_SCHEMA)


def _regions(spark, rows):
    return spark.createDataFrame(rows, "region string, extent string")


@pytest.mark.parametrize("text, box", [
    ("LINESTRING(1 2,3 4)", (1.0, 2.0, 3.0, 4.0)),
    ("  linestring ( 3.5   -4 , -1e1  .5 )", (-10.0, -4.0, 3.5, 0.5)),
    ("POLYGON((0 0, 2 0, 2 1, 0 0))", (0.0, 0.0, 2.0, 1.0)),
    ("POINT EMPTY", (None,) * 4), ("", (None,) * 4), (None, (None,) * 4)])
def test_envelope_of_wkt_text(spark, text, box):
    row = _regions(spark, [("r", text)]).select(geo.wkt_envelope("extent").alias("e")).first()
    assert tuple(row["e"]) == box


def test_regions_hold_the_newest_segments_wholly_inside(spark):
    lines = [segment(f"s{i}{j}", [(i / 8, j / 8), (i / 8 + 0.25, j / 8)], "primary", ENDS)
             for i in range(-8, 8) for j in range(-4, 4)]
    moved = segment("s00", [(50.0, 50.0), (50.1, 50.0)], "primary", ENDS, version=1)
    no_box = list(segment("none", [(0.0, 0.0), (0.1, 0.0)], "primary", ENDS))
    no_box[2] = None
    regions = {"small": (0.0, 0.0, 0.5, 0.25), "wide": (-1.0, -0.5, 1.0, 0.5), "o'ne/x": (-0.5, -0.5, 0.0, 0.0),
               "far": (49.0, 49.0, 51.0, 51.0), "empty": (7.0, 7.0, 8.0, 8.0)}
    table = _regions(spark, [(k, f"LINESTRING({c} {d},{a} {b})") for k, (a, b, c, d) in regions.items()]
                     + [(None, "LINESTRING(0 0,1 1)"), ("unreadable", "none")])
    rows = [*lines, moved, tuple(no_box), lines[0]]
    newest = {r[0]: r for r in [*lines, moved]}
    expected = {(k, r[0]) for k, (a, b, c, d) in regions.items() for r in newest.values()
                if r[2][0] >= a and r[2][1] <= c and r[2][2] >= b and r[2][3] <= d}
    name = f"extracts_{uuid.uuid4().hex[:8]}"
    got = copy_regions(spark, _frame(spark, rows), table, name)
    assert sorted((r["region"], r["id"]) for r in got.collect()) == sorted(expected)

    # Two regions again, over a map that only has the moved segment: the others stay.
    again = copy_regions(spark, _frame(spark, [moved]), table.where("region in ('small', 'far')"), name)
    kept = {(k, i) for k, i in expected if k not in ("small", "far")} | {("far", "s00")}
    assert sorted((r["region"], r["id"]) for r in again.collect()) == sorted(kept)
    assert set(again.columns) == {*SEGMENT_SCHEMA.names, "region"}
