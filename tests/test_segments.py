"""Per-segment jobs on small hand-built rows, odd cases included."""

from __future__ import annotations

import math

from cairn.plans import segments
from cairn.sources.newest import merge_newest, newest_rows
from tests.roadkit import SEGMENT_SCHEMA, segment, wkb_line


def _frame(spark, rows):
    return spark.createDataFrame(rows, SEGMENT_SCHEMA)


def test_validation_lists_each_defect(spark):
    good = segment("ok", [(0.0, 0.0), (0.01, 0.0)], "residential", [("a", 0.0), ("b", 1.0)])
    single = segment("single", [(0.0, 0.0), (0.01, 0.0)], "residential", [("a", 0.0)])
    backward = segment("back", [(0.0, 0.0), (0.01, 0.0)], "residential",
                       [("a", 0.0), ("b", 0.7), ("c", 0.4)])
    outside = segment("range", [(0.0, 0.0), (0.01, 0.0)], "residential", [("a", 0.0), ("b", 1.5)])
    zero = segment("zero", [(0.0, 0.0), (0.01, 0.0)], "primary", [("a", 0.0), ("b", 1.0)],
                   speed=(0, "km/h"))
    nobox = list(segment("nobox", [(0.0, 0.0), (0.01, 0.0)], "residential", [("a", 0.0), ("b", 1.0)]))
    nobox[2] = None
    shifted = list(segment("shifted", [(0.0, 0.0), (0.01, 0.0)], "residential",
                           [("a", 0.0), ("b", 1.0)]))
    shifted[2] = (0.005, 0.01, 0.0, 0.0)
    point = list(segment("point", [(0.0, 0.0), (0.01, 0.0)], "residential", [("a", 0.0), ("b", 1.0)]))
    point[1] = wkb_line([(0.0, 0.0)])
    rows = [good, single, backward, outside, zero, tuple(nobox), tuple(shifted), tuple(point), good]
    defects, clean = segments.validate(_frame(spark, rows))
    found = {(r["id"], r["reason"]) for r in defects.collect()}
    assert found == {
        ("single", "no_connectors"), ("back", "positions_backward"), ("range", "position_invalid"),
        ("zero", "zero_speed"), ("nobox", "bbox_missing"), ("shifted", "bbox_mismatch"),
        ("point", "bad_geometry"), ("ok", "duplicate_row"),
    }
    assert clean.count() == 0


def test_envelope_and_decoding_agree_across_byte_orders(spark):
    pts = [(-123.4, 48.4), (-123.3, 48.45), (-123.35, 48.5)]
    little = segment("le", pts, "residential", [("a", 0.0), ("b", 1.0)])
    big = list(segment("be", pts, "residential", [("a", 0.0), ("b", 1.0)]))
    big[1] = wkb_line(pts, big_endian=True)
    df = _frame(spark, [little, tuple(big)])
    env = {r["id"]: r for r in segments.envelope_check(df).collect()}
    for r in env.values():
        assert (r["xmin"], r["xmax"], r["ymin"], r["ymax"]) == (-123.4, -123.3, 48.4, 48.5)
    decoded = {r["id"]: r for r in segments.geometry_decode(df).collect()}
    assert decoded["le"]["points"] == decoded["be"]["points"]
    assert decoded["be"]["kind"] == "LineString" and decoded["be"]["srid"] == 4326
    lengths = {r["id"]: r["length_m"] for r in segments.lengths(df).collect()}
    assert math.isclose(lengths["le"], lengths["be"], rel_tol=0, abs_tol=0)


def test_speeds_follow_units_and_class_defaults(spark):
    rows = [
        segment("mph", [(0.0, 0.0), (0.01, 0.0)], "primary", [("a", 0.0), ("b", 1.0)], speed=(30, "mph")),
        segment("kmh", [(0.0, 0.0), (0.01, 0.0)], "primary", [("a", 0.0), ("b", 1.0)], speed=(50, "km/h")),
        segment("nounit", [(0.0, 0.0), (0.01, 0.0)], "primary", [("a", 0.0), ("b", 1.0)], speed=(45, None)),
        segment("service", [(0.0, 0.0), (0.01, 0.0)], "service", [("a", 0.0), ("b", 1.0)]),
        segment("res", [(0.0, 0.0), (0.01, 0.0)], "residential", [("a", 0.0), ("b", 1.0)]),
        segment("other", [(0.0, 0.0), (0.01, 0.0)], "track", [("a", 0.0), ("b", 1.0)]),
        segment("zero", [(0.0, 0.0), (0.01, 0.0)], "primary", [("a", 0.0), ("b", 1.0)], speed=(0, "km/h")),
    ]
    got = {r["id"]: r["speed_kmph"] for r in segments.speeds(_frame(spark, rows)).collect()}
    assert got["mph"] == 48.28020095825195
    assert (got["kmh"], got["nounit"], got["service"], got["res"], got["other"], got["zero"]) == (
        50.0, 45.0, 20.0, 30.0, 40.0, 0.0)
    costs = {r["id"]: r["cost_s"] for r in segments.costs(_frame(spark, rows)).collect()}
    assert costs["zero"] is None and costs["kmh"] > 0


def test_merges_keep_the_highest_version_and_are_idempotent(spark, tmp_path):
    root = str(tmp_path / "latest")
    v0 = segment("s", [(0.0, 0.0), (0.01, 0.0)], "residential", [("a", 0.0), ("b", 1.0)], version=0)
    v2 = segment("s", [(0.0, 0.0), (0.01, 0.0)], "primary", [("a", 0.0), ("b", 1.0)], version=2)
    v1 = segment("s", [(0.0, 0.0), (0.01, 0.0)], "tertiary", [("a", 0.0), ("b", 1.0)], version=1)
    for batch in ([v0, v2], [v1, v1], [v1, v0], [v2]):
        merge_newest(_frame(spark, batch), root)
        assert [(r["version"], r["class"]) for r in newest_rows(spark, root).collect()] == [(2, "primary")]


def test_rows_as_json_keeps_nulls_and_hex_geometry(spark):
    import json

    rows = [segment(f"s{i}", [(0.0, 0.0), (0.01, 0.0)], "residential", [("a", 0.0), ("b", 1.0)])
            for i in range(5)]
    df = _frame(spark, rows)
    page = segments.rows_as_json(df, offset=2, limit=2).collect()
    assert [r["id"] for r in page] == ["s2", "s3"]
    doc = json.loads(page[0]["json"])
    assert list(doc) == df.columns
    assert doc["subclass"] is None and doc["road_surface"] is None
    assert doc["geometry"] == wkb_line([(0.0, 0.0), (0.01, 0.0)]).hex()
    assert doc["connectors"] == [{"connector_id": "a", "at": 0.0}, {"connector_id": "b", "at": 1.0}]


def test_change_log_names_the_attributes_that_differ(spark):
    line, ends = [(0.0, 0.0), (0.01, 0.0)], [("a", 0.0), ("b", 1.0)]
    first = segment("s", line, "residential", ends, name="Elm", version=1)
    other_order = list(segment("s", line, "residential", ends, name="Elm", version=3))
    other_order[1] = wkb_line(line, big_endian=True)
    renamed = segment("s", line, "primary", ends, name="elm", speed=(30, "mph"), version=4)
    no_names = list(segment("s", line, "primary", [], speed=(30, "mph"), version=7))
    no_names[7] = None
    broken = list(segment("b", line, "primary", ends, version=1))
    broken[1] = b"broken"
    mended = segment("b", line, "primary", ends, version=2)
    rows = [renamed, first, tuple(no_names), tuple(other_order), first, renamed, tuple(broken), mended,
            segment("only", line, "primary", ends)]
    got = {tuple(r) for r in segments.change_log(_frame(spark, rows)).collect()}
    assert got == {("s", 4, 3, "class"), ("s", 4, 3, "names"), ("s", 4, 3, "speed_limits"),
                   ("s", 7, 4, "names"), ("s", 7, 4, "connectors"), ("b", 2, 1, "geometry")}
