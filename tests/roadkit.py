"""Builders for small road-map tables used by the tests."""

from __future__ import annotations

import struct

import numpy as np
from pyspark.sql import types as T

BBOX = T.StructType([T.StructField(n, T.FloatType()) for n in ("xmin", "xmax", "ymin", "ymax")])
SEGMENT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("geometry", T.BinaryType()),
    T.StructField("bbox", BBOX),
    T.StructField("version", T.IntegerType()),
    T.StructField("subtype", T.StringType()),
    T.StructField("class", T.StringType()),
    T.StructField("subclass", T.StringType()),
    T.StructField("names", T.StructType([T.StructField("primary", T.StringType())])),
    T.StructField("connectors", T.ArrayType(T.StructType([
        T.StructField("connector_id", T.StringType()), T.StructField("at", T.DoubleType())]))),
    T.StructField("road_surface", T.ArrayType(T.StructType([
        T.StructField("value", T.StringType()),
        T.StructField("between", T.ArrayType(T.DoubleType()))]))),
    T.StructField("speed_limits", T.ArrayType(T.StructType([
        T.StructField("max_speed", T.StructType([
            T.StructField("value", T.IntegerType()), T.StructField("unit", T.StringType())])),
        T.StructField("between", T.ArrayType(T.DoubleType()))]))),
    T.StructField("access_restrictions", T.ArrayType(T.StructType([
        T.StructField("access_type", T.StringType()),
        T.StructField("when", T.StructType([
            T.StructField("heading", T.StringType()),
            T.StructField("mode", T.ArrayType(T.StringType()))]))]))),
])


def wkb_line(points, big_endian: bool = False) -> bytes:
    end = ">" if big_endian else "<"
    out = struct.pack(end + "BII", 0 if big_endian else 1, 2, len(points))
    for x, y in points:
        out += struct.pack(end + "dd", x, y)
    return out


def wkb_point(x: float, y: float, big_endian: bool = False) -> bytes:
    end = ">" if big_endian else "<"
    return struct.pack(end + "BIdd", 0 if big_endian else 1, 1, x, y)


def _down(v: float) -> float:
    f = np.float32(v)
    return float(np.nextafter(f, np.float32(-np.inf)) if float(f) > v else f)


def _up(v: float) -> float:
    f = np.float32(v)
    return float(np.nextafter(f, np.float32(np.inf)) if float(f) < v else f)


def segment(sid, points, road_class, connectors, speed=None, restrictions=None, name=None,
            surface=None, version=0):
    """A segment row; its single-precision box is rounded outwards so it contains the line."""
    xs = [p[0] for p in points]
    ys = [p[1] for p in points]
    box = (_down(min(xs)), _up(max(xs)), _down(min(ys)), _up(max(ys)))
    return (sid, wkb_line(points), box, version, "road",
            road_class, None, (name,), [(c, a) for c, a in connectors],
            None if surface is None else [(surface, None)],
            None if speed is None else [((speed[0], speed[1]), None)],
            None if restrictions is None else [(t, (h, None)) for t, h in restrictions])


def golden_segments():
    """The hand-worked network on the equator: seven segments, one crossing the border."""
    return [
        segment("s1", [(0.0, 0.0), (0.02, 0.0)], "residential", [("A", 0.0), ("B", 0.5), ("C", 1.0)]),
        segment("s2", [(0.02, 0.0), (0.03, 0.0)], "primary", [("C", 0.0), ("D", 1.0)],
                speed=(30, "mph"), restrictions=[("allowed", "forward"), ("denied", "backward")]),
        segment("s3", [(0.03, 0.0), (0.04, 0.0)], "secondary", [("D", 0.0), ("X", 0.0), ("E", 1.0)]),
        segment("s4", [(0.04, 0.0), (0.05, 0.0)], "service", [("E", 0.0), ("F", 1.0)]),
        segment("s5", [(0.0, 0.0), (0.02, 0.0)], "trunk", [("A", 0.0), ("C", 1.0)],
                speed=(60, "km/h"), restrictions=[("denied", "forward")]),
        segment("s6", [(0.06, 0.0), (0.07, 0.0)], "tertiary", [("G", 0.25), ("H", 1.0)]),
        segment("s7", [(0.09, 0.0), (0.11, 0.0)], "residential", [("I", 0.0), ("J", 1.0)]),
    ]
