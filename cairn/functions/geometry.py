"""Geometry column helpers for points and line strings in WGS84 longitude/latitude.

Geometries arrive as WKB (either byte order). In plans they are carried as
``points: array<struct<x: double, y: double>>`` (x longitude, y latitude), which
Spark's higher-order functions and Arrow-batched pandas UDFs can both work on.

The per-row work (decoding bytes, the ellipsoidal length of a handful of legs,
cutting one line at a few fractions) runs in vectorised pandas UDFs; Spark
partitions, shuffles and aggregates the rows around them.
"""

from __future__ import annotations

import struct as _struct

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
POINTS = T.ArrayType(POINT)
GEOMETRY = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("srid", T.IntegerType()),
    T.StructField("points", POINTS),
])

WGS84_SRID = 4326
# WGS84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = WGS84_A * (1 - WGS84_F)


# ---------------------------------------------------------------------------
# WKB decoding


def decode_wkb_bytes(blob) -> tuple[str, np.ndarray | None]:
    """Decode one WKB value into (kind, n x 2 array of coordinates).

    Points and line strings are decoded; other geometry types give ``Other`` and
    no coordinates; truncated or malformed bytes give ``Invalid``. EWKB SRID and
    Z/M flags are understood; only x and y are kept.
    """
    try:
        data = bytes(blob)
        order = data[0]
        if order not in (0, 1):
            return "Invalid", None
        end = "<" if order == 1 else ">"
        (code,) = _struct.unpack_from(end + "I", data, 1)
        offset = 5
        has_z = bool(code & 0x80000000)
        has_m = bool(code & 0x40000000)
        if code & 0x20000000:
            offset += 4
        base = code & 0x0FFFFFFF
        if base >= 1000:
            has_z = has_z or base // 1000 in (1, 3)
            has_m = has_m or base // 1000 in (2, 3)
            base %= 1000
        dims = 2 + int(has_z) + int(has_m)
        if base == 1:
            if len(data) < offset + 8 * dims:
                return "Invalid", None
            xy = np.frombuffer(data, dtype=end + "f8", count=dims, offset=offset)[:2]
            return "Point", xy.reshape(1, 2).astype(np.float64)
        if base == 2:
            (n,) = _struct.unpack_from(end + "I", data, offset)
            offset += 4
            if len(data) < offset + 8 * dims * n:
                return "Invalid", None
            arr = np.frombuffer(data, dtype=end + "f8", count=dims * n, offset=offset)
            return "LineString", arr.reshape(n, dims)[:, :2].astype(np.float64)
        return "Other", None
    except (IndexError, TypeError, ValueError, _struct.error):
        return "Invalid", None


def _points_list(xy: np.ndarray | None):
    if xy is None:
        return None
    return [{"x": float(x), "y": float(y)} for x, y in xy]


@F.pandas_udf(GEOMETRY)
def _decode_udf(blobs: pd.Series) -> pd.DataFrame:
    kinds, srids, points = [], [], []
    for blob in blobs:
        if blob is None:
            kinds.append(None)
            srids.append(None)
            points.append(None)
            continue
        kind, xy = decode_wkb_bytes(blob)
        kinds.append(kind)
        srids.append(WGS84_SRID)
        points.append(_points_list(xy))
    return pd.DataFrame({"kind": kinds, "srid": pd.array(srids, dtype="Int32"), "points": points})


def decode_wkb(col: str | Column) -> Column:
    """WKB bytes -> struct<kind, srid, points>; NULL bytes give a NULL struct."""
    return _decode_udf(F.col(col) if isinstance(col, str) else col)


_NUMBER = r"([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)"
_WKT_POINT = rf"[(,]\s*{_NUMBER}\s+{_NUMBER}"


def wkt_envelope(text: str | Column) -> Column:
    """WKT text -> struct<xmin, ymin, xmax, ymax> around its points; NULL fields without points."""
    col = F.col(text) if isinstance(text, str) else text
    x, y = (F.regexp_extract_all(col, F.lit(_WKT_POINT), F.lit(n)).cast("array<double>") for n in (1, 2))
    return F.struct(F.array_min(x).alias("xmin"), F.array_min(y).alias("ymin"),
                    F.array_max(x).alias("xmax"), F.array_max(y).alias("ymax"))


def xs(points: str | Column) -> Column:
    p = F.col(points) if isinstance(points, str) else points
    return F.transform(p, lambda q: q["x"])


def ys(points: str | Column) -> Column:
    p = F.col(points) if isinstance(points, str) else points
    return F.transform(p, lambda q: q["y"])


# ---------------------------------------------------------------------------
# Ellipsoidal length (Vincenty's inverse formula, vectorised over legs)


def vincenty_inverse(lon1, lat1, lon2, lat2, tol: float = 1e-12, max_iter: int = 200) -> np.ndarray:
    """Geodesic distance in metres between arrays of points on the WGS84 ellipsoid."""
    lon1, lat1, lon2, lat2 = (np.asarray(v, dtype=np.float64) for v in (lon1, lat1, lon2, lat2))
    a, b, f = WGS84_A, WGS84_B, WGS84_F
    big_l = np.radians(lon2 - lon1)
    u1 = np.arctan((1 - f) * np.tan(np.radians(lat1)))
    u2 = np.arctan((1 - f) * np.tan(np.radians(lat2)))
    sin_u1, cos_u1 = np.sin(u1), np.cos(u1)
    sin_u2, cos_u2 = np.sin(u2), np.cos(u2)
    lam = big_l.copy()
    same = (lon1 == lon2) & (lat1 == lat2)
    converged = same.copy()
    sin_sigma = cos_sigma = sigma = cos2_alpha = cos_2sm = np.zeros_like(lam)
    for _ in range(max_iter):
        sin_lam, cos_lam = np.sin(lam), np.cos(lam)
        sin_sigma = np.sqrt((cos_u2 * sin_lam) ** 2 + (cos_u1 * sin_u2 - sin_u1 * cos_u2 * cos_lam) ** 2)
        cos_sigma = sin_u1 * sin_u2 + cos_u1 * cos_u2 * cos_lam
        sigma = np.arctan2(sin_sigma, cos_sigma)
        with np.errstate(invalid="ignore", divide="ignore"):
            sin_alpha = np.where(sin_sigma == 0, 0.0, cos_u1 * cos_u2 * sin_lam / sin_sigma)
            cos2_alpha = 1 - sin_alpha ** 2
            cos_2sm = np.where(cos2_alpha == 0, 0.0, cos_sigma - 2 * sin_u1 * sin_u2 / cos2_alpha)
        c = f / 16 * cos2_alpha * (4 + f * (4 - 3 * cos2_alpha))
        lam_prev = lam
        lam = big_l + (1 - c) * f * sin_alpha * (
            sigma + c * sin_sigma * (cos_2sm + c * cos_sigma * (-1 + 2 * cos_2sm ** 2)))
        converged = converged | (np.abs(lam - lam_prev) < tol)
        if converged.all():
            break
    else:
        raise ArithmeticError("geodesic distance did not converge (nearly antipodal points)")
    u_sq = cos2_alpha * (a * a - b * b) / (b * b)
    big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    delta_sigma = big_b * sin_sigma * (cos_2sm + big_b / 4 * (
        cos_sigma * (-1 + 2 * cos_2sm ** 2)
        - big_b / 6 * cos_2sm * (-3 + 4 * sin_sigma ** 2) * (-3 + 4 * cos_2sm ** 2)))
    dist = b * big_a * (sigma - delta_sigma)
    return np.where(same, 0.0, dist)


def line_lengths(x_lists, y_lists) -> np.ndarray:
    """Ellipsoidal length of each line (sum of per-leg geodesics); NULL lines give NaN."""
    n = len(x_lists)
    out = np.full(n, np.nan)
    x1, y1, x2, y2, idx = [], [], [], [], []
    for i, (xv, yv) in enumerate(zip(x_lists, y_lists)):
        if xv is None or yv is None:
            continue
        xv = np.asarray(xv, dtype=np.float64)
        yv = np.asarray(yv, dtype=np.float64)
        out[i] = 0.0
        if len(xv) < 2:
            continue
        idx.append(i)
        x1.append(xv[:-1]); y1.append(yv[:-1]); x2.append(xv[1:]); y2.append(yv[1:])
    if idx:
        legs = vincenty_inverse(np.concatenate(x1), np.concatenate(y1),
                                np.concatenate(x2), np.concatenate(y2))
        counts = np.array([len(a) for a in x1])
        offsets = np.concatenate([[0], np.cumsum(counts)[:-1]])
        out[np.array(idx)] = np.add.reduceat(legs, offsets)
    return out


@F.pandas_udf(T.DoubleType())
def _length_udf(x_lists: pd.Series, y_lists: pd.Series) -> pd.Series:
    values = line_lengths(list(x_lists), list(y_lists))
    return pd.Series(values).where(~np.isnan(values), None)


def geodesic_length(points: str | Column) -> Column:
    """Length in metres of a line on the WGS84 ellipsoid; NULL for NULL points."""
    return _length_udf(xs(points), ys(points))


# ---------------------------------------------------------------------------
# Planar linear referencing (fractions of the line's length in degrees)


def _cumulative(xy: np.ndarray) -> np.ndarray:
    legs = np.hypot(np.diff(xy[:, 0]), np.diff(xy[:, 1]))
    return np.concatenate([[0.0], np.cumsum(legs)])


def interpolate(xy: np.ndarray, cum: np.ndarray, fraction: float) -> tuple[float, float]:
    """The point at ``fraction`` of the planar length, clamped to the line's ends."""
    total = cum[-1]
    if fraction <= 0 or total == 0 or len(xy) == 1:
        return float(xy[0, 0]), float(xy[0, 1])
    if fraction >= 1:
        return float(xy[-1, 0]), float(xy[-1, 1])
    target = fraction * total
    i = int(np.searchsorted(cum, target, side="right")) - 1
    i = min(max(i, 0), len(xy) - 2)
    while i < len(xy) - 2 and cum[i + 1] - cum[i] == 0:
        i += 1
    leg = cum[i + 1] - cum[i]
    t = 0.0 if leg == 0 else (target - cum[i]) / leg
    x = xy[i, 0] + t * (xy[i + 1, 0] - xy[i, 0])
    y = xy[i, 1] + t * (xy[i + 1, 1] - xy[i, 1])
    return float(x), float(y)


def substring(xy: np.ndarray, cum: np.ndarray, start: float, end: float) -> list[dict]:
    """Part of the line between two fractions: both cut points and the vertices strictly between."""
    total = cum[-1]
    sx, sy = interpolate(xy, cum, start)
    ex, ey = interpolate(xy, cum, end)
    out = [{"x": sx, "y": sy}]
    if total > 0:
        lo, hi = start * total, end * total
        inner = np.nonzero((cum > lo) & (cum < hi))[0]
        if start <= 0:
            inner = inner[inner > 0]
        if end >= 1:
            inner = inner[inner < len(xy) - 1]
        out.extend({"x": float(xy[k, 0]), "y": float(xy[k, 1])} for k in inner)
    out.append({"x": ex, "y": ey})
    return out


PIECE = T.StructType([
    T.StructField("piece", T.IntegerType()),
    T.StructField("connector_source", T.StringType()),
    T.StructField("connector_target", T.StringType()),
    T.StructField("points", POINTS),
])
CUT = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("pieces", T.ArrayType(PIECE)),
])


def cut_at_connectors(xy: np.ndarray | None, connectors) -> tuple[str, list[dict]]:
    """Split one line at its connectors.

    The first connector starts the first piece at position 0 whatever its own
    fraction; a connector at the current position is skipped; a connector whose
    fraction lies before the current position (or is missing) rejects the whole
    line. Returns (status, pieces) with status ``ok``, ``no_connectors``,
    ``null_position``, ``backward_position`` or ``bad_geometry``.
    """
    if connectors is None or len(connectors) < 2:
        return "no_connectors", []
    if xy is None or len(xy) < 2:
        return "bad_geometry", []
    ats = [c["at"] for c in connectors]
    if any(a is None for a in ats[1:]):
        return "null_position", []
    cum = _cumulative(xy)
    pieces = []
    target = connectors[0]["connector_id"]
    position = 0.0
    for c in connectors[1:]:
        at = float(c["at"])
        if at == position:
            continue
        if at < position:
            return "backward_position", []
        pieces.append({
            "piece": len(pieces) + 1,
            "connector_source": target,
            "connector_target": c["connector_id"],
            "points": substring(xy, cum, position, at),
        })
        target, position = c["connector_id"], at
    return "ok", pieces


def _xy(xv, yv) -> np.ndarray | None:
    if xv is None or yv is None:
        return None
    return np.column_stack([np.asarray(xv, dtype=np.float64), np.asarray(yv, dtype=np.float64)])


@F.pandas_udf(CUT)
def _cut_udf(x_lists: pd.Series, y_lists: pd.Series, connectors: pd.Series) -> pd.DataFrame:
    statuses, pieces = [], []
    for xv, yv, cs in zip(x_lists, y_lists, connectors):
        status, ps = cut_at_connectors(_xy(xv, yv), None if cs is None else list(cs))
        statuses.append(status)
        pieces.append(ps)
    return pd.DataFrame({"status": statuses, "pieces": pieces})


def cut_line(points: str | Column, connectors: str | Column) -> Column:
    """struct<status, pieces: array<struct<piece, connector_source, connector_target, points>>>."""
    c = F.col(connectors) if isinstance(connectors, str) else connectors
    return _cut_udf(xs(points), ys(points), c)


@F.pandas_udf(POINTS)
def _locate_udf(x_lists: pd.Series, y_lists: pd.Series, fractions: pd.Series) -> pd.Series:
    out = []
    for xv, yv, fs in zip(x_lists, y_lists, fractions):
        xy = _xy(xv, yv)
        if xy is None or len(xy) == 0 or fs is None:
            out.append(None)
            continue
        cum = _cumulative(xy)
        row = []
        for f in fs:
            if f is None or not (0.0 <= f <= 1.0):
                row.append(None)
            else:
                x, y = interpolate(xy, cum, float(f))
                row.append({"x": x, "y": y})
        out.append(row)
    return pd.Series(out)


def locate_along(points: str | Column, fractions: str | Column) -> Column:
    """Points at each fraction of the planar length; NULL where a fraction is NULL or outside [0, 1]."""
    fr = F.col(fractions) if isinstance(fractions, str) else fractions
    return _locate_udf(xs(points), ys(points), fr)
