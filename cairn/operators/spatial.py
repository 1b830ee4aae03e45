"""Spatial table operators: box clipping and exact nearest-vertex snapping."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from cairn.session import checkpoint_root


# Medians are taken of so many places at most; they only decide how even the parts of a plane are.
SAMPLE = 1 << 18
PAIRS_AT_ONCE = 1 << 18


@dataclass(frozen=True)
class Extent:
    """Axis-aligned box in degrees, borders included."""

    xmin: float
    ymin: float
    xmax: float
    ymax: float

    @classmethod
    def from_wkt_line(cls, wkt: str) -> "Extent":
        """The envelope of a WKT ``LINESTRING(x y, x y, ...)``, e.g. a box's diagonal."""
        body = wkt[wkt.index("(") + 1: wkt.rindex(")")]
        coords = [tuple(float(v) for v in p.split()) for p in body.split(",")]
        xs = [c[0] for c in coords]
        ys = [c[1] for c in coords]
        return cls(min(xs), min(ys), max(xs), max(ys))

    def contains_point(self, x: Column, y: Column) -> Column:
        return ((x >= self.xmin) & (x <= self.xmax) & (y >= self.ymin) & (y <= self.ymax))


def curve_position(x: Column, y: Column, extent: Extent, bits: int = 12) -> Column:
    """Where a point lies on a curve that visits a grid over ``extent`` quarter by quarter (Z-order).

    Rows sorted by it are near their neighbours in both directions, so a file or row group covers a
    small box. The grid has 2^bits cells a side; points outside count to its border cells and NULL
    to the first one."""
    def cell(value: Column, low: float, high: float) -> Column:
        scaled = F.floor((value - low) / ((high - low) or 1.0) * (1 << bits))
        return F.coalesce(F.greatest(F.lit(0), F.least(scaled, F.lit((1 << bits) - 1))), F.lit(0)).cast("long")

    def spread(value: Column) -> Column:
        return F.conv(F.conv(value.cast("string"), 10, 2), 4, 10).cast("long")

    return spread(cell(x, extent.xmin, extent.xmax)) + 2 * spread(cell(y, extent.ymin, extent.ymax))


def _float_at_least(v: float) -> float:
    """Least single-precision value that is >= v."""
    f = np.float32(v)
    if float(f) < v:
        f = np.nextafter(f, np.float32(np.inf))
    return float(f)


def _float_at_most(v: float) -> float:
    """Greatest single-precision value that is <= v."""
    f = np.float32(v)
    if float(f) > v:
        f = np.nextafter(f, np.float32(-np.inf))
    return float(f)


def within_extent(df: DataFrame, extent: Extent, bbox: str = "bbox") -> DataFrame:
    """Rows whose single-precision bounding box lies wholly inside ``extent``.

    The double bounds are turned into the equivalent single-precision bounds, so
    the comparison is exact and stays a plain comparison on the stored float
    fields, which Parquet filter pushdown and row-group skipping can use. A NULL
    box fails every comparison and is dropped.
    """
    def lit_float(v: float) -> Column:
        return F.lit(v).cast("float")

    return df.where(
        (F.col(f"{bbox}.xmin") >= lit_float(_float_at_least(extent.xmin)))
        & (F.col(f"{bbox}.xmax") <= lit_float(_float_at_most(extent.xmax)))
        & (F.col(f"{bbox}.ymin") >= lit_float(_float_at_least(extent.ymin)))
        & (F.col(f"{bbox}.ymax") <= lit_float(_float_at_most(extent.ymax)))
    )


def medians(some: pd.DataFrame, depth: int) -> np.ndarray:
    """Where to halve a plane again and again, at medians of ``x`` and ``y`` in turn.

    Parts are numbered like a heap from 1; the result has the cut of each."""
    splits, node = np.zeros(1 << depth), np.ones(len(some), np.int64)
    for level in range(depth):
        values = some["xy"[level % 2]]
        for at, middle in values.groupby(node).median().items():
            splits[at] = middle
        node = 2 * node + (values.to_numpy() > splits[node])
    return splits


def part_of(x: np.ndarray, y: np.ndarray, splits: np.ndarray, empty: np.ndarray | None = None) -> np.ndarray:
    """The last part of the halved plane for each point, never one that is ``empty``."""
    node = np.ones(len(x), np.int64)
    for level in range(len(splits).bit_length() - 1):
        node = 2 * node + ((x, y)[level % 2] > splits[node])
        if empty is not None:
            node ^= empty[node]
    return node


def _from_box(x: np.ndarray, y: np.ndarray, box: np.ndarray) -> np.ndarray:
    """Distance from points to their boxes (west, south, east, north); 0 inside."""
    dx, dy = (np.maximum(np.maximum(box[:, k] - v, v - box[:, k + 2]), 0) for k, v in enumerate((x, y)))
    return np.sqrt(dx ** 2 + dy ** 2)


def _parts_within(x: np.ndarray, y: np.ndarray, reach: np.ndarray, boxes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a point's row and a last part whose box begins within the point's reach."""
    row, node = np.arange(len(x)), np.ones(len(x), np.int64)
    while len(node) and 2 * node[0] < len(boxes):
        row, node = np.concatenate([row, row]), np.concatenate([2 * node, 2 * node + 1])
        near = _from_box(x[row], y[row], boxes[node]) <= reach[row]
        row, node = row[near], node[near]
    return row, node


def _nearest(points: pa.Table, vertices: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Distance and id of the nearest vertex of each point; of equally near ones the lowest id."""
    vertices = vertices.sort_by("_vid")
    px, py, ids, vx, vy = (t[c].to_numpy() for t, c in (
        (points, "_px"), (points, "_py"), (vertices, "_vid"), (vertices, "_vx"), (vertices, "_vy")))
    distance, nearest = np.empty(len(px)), np.empty(len(px), np.int64)
    size = max(1, PAIRS_AT_ONCE // max(1, len(ids)))
    for low in range(0, len(px), size):
        some = slice(low, low + size)
        apart = np.sqrt((vx - px[some, None]) ** 2 + (vy - py[some, None]) ** 2)
        at = apart.argmin(axis=1)
        distance[some], nearest[some] = apart[np.arange(len(at)), at], ids[at]
    return distance, nearest


def snap_to_nearest(points: DataFrame, vertices: DataFrame, key: str | list[str],
                    x: str = "x", y: str = "y", vertex_id: str = "vertex_id",
                    vx: str = "x", vy: str = "y", cell: float = 1e-5, part_vertices: int = 512) -> DataFrame:
    """Nearest vertex for every point by planar distance, ties to the lowest vertex id.

    The vertices are halved by location into parts of about ``part_vertices``, but not much smaller
    than ``cell``. Each point first meets the vertices of its own part. Only where another part
    begins nearer than the nearest of them, which is rare, does it meet that part's vertices too. So
    however dense the vertices are, a point moves once or twice and is compared with few of them.

    ``points`` must have unique keys. Returns key columns, ``vertex_id`` and
    ``distance`` (NULL for points with a NULL coordinate or without vertices).
    """
    keys = [key] if isinstance(key, str) else list(key)
    pts = points.select(*keys, F.col(x).cast("double").alias("_px"), F.col(y).cast("double").alias("_py"))
    verts = vertices.select(F.col(vertex_id).alias("_vid"), F.col(vx).alias("_vx"), F.col(vy).alias("_vy")) \
        .where("_vx is not null and _vy is not null")
    n, width, height = verts.agg(F.count("*"), F.max("_vx") - F.min("_vx"), F.max("_vy") - F.min("_vy")).first()
    if not n:
        return pts.select(*keys, F.lit(None).cast("long").alias(vertex_id),
                          F.lit(None).cast("double").alias("distance"))
    depth = max(0, min(math.ceil(math.log2(n / part_vertices)),
                       2 * math.ceil(math.log2(max(width, height, cell) / cell))))
    splits = medians(verts.orderBy(F.xxhash64("_vid")).limit(SAMPLE).select(
        F.col("_vx").alias("x"), F.col("_vy").alias("y")).toPandas(), depth)

    def placed(rows: DataFrame, x: str, y: str, empty: np.ndarray | None = None) -> DataFrame:
        def place(batches):
            for batch in batches:
                part = part_of(batch[x].to_numpy(), batch[y].to_numpy(), splits, empty)
                yield batch.append_column("_part", pa.array(part))

        fields = [*rows.schema.fields, StructField("_part", LongType())]
        return rows.mapInArrow(place, StructType(fields))

    vertex_parts = placed(verts, "_vx", "_vy")
    boxes = np.full((2 << depth, 4), np.inf)
    boxes[:, 2:] = -np.inf
    for part, *box in vertex_parts.groupBy("_part").agg(
            F.min("_vx"), F.min("_vy"), F.max("_vx"), F.max("_vy")).collect():
        boxes[part] = box
    for node in range((1 << depth) - 1, 0, -1):
        low, high = boxes[2 * node], boxes[2 * node + 1]
        boxes[node] = [*np.minimum(low[:2], high[:2]), *np.maximum(low[2:], high[2:])]

    names = pts.columns
    schema = StructType([*pts.schema.fields, StructField("_part", LongType()), StructField("_d", DoubleType()),
                         StructField("_v", LongType())])

    def meet(part: tuple, points: pa.Table, vertices: pa.Table) -> pa.Table:
        """The nearest vertices in this part, and each point again for every other part it has to meet."""
        distance, nearest = _nearest(points, vertices)
        row, other = _parts_within(points["_px"].to_numpy(), points["_py"].to_numpy(), distance, boxes)
        row, other = row[other != part[0].as_py()], other[other != part[0].as_py()]
        rows = np.concatenate([np.arange(len(distance)), row])
        out = points.select(names).take(pa.array(rows))
        for name, values in (("_part", np.concatenate([np.full(len(distance), -1), other])),
                             ("_d", distance[rows]), ("_v", nearest[rows])):
            out = out.append_column(name, pa.array(values))
        return out

    def met(points: DataFrame) -> DataFrame:
        return points.groupBy("_part").cogroup(vertex_parts.groupBy("_part")).applyInArrow(meet, schema)

    checkpoint_root(points.sparkSession)
    located = F.col("_px").isNotNull() & F.col("_py").isNotNull()
    first = met(placed(pts.where(located), "_px", "_py", boxes[:, 0] == np.inf)) \
        .unionByName(pts.where(~located), allowMissingColumns=True).checkpoint()
    again = met(first.where("_part >= 0").select(*names, "_part"))
    return first.unionByName(again).groupBy(*keys).agg(F.min(F.when(located, F.struct("_d", "_v"))).alias("_best")) \
        .select(*keys, F.col("_best._v").alias(vertex_id), F.col("_best._d").alias("distance"))
