"""Strongly connected components of large networks, joined from neighbourhood to neighbourhood.

Vertices that reach each other within one neighbourhood are one component of the whole network too, so
they become one vertex. Four neighbourhoods then make a wider one, and so on. What nothing leads to or
from is a component of its own and leaves. The few vertices left at the end are searched by colouring.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.operators.graph import strongly_connected
from cairn.operators.separators import leaves
from cairn.session import checkpoint_root

PART_VERTICES, WIDEST, TRIMS = 2048, 2, 3


def _components(arcs: pd.DataFrame) -> pd.DataFrame:
    """``v, c``: the least vertex of each vertex's component, by Tarjan's search without recursion."""
    after: dict[int, list[int]] = {}
    for u, w in zip(arcs["u"].tolist(), arcs["w"].tolist()):
        after.setdefault(u, []).append(w)
        after.setdefault(w, [])
    index, low, found, path = {}, {}, {}, []
    for root in after:
        if root in index:
            continue
        index[root] = low[root] = len(index)
        path.append(root)
        work = [(root, iter(after[root]))]
        while work:
            v, rest = work[-1]
            for w in rest:
                if w not in index:
                    index[w] = low[w] = len(index)
                    path.append(w)
                    work.append((w, iter(after[w])))
                    break
                if w not in found:
                    low[v] = min(low[v], index[w])
            else:
                work.pop()
                if work:
                    low[work[-1][0]] = min(low[work[-1][0]], low[v])
                if low[v] == index[v]:
                    members = [path.pop()]
                    while members[-1] != v:
                        members.append(path.pop())
                    found.update(dict.fromkeys(members, min(members)))
    return pd.DataFrame({"v": list(found), "c": list(found.values())}, dtype="int64")


def components_by_place(vertices: DataFrame, arcs: DataFrame, part_vertices: int = PART_VERTICES) -> DataFrame:
    """``vertex_id, component`` for ``vertices (vertex_id, x, y)``; a component is named by its least vertex."""
    checkpoint_root(vertices.sparkSession)
    depth = max(0, math.ceil(math.log2(max(1, vertices.count()) / part_vertices)))
    member = leaves(vertices, depth).select("vertex_id", F.col("vertex_id").alias("component"), "leaf").checkpoint()
    links = arcs.select(F.col("src").alias("u"), F.col("dst").alias("w")).where("u <> w").distinct().checkpoint()
    for level in range(depth, min(depth, WIDEST) - 1, -2):
        part = member.where("vertex_id = component").select("component", F.shiftright("leaf", depth - level).alias("part"))
        inner = links.join(part.toDF("u", "part"), "u").join(part.toDF("w", "other"), "w").where("part = other")
        merged = inner.groupBy("part").applyInPandas(_components, "v long, c long").where("v <> c").checkpoint()
        member = member.join(merged.withColumnRenamed("v", "component"), "component", "left").select(
            "vertex_id", F.coalesce("c", "component").alias("component"), "leaf").checkpoint()
        for end in ("u", "w"):
            links = links.join(merged.withColumnRenamed("v", end), end, "left").withColumn(
                end, F.coalesce("c", end)).select("u", "w")
        links = links.where("u <> w").distinct().checkpoint()
        for _ in range(TRIMS):
            links = links.join(links.select(F.col("w").alias("u")).distinct(), "u", "left_semi") \
                .join(links.select(F.col("u").alias("w")).distinct(), "w", "left_semi").checkpoint()
    left = links.select(F.explode(F.array("u", "w")).alias("vertex_id")).distinct()
    if left.isEmpty():
        return member.select("vertex_id", "component")
    last = strongly_connected(left, links.select(F.col("u").alias("src"), F.col("w").alias("dst")))
    return member.join(last.toDF("component", "whole"), "component", "left").select(
        "vertex_id", F.coalesce("whole", "component").alias("component"))
