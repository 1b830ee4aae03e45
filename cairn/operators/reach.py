"""What many origins reach within a budget, searched neighbourhood by neighbourhood.

The network is cut into neighbourhoods by location. Each one takes in the origins whose ways lead into
it, searches for several of them at once until nothing gets better, and hands on only what leaves it.
So there are as many rounds as neighbourhoods in a row on a way, however many edges it has.

Between rounds, a neighbourhood's costs for some origins are one block: a matrix with a row per vertex.
What leaves it is a fresh block with one origin, vertex and cost after the other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.operators.separators import leaves
from cairn.session import fresh_dir
from cairn.sources import storage

PART_VERTICES, ORIGINS_AT_ONCE = 16384, 64
GROUP = ["home", "share", "part"]
BLOCK = "home long, share long, part long, origins array<long>, vertices array<long>, costs binary, fresh boolean"


def _spread(budget: float):
    def spread(key: tuple, blocks: pd.DataFrame, ways: pd.DataFrame) -> pd.DataFrame:
        """The best costs of one neighbourhood for some origins, and fresh ones for vertices around it."""
        if not len(ways):
            return blocks
        members, src, dst, there, cost = (np.asarray(ways[c][0]) for c in ("members", "src", "dst", "there", "cost"))
        order = np.argsort(dst, kind="stable")
        src, dst, there, cost = src[order], dst[order], there[order], cost[order]
        ids, origins = np.union1d(members, dst).astype(np.int64), np.unique(np.concatenate(list(blocks["origins"])))
        src, dst = np.searchsorted(ids, src), np.searchsorted(ids, dst)
        part = np.full(len(ids), key[2])
        part[dst] = there
        best, moved = np.full((len(ids), len(origins)), np.inf), np.zeros(len(ids), bool)
        for block in blocks.sort_values("fresh").itertuples():
            row, column = np.searchsorted(ids, block.vertices), np.searchsorted(origins, block.origins)
            value = np.frombuffer(block.costs)
            if block.fresh:
                moved[row[value < best[row, column]]] = True
                np.minimum.at(best, (row, column), value)
            else:
                best[np.ix_(row, column)] = value.reshape(len(row), -1)
        while len(use := np.flatnonzero(moved[src])):
            to = dst[use]
            first = np.flatnonzero(np.append(True, to[1:] != to[:-1]))
            offer, to = np.minimum.reduceat(best[src[use]] + cost[use, None], first), to[first]
            better = (offer < best[to]) & (offer <= budget)
            best[to] = np.where(better, offer, best[to])
            moved[:] = False
            moved[to] = better.any(axis=1)
        found = best < np.inf
        inside = np.flatnonzero(found.any(axis=1) & (part == key[2]))
        out = [(*key, origins, ids[inside], best[inside].tobytes(), False)]
        for other in np.unique(part[found.any(axis=1) & (part != key[2])]):
            row, column = np.nonzero(found & (part == other)[:, None])
            out.append((*key[:2], other, origins[column], ids[row], best[row, column].tobytes(), True))
        return pd.DataFrame(out, columns=blocks.columns)
    return spread


def _unfolded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each cost of the blocks."""
    for batch in batches:
        for origins, vertices, costs in zip(batch["origins"], batch["vertices"], batch["costs"]):
            origins, vertices = (x.values.to_numpy() for x in (origins, vertices))
            best = np.frombuffer(costs.as_buffer()).reshape(len(vertices), -1)
            row, column = np.nonzero(best < np.inf)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (origins[column], vertices[row], best[row, column])], ["origin", "vertex", "cost"])


def within_reach(vertices: DataFrame, arcs: DataFrame, origins: DataFrame, budget: float,
                 part_vertices: int = PART_VERTICES) -> DataFrame:
    """``origin, vertex, cost`` for every vertex whose least cost from an origin is at most ``budget``.

    ``vertices`` has ``vertex_id, x, y``, ``arcs`` has ``src, dst, cost`` with no negative cost, and
    ``origins`` has vertices as ``origin``; each of them reaches itself at 0."""
    spark = vertices.sparkSession
    folder = fresh_dir(spark, "reach")
    depth = max(0, math.ceil(math.log2(max(1, vertices.count()) / part_vertices)))
    place = storage.write(leaves(vertices, depth), f"{folder}/places")
    inner = place.groupBy(F.col("leaf").alias("part")).agg(F.collect_list("vertex_id").alias("members"))
    leading = arcs.join(place.toDF("src", "part"), "src").join(place.toDF("dst", "there"), "dst").groupBy("part").agg(
        *(F.collect_list(c).alias(c) for c in ("src", "dst", "there", "cost")))
    ways = storage.write(inner.join(leading, "part", "left").select("part", "members", *(
        F.coalesce(c, F.array().cast(kind)).alias(c) for c, kind in leading.dtypes[1:])), f"{folder}/ways")
    starts = origins.select("origin").distinct().join(place.toDF("origin", "home"), "origin")
    crowds = starts.groupBy("home").agg(F.ceil(F.count("*") / ORIGINS_AT_ONCE).alias("shares"))

    def first_blocks(key: tuple, some: pd.DataFrame) -> pd.DataFrame:
        at = some["origin"].to_numpy()
        return pd.DataFrame({"home": [key[0]], "share": [key[1]], "part": [key[0]], "origins": [at], "vertices": [at],
                             "costs": [np.zeros(len(at)).tobytes()], "fresh": [True]})

    blocks = storage.write(
        starts.join(crowds, "home").withColumn("share", F.pmod(F.xxhash64("origin"), "shares"))
        .groupBy("home", "share").applyInPandas(first_blocks, BLOCK), f"{folder}/round=0")
    # Packed blocks are small but take long to search, so they are dealt to more tasks than their size asks for.
    turn, n = 0, 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    while not (fresh := blocks.where("fresh").select(GROUP).distinct()).isEmpty():
        met = fresh.toDF("from", "some", "part").join(ways, "part").repartition(n, "from", "some", "part")
        turn += 1
        spread = blocks.repartition(n, *GROUP).groupBy(GROUP).cogroup(met.groupBy("from", "some", "part")) \
            .applyInPandas(_spread(float(budget)), BLOCK)
        blocks = storage.write(spread, f"{folder}/round={turn}")
        storage.remove(spark, f"{folder}/round={turn - 1}")
    return blocks.select("origins", "vertices", "costs").mapInArrow(_unfolded, "origin long, vertex long, cost double")
