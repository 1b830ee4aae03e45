"""Least-cost routes for whole tables of requests, by a tree of separators.

The network is halved by location again and again. The vertices beside a cut separate the two
halves and belong to that *node* of the tree; what is left belongs to its leaves. From the leaves
up, each node replaces its own vertices by the best ways between the vertices around it, which only
its ancestors own. So a task never holds more than one node with its surroundings.

A best route climbs from its origin to a highest node and down to its target. Requests are compared
in groups by the regions of their two ends. Their routes are then unfolded from the top down: each
node says through which of its own vertices a way leads.

The ways between the vertices of a node are an array ``(from, to, value)``. All values add up along a
route: seconds, metres, a mark and the number of places where another way is as good. The mark has
the number of edges before the point and a fingerprint of them behind it.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.spatial import SAMPLE, medians, part_of
from cairn.session import fresh_dir
from cairn.sources import storage

LEAF_VERTICES, REGION_VERTICES = 64, 8192
REL_TOL, ROUNDING, SAME_MARK = 1e-9, 1e-13, 1e-11
COST, LENGTH, MARK, TIES = range(4)
CANDIDATES_AT_ONCE = 1 << 21

PART = "node long, src long, dst long, edge long, cost double, length double, mark double, child long, " \
       "ids array<long>, ways binary"
NODE = "node long, own int, ids array<long>, up binary, down binary, ways binary, own_ways binary"
LEG = "request_id long, seq int, agg_cost double, node long, src long, dst long, edge long, cost double"


def leaves(vertices: DataFrame, depth: int) -> DataFrame:
    """``vertex_id, leaf``: halves at medians of x and y in turn, numbered like a heap from 1.

    The medians come from a sample of at most ``SAMPLE`` vertices. They only decide how even the
    leaves are. Vertices without a location may lie anywhere, and those at one place are spread."""
    spread = F.pmod(F.xxhash64("vertex_id"), F.lit(1000)) * 1e-12
    placed = vertices.select("vertex_id", *((F.coalesce(c, F.lit(0.0)) + spread).alias(c) for c in "xy"))
    some = placed.orderBy(F.xxhash64("vertex_id", F.lit(1))).limit(SAMPLE).toPandas()
    splits = medians(some, depth)

    def place(parts):
        for part in parts:
            leaf = part_of(part["x"].to_numpy(), part["y"].to_numpy(), splits)
            yield pd.DataFrame({"vertex_id": part["vertex_id"], "leaf": leaf})

    return placed.mapInPandas(place, "vertex_id long, leaf long")


def _positions(ids: np.ndarray, wanted) -> np.ndarray:
    order = np.argsort(ids)
    return order[np.searchsorted(ids, wanted, sorter=order)]


def _improve(ways: np.ndarray, cost: np.ndarray, values: Callable[[tuple], np.ndarray]) -> tuple:
    """Take over ways of less ``cost``, and count other ways that are as good; returns the places taken."""
    old = ways[..., COST]
    with np.errstate(invalid="ignore"):
        near, better = (np.abs(cost - old) <= REL_TOL * old) & (old < np.inf), cost < old * (1 - ROUNDING)
    at = np.nonzero(near | better)
    new, kept, taken = values(at), ways[at], better[at]
    rival = near[at] & (np.abs(new[:, MARK] - kept[:, MARK]) > SAME_MARK)
    kept[taken] = new[taken]
    kept[:, TIES] += rival
    ways[at] = kept
    return at[0][taken], at[1][taken]


def _ways(parts: pd.DataFrame) -> tuple:
    """All best ways among the vertices of a node and around it that pass only what lies below them.

    Returns the vertices, own ones first, the number of own ones, the ways, and for each way the own
    vertex it passes (or -1) and else its edge or the child node that knows it."""
    inner = parts["ids"].notna()
    plain, inner = parts[~inner], parts[inner].sort_values("child")
    own = np.unique(plain["src"][plain["edge"].isna()].to_numpy(np.int64))
    around = [plain["src"].to_numpy(np.int64), plain["dst"].to_numpy(np.int64), *map(np.asarray, inner["ids"])]
    ids = np.concatenate([own, np.setdiff1d(np.concatenate(around), own)]).astype(np.int64)
    n = len(ids)
    ways = np.zeros((n, n, 4))
    ways[..., COST] = np.inf
    ways[range(n), range(n)] = 0
    via, edge, child = (np.full((n, n), -1, np.int64) for _ in range(3))
    arcs = plain[plain["edge"].notna()]
    i, j = _positions(ids, arcs["src"]), _positions(ids, arcs["dst"])
    ways[i, j, :TIES] = arcs[["cost", "length", "mark"]]
    edge[i, j] = arcs["edge"].to_numpy(np.int64)
    for number, members, packed in zip(inner["child"], inner["ids"], inner["ways"]):
        if len(members):
            new, at = np.frombuffer(packed).reshape(len(members), -1, 4), _positions(ids, members)
            part = ways[np.ix_(at, at)]
            i, j = _improve(part, new[..., COST], lambda k: new[k])
            ways[np.ix_(at, at)] = part
            child[at[i], at[j]] = number
    for k in range(len(own)):
        i, j = _improve(ways, ways[:, k, COST, None] + ways[k, :, COST], lambda at: ways[at[0], k] + ways[k, at[1]])
        via[i, j] = k
    return ids, len(own), ways, via, edge, child


def _node(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
    ids, own, ways, *_ = _ways(parts)
    pair = [COST, MARK]
    return pd.DataFrame({"node": [key[0]], "own": [own], "ids": [ids], "up": [ways[:own][..., pair].tobytes()],
                         "down": [ways[:, :own][..., pair].swapaxes(0, 1).tobytes()],
                         "ways": [ways[own:, own:].tobytes()],
                         "own_ways": [ways[:own].tobytes() + ways[own:, :own].tobytes()]})


class SeparatorTree:
    """The tree of a network, written below ``folder``; a stopped build goes on from its last complete level.

    ``vertices`` has ``vertex_id, x, y`` and ``arcs`` has ``src, dst, edge, cost, length`` with one arc
    for each pair of ends."""

    def __init__(self, vertices: DataFrame, arcs: DataFrame, folder: str | None = None,
                 leaf_vertices: int = LEAF_VERTICES, region_vertices: int = REGION_VERTICES):
        self.spark = vertices.sparkSession
        self.folder = folder or fresh_dir(self.spark, "separators")
        n = max(1, vertices.count())
        self.depth = max(0, math.ceil(math.log2(n / leaf_vertices)))
        self.region_depth = min(self.depth, max(0, math.ceil(math.log2(n / region_vertices))))
        self.vertices = self._written("vertices", lambda: self._owners(vertices, arcs))
        self.parts = self._written("parts", lambda: self._parts(arcs))
        for level in range(self.depth, -1, -1):
            self._written(f"nodes={level}", lambda: self._inputs(level).groupBy("node").applyInPandas(_node, NODE))

    def _written(self, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        path = f"{self.folder}/{name}"
        if not storage.is_complete(self.spark, path):
            storage.write(make(), path)
        return self.spark.read.parquet(path)

    def _owners(self, vertices: DataFrame, arcs: DataFrame) -> DataFrame:
        """``vertex_id, leaf, node``: a vertex belongs to the widest cut that an arc crosses from its lower side."""
        placed = self._written("leaves", lambda: leaves(vertices, self.depth))
        ends = arcs.select("src", "dst").join(placed.toDF("src", "a"), "src").join(placed.toDF("dst", "b"), "dst")
        span = F.length(F.bin(F.col("a").bitwiseXOR(F.col("b"))))
        cut = ends.where("a <> b").select(F.when(F.col("a") < F.col("b"), F.col("src")).otherwise(F.col("dst"))
                                          .alias("vertex_id"), span.alias("span")).groupBy("vertex_id").agg(
            F.max("span").alias("span"))
        return placed.join(cut, "vertex_id", "left").selectExpr(
            "vertex_id", "leaf", "shiftright(leaf, coalesce(span, 0)) AS node")

    def _parts(self, arcs: DataFrame) -> DataFrame:
        """The vertices and arcs of each node; an arc belongs to the lower one of its ends."""
        owner = self.vertices.select("vertex_id", "node")
        mark = 1 + (0.1 + 0.9 * F.pmod(F.xxhash64("edge"), F.lit(1 << 30)) / (1 << 30)) / (1 << 20)
        rows = arcs.join(owner.toDF("src", "a"), "src").join(owner.toDF("dst", "b"), "dst").select(
            F.greatest("a", "b").alias("node"), "src", "dst", "edge", "cost", "length", mark.alias("mark"))
        alone = owner.select("node", F.col("vertex_id").alias("src"), F.col("vertex_id").alias("dst"))
        return rows.unionByName(alone, allowMissingColumns=True).withColumn("level", F.length(F.bin("node")) - 1)

    def _inputs(self, level: int) -> DataFrame:
        """What the nodes of one level are made from: their own parts and the ways that their children know."""
        own = self.parts.where(F.col("level") == level).drop("level")
        names = [c.split()[0] for c in PART.split(", ")]
        empty = self.spark.createDataFrame([], PART)
        rows = empty.unionByName(own, allowMissingColumns=True)
        if level < self.depth:
            below = self.spark.read.parquet(f"{self.folder}/nodes={level + 1}")
            rows = rows.unionByName(below.select(
                F.shiftright("node", 1).alias("node"), F.col("node").alias("child"),
                F.expr("slice(ids, own + 1, size(ids))").alias("ids"), "ways"), allowMissingColumns=True)
        return rows.select(names)

    def best(self, requests: DataFrame, folder: str | None = None) -> tuple[DataFrame, DataFrame]:
        """The best route of each of ``requests (request_id, origin, target)`` that has one.

        Returns their ``cost, length, hops`` and ``tied``, which tells that another route is as good,
        and their legs: ways between vertices of the tree's nodes, for :meth:`steps`."""
        folder, up = folder or fresh_dir(self.spark, "tree-routes"), self.depth - self.region_depth
        region = self.vertices.select("vertex_id", F.shiftright("leaf", up).alias("region"))
        grouped = requests.join(region.toDF("origin", "a"), "origin").join(region.toDF("target", "b"), "target") \
            .select("request_id", "origin", "target", F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
        tree = self.spark.read.parquet(*[f"{self.folder}/nodes={k}" for k in range(self.depth + 1)])
        levels = tree.drop("ways", "own_ways")
        over = F.lit(self.region_depth + 1) - F.length(F.bin("node"))
        reach = F.when(over <= 0, F.array(F.expr(f"shiftright(node, length(bin(node)) - {self.region_depth + 1})"))) \
            .otherwise(F.expr(f"sequence(shiftleft(node, {self.region_depth + 1} - length(bin(node))), "
                              f"shiftleft(node + 1, {self.region_depth + 1} - length(bin(node))) - 1)"))
        pairs = grouped.select("low", "high").distinct().withColumn(
            "region", F.explode(F.array_distinct(F.array("low", "high"))))
        nodes = levels.select("node", F.explode(reach).alias("region")).join(F.broadcast(pairs), "region") \
            .selectExpr("node", "low AS first", "high AS second").distinct().join(levels, "node")
        path = f"{folder}/legs"
        if not storage.is_complete(self.spark, path):
            # Pairs of regions differ in size, so they are dealt to more tasks than there are cores.
            n = 4 * int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            storage.write(grouped.repartition(n, "low", "high").groupBy("low", "high").cogroup(
                nodes.repartition(n, "first", "second").groupBy("first", "second")).applyInPandas(
                _legs, LEG + ", tied boolean"), path)
        legs = self.spark.read.parquet(path)
        measured = self._by_node(legs.drop("tied"), tree.select("node", "own", "ids", "own_ways"), _measured, "request_id long, cost double, length double, "
                                 "hops long, ties double")
        totals = measured.groupBy("request_id").agg(
            F.sum("cost").alias("cost"), F.sum("length").alias("length"), F.sum("hops").cast("int").alias("hops"),
            (F.sum("ties") > 0).alias("unsure"))
        rivals = legs.groupBy("request_id").agg(F.max("tied").alias("rival"))
        return requests.join(totals, "request_id").join(rivals, "request_id").select(
            "request_id", "origin", "target", "cost", "length", "hops", (F.col("unsure") | F.col("rival")).alias("tied")
        ), legs.drop("tied")

    def _by_node(self, legs: DataFrame, nodes: DataFrame, work: Callable, schema: str) -> DataFrame:
        """Give each node its legs. Nodes near the top have many, so these go to several tasks each."""
        shares = F.greatest(F.lit(1), F.expr("shiftright(32, length(bin(node)) - 1)"))
        dealt = legs.withColumn("share", F.pmod(F.xxhash64("request_id"), shares).cast("int"))
        parts = nodes.withColumn("part", F.explode(F.sequence(F.lit(0), shares - 1))).withColumnRenamed("node", "at")
        return dealt.groupBy("node", "share").cogroup(parts.groupBy("at", "part")).applyInPandas(work, schema)

    def steps(self, legs: DataFrame, folder: str | None = None) -> DataFrame:
        """``request_id, seq, node, edge, cost, agg_cost`` for every edge of the routes made of ``legs``."""
        folder = folder or fresh_dir(self.spark, "tree-steps")
        rest = legs
        for level in range(self.depth + 1):
            path = f"{folder}/level={level}"
            if not storage.is_complete(self.spark, path):
                here = F.length(F.bin("node")) - 1 == level
                storage.write(self._by_node(rest.where(here), self._inputs(level), _unfolded, LEG), path)
            rest = rest.unionByName(self.spark.read.parquet(path).where("edge is null"))
        return written_steps(self.spark, folder)


def written_steps(spark: SparkSession, folder: str) -> DataFrame:
    """The steps that :meth:`SeparatorTree.steps` wrote to a folder."""
    levels = [f"{folder}/{name}" for name in storage.complete_parts(spark, folder, "level=")]
    return spark.read.schema(LEG).parquet(*levels).where("edge is not null").select(
        "request_id", "seq", F.col("src").alias("node"), "edge", "cost", "agg_cost")


def _closest(near: np.ndarray, far: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best sums of ``near (vertex, between)`` and ``far (between, hub)``: their values, what lies between
    and whether another is as good."""
    n, hubs = len(near), far.shape[1]
    best, between, tied = np.empty((n, hubs, 2)), np.zeros((n, hubs), np.int64), np.zeros((n, hubs), bool)
    size = max(1, CANDIDATES_AT_ONCE // max(1, far.shape[0] * hubs))
    for low in range(0, n, size):
        part = near[low:low + size]
        sums = part[:, :, 0, None] + far[None, :, :, 0]
        at = sums.argmin(axis=1)
        least = np.take_along_axis(sums, at[:, None], 1)[:, 0]
        best[low:low + size, :, 0] = least
        best[low:low + size, :, 1] = part[np.arange(len(part))[:, None], at, 1] + far[at, np.arange(hubs), 1]
        between[low:low + size] = at
        i, h = np.nonzero(((sums <= least[:, None] * (1 + REL_TOL)).sum(axis=1) > 1) & (least < np.inf))
        marks = part[i, :, 1] + far[:, h, 1].T
        other = np.abs(marks - best[low + i, h, 1][:, None]) > SAME_MARK
        tied[low + i, h] = (other & (sums[i, :, h] <= least[i, h][:, None] * (1 + REL_TOL))).any(axis=1)
    return best, between, tied


def _shared(number: np.ndarray, depth: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Places in ``number`` of the nodes that lie above (or at) both ends of some request; ``a`` and ``b`` are the
    places of the ends' own nodes."""
    both = []
    for level in range(depth.max() + 1):
        deep = (depth[a] >= level) & (depth[b] >= level)
        over, too = (number[e[deep]] >> (depth[e[deep]] - level) for e in (a, b))
        both.append(over[over == too])
    return np.nonzero(np.isin(number, np.concatenate(both)))[0]


def _legs(key: tuple, requests: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
    """The best route of each request between two regions, as ways from node to node.

    For each node above both ends, labels tell how far each vertex below is from the node's own ones."""
    nodes = nodes.sort_values("node")
    number, own = nodes["node"].to_numpy(), nodes["own"].to_numpy()
    start = np.concatenate([[0], np.cumsum(own)])
    ids = np.concatenate([np.asarray(i)[:k] for i, k in zip(nodes["ids"], own)]).astype(np.int64)
    owner = np.repeat(np.arange(len(number)), own)
    depth = np.frompyfunc(lambda k: int(k).bit_length() - 1, 1, 1)(number).astype(int)
    order = np.argsort(ids)
    outer = []
    for members, k in zip(nodes["ids"], own):
        found = np.minimum(np.searchsorted(ids, np.asarray(members)[k:], sorter=order), len(ids) - 1)
        outer.append(order[found])
    ends = [_positions(ids, requests[c]) for c in ("origin", "target")]
    shared = _shared(number, depth, *(owner[e] for e in ends))
    # Labels are made only for the origins (or targets), the hubs and what lies between them.
    passed = []
    for end in ends:
        some = np.isin(owner, shared)
        some[end] = True
        for c in range(len(number) - 1, -1, -1):
            if some[start[c]:start[c + 1]].any():
                some[outer[c]] = True
        passed.append(some)
    needed = passed[0] | passed[1]
    place = np.cumsum(needed) - 1
    tables = []
    for c, (k, up, down) in enumerate(zip(own, nodes["up"], nodes["down"])):
        rows = needed[start[c]:start[c + 1]]
        tables.append((place[outer[c]], *(np.frombuffer(x).reshape(k, -1, 2)[rows] for x in (up, down)))
                      if rows.any() else None)
    ends = [place[e] for e in ends]
    ids, owner, passed = ids[needed], owner[needed], [some[needed] for some in passed]
    home, start = number[owner], np.searchsorted(owner, np.arange(len(number) + 1))
    best = np.full(len(requests), np.inf)
    mark, tied = np.zeros(len(requests)), np.zeros(len(requests), bool)
    top, hub, ways = np.full(len(requests), -1), np.zeros(len(requests), np.int64), {}
    for b in shared:
        under = (depth >= depth[b]) & (number >> np.maximum(depth - depth[b], 0) == number[b])
        below, inside = [c for c in np.nonzero(under)[0] if tables[c]], under[owner]
        mine = np.nonzero(inside[ends[0]] & inside[ends[1]])[0]
        if not own[b]:
            continue
        sides = []
        for side in (1, 2):
            labels = np.full((len(ids), own[b], 2), np.inf)
            nexts, doubt = np.full((len(ids), own[b]), -1, np.int64), np.zeros((len(ids), own[b]), bool)
            for c in below:
                some = np.nonzero(passed[side - 1][start[c]:start[c + 1]])[0]
                rows, table = start[c] + some, tables[c][side][some]
                if c == b:
                    labels[rows] = table[:, :own[b]]
                    continue
                around = tables[c][0]
                use = inside[around]
                if len(rows) and use.any():
                    labels[rows], at, new = _closest(table[:, own[c]:][:, use], labels[around[use]])
                    nexts[rows] = around[use][at]
                    doubt[rows] = new | doubt[nexts[rows], np.arange(own[b])]
            sides.append((labels, nexts, doubt))
        (out, _, unsure), (back, _, unsure_too) = sides
        for low in range(0, len(mine), max(1, CANDIDATES_AT_ONCE // own[b])):
            some = mine[low:low + max(1, CANDIDATES_AT_ONCE // own[b])]
            s, t = ends[0][some], ends[1][some]
            sums = out[s, :, 0] + back[t, :, 0]
            at, rows = sums.argmin(axis=1), np.arange(len(some))
            least = sums[rows, at]
            marks = out[s, at, 1] + back[t, at, 1]
            close = (sums <= least[:, None] * (1 + REL_TOL)) & (least < np.inf)[:, None]
            i, j = np.nonzero(close)
            rival = np.zeros(len(some), bool)
            np.logical_or.at(rival, i, np.abs(out[s[i], j, 1] + back[t[i], j, 1] - marks[i]) > SAME_MARK)
            rival |= unsure[s, at] | unsure_too[t, at]
            with np.errstate(invalid="ignore"):
                near = (np.abs(least - best[some]) <= REL_TOL * least) & (least < np.inf)
                better = least < best[some] * (1 - ROUNDING)
            differ = near & (np.abs(marks - mark[some]) > SAME_MARK)
            tied[some] = np.where(better, rival | differ, tied[some] | differ | near & rival)
            new = some[better]
            best[new], mark[new], top[new], hub[new] = least[better], marks[better], b, at[better]
        ways[b] = [(labels, nexts) for labels, nexts, _ in sides]
        if not (top == b).any():
            del ways[b]
    legs = []

    def add(rows, seq, cost, src, dst):
        legs.append(pd.DataFrame({
            "request_id": requests["request_id"].to_numpy()[rows], "seq": seq.astype(np.int32), "agg_cost": cost,
            "node": np.maximum(home[src], home[dst]), "src": ids[src], "dst": ids[dst], "tied": tied[rows]}))

    for b, sides in ways.items():
        for side, (labels, nexts) in enumerate(sides):
            rows = np.nonzero(top == b)[0]
            at, last = ends[side][rows], start[b] + hub[rows]
            while len(rows):
                after = nexts[at, hub[rows]]
                after = np.where(after < 0, last, after)
                go = at != last
                rows, at, after, last = rows[go], at[go], after[go], last[go]
                if side == 0:
                    whole, left = labels[ends[0][rows], hub[rows]], labels[at, hub[rows]]
                    add(rows, 1 + np.floor(whole[:, 1] + 1e-9) - np.floor(left[:, 1] + 1e-9), whole[:, 0] - left[:, 0], at, after)
                else:
                    left = labels[after, hub[rows]]
                    first = mark[rows] - labels[ends[1][rows], hub[rows], 1] + left[:, 1]
                    add(rows, 1 + np.floor(first + 1e-9), best[rows] - labels[ends[1][rows], hub[rows], 0] + left[:, 0], after, at)
                at = after
    out = pd.concat(legs) if legs else pd.DataFrame(columns=["request_id", "seq", "agg_cost", "node", "src", "dst", "tied"])
    return out.assign(edge=pd.Series(pd.NA, out.index, "Int64"), cost=np.nan)[
        ["request_id", "seq", "agg_cost", "node", "src", "dst", "edge", "cost", "tied"]]


def _measured(key: tuple, legs: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
    """Values of the legs, looked up in the ways that begin or end at the node's own vertices."""
    if not len(legs):
        return pd.DataFrame(columns=["request_id", "cost", "length", "hops", "ties"])
    own, ids = int(nodes["own"][0]), np.asarray(nodes["ids"][0])
    i, j = _positions(ids, legs["src"]), _positions(ids, legs["dst"])
    at = np.where(i < own, i * len(ids) + j, own * len(ids) + (i - own) * own + j)
    ways = np.frombuffer(nodes["own_ways"][0]).reshape(-1, 4)[at]
    return pd.DataFrame({"request_id": legs["request_id"], "cost": ways[:, COST], "length": ways[:, LENGTH],
                         "hops": np.floor(ways[:, MARK] + 1e-9).astype(np.int64), "ties": ways[:, TIES]})


def _unfolded(key: tuple, legs: pd.DataFrame, parts: pd.DataFrame) -> pd.DataFrame:
    """Edges of the legs, and the legs that child nodes have to unfold."""
    names = ["request_id", "seq", "agg_cost", "node", "src", "dst", "edge", "cost"]
    if not len(legs):
        return pd.DataFrame(columns=names)
    ids, _, ways, via, edge, child = _ways(parts)
    request, seq, agg = (legs[c].to_numpy() for c in names[:3])
    i, j, out = _positions(ids, legs["src"]), _positions(ids, legs["dst"]), []
    while len(i):
        k = via[i, j]
        done = k < 0
        a, b = i[done], j[done]
        inner = child[a, b] >= 0
        out.append(pd.DataFrame({
            "request_id": request[done], "seq": seq[done], "agg_cost": agg[done], "node": child[a, b], "src": ids[a],
            "dst": ids[b], "edge": pd.array(edge[a, b], "Int64"), "cost": ways[a, b, COST]}))
        out[-1].loc[inner, "edge"] = pd.NA
        i, j, k, request, seq, agg = (x[~done] for x in (i, j, k, request, seq, agg))
        first = ways[i, k]
        request = np.concatenate([request, request])
        seq = np.concatenate([seq, seq + np.floor(first[:, MARK] + 1e-9).astype(np.int32)])
        agg = np.concatenate([agg, agg + first[:, COST]])
        i, j = np.concatenate([i, k]), np.concatenate([k, j])
    return pd.concat(out)[names]
