"""Least-cost routes between any two vertices of a large network, from a table of hub labels.

The network is cut in halves by location, each half again, and so on. A route that crosses a cut
passes a vertex beside it. That vertex is a *hub* for everything inside the cut cell, so one table
with the best route from each vertex to its hubs, and from the hubs to it, answers every request by
one join: over all common hubs, the least sum of the two parts. The best route is always among them,
since it passes a hub of the smallest cell that holds it.

The table grows with the vertices times the length of a cut, not with the number of requests. It is
filled by rounds in which labels that changed are passed on to their neighbours. All labels of a hub
stay in one partition, so the steps of a round need no shuffle as long as Spark can broadcast the
arcs.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.operators.graph import unfold_pointers
from cairn.session import fresh_dir
from cairn.sources import storage

CELL_VERTICES = 8
REL_TOL = 1e-9


def cells(vertices: DataFrame) -> DataFrame:
    """A number for each vertex whose leading bits tell the halves it lies in, widest cut first.

    The cuts are at quantiles of x and y, so dense places get small cells. Vertices without a
    location may lie anywhere."""
    bits = max(0, math.ceil(math.log2(max(1, vertices.count() / CELL_VERTICES)) / 2))
    placed, shares = vertices.select("vertex_id", *(F.coalesce(c, F.lit(0.0)).alias(c) for c in "xy")), 1 << bits
    key: Column = F.lit(0).cast("long")
    if bits:
        borders = placed.agg(*(F.percentile_approx(c, [k / shares for k in range(1, shares)], 100 * shares)
                               for c in "xy")).first()
        for axis, found in zip("xy", borders):
            splits = [-math.inf, *sorted(set(found)), math.inf]
            placed = Bucketizer(splits=splits, inputCol=axis, outputCol=f"{axis}_bin").transform(placed)
        for bit in range(bits):
            for axis, offset in (("x", 1), ("y", 0)):
                own = F.shiftright(F.col(f"{axis}_bin").cast("long"), bit).bitwiseAND(F.lit(1))
                key = key + F.shiftleft(own, 2 * bit + offset)
    return placed.select("vertex_id", key.alias("cell"))


def best_parallel(arcs: DataFrame, rel_tol: float = REL_TOL) -> DataFrame:
    """One arc for each pair of ends: the cheapest, of equally cheap ones that with the least id."""
    least = F.min("cost").over(Window.partitionBy("src", "dst"))
    return arcs.withColumn("least", least).where(F.col("cost") <= F.col("least") * (1 + rel_tol)) \
        .groupBy("src", "dst").agg(F.min("edge").alias("edge"), F.min_by("cost", "edge").alias("cost"),
                                   F.min_by("length", "edge").alias("length"))


def _span(a: str, b: str) -> Column:
    """The number of bits that two cells do not share at their end; 0 for the same cell."""
    apart = F.col(a).bitwiseXOR(F.col(b))
    return F.when(apart == 0, 0).otherwise(F.length(F.bin(apart))).cast("int")


def _moves(vertices: DataFrame, arcs: DataFrame) -> DataFrame:
    """Steps from ``at`` to ``to``, against the arcs for routes toward a hub and along them for
    routes from it, and one from each vertex to itself, by which a label keeps its place."""
    placed = cells(vertices).checkpoint(eager=True)
    there = arcs.select(F.lit(1).alias("toward"), F.col("dst").alias("at"), F.col("src").alias("to"),
                        "edge", "cost", "length")
    back = arcs.select(F.lit(0).alias("toward"), F.col("src").alias("at"), F.col("dst").alias("to"),
                       "edge", "cost", "length")
    stay = placed.select(F.explode(F.array(F.lit(0), F.lit(1))).alias("toward"), F.col("vertex_id").alias("at"),
                         F.col("vertex_id").alias("to"), F.lit(None).cast("long").alias("edge"),
                         F.lit(0.0).alias("cost"), F.lit(0.0).alias("length"))
    return there.unionByName(back).unionByName(stay) \
        .join(placed.toDF("at", "cell"), "at").join(placed.toDF("to", "other"), "to") \
        .withColumns({"span": _span("cell", "other"), "lower": F.col("cell") < F.col("other"),
                      "hops": F.when(F.col("edge").isNull(), 0).otherwise(1),
                      "trace": F.when(F.col("edge").isNull(), F.lit(0).cast("long")).otherwise(F.xxhash64("edge"))}) \
        .drop("cell", "other")


def _longer(moves: DataFrame) -> DataFrame:
    """The best moves of up to twice as many edges, apart for each size of the cell they stay in."""
    then = moves.select("toward", F.col("at").alias("to"), F.col("to").alias("end"),
                        *(F.col(c).alias(f"then_{c}") for c in ("span", "cost", "length", "hops", "trace")))
    return moves.join(then, ["toward", "to"]).where("at <> end or hops + then_hops = 0").selectExpr(
        "toward", "at", "end AS to", "greatest(span, then_span) AS span", "cost + then_cost AS cost",
        "length + then_length AS length", "hops + then_hops AS hops", "trace ^ then_trace AS trace") \
        .groupBy("toward", "at", "to", "span").agg(
            F.min("cost").alias("least"), *(F.min_by(c, "cost").alias(c) for c in ("length", "hops", "trace"))) \
        .withColumnRenamed("least", "cost")


def _pass_on(labels: DataFrame, moves: DataFrame) -> DataFrame:
    """The best of each label and of what changed labels offer to the vertices around them."""
    return labels.join(moves, F.expr("""
            vertex = move_at AND int(hub & 1) = move_toward
            AND (move_hops = 0 OR fresh AND move_span <= (shiftright(hub, 1) & 63))""")) \
        .selectExpr("hub", "move_to AS vertex", "CASE WHEN move_hops = 0 THEN cost END AS known",
                    "cost + move_cost AS cost", "length + move_length AS length", "hops + move_hops AS hops",
                    "trace ^ move_trace AS trace") \
        .groupBy("hub", "vertex").agg(F.expr("min(known) AS known"), F.expr("min(cost) AS least"),
                                      F.expr("min_by(length, cost) AS length"), F.expr("min_by(hops, cost) AS hops"),
                                      F.expr("min_by(trace, cost) AS trace")) \
        .selectExpr("hub", "vertex", "least AS cost", "length", "hops", "trace",
                    "known IS NULL OR least < known AS fresh")


def _settled(labels: DataFrame, moves: DataFrame, rel_tol: float) -> DataFrame:
    """The final labels with their first step, and whether another route is as good."""
    offers = labels.join(moves.select(*(F.col(c).alias(f"move_{c}") for c in moves.columns)), F.expr("""
        vertex = move_at AND int(hub & 1) = move_toward AND move_span <= (shiftright(hub, 1) & 63)""")) \
        .selectExpr("hub", "move_to AS vertex", "CASE WHEN move_hops = 0 THEN struct(cost, length, hops, trace) END AS own",
                    "CASE WHEN move_hops = 1 THEN struct(hops + 1 AS hops, cost + move_cost AS cost, move_edge AS edge, "
                    "move_at AS next) END AS offer")
    good = F.filter("offers", lambda o: o["cost"] <= F.col("own.cost") * (1 + rel_tol))
    chosen = F.array_min(F.filter("good", lambda o: o["hops"] == F.col("own.hops")))
    return offers.groupBy("hub", "vertex").agg(F.max("own").alias("own"), F.collect_list("offer").alias("offers")) \
        .withColumn("good", good).select(
            F.shiftright("hub", 7).alias("hub"), (F.col("hub").bitwiseAND(F.lit(1)) == 1).alias("toward"), "vertex",
            "own.*", chosen["edge"].alias("edge"), chosen["next"].alias("next"), (F.size("good") > 1).alias("tied"))


def hub_labels(vertices: DataFrame, arcs: DataFrame, steps_per_round: int = 8, doublings: int = 1,
               rel_tol: float = REL_TOL, work_dir: str | None = None) -> DataFrame:
    """The best route between each vertex and each of its hubs, both ways.

    ``vertices`` has ``vertex_id, x, y`` and ``arcs`` has ``src, dst, edge, cost, length`` with one
    arc for each pair of ends. Returns ``hub, toward, vertex, cost, length, hops, trace, edge, next,
    tied``. With ``toward`` the route leads from the vertex to the hub, otherwise from the hub to the
    vertex; ``edge`` and ``next`` are its step at the vertex. ``trace`` is a fingerprint of its edges,
    and ``tied`` tells that another step there is as good.

    Rounds are written below ``work_dir``. A search that was stopped goes on from the last complete
    one when it is called with the same folder and input.
    """
    spark = vertices.sparkSession
    folder = work_dir or fresh_dir(spark, "hub-labels")

    def written(name: str, make: Callable[[], DataFrame]) -> DataFrame:
        path = f"{folder}/{name}"
        if not storage.is_complete(spark, path):
            make().write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    moves = written("moves", lambda: _moves(vertices, arcs))
    longer = moves.drop("edge", "lower")
    for k in range(doublings):
        longer = written(f"moves-{2 << k}", lambda: _longer(longer))
    longer = longer.toDF(*(f"move_{c}" for c in longer.columns))
    # A hub serves the widest cell whose cut one of its arcs crosses from the lower side. Its number
    # carries the size of that cell and the direction: two longs are the whole key of a label.
    reach = F.max(F.when(F.col("lower"), F.col("span")).otherwise(0))
    labels = moves.groupBy("at").agg(reach.alias("reach")).select(
        F.explode(F.array(F.lit(0), F.lit(1))).alias("toward"), "at", "reach").select(
        (F.col("at") * 128 + F.col("reach") * 2 + F.col("toward")).alias("hub"), F.col("at").alias("vertex"),
        F.lit(0.0).alias("cost"), F.lit(0.0).alias("length"), F.lit(0).alias("hops"),
        F.lit(0).cast("long").alias("trace"), F.lit(True).alias("fresh"))

    def several_steps(start: DataFrame) -> DataFrame:
        found = start.repartition("hub")
        for _ in range(steps_per_round):
            found = _pass_on(found, longer)
        return found.withColumn("busy", F.max("fresh").over(Window.partitionBy("hub")))

    done = []
    for round_ in range(vertices.count() + 2):
        # Hubs without a changed label are done and take no part in later rounds.
        found = written(f"round={round_}", lambda: several_steps(labels))
        done.append(found.where("not busy").drop("busy"))
        labels = found.where("busy").drop("busy")
        if labels.isEmpty():
            return _settled(reduce(DataFrame.unionByName, done), moves, rel_tol)
    raise RuntimeError("the hub labels did not settle")


def best_by_hub(labels: DataFrame, requests: DataFrame, rel_tol: float = REL_TOL) -> DataFrame:
    """The best route of each of ``requests (request_id, origin, target)`` that has one.

    Returns them with ``hub``, the route's ``cost``, ``length`` and ``hops``, and ``tied``, which
    tells that other routes may be as good and as short, so that their edges have to be compared."""
    def side(toward: bool, end: str) -> DataFrame:
        own = labels.where(F.col("toward") == toward)
        return own.select("hub", F.col("vertex").alias(end), F.struct("cost", "length", "hops", "trace").alias(end[0]))

    both = requests.join(side(True, "origin"), "origin").join(side(False, "target"), ["target", "hub"])
    both = both.select("request_id", "origin", "target", "hub", *((F.col(f"o.{c}") + F.col(f"t.{c}")).alias(c)
                                                                   for c in ("cost", "length", "hops")),
                       F.col("o.trace").bitwiseXOR(F.col("t.trace")).alias("trace"))
    least = F.min("cost").over(Window.partitionBy("request_id"))
    best = both.withColumn("least", least).where(F.col("cost") <= F.col("least") * (1 + rel_tol)) \
        .groupBy("request_id", "origin", "target").agg(
            F.min(F.struct("hops", "hub", "cost", "length")).alias("best"), F.collect_set("hub").alias("hubs"),
            (F.min("trace") != F.max("trace")).alias("differ"))
    doubtful = labels.where("tied").select("hub").distinct()
    some = best.select("request_id", F.explode("hubs").alias("hub")).join(doubtful, "hub") \
        .select("request_id").distinct().withColumn("doubtful", F.lit(True))
    return best.join(some, "request_id", "left").select(
        "request_id", "origin", "target", "best.*", (F.col("differ") | F.col("doubtful").isNotNull()).alias("tied"))


def steps_by_hub(labels: DataFrame, best: DataFrame) -> DataFrame:
    """The edges of the routes that :func:`best_by_hub` found: ``request_id, seq, node, edge``.

    The way to the hub is walked from the origin, the way from it backward from the target."""
    parts = []
    for toward, end in ((True, "origin"), (False, "target")):
        own = labels.where(F.col("toward") == toward).join(best.select("hub").distinct(), "hub", "left_semi") \
            .select(F.col("hub").alias("target"), "vertex", "hops", F.col("next").alias("next_vertex"), "edge")
        legs = best.select("request_id", F.col(end).alias("origin"), F.col("hub").alias("target"))
        walked = unfold_pointers(own, legs).join(own, ["target", "vertex"])
        parts.append(walked.select("request_id", "seq", F.col("vertex").alias("node"), "edge") if toward else
                     walked.join(best.select("request_id", F.col("hops").alias("total")), "request_id")
                     .select("request_id", (F.col("total") + 1 - F.col("seq")).alias("seq"),
                             F.col("next_vertex").alias("node"), "edge"))
    return parts[0].unionByName(parts[1]).withColumn("seq", F.col("seq").cast("int"))
