"""Distributed graph searches over DataFrames of arcs.

Arcs are rows ``(src, dst, edge, cost)`` with ``cost >= 0``. Searches run as
rounds of DataFrame joins and aggregations (the vertex-centric, Pregel-style
relaxation of Bellman-Ford): only the rows improved in the previous round are
joined with the arcs, so each round's work is proportional to the frontier.
State is keyed by ``(origin, vertex)`` and shuffled by that key; lineage is cut
by writing the state into the session's checkpoint folder every few rounds,
from which a stopped search resumes.

Best path order: least total cost, totals within a relative ``rel_tol`` tie,
then fewer arcs, then the lexicographically smaller sequence of edge ids. This
order is compatible with extending paths by an arc, so keeping one best path per
``(origin, vertex)`` is exact.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from cairn.session import checkpoint_root, fresh_dir
from cairn.sources import storage

STEP = "struct<edge:bigint,node:bigint>"


def arcs_from_edges(edges: DataFrame, edge_id: str = "edge_id", source: str = "source_vertex_id",
                    target: str = "target_vertex_id", cost: str = "cost",
                    reverse_cost: str = "reverse_cost") -> DataFrame:
    """Directed arcs of an edge table: forward at ``cost``, backward at ``reverse_cost``.

    A negative cost means there is no arc in that direction. Loops are dropped,
    since with non-negative costs they can never shorten a path.
    """
    fwd = edges.where(F.col(cost) >= 0).select(
        F.col(source).alias("src"), F.col(target).alias("dst"), F.col(edge_id).alias("edge"),
        F.col(cost).cast("double").alias("cost"))
    bwd = edges.where(F.col(reverse_cost) >= 0).select(
        F.col(target).alias("src"), F.col(source).alias("dst"), F.col(edge_id).alias("edge"),
        F.col(reverse_cost).cast("double").alias("cost"))
    return fwd.unionByName(bwd).where(F.col("src") != F.col("dst"))


def _best_per_key(rows: DataFrame, rel_tol: float) -> DataFrame:
    """Keep one best row per (origin, vertex) under the path order; old rows win exact ties."""
    by_key = Window.partitionBy("origin", "vertex")
    ranked = rows.withColumn("_min", F.min("cost").over(by_key))
    ranked = ranked.where(F.col("cost") <= F.col("_min") + F.abs(F.col("_min")) * F.lit(rel_tol))
    order = Window.partitionBy("origin", "vertex").orderBy("hops", "path", "fresh")
    return ranked.withColumn("_rank", F.row_number().over(order)).where("_rank = 1").drop(
        "_rank", "_min")


def _bounds(state: DataFrame, targets: DataFrame) -> DataFrame:
    """Per origin, the largest best cost over its targets once all of them are reached."""
    reached = targets.join(
        state.select("origin", F.col("vertex").alias("target"), "cost"), ["origin", "target"], "left")
    return reached.groupBy("origin").agg(
        F.when(F.count_if(F.col("cost").isNull()) == 0, F.max("cost")).alias("bound"))


def _latest_round(spark: SparkSession, work_dir: str) -> int | None:
    done = storage.complete_parts(spark, work_dir, "round=")
    return max(int(name.split("=")[1]) for name in done) if done else None


def search(arcs: DataFrame, origins: DataFrame, targets: DataFrame | None = None,
           budget: float | None = None, rel_tol: float = 1e-9, save_every: int = 6,
           prune_every: int = 3, keep_paths: bool = True,
           max_rounds: int | None = None, work_dir: str | None = None) -> DataFrame:
    """Best paths from every origin vertex.

    ``origins`` has one column ``origin``. With ``targets`` (columns ``origin``,
    ``target``) rows costlier than all of an origin's targets are pruned once
    every target is reached; with ``budget`` rows above it are pruned. Returns
    ``(origin, vertex, cost, hops, path)`` where ``path`` is an array of
    ``struct<edge, node>``: the edge id and the vertex where that arc starts.

    Without ``keep_paths`` only costs and arc counts are kept (``path`` stays
    empty), which is enough when no path has to be reported.

    Raises if the search has not converged after ``max_rounds`` rounds (by
    default one more than the number of arc sources, the Bellman-Ford bound).
    """
    spark = arcs.sparkSession
    checkpoint_root(spark)
    work_dir = work_dir or fresh_dir(spark, "paths")
    arcs = arcs.select("src", "dst", "edge", F.col("cost").alias("arc_cost")).persist()
    if max_rounds is None:
        max_rounds = arcs.select("src").distinct().count() + 2
    if targets is not None:
        targets = targets.select("origin", "target").distinct().persist()

    resumed = _latest_round(spark, work_dir)
    if resumed is not None:
        state = spark.read.parquet(os.path.join(work_dir, f"round={resumed}"))
        start = resumed
    else:
        state = origins.select("origin").distinct().select(
            "origin", F.col("origin").alias("vertex"), F.lit(0.0).alias("cost"),
            F.lit(0).alias("hops"), F.array().cast(f"array<{STEP}>").alias("path"),
            F.lit(True).alias("fresh"))
        start = 0

    state = state.checkpoint(eager=True)
    for rnd in range(start + 1, max_rounds + 1):
        frontier = state.where("fresh")
        stepped = frontier.join(arcs, frontier.vertex == arcs.src).select(
            "origin", F.col("dst").alias("vertex"),
            (F.col("cost") + F.col("arc_cost")).alias("cost"),
            (F.col("hops") + 1).alias("hops"),
            (F.concat("path", F.array(F.struct(F.col("edge").alias("edge"),
                                               F.col("vertex").alias("node"))))
             if keep_paths else F.col("path")).alias("path"),
            F.lit(True).alias("fresh"))
        if budget is not None:
            stepped = stepped.where(F.col("cost") <= F.lit(float(budget)))
        merged = _best_per_key(state.withColumn("fresh", F.lit(False)).unionByName(stepped), rel_tol)
        if targets is not None and rnd % prune_every == 0:
            bounds = _bounds(merged, targets)
            merged = merged.join(bounds, "origin", "left").where(
                F.col("bound").isNull()
                | (F.col("cost") <= F.col("bound") + F.abs(F.col("bound")) * F.lit(rel_tol))
            ).drop("bound")
        progress = Observation()
        merged = merged.observe(progress, F.count_if(F.col("fresh")).alias("fresh_rows"))
        if rnd % save_every == 0:
            path = os.path.join(work_dir, f"round={rnd}")
            merged.write.mode("overwrite").parquet(path)
            state = spark.read.parquet(path)
        else:
            state = merged.checkpoint(eager=True)
        if progress.get["fresh_rows"] == 0:
            arcs.unpersist()
            return state.drop("fresh")
    raise RuntimeError(f"shortest-path search did not converge within {max_rounds} rounds")


def path_steps(best: DataFrame, requests: DataFrame, arcs: DataFrame) -> DataFrame:
    """One row per step of each request's best path, plus a final row at the destination.

    ``requests`` has ``request_id``, ``origin``, ``target``. Returns
    ``(request_id, seq, node, edge, cost, agg_cost)``; the last row of a path has
    ``edge = -1``, ``cost = 0`` and ``agg_cost`` = the path total. Requests
    without a path, or whose ends coincide, give no rows.
    """
    found = requests.where(F.col("origin") != F.col("target")).join(
        best.select("origin", F.col("vertex").alias("target"), "cost", "path"),
        ["origin", "target"])
    steps = found.select("request_id", F.posexplode("path").alias("pos", "s")).select(
        "request_id", (F.col("pos") + 1).cast("int").alias("seq"),
        F.col("s.node").alias("node"), F.col("s.edge").alias("edge"))
    costs = arcs.select(F.col("edge"), F.col("src").alias("node"), F.col("cost").alias("cost"))
    steps = steps.join(costs, ["edge", "node"])
    w = Window.partitionBy("request_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.withColumn("agg_cost", F.coalesce(F.sum("cost").over(w), F.lit(0.0)))
    last = found.select("request_id", (F.size("path") + 1).cast("int").alias("seq"),
                        F.col("target").alias("node"), F.lit(-1).cast("long").alias("edge"),
                        F.lit(0.0).alias("cost"), F.col("cost").alias("agg_cost"))
    return steps.select("request_id", "seq", "node", "edge", "cost", "agg_cost").unionByName(last)


def _converge(step, state: DataFrame, max_rounds: int, what: str) -> DataFrame:
    """Apply ``step(state) -> (state, changed_rows_column)`` until nothing changes."""
    for _ in range(max_rounds):
        progress = Observation()
        nxt, changed = step(state)
        state = nxt.observe(progress, F.count_if(changed).alias("changed")).checkpoint(eager=True)
        if progress.get["changed"] == 0:
            return state
    raise RuntimeError(f"{what} did not converge within {max_rounds} rounds")


def strongly_connected(vertices: DataFrame, arcs: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Strongly connected components by forward-backward colouring.

    Each phase propagates, along the arcs among the remaining vertices, the
    least vertex id that reaches each vertex (its colour). Every vertex whose
    colour is its own id is the least vertex of its component; walking arcs
    backward inside one colour from it collects exactly that component. Found
    components leave the graph and the next phase colours the rest. Returns
    ``vertex_id, component`` with the component named by its least vertex id.
    """
    spark = vertices.sparkSession
    checkpoint_root(spark)
    remaining = vertices.select(F.col("vertex_id").alias("v")).distinct().checkpoint(eager=True)
    links = arcs.select(F.col("src").alias("u"), F.col("dst").alias("w")).where(
        F.col("u") != F.col("w")).distinct().checkpoint(eager=True)
    limit = max_rounds or (remaining.count() + 2)
    found: list[DataFrame] = []
    for _ in range(limit):
        if remaining.limit(1).count() == 0:
            break
        live = (links.join(remaining.withColumnRenamed("v", "u"), "u", "left_semi")
                .join(remaining.withColumnRenamed("v", "w"), "w", "left_semi").checkpoint(eager=True))

        def forward(color: DataFrame):
            offers = (color.join(live, color.v == live.u).groupBy(F.col("w").alias("v"))
                      .agg(F.min("c").alias("offer")))
            nxt = color.join(offers, "v", "left").select(
                "v", F.least("c", F.coalesce("offer", "c")).alias("c"),
                (F.col("offer") < F.col("c")).alias("_changed"))
            return nxt, F.coalesce(F.col("_changed"), F.lit(False))

        color = _converge(forward, remaining.select("v", F.col("v").alias("c")), limit,
                          "component colouring").select("v", "c")
        same = (live.join(color.select(F.col("v").alias("u"), F.col("c").alias("cu")), "u")
                .join(color.select(F.col("v").alias("w"), F.col("c").alias("cw")), "w")
                .where(F.col("cu") == F.col("cw")).select("u", "w").checkpoint(eager=True))

        def backward(reached: DataFrame):
            newly = (reached.where("_new").join(same, reached.v == same.w).select(F.col("u").alias("v"))
                     .distinct().join(reached.select("v"), "v", "left_anti"))
            nxt = reached.select("v", F.lit(False).alias("_new")).unionByName(
                newly.select("v", F.lit(True).alias("_new")))
            return nxt, F.col("_new")

        roots = color.where(F.col("v") == F.col("c")).select("v", F.lit(True).alias("_new"))
        reached = _converge(backward, roots, limit, "component collection").select("v")
        done = reached.join(color, "v").checkpoint(eager=True)
        found.append(done)
        remaining = remaining.join(done, "v", "left_anti").checkpoint(eager=True)
    else:
        raise RuntimeError("component search did not finish")
    parts = found[0]
    for f in found[1:]:
        parts = parts.unionByName(f)
    return parts.select(F.col("v").alias("vertex_id"), F.col("c").alias("component"))


def _best_pointer_per_key(rows: DataFrame, rel_tol: float) -> DataFrame:
    """One best label per (target, vertex): cost within tolerance, fewer arcs, lower next edge."""
    by_key = Window.partitionBy("target", "vertex")
    ranked = rows.withColumn("_min", F.min("cost").over(by_key))
    ranked = ranked.where(F.col("cost") <= F.col("_min") + F.abs(F.col("_min")) * F.lit(rel_tol))
    order = by_key.orderBy("hops", F.col("next_edge").asc_nulls_first(), "fresh")
    return ranked.withColumn("_rank", F.row_number().over(order)).where("_rank = 1").drop(
        "_rank", "_min")


def search_to_targets(arcs: DataFrame, targets: DataFrame, origins: DataFrame | None = None,
                      rel_tol: float = 1e-9, save_every: int = 6, prune_every: int = 3,
                      max_rounds: int | None = None, work_dir: str | None = None) -> DataFrame:
    """Best paths into every target vertex, as successor pointers.

    The search runs backward over the arcs, so a path grows by putting an arc
    in front of it. Two candidates at a vertex then differ in their first edge
    unless they come through the same successor, which keeps only one label;
    the lexicographic order of whole edge sequences therefore reduces to
    comparing the first edge, and a label is a fixed-size row
    ``(target, vertex, cost, hops, next_edge, next_vertex)`` instead of a path.

    ``targets`` has a column ``target``; with ``origins`` (columns ``target``,
    ``origin``) labels costlier than all of a target's origins are pruned once
    every origin is reached. Costs are summed from the target backward.
    """
    spark = arcs.sparkSession
    checkpoint_root(spark)
    work_dir = work_dir or fresh_dir(spark, "paths-to")
    arcs = arcs.select("src", "dst", "edge", F.col("cost").alias("arc_cost")).persist()
    if max_rounds is None:
        max_rounds = arcs.select("dst").distinct().count() + 2
    bounds_of = None
    if origins is not None:
        bounds_of = origins.select("target", F.col("origin").alias("vertex")).distinct().persist()

    resumed = _latest_round(spark, work_dir)
    if resumed is not None:
        state = spark.read.parquet(os.path.join(work_dir, f"round={resumed}"))
        start = resumed
    else:
        state = targets.select("target").distinct().select(
            "target", F.col("target").alias("vertex"), F.lit(0.0).alias("cost"),
            F.lit(0).alias("hops"), F.lit(None).cast("bigint").alias("next_edge"),
            F.lit(None).cast("bigint").alias("next_vertex"), F.lit(True).alias("fresh"))
        start = 0
    state = state.checkpoint(eager=True)
    for rnd in range(start + 1, max_rounds + 1):
        frontier = state.where("fresh")
        stepped = frontier.join(arcs, frontier.vertex == arcs.dst).select(
            "target", F.col("src").alias("vertex"), (F.col("arc_cost") + F.col("cost")).alias("cost"),
            (F.col("hops") + 1).alias("hops"), F.col("edge").alias("next_edge"),
            F.col("vertex").alias("next_vertex"), F.lit(True).alias("fresh"))
        merged = _best_pointer_per_key(
            state.withColumn("fresh", F.lit(False)).unionByName(stepped), rel_tol)
        if bounds_of is not None and rnd % prune_every == 0:
            reached = bounds_of.join(merged.select("target", "vertex", "cost"),
                                     ["target", "vertex"], "left")
            bounds = reached.groupBy("target").agg(
                F.when(F.count_if(F.col("cost").isNull()) == 0, F.max("cost")).alias("bound"))
            merged = merged.join(bounds, "target", "left").where(
                F.col("bound").isNull()
                | (F.col("cost") <= F.col("bound") + F.abs(F.col("bound")) * F.lit(rel_tol))
            ).drop("bound")
        progress = Observation()
        merged = merged.observe(progress, F.count_if(F.col("fresh")).alias("fresh_rows"))
        if rnd % save_every == 0:
            path = os.path.join(work_dir, f"round={rnd}")
            merged.write.mode("overwrite").parquet(path)
            state = spark.read.parquet(path)
        else:
            state = merged.checkpoint(eager=True)
        if progress.get["fresh_rows"] == 0:
            arcs.unpersist()
            return state.drop("fresh")
    raise RuntimeError(f"shortest-path search did not converge within {max_rounds} rounds")


def unfold_pointers(labels: DataFrame, requests: DataFrame) -> DataFrame:
    """The vertices on each request's path to its target, by pointer doubling.

    ``labels`` has ``target, vertex, hops, next_vertex``, and ``requests`` has ``request_id,
    origin, target`` with a path for each. Jump tables give, for every label, the vertex 2^k arcs
    ahead (the target absorbs). Each request's whole path then starts as one span of 2^K arcs
    from its origin and is halved K times with an equi-join on the jump table of that level, so
    rounds grow with the logarithm of the path length and every row is a step that exists. Returns
    ``(request_id, target, vertex, seq)`` without the target's own row.
    """
    longest = labels.agg(F.max("hops")).first()[0] or 0
    levels = max(1, int(longest).bit_length())
    jump = labels.select("target", "vertex", F.coalesce("next_vertex", "vertex").alias("ahead"))
    jumps = [jump.checkpoint(eager=True)]
    for _ in range(1, levels):
        prev = jumps[-1]
        first = prev.select("target", "vertex", F.col("ahead").alias("mid"))
        second = prev.select(F.col("target").alias("t2"), F.col("vertex").alias("mid2"),
                             F.col("ahead").alias("far"))
        nxt = first.join(second, (F.col("target") == F.col("t2")) & (F.col("mid") == F.col("mid2"))
                         ).select("target", "vertex", F.col("far").alias("ahead"))
        jumps.append(nxt.checkpoint(eager=True))
    spans = requests.where(F.col("origin") != F.col("target")).select(
        "request_id", "target", F.col("origin").alias("vertex"), F.lit(1).alias("seq")).checkpoint(eager=True)
    for level in range(levels - 1, -1, -1):
        half = jumps[level].select(F.col("target").alias("h_target"), F.col("vertex").alias("h_from"),
                                   F.col("ahead").alias("h_ahead"))
        stepped = spans.join(half, (F.col("target") == F.col("h_target"))
                             & (F.col("vertex") == F.col("h_from"))).select(
            "request_id", "target", F.col("h_ahead").alias("vertex"),
            (F.col("seq") + F.lit(1 << level)).alias("seq"))
        spans = spans.unionByName(stepped.where(F.col("vertex") != F.col("target"))).checkpoint(
            eager=True)
    return spans


def costed_steps(steps: DataFrame, requests: DataFrame, arcs: DataFrame) -> DataFrame:
    """Add costs to ``steps (request_id, seq, node, edge)`` and a last row at each target."""
    costs = arcs.select(F.col("edge"), F.col("src").alias("node"), F.col("cost").alias("cost"))
    steps = steps.join(costs, ["edge", "node"])
    w = Window.partitionBy("request_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.withColumn("agg_cost", F.coalesce(F.sum("cost").over(w), F.lit(0.0)))
    ends = steps.groupBy("request_id").agg(
        F.max("seq").alias("k"), F.max_by(F.col("agg_cost") + F.col("cost"), "seq").alias("total"))
    last = ends.join(requests.select("request_id", "target"), "request_id").select(
        "request_id", (F.col("k") + 1).cast("int").alias("seq"), F.col("target").alias("node"),
        F.lit(-1).cast("long").alias("edge"), F.lit(0.0).alias("cost"), F.col("total").alias("agg_cost"))
    return steps.select("request_id", "seq", "node", "edge", "cost", "agg_cost").unionByName(last)


def walk_pointers(labels: DataFrame, requests: DataFrame, arcs: DataFrame) -> DataFrame:
    """Per-step rows of each request's path from the successor pointers.

    Returns the same rows as :func:`path_steps`."""
    found = requests.where(F.col("origin") != F.col("target")).join(
        labels.select("target", F.col("vertex").alias("origin")), ["origin", "target"])
    steps = unfold_pointers(labels, found).join(labels.select("target", "vertex", "next_edge"), ["target", "vertex"]) \
        .select("request_id", F.col("seq").cast("int").alias("seq"), F.col("vertex").alias("node"),
                F.col("next_edge").alias("edge"))
    return costed_steps(steps, found, arcs)


def nearest_sources(arcs: DataFrame, sources: DataFrame, rel_tol: float = 1e-9,
                    steps_per_round: int = 4, max_rounds: int | None = None) -> DataFrame:
    """For every vertex that can reach a source, the source with the least path cost towards it.

    ``sources`` has ``vertex`` and ``source``; costs within ``rel_tol`` tie, then the smaller
    ``source`` wins. All sources spread together, backward over the arcs, so the state has one
    row per vertex however many sources there are. In each step, vertices that changed offer
    their source to the vertices with an arc to them; a round takes several steps before it is
    checkpointed. Returns ``(vertex, cost, source)``.
    """
    checkpoint_root(arcs.sparkSession)
    before = arcs.groupBy("src", "dst").agg(F.min("cost").alias("cost")).groupBy(
        F.col("dst").alias("vertex")).agg(F.collect_list(F.struct("src", "cost")).alias("before"))
    before = before.checkpoint(eager=True)
    least = F.min("cost").over(Window.partitionBy("vertex"))
    unchanged = F.col("cost").eqNullSafe(F.col("known.cost")) & F.col("source").eqNullSafe(
        F.col("known.source"))

    def step(state: DataFrame) -> DataFrame:
        label = F.struct("cost", "source")
        own = F.struct("vertex", "cost", "source", label.alias("known"))
        offers = F.transform("before", lambda arc: F.struct(
            arc["src"].alias("vertex"), (arc["cost"] + F.col("cost")).alias("cost"),
            F.col("source").alias("source"), F.when(F.lit(False), label).alias("known")))
        spread = F.when(F.col("fresh") & F.col("before").isNotNull(), F.concat(F.array(own), offers))
        return (state.join(before, "vertex", "left")
                .select(F.inline(F.coalesce(spread, F.array(own))))
                .withColumn("least", least).groupBy("vertex")
                .agg(F.min("cost").alias("cost"),
                     F.min(F.when(F.col("cost") <= F.col("least") * (1 + rel_tol), F.col("source")))
                     .alias("source"), F.max("known").alias("known"))
                .select("vertex", "cost", "source", (~unchanged).alias("fresh")))

    def several_steps(state: DataFrame) -> tuple[DataFrame, Column]:
        for _ in range(steps_per_round):
            state = step(state)
        return state, F.col("fresh")

    start = sources.groupBy("vertex").agg(F.min("source").alias("source")).select(
        "vertex", F.lit(0.0).alias("cost"), "source", F.lit(True).alias("fresh"))
    rounds = max_rounds or (before.count() + 2)
    return _converge(several_steps, start, rounds, "nearest-source search").drop("fresh")
