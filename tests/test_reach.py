"""Searches within a budget over several neighbourhoods equal Dijkstra's."""

from __future__ import annotations

import heapq

from cairn.operators.reach import within_reach


def test_many_edges_are_searched_in_few_rounds(spark, monkeypatch):
    from cairn.sources import storage

    written, write = [], storage.write
    monkeypatch.setattr(storage, "write", lambda rows, path: written.append(path) or write(rows, path))
    side, budget = 30, 25.0
    spots = [(x * side + y, float(x), float(y)) for x in range(side) for y in range(side)]
    arcs = [(a, b, 1.0 + (a * 7 + b * 3) % 5 / 4) for a, x, y in spots for b, u, v in spots
            if abs(x - u) + abs(y - v) == 1 and (a + b) % 11]
    origins = [0, 434, 435, 899, 435]
    expected, after = {}, {}
    for a, b, cost in arcs:
        after.setdefault(a, []).append((b, cost))
    for origin in origins:
        queue = [(0.0, origin)]
        while queue:
            cost, at = heapq.heappop(queue)
            if (origin, at) not in expected and cost <= budget:
                expected[origin, at] = cost
                for b, more in after.get(at, []):
                    heapq.heappush(queue, (cost + more, b))
    got = within_reach(spark.createDataFrame(spots, "vertex_id long, x double, y double"),
                       spark.createDataFrame(arcs, "src long, dst long, cost double"),
                       spark.createDataFrame([(o,) for o in origins], "origin long"), budget, part_vertices=250).collect()
    assert len(got) == len(expected)
    assert all(abs(expected[r.origin, r.vertex] - r.cost) < 1e-9 for r in got)
    assert 2 < sum("round=" in path for path in written) < 10
