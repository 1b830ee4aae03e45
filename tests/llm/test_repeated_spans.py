"""Removal of repeated word runs against a plain search of every run."""

from __future__ import annotations

import numpy as np

from cairn.llm.repeated_spans import remove_repeated_spans, shared_paths


def expected(rows: list[tuple], size: int = 13) -> set[tuple]:
    first: dict = {}
    for doc_id, text in rows:
        words = (text or "").encode().split()
        for k in range(len(words) - size + 1):
            if doc_id is not None:
                run = tuple(words[k:k + size])
                first[run] = min(first.get(run, doc_id), doc_id)
    out = set()
    for doc_id, text in rows:
        words = (text or "").encode().split()
        stays = [True] * len(words)
        for k in range(len(words) - size + 1):
            if doc_id is not None and first[tuple(words[k:k + size])] < doc_id:
                stays[k:k + size] = [False] * size
        kept = b" ".join(w for w, s in zip(words, stays) if s).decode()
        out.add((doc_id, len(words), stays.count(False), kept))
    return out


def check(spark, rows):
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS seed", "0 AS place")
    got = [tuple(row) for row in remove_repeated_spans(spark, documents).collect()]
    assert len(got) == len(rows)
    assert set(got) == expected(rows)


def test_equals_a_search_of_every_run(spark):
    rng = np.random.default_rng(11)
    # Made-up texts from few words, so that runs repeat, branch and overlap in many ways.
    passages = [[f"w{x}" for x in rng.integers(0, 400, n)] for n in (13, 14, 30, 80, 200)]
    rows = []
    for doc_id in rng.permutation(150).tolist():
        words = []
        for _ in range(rng.integers(0, 5)):
            own = passages[rng.integers(len(passages))]
            low = rng.integers(0, len(own) - 12)
            words += own[low:rng.integers(low, len(own)) + 1] + [f"u{x}" for x in rng.integers(0, 9, rng.integers(0, 4))]
        rows.append((doc_id, " \n".join(words)))
    check(spark, rows)


def test_odd_rows(spark):
    long = " ".join(f"word{k % 5000}" for k in range(60_000))
    run = " ".join(f"é{k}" for k in range(13))
    check(spark, [(1, None), (2, ""), (3, " \t"), (4, run), (4, run), (5, run.upper()), (6, f"{run} {run}"),
                  (7, run.replace(" ", "\v")), (8, " ".join(run.split()[:12])), (None, run), (9, long),
                  (10, f"x {long} y"), (11, run.replace(" ", " "))])


def test_empty_table(spark):
    assert remove_repeated_spans(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_unbranched_runs_are_one_path(spark):
    # Edges 1-2-3-4 in documents 1 and 2; document 3 leaves the path after edge 2.
    rows = [(e, d, e - 1) for d in (1, 2) for e in (1, 2, 3, 4)] + [(1, 3, 0), (2, 3, 1), (9, 3, 2)]
    paths = shared_paths(spark.createDataFrame(rows, "edge long, doc_id long, place int")).collect()
    assert {(p.edge, p.source_id, p.place, p.n_words) for p in paths} == {(1, 1, 0, 14), (3, 1, 2, 14)}
