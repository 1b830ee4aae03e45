"""Relational helpers: gap-free ids and newest version per key."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cairn.operators.relational import assign_dense_ids, latest_by_key


def test_dense_ids_follow_the_order_without_gaps(spark):
    rng = random.Random(7)
    keys = [f"k{rng.randrange(10**6):07d}" for _ in range(500)]
    keys = sorted(set(keys))
    shuffled = keys[:]
    rng.shuffle(shuffled)
    for parts in (1, 3, 8):
        df = spark.createDataFrame([(k,) for k in shuffled], "key string").repartition(parts)
        got = assign_dense_ids(df, ["key"], "n", partitions=parts).orderBy("n").collect()
        assert [r["n"] for r in got] == list(range(1, len(keys) + 1))
        assert [r["key"] for r in got] == keys


def test_dense_ids_on_empty_input(spark):
    df = spark.createDataFrame([], "key string")
    assert assign_dense_ids(df, ["key"], "n").count() == 0


def test_latest_by_key_keeps_whole_newest_rows(spark):
    rows = [("a", 1, "old"), ("a", 3, "new"), ("a", 2, "mid"), ("b", 5, "only"), ("b", 5, "only"),
            ("c", 0, None)]
    df = spark.createDataFrame(rows, "id string, version int, payload string").repartition(4)
    got = {r["id"]: (r["version"], r["payload"]) for r in latest_by_key(df, "id").collect()}
    assert got == {"a": (3, "new"), "b": (5, "only"), "c": (0, None)}
    assert latest_by_key(df, "id").columns == df.columns
    assert latest_by_key(df, "id").where(F.col("id") == "b").count() == 1
