"""Merging newer rows into a table whose parts are rewritten one by one."""

from __future__ import annotations

import random

from cairn.sources import storage
from cairn.sources.newest import merge_newest, newest_rows

ROWS = "id string, version int, note string"


def _rows(table):
    return sorted(map(tuple, table.collect()), key=repr)


def test_only_parts_with_newer_rows_are_written(spark, tmp_path):
    root = str(tmp_path / "t")
    start = [(f"k{i}", 1, "old") for i in range(500)]
    assert len(merge_newest(spark.createDataFrame(start, ROWS), root, parts=16)) == 16
    batch = spark.createDataFrame([("k7", 2, "new"), ("k8", 1, "equal"), ("k9", 0, "older")], ROWS)
    assert len(merge_newest(batch, root)) == 1
    assert merge_newest(batch, root) == [] and len(storage.complete_parts(spark, root, "v=")) == 2
    assert _rows(newest_rows(spark, root)) == sorted(
        [r for r in start if r[0] != "k7"] + [("k7", 2, "new")])
    assert _rows(newest_rows(spark, root, before=1)) == sorted(start)


def test_batches_in_any_order_equal_one_pass(spark, tmp_path):
    rng = random.Random(4)
    keys = [None, "", *"abcdefgh"]
    # One row for each key and version; some are delivered again and again.
    rows = [(k, v, f"{k}{v}") for k in keys for v in (None, 0, 1, 2, 5)]
    expected = {}
    seen = [rng.choice(rows) for _ in range(60)]
    for row in seen:
        if row[0] not in expected or (row[1] is not None and (expected[row[0]][1] is None or row[1] > expected[row[0]][1])):
            expected[row[0]] = row
    for start in range(0, 60, 15):
        merge_newest(spark.createDataFrame(seen[start:start + 15], ROWS), str(tmp_path / "t"), parts=4)
    assert _rows(newest_rows(spark, str(tmp_path / "t"))) == sorted(expected.values(), key=repr)


def test_a_stopped_merge_is_not_seen_and_can_be_repeated(spark, tmp_path):
    root = str(tmp_path / "t")
    merge_newest(spark.createDataFrame([("a", 1, "x"), ("b", 1, "x")], ROWS), root, generation=0)
    update = spark.createDataFrame([("a", 2, "y")], ROWS)
    merge_newest(update, root, generation=1)
    (tmp_path / "t" / f"v={1:012d}" / "_SUCCESS").unlink()
    assert _rows(newest_rows(spark, root)) == [("a", 1, "x"), ("b", 1, "x")]
    merge_newest(update, root, generation=1)
    merge_newest(update, root, generation=1)
    assert _rows(newest_rows(spark, root)) == [("a", 2, "y"), ("b", 1, "x")]


def test_an_empty_first_merge_makes_an_empty_table(spark, tmp_path):
    root = str(tmp_path / "t")
    assert newest_rows(spark, root) is None
    assert merge_newest(spark.createDataFrame([], ROWS), root) == []
    assert newest_rows(spark, root).columns == ["id", "version", "note"] and newest_rows(spark, root).isEmpty()
    assert merge_newest(spark.createDataFrame([("a", 1, "x")], ROWS), root)
    assert newest_rows(spark, root).count() == 1
