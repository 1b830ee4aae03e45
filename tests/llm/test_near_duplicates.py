"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import re
from itertools import combinations

from pyspark.sql import functions as F

from cairn.llm import near_duplicates as module
from cairn.llm.near_duplicates import near_duplicates, search_blocks


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def expected_groups(rows: list[tuple[int, str | None]]) -> dict[int, int]:
    sets, group = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}

    def top(i: int) -> int:
        while group[i] != i:
            i = group[i]
        return i

    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((top(a), top(b)))
            group[high] = low
    return {i: top(i) for i in group}


def check(spark, documents, rows):
    found = near_duplicates(spark, documents).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.component_id for r in found} == expected_groups(rows)
    sizes = {i: len(shingles(t)) for i, t in rows}
    assert all(r.n_shingles == sizes[r.doc_id] and r.kept == (r.doc_id == r.component_id) for r in found)


def test_groups_equal_those_of_all_pairs(spark, odd_documents, odd_rows):
    check(spark, odd_documents, [(r[0], r[1]) for r in odd_rows])


def test_groups_of_the_small_tables(spark, small_folder):
    documents = spark.read.parquet(f"{small_folder}/documents.parquet")
    check(spark, documents, [(r.doc_id, r.text) for r in documents.select("doc_id", "text").collect()])


def test_searches_stay_small_in_a_bucket_of_many_components(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_BYTES", 100_000)
    nodes = spark.range(300).select(F.col("id").alias("node"))
    placed = nodes.select(F.lit(1).alias("bucket"), "node", F.col("node").alias("component"))
    sets = nodes.withColumn("shingles", F.repeat(F.lit("x"), F.lit(4000)).cast("binary"))
    blocks = search_blocks(placed, sets, nodes.withColumn("signature", F.lit(b"")))
    group = blocks.groupBy("query_block", "target_block").agg(F.sum(F.length("shingles")).alias("bytes"))
    assert group.agg(F.max("bytes")).first()[0] < 400_000
    pairs = blocks.where("is_query").alias("q").join(blocks.where("is_target").alias("t"), ["query_block", "target_block"])
    assert pairs.where("q.node <> t.node").count() == 299 * 299


def test_groups_do_not_depend_on_the_block_size(spark, odd_documents, odd_rows, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_BYTES", 2_000)
    check(spark, odd_documents, [(r[0], r[1]) for r in odd_rows])


def test_no_documents(spark, no_documents):
    assert near_duplicates(spark, no_documents).count() == 0
