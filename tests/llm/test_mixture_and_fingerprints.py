"""Source mixing against stepwise water-filling, and sketches against full sets."""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import functions as F

from cairn.llm import fingerprints as fp
from cairn.llm.mixture import mix_documents, mix_plan
from tests.llm.test_near_duplicates import shingles


def stepwise_targets(sizes: dict, weights: dict, epochs: float) -> dict:
    """Clamp what is above its ceiling and share the excess by weight, until nothing is."""
    total, clamped = float(sum(sizes.values())), {}
    while True:
        left, open_weight = total - sum(clamped.values()), sum(w for s, w in weights.items() if s not in clamped)
        targets = {s: clamped.get(s, left * w / open_weight if open_weight else 0) for s, w in weights.items()}
        above = {s: epochs * sizes[s] for s in sizes if s not in clamped and targets[s] > epochs * sizes[s]}
        if not above:
            return targets
        clamped |= above


def check(spark, documents):
    plan = mix_plan(spark, documents).collect()
    texts = {r.doc_id: r.text for r in documents.select("doc_id", "text").collect()}
    assert len(plan) == documents.count()
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in plan:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")) and r.taken <= 3 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        largest[r.source] = max(largest[r.source], r.size)
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = stepwise_targets(sizes, {s: k % 3 + 1 for k, s in enumerate(names)}, 3)
    for r in plan:
        assert abs(r.target - targets[r.source]) < 1e-6 * max(1, r.target) and r.source_size == sizes[r.source]
    assert all(abs(taken[s] - targets[s]) <= largest[s] for s in sizes)
    assert sorted(plan, key=str) == sorted(mix_plan(spark, documents).collect(), key=str)


def test_mix_of_the_small_tables(spark, small_folder):
    check(spark, spark.read.parquet(f"{small_folder}/documents.parquet"))


def test_mix_of_odd_rows(spark, odd_documents, no_documents):
    check(spark, odd_documents)
    assert mix_plan(spark, no_documents).count() == 0
    weights = spark.createDataFrame([("a", 1.0)], "source string, weight double")
    assert {r.source for r in mix_documents(spark, odd_documents, weights).collect()} == {"a"}


def test_sketches(spark, odd_documents, odd_rows):
    rows = odd_documents.dropDuplicates(["doc_id"]).select("doc_id", fp.sketch("text").alias("sketch"))
    first = rows.where("doc_id = 0").select(F.col("sketch").alias("other"))
    sets = {r[0]: shingles(r[1]) for r in odd_rows}
    found = rows.join(F.broadcast(first)).select(
        "doc_id", fp.resemblance(F.col("sketch"), F.col("other")).alias("near"),
        fp.containment(F.col("sketch"), F.col("other")).alias("held"),
        fp.distinct_shingles(F.col("sketch")).alias("n"), fp.as_text(F.col("sketch")).alias("text")).collect()
    texts = {r.doc_id: r.text for r in found}
    for r in found:
        own, other = sets[r.doc_id], sets[0]
        assert abs(r.near - len(own & other) / len(own | other)) < 0.15
        assert abs(r.held - (len(own & other) / len(own) if own else 1)) < 0.2
        assert r.n == len(own) if len(own) < fp.K else abs(r.n / len(own) - 1) < 0.35
        assert (r.text == texts[0]) == (own == other)


def test_merged_parts_equal_the_whole(spark):
    parts = spark.range(0, 3000).select((F.col("id") % 3).alias("doc_id"),
                                        F.sort_array(F.array(F.xxhash64("id"), F.xxhash64(F.col("id") % 7))).alias("sketch"))
    whole = parts.groupBy("doc_id").agg(F.slice(F.sort_array(F.array_distinct(F.flatten(
        F.collect_list("sketch")))), 1, fp.K).alias("sketch"))
    assert sorted(fp.merge_parts(parts, "doc_id").collect()) == sorted(whole.collect())


def test_documents_without_an_id_are_mixed_too(spark):
    documents = spark.createDataFrame([(None, "a b c", "x", 9), (1, "d e f", "x", 9)],
                                      "doc_id long, text string, source string, repetition int")
    mixed = mix_documents(spark, documents)
    assert {(r.doc_id, r.text, r.repetition) for r in mixed.collect()} == {(None, "a b c", 1), (1, "d e f", 1)}
    assert sorted(mixed.columns) == sorted(documents.columns)
