"""Held-out accuracy of language identification, and leaked benchmark items."""

from __future__ import annotations

from pyspark.sql import functions as F

from cairn.llm.benchmark_leaks import benchmark_leaks, question_and_answer
from cairn.llm.language import document_languages, identify_language, learn_languages


def test_held_out_accuracy(spark, small_folder):
    truth = spark.read.parquet(f"{small_folder}/documents.parquet").select("doc_id", "lang")
    held = document_languages(spark, small_folder).where("held_out").join(truth, "doc_id")
    right, every = held.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int")), F.count("*")).first()
    assert every > 100 and right > 0.97


def test_languages_of_odd_rows(spark, odd_documents, odd_rows, no_documents):
    profiles = learn_languages(odd_documents)
    found = identify_language(odd_documents.withColumn("score", F.lit("old")), profiles).collect()
    assert len(found) == len(odd_rows) and profiles.names == ["de", "en"]
    assert all((r.lang_pred == "und") == (not any(c.isalpha() for c in r.text or "")) for r in found)
    assert all(0 <= r.score <= 1 for r in found)
    none = learn_languages(no_documents)
    assert {r.lang_pred for r in identify_language(odd_documents, none).collect()} == {"und"}


def test_every_whole_item_is_found(spark, small_folder):
    documents = spark.read.parquet(f"{small_folder}/documents.parquet")
    benchmark = spark.read.parquet(f"{small_folder}/benchmark.parquet")
    items = {r.item_id: " ".join(r.text.split()) for r in benchmark.collect()}
    texts = {r.doc_id: " ".join(r.text.split()) for r in documents.collect()}
    whole = {(d, i) for d, text in texts.items() for i, item in items.items() if item in text}
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks(spark, documents, benchmark).collect()}
    assert whole and whole <= found
    assert all(items[i].split()[3] in texts[d] for d, i in found)


def test_leaks_of_odd_rows(spark, odd_documents, odd_rows, no_documents):
    items = spark.createDataFrame([("x", odd_rows[0][1], "yes"), ("y", None, ""), (None, "a b", "c"),
                                   ("z", "never said by anyone here", "no")],
                                  "item_id string, question string, answer string")
    held = {r.doc_id for r in benchmark_leaks(spark, odd_documents, items).collect() if r.item_id == "x"}
    assert 0 in held and 10 not in held
    assert benchmark_leaks(spark, no_documents, items).count() == 0
    assert benchmark_leaks(spark, odd_documents, items.limit(0)).count() == 0
    assert question_and_answer("What is it? A cat.") == ("What is it?", "A cat.")
