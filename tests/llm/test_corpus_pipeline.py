"""The whole way from documents to a training mix. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.conftest import COLUMNS, sentence


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame(
        [("x", "zug yok wep lam dov kir nal mub sef rit pog hun?", "tak vel jor")],
        "item_id string, question string, answer string")


def run(spark, folder, documents, benchmark):
    documents.write.parquet(f"{folder}/documents.parquet")
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(folder))


def test_each_stage_takes_effect_and_clean_documents_stay(spark, tmp_path, benchmark):
    rng = random.Random(8)
    texts = {k: sentence(rng, 80) for k in range(40)}
    near = texts[3].split()
    near[40] = "changed"
    item = benchmark.first()
    texts |= {50: " ".join(near), 51: texts[4], 52: None, 53: "123 456",
              54: f"{sentence(rng, 30)} {item.question} {item.answer} {sentence(rng, 30)}",
              55: f"{texts[5]}\n{sentence(rng, 60)}",
              56: " ".join("".join(rng.choice("αβγδεζηθικλμνξοπ") for _ in range(5)) for _ in range(90))}
    rows = [(k, t, None if k == 56 else "aa", "ab"[k % 2], len(t or "")) for k, t in texts.items()]
    mixed = run(spark, tmp_path, spark.createDataFrame(rows, COLUMNS), benchmark).collect()
    kept = {r.doc_id: r.text for r in mixed}
    assert not kept.keys() & {50, 51, 52, 53, 54, 56}
    assert 55 not in kept or kept[55] == texts[55].split("\n")[1]
    # The mix may leave out documents of the source that has more than its share.
    assert {k for k in range(1, 40, 2)} <= kept.keys()
    assert all(kept[k] == texts[k] for k in kept if k != 55)


def test_texts_keep_their_language_at_every_length(spark):
    rng = random.Random(9)
    known = sentence(rng, 400)
    texts = [known, "Abe.", "ha ha " * 300, known[:199], known[:201], "πλκ ξοπ " * 200]
    docs = spark.createDataFrame(
        [(k, t, None if "π" in t else "aa", "a", len(t)) for k, t in enumerate(texts)], COLUMNS)
    assert {r.doc_id for r in corpus_pipeline.known_languages(spark, docs, "").collect()} == {0, 1, 2, 3, 4}


def test_odd_and_empty_tables(spark, tmp_path, odd_documents, no_documents, benchmark):
    assert run(spark, tmp_path / "odd", odd_documents, benchmark).count() > 0
    assert run(spark, tmp_path / "none", no_documents, benchmark.limit(0)).count() == 0
