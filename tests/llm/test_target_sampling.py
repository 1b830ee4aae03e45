"""Sampling towards a target against a plain calculation of every score."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn.llm import target_sampling as sampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def features(text: str | None) -> tuple[int, list[int]]:
    words = WORD.findall((text or "").translate(LOWER))
    return len(words), [crc32(" ".join(words[k:k + n]).encode()) % 10_000
                        for n in (1, 2, 3) for k in range(len(words) - n + 1)]


def expected(rows: list[tuple], target: list[str], percent: int) -> dict:
    common, wanted = Counter(), Counter()
    for _, text in rows:
        common.update(features(text)[1])
    for text in target:
        wanted.update(features(text)[1])
    of_common, of_target = common.total() + 10_000, wanted.total() + 10_000
    out = {}
    for doc_id, text in rows:
        n_words, found = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * of_common / ((common[b] + 1) * of_target)))
                     for b in found)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[doc_id] = [n_words, len(found), weight, weight + noise, None]
    able = sorted((-row[3], doc_id) for doc_id, row in out.items() if row[0] >= 20)
    for k, (_, doc_id) in enumerate(able[:percent * len(able) // 100]):
        out[doc_id][4] = k + 1
    return out


@pytest.mark.parametrize("words_at_once", [7, 1 << 16])
def test_equals_a_plain_calculation(spark, monkeypatch, words_at_once):
    monkeypatch.setattr(sampling, "WORDS_AT_ONCE", words_at_once)
    rng = np.random.default_rng(3)
    # Made-up texts; the target prefers the first words.
    words = [f"{a}{b}" for a in ("Da", "né", "7", "漢") for b in "abcdefgh"]
    rows = [(int(k), "-".join(rng.choice(words, rng.integers(0, 70)))) for k in rng.permutation(300)]
    rows += [(900, None), (901, ""), (902, "a " * 30_000)]
    target = [" ".join(rng.choice(words[:9], 30)) for _ in range(20)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS score", "2 AS rank")
    # Workers import the module afresh, so the smaller parts are compared in this process.
    got = {row[0]: list(row)[1:] for row in sampling.sample_like_target(
        spark, documents.repartition(7), spark.createDataFrame([(t,) for t in target], "text string"), 30).collect()}
    assert got == expected(rows, target, 30)
    for _, text in rows:
        parts = list(sampling._buckets((text or "").encode(), 10_000))
        assert sum(new for new, _ in parts) == features(text)[0]
        assert sorted(int(b) for _, found in parts for b in found) == sorted(features(text)[1])


def test_cutoff_equals_sorting(spark):
    rng = np.random.default_rng(8)
    rows = [(int(s), int(i)) for s, i in zip(rng.integers(0, 40, 500), rng.integers(0, 300, 500))]
    keys = spark.createDataFrame(rows, "score long, doc_id long").repartition(6)
    ordered = sorted(rows, key=lambda key: (-key[0], key[1]))
    for rank in (1, 2, 77, 250, 499, 500):
        assert tuple(sampling.cutoff_key(keys, rank)) == ordered[rank - 1]
    assert sampling.cutoff_key(keys, 0) is None and sampling.cutoff_key(keys, 501) is None


def test_odd_rows(spark):
    text = " ".join(f"word{k}" for k in range(25))
    documents = spark.createDataFrame([(5, text), (5, text), (None, text), (6, text), (7, None)],
                                      "doc_id long, text string")
    target = spark.createDataFrame([], "text string")
    rows = sampling.sample_like_target(spark, documents, target, percent=67).collect()
    assert len(rows) == 5 and sorted(row["rank"] for row in rows if row["rank"]) == [1, 2]
    assert all(row["rank"] is None for row in rows if row["doc_id"] in (None, 7))
    none = documents.where(F.lit(False))
    assert sampling.sample_like_target(spark, none, target).count() == 0
