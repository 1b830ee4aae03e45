"""Draw the documents that are most like a target set, by importance resampling.

Documents and target texts are compared by their runs of one to three words, hashed into a fixed
number of buckets. A bucket's gain tells how much more often the target has it. A document's
weight is the sum of the gains of its runs; with Gumbel noise added, the documents of highest score
are a sample without replacement in proportion to the exponential of the weights.

The score that just makes the sample is found by weighted median of medians: each partition names
the median of the keys still in question, the median of these by number of keys is the next pivot,
and the side of the pivot that cannot hold the cutoff is out. Only the winners are sorted.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from itertools import islice
from typing import Any, NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.staging import Staging
from cairn.llm.words import utf8
from cairn.operators.relational import assign_dense_ids

LONGEST_RUN = 3
WORDS_AT_ONCE = 1 << 16
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def _buckets(text: bytes, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """The buckets of all runs of words, part by part, each with its number of words.

    A checksum continues from that of the run's first words, so no run is put together."""
    found, before = _WORD.finditer(text.lower()), []
    while new := [b" " + match[0] for match in islice(found, WORDS_AT_ONCE)]:
        spaced = before + new
        runs = [crc32(word[1:]) for word in spaced]
        out = [runs[len(before):]]
        for size in range(1, LONGEST_RUN):
            runs = list(map(crc32, spaced[size:], runs))
            out.append(runs[max(0, len(before) - size):])
        yield len(new), np.fromiter((x for part in out for x in part), np.int64) % buckets
        before = spaced[1 - LONGEST_RUN:]


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    data, at = utf8(batch["text"])
    return (data[low:high].tobytes() for low, high in zip(at[:-1], at[1:]))


def _count_buckets(buckets: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in _texts(batch):
                for _, found in _buckets(text, buckets):
                    total += np.bincount(found, minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])
    return count


def bucket_counts(texts: DataFrame, buckets: int) -> list[int]:
    """How many runs of words fall into each bucket; ``buckets`` numbers, however many texts."""
    rows = texts.select("text").mapInArrow(_count_buckets(buckets), "bucket long, n long") \
        .groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    found = {row["bucket"]: row["n"] for row in rows}
    return [found.get(bucket, 0) for bucket in range(buckets)]


def bucket_gains(common: list[int], target: list[int]) -> np.ndarray:
    """A thousand times the logarithm of how much more often the target has each bucket."""
    of_common, of_target = sum(common) + len(common), sum(target) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * of_common / ((s + 1) * of_target)))
                     for s, t in zip(common, target)], np.int64)


def _weigh(gains: np.ndarray):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in _texts(batch):
                n_words = n_features = weight = 0
                for new, found in _buckets(text, len(gains)):
                    n_words, n_features = n_words + new, n_features + len(found)
                    weight += int(gains[found].sum())
                rows.append((n_words, n_features, weight))
            columns = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, pa.int64()) for c in columns)],
                ["doc_id", "n_words", "n_features", "weight"])
    return weigh


class Key(NamedTuple):
    """A place in the order of documents: higher scores first, then smaller ids."""

    score: int
    doc_id: Any


def _before(key: Key, score, doc_id):
    return (score > key.score) | ((score == key.score) & (doc_id < key.doc_id))


def _after(key: Key, score, doc_id):
    return (score < key.score) | ((score == key.score) & (doc_id > key.doc_id))


def _medians(pivot: Key | None):
    """For each side of the pivot, how many keys a partition has there, and their median."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [batch for batch in batches if batch.num_rows]
        if not parts:
            return
        keys = pa.Table.from_batches(parts)
        keys = keys.take(pc.sort_indices(keys, [("score", "descending"), ("doc_id", "ascending")]))
        low = high = len(keys)
        if pivot is not None:
            same = pc.equal(keys["score"], pivot.score)
            ahead = pc.or_(pc.greater(keys["score"], pivot.score),
                           pc.and_(same, pc.less(keys["doc_id"], pivot.doc_id)))
            low = pc.sum(ahead).as_py()
            high = low + pc.sum(pc.and_(same, pc.equal(keys["doc_id"], pivot.doc_id))).as_py()
        for side, start, end in ((0, 0, low), (1, low, high), (2, high, len(keys))):
            if end > start:
                yield from keys.slice((start + end) // 2, 1).append_column("side", pa.array([side], pa.int32())) \
                    .append_column("n", pa.array([end - start], pa.int64())).combine_chunks().to_batches()
    return find


def _weighted_median(found: list) -> Key:
    found.sort(key=lambda row: (-row["score"], row["doc_id"]))
    half = sum(row["n"] for row in found) / 2
    for row in found:
        half -= row["n"]
        if half <= 0:
            return Key(row["score"], row["doc_id"])


def cutoff_key(keys: DataFrame, rank: int) -> Key | None:
    """The key at place ``rank`` (from 1) of ``keys (score, doc_id)``, or None if there are fewer.

    Each round reads the keys still in question and drops at least about a quarter of them. The
    driver sees at most three rows of a partition."""
    kind = keys.schema["doc_id"].dataType.simpleString()
    left, pivot = keys, None
    while True:
        found = left.mapInArrow(_medians(pivot), f"score long, doc_id {kind}, side int, n long").collect()
        sides = [[row for row in found if row["side"] == side] for side in range(3)]
        ahead, same, _ = (sum(row["n"] for row in side) for side in sides)
        if pivot is None:
            if rank > ahead or rank < 1:
                return None
            side = 0
        elif ahead < rank <= ahead + same:
            return pivot
        else:
            side = 0 if rank <= ahead else 2
            rank -= 0 if side == 0 else ahead + same
            inside: Callable[..., Column] = _before if side == 0 else _after
            left = left.where(inside(pivot, F.col("score"), F.col("doc_id")))
        pivot = _weighted_median(sides[side])


def sample_like_target(spark: SparkSession, documents: DataFrame, target: DataFrame, percent: int = 5,
                       least_words: int = 20, buckets: int = 10_000, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents, preferring those like the texts of ``target``.

    ``documents`` needs ``doc_id`` and ``text``, ``target`` needs ``text``. Returns, for every
    row of ``documents``: ``doc_id``, ``n_words``, ``n_features`` (runs of one to three words),
    ``weight``, ``score``, and ``rank`` (1 for the highest score; null if not drawn). Words are runs
    of ASCII letters and digits and of all other characters beyond ASCII; only A-Z is lower-cased.

    Documents of fewer than ``least_words`` words get a score, but are neither drawn nor counted
    for the percentage; the same holds for rows with a null doc_id. A null text has no words. Equal
    scores go to the smaller doc_id. A repeated row is drawn as a document of its own. The noise
    depends on ``seed`` and doc_id alone, so reruns agree. An empty target prefers rare runs; an
    empty table gives an empty result.
    """
    staging, texts = Staging(spark, "target-sampling"), documents.select("doc_id", "text")
    gains = bucket_gains(bucket_counts(texts, buckets), bucket_counts(target, buckets))
    kind = texts.schema["doc_id"].dataType.simpleString()
    name = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), name), 256), 1, 8)
    chance = (F.conv(digits, 16, 10).cast("long") + 0.5) / 4294967296
    scored = staging.save(
        texts.mapInArrow(_weigh(gains), f"doc_id {kind}, n_words long, n_features long, weight long")
        .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))))

    able = (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()
    wanted = scored.where(able).count() * percent // 100
    last = cutoff_key(scored.where(able).select("score", "doc_id"), wanted)
    if last is None:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    out = ~able | _after(last, F.col("score"), F.col("doc_id"))
    ranked = assign_dense_ids(scored.where(~out), [F.desc("score"), F.asc("doc_id")], "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return ranked.unionByName(scored.where(F.coalesce(out, F.lit(True))).withColumn("rank", F.lit(None).cast("long")))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a twentieth of a folder's documents, preferring those like its benchmark texts."""
    return sample_like_target(spark, spark.read.parquet(f"{folder}/documents.parquet"),
                              spark.read.parquet(f"{folder}/benchmark.parquet")) \
        .select("doc_id", "n_features", "weight", "score", "rank")
