"""Benchmark items that occur in training documents.

The items form an inverted index with BM25 weights. Every document is cut into overlapping
passages, and each passage is a query. Items stand in blocks, and each posting list knows its
greatest weight in every block; a block is scored only if the sum of these bounds can reach the
threshold. Very common words are bounded by one figure per block. For every item above the
threshold, the share of its question's and its answer's word shingles in the passage decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.words import SHINGLE_WORDS, row_slices, utf8, windows, words

BLOCK_ITEMS = 16
STRIDE = 64
INDEX_BYTES = 8 << 20
_LAST_SENTENCE = re.compile(r"(?s)(.*[.!?\n])\s+(\S.*)")


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's text without its last sentence, and that sentence, which holds the answer."""
    parts = _LAST_SENTENCE.fullmatch(text.strip())
    return (parts[1], parts[2]) if parts else (text, "")


def _shingles(hashes: np.ndarray) -> tuple[int, np.ndarray]:
    size = min(SHINGLE_WORDS, len(hashes))
    return size, np.unique(windows(hashes, size)) if size else np.zeros(0, np.uint64)


class ItemIndex:
    """An inverted index of test items, each weighing 1 in all."""

    def __init__(self, items: list[tuple[object, str, str]], threshold: float,
                 k1: float = 1.2, b: float = 0.75):
        found = words(pa.array([f"{q}\n{a}" for _, q, a in items], pa.string()))
        parts = words(pa.array([x for _, q, a in items for x in (q, a)], pa.string()))
        self.ids, self.threshold = [i for i, _, _ in items], threshold
        self.parts = [_shingles(parts.hashes[low:high])
                      for low, high in zip(parts.first[:-1], parts.first[1:])]
        lengths = np.diff(found.first)
        self.stride = max(STRIDE, int(lengths.max(initial=0)))
        self.terms, term = np.unique(found.hashes, return_inverse=True)
        pairs, times = np.unique(np.stack([term, np.repeat(np.arange(len(items)), lengths)]),
                                 axis=1, return_counts=True)
        term, item = pairs
        spread = np.bincount(term, minlength=len(self.terms))
        rarity = np.log1p((len(items) - spread + 0.5) / (spread + 0.5))
        long = 1 - b + b * lengths[item] / max(1.0, lengths.mean())
        weight = rarity[term] * times * (k1 + 1) / (times + k1 * long)
        weight = weight / np.bincount(item, weight, len(items))[item]
        by_item = np.argsort(item, kind="stable")
        bounds = np.searchsorted(item[by_item], np.arange(1, len(items)))
        self.item_terms = list(zip(np.split(term[by_item], bounds), np.split(weight[by_item], bounds)))
        block = item // BLOCK_ITEMS
        self.blocks = int(block.max(initial=-1)) + 1

        # Words are common as long as all common ones together stay below half the threshold.
        self.common = np.zeros(len(self.terms), bool)
        total = np.zeros(len(items))
        for t in np.argsort(-spread, kind="stable"):
            own = slice(*np.searchsorted(term, [t, t + 1]))
            total[item[own]] += weight[own]
            if total[item[own]].max() > threshold / 2:
                break
            self.common[t] = True
        self.common_most = np.zeros(self.blocks)
        in_common = self.common[term]
        np.maximum.at(self.common_most, np.arange(len(items)) // BLOCK_ITEMS,
                      np.bincount(item[in_common], weight[in_common], len(items)))
        keys, place = np.unique(term * max(1, self.blocks) + block, return_inverse=True)
        self.bound = np.zeros(len(keys))
        np.maximum.at(self.bound, place, weight)
        self.bound_block = keys % max(1, self.blocks)
        self.first = np.searchsorted(keys // max(1, self.blocks), np.arange(len(self.terms) + 1))

    def above_threshold(self, row: np.ndarray, first: np.ndarray,
                        hashes: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Passages and items with a score above the threshold. Word i is ``hashes[i]`` of text
        ``row[i]``; passage p starts at word ``first[p]`` and takes two strides of that text."""
        at = np.searchsorted(self.terms, hashes)
        at[at == len(self.terms)] = 0
        hit = np.flatnonzero((self.terms[at] == hashes) & ~self.common[at])
        passage = np.searchsorted(first, hit, side="right") - 1
        before = passage > 0
        before[before] &= row[first[passage[before] - 1]] == row[hit[before]]
        passage = np.concatenate([passage, passage[before] - 1])
        pair = np.unique(passage * len(self.terms) + at[np.concatenate([hit, hit[before]])])
        passage, term = np.divmod(pair, len(self.terms))
        count = self.first[term + 1] - self.first[term]
        posting = np.repeat(self.first[term] - np.cumsum(count) + count, count) + np.arange(count.sum())
        cell = np.repeat(passage, count) * self.blocks + self.bound_block[posting]
        cells, place = np.unique(cell, return_inverse=True)
        most = np.bincount(place, self.bound[posting], len(cells))
        for one in cells[most + self.common_most[cells % self.blocks] >= self.threshold].tolist():
            p, block = divmod(one, self.blocks)
            end = min(first[p] + 2 * self.stride, np.searchsorted(row, row[first[p]], side="right"))
            inside = np.zeros(len(self.terms), bool)
            own = slice(first[p], end)
            inside[at[own][self.terms[at[own]] == hashes[own]]] = True
            for item in range(block * BLOCK_ITEMS, min(len(self.ids), (block + 1) * BLOCK_ITEMS)):
                terms, weights = self.item_terms[item]
                score = float(weights[inside[terms]].sum())
                if score >= self.threshold:
                    yield p, item, score

    def overlaps(self, item: int, passage: np.ndarray) -> tuple[float, float, float]:
        """The shares of an item's question, of its answer and of both that a passage holds."""
        held, sizes = [], []
        for size, shingles in self.parts[2 * item:2 * item + 2]:
            held.append(int(np.isin(shingles, windows(passage, size)).sum()) if size else 0)
            sizes.append(len(shingles))
        return (*(h / n if n else 1.0 for h, n in zip(held, sizes)), sum(held) / max(1, sum(sizes)))


def _search(index, overlap: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items: ItemIndex = index.value
        for batch in batches:
            for low, high in row_slices(utf8(batch["text"])[1]):
                part, best = batch.slice(low, high - low), {}
                found = words(part["text"])
                counts = np.diff(found.first)
                if not counts.sum():
                    continue
                row = np.repeat(np.arange(len(counts)), counts)
                passages = -(-counts // items.stride)
                first = np.repeat(found.first[:-1] - items.stride * (np.cumsum(passages) - passages),
                                  passages) + items.stride * np.arange(passages.sum())
                for p, item, score in items.above_threshold(row, first, found.hashes):
                    end = min(first[p] + 2 * items.stride, found.first[row[first[p]] + 1])
                    shares = items.overlaps(item, found.hashes[first[p]:end])
                    key = (int(row[first[p]]), item)
                    if shares[2] >= overlap and shares[::-1] > best.get(key, (0,))[:3]:
                        best[key] = (*shares[::-1], score)
                rows = [(r, items.ids[i], score, question, answer)
                        for (r, i), (_, answer, question, score) in best.items()]
                if rows:
                    r, ids, *shares = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [part["doc_id"].take(pa.array(r)), pa.array(ids, index_type(items.ids)),
                         *(pa.array(x, pa.float64()) for x in shares)],
                        ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])
    return search


def index_type(ids: list) -> pa.DataType:
    return pa.int64() if isinstance(ids[0], int) else pa.string()


def benchmark_leaks(spark: SparkSession, documents: DataFrame, benchmark: DataFrame,
                    threshold: float = 0.5, overlap: float = 0.75) -> DataFrame:
    """The benchmark items held by each document, one row per document and item.

    ``documents`` needs ``doc_id`` and ``text``; ``benchmark`` needs ``item_id`` and either
    ``question`` and ``answer`` or ``text``, whose last sentence then counts as the answer.
    ``score`` is the passage's BM25 score as a share of the item's greatest possible one;
    ``question_overlap`` and ``answer_overlap`` are the shares of their five-word shingles found
    in the passage. An item is held if its score reaches ``threshold`` and both parts together
    reach ``overlap``. Items and documents with a null or empty text match nothing.

    The items are indexed in blocks of about 8 MB of text, and each block is one pass over the
    documents, so that no index outgrows an executor.
    """
    if "question" in benchmark.columns and "answer" in benchmark.columns:
        items = benchmark.select("item_id", "question", "answer")
        length = F.length(F.concat_ws(" ", "question", "answer"))
    else:
        items, length = benchmark.select("item_id", "text"), F.length("text")
    whole = items.schema["item_id"].dataType.simpleString() in ("tinyint", "smallint", "int", "bigint")
    items = items.where("item_id is not null") \
        .withColumn("item_id", F.col("item_id").cast("long" if whole else "string"))
    blocks = 1 + (items.agg(F.sum(length)).first()[0] or 0) // INDEX_BYTES
    texts = documents.select("doc_id", "text")
    schema = (f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, "
              f"item_id {'long' if whole else 'string'}, score double, "
              "question_overlap double, answer_overlap double")
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).distinct().collect()
        entries = [(r[0], r[1] or "", r[2] or "") if len(r) == 3 else (r[0], *question_and_answer(r[1] or ""))
                   for r in sorted(rows, key=lambda r: (r[0], str(r[1])))]
        entries = [x for x in entries if (x[1] + x[2]).strip()]
        if entries:
            index = spark.sparkContext.broadcast(ItemIndex(entries, threshold))
            found = found.unionByName(texts.mapInArrow(_search(index, overlap), schema))
    return found


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The items of a folder's benchmark that its documents hold."""
    return benchmark_leaks(spark, spark.read.parquet(f"{folder}/documents.parquet"),
                           spark.read.parquet(f"{folder}/benchmark.parquet"))
