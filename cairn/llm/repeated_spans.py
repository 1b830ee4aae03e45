"""Take out word runs that an earlier document has, found as paths of a de Bruijn graph.

Every run of ``size`` words is an edge of the graph, from its first words to its last. An edge's
source is the first document that has it. Where each edge is always followed by the next one, the
two lie on one path, so a passage of hundreds of words that thousands of documents share is a
single row. Each document that has a path's first edge has the whole path; before its words are
taken out, they are compared with the words at the path's source.

Only edges that may repeat are stored. Each run of words names the least hash among the short
sequences in it; equal runs name equal ones, so a run whose choice nobody shares is unique.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.llm.staging import Staging
from cairn.llm.words import Words, row_slices, utf8, windows, words

SIZE = 13
SEED_WORDS = 7


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for batch in batches:
        for low, high in row_slices(utf8(batch["text"])[1]):
            part = batch.slice(low, high - low)
            yield part, words(part["text"], lower=False)


def _chosen(found: Words, size: int) -> tuple[np.ndarray, ...]:
    """Where each run of ``size`` words begins, its text, where its chosen sequence begins, and the
    hashes of all sequences."""
    text = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
    start = np.flatnonzero(found.first[1:][text] - np.arange(len(text)) >= size)
    keys = windows(found.hashes, SEED_WORDS)
    if not len(start):
        return start, start, start, keys
    around = np.lib.stride_tricks.sliding_window_view(keys, size - SEED_WORDS + 1)
    return start, text[start], start + around[start].argmin(axis=1), keys


def _seeds(size: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found in _slices(batches):
            _, text, chosen, keys = _chosen(found, size)
            new = np.flatnonzero(np.diff(chosen, prepend=-1))
            text, chosen = text[new], chosen[new]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[chosen].view(np.int64)), part["doc_id"].take(pa.array(text)),
                 pa.array((chosen - found.first[text]).astype(np.int32))], ["seed", "doc_id", "place"])
    return find


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted seeds, those with an equal neighbour. The first and last of a batch always pass,
    since their neighbours are not in sight."""
    for batch in batches:
        if batch.num_rows:
            seed = batch["seed"].to_numpy()
            same = seed[1:] == seed[:-1]
            yield batch.select(["doc_id", "place"]).filter(
                pa.array(np.append(True, same) | np.append(same, True)))


def _edges(size: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """All runs of words whose chosen sequence is in ``places``."""
        for part, found in _slices(batches):
            start, text, chosen, _ = _chosen(found, size)
            places = part["places"]
            wanted = np.zeros(len(found.hashes) + 1, bool)
            at = found.first[:-1][pc.list_parent_indices(places).to_numpy()] + places.flatten().to_numpy()
            wanted[at[at < len(wanted)]] = True
            some = wanted[chosen]
            start, text = start[some], text[some]
            yield pa.RecordBatch.from_arrays(
                [pa.array(windows(found.hashes, size)[start].view(np.int64)),
                 part["doc_id"].take(pa.array(text)),
                 pa.array((start - found.first[text]).astype(np.int32))], ["edge", "doc_id", "place"])
    return find


def _digest(some_words: list[bytes]) -> bytes:
    return blake2b(b" ".join(some_words), digest_size=16).digest()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the words of each path are, from the text of its source."""
    for batch in batches:
        edges, digests = [], []
        for text, paths in zip(batch["text"], batch["paths"].to_pylist()):
            own = text.as_py().encode().split()
            for path in paths:
                edges.append(path["edge"])
                digests.append(_digest(own[path["place"]:path["place"] + path["n_words"]]))
        yield pa.RecordBatch.from_arrays([pa.array(edges, pa.int64()), pa.array(digests, pa.binary())],
                                         ["edge", "digest"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words of the spans that are really there."""
    for batch in batches:
        total, removed, kept = [], [], []
        for text, spans in zip(batch["text"], batch["spans"].to_pylist()):
            own = (text.as_py() or "").encode().split()
            stays = np.ones(len(own), bool)
            for span in spans or ():
                place = slice(span["place"], span["place"] + span["n_words"])
                if _digest(own[place]) == span["digest"]:
                    stays[place] = False
            total.append(len(own))
            removed.append(len(own) - int(stays.sum()))
            kept.append(b" ".join(own[i] for i in np.flatnonzero(stays)) if removed[-1] else b" ".join(own))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])


def _sources(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where sorted edges come first, the last document that has them, and fingerprints of their
    places. Edges of one document only are left out, unless a batch ends in them."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        rows = rows if last is None else pa.concat_tables([last, rows])
        # A repeated row of documents repeats its places, too; they count once.
        place, edge = rows["here"].to_numpy(), rows["edge"].to_numpy()
        new = np.append(last is None, (place[1:] != place[:-1]) | (edge[1:] != edge[:-1]))
        last, rows = rows.slice(len(rows) - 1), rows.filter(pa.array(new))
        if not len(rows):
            continue
        edge = rows["edge"].to_numpy()
        first = np.flatnonzero(np.append(True, edge[1:] != edge[:-1]))
        end = np.append(first[1:], len(edge)) - 1
        heads, tails = rows.take(pa.array(first)), rows["doc_id"].take(pa.array(end))
        inner = np.ones(len(first), bool)
        inner[[0, -1]] = False
        several = pc.not_equal(heads["doc_id"], tails).to_numpy()
        prints = [pa.array(np.bitwise_xor.reduceat(rows[c].to_numpy(), first)) for c in ("here", "before")]
        yield from pa.table([heads["edge"], heads["doc_id"], heads["place"], tails, *prints],
                            ["edge", "doc_id", "place", "last_id", "here", "before"]) \
            .filter(pa.array(several | ~inner)).combine_chunks().to_batches()


def shared_paths(edges: DataFrame, size: int = SIZE) -> DataFrame:
    """Compact ``edges (edge, doc_id, place)`` that several documents have into unbranched paths.

    One row per path: its first ``edge``, its source ``source_id``, ``place`` and length ``n_words``.
    Two edges follow each other on a path if they do so at the source, and if the places of the
    first, moved on by one word, are just those of the second: fingerprints of the places tell.

    The edges are sorted in ranges that may split an edge's rows, so that one which most documents
    have is summed up in several tasks."""
    order, kind = ["edge", "doc_id", "place"], edges.schema["doc_id"].dataType.simpleString()
    parts = edges.repartitionByRange(*order).sortWithinPartitions(*order) \
        .withColumns({"here": F.xxhash64("doc_id", "place"), "before": F.xxhash64("doc_id", F.col("place") - 1)}) \
        .mapInArrow(_sources, f"edge long, doc_id {kind}, place int, last_id {kind}, here long, before long")
    sources = parts.groupBy("edge").agg(
        F.min(F.struct("doc_id", "place")).alias("source"), F.max("last_id").alias("last_id"),
        F.bit_xor("here").alias("here"), F.bit_xor("before").alias("before")) \
        .where("source.doc_id < last_id").select("edge", "source.*", "here", "before")
    along = Window.partitionBy("doc_id").orderBy("place")
    follows = (F.lag("place").over(along) == F.col("place") - 1) & (F.lag("here").over(along) == F.col("before"))
    return sources.withColumn("begins", (~F.coalesce(follows, F.lit(False))).cast("int")) \
        .withColumn("path", F.sum("begins").over(along)) \
        .groupBy(F.col("doc_id").alias("source_id"), "path") \
        .agg(F.min_by("edge", "place").alias("edge"), F.min("place").alias("place"),
             (F.count("*") + size - 1).cast("int").alias("n_words")).drop("path")


def remove_repeated_spans(spark: SparkSession, documents: DataFrame, size: int = SIZE) -> DataFrame:
    """Take out every word of a run of ``size`` words that a document with a smaller id also has.

    ``documents`` needs ``doc_id`` and ``text``. Returns ``doc_id``, ``n_words`` and ``n_removed``,
    and as ``text`` the words left, joined by one space. Runs are judged on the texts as given, not
    on what is left of them. Words are split at ASCII white space; case matters.

    A null or empty text has no words. Texts of fewer than ``size`` words stay whole, and so do runs
    that only repeat within one document. Repeated rows, having equal ids, are treated alike. Rows
    with a null doc_id stay whole and take out nothing. An empty table gives an empty result.
    """
    staging, texts = Staging(spark, "repeated-spans", free_shuffles=True), documents.select("doc_id", "text")
    known = texts.where("doc_id is not null and text is not null")
    kind = texts.schema["doc_id"].dataType.simpleString()
    seeds = staging.save(known.mapInArrow(_seeds(size), f"seed long, doc_id {kind}, place int"))
    order = ["seed", "doc_id", "place"]
    # Each shuffle of texts or runs has a table of its own, so that no two of them are on disk together.
    places = staging.save(
        seeds.repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(_shared, f"doc_id {kind}, place int")
        .groupBy("doc_id").agg(F.collect_set("place").alias("places")))
    staging.drop(seeds)
    edges = staging.save(
        known.join(places, "doc_id").mapInArrow(_edges(size), f"edge long, doc_id {kind}, place int"))
    staging.drop(places)

    paths = staging.save(shared_paths(edges, size))
    at_source = paths.groupBy(F.col("source_id").alias("doc_id")) \
        .agg(F.collect_list(F.struct("edge", "place", "n_words")).alias("paths"))
    digests = staging.save(known.join(at_source, "doc_id").mapInArrow(_digests, "edge long, digest binary").distinct())
    spans = staging.save(
        edges.join(paths.select("edge", "source_id", "n_words").join(digests, "edge"), "edge")
        .where("doc_id > source_id").groupBy("doc_id")
        .agg(F.collect_set(F.struct("place", "n_words", "digest")).alias("spans")))
    staging.drop(edges)
    return texts.join(spans, "doc_id", "left").mapInArrow(
        _cut, f"doc_id {kind}, n_words long, n_removed long, text string")


def documents_without_repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document of a folder, as a digest."""
    return remove_repeated_spans(spark, spark.read.parquet(f"{folder}/documents.parquet")) \
        .select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
