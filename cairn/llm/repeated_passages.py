"""Passages that occur more than once, found with a sparse suffix array.

The suffixes of all texts are kept only where the text itself selects them: at the position with
the least hash among any ``WINDOW`` neighbours. Equal passages select equal positions, so a
passage of ``LEAST_WORDS`` words always keeps one. The suffixes are sorted, each is compared with
its neighbour in that order, and what they share is extended word by word to the left and right.

Two suffixes can share a whole passage and still be apart in that order, if others begin like them.
Suffixes with three or more different surroundings are therefore sorted again, once for each way in
which the passage's other words can lie before and after the shared ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cairn.llm.staging import Staging
from cairn.llm.words import mix, row_slices, utf8, windows, words

LEAST_WORDS = 50
SHARED_WORDS = 40
AROUND = LEAST_WORDS - SHARED_WORDS
WINDOW = AROUND + 1


def _selected(keys: np.ndarray) -> np.ndarray:
    """Positions with the least key of some ``WINDOW`` successive ones."""
    if len(keys) < WINDOW:
        return np.unique(keys.argmin(keepdims=True)) if len(keys) else np.zeros(0, np.int64)
    around = np.lib.stride_tricks.sliding_window_view(keys, WINDOW)
    return np.unique(around.argmin(axis=1) + np.arange(len(around)))


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each kept suffix: a hash of its first words, one of the words around those, and its place."""
    for batch in batches:
        for low, high in row_slices(utf8(batch["text"])[1]):
            part = batch.slice(low, high - low)
            found = words(part["text"])
            keys, sides = windows(found.hashes, SHARED_WORDS), windows(found.hashes, AROUND)
            rows, places = [], []
            for row, (start, end) in enumerate(zip(found.first[:-1], found.first[1:])):
                if end - start >= SHARED_WORDS:
                    own = _selected(keys[start:end - SHARED_WORDS + 1])
                    rows.append(np.full(len(own), row))
                    places.append(own)
            row, place = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (rows, places))
            at = found.first[row] + place
            # Where the text begins or ends nearby, the words there are counted as well.
            before = np.minimum(place, AROUND)
            after = np.minimum(found.first[row + 1] - at - SHARED_WORDS, AROUND)
            around = keys[:0]
            if len(at):
                around = mix(sides[np.maximum(at - AROUND, 0)] + (before * WINDOW + after).astype(np.uint64)) \
                    + sides[np.minimum(at + SHARED_WORDS, len(sides) - 1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[at].view(np.int64)), pa.array(around.view(np.int64)),
                 part["doc_id"].take(pa.array(row)), pa.array(place, pa.int32())],
                ["key", "around", "doc_id", "place"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted suffixes that begin like the one before them, with that one.

    The first and the last suffix of a partition come out alone as well; their neighbours may be
    in other partitions."""
    names, last, begun = ["key", "doc_id", "place"], None, False

    def alone(rows: pa.Table) -> pa.Table:
        return pa.table([*rows.columns, pa.nulls(len(rows), rows["doc_id"].type),
                         pa.nulls(len(rows), pa.int32())], [*names, "other_id", "other_place"])

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch.select(names)])
        if not begun:
            yield from alone(rows.slice(0, 1)).to_batches()
            begun = True
        joined = pa.concat_tables([last, rows]).combine_chunks() if last is not None else rows
        key = joined["key"].to_numpy()
        at = np.flatnonzero(key[1:] == key[:-1]) + 1
        here, before = joined.take(pa.array(at)), joined.take(pa.array(at - 1))
        yield from pa.table([*here.columns, before["doc_id"], before["place"]],
                            [*names, "other_id", "other_place"]).combine_chunks().to_batches()
        last = rows.slice(len(rows) - 1)
    if last is not None:
        yield from alone(last).to_batches()


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words just before, and just after, the shared words at the places asked for."""
    for batch in batches:
        for low, high in row_slices(utf8(batch["text"])[1]):
            part, out = batch.slice(low, high - low), []
            found = words(part["text"])
            for row, places in enumerate(part["places"].to_pylist()):
                own = found.hashes[found.first[row]:found.first[row + 1]].view(np.int64)
                for p in places:
                    out.append((row, p, own[max(0, p - WINDOW):p][::-1].tolist(),
                                own[p + SHARED_WORDS:p + SHARED_WORDS + WINDOW].tolist()))
            row, place, before, after = zip(*out) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].take(pa.array(row, pa.int64())), pa.array(place, pa.int32()),
                 pa.array(before, pa.list_(pa.int64())), pa.array(after, pa.list_(pa.int64()))],
                ["doc_id", "place", "before", "after"])


def _linked(rows: DataFrame, staging: Staging, order: list[str]) -> DataFrame:
    """Each of the sorted ``rows (key, doc_id, place)`` with the one before it, if their keys are equal."""
    kind = rows.schema["doc_id"].dataType.simpleString()
    compared = staging.save(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _neighbours, f"key long, doc_id {kind}, place int, other_id {kind}, other_place int"))
    # Two rows for each partition, so that no neighbours are missed where two partitions meet.
    edge = W.partitionBy("key").orderBy(*[c for c in order if c in ("doc_id", "place")])
    edges = compared.where("other_id is null").select("key", "doc_id", "place").distinct() \
        .withColumns({"other_id": F.lag("doc_id").over(edge), "other_place": F.lag("place").over(edge)})
    return compared.unionByName(edges).where("other_id is not null").drop("key")


def _by_side(suffixes: DataFrame, texts: DataFrame, staging: Staging) -> DataFrame:
    """Suffixes that begin alike in three or more surroundings, one of each, under a key for every
    choice of ``AROUND`` words before and after the shared ones."""
    kind = suffixes.schema["doc_id"].dataType.simpleString()
    surroundings = suffixes.groupBy("key", "around").agg(F.min(F.struct("doc_id", "place")).alias("at"))
    crowded = surroundings.groupBy("key").count().where("count > 2").select("key")
    chosen = staging.save(surroundings.join(crowded, "key").select("key", "at.*"))
    places = chosen.groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    context = texts.join(places, "doc_id").mapInArrow(
        _contexts, f"doc_id {kind}, place int, before array<long>, after array<long>").dropDuplicates(["doc_id", "place"])

    def side_key(n):
        enough = (F.size("before") >= n) & (F.size("after") >= AROUND - n)
        return F.when(enough, F.xxhash64("key", n, F.slice("before", 1, n), F.slice("after", 1, AROUND - n)))

    return chosen.join(context, ["doc_id", "place"]).select(
        F.explode(F.array(*[side_key(F.lit(n)) for n in range(WINDOW)])).alias("key"), "doc_id", "place") \
        .where("key is not null")


def repeated_passages(spark: SparkSession, documents: DataFrame,
                      least_words: int = LEAST_WORDS) -> DataFrame:
    """Passages of ``documents (doc_id, text)`` that another place has word for word.

    One row per passage and neighbour: ``doc_id``, ``start`` (words before it), ``n_words``,
    ``other_id`` and ``other_start``. Case and white space do not matter. A passage in many places
    links each of them with the next, not all with all. A long one may come in overlapping pieces,
    as its neighbours can change on the way. ``least_words`` must be at least
    ``LEAST_WORDS``. Null, empty and short texts have no passages, rows with a null doc_id are left
    out, and a repeated row is a passage of its own document.
    """
    staging = Staging(spark, "repeated-passages")
    texts = documents.select("doc_id", "text").where("doc_id is not null and text is not null")
    kind = texts.schema["doc_id"].dataType.simpleString()
    suffixes = staging.save(texts.mapInArrow(
        _suffixes, f"key long, around long, doc_id {kind}, place int"))
    matches = _linked(suffixes, staging, ["key", "around", "doc_id", "place"]).unionByName(
        _linked(_by_side(suffixes, texts, staging), staging, ["key", "doc_id", "place"])).distinct() \
        .withColumn("shift", F.col("place") - F.col("other_place"))

    # Neighbouring matches at the same distance belong to one passage.
    run = W.partitionBy("doc_id", "other_id", "shift").orderBy("place")
    apart = F.coalesce(F.col("place") - F.lag("place").over(run) > SHARED_WORDS, F.lit(True))
    runs = staging.save(matches.withColumn("run", F.sum(apart.cast("int")).over(run))
                        .groupBy("doc_id", "other_id", "shift", "run")
                        .agg(F.min("place").alias("first"), F.max("place").alias("last")))
    ends = runs.select("doc_id", "other_id", "shift", F.explode(F.array("first", "last")).alias("place"))
    places = ends.select("doc_id", "place").unionByName(
        ends.select(F.col("other_id").alias("doc_id"), (F.col("place") - F.col("shift")).alias("place"))) \
        .groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    context = staging.save(texts.join(places, "doc_id").mapInArrow(
        _contexts, f"doc_id {kind}, place int, before array<long>, after array<long>")
        .dropDuplicates(["doc_id", "place"]))

    def with_words(rows: DataFrame, doc_id: str, place, side: str, name: str) -> DataFrame:
        own = context.select(F.col("doc_id").alias(doc_id), F.col("place").alias("_at"), F.col(side).alias(name))
        return rows.withColumn("_at", place).join(own, [doc_id, "_at"]).drop("_at")

    def shared(a: str, b: str):
        differ = F.array_position(F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False))), False)
        return F.when(differ == 0, F.size(a)).otherwise(differ - 1).cast("int")

    for doc_id, shift, tag in (("doc_id", F.lit(0), "a"), ("other_id", F.col("shift"), "b")):
        runs = with_words(runs, doc_id, F.col("first") - shift, "before", f"{tag}_before")
        runs = with_words(runs, doc_id, F.col("last") - shift, "after", f"{tag}_after")
    start = F.col("first") - shared("a_before", "b_before")
    end = F.col("last") + SHARED_WORDS + shared("a_after", "b_after")
    return runs.select("doc_id", start.alias("start"), (end - start).alias("n_words"), "other_id",
                       (start - F.col("shift")).alias("other_start")).where(F.col("n_words") >= least_words)


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages in all documents of a folder."""
    return repeated_passages(spark, spark.read.parquet(f"{folder}/documents.parquet"))
