"""Removal of lines that repeat an earlier line, up to one changed, added or missing word.

Equal lines of any length are folded first. Every other line of some length emits the hashes of all
its variants with one word left out; lines that meet in a variant are compared, and the later one goes. Two lines one
edit apart always share their first or their last half, so only lines that share a half with
another one emit variants.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cairn.llm.staging import Staging
from cairn.llm.words import Words, hash_runs, mix, row_slices, utf8, words

LEAST_WORDS = 5
_FIRST_HALF, _LAST_HALF, _CHANGED = (np.uint64(x) for x in (0xA5A5, 0x5A5A, 0x3C3C))


def _lines(found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every line with words: its text's row, its number in the text, and the numbers of its
    first word and of the word after its last."""
    breaks = np.flatnonzero(found.data == 10)
    line = np.searchsorted(breaks, found.start)
    row = np.repeat(np.arange(len(found.at) - 1), np.diff(found.first))
    new = np.ones(len(line), bool)
    new[1:] = (line[1:] != line[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    return (row[first], line[first] - np.searchsorted(breaks, found.at[row[first]]), first,
            np.append(first[1:], len(line)))


def _line_keys(least_words: int):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in row_slices(utf8(batch["text"])[1]):
                part = batch.slice(low, high - low)
                found = words(part["text"], lower=False)
                row, number, first, end = _lines(found)
                long = end - first >= max(3, least_words)  # shorter ones have an empty half
                begin, stop, halves = first[long], end[long], []
                for half in ((stop - begin) // 2, (stop - begin - 1) // 2):
                    halves += [hash_runs(found.hashes, begin, begin + half) ^ _FIRST_HALF,
                               hash_runs(found.hashes, stop - half, stop) ^ _LAST_HALF]
                flat = np.stack(halves, axis=1).view(np.int64).ravel()
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(row)), pa.array(number, pa.int32()),
                     pa.array(hash_runs(found.hashes, first, end).view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(long) * 4), pa.int32()),
                                              pa.array(flat, pa.int64()))],
                    ["doc_id", "line", "key", "halves"])
    return keys


def _line_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The word hashes of the lines asked for."""
    for batch in batches:
        for low, high in row_slices(utf8(batch["text"])[1]):
            part = batch.slice(low, high - low)
            found = words(part["text"], lower=False)
            wanted = [set(x) for x in part["lines"].to_pylist()]
            rows, numbers, content = [], [], []
            for row, number, first, end in zip(*(x.tolist() for x in _lines(found))):
                if number in wanted[row]:
                    rows.append(row)
                    numbers.append(number)
                    content.append(found.hashes[first:end].tobytes())
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32()),
                 pa.array(content, pa.binary())], ["doc_id", "line", "words"])


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All variants of each line with one word left out, and the line itself.

    A variant comes twice: with the place of the missing word, where it meets lines with another
    word in that place, and without it, where it meets the line that never had the word."""
    for batch in batches:
        for start in range(0, batch.num_rows, 2000):
            part = batch.slice(start, 2000)
            rows, keys, whole = [], [], []
            for row, raw in enumerate(part["words"]):
                line = np.frombuffer(raw.as_buffer(), np.uint64)
                n = len(line)
                power = np.multiply.accumulate(np.full(n, 0x9E3779B97F4A7C15, np.uint64))
                ahead = np.concatenate([[np.uint64(0)], np.cumsum(line * power)])
                behind = np.concatenate([[np.uint64(0)], np.cumsum(line[1:] * power[:-1])])
                less = mix(ahead[:-1] + behind[-1] - behind + np.uint64(n - 1))
                place = mix(np.arange(n, dtype=np.uint64) + _CHANGED)
                keys += [mix(ahead[-1:] + np.uint64(n)), less, mix(less ^ place)]
                whole += [np.ones(1, bool), np.zeros(n, bool), np.ones(n, bool)]
                rows.append(np.full(2 * n + 1, row))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [*(part[c].take(pa.array(np.concatenate(rows))) for c in ("doc_id", "line")),
                     pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(whole))],
                    ["doc_id", "line", "variant", "whole"])


def within_one_edit(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two word sequences differ in at most one changed, added or missing word."""
    if abs(len(a) - len(b)) > 1:
        return False
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    if not len(differ):
        return True
    at = differ[0]
    if len(a) == len(b):
        return len(differ) == 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return bool((long[at + 1:] == short[at:]).all())


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = [within_one_edit(np.frombuffer(a.as_buffer(), np.uint64),
                                np.frombuffer(b.as_buffer(), np.uint64))
                for a, b in zip(batch["words"], batch["earlier_words"])]
        yield batch.select(["doc_id", "line"]).filter(pa.array(keep, pa.bool_()))


def repeated_lines(documents: DataFrame, staging: Staging,
                   least_words: int = LEAST_WORDS) -> DataFrame:
    """The lines that repeat an earlier one, as ``(doc_id, line)`` with lines counted from 0.

    Earlier means a smaller doc_id, or a smaller number in the same text. Words are compared as
    written. Lines of fewer than ``least_words`` words only repeat lines equal to them, and lines
    without words repeat none.
    """
    texts = documents.select("doc_id", "text").where("doc_id is not null and text is not null")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    lines = staging.save(texts.mapInArrow(
        _line_keys(least_words), f"doc_id {id_type}, line int, key long, halves array<long>"))
    at = F.struct("doc_id", "line")
    firsts = staging.save(lines.groupBy("key").agg(
        F.min(at).alias("first"), F.first("halves").alias("halves")))
    copies = lines.join(firsts.select("key", "first"), "key").where(at != F.col("first")) \
        .select("doc_id", "line")

    halves = firsts.select("first", F.explode(F.array_distinct("halves")).alias("half"))
    shared = halves.groupBy("half").count().where("count > 1").select("half")
    wanted = halves.join(shared, "half").select("first.*").distinct() \
        .groupBy("doc_id").agg(F.collect_list("line").alias("lines"))
    near = staging.save(texts.join(wanted, "doc_id").mapInArrow(
        _line_words, f"doc_id {id_type}, line int, words binary").dropDuplicates(["doc_id", "line"]))
    # Made anew for each use, as they take far more room than the lines they come from.
    variants = near.select("doc_id", "line", "words").mapInArrow(
        _variants, f"doc_id {id_type}, line int, variant long, whole boolean")
    meetings = variants.groupBy("variant").agg(
        F.count("*").alias("n"), F.min(F.when(F.col("whole"), at)).alias("whole_first"),
        F.min(at).alias("any_first")).where("n > 1")
    # A line may repeat any variant; a variant without a place repeats only a whole line.
    earlier = F.when(F.col("whole"), F.col("any_first")).otherwise(F.col("whole_first"))
    pairs = variants.join(meetings, "variant").withColumn("earlier", earlier) \
        .where(F.col("earlier") < at).select("doc_id", "line", "earlier").distinct()
    changed = pairs.join(near, ["doc_id", "line"]).join(
        near.select(at.alias("earlier"), F.col("words").alias("earlier_words")), "earlier") \
        .select("doc_id", "line", "words", "earlier_words").mapInArrow(
            _verified, f"doc_id {id_type}, line int")
    # Copies of a line that goes have gone as copies already.
    return copies.unionByName(changed).distinct()


@F.pandas_udf(StringType())
def _without_lines(texts: pd.Series, gone: pd.Series) -> pd.Series:
    def rest(text: str | None, numbers: np.ndarray | None) -> str | None:
        if text is None or numbers is None:
            return text
        left = np.ones(text.count("\n") + 1, bool)
        left[numbers] = False
        return "\n".join(compress(text.split("\n"), left))

    return pd.Series([rest(text, numbers) for text, numbers in zip(texts, gone)], dtype=object)


def remove_repeated_lines(spark: SparkSession, documents: DataFrame,
                          least_words: int = LEAST_WORDS) -> DataFrame:
    """Take repeated lines out of ``text``, keeping the earliest of each, and add
    ``lines_removed``.

    All rows and other columns stay; an existing ``lines_removed`` is replaced. A null or empty
    text is left as it is, and so is the text of a row with a null doc_id. Rows that repeat a
    doc_id with the same text lose the same lines, and the repeated row is not itself a reason
    to remove any.
    """
    gone = repeated_lines(documents, Staging(spark, "repeated-lines"), least_words) \
        .groupBy("doc_id").agg(F.collect_set("line").alias("_gone"))
    return documents.drop("lines_removed").join(gone, "doc_id", "left").withColumns({
        "text": F.when(F.col("_gone").isNull(), F.col("text")).otherwise(_without_lines("text", "_gone")),
        "lines_removed": F.coalesce(F.size("_gone"), F.lit(0))}).drop("_gone")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder without the lines that an earlier document or line has."""
    return remove_repeated_lines(
        spark, spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
