"""How the wording of document sources differs, source by source and term by term.

Within each language, every source has a share for each term of the language's vocabulary, smoothed
by one count. Two sources diverge by the sum of the squared differences of their shares, relative
to the other's share (a chi-square distance, so it has a value each way).

Most terms are missing from most sources. A source is therefore kept as arrays of the numbers and
counts of the terms it has, cut by blocks of the vocabulary. For each pair of sources, the shorter
array is looked up in the longer one; terms that only one source has, and terms that neither has,
are priced from the shares of a zero count.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.llm.staging import Staging
from cairn.llm.words import utf8

BLOCK_TERMS = 1 << 14
PART_SOURCES = 32
TERMS_HELD = 1 << 18
WORDS_AT_ONCE = 1 << 16
SHARES = 1_000_000_000
_TERM = re.compile(rb"[a-z\x80-\xff]+")

GROUP = "lang string, source string"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each source has each term, and in how many documents; counted before the shuffle,
    with at most about ``TERMS_HELD`` terms in memory besides one document's own."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def told() -> Iterator[pa.RecordBatch]:
        for (lang, source), (times, documents) in counts.items():
            n = len(times)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()),
                 pa.array(times, pa.binary()).cast(pa.string()), pa.array(times.values(), pa.int64()),
                 pa.array([documents[term] for term in times], pa.int64())],
                ["lang", "source", "term", "n", "documents"])
        counts.clear()

    for batch in batches:
        data, at = utf8(batch["text"])
        for row, group in enumerate(zip(batch["lang"].to_pylist(), batch["source"].to_pylist())):
            times, documents = counts.setdefault(group, (Counter(), Counter()))
            terms, own = _TERM.finditer(data[at[row]:at[row + 1]].tobytes().lower()), set()
            while part := [match[0] for match in islice(terms, WORDS_AT_ONCE)]:
                times.update(part)
                own.update(part)
            documents.update(own)
            if row % 64 == 0 and sum(len(times) for times, _ in counts.values()) > TERMS_HELD:
                yield from told()
    yield from told()


def share(n: Column, total: Column) -> Column:
    """A term's smoothed share, in billionths; ``total`` is the group's count and its vocabulary."""
    return F.call_function("div", (n + 1).cast("decimal(20,0)") * SHARES, total.cast("decimal(20,0)")) + 1


def _shares(n: np.ndarray, total: int) -> np.ndarray:
    """The same as :func:`share`. Three digits at a time, so that no product leaves 64 bits."""
    whole, rest = np.divmod(n + 1, total)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + more
    return whole + 1


def _distance(p: np.ndarray, q: np.ndarray) -> int:
    return int(((p - q) * (p - q) // q).sum())


def _compare(left: pa.Table, right: pa.Table) -> pa.Table:
    """Both distances of each pair of a left and a right source over one block of the vocabulary."""
    def sources(table: pa.Table) -> list[tuple]:
        return [(row["lang"], row["source"], row["terms"], np.array(row["ids"] or [], np.int32),
                 _shares(np.array(row["counts"] or [], np.int64), row["total"]),
                 _shares(np.zeros(1, np.int64), row["total"])) for row in table.to_pylist()]

    out, others = [], sources(right)
    for lang, source, terms, ids, own, none in sources(left):
        for _, other, _, other_ids, theirs, other_none in others:
            if source >= other:
                continue
            short, long = (ids, other_ids) if len(ids) <= len(other_ids) else (other_ids, ids)
            at = np.searchsorted(long, short)
            both = np.flatnonzero(long[np.minimum(at, len(long) - 1)] == short) if len(long) else at
            mine, yours = (both, at[both]) if short is ids else (at[both], both)
            p = np.concatenate([own[mine], np.delete(own, mine), np.repeat(none, len(theirs) - len(both))])
            q = np.concatenate([theirs[yours], np.repeat(other_none, len(own) - len(both)),
                                np.delete(theirs, yours)])
            absent = terms - len(p)
            out.append((lang, source, other, _distance(p, q) + absent * _distance(none, other_none)))
            out.append((lang, other, source, _distance(q, p) + absent * _distance(other_none, none)))
    columns = zip(*out) if out else ((), (), (), ())
    return pa.table([pa.array(c, kind) for c, kind in zip(columns, (*[pa.string()] * 3, pa.int64()))],
                    ["lang", "source", "item", "value"])


def source_divergence(spark: SparkSession, documents: DataFrame, least_documents: int = 3,
                      top_terms: int = 200) -> DataFrame:
    """Compare the sources of ``documents (text, lang, source)`` within each language.

    Returns ``lang, source, part, item, value, rank``. In part ``pair`` the item is another source
    of the language and the value the distance from it. In part ``term`` the item is a term that the
    source uses more than the language does as a whole, with what it adds to the distance from it;
    only the ``top_terms`` largest are listed. Ranks count from 1 in each source and part, largest
    value first, then by item. All arithmetic is exact.

    Terms are runs of letters A-Z, lower-cased, and of characters beyond ASCII. The vocabulary of a
    language has the terms of at least ``least_documents`` of its documents; repeated rows count as
    documents. Null text, lang and source are read as empty, and count as a language and a source of
    their own. A source without terms is compared as one with only zero counts; a language with one
    source has no pairs. An empty table gives an empty result.
    """
    staging = Staging(spark, "source-divergence")
    texts = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    groups = texts.select("lang", "source").distinct()
    counts = staging.save(texts.mapInArrow(_count_terms, f"{GROUP}, term string, n long, documents long")
                          .groupBy("lang", "source", "term")
                          .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))
    kept = staging.save(counts.groupBy("lang", "term")
                        .agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
                        .where(F.col("documents") >= least_documents).drop("documents"))
    languages = kept.groupBy("lang").agg(F.count("*").alias("size"), F.sum("lang_n").alias("lang_total")) \
        .withColumns({"lang_total": F.col("lang_total") + F.col("size"),
                      "blocks": F.ceil(F.col("size") / BLOCK_TERMS).cast("int")})

    # A term's number only has to be unique in its block.
    numbered = kept.join(languages.select("lang", "blocks"), "lang") \
        .withColumn("block", F.pmod(F.xxhash64("term"), "blocks").cast("int")) \
        .withColumn("id", F.row_number().over(Window.partitionBy("lang", "block").orderBy("term"))).drop("blocks")
    placed = staging.save(counts.drop("documents").join(numbered, ["lang", "term"]))
    used = placed.groupBy("lang", "source").agg(F.sum("n").alias("used"))
    totals = staging.save(groups.join(used, ["lang", "source"], "left").join(languages, "lang", "left")
                          .withColumn("total", F.coalesce("used", F.lit(0)) + F.coalesce("size", F.lit(0))))

    parts = totals.groupBy("lang").agg(F.ceil(F.count("*") / PART_SOURCES).cast("int").alias("parts"))
    arrays = placed.groupBy("lang", "source", "block") \
        .agg(F.sort_array(F.collect_list(F.struct("id", "n"))).alias("own")) \
        .select("lang", "source", "block", F.col("own.id").alias("ids"), F.col("own.n").alias("counts"))
    block_terms = numbered.groupBy("lang", "block").agg(F.count("*").alias("terms"))
    sides = staging.save(
        totals.join(parts, "lang").join(block_terms, "lang").join(arrays, ["lang", "source", "block"], "left")
        .withColumn("part", F.pmod(F.xxhash64("source"), "parts").cast("int"))
        .select("lang", "block", "source", "total", "terms", "ids", "counts", "part", "parts"))
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    task = ["lang", "block", "left_part", "right_part"]
    left = sides.withColumnRenamed("part", "left_part").withColumn("right_part", every)
    right = sides.withColumnRenamed("part", "right_part").withColumn("left_part", every)
    distances = left.groupBy(*task).cogroup(right.groupBy(*task)) \
        .applyInArrow(_compare, f"{GROUP}, item string, value long") \
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = totals.select("lang", "source").join(totals.select("lang", F.col("source").alias("item")), "lang") \
        .where("source <> item").join(distances, ["lang", "source", "item"], "left") \
        .withColumn("value", F.coalesce("value", F.lit(0)))

    p, q = share(F.col("n"), F.col("total")), share(F.col("lang_n"), F.col("lang_total"))
    terms = placed.join(totals.select("lang", "source", "total", "lang_total"), ["lang", "source"]) \
        .withColumns({"p": p, "q": q}).where("p > q") \
        .select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    ranked = [rows.withColumns({"part": F.lit(name), "rank": F.row_number().over(order)}).select(columns)
              for name, rows in (("pair", pairs), ("term", terms))]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top_terms))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the sources of all documents of a folder."""
    return source_divergence(spark, spark.read.parquet(f"{folder}/documents.parquet"))
