"""Mixing of sources to target weights, with a ceiling on how often a source may repeat.

Each source should fill its weight's share of the mix. A source too small for that is taken at
most ``max_epochs`` times, and what it leaves over is shared among the rest by weight until no
source is above its ceiling. Documents are then repeated whole: as many times as the source's
epochs allow, and once more for a seeded part of them that makes up the fraction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cairn.llm.staging import Staging

WORD = r"[^\x20\x09-\x0D]+"
_SALTS = 64
_STARTS = 16


def source_targets(sources: DataFrame, max_epochs: float, total: float | None = None) -> DataFrame:
    """Add ``target`` to ``sources (source, source_size, weight)``, one row per source.

    The targets add up to ``total`` (all sizes together, by default) unless every source has
    reached its ceiling. This is the state in which clamping and sharing anew would end: sources
    stand in the order in which a rising level reaches their ceilings, and all those are clamped
    that the final level covers. Weights must be above zero.
    """
    everything = W.partitionBy()
    rising = W.orderBy("full_at", F.col("source").asc_nulls_last())
    upto = rising.rowsBetween(W.unboundedPreceding, W.currentRow)
    wanted = F.sum("source_size").over(everything) if total is None else F.lit(float(total))
    placed = sources.withColumn("ceiling", F.col("source_size") * F.lit(float(max_epochs))) \
        .withColumn("full_at", F.col("ceiling") / F.col("weight")) \
        .withColumn("wanted", wanted) \
        .withColumn("below", F.sum("ceiling").over(upto)) \
        .withColumn("open", F.sum("weight").over(everything) - F.sum("weight").over(upto)) \
        .withColumn("clamped", F.col("below") + F.col("full_at") * F.col("open") <= F.col("wanted"))
    taken = F.sum(F.when(F.col("clamped"), F.col("ceiling")).otherwise(0.0)).over(everything)
    weights = F.sum(F.when(~F.col("clamped"), F.col("weight"))).over(everything)
    level = (F.col("wanted") - taken) / weights
    target = F.when(F.col("clamped"), F.col("ceiling")).otherwise(
        F.least(level * F.col("weight"), F.col("ceiling")))
    return placed.withColumn("target", target).select("source", "source_size", "weight", "target")


def repeating_weights(sources: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Give sources, in code point order with null last, the weights of ``cycle`` in turn."""
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(x)) for x in cycle]), place % len(cycle) + 1)
    return sources.withColumn("weight", weight)


def mix_plan(spark: SparkSession, documents: DataFrame, weights: DataFrame | None = None,
             max_epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """How often the mix takes each document of ``documents (doc_id, source, text)``.

    ``weights (source, weight)`` names the weight of every source; a source that it lacks is left
    out of the mix. Without it, sources weigh 1, 2, 3, repeating. Returns one row per input row:
    ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target`` (both of the source),
    ``copies`` and ``taken`` (size times copies). A null text has size 0, null is a source of its
    own, repeated rows count as often as they come, and the same seed gives the same mix.
    """
    staging = Staging(spark, "mixture")
    sizes = staging.save(documents.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
        .cast("long").alias("size")))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    if weights is None:
        weighted = repeating_weights(sources)
    else:
        named = weights.select(F.col("source").alias("_name"), "weight")
        weighted = sources.join(named, F.col("source").eqNullSafe(F.col("_name"))).drop("_name")
    targets = source_targets(weighted, max_epochs).withColumnRenamed("source", "_source")

    # The extra copies go to every k-th document in order of size, so that they carry their
    # fraction of the words, too. Counts by size class and salt give each document its place in
    # the order without sorting a source in one task.
    placed = sizes.withColumns({
        "luck": F.xxhash64("doc_id", F.lit(seed)),
        "step": -F.floor(F.log1p("size") * 8)}).withColumn("salt", F.pmod("luck", F.lit(_SALTS)))
    bucket = ["source", "step", "salt"]
    before = W.partitionBy("source").orderBy("step", "salt").rowsBetween(W.unboundedPreceding, -1)
    counts = placed.groupBy(bucket).agg(F.count("*").alias("n")) \
        .withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0))) \
        .select(*[F.col(c).alias(f"_{c}") for c in bucket], "offset")
    order = W.partitionBy(bucket).orderBy(F.desc("size"), "luck", "doc_id")
    ranked = placed.withColumn("within", F.row_number().over(order)).join(
        counts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("step") == F.col("_step"))
        & (F.col("salt") == F.col("_salt"))).drop("_source", "_step", "_salt")

    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    ordered = staging.save(
        ranked.join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("epochs", epochs).withColumn("part", F.col("epochs") - F.floor("epochs"))
        .select("doc_id", "source", "size", "source_size", "target", "epochs", "part",
                (F.col("offset") + F.col("within")).alias("place")))

    def copies(start) -> Column:
        place, part = F.col("place"), F.col("part")
        return (F.floor("epochs") + F.floor(place * part + start)
                - F.floor((place - 1) * part + start)).cast("long")

    # Of several places where the count may start, each source uses the one that brings it
    # nearest to its target.
    shift = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1_000_003)) / 1_000_003 / _STARTS
    misses = [F.struct(F.abs(F.sum(F.col("size") * copies(shift + k / _STARTS)) - F.first("target"))
                       .alias("miss"), F.lit(k / _STARTS).alias("start")) for k in range(_STARTS)]
    starts = ordered.groupBy("source").agg(F.least(*misses)["start"].alias("start")) \
        .withColumnRenamed("source", "_source")
    return ordered.join(starts, F.col("source").eqNullSafe(F.col("_source"))) \
        .withColumn("copies", copies(F.col("start") + shift)) \
        .select("doc_id", "source", "size", "source_size", "target", "copies",
                (F.col("size") * F.col("copies")).alias("taken"))


def mix_documents(spark: SparkSession, documents: DataFrame, weights: DataFrame | None = None,
                  max_epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """The mix itself: every document as many times as it is taken, numbered by ``repetition``.

    All columns stay; an existing ``repetition`` is replaced. Rows that repeat a doc_id, null
    included, are taken equally often.
    """
    copies = mix_plan(spark, documents, weights, max_epochs, seed).where("copies > 0") \
        .groupBy(F.col("doc_id").alias("_doc_id")).agg(F.max("copies").alias("_copies"))
    return documents.drop("repetition").join(copies, F.col("doc_id").eqNullSafe(F.col("_doc_id"))).drop("_doc_id") \
        .withColumn("repetition", F.explode(F.sequence(F.lit(1), F.col("_copies")))).drop("_copies")


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The mixing plan of all documents of a folder."""
    return mix_plan(spark, spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")
