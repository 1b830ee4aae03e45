"""Near-duplicate documents: MinHash bands, sequential Bayesian pruning, exact confirmation.

Documents are linked when the Jaccard similarity of their sets of word shingles reaches a
threshold. Equal sets are folded into one node first. Nodes that agree in a band of their
MinHash signature are candidates. A candidate pair's signatures are compared batch by batch,
and the pair is dropped once the posterior probability that it reaches the threshold falls
below ``miss``. The rest are confirmed on the full sets.

No group is expanded into all its pairs. Each band bucket first tests its members against one
of them. Only buckets that still hold several components are looked at again: members outside
the bucket's largest component are the queries, and blocks of them are looked for in blocks of the
bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.components import connected_components
from cairn.llm.staging import Staging
from cairn.llm.words import mix, row_slices, shingle_sets, utf8, words

BANDS, BAND_ROWS = 32, 4
BATCH = 32
BLOCK_BYTES = 16 << 20

_RNG = np.random.default_rng(7_411)
_MULTIPLY = _RNG.integers(0, 1 << 32, BANDS * BAND_ROWS, dtype=np.uint32) | np.uint32(1)
_FLIP = _RNG.integers(0, 1 << 32, BANDS * BAND_ROWS, dtype=np.uint32)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The MinHash signature of a set of 64-bit shingles."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(len(_FLIP), 0xFFFFFFFF, np.uint32)
    for low in range(0, len(short), 512):
        np.minimum(out, ((short[low:low + 512, None] ^ _FLIP) * _MULTIPLY).min(axis=0), out=out)
    return out


def _band_keys(one: np.ndarray) -> np.ndarray:
    parts = one.reshape(BANDS, BAND_ROWS).astype(np.uint64)
    key = np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND_ROWS):
        key = (key ^ parts[:, k]) * np.uint64(0x9FB21C651E98DF25)
        key ^= key >> np.uint64(29)
    return key.view(np.int64)


def least_matches(threshold: float, miss: float) -> np.ndarray:
    """For each number of signature batches read, the fewest agreeing positions with which a
    pair is still worth reading on.

    With a uniform prior, the similarity after m agreements in n positions follows a
    Beta(m + 1, n - m + 1) distribution; fewer agreements leave a probability below ``miss``
    that the similarity reaches the threshold."""
    grid = (np.arange(20_000) + 0.5) / 20_000
    out = []
    for n in range(BATCH, BANDS * BAND_ROWS + 1, BATCH):
        for m in range(n + 1):
            density = m * np.log(grid) + (n - m) * np.log1p(-grid)
            density = np.exp(density - density.max())
            if density[grid >= threshold].sum() >= miss * density.sum():
                out.append(m)
                break
    return np.array(out)


def _set_id(shingles: np.ndarray) -> int | None:
    """One number for a whole set of shingles; equal sets have the same."""
    return int(mix(shingles).sum(dtype=np.uint64).view(np.int64)) if len(shingles) else None


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, at = utf8(batch["text"])
        for low, high in row_slices(at):
            part = batch.slice(low, high - low)
            nodes, sizes, signatures, bands = [], [], [], []
            for found in shingle_sets(words(part["text"])):
                sizes.append(len(found))
                one = signature(found) if len(found) else None
                nodes.append(_set_id(found))
                signatures.append(None if one is None else one.tobytes())
                bands.append(None if one is None else _band_keys(one))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(signatures, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "node", "signature", "bands"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The full sets of the wanted nodes. Another text under the same doc_id is passed over."""
    for batch in batches:
        _, at = utf8(batch["text"])
        for low, high in row_slices(at):
            part = batch.slice(low, high - low)
            own = [(node, found.tobytes()) for node, found in
                   zip(part["node"].to_pylist(), shingle_sets(words(part["text"])))
                   if node == _set_id(found)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in own], pa.int64()), pa.array([x[1] for x in own], pa.binary())],
                ["node", "shingles"])


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    small, large = (a, b) if len(a) <= len(b) else (b, a)
    if 100 * len(small) < percent * len(large):
        return False
    at = np.searchsorted(large, small)
    at[at == len(large)] = 0
    common = int((large[at] == small).sum())
    return 100 * common >= percent * (len(a) + len(b) - common)


def _still_likely(one: np.ndarray, others: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Positions of the rows of ``others`` that survive the comparison with ``one``, read batch
    by batch."""
    alive, matches = np.arange(len(others)), np.zeros(len(others), np.int64)
    for k, fewest in enumerate(least):
        part = slice(k * BATCH, (k + 1) * BATCH)
        matches = matches + (others[alive, part] == one[part]).sum(axis=1)
        alive, matches = alive[matches >= fewest], matches[matches >= fewest]
    return alive


def _confirm_pairs(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [_similar(np.frombuffer(a.as_buffer(), np.uint64),
                             np.frombuffer(b.as_buffer(), np.uint64), percent)
                    for a, b in zip(batch["left_set"], batch["right_set"])]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return confirm


def _likely_pairs(least: np.ndarray):
    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            left, right = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint32)
                           .reshape(batch.num_rows, -1) for c in ("left_sign", "right_sign"))
            agree = (left == right).reshape(batch.num_rows, len(least), BATCH).sum(axis=2)
            keep = (np.cumsum(agree, axis=1) >= least).all(axis=1)
            yield batch.select(["a", "b"]).filter(pa.array(keep))
    return prune


def _search_block(percent: int, least: np.ndarray):
    def search(block: pa.Table) -> pa.Table:
        """Links between the queries of one block and its rows of other components. A pair that
        shares several bands is looked at only in the first of them."""
        block = block.combine_chunks()
        node, part = block["node"].to_numpy(), block["component"].to_numpy()
        query, target = (block[c].to_numpy(zero_copy_only=False) for c in ("is_query", "is_target"))
        signs = np.frombuffer(b"".join(block["signature"].to_pylist()), np.uint32) \
            .reshape(len(node), -1)
        sets = block["shingles"].to_pylist()
        bucket, found = block["bucket"][0].as_py(), []
        for i in np.flatnonzero(query):
            rest = np.flatnonzero(target & (part != part[i]))
            rest = rest[_still_likely(signs[i], signs[rest], least)]
            if not len(rest):
                continue
            same = (signs[rest] == signs[i]).reshape(len(rest), BANDS, BAND_ROWS).all(axis=2)
            rest = rest[same.argmax(axis=1) == int(np.flatnonzero(_band_keys(signs[i]) == bucket)[0])]
            own = np.frombuffer(sets[i], np.uint64)
            linked: set[int] = set()
            for j in rest.tolist():
                if part[j] not in linked and _similar(own, np.frombuffer(sets[j], np.uint64), percent):
                    linked.add(part[j])
                    found.append((node[i], node[j]))
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return search


def search_blocks(placed: DataFrame, sets: DataFrame, signs: DataFrame) -> DataFrame:
    """What each search of a bucket with several components reads.

    ``placed`` has ``bucket``, ``node`` and ``component``. A bucket's queries and its targets are
    both cut into blocks of about ``BLOCK_BYTES``, and each block of queries meets each block of
    targets, so that no search grows with the bucket."""
    shares = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    mixed = shares.groupBy("bucket").agg(
        F.count("*").alias("parts"), F.max_by("component", F.struct("n", "component")).alias("largest")) \
        .where("parts > 1").drop("parts")
    members = placed.join(mixed, "bucket").withColumn("outside", F.col("component") != F.col("largest"))

    def blocks(size) -> Column:
        return F.ceil(F.sum(size) / BLOCK_BYTES).cast("int")

    size = F.col("bytes") + 4 * BANDS * BAND_ROWS
    weights = members.join(sets.select("node", F.length("shingles").alias("bytes")), "node") \
        .groupBy("bucket").agg(blocks(F.when(F.col("outside"), size)).alias("queries"), blocks(size).alias("targets"))

    def cell(query, target) -> Column:
        return F.struct(query.cast("int").alias("query_block"), target.cast("int").alias("target_block"))

    as_query, as_target = F.col("as_query"), F.col("as_target")
    searched = F.transform(F.sequence(F.lit(0), F.col("targets") - 1), lambda k: cell(as_query, k))
    offered = F.transform(F.sequence(F.lit(0), F.col("queries") - 1), lambda k: cell(k, as_target))
    return members.join(weights, "bucket").withColumns({
        "as_query": F.pmod(F.xxhash64("node", F.lit(1)), F.col("queries")),
        "as_target": F.pmod(F.xxhash64("node"), F.col("targets"))}) \
        .withColumn("cell", F.explode(F.when(F.col("outside"), F.array_union(searched, offered)).otherwise(offered))) \
        .select("bucket", "cell.*", "node", "component",
                (F.col("outside") & (F.col("cell.query_block") == as_query)).alias("is_query"),
                (F.col("cell.target_block") == as_target).alias("is_target")) \
        .join(sets, "node").join(signs, "node")


def near_duplicates(spark: SparkSession, documents: DataFrame, percent: int = 75,
                    miss: float = 1e-4) -> DataFrame:
    """Group documents whose sets of five-word shingles are alike.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. Two documents are
    linked when 100 * common shingles >= ``percent`` * all their shingles. Returns one row per
    input row: ``doc_id``, ``n_shingles``, ``component_id`` (the least doc_id that links lead
    to, its own included) and ``kept`` (whether that is its own).

    A text of one to four words is one shingle. A null text, or one without words, has no
    shingles, is linked with nothing and is kept. Repeated rows share a component and are
    flagged alike. A row with a null doc_id has a null component if no other document is like
    it. An empty table gives an empty result.
    """
    staging, least = Staging(spark, "near-duplicates"), least_matches(percent / 100, miss)
    texts = documents.select("doc_id", "text")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    sketches = staging.save(texts.mapInArrow(
        _sketches, f"doc_id {id_type}, n_shingles long, node long, signature binary, "
                   "bands array<long>"))
    nodes = staging.save(sketches.where("node is not null").groupBy("node").agg(
        F.first("signature").alias("signature"), F.first("bands").alias("bands"),
        F.first("doc_id", ignorenulls=True).alias("doc_id")))

    members = nodes.select("node", F.explode("bands").alias("bucket"))
    hubs = members.groupBy("bucket").agg(F.min("node").alias("hub"), F.count("*").alias("n")) \
        .where("n > 1").drop("n")
    members = staging.save(members.join(hubs, "bucket"))
    signs = nodes.select("node", "signature")
    stars = members.where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b")) \
        .distinct()
    likely = staging.save(
        stars.join(signs.toDF("a", "left_sign"), "a").join(signs.toDF("b", "right_sign"), "b")
        .select("a", "b", "left_sign", "right_sign").mapInArrow(_likely_pairs(least), "a long, b long"))

    # Full sets are computed again for candidates only; stored for all, they would outgrow the texts.
    wanted = members.select("node").distinct().join(nodes.select("node", "doc_id"), "node")
    sets = staging.save(
        texts.join(wanted, "doc_id").select("node", "text")
        .mapInArrow(_full_sets, "node long, shingles binary"))
    links = staging.save(
        likely.join(sets.toDF("a", "left_set"), "a").join(sets.toDF("b", "right_set"), "b")
        .select("a", "b", "left_set", "right_set").mapInArrow(_confirm_pairs(percent), "a long, b long"))
    parts = connected_components(links, staging)

    placed = staging.save(members.drop("hub").join(parts, "node", "left")
                          .withColumn("component", F.coalesce("component", "node")))
    more = search_blocks(placed, sets, signs).groupBy("bucket", "query_block", "target_block").applyInArrow(
        _search_block(percent, least), "a long, b long")
    final = connected_components(links.unionByName(more), staging)

    labelled = sketches.select("doc_id", "n_shingles", "node").join(final, "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    first = labelled.where("component is not null").groupBy("component") \
        .agg(F.min("doc_id").alias("component_id"))
    return labelled.join(first, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")) \
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table of a folder."""
    return near_duplicates(spark, spark.read.parquet(f"{folder}/documents.parquet"))
