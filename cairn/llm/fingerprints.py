"""Bottom-k fingerprints of documents: the k least hashes of their word shingles.

All functions take and return columns. A sketch is a sorted array of hashes. Sketches of the
parts of a document merge into the sketch of the whole, and two sketches tell how alike their
documents are, how much of one is in the other, and how many distinct shingles each has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

K = 128
SHINGLE_WORDS = 5
_SPACES = " \u0009\u000a\u000b\u000c\u000d"


def sketch(text: str | Column, k: int = K) -> Column:
    """The ``k`` least distinct hashes of the five-word shingles of a whole text.

    Case does not matter, and white space only separates words. A text of one to four words is
    one shingle. A null text, or one without words, has an empty sketch.
    """
    column = F.col(text) if isinstance(text, str) else text
    words = F.split(F.btrim(F.lower(F.coalesce(column, F.lit(""))), F.lit(_SPACES)), r"[ \t-\r]+")

    def shingles(w: Column) -> Column:
        last = F.greatest(F.size(w) - SHINGLE_WORDS, F.lit(0))
        hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(
            *[F.get(w, i + j) for j in range(SHINGLE_WORDS)]))
        return F.when(w[0] != "", hashes).otherwise(F.array().cast("array<bigint>"))

    # The array of one binds the words to a name, so that they are split once for each text.
    hashes = F.transform(F.array(words), shingles)[0]
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def merge(a: Column, b: Column, k: int = K) -> Column:
    """The sketch of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def merge_parts(parts: DataFrame, key: str, column: str = "sketch", k: int = K) -> DataFrame:
    """One sketch for each ``key`` from the sketches of any number of parts.

    Each task passes on at most ``k`` hashes of a key, however many parts it has."""
    hashes = parts.select(key, F.explode(column).alias("_hash")).distinct()
    rank = F.row_number().over(W.partitionBy(key).orderBy("_hash"))
    return hashes.withColumn("_rank", rank).where(F.col("_rank") <= k).groupBy(key) \
        .agg(F.sort_array(F.collect_list("_hash")).alias(column))


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """The estimated share of common shingles among all shingles of two documents, 0 to 1.

    It is exact while both together have at most ``k`` shingles. Two empty sketches are alike."""
    both = merge(a, b, k)
    common = F.size(F.array_intersect(F.array_intersect(a, b), both))
    return F.when(F.size(both) == 0, 1.0).otherwise(common / F.size(both))


def containment(a: Column, b: Column, k: int = K) -> Column:
    """The estimated share of the shingles of ``a`` that ``b`` has, 0 to 1."""
    def reach(x: Column) -> Column:
        return F.when(F.size(x) < k, F.lit((1 << 63) - 1)).otherwise(F.element_at(x, -1))

    limit = F.least(reach(a), reach(b))
    seen = F.filter(a, lambda h: h <= limit)
    return F.when(F.size(seen) == 0, 1.0).otherwise(F.size(F.array_intersect(seen, b)) / F.size(seen))


def distinct_shingles(a: Column, k: int = K) -> Column:
    """The estimated number of distinct shingles; exact below ``k``."""
    share = (F.element_at(a, -1).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def as_text(a: Column) -> Column:
    """A sketch as short text, from the upper half of each hash."""
    halves = F.transform(a, lambda h: F.lpad(F.hex(F.shiftrightunsigned(h, 32)), 8, "0"))
    return F.base64(F.unhex(F.array_join(halves, "")))
