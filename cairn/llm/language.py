"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. The vectors of three successive letters are
rotated by their place and multiplied, which binds them into one vector for the trigram. The
sum of a text's trigram vectors is the text's own vector. A language is the sum of the unit
vectors of its training texts, and a text is given the language of greatest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.llm.words import row_slices, utf8

DIMENSIONS = 1024
UNKNOWN = "und"
SLICE_BYTES = 1 << 20
_LETTERS = 64  # 0 stands for the space around words


class LanguageProfiles(NamedTuple):
    """Names of the learned languages and, row by row, their unit vectors."""

    names: list[str]
    vectors: np.ndarray


@cache
def _letter_codes() -> np.ndarray:
    """For every code point the number of its letter in lower case, or 0 if it is no letter.

    a to z have numbers of their own. All other letters share the rest, neighbours in an
    alphabet having different ones."""
    codes = np.zeros(0x110000, np.int32)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            codes[point] = low - 96 if 97 <= low <= 122 else 27 + low % (_LETTERS - 27)
    return codes


@cache
def _letter_vectors() -> np.ndarray:
    """Vectors of the letters at the first, second and third place of a trigram."""
    plain = np.random.default_rng(1_009).choice(np.array([-1, 1], np.float32), (_LETTERS, DIMENSIONS))
    return np.stack([np.roll(plain, 2, axis=1), np.roll(plain, 1, axis=1), plain])


def _text_vectors(texts: pa.Array) -> np.ndarray:
    """The vectors of whole texts; a text without letters has only zeros."""
    data, at = utf8(texts)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[at]
    letters = np.concatenate([[0], _letter_codes()[points], [0]])
    row = np.repeat(np.arange(len(texts)), np.diff(starts))
    before, after = letters[:-2].copy(), letters[2:].copy()
    edges = starts[1:-1][starts[1:-1] < len(points)]
    before[edges] = 0
    after[edges[edges > 0] - 1] = 0
    middle = letters[1:-1] > 0
    grams = ((before * _LETTERS + letters[1:-1]) * _LETTERS + after)[middle]
    seen, place = np.zeros(_LETTERS ** 3, bool), np.zeros(_LETTERS ** 3, np.int64)
    seen[grams] = True
    known = np.flatnonzero(seen)
    place[known] = np.arange(len(known))
    counts = np.bincount(row[middle] * len(known) + place[grams], minlength=len(texts) * len(known)) \
        .reshape(len(texts), len(known)).astype(np.float32)
    first, second, third = _letter_vectors()
    bound = first[known // _LETTERS ** 2] * second[known // _LETTERS % _LETTERS] * third[known % _LETTERS]
    return counts @ bound


def _unit(vectors: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(length > 0, length, 1)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for low, high in row_slices(utf8(batch["text"])[1], SLICE_BYTES):
        for start in range(low, high, 256):
            yield batch.slice(start, min(256, high - start))


def _sum_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for part in _slices(batch):
            vectors, names = _unit(_text_vectors(part["text"])), np.array(part["lang"].to_pylist())
            for name in set(names.tolist()):
                sums[name] = sums.get(name, 0) + vectors[names == name].sum(axis=0, dtype=np.float64)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(sums), pa.string()),
         pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))], ["lang", "vector"])


def learn_languages(labelled: DataFrame, per_language: int = 5000) -> LanguageProfiles:
    """Learn the profiles of all languages in ``labelled (text, lang)``.

    At most about ``per_language`` texts of each language are read, chosen by a hash of the
    text; a language with fewer has all of them read. Rows with a null or empty text or a null
    lang teach nothing. The number of languages must fit the driver; their texts never go there.
    """
    usable = labelled.select("text", F.col("lang").cast("string").alias("lang")) \
        .where("lang is not null and text <> ''")
    sizes = {x["lang"]: x["count"] for x in usable.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageProfiles([], np.zeros((0, DIMENSIONS), np.float32))
    share = F.create_map(*[F.lit(x) for name, n in sizes.items()
                           for x in (name, min(1.0, per_language / n))])
    chosen = usable.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    cells = chosen.mapInArrow(_sum_by_language, "lang string, vector array<double>") \
        .select("lang", F.posexplode("vector").alias("k", "v")).groupBy("lang", "k") \
        .agg(F.sum("v").alias("v")).collect()
    names = sorted({x["lang"] for x in cells})
    vectors = np.zeros((len(names), DIMENSIONS))
    for x in cells:
        vectors[names.index(x["lang"]), x["k"]] = x["v"]
    return LanguageProfiles(names, _unit(vectors).astype(np.float32))


def identify_language(documents: DataFrame, profiles: LanguageProfiles,
                      keep_text: bool = True) -> DataFrame:
    """Add ``lang_pred``, the likeliest learned language of the whole ``text``, and ``score``,
    its cosine from 0 to 1.

    A null text, or one without letters, is ``und`` with score 0, and so is every text if no
    language was learned. Columns already called ``lang_pred`` or ``score`` are replaced; all
    others stay, ``text`` only with ``keep_text``.
    """
    documents = documents.drop("lang_pred", "score")
    names = [c for c in documents.columns if keep_text or c != "text"]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch):
                vectors = _unit(_text_vectors(part["text"]))
                if profiles.names:
                    cosines = vectors @ profiles.vectors.T
                    best = cosines.argmax(axis=1)
                    score = np.clip(cosines[np.arange(len(best)), best], 0, 1).astype(np.float64)
                else:
                    best, score = np.zeros(len(vectors), np.int64), np.zeros(len(vectors))
                known = vectors.any(axis=1) & bool(profiles.names)
                found = [profiles.names[b] if k else UNKNOWN for b, k in zip(best, known)]
                yield pa.RecordBatch.from_arrays(
                    [part[c] for c in names] + [pa.array(found, pa.string()),
                                                pa.array(np.where(known, score, 0.0))],
                    [*names, "lang_pred", "score"])

    fields = [T.StructField(f.name, f.dataType) for f in documents.schema if f.name in names]
    return documents.mapInArrow(predict, T.StructType(
        [*fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document of a folder, learned from four fifths of them."""
    documents = spark.read.parquet(f"{folder}/documents.parquet") \
        .withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    profiles = learn_languages(documents.where("not held_out"))
    return identify_language(documents.select("doc_id", "held_out", "text"), profiles, keep_text=False)
