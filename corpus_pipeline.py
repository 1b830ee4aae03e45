"""From raw documents to a training mix, one written table after the other.

The stages keep texts in a known language, take out repeated lines, keep one document of each
group of near copies, drop documents that give away benchmark items, and mix the sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.benchmark_leaks import benchmark_leaks
from cairn.llm.language import UNKNOWN, identify_language, learn_languages
from cairn.llm.mixture import mix_documents
from cairn.llm.near_duplicates import near_duplicates
from cairn.llm.repeated_lines import remove_repeated_lines
from cairn.llm.staging import Staging

# Long texts in other scripts or of random letters score up to 0.1 by chance, known languages 0.18 and more.
CHANCE_SCORE, HALF_CERTAIN_CHARS = 0.12, 100


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters, and those that are like none of the labelled languages.

    A few words of a known language may be like no other text, so the score that a text needs
    shrinks with its length, to nothing for a single letter. Texts that repeat few words keep
    their language. Null texts go; all else about a row is as it was, and repeated rows stay."""
    length = F.length("text")
    needed = CHANCE_SCORE * length / (length + HALF_CERTAIN_CHARS)
    return identify_language(docs, learn_languages(docs)) \
        .where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= needed)).select(docs.columns)


def fresh_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that an earlier document has. A document that lost lines and has nothing but
    white space left goes altogether."""
    left = F.col("text").rlike(r"[^ \t-\r]")
    return remove_repeated_lines(spark, docs).where((F.col("lines_removed") == 0) | left) \
        .withColumn("n_chars", F.when(F.col("lines_removed") == 0, F.col("n_chars"))
                    .otherwise(F.length("text"))).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near copies."""
    copies = near_duplicates(spark, docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    leaks = benchmark_leaks(spark, docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources fill their shares of the mix."""
    return mix_documents(spark, docs)


STAGES = [
    ("language identification", known_languages),
    ("line deduplication", fresh_lines),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage reads what the last one wrote."""
    staging, docs = Staging(spark, "corpus"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = staging.save(stage(spark, docs, sf_dir))
    return docs
