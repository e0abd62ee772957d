"""Turning raw documents into training tokens, stage by stage.

Each stage takes (spark, docs, folder) and returns the documents it keeps; the last one returns their
tokens. ``run`` writes every stage's result below the shared checkpoint folder and reads it again for
the next one, so a stage that is repeated after a failure starts from a finished table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardmart.llm import decontaminate, language_id, line_dedup, ngram_join, queries
from wardmart.llm.staging import read_table, staged

#: Below this score a language is a guess, hardly better than chance.
LEAST_SCORE = 0.3


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents written in a language that the labelled ones teach."""
    predict = language_id.predictor(spark, language_id.train(docs))
    return language_id.in_known_language(docs, predict, LEAST_SCORE)


def new_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that an earlier document holds."""
    return line_dedup.with_lines_dropped(docs)


def one_near_duplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with nearly the same text."""
    return ngram_join.one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.without_items(docs, read_table(spark, folder, "benchmark"))


def as_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the documents; the decoded text shows what a model will see."""
    codec = queries.word_codec(spark)
    coded = docs.select("doc_id", codec.encode_and_decode(F.col("text")).alias("coded"))
    return coded.select("doc_id", F.size("coded.ids").alias("n_tokens"), "coded.ids", "coded.decoded")


STAGES = [
    ("language identification", known_language),
    ("line deduplication", new_lines),
    ("near-duplicate removal", one_near_duplicate),
    ("benchmark decontamination", without_benchmarks),
    ("tokenisation", as_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
