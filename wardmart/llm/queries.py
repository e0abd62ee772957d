"""The corpus operators applied to whole tables: one function of (spark, folder) per question.

``folder`` holds ``documents``, ``pages``, ``benchmark`` and ``embeddings`` as Parquet. Results carry
ids, counts and digests; the operators themselves return texts, spans and files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardmart.llm import (
    bpe,
    conversation_repair,
    decontaminate,
    language_id,
    line_dedup,
    ngram_join,
    packing,
    page_text,
    periodic_runs,
    repeat_dedup,
    sharding,
    vector_search,
    warc,
)
from wardmart.llm.byte_bpe import ByteEncoder
from wardmart.llm.staging import read_table


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without lines of ten characters or more that an earlier document holds."""
    done = line_dedup.dedup_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return done.select("document.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def removed_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages of 50 bytes or more that an earlier document holds."""
    done = repeat_dedup.remove_repeats(read_table(spark, folder, "documents"))
    removed = F.aggregate(F.zip_with("starts", "ends", lambda a, b: b - a), F.lit(0), lambda n, x: n + x)
    return done.select(
        F.col("id").alias("doc_id"),
        F.col("n_bytes").cast("long").alias("n_bytes"),
        removed.cast("long").alias("n_removed"),
        F.size("starts").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def word_codec(spark: SparkSession, tokenizers: str | None = None) -> bpe.Codec:
    """The codec of the word-ending vocabulary in the folder ``tokenizers``, by default ``$TOKENIZER_DIR``."""
    return bpe.Codec(spark, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text they decode to."""
    codec = word_codec(spark)
    coded = read_table(spark, folder, "documents").select("doc_id", codec.encode_and_decode(F.col("text")).alias("coded"))
    decoded = coded.select("doc_id", "coded.ids", "coded.decoded")
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document went when the corpus was written into 16 shuffled shards."""
    written = sharding.write_shards(read_table(spark, folder, "documents"), shards=16)
    text = F.col("document.text")
    return written.select(
        "document.doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        "grown_shard",
    )


def held_out(doc_id):
    """True for the quarter of documents that no language model learns from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from labelled documents outside the held-out quarter."""
    docs = read_table(spark, folder, "documents")
    model = language_id.train(docs.where(~held_out(F.col("doc_id"))))
    predict = language_id.predictor(spark, model)
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), predict(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of documents with nearly the same five-word shingles that each document belongs to."""
    found = ngram_join.near_duplicates(read_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document: with edits in up to a twentieth of its characters, or, if it is shorter than
    12 characters, unchanged and as whole words, since a few letters within other words are no leak."""
    return decontaminate.find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, without what the site puts around it."""
    found = page_text.extract_text(read_table(spark, folder, "pages"))
    return found.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all pages after writing them into web archives and reading those back."""
    archives = warc.write_archives(read_table(spark, folder, "pages"))
    return warc.read_archives(spark, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products for every hundredth vector, in steps of 1/1024."""
    rows = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), "embedding").where(vector_search.usable(F.col("embedding")))
    vectors = rows.select("id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("long")).alias("vector"))
    found = vector_search.top_inner_products(vectors, vectors.where("id % 100 = 0"), k=10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where the tokens of every document went when the corpus was packed into sequences of 1024."""
    encoder = ByteEncoder(spark, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    placed = packing.pack(read_table(spark, folder, "documents"), encoder, end_id=2)
    return placed.select(F.col("id").alias("doc_id"), "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def collapsed_runs(docs: DataFrame) -> DataFrame:
    """How often each text repeats itself in a row, its most repetitive run, and digests of all runs and of the text without them."""
    found = docs.select("doc_id", periodic_runs.periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.runs", "found.collapsed")

    def higher(best, run):
        """The run with more periods; the earlier one of equals."""
        more = best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
        return F.when(more, run).otherwise(best)

    listed = F.concat_ws("", F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))))
    best = F.aggregate("runs", F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>"), higher)
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """The faults of every conversation, the cheapest edits that put it right, and a digest of the result."""
    return conversation_repair.reports(conversation_repair.repair(turns)).withColumnRenamed("id", "conv_id")
