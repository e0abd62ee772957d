"""Dealing a corpus into shuffled training shards.

A two-pass external shuffle: the first pass scatters rows by seeded hashes into buckets small enough
for one task, the second puts every bucket in the order of a Fisher-Yates permutation and writes it.
The shard of a row depends only on its document id and the number of shards (the highest of one
seeded hash per shard wins), so adding a shard moves rows only into the new one.

Defined results for odd input: a null text has no bytes; rows without an id share one shard; rows
that repeat an id share its shard and each get a slot; an empty table gives an empty table; other
columns may have any name, as the document is kept whole in one column.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardmart.llm.staging import staged
from wardmart.session import work_folder


def shard_of(key: Column, shards: int, seed: int) -> Column:
    """The shard whose seeded hash of ``key`` is highest."""
    draw = lambda s: F.struct(F.xxhash64(F.lit(seed), s, key).alias("draw"), s.alias("shard"))
    return F.array_max(F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), draw))["shard"]


def write_shards(
    docs: DataFrame, shards: int = 16, seed: int = 7, bucket_bytes: int = 32 << 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Write ``docs`` into ``shards`` shuffled shards below the shared work folder; read them back.

    Columns: ``document`` (the input row), ``grown_shard`` (the shard if there were one more),
    ``slot`` (place in the shard, gapless from 0, the order of the files' rows) and ``shard``.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.octet_length(text_col), F.lit(0)) + 1
    total = docs.select(F.sum(size)).first()[0] or 0
    per_shard = max(1, math.ceil(total / shards / bucket_bytes))

    whole = F.xxhash64(F.lit(seed), id_col, text_col)
    placed = docs.select(
        F.struct("*").alias("document"),
        shard_of(F.col(id_col), shards, seed).alias("shard"),
        shard_of(F.col(id_col), shards + 1, seed).alias("grown_shard"),
        whole.alias("row_hash"),
    )
    bucket = F.pmod(F.xxhash64(F.lit(seed + 1), "row_hash"), F.lit(per_shard)).cast("int")
    light = docs.select(shard_of(F.col(id_col), shards, seed).alias("shard"), whole.alias("row_hash"))
    counts = light.groupBy("shard", bucket.alias("bucket")).count()
    before = F.coalesce(F.sum("count").over(Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    orders = staged(
        counts.select("shard", "bucket", before.alias("offset"), F.shuffle(F.sequence(F.lit(0), (F.col("count") - 1).cast("int")), F.lit(seed)).alias("places")),
        "bucket-orders",
    )

    nth = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("row_hash"))
    written = (
        placed.withColumn("bucket", bucket)
        .withColumn("nth", nth)
        .join(orders, ["shard", "bucket"])
        .select("document", "grown_shard", (F.col("offset") + F.element_at("places", F.col("nth"))).alias("slot"), "shard")
        .sortWithinPartitions("shard", "slot")
    )
    path = f"{work_folder(spark, 'shards')}/table"
    written.write.partitionBy("shard").parquet(path)
    return spark.read.schema(written.schema).parquet(path)
