"""Documents as token sequences of one size, with as little room left over as can be.

Every document is encoded, ends in one id, and is cut only where it is longer than a sequence: then all
its pieces but the first are full. The number of pieces of each length, a table no longer than the
capacity, decides which ranges of pieces share a sequence (``packing_plan``). Each piece then finds its
range by its rank among the pieces of its length: its place in its partition, plus the pieces of that
length in partitions before. So texts are read once, their ids are written once, and nothing but counts
and the plan goes through the driver.

Defined results for odd input: a null or empty text is one piece that holds only the closing id; an empty
table gives an empty table; repeated rows are packed each for itself; other columns are left alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardmart.llm.byte_bpe import ByteEncoder
from wardmart.llm.packing_plan import Plan
from wardmart.llm.staging import staged

#: Characters whose ids a task holds at once; a longer text goes by itself.
SLICE_CHARS = 4_000_000
#: Bits that hold a rank beside a length.
RANK_BITS = 48


def cut(docs: DataFrame, encoder: ByteEncoder, capacity: int, end_id: int) -> DataFrame:
    """The pieces of all documents, numbered within their partition and length.

    ``docs`` has the columns ``id`` and ``text``. Ids are little-endian unsigned integers of 32 bits.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, met = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            rows, out, chars = [], [], 0

            def packed() -> pa.RecordBatch:
                owners = batch.column(0).take(pa.array(rows, "int64"))
                columns = [pa.array(x, t) for x, t in zip(zip(*out), ("int32", "int64", "int32", "binary", "int32", "int64"))]
                return pa.RecordBatch.from_arrays([owners, *columns], ["id", "piece", "start", "length", "ids", "part", "nth"])

            for row, text in enumerate(batch.column(1)):
                text = text.as_py()
                ids = np.append(encoder.encode(text), end_id).astype("<u4")
                end = (len(ids) - 1) % capacity + 1
                start = piece = 0
                while start < len(ids):
                    rows.append(row)
                    out.append((piece, start, end - start, ids[start:end].tobytes(), part, met[end - start]))
                    met[end - start] += 1
                    start, end, piece = end, end + capacity, piece + 1
                chars += len(text or "")
                if chars > SLICE_CHARS:
                    yield packed()
                    rows, out, chars = [], [], 0
            if rows:
                yield packed()

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(pieces, f"id {kind}, piece int, start long, length int, ids binary, part int, nth long")


def place_finder(spark: SparkSession, plan: Plan):
    """A column function of length and rank that gives ``sequence_id`` and ``offset``. The plan's size depends on the capacity alone."""
    ranges = np.array(sorted(plan.ranges), "int64").reshape(-1, 5)
    shared = spark.sparkContext.broadcast(((ranges[:, 0] << RANK_BITS) + ranges[:, 1], ranges[:, 3] - ranges[:, 1], ranges[:, 4]))

    @F.pandas_udf("sequence_id long, offset long")
    def find(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        firsts, shifts, offsets = shared.value
        at = np.searchsorted(firsts, (length.to_numpy("int64") << RANK_BITS) + rank.to_numpy("int64"), "right") - 1
        return pd.DataFrame({"sequence_id": rank.to_numpy() + shifts[at], "offset": offsets[at]})

    return find


def pack(docs: DataFrame, encoder: ByteEncoder, end_id: int, capacity: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every piece with its ids and its place: columns ``id``, ``piece``, ``start``, ``length``, ``ids``, ``sequence_id`` and ``offset``."""
    pieces = staged(cut(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), encoder, capacity, end_id), "pieces")
    counts = staged(pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("pieces")), "piece-counts")
    numbers = np.zeros(capacity + 1, "int64")
    for length, total in counts.groupBy("length").agg(F.sum("pieces")).collect():  # one row for each length
        numbers[length] = total
    find = place_finder(docs.sparkSession, Plan(numbers))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    placed = pieces.join(before, ["length", "part"]).withColumn("place", find(F.col("length"), F.col("before") + F.col("nth")))
    return placed.select("id", "piece", "start", F.col("length").cast("long").alias("length"), "ids", "place.sequence_id", "place.offset")
