"""Global ordering without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task. Instead rows are
range-partitioned on the ordering columns and sorted within each partition; the position of a row
inside its partition plus the row count of all earlier partitions is its global rank. Only the
per-partition counts, one row per partition, are combined in a single place.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardmart.session import broadcast_if_small, materialize

_POS_BITS = 33  # monotonically_increasing_id() = partition index << 33 | position in partition


def _num_partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return int(num_partitions)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def with_global_rank(
    df: DataFrame,
    order_cols: Sequence[str | Column],
    rank_col: str = "global_rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: 0-based position of each row in ``order_cols`` order (ties in scan order).

    The sorted, position-tagged rows are checkpointed once, so positions stay fixed when the result
    is read by several actions or recomputed after an executor loss. Rows come back sorted.
    """
    n_parts = _num_partitions(df, num_partitions)
    cols = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    tagged = (
        df.repartitionByRange(n_parts, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn(
            "_pos",
            F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), _POS_BITS),
        )
    )
    tagged = materialize(tagged)
    offsets = partition_offsets(tagged)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(rank_col, F.col("_start") + F.col("_pos"))
        .drop("_part", "_pos", "_start")
    )


def partition_offsets(tagged: DataFrame) -> DataFrame:
    """Rows before each partition: one row per partition, so its size is bounded by the partition count."""
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select("_part", F.coalesce(F.sum("_cnt").over(w), F.lit(0)).cast("long").alias("_start"))


# Lines of a file are numbered in stretches of 2 ** _STRETCH_BITS, so that a large file is no single group.
_STRETCH_BITS = 16


def with_file_rank(
    df: DataFrame, rank_col: str, file_col: str = "source_file", line_col: str = "line_no", num_partitions: int | None = None
) -> DataFrame:
    """Add ``rank_col``: 0-based position of each row in file order (``file_col``, then ``line_col``).

    Rows are numbered within stretches of a file, which the line number names. Unlike a range-partitioned sort,
    this needs no sample of the rows, for which Spark would compute all of them once more.
    """
    stretch = [file_col, "_stretch"]
    cut = df.withColumn("_stretch", F.shiftright(F.col(line_col).cast("long"), _STRETCH_BITS))
    if num_partitions:
        cut = cut.repartition(num_partitions, *stretch)
    placed = materialize(cut.withColumn("_pos", F.row_number().over(Window.partitionBy(*stretch).orderBy(line_col))))
    before = Window.orderBy(*stretch).rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(*stretch).agg(F.count(F.lit(1)).alias("_rows"))
    starts = sizes.select(F.col(file_col).alias("_file"), F.col("_stretch").alias("_of"), F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    same = F.col(file_col).eqNullSafe(F.col("_file")) & F.col("_stretch").eqNullSafe(F.col("_of"))
    ranked = placed.join(broadcast_if_small(starts), same).withColumn(rank_col, F.col("_start") + F.col("_pos") - 1)
    return ranked.drop("_stretch", "_pos", "_file", "_of", "_start")


# File order as one number: the file's number times a step plus the line number. With fewer than 2 ** _LINE_BITS lines
# a file it is a long. Any other line number is below FILE_STEP, and decimal(38,0) holds the number of any file besides.
_LINE_BITS = 40
FILE_STEP = 10**19
POSITION_TYPE = "decimal(38,0)"


def file_index(df: DataFrame, file_col: str = "source_file", line_col: str = "line_no") -> DataFrame:
    """(``file_col``, ``_file_no``): each delivered file numbered 0.. in name order.

    One row per file, so the table grows with the number of files, not with their rows. The number is an int
    where file and line fit into one long together, else a long.
    """
    files = df.groupBy(file_col).agg(F.max(F.col(line_col).cast("long")).alias("_last_line"))
    numbered = with_global_rank(files, [file_col], "_file_no")
    most = numbered.agg(F.max("_last_line").alias("line"), F.max("_file_no").alias("file")).first()
    fits = (most["line"] or 0) < 1 << _LINE_BITS and (most["file"] or 0) < 1 << (63 - _LINE_BITS)
    return numbered.select(file_col, F.col("_file_no").cast("int" if fits else "long").alias("_file_no"))


def _packs_into_long(files: DataFrame) -> bool:
    return isinstance(files.schema["_file_no"].dataType, T.IntegerType)


def with_file_position(df: DataFrame, files: DataFrame, file_col: str = "source_file", line_col: str = "line_no") -> DataFrame:
    """Add ``_file_pos``, one number that orders rows exactly like (``file_col``, ``line_col``).

    Aggregating a number (``min``, ``min_by``) stays in Spark's hash aggregation, where the minimum of
    a (file, line) struct would force a sort-based aggregation. The job fails on a line number that is
    null or negative, as such a row has no place in its file.
    """
    line = F.col(line_col).cast("long")
    if _packs_into_long(files):
        pos = F.shiftleft(F.col("_file_no").cast("long"), _LINE_BITS) + line
    else:
        pos = ((F.col("_file_no").cast("decimal(18,0)") * F.lit(Decimal(FILE_STEP))).cast(POSITION_TYPE) + line.cast("decimal(19,0)")).cast(POSITION_TYPE)
    placed = F.when(line.isNull() | (line < 0), F.raise_error(F.lit(f"{line_col} is null or negative"))).otherwise(pos)
    return df.join(broadcast_if_small(files), file_col).withColumn("_file_pos", placed).drop("_file_no")


def decode_file_position(df: DataFrame, files: DataFrame, pos_col: str, file_col: str = "source_file", line_col: str = "line_no") -> DataFrame:
    """Replace ``pos_col`` by the (``file_col``, ``line_col``) pair it encodes."""
    name_col = [c for c in files.columns if c != "_file_no"][0]
    f = files.select(F.col(name_col).alias(f"_{file_col}"), F.col("_file_no").cast("long").alias("_file_no"))
    if _packs_into_long(files):
        number = F.shiftright(pos_col, _LINE_BITS)
        line = F.col(pos_col).bitwiseAND(F.lit((1 << _LINE_BITS) - 1))
    else:
        number = F.expr(f"cast({pos_col} div cast({FILE_STEP} as decimal(20,0)) as long)")
        line = F.col(pos_col) % F.lit(Decimal(FILE_STEP))
    return (
        df.join(broadcast_if_small(f), number == F.col("_file_no"))
        .withColumn(file_col, F.col(f"_{file_col}"))
        .withColumn(line_col, line.cast("long"))
        .drop(f"_{file_col}", "_file_no", pos_col)
    )
