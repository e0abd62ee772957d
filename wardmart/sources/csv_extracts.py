"""Read delivered CSV extract files, with the line on which each record starts.

Spark's own CSV reader gives no line numbers, and reads a whole file in one task once values may hold
line breaks. Here files are read as lines, in splits. A line begins a record when the quotes before it
in its file are even in number; the counts of lines and quotes of earlier splits, one row per split,
say where a split stands. Lines of one record are then put together and parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardmart import preset
from wardmart.functions import parse_iso_date
from wardmart.session import broadcast_if_small

#: Cells that stand for a missing value, in any column.
MISSING = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)
INTEGER_COLUMNS = ("age", "room_number")
FIELDS = ", ".join(f"c{i} string" for i in range(len(preset.DATA_COLUMNS)))


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line with its file, its number there from 1, and the quotes before it."""
    text = spark.read.option("lineSep", "\n").text(folder)
    lines = text.select(
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        "value",
        (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"),
    )
    splits = lines.groupBy("source_file", "split").agg(F.count("*").alias("lines"), F.sum("quotes").alias("split_quotes"))
    earlier = Window.partitionBy("source_file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select(
        "source_file", "split",
        F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("lines_before"),
        F.coalesce(F.sum("split_quotes").over(earlier), F.lit(0)).alias("quotes_before"),
    )
    own = Window.partitionBy("source_file", "split").orderBy("place")
    return lines.join(broadcast_if_small(starts), ["source_file", "split"]).select(
        "source_file",
        "value",
        (F.col("lines_before") + F.row_number().over(own)).alias("line_no"),
        (F.col("quotes_before") + F.coalesce(F.sum("quotes").over(own.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).alias("open_quotes"),
        "quotes",
    )


def csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all files in ``folder``: ``source_file``, ``line_no`` and their ``cells``, headers included."""
    lines = _lines(spark, folder)
    begins = F.col("open_quotes") % 2 == 0
    whole = begins & (F.col("quotes") % 2 == 0)
    single = lines.where(whole).select("source_file", "line_no", F.col("value").alias("record"))
    # Only lines of records with line breaks are numbered and grouped, by the quotes that open them.
    several = lines.where(~whole)
    number = F.sum(begins.cast("int")).over(Window.partitionBy("source_file").orderBy("line_no"))
    joined = (
        several.withColumn("number", number)
        .groupBy("source_file", "number")
        .agg(F.min("line_no").alias("line_no"), F.array_sort(F.collect_list(F.struct("line_no", "value"))).alias("parts"))
        .select("source_file", "line_no", F.array_join("parts.value", "\n").alias("record"))
    )
    records = single.union(joined).withColumn("record", F.regexp_replace("record", r"\r\z", ""))
    records = records.withColumn("record", F.when(F.col("line_no") == 1, F.ltrim(F.col("record"), F.lit("﻿"))).otherwise(F.col("record")))
    options = {"quote": '"', "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    cells = F.from_csv("record", FIELDS, options)
    cells = F.array(*[cells[f"c{i}"] for i in range(len(preset.DATA_COLUMNS))])
    return records.where(F.length("record") > 0).select("source_file", "line_no", cells.alias("cells"))


def _header_name(column: str) -> str:
    """The header of a data column: ``blood_type`` stands under ``Blood Type``."""
    return " ".join(w if w == "of" else w.capitalize() for w in column.split("_"))


def read_csv_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """The typed raw admissions of the CSV files in ``folder``, one row per record after the headers.

    Columns are found by their header, so files may order them differently. A folder that doesn't
    exist or holds no file fails the job.
    """
    records = csv_records(spark, folder)
    headers = records.where("line_no = 1").select("source_file", F.col("cells").alias("header"))
    rows = records.where("line_no > 1").join(broadcast_if_small(headers), "source_file")

    def cell(column: str) -> Column:
        place = F.nullif(F.array_position("header", _header_name(column)), F.lit(0))
        value = F.try_element_at("cells", place.cast("int"))
        return F.when(~value.isin(*MISSING), value)

    raw = rows.select("source_file", "line_no", *[cell(c).alias(c) for c in preset.DATA_COLUMNS])
    typed = {c: F.expr(f"cast(try_cast({c} as double) as int)") for c in INTEGER_COLUMNS}
    typed["billing_amount"] = F.expr("try_cast(billing_amount as double)")
    dates = {c: parse_iso_date(F.col(c)) for c in preset.DATE_COLUMNS}
    return raw.select(
        "source_file",
        F.col("line_no").cast("long").alias("line_no"),
        *[(typed | dates).get(c, F.col(c)).alias(c) for c in preset.DATA_COLUMNS],
        (F.col("date_of_admission").isNotNull() & dates["date_of_admission"].isNull()).alias("admission_date_invalid"),
        (F.col("discharge_date").isNotNull() & dates["discharge_date"].isNull()).alias("discharge_date_invalid"),
    )
