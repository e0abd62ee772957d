"""Review and monitoring reports: near-duplicate groups, outlier rows, per-file profile, late rows,
hospital spelling variants."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardmart import preset
from wardmart.operators.ranking import decode_file_position, file_index, with_file_position


def near_duplicate_groups(typed: DataFrame, keys: Sequence[str] = preset.NEAR_DUPLICATE_KEYS, columns: Sequence[str] = preset.DATA_COLUMNS) -> DataFrame:
    """Groups of two or more rows sharing the near-duplicate keys (all non-null), for review."""
    keyed = typed.where(F.greatest(*[F.col(k).isNull() for k in keys]) == F.lit(False))
    files = file_index(keyed)
    # count(DISTINCT struct) treats nulls inside the struct as equal values.
    groups = (
        with_file_position(keyed, files)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("group_rows"),
            F.count_distinct(F.struct(*columns)).alias("distinct_records"),
            F.min("_file_pos").alias("_first"),
        )
        .where(F.col("group_rows") >= 2)
    )
    return decode_file_position(groups, files, "_first", "first_source_file", "first_line_no").select(
        *keys,
        F.col("group_rows").cast("long"),
        F.col("distinct_records").cast("long"),
        "first_source_file",
        "first_line_no",
    )


def iqr_outlier_rows(typed: DataFrame, fences: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """Rows whose value lies strictly outside its column's IQR fences; one row per line and column."""
    items = []
    for c, (lo, hi) in fences.items():
        if lo is None:
            continue
        x = F.col(c).cast("double")
        outside = (x < F.lit(lo)) | (x > F.lit(hi))
        items.append(F.when(outside, F.struct(F.lit(c).alias("column_name"), x.alias("value"), F.lit(lo).alias("lower_fence"), F.lit(hi).alias("upper_fence"))))
    if not items:
        return typed.sparkSession.createDataFrame([], "source_file string, line_no bigint, column_name string, value double, lower_fence double, upper_fence double")
    long = typed.select("source_file", "line_no", F.explode(F.array_compact(F.array(*items))).alias("o")).select("source_file", "line_no", "o.*")
    return long.dropDuplicates(["source_file", "line_no", "column_name"])


def extract_file_profile(typed: DataFrame, columns: Sequence[str] = preset.DATA_COLUMNS) -> DataFrame:
    """One row per delivered file: rows, distinct and re-landed lines, bad dates, null cells, arrival window."""
    null_cells = sum((F.col(c).isNull().cast("int") for c in columns[1:]), F.col(columns[0]).isNull().cast("int"))
    return typed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("line_no").alias("distinct_lines"),
        F.count_if("admission_date_invalid").cast("long").alias("invalid_admission_dates"),
        F.count_if("discharge_date_invalid").cast("long").alias("invalid_discharge_dates"),
        F.sum(null_cells).cast("long").alias("null_cells"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    ).select(
        "source_file",
        "row_count",
        F.col("distinct_lines").cast("long"),
        (F.col("row_count") - F.col("distinct_lines")).cast("long").alias("relanded_rows"),
        "invalid_admission_dates",
        "invalid_discharge_dates",
        "null_cells",
        "first_received_at",
        "last_received_at",
    )


def month_close(admission_date, lateness_days: int):
    """First instant of the month after the admission month, plus the allowed lateness."""
    return F.date_add(F.add_months(F.trunc(admission_date, "month"), 1), lateness_days).cast("timestamp_ntz")


def late_arrivals(records: DataFrame, lateness_days: int = preset.DEFAULT_LATENESS_DAYS) -> DataFrame:
    """Records received at or after their admission month closed, with whole days late."""
    close = month_close(F.col("date_of_admission"), lateness_days)
    return (
        records.where(F.col("date_of_admission").isNotNull())
        .withColumn("_close", close)
        .where(F.col("received_at") >= F.col("_close"))
        .select(
            "source_file",
            "line_no",
            F.date_format("date_of_admission", "yyyy-MM").alias("year_month"),
            "received_at",
            F.timestamp_diff("DAY", F.col("_close"), F.col("received_at")).cast("int").alias("days_late"),
        )
    )


def hospital_spelling_variants(stages: DataFrame) -> DataFrame:
    """Cleaned hospitals produced by two or more distinct raw spellings.

    ``stages`` holds the cleaned ``hospital`` and the raw ``raw_hospital`` of each record.
    """
    pairs = stages.where(F.col("hospital").isNotNull()).groupBy("hospital", "raw_hospital").agg(F.count(F.lit(1)).alias("_n"))
    return (
        pairs.groupBy("hospital")
        .agg(
            F.count("raw_hospital").alias("raw_variants"),
            F.sum("_n").alias("admissions"),
            F.min(F.struct(-F.col("_n"), F.col("raw_hospital"))).alias("_top"),
        )
        .where(F.col("raw_variants") >= 2)
        .select(
            "hospital",
            F.col("raw_variants").cast("long"),
            F.col("admissions").cast("long"),
            F.col("_top.raw_hospital").alias("most_common_raw"),
        )
    )
