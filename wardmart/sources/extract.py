"""Read the raw admissions extract into its typed form.

The extract keeps every delivered line: lineage (``source_file``, ``line_no``), the 15 data
columns as delivered text and numbers, and ``received_at``. The typed form parses both dates
strictly, turns NaN billing into null and flags dates that were present but did not parse. It is
the input of every profile and of the cleaning job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardmart import preset
from wardmart.functions import parse_iso_date

RAW_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("blood_type", T.StringType()),
        T.StructField("medical_condition", T.StringType()),
        T.StructField("date_of_admission", T.StringType()),
        T.StructField("doctor", T.StringType()),
        T.StructField("hospital", T.StringType()),
        T.StructField("insurance_provider", T.StringType()),
        T.StructField("billing_amount", T.DoubleType()),
        T.StructField("room_number", T.IntegerType()),
        T.StructField("admission_type", T.StringType()),
        T.StructField("discharge_date", T.StringType()),
        T.StructField("medication", T.StringType()),
        T.StructField("test_results", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

TYPED_COLUMNS = (
    "source_file",
    "line_no",
    *preset.DATA_COLUMNS,
    "received_at",
)


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as Parquet in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of a folder of input tables; a missing table fails the job."""
    return spark.read.parquet(table_path(folder, name))


def read_raw_admissions(spark: SparkSession, folder: str) -> DataFrame:
    """The raw extract lines with the fixed raw schema (no inference)."""
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(folder, "admissions"))


def type_admissions(raw: DataFrame) -> DataFrame:
    """Type a raw extract: strict ISO dates, NaN billing as null, and the two invalid-date flags.

    Text, integers and ``received_at`` pass through unchanged; one row per input row.
    """
    adm = parse_iso_date(F.col("date_of_admission"))
    dis = parse_iso_date(F.col("discharge_date"))
    bill = F.col("billing_amount")
    return raw.select(
        "source_file",
        "line_no",
        "name",
        "age",
        "gender",
        "blood_type",
        "medical_condition",
        adm.alias("date_of_admission"),
        "doctor",
        "hospital",
        "insurance_provider",
        F.when(F.isnan(bill), F.lit(None).cast("double")).otherwise(bill).alias("billing_amount"),
        "room_number",
        "admission_type",
        dis.alias("discharge_date"),
        "medication",
        "test_results",
        "received_at",
        (F.col("date_of_admission").isNotNull() & adm.isNull()).alias("admission_date_invalid"),
        (F.col("discharge_date").isNotNull() & dis.isNull()).alias("discharge_date_invalid"),
    )


def invalid_date_counts(typed: DataFrame) -> DataFrame:
    """Per date column, how many present texts did not parse (one row per column)."""
    row = typed.agg(
        F.count_if("admission_date_invalid").alias("date_of_admission"),
        F.count_if("discharge_date_invalid").alias("discharge_date"),
    )
    return row.unpivot([], ["date_of_admission", "discharge_date"], "column_name", "unparsed_dates")


def load_typed_admissions(spark: SparkSession, folder: str) -> DataFrame:
    """Read and type the raw extract of a folder of input tables."""
    return type_admissions(read_raw_admissions(spark, folder))
