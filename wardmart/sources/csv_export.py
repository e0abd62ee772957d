"""CSV export of the clean table and the cleaning reports, readable back to the same rows.

Values with commas, quotes or line breaks are quoted and quotes doubled; edge white space is
kept; dates are ``yyyy-MM-dd``, booleans ``True`` / ``False`` and doubles plain decimals without
exponent, so a spreadsheet or pandas reads the same values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardmart.functions import decimals_in_shortest_form, shortest_decimal_text

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "lineSep": "\n",
}
READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "mode": "FAILFAST",
}


def csv_ready(df: DataFrame) -> DataFrame:
    """Render booleans as True/False and doubles in plain decimal text; other columns unchanged."""
    cols = []
    # The digits are a column of their own, as the text of a double asks for them once per length.
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    counted = df.withColumns({f"_digits_{c}": decimals_in_shortest_form(F.col(c).cast("double")) for c in doubles})
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.BooleanType):
            c = F.when(c, F.lit("True")).when(~c, F.lit("False"))
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = shortest_decimal_text(c.cast("double"), digits=F.col(f"_digits_{f.name}"))
        cols.append(c.alias(f.name))
    return counted.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a CSV folder with ``df`` and a header row."""
    csv_ready(df).write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` with an explicit schema."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def export_clean_job(spark: SparkSession, clean: DataFrame, reports_dir: str, csv_dir: str) -> None:
    """Write the clean table and every report of a cleaning run as CSV folders.

    ``invalid_records`` exists only when some row was flagged, so it is exported only then.
    """
    from wardmart.sources.warehouse import Warehouse

    out = csv_dir.rstrip("/")
    write_csv(clean, f"{out}/admissions_clean")
    reports = Warehouse(spark, reports_dir)
    for name in ("clean_table_checks", "transformation_log", "quality_before_after", "invalid_records"):
        if reports.exists(name):
            write_csv(reports.read(name), f"{out}/{name}")


def read_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported clean table back with the clean schema."""
    from wardmart.plans.load_job import CLEAN_SCHEMA

    return read_csv(spark, path, CLEAN_SCHEMA)
