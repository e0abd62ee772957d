"""Audit reports of the cleaning job: transformation log, before/after metrics, invalid records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardmart import preset
from wardmart.functions import decimals_in_shortest_form, not_title_case
from wardmart.operators.checks import exact_duplicate_count
from wardmart.operators.clean import CLEAN_TEXT_COLUMNS
from wardmart.session import compiled_methods

LOG_SCHEMA = T.StructType(
    [
        T.StructField("rule", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("rows_affected", T.LongType()),
    ]
)


def _changed(before: Column, after: Column) -> Column:
    return ~before.eqNullSafe(after)


def transformation_log(typed: DataFrame, stages: DataFrame) -> DataFrame:
    """How many rows or values each cleaning rule and derived column affected (25 rows).

    ``typed`` is the parsed extract (S rows); ``stages`` the cleaning stages with derived columns
    (N records), as built by the cleaning job.
    """
    s = typed.count()
    ws_changes = [F.count_if(F.col(f"pre_ws_{c}").isNotNull() & _changed(F.col(f"pre_ws_{c}"), F.col(c))) for c in CLEAN_TEXT_COLUMNS]
    metrics = stages.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(_changed(F.col("raw_name"), F.col("pre_ws_name"))).alias("names"),
        F.count("name_prefix").alias("prefixes"),
        F.count("name_suffix").alias("suffixes"),
        F.count("doctor_title").alias("titles"),
        F.count_if(_changed(F.col("raw_doctor"), F.col("pre_ws_doctor"))).alias("doctors"),
        F.count_if(_changed(F.col("raw_hospital"), F.col("pre_ws_hospital"))).alias("hospitals"),
        F.count_if("is_billing_negative").alias("negative"),
        F.count_if("is_billing_low").alias("low"),
        F.count_if(F.col("date_of_admission").isNull()).alias("null_adm"),
        F.count_if(F.col("discharge_date").isNull()).alias("null_dis"),
        F.count("date_quality_flag").alias("reversed"),
        sum(ws_changes[1:], ws_changes[0]).alias("ws_cells"),
        F.count_if("is_pediatric").alias("pediatric"),
        F.count_if("abnormal_test_flag").alias("abnormal"),
        F.count_if("is_long_stay").alias("long_stay"),
        F.count_if("negative_outcome_flag").alias("neg_outcome"),
    )
    with compiled_methods(stages.sparkSession):
        m = metrics.first()
    n = m["n"]
    rows = [
        ("R1_DEDUP", "ALL", s - n),
        ("R2_PK", "admission_id", n),
        ("R3_NAME", "Name", m["names"]),
        ("R3_PREFIX", "name_prefix", m["prefixes"]),
        ("R3_SUFFIX", "name_suffix", m["suffixes"]),
        ("R4_DOCTOR", "Doctor", m["doctors"]),
        ("R4_TITLE", "doctor_title", m["titles"]),
        ("R5_HOSPITAL", "Hospital", m["hospitals"]),
        ("R6_BILLING", "Billing Amount", n),
        ("R7_NEG_BILLING", "is_billing_negative", m["negative"]),
        ("R8_LOW_BILLING", "is_billing_low", m["low"]),
        ("R9_DATE", "Date of Admission", m["null_adm"]),
        ("R9_DATE", "Discharge Date", m["null_dis"]),
        ("R9_COHERENCE", "dates", m["reversed"]),
        ("R10_WHITESPACE", "ALL_STRING", m["ws_cells"]),
        ("D1_STAY", "stay_duration_days", n),
        ("D2_AGE_GROUP", "age_group", n),
        ("D3_PEDIATRIC", "is_pediatric", m["pediatric"]),
        ("D4_BILLING_RANGE", "billing_range", n),
        ("D5_ADM_MONTH", "admission_month", n),
        ("D6_ADM_YEAR", "admission_year", n),
        ("D7_ADM_QUARTER", "admission_quarter", n),
        ("D8_ABNORMAL", "abnormal_test_flag", m["abnormal"]),
        ("D9_LONG_STAY", "is_long_stay", m["long_stay"]),
        ("D10_NEG_OUTCOME", "negative_outcome_flag", m["neg_outcome"]),
    ]
    return typed.sparkSession.createDataFrame([(a, b, int(c)) for a, b, c in rows], LOG_SCHEMA)


def _embedded_title(doctor: Column) -> Column:
    """Whether the last word is a title, in any case."""
    return doctor.rlike(rf"(?iU)(?:^|\s)(?:{'|'.join(preset.EMBEDDED_TITLE_TOKENS)})\s*\z")


def _quality_metrics(df: DataFrame) -> dict:
    metrics = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(not_title_case(F.col("name"))).alias("not_title"),
        F.count_if(F.col("hospital").endswith(",")).alias("comma"),
        F.count_if(F.col("billing_amount") < 0).alias("negative"),
        F.count_if(F.abs(F.col("billing_amount")) < preset.LOW_BILLING_LIMIT).alias("low"),
        F.coalesce(F.max(decimals_in_shortest_form(F.col("billing_amount"))), F.lit(0)).alias("decimals"),
        F.count_if(_embedded_title(F.col("doctor"))).alias("titles"),
    )
    with compiled_methods(df.sparkSession):
        row = metrics.first().asDict()
    row["dupes"] = exact_duplicate_count(df, preset.DATA_COLUMNS).first()["duplicates"]
    row["columns"] = len(df.columns)
    return row


def quality_before_after(typed: DataFrame, clean: DataFrame) -> DataFrame:
    """Nine quality metrics of the parsed extract and of the clean table, with after − before."""
    before = _quality_metrics(typed.select(*preset.DATA_COLUMNS))
    after = _quality_metrics(clean)
    before["columns"] = len(preset.DATA_COLUMNS)
    metrics = [
        ("Total rows", "rows"),
        ("Exact duplicates", "dupes"),
        ("Total columns", "columns"),
        ("Names not Title Case", "not_title"),
        ("Hospitals ending with comma", "comma"),
        ("Negative billing amounts", "negative"),
        ("Low billing (|<$100|)", "low"),
        ("Max billing decimal places", "decimals"),
        ("Doctors with embedded professional titles", "titles"),
    ]
    schema = "metric string, before bigint, after bigint, delta bigint"
    data = [(label, int(before[k]), int(after[k]), int(after[k]) - int(before[k])) for label, k in metrics]
    return typed.sparkSession.createDataFrame(data, schema)


def flag_reason(df: DataFrame) -> Column:
    """Reasons in fixed order, each with its semicolon."""
    return F.concat(
        F.when(F.col("is_billing_negative"), F.lit("negative_billing;")).otherwise(F.lit("")),
        F.when(F.col("is_billing_low"), F.lit("low_billing;")).otherwise(F.lit("")),
        F.when(F.col("date_quality_flag").isNotNull(), F.lit("date_incoherence;")).otherwise(F.lit("")),
    )


def invalid_records(clean: DataFrame) -> DataFrame:
    """Clean records flagged for negative or low billing or reversed dates, with ``flag_reason``."""
    flagged = clean.where(F.col("is_billing_negative") | F.col("is_billing_low") | F.col("date_quality_flag").isNotNull())
    return flagged.withColumn("flag_reason", flag_reason(flagged))
