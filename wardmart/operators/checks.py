"""Validation checks, domain violations and the quality gate.

Row-level predicates of the clean-table checks share one aggregation; duplicate detection and
domain offenders are one grouped aggregation each. A check result is ``(check, status, detail)``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardmart import preset
from wardmart.functions import has_decimals_at_most, has_edge_whitespace, not_title_case
from wardmart.session import compiled_methods

CHECK_SCHEMA = T.StructType(
    [
        T.StructField("check", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("detail", T.StringType()),
    ]
)

DERIVED_COLUMNS = (
    "stay_duration_days",
    "age_group",
    "is_pediatric",
    "billing_range",
    "admission_month",
    "admission_year",
    "admission_quarter",
    "abnormal_test_flag",
    "is_long_stay",
    "negative_outcome_flag",
)
CRITICAL_COLUMNS = (
    "admission_id",
    "name",
    "age",
    "gender",
    "date_of_admission",
    "discharge_date",
    "billing_amount",
    "stay_duration_days",
)
EXPECTED_FAMILIES = (
    ("billing_amount", "float"),
    ("admission_id", "integer"),
    ("age", "integer"),
    ("room_number", "integer"),
    ("stay_duration_days", "integer"),
    ("admission_year", "integer"),
    ("admission_quarter", "integer"),
)


def _family(dt: T.DataType) -> str:
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        return "float"
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return "integer"
    return dt.simpleString()


def check_rows(spark: SparkSession, rows: Sequence[tuple[str, bool, str]]) -> DataFrame:
    """Check results as a DataFrame: status is PASS or FAIL."""
    data = [(name, "PASS" if ok else "FAIL", detail) for name, ok, detail in rows]
    return spark.createDataFrame(data, CHECK_SCHEMA)


def domain_violations(clean: DataFrame, domains: Mapping[str, Sequence[str]] = preset.DOMAINS) -> DataFrame:
    """Every non-null value outside its column's domain, with its row count (exact comparison)."""
    text = {c: F.col(c).cast("string") for c in domains}
    outside = {c: text[c].isNotNull() & ~text[c].isin(*domains[c]) for c in domains}
    # Most records have no such value, so only the others are taken apart.
    found = F.array(*[F.struct(F.lit(c).alias("column_name"), F.when(outside[c], text[c]).alias("value")) for c in domains])
    offending = clean.where(reduce(or_, outside.values())).select(F.inline(found)).where(F.col("value").isNotNull())
    return offending.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def record_fingerprint(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Two 64-bit hashes that together stand for a row's values in ``columns``.

    Hashing skips nulls, so which columns are null is hashed too. Among n different rows, the chance that
    any two agree is about n^2 / 2^129: one in 700 million for a million million rows.
    """
    doubles = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.FloatType, T.DoubleType))}
    values = [F.col(c) + F.lit(0.0) if c in doubles else F.col(c) for c in columns]  # -0.0 equals 0.0
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return [F.xxhash64(F.lit(seed), nulls, *order).alias(f"_hash{seed}") for seed, order in enumerate((values, values[::-1]))]


def exact_duplicate_count(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row, ``duplicates``: rows minus distinct rows over ``columns`` (nulls equal).

    Rows are told apart by their fingerprints, so 16 bytes of each are shuffled, whatever it holds.
    """
    prints = df.select(*record_fingerprint(df, columns))
    groups = prints.groupBy(*prints.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicates"))


def distinct_count(df: DataFrame, column: str) -> int:
    """How many different non-null values a column has.

    Beside other aggregates in one query, each value would carry all of their partial results through the shuffle.
    """
    return df.select(column).where(F.col(column).isNotNull()).distinct().count()


def clean_table_checks(clean: DataFrame, min_rows: int = preset.MIN_CLEAN_ROWS) -> DataFrame:
    """The 22 validation checks of the clean admissions table."""
    spark = clean.sparkSession
    string_cols = [f.name for f in clean.schema.fields if isinstance(f.dataType, T.StringType)]
    present = set(clean.columns)
    crit = [c for c in CRITICAL_COLUMNS if c in present]
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.min("admission_id").alias("min_id"),
        F.max("admission_id").alias("max_id"),
        F.count_if(F.col("date_of_admission").isNull() | F.col("discharge_date").isNull()).alias("null_dates"),
        F.count_if(F.col("discharge_date") < F.col("date_of_admission")).alias("reversed"),
        F.count_if(F.col("stay_duration_days") < 1).alias("short_stays"),
        F.count_if((F.col("age") < 0) | (F.col("age") > 120)).alias("bad_ages"),
        F.count_if(~has_decimals_at_most(F.col("billing_amount"), 2)).alias("imprecise"),
        F.count_if(not_title_case(F.col("name"))).alias("not_title"),
        F.count_if(F.col("hospital").endswith(",")).alias("comma_hospitals"),
    ]
    ws = [F.count_if(F.coalesce(has_edge_whitespace(F.col(c)), F.lit(False))) for c in string_cols]
    aggs.append((sum(ws[1:], ws[0]) if ws else F.lit(0)).alias("edge_ws"))
    for c in crit:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"null_{c}"))
    with compiled_methods(spark):
        m = clean.agg(*aggs).first().asDict()
    m["distinct_ids"] = distinct_count(clean, "admission_id")
    dupes = exact_duplicate_count(clean, [c for c in clean.columns if c != "admission_id"]).first()["duplicates"]
    # One row per column; the values themselves, of which there may be any number, stay in domain_violations.
    by_column = domain_violations(clean).groupBy("column_name").agg(F.count("*").alias("values"), F.sum("count").alias("rows"))
    violations = {r["column_name"]: (r["values"], r["rows"]) for r in by_column.collect()}

    n = m["rows"]
    results: list[tuple[str, bool, str]] = []
    results.append(("V01_NO_EXACT_DUPES", dupes == 0, f"{dupes} duplicate rows"))
    results.append(("V02_PK_UNIQUE", m["distinct_ids"] == n, f"{n - m['distinct_ids']} repeated ids"))
    sequential = n <= 1 or (m["distinct_ids"] == n and m["max_id"] - m["min_id"] + 1 == n)
    results.append(("V03_PK_SEQUENTIAL", sequential, f"ids {m['min_id']}..{m['max_id']} over {n} rows"))
    results.append(("V04_DATES_COMPLETE", m["null_dates"] == 0, f"{m['null_dates']} rows with a null date"))
    results.append(("V05_DATE_COHERENCE", m["reversed"] == 0, f"{m['reversed']} discharges before admission"))
    results.append(("V06_LOS_POSITIVE", m["short_stays"] == 0, f"{m['short_stays']} stays under 1 day"))
    results.append(("V07_AGE_RANGE", m["bad_ages"] == 0, f"{m['bad_ages']} ages outside 0-120"))
    for c in ("gender", "blood_type", "medical_condition", "admission_type", "medication", "test_results", "insurance_provider"):
        bad = violations.get(c)
        detail = f"{bad[0]} unexpected values in {bad[1]} rows, listed by domain_violations" if bad else "all values in domain"
        results.append((f"V08_DOMAIN_{preset.DISPLAY_NAMES[c]}", not bad, detail))
    results.append(("V09_BILLING_PRECISION", m["imprecise"] == 0, f"{m['imprecise']} amounts with over 2 decimals"))
    results.append(("V10_NO_WHITESPACE", m["edge_ws"] == 0, f"{m['edge_ws']} text values with edge white space"))
    results.append(("V11_ROW_COUNT", n >= min_rows, f"{n} rows (minimum {min_rows})"))
    results.append(("V12_NAME_TITLE_CASE", m["not_title"] == 0, f"{m['not_title']} names not in title case"))
    results.append(("V13_HOSPITAL_NO_COMMA", m["comma_hospitals"] == 0, f"{m['comma_hospitals']} hospitals ending with a comma"))
    missing = [c for c in DERIVED_COLUMNS if c not in present]
    results.append(("V14_DERIVED_COLS_PRESENT", not missing, "missing: " + ", ".join(missing) if missing else "all derived columns present"))
    nulls = {c: m[f"null_{c}"] for c in crit}
    absent = [c for c in CRITICAL_COLUMNS if c not in present]
    bad_nulls = {c: v for c, v in nulls.items() if v}
    ok = not bad_nulls and not absent
    detail = "no nulls in critical columns" if ok else ", ".join([f"{c}={v}" for c, v in bad_nulls.items()] + [f"{c} absent" for c in absent])
    results.append(("V15_CRITICAL_NULLS", ok, detail))
    types = {f.name: _family(f.dataType) for f in clean.schema.fields}
    wrong = [f"{c} is {types.get(c, 'absent')}, expected {fam}" for c, fam in EXPECTED_FAMILIES if types.get(c) != fam]
    results.append(("V16_DTYPES", not wrong, "; ".join(wrong) if wrong else "all types as expected"))
    return check_rows(spark, results)


def quality_gate(checks: DataFrame) -> DataFrame:
    """One row: totals, sorted failed check names and the gate verdict."""
    failed = F.col("status") != F.lit("PASS")
    return checks.agg(
        F.count(F.lit(1)).alias("total_checks"),
        F.count_if(~failed).alias("passed"),
        F.count_if(failed).alias("failed"),
        F.array_sort(F.coalesce(F.collect_list(F.when(failed, F.col("check"))), F.array().cast("array<string>"))).alias("failed_checks"),
    ).withColumn("gate", F.when(F.col("failed") == 0, F.lit("PASS")).otherwise(F.lit("FAIL")))


class QualityGateError(RuntimeError):
    """Raised when a phase's checks fail; the checks are written before it is raised."""
