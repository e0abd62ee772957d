"""The load job: clean table to the stored star schema, idempotently, with checks and audit.

Order of writes: category dimensions and the calendar first, then the fact (only if no row or
key constraint is violated), then the audit entries, then the post-load checks. Every insert is
insert-if-absent on the table's key, so rerunning after a stop at any point finishes the load
without writing any row twice.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardmart import preset
from wardmart.operators import analytics
from wardmart.operators.checks import QualityGateError, check_rows, distinct_count, quality_gate
from wardmart.operators.dimensions import DIM_DATE_SCHEMA, build_dim_date, clean_category_values, merge_category_values, stored_dimension_frame
from wardmart.operators.fact import (
    accepted_facts,
    build_fact_admissions,
    fact_rejects,
    key_constraint_violations,
    row_constraint_violations,
    valid_facts,
)
from wardmart.session import broadcast_if_small, materialize
from wardmart.sources.warehouse import Warehouse

CATEGORY_TABLES = tuple(t for t, _, _, _ in preset.CATEGORY_DIMS)
STORED_INPUTS = (*CATEGORY_TABLES, "load_audit")
LOAD_ORDER = ("dim_date", *CATEGORY_TABLES, "fact_admissions")

LOAD_AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_loaded", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("detail", T.StringType()),
    ]
)
SUMMARY_SCHEMA = "table_name string, rows_offered bigint, rows_inserted bigint, status string"
KEY_MAP_SCHEMA = T.StructType(
    [T.StructField("admission_id", T.LongType()), T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType())]
)


def _ddl_struct(ddl: str) -> T.StructType:
    mapping = {
        "bigint": T.LongType(),
        "int": T.IntegerType(),
        "string": T.StringType(),
        "double": T.DoubleType(),
        "date": T.DateType(),
        "boolean": T.BooleanType(),
    }
    fields = []
    for part in ddl.split(","):
        name, typ = part.strip().split(" ")
        fields.append(T.StructField(name, mapping[typ]))
    return T.StructType(fields)


CLEAN_SCHEMA = _ddl_struct(
    "admission_id bigint, name string, age int, gender string, blood_type string, medical_condition string, "
    "date_of_admission date, doctor string, hospital string, insurance_provider string, billing_amount double, "
    "room_number int, admission_type string, discharge_date date, medication string, test_results string, "
    "name_prefix string, name_suffix string, doctor_title string, is_billing_negative boolean, "
    "is_billing_low boolean, stay_duration_days int, age_group string, is_pediatric boolean, "
    "billing_range string, admission_month string, admission_year int, admission_quarter int, "
    "abnormal_test_flag boolean, is_long_stay boolean, negative_outcome_flag boolean, date_quality_flag string"
)


@dataclass
class LoadResult:
    summary: DataFrame
    checks: DataFrame
    audit_entries: DataFrame
    fact_abandoned: bool
    rejected: int


def create_schema(wh: Warehouse) -> None:
    """Create the star-schema tables that are absent (safe to repeat)."""
    spark = wh.spark
    wh.create_if_absent("dim_date", DIM_DATE_SCHEMA)
    for table, id_col, name_col, _ in preset.CATEGORY_DIMS:
        wh.create_if_absent(table, T.StructType([T.StructField(id_col, T.LongType()), T.StructField(name_col, T.StringType())]))
    empty_fact = build_fact_admissions(spark.createDataFrame([], CLEAN_SCHEMA), spark.createDataFrame([], "dimension string, id bigint, name string"))
    wh.create_if_absent("fact_admissions", empty_fact.schema)
    wh.create_if_absent("fact_rejects", empty_fact.withColumn("reject_reason", F.lit("x")).schema)
    wh.create_if_absent("load_audit", LOAD_AUDIT_SCHEMA)
    wh.create_if_absent("admission_keys", KEY_MAP_SCHEMA)


def stored_dimensions(wh: Warehouse) -> dict[str, DataFrame]:
    return {t: wh.read(t) for t in CATEGORY_TABLES}


def stored_merged(wh: Warehouse) -> DataFrame:
    """All stored category dimensions as (dimension, id, name)."""
    out = None
    for table, id_col, name_col, _ in preset.CATEGORY_DIMS:
        part = stored_dimension_frame(wh.read(table), table, id_col, name_col)
        out = part if out is None else out.unionByName(part)
    return out


def load_dimensions(clean: DataFrame, wh: Warehouse) -> dict[str, tuple[int, int]]:
    """Write the calendar and the category dimensions; ``{table: (offered, inserted)}``."""
    stats: dict[str, tuple[int, int]] = {}
    dim_date = build_dim_date(clean)
    offered = dim_date.count()
    stats["dim_date"] = (offered, wh.insert_if_absent("dim_date", dim_date, ["date_id"]))
    # The clean table is read once for all five dimensions; what follows reads their distinct names.
    values = materialize(clean_category_values(clean))
    names = {r["dimension"]: r["count"] for r in values.groupBy("dimension").count().collect()}
    merged = materialize(merge_category_values(values, stored_dimensions(wh)))
    for table, id_col, name_col, _ in preset.CATEGORY_DIMS:
        offered = names.get(table, 0)
        rows = merged.where(F.col("dimension") == table).select(F.col("id").alias(id_col), F.col("name").alias(name_col))
        stats[table] = (offered, wh.insert_if_absent(table, rows, [name_col]))
    return stats


def load_fact(clean: DataFrame, wh: Warehouse) -> tuple[int, int, bool, int]:
    """Write rejects and, if no constraint is violated, the accepted fact rows.

    Returns (offered, inserted, abandoned, rejected).
    """
    merged = stored_merged(wh)
    # Built once and checkpointed: rejects, counts, both constraint checks and the insert all read
    # the fact rows, and none of them should re-run the cleaning lineage.
    fact = materialize(build_fact_admissions(clean, merged))
    rejects = fact_rejects(fact)
    wh.insert_if_absent("fact_rejects", rejects, ["admission_id"])
    rejected_total = wh.read("fact_rejects").count()
    accepted = accepted_facts(fact)
    offered = accepted.count()
    violated = row_constraint_violations(accepted).limit(1).count() > 0
    if not violated:
        violated = key_constraint_violations(accepted, wh.read("dim_date"), merged).limit(1).count() > 0
    if violated:
        return offered, 0, True, rejected_total
    inserted = wh.insert_if_absent("fact_admissions", accepted, ["admission_id"])
    return offered, inserted, False, rejected_total


def load_summary(stats: dict[str, tuple[int, int]], fact: tuple[int, int, bool], spark) -> DataFrame:
    """One row per table in load order plus TOTAL."""
    rows = [(t, int(stats[t][0]), int(stats[t][1]), "OK") for t in LOAD_ORDER[:-1]]
    offered, inserted, abandoned = fact
    rows.append(("fact_admissions", int(offered), int(inserted), "FAILED" if abandoned else "OK"))
    total_status = "FAILED" if any(r[3] == "FAILED" for r in rows) else "OK"
    rows.append(("TOTAL", sum(r[1] for r in rows), sum(r[2] for r in rows), total_status))
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def append_load_audit(wh: Warehouse, summary: DataFrame, run_time: _dt.datetime, source_path: str) -> DataFrame:
    """Append one entry per loaded table after the stored maximum ``load_id``; returns the new entries."""
    spark = wh.spark
    max_id = wh.read("load_audit").agg(F.coalesce(F.max("load_id"), F.lit(0)).alias("m")).first()["m"]
    by_table = {r["table_name"]: r for r in summary.collect()}
    rows = []
    for i, table in enumerate(LOAD_ORDER, start=1):
        r = by_table[table]
        detail = f"offered {r['rows_offered']}, inserted {r['rows_inserted']}; existing keys skipped"
        if r["status"] == "FAILED":
            detail = "fact write abandoned: constraint violation"
        rows.append((int(max_id) + i, run_time, source_path, table, int(r["rows_offered"]), r["status"], detail))
    entries = spark.createDataFrame(rows, LOAD_AUDIT_SCHEMA)
    wh.append("load_audit", entries)
    return entries


def view_frames(wh: Warehouse) -> dict[str, callable]:
    """The five analytical views over the stored schema, as zero-argument builders."""
    facts = wh.read("fact_admissions")
    merged = stored_merged(wh)
    dim_date = wh.read("dim_date")
    return {
        "VW_MONTHLY_ADMISSIONS": lambda: analytics.vw_monthly_admissions(facts, dim_date),
        "VW_TOP_HOSPITALS": lambda: analytics.vw_top_hospitals(facts),
        "VW_AVG_LOS_BY_CONDITION": lambda: analytics.vw_avg_los_by_condition(facts, merged),
        "VW_ABNORMAL_RATE": lambda: analytics.vw_abnormal_rate(facts, merged),
        "VW_BILLING_DISTRIBUTION": lambda: analytics.vw_billing_distribution(facts, merged),
    }


def load_checks(wh: Warehouse, min_fact_rows: int = preset.MIN_FACT_ROWS, min_dim_rows: dict | None = None, min_mean_billing: float = preset.MIN_MEAN_BILLING) -> DataFrame:
    """The 16 post-load checks of the stored star schema and its views."""
    mins = dict(preset.MIN_DIM_ROWS, **(min_dim_rows or {}))
    fact = wh.read("fact_admissions")
    m = fact.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(~F.col("is_billing_negative"), F.col("billing_amount"))).alias("bill"),
        F.count_if(~F.col("is_billing_negative")).alias("nonneg"),
    ).first()
    ids = distinct_count(fact, "admission_id")
    results = [("V1_FACT_COUNT", m["rows"] >= min_fact_rows, f"{m['rows']} fact rows (minimum {min_fact_rows})")]
    for table in ("dim_date", *CATEGORY_TABLES):
        n = wh.read(table).count()
        results.append((f"V2_{table.upper()}", n >= mins[table], f"{n} rows (minimum {mins[table]})"))
    orphans = fact.where(F.col("condition_id").isNotNull()).join(
        wh.read("dim_medical_condition").select("condition_id"), "condition_id", "left_anti"
    ).count()
    results.append(("V3_FK_INTEGRITY", orphans == 0, f"{orphans} fact rows with an unknown condition_id"))
    rng = fact.join(broadcast_if_small(wh.read("dim_date").select(F.col("date_id").alias("admission_date_id"), "full_date")), "admission_date_id").agg(
        F.min("full_date").alias("lo"), F.max("full_date").alias("hi")
    ).first()
    results.append(("V4_DATE_RANGE", rng["lo"] is not None, f"admissions from {rng['lo']} to {rng['hi']}"))
    dup = m["rows"] - ids
    results.append(("V5_NO_DUP_PK", dup == 0, f"{dup} repeated admission ids"))
    for name, build in view_frames(wh).items():
        try:
            n = build().count()
            results.append((f"V6_{name}", n > 0, f"{n} rows"))
        except Exception as exc:  # a view that cannot run is a failed check, not a crash
            results.append((f"V6_{name}", False, f"error: {type(exc).__name__}: {exc}"))
    if m["nonneg"]:
        mean = float(m["bill"]) / m["nonneg"]
        results.append(("V7_BILLING_SANITY", mean > min_mean_billing, f"mean non-negative billing {mean:.2f}, total {m['bill']}"))
    else:
        results.append(("V7_BILLING_SANITY", False, "no non-negative fact rows"))
    return check_rows(wh.spark, results)


def record_keys(clean: DataFrame, records: DataFrame | None, wh: Warehouse) -> None:
    """Remember which extract line each admission_id came from (insert-if-absent)."""
    if records is not None:
        wh.insert_if_absent("admission_keys", records.select("admission_id", "source_file", "line_no"), ["admission_id"])


def load_star_schema(
    clean: DataFrame,
    wh: Warehouse,
    source_path: str,
    run_time: _dt.datetime | None = None,
    fail_on_gate: bool = True,
    records: DataFrame | None = None,
    stop_after_dimensions: bool = False,
    min_fact_rows: int = preset.MIN_FACT_ROWS,
) -> LoadResult:
    """Load a clean table into the warehouse; see the module docstring for the order of writes.

    ``stop_after_dimensions`` ends the run right after the dimensions are written (used to pause
    a load). With ``fail_on_gate`` a failed post-load check raises :class:`QualityGateError` after
    the checks are written.
    """
    run_time = run_time or _dt.datetime.now().replace(microsecond=0)
    create_schema(wh)
    record_keys(clean, records, wh)
    stats = load_dimensions(clean, wh)
    if stop_after_dimensions:
        empty = wh.spark.createDataFrame([], SUMMARY_SCHEMA)
        return LoadResult(empty, wh.spark.createDataFrame([], "check string, status string, detail string"), wh.spark.createDataFrame([], LOAD_AUDIT_SCHEMA), False, 0)
    offered, inserted, abandoned, rejected = load_fact(clean, wh)
    summary = load_summary(stats, (offered, inserted, abandoned), wh.spark)
    entries = append_load_audit(wh, summary, run_time, source_path)
    checks = load_checks(wh, min_fact_rows=min_fact_rows)
    # Both reports are a handful of rows built on the driver; the returned frames stay valid
    # even after a later run overwrites the stored copies.
    wh.overwrite("load_checks", checks)
    wh.overwrite("load_summary", summary)
    if fail_on_gate:
        gate = quality_gate(checks).first()
        if gate["gate"] != "PASS" or abandoned:
            raise QualityGateError(f"load gate failed: {', '.join(gate['failed_checks']) or 'fact write abandoned'}")
    return LoadResult(summary, checks, entries, abandoned, rejected)


def analytic_facts(clean: DataFrame, merged: DataFrame) -> DataFrame:
    """Valid fact rows of a clean table (accepted and free of constraint violations)."""
    return valid_facts(accepted_facts(build_fact_admissions(clean, merged)))
