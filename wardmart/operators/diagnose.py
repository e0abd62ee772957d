"""Diagnosis of the raw extract: ranked quality issues, data dictionary and the nested document."""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardmart import preset

from wardmart.operators.profile import (
    data_type_name,
    null_counts,
    profile_cardinality,
    profile_date_pair,
    profile_dates,
    profile_duplicates,
    profile_text_quality,
    text_pattern_counts,
)

ISSUE_SCHEMA = "priority int, severity string, issue string, detail string, action string"


def issues_from_metrics(m: dict) -> list[tuple[int, str, str, str, str]]:
    """Rules turning measured metrics into ranked issues (priority, severity, issue, detail, action)."""
    out = []
    if m["exact_duplicates"] > 0:
        out.append((1, "HIGH", "Exact duplicate rows", f"{m['exact_duplicates']} rows repeat an earlier row in all 15 data columns ({m['exact_pct']}%)", "Remove exact duplicates, keeping the first occurrence in file order"))
    out.append((2, "HIGH", "No natural primary key", f"No column identifies a row; {m['near_duplicates']} rows share name, admission date, doctor and hospital with another row", "Add a surrogate admission_id in file order"))
    nulls = m["null_cells"]
    if nulls > 0:
        sev = "HIGH" if m["rows"] and nulls / m["rows"] > 0.05 else "MEDIUM"
        out.append((3, sev, "Missing values", f"{nulls} null cells over {m['rows']} rows", "Keep nulls as missing; reject rows missing required keys at load"))
    else:
        out.append((3, "OBSERVATION", "Zero nulls in all columns", "0 null cells", "No action needed"))
    if m["name_not_title"] > 0:
        out.append((4, "MEDIUM", "Erratic capitalization in patient names", f"{m['name_not_title']} names not in title case", "Normalise names to title case and split honorifics and suffixes"))
    if m["billing_negative"] > 0:
        out.append((5, "MEDIUM", "Negative billing amounts", f"{m['billing_negative']} negative billing amounts", "Flag negative amounts and exclude them from billing measures"))
    if m["hospital_comma"] > 0:
        out.append((6, "MEDIUM", "Malformed hospital names", f"{m['hospital_comma']} hospital names contain a comma", "Remove stray commas and dangling 'and', then title-case"))
    out.append((7, "LOW", "Excessive decimal precision in Billing Amount", f"Billing amounts carry up to {m['max_decimals']} decimal places", "Round billing to cents"))
    if m["reversed"] > 0:
        out.append((8, "HIGH", "Discharge date before admission date", f"{m['reversed']} rows are discharged before admission", "Flag the rows and exclude them from stay measures"))
    out.append((9, "OBSERVATION", "Perfectly uniform distributions in all categorical columns", "Advisory, not measured: review category frequencies in the categorical profile", "Check whether the data is synthetic before drawing conclusions"))
    return out


def _report(reports: Mapping[str, DataFrame] | None, name: str, build) -> DataFrame:
    """A profile already computed by the caller, else computed now."""
    return reports[name] if reports and name in reports else build()


def issue_metrics(typed: DataFrame, columns: Sequence[str] = preset.DATA_COLUMNS, reports: Mapping[str, DataFrame] | None = None) -> dict:
    """The measured inputs of the issue rules.

    ``reports`` may hold profiles the caller has already written (``profile_duplicates``,
    ``profile_text_quality``, ``profile_date_pair``), so they are not computed twice.
    """
    from wardmart.functions import decimals_in_shortest_form

    nulls = null_counts(typed, columns).first().asDict()
    dup = _report(reports, "profile_duplicates", lambda: profile_duplicates(typed, columns)).first()
    tq_df = _report(reports, "profile_text_quality", lambda: profile_text_quality(typed, ["name"]))
    tq = {r["column_name"]: r for r in tq_df.where(F.col("column_name") == "name").collect()}
    pat = text_pattern_counts(typed)
    pair = _report(reports, "profile_date_pair", lambda: profile_date_pair(typed)).first()
    extra = typed.agg(
        F.count_if(F.col("billing_amount") < 0).alias("neg"),
        F.coalesce(F.max(decimals_in_shortest_form(F.col("billing_amount"))), F.lit(0)).alias("dec"),
    ).first()
    return {
        "rows": nulls["_rows"],
        "null_cells": sum(nulls[c] for c in columns),
        "exact_duplicates": dup["exact_duplicates"],
        "exact_pct": dup["exact_pct"],
        "near_duplicates": dup["suspicious_near_duplicates"],
        "name_not_title": tq["name"]["not_title_case"],
        "billing_negative": extra["neg"],
        "hospital_comma": pat["contains_comma"],
        "max_decimals": extra["dec"],
        "reversed": pair["discharge_before_admission"],
    }


def quality_issues(typed: DataFrame, metrics: dict | None = None) -> DataFrame:
    """Ranked data-quality issues of the raw extract."""
    m = metrics or issue_metrics(typed)
    return typed.sparkSession.createDataFrame(issues_from_metrics(m), ISSUE_SCHEMA)


def data_dictionary(typed: DataFrame, columns: Sequence[str] = preset.DATA_COLUMNS, cardinality: DataFrame | None = None) -> DataFrame:
    """Per data column: type, distinct values, nulls, analytical role and a sample."""
    card = {r["column_name"]: r for r in (cardinality or profile_cardinality(typed, columns)).collect()}
    nulls = null_counts(typed, columns).first().asDict()
    aggs = []
    for c in columns:
        dt = typed.schema[c].dataType
        if isinstance(dt, (T.IntegerType, T.LongType, T.DoubleType, T.DateType)):
            aggs += [F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max")]
    ext = typed.agg(*aggs).first().asDict() if aggs else {}
    rows = []
    for c in columns:
        dtype = data_type_name(typed, c)
        unique = int(card[c]["unique_values"])
        if dtype in ("int", "double"):
            role = "Metric" if unique > 20 else "Dimension"
            lo, hi = ext.get(f"{c}__min"), ext.get(f"{c}__max")
            sample = f"min={_num_text(lo)}, max={_num_text(hi)}"
        elif dtype == "date":
            role = "Temporal dimension"
            lo, hi = ext.get(f"{c}__min"), ext.get(f"{c}__max")
            sample = f"{lo.isoformat() if lo else None} to {hi.isoformat() if hi else None}"
        else:
            role = "Dimension" if unique <= 20 else "High-cardinality attribute"
            sample = ", ".join(card[c]["sample_values"] or [])
        rows.append((c, dtype, unique, int(nulls[c]), role, sample))
    schema = "column_name string, data_type string, unique_values bigint, null_count bigint, role string, sample_values string"
    return typed.sparkSession.createDataFrame(rows, schema)


def _num_text(v) -> str:
    if v is None:
        return "None"
    if isinstance(v, float):
        return repr(v)
    return str(v)


def diagnosis_document(
    typed: DataFrame,
    source: str,
    generated_at: _dt.datetime | None = None,
    reports: Mapping[str, DataFrame] | None = None,
    metrics: dict | None = None,
) -> DataFrame:
    """One nested row: run time, source, overview, duplicates, date ranges, text quality, issues.

    Every part is a small profile; they are combined into one struct row, ready for ``write.json``.
    Profiles in ``reports`` and precomputed issue ``metrics`` are reused instead of recomputed.
    """
    spark = typed.sparkSession
    generated_at = generated_at or _dt.datetime.now()
    n = typed.count()
    dup = _report(reports, "profile_duplicates", lambda: profile_duplicates(typed)).first().asDict()
    dates = [r.asDict() for r in _report(reports, "profile_dates", lambda: profile_dates(typed)).collect()]
    dates.sort(key=lambda d: list(preset.DATE_COLUMNS).index(d["column_name"]))
    pair = _report(reports, "profile_date_pair", lambda: profile_date_pair(typed)).first().asDict()
    text = [r.asDict() for r in _report(reports, "profile_text_quality", lambda: profile_text_quality(typed)).collect()]
    text.sort(key=lambda d: list(preset.TEXT_QUALITY_COLUMNS).index(d["column_name"]))
    metrics = metrics if metrics is not None else issue_metrics(typed, reports=reports)
    issues = [dict(zip(["priority", "severity", "issue", "detail", "action"], i)) for i in issues_from_metrics(metrics)]
    doc = {
        "generated_at": generated_at.isoformat(timespec="seconds"),
        "source": source,
        "overview": {"rows": n, "columns": len(preset.DATA_COLUMNS), "column_types": {c: data_type_name(typed, c) for c in preset.DATA_COLUMNS}},
        "duplicates": dup,
        "dates": {"columns": [{k: (v.isoformat() if hasattr(v, "isoformat") else v) for k, v in d.items()} for d in dates], "pair": pair},
        "text_quality": text,
        "quality_issues": issues,
        "issue_totals": {sev: sum(1 for i in issues if i["severity"] == sev) for sev in ("HIGH", "MEDIUM", "LOW", "OBSERVATION")},
    }
    text_json = json.dumps(doc, default=str)
    raw = spark.createDataFrame([(text_json,)], "doc string")
    schema = F.schema_of_json(F.lit(text_json))
    return raw.select(F.from_json("doc", schema).alias("d")).select("d.*")



