"""Operators checked against brute-force pandas versions over whole small tables (odd rows included)."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from wardmart.operators import approx, checks, dedup, derive
from wardmart.plans import queries as q
from wardmart.plans.clean_job import build_clean
from wardmart.sources.extract import load_typed_admissions


def _typed_pdf(spark, folder) -> pd.DataFrame:
    return load_typed_admissions(spark, folder).toPandas()


def test_dedup_keeps_first_occurrence_and_ids_are_gap_free(spark, table_dir):
    typed = load_typed_admissions(spark, table_dir)
    pdf = typed.toPandas().sort_values(["source_file", "line_no"], kind="stable")
    data_cols = [c for c in pdf.columns if c not in ("source_file", "line_no", "received_at")]
    firsts = pdf.astype(object).where(pdf.notna(), None).drop_duplicates(subset=data_cols, keep="first")
    want = sorted(zip(firsts["source_file"], firsts["line_no"]))
    keyed = dedup.assign_admission_ids(dedup.dedup_exact(typed)).select("admission_id", "source_file", "line_no").collect()
    assert sorted((r.source_file, r.line_no) for r in keyed) == want
    by_id = sorted(keyed, key=lambda r: r.admission_id)
    assert [r.admission_id for r in by_id] == list(range(1, len(want) + 1))
    assert [(r.source_file, r.line_no) for r in by_id] == want


def _linear_quantile(values: np.ndarray, p: float) -> float | None:
    if len(values) == 0:
        return None
    return float(np.quantile(np.sort(values), p, method="linear"))


def test_billing_bands_and_long_stays_by_brute_force(spark, table_dir):
    r = build_clean(load_typed_admissions(spark, table_dir))
    pdf = r.clean.select("billing_amount", "stay_duration_days", "billing_range", "is_long_stay").toPandas()
    bill = pdf["billing_amount"].astype(float)
    nonneg = bill[bill >= 0].to_numpy()
    q1, q2, q3 = (_linear_quantile(nonneg, p) for p in (0.25, 0.5, 0.75))
    stays = pdf["stay_duration_days"].dropna().astype(float).to_numpy()
    p75 = _linear_quantile(stays, 0.75)
    assert r.thresholds.q1 == pytest.approx(q1)
    assert r.thresholds.q3 == pytest.approx(q3)
    assert r.thresholds.p75 == pytest.approx(p75)

    def band(x):
        if x is None or (isinstance(x, float) and math.isnan(x)):
            return None
        if x <= q1:
            return "Low"
        if x <= q2:
            return "Medium"
        if x <= q3:
            return "High"
        return "Very High"

    assert [band(x) for x in bill] == [None if v is None else v for v in pdf["billing_range"]]
    want_long = [bool(s > p75) if not (s is None or (isinstance(s, float) and math.isnan(s))) else False for s in pdf["stay_duration_days"]]
    assert list(pdf["is_long_stay"]) == want_long


def test_stored_thresholds_round_trip():
    t = derive.Thresholds(1.5, 2.25, 3.0, 7.0)
    assert derive.Thresholds.from_json(t.to_json()) == t


def test_top_categories_by_brute_force(spark, table_dir):
    pdf = _typed_pdf(spark, table_dir)
    counts = pdf["medical_condition"].dropna().value_counts()
    got = q.top_categories(spark, table_dir).collect()
    assert len(got) == min(15, len(counts))
    assert [r["count"] for r in got] == sorted(counts.to_list(), reverse=True)[: len(got)]
    for r in got:
        assert counts[r["value"]] == r["count"]


def test_billing_histogram_counts_every_amount(spark, table_dir):
    pdf = _typed_pdf(spark, table_dir)
    bill = pdf["billing_amount"].dropna().astype(float).to_numpy()
    got = sorted(q.billing_histogram(spark, table_dir).collect(), key=lambda r: r["bin"])
    assert len(got) == 50
    want, _ = np.histogram(bill, bins=50, range=(bill.min(), bill.max()))
    assert [r["count"] for r in got] == want.tolist()
    assert got[0]["bin_start"] == pytest.approx(bill.min())
    assert got[-1]["bin_end"] == pytest.approx(bill.max())


def test_approx_cardinality_within_error(spark, table_dir):
    typed = load_typed_admissions(spark, table_dir)
    pdf = typed.toPandas()
    got = {r.column_name: r.approx_unique_values for r in approx.approx_column_cardinality(typed).collect()}
    for col, est in got.items():
        exact = pdf[col].dropna().nunique()
        assert abs(est - exact) <= max(2.0, 0.05 * exact), col


def test_approx_quantiles_within_rank_error(spark, table_dir):
    clean = build_clean(load_typed_admissions(spark, table_dir)).clean
    vals = np.sort(clean.where(F.col("billing_amount") >= 0).select("billing_amount").toPandas()["billing_amount"].astype(float).to_numpy())
    n = len(vals)
    for r in approx.approx_billing_quantiles(clean).collect():
        rank = np.searchsorted(vals, r.value, side="right")
        assert abs(rank - r.p * n) <= n / 10000 + 2


def test_approx_top_hospitals_exact_counts(spark, table_dir):
    clean = build_clean(load_typed_admissions(spark, table_dir)).clean
    pdf = clean.select("hospital").toPandas()
    n = len(pdf)
    counts = pdf["hospital"].dropna().value_counts()
    want = {h: float(c) for h, c in counts.items() if c >= 0.01 * n}
    got = {r.hospital: r.approx_count for r in approx.approx_top_hospitals(clean).collect()}
    assert got == want


def test_duplicates_are_told_apart_by_value_and_column(spark):
    """Equal: nulls in the same place, and both zeros. Different: the same value in another column."""
    rows = [("a", None, 0.0), ("a", None, -0.0), (None, "a", 0.0), (None, None, 1.0), (None, None, 1.0), (None, None, None), ("a", "", 0.0), ("", "a", 0.0)]
    df = spark.createDataFrame(rows, "x string, y string, z double")
    assert checks.exact_duplicate_count(df, df.columns).first()["duplicates"] == 2
