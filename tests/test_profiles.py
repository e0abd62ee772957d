"""Profiles of a hand-made extract, with results worked out by hand."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.test_clean_rules import LINES, line
from wardmart.operators import diagnose, monitoring, profile
from wardmart.sources.extract import RAW_SCHEMA, type_admissions


@pytest.fixture(scope="module")
def typed(spark):
    return type_admissions(spark.createDataFrame(LINES, RAW_SCHEMA))


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def test_shape_and_duplicates(typed):
    shape = rows(profile.profile_structure(typed))
    assert len(shape) == 15
    assert shape[1] == ("age", 2, "int", 5, 15) and shape[5] == ("date_of_admission", 6, "date", 5, 15)
    assert rows(profile.profile_duplicates(typed)) == [(1, 20.0, 1, 4)]
    assert [(r.group_rows, r.distinct_records, r.first_line_no) for r in monitoring.near_duplicate_groups(typed).collect()] == [(2, 1, 1)]


def test_cardinality(typed):
    found = {r.column_name: tuple(r)[1:] for r in profile.profile_cardinality(typed).collect()}
    assert found["billing_amount"] == (3, 60.0, ["250.0", "-20.005", "99.999"])
    assert found["age"] == (3, 60.0, ["40", "17", "101"])
    assert found["discharge_date"] == (2, 40.0, ["2024-01-05", "2023-12-30"])
    assert found["name"] == (3, 60.0, ["ann lee", "Dr. BOB o'neil III", " cy  day "])


def test_numeric_summary(spark):
    amounts = [1.0, 2.0, 3.0, 4.0, 100.0, -0.5, None]
    typed = type_admissions(spark.createDataFrame([line(i, billing=a, age=None) for i, a in enumerate(amounts)], RAW_SCHEMA))
    found = {r.column_name: tuple(r)[1:] for r in profile.profile_numeric(typed).collect()}
    # Sorted: -0.5 1 2 3 4 100; quartiles at places 1.25, 2.5 and 3.75.
    assert found["billing_amount"] == (6, 18.25, 40.08, -0.5, 1.25, 2.5, 3.75, 100.0, 2.5, -2.5, 7.5, 1, 16.67, 1)
    assert found["age"] == (0, *[None] * 10, 0, None, 0)
    stats = {"billing_amount": (-2.5, 7.5)}
    assert rows(monitoring.iqr_outlier_rows(typed.union(typed), stats)) == [("f1.csv", 4, "billing_amount", 100.0, -2.5, 7.5)]


def test_text_profiles(typed):
    assert rows(profile.profile_text_quality(typed)) == [("name", 4, 1, 1, 4, 100.0), ("doctor", 5, 0, 0, 1, 20.0), ("hospital", 5, 0, 0, 2, 40.0)]
    assert rows(profile.profile_text_patterns(typed)) == [
        ("name", "with_prefix", 1),
        ("doctor", "with_prefix", 0),
        ("doctor", "with_suffix", 1),
        ("hospital", "contains_comma", 1),
        ("hospital", "starts_with_and", 1),
        ("hospital", "ends_with_and", 1),
        ("hospital", "ends_with_comma", 1),
    ]


def test_density_by_the_formula(spark):
    values = [0.0, 1.0, 5.0, 49.0]
    typed = type_admissions(spark.createDataFrame([line(i, billing=v) for i, v in enumerate(values)], RAW_SCHEMA))
    mean = sum(values) / 4
    width = math.sqrt(sum((v - mean) ** 2 for v in values) / 3) * 4**-0.2
    found = rows(profile.billing_density(typed))
    assert len(found) == 200
    for point, x, density in found[::33]:
        assert x == pytest.approx((point - 1) * 49 / 199)
        total = sum(math.exp(-(((x - v) / width) ** 2) / 2) for v in values)
        assert density == pytest.approx(49 / 50 * total / (width * math.sqrt(2 * math.pi)))


def test_issues_dictionary_and_document(spark, typed):
    issues = {r.priority: (r.severity, r.issue) for r in diagnose.quality_issues(typed).collect()}
    # 5 of 75 cells are null, one per row: far over 5 % of the rows.
    assert issues == {
        1: ("HIGH", "Exact duplicate rows"),
        2: ("HIGH", "No natural primary key"),
        3: ("HIGH", "Missing values"),
        4: ("MEDIUM", "Erratic capitalization in patient names"),
        5: ("MEDIUM", "Negative billing amounts"),
        6: ("MEDIUM", "Malformed hospital names"),
        7: ("LOW", "Excessive decimal precision in Billing Amount"),
        8: ("HIGH", "Discharge date before admission date"),
        9: ("OBSERVATION", "Perfectly uniform distributions in all categorical columns"),
    }
    faultless = type_admissions(spark.createDataFrame([line(1, name="Ann Lee")], RAW_SCHEMA))
    assert {r.priority: r.severity for r in diagnose.quality_issues(faultless).collect()} == {2: "HIGH", 3: "OBSERVATION", 7: "LOW", 9: "OBSERVATION"}

    described = {r.column_name: (r.data_type, r.unique_values, r.null_count, r.role) for r in diagnose.data_dictionary(typed).collect()}
    assert len(described) == 15
    assert described["age"] == ("int", 3, 1, "Dimension")
    assert described["date_of_admission"] == ("date", 1, 1, "Temporal dimension")
    assert described["medical_condition"] == ("string", 2, 0, "Dimension")
    many = type_admissions(spark.createDataFrame([line(i, name=f"P {i}", room=i) for i in range(21)], RAW_SCHEMA))
    roles = {r.column_name: r.role for r in diagnose.data_dictionary(many).collect()}
    assert roles["name"] == "High-cardinality attribute" and roles["room_number"] == "Metric" and roles["age"] == "Dimension"


def test_density_equals_the_direct_sum(spark):
    """Series sums against every value's own curve, with two groups of amounts far apart and one far off."""
    typed = spark.range(3_000).selectExpr("case when id = 0 then -9e4 when id % 3 = 0 then 5e4 + hash(id) % 900 else hash(id) % 20000 / 7 end as billing_amount")
    v = typed.toPandas()["billing_amount"].to_numpy()
    found = profile.billing_density(typed).toPandas()
    h = v.std(ddof=1) * len(v) ** -0.2
    curves = np.exp(-(((found["x"].to_numpy()[:, None] - v) / h) ** 2) / 2).sum(axis=1)
    expected = np.ptp(v) / 50 / h / math.sqrt(2 * math.pi) * curves
    assert len(found) == 200
    assert np.abs(found["density"] - expected).max() < 1e-9 * expected.max()
