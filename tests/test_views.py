"""The analytical views and dashboard queries over five hand-made stays, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from wardmart.operators import analytics
from wardmart.operators.dimensions import build_dim_date

FACT = (
    "admission_id long, admission_date_id int, condition_id long, admission_type_id long, insurance_id long, hospital_name string, "
    "billing_amount decimal(12,2), stay_duration_days smallint, age_group string, billing_range string, is_pediatric boolean, "
    "is_billing_negative boolean, is_long_stay boolean, abnormal_test_flag boolean"
)
STAYS = [
    (1, 20240115, 1, 1, 1, "North", D("100.00"), 1, "13-17", "Low", True, False, False, True),
    (2, 20240131, 1, 1, 1, "North", D("200.01"), 2, "18-30", "Low", False, False, False, False),
    (3, 20240201, 1, 2, 2, "South", D("300.00"), 2, "18-30", "High", False, False, False, True),
    (4, 20240229, 2, 2, 2, "South", D("-50.00"), 30, "76-89", "Low", False, True, True, False),
    (5, 20240201, 2, 1, 3, "East", D("300.02"), 5, "76-89", "High", False, False, False, False),
]
NAMES = [
    ("dim_medical_condition", 1, "Asthma"),
    ("dim_medical_condition", 2, "Obesity"),
    ("dim_admission_type", 1, "Elective"),
    ("dim_admission_type", 2, "Urgent"),
    ("dim_insurance", 1, "Aetna"),
    ("dim_insurance", 2, "Cigna"),
    ("dim_insurance", 3, "Other Co"),
]


@pytest.fixture(scope="module")
def facts(spark):
    return spark.createDataFrame(STAYS, FACT)


@pytest.fixture(scope="module")
def names(spark):
    return spark.createDataFrame(NAMES, "dimension string, id long, name string")


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def test_monthly_admissions(spark, facts):
    days = spark.createDataFrame([(dt.date(2024, 1, 1), dt.date(2024, 3, 1))], "date_of_admission date, discharge_date date")
    assert rows(analytics.vw_monthly_admissions(facts, build_dim_date(days))) == [
        # 300.01 / 2 is 150.005, which is rounded away from zero; the negative amount counts in February.
        (2024, 1, 1, "January", "2024-01", 2, 1, 50.0, D("150.01"), 1.5, 1),
        (2024, 1, 2, "February", "2024-02", 3, 1, 33.33, D("183.34"), 12.3, 0),
    ]
    assert rows(analytics.dash_monthly_volume(facts)) == [("2024-01", 2), ("2024-02", 3)]


def test_hospitals_leave_out_negative_billing(facts):
    assert rows(analytics.vw_top_hospitals(facts)) == [
        ("North", 2, D("300.01"), D("150.01"), 1.5, 1, 1),
        ("East", 1, D("300.02"), D("300.02"), 5.0, 0, 1),
        ("South", 1, D("300.00"), D("300.00"), 2.0, 1, 1),
    ]
    assert rows(analytics.dash_top_hospitals(facts, k=2)) == [(1, "East", D("300.02")), (2, "North", D("300.01"))]


def test_equal_totals_rank_by_name(spark):
    tied = spark.createDataFrame([("b", D("5"), False), ("a", D("5"), False), ("B", D("5"), False)], "hospital_name string, billing_amount decimal(12,2), is_billing_negative boolean")
    assert [r[1] for r in rows(analytics.dash_top_hospitals(tied))] == ["B", "a", "b"]


def test_stay_by_condition(facts, names):
    assert rows(analytics.vw_avg_los_by_condition(facts, names)) == [
        ("Obesity", 2, 17.5, 5, 30, 17.5, 1, 50.0),
        ("Asthma", 3, 1.67, 1, 2, 2.0, 0, 0.0),
    ]
    assert rows(analytics.dash_los_by_condition(facts, names)) == [("Obesity", 17.5, 17.5), ("Asthma", 1.67, 2.0)]


def test_abnormal_rate(facts, names):
    assert rows(analytics.vw_abnormal_rate(facts, names)) == [
        ("Asthma", "Cigna", 1, 1, 100.0),
        ("Asthma", "Aetna", 2, 1, 50.0),
        ("Obesity", "Cigna", 1, 0, 0.0),
        ("Obesity", "Other Co", 1, 0, 0.0),
    ]
    # Columns: Aetna, Blue Cross, Cigna, UnitedHealthcare, Medicare; other insurers have none.
    assert rows(analytics.dash_abnormal_pivot(facts, names)) == [
        ("Asthma", 50.0, None, 100.0, None, None),
        ("Obesity", None, None, 0.0, None, None),
    ]


def test_billing_by_insurer(facts, names):
    assert rows(analytics.vw_billing_distribution(facts, names)) == [
        ("Aetna", "Asthma", "Low", 2, D("300.01"), D("150.01"), D("100.00"), D("200.01")),
        ("Cigna", "Asthma", "High", 1, D("300.00"), D("300.00"), D("300.00"), D("300.00")),
        ("Other Co", "Obesity", "High", 1, D("300.02"), D("300.02"), D("300.02"), D("300.02")),
    ]
    assert rows(analytics.dash_billing_by_insurer(facts, names)) == [
        ("Aetna", "Asthma", D("150.01")),
        ("Cigna", "Asthma", D("300.00")),
        ("Other Co", "Obesity", D("300.02")),
    ]


def test_age_bands_by_admission_type(facts, names):
    assert rows(analytics.dash_age_by_admission_type(facts, names)) == [
        ("Elective", "13-17", 1),
        ("Elective", "18-30", 1),
        ("Urgent", "18-30", 1),
        ("Elective", "76-89", 1),
        ("Urgent", "76-89", 1),
    ]


def test_headline_figures(facts):
    assert rows(analytics.dashboard_kpis(facts)) == [(5, D("900.03"), 40.0, 8.0)]
    assert rows(analytics.dashboard_kpis(facts.where("admission_id = 4"))) == [(1, None, 0.0, 30.0)]
    assert rows(analytics.dashboard_kpis(facts.where(F.lit(False)))) == [(0, None, None, None)]
