"""Names with overlapping affixes, very small amounts, and values too large for the fact table."""

from __future__ import annotations

from pyspark.sql import functions as F

from wardmart.functions import shortest_decimal_text
from wardmart.operators.clean import normalize_doctor_names, normalize_patient_names


def test_affixes_around_an_empty_name(spark):
    names = spark.createDataFrame([("Dr III",), ("mrs. ana DIAZ Jr.",), ("III",), ("Bo II",)], "name string")
    found = [tuple(r) for r in normalize_patient_names(names).collect()]
    assert found == [("", "Dr", "III"), ("Ana Diaz", "mrs.", "Jr."), ("Iii", None, None), ("Bo", None, "II")]
    doctors = spark.createDataFrame([("Dr. MD",), ("dr. jo li PhD",)], "doctor string")
    assert [tuple(r) for r in normalize_doctor_names(doctors).collect()] == [("", "MD"), ("Jo Li", "PhD")]


def test_small_amounts_read_back_unchanged(spark):
    values = [1.5, -2.25, 1e-3, 1.25e-19, 3e-21, -4.75e-30, 2.2250738585072014e-308, 1e7, 0.1 + 0.2, 0.0]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", shortest_decimal_text(F.col("v")).alias("text")).collect()
    assert all(float(r.text) == r.v and "E" not in r.text for r in rows), rows
