"""Cleaning rules, derived columns, checks and reports on hand-made records, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardmart import preset
from wardmart.operators import audit, clean, derive
from wardmart.operators.checks import clean_table_checks, domain_violations, quality_gate
from wardmart.operators.dimensions import build_dim_date, merge_category_dims
from wardmart.operators.fact import FACT_COLUMNS, accepted_facts, build_fact_admissions, fact_rejects, row_constraint_violations
from wardmart.plans.clean_job import build_clean
from wardmart.sources.extract import RAW_SCHEMA, type_admissions

RECEIVED = dt.datetime(2024, 3, 1)


def line(no, name="ann lee", age=40, gender="Female", blood="A+", condition="Asthma", admitted="2024-01-01", doctor="Jo Li",
         hospital="North", insurer="Aetna", billing=250.0, room=101, kind="Urgent", discharged="2024-01-05", drug="Aspirin", result="Normal"):
    """A made-up extract line; every test changes only the values it is about."""
    return ("f1.csv", no, name, age, gender, blood, condition, admitted, doctor, hospital, insurer, billing, room, kind, discharged, drug, result, RECEIVED)


LINES = [
    line(1),
    line(2),  # repeats line 1
    line(3, name="Dr. BOB o'neil III", age=17, billing=-20.005, discharged="2023-12-30", result="Abnormal"),
    line(4, name=" cy  day ", age=101, doctor="mrs. Eve Fox MD", hospital="and Sons, Park,", billing=99.999, discharged=None),
    line(5, name=None, age=None, billing=None, hospital="Smith and", condition="Gout", admitted="2024-13-01"),
]


@pytest.fixture(scope="module")
def result(spark):
    return build_clean(type_admissions(spark.createDataFrame(LINES, RAW_SCHEMA)))


def by_id(df, *columns) -> dict:
    return {r[0]: tuple(r)[1:] for r in df.select("admission_id", *columns).collect()}


def test_names_hospitals_and_amounts(result):
    assert by_id(result.clean, "name", "name_prefix", "name_suffix", "doctor", "doctor_title", "hospital") == {
        1: ("Ann Lee", None, None, "Jo Li", None, "North"),
        2: ("Bob O'Neil", "Dr.", "III", "Jo Li", None, "North"),
        3: ("Cy Day", None, None, "Eve Fox", "MD", "Sons, Park"),
        4: (None, None, None, "Jo Li", None, "Smith"),
    }
    amounts = by_id(result.clean, "billing_amount", "is_billing_negative", "is_billing_low", "date_quality_flag")
    assert amounts == {
        1: (250.0, False, False, None),
        2: (-20.0, True, True, "discharge_before_admission"),
        3: (100.0, False, False, None),
        4: (None, False, False, None),
    }


def test_hospital_steps_in_order(spark):
    names = ["and Sons, Park,", "Smith and", "AND hill, , dale , ", "Sand and Sea", "and", ",", "a,,b", None]
    df = spark.createDataFrame([(n,) for n in names], "hospital string")
    assert [r[0] for r in clean.clean_hospital_names(df).collect()] == ["Sons, Park", "Smith", "Hill, Dale", "Sand And Sea", "And", "", "A,B", None]


def test_derived_columns(result):
    derived = by_id(
        result.clean, "stay_duration_days", "age_group", "is_pediatric", "admission_month", "admission_year", "admission_quarter",
        "abnormal_test_flag", "negative_outcome_flag", "billing_range", "is_long_stay",
    )
    # Quartiles of the amounts 100 and 250 are 137.5, 175 and 212.5; of the stays 4 and -2, the upper one is 2.5.
    assert derived == {
        1: (4, "31-45", False, "2024-01", 2024, 1, False, False, "Very High", True),
        2: (-2, "13-17", True, "2024-01", 2024, 1, True, True, "Low", False),
        3: (None, None, False, "2024-01", 2024, 1, False, False, "Low", False),
        4: (None, None, False, None, None, None, False, False, None, False),
    }


def test_age_bands_close_on_the_right(spark):
    ages = [0, 1, 17, 18, 30, 31, 45, 60, 75, 76, 100, 101, -1, None]
    df = spark.createDataFrame([(a,) for a in ages], "age int").select(derive.age_group(F.col("age")))
    assert [r[0] for r in df.collect()] == [None, "13-17", "13-17", "18-30", "18-30", "31-45", "31-45", "46-60", "61-75", "76-89", "76-89", None, None, None]


def test_reports(result):
    log = {(r.rule, r.column_name): r.rows_affected for r in audit.transformation_log(result.typed, result.stages).collect()}
    assert len(log) == 25
    expected = {
        ("R1_DEDUP", "ALL"): 1, ("R2_PK", "admission_id"): 4, ("R3_NAME", "Name"): 3, ("R3_PREFIX", "name_prefix"): 1,
        ("R3_SUFFIX", "name_suffix"): 1, ("R4_DOCTOR", "Doctor"): 1, ("R4_TITLE", "doctor_title"): 1, ("R5_HOSPITAL", "Hospital"): 2,
        ("R6_BILLING", "Billing Amount"): 4, ("R7_NEG_BILLING", "is_billing_negative"): 1, ("R8_LOW_BILLING", "is_billing_low"): 1,
        ("R9_DATE", "Date of Admission"): 1, ("R9_DATE", "Discharge Date"): 1, ("R9_COHERENCE", "dates"): 1,
        ("R10_WHITESPACE", "ALL_STRING"): 1, ("D3_PEDIATRIC", "is_pediatric"): 1, ("D8_ABNORMAL", "abnormal_test_flag"): 1,
        ("D9_LONG_STAY", "is_long_stay"): 1, ("D10_NEG_OUTCOME", "negative_outcome_flag"): 1,
    }
    assert {k: log[k] for k in expected} == expected
    assert all(n == 4 for k, n in log.items() if k not in expected)
    assert {r.metric: (r.before, r.after, r.delta) for r in audit.quality_before_after(result.typed, result.clean).collect()} == {
        "Total rows": (5, 4, -1),
        "Exact duplicates": (1, 0, -1),
        "Total columns": (15, 32, 17),
        "Names not Title Case": (4, 0, -4),
        "Hospitals ending with comma": (1, 0, -1),
        "Negative billing amounts": (1, 1, 0),
        "Low billing (|<$100|)": (2, 1, -1),
        "Max billing decimal places": (3, 0, -3),
        "Doctors with embedded professional titles": (1, 0, -1),
    }
    assert by_id(audit.invalid_records(result.clean), "flag_reason") == {2: ("negative_billing;low_billing;date_incoherence;",)}


#: A valid clean record, and for each check one change of it that only this check (or those named) reports.
FAULTS = {
    "V04_DATES_COMPLETE": {"date_of_admission": None},
    "V05_DATE_COHERENCE": {"discharge_date": dt.date(2023, 12, 31)},
    "V06_LOS_POSITIVE": {"stay_duration_days": 0},
    "V07_AGE_RANGE": {"age": 121},
    "V08_DOMAIN_Gender": {"gender": "female"},
    "V08_DOMAIN_Blood Type": {"blood_type": "C"},
    "V08_DOMAIN_Medical Condition": {"medical_condition": "Gout"},
    "V08_DOMAIN_Admission Type": {"admission_type": ""},
    "V08_DOMAIN_Medication": {"medication": "Placebo"},
    "V08_DOMAIN_Test Results": {"test_results": "None"},
    "V08_DOMAIN_Insurance Provider": {"insurance_provider": "Other Co"},
    "V09_BILLING_PRECISION": {"billing_amount": 1.125},
    "V10_NO_WHITESPACE": {"doctor": "Jo Li "},
    "V12_NAME_TITLE_CASE": {"name": "ann Lee"},
    "V13_HOSPITAL_NO_COMMA": {"hospital": "North,"},
    "V15_CRITICAL_NULLS": {"gender": None},
}
ALSO = {"V04_DATES_COMPLETE": {"V15_CRITICAL_NULLS"}}


def changed(df, values: dict):
    return df.withColumns({c: F.lit(v).cast(df.schema[c].dataType) for c, v in values.items()})


def failed(df, **options) -> set[str]:
    return {r.check for r in clean_table_checks(df, **options).collect() if r.status == "FAIL"}


def test_each_check_finds_its_fault(spark, result):
    good = spark.createDataFrame(result.clean.where("admission_id = 1").collect(), result.clean.schema)
    assert clean_table_checks(good, min_rows=1).count() == 22
    assert failed(good, min_rows=1) == set()
    assert failed(good, min_rows=2) == {"V11_ROW_COUNT"}
    for check, values in FAULTS.items():
        assert failed(changed(good, values), min_rows=1) == {check} | ALSO.get(check, set()), check
    other = changed(good, {"age": 41})
    assert failed(good.union(other), min_rows=1) == {"V02_PK_UNIQUE", "V03_PK_SEQUENTIAL"}
    assert failed(good.union(changed(other, {"admission_id": 3})), min_rows=1) == {"V03_PK_SEQUENTIAL"}
    assert failed(good.union(changed(good, {"admission_id": 2})), min_rows=1) == {"V01_NO_EXACT_DUPES"}
    assert failed(good.drop("is_pediatric"), min_rows=1) == {"V14_DERIVED_COLS_PRESENT"}
    assert failed(good.withColumn("age", F.col("age").cast("double")), min_rows=1) == {"V16_DTYPES"}


def test_gate_and_domain_violations(spark, result):
    assert [tuple(r) for r in domain_violations(result.clean).collect()] == [("medical_condition", "Gout", 1)]
    checks = spark.createDataFrame([("b", "FAIL", ""), ("a", "FAIL", ""), ("c", "PASS", "")], "check string, status string, detail string")
    assert tuple(quality_gate(checks).first()) == (3, 1, 2, ["a", "b"], "FAIL")
    assert tuple(quality_gate(checks.where("check = 'c'")).first()) == (1, 1, 0, [], "PASS")


def test_calendar_and_fact(spark, result):
    days = build_dim_date(spark.createDataFrame([(dt.date(2024, 2, 28), None), (None, dt.date(2024, 3, 2))], "date_of_admission date, discharge_date date"))
    found = [tuple(r) for r in days.orderBy("date_id").collect()]
    assert len(found) == 4
    assert found[1] == (20240229, dt.date(2024, 2, 29), 2024, 1, 2, "February", 29, 3, "Thursday", False)
    assert found[3] == (20240302, dt.date(2024, 3, 2), 2024, 1, 3, "March", 2, 5, "Saturday", True)

    stored = {t: spark.createDataFrame([], f"{i} long, {n} string") for t, i, n, _ in preset.CATEGORY_DIMS}
    stored["dim_medical_condition"] = spark.createDataFrame([(7, "Cancer")], "condition_id long, condition_name string")
    merged = merge_category_dims(result.clean, stored)
    ids = {(r.dimension, r.name): r.id for r in merged.collect()}
    # New names come after the stored maximum, in code-point order.
    assert {n: i for (t, n), i in ids.items() if t == "dim_medical_condition"} == {"Cancer": 7, "Asthma": 8, "Gout": 9}
    assert ids["dim_test_result", "Abnormal"] == 1 and ids["dim_test_result", "Normal"] == 2

    fact = build_fact_admissions(result.clean, merged.where("name <> 'Gout'"))
    assert fact.columns == list(FACT_COLUMNS)
    assert by_id(fact, "admission_date_id", "discharge_date_id", "condition_id", "test_result_id")[2] == (20240101, 20231230, 8, 1)
    assert by_id(fact_rejects(fact), "reject_reason") == {4: ("Unmapped foreign key",)}
    broken = {tuple(r) for r in row_constraint_violations(accepted_facts(fact)).collect()}
    assert broken == {
        (2, "chk_stay_positive"), (2, "chk_discharge_after_admission"),
        (3, "not_null:discharge_date_id"), (3, "not_null:stay_duration_days"), (3, "not_null:age_group"),
    }
