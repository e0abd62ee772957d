"""Episodes, readmissions and occupancy of hand-made stays."""

from __future__ import annotations

import datetime as dt

from wardmart.operators.patients import dim_patient
from wardmart.operators.stays import hospital_peak_occupancy, readmission_episodes, readmission_rate_by_condition, split_stays
from wardmart.operators.uniformity import category_uniformity

DAY = dt.date(2024, 1, 1)


def day(n: int) -> dt.date:
    return DAY + dt.timedelta(days=n)


def test_episodes_join_transfers_and_find_readmissions(spark):
    rows = [
        (1, 7, "Asthma", day(0), day(5)),
        (1, 7, "Asthma", day(0), day(5)),  # landed twice
        (2, 7, "Cancer", day(5), day(9)),  # a transfer on the day of discharge
        (3, 7, "Cancer", day(20), day(21)),
        (4, 7, None, day(90), day(91)),
        (5, 8, "Cancer", day(95), day(94)),  # discharged before admission
        (6, 8, "Cancer", day(1), None),
        (7, 9, "Asthma", day(10), day(12)),
    ]
    stays = spark.createDataFrame(rows, "stay_id long, patient_id long, medical_condition string, admitted_on date, discharged_on date")
    valid, aside = split_stays(stays)
    assert sorted(r.stay_id for r in aside.collect()) == [5, 6]
    found = readmission_episodes(valid)
    assert sorted(tuple(r) for r in found.where("patient_id = 7").collect()) == [
        (7, day(0), day(9), 2, "Cancer", 11, True),
        (7, day(20), day(21), 1, "Cancer", 69, False),
        (7, day(90), day(91), 1, None, None, None),  # the data end before 30 days have passed
    ]
    rates = {r.medical_condition: (r.episode_count, r.readmitted_count, r.readmission_pct) for r in readmission_rate_by_condition(found).collect()}
    assert rates == {"Cancer": (2, 1, 50.0), "Asthma": (1, 0, 0.0)}


def test_peak_occupancy_counts_nights(spark):
    rows = [("A", day(0), day(3)), ("A", day(2), day(4)), ("A", day(3), day(5)), ("B", day(1), day(1)), (None, day(0), day(9)), ("A", None, day(1))]
    clean = spark.createDataFrame(rows, "hospital string, date_of_admission date, discharge_date date")
    found = {r.hospital: tuple(r)[1:] for r in hospital_peak_occupancy(clean).collect()}
    assert found == {"A": (3, 7, 2, day(2)), "B": (1, 0, 0, None)}


def test_patients_keep_their_stored_ids(spark):
    rows = [("Ana", 30, "F", "A+", day(1)), ("Ana", 30, "F", "B+", day(0)), ("Bo", 5, "M", None, None), ("Cy", None, "M", "A+", day(1)), ("Al", 9, "M", "A+", day(2))]
    clean = spark.createDataFrame(rows, "name string, age int, gender string, blood_type string, date_of_admission date")
    first = {r.patient_name: (r.patient_id, r.admission_count, r.first_admission, r.blood_type_count) for r in dim_patient(clean).collect()}
    assert first == {"Al": (1, 1, day(2), 1), "Ana": (2, 2, day(0), 2), "Bo": (3, 1, None, 0)}
    stored = spark.createDataFrame([(9, "Bo", 5, "M")], "patient_id long, patient_name string, age int, gender string")
    assert {r.patient_name: r.patient_id for r in dim_patient(clean, stored).collect()} == {"Bo": 9, "Al": 10, "Ana": 11}


def test_uniformity_of_a_column(spark):
    clean = spark.createDataFrame([("F",)] * 40 + [("M",)] * 60 + [("x",), (None,)], "gender string")
    row = category_uniformity(clean, {"gender": ["F", "M"]}).first()
    assert tuple(row) == ("gender", 2, 100, 4.0, False)
