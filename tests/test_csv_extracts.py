"""Delivered CSV files read into typed records; the files and the people in them are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from wardmart import preset
from wardmart.sources.csv_extracts import read_csv_extracts

HEADER = (
    "Name,Age,Gender,Blood Type,Medical Condition,Date of Admission,Doctor,Hospital,Insurance Provider,"
    "Billing Amount,Room Number,Admission Type,Discharge Date,Medication,Test Results"
)
RECORD = "Ann Example,41,Female,A+,Asthma,2023-01-02,Dr Who,{},Cigna,12.5,101,Urgent,2023-01-05,Aspirin,Normal"


def records(spark, folder):
    return {(r.source_file, r.line_no): r for r in read_csv_extracts(spark, str(folder)).collect()}


def test_quotes_line_breaks_and_places(spark, tmp_path):
    quoted = ['"Say ""Aah"", Ltd"', '"Two\nLines\\"', "  Plain ", '"N/A"']
    (tmp_path / "a.csv").write_text("﻿" + "\n".join([HEADER, RECORD.format(quoted[0]), "", *map(RECORD.format, quoted[1:])]), encoding="utf-8")
    found = records(spark, tmp_path)
    hospitals = {place: r.hospital for place, r in found.items()}
    assert hospitals == {("a.csv", 2): 'Say "Aah", Ltd', ("a.csv", 4): "Two\nLines\\", ("a.csv", 6): "  Plain ", ("a.csv", 7): None}
    first = found["a.csv", 2]
    assert (first.name, first.age, first.billing_amount, first.room_number) == ("Ann Example", 41, 12.5, 101)
    assert (first.date_of_admission, first.test_results) == (dt.date(2023, 1, 2), "Normal")


def test_columns_by_header_and_bad_dates(spark, tmp_path):
    (tmp_path / "b.csv").write_text("Discharge Date,Name,Date of Admission\n02/03/2023,Bo Example,NaN\n2023-02-03\n")
    found = records(spark, tmp_path)
    full, short = found["b.csv", 2], found["b.csv", 3]
    assert (full.name, full.discharge_date, full.discharge_date_invalid, full.admission_date_invalid) == ("Bo Example", None, True, False)
    assert (short.name, short.discharge_date, short.discharge_date_invalid) == (None, dt.date(2023, 2, 3), False)
    assert all(full[c] is None for c in preset.DATA_COLUMNS if c != "name")


def test_missing_folder_fails(spark, tmp_path):
    with pytest.raises(Exception, match="(?i)path|exist|found"):
        read_csv_extracts(spark, str(tmp_path / "none")).collect()
