"""Presumed patients: admissions that share clean name, age and gender."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardmart.operators.ranking import with_global_rank

KEY = ("patient_name", "age", "gender")


def patient_records(clean: DataFrame) -> DataFrame:
    """Clean records that have all three parts of a patient's key."""
    return clean.withColumnRenamed("name", "patient_name").where(" and ".join(f"{c} is not null" for c in KEY))


def dim_patient(clean: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One row per patient with counts over ``clean``.

    Patients in ``stored`` (``patient_id`` and the key) keep their ids; new ones are numbered after the
    largest of them, by name, age and gender.
    """
    patients = patient_records(clean).groupBy(*KEY).agg(
        F.count("*").alias("admission_count"),
        F.min("date_of_admission").alias("first_admission"),
        F.max("date_of_admission").alias("last_admission"),
        F.count_distinct("blood_type").alias("blood_type_count"),
    )
    known, start = None, 0
    if stored is not None:
        known = patients.join(stored.select("patient_id", *KEY), list(KEY))
        patients = patients.join(stored.select(*KEY), list(KEY), "left_anti")
        start = stored.agg(F.coalesce(F.max("patient_id"), F.lit(0))).first()[0]
    columns = ["patient_id", *patients.columns]
    new = with_global_rank(patients, KEY, "rank").withColumn("patient_id", (F.col("rank") + 1 + start).cast("long")).select(*columns)
    return new if known is None else known.select(*columns).unionByName(new)


def patient_of_admission(clean: DataFrame, patients: DataFrame) -> DataFrame:
    """The ``patient_id`` of each ``admission_id`` that belongs to a patient."""
    return patient_records(clean).select("admission_id", *KEY).join(patients.select("patient_id", *KEY), list(KEY)).select("admission_id", "patient_id")
