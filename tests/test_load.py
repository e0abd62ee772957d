"""The load is idempotent: inserts skip stored keys, and a rerun adds nothing."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from wardmart.operators.dimensions import merge_category_dims
from wardmart.plans.clean_job import build_clean
from wardmart.plans.load_job import STORED_INPUTS, analytic_facts, load_checks, load_star_schema
from wardmart.sources.extract import load_typed_admissions
from wardmart.sources.warehouse import Warehouse

RUN_TIME = dt.datetime(2024, 7, 15, 6, 0, 0)


def test_insert_if_absent_never_updates_and_dedups_batch(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.create_if_absent("t", "k long, v string")
    assert wh.insert_if_absent("t", spark.createDataFrame([(1, "a"), (3, "c")], "k long, v string"), ["k"]) == 2
    batch = spark.createDataFrame([(1, "changed"), (2, "b"), (2, "b"), (3, "changed")], "k long, v string")
    assert wh.insert_if_absent("t", batch, ["k"]) == 1
    assert wh.insert_if_absent("t", batch, ["k"]) == 0
    assert sorted(tuple(r) for r in wh.read("t").collect()) == [(1, "a"), (2, "b"), (3, "c")]


def _table_counts(wh: Warehouse) -> dict[str, int]:
    names = ("dim_date", "dim_medical_condition", "dim_admission_type", "dim_insurance", "dim_medication", "dim_test_result", "fact_admissions")
    return {t: wh.read(t).count() for t in names}


def test_rerun_of_a_load_inserts_nothing(spark, odd_dir, tmp_path):
    r = build_clean(load_typed_admissions(spark, odd_dir))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.seed_from(odd_dir, STORED_INPUTS)
    source = os.path.join(odd_dir, "admissions.parquet")
    first = load_star_schema(r.clean, wh, source, RUN_TIME, fail_on_gate=False, records=r.records)
    counts = _table_counts(wh)
    second = load_star_schema(r.clean, wh, source, RUN_TIME, fail_on_gate=False, records=r.records)
    assert _table_counts(wh) == counts
    inserted = {row.table_name: row.rows_inserted for row in second.summary.collect() if row.table_name != "TOTAL"}
    assert all(v == 0 for v in inserted.values()), inserted
    fact_ids = wh.read("fact_admissions").groupBy("admission_id").count().where(F.col("count") > 1).count()
    assert fact_ids == 0
    assert first.summary.count() == second.summary.count()


def test_valid_records_load_once_and_resume(spark, small_dir, tmp_path):
    """Records that meet every constraint reach the fact table; reruns and resumed runs add nothing twice."""
    r = build_clean(load_typed_admissions(spark, small_dir))
    stored = {t: spark.read.parquet(os.path.join(small_dir, f"{t}.parquet")) for t in STORED_INPUTS if t.startswith("dim_")}
    good = analytic_facts(r.clean, merge_category_dims(r.clean, stored)).select("admission_id")
    path = str(tmp_path / "valid")
    r.clean.join(good, "admission_id", "left_semi").write.parquet(path)
    clean = spark.read.parquet(path)
    n = clean.count()
    assert n > 1000

    def load(wh, **options):
        return load_star_schema(clean, wh, path, RUN_TIME, min_fact_rows=n, **options)

    wh = Warehouse(spark, str(tmp_path / "whole"))
    wh.seed_from(small_dir, STORED_INPUTS)
    first = load(wh)
    assert [c.check for c in first.checks.collect() if c.status != "PASS"] == []
    assert first.checks.count() == 16
    assert {s.table_name: s.rows_inserted for s in first.summary.collect()}["fact_admissions"] == n
    assert {s.table_name: s.rows_inserted for s in load(wh).summary.collect()}["TOTAL"] == 0

    part = Warehouse(spark, str(tmp_path / "resumed"))
    part.seed_from(small_dir, STORED_INPUTS)
    load(part, stop_after_dimensions=True)
    part.append("fact_admissions", wh.read("fact_admissions").where("admission_id % 3 = 0"))
    load(part)
    assert sorted(map(str, part.read("fact_admissions").collect())) == sorted(map(str, wh.read("fact_admissions").collect()))

    # A check that finds a fault says so: a repeated key, and an unknown condition.
    bad = wh.read("fact_admissions").limit(1).withColumn("condition_id", F.lit(999).cast("long"))
    wh.append("fact_admissions", bad)
    assert {c.check for c in load_checks(wh, min_fact_rows=n + 2).collect() if c.status == "FAIL"} == {"V1_FACT_COUNT", "V3_FK_INTEGRITY", "V5_NO_DUP_PK"}


def test_stored_dimension_ids_are_kept(spark, small_dir, tmp_path):
    r = build_clean(load_typed_admissions(spark, small_dir))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.seed_from(small_dir, STORED_INPUTS)
    before = {tuple(x) for x in spark.read.parquet(os.path.join(small_dir, "dim_insurance.parquet")).collect()}
    load_star_schema(r.clean, wh, os.path.join(small_dir, "admissions.parquet"), RUN_TIME, fail_on_gate=False, records=r.records)
    after = {tuple(x) for x in wh.read("dim_insurance").select("insurance_id", "provider_name").collect()}
    assert before <= after
    ids = [i for i, _ in after]
    assert len(ids) == len(set(ids))


def test_jdbc_target_reads_settings_from_environment():
    from wardmart.sources.jdbc_export import JdbcTarget

    # Made-up connection settings for the test.
    t = JdbcTarget.from_environment({"WARDMART_JDBC_URL": "jdbc:postgresql://db.example/wh", "WARDMART_JDBC_USER": "loader"})
    assert t.url == "jdbc:postgresql://db.example/wh"
    assert dict(t.properties) == {"user": "loader"}
    try:
        JdbcTarget.from_environment({})
    except RuntimeError:
        pass
    else:
        raise AssertionError("a missing URL must fail")


def test_key_constraint_violations_by_hand(spark):
    from wardmart.operators.fact import key_constraint_violations

    facts = spark.createDataFrame(
        [
            (1, 20240101, 20240102, 1, 1, 1, 1, 1),
            (1, 20240101, 20240109, 1, 1, 1, 1, 1),
            (2, 20231231, None, 9, 1, 1, 1, 1),
            (3, 20231231, 20240102, 9, 1, 7, 1, 1),
        ],
        "admission_id long, admission_date_id int, discharge_date_id int, condition_id long, admission_type_id long, "
        "insurance_id long, medication_id long, test_result_id long",
    )
    dim_date = spark.createDataFrame(
        [(20240101, dt.date(2024, 1, 1)), (20240102, dt.date(2024, 1, 2)), (20240102, dt.date(2024, 1, 2))], "date_id int, full_date date"
    )
    names = ["dim_medical_condition", "dim_admission_type", "dim_insurance", "dim_medication", "dim_test_result"]
    merged = spark.createDataFrame([(t, 1, "x") for t in names] + [("dim_insurance", 2, "x")], "dimension string, id long, name string")
    got = sorted(tuple(r) for r in key_constraint_violations(facts, dim_date, merged).collect())
    assert got == sorted(
        [
            ("pk_fact_admissions", "1", 2),
            ("pk_dim_date", "20240102", 2),
            ("unique_dim_date", "2024-01-02", 2),
            ("unique_dim_insurance", "x", 2),
            ("fk_admission_date_id", "20231231", 2),
            ("fk_discharge_date_id", "20240109", 1),
            ("fk_condition_id", "9", 2),
            ("fk_insurance_id", "7", 1),
        ]
    )


def test_an_append_appears_whole_or_not_at_all(spark, tmp_path):
    """Rows whose write fails half-way never show, and the table stays readable."""
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.create_if_absent("t", "k long")
    wh.append("t", spark.range(3).toDF("k"))
    failing = spark.range(0, 100, 1, 10).select(F.when(F.col("id") == 99, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).cast("long").alias("k"))
    try:
        wh.append("t", failing)
    except Exception as stopped:
        assert "stopped" in str(stopped)
    else:
        raise AssertionError("the write must fail")
    assert sorted(r.k for r in wh.read("t").collect()) == [0, 1, 2]
