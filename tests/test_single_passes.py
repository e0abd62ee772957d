"""Costly steps run once: cleaning rules are not repeated by later readers, and state is not spread too thin."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from wardmart.operators import audit, checks, clean, dimensions, fact
from wardmart.plans.clean_job import build_clean, run_clean_job, stored_clean
from wardmart.session import settings
from wardmart.sources import csv_export
from wardmart.sources.extract import RAW_SCHEMA, type_admissions
from wardmart.sources.warehouse import Warehouse
from wardmart.streaming import ingest

# Made up for the test.
LINE = (
    "a.csv", 1, "Mr. bo li", 40, "Male", "A+", "Asthma", "2024-01-02", "ann wu MD", "and Sons,", "Aetna", 12.345, 7, "Urgent",
    "2024-01-05", "Aspirin", "Normal", None,
)


def _typed(spark):
    return type_admissions(spark.createDataFrame([LINE], RAW_SCHEMA))


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_clean_job_runs_its_rules_once(spark, tmp_path):
    result, _ = run_clean_job(_typed(spark), str(tmp_path / "out"), fail_on_gate=False)
    assert "regexp" not in _plan(result.stages) + _plan(result.clean)
    assert result.clean.first().name == "Bo Li"


def test_name_rules_compute_each_text_once(spark):
    names = spark.range(1).select(F.concat(F.lit("Mr. bo o'li jr. "), "id").alias("name"))
    assert _plan(clean.normalize_patient_names(names)).count("regexp_replace(") == 2
    assert _plan(clean.clean_hospital_names(names, "name")).count("regexp_replace(") == 5


def test_distinct_ids_are_counted_apart_from_other_metrics(spark, monkeypatch):
    found = []
    monkeypatch.setattr(checks, "distinct_count", lambda df, column: found.append(column) or 1)
    rows = {r.check: r.status for r in checks.clean_table_checks(build_clean(_typed(spark)).clean, min_rows=1).collect()}
    assert found == ["admission_id"] and rows["V02_PK_UNIQUE"] == "PASS"
    monkeypatch.undo()
    assert checks.distinct_count(spark.createDataFrame([(1,), (1,), (2,), (None,)], "id long"), "id") == 2


def test_titles_are_found_without_splitting_names(spark):
    found = spark.range(1).select(audit._embedded_title(F.concat(F.lit("ann wu "), "id", F.lit(" Md "))).alias("found"))
    assert "split(" not in _plan(found) and found.first().found


def test_only_batches_with_repeated_keys_are_reduced(spark, tmp_path, monkeypatch):
    wh = Warehouse(spark, str(tmp_path / "tables"))
    wh.create_if_absent("rows", spark.createDataFrame([], "id long, text string").schema)
    plans = []
    monkeypatch.setattr(wh, "append", lambda name, df: plans.append(_plan(df)) or df.count())
    once = spark.range(5).select("id", F.lit("a").alias("text"))
    assert wh.insert_if_absent("rows", once, ["id"]) == 5
    assert wh.insert_if_absent("rows", once.union(once), ["id"]) == 5
    assert "Aggregate" not in plans[0] and "Aggregate" in plans[1]


def test_dimension_lookups_do_not_search_the_clean_table_again(spark):
    clean = stored_clean(build_clean(_typed(spark))).clean
    stored = {t: spark.createDataFrame([], f"{i} long, {n} string") for t, i, n, _ in fact.preset.CATEGORY_DIMS}
    facts = fact.build_fact_admissions(clean, dimensions.merge_category_dims(clean, stored))
    assert "explode" not in _plan(facts)
    assert facts.first().condition_id == 1


def test_constraints_are_checked_once_and_by_compiled_code(spark):
    clean = stored_clean(build_clean(_typed(spark))).clean.withColumns({"age": F.lit(130), "gender": F.lit(None).cast("string")})
    dims = spark.createDataFrame([], "dimension string, id long, name string")
    found = fact.row_constraint_violations(fact.build_fact_admissions(clean, dims))
    assert "blood_type" not in _plan(found) and "lambda" not in _plan(found)
    names = {r.constraint_name for r in found.collect()}
    assert {"chk_age", "not_null:gender", "not_null:condition_id"} <= names and not {"", "chk_gender", "not_null:age"} & names


def test_only_records_outside_a_domain_are_taken_apart(spark):
    rows = spark.createDataFrame([("x", "1"), ("x", None), ("y", "2"), (None, "1"), ("y", "1")], "a string, b string")
    found = checks.domain_violations(rows, {"a": ["y"], "b": ["1"]})
    assert "array_contains" not in _plan(found)
    assert sorted(map(tuple, found.collect())) == [("a", "x", 2), ("b", "2", 1)]


def test_category_names_come_from_different_combinations(spark):
    columns = [c for _, _, _, c in fact.preset.CATEGORY_DIMS]
    rows = spark.range(3).select(*[F.when(F.col("id") > 0, F.lit("n")).alias(c) for c in columns])
    values = dimensions.clean_category_values(rows)
    assert _plan(values).count("Aggregate") == 2
    assert sorted(map(tuple, values.collect())) == sorted((t, "n") for t, _, _, _ in fact.preset.CATEGORY_DIMS)


def test_csv_text_counts_the_digits_of_a_double_once(spark):
    df = spark.range(1).select((F.col("id") + 12.5).alias("amount"))
    assert _plan(csv_export.csv_ready(df)).count("round(") <= 21
    assert csv_export.csv_ready(df).first().amount == "12.5"


def test_state_has_few_partitions_per_core(spark, tmp_path):
    landing, state, checkpoint = (str(tmp_path / name) for name in ("landing", "state", "checkpoint"))
    spark.createDataFrame([LINE], RAW_SCHEMA).write.parquet(landing)
    cores = spark.sparkContext.defaultParallelism
    with settings(spark, {"spark.sql.shuffle.partitions": str(4 * cores)}):
        assert ingest.run_record_ingest(spark, landing, state, checkpoint).count() == 1
    assert len([p for p in os.listdir(f"{checkpoint}/state/0") if p.isdigit()]) <= 2 * cores
