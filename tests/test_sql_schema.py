"""The views defined in SQL return what the DataFrame views return, and follow their tables."""

from __future__ import annotations

import datetime as dt

from tests.conftest import normalized_rows
from wardmart.operators.dimensions import calendar
from wardmart.plans import queries, sql_schema
from wardmart.plans.load_job import create_schema, view_frames
from wardmart.sources.warehouse import Warehouse


def test_sql_names(spark, odd_dir):
    wh = queries.valid_star(spark, odd_dir)
    found = {r.object_name: (r.object_type, r.row_count) for r in sql_schema.publish(wh, "hospital").collect()}
    assert len(found) == 13
    assert found["fact_admissions"] == ("TABLE", wh.read("fact_admissions").count())
    assert found["fact_admissions"][1] > 0
    for name, build in view_frames(wh).items():
        view = spark.table(f"hospital.{name.lower()}")
        expected = build()
        assert view.columns == expected.columns
        assert [t for _, t in view.dtypes] == [t for _, t in expected.dtypes], name
        assert normalized_rows(view.collect()) == normalized_rows(expected.collect()), name

    assert {r.object_name: (r.object_type, r.row_count) for r in sql_schema.publish(wh, "hospital").collect()} == found
    count = "SELECT sum(admission_count) FROM hospital.vw_monthly_admissions"
    before = spark.sql(count).first()[0]
    spark.sql("INSERT INTO hospital.fact_admissions SELECT * FROM hospital.fact_admissions LIMIT 1")
    assert spark.sql(count).first()[0] == before + 1


def test_appended_rows_show_up_in_tables_and_views(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    create_schema(wh)
    sql_schema.publish(wh, "later_rows")
    days = spark.createDataFrame([(dt.date(2024, 1, 1), dt.date(2024, 1, 31))], "lo date, hi date")
    assert spark.table("later_rows.vw_monthly_admissions").count() == 0
    wh.append("dim_date", calendar(days))
    fact = dict.fromkeys(wh.read("fact_admissions").columns) | {"admission_id": 1, "admission_date_id": 20240115, "stay_duration_days": 3}
    for admission_id in (1, 2):
        row = spark.createDataFrame([tuple((fact | {"admission_id": admission_id}).values())], wh.read("fact_admissions").schema)
        assert wh.insert_if_absent("fact_admissions", row, ["admission_id"]) == 1
        assert spark.table("later_rows.fact_admissions").count() == admission_id
        assert [r.admission_count for r in spark.table("later_rows.vw_monthly_admissions").collect()] == [admission_id]


def test_inserts_read_only_the_range_of_keys_they_bring(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    wh.create_if_absent("numbers", spark.range(0).schema)
    wh.append("numbers", spark.range(100))
    batch = spark.range(95, 105)
    filters = wh.stored_between("numbers", batch, ["id"])._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(id,95)" in filters and "LessThanOrEqual(id,104)" in filters
    assert wh.insert_if_absent("numbers", batch, ["id"]) == 5
    assert wh.insert_if_absent("numbers", batch, ["id"]) == 0
    assert wh.read("numbers").count() == 105
