"""The star schema under fixed SQL names, for dashboards and analysts.

The stored tables are registered where they are, without a copy, and the five analytical views are
defined on them in SQL. The warehouse remembers the databases it is published in, and refreshes their
tables after each append, so rows loaded later show up in tables and views at once. Other sessions that
have read a table before see them after ``REFRESH TABLE``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardmart.plans.load_job import CATEGORY_TABLES
from wardmart.sources.warehouse import Warehouse

TABLES = ("dim_date", *CATEGORY_TABLES, "fact_admissions", "load_audit")


def _ratio(part: str, whole: str, digits: int, result: str) -> str:
    """SQL of an exact ratio, rounded half away from zero."""
    return f"cast(round(cast({part} AS decimal(22,2)) / cast({whole} AS decimal(20,0)), {digits}) AS {result})"


ABNORMAL_PCT = _ratio("100 * count_if(abnormal_test_flag)", "count(*)", 2, "double")
MEAN_BILLING = _ratio("sum(billing_amount)", "count(*)", 2, "decimal(22,2)")

VIEWS = {
    "vw_monthly_admissions": f"""
        SELECT year, quarter, month, month_name, concat(year, '-', lpad(month, 2, '0')) AS year_month,
               count(*) AS admission_count, count_if(abnormal_test_flag) AS abnormal_count, {ABNORMAL_PCT} AS abnormal_pct,
               {MEAN_BILLING} AS avg_billing, {_ratio("sum(stay_duration_days)", "count(*)", 1, "double")} AS avg_los,
               count_if(is_pediatric) AS pediatric_count
        FROM {{db}}.fact_admissions JOIN {{db}}.dim_date ON admission_date_id = date_id
        GROUP BY year, quarter, month, month_name""",
    "vw_top_hospitals": f"""
        SELECT hospital_name, count(*) AS admission_count, cast(sum(billing_amount) AS decimal(22,2)) AS total_billing,
               {MEAN_BILLING} AS avg_billing, {_ratio("sum(stay_duration_days)", "count(*)", 1, "double")} AS avg_los,
               count_if(abnormal_test_flag) AS abnormal_count, count(DISTINCT condition_name) AS conditions_treated
        FROM {{db}}.fact_admissions JOIN {{db}}.dim_medical_condition USING (condition_id)
        WHERE NOT is_billing_negative
        GROUP BY hospital_name""",
    "vw_avg_los_by_condition": f"""
        SELECT condition_name, count(*) AS admission_count, {_ratio("sum(stay_duration_days)", "count(*)", 2, "double")} AS avg_los,
               min(stay_duration_days) AS min_los, max(stay_duration_days) AS max_los,
               round(percentile(stay_duration_days, 0.5), 1) AS median_los, count_if(is_long_stay) AS long_stay_count,
               {_ratio("100 * count_if(is_long_stay)", "count(*)", 2, "double")} AS long_stay_pct
        FROM {{db}}.fact_admissions JOIN {{db}}.dim_medical_condition USING (condition_id)
        GROUP BY condition_name""",
    "vw_abnormal_rate": f"""
        SELECT condition_name, provider_name, count(*) AS total_admissions, count_if(abnormal_test_flag) AS abnormal_count,
               {ABNORMAL_PCT} AS abnormal_pct
        FROM {{db}}.fact_admissions JOIN {{db}}.dim_medical_condition USING (condition_id) JOIN {{db}}.dim_insurance USING (insurance_id)
        GROUP BY condition_name, provider_name""",
    "vw_billing_distribution": f"""
        SELECT provider_name, condition_name, billing_range, count(*) AS admission_count,
               cast(sum(billing_amount) AS decimal(22,2)) AS total_billing, {MEAN_BILLING} AS avg_billing,
               cast(min(billing_amount) AS decimal(22,2)) AS min_billing, cast(max(billing_amount) AS decimal(22,2)) AS max_billing
        FROM {{db}}.fact_admissions JOIN {{db}}.dim_medical_condition USING (condition_id) JOIN {{db}}.dim_insurance USING (insurance_id)
        WHERE NOT is_billing_negative
        GROUP BY provider_name, condition_name, billing_range""",
}


def publish(wh: Warehouse, database: str) -> DataFrame:
    """Make the tables and views readable in SQL as ``<database>.<name>``; repeating it changes nothing.

    Returns ``object_name``, ``object_type`` (``TABLE`` or ``VIEW``) and ``row_count`` of each.
    """
    spark = wh.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{wh.path('_sql')}'")
    for name in TABLES:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {database}.{name} USING parquet OPTIONS (recursiveFileLookup 'true') LOCATION '{wh.path(name)}'"
        )
    for name, query in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query.format(db=database)}")
    wh.published_in(database)
    kinds = dict.fromkeys(TABLES, "TABLE") | dict.fromkeys(VIEWS, "VIEW")
    rows = [(name, kind, spark.table(f"{database}.{name}").count()) for name, kind in kinds.items()]
    return spark.createDataFrame(rows, "object_name string, object_type string, row_count long")
