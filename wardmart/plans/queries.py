"""Entry points over a folder of input tables: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds ``admissions.parquet`` (the raw extract lines), the five stored category
dimensions and ``load_audit``. Jobs that write (cleaning, loading) use a new folder below the
cluster's checkpoint folder, so runs never share or overwrite each other's state.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardmart import preset
from wardmart.operators import analytics, approx, audit, checks, clean, derive, diagnose, dimensions, fact, monitoring, patients, profile, stays, uniformity
from wardmart.operators.dedup import dedup_exact as _dedup_exact
from wardmart.plans import pipeline, sql_schema
from wardmart.plans.clean_job import build_clean, cleaned_records, keyed_records, read_thresholds, run_clean_job, store_thresholds, stored_clean
from wardmart.plans.load_job import STORED_INPUTS, analytic_facts, create_schema, load_dimensions, load_star_schema as _load, stored_merged
from wardmart.plans.measures import labelled_measures, measures
from wardmart.plans.profile_job import run_profile_job
from wardmart.session import work_folder
from wardmart.sources import csv_export
from wardmart.sources.extract import invalid_date_counts, load_typed_admissions, read_table
from wardmart.sources.warehouse import Warehouse

DEFAULT_BATCH_CUTOFF = _dt.datetime(2024, 1, 1)
RUN_TIME = _dt.datetime(2024, 7, 15, 6, 0, 0)


def _typed(spark: SparkSession, folder: str) -> DataFrame:
    return load_typed_admissions(spark, folder)


def _stored_dims(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, folder, t) for t, _, _, _ in preset.CATEGORY_DIMS}


def _clean_result(spark: SparkSession, folder: str):
    return build_clean(_typed(spark, folder))


def _stored_clean(spark: SparkSession, folder: str):
    """The clean result for queries that read the clean table more than once."""
    return stored_clean(_clean_result(spark, folder))


def _unlabelled(spark: SparkSession, folder: str) -> DataFrame:
    """The clean records without billing band and long-stay flag, which need quantiles of the table."""
    return cleaned_records(keyed_records(_typed(spark, folder)))


def _fresh_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    wh = Warehouse(spark, work_folder(spark, "warehouse"))
    wh.seed_from(folder, STORED_INPUTS)
    return wh


# --- reading and profiling ---------------------------------------------------------------


def parse_raw_admissions(spark: SparkSession, folder: str) -> DataFrame:
    """Typed extract; the per-column counts of unparsed dates are available via ``invalid_date_counts``."""
    return _typed(spark, folder)


def unparsed_date_counts(spark: SparkSession, folder: str) -> DataFrame:
    return invalid_date_counts(_typed(spark, folder))


def profile_structure(spark, folder):
    return profile.profile_structure(_typed(spark, folder))


def profile_nulls(spark, folder):
    return profile.profile_nulls(_typed(spark, folder))


def profile_duplicates(spark, folder):
    return profile.profile_duplicates(_typed(spark, folder))


def profile_cardinality(spark, folder):
    return profile.profile_cardinality(_typed(spark, folder))


def profile_numeric(spark, folder):
    return profile.profile_numeric(_typed(spark, folder))


def profile_categorical(spark, folder):
    return profile.profile_categorical(_typed(spark, folder))


def profile_dates(spark, folder):
    return profile.profile_dates(_typed(spark, folder))


def profile_date_pair(spark, folder):
    return profile.profile_date_pair(_typed(spark, folder))


def profile_text_quality(spark, folder):
    return profile.profile_text_quality(_typed(spark, folder))


def profile_text_patterns(spark, folder):
    return profile.profile_text_patterns(_typed(spark, folder))


def quality_issues(spark, folder):
    return diagnose.quality_issues(_typed(spark, folder))


def data_dictionary(spark, folder):
    return diagnose.data_dictionary(_typed(spark, folder))


def top_categories(spark, folder, column: str = "medical_condition"):
    return profile.top_categories(_typed(spark, folder), column)


def billing_histogram(spark, folder):
    return profile.billing_histogram(_typed(spark, folder))


def billing_density(spark, folder):
    return profile.billing_density(_typed(spark, folder))


def monthly_admission_series(spark, folder):
    return profile.monthly_admission_series(_typed(spark, folder))


def near_duplicate_groups(spark, folder):
    return monitoring.near_duplicate_groups(_typed(spark, folder))


def iqr_outlier_rows(spark, folder):
    typed = _typed(spark, folder)
    stats = profile.numeric_stats(typed)
    return monitoring.iqr_outlier_rows(typed, {s["column_name"]: (s["lower_fence"], s["upper_fence"]) for s in stats})


def extract_file_profile(spark, folder):
    return monitoring.extract_file_profile(_typed(spark, folder))


def approx_column_cardinality(spark, folder):
    return approx.approx_column_cardinality(_typed(spark, folder))


def diagnosis_document(spark, folder):
    return diagnose.diagnosis_document(_typed(spark, folder), source=f"{folder.rstrip('/')}/admissions.parquet", generated_at=RUN_TIME)


def profile_raw_admissions(spark, folder):
    return run_profile_job(_typed(spark, folder), work_folder(spark, "profile"), f"{folder.rstrip('/')}/admissions.parquet", RUN_TIME)


# --- cleaning ----------------------------------------------------------------------------


def dedup_exact(spark, folder):
    return _dedup_exact(_typed(spark, folder))


def assign_admission_ids(spark, folder):
    return keyed_records(_typed(spark, folder)).select("admission_id", "source_file", "line_no")


def normalize_patient_names(spark, folder):
    return clean.normalize_patient_names(keyed_records(_typed(spark, folder))).select("admission_id", "name", "name_prefix", "name_suffix")


def normalize_doctor_names(spark, folder):
    return clean.normalize_doctor_names(keyed_records(_typed(spark, folder))).select("admission_id", "doctor", "doctor_title")


def clean_hospital_names(spark, folder):
    return clean.clean_hospital_names(keyed_records(_typed(spark, folder))).select("admission_id", "hospital")


def billing_rounding_flags(spark, folder):
    return clean.billing_rounding_flags(keyed_records(_typed(spark, folder))).select(
        "admission_id", "billing_amount", "is_billing_negative", "is_billing_low"
    )


def flag_date_order(spark, folder):
    return clean.flag_date_order(keyed_records(_typed(spark, folder))).select("admission_id", "date_quality_flag")


def clean_whitespace(spark, folder):
    stages = clean.clean_stages(keyed_records(_typed(spark, folder)))
    return stages.select("admission_id", *clean.CLEAN_TEXT_COLUMNS)


def derive_admission_attributes(spark, folder):
    stages = derive.derive_admission_attributes(clean.clean_stages(keyed_records(_typed(spark, folder))))
    return stages.select(
        "admission_id",
        "stay_duration_days",
        "age_group",
        "is_pediatric",
        "admission_month",
        "admission_year",
        "admission_quarter",
        "abnormal_test_flag",
        "negative_outcome_flag",
    )


def billing_range_bands(spark, folder):
    return _clean_result(spark, folder).clean.select("admission_id", "billing_range")


def long_stay_flags(spark, folder):
    return _clean_result(spark, folder).clean.select("admission_id", "is_long_stay")


def clean_admissions(spark, folder):
    result, _ = run_clean_job(_typed(spark, folder), work_folder(spark, "clean"), fail_on_gate=False)
    return result.clean


def hospital_spelling_variants(spark, folder):
    return monitoring.hospital_spelling_variants(_unlabelled(spark, folder))


def clean_table_checks(spark, folder):
    return checks.clean_table_checks(_stored_clean(spark, folder).clean)


def domain_violations(spark, folder):
    return checks.domain_violations(_unlabelled(spark, folder))


def quality_gate(spark, folder):
    return checks.quality_gate(checks.clean_table_checks(_stored_clean(spark, folder).clean))


def transformation_log(spark, folder):
    r = _clean_result(spark, folder)
    return audit.transformation_log(r.typed, r.stages)


def quality_before_after(spark, folder):
    r = _stored_clean(spark, folder)
    return audit.quality_before_after(r.typed, r.clean)


def invalid_records(spark, folder):
    return audit.invalid_records(_clean_result(spark, folder).clean).select("admission_id", "flag_reason")


def late_arrivals(spark, folder, lateness_days: int = preset.DEFAULT_LATENESS_DAYS):
    return monitoring.late_arrivals(_dedup_exact(_typed(spark, folder)), lateness_days)


def approx_billing_quantiles(spark, folder):
    return approx.approx_billing_quantiles(_unlabelled(spark, folder))


def approx_top_hospitals(spark, folder):
    return approx.approx_top_hospitals(_unlabelled(spark, folder))


def export_clean_csv(spark, folder):
    target = work_folder(spark, "export")
    result, _ = run_clean_job(_typed(spark, folder), f"{target}/reports", fail_on_gate=False)
    csv_export.export_clean_job(spark, result.clean, f"{target}/reports", f"{target}/csv")
    return csv_export.read_clean_csv(spark, f"{target}/csv/admissions_clean")


# --- loading -----------------------------------------------------------------------------


def build_dim_date(spark, folder):
    return dimensions.build_dim_date(_unlabelled(spark, folder))


def merge_category_dims(spark, folder):
    return dimensions.merge_category_dims(_unlabelled(spark, folder), _stored_dims(spark, folder))


def build_fact_admissions(spark, folder):
    cleaned = _stored_clean(spark, folder).clean
    return fact.build_fact_admissions(cleaned, dimensions.merge_category_dims(cleaned, _stored_dims(spark, folder)))


def fact_rejects(spark, folder):
    return fact.fact_rejects(build_fact_admissions(spark, folder)).select("admission_id", "reject_reason")


def row_constraint_violations(spark, folder):
    return fact.row_constraint_violations(fact.accepted_facts(build_fact_admissions(spark, folder)))


def key_constraint_violations(spark, folder):
    cleaned = _stored_clean(spark, folder).clean
    merged = dimensions.merge_category_dims(cleaned, _stored_dims(spark, folder))
    accepted = fact.accepted_facts(fact.build_fact_admissions(cleaned, merged))
    return fact.key_constraint_violations(accepted, dimensions.build_dim_date(cleaned), merged)


def _run_load(spark, folder):
    r = _stored_clean(spark, folder)
    wh = _fresh_warehouse(spark, folder)
    result = _load(r.clean, wh, f"{folder.rstrip('/')}/admissions.parquet", RUN_TIME, fail_on_gate=False, records=r.records)
    return wh, result


def load_star_schema(spark, folder):
    return _run_load(spark, folder)[1].summary


def load_summary(spark, folder):
    return _run_load(spark, folder)[1].summary


def load_checks(spark, folder):
    return _run_load(spark, folder)[1].checks


def append_load_audit(spark, folder):
    return _run_load(spark, folder)[1].audit_entries


def run_all_phases(spark, folder):
    out = work_folder(spark, "run")
    wh = _fresh_warehouse(spark, folder)
    return pipeline.run_all_phases(_typed(spark, folder), wh, out, f"{folder.rstrip('/')}/admissions.parquet", RUN_TIME)


def load_new_extract_batch(spark, folder, cutoff: _dt.datetime = DEFAULT_BATCH_CUTOFF):
    wh = _fresh_warehouse(spark, folder)
    run = pipeline.initial_and_batch(spark, _typed(spark, folder), wh, cutoff, f"{folder.rstrip('/')}/admissions.parquet")
    return run.batch.records.select("admission_id", "source_file", "line_no")


def label_batch_with_stored_thresholds(spark, folder, cutoff: _dt.datetime = DEFAULT_BATCH_CUTOFF):
    stored, after = _stored_thresholds_and_batch(spark, folder, cutoff)
    batch = build_clean(after, thresholds=stored)
    return batch.stages.select("source_file", "line_no", "billing_range", "is_long_stay")


def _stored_thresholds_and_batch(spark, folder, cutoff):
    """The thresholds of the load before ``cutoff``, read back from storage, and the lines since."""
    before, after = pipeline.split_by_arrival(_typed(spark, folder), cutoff)
    out = work_folder(spark, "thresholds")
    store_thresholds(spark, build_clean(before).thresholds, out)
    return read_thresholds(spark, out), after


def stored_threshold_drift(spark, folder, cutoff: _dt.datetime = DEFAULT_BATCH_CUTOFF):
    """How far the label thresholds of the earlier load have moved in the batch that followed it."""
    stored, after = _stored_thresholds_and_batch(spark, folder, cutoff)
    batch = build_clean(after)
    return derive.threshold_drift(batch.stages, stored, batch.thresholds)


def hospital_peak_occupancy(spark, folder):
    """The most patients each hospital had in house on one day, for planning beds."""
    return stays.hospital_peak_occupancy(_unlabelled(spark, folder))


def readmission_episodes(spark, folder):
    """Episodes of care per patient and whether a readmission followed; stays set aside are written."""
    valid, aside = stays.split_stays(read_table(spark, folder, "patient_stays"))
    aside.write.parquet(f"{work_folder(spark, 'stays')}/stays_set_aside")
    return stays.readmission_episodes(valid)


def readmission_rate_by_condition(spark, folder):
    """The share of episodes followed by a readmission within 30 days, per condition."""
    return stays.readmission_rate_by_condition(readmission_episodes(spark, folder))


def category_uniformity(spark, folder):
    """Whether the clean table's categorical values are spread evenly."""
    return uniformity.category_uniformity(_unlabelled(spark, folder))


def dim_patient(spark, folder):
    """Presumed patients with their admissions; the patient of each admission is written beside them."""
    cleaned = _unlabelled(spark, folder)
    found = patients.dim_patient(cleaned)
    patients.patient_of_admission(cleaned, found).write.parquet(f"{work_folder(spark, 'patients')}/admission_patients")
    return found


def valid_star(spark, folder) -> Warehouse:
    """A warehouse of a folder's clean table whose fact holds the rows that meet every constraint."""
    cleaned = _stored_clean(spark, folder).clean
    wh = _fresh_warehouse(spark, folder)
    create_schema(wh)
    load_dimensions(cleaned, wh)
    wh.insert_if_absent("fact_admissions", analytic_facts(cleaned, stored_merged(wh)), ["admission_id"])
    return wh


def publish_sql_schema(spark, folder):
    """Load the star schema and make its tables and views readable in SQL, in a database of its own."""
    return sql_schema.publish(valid_star(spark, folder), f"wardmart_{uuid.uuid4().hex[:12]}")


# --- analytics ---------------------------------------------------------------------------


def vw_monthly_admissions(spark, folder):
    return analytics.vw_monthly_admissions(measures(_typed(spark, folder)))


def vw_top_hospitals(spark, folder):
    return analytics.vw_top_hospitals(measures(_typed(spark, folder)))


def vw_avg_los_by_condition(spark, folder):
    return analytics.vw_avg_los_by_condition(labelled_measures(_typed(spark, folder)))


def vw_abnormal_rate(spark, folder):
    return analytics.vw_abnormal_rate(measures(_typed(spark, folder)))


def vw_billing_distribution(spark, folder):
    return analytics.vw_billing_distribution(labelled_measures(_typed(spark, folder)))


def dashboard_kpis(spark, folder):
    return analytics.dashboard_kpis(measures(_typed(spark, folder)))


def dash_monthly_volume(spark, folder):
    return analytics.dash_monthly_volume(measures(_typed(spark, folder)))


def dash_top_hospitals(spark, folder):
    return analytics.dash_top_hospitals(measures(_typed(spark, folder)))


def dash_los_by_condition(spark, folder):
    return analytics.dash_los_by_condition(measures(_typed(spark, folder)))


def dash_abnormal_pivot(spark, folder):
    return analytics.dash_abnormal_pivot(measures(_typed(spark, folder)))


def dash_billing_by_insurer(spark, folder):
    return analytics.dash_billing_by_insurer(measures(_typed(spark, folder)))


def dash_age_by_admission_type(spark, folder):
    return analytics.dash_age_by_admission_type(measures(_typed(spark, folder)))
