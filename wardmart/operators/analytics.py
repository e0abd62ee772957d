"""Analytical views and dashboard queries over the admissions star schema.

All measures read the valid fact rows (accepted, no constraint violation). Rows of a stored fact get
category names and calendar fields from the dimensions through size-checked broadcast joins; rows
that hold them already (``plans.measures``) are read as they are. Means and rates are exact decimal ratios rounded half away
from zero; money stays in exact cents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardmart import preset
from wardmart.operators.dimensions import dimension_table
from wardmart.session import broadcast_if_small, fits_broadcast

PIVOT_PROVIDERS = (("aetna", "Aetna"), ("blue_cross", "Blue Cross"), ("cigna", "Cigna"), ("unitedhealthcare", "UnitedHealthcare"), ("medicare", "Medicare"))


def exact_mean(total: Column, count: Column, digits: int) -> Column:
    """``total / count`` as an exact decimal, rounded half away from zero; null when count is 0."""
    ratio = total.cast("decimal(22,2)") / F.nullif(count, F.lit(0)).cast("decimal(20,0)")
    return F.round(ratio, digits)


def exact_pct(part: Column, whole: Column, digits: int) -> Column:
    """``100 * part / whole`` rounded half away from zero, as double; null when whole is 0."""
    ratio = (part * 100).cast("decimal(20,0)") / F.nullif(whole, F.lit(0)).cast("decimal(20,0)")
    return F.round(ratio, digits).cast("double")


def with_names(facts: DataFrame, merged_dims: DataFrame | None, *names: str) -> DataFrame:
    """Join the requested category names (condition_name, provider_name, admission_type_name) unless the rows hold them."""
    if set(names) <= set(facts.columns):
        return facts
    spec = {
        "condition_name": ("dim_medical_condition", "condition_id"),
        "provider_name": ("dim_insurance", "insurance_id"),
        "admission_type_name": ("dim_admission_type", "admission_type_id"),
        "medication_name": ("dim_medication", "medication_id"),
        "result_name": ("dim_test_result", "test_result_id"),
    }
    out = facts
    small = fits_broadcast(merged_dims)
    for n in names:
        table, key = spec[n]
        dim = dimension_table(merged_dims, table)
        out = out.join(F.broadcast(dim) if small else dim, key, "inner")
    return out


def _non_negative(facts: DataFrame) -> DataFrame:
    return facts.where(~F.col("is_billing_negative"))


def _stay_mean(digits: int) -> Column:
    return F.round(F.sum("stay_duration_days").cast("decimal(20,0)") / F.count(F.lit(1)).cast("decimal(20,0)"), digits).cast("double")


def with_calendar(facts: DataFrame, dim_date: DataFrame | None) -> DataFrame:
    """Join the calendar fields of the admission date unless the rows hold them."""
    if "month_name" in facts.columns:
        return facts
    cal = broadcast_if_small(dim_date.select(F.col("date_id").alias("admission_date_id"), "year", "quarter", "month", "month_name"))
    return facts.join(cal, "admission_date_id", "inner")


def vw_monthly_admissions(facts: DataFrame, dim_date: DataFrame | None = None) -> DataFrame:
    """Monthly volume, abnormal rate, mean billing (negatives included), mean stay, pediatric count."""
    return (
        with_calendar(facts, dim_date)
        .groupBy("year", "quarter", "month", "month_name")
        .agg(
            F.count(F.lit(1)).alias("admission_count"),
            F.count_if("abnormal_test_flag").alias("abnormal_count"),
            F.sum("billing_amount").alias("_bill"),
            _stay_mean(1).alias("avg_los"),
            F.count_if("is_pediatric").alias("pediatric_count"),
        )
        .select(
            "year",
            "quarter",
            "month",
            "month_name",
            F.concat(F.col("year").cast("string"), F.lit("-"), F.lpad(F.col("month").cast("string"), 2, "0")).alias("year_month"),
            F.col("admission_count").cast("long"),
            F.col("abnormal_count").cast("long"),
            exact_pct(F.col("abnormal_count"), F.col("admission_count"), 2).alias("abnormal_pct"),
            exact_mean(F.col("_bill"), F.col("admission_count"), 2).cast("decimal(22,2)").alias("avg_billing"),
            "avg_los",
            F.col("pediatric_count").cast("long"),
        )
        .orderBy("year", "month")
    )


def vw_top_hospitals(facts: DataFrame) -> DataFrame:
    """Per hospital among non-negative rows: volume, billing, stay, abnormal results, conditions."""
    condition = "condition_name" if "condition_name" in facts.columns else "condition_id"  # ids and names are one-to-one
    return (
        _non_negative(facts)
        .groupBy("hospital_name")
        .agg(
            F.count(F.lit(1)).alias("admission_count"),
            F.sum("billing_amount").alias("_bill"),
            _stay_mean(1).alias("avg_los"),
            F.count_if("abnormal_test_flag").alias("abnormal_count"),
            F.count_distinct(condition).alias("conditions_treated"),
        )
        .select(
            "hospital_name",
            F.col("admission_count").cast("long"),
            F.col("_bill").cast("decimal(22,2)").alias("total_billing"),
            exact_mean(F.col("_bill"), F.col("admission_count"), 2).cast("decimal(22,2)").alias("avg_billing"),
            "avg_los",
            F.col("abnormal_count").cast("long"),
            F.col("conditions_treated").cast("long"),
        )
        .orderBy(F.desc("admission_count"), "hospital_name")
    )


def _los_by_condition(facts: DataFrame, merged_dims: DataFrame | None, *more: Column) -> DataFrame:
    return with_names(facts, merged_dims, "condition_name").groupBy("condition_name").agg(
        F.count(F.lit(1)).alias("admission_count"),
        _stay_mean(2).alias("avg_los"),
        F.min("stay_duration_days").alias("min_los"),
        F.max("stay_duration_days").alias("max_los"),
        F.percentile(F.col("stay_duration_days"), F.lit(0.5)).alias("_median"),
        *more,
    )


def vw_avg_los_by_condition(facts: DataFrame, merged_dims: DataFrame | None = None) -> DataFrame:
    """Per condition: volume, mean / min / max / median stay, long-stay count and share."""
    return (
        _los_by_condition(facts, merged_dims, F.count_if("is_long_stay").alias("long_stay_count"))
        .select(
            "condition_name",
            F.col("admission_count").cast("long"),
            "avg_los",
            F.col("min_los").cast("smallint"),
            F.col("max_los").cast("smallint"),
            F.round(F.col("_median").cast("decimal(20,6)"), 1).cast("double").alias("median_los"),
            F.col("long_stay_count").cast("long"),
            exact_pct(F.col("long_stay_count"), F.col("admission_count"), 2).alias("long_stay_pct"),
        )
        .orderBy(F.desc("avg_los"), "condition_name")
    )


def vw_abnormal_rate(facts: DataFrame, merged_dims: DataFrame | None = None) -> DataFrame:
    """Abnormal-result rate per (condition, insurer) pair present in the facts."""
    return (
        with_names(facts, merged_dims, "condition_name", "provider_name")
        .groupBy("condition_name", "provider_name")
        .agg(F.count(F.lit(1)).alias("total_admissions"), F.count_if("abnormal_test_flag").alias("abnormal_count"))
        .select(
            "condition_name",
            "provider_name",
            F.col("total_admissions").cast("long"),
            F.col("abnormal_count").cast("long"),
            exact_pct(F.col("abnormal_count"), F.col("total_admissions"), 2).alias("abnormal_pct"),
        )
        .orderBy("condition_name", F.desc("abnormal_pct"), "provider_name")
    )


def vw_billing_distribution(facts: DataFrame, merged_dims: DataFrame | None = None) -> DataFrame:
    """Billing statistics per (insurer, condition, band) among non-negative rows."""
    return (
        with_names(_non_negative(facts), merged_dims, "provider_name", "condition_name")
        .groupBy("provider_name", "condition_name", "billing_range")
        .agg(
            F.count(F.lit(1)).alias("admission_count"),
            F.sum("billing_amount").alias("_bill"),
            F.min("billing_amount").alias("_min"),
            F.max("billing_amount").alias("_max"),
        )
        .select(
            "provider_name",
            "condition_name",
            "billing_range",
            F.col("admission_count").cast("long"),
            F.col("_bill").cast("decimal(22,2)").alias("total_billing"),
            exact_mean(F.col("_bill"), F.col("admission_count"), 2).cast("decimal(22,2)").alias("avg_billing"),
            F.col("_min").cast("decimal(22,2)").alias("min_billing"),
            F.col("_max").cast("decimal(22,2)").alias("max_billing"),
        )
        .orderBy("provider_name", "condition_name", "billing_range")
    )


def dashboard_kpis(facts: DataFrame) -> DataFrame:
    """Total admissions, non-negative billing total, abnormal rate and mean stay, in one row."""
    return facts.agg(
        F.count(F.lit(1)).alias("total_admissions"),
        F.sum(F.when(~F.col("is_billing_negative"), F.col("billing_amount"))).alias("_bill"),
        F.count_if("abnormal_test_flag").alias("_abn"),
        F.sum("stay_duration_days").alias("_stay"),
    ).select(
        F.col("total_admissions").cast("long"),
        F.col("_bill").cast("decimal(22,2)").alias("total_billing"),
        exact_pct(F.col("_abn"), F.col("total_admissions"), 1).alias("abnormal_rate_pct"),
        F.round(F.col("_stay").cast("decimal(20,0)") / F.nullif(F.col("total_admissions"), F.lit(0)).cast("decimal(20,0)"), 1).cast("double").alias("avg_los_days"),
    )


def _year_month_of_key(key: Column) -> Column:
    return F.concat(F.floor(key / 10000).cast("string"), F.lit("-"), F.lpad((F.floor(key / 100) % 100).cast("string"), 2, "0"))


def dash_monthly_volume(facts: DataFrame) -> DataFrame:
    """Admissions per admission month present in the facts (no empty months)."""
    month_key = F.floor(F.col("admission_date_id") / 100)
    return (
        facts.groupBy(month_key.alias("_ym"))
        .agg(F.count(F.lit(1)).alias("admission_count"))
        .select(_year_month_of_key(F.col("_ym") * 100).alias("year_month"), F.col("admission_count").cast("long"), "_ym")
        .orderBy("_ym")
        .drop("_ym")
    )


def dash_top_hospitals(facts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hospitals with the largest non-negative billing total, ties by name."""
    totals = _non_negative(facts).groupBy("hospital_name").agg(F.sum("billing_amount").cast("decimal(22,2)").alias("total_billing"))
    top = totals.orderBy(F.desc("total_billing"), "hospital_name").limit(k)
    w = Window.orderBy(F.desc("total_billing"), "hospital_name")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "hospital_name", "total_billing")


def dash_los_by_condition(facts: DataFrame, merged_dims: DataFrame | None = None) -> DataFrame:
    """Mean (2 decimals) and median (1 decimal) stay per condition, longest mean first."""
    return (
        _los_by_condition(facts, merged_dims)
        .select("condition_name", "avg_los", F.round(F.col("_median").cast("decimal(20,6)"), 1).cast("double").alias("median_los"))
        .orderBy(F.desc("avg_los"), "condition_name")
    )


def dash_abnormal_pivot(facts: DataFrame, merged_dims: DataFrame | None = None) -> DataFrame:
    """Abnormal rate per condition with one column per insurer (null when the pair is absent)."""
    j = with_names(facts, merged_dims, "condition_name", "provider_name")
    aggs = []
    for alias, provider in PIVOT_PROVIDERS:
        is_p = F.col("provider_name") == F.lit(provider)
        aggs += [F.count_if(is_p).alias(f"_{alias}_n"), F.count_if(is_p & F.col("abnormal_test_flag")).alias(f"_{alias}_a")]
    g = j.groupBy("condition_name").agg(*aggs)
    return g.select(
        "condition_name", *[exact_pct(F.col(f"_{a}_a"), F.col(f"_{a}_n"), 1).alias(a) for a, _ in PIVOT_PROVIDERS]
    ).orderBy("condition_name")


def dash_billing_by_insurer(facts: DataFrame, merged_dims: DataFrame | None = None) -> DataFrame:
    """Mean non-negative billing per (insurer, condition)."""
    return (
        with_names(_non_negative(facts), merged_dims, "provider_name", "condition_name")
        .groupBy("provider_name", "condition_name")
        .agg(F.sum("billing_amount").alias("_bill"), F.count(F.lit(1)).alias("_n"))
        .select("provider_name", "condition_name", exact_mean(F.col("_bill"), F.col("_n"), 2).cast("decimal(22,2)").alias("avg_billing"))
        .orderBy("provider_name", "condition_name")
    )


def dash_age_by_admission_type(facts: DataFrame, merged_dims: DataFrame | None = None) -> DataFrame:
    """Admissions per (admission type, age band), in band order then type."""
    order = F.array_position(F.array(*[F.lit(b) for b in preset.AGE_BAND_ORDER]), F.col("age_group"))
    return (
        with_names(facts, merged_dims, "admission_type_name")
        .groupBy("admission_type_name", "age_group")
        .agg(F.count(F.lit(1)).cast("long").alias("admission_count"))
        .orderBy(order, "admission_type_name")
    )
