"""Fact rows: key resolution, rejects, constraint checks and the idempotent insert."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardmart import preset
from wardmart.functions import date_key
from wardmart.operators.dimensions import dimension_table
from wardmart.session import fits_broadcast, materialize

FACT_COLUMNS = (
    "admission_id",
    "admission_date_id",
    "discharge_date_id",
    "condition_id",
    "admission_type_id",
    "insurance_id",
    "medication_id",
    "test_result_id",
    "patient_name",
    "name_prefix",
    "name_suffix",
    "doctor_name",
    "doctor_title",
    "hospital_name",
    "gender",
    "blood_type",
    "age",
    "room_number",
    "billing_amount",
    "stay_duration_days",
    "age_group",
    "billing_range",
    "is_pediatric",
    "is_billing_negative",
    "is_billing_low",
    "is_long_stay",
    "abnormal_test_flag",
    "negative_outcome_flag",
)
CATEGORY_ID_COLUMNS = ("condition_id", "admission_type_id", "insurance_id", "medication_id", "test_result_id")
NULLABLE_FACT_COLUMNS = ("name_prefix", "name_suffix", "doctor_title")
TEXT_LIMITS = {
    "patient_name": 100,
    "doctor_name": 100,
    "hospital_name": 100,
    "name_prefix": 10,
    "name_suffix": 10,
    "doctor_title": 10,
    "gender": 10,
    "age_group": 10,
    "blood_type": 5,
    "billing_range": 15,
}
REJECT_REASON = "Unmapped foreign key"


def build_fact_admissions(clean: DataFrame, merged_dims: DataFrame) -> DataFrame:
    """Fact rows of clean records: date keys computed, category ids looked up by exact name.

    A number too large for its column is null here, which the row constraints report for that column.
    """
    df = clean
    # Looked up five times; unwritten, each time would search the clean table for new names.
    merged_dims = materialize(merged_dims)
    small = fits_broadcast(merged_dims)
    for table, id_col, name_col, clean_col in preset.CATEGORY_DIMS:
        dim = dimension_table(merged_dims, table).withColumnRenamed(name_col, f"_{clean_col}_name")
        df = df.join(F.broadcast(dim) if small else dim, F.col(clean_col) == F.col(f"_{clean_col}_name"), "left")
    return fact_rows(df)


def fact_rows(df: DataFrame, *more: str) -> DataFrame:
    """Clean records with category ids as fact rows, with the columns ``more`` beside them."""
    return df.select(
        F.col("admission_id").cast("long"),
        date_key(F.col("date_of_admission")).alias("admission_date_id"),
        date_key(F.col("discharge_date")).alias("discharge_date_id"),
        *[F.col(c).cast("long") for c in CATEGORY_ID_COLUMNS],
        F.col("name").alias("patient_name"),
        "name_prefix",
        "name_suffix",
        F.col("doctor").alias("doctor_name"),
        "doctor_title",
        F.col("hospital").alias("hospital_name"),
        "gender",
        "blood_type",
        F.col("age").try_cast("smallint").alias("age"),
        F.col("room_number").try_cast("smallint").alias("room_number"),
        F.col("billing_amount").try_cast("decimal(12,2)").alias("billing_amount"),
        F.col("stay_duration_days").try_cast("smallint").alias("stay_duration_days"),
        "age_group",
        "billing_range",
        "is_pediatric",
        "is_billing_negative",
        "is_billing_low",
        "is_long_stay",
        "abnormal_test_flag",
        "negative_outcome_flag",
        *more,
    )


def _unresolved(df: DataFrame) -> Column:
    return F.greatest(*[F.col(c).isNull() for c in CATEGORY_ID_COLUMNS])


def fact_rejects(fact: DataFrame) -> DataFrame:
    """Fact rows with an unresolved category id, with ``reject_reason``."""
    return fact.where(_unresolved(fact)).withColumn("reject_reason", F.lit(REJECT_REASON))


def accepted_facts(fact: DataFrame) -> DataFrame:
    """Fact rows with all five category ids resolved (the complement of :func:`fact_rejects`)."""
    return fact.where(~_unresolved(fact))


def _violations() -> dict[str, Column]:
    """For each column constraint, whether a fact row violates it. A null passes a CHECK constraint."""
    found = {f"not_null:{c}": F.col(c).isNull() for c in FACT_COLUMNS if c not in NULLABLE_FACT_COLUMNS}
    found |= {f"length:{c}": F.length(F.col(c)) > limit for c, limit in TEXT_LIMITS.items()}
    rules = {
        "chk_gender": F.col("gender").isin(*preset.DOMAINS["gender"]),
        "chk_blood_type": F.col("blood_type").isin(*preset.DOMAINS["blood_type"]),
        "chk_age": F.col("age").between(0, 120),
        "chk_stay_positive": F.col("stay_duration_days") >= 1,
        "chk_billing_range": F.col("billing_range").isin(*preset.BILLING_BANDS),
        "chk_age_group": F.col("age_group").isin(*preset.AGE_BAND_ORDER),
        "chk_discharge_after_admission": F.col("discharge_date_id") >= F.col("admission_date_id"),
    }
    found |= {name: ~ok for name, ok in rules.items()}
    return {name: F.coalesce(bad, F.lit(False)) for name, bad in found.items()}


def row_constraint_violations(accepted: DataFrame) -> DataFrame:
    """One row per accepted fact row and violated column constraint."""
    names = F.concat_ws(" ", *[F.when(bad, F.lit(name)) for name, bad in _violations().items()])
    # Written before they are filtered: a filter on the names would compute every constraint a second time.
    checked = materialize(accepted.select("admission_id", names.alias("names")))
    return checked.where(F.col("names") != "").select("admission_id", F.explode(F.split("names", " ")).alias("constraint_name"))


def valid_facts(accepted: DataFrame) -> DataFrame:
    """Accepted fact rows that violate no column constraint (the rows the analytics read)."""
    return accepted.where(~reduce(or_, _violations().values()))


def _dupes(df: DataFrame, column: str, constraint: str) -> DataFrame:
    return (
        df.groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("count"))
        .where(F.col("count") > 1)
        .select(F.lit(constraint).alias("constraint_name"), "value", F.col("count").cast("long"))
    )


def _orphans(fact: DataFrame, keys: dict[str, DataFrame]) -> DataFrame:
    """Fact foreign-key values missing from their dimension, with how many fact rows hold each.

    One scan of the fact: its key columns are unpivoted and counted per (column, value) - a table
    of at most the distinct key values - which is then anti-joined with the dimensions' keys.
    """
    cols = list(keys)
    pairs = F.array(*[F.struct(F.lit(c).alias("fk_column"), F.col(c).cast("long").alias("value")) for c in cols])
    used = (
        fact.select(F.explode(pairs).alias("p"))
        .select("p.fk_column", "p.value")
        .where(F.col("value").isNotNull())
        .groupBy("fk_column", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    known = None
    for c, dim_keys in keys.items():
        part = dim_keys.select(F.lit(c).alias("fk_column"), F.col(dim_keys.columns[0]).cast("long").alias("value"))
        known = part if known is None else known.unionByName(part)
    return used.join(known.distinct(), ["fk_column", "value"], "left_anti").select(
        F.concat(F.lit("fk_"), F.col("fk_column")).alias("constraint_name"),
        F.col("value").cast("string").alias("value"),
        F.col("count").cast("long"),
    )


def key_constraint_violations(accepted: DataFrame, dim_date: DataFrame, merged_dims: DataFrame) -> DataFrame:
    """Primary-key, unique-name and foreign-key violations of the star schema before writing."""
    parts = [
        _dupes(accepted, "admission_id", "pk_fact_admissions"),
        _dupes(dim_date, "date_id", "pk_dim_date"),
        _dupes(dim_date, "full_date", "unique_dim_date"),
    ]
    for table, id_col, name_col, _ in preset.CATEGORY_DIMS:
        dim = dimension_table(merged_dims, table)
        parts += [_dupes(dim, id_col, f"pk_{table}"), _dupes(dim, name_col, f"unique_{table}")]
    date_keys = dim_date.select("date_id")
    fk = {"admission_date_id": date_keys, "discharge_date_id": date_keys}
    for table, id_col, _, _ in preset.CATEGORY_DIMS:
        fk[id_col] = dimension_table(merged_dims, table).select(id_col)
    parts.append(_orphans(accepted, fk))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
