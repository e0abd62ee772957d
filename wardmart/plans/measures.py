"""Fact measures straight from raw records, for questions that need no keys.

A stored fact row has a gap-free key, dimension ids and labels that depend on quantiles of the whole
table. Most questions read none of them: they group by names and dates and sum amounts. These
frames therefore hold a star schema's valid rows with names and calendar fields in place of ids.
Their plan is one aggregation that drops repeated records, and one projection. Every non-null
category name gets an id when the dimensions are merged, so joining them would neither add nor drop
a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardmart import preset
from wardmart.operators.clean import billing_rounding_flags
from wardmart.operators.derive import billing_range_bands, compute_thresholds, long_stay_flags
from wardmart.operators.fact import accepted_facts, fact_rows, valid_facts
from wardmart.plans.clean_job import cleaned_records
from wardmart.session import materialize

#: Columns of a stored fact row that these frames cannot fill.
KEYS = ("admission_id", "condition_id", "admission_type_id", "insurance_id", "medication_id", "test_result_id")


def _distinct_records(typed: DataFrame) -> DataFrame:
    """The distinct records, cleaned, without file positions and keys."""
    return cleaned_records(typed.select(*preset.DATA_COLUMNS).distinct())


def _valid(cleaned: DataFrame) -> DataFrame:
    """The valid rows of labelled clean records, with names and calendar fields."""
    ids = {id_col: F.when(F.col(column).isNotNull(), F.lit(1)) for _, id_col, _, column in preset.CATEGORY_DIMS}
    names = {name_col: F.col(column) for _, _, name_col, column in preset.CATEGORY_DIMS}
    day = F.col("date_of_admission")
    calendar = {name: part(day).cast("smallint") for name, part in (("year", F.year), ("quarter", F.quarter), ("month", F.month))}
    named = cleaned.withColumns({"admission_id": F.lit(0)} | ids | names | calendar | {"month_name": F.date_format(day, "MMMM")})
    return valid_facts(accepted_facts(fact_rows(named, *names, *calendar, "month_name"))).drop(*KEYS)


def measures(typed: DataFrame) -> DataFrame:
    """Valid rows without keys and without the labels ``billing_range`` and ``is_long_stay``.

    A valid row has a billing band. It is missing where the amount is, and everywhere if no amount of the table is 0 or more.
    """
    no_bands = billing_rounding_flags(typed.select("billing_amount")).where("billing_amount >= 0").isEmpty()
    band = F.when(F.col("billing_amount").isNotNull() & F.lit(not no_bands), F.lit(preset.BILLING_BANDS[0]))
    labelled = _distinct_records(typed).withColumns({"billing_range": band, "is_long_stay": F.lit(False)})
    return _valid(labelled).drop("billing_range", "is_long_stay")


def labelled_measures(typed: DataFrame) -> DataFrame:
    """Valid rows without keys, with the labels that compare each row with quantiles of all records."""
    cleaned = materialize(_distinct_records(typed).drop("raw_name", "raw_doctor", "raw_hospital"))
    found = compute_thresholds(cleaned)
    return _valid(long_stay_flags(billing_range_bands(cleaned, found), found))
