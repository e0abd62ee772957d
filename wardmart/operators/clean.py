"""Cleaning rules for admission records.

Each rule is a projection ``DataFrame -> DataFrame`` that keeps every row; they run in this order
because later rules see the values earlier ones left: patient names, doctor names, hospital
names, billing rounding and flags, date order flag, and finally white-space cleaning of every text
column. :func:`clean_stages` keeps the value before each rule next to the value after it, so the
transformation log can count what every rule changed from the same single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardmart import preset
from wardmart.functions import normalize_whitespace, round_cents_half_even, strip_whitespace, title_case

_PREFIX_RE = rf"(?iU)^({preset.PREFIX_WORDS})\s+"
_NAME_SUFFIX_RE = rf"(?iU)\s+({preset.NAME_SUFFIX_WORDS})\z"
_DOCTOR_TITLE_RE = rf"(?iU)\s+({preset.DOCTOR_TITLE_WORDS})\z"

# Hospital clean-up, applied in order: trailing comma, leading "and", trailing "and",
# comma-space-comma runs, trailing comma again.
_HOSPITAL_STEPS = (
    (r"(?U),\s*\z", ""),
    (r"(?iU)^and\s+", ""),
    (r"(?iU)\s+and\z", ""),
    (r"(?U),\s*,", ","),
    (r"(?U),\s*\z", ""),
)
# Text without any of these is left alone by all steps.
_HOSPITAL_STRAYS = r"(?iU)^and\s|\sand\z|,\s*(?:,|\z)"

CLEAN_TEXT_COLUMNS = (
    "name",
    "gender",
    "blood_type",
    "medical_condition",
    "doctor",
    "hospital",
    "insurance_provider",
    "admission_type",
    "medication",
    "test_results",
    "name_prefix",
    "name_suffix",
    "doctor_title",
    "date_quality_flag",
)


def _affix(c: Column, pattern: str) -> Column:
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, 1))


def _without_prefix(c: Column) -> Column:
    return F.when(c.rlike(_PREFIX_RE), F.regexp_replace(c, _PREFIX_RE, "")).otherwise(c)


def _without_ending(c: Column, words: str, found: Column) -> Column:
    """Text without the ending found before its prefix went; nothing may be left, as of ``Dr III``."""
    return F.when(found.isNotNull(), F.regexp_replace(c, rf"(?iU)(^|\s+)({words})\z", "")).otherwise(c)


def _hospital_without_strays(c: Column) -> Column:
    """Remove stray commas and dangling 'and'; inner commas and 'and' stay."""
    out = c
    for pattern, repl in _HOSPITAL_STEPS:
        out = F.regexp_replace(out, pattern, repl)
    return F.when(c.rlike(_HOSPITAL_STRAYS), out).otherwise(c)


def _normalize_names(df: DataFrame, patient: str | None = None, doctor: str | None = None, hospital: str | None = None) -> DataFrame:
    """Normalise the named columns together, adding the affixes of patients and doctors.

    Each step is a projection of its own: it reads what the one before left several times, and
    within one expression Spark would compute that anew each time.
    """
    affixes, bare, endings = {}, {}, {}
    if patient:
        affixes |= {"name_prefix": _affix(F.col(patient), _PREFIX_RE), "name_suffix": _affix(F.col(patient), _NAME_SUFFIX_RE)}
        bare[patient] = _without_prefix(F.col(patient))
        endings[patient] = _without_ending(F.col(patient), preset.NAME_SUFFIX_WORDS, F.col("name_suffix"))
    if doctor:
        affixes["doctor_title"] = _affix(F.col(doctor), _DOCTOR_TITLE_RE)
        bare[doctor] = _without_prefix(F.col(doctor))
        endings[doctor] = _without_ending(F.col(doctor), preset.DOCTOR_TITLE_WORDS, F.col("doctor_title"))
    if hospital:
        endings[hospital] = _hospital_without_strays(F.col(hospital))
    stripped = df.withColumns(affixes | bare).withColumns({c: strip_whitespace(text) for c, text in endings.items()})
    return stripped.withColumns({c: title_case(F.col(c)) for c in endings})


def normalize_patient_names(df: DataFrame, column: str = "name") -> DataFrame:
    """Replace ``column`` by its normalised form and add ``name_prefix`` and ``name_suffix``, which keep their case."""
    return _normalize_names(df, patient=column)


def normalize_doctor_names(df: DataFrame, column: str = "doctor") -> DataFrame:
    """Replace ``column`` by its normalised form, without honorific prefix, and add ``doctor_title``."""
    return _normalize_names(df, doctor=column)


def clean_hospital_names(df: DataFrame, column: str = "hospital") -> DataFrame:
    """Replace ``column`` by its cleaned form."""
    return _normalize_names(df, hospital=column)


def billing_rounding_flags(df: DataFrame, column: str = "billing_amount", low_limit: float = preset.LOW_BILLING_LIMIT) -> DataFrame:
    """Round billing to cents (half to even) and add the negative and low flags (false for null)."""
    rounded = round_cents_half_even(F.col(column))
    return df.withColumn(column, rounded).withColumns(
        {
            "is_billing_negative": F.coalesce(F.col(column) < 0, F.lit(False)),
            "is_billing_low": F.coalesce(F.abs(F.col(column)) < F.lit(low_limit), F.lit(False)),
        }
    )


def date_order_flag(start: Column, end: Column) -> Column:
    """'discharge_before_admission' when both dates exist and the end is before the start."""
    return F.when(end < start, F.lit("discharge_before_admission")).otherwise(F.lit(None).cast("string"))


def flag_date_order(df: DataFrame, start: str = "date_of_admission", end: str = "discharge_date") -> DataFrame:
    """Add ``date_quality_flag``; no row is removed."""
    return df.withColumn("date_quality_flag", date_order_flag(F.col(start), F.col(end)))


def clean_whitespace(df: DataFrame, columns: Sequence[str] = CLEAN_TEXT_COLUMNS) -> DataFrame:
    """Strip and collapse white space in every listed text column, in one projection."""
    return df.withColumns({c: normalize_whitespace(F.col(c)) for c in columns if c in df.columns})


def clean_stages(records: DataFrame) -> DataFrame:
    """All cleaning rules in one pass, keeping the value before each rule.

    Input: keyed records (``admission_id`` plus the 15 typed data columns). Output: the cleaned
    columns plus ``raw_name``, ``raw_doctor``, ``raw_hospital``, ``raw_billing`` and
    ``pre_ws_<column>`` for each text column before white-space cleaning.
    """
    raw = records.select(
        "*",
        F.col("name").alias("raw_name"),
        F.col("doctor").alias("raw_doctor"),
        F.col("hospital").alias("raw_hospital"),
        F.col("billing_amount").alias("raw_billing"),
    )
    stage1 = _normalize_names(raw, "name", "doctor", "hospital")
    stage2 = flag_date_order(billing_rounding_flags(stage1))
    stage3 = stage2.withColumns({f"pre_ws_{c}": F.col(c) for c in CLEAN_TEXT_COLUMNS})
    return clean_whitespace(stage3)
