"""The cleaning job: raw extract to the checked clean table, with audit reports and a gate.

Plan: deduplicate (one aggregation on the record columns) -> key in file order (numbered
within stretches of each file, checkpointed) -> one fused projection for every rule and derived column -> exact
thresholds computed once and applied as literals -> checks -> reports -> gate -> publish.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from wardmart import preset
from wardmart.operators.audit import invalid_records, quality_before_after, transformation_log
from wardmart.operators.checks import QualityGateError, clean_table_checks, quality_gate
from wardmart.operators.clean import clean_stages
from wardmart.operators.dedup import assign_admission_ids, dedup_exact
from wardmart.operators.derive import (
    Thresholds,
    billing_range_bands,
    compute_thresholds,
    derive_admission_attributes,
    long_stay_flags,
)
from wardmart.session import materialize

CLEAN_COLUMNS = (
    "admission_id",
    *preset.DATA_COLUMNS,
    "name_prefix",
    "name_suffix",
    "doctor_title",
    "is_billing_negative",
    "is_billing_low",
    "stay_duration_days",
    "age_group",
    "is_pediatric",
    "billing_range",
    "admission_month",
    "admission_year",
    "admission_quarter",
    "abnormal_test_flag",
    "is_long_stay",
    "negative_outcome_flag",
    "date_quality_flag",
)


@dataclass
class CleanResult:
    """Every stage of one cleaning run; all DataFrames share the checkpointed keyed records."""

    typed: DataFrame
    records: DataFrame
    stages: DataFrame
    clean: DataFrame
    thresholds: Thresholds


def keyed_records(typed: DataFrame, id_start: int = 0) -> DataFrame:
    """Deduplicated records with ``admission_id`` = id_start + 1.. in file order (checkpointed)."""
    return assign_admission_ids(dedup_exact(typed), start=id_start)


def cleaned_records(records: DataFrame) -> DataFrame:
    """Keyed records after every rule that needs no threshold: all clean columns but the two labels."""
    return derive_admission_attributes(clean_stages(records))


def build_clean(typed: DataFrame, id_start: int = 0, thresholds: Thresholds | None = None) -> CleanResult:
    """Build the clean table of a typed extract.

    ``thresholds`` label billing bands and long stays; when omitted they are computed over this
    table, which is what a first load does. Pass stored thresholds to label a later batch alike.
    """
    records = keyed_records(typed, id_start)
    staged = cleaned_records(records)
    if thresholds is None:
        thresholds = compute_thresholds(staged)
    staged = long_stay_flags(billing_range_bands(staged, thresholds), thresholds)
    clean = staged.select(*CLEAN_COLUMNS)
    return CleanResult(typed, records, staged, clean, thresholds)


def clean_once(result: CleanResult) -> CleanResult:
    """The same result with its cleaning stages written out, for jobs that read the clean table more than once."""
    stages = materialize(result.stages)
    return replace(result, stages=stages, clean=stages.select(*CLEAN_COLUMNS))


def stored_clean(result: CleanResult) -> CleanResult:
    """Like :func:`clean_once`, without the values before each rule, which only the transformation log needs."""
    return replace(result, clean=materialize(result.clean))


def store_thresholds(spark: SparkSession, thresholds: Thresholds, out_dir: str) -> None:
    """Keep the label thresholds of a load below ``out_dir``, for the batches that follow it."""
    spark.createDataFrame([(thresholds.to_json(),)], "thresholds string").write.mode("overwrite").json(f"{out_dir.rstrip('/')}/thresholds")


def read_thresholds(spark: SparkSession, out_dir: str) -> Thresholds:
    """The thresholds that a load stored below ``out_dir``."""
    return Thresholds.from_json(spark.read.schema("thresholds string").json(f"{out_dir.rstrip('/')}/thresholds").first()[0])


def run_clean_job(
    typed: DataFrame, out_dir: str, min_rows: int = preset.MIN_CLEAN_ROWS, id_start: int = 0, fail_on_gate: bool = True
) -> tuple[CleanResult, bool]:
    """Run the cleaning job and write its outputs below ``out_dir`` as Parquet.

    Always written: ``clean_table_checks``, ``transformation_log``, ``quality_before_after``,
    ``invalid_records`` (only when some row is flagged) and ``thresholds``. The clean table
    (``admissions_clean``) is published only when every check passes; otherwise
    :class:`QualityGateError` is raised after the reports are written (or, with
    ``fail_on_gate=False``, the verdict is returned next to the result).
    """
    # The cleaning rules run once; checks, reports and the log of changes read what they left.
    result = clean_once(build_clean(typed, id_start=id_start))
    spark = typed.sparkSession
    out = out_dir.rstrip("/")
    clean = result.clean
    checks = clean_table_checks(clean, min_rows=min_rows)
    checks.write.mode("overwrite").parquet(f"{out}/clean_table_checks")
    transformation_log(typed, result.stages).write.mode("overwrite").parquet(f"{out}/transformation_log")
    quality_before_after(typed, clean).write.mode("overwrite").parquet(f"{out}/quality_before_after")
    invalid = invalid_records(clean)
    if invalid.limit(1).count() > 0:
        invalid.write.mode("overwrite").parquet(f"{out}/invalid_records")
    store_thresholds(spark, result.thresholds, out)
    gate = quality_gate(spark.read.parquet(f"{out}/clean_table_checks")).first()
    passed = gate["gate"] == "PASS"
    if not passed:
        if fail_on_gate:
            raise QualityGateError(f"clean gate failed: {', '.join(gate['failed_checks'])}")
        return result, False
    clean.write.mode("overwrite").parquet(f"{out}/admissions_clean")
    return result, True
