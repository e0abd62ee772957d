"""Multi-phase runs: all phases in sequence, and later extract batches loaded after a first load."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardmart.operators.checks import QualityGateError
from wardmart.operators.derive import Thresholds
from wardmart.plans.clean_job import CleanResult, build_clean, run_clean_job
from wardmart.plans.load_job import load_star_schema
from wardmart.plans.profile_job import run_profile_job
from wardmart.sources.warehouse import Warehouse

PHASES_SCHEMA = "phase string, status string, failed_checks bigint"


def run_all_phases(typed: DataFrame, wh: Warehouse, out_dir: str, source: str, run_time: _dt.datetime | None = None) -> DataFrame:
    """Profile, clean and load in sequence, stopping at the first failed gate.

    Returns one row per phase: status PASS / FAIL / SKIPPED and the number of failed checks.
    A phase after a failure does not run and writes nothing.
    """
    spark = typed.sparkSession
    out = out_dir.rstrip("/")
    run_profile_job(typed, f"{out}/profile", source, run_time)
    rows = [("profile", "PASS", 0)]
    result, passed = run_clean_job(typed, f"{out}/clean", fail_on_gate=False)
    failed = spark.read.parquet(f"{out}/clean/clean_table_checks").where(F.col("status") != "PASS").count()
    rows.append(("clean", "PASS" if passed else "FAIL", failed))
    if not passed:
        rows.append(("load", "SKIPPED", None))
        return spark.createDataFrame(rows, PHASES_SCHEMA)
    load = load_star_schema(spark.read.parquet(f"{out}/clean/admissions_clean"), wh, f"{out}/clean/admissions_clean", run_time, fail_on_gate=False, records=result.records)
    lfailed = load.checks.where(F.col("status") != "PASS").count()
    ok = lfailed == 0 and not load.fact_abandoned
    rows.append(("load", "PASS" if ok else "FAIL", lfailed))
    return spark.createDataFrame(rows, PHASES_SCHEMA)


@dataclass
class BatchRun:
    stored: CleanResult
    batch: CleanResult
    stored_max_id: int


def split_by_arrival(typed: DataFrame, cutoff: _dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Rows received before ``cutoff`` and rows received at or after it."""
    ts = F.lit(cutoff).cast("timestamp_ntz")
    return typed.where(F.col("received_at") < ts), typed.where(F.col("received_at") >= ts)


def stored_max_key(wh: Warehouse) -> int:
    """Largest admission_id assigned by earlier loads (0 when none)."""
    if not wh.exists("admission_keys"):
        return 0
    return int(wh.read("admission_keys").agg(F.coalesce(F.max("admission_id"), F.lit(0)).alias("m")).first()["m"])


def load_new_batch(
    batch_typed: DataFrame, wh: Warehouse, source_path: str, thresholds: Thresholds | None = None, run_time: _dt.datetime | None = None
) -> CleanResult:
    """Clean a later batch on its own, key it after the stored maximum and load it.

    Deduplication and (unless ``thresholds`` are given) quantiles use the batch only; category
    values not stored yet get ids after the stored maximum; fact rows are inserted only where the
    key is absent; audit entries are appended.
    """
    start = stored_max_key(wh)
    result = build_clean(batch_typed, id_start=start, thresholds=thresholds)
    load_star_schema(result.clean, wh, source_path, run_time, fail_on_gate=False, records=result.records)
    return result


def initial_and_batch(
    spark: SparkSession, typed: DataFrame, wh: Warehouse, cutoff: _dt.datetime, source_path: str
) -> BatchRun:
    """Load the rows received before ``cutoff``, then the later rows as a separate batch."""
    before, after = split_by_arrival(typed, cutoff)
    first = build_clean(before)
    load_star_schema(first.clean, wh, source_path, fail_on_gate=False, records=first.records)
    n = stored_max_key(wh)
    batch = load_new_batch(after, wh, source_path)
    return BatchRun(first, batch, n)


__all__ = ["BatchRun", "QualityGateError", "initial_and_batch", "load_new_batch", "run_all_phases", "split_by_arrival", "stored_max_key"]
