"""CSV export reads back to the same rows; the streaming ingest ends with the batch dedup result."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.conftest import normalized_rows
from wardmart.operators.dedup import dedup_exact
from wardmart.plans.clean_job import build_clean
from wardmart.sources import csv_export
from wardmart.sources.extract import RAW_SCHEMA, load_typed_admissions
from wardmart.streaming import ingest


def test_clean_csv_round_trip(spark, odd_dir, tmp_path):
    clean = build_clean(load_typed_admissions(spark, odd_dir)).clean
    path = str(tmp_path / "clean_csv")
    csv_export.write_csv(csv_export.csv_ready(clean), path)
    back = csv_export.read_clean_csv(spark, path)
    assert back.columns == clean.columns
    assert normalized_rows(back.collect()) == normalized_rows(clean.collect())


def test_stream_ingest_equals_batch_dedup(spark, odd_dir, tmp_path):
    raw = spark.read.parquet(os.path.join(odd_dir, "admissions.parquet"))
    landing = str(tmp_path / "landing")
    raw.repartition("source_file").write.partitionBy("source_file").parquet(landing)
    records = ingest.run_record_ingest(spark, landing, str(tmp_path / "state"), str(tmp_path / "ckpt"))
    batch = dedup_exact(load_typed_admissions(spark, odd_dir))
    cols = ["source_file", "line_no"]
    assert records.count() == batch.count()
    assert sorted(tuple(r) for r in records.select(*cols).collect()) == sorted(tuple(r) for r in batch.select(*cols).collect())
    volume = ingest.run_monthly_volume(spark, str(tmp_path / "state"))
    total = volume.agg(F.sum(F.col("on_time_count") + F.col("late_count"))).first()[0]
    assert total == batch.where(F.col("date_of_admission").isNotNull()).count()


def test_stream_resumes_and_repeats_add_nothing(spark, odd_dir, tmp_path, monkeypatch):
    """The last files in order arrive first; a batch fails after its write; later all files land once more."""
    raw = spark.read.parquet(os.path.join(odd_dir, "admissions.parquet"))
    files = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    late, early = files[len(files) // 2 :], files[: len(files) // 2]
    landing, state, checkpoint = (str(tmp_path / name) for name in ("landing", "state", "checkpoint"))

    def ingest_rows(rows):
        rows.coalesce(1).write.mode("append").parquet(landing)
        return ingest.run_record_ingest(spark, landing, state, checkpoint)

    ingest_rows(raw.where(F.col("source_file").isin(late)))
    with monkeypatch.context() as broken, pytest.raises(StreamingQueryException):
        broken.setattr(ingest, "_emit_closed_months", lambda *args: 1 / 0)
        ingest_rows(raw.where(F.col("source_file").isin(early)))
    resumed = ingest.run_record_ingest(spark, landing, state, checkpoint)
    expected = normalized_rows(dedup_exact(load_typed_admissions(spark, odd_dir)).collect())
    assert normalized_rows(resumed.collect()) == expected

    appended = spark.read.parquet(f"{state}/records").count()
    again = ingest_rows(raw)
    assert spark.read.parquet(f"{state}/records").count() == appended
    assert normalized_rows(again.collect()) == expected

    closed = spark.read.parquet(f"{state}/closed_months")
    assert closed.count() == closed.select("year_month").distinct().count() > 0


def test_batches_follow_the_bytes_that_arrive_not_the_files(spark, tmp_path):
    """Twelve small files of made-up lines, each repeating a line of the file before, are one batch; a bound of a byte makes one batch a file."""
    lines = [(f"f{n:02d}.csv", line, f"patient {n + line}", "2024-01-05") for n in range(12) for line in (0, 1)]
    rows = spark.createDataFrame(lines, "source_file string, line_no long, name string, date_of_admission string")
    full = rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields])
    landing = str(tmp_path / "landing")
    full.repartition("source_file").write.partitionBy("source_file").parquet(landing)
    files = full.select("source_file").distinct().count()

    def ingest_in(folder, **bound):
        query = ingest.start_ingest(spark, landing, str(tmp_path / folder), str(tmp_path / f"{folder}-checkpoint"), **bound)
        query.awaitTermination()
        stored = ingest.stored_records(spark, str(tmp_path / folder / "records"))
        return sum(p.numInputRows > 0 for p in query.recentProgress), normalized_rows(stored.select("source_file", "line_no", "name").collect())

    batches, records = ingest_in("whole")
    assert batches == 1
    assert len(records) == 13
    assert ingest_in("single", max_batch_bytes=1) == (files, records)
