"""Keep the deduplicated record table current while extract files arrive.

The stream is aggregated by record: Spark's keyed state holds the first occurrence in file order of
every record seen, so a batch reads its own lines and their state, never the stored history. Only
records that are new, or whose first occurrence arrived just now, leave the aggregation; each
micro-batch (``foreachBatch``) appends them to the record table below its own ``batch_id`` folder,
which makes a re-run batch overwrite exactly what it wrote before. Reading the table keeps, per
record, the earliest stored occurrence, so the result does not depend on batch sizes or arrival ties.

Monthly volumes: a record admitted in month M is on time when received before the first instant
of the month after M plus the allowed lateness, else late. Each batch appends its late records to
a late-arrivals table and emits the months that closed (by the largest arrival time seen) once. The
record table is partitioned by admission month, and only the months that close are read for that.

State grows with the number of distinct records. RocksDB keeps it on the executors' disks and saves
changes only, so neither memory nor the work of a batch follows the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardmart import preset
from wardmart.operators.dedup import RECORD_COLUMNS, dedup_exact
from wardmart.operators.monitoring import month_close
from wardmart.session import settings
from wardmart.sources.extract import RAW_SCHEMA, type_admissions
from wardmart.sources.warehouse import Warehouse

_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the rows of the state would look up every key once more before it is written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _state_partitions(spark: SparkSession) -> dict[str, str]:
    """Two partitions of the state per core at most: each is opened and saved in every batch, even without new rows."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return {"spark.sql.shuffle.partitions": str(min(configured, max(2, 2 * spark.sparkContext.defaultParallelism)))}


def first_occurrences(lines: DataFrame) -> DataFrame:
    """Records of a stream of extract lines whose first occurrence in file order arrived in the current batch.

    A repeat of a known record gives no row; a line that precedes the known first occurrence does. Run it
    in update mode.
    """
    typed = type_admissions(lines).select(*RECORD_COLUMNS, F.current_timestamp().alias("batch_time"))
    place = F.struct("source_file", "line_no", "received_at", "batch_time")
    firsts = typed.groupBy(*preset.DATA_COLUMNS).agg(F.min(place).alias("first"))
    return firsts.where(F.col("first.batch_time") == F.current_timestamp()).select(
        "first.source_file", "first.line_no", *preset.DATA_COLUMNS, "first.received_at"
    )


def _stored(spark: SparkSession, records_path: str, batch_id: int | None = None) -> DataFrame:
    """Appended rows with the folders they are in: ``batch_id`` and ``month`` (yyyyMM, null without a date).

    With ``batch_id``, those of one batch; the folders of other batches are not even listed.
    """
    typed = type_admissions(spark.createDataFrame([], RAW_SCHEMA)).select(*RECORD_COLUMNS)
    folders = [T.StructField("batch_id", T.LongType()), T.StructField("month", T.IntegerType())]
    reader = spark.read.schema(T.StructType(typed.schema.fields + folders)).option("basePath", records_path)
    return reader.parquet(records_path if batch_id is None else f"{records_path}/batch_id={batch_id}")


def stored_records(spark: SparkSession, records_path: str) -> DataFrame:
    """The current record table: one row per record, its earliest stored occurrence."""
    return dedup_exact(_stored(spark, records_path)).select(*RECORD_COLUMNS)


def _process_batch(spark: SparkSession, wh: Warehouse, lateness_days: int):
    def handle(batch: DataFrame, batch_id: int) -> None:
        admitted = F.col("date_of_admission")
        month = (F.year(admitted) * 100 + F.month(admitted)).cast("int")
        # Idempotent sink: a replayed batch overwrites exactly its own folders.
        folder = f"batch_id={batch_id}"
        # Rebalanced, a month is one file, or several where it is large.
        by_month = batch.withColumn("month", month).hint("rebalance", "month")
        by_month.write.mode("overwrite").partitionBy("month").parquet(f"{wh.path('records')}/{folder}")
        written = _stored(spark, wh.path("records"), batch_id)
        written.agg(F.max("received_at").alias("latest")).write.mode("overwrite").parquet(f"{wh.path('arrivals')}/{folder}")
        late = written.where(F.col("received_at") >= month_close(admitted, lateness_days)).select(
            "source_file", "line_no", F.date_format(admitted, "yyyy-MM").alias("year_month"), "received_at"
        )
        late.write.mode("overwrite").parquet(f"{wh.path('late_arrivals')}/{folder}")
        _emit_closed_months(spark, wh, batch_id, lateness_days)

    return handle


def _emit_closed_months(spark: SparkSession, wh: Warehouse, batch_id: int, lateness_days: int) -> None:
    """Write the on-time count of every month whose close is at or before the latest arrival seen."""
    horizon = spark.read.schema("latest timestamp_ntz").parquet(wh.path("arrivals")).agg(F.max("latest")).first()[0]
    if horizon is None:
        return
    emitted = []
    if wh.exists("closed_months"):
        closed = spark.read.schema("year_month string, on_time_count long, batch_id long").parquet(wh.path("closed_months"))
        emitted = [int(r.year_month.replace("-", "")) for r in closed.where(F.col("batch_id") != batch_id).collect()]
    # Both conditions are on the folder name, so the files of other months are not opened.
    first_day = F.make_date(F.floor(F.col("month") / 100).cast("int"), F.col("month") % 100, F.lit(1))
    closing = (month_close(first_day, lateness_days) <= F.lit(horizon).cast("timestamp_ntz")) & ~F.col("month").isin(emitted)
    first = F.min(F.struct("source_file", "line_no", "received_at")).alias("first")
    records = _stored(spark, wh.path("records")).where(closing).groupBy(*preset.DATA_COLUMNS).agg(first)
    counts = monthly_counts(records.select("date_of_admission", "first.received_at"), lateness_days)
    counts.select("year_month", "on_time_count").write.mode("overwrite").parquet(f"{wh.path('closed_months')}/batch_id={batch_id}")


def monthly_counts(records: DataFrame, lateness_days: int = preset.DEFAULT_LATENESS_DAYS) -> DataFrame:
    """On-time and late record counts per admission month (with the month's close instant)."""
    dated = records.where(F.col("date_of_admission").isNotNull()).withColumn("_close", month_close(F.col("date_of_admission"), lateness_days))
    return dated.groupBy(F.date_format("date_of_admission", "yyyy-MM").alias("year_month"), "_close").agg(
        F.count_if(F.col("received_at") < F.col("_close")).cast("long").alias("on_time_count"),
        F.count_if(F.col("received_at") >= F.col("_close")).cast("long").alias("late_count"),
    )


def start_ingest(
    spark: SparkSession,
    landing: str,
    state_root: str,
    checkpoint: str,
    lateness_days: int = preset.DEFAULT_LATENESS_DAYS,
    max_batch_bytes: int = 256 * 1024**2,
    available_now: bool = True,
):
    """Start the ingest stream over a landing folder of extract files; returns the StreamingQuery.

    A batch takes files up to ``max_batch_bytes``: the number of batches, each with its fixed cost, follows the
    data that arrives and not the number of files it comes in.
    """
    wh = Warehouse(spark, state_root)
    stream = spark.readStream.schema(RAW_SCHEMA).option("maxBytesPerTrigger", max_batch_bytes).parquet(landing)
    writer = first_occurrences(stream).writeStream.outputMode("update").foreachBatch(_process_batch(spark, wh, lateness_days))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with settings(spark, _STATE_STORE | _state_partitions(spark)):
        return writer.start()


def run_record_ingest(spark: SparkSession, landing: str, state_root: str, checkpoint: str, lateness_days: int = preset.DEFAULT_LATENESS_DAYS) -> DataFrame:
    """Ingest everything that has landed, then return the current record table."""
    query = start_ingest(spark, landing, state_root, checkpoint, lateness_days)
    query.awaitTermination()
    return stored_records(spark, f"{state_root.rstrip('/')}/records")


def run_monthly_volume(spark: SparkSession, state_root: str, lateness_days: int = preset.DEFAULT_LATENESS_DAYS) -> DataFrame:
    """Final monthly on-time and late counts of the ingested records."""
    records = stored_records(spark, f"{state_root.rstrip('/')}/records")
    return monthly_counts(records, lateness_days).select("year_month", "on_time_count", "late_count")
