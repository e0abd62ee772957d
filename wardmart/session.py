"""Session helpers: intermediate tables and size-checked broadcasts."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    The job's intermediate tables live there, so they survive the loss of
    an executor. Raises when the setting is missing: a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the checkpoint folder for one run's intermediate tables."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/wardmart-{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Session settings for a job or stream that is started inside; afterwards the session has its own again."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


# The JVM never compiles a method of more than 8,000 bytes. Spark splits up what would become longer.
_COMPILED_METHODS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def compiled_methods(spark: SparkSession):
    """For jobs with many expressions that are started inside: Spark's code for them stays short enough for the JVM to compile."""
    return settings(spark, _COMPILED_METHODS)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df``: write it as Parquet below the shared checkpoint folder and read it back.

    Unlike a checkpoint of rows, later steps read only the columns they need.
    """
    path = f"{work_folder(df.sparkSession, 'rows')}/table"
    with compiled_methods(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    Dimensions grow with the number of distinct category values in the data, so their size is
    measured rather than assumed; above the bound the join is left to the planner (sort-merge or a
    runtime broadcast chosen by adaptive execution).
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def fits_broadcast(df: DataFrame, max_rows: int = 1_000_000) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most ``max_rows + 1`` of them).

    Check a frame once and reuse the answer for every slice of it that is joined.
    """
    return df.limit(max_rows + 1).count() <= max_rows
