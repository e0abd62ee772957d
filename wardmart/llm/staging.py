"""Intermediate tables in the shared checkpoint folder, and reading input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardmart.session import work_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks that ran on it, and every later
    reader sees the same rows even where ``df`` depends on task order.
    """
    spark = df.sparkSession
    path = f"{work_folder(spark, label)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
