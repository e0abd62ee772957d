"""Copy the stored star schema into an external relational database over JDBC, idempotently.

Connection settings come from the environment, never from code:

* ``WARDMART_JDBC_URL`` (required), e.g. ``jdbc:postgresql://host:5432/warehouse``;
* ``WARDMART_JDBC_USER`` and ``WARDMART_JDBC_PASSWORD`` (optional);
* ``WARDMART_JDBC_DRIVER`` (optional driver class, when the URL alone does not select one).

Tables go out in load order - calendar, category dimensions, fact, audit - so every foreign key of
the target resolves when the fact arrives. Each table is written by at most ``max_connections``
parallel JDBC connections, ``batch_size`` rows per round trip. Rerunning is safe: the keys the
target already holds are read back (one column, a range-partitioned read) and only rows with absent
keys are appended, the same insert-if-absent rule as the warehouse folder. Stored rows are never
updated.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardmart.sources.warehouse import Warehouse

# Target table and its key column, in the order the tables are written.
EXPORT_TABLES = (
    ("dim_date", "date_id"),
    ("dim_medical_condition", "condition_id"),
    ("dim_admission_type", "admission_type_id"),
    ("dim_insurance", "insurance_id"),
    ("dim_medication", "medication_id"),
    ("dim_test_result", "test_result_id"),
    ("fact_admissions", "admission_id"),
    ("load_audit", "load_id"),
)


@dataclass(frozen=True)
class JdbcTarget:
    url: str
    properties: Mapping[str, str]

    @staticmethod
    def from_environment(env: Mapping[str, str] | None = None) -> JdbcTarget:
        env = os.environ if env is None else env
        url = env.get("WARDMART_JDBC_URL")
        if not url:
            raise RuntimeError("WARDMART_JDBC_URL is not set")
        props = {}
        for key, name in (("user", "WARDMART_JDBC_USER"), ("password", "WARDMART_JDBC_PASSWORD"), ("driver", "WARDMART_JDBC_DRIVER")):
            if env.get(name):
                props[key] = env[name]
        return JdbcTarget(url, props)


def stored_keys(spark: SparkSession, target: JdbcTarget, table: str, key: str, max_connections: int) -> DataFrame | None:
    """The key column of a target table, read in parallel ranges; None when the table is absent."""
    reader = spark.read.format("jdbc").option("url", target.url).options(**target.properties)
    try:
        bounds = reader.option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}").load().first()
    except AnalysisException:
        return None
    except Exception as exc:  # the driver reports a missing table as a SQL error
        if "not exist" in str(exc).lower() or "not found" in str(exc).lower():
            return None
        raise
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], f"{key} bigint")
    return (
        reader.option("dbtable", f"(SELECT {key} FROM {table}) keys")
        .option("partitionColumn", key)
        .option("lowerBound", int(bounds["lo"]))
        .option("upperBound", int(bounds["hi"]) + 1)
        .option("numPartitions", max_connections)
        .load()
    )


def export_table(
    spark: SparkSession, target: JdbcTarget, table: str, key: str, rows: DataFrame, batch_size: int = 2000, max_connections: int = 8
) -> int:
    """Append the rows of ``rows`` whose key the target table lacks; returns how many were written."""
    keys = stored_keys(spark, target, table, key, max_connections)
    new_rows = rows.dropDuplicates([key])
    if keys is not None:
        new_rows = new_rows.join(keys, key, "left_anti")
    obs = Observation(f"export_{table}")
    (
        new_rows.observe(obs, F.count(F.lit(1)).alias("n"))
        .coalesce(max_connections)
        .write.format("jdbc")
        .option("url", target.url)
        .options(**target.properties)
        .option("dbtable", table)
        .option("batchsize", batch_size)
        .option("isolationLevel", "READ_COMMITTED")
        .mode("append")
        .save()
    )
    return int(obs.get.get("n", 0) or 0)


def export_star_schema(
    wh: Warehouse,
    target: JdbcTarget | None = None,
    tables: Sequence[tuple[str, str]] = EXPORT_TABLES,
    batch_size: int = 2000,
    max_connections: int = 8,
) -> DataFrame:
    """Export every stored table in load order; one row per table with the rows offered and written."""
    target = target or JdbcTarget.from_environment()
    out = []
    for table, key in tables:
        rows = wh.read(table)
        offered = rows.count()
        written = export_table(wh.spark, target, table, key, rows, batch_size, max_connections)
        out.append((table, offered, written))
    return wh.spark.createDataFrame(out, "table_name string, rows_offered bigint, rows_written bigint")
