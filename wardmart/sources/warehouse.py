"""The warehouse: a folder of Parquet tables loaded idempotently.

Parquet tables accept neither CHECK constraints nor MERGE, so loading follows the pattern
validate -> anti-join against stored keys -> append. An append writes a folder outside the table and
then moves it in with one rename, so readers see all of a write or nothing, and a rerun after a stop
inserts exactly the keys that are still missing. (Object stores without an atomic rename copy the
files one by one; there, load while nobody reads.)
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class Warehouse:
    """Tables stored as ``<root>/<name>`` Parquet folders."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def published_in(self, database: str) -> None:
        """Remember that the tables are readable in a SQL database, so that later appends show up there at once."""
        if database not in self.databases():
            row = self.spark.createDataFrame([(database,)], "name string")
            self._publish(row, f"_databases/{database}")

    def databases(self) -> list[str]:
        """The SQL databases in which the tables are readable, a few names."""
        if not self.exists("_databases"):
            return []
        found = self.spark.read.schema("name string").option("recursiveFileLookup", True).parquet(self.path("_databases"))
        return sorted(r.name for r in found.collect())

    def _refresh(self, name: str) -> None:
        """Make this session's SQL tables and the views on them see rows that were added to a table."""
        for database in self.databases():
            if self.spark.catalog.tableExists(f"{database}.{name}"):
                self.spark.catalog.refreshTable(f"{database}.{name}")

    def _fs_path(self, name: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path(name))
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _publish(self, df: DataFrame, name: str) -> None:
        """Write ``df`` aside, then let it appear as the folder ``name`` in one step."""
        aside = f"_incoming/{uuid.uuid4().hex}"
        df.write.parquet(self.path(aside))
        fs, source = self._fs_path(aside)
        _, target = self._fs_path(name)
        fs.mkdirs(target.getParent())
        if fs.exists(target) or not fs.rename(source, target):
            raise RuntimeError(f"{target} could not be published; its rows are in {source}")

    def exists(self, name: str) -> bool:
        """True when the table folder exists."""
        fs, p = self._fs_path(name)
        return bool(fs.exists(p))

    def create_if_absent(self, name: str, schema: T.StructType) -> None:
        """Create an empty table with ``schema`` unless it is stored already."""
        if not self.exists(name):
            self._publish(self.spark.createDataFrame([], schema), name)

    def read(self, name: str) -> DataFrame:
        """All published rows of a table, those of later appends included."""
        return self.spark.read.option("recursiveFileLookup", True).parquet(self.path(name))

    def append(self, name: str, df: DataFrame) -> int:
        """Append rows and return how many were written (counted during the write)."""
        obs = Observation(f"append_{name}")
        self._publish(df.observe(obs, F.count(F.lit(1)).alias("n")), f"{name}/append-{uuid.uuid4().hex}")
        self._refresh(name)
        return int(obs.get.get("n", 0) or 0)

    def overwrite(self, name: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.path(name))

    def insert_if_absent(self, name: str, df: DataFrame, keys: Sequence[str]) -> int:
        """Append the rows of ``df`` whose ``keys`` are not stored yet; stored rows never change.

        A batch with repeated keys is first reduced to one row per key, so each is inserted
        once. Of the stored keys, only those between the batch's smallest and largest one are read:
        Parquet skips files and row groups outside that range, which for growing keys is nearly all of
        them. Returns the number of rows inserted.
        """
        # Dropping repeats sorts whole rows by key; looking for them first shuffles keys alone.
        repeated = not df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").isEmpty()
        batch = df.dropDuplicates(list(keys)) if repeated else df
        stored = self.stored_between(name, df, keys)
        new_rows = batch.join(stored, list(keys), "left_anti").select(*df.columns)
        return self.append(name, new_rows)

    def stored_between(self, name: str, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
        """The stored keys that lie within the range of the batch's keys, column by column."""
        stored = self.read(name).select(*keys)
        ends = batch.agg(*[end(k).alias(f"{side}_{i}") for i, k in enumerate(keys) for side, end in (("low", F.min), ("high", F.max))]).first()
        for i, key in enumerate(keys):
            kind = stored.schema[key].dataType
            if ends[f"low_{i}"] is not None:  # nulls are never equal, so they need no range
                stored = stored.where(F.col(key).between(F.lit(ends[f"low_{i}"]).cast(kind), F.lit(ends[f"high_{i}"]).cast(kind)))
        return stored

    def seed_from(self, folder: str, names: Sequence[str]) -> None:
        """Copy stored tables from a folder of Parquet tables into the warehouse, where absent."""
        for name in names:
            if not self.exists(name):
                src = f"{folder.rstrip('/')}/{name}.parquet"
                self._publish(self.spark.read.parquet(src), name)
