"""Calendar and category dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardmart import preset
from wardmart.functions import date_key

DIM_DATE_SCHEMA = T.StructType(
    [
        T.StructField("date_id", T.IntegerType()),
        T.StructField("full_date", T.DateType()),
        T.StructField("year", T.ShortType()),
        T.StructField("quarter", T.ShortType()),
        T.StructField("month", T.ShortType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("day", T.ShortType()),
        T.StructField("day_of_week", T.ShortType()),
        T.StructField("day_name", T.StringType()),
        T.StructField("is_weekend", T.BooleanType()),
    ]
)

MERGED_SCHEMA = "dimension string, id bigint, name string"


def calendar(lo_hi: DataFrame) -> DataFrame:
    """Calendar rows for the single (lo, hi) date pair of ``lo_hi``; no rows when either is null."""
    days = lo_hi.where(F.col("lo").isNotNull() & F.col("hi").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("d"))
    d = F.col("d")
    dow = F.weekday(d)
    return days.select(
        date_key(d).alias("date_id"),
        d.alias("full_date"),
        F.year(d).cast("smallint").alias("year"),
        F.quarter(d).cast("smallint").alias("quarter"),
        F.month(d).cast("smallint").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).cast("smallint").alias("day"),
        dow.cast("smallint").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        (dow >= 5).alias("is_weekend"),
    )


def build_dim_date(clean: DataFrame, columns: Sequence[str] = preset.DATE_COLUMNS) -> DataFrame:
    """One row per day from the earliest to the latest date over both date columns."""
    lo = F.least(*[F.min(c) for c in columns])
    hi = F.greatest(*[F.max(c) for c in columns])
    return calendar(clean.agg(lo.alias("lo"), hi.alias("hi")))


def stored_dimension_frame(stored: DataFrame, table: str, id_col: str, name_col: str) -> DataFrame:
    """A stored category dimension in the common (dimension, id, name) form."""
    return stored.select(F.lit(table).alias("dimension"), F.col(id_col).cast("long").alias("id"), F.col(name_col).alias("name"))


def _stored_long(stored: dict[str, DataFrame]) -> DataFrame:
    """All stored category dimensions in the common (dimension, id, name) form."""
    out = None
    for table, id_col, name_col, _ in preset.CATEGORY_DIMS:
        part = stored_dimension_frame(stored[table], table, id_col, name_col)
        out = part if out is None else out.unionByName(part)
    return out


def clean_category_values(clean: DataFrame) -> DataFrame:
    """Distinct non-null (dimension, name) pairs of the clean table's five category columns.

    One scan for all five columns. Records are first reduced to their different combinations of categories, already
    before the shuffle, so few of them are taken apart however many the table holds.
    """
    combinations = clean.select(*[c for _, _, _, c in preset.CATEGORY_DIMS]).distinct()
    pairs = F.array(*[F.struct(F.lit(t).alias("dimension"), F.col(c).alias("name")) for t, _, _, c in preset.CATEGORY_DIMS])
    return combinations.select(F.explode(pairs).alias("p")).select("p.dimension", "p.name").where(F.col("name").isNotNull()).distinct()


def merge_category_dims(clean: DataFrame, stored: dict[str, DataFrame]) -> DataFrame:
    """The stored category dimensions plus the new names of ``clean``, as (dimension, id, name)."""
    return merge_category_values(clean_category_values(clean), stored)


def merge_category_values(values: DataFrame, stored: dict[str, DataFrame]) -> DataFrame:
    """Stored rows of all five category dimensions plus the new (dimension, name) pairs of ``values``.

    A new name gets the dimension's stored maximum id (0 when empty) plus its rank among the
    dimension's added names in code-point order; stored rows keep their ids.
    """
    known = _stored_long(stored)
    max_ids = known.groupBy("dimension").agg(F.max("id").alias("_max"))
    added = values.join(known.select("dimension", "name"), ["dimension", "name"], "left_anti")
    w = Window.partitionBy("dimension").orderBy("name")
    numbered = added.join(max_ids, "dimension", "left").select(
        "dimension", (F.coalesce(F.col("_max"), F.lit(0)) + F.row_number().over(w)).cast("long").alias("id"), "name"
    )
    return known.unionByName(numbered)


def dimension_table(merged: DataFrame, table: str) -> DataFrame:
    """One dimension of the merged frame in its stored column names."""
    spec = {t: (i, n) for t, i, n, _ in preset.CATEGORY_DIMS}[table]
    return merged.where(F.col("dimension") == table).select(F.col("id").alias(spec[0]), F.col("name").alias(spec[1]))
