"""Approximate summaries for very large inputs, each with a stated error bound.

* distinct counts: HyperLogLog++ (``approx_count_distinct``) with 1% relative standard deviation;
* quantiles: Greenwald-Khanna summaries (``percentile_approx``) with rank error 1/accuracy;
* heavy hitters: an exact partial aggregation filtered by share, so counts carry no error.
All run as one aggregation with map-side partial results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardmart import preset


def approx_column_cardinality(typed: DataFrame, columns: Sequence[str] = preset.DATA_COLUMNS, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null values per column (HyperLogLog++, relative std ``rsd``).

    The columns are unpivoted into (column, 64-bit hash) pairs and aggregated by column, so each
    column gets its own sketch; a single wide aggregation would hold every column's registers in
    one row, too wide for generated code. Doubles are hashed as ``x + 0.0`` so -0.0 counts as 0.0.
    """
    pairs = []
    for c in columns:
        v = F.col(c)
        if isinstance(typed.schema[c].dataType, (T.DoubleType, T.FloatType)):
            v = v.cast("double") + F.lit(0.0)
        pairs.append(F.struct(F.lit(c).alias("column_name"), F.when(F.col(c).isNotNull(), F.xxhash64(v)).alias("h")))
    long = typed.select(F.explode(F.array(*pairs)).alias("p")).select("p.column_name", "p.h")
    sketches = long.groupBy("column_name").agg(F.approx_count_distinct("h", rsd).alias("n"))
    names = typed.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, pos int")
    return (
        names.join(sketches, "column_name", "left")
        .orderBy("pos")
        .select("column_name", F.coalesce(F.col("n"), F.lit(0)).cast("double").alias("approx_unique_values"))
    )


def approx_billing_quantiles(clean: DataFrame, column: str = "billing_amount", probs: Sequence[float] = (0.25, 0.5, 0.75), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of the non-negative amounts; rank error at most n / ``accuracy``."""
    vals = clean.where(F.col(column) >= 0)
    q = vals.agg(F.percentile_approx(F.col(column), list(probs), accuracy).alias("q"))
    return q.select(F.posexplode(F.coalesce(F.col("q"), F.array(*[F.lit(None).cast("double") for _ in probs]))).alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1).alias("p"), F.col("value").cast("double")
    )


def approx_top_hospitals(clean: DataFrame, column: str = "hospital", min_share: float = 0.01) -> DataFrame:
    """Hospitals holding at least ``min_share`` of all rows, with their row counts.

    One scan: per-task partial counts are merged by hospital and filtered by share of the total.
    """
    n = clean.count()
    counts = clean.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("approx_count"))
    return counts.where(F.col("approx_count") >= F.lit(min_share * n)).select(
        F.col(column).alias("hospital"), F.col("approx_count").cast("double")
    )
