"""Derived columns of the clean table and the table-level thresholds they depend on.

Row-level attributes are one projection. Billing bands and the long-stay flag compare each row
with quantiles of the whole table; those four numbers are computed once (exact, distributed) and
kept in a :class:`Thresholds` value, so a later batch can be labelled with the same cut points.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardmart import preset
from wardmart.operators.quantiles import exact_quantiles, quantiles_of_columns


def age_group(age: Column) -> Column:
    """Right-closed age bands; null for age <= 0, > 100 or null."""
    expr = None
    for lo, hi, label in preset.AGE_BANDS:
        cond = (age > lo) & (age <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def derive_admission_attributes(df: DataFrame) -> DataFrame:
    """Stay length, age band, pediatric flag, admission month / year / quarter and outcome flags."""
    adm = F.col("date_of_admission")
    abnormal = F.coalesce(F.col("test_results") == F.lit(preset.ABNORMAL_RESULT), F.lit(False))
    return df.withColumns(
        {
            "stay_duration_days": F.datediff(F.col("discharge_date"), adm).cast("int"),
            "age_group": age_group(F.col("age")),
            "is_pediatric": F.coalesce(F.col("age") < 18, F.lit(False)),
            "admission_month": F.date_format(adm, "yyyy-MM"),
            "admission_year": F.year(adm).cast("int"),
            "admission_quarter": F.quarter(adm).cast("int"),
            "abnormal_test_flag": abnormal,
        }
    ).withColumn("negative_outcome_flag", F.col("abnormal_test_flag") & F.col("is_billing_negative"))


@dataclass(frozen=True)
class Thresholds:
    """Billing quartiles of non-negative amounts and the 75th-percentile stay of one table."""

    q1: float | None
    q2: float | None
    q3: float | None
    p75: float | None

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @staticmethod
    def from_json(text: str) -> Thresholds:
        return Thresholds(**json.loads(text))


def billing_quartiles(df: DataFrame, column: str = "billing_amount") -> dict[float, float | None]:
    """Exact quartiles of the non-null amounts >= 0 (-0.0 included)."""
    return exact_quantiles(df.where(F.col(column) >= 0).select(column), column, [0.25, 0.5, 0.75])


def stay_p75(df: DataFrame, column: str = "stay_duration_days") -> float | None:
    """Exact 75th percentile of all non-null stays."""
    return exact_quantiles(df.select(column), column, [0.75])[0.75]


def compute_thresholds(df: DataFrame) -> Thresholds:
    """Thresholds of a table holding rounded ``billing_amount`` and ``stay_duration_days``."""
    amount = F.col("billing_amount")
    q = quantiles_of_columns(df, {"amount": F.when(amount >= 0, amount), "stay": F.col("stay_duration_days")}, [0.25, 0.5, 0.75])
    return Thresholds(q["amount"][0.25], q["amount"][0.5], q["amount"][0.75], q["stay"][0.75])


def billing_band(amount: Column, t: Thresholds) -> Column:
    """First matching band: <= q1 Low, <= q2 Medium, <= q3 High, else Very High; null stays null."""
    if t.q1 is None:
        return F.lit(None).cast("string")
    return (
        F.when(amount.isNull(), F.lit(None).cast("string"))
        .when(amount <= F.lit(t.q1), F.lit("Low"))
        .when(amount <= F.lit(t.q2), F.lit("Medium"))
        .when(amount <= F.lit(t.q3), F.lit("High"))
        .otherwise(F.lit("Very High"))
    )


def long_stay(stay: Column, t: Thresholds) -> Column:
    """Stay strictly above p75; false for a null stay or when no stay exists."""
    if t.p75 is None:
        return F.lit(False)
    return F.coalesce(stay > F.lit(t.p75), F.lit(False))


def billing_range_bands(df: DataFrame, t: Thresholds, column: str = "billing_amount") -> DataFrame:
    """Add ``billing_range`` using the given thresholds."""
    return df.withColumn("billing_range", billing_band(F.col(column), t))


def long_stay_flags(df: DataFrame, t: Thresholds, column: str = "stay_duration_days") -> DataFrame:
    """Add ``is_long_stay`` using the given thresholds."""
    return df.withColumn("is_long_stay", long_stay(F.col(column), t))


def threshold_drift(df: DataFrame, stored: Thresholds, own: Thresholds) -> DataFrame:
    """Each stored threshold beside the same quantile of ``df``, with the share of values it now covers."""
    amounts, days = F.col("billing_amount"), F.col("stay_duration_days")
    values = {"q1": F.when(amounts >= 0, amounts), "q2": F.when(amounts >= 0, amounts), "q3": F.when(amounts >= 0, amounts), "p75": days}
    below = [F.count_if(v <= F.lit(getattr(stored, k)).cast("double")).alias(f"{k}_below") for k, v in values.items()]
    counts = df.agg(*[F.count(v).alias(k) for k, v in values.items()], *below).first()
    rows = [
        (k, getattr(stored, k), getattr(own, k), counts[k], None if getattr(stored, k) is None else counts[f"{k}_below"]) for k in values
    ]
    return df.sparkSession.createDataFrame(rows, "threshold string, stored_value double, batch_value double, value_count long, at_or_below long")
