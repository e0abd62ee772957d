"""Exact quantiles against NumPy, with many, few and equal values."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardmart.operators.quantiles import exact_quantiles, quantiles_of_columns

PROBS = [0.0, 0.25, 0.5, 0.5001, 0.75, 1.0]


@pytest.mark.parametrize(
    "value",
    [
        "hash(id) / 1000",
        "if(id % 3 = 0, 7.5, hash(id) % 50 / 4)",
        "case when id % 10 > 0 then -0.0D when id % 20 > 0 then id / 3 end",
    ],
    ids=["spread", "one frequent value", "mostly zero, some null"],
)
@pytest.mark.parametrize("rows", [1, 7, 60_000])
def test_quantiles(spark, value, rows):
    df = spark.range(1, rows + 1).selectExpr(f"cast({value} as double) as x")
    known = df.toPandas()["x"].dropna().to_numpy()
    assert exact_quantiles(df, "x", PROBS) == pytest.approx({p: float(np.quantile(known, p)) for p in PROBS})


def test_no_value(spark):
    assert exact_quantiles(spark.createDataFrame([(None,)], "x double"), "x", [0.5]) == {0.5: None}


def test_columns_together_in_as_many_jobs_as_one(spark):
    df = spark.range(100_000).selectExpr("hash(id) / 7 as a", "hash(id, 1) % 1000 as b", "if(id % 2 = 0, 1e9 + id, id) as c", "cast(null as int) as d")
    known = df.toPandas()

    def jobs(columns):
        spark.sparkContext.setJobGroup("-".join(columns), "")
        found = quantiles_of_columns(df, {c: F.col(c) for c in columns}, PROBS)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return found, len(spark.sparkContext.statusTracker().getJobIdsForGroup("-".join(columns)))

    found, together = jobs(["a", "b", "c", "d"])
    assert together == jobs(["a"])[1]
    assert found.pop("d") == dict.fromkeys(PROBS)
    for column, values in found.items():
        assert values == pytest.approx({p: float(np.quantile(known[column], p)) for p in PROBS})


def test_narrows_until_few_values_are_left(spark, monkeypatch):
    monkeypatch.setattr("wardmart.operators.quantiles._FETCHED", 3)
    df = spark.range(60_000).selectExpr("cast(hash(id) % 20000 as double) as x")
    assert exact_quantiles(df, "x", PROBS) == pytest.approx({p: float(np.quantile(df.toPandas()["x"], p)) for p in PROBS})
