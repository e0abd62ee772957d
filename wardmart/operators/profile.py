"""Profiles of the typed raw extract: shape, nulls, duplicates, cardinality, numbers, dates, text.

Every profile reads the typed extract (repeated rows included) and returns a small DataFrame.
Per-column metrics over many columns are computed by one aggregation over the table (or over an
unpivoted long form for grouped metrics), never by one scan per column. Percentages are exact
ratios rounded half to even.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardmart import preset
from wardmart.functions import (
    has_edge_whitespace,
    has_multiple_whitespace,
    not_title_case,
    pct_half_even,
    round_half_even_double,
    shortest_decimal_text,
    strip_whitespace,
)
from wardmart.operators.checks import exact_duplicate_count
from wardmart.operators.quantiles import exact_quantiles, quantiles_of_columns
from wardmart.operators.ranking import file_index, with_file_position


def data_type_name(df: DataFrame, column: str) -> str:
    """'string', 'int', 'double' or 'date' for a typed extract column."""
    return df.schema[column].dataType.simpleString()


def value_text(df: DataFrame, column: str) -> Column:
    """A column's value as text: dates yyyy-MM-dd, integers plain, doubles shortest decimal form."""
    dt = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dt, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return shortest_decimal_text(c.cast("double") + F.lit(0.0))
    return c.cast("string")


def _group_key_text(df: DataFrame, column: str) -> Column:
    """Cheap text that is equal exactly when two values are equal (for grouping)."""
    dt = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return (c.cast("double") + F.lit(0.0)).cast("string")  # -0.0 groups with 0.0
    return c.cast("string")


def profile_structure(typed: DataFrame, columns: Sequence[str] = preset.DATA_COLUMNS) -> DataFrame:
    """One row per data column: name, position, type, rows and column count."""
    n = typed.count()
    rows = [(c, i + 1, data_type_name(typed, c), n, len(columns)) for i, c in enumerate(columns)]
    schema = "column_name string, position int, data_type string, row_count bigint, column_count int"
    return typed.sparkSession.createDataFrame(rows, schema)


def null_counts(typed: DataFrame, columns: Sequence[str] = preset.DATA_COLUMNS) -> DataFrame:
    """One row: ``rows`` and one null count per column."""
    return typed.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])


def profile_nulls(typed: DataFrame, columns: Sequence[str] = preset.DATA_COLUMNS) -> DataFrame:
    """Null count and share of all rows per data column, most nulls first."""
    wide = null_counts(typed, columns)
    long = wide.unpivot(["_rows"], list(columns), "column_name", "null_count")
    pos = F.create_map(*[x for i, c in enumerate(columns) for x in (F.lit(c), F.lit(i))])
    return long.select(
        "column_name",
        F.col("null_count").cast("long").alias("null_count"),
        pct_half_even(F.col("null_count"), F.col("_rows")).alias("null_pct"),
    ).orderBy(F.desc("null_count"), pos[F.col("column_name")])


def profile_duplicates(typed: DataFrame, columns: Sequence[str] = preset.DATA_COLUMNS, near_keys: Sequence[str] = preset.NEAR_DUPLICATE_KEYS) -> DataFrame:
    """Exact duplicates (nulls equal) and near-duplicates on the near-duplicate keys."""
    n = typed.count()
    exact = exact_duplicate_count(typed, columns).first()["duplicates"]
    keyed = typed.where(F.greatest(*[F.col(k).isNull() for k in near_keys]) == F.lit(False))
    near = (
        keyed.groupBy(*near_keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("near"))
        .first()["near"]
    )
    spark = typed.sparkSession
    base = spark.createDataFrame([(int(exact), int(n), int(near))], "e bigint, n bigint, near bigint")
    return base.select(
        F.col("e").alias("exact_duplicates"),
        pct_half_even(F.col("e"), F.col("n")).alias("exact_pct"),
        F.col("near").alias("suspicious_near_duplicates"),
        (F.col("n") - F.col("e")).alias("rows_after_dedup"),
    )


def _long_values(typed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to (column_name, value_key, pos) with the packed file position of each non-null value."""
    positioned = with_file_position(typed, file_index(typed))
    items = [F.struct(F.lit(c).alias("column_name"), _group_key_text(typed, c).alias("value_key")) for c in columns]
    return (
        positioned.select(F.col("_file_pos").alias("pos"), F.explode(F.array(*items)).alias("kv"))
        .select("kv.column_name", "kv.value_key", "pos")
        .where(F.col("value_key").isNotNull())
    )


def distinct_values(typed: DataFrame, columns: Sequence[str] = preset.DATA_COLUMNS) -> DataFrame:
    """(column_name, value_key, first_pos): each distinct non-null value and its first file position.

    ``first_pos`` is the packed (file, line) position, so the minimum stays a hash aggregation.
    """
    return _long_values(typed, columns).groupBy("column_name", "value_key").agg(F.min("pos").alias("first_pos"))


def _sample_text(typed: DataFrame, column: str, key: Column) -> Column:
    dt = typed.schema[column].dataType
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return shortest_decimal_text(key.cast("double"))
    return key


def profile_cardinality(typed: DataFrame, columns: Sequence[str] = preset.DATA_COLUMNS, samples: int = 5) -> DataFrame:
    """Distinct non-null count, its share of rows, and the first ``samples`` distinct values in file order.

    One shuffle builds the distinct (column, value) pairs; the first values per column come from a
    ``row_number() <= k`` filter, which Spark evaluates as a partial top-k before the shuffle.
    """
    n = typed.count()
    dv = distinct_values(typed, columns)
    counts = dv.groupBy("column_name").agg(F.count(F.lit(1)).alias("unique_values"))
    w = Window.partitionBy("column_name").orderBy("first_pos")
    firsts = dv.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") <= samples)
    text = None
    for c in columns:
        t = _sample_text(typed, c, F.col("value_key"))
        text = F.when(F.col("column_name") == c, t) if text is None else text.when(F.col("column_name") == c, t)
    samples_df = firsts.withColumn("_txt", text).groupBy("column_name").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_rk", "_txt"))), lambda s: s["_txt"]).alias("sample_values")
    )
    names = typed.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, _i int")
    return (
        names.join(counts, "column_name", "left")
        .join(samples_df, "column_name", "left")
        .select(
            "column_name",
            F.coalesce(F.col("unique_values"), F.lit(0)).cast("long").alias("unique_values"),
            pct_half_even(F.coalesce(F.col("unique_values"), F.lit(0)), F.lit(n)).alias("unique_pct"),
            F.coalesce(F.col("sample_values"), F.array().cast("array<string>")).alias("sample_values"),
            "_i",
        )
        .orderBy(F.desc("unique_values"), "_i")
        .drop("_i")
    )


NUMERIC_SCHEMA = (
    "column_name string, count bigint, mean double, std double, min double, q1 double, median double, "
    "q3 double, max double, iqr double, lower_fence double, upper_fence double, outlier_count bigint, "
    "outlier_pct double, negative_values bigint"
)


def numeric_stats(typed: DataFrame, columns: Sequence[str] = preset.NUMERIC_COLUMNS) -> list[dict]:
    """Unrounded statistics per numeric column (a list of dicts, one per column)."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__std"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
            F.count_if(x < 0).alias(f"{c}__neg"),
        ]
    base = typed.agg(*aggs).first().asDict()
    quartiles = quantiles_of_columns(typed, {c: F.col(c) for c in columns}, [0.25, 0.5, 0.75])
    out = []
    for c in columns:
        q1, med, q3 = quartiles[c].values()
        iqr = lo = hi = None
        if q1 is not None:
            iqr = q3 - q1
            lo = q1 - 1.5 * iqr
            hi = q3 + 1.5 * iqr
        out.append(
            {
                "column_name": c,
                "count": base[f"{c}__count"],
                "mean": base[f"{c}__mean"],
                "std": base[f"{c}__std"],
                "min": base[f"{c}__min"],
                "q1": q1,
                "median": med,
                "q3": q3,
                "max": base[f"{c}__max"],
                "iqr": iqr,
                "lower_fence": lo,
                "upper_fence": hi,
                "negative_values": base[f"{c}__neg"],
            }
        )
    # Outliers: strictly outside the unrounded fences, counted for all columns in one pass.
    out_aggs = []
    for s in out:
        x = F.col(s["column_name"]).cast("double")
        if s["lower_fence"] is None:
            out_aggs.append(F.lit(0).alias(s["column_name"]))
        else:
            out_aggs.append(F.count_if((x < F.lit(s["lower_fence"])) | (x > F.lit(s["upper_fence"]))).alias(s["column_name"]))
    counts = typed.agg(*out_aggs).first().asDict()
    for s in out:
        s["outlier_count"] = int(counts[s["column_name"]])
    return out


def profile_numeric(typed: DataFrame, columns: Sequence[str] = preset.NUMERIC_COLUMNS) -> DataFrame:
    """Count, mean, std, quartiles, IQR fences, outliers and negatives per numeric column."""
    stats = numeric_stats(typed, columns)
    fields = ["mean", "std", "min", "q1", "median", "q3", "max", "iqr", "lower_fence", "upper_fence"]
    rows = [
        (s["column_name"], int(s["count"]), *[None if s[f] is None else float(s[f]) for f in fields], int(s["outlier_count"]), int(s["negative_values"]))
        for s in stats
    ]
    raw_schema = "column_name string, count bigint, " + ", ".join(f"{f} double" for f in fields) + ", outlier_count bigint, negative_values bigint"
    df = typed.sparkSession.createDataFrame(rows, raw_schema)
    return df.select(
        "column_name",
        "count",
        *[round_half_even_double(F.col(f), 2).alias(f) for f in fields],
        "outlier_count",
        pct_half_even(F.col("outlier_count"), F.col("count")).alias("outlier_pct"),
        "negative_values",
    )


def profile_categorical(typed: DataFrame, columns: Sequence[str] = preset.CATEGORICAL_COLUMNS) -> DataFrame:
    """Row count and share of all rows of every distinct non-null value of the categorical columns."""
    total = typed.count()
    items = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
    long = typed.select(F.explode(F.array(*items)).alias("kv")).select("kv.*").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    return counts.select("column_name", "value", "count", pct_half_even(F.col("count"), F.lit(total)).alias("pct")).orderBy(
        "column_name", F.desc("count"), "value"
    )


def profile_dates(typed: DataFrame, columns: Sequence[str] = preset.DATE_COLUMNS) -> DataFrame:
    """Null count, earliest, latest and distinct dates per date column (one aggregation)."""
    aggs = []
    for c in columns:
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
            F.min(c).alias(f"{c}__min"),
            F.max(c).alias(f"{c}__max"),
            F.count_distinct(c).alias(f"{c}__distinct"),
        ]
    wide = typed.agg(*aggs)
    parts = [
        wide.select(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__nulls").cast("long").alias("null_count"),
            F.col(f"{c}__min").alias("min_date"),
            F.col(f"{c}__max").alias("max_date"),
            F.col(f"{c}__distinct").cast("long").alias("distinct_dates"),
        )
        for c in columns
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_date_pair(typed: DataFrame, start: str = "date_of_admission", end: str = "discharge_date") -> DataFrame:
    """Discharges before admission and the spread of stay lengths, in one row."""
    stay = F.datediff(F.col(end), F.col(start))
    return typed.select(stay.alias("_s")).agg(
        F.count_if(F.col("_s") < 0).cast("long").alias("discharge_before_admission"),
        F.min("_s").cast("int").alias("min_stay"),
        F.max("_s").cast("int").alias("max_stay"),
        round_half_even_double(F.avg("_s"), 2).alias("mean_stay"),
        F.count_if(F.col("_s") == 0).cast("long").alias("zero_day_stays"),
    )


def profile_text_quality(typed: DataFrame, columns: Sequence[str] = preset.TEXT_QUALITY_COLUMNS) -> DataFrame:
    """White-space and capitalisation problems per text column, over non-null values."""
    parts = []
    for c in columns:
        x = F.col(c)
        parts.append(
            typed.agg(
                F.count(x).alias("total"),
                F.count_if(has_edge_whitespace(x)).alias("edge_whitespace"),
                F.count_if(has_multiple_whitespace(x)).alias("multiple_spaces"),
                F.count_if(not_title_case(x)).alias("not_title_case"),
            ).select(F.lit(c).alias("column_name"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "column_name",
        F.col("total").cast("long"),
        F.col("edge_whitespace").cast("long"),
        F.col("multiple_spaces").cast("long"),
        F.col("not_title_case").cast("long"),
        pct_half_even(F.col("not_title_case"), F.col("total")).alias("not_title_case_pct"),
    )


def _tokens(c: Column) -> Column:
    return F.split(strip_whitespace(c), r"(?U)\s+")


def text_pattern_counts(typed: DataFrame) -> dict:
    """Case-sensitive prefix, suffix and hospital-pattern counts in one aggregation."""
    name_first = F.element_at(_tokens(F.col("name")), 1)
    doc_tokens = _tokens(F.col("doctor"))
    h = F.col("hospital")
    return typed.agg(
        F.count_if(name_first.isin(*preset.PROFILE_PREFIX_TOKENS)).alias("name_prefix"),
        F.count_if(F.element_at(doc_tokens, 1).isin(*preset.PROFILE_PREFIX_TOKENS)).alias("doctor_prefix"),
        F.count_if(F.element_at(doc_tokens, -1).isin(*preset.PROFILE_DOCTOR_SUFFIX_TOKENS)).alias("doctor_suffix"),
        F.count_if(h.contains(",")).alias("contains_comma"),
        F.count_if(h.startswith("and ")).alias("starts_with_and"),
        F.count_if(h.endswith(" and")).alias("ends_with_and"),
        F.count_if(h.endswith(",")).alias("ends_with_comma"),
    ).first().asDict()


def profile_text_patterns(typed: DataFrame) -> DataFrame:
    """Seven (column, pattern, count) rows of honorifics, titles and malformed hospital names."""
    m = text_pattern_counts(typed)
    rows = [
        ("name", "with_prefix", m["name_prefix"]),
        ("doctor", "with_prefix", m["doctor_prefix"]),
        ("doctor", "with_suffix", m["doctor_suffix"]),
        ("hospital", "contains_comma", m["contains_comma"]),
        ("hospital", "starts_with_and", m["starts_with_and"]),
        ("hospital", "ends_with_and", m["ends_with_and"]),
        ("hospital", "ends_with_comma", m["ends_with_comma"]),
    ]
    return typed.sparkSession.createDataFrame([(a, b, int(c)) for a, b, c in rows], "column_name string, pattern string, count bigint")


def top_categories(typed: DataFrame, column: str = "medical_condition", k: int = 15) -> DataFrame:
    """The ``k`` most frequent non-null values of ``column``, ties by value in code-point order."""
    counts = typed.select(value_text(typed, column).alias("value")).where(F.col("value").isNotNull()).groupBy("value").agg(
        F.count(F.lit(1)).alias("count")
    )
    w = Window.orderBy(F.desc("count"), "value")
    return counts.orderBy(F.desc("count"), "value").limit(k).withColumn("rank", F.row_number().over(w).cast("int")).select(
        "rank", "value", "count"
    )


def billing_histogram(typed: DataFrame, column: str = "billing_amount", bins: int = 50) -> DataFrame:
    """``bins`` equal-width bins from min to max with counts (empty bins kept), plus mean and median."""
    x = F.col(column).cast("double")
    stats = typed.agg(F.min(x).alias("lo"), F.max(x).alias("hi"), F.avg(x).alias("mean")).first()
    spark = typed.sparkSession
    schema = "bin int, bin_start double, bin_end double, count bigint, mean_value double, median_value double"
    if stats["lo"] is None:
        return spark.createDataFrame([], schema)
    lo, hi, mean = float(stats["lo"]), float(stats["hi"]), float(stats["mean"])
    median = exact_quantiles(typed.select(column), column, [0.5])[0.5]
    w = (hi - lo) / bins
    if w == 0:
        bin_expr = F.lit(1)
    else:
        bin_expr = F.least(F.floor((x - F.lit(lo)) / F.lit(w)) + 1, F.lit(bins)).cast("int")
    counts = typed.where(x.isNotNull()).groupBy(bin_expr.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (
        grid.join(counts, "bin", "left")
        .select(
            "bin",
            (F.lit(lo) + (F.col("bin") - 1) * F.lit(w)).alias("bin_start"),
            (F.lit(lo) + F.col("bin") * F.lit(w)).alias("bin_end"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
            F.lit(mean).alias("mean_value"),
            F.lit(median).cast("double").alias("median_value"),
        )
        .orderBy("bin")
    )


# A Gaussian centred in a box one bandwidth wide is summed as a series. With 16 terms, what is left out of a
# value's curve is below 1e-11 of its peak; beyond 10 bandwidths the curve itself is below 1e-21 of it.
_SERIES_TERMS = 16
_REACH = 10


def billing_density(typed: DataFrame, column: str = "billing_amount", points: int = 200, bins: int = 50) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points, scaled to histogram bin counts.

    Bandwidth is Scott's rule, ``std * n^(-1/5)``. Values are not compared with grid points one by one: with
    a and b the distances, in bandwidths, of grid point and value from the middle of the value's box,
    exp(-(a-b)^2/2) = exp(-a^2/2) * sum over k of a^k/k! * b^k exp(-b^2/2). One scan sums the last factor
    per box and k; the grid points then read the few boxes near them.
    """
    x = F.col(column).cast("double")
    s = typed.agg(F.count(x).alias("n"), F.stddev_samp(x).alias("sd"), F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    if s["n"] < 2 or not s["sd"]:
        return typed.sparkSession.createDataFrame([], "point int, x double, density double")
    n, sd, lo, hi = int(s["n"]), float(s["sd"]), float(s["lo"]), float(s["hi"])
    h = sd * n ** (-0.2)
    step = (hi - lo) / (points - 1)
    scale = (hi - lo) / bins / h / math.sqrt(2 * math.pi)

    box = F.floor((x - F.lit(lo)) / F.lit(h))
    b = (x - F.lit(lo)) / F.lit(h) - F.col("box") - F.lit(0.5)
    boxed = typed.where(x.isNotNull()).withColumn("box", box).select("box", b.alias("b"), F.exp(b * b / -2).alias("e"))
    terms = [F.sum(F.col("e") * F.pow("b", F.lit(k)) / F.lit(float(math.factorial(k)))).alias(f"t{k}") for k in range(_SERIES_TERMS)]
    middle = (F.col("box") + F.lit(0.5)) * F.lit(h)
    first = F.greatest(F.lit(0), F.ceil((middle - F.lit(_REACH * h)) / F.lit(step)))
    last = F.least(F.lit(points - 1), F.floor((middle + F.lit(_REACH * h)) / F.lit(step)))
    near = F.when(first <= last, F.sequence(first, last))
    reached = boxed.groupBy("box").agg(*terms).withColumn("i", F.explode(near))
    a = (F.col("i") * F.lit(step) - middle) / F.lit(h)
    series = reduce(lambda total, k: total * F.col("a") + F.col(f"t{k}"), reversed(range(_SERIES_TERMS)), F.lit(0.0))
    sums = reached.withColumn("a", a).groupBy("i").agg(F.sum(F.exp(F.col("a") * F.col("a") / -2) * series).alias("total"))
    return (
        typed.sparkSession.range(points)
        .withColumnRenamed("id", "i")
        .join(sums, "i", "left")
        .select(
            (F.col("i") + 1).cast("int").alias("point"),
            (F.lit(lo) + F.col("i") * F.lit(step)).alias("x"),
            (F.lit(scale) * F.coalesce("total", F.lit(0.0))).alias("density"),
        )
        .orderBy("point")
    )


def monthly_admission_series(typed: DataFrame, column: str = "date_of_admission") -> DataFrame:
    """Rows per calendar month from the first to the last admission month, empty months as 0."""
    month = F.trunc(F.col(column), "month")
    counts = typed.where(F.col(column).isNotNull()).groupBy(month.alias("month_start")).agg(F.count(F.lit(1)).alias("admission_count"))
    bounds = counts.agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi"))
    months = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month_start"))
    return (
        months.join(counts, "month_start", "left")
        .select("month_start", F.coalesce(F.col("admission_count"), F.lit(0)).cast("long").alias("admission_count"))
        .orderBy("month_start")
    )
