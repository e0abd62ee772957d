"""Column expressions checked against plain-Python versions on small rows, odd ones included."""

from __future__ import annotations

import datetime as dt
import math
import re

from pyspark.sql import functions as F

from wardmart.functions import (
    date_key,
    normalize_whitespace,
    parse_iso_date,
    pct_half_even,
    round_cents_half_even,
    shortest_decimal_text,
    title_case,
)


def _py_title(s: str) -> str:
    return "".join(r[:1].upper() + r[1:].lower() for r in re.findall(r"[^\W\d_]+|(?:[\W\d_])+", s))


def test_title_case_runs_of_letters(spark):
    values = ["o'neil", "LEE-PARK", "mcdonald jr.", "  émile zola", "x2y", "", None, "ÅSA berg", "MARY  ann SMITH", " bob ", "a", "\u00a0Ann Lee"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(title_case(F.col("s"))).collect()]
    assert got == [None if v is None else _py_title(v) for v in values]


def test_normalize_whitespace_unicode_and_idempotent(spark):
    values = ["  a  b ", "\u00a0a\u00a0 b\t", "\ta  b\t", "a", "   ", None, "a   b"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    once = df.select(normalize_whitespace(F.col("s")).alias("s"))
    twice = once.select(normalize_whitespace(F.col("s")).alias("s"))
    got = [r[0] for r in once.collect()]
    want = [None if v is None else re.sub(r"\s{2,}", " ", v.strip()) for v in values]
    assert got == want
    assert [r[0] for r in twice.collect()] == got


def test_round_cents_half_even_matches_rint(spark):
    values = [0.125, 2.675, -0.005, 1234.565, 10.0, None, -2100.129, 1e7 + 0.005]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_cents_half_even(F.col("x"))).collect()]
    for v, g in zip(values, got):
        if v is None:
            assert g is None
        else:
            # Python's round() on a float is round-half-even on the exact binary value of x*100.
            assert g == round(v * 100.0) / 100.0


def test_pct_half_even_exact(spark):
    rows = [(1, 3), (1, 8), (3, 8), (5, 16), (0, 7), (2, 0), (None, 5), (7, None)]
    df = spark.createDataFrame(rows, "p long, w long")
    got = [r[0] for r in df.select(pct_half_even(F.col("p"), F.col("w"))).collect()]
    from decimal import ROUND_HALF_EVEN, Decimal

    for (p, w), g in zip(rows, got):
        if p is None or w in (None, 0):
            assert g is None
        else:
            want = float((Decimal(100 * p) / Decimal(w)).quantize(Decimal("0.01"), ROUND_HALF_EVEN))
            assert g == want


def test_parse_iso_date_strict(spark):
    values = ["2023-02-28", "2023-02-30", "31/12/2022", "unknown", "", " 2023-01-01", "2023-1-01", None, "2024-02-29"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_iso_date(F.col("s"))).collect()]

    def py(v):
        if v is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
            return None
        try:
            return dt.date.fromisoformat(v)
        except ValueError:
            return None

    assert got == [py(v) for v in values]


def test_date_key(spark):
    df = spark.createDataFrame([(dt.date(2019, 5, 8),), (dt.date(2024, 12, 31),), (None,)], "d date")
    assert [r[0] for r in df.select(date_key(F.col("d"))).collect()] == [20190508, 20241231, None]


def test_shortest_decimal_text_reads_back(spark):
    values = [1e7, 5056.036042, 0.1, 123.0, -2100.5, 49999999.99, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(shortest_decimal_text(F.col("x"))).collect()]
    for v, g in zip(values, got):
        if v is None:
            assert g is None
            continue
        assert "E" not in g and "." in g
        assert float(g) == v
        want = repr(v) if "e" not in repr(v) else f"{v:.1f}"
        assert g == want or (math.isclose(float(g), v) and len(g) <= len(want))


def test_whitespace_predicates(spark):
    from wardmart.functions import has_edge_whitespace, has_multiple_whitespace

    values = ["a b", " a", "a ", "a  b", "a\tb", "a  b", "", None, "ab"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(has_edge_whitespace(F.col("s")), has_multiple_whitespace(F.col("s"))).collect()
    for v, (edge, multi) in zip(values, got):
        if v is None:
            assert edge is None and multi is None
            continue
        assert edge == (v != v.strip())
        assert multi == bool(re.search(r"\s\s", v))


def test_decimals_are_told_without_decimal_arithmetic_where_doubles_are_exact(spark):
    from wardmart.functions import has_decimals_at_most

    values = [0.0, -0.0, 1.5, -12.34, 2.675, 35148.08761862054, 1e15 + 0.125, 1e300, 5e-324, float("nan"), None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(has_decimals_at_most(F.col("x"), 2)).collect()]
    assert got == [True, True, True, True, False, False, True, True, False, True, None]
