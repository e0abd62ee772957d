"""Runs in small texts made up for these tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from tests.llm.brute import runs

from wardmart.llm import periodic_runs


def stuttering_text(rng: random.Random) -> list[bytes]:
    words: list[bytes] = []
    while len(words) < rng.choice([0, 10, 100, 300]):
        part = [b"%d" % rng.randint(0, rng.choice([1, 2, 30])) for _ in range(rng.randint(1, 20))]
        words += (part * 7)[: rng.randint(1, 6 * len(part))]
    return words


def test_all_runs_of_stuttering_texts_are_found():
    rng = random.Random(5)
    for _ in range(100):
        texts, least = [stuttering_text(rng) for _ in range(4)], rng.choice([6, 9, 24])
        found = periodic_runs.runs_of_texts(texts, least)
        assert [found.get(i, []) for i in range(4)] == [runs(t, least) for t in texts]


def test_a_long_run_of_short_runs():
    words = ([b"a"] * 30 + [b"b"]) * 400
    found = periodic_runs.runs_of_texts([words], 24)[0]
    assert found == sorted([(0, len(words), 31), *((31 * i, 30, 1) for i in range(400))])


def test_odd_rows(spark):
    chorus = "row row your boat " * 9
    rows = [(1, f"Sing:\t{chorus}ashore", 5), (1, f"Sing:\t{chorus}ashore", 5), (2, None, 5), (3, " \n ", 5), (None, "one word", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = docs.select("doc_id", periodic_runs.periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*").collect()
    sung = (1, [(1, 36, 4)], "Sing: row row your boat ashore")
    expected = [sung, sung, (2, [], ""), (3, [], ""), (None, [], "one word")]
    assert sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found), key=str) == sorted(expected, key=str)
    assert docs.limit(0).select(periodic_runs.periodic_runs(F.col("text"))).collect() == []
