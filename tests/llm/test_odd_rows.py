"""Small hand-made tables with nulls, repeated rows, clashing names and no rows at all."""

from __future__ import annotations

from tests.llm.brute import without_repeats

from wardmart.llm import decontaminate, repeat_dedup

PASSAGE = "the heron stood in the shallow water and waited for the evening tide"
SCHEMA = "doc_id long, text string, id string, version string, starts string"


def documents(spark, *rows):
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in rows], SCHEMA)


def test_repeats_with_nulls_repeated_rows_and_clashing_names(spark):
    docs = documents(spark, (1, PASSAGE), (2, f"é {PASSAGE}!"), (2, f"é {PASSAGE}!"), (3, None), (4, ""), (None, PASSAGE))
    found = sorted(((r.id, r.starts, r.ends, bytes(r.kept).decode()) for r in repeat_dedup.remove_repeats(docs).collect()), key=str)
    cut = (2, [3], [3 + len(PASSAGE)], "é !")
    assert found == sorted([(1, [], [], PASSAGE), cut, cut, (3, [], [], ""), (4, [], [], ""), (None, [], [], PASSAGE)], key=str)


def test_repeats_of_an_empty_table(spark):
    assert repeat_dedup.remove_repeats(documents(spark)).collect() == []


def test_a_run_of_one_character_has_few_anchors():
    found = repeat_dedup.anchors([b"-" * 3000, b"-" * 3000], 50)
    assert found["count"].sum() == 2 * 2951
    assert len(found["count"]) < 200


def test_repeats_in_runs_and_short_periods(spark):
    texts = ["a" + "-" * 60, "-" * 400 + PASSAGE, "b" + "-" * 173 + "c" + "=-" * 90, "x" + "-=" * 120 + "-" * 49, PASSAGE + " " * 300, " " * 55 + "y" + "=" * 200, "=" * 77 + "-" * 5000]
    rows = list(enumerate(texts))
    found = sorted((r.id, r.n_bytes, sum(r.ends) - sum(r.starts), len(r.starts), bytes(r.kept)) for r in repeat_dedup.remove_repeats(documents(spark, *rows)).collect())
    assert found == without_repeats(rows)


def test_documents_that_hold_an_edited_item_go(spark):
    docs = documents(spark, (1, f"Before. {PASSAGE.replace('heron', 'herom')} After."), (2, "a clean text about boats"), (3, None))
    items = spark.createDataFrame([(7, PASSAGE), (8, None)], "item_id long, text string")
    kept = decontaminate.without_items(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3]
