"""Short benchmark items inside documents."""

from __future__ import annotations

from wardmart.llm import decontaminate


def test_short_items_are_found_as_whole_words(spark):
    docs = spark.createDataFrame([(1, "So: what is pi? Say it."), (2, "somewhat is pi?"), (3, "問題は水の色は何か。"), (4, "what is pie")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "What is pi"), (8, "水の色は"), (9, " ")], "item_id long, text string")
    found = sorted(tuple(r) for r in decontaminate.find_items(docs, items).collect())
    assert found == [(1, 7, 4, 14, 0), (3, 8, 3, 7, 0)]
