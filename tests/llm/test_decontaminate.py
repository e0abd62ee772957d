"""Edited copies of made-up benchmark items, held against a plain search for the nearest substring."""

from __future__ import annotations

import random

from wardmart.llm import decontaminate


def nearest(item: str, text: str) -> int:
    """The least edit distance between ``item`` and any substring of ``text``."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def edited(rng: random.Random, item: str, edits: int, at: int) -> str:
    """``item`` with characters put in, taken out or replaced next to each other from ``at`` on."""
    letters = list(item)
    for i in range(edits):
        place = min(at + 2 * i, len(letters) - 1)
        letters[place : place + rng.choice([0, 1])] = rng.choice(["", "x", "q"])
    return "".join(letters)


def test_edits_at_the_start_middle_and_end_of_items(spark):
    rng = random.Random(2)
    items = [(i, " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(rng.randint(5, 20)))) for i in range(12)]
    docs = []
    for item_id, item in items:
        budget = int(len(item) * 0.05)
        for at in (0, len(item) // 2, len(item) - 1 - 2 * budget):
            for edits in range(budget + 3):
                around = ["".join(rng.choices("abcdefgh ", k=40)) for _ in range(2)]
                docs.append((len(docs), f"{around[0]} {edited(rng, item, edits, max(0, at))} {around[1]}"))
    rows = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_items(*rows).collect()}
    plain = {i: " ".join(t.split()) for i, t in docs}
    assert found == {(d, i) for d, text in plain.items() for i, item in items if nearest(item, text) <= int(len(item) * 0.05)}
