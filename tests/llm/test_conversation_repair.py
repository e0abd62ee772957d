"""Conversations with all kinds of faults, made up for these tests, and their cheapest repair."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from tests.llm.brute import conversation_report

from wardmart.llm import conversation_repair, turn_costs

SCHEMA = "conv_id long, turn int, role string, text string, id string, chunk string, marks string"


def made_up_turns() -> list[tuple]:
    rng = random.Random(4)
    rows = []
    for conversation, size in enumerate([1, 2, 7, 40, 90, 250]):
        for turn in range(size):
            role = ("user", "assistant")[turn % 2] if rng.random() < 0.6 else rng.choice(["user", "assistant", "system", "tool", "", None])
            text = rng.choice(["", " \n", None, "Yes.", "no", "Ok! ", f"day {rng.randint(0, 60)}?", "on " * rng.randint(1, 9) + "land."])
            number = turn if rng.random() < 0.95 else None
            rows += [(None if conversation == 1 else conversation, number, role, text)] * rng.choice([0, 1, 1, 1, 1, 1, 2])
    return rows


@pytest.mark.parametrize("chunk_turns", [3, 4096])
def test_chunks_of_any_size_give_the_cheapest_edits(spark, chunk_turns):
    turns = defaultdict(list)
    for row in made_up_turns():
        turns[row[0]].append(row[1:])
    rows = spark.createDataFrame([(*r, "x", "y", "z") for r in made_up_turns()], SCHEMA).repartition(5)
    found = conversation_repair.reports(conversation_repair.repair(rows, chunk_turns=chunk_turns)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(((i, *conversation_report(t)) for i, t in turns.items()), key=str)


def test_no_conversations(spark):
    assert conversation_repair.reports(conversation_repair.repair(spark.createDataFrame([], SCHEMA))).collect() == []


def test_a_corrected_vector_is_that_of_a_whole_pass():
    rng = random.Random(1)
    for _ in range(200):
        marks = "".join(rng.choices("suaSUA =?!", k=rng.randint(1, 30)))
        guessed, after = (turn_costs.vector_before("".join(rng.choices("sua= ", k=3)), turn_costs.END) for _ in range(2))
        whole = turn_costs.vector_before(marks, after)
        assert turn_costs.corrected(marks, guessed, turn_costs.vector_before(marks, guessed), after) == whole
