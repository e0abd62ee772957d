"""Packing of pieces into sequences of one capacity."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tokenizers

from wardmart.llm import packing, queries
from wardmart.llm.byte_bpe import ByteEncoder
from wardmart.llm.packing_plan import Plan
from wardmart.llm.staging import read_table


def check_filled(places: list[tuple[int, int, int]], capacity: int) -> int:
    """The number of sequences of (sequence, offset, length) places, which leave no gaps and go over no end."""
    fill = defaultdict(int)
    for sequence, offset, length in sorted(places):
        assert offset == fill[sequence]
        fill[sequence] += length
    assert max(fill.values(), default=0) <= capacity
    return len(fill)


def places(plan: Plan) -> list[tuple[int, int, int]]:
    return [(first + i, offset, length) for length, _, number, first, offset in plan.ranges for i in range(number)]


def test_plans_place_every_piece_once():
    rng = random.Random(3)
    for _ in range(100):
        capacity = rng.choice([1, 4, 7, 16, 100])
        numbers = np.zeros(capacity + 1, int)
        for _ in range(rng.randint(0, 30)):
            numbers[rng.randint(1, capacity)] += rng.choice([1, 2, 50])
        plan = Plan(numbers)
        ranks = defaultdict(list)
        for length, first, number, _, _ in plan.ranges:
            ranks[length] += range(first, first + number)
        assert {length: sorted(r) for length, r in ranks.items()} == {int(n): list(range(numbers[n])) for n in np.flatnonzero(numbers)}
        check_filled(places(plan), capacity)


def test_three_pieces_a_sequence_where_only_that_fills_it():
    numbers = np.zeros(101, int)
    numbers[[26, 33, 41]] = 300
    assert check_filled(places(Plan(numbers)), 100) == 300


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_packed_documents(spark, folder):
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    expected, tokens = [], 0
    for doc_id, text in read_table(spark, folder, "documents").select("doc_id", "text").collect():
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        starts = [0, *range((len(ids) - 1) % 1024 + 1, len(ids), 1024)]
        expected += [(doc_id, i, a, b - a, zlib.crc32(ids[a:b].tobytes())) for i, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)]))]
        tokens += len(ids)
    found = queries.packed_documents(spark, folder).collect()
    assert sorted((tuple(r[:5]) for r in found), key=str) == sorted(expected, key=str)
    assert check_filled([(r.sequence_id, r.offset, r.length) for r in found], 1024) <= 1.02 * tokens / 1024 + 1


def test_odd_rows(spark):
    encoder = ByteEncoder(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.createDataFrame([(1, "a b", 7), (1, "a b", 7), (2, None, 7), (None, "", 7)], "doc_id long, text string, length int")
    found = packing.pack(docs, encoder, end_id=2, capacity=4)
    assert sorted(((r.id, r.piece, r.length) for r in found.collect()), key=str) == [(1, 0, 3), (1, 0, 3), (2, 0, 1), (None, 0, 1)]
    assert packing.pack(docs.limit(0), encoder, end_id=2).collect() == []
