"""Finding benchmark items inside documents, allowing for edits.

An item may differ from its copy in a document by an error budget, a share of its length. Cut into
one piece more than that budget, at least one piece must appear unchanged (pigeonhole principle).
One automaton finds all pieces in a single pass over each whole document, and Myers' bit-parallel
algorithm measures the edit distance around each find.

Texts are compared in lower case with single spaces. Items are a stated set: they are broadcast in
blocks of bounded size, and each block reads the documents once.

Defined results for odd input: null or empty documents and items match nothing; repeated items and
repeated documents each give their matches once per row of documents; an empty table on either side
gives no matches; other columns may have any name.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MATCHES = "doc_id long, item_id long, start int, end int, distance int"
BLOCK_CHARS = 4_000_000
#: Letters of Thai, Lao, Burmese, Khmer, Japanese and Chinese, which are written without spaces.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")


class Item(NamedTuple):
    item_id: int
    text: str
    budget: int
    whole_words: bool = False


def cuts_word(text: str, at: int) -> bool:
    """Whether a place lies inside a word, in scripts that put spaces between words."""
    around = text[at - 1 : at + 1] if 0 < at < len(text) else ""
    return bool(around) and all(unicodedata.category(c)[0] in "LMN" and not UNSPACED.match(c) for c in around)


def plain(text: str) -> str:
    """Lower case, with single spaces."""
    return " ".join(text.lower().split())


def pieces(text: str, budget: int) -> list[tuple[int, str]]:
    """``budget + 1`` pieces of nearly equal length that make up the text, with their places."""
    cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
    return [(a, text[a:b]) for a, b in zip(cuts, cuts[1:])]


def best_match(pattern: str, text: str) -> tuple[int, int]:
    """The least edit distance between the pattern and any part of the text, and where that part ends."""
    size = len(pattern)
    places: dict[str, int] = defaultdict(int)
    for i, c in enumerate(pattern):
        places[c] |= 1 << i
    full, top = (1 << size) - 1, 1 << (size - 1)
    plus, minus, distance = full, 0, size
    best, end = size, 0
    for i, c in enumerate(text):
        equal = places.get(c, 0)
        diagonal = ((((equal & plus) + plus) ^ plus) | equal | minus) & full
        up = minus | (full & ~(diagonal | plus))
        down = plus & diagonal
        distance += bool(up & top) - bool(down & top)
        up, down = (up << 1) & full, (down << 1) & full
        plus = down | (full & ~(diagonal | up))
        minus = up & diagonal
        if distance < best:
            best, end = distance, i + 1
    return best, end


class Finder:
    """Finds the items of one block in texts."""

    def __init__(self, items: list[Item]):
        self.items = items
        places = defaultdict(list)
        for n, item in enumerate(items):
            for at, piece in pieces(item.text, item.budget):
                places[piece].append((n, at))
        self.automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            self.automaton.add_word(piece, (len(piece), found))
        self.automaton.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """Item number, start, end and distance of every match in a plain text."""
        begins = defaultdict(set)
        for last, (size, found) in self.automaton.iter(text):
            for n, at in found:
                if self.items[n].whole_words and (cuts_word(text, last + 1 - size) or cuts_word(text, last + 1)):
                    continue
                begins[n].add(last + 1 - size - at)
        for n, starts in begins.items():
            _, pattern, budget, _ = self.items[n]
            done = -1
            for start in sorted(starts):
                if start + len(pattern) - budget <= done:
                    continue  # inside the match before
                low = max(0, start - budget)
                distance, end = best_match(pattern, text[low : start + len(pattern) + budget])
                if distance <= budget:
                    done = low + end
                    back, length = best_match(pattern[::-1], text[max(0, done - len(pattern) - budget) : done][::-1])
                    yield n, done - length if back <= budget else max(0, start), done, distance


def find_items(
    docs: DataFrame, items: DataFrame, error_share: float = 0.05, least_chars: int = 12,
    id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Matches of the items in the documents, in the columns of ``MATCHES``.

    ``start`` and ``end`` count characters of the document in lower case with single spaces. Items
    with fewer than ``least_chars`` characters are found only unchanged and as whole words.
    """
    spark = docs.sparkSession
    items = items.select(F.col(item_id_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text")).where("item_id is not null and text is not null").distinct()
    chars = items.select(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / BLOCK_CHARS))
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        texts = sorted((r.item_id, plain(r.text)) for r in rows)
        shared = spark.sparkContext.broadcast([Item(i, t, int(len(t) * error_share)) if len(t) >= least_chars else Item(i, t, 0, True) for i, t in texts if t])

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            if not shared.value:
                return
            finder = Finder(shared.value)
            for batch in batches:
                yield pd.DataFrame(
                    [
                        (doc_id, finder.items[n].item_id, start, end, distance)
                        for doc_id, text in zip(batch["doc_id"], batch["text"])
                        for n, start, end, distance in finder.find(plain(text))
                    ],
                    columns=[c.split()[0] for c in MATCHES.split(", ")],
                )

        own = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null and text is not null")
        matches = own.mapInPandas(search, MATCHES)
        found = matches if found is None else found.unionByName(matches)
    return found


def without_items(docs: DataFrame, items: DataFrame, error_share: float = 0.05, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents in which no benchmark item was found; those without an id are kept."""
    leaked = find_items(docs, items, error_share, id_col=id_col, text_col=text_col).select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(leaked, id_col, "left_anti").select(docs.columns)
