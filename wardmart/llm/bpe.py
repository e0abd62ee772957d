"""Byte-pair encoding and decoding with a public vocabulary.

The words that a batch has not seen before are encoded together: an index maps each adjacent pair of
symbols to all its positions in the batch, the ranks that occur are applied in ascending order, and
each merge updates the lists of the pairs around it. Texts are then put together from encoded words.

The vocabulary file is the JSON form of the ``tokenizers`` library for a lower-casing, word-ending
BPE over bytes. It is read once on the driver and broadcast; its size does not depend on the corpus.

Defined results for odd input: a null or empty text has no tokens and decodes to the empty string;
an empty table gives an empty table; other columns are left alone.
"""

from __future__ import annotations

import heapq
import json
import sys
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from wardmart.llm.slices import text_slices

WORD_END = "</w>"
#: Contractions, runs of letters, single digits, runs of other signs; a line break ends a string.
PIECE_OR_BREAK = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+|\n")
#: Control characters that str.split() takes for white space, but Unicode does not.
SEPARATORS = regex.compile("[\x1c-\x1f]")
#: Bytes of encoded strings and words that a worker keeps; beyond them it starts afresh. They bound memory, not results.
KEPT_BYTES = 100_000_000
#: What an entry of a dictionary takes besides its characters and ids.
ENTRY_BYTES = 200
#: Characters encoded together; a longer text goes by itself.
SLICE_CHARS = 2_000_000
#: Positions whose pairs enter the index at once.
INDEX_STEP = 1 << 18
GAP, TAKEN = -1, -2
BREAK = b"\xff" * 4


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself where printable, else 256 onwards."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class Vocabulary:
    """Merges and ids of one vocabulary file, and the words encoded so far."""

    def __init__(self, spec: dict):
        model = spec["model"]
        self.id_of: dict[str, int] = dict(model["vocab"])
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.tokens = {i: t for t, i in (self.id_of | special).items()}
        self.special = special
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pairs = np.array([self._pair(self.id_of[left], self.id_of[right]) for left, right in merges], "int64")
        self.merged = np.array([self.id_of[left + right] for left, right in merges], "int32")
        self.rank_of_pair = np.argsort(pairs, kind="stable")
        self.pairs = pairs
        self.sorted_pairs = pairs[self.rank_of_pair]
        symbols = byte_symbols()
        self.byte_id = np.array([self.id_of[s] for s in symbols], "int32")
        self.last_byte_id = np.array([self.id_of[s + WORD_END] for s in symbols], "int32")
        self.words: dict[str, bytes] = {}
        self.strings: dict[str, bytes] = {}
        self.kept = 0

    def _keep(self, known: dict[str, bytes], texts: list[str], ids: list[bytes]) -> None:
        known.update(zip(texts, ids))
        self.kept += sum(map(len, texts)) + sum(map(len, ids)) + ENTRY_BYTES * len(texts)

    @staticmethod
    def _pair(left, right):
        return left * (1 << 32) + right

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of every word as 32-bit integers, merging all words together."""
        if not words:
            return []
        # One row of symbols, each word followed by a gap; gaps and symbols merged away are negative.
        sizes = np.fromiter(map(len, words), "int64", len(words))
        ends = np.cumsum(sizes + 1) - 1
        raw = np.frombuffer(b"\0".join(words) + b"\0", "uint8")
        ids = self.byte_id[raw]
        ids[ends - 1] = self.last_byte_id[raw[ends - 1]]
        ids[ends] = GAP
        following = np.arange(1, len(ids) + 1, dtype="int32")
        previous = np.arange(-1, len(ids) - 1, dtype="int32")
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def index(at: np.ndarray) -> None:
            """Enter the pairs that begin at the given positions under their ranks."""
            left, right = ids[at], ids[following[at]]
            at, left, right = (x[(left >= 0) & (right >= 0)] for x in (at, left, right))
            pair = self._pair(left.astype("int64"), right)
            near = np.minimum(np.searchsorted(self.sorted_pairs, pair), len(self.pairs) - 1)
            known = self.sorted_pairs[near] == pair
            at, rank = at[known], self.rank_of_pair[near[known]]
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            cuts = np.flatnonzero(np.diff(rank)) + 1
            bounds = [0, *cuts.tolist(), len(rank)] if len(rank) else []
            for r, start, end in zip(rank[bounds[:-1]].tolist(), bounds, bounds[1:]):
                if r in places:
                    places[r].append(at[start:end])
                else:
                    places[r] = [at[start:end]]
                    heapq.heappush(active, r)

        for start in range(0, len(ids) - 1, INDEX_STEP):
            index(np.arange(start, min(start + INDEX_STEP, len(ids) - 1), dtype="int32"))
        while active:
            rank = heapq.heappop(active)
            found = places.pop(rank)
            at = np.unique(np.concatenate(found)) if len(found) > 1 else found[0]
            left, right = divmod(int(self.pairs[rank]), 1 << 32)
            after = following[at]
            there = (ids[at] == left) & (ids[after] == right)  # else another merge took one of the two
            at, after = at[there], after[there]
            if left == right and len(at) > 1:  # of pairs that overlap in a run, every second one merges
                first = np.concatenate([[True], at[1:] != after[:-1]])
                nth = np.arange(len(at))
                even = (nth - np.maximum.accumulate(np.where(first, nth, 0))) % 2 == 0
                at, after = at[even], after[even]
            ids[at], ids[after] = self.merged[rank], TAKEN
            beyond = following[after]
            following[at], previous[beyond] = beyond, at
            before = previous[at]
            index(np.unique(np.concatenate([at, before[before >= 0]])))
        left_over = ids != TAKEN
        out = ids[left_over]
        stops = np.cumsum(left_over)[ends] - 1
        packed, width = out.tobytes(), out.itemsize
        return [packed[width * a : width * b] for a, b in zip([0, *(stops[:-1] + 1).tolist()], stops.tolist())]

    @staticmethod
    def _strings(text: str | None) -> list[str]:
        """The strings between white space."""
        if not text:
            return []
        return [s for s in regex.split(r"\s+", text) if s] if SEPARATORS.search(text) else text.split()

    def _learn(self, strings: list[str]) -> None:
        """Encode the strings that are not known yet, all in one go."""
        # Each character is lowered by itself: a final sigma is an ordinary sigma here.
        lines = unicodedata.normalize("NFC", "\n".join(strings)).replace("Σ", "σ").lower()
        pieces = PIECE_OR_BREAK.findall(lines)
        self.words["\n"] = BREAK
        new = [p for p in set(pieces) if p not in self.words]
        self._keep(self.words, new, self.encode_words([w.encode() for w in new]))
        # No id has four bytes like those of BREAK, nor do two ids next to each other.
        self._keep(self.strings, strings, b"".join(map(self.words.__getitem__, pieces)).split(BREAK))

    def _learn_special(self, string: str) -> None:
        """Encode a string that holds special tokens, which are taken as they stand."""
        parts = [p for p in self.special_pattern.split(string) if p]
        self._learn([p for p in parts if p not in self.special])
        self.strings[string] = b"".join([self.special[p].to_bytes(4, sys.byteorder) if p in self.special else self.strings[p] for p in parts])

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text."""
        if self.kept > KEPT_BYTES:
            self.strings.clear()
            self.words.clear()
            self.kept = 0
        found: set[str] = set()
        for text in texts:
            found.update(self._strings(text))
        new = [s for s in found if s not in self.strings]
        if new:
            self._learn(new)
        if self.special_pattern:
            for string in self.special_pattern.search("\n".join(new)) and filter(self.special_pattern.search, new) or ():
                self._learn_special(string)
        known = self.strings.__getitem__
        return [np.frombuffer(b"".join(map(known, self._strings(text))), "int32") for text in texts]

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens of the ids with a space between any two."""
        return " ".join(map(self.tokens.__getitem__, ids))


class Codec:
    """Column functions that encode texts and decode ids with one vocabulary file."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            shared = spark.sparkContext.broadcast(Vocabulary(json.load(file)))

        def texts_of(batches: Iterator[pd.Series]) -> Iterator[list[str | None]]:
            """Slices of the texts, each after Arrow has given back what the one before it took."""
            for texts in text_slices(batches, SLICE_CHARS):
                yield texts
                pa.default_memory_pool().release_unused()

        @F.pandas_udf(ArrayType(IntegerType()))
        def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in texts_of(batches):
                yield pd.Series(shared.value.encode(texts), dtype=object)

        @F.pandas_udf("string")
        def decode(ids: pd.Series) -> pd.Series:
            return pd.Series(["" if row is None else shared.value.decode(row.tolist()) for row in ids], dtype=object)

        @F.pandas_udf("ids array<int>, decoded string")
        def encode_and_decode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in texts_of(batches):
                ids = pd.Series(shared.value.encode(texts), dtype=object)
                yield pd.DataFrame({"ids": ids, "decoded": pd.Series([shared.value.decode(row.tolist()) for row in ids], dtype=object)})

        self._encode, self._decode, self._encode_and_decode = encode, decode, encode_and_decode

    def encode(self, text: Column) -> Column:
        """The ids of a text, an array of integers."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """The text of an array of ids."""
        return self._decode(ids)

    def encode_and_decode(self, text: Column) -> Column:
        """A struct of ``ids`` and the text ``decoded`` from them.

        One step does both, so each text goes to Python once and its ids do not go there again.
        """
        return self._encode_and_decode(text)
