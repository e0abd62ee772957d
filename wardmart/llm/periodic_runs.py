"""Stretches of a text that repeat the same words over and over, and the text without the repeats.

A run is a stretch of consecutive words with smallest period q, at least three periods and
``min_length`` words long, that no neighbouring word extends. Where a run of period q stands, the q words
from one of the places 0, q, 2q, ... on come again right after, so only such pairs of places
are looked at: for all periods together, about n log n of them in a text of n words. How far a pair's
period reaches to both sides is read from a run-length grammar (``recompression``), in some steps for
each of its rounds.

Texts are read in slices within each task; nothing is shuffled. Defined results for odd input: a null or
empty text has no runs and collapses to the empty string; an empty table gives an empty table; repeated
rows get equal results; other columns are left alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from wardmart.llm.hashing import ODD, mixed, window_hashes
from wardmart.llm.recompression import Grammar
from wardmart.llm.slices import text_slices

#: Characters looked at together; a longer text goes by itself.
SLICE_CHARS = 2_000_000
#: Pairs of places compared at once.
PAIRS_AT_ONCE = 1 << 20


def words_of(text: str | None) -> list[bytes]:
    """The words of a text: what stands between spaces, tabs and line breaks of ASCII."""
    return (text or "").encode().split()


def grid_pairs(hashes: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods where a whole period of words, or ``width`` if that is more, is the same as a period later.

    ``hashes`` are those of the ``width`` words from each place on. Pairs come by ascending period and place, and places lie
    as far apart as the stretches compared. Periods from twice the width on are compared by hashes of twice the width.
    """
    n, low = len(hashes) + width - 1, 1
    while 3 * low <= n:
        high = min(2 * width, n // 3 + 1)
        periods = np.arange(low, high)
        steps = np.maximum(periods, width)
        counts = np.maximum(n - periods - steps, -1) // steps + 1
        ends = np.cumsum(counts)
        first = 0
        while first < len(periods):
            before = int(ends[first] - counts[first])
            last = max(first + 1, int(np.searchsorted(ends, before + PAIRS_AT_ONCE, "right")))
            part = slice(first, last)
            nth = np.arange(before, int(ends[last - 1])) - np.repeat(ends[part] - counts[part], counts[part])
            step, period = np.repeat(steps[part], counts[part]), np.repeat(periods[part], counts[part])
            place = nth * step
            same = hashes[place] == hashes[place + period]
            place, rest, period = place[same], step[same] - width, period[same]
            same = hashes[place + rest] == hashes[place + rest + period]  # the two hashes cover the stretch
            yield place[same], period[same]
            first = last
        with np.errstate(over="ignore"):
            hashes = mixed(hashes[:-width] * ODD + hashes[width:])
        low, width = high, 2 * width


def find_runs(grammar: Grammar, origin: int, hashes: np.ndarray, min_length: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in the text that begins at ``origin`` of the grammar's sequence."""
    width = min_length // 3
    runs, stretches, n = [], [], len(hashes) + width

    def pass_over(pairs: np.ndarray, waiting: np.ndarray, stretch: tuple[int, int, int]) -> None:
        """Leave out the pairs inside a known stretch whose period is a multiple of its own: they reach no further."""
        start, end, period = stretch
        least, most = max(int(pairs[0]) // n, period), min(int(pairs[-1]) // n, end - start - 1)
        multiples = np.arange(-(-least // period) * period, most + 1, period)
        a, b = np.searchsorted(pairs, multiples * n + start), np.searchsorted(pairs, multiples * n + end - multiples)
        for i in np.flatnonzero(a < b):
            waiting[a[i] : b[i]] = False

    for places, periods in grid_pairs(hashes, width):
        if not len(places):
            continue
        pairs, waiting = periods * n + places, np.ones(len(places), bool)
        for stretch in stretches:
            pass_over(pairs, waiting, stretch)
        for i, (place, period) in enumerate(zip(places.tolist(), periods.tolist())):
            if waiting[i]:
                here, there = origin + place, origin + place + period
                start = place - grammar.common(here - 1, there - 1, -1)
                end = place + period + grammar.common(here, there, 1)
                if end - start >= max(min_length, 3 * period):
                    runs.append((start, end - start, period))
                stretches.append((start, end, period))
                pass_over(pairs, waiting, stretches[-1])
    return sorted(runs)


def with_repeats(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The owners that have one of the hashes twice."""
    with np.errstate(over="ignore"):
        keys = mixed(hashes + owner.astype("uint64") * ODD)
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return owner[:0]
    near = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return np.unique(owner[twice[near] == keys])


def runs_of_texts(texts: list[list[bytes]], min_length: int) -> dict[int, list[tuple[int, int, int]]]:
    """The runs of every text that has any, by its place in the list."""
    width = min_length // 3

    def in_a_row(chosen: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """The words of the chosen texts as numbers, and where each text begins; a number of its own stands before and after each."""
        sizes = np.array([len(texts[i]) for i in chosen])
        origins = np.cumsum(sizes + 1) - sizes
        row = np.zeros(int(origins[-1] + sizes[-1] + 1), "int64")
        between = np.append(origins - 1, len(row) - 1)
        row[between] = -1 - np.arange(len(between))
        row[row == 0] = pa.array(list(chain.from_iterable(texts[i] for i in chosen)), pa.large_binary()).dictionary_encode().indices.to_numpy()
        return row, origins

    chosen = [i for i, words in enumerate(texts) if len(words) >= min_length]
    if not chosen:
        return {}
    row, _ = in_a_row(chosen)
    owner = np.cumsum(row < 0)[: len(row) - width + 1] - 1
    # Hashes that reach over a text's end hold a number that occurs once, so they have no equal.
    chosen = [chosen[i] for i in with_repeats(window_hashes(row, width), owner)]
    if not chosen:
        return {}
    row, origins = in_a_row(chosen)
    grammar, hashes = Grammar(row), window_hashes(row, width)
    found = {i: find_runs(grammar, int(at), hashes[at : at + len(texts[i]) - width + 1], min_length) for i, at in zip(chosen, origins)}
    return {i: runs for i, runs in found.items() if runs}


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words with one space between any two, without those that a run holds after its first period."""
    if runs:
        repeated = np.zeros(len(words), bool)
        for start, length, period in runs:
            repeated[start + period : start + length] = True
        words = [words[i] for i in np.flatnonzero(~repeated)]
    return b" ".join(words).decode()


def periodic_runs(text: Column, min_length: int = 24) -> Column:
    """The runs of a text and what is left of it when each run keeps only its first period.

    A struct of ``runs``, an array of structs (``start``, ``length``, ``period``) counted in words and
    ordered by start and period, and the text ``collapsed``.
    """

    @F.pandas_udf("starts array<long>, lengths array<long>, periods array<long>, collapsed string")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in text_slices(batches, SLICE_CHARS):
            words = [words_of(text) for text in texts]
            runs = runs_of_texts(words, min_length)
            rows = [(*(list(x) for x in zip(*runs[i])), collapsed(w, runs[i])) if i in runs else ([], [], [], collapsed(w, [])) for i, w in enumerate(words)]
            yield pd.DataFrame(rows, columns=["starts", "lengths", "periods", "collapsed"])

    found = find(text)
    zipped = F.arrays_zip(found["starts"].alias("start"), found["lengths"].alias("length"), found["periods"].alias("period"))
    return F.struct(zipped.alias("runs"), found["collapsed"].alias("collapsed"))
