"""A run-length grammar of a sequence, and how far two of its places read alike.

The grammar comes from recompression: rounds that write each block of equal symbols as one symbol
take turns with rounds that write pairs as one symbol. Both depend only on the symbols themselves, so
equal stretches are written alike wherever they stand. Two places are compared by climbing to symbols
that stand for ever longer stretches, and down again where those differ: some steps a round, however
long the common stretch is.
"""

from __future__ import annotations

import numpy as np

from wardmart.llm.hashing import mixed


class Grammar:
    """The rounds of recompression over ``symbols``, whose first and last one occur nowhere else."""

    def __init__(self, symbols: np.ndarray):
        self.symbols = [np.unique(symbols, return_inverse=True)[1]]
        #: Per round: which symbol above holds each one, and where those of each symbol above begin.
        self.above: list[np.ndarray] = []
        self.below: list[np.ndarray] = []
        while len(self.symbols[-1]) > 2:
            self._write_blocks()
            self._write_pairs()

    def _write(self, begins: np.ndarray, first: np.ndarray, second: np.ndarray) -> None:
        """Add a round: where its symbols begin, and two numbers that tell them apart."""
        self.above.append(np.cumsum(begins) - 1)
        self.below.append(np.append(np.flatnonzero(begins), len(begins)))
        self.symbols.append(np.unique(first * (int(second.max()) + 1) + second, return_inverse=True)[1])

    def _write_blocks(self) -> None:
        """Write each block of equal symbols as one."""
        now = self.symbols[-1]
        begins = np.append(True, now[1:] != now[:-1])
        at = np.flatnonzero(begins)
        self._write(begins, now[at], np.diff(at, append=len(now)))

    def _write_pairs(self) -> None:
        """Write a left and a right symbol that meet as one. Half of all symbols are left ones, whichever half makes more pairs."""
        now = self.symbols[-1]
        left = (mixed(now.astype("uint64") + (np.uint64(len(self.symbols)) << np.uint64(40))) & np.uint64(1)).astype(bool)
        pairs = max((left[:-1] & ~left[1:], ~left[:-1] & left[1:]), key=np.count_nonzero)
        begins = np.append(True, ~pairs)
        at = np.flatnonzero(begins)
        self._write(begins, now[at], np.where(np.append(pairs, False), np.append(now[1:], 0) + 1, 0)[at])

    def common(self, a: int, b: int, step: int) -> int:
        """How many symbols are equal from the places ``a`` and ``b`` on, to the right (``step`` 1) or to the left (-1)."""
        start, level, climbing = a, 0, True
        while True:
            symbols = self.symbols[level]
            if level < len(self.above):
                above, below = self.above[level], self.below[level]
                if climbing and above[a - step] != above[a] and above[b - step] != above[b]:
                    a, b, level = above[a], above[b], level + 1
                    continue
            if symbols[a] == symbols[b]:
                size = 1
                if level % 2 == 0 and level < len(self.above):  # the rest of a block at once
                    size = min(below[above[x] + 1] - x if step > 0 else x - below[above[x]] + 1 for x in (a, b))
                a, b = a + step * size, b + step * size
            elif level:
                level, climbing = level - 1, False
                below = self.below[level]
                a, b = (below[a], below[b]) if step > 0 else (below[a + 1] - 1, below[b + 1] - 1)
            else:
                return int(abs(a - start))
