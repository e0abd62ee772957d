"""Where pieces of given lengths go so that they fill few sequences of one capacity.

The plan is made from the number of pieces of each length alone, by linear grouping: large lengths,
above a quarter of the capacity, are cut into groups of equal numbers and rounded up to the longest of
their group. For these few sizes, a linear programme chooses how many sequences hold which
combination. Real pieces then take the places of their group, and everything left, the small lengths
above all, goes where the least room remains. Pieces of one length are interchangeable, so all of this
moves whole ranges of pieces, and its cost depends on the capacity but not on the number of pieces.
"""

from __future__ import annotations

import bisect
from collections import defaultdict

import numpy as np

#: Steps after which the linear programme is left as it stands; every step's result is a valid plan.
MOST_STEPS = 2000


def best_combination(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> np.ndarray:
    """How often to take each size so that the sum fits and is worth most."""
    most = np.zeros(capacity + 1)
    chosen = []
    for _ in range(capacity // int(sizes.min())):
        value = np.full((len(sizes), capacity + 1), -np.inf)
        for j, size in enumerate(sizes):
            value[j, size:] = most[: capacity + 1 - size] + worth[j]
        best = value.argmax(axis=0)
        better = value[best, np.arange(capacity + 1)] > most
        chosen.append(np.where(better, best, -1))
        most = np.where(better, value[best, np.arange(capacity + 1)], most)
    taken, room = np.zeros(len(sizes), int), capacity
    for best in reversed(chosen):
        if best[room] >= 0:
            taken[best[room]] += 1
            room -= sizes[best[room]]
    return taken


def combinations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Combinations of sizes and how many sequences to fill with each; no size is used more often than demanded.

    Column generation: start with one size a sequence, and exchange a combination for a better one while there is any.
    """
    used = np.diag(capacity // sizes).astype(float)
    amounts = demand / used.diagonal()
    for _ in range(MOST_STEPS):
        new = best_combination(sizes, worth := np.linalg.solve(used.T, np.ones(len(sizes))), capacity)
        if new @ worth < 1 + 1e-9:
            break
        change = np.linalg.solve(used, new.astype(float))
        falls = change > 1e-9
        steps = np.where(falls, amounts / np.where(falls, change, 1), np.inf)
        out = int(steps.argmin())
        amounts = np.maximum(amounts - steps[out] * change, 0)
        used[:, out], amounts[out] = new, steps[out]
    return [(used[:, i].round().astype(int), int(amounts[i] + 1e-6)) for i in range(len(sizes))]


class Plan:
    """Ranges of pieces with the sequences they go to. ``numbers[n]`` is the number of pieces of length n."""

    def __init__(self, numbers: np.ndarray, groups: int = 128):
        self.capacity = len(numbers) - 1
        self.sequences = 0
        self.next_rank = np.zeros(len(numbers), int)
        self.left = numbers.astype(int)
        #: (length, first rank, pieces, first sequence, offset) of every range.
        self.ranges: list[tuple[int, int, int, int, int]] = []
        #: Ranges of sequences (first, number) by the room left in them.
        self.room: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.rooms: list[int] = []
        self._place_large(groups)
        self._place_rest()

    def _take(self, length: int, number: int, sequence: int, offset: int) -> None:
        self.ranges.append((length, int(self.next_rank[length]), number, sequence, offset))
        self.next_rank[length] += number
        self.left[length] -= number

    def _open(self, number: int, room: int) -> int:
        """Add sequences that are filled up to ``room``."""
        first = self.sequences
        self.sequences += number
        self._keep(first, number, room)
        return first

    def _keep(self, first: int, number: int, room: int) -> None:
        if not room:
            return
        if not self.room[room]:
            bisect.insort(self.rooms, room)
        self.room[room].append((first, number))

    def _place_large(self, groups: int) -> None:
        """Fill sequences with combinations of rounded lengths, with real pieces in their places."""
        lengths = np.arange(self.capacity - 1, self.capacity // 4, -1)  # a full piece is a sequence of its own
        total = int(self.left[lengths].sum())
        if not total:
            return
        # The pieces from the longest down, cut where a group ends: members[g] lists [length, pieces].
        ends = np.cumsum(self.left[lengths])
        few = np.count_nonzero(self.left[lengths]) <= groups  # then each length is a group, and none is rounded
        cuts = np.unique(np.append(0, ends)) if few else np.unique(np.linspace(0, total, groups + 1).astype(int))
        bounds = np.unique(np.concatenate([cuts, ends]))
        members: dict[int, list[list[int]]] = defaultdict(list)
        for a, b in zip(bounds, bounds[1:]):
            members[int(np.searchsorted(cuts, a, "right")) - 1].append([int(lengths[np.searchsorted(ends, a, "right")]), int(b - a)])
        sizes = {}
        for g in sorted(members):  # groups of the same longest length are one size
            sizes.setdefault(members[g][0][0], []).extend(members[g])
        slots = list(sizes.values())
        demand = np.array([sum(n for _, n in s) for s in slots], float)
        for taken, number in combinations(np.array(list(sizes)), demand, self.capacity):
            places = [slots[g] for g in np.flatnonzero(taken) for _ in range(taken[g])]
            while number and all(places):
                # As many sequences as have the same lengths in all places; a size taken twice shares its pieces.
                same = max(1, min(number, *(p[0][1] // sum(q is p for q in places) for p in places)))
                offset, first = 0, self.sequences
                for place in places:
                    if not place:
                        break
                    length = place[0][0]
                    self._take(length, same, first, offset)
                    offset += length
                    place[0][1] -= same
                    if not place[0][1]:
                        place.pop(0)
                self._open(same, self.capacity - offset)
                number -= same

    def _place_rest(self) -> None:
        """Put each piece, from the longest down, where it leaves the least room."""
        for length in range(self.capacity, 0, -1):
            while self.left[length]:
                at = bisect.bisect_left(self.rooms, length)
                if at == len(self.rooms):
                    self._open(-(-int(self.left[length]) // (self.capacity // length)), self.capacity)
                    continue
                room = self.rooms[at]
                first, number = self.room[room].pop()
                if not self.room[room]:
                    del self.rooms[at]
                fill = min(number, int(self.left[length]))
                self._take(length, fill, first, self.capacity - room)
                if fill < number:
                    self._keep(first + fill, number - fill, room)
                self._keep(first, fill, room - length)
