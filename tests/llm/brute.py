"""Plain Python answers over small tables, to hold the operators against."""

from __future__ import annotations

import functools
import hashlib
import math
import re
from collections import defaultdict

WHITE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha256(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def kept_lines(docs: list[tuple], min_chars: int = 10) -> list[tuple]:
    """(doc_id, n_lines, n_dropped, kept text) of (doc_id, text) rows."""
    holders = defaultdict(set)
    split = [(i, (t or "").split("\n")) for i, t in docs]
    for i, lines in split:
        for line in lines:
            key = line.strip(WHITE).translate(LOWER)
            if len(key) >= min_chars and i is not None:
                holders[key].add(i)
    out = []
    for i, lines in split:
        kept = [x for x in lines if i is None or not (h := holders.get(x.strip(WHITE).translate(LOWER))) or i == min(h)]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def without_repeats(docs: list[tuple], width: int = 50) -> list[tuple]:
    """(doc_id, bytes, removed, spans, kept bytes) of (doc_id, text) rows."""
    first: dict[bytes, int] = {}
    raw = [(i, (t or "").encode()) for i, t in docs]
    for i, b in raw:
        if i is not None:
            for a in range(len(b) - width + 1):
                key = b[a : a + width]
                first[key] = min(i, first.get(key, i))
    out = []
    for i, b in raw:
        gone = bytearray(len(b))
        for a in range(len(b) - width + 1) if i is not None else ():
            if first[b[a : a + width]] < i:
                gone[a : a + width] = b"\1" * width
        spans = len(re.findall(b"\1+", bytes(gone)))
        out.append((i, len(b), sum(gone), spans, bytes(c for c, g in zip(b, gone) if not g)))
    return out


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1)))


def components(docs: list[tuple]) -> list[tuple]:
    """(doc_id, number of shingles, smallest linked doc_id) of (doc_id, text) rows."""
    rows = [(i, shingles(t)) for i, t in docs]
    parent = {i: i for i, _ in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    holders = defaultdict(list)
    for n, (_, s) in enumerate(rows):
        for x in s:
            holders[x].append(n)
    for n, (i, s) in enumerate(rows):
        shared = defaultdict(int)
        for x in s:
            for m in holders[x]:
                if m < n:
                    shared[m] += 1
        for m, k in shared.items():
            if 100 * k >= 80 * (len(s) + len(rows[m][1]) - k):
                a, b = sorted((root(i), root(rows[m][0])))
                parent[b] = a
    return [(i, len(s), root(i)) for i, s in rows]


def best_products(rows: list[tuple], every: int = 100, k: int = 10) -> list[tuple]:
    """(query id, rank, id, score) over (vec_id, embedding) rows."""
    whole = [(i, [math.floor(1024 * float(x)) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, v in whole:
        if q % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in whole if i != q)
            out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])]
    return out


def runs(words: list, min_length: int = 24) -> list[tuple]:
    """(start, length, period) of every stretch that repeats its words at least three times."""
    found: dict[tuple, int] = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at > start and at + period - start >= max(min_length, 3 * period):
                found.setdefault((start, at + period), period)
            at += 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


STEP = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}


def cheapest_edits(turns: list[tuple]) -> tuple[int, str]:
    """Cost and letters of the edits for (role, fault) turns: keep, rename (2), delete (3) or insert (2); a kept or renamed truncated turn costs 1 more."""

    @functools.cache
    def best(i: int, state: int, inserted: int = 0) -> tuple[float, str]:
        after = 3 if state == 2 else 2
        options = [(0, "")] if i == len(turns) and state in (0, 3) else []

        def option(letter: str, cost: int, rest: tuple[float, str]) -> None:
            options.append((cost + rest[0], letter + rest[1]))

        if i < len(turns):
            role, fault = turns[i]
            option("D", 3, best(i + 1, state))
            if fault in (None, "truncated"):
                option("R", 2 + bool(fault), best(i + 1, after))
                if (role[:1], state) in STEP:
                    option("K", bool(fault), best(i + 1, STEP[role[:1], state]))
        if inserted < 3:
            option("I", 2, best(i, after, inserted + 1))
        return min(options, default=(math.inf, ""))

    return best(0, 0)


def conversation_report(turns: list[tuple]) -> tuple:
    """(gaps, blank, duplicate, truncated, illegal, cost, edits, digest) of (number, role, text) turns."""
    turns = sorted(((n, " " if r is None else r, " " if t is None else t) for n, r, t in turns), key=lambda x: (x[0] is not None, x))
    faults, seen = [], set()
    for _, role, text in turns:
        last = text.strip(WHITE)[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None)
        seen.add((role, text))
    numbers = {n for n, _, _ in turns if n is not None}
    initials = [r[:1] or " " for _, r, _ in turns]
    cost, edits = cheapest_edits([(r, f) for (_, r, _), f in zip(turns, faults)])
    left, repaired = iter(turns), []
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(left)[1:]
        if edit != "D":
            new = "assistant" if repaired and repaired[-1][0] == "u" else "user"
            repaired.append(f"{role if edit == 'K' else new}:{text}")
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost,
        edits,
        sha256("\n".join(repaired)),
    )
