"""Vectorised hashes over bytes, and compact blocks of postings dealt out by hash."""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import zstandard

ODD = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * MIX
    h = (h ^ (h >> np.uint64(32))) * MIX
    return h ^ (h >> np.uint64(32))


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """The hash of the ``width`` values from each place of ``data`` on."""
    part, factor, size = data.astype("uint64") + np.uint64(1), ODD, 1
    whole, reach, whole_factor = None, 0, np.uint64(1)
    with np.errstate(over="ignore"):
        while True:
            if width & size:
                if whole is None:
                    whole = part
                else:
                    n = min(len(whole), len(part) - reach)
                    whole = whole[:n] + part[reach : reach + n] * whole_factor
                reach += size
                whole_factor = whole_factor * factor
            if reach == width:
                return mixed(whole)
            part = part[:-size] + part[size:] * factor
            factor, size = factor * factor, size * 2


def leftmost_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest of the ``width`` values from each place on lies; the first of equal ones."""
    low, at, size = values, np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        take = low[step:] < low[:-step]
        low, at = np.where(take, low[step:], low[:-step]), np.where(take, at[step:], at[:-step])
        size += step
    return at


def packed(**columns: np.ndarray) -> bytes:
    """Compressed columns; the bytes of equal rank lie together, as most of the high ones are alike."""
    planes = {k: (v.dtype.str, np.ascontiguousarray(v).view("uint8").reshape(len(v), v.itemsize).T.tobytes()) for k, v in columns.items()}
    return zstandard.compress(pickle.dumps(planes, protocol=5), 1)


def unpacked(block: bytes) -> dict[str, np.ndarray]:
    planes = pickle.loads(zstandard.decompress(block))
    return {k: np.frombuffer(v, "uint8").reshape(np.dtype(t).itemsize, -1).T.copy().view(t).ravel() for k, (t, v) in planes.items()}


def by_bucket(bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket that occurs with the places of its rows, in their order."""
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order])) + 1
    for part in np.split(order, cuts) if len(order) else ():
        yield int(bucket[part[0]]), part
