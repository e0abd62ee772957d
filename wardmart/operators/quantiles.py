"""Exact quantiles of several columns at once, with linear interpolation between the closest ranks.

Spark's ``percentile`` keeps a map of every distinct value of a column in one buffer, which for unrounded
amounts grows with the data. Here each wanted rank is closed in instead: approximate quantiles give cuts
just below and above it, one scan counts the values around all cuts of all columns, and what lies between
two cuts is a few ten-thousandths of the table. Once the values left are few, they are fetched and the rank
is read off. The number of jobs depends neither on the number of columns nor on that of quantiles.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# percentile_approx errs by at most 1 / _ACCURACY of all ranks; the cuts allow twice that.
_ACCURACY = 10_000
_MARGIN = 2 / _ACCURACY

# So many values are fetched at most, over all columns; while more are left, another round of cuts follows.
_FETCHED = 20_000


@dataclass(frozen=True)
class _Gap:
    """The values of a column strictly between two cuts (None: no cut), and the wanted ranks among them."""

    column: str
    low: float | None
    high: float | None
    before: int
    inside: int
    ranks: tuple[int, ...]

    def values(self) -> Column:
        """The column where it lies in the gap, else null."""
        v = F.col(self.column)
        ends = [v > F.lit(self.low)] if self.low is not None else []
        ends += [v < F.lit(self.high)] if self.high is not None else []
        return F.when(reduce(and_, ends, v.isNotNull()), v)

    def cuts(self) -> Column:
        """Approximate quantiles of the gap's values on both sides of each wanted rank."""
        return _cuts(self.values(), [(rank - self.before + 0.5) / self.inside for rank in self.ranks])


def _cuts(values: Column, probs: Sequence[float]) -> Column:
    near = sorted({min(1.0, max(0.0, p + d)) for p in probs for d in (-_MARGIN, _MARGIN)})
    return F.percentile_approx(values, near, _ACCURACY)


def interpolate(lo_value: float, hi_value: float, frac: float) -> float:
    """Linear interpolation between the two closest ranks."""
    if frac == 0.0 or lo_value == hi_value:
        return float(lo_value)
    return float(lo_value + (hi_value - lo_value) * frac)


def exact_quantiles(df: DataFrame, column: str, probs: Sequence[float]) -> dict[float, float | None]:
    """Exact quantiles of the known values of one column; ``{p: value}`` (None when there are none)."""
    return quantiles_of_columns(df, {column: F.col(column)}, probs)[column]


def quantiles_of_columns(
    df: DataFrame, columns: Mapping[str, Column], probs: Sequence[float]
) -> dict[str, dict[float, float | None]]:
    """Exact quantiles of each named expression over ``df``; ``{name: {p: value}}``. Null and NaN take no part."""
    # Adding 0.0 makes -0.0 and 0.0 the same value.
    known = {name: F.nanvl(c.cast("double") + F.lit(0.0), F.lit(None).cast("double")) for name, c in columns.items()}
    values = df.select(*[c.alias(name) for name, c in known.items()])
    first = values.agg(*[F.struct(F.count(name).alias("n"), _cuts(F.col(name), probs).alias("cuts")).alias(name) for name in columns]).first()
    places = {name: [(p, *_closest_ranks(p, first[name]["n"])) for p in probs] for name in columns if first[name]["n"]}
    gaps = [
        _Gap(name, None, None, 0, first[name]["n"], tuple(sorted({r for _, low, high, _ in wanted for r in (low, high)})))
        for name, wanted in places.items()
    ]
    cuts = [first[gap.column]["cuts"] for gap in gaps]
    found: dict[tuple[str, int], float] = {}
    while sum(gap.inside for gap in gaps) > _FETCHED:
        gaps = _narrowed(values, gaps, cuts, found)
        if sum(gap.inside for gap in gaps) > _FETCHED:
            cuts = list(values.agg(*[gap.cuts().alias(f"g{i}") for i, gap in enumerate(gaps)]).first())
    _fetch(values, gaps, found)
    return {
        name: {p: interpolate(found[name, low], found[name, high], part) for p, low, high, part in places[name]}
        if name in places
        else dict.fromkeys(probs)
        for name in columns
    }


def _closest_ranks(p: float, n: int) -> tuple[int, int, float]:
    """The ranks (from 0) on both sides of quantile ``p`` among ``n`` values, and the way between them."""
    place = p * (n - 1)
    low = math.floor(place)
    return low, min(low + 1, n - 1), place - low


def _narrowed(values: DataFrame, gaps: list[_Gap], cuts: list[Sequence[float]], found: dict[tuple[str, int], float]) -> list[_Gap]:
    """Split each gap at its cuts, keep the parts that hold wanted ranks, and note ranks that a cut itself takes."""
    pairs = [(gap, cut) for gap, own in zip(gaps, cuts) for cut in sorted(set(own))]
    counts = values.agg(
        *[c.alias(f"{side}{i}") for i, (gap, cut) in enumerate(pairs) for side, c in (
            ("below", F.count_if(F.col(gap.column) < F.lit(cut))), ("upto", F.count_if(F.col(gap.column) <= F.lit(cut))))]
    ).first()
    parts: dict[tuple, list[int]] = {}
    for gap in gaps:
        around = [(cut, counts[f"below{i}"], counts[f"upto{i}"]) for i, (of, cut) in enumerate(pairs) if of is gap]
        for rank in gap.ranks:
            low, before, high, after = gap.low, gap.before, gap.high, gap.before + gap.inside
            for cut, below, upto in around:
                if upto <= rank:
                    low, before = cut, upto
                elif below <= rank:
                    found[gap.column, rank] = cut
                    break
                else:
                    high, after = cut, below
                    break
            if (gap.column, rank) not in found:
                parts.setdefault((gap.column, low, high, before, after - before), []).append(rank)
    return [_Gap(*part, tuple(ranks)) for part, ranks in parts.items()]


def _fetch(values: DataFrame, gaps: list[_Gap], found: dict[tuple[str, int], float]) -> None:
    """Read the wanted ranks off the values left in the gaps, of which there are at most ``_FETCHED``."""
    if not gaps:
        return
    left = F.array(*[F.struct(F.lit(i).alias("gap"), gap.values().alias("v")) for i, gap in enumerate(gaps)])
    counted = values.select(F.inline(left)).where(F.col("v").isNotNull()).groupBy("gap", "v").agg(F.count(F.lit(1)).alias("n"))
    place = [gap.before for gap in gaps]
    for i, v, n in sorted(counted.collect()):
        found |= {(gaps[i].column, rank): v for rank in gaps[i].ranks if place[i] <= rank < place[i] + n}
        place[i] += n
