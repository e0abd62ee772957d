"""Whether the values of a categorical column occur about equally often."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardmart import preset

#: Critical values of the chi-square distribution at 5 percent, by number of categories.
CRITICAL_5_PERCENT = {2: 3.841, 3: 5.991, 4: 7.815, 5: 9.488, 6: 11.070, 7: 12.592, 8: 14.067}


def category_uniformity(clean: DataFrame, domains: Mapping[str, Sequence[str]] = preset.DOMAINS) -> DataFrame:
    """Pearson's chi-square statistic of each column against equal shares of its domain's values.

    All columns are counted in one pass; nulls and values outside the domain are left out.
    """
    counts = clean.agg(*[F.count_if(F.col(c) == v).alias(f"{c}:{i}") for c, values in domains.items() for i, v in enumerate(values)]).first()
    rows = []
    for column, values in domains.items():
        found = [counts[f"{column}:{i}"] for i in range(len(values))]
        total, expected = sum(found), sum(found) / len(found)
        statistic = sum((n - expected) ** 2 for n in found) / expected if total else None
        rows.append((column, len(values), total, statistic, statistic <= CRITICAL_5_PERCENT[len(values)] if total else None))
    return clean.sparkSession.createDataFrame(rows, "column_name string, value_count int, row_count long, chi_square double, is_uniform boolean")
