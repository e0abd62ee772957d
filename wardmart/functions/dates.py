"""Date expressions: strict ISO parsing and integer calendar keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_iso_date(text: Column) -> Column:
    """Parse text that is exactly ``yyyy-MM-dd`` and names a real calendar date; else null.

    The shape is checked first, so surrounding spaces, one-digit months or a five-digit year give
    null instead of being accepted by the lenient cast; ``try_cast`` turns impossible dates such
    as ``2023-02-30`` into null instead of failing under ANSI mode.
    """
    shaped = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    return F.when(shaped, text.try_cast("date")).otherwise(F.lit(None).cast("date"))


def date_key(d: Column) -> Column:
    """``year * 10000 + month * 100 + day`` as int; null for a null date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")
