"""Exact deduplication in file order and gap-free surrogate keys.

File order is ``source_file`` then ``line_no``. Deduplication is one aggregation keyed on the 15
data columns (nulls group together, as they should for "same record"); the partial, map-side
aggregation collapses even a very large group of copies before the shuffle. Keys come from positions
within stretches of each file, never from a single-partition window over the records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardmart import preset
from wardmart.operators.ranking import decode_file_position, file_index, with_file_position, with_file_rank

RECORD_COLUMNS = ("source_file", "line_no", *preset.DATA_COLUMNS, "received_at")


def dedup_exact(typed: DataFrame, data_columns: Sequence[str] = preset.DATA_COLUMNS) -> DataFrame:
    """One row per distinct record over ``data_columns``, from its first occurrence in file order.

    Lineage and ``received_at`` are those of the first occurrence; lines landed twice collapse like
    any repeat. The result does not depend on how the input is partitioned.
    """
    files = file_index(typed)
    positioned = with_file_position(typed, files)
    grouped = positioned.groupBy(*data_columns).agg(
        F.min("_file_pos").alias("_pos"), F.min_by("received_at", "_file_pos").alias("received_at")
    )
    return decode_file_position(grouped, files, "_pos").select(*RECORD_COLUMNS)


def assign_admission_ids(
    records: DataFrame, start: int = 0, key: str = "admission_id", num_partitions: int | None = None
) -> DataFrame:
    """Add ``key`` = ``start`` + 1 + number of records before it in file order (ids without gaps)."""
    ranked = with_file_rank(records, "_rank", num_partitions=num_partitions)
    cols = [c for c in records.columns]
    return ranked.select((F.col("_rank") + F.lit(start + 1)).cast("long").alias(key), *cols)
