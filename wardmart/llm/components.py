"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardmart.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: columns ``id`` and ``component``.

    ``links`` has the columns ``a`` and ``b``. Every round, each id takes the smallest label among its
    neighbours and then that label's own label, so long chains shrink by half or more per round. Labels
    live in tables of the shared checkpoint folder; only their number of changes reaches the driver.
    """
    both = staged(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "links")
    labels = staged(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near")).select("id", F.least("id", "near").alias("component")), "labels")
    while True:
        near = both.join(labels.select(F.col("id").alias("b"), "component"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "id").select("id", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        jump = labels.select(F.col("id").alias("component"), F.col("component").alias("beyond"))
        new = lower.join(jump, "component", "left").select("id", "old", F.least("component", "beyond").alias("component"))
        new = staged(new, "labels")
        labels = new.select("id", "component")
        if new.where("component != old").isEmpty():
            return labels
