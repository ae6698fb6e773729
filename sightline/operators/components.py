"""Groups of things that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.sources.tables import write_and_read


def linked_groups(links: DataFrame) -> DataFrame:
    """The least name that each name reaches: ``node`` and ``component``.

    ``links`` has the text columns ``a`` and ``b``, in any direction, with repeats. Every node takes the least
    name among its own and its neighbours' groups, then that group's own group, until nothing changes; the
    second step halves the way that is left, so few steps are needed.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = write_and_read(both.distinct(), "linked_groups_links")
    groups = both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("component"))
    groups = write_and_read(groups, "linked_groups")
    while True:
        offered = (both.join(groups, F.col("b") == F.col("node")).groupBy(F.col("a").alias("_node"))
                   .agg(F.min("component").alias("_offered")))
        nearer = groups.join(offered, F.col("node") == F.col("_node")).select(
            "node", F.col("component").alias("_before"), F.least("component", "_offered").alias("_near"))
        own = groups.select(F.col("node").alias("_near"), F.col("component").alias("_far"))
        moved = write_and_read(nearer.join(own, "_near").select("node", "_before", F.col("_far").alias("component")),
                               "linked_groups")
        groups = moved.select("node", "component")
        if moved.filter("component != _before").isEmpty():
            return groups
