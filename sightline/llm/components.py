"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from sightline.llm.staging import stage


#: Parts into which the neighbours of a node are dealt when they meet the least of them.
SALTS = 8


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """Edges (u, v) with the least of ``u`` and its neighbours as ``m``.

    The least one is a single value for each node, so it is sent to several parts, and the centre of a large star
    does not gather all its neighbours in one task.
    """
    least = edges.groupBy(F.col("u").alias("_u")).agg(F.min("v").alias("_v"))
    least = least.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    same = (F.col("u") == F.col("_u")) & (F.pmod(F.hash("v"), F.lit(SALTS)) == F.col("_salt"))
    return edges.join(least, same).select("u", "v", F.least("u", "_v").alias("m"))


def _fingerprint(edges: DataFrame) -> Row:
    return edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each node reaches: ``node`` and ``component``.

    ``links`` has two id columns, in any direction and order, with repeats;
    nodes without a link to another node are not returned. Large-star and
    small-star steps alternate until nothing changes. Each hangs a node's
    neighbours on the least of them, so the graph becomes a set of stars in a
    number of steps that grows with the logarithm of its size. Links that are
    stars already take one step. Both steps are written, which keeps their plans small.
    """
    a, b = links.columns[:2]
    edges = stage(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u != v").distinct(),
                  "component_edges")
    state = _fingerprint(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = stage(_least_neighbour(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                      .distinct(), "component_edges")
        small = _least_neighbour(large)
        edges = stage(small.select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                                     F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
                      .select("e.*").filter("u != v").distinct(), "component_edges")
        now = _fingerprint(edges)
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        state = now
