"""Near-duplicate embeddings by dual traversal of cover trees.

Vectors with one label are compared, as points on the unit sphere. Equal vectors
are one point. Points are dealt to shards of bounded size, each with a cover tree:
every level covers the points of a node by balls of half the radius. Two trees are
walked together from their roots, and a pair of nodes is left out when their
covering radii show that no point of one is near enough to a point of the other.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.components import connected_components
from sightline.llm.staging import stage, table

COSINE = 0.98
#: Points in a shard, about.
SHARD = 2048
#: Below this radius a node's points are its children.
LEAST_RADIUS = 2.0 ** -12

_KEYS = ["label", "size"]


class CoverTree:
    """Nodes over unit vectors; a node without children is one point."""

    def __init__(self, points: np.ndarray):
        self.points, self.centre, self.reach, self.children = points, [], [], []
        self._node(np.arange(len(points)), 0, 2.0)

    def _node(self, members: np.ndarray, centre: int, radius: float) -> int:
        node = len(self.centre)
        reach = 0.0 if len(members) == 1 else float(np.sqrt(self._squares(members, centre).max()))
        self.centre.append(centre)
        self.reach.append(reach)
        self.children.append(np.empty(0, dtype=int))
        children = []
        if len(members) > 1 and radius < LEAST_RADIUS:
            children = [self._node(members[i:i + 1], members[i], 0) for i in range(len(members))]
        elif len(members) > 1:
            while len(members):
                near = self._squares(members, centre) <= (radius / 2) ** 2
                near |= members == centre
                children.append(self._node(members[near], centre, radius / 2))
                members = members[~near]
                centre = members[0] if len(members) else centre
        self.children[node] = np.array(children, dtype=int)
        return node

    def _squares(self, members: np.ndarray, centre: int) -> np.ndarray:
        return np.maximum(2 - 2 * self.points[members] @ self.points[centre], 0)

    def finished(self) -> CoverTree:
        self.centre, self.reach = np.array(self.centre), np.array(self.reach)
        return self


def near_pairs(one: CoverTree, two: CoverTree, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a point of each tree with at least this cosine."""
    distance, found = np.sqrt(2 - 2 * cosine) + 1e-6, [(np.empty(0, int), np.empty(0, int))]
    open_pairs = [(0, 0)]
    while open_pairs:
        a, b = open_pairs.pop()
        a, b = (tree.children[n] if len(tree.children[n]) else np.array([n]) for tree, n in ((one, a), (two, b)))
        dots = one.points[one.centre[a]] @ two.points[two.centre[b]].T
        reach = one.reach[a][:, None] + two.reach[b][None, :]
        near = 2 - 2 * dots <= (distance + reach) ** 2
        points = np.array([not len(one.children[n]) for n in a])[:, None] & np.array([not len(two.children[n]) for n in b])
        i, j = np.nonzero(near & points & (dots >= cosine))
        found.append((one.centre[a[i]], two.centre[b[j]]))
        open_pairs += [(a[i], b[j]) for i, j in zip(*np.nonzero(near & ~points))]
    return tuple(np.concatenate(side) for side in zip(*found))


def _trees(key: tuple, rows: pa.Table) -> pa.Table:
    points = np.array(rows["embedding"].to_pylist(), dtype=np.float64)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    tree = pickle.dumps((rows["point"].to_numpy(), rows["copies"].to_numpy(), CoverTree(points).finished()))
    return pa.table({"label": pa.array([key[0].as_py()], pa.int64()),
                     "size": pa.array([key[1].as_py()], pa.int64()),
                     "shard": pa.array([key[2].as_py()], pa.int64()), "tree": pa.array([tree], pa.binary())})


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each pair of shards: how many vectors each linked point is linked with, and the least point it reaches."""
    for batch in batches:
        for first, second, same in zip(batch["first"], batch["second"], batch["same"].to_pylist()):
            ids, copies, one = pickle.loads(first.as_py())
            if same:
                others, other_copies, two = np.empty(0, ids.dtype), np.empty(0, copies.dtype), one
            else:
                others, other_copies, two = pickle.loads(second.as_py())
            a, b = near_pairs(one, two, COSINE)
            a, b = (a[a != b], b[a != b]) if same else (a, b + len(ids))
            ids, copies = np.concatenate((ids, others)), np.concatenate((copies, other_copies))
            links = np.bincount(a, weights=copies[b], minlength=len(ids))
            if not same:
                links += np.bincount(b, weights=copies[a], minlength=len(ids))
            least, before = ids.copy(), None
            while before is None or (least != before).any():
                before = least.copy()
                np.minimum.at(least, a, before[b])
                np.minimum.at(least, b, before[a])
            at = np.flatnonzero(links)
            yield pa.RecordBatch.from_pydict({"point": ids[at], "links": links[at].astype(np.int64), "least": least[at]})


def near_vectors(vectors: DataFrame) -> DataFrame:
    """Which vectors are near duplicates of each other.

    Returns one row per vector: ``vec_id``, ``n_links`` (other vectors with the
    same label and a cosine of at least ``COSINE``), ``component_id`` (the
    smallest id that links reach, itself included) and ``kept`` (the vector with
    that id). A vector is linked with nothing if it or its label is null, if it is
    all zeros, or if a component is null, infinite or not a number; vectors of
    different lengths are not compared. Other columns are ignored; an empty table
    gives an empty result.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = F.col("label").isNotNull() & F.coalesce(finite & F.exists(x, lambda c: c != 0), F.lit(False))
    rows = vectors.select("vec_id", F.col("label").cast("long").alias("label"), "embedding")
    points = stage(rows.filter(usable & F.col("vec_id").isNotNull()).groupBy("label", "embedding")
                   .agg(F.min("vec_id").alias("point"), F.count(F.lit(1)).alias("copies"))
                   .withColumn("size", F.size("embedding").cast("long")), "vector_points")
    shards = points.groupBy(*_KEYS).agg(F.ceil(F.count(F.lit(1)) / SHARD).alias("shards"))
    trees = stage(points.join(shards, _KEYS).withColumn("shard", F.pmod(F.xxhash64("point"), F.col("shards")))
                  .select(*_KEYS, "shard", "point", "copies", "embedding")
                  .groupBy(*_KEYS, "shard").applyInArrow(_trees, "label long, size long, shard long, tree binary"),
                  "vector_trees")
    second = trees.select(*_KEYS, F.col("shard").alias("other"), F.col("tree").alias("second"))
    near = stage(trees.join(second, _KEYS).filter("shard <= other")
                 .select(F.col("tree").alias("first"), F.expr("if(shard = other, null, second)").alias("second"),
                         (F.col("shard") == F.col("other")).alias("same"))
                 .repartition(F.xxhash64("first", "second"))
                 .mapInArrow(_linked, "point long, links long, least long"), "vector_links")
    groups = connected_components(near.select("point", "least"))
    links = near.groupBy("point").agg(F.sum("links").alias("links"))
    known = (points.join(links, "point", "left").join(groups, F.col("point") == F.col("node"), "left")
             .select("label", "embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "point").alias("component_id")))
    return (rows.join(known, ["label", "embedding"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").cast("long").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))


def near_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The links and the group of near duplicates of every embedding."""
    return near_vectors(table(spark, tables_dir, "embeddings"))
