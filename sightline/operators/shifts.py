"""Lasting changes of received levels: a device was moved, or a sensor was mounted anew."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions.time import bucket_start
from sightline.operators.visitors import located

#: Costs that differ by less are equal.
TOLERANCE = 1e-6


def run_starts(values: np.ndarray, run_cost: float) -> list[int]:
    """Where the runs of the cheapest cut of ``values`` begin.

    A cut costs the squared differences from each run's mean, and ``run_cost`` for every run. Of equally cheap cuts the
    one with fewest runs is taken, then the one that cuts first. The cheapest cut of every rest of the series is found from
    the end on; an end of the first run that can't pay off once is dropped, as it never will for a longer run.
    """
    n = len(values)
    centred = values - values.mean()
    sums, squares = np.concatenate([[0], np.cumsum(centred)]), np.concatenate([[0], np.cumsum(centred ** 2)])
    cost, runs, after = np.zeros(n + 1), np.zeros(n + 1, dtype=int), np.full(n + 1, n)
    ends = np.array([n])
    for i in range(n - 1, -1, -1):
        total = sums[ends] - sums[i]
        rest = squares[ends] - squares[i] - total ** 2 / (ends - i) + cost[ends]
        cost[i] = rest.min() + run_cost
        best = np.flatnonzero(rest <= rest.min() + TOLERANCE)
        pick = best[np.lexsort((ends[best], runs[ends[best]]))[0]]
        runs[i], after[i] = runs[ends[pick]] + 1, ends[pick]
        ends = np.append(ends[rest <= cost[i] + TOLERANCE], i)
    starts, i = [], 0
    while i < n:
        starts.append(i)
        i = int(after[i])
    return starts


def signal_shifts(df: DataFrame, run_cost: float = 100) -> DataFrame:
    """Each lasting change in a device's level at a sensor: the hour, the mean before and after, and how many others changed.

    The series of hourly means is cut into runs of about the same level; a cut must save ``run_cost`` in squared
    differences. Many ``others`` at a sensor in the same hour mean that the sensor changed; none, that the device moved.
    """
    hourly = (located(df).groupBy("sensor_id", "mac_hash", bucket_start("ts", 3600).alias("hour"))
              .agg(F.avg("rssi").alias("level")))
    # A series that differs from its mean by less than a run costs stays whole.
    series = (hourly.groupBy("sensor_id", "mac_hash")
              .agg(F.array_sort(F.collect_list(F.struct("hour", "level"))).alias("points"),
                   (F.var_pop("level") * F.count(F.lit(1))).alias("_spread"))
              .where(F.col("_spread") >= run_cost - 1))

    @F.arrow_udf("array<struct<start:int,before:double,after:double>>")
    def shifts(levels: pa.Array) -> pa.Array:
        found = []
        for values in levels:
            values = np.array(values.as_py())
            starts = run_starts(values, run_cost)
            means = [float(run.mean()) for run in np.split(values, starts[1:])]
            found.append([{"start": s, "before": a, "after": b} for s, a, b in zip(starts[1:], means, means[1:])])
        return pa.array(found, pa.list_(pa.struct([("start", pa.int32()), ("before", pa.float64()), ("after", pa.float64())])))

    changes = series.select("sensor_id", "mac_hash", "points", F.explode(shifts(F.col("points.level"))).alias("_s"))
    others = F.count(F.lit(1)).over(Window.partitionBy("sensor_id", "hour")) - 1
    return changes.select("sensor_id", "mac_hash", F.get("points", "_s.start")["hour"].alias("hour"), "_s.before",
                          "_s.after").withColumn("others", others)
