"""Visitor reports against plain Python, on stored tables and on small rows made up for the tests."""

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from helpers import assert_same_rows

from sightline import schema
from sightline.operators import visitors
from sightline.operators.components import linked_groups
from sightline.operators.shifts import run_starts, signal_shifts
from sightline.plans import visitors as jobs
from sightline.sources.tables import read_table

START = dt.datetime(2025, 4, 14, 10)


def crowd():
    """Made-up sightings: equal silences and levels, people in groups, one device that all sensors always see."""
    rng, rows = random.Random(7), []
    for person in range(60):
        at, devices = rng.randrange(0, 30) * 10, [f"p{person}d{i}" for i in range(rng.randint(1, 3))]
        for stop in range(rng.randint(1, 6)):
            for i, device in enumerate(devices):
                key = f"{device}-{stop // 2}" if i == 0 else device
                rows += [(key, -50 - rng.randint(0, 12), at + 10 * k, rng.choice(["", "n"]), "", f"s{(person + stop) % 4}")
                         for k in range(3)]
            at += rng.choice([30, 40, 60, 70])
    rows += [("beacon", -40, t, "b", "u", f"s{s}") for t in range(0, 3000, 50) for s in range(4)]
    rows += [("", -50, 5, "", "", "s1"), ("lost", -50, 5, "", "", None)]
    return [(i, m, r, START + dt.timedelta(seconds=t), *rest) for i, (m, r, t, *rest) in enumerate(rows)]


@pytest.fixture(scope="module", params=["odd", "crowd"])
def table(request, spark, data_root):
    if request.param == "odd":
        return read_table(spark, f"{data_root}/odd", "gate_sightings").cache()
    return spark.createDataFrame([(*r[:3], r[3].replace(tzinfo=dt.timezone.utc), *r[4:]) for r in crowd()], schema.GATE_SIGHTINGS)


@pytest.fixture(scope="module")
def rows(table):
    return [r for r in table.collect() if r["mac_hash"] != "" and r["sensor_id"] is not None]


@pytest.fixture(scope="module")
def links(table):
    return visitors.linked_addresses(table)


@pytest.fixture(scope="module")
def companions(table):
    return visitors.companion_devices(table)


def test_linked_addresses(rows, links):
    ends = {}
    for r in sorted(rows, key=lambda r: (r["ts"], r["id"])):
        ends[r["mac_hash"]] = (ends.get(r["mac_hash"], (r,))[0], r)
    kind = lambda r: (r["sensor_id"], r["name"], r["service_uuid"])
    begun = defaultdict(list)
    for b, (first, _) in ends.items():
        begun[kind(first)].append((b, first))
    pairs = []
    for a, (_, last) in ends.items():
        for b, first in begun[kind(last)]:
            silence, step = first["ts"] - last["ts"], abs(first["rssi"] - last["rssi"])
            if dt.timedelta(0) < silence <= dt.timedelta(seconds=60) and step <= 10:
                pairs.append((silence, step, a, b))
    previous, continued = {}, set()
    for _, _, a, b in sorted(pairs):
        if a not in continued and b not in previous:
            previous[b] = a
            continued.add(a)
    expected = []
    for device in ends:
        carrier, place = device, 1
        while carrier in previous:
            carrier, place = previous[carrier], place + 1
        expected.append((device, previous.get(device), carrier, place))
    assert len(previous) > 10
    assert_same_rows(links, expected)


def test_companion_devices(rows, companions):
    cells = defaultdict(set)
    for r in rows:
        cells[r["mac_hash"]].add((r["sensor_id"], r["ts"].replace(second=0, microsecond=0)))
    expected = []
    for a, b in itertools.combinations(sorted(cells), 2):
        shared = cells[a] & cells[b]
        share = len(shared) / len(cells[a] | cells[b])
        if len({s for s, _ in shared}) >= 2 and share >= 0.5:
            expected.append((a, b, len(shared), len({s for s, _ in shared}), share))
    assert expected
    assert_same_rows(companions, expected)


def test_sensor_paths(table, rows, links):
    carriers = {r["mac_hash"]: r["carrier"] for r in links.collect()}
    routes = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["ts"], r["id"])):
        route = routes[carriers[r["mac_hash"]], r["ts"].date()]
        if route[-1:] != [r["sensor_id"]]:
            route.append(r["sensor_id"])
    # No common path is longer than this: the device with the longest routes is alone with them.
    taken = {(tuple(route[i:i + n]), c) for (c, _), route in routes.items() for n in range(2, 12) for i in range(len(route) - n + 1)}
    everyone = len(set(carriers.values()))
    expected = [(path, n, n / everyone) for path, n in Counter(path for path, _ in taken).items() if n >= 5 and 50 * n >= everyone]
    assert expected and max(len(path) for path, *_ in expected) < 11
    assert_same_rows(visitors.sensor_paths(table, links), expected)


def test_visitor_counts(table, rows, links, companions):
    owner = {r["mac_hash"]: r["mac_hash"] for r in rows}
    pairs = [(r["previous"], r["mac_hash"]) for r in links.collect() if r["previous"]]
    pairs += [(r["device_a"], r["device_b"]) for r in companions.collect()]
    for _ in owner:
        before = dict(owner)
        for a, b in pairs:
            owner[a] = owner[b] = min(owner[a], owner[b])
        if before == owner:
            break
    hours, seen = defaultdict(set), defaultdict(lambda: defaultdict(set))
    for r in rows:
        hours[owner[r["mac_hash"]], r["ts"].date()].add(r["ts"].hour)
    for r in rows:
        who = owner[r["mac_hash"]]
        if len(hours[who, r["ts"].date()]) <= 8:
            seen[r["sensor_id"], r["ts"].replace(minute=0, second=0, microsecond=0)][who].add((r["mac_hash"], r["ts"].minute))
    expected = [(*place, len(own), len({m for v in own.values() for m, _ in v}),
                 sum(len({minute for _, minute in v}) for v in own.values()) / len(own)) for place, own in seen.items()]
    assert_same_rows(visitors.visitor_counts(table, visitors.visitors(links, companions)), expected)


def cheapest(values, run_cost=100):
    """The best of all cuts, tried one by one."""
    options = []
    for n in range(len(values)):
        for cuts in itertools.combinations(range(1, len(values)), n):
            runs = np.split(np.array(values, dtype=float), cuts)
            options.append((round(sum(((r - r.mean()) ** 2).sum() for r in runs) + run_cost * len(runs), 5), n, cuts))
    return [0, *min(options)[2]]


def test_cheapest_cut():
    rng = random.Random(1)
    series = [[rng.choice([-60, -50, -50, -40]) for _ in range(rng.randint(1, 10))] for _ in range(150)]
    # A cut that saves just what it costs, and two cuts that save the same.
    series += [[0, 10 * 2 ** 0.5], [0, 30, 0], [0, 0, 15, 30, 30], [5.0] * 9]
    for values in series:
        assert run_starts(np.array(values, dtype=float), 100) == cheapest(values), values


def test_signal_shifts(table, rows):
    series = defaultdict(lambda: defaultdict(list))
    for r in rows:
        series[r["sensor_id"], r["mac_hash"]][r["ts"].replace(minute=0, second=0, microsecond=0)].append(r["rssi"])
    expected = []
    for key, hours in series.items():
        at = sorted(hours)
        levels = np.array([np.mean(hours[h]) for h in at])
        starts = run_starts(levels, 100)
        means = [run.mean() for run in np.split(levels, starts[1:])]
        expected += [(*key, at[s], a, b) for s, a, b in zip(starts[1:], means, means[1:])]
    together = Counter((s, h) for s, _, h, *_ in expected)
    assert_same_rows(signal_shifts(table), [(*r, together[r[0], r[2]] - 1) for r in expected])


def test_linked_groups_of_a_long_chain_and_a_star(spark):
    pairs = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(100)] + [(f"s{i:03d}", "s500") for i in range(100)]
    found = {r["node"]: r["component"] for r in linked_groups(spark.createDataFrame(pairs, "a string, b string")).collect()}
    assert found == {n: n[0] + "000" for pair in pairs for n in pair}


@pytest.mark.parametrize("job", ["linked_addresses", "companion_devices", "sensor_paths", "visitor_counts", "signal_shifts"])
def test_no_sightings(spark, tmp_path, job):
    spark.createDataFrame([], schema.GATE_SIGHTINGS).write.parquet(f"{tmp_path}/gate_sightings.parquet")
    assert getattr(jobs, f"{job}_job")(spark, str(tmp_path)).count() == 0
