"""Beacons among other traffic between made-up hosts."""

import datetime as dt
import random

import numpy as np
import pytest

from firewatch.operators.beacons import BEATS, _Connections, beacon_contacts, find_beats

START = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)


def beats(rng, period, n, jitter=0.04, missed=0.1, start=5000):
    return [start + (i + rng.uniform(-jitter, jitter)) * period for i in range(n) if rng.random() >= missed]


def noise(rng, n, until):
    return [rng.uniform(0, until) for _ in range(n)]


@pytest.fixture(scope="module")
def traffic():
    rng = random.Random(3)
    day = 86400
    found = {
        "fast": beats(rng, 61, 60),
        "slow": beats(rng, 80000, 24, missed=0),
        "between ranges": beats(rng, 240, 40),
        "with other traffic": beats(rng, 1800, 200) + noise(rng, 40, 200 * 1800),
        "after much traffic": noise(rng, 3000, day) + beats(rng, 900, 60, start=2 * day),
        "bursts": [t + k for t in beats(rng, 3000, 30, jitter=0.01) for k in range(20)],
    }
    other = {
        "random": noise(rng, 400, 5 * day),
        "too few": beats(rng, 600, 14, missed=0),
        "too fast": beats(rng, 20, 500, jitter=0.4),
        "drowned": beats(rng, 1800, 100) + noise(rng, 2000, 100 * 1800),
        "once": [0],
    }
    return found, other


def test_finds_beacons_alone_that_meet_all_conditions(spark, traffic):
    found, other = traffic
    rows = [(START + dt.timedelta(seconds=round(t)), name, "out") for name, times in (found | other).items() for t in times]
    rows += [(None, "fast", "out"), (START, None, "out"), (START, "fast", None)]
    got = beacon_contacts(spark.createDataFrame(rows, "started_at timestamp, source_ip string, destination_ip string")).collect()
    assert sorted(r.source_ip for r in got) == sorted(found)
    for row in got:
        first, period = (row.first_beat.astimezone(dt.timezone.utc) - START).total_seconds(), row.period_seconds
        times = [round(t) - first for t in found[row.source_ip]]
        hit = {round(t / period) for t in times if abs(t - round(t / period) * period) <= period / 20}
        within = [t for t in times if 0 <= t <= (row.beats - 1) * period]
        near = [t for t in within if abs(t - round(t / period) * period) <= period / 20]
        assert row.beats == BEATS and 60 <= period <= 86400
        assert len(hit & set(range(BEATS))) >= 16 and len(near) * 3 >= len(within) * 2


def test_no_connections(spark):
    assert beacon_contacts(spark.createDataFrame([], "started_at timestamp, source_ip string, destination_ip string")).isEmpty()


def test_compares_many_candidates_at_once(monkeypatch):
    """Sparse random traffic looks regular at many places; none of them is tried alone."""
    rng, calls = random.Random(5), []
    fit = _Connections.fit
    monkeypatch.setattr(_Connections, "fit", lambda self, first, period: calls.append(len(first)) or fit(self, first, period))
    times = np.sort(noise(rng, 200, 160 * 60))
    assert find_beats(times, np.ones(200, int), 60, 240) is None
    assert sum(calls) > 10 and len(calls) == 1
