"""Hosts that contact an address at regular intervals, as malware does that
reports home.

Periods are searched in ranges of a factor four. For each range, the
connections of a pair of hosts are counted in small steps of time and put into
overlapping windows that hold any ``BEATS`` beats of its longest period. So a
task never holds more than ``STEPS * WINDOW`` counts of one pair, however busy,
and a pair's windows are searched in parallel.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship this module's functions to Python workers by value, so tasks run
# even where the package is not installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHORTEST, LONGEST = 60.0, 86400.0  # periods, in seconds
BEATS = 20
LEAST_HIT = 0.8  # share of beats with a connection nearby
LEAST_NEAR = 2 / 3  # share of connections that are near a beat
NEAR = 1 / 20  # of a period

RANGE = 4  # longest period of a range, in shortest ones
STEPS = 60  # steps of time in a range's shortest period
WINDOW = 2 * BEATS * RANGE  # length of a window, in shortest periods
PAIR = ["source_ip", "destination_ip"]


#: Candidate series that are compared with the connections at once.
TRIES = 20_000


class _Connections:
    """Connections at sorted ``times``, looked up by the beats of many series at once.

    A lookup costs the same however many connections there are, but for a binary search."""

    def __init__(self, times: np.ndarray, counts: np.ndarray):
        self.times = times
        self.counts_before = np.append(0, np.cumsum(counts))
        self.since = times - times[0]
        self.since_before = np.append(0, np.cumsum(self.since))

    def _around(self, first, period, share):
        """Positions (from, until) of the connections at most a ``share`` of the period from each beat."""
        beat = first[:, None] + np.arange(BEATS) * period[:, None]
        reach = share * period[:, None]
        return np.searchsorted(self.times, beat - reach, "left"), np.searchsorted(self.times, beat + reach, "right")

    def fit(self, first, period):
        """How well ``BEATS`` beats from ``first`` on show a beacon; from 1 on they do."""
        low, high = self._around(first, period, NEAR)
        begin = np.searchsorted(self.times, first, "left")
        end = np.searchsorted(self.times, first + (BEATS - 1) * period, "right")
        hit = (high > low).sum(axis=1)
        within = self.counts_before[end] - self.counts_before[begin]
        # Connections near the first and last beat count only if they lie between the two.
        low, high = np.maximum(low, begin[:, None]), np.minimum(high, end[:, None])
        near = (self.counts_before[high] - self.counts_before[low]).sum(axis=1)
        return np.minimum(hit / (LEAST_HIT * BEATS), near / np.maximum(1, within) / LEAST_NEAR)

    def refined(self, first, period):
        """Beats moved and stretched to the connections around them, by least squares."""
        low, high = self._around(first, period, 2 * NEAR)
        beat, n = np.arange(BEATS), high - low
        since = self.since_before[high] - self.since_before[low]
        total = np.maximum(1, n.sum(axis=1))
        mean_beat, mean_since = (n * beat).sum(axis=1) / total, since.sum(axis=1) / total
        apart = beat - mean_beat[:, None]
        spread = (n * apart**2).sum(axis=1)
        slope = np.where(spread > 0, (apart * since).sum(axis=1) / np.where(spread > 0, spread, 1), period)
        start = mean_since - slope * mean_beat
        line = start[:, None] + slope[:, None] * beat
        last = len(self.times) - 1
        most = np.where(n > 0, self.since[np.maximum(high - 1, 0)] - line, -np.inf).max(axis=1)
        least = np.where(n > 0, self.since[np.minimum(low, last)] - line, np.inf).min(axis=1)
        moved = self.times[0] + start + (most + least) / 2
        return np.where(spread > 0, moved, first), slope


def find_beats(times: np.ndarray, counts: np.ndarray, shortest: float, longest: float) -> tuple[float, float, float] | None:
    """(fit, first beat, period) of a beacon among connections at sorted ``times``, or None.

    On a circle that turns once a period, the connections of a beacon lie close
    together, so their mean is far from the centre. This is looked at for the
    stretch of ``BEATS`` periods after each connection, and the clearest are tried first.
    """
    periods = np.geomspace(shortest, longest, int(np.log(longest / shortest) * 500) + 2)
    found, total = [np.zeros((3, 0))], np.append(0, np.cumsum(counts))
    for block in np.array_split(periods, max(1, periods.size * times.size // 200_000)):
        until = np.searchsorted(times, times + (BEATS - 1 + NEAR) * block[:, None], side="right")
        enough = until - np.arange(times.size) >= LEAST_HIT * BEATS
        some = enough.any(axis=1)
        block, until, enough = block[some], until[some], enough[some]
        turn = np.exp(2j * np.pi * times / block[:, None]) * counts
        sums = np.pad(np.cumsum(turn, axis=1), ((0, 0), (1, 0)))
        mean = (np.take_along_axis(sums, until, 1) - sums[:, :-1]) / (total[until] - total[:-1])
        p, i = np.nonzero(enough & (np.abs(mean) > 0.5))
        ahead = (np.angle(mean[p, i]) / (2 * np.pi) - times[i] / block[p] + 0.5) % 1 - 0.5
        found.append(np.array([-np.abs(mean[p, i]), times[i] + ahead * block[p], block[p]]))
    found = np.concatenate(found, axis=1)
    _, first, period = found[:, np.lexsort(found[::-1])]
    connections = _Connections(times, counts)
    for k in range(0, len(first), TRIES):
        tried = first[k : k + TRIES], period[k : k + TRIES]
        start, length = (np.stack(pair, axis=1).ravel() for pair in zip(tried, connections.refined(*tried)))
        fit = connections.fit(start, length)
        good = np.flatnonzero((fit >= 1) & (length >= SHORTEST) & (length <= LONGEST))
        if len(good):
            return float(fit[good[0]]), float(start[good[0]]), float(length[good[0]])
    return None


def _beats_of(times: pd.Series, counts: pd.Series, shortest: pd.Series) -> pd.DataFrame:
    rows = []
    for t, n, low in zip(times, counts, shortest):
        order = np.argsort(t)
        rows.append(find_beats(t[order], n[order], low, min(low * RANGE, LONGEST)) or (None, None, None))
    return pd.DataFrame(rows, columns=["fit", "first", "period"], dtype="float64")


def _with_checked_beats(found: DataFrame, flows: DataFrame) -> DataFrame:
    """The found series that hold for each single connection, not just for counts in steps of time."""
    since = F.col("at") - F.col("first")
    beat = F.round(since / F.col("period"))
    near = F.abs(since - beat * F.col("period")) <= F.col("period") * NEAR
    last = (BEATS - 1) * F.col("period")
    per_beat = (
        flows.join(found, PAIR).withColumns({"beat": beat, "near": near, "within": (since >= 0) & (since <= last)})
        .filter((F.col("beat") >= 0) & (F.col("beat") < BEATS))
        .groupBy(*PAIR, "first", "period", "beat")
        .agg(F.max("near").alias("hit"), F.count_if("within").alias("flows"), F.count_if(F.col("within") & F.col("near")).alias("near")))
    return per_beat.groupBy(*PAIR, "first", "period").agg(
        F.count_if("hit").alias("hit"), F.sum("flows").alias("flows"), F.sum("near").alias("near")
    ).filter((F.col("hit") >= LEAST_HIT * BEATS) & (F.col("near") * 3 >= F.col("flows") * 2))


def beacon_contacts(flows: DataFrame) -> DataFrame:
    """Pairs of hosts with ``BEATS`` regular beats of which 80% have a connection
    at most a twentieth of the period away, while two thirds of the connections
    between them are that near a beat: (source_ip, destination_ip, first_beat,
    period_seconds, beats). One such series is given for each pair."""
    timed = flows.filter("started_at is not null and source_ip is not null and destination_ip is not null").select(
        *PAIR, (F.unix_micros("started_at") / 1e6).alias("at"))
    ranges = [SHORTEST * RANGE**i for i in range(int(np.log(LONGEST / SHORTEST) / np.log(RANGE)) + 1)]
    step = F.floor(F.col("at") * STEPS / F.col("shortest"))
    window = F.floor(F.col("step") / (STEPS * WINDOW // 2))
    counted = (
        timed.withColumn("shortest", F.explode(F.array(*map(F.lit, ranges))))
        .groupBy(*PAIR, "shortest", step.alias("step")).agg(F.avg("at").alias("at"), F.count("*").alias("n")))
    windows = (
        counted.withColumn("window", F.explode(F.array(window - 1, window)))
        .groupBy(*PAIR, "shortest", "window").agg(F.collect_list("at").alias("times"), F.collect_list("n").alias("counts"))
        .filter(F.size("times") >= LEAST_HIT * BEATS))
    beats_of = F.pandas_udf(_beats_of, "struct<fit: double, first: double, period: double>")
    found = windows.select(*PAIR, beats_of("times", "counts", "shortest").alias("beats")).filter("beats.period is not null")
    # The best fit can't fail for the small error that counting in steps makes.
    one = found.groupBy(*PAIR).agg(F.max("beats").alias("beats")).select(*PAIR, "beats.first", "beats.period")
    return _with_checked_beats(one, timed).select(
        *PAIR, F.timestamp_micros((F.col("first") * 1e6).cast("long")).alias("first_beat"),
        F.col("period").alias("period_seconds"), F.lit(BEATS).cast("long").alias("beats"))
