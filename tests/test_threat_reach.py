"""Threats spreading along connections, and alerts on connections after a report; on made-up hosts."""

import datetime as dt
import random

import pytest

from firewatch.operators.spread import threat_spread
from firewatch.plans.workspace import Rounds
from firewatch.schemas import SUSPICIOUS
from firewatch.streaming.live import break_in_alerts, run_append

START = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
REPORTS = "timestamp timestamp, source_ip string, threat_description string"
FLOWS = ("flow_id long, started_at timestamp, source_ip string, destination_ip string, "
         "destination_port int, action string, bytes long")


def at(seconds):
    return None if seconds is None else START + dt.timedelta(seconds=seconds)


def reports(spark, rows):
    return spark.createDataFrame([(at(t), ip, SUSPICIOUS) for t, ip in rows] + [(at(0), "safe", "N/A"), (None, "safe", SUSPICIOUS)], REPORTS)


def flows(spark, rows, action="ALLOW"):
    return spark.createDataFrame([(i, at(t), a, b, 443, action, 1) for i, t, a, b in rows], FLOWS)


def plain_spread(reported, links):
    """Connections in order of time; those at one instant don't build on each other."""
    own, reached = {}, {}
    for t, ip in reported:
        own[ip] = min(t, own.get(ip, t))
    for t in sorted({link[1] for link in links}):
        since = {ip: min(x for x in (own.get(ip), reached.get(ip, (None,))[0]) if x is not None) for ip in own.keys() | reached.keys()}
        for i, _, a, b in sorted(link for link in links if link[1] == t):
            if since.get(a, t) < t:
                reached.setdefault(b, (t, i, a))
    return {ip: hit for ip, hit in reached.items() if hit[0] < own.get(ip, hit[0] + 1)}


def spread(spark, reported, links, **more):
    rows = threat_spread(reports(spark, reported), flows(spark, links, **more)).collect()
    return {r.ip: ((r.reached_at.astimezone(dt.timezone.utc) - START).total_seconds(), r.flow_id, r.from_ip) for r in rows}


@pytest.mark.parametrize("seed", range(3))
def test_spread_equals_a_search_in_time_order(spark, seed):
    rng = random.Random(seed)
    hosts = [f"h{i}" for i in range(25)]
    links = [(i, rng.randrange(60), rng.choice(hosts), rng.choice(hosts)) for i in range(90)]
    reported = [(rng.randrange(40), rng.choice(hosts)) for _ in range(4)]
    assert spread(spark, reported, links) == plain_spread(reported, links)


def test_long_chains_instants_and_blocked_connections(spark):
    chain = [(i, i + 1, f"c{i}", f"c{i + 1}") for i in range(14)]
    found = spread(spark, [(0, "c0")], chain + [(50, 1, "c1", "same instant"), (51, None, "c1", "x"), (52, 9, "c1", None)])
    assert found == {f"c{i + 1}": (i + 1, i, f"c{i}") for i in range(14)}
    assert spread(spark, [(0, "c0")], chain, action="BLOCK") == {}
    assert spread(spark, [], chain) == {}


def test_alerts_survive_a_restart_and_any_order(spark, tmp_path):
    def step(name, frame):
        frame.coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}")

    def run():
        events, opened = [spark.readStream.schema(s).parquet(f"{tmp_path}/{n}") for n, s in (("reports", REPORTS), ("flows", FLOWS))]
        run_append(break_in_alerts(events, opened), f"{tmp_path}/out", f"{tmp_path}/checkpoint")

    step("flows", flows(spark, [(1, 600, "a", "b"), (2, 601, "a", "b"), (3, 0, "a", "b"), (4, 5, None, "b")]))
    step("reports", reports(spark, [(9000, "z")]))
    run()
    # Reports come later than their connections, and one comes twice.
    step("reports", reports(spark, [(0, "a"), (0, "a"), (30, "a")]))
    run()
    step("reports", reports(spark, [(0, "a")]))
    step("flows", flows(spark, [(5, 31, "a", "c")]))
    step("flows", flows(spark, [(6, 31, "a", "c")], action="BLOCK"))
    run()
    run()
    got = [(r.flow_id, (r.reported_at.astimezone(dt.timezone.utc) - START).seconds) for r in spark.read.parquet(f"{tmp_path}/out").collect()]
    assert sorted(got) == [(1, 0), (1, 30), (2, 30), (5, 0), (5, 30)]


def test_a_round_stores_only_the_hosts_it_changes(spark, monkeypatch):
    stored, keep = [], Rounds.keep

    def counted(self, df):
        out = keep(self, df)
        stored.append(out.count())
        return out

    monkeypatch.setattr(Rounds, "keep", counted)
    chain = [(i, i + 1, f"h{i}", f"h{i + 1}") for i in range(8)]
    assert len(spread(spark, [(0, "h0")], chain)) == 8
    assert max(stored[1:]) == 1
