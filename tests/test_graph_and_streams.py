"""Graph and streaming jobs checked against brute-force Python on small
made-up event sets."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from firewatch.operators import graph as Gr
from firewatch.plans.workspace import Rounds
from firewatch.schemas import EVENT_COLUMNS, EVENT_SCHEMA
from firewatch.sources.landing import with_time_partitions
from firewatch.streaming import live

T0 = dt.datetime(2024, 1, 1)


def _events(spark, rows):
    full = []
    for src, dst, minutes, action, fw, nbytes in rows:
        full.append((T0 + dt.timedelta(minutes=minutes), src, dst, 1000, 443, "TCP", action, nbytes, 1, "1s",
                     "Rule 1", "RULE-100", "P", fw, "INBOUND", "SSH", "u", "L", "Low", "N/A", None))
    return with_time_partitions(spark.createDataFrame(full, EVENT_SCHEMA))


EDGES = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("c", "a"), ("g", "b"), (None, "z"), ("h", None)]


def test_components_match_union_find(spark):
    df = _events(spark, [(s, d, i, "ALLOW", "FW1", 1) for i, (s, d) in enumerate(EDGES)])
    got = {r.ip: r.component for r in Gr.connected_components(df).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for s, d in EDGES:
        if s and d:
            a, b = find(s), find(d)
            parent[max(a, b)] = min(a, b)
    want = {v: find(v) for v in parent}
    assert got == want


def test_edges_within_a_component_are_read_once(spark, monkeypatch):
    edges, keep = [], Rounds.keep

    def counted(self, df):
        out = keep(self, df)
        if out.columns == ["src", "dst"]:
            edges.append(out.count())
        return out

    monkeypatch.setattr(Rounds, "keep", counted)
    path = spark.range(40).selectExpr("id as src", "id + 1 as dst")
    assert {r.component for r in Gr.components(path).collect()} == {0}
    assert edges == [40, 0]


def test_host_rank_matches_power_iteration(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "c"), ("d", "a"), ("b", "b")]
    df = _events(spark, [(s, d, i, "ALLOW", "FW1", 1) for i, (s, d) in enumerate(edges)])
    got = {r.ip: r.rank for r in Gr.host_rank(df).collect()}
    names = sorted({x for e in edges for x in e})
    n = len(names)
    idx = {v: i for i, v in enumerate(names)}
    links = {(s, d) for s, d in edges if s != d}
    out = {v: sum(1 for s, _ in links if s == v) for v in names}
    r = np.full(n, 1 / n)
    for _ in range(1000):
        dangling = sum(r[idx[v]] for v in names if out[v] == 0)
        new = np.full(n, 0.15 / n + 0.85 * dangling / n)
        for s, d in links:
            new[idx[d]] += 0.85 * r[idx[s]] / out[s]
        r = new
    assert abs(sum(got.values()) - 1) < 1e-9
    for v in names:
        assert abs(got[v] - r[idx[v]]) < 1e-9


def _run_complete(spark, tmp_path, df, build):
    src = str(tmp_path / "in")
    df.write.parquet(src)
    stream = spark.readStream.schema(df.schema).parquet(src)
    live.run_complete(build(stream), str(tmp_path / "out"), str(tmp_path / "ck"))
    return spark.read.parquet(str(tmp_path / "out"))


def test_sessions_match_brute_force(spark, tmp_path):
    mins = [0, 9, 19, 29.02, 45, 46, 46]
    rows = [("s1", "d", m, "ALLOW", "FW1", 10) for m in mins] + [("s2", "d", 5, "ALLOW", "FW1", None)]
    df = _events(spark, rows)
    got = sorted((r.source_ip, r.session_start, r.session_end, r.events, r.bytes_total)
                 for r in _run_complete(spark, tmp_path, df, live.source_sessions).collect())
    ts = [T0 + dt.timedelta(minutes=m) for m in mins]
    want, start, last, n = [], ts[0], ts[0], 1
    for t in ts[1:]:
        if t - last < dt.timedelta(minutes=10):
            last, n = t, n + 1
        else:
            want.append(("s1", start, last + dt.timedelta(minutes=10), n, 10 * n))
            start, last, n = t, t, 1
    want.append(("s1", start, last + dt.timedelta(minutes=10), n, 10 * n))
    want.append(("s2", T0 + dt.timedelta(minutes=5), T0 + dt.timedelta(minutes=15), 1, None))
    assert got == sorted(want)


def test_block_rate_sliding(spark, tmp_path):
    rows = [("s", "d", 0, "BLOCK", "FW1", 1), ("s", "d", 20, "ALLOW", "FW1", 1), ("s", "d", 70, "block", "FW1", 1)]
    out = _run_complete(spark, tmp_path, _events(spark, rows), live.block_rate_sliding)
    got = {r.window_start: (r.events, r.blocked) for r in out.collect()}
    at = lambda m: T0 + dt.timedelta(minutes=m)
    assert got[at(0)] == (2, 1) and got[at(-45)] == (1, 1) and got[at(15)] == (2, 0) and got[at(60)] == (1, 0)
    assert sorted(got) == [at(m) for m in (-45, -30, -15, 0, 15, 30, 45, 60)]


def test_dedup_events(spark, tmp_path):
    rows = [("s", "d", 0, "ALLOW", "FW1", 1)] * 3 + [("s", "d", 0, "ALLOW", "FW1", None), ("s", "d", 1, "ALLOW", "FW1", 1)]
    df = _events(spark, rows).select(*EVENT_COLUMNS)
    src = str(tmp_path / "in")
    df.write.parquet(src)
    stream = spark.readStream.schema(df.schema).parquet(src)
    live.run_append(live.dedup_events(stream), str(tmp_path / "out"), str(tmp_path / "ck"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3


def test_stream_schema_keeps_known_fields():
    from pyspark.sql import types as T

    from firewatch.streaming.pipeline import _ordered_event_schema

    inferred = T.StructType(
        [
            T.StructField("zeta", T.StringType()),
            T.StructField("bytes", T.LongType()),
            T.StructField("users", T.ArrayType(T.StructType([T.StructField("city", T.StringType())]))),
        ]
    )
    schema = _ordered_event_schema(inferred)
    assert schema.fieldNames()[:21] == EVENT_COLUMNS and schema.fieldNames()[21:] == ["zeta"]
    assert schema["source_port"].dataType == T.LongType()
    assert schema["users"].dataType.elementType.fieldNames() == ["city", "department", "email", "name", "role", "user_id"]
