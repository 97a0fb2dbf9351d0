"""Approximate aggregates stay within their stated error of exact answers
computed by brute force over the same rows."""

import math

from pyspark.sql import functions as F

from firewatch.operators import sketches as S
from firewatch.plans.threat_jobs import bronze_rows
from firewatch.schemas import EVENT_SCHEMA


def test_distinct_sources_within_error(spark, data_dir):
    bronze = bronze_rows(spark, f"{data_dir}/sf0.01")
    keys = ["location", "partition_date", "partition_hour"]
    est = S.approx_distinct_sources_hourly(bronze)
    exact = bronze.groupBy(*keys).agg(F.count_distinct("source_ip").alias("exact"))
    cond = [est[k].eqNullSafe(exact[k]) for k in keys]
    rows = est.join(exact, cond, "full").select("sources", "exact").collect()
    assert all(r.sources is not None and r.exact is not None for r in rows)
    errs = [abs(r.sources - r.exact) / r.exact if r.exact else float(r.sources != 0) for r in rows]
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)
    assert max(errs) <= 0.15


def test_quantiles_within_rank_error(spark, data_dir):
    bronze = bronze_rows(spark, f"{data_dir}/sf0.01")
    est = {r.application: r for r in S.approx_bytes_quantiles(bronze).collect()}
    values = {}
    for r in bronze.select("application", "bytes").filter("bytes is not null").collect():
        values.setdefault(r.application, []).append(r.bytes)
    for app, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, got in ((0.5, est[app].p50), (0.9, est[app].p90), (0.99, est[app].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_heavy_sources_thresholds(spark):
    # Made-up traffic: one address with 30% of rows, one just over 1%, one
    # between 0.5% and 1%, the rest spread thinly.
    rows = []
    counts = {"hot": 3000, "over": 120, "mid": 70}
    for ip, n in counts.items():
        rows += [ip] * n
    rows += [f"ip{i % 2000}" for i in range(10000 - len(rows))]
    df = spark.createDataFrame([(ip,) for ip in rows], "source_ip string")
    got = {r.source_ip: r.events for r in S.heavy_sources(df).collect()}
    assert got == {"hot": 3000, "over": 120}
