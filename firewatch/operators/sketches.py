"""Approximate aggregates with bounded error, built on Spark's mergeable
sketches (DataSketches HLL for distinct counts, Greenwald-Khanna summaries for
quantiles, a frequent-items summary for heavy hitters). Sketches are combined
map-side, so each shuffle carries one small sketch per group and partition
rather than the rows themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the distinct-count sketch's register count: 2^14 registers give a
# relative standard error of about 0.8%. Small groups are held as exact
# lists of 26-bit hash coupons, so their counts are exact in practice.
DISTINCT_LG_K = 14
# Quantile summary accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _distinct(col: str):
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, DISTINCT_LG_K))


def approx_distinct_sources_hourly(bronze: DataFrame) -> DataFrame:
    """Estimated distinct source addresses per location, date and hour."""
    return bronze.groupBy("location", "partition_date", "partition_hour").agg(
        _distinct("source_ip").alias("sources")
    )


def approx_distinct_users_daily(silver: DataFrame) -> DataFrame:
    """Estimated distinct users per firewall and parsed date."""
    return silver.groupBy("firewall_name", "parsed_date").agg(
        _distinct("user_id").alias("users")
    )


def approx_bytes_quantiles(bronze: DataFrame) -> DataFrame:
    """Estimated median, 90th and 99th percentile of bytes per application."""
    q = F.percentile_approx("bytes", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        bronze.groupBy("application")
        .agg(q.alias("_q"))
        .select(
            "application",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
            F.col("_q")[2].cast("int").alias("p99"),
        )
    )


def heavy_sources(bronze: DataFrame, share: float = 0.01) -> DataFrame:
    """Source addresses with more than ``share`` of all events that name a
    source, with exact counts.

    A one-pass frequent-items sketch (at most 2 / ``share`` counters per
    partition) yields every address above half the threshold, possibly with
    some false candidates; only those candidates are then counted exactly, so
    the final shuffle carries a few hundred keys, never every address."""
    named = bronze.select("source_ip").filter(F.col("source_ip").isNotNull())
    total = named.count()
    if total == 0:
        return named.groupBy("source_ip").agg(F.count(F.lit(1)).alias("events"))
    candidates = named.stat.freqItems(["source_ip"], support=share / 2).first()[0]
    return (
        named.filter(F.col("source_ip").isin(list(candidates)))
        .groupBy("source_ip")
        .agg(F.count(F.lit(1)).alias("events"))
        .filter(F.col("events") > F.lit(total * share))
    )
