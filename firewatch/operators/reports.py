"""Operational reports over bronze, silver and landing rows.

Every report aggregates with partial (map-side) aggregation before its
shuffle. Per-group top-k reports rank already-aggregated rows with a
row-number filter, which Spark plans as a group limit on both sides of the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firewatch.functions.columns import duration_seconds, is_json_object, is_suspicious, month_start, week_start
from firewatch.schemas import EVENT_COLUMNS, USER_FIELDS


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def quarantine_rate_by_hour(valid: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Per (partition_date, partition_hour): valid and quarantined row counts
    and the quarantined share."""
    keys = ["partition_date", "partition_hour"]
    both = valid.select(*keys, F.lit(1).alias("_v")).unionByName(
        quarantined.select(*keys, F.lit(0).alias("_v"))
    )
    agg = both.groupBy(*keys).agg(
        F.sum("_v").cast("long").alias("valid"), F.sum(1 - F.col("_v")).cast("long").alias("quarantined")
    )
    return agg.withColumn("quarantine_rate", _ratio(F.col("quarantined"), F.col("valid") + F.col("quarantined")))


def late_landing_lines(good_lines: DataFrame) -> DataFrame:
    """Per UTC landing day: good lines, lines landed more than an hour after
    their event time, and the greatest lateness in whole seconds."""
    lateness = F.when(F.col("timestamp").isNotNull(), F.floor(
        (F.unix_micros("landed_at") - F.unix_micros("timestamp")) / F.lit(1_000_000)
    ))
    return (
        good_lines.withColumn("_late", lateness)
        .groupBy(F.to_date("landed_at").alias("landed_date"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(
                (F.unix_micros("landed_at") - F.unix_micros("timestamp")) > F.lit(3_600_000_000)
            ).alias("late_lines"),
            F.max("_late").cast("long").alias("max_lateness_seconds"),
        )
    )


def bookmark_lost_events(history: DataFrame, landed: DataFrame) -> DataFrame:
    """Landed rows an incremental run after the history load skips: NULL
    event time, or not later than the greatest history event time."""
    bookmark = history.agg(F.max("timestamp")).first()[0]
    later = F.col("timestamp") > F.lit(bookmark) if bookmark is not None else F.lit(True)
    lost = landed.filter(F.col("timestamp").isNull() | ~later)
    return lost.groupBy("partition_date").agg(
        F.count(F.lit(1)).alias("lost_rows"), F.min("timestamp").alias("earliest"), F.max("timestamp").alias("latest")
    )


def duplicate_events(bronze: DataFrame) -> DataFrame:
    """Distinct events occurring more than once, with their number of copies.
    NULLs compare equal and text compares exactly. Copies are combined
    map-side before the shuffle."""
    return (
        bronze.groupBy(*EVENT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def fan_out_sources(bronze: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC day, the ``k`` sources that contacted the most distinct
    destinations (ties by source address)."""
    per_source = (
        bronze.filter(F.col("timestamp").isNotNull() & F.col("source_ip").isNotNull() & F.col("destination_ip").isNotNull())
        .select(F.to_date("timestamp").alias("event_date"), "source_ip", "destination_ip")
        .distinct()
        .groupBy("event_date", "source_ip")
        .agg(F.count(F.lit(1)).alias("destinations"))
    )
    w = Window.partitionBy("event_date").orderBy(F.col("destinations").desc(), F.col("source_ip").asc())
    return (
        per_source.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("event_date", "rank", "source_ip", "destinations")
    )


def rule_hit_counts(bronze: DataFrame) -> DataFrame:
    """Hits and last hit time per (policy, rule, action)."""
    return bronze.groupBy("policy_name", "rule_id", "action").agg(
        F.count(F.lit(1)).alias("hits"), F.max("timestamp").alias("last_hit")
    )


def firewall_hourly_anomaly(bronze: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Hours whose event count is at least ``threshold`` sample standard
    deviations above the firewall's mean hourly count."""
    hourly = (
        bronze.filter(F.col("timestamp").isNotNull() & F.col("firewall_name").isNotNull())
        .groupBy("firewall_name", F.date_trunc("hour", "timestamp").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("events"))
    )
    stats = hourly.groupBy("firewall_name").agg(
        F.avg("events").alias("mean_events"), F.stddev_samp("events").alias("stddev_events")
    )
    return (
        hourly.join(stats, "firewall_name")
        .withColumn("z", (F.col("events") - F.col("mean_events")) / F.col("stddev_events"))
        .filter((F.col("stddev_events") > 0) & (F.col("z") >= threshold))
        .select("firewall_name", "hour_start", "events", "mean_events", "stddev_events", "z")
    )


def duration_by_application(bronze: DataFrame) -> DataFrame:
    """Per application: events, parsable ``<n>s`` durations and their mean."""
    secs = duration_seconds("duration")
    return bronze.groupBy("application").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(secs).alias("parsed"),
        F.avg(secs).alias("avg_seconds"),
    )


def threats_by_level_daily(bronze: DataFrame) -> DataFrame:
    """Events per UTC day, location and threat level."""
    return (
        bronze.filter(F.col("timestamp").isNotNull())
        .groupBy(F.to_date("timestamp").alias("event_date"), "location", "threat_level")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def blocked_traffic_by_application(bronze: DataFrame) -> DataFrame:
    """Per application: events, blocked events, bytes and blocked bytes."""
    blocked = F.coalesce(F.col("action") == F.lit("BLOCK"), F.lit(False))
    return bronze.groupBy("application").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(blocked).alias("blocked"),
        F.sum(F.col("bytes").cast("long")).alias("bytes_total"),
        F.coalesce(F.sum(F.when(blocked, F.col("bytes").cast("long"))), F.lit(0)).cast("long").alias("blocked_bytes"),
    )


def top_threat_sources(bronze: DataFrame, k: int = 10) -> DataFrame:
    """Per location, the ``k`` sources with the most suspicious events."""
    counts = (
        bronze.filter(is_suspicious("threat_description") & F.col("location").isNotNull() & F.col("source_ip").isNotNull())
        .groupBy("location", "source_ip")
        .agg(F.count(F.lit(1)).alias("threats"))
    )
    w = Window.partitionBy("location").orderBy(F.col("threats").desc(), F.col("source_ip").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("location", "rank", "source_ip", "threats")
    )


def user_threats_weekly(silver: DataFrame) -> DataFrame:
    """Suspicious silver rows per user and Monday week."""
    return (
        silver.filter(is_suspicious("threat_description"))
        .groupBy("user_id", week_start("parsed_date").alias("week_start_date"))
        .agg(F.count(F.lit(1)).alias("threats"))
    )


def department_threat_share_monthly(silver: DataFrame) -> DataFrame:
    """Each department's suspicious rows per month and its share of the
    month's total. Totals come from the small per-month aggregate."""
    per_dept = (
        silver.filter(is_suspicious("threat_description"))
        .groupBy(month_start("parsed_date").alias("month_start_date"), "department")
        .agg(F.count(F.lit(1)).alias("threats"))
    )
    w = Window.partitionBy("month_start_date")
    return per_dept.withColumn("share", F.col("threats") / F.sum("threats").over(w))


def landing_extra_keys(lines: DataFrame, known_users: list[str] | None = None) -> DataFrame:
    """Keys of landed JSON objects that the fixed event schema does not know:
    top-level keys and ``users.<key>`` inside user elements. Per key: lines
    containing it, distinct files and the first landing time."""
    known_top = set(EVENT_COLUMNS)
    known_user = set(known_users or USER_FIELDS)
    objects = lines.filter(is_json_object("value"))
    users_raw = F.from_json("value", "users array<string>", {"mode": "PERMISSIVE"})
    top = F.json_object_keys("value")
    nested = F.flatten(
        F.transform(
            F.coalesce(
                F.when(F.get_json_object("value", "$.users").startswith("["), users_raw.getField("users")),
                F.array().cast("array<string>"),
            ),
            lambda u: F.transform(
                F.coalesce(F.json_object_keys(u), F.array().cast("array<string>")), lambda k: F.concat(F.lit("users."), k)
            ),
        )
    )
    keys = F.array_distinct(F.concat(F.coalesce(top, F.array().cast("array<string>")), nested))
    known = F.array(*[F.lit(k) for k in sorted(known_top)], *[F.lit(f"users.{k}") for k in sorted(known_user)])
    extra = F.array_except(keys, known)
    return (
        objects.select("file_name", "landed_at", F.explode(extra).alias("key_name"))
        .groupBy("key_name")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("file_name").alias("files"),
            F.min("landed_at").alias("first_landed"),
        )
    )


def location_threat_trend(bronze: DataFrame, days: int = 7) -> DataFrame:
    """Per location and UTC day with a suspicious event: that day's count and
    the total over the trailing ``days`` calendar days (the day included).
    Rows are reduced to daily counts before the per-location window."""
    daily = (
        bronze.filter(is_suspicious("threat_description") & F.col("timestamp").isNotNull())
        .groupBy("location", F.to_date("timestamp").alias("event_date"))
        .agg(F.count(F.lit(1)).alias("threats"))
    )
    day_no = F.datediff("event_date", F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("location").orderBy(day_no).rangeBetween(-(days - 1), 0)
    return daily.withColumn("threats_7d", F.sum("threats").over(w))
