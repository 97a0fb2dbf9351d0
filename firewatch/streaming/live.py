"""Event-time analytics on the live event stream.

* ``hourly_threats_watermarked`` - suspicious events per location in hourly
  windows, appended once the watermark passes a window's end.
* ``dedup_events`` - each distinct event kept once; the dedup state holds a
  256-bit digest per event rather than the whole row.
* ``block_rate_sliding`` - each firewall's blocked share in one-hour windows
  sliding every 15 minutes.
* ``source_sessions`` - each source address's activity sessions, split by ten
  quiet minutes.
* ``break_in_alerts`` - connections that a host opens just after a suspicious
  event named it, joined from two streams.

Block rates and sessions keep every row, however late, so they run in complete mode and
replace their result table on every micro-batch (``foreachBatch`` overwrite is
idempotent, so a replayed batch writes the same table).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firewatch.functions.columns import event_digest, is_suspicious
from firewatch.schemas import EVENT_COLUMNS
from firewatch.streaming.drain import drain


def hourly_threats_watermarked(events: DataFrame, delay: str = "2 hours") -> DataFrame:
    """Suspicious events per location per hourly event-time window; a window is
    final (and emitted in append mode) once the watermark passes its end."""
    return (
        events.filter(is_suspicious("threat_description") & F.col("timestamp").isNotNull())
        .withWatermark("timestamp", delay)
        .groupBy(F.window("timestamp", "1 hour").alias("w"), "location")
        .agg(F.count(F.lit(1)).alias("threats"))
        .select(
            "location",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "threats",
        )
    )


def dedup_events(events: DataFrame) -> DataFrame:
    """Each distinct event once, whatever the arrival order."""
    return events.withColumn("_digest", event_digest()).dropDuplicates(["_digest"]).select(*EVENT_COLUMNS)


def block_rate_sliding(events: DataFrame, length: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    """Events, blocked events and blocked share per firewall and sliding window."""
    blocked = F.coalesce(F.col("action") == F.lit("BLOCK"), F.lit(False))
    return (
        events.filter(F.col("timestamp").isNotNull() & F.col("firewall_name").isNotNull())
        .groupBy("firewall_name", F.window("timestamp", length, slide).alias("w"))
        .agg(F.count(F.lit(1)).alias("events"), F.count_if(blocked).alias("blocked"))
        .select(
            "firewall_name",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "events",
            "blocked",
            (F.col("blocked") / F.col("events")).alias("block_rate"),
        )
    )


def source_sessions(events: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """Sessions per source address: an event less than ``gap_minutes`` after
    the previous one continues its session; the session ends ``gap_minutes``
    after its last event. Spark joins session windows that merely touch, so
    the window gap is one microsecond (the timestamp precision) shorter and
    the end is moved back by it."""
    gap_us = gap_minutes * 60_000_000 - 1
    return (
        events.filter(F.col("timestamp").isNotNull() & F.col("source_ip").isNotNull())
        .groupBy("source_ip", F.session_window("timestamp", f"{gap_us} microseconds").alias("s"))
        .agg(F.count(F.lit(1)).alias("events"), F.sum(F.col("bytes").cast("long")).alias("bytes_total"))
        .select(
            "source_ip",
            F.col("s.start").alias("session_start"),
            (F.col("s.end") + F.expr("INTERVAL 1 MICROSECOND")).alias("session_end"),
            "events",
            "bytes_total",
        )
    )


def break_in_alerts(events: DataFrame, flows: DataFrame, minutes: int = 10, delay: str | None = None) -> DataFrame:
    """Allowed connections opened at most ``minutes`` after a suspicious event
    of the same source address, once for each such event time.

    Either stream may come first, and rows may be late by any time: by default
    all are remembered. With a ``delay`` such as ``"2 days"``, rows later than
    that are left out and what can't match any more is forgotten.

    Rows meet by address and time slot, so a busy address is spread over tasks.
    """
    reports = events.filter(
        is_suspicious("threat_description") & F.col("source_ip").isNotNull() & F.col("timestamp").isNotNull()
    ).select("source_ip", F.col("timestamp").alias("reported_at"))
    opened = flows.filter("action = 'ALLOW' and source_ip is not null and started_at is not null")
    if delay:
        reports, opened = reports.withWatermark("reported_at", delay), opened.withWatermark("started_at", delay)

    def slot(time: str) -> Column:
        return F.floor(F.unix_seconds(time) / (minutes * 60))

    # A connection falls into the slot of its report or the next one.
    reports = reports.dropDuplicates(["source_ip", "reported_at"]).select(
        F.col("source_ip").alias("reported_ip"), "reported_at",
        F.explode(F.array(slot("reported_at"), slot("reported_at") + 1)).alias("reported_slot"))
    return reports.join(
        opened.withColumn("slot", slot("started_at")),
        F.expr(f"""reported_ip = source_ip and reported_slot = slot and started_at > reported_at
                   and started_at <= reported_at + interval {minutes} minutes"""),
    ).select("source_ip", "reported_at", "flow_id", "started_at", "destination_ip", "destination_port", "bytes")


def run_append(df: DataFrame, path: str, checkpoint: str) -> None:
    """Drain the stream into an append-only Parquet table, then stop."""
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    drain(df.sparkSession, writer, path)


def run_complete(df: DataFrame, path: str, checkpoint: str) -> None:
    """Drain the stream, keeping ``path`` equal to the whole current result."""

    def replace(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    drain(df.sparkSession, df.writeStream.outputMode("complete").foreachBatch(replace).option("checkpointLocation", checkpoint))
