"""Events judged by what happened shortly before or after them.

Rows are first reduced to one per key and instant. Each goes to its hour, and
also to the next or last one where its time span reaches there, so that a
window never holds more than one hour's instants of a key, however busy it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firewatch.schemas import EVENT_COLUMNS

SECOND = 1_000_000
HOUR = 3600 * SECOND


def _hour(shift: int = 0) -> Column:
    """The hour, counted from 1970, of the timestamp plus ``shift`` microseconds."""
    return F.floor((F.unix_micros("timestamp") + shift) / F.lit(HOUR))


def allowed_after_blocks(bronze: DataFrame, least: int = 3) -> DataFrame:
    """Allowed events whose source was blocked at least ``least`` times in the
    hour before, with the number of blocks and the first of them.

    Copies of an event count once. A block at the same instant doesn't count,
    one exactly an hour earlier does."""
    timed = bronze.select(*EVENT_COLUMNS).filter(F.col("timestamp").isNotNull() & F.col("source_ip").isNotNull())
    allowed, blocked = timed.filter("action = 'ALLOW'"), timed.filter("action = 'BLOCK'")
    key = ["source_ip", "timestamp"]
    blocks = blocked.distinct().groupBy(*key).agg(F.count(F.lit(1)).alias("blocks"))
    blocks = blocks.withColumn("hour", F.explode(F.array(_hour(), _hour() + 1)))
    instants = allowed.select(*key).distinct().select(*key, F.lit(0).cast("long").alias("blocks"), _hour().alias("hour"))
    before = Window.partitionBy("source_ip", "hour").orderBy(F.unix_micros("timestamp")).rangeBetween(-HOUR, -1)
    counted = blocks.unionByName(instants).select(
        *key, "blocks",
        F.sum("blocks").over(before).alias("blocked_before"),
        F.min(F.when(F.col("blocks") > 0, F.col("timestamp"))).over(before).alias("first_blocked"),
    )
    suspect = counted.filter((F.col("blocks") == 0) & (F.col("blocked_before") >= least)).drop("blocks")
    return allowed.distinct().join(suspect, key).select(
        *key, "destination_ip", "destination_port", "application", "user", "firewall_name", "location",
        "blocked_before", "first_blocked",
    )


def users_at_two_sites(silver: DataFrame, minutes: int = 10) -> DataFrame:
    """Per user and day, the rows with another row of the user at a different
    site at most ``minutes`` (up to 60) before or after, also across midnight.

    Case and surrounding spaces of a location don't make another site."""
    reach = minutes * 60 * SECOND
    site = F.lower(F.trim("location"))
    visits = (
        silver.filter(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull() & (site != ""))
        .groupBy("user_id", F.col("parsed_date").alias("event_date"), "timestamp", site.alias("site"))
        .agg(F.count(F.lit(1)).alias("events"))
        .withColumn("hour", F.explode(F.array_distinct(F.array(_hour(-reach), _hour(), _hour(reach)))))
    )
    near = Window.partitionBy("user_id", "hour").orderBy(F.unix_micros("timestamp")).rangeBetween(-reach, reach)
    conflicts = visits.withColumn("elsewhere", F.min("site").over(near) != F.max("site").over(near)).filter(
        F.col("elsewhere") & (F.col("hour") == _hour())
    )
    return conflicts.groupBy("user_id", "event_date").agg(
        F.sum("events").alias("conflicting_events"),
        F.count_distinct("site").alias("sites"),
        F.min("timestamp").alias("first_conflict"),
        F.max("timestamp").alias("last_conflict"),
    )
