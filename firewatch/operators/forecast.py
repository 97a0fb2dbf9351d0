"""Forecasts of hourly threat counts for each site."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firewatch.functions.columns import is_suspicious

HOURS = 168  # in a week


def site_threats(events: DataFrame) -> DataFrame:
    """(site, hour, threats) of the suspicious events with a time and a place.
    Case and surrounding spaces don't make another site."""
    site = F.lower(F.trim("location")).alias("site")
    return (
        events.filter(is_suspicious("threat_description") & F.col("timestamp").isNotNull())
        .groupBy(site, F.date_trunc("hour", "timestamp").alias("hour")).agg(F.count("*").alias("threats"))
        .filter("site != ''"))


def _hours_until(start: Column) -> Column:
    return F.floor((F.unix_seconds(start) - F.unix_seconds("hour")) / 3600)


def forecast_week(threats: DataFrame, start: dt.datetime, fade: float = 0.9, steadiness: float = 8.0) -> DataFrame:
    """(site, hour, forecast) for the week from ``start``, for each site with an earlier threat.

    Exponential smoothing with a weekly season: the same hour of past weeks
    counts ``fade`` times less for each week gone by. Few threats fall into one
    hour of a site, so this is drawn towards the site's usual level times the
    week's course over all sites, which weighs as much as ``steadiness`` weeks.
    """
    begin = F.lit(start)
    past = threats.filter(F.col("hour") < begin).withColumn("ago", _hours_until(begin) - 1)
    past = past.select("site", (HOURS - 1 - F.col("ago") % HOURS).cast("int").alias("slot"), "threats",
                       F.floor(F.col("ago") / HOURS).alias("week"))
    slots = past.groupBy("site", "slot").agg(
        F.sum(F.col("threats") * F.pow(F.lit(fade), F.col("week"))).alias("seen"), F.max("week").alias("oldest"))
    sites = slots.groupBy("site").agg(
        F.sum("seen").alias("site_seen"),
        ((1 - F.pow(F.lit(fade), F.max("oldest") + 1)) / (1 - fade)).alias("weeks"))
    course = slots.groupBy("slot").agg(F.sum("seen").alias("slot_seen"))  # 168 rows at most
    total = course.agg(F.sum("slot_seen").alias("all_seen"))
    week = sites.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(HOURS - 1))))
    course = course.join(F.broadcast(total)).select("slot", (F.col("slot_seen") / F.col("all_seen")).alias("share"))
    usual = F.col("site_seen") * F.coalesce("share", F.lit(0.0)) / F.col("weeks")
    seen = F.coalesce("seen", F.lit(0.0))
    return (
        week.join(F.broadcast(course), "slot", "left").join(slots.drop("oldest"), ["site", "slot"], "left")
        .select("site", F.timestamp_seconds(F.unix_seconds(begin) + F.col("slot") * 3600).alias("hour"),
                ((seen + usual * steadiness) / (F.col("weeks") + steadiness)).alias("forecast")))


def forecast_with_review(threats: DataFrame, start: dt.datetime) -> DataFrame:
    """The forecast of the week from ``start``, after that of the week before,
    which uses only what was known then and has the ``actual`` counts beside it."""
    before = start - dt.timedelta(hours=HOURS)
    known = threats.filter(F.col("hour") < F.lit(before)).select("site").distinct()
    review = forecast_week(threats, before).join(
        threats.filter((F.col("hour") >= F.lit(before)) & (F.col("hour") < F.lit(start))), ["site", "hour"], "left"
    ).select("site", "hour", "forecast", F.coalesce("threats", F.lit(0)).alias("actual"))
    coming = forecast_week(threats, start).join(known, "site", "left_semi")
    return review.unionByName(coming.withColumn("actual", F.lit(None).cast("long")))
