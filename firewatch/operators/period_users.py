"""Distinct users of any period, from hourly sets that can be merged.

Each user has a number, and the users of a location and hour are bits of
64-bit words, of which only those with a user are stored. Sets are merged by a
bitwise OR, so longer periods are exact and need no event again, and a load
that is repeated changes nothing. The store is two tables under one folder:

``numbers``  user_id, number
``hours``    location, hour, word, users (bits)

One load may run at a time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firewatch.sources.tables import append_table, table_exists

NUMBERS = "user_id string, number long"
HOUR_SETS = "location string, hour timestamp, word long, users long"
SET_KEYS = ["location", "word"]


def _numbers(spark: SparkSession, store: str) -> DataFrame:
    path = f"{store}/numbers"
    return spark.read.schema(NUMBERS).parquet(path) if table_exists(spark, path) else spark.createDataFrame([], NUMBERS)


def add_users(rows: DataFrame, store: str) -> None:
    """Adds the users of ``rows`` (location, timestamp, user_id) to the sets of
    the hours in which they fall; a row without a user still names its hour."""
    spark = rows.sparkSession
    known = _numbers(spark, store)
    new = rows.select("user_id").filter("user_id is not null").distinct().join(known, "user_id", "left_anti")
    free = known.agg(F.coalesce(F.max("number") + 1, F.lit(0))).first()[0]
    # Numbers must be stored before use: a task that runs again may give others.
    append_table(new.select("user_id", (F.monotonically_increasing_id() + free).alias("number")), f"{store}/numbers")
    visits = rows.select("location", F.date_trunc("hour", "timestamp").alias("hour"), "user_id").distinct()
    sets = visits.join(_numbers(spark, store), "user_id", "left").groupBy(
        "location", "hour", F.expr("coalesce(number div 64, 0)").alias("word")
    ).agg(F.expr("bit_or(coalesce(shiftleft(1L, cast(number % 64 as int)), 0L))").alias("users"))
    append_table(sets, f"{store}/hours")


def users_by_period(spark: SparkSession, store: str) -> DataFrame:
    """(location, period, period_start, users) for every hour, day, Monday week
    and month with a row, from the stored sets alone."""
    def merged(sets: DataFrame, period: str) -> DataFrame:
        start = F.date_trunc(period, "start").alias("start")
        return sets.groupBy(*SET_KEYS, start).agg(F.bit_or("users").alias("users"))

    hours = merged(spark.read.schema(HOUR_SETS).parquet(f"{store}/hours").withColumnRenamed("hour", "start"), "hour")
    days = merged(hours, "day")
    periods = {"hour": hours, "day": days, "week": merged(days, "week"), "month": merged(days, "month")}
    counts = [
        sets.groupBy("location", "start").agg(F.sum(F.bit_count("users")).alias("users"))
        .select("location", F.lit(period).alias("period"), F.col("start").alias("period_start"), "users")
        for period, sets in periods.items()
    ]
    return reduce(DataFrame.unionByName, counts)
