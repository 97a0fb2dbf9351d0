"""Device dimension: pick current device records and attach them to events.

Joins are plain equi-joins on ``firewall_name`` with no broadcast hint:
adaptive execution measures the device side at run time and broadcasts it
only when it is below the broadcast threshold, and otherwise plans a
sort-merge join whose skewed partitions (a very busy firewall) it splits.
Events are pre-aggregated before joining wherever the result allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firewatch.schemas import DEVICE_COLUMNS

DEVICE_ATTRS = ["firewall_vendor", "firewall_vendor_version", "last_updated_date", "do_not_use_after_date"]


def latest_devices(devices: DataFrame, ties: str = "keep") -> DataFrame:
    """Each firewall's current rows: those with its newest ``last_updated_date``.

    ``ties='keep'`` keeps every row at that date, exact repeats included; a
    firewall whose dates are all NULL keeps all its rows. ``ties='one'`` keeps
    exactly one whole row per firewall, chosen deterministically among the
    newest ones. The rank filter is planned as a group limit on both sides of
    the shuffle, so only candidate rows travel.
    """
    order = [F.col("last_updated_date").desc_nulls_last()]
    if ties == "keep":
        w = Window.partitionBy("firewall_name").orderBy(*order)
        return devices.withColumn("_r", F.rank().over(w)).filter("_r = 1").drop("_r")
    if ties == "one":
        rest = [F.col(c).asc_nulls_last() for c in DEVICE_COLUMNS[1:]]
        w = Window.partitionBy("firewall_name").orderBy(*order, *rest)
        return devices.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")
    raise ValueError(f"ties must be 'keep' or 'one', not {ties!r}")


def enrich_with_devices(events: DataFrame, current: DataFrame, attrs: list[str] | None = None) -> DataFrame:
    """Left join on exact ``firewall_name``: each event pairs with every
    current row of its firewall, or appears once with NULL device columns."""
    attrs = attrs or DEVICE_ATTRS
    dim = current.select("firewall_name", *attrs)
    return events.join(dim, on="firewall_name", how="left").select(*events.columns, *attrs)


def device_intervals(devices: DataFrame) -> DataFrame:
    """Per firewall and distinct non-NULL ``last_updated_date``: one
    representative row and the date the next version starts (NULL for the
    newest). Partitioned by firewall, but over device rows only."""
    dated = devices.filter(F.col("last_updated_date").isNotNull())
    one = dated.groupBy("firewall_name", "last_updated_date").agg(
        F.min(F.struct("firewall_vendor", "firewall_vendor_version")).alias("_d")
    )
    w = Window.partitionBy("firewall_name").orderBy("last_updated_date")
    return one.select(
        "firewall_name",
        F.col("last_updated_date").alias("valid_from"),
        F.lead("last_updated_date").over(w).alias("valid_to"),
        F.col("_d.firewall_vendor").alias("firewall_vendor"),
        F.col("_d.firewall_vendor_version").alias("firewall_vendor_version"),
    )


def device_as_of_event(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Attach the device record current on each event's UTC date: the version
    with the greatest ``last_updated_date`` on or before that date. One output
    row per event (a left join on firewall with a date-range condition that
    matches at most one version interval)."""
    iv = device_intervals(devices).alias("d")
    ev = events.withColumn("_event_date", F.to_date("timestamp")).alias("e")
    cond = (
        (F.col("e.firewall_name") == F.col("d.firewall_name"))
        & (F.col("e._event_date") >= F.col("d.valid_from"))
        & (F.col("d.valid_to").isNull() | (F.col("e._event_date") < F.col("d.valid_to")))
    )
    joined = ev.join(iv, cond, "left")
    return joined.select(
        *[F.col(f"e.{c}") for c in events.columns],
        F.col("d.valid_from").alias("device_date"),
        F.col("d.firewall_vendor").alias("firewall_vendor"),
        F.col("d.firewall_vendor_version").alias("firewall_vendor_version"),
    )


def unmatched_firewalls(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Firewall names seen in events with no device row (exact text), with
    their event counts and time range. Events are aggregated per firewall
    before the anti join, so the join sees one row per name."""
    per_fw = (
        events.filter(F.col("firewall_name").isNotNull())
        .groupBy("firewall_name")
        .agg(F.count(F.lit(1)).alias("events"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
    )
    known = devices.select("firewall_name").filter(F.col("firewall_name").isNotNull()).distinct()
    return per_fw.join(known, "firewall_name", "left_anti")


def expired_device_events(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Per firewall, events whose current device record (ties kept) had passed
    its do-not-use date before the event's UTC date. An event counts once;
    it qualifies exactly when the earliest such date of its firewall does."""
    expiry = latest_devices(devices).groupBy("firewall_name").agg(
        F.min("do_not_use_after_date").alias("_expiry")
    )
    per_day = (
        events.filter(F.col("firewall_name").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("firewall_name", F.to_date("timestamp").alias("_d"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_day.join(expiry, "firewall_name")
        .filter(F.col("_expiry") < F.col("_d"))
        .groupBy("firewall_name")
        .agg(F.sum("_n").cast("long").alias("expired_events"))
    )
