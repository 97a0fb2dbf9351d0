"""Distributed generators of firewall events and device records, for
exercising the pipelines at any size. Every value is a hash of the row id, a
seed and a field name, so output is the same whatever the partitioning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firewatch.schemas import DEVICE_COLUMNS, EVENT_COLUMNS, SUSPICIOUS

# Value domains of generated events.
PROTOCOLS = ["TCP", "UDP"]
ACTIONS = ["ALLOW", "BLOCK"]
DESTINATION_PORTS = [80, 443, 8080]
POLICIES = ["Standard Access", "Restricted Access"]
DIRECTIONS = ["INBOUND", "OUTBOUND"]
APPLICATIONS = ["Web Browsing", "Email", "FTP", "SSH"]
LOCATIONS = ["Office-1", "Office-2", "Remote"]
THREAT_LEVELS = ["Low", "Medium", "High", "N/A"]
ROLES = ["Analyst", "Manager", "Engineer", "Sales"]
DEPARTMENTS = ["IT", "Sales", "Engineering", "Marketing"]


def _h(seed: int, name: str) -> Column:
    return F.xxhash64(F.col("id"), F.lit(seed), F.lit(name))


def _between(seed: int, name: str, lo: int, hi: int) -> Column:
    """Uniform integer in [lo, hi]."""
    return (F.pmod(_h(seed, name), F.lit(hi - lo + 1)) + F.lit(lo)).cast("int")


def _pick(seed: int, name: str, values: list) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), _between(seed, name, 1, len(values)))


def _ipv4(seed: int, name: str) -> Column:
    return F.concat_ws(".", *[_between(seed, f"{name}{i}", 0, 255).cast("string") for i in range(4)])


def synth_events(
    spark: SparkSession, n: int, seed: int = 0, start: dt.datetime = dt.datetime(2024, 1, 1), days: int = 30,
    firewalls: int = 3,
) -> DataFrame:
    """``n`` valid events with whole-second times in ``days`` days from
    ``start``, one user each."""
    base = spark.range(n)
    user_no = _between(seed, "user", 1, 1000).cast("string")
    level = _pick(seed, "threat_level", THREAT_LEVELS)
    user = F.struct(
        F.concat(F.lit("user"), user_no).alias("user_id"),
        F.concat(F.lit("User "), user_no).alias("name"),
        F.concat(F.lit("user"), user_no, F.lit("@example.com")).alias("email"),
        _pick(seed, "role", ROLES).alias("role"),
        _pick(seed, "department", DEPARTMENTS).alias("department"),
    )
    seconds = F.pmod(_h(seed, "time"), F.lit(days * 86400))
    events = base.select(
        (F.lit(start).cast("timestamp") + F.make_dt_interval(secs=seconds)).alias("timestamp"),
        _ipv4(seed, "source").alias("source_ip"),
        _ipv4(seed, "destination").alias("destination_ip"),
        _between(seed, "source_port", 1024, 65535).alias("source_port"),
        _pick(seed, "destination_port", DESTINATION_PORTS).cast("int").alias("destination_port"),
        _pick(seed, "protocol", PROTOCOLS).alias("protocol"),
        _pick(seed, "action", ACTIONS).alias("action"),
        _between(seed, "bytes", 100, 10000).alias("bytes"),
        _between(seed, "packets", 1, 100).alias("packets"),
        F.concat(_between(seed, "duration", 1, 60).cast("string"), F.lit("s")).alias("duration"),
        F.concat(F.lit("Rule "), _between(seed, "rule_name", 1, 100).cast("string")).alias("rule_name"),
        F.concat(F.lit("RULE-"), _between(seed, "rule_id", 100, 999).cast("string")).alias("rule_id"),
        _pick(seed, "policy", POLICIES).alias("policy_name"),
        F.concat(F.lit("FW"), _between(seed, "firewall", 1, firewalls).cast("string")).alias("firewall_name"),
        _pick(seed, "direction", DIRECTIONS).alias("direction"),
        _pick(seed, "application", APPLICATIONS).alias("application"),
        user.getField("user_id").alias("user"),
        _pick(seed, "location", LOCATIONS).alias("location"),
        level.alias("threat_level"),
        F.when(level == "N/A", F.lit("N/A")).otherwise(F.lit(SUSPICIOUS)).alias("threat_description"),
        F.array(user).alias("users"),
    )
    return events.select(*EVENT_COLUMNS)


def synth_devices(
    spark: SparkSession, n: int, keys: int = 100, seed: int = 0, today: dt.date = dt.date(2024, 6, 30)
) -> DataFrame:
    """``n`` device versions over ``keys`` firewall names, updated within five
    years before ``today`` and usable for 365 to 1825 days after."""
    letters = [chr(c) for c in range(ord("A"), ord("Z") + 1)]
    updated = F.date_sub(F.lit(today), _between(seed, "age", 0, 5 * 365))
    devices = spark.range(n).select(
        F.concat(F.lit("FW"), _between(seed, "firewall", 1, keys).cast("string")).alias("firewall_name"),
        F.concat(F.lit("Vendor "), _between(seed, "vendor", 1, 50).cast("string")).alias("firewall_vendor"),
        F.concat(
            _pick(seed, "v1", letters), _pick(seed, "v2", letters), F.lit("."),
            _between(seed, "v3", 0, 9).cast("string"), F.lit("."), _between(seed, "v4", 0, 9).cast("string"),
        ).alias("firewall_vendor_version"),
        updated.alias("last_updated_date"),
        F.date_add(updated, _between(seed, "life", 365, 1825)).alias("do_not_use_after_date"),
    )
    return devices.select(*DEVICE_COLUMNS)
