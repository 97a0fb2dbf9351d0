"""Combinations of event attributes that recur in suspicious events."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firewatch.functions.columns import is_suspicious

ATTRIBUTES = ["protocol", "action", "direction", "application", "destination_port", "policy_name", "firewall_name", "location"]


def threat_patterns(bronze: DataFrame, least_share: float = 0.05) -> DataFrame:
    """Every combination of attribute values in at least ``least_share`` of all
    threats, with its threat rate and lift; attributes left out are NULL.

    A combination is no more frequent than each of its values. So the frequent
    values are found first, at most ``1 / least_share`` for each attribute, and
    only they are combined: the cube runs over the few distinct rows left when
    all other values are blanked."""
    marked = bronze.select(*ATTRIBUTES, F.coalesce(is_suspicious("threat_description"), F.lit(False)).cast("long").alias("threat"))
    values = F.array(
        F.struct(F.lit("").alias("attribute"), F.lit("").alias("value")),  # stands for all rows
        *[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in ATTRIBUTES],
    )
    counts = marked.select("threat", F.inline(values)).groupBy("attribute", "value").agg(
        F.count(F.lit(1)).alias("events"), F.sum("threat").alias("threats")
    )
    totals = counts.filter("attribute = ''").first()
    events, threats = (totals["events"], totals["threats"]) if totals else (0, 0)
    enough = (F.col("threats") > 0) & (F.col("threats") / F.lit(threats) >= least_share) if threats else F.lit(False)
    frequent: dict[str, list[str]] = {a: [] for a in ATTRIBUTES}
    for row in counts.filter(enough & (F.col("attribute") != "") & F.col("value").isNotNull()).collect():
        frequent[row["attribute"]].append(row["value"])

    kept = [F.when(F.col(a).cast("string").isin(frequent[a]), F.col(a)).alias(a) for a in ATTRIBUTES]
    combined = marked.select(*kept, "threat").groupBy(*ATTRIBUTES).agg(
        F.count(F.lit(1)).alias("n"), F.sum("threat").alias("n_threats")
    )
    cube = combined.cube(*ATTRIBUTES).agg(
        F.sum("n").alias("events"), F.sum("n_threats").alias("threats"),
        *[F.grouping(a).alias(f"without_{a}") for a in ATTRIBUTES],
    )
    # A NULL must mean "left out", and something must be left in.
    is_pattern = reduce(lambda a, b: a & b, [F.col(a).isNotNull() | (F.col(f"without_{a}") == 1) for a in ATTRIBUTES])
    rate = F.col("threats") / F.col("events")
    return cube.filter(is_pattern & F.coalesce(*[F.col(a).cast("string") for a in ATTRIBUTES]).isNotNull() & enough).select(
        *ATTRIBUTES, "events", "threats", rate.alias("threat_rate"), (rate / F.lit(threats / max(events, 1))).alias("lift")
    )
