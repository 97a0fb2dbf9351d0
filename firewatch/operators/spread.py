"""How far a threat could have spread from host to host."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firewatch.functions.columns import is_suspicious
from firewatch.plans.workspace import Rounds

#: Rounds whose changes are read one by one before they are merged.
MOST_CHANGES = 30


def threat_spread(events: DataFrame, flows: DataFrame) -> DataFrame:
    """Hosts that an allowed connection put in danger before any report named
    them, with the earliest such connection: (ip, reached_at, flow_id, from_ip).

    A suspicious event puts its source in danger from then on; a later
    connection from a host in danger does the same to the host it reaches.
    Each round looks at the hosts whose danger turned out to begin earlier, and
    only at connections between the new and the old beginning. So a connection
    counts in one round alone, and a chain may have any length. A round stores
    only what it changes: few hosts change in most rounds, and then connections
    are read but not shuffled.
    """
    rounds = Rounds(events.sparkSession, "threat_spread")
    flows = rounds.keep(
        flows.filter("action = 'ALLOW' and started_at is not null and source_ip is not null and destination_ip is not null")
        .select("flow_id", "started_at", "source_ip", "destination_ip"))
    # A report is a beginning without a source, which sorts before a connection of the same time.
    report = F.struct(F.col("timestamp").alias("started_at"), F.lit(None).cast(flows.schema["flow_id"].dataType).alias("flow_id"),
                      F.lit(None).cast("string").alias("source_ip"))
    changed = rounds.keep(
        events.filter(is_suspicious("threat_description") & F.col("source_ip").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy(F.col("source_ip").alias("ip")).agg(F.min(report).alias("begins"))
        .withColumn("before", F.lit(None).cast("timestamp")))
    changes = [changed]
    while not changed.isEmpty():
        since, before = F.col("begins.started_at"), F.col("before")
        sources = changed.filter(before.isNull() | (since < before)).select(F.col("ip").alias("source_ip"), since.alias("since"), "before")
        reached = rounds.next(
            flows.join(sources, "source_ip")
            .filter((F.col("started_at") > F.col("since")) & (before.isNull() | (F.col("started_at") <= before)))
            .groupBy(F.col("destination_ip").alias("ip")).agg(F.min(F.struct("started_at", "flow_id", "source_ip")).alias("begins")))
        known = earliest(rounds.together(changes).join(reached.select("ip"), "ip", "left_semi")).withColumnRenamed("begins", "known")
        changed = rounds.keep(
            reached.join(known, "ip", "left").filter(F.col("known").isNull() | (F.col("begins") < F.col("known")))
            .select("ip", "begins", F.col("known.started_at").alias("before")))
        changes.append(changed)
        if len(changes) > MOST_CHANGES:
            changes = [rounds.keep(earliest(rounds.together(changes)).withColumn("before", F.lit(None).cast("timestamp")))]
    spread = earliest(rounds.together(changes)).filter("begins.source_ip is not null")
    return spread.select("ip", F.col("begins.started_at").alias("reached_at"), "begins.flow_id", F.col("begins.source_ip").alias("from_ip"))


def earliest(beginnings: DataFrame) -> DataFrame:
    """(ip, begins) with each host's earliest beginning."""
    return beginnings.groupBy("ip").agg(F.min("begins").alias("begins"))
