"""Named jobs over the connections of inside hosts. Each takes (spark, folder)
with ``fw_flows`` and, where reports of suspicious events count,
``fw_landing`` as ``<name>.parquet`` in ``folder``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firewatch.operators import beacons, spread
from firewatch.plans.workspace import new_workspace, use_utc
from firewatch.sources import landing as L
from firewatch.sources.tables import read_input
from firewatch.streaming import live


def threat_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts that a landed threat could have reached through later connections."""
    use_utc(spark)
    return spread.threat_spread(L.good_events(read_input(spark, folder, "fw_landing")), read_input(spark, folder, "fw_flows"))


def beacon_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts that contact an address at regular intervals."""
    use_utc(spark)
    return beacons.beacon_contacts(read_input(spark, folder, "fw_flows"))


def live_break_in_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream landed lines and connections, and keep an alert for each
    connection that a host opened within ten minutes of a threat report."""
    use_utc(spark)

    def stream(table: str) -> DataFrame:
        # As a pattern, the path may name a single file; else only a folder can be streamed.
        return spark.readStream.schema(read_input(spark, folder, table).schema).parquet(f"{folder}/{{{table}}}.parquet")

    ws = new_workspace(spark, "live_break_in_alerts")
    alerts = live.break_in_alerts(L.good_events(stream("fw_landing")), stream("fw_flows"))
    live.run_append(alerts, f"{ws}/out", f"{ws}/checkpoint")
    return spark.read.schema(alerts.schema).parquet(f"{ws}/out")
