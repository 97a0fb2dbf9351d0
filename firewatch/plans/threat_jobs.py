"""Named threat-analysis jobs. Each takes (spark, folder) where ``folder``
holds the input tables as ``<name>.parquet``:

``fw_events``   events already ingested (bronze history)
``fw_landing``  newly landed JSON lines: file_name, line_no, landed_at, value
``fw_devices``  versioned device records

Jobs that write tables do so in a fresh folder under the shared checkpoint
folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firewatch.operators.devices import enrich_with_devices, latest_devices
from firewatch.operators.flatten import blank_hour23_dates as blank_hour23
from firewatch.operators.flatten import flatten_users
from firewatch.operators.quality import split_valid, with_parsed_date
from firewatch.plans import batch
from firewatch.plans.compaction import append_bronze, compact_bronze
from firewatch.plans.repair import repair_late_rows
from firewatch.plans.workspace import new_workspace, use_utc
from firewatch.schemas import BRONZE_SCHEMA, EVENT_COLUMNS, EVENT_SCHEMA, HOURLY_GOLD_SCHEMA, SILVER_COLUMNS
from firewatch.sources import landing as L
from firewatch.sources.tables import Bookmark, append_table, max_event_time, read_input, read_table
from firewatch.streaming.bronze import ingest_available

# Catalog name of the bronze table; each workspace adds its own ending.
BRONZE_TABLE = "firewall_bronze"

# Files landed before this instant form the first delivery in restart jobs.
FIRST_DELIVERY_END = dt.datetime(2024, 6, 4, tzinfo=dt.timezone.utc)


def load_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The events, landed lines and device tables of ``folder``; sets the
    session to UTC, in which event dates and hours are defined."""
    use_utc(spark)
    return (
        read_input(spark, folder, "fw_events"),
        read_input(spark, folder, "fw_landing"),
        read_input(spark, folder, "fw_devices"),
    )


def history_bronze(events: DataFrame) -> DataFrame:
    """Already-ingested events as bronze rows (partition columns added)."""
    return L.with_time_partitions(events.select(*EVENT_COLUMNS))


def bronze_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every bronze row: the history plus each good landed line, parsed by
    the same expressions the streaming ingest uses."""
    events, lines, _ = load_inputs(spark, folder)
    return history_bronze(events).unionByName(L.good_events(lines))


def flattened_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows flattened by user with ``parsed_date``, as silver sees them."""
    return with_parsed_date(flatten_users(bronze_rows(spark, folder))).select(*SILVER_COLUMNS)


# --- bronze -----------------------------------------------------------------


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed files into the bronze table and return its rows."""
    _, lines, _ = load_inputs(spark, folder)
    ws = new_workspace(spark, "bronze_ingest")
    L.stage_landing_files(lines, f"{ws}/landing")
    layout = batch.BatchLayout(ws)
    ingest_available(spark, f"{ws}/landing", layout.bronze, layout.landing_errors, layout.bronze_checkpoint,
                     table_name=f"{BRONZE_TABLE}_{ws.rpartition('-')[2]}")
    return batch.read_bronze(spark, layout)


def landing_bad_records(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines the ingest rejects, with their file and line number."""
    _, lines, _ = load_inputs(spark, folder)
    return L.bad_lines(lines, keep=["file_name", "line_no", "value"])


def bronze_ingest_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the first delivery, stop, ingest again once the rest has landed,
    and a third time with nothing new; return the bronze table."""
    _, lines, _ = load_inputs(spark, folder)
    ws = new_workspace(spark, "bronze_ingest_restart")
    layout = batch.BatchLayout(ws)
    first = F.col("landed_at") < F.lit(FIRST_DELIVERY_END)
    args = (f"{ws}/landing", layout.bronze, layout.landing_errors, layout.bronze_checkpoint)
    L.stage_landing_files(lines.filter(first), f"{ws}/landing")
    ingest_available(spark, *args)
    L.stage_landing_files(lines.filter(~first), f"{ws}/landing")
    ingest_available(spark, *args)
    ingest_available(spark, *args)
    return batch.read_bronze(spark, layout)


def blank_hour23_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Blank hour 23's partition dates, writing the result to a new table."""
    events, _, _ = load_inputs(spark, folder)
    ws = new_workspace(spark, "blank_hour23_dates")
    batch.overwrite_table(blank_hour23(history_bronze(events)), f"{ws}/bronze_updated")
    return read_table(spark, f"{ws}/bronze_updated", BRONZE_SCHEMA)


def export_events_json(spark: SparkSession, folder: str) -> DataFrame:
    """Export events as JSON lines into a landing folder; return the lines
    read back with the fixed event schema."""
    events, _, _ = load_inputs(spark, folder)
    ws = new_workspace(spark, "export_events_json")
    L.export_events_json(events, f"{ws}/landing")
    text = spark.read.text(f"{ws}/landing")
    return L.parse_event_lines(text).filter("is_good").select(*EVENT_COLUMNS)


def event_time_bookmark(spark: SparkSession, folder: str) -> DataFrame:
    """The bookmark a silver stage saves after a full load of bronze."""
    ws = new_workspace(spark, "event_time_bookmark")
    mark = Bookmark(spark, f"{ws}/bookmark")
    mark.save(max_event_time(bronze_rows(spark, folder)).select(F.unix_micros("max_date")).first()[0])
    if mark.load() is None:
        return spark.createDataFrame([(None,)], "max_date timestamp")
    return spark.read.schema("max_date timestamp").parquet(mark.path).agg(F.max("max_date").alias("max_date"))


def event_history_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append landed events to the stored history together with the sensor's
    build, a column that the history lacks, and read both as one table."""
    events, lines, _ = load_inputs(spark, folder)
    path = f"{new_workspace(spark, 'event_history_append')}/events"
    append_table(events.select(*EVENT_COLUMNS), path)
    build = F.get_json_object("value", "$.sensor_build").alias("sensor_build")
    append_table(L.good_events(lines, extra=["value"]).select(*EVENT_COLUMNS, build), path)
    return spark.read.option("mergeSchema", "true").parquet(path).select(*EVENT_COLUMNS, "sensor_build")


# --- silver and gold ----------------------------------------------------------


def _staged_batch(spark: SparkSession, folder: str, name: str, through: str) -> batch.BatchLayout:
    """Run the batch stages on the full bronze rows up to ``through``."""
    _, _, devices = load_inputs(spark, folder)
    layout = batch.BatchLayout(new_workspace(spark, name))
    batch.silver_validate_stage(spark, bronze_rows(spark, folder), layout)
    if through in ("enrich", "gold"):
        batch.silver_enrich_stage(spark, devices, layout)
    if through == "gold":
        batch.gold_stage(spark, layout)
    return layout


def silver_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Full load of bronze into silver; return the valid rows."""
    return batch.read_silver(spark, _staged_batch(spark, folder, "silver_validate", "silver"))


def silver_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Full load of bronze into silver; return the quarantined rows."""
    return batch.read_quarantine(spark, _staged_batch(spark, folder, "silver_quarantine", "silver"))


def silver_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Silver joined to the current device records (ties kept)."""
    return batch.read_enriched(spark, _staged_batch(spark, folder, "silver_enrich", "enrich"))


def silver_enrich_one_device(spark: SparkSession, folder: str) -> DataFrame:
    """Silver joined to exactly one current device record per firewall."""
    _, _, devices = load_inputs(spark, folder)
    valid, _ = split_valid(flattened_rows(spark, folder))
    return enrich_with_devices(valid, latest_devices(devices, ties="one"))


def gold_hourly_threats(spark: SparkSession, folder: str) -> DataFrame:
    layout = _staged_batch(spark, folder, "gold_hourly_threats", "gold")
    return read_table(spark, layout.gold_hourly, HOURLY_GOLD_SCHEMA)


def gold_weekly_threats(spark: SparkSession, folder: str) -> DataFrame:
    layout = _staged_batch(spark, folder, "gold_weekly_threats", "gold")
    return spark.read.parquet(layout.gold_weekly)


def gold_monthly_threats(spark: SparkSession, folder: str) -> DataFrame:
    layout = _staged_batch(spark, folder, "gold_monthly_threats", "gold")
    return spark.read.parquet(layout.gold_monthly)


def batch_threat_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """The whole batch job from landed files to gold; returns hourly gold."""
    events, lines, devices = load_inputs(spark, folder)
    ws = new_workspace(spark, "batch_threat_analysis")
    L.stage_landing_files(lines, f"{ws}/landing")
    layout = batch.run_batch_pipeline(spark, events, f"{ws}/landing", devices, f"{ws}/tables")
    return read_table(spark, layout.gold_hourly, HOURLY_GOLD_SCHEMA)


class SimulatedCrash(Exception):
    """A stand-in for a job crashing between its append and its bookmark."""


class _FailOnce:
    """Raises once, on its first call: a crash between append and bookmark."""

    def __init__(self):
        self.failed = False

    def __call__(self, stage: str) -> None:
        if not self.failed:
            self.failed = True
            raise SimulatedCrash(f"stopped after appending {stage}, before the bookmark")


def _incremental_loads(spark: SparkSession, folder: str, name: str) -> tuple[batch.BatchLayout, DataFrame, DataFrame]:
    """Two incremental loads of the silver stages with bookmarks: first the
    history alone, then history plus landed rows, with the second load
    failing once after its append and being retried. Returns the tables, all
    bronze rows and the devices."""
    events, lines, devices = load_inputs(spark, folder)
    layout = batch.BatchLayout(new_workspace(spark, name))
    history = history_bronze(events)
    batch.silver_validate_stage(spark, history, layout)
    batch.silver_enrich_stage(spark, devices, layout)
    full = history.unionByName(L.good_events(lines))
    for stage in (
        lambda hook: batch.silver_validate_stage(spark, full, layout, hook),
        lambda hook: batch.silver_enrich_stage(spark, devices, layout, hook),
    ):
        try:
            stage(_FailOnce())
        except SimulatedCrash:
            stage(None)
    return layout, full, devices


def silver_incremental_restart(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched table after two loads, the second of which had to be retried."""
    layout, _, _ = _incremental_loads(spark, folder, "silver_incremental_restart")
    return batch.read_enriched(spark, layout)


def late_threat_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Add the late events that incremental loads skipped to all tables of the
    batch job, and return the hours whose threat counts this corrects."""
    layout, bronze, devices = _incremental_loads(spark, folder, "late_threat_repair")
    batch.gold_stage(spark, layout)
    return repair_late_rows(spark, bronze, devices, layout)


def enriched_schema_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Load the history and then landed events that name their sensor's build,
    a column that the stored tables gain; return the enriched table."""
    events, lines, devices = load_inputs(spark, folder)
    layout = batch.BatchLayout(new_workspace(spark, "enriched_schema_growth"))
    batch.append_load(spark, history_bronze(events), devices, layout, "history")
    build = F.get_json_object("value", "$.sensor_build")
    landed = L.good_events(lines, extra=["value"]).withColumn("sensor_build", build).drop("value")
    batch.append_load(spark, landed, devices, layout, "landed")
    return batch.read_enriched(spark, layout)


def bronze_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest history and landed files into one bronze table, merge its small
    files, and return the rows and files of each hour."""
    events, lines, _ = load_inputs(spark, folder)
    ws = new_workspace(spark, "bronze_compaction")
    layout = batch.BatchLayout(ws)
    append_bronze(history_bronze(events), layout)
    L.stage_landing_files(lines, f"{ws}/landing")
    ingest_available(spark, f"{ws}/landing", layout.bronze, layout.landing_errors, layout.bronze_checkpoint)
    return compact_bronze(spark, layout)
