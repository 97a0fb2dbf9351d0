"""Named streaming jobs. Each takes (spark, folder) with ``fw_events``,
``fw_landing`` and ``fw_devices`` as ``<name>.parquet`` in ``folder``. The
landed lines are first laid out as files in a landing folder, then read by
the streaming file source exactly as newly delivered files would be."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firewatch.plans.threat_jobs import FIRST_DELIVERY_END, load_inputs, history_bronze
from firewatch.plans.workspace import new_workspace
from firewatch.schemas import BRONZE_SCHEMA, EVENT_COLUMNS
from firewatch.sources import landing as L
from firewatch.streaming import live
from firewatch.streaming import pipeline as P
from firewatch.streaming.bronze import MAX_BYTES_PER_TRIGGER, read_landing_stream


def _pipeline_run(spark: SparkSession, folder: str, name: str) -> str:
    _, lines, devices = load_inputs(spark, folder)
    ws = new_workspace(spark, name)
    L.stage_landing_files(lines, f"{ws}/landing")
    P.run_streaming_pipeline(spark, f"{ws}/landing", devices, f"{ws}/tables")
    return f"{ws}/tables"


def streaming_bronze_inferred(spark: SparkSession, folder: str) -> DataFrame:
    return P.read_stream_table(spark, _pipeline_run(spark, folder, "streaming_bronze_inferred"), "bronze")


def streaming_silver_expect(spark: SparkSession, folder: str) -> DataFrame:
    return P.read_stream_table(spark, _pipeline_run(spark, folder, "streaming_silver_expect"), "silver")


def streaming_enrich_devices(spark: SparkSession, folder: str) -> DataFrame:
    return P.read_stream_table(spark, _pipeline_run(spark, folder, "streaming_enrich_devices"), "enriched")


def streaming_gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return P.read_gold(spark, _pipeline_run(spark, folder, "streaming_gold_refresh"))


def streaming_threat_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return P.read_gold(spark, _pipeline_run(spark, folder, "streaming_threat_analysis"))


def streaming_threat_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Run on the first delivery, stop, land the rest and resume from the
    checkpoints; return the refreshed gold table."""
    _, lines, devices = load_inputs(spark, folder)
    ws = new_workspace(spark, "streaming_threat_restart")
    first = F.col("landed_at") < F.lit(FIRST_DELIVERY_END)
    L.stage_landing_files(lines.filter(first), f"{ws}/landing")
    P.run_streaming_pipeline(spark, f"{ws}/landing", devices, f"{ws}/tables")
    L.stage_landing_files(lines.filter(~first), f"{ws}/landing")
    P.run_streaming_pipeline(spark, f"{ws}/landing", devices, f"{ws}/tables")
    return P.read_gold(spark, f"{ws}/tables")


def _event_stream(spark: SparkSession, folder: str, ws: str) -> DataFrame:
    """History and landed events laid out as Parquet files, read as one stream."""
    events, lines, _ = load_inputs(spark, folder)
    history_bronze(events).write.parquet(f"{ws}/events/history")
    L.good_events(lines).write.parquet(f"{ws}/events/landed")
    return (
        spark.readStream.schema(BRONZE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .parquet(f"{ws}/events")
    )


def _landed_events_stream(spark: SparkSession, folder: str, ws: str) -> DataFrame:
    _, lines, _ = load_inputs(spark, folder)
    L.stage_landing_files(lines, f"{ws}/landing")
    parsed = L.parse_event_lines(read_landing_stream(spark, f"{ws}/landing", max_bytes=MAX_BYTES_PER_TRIGGER))
    return parsed.filter("is_good").select(*EVENT_COLUMNS)


def streaming_hourly_watermarked(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly suspicious events per location. Files are delivered and drained
    one landing day after the other, as a live stream would bring them, so the
    watermark closes the same windows however tasks are laid out."""
    _, lines, _ = load_inputs(spark, folder)
    ws = new_workspace(spark, "streaming_hourly_watermarked")
    day = F.to_date("landed_at")
    for (landed,) in lines.select(day.alias("day")).distinct().orderBy("day").collect():
        L.stage_landing_files(lines.filter(day == F.lit(landed)), f"{ws}/landing")
        parsed = L.parse_event_lines(read_landing_stream(spark, f"{ws}/landing"))
        stream = parsed.filter("is_good").select(*EVENT_COLUMNS)
        live.run_append(live.hourly_threats_watermarked(stream), f"{ws}/out", f"{ws}/checkpoint")
    return spark.read.parquet(f"{ws}/out")


def streaming_dedup_events(spark: SparkSession, folder: str) -> DataFrame:
    ws = new_workspace(spark, "streaming_dedup_events")
    stream = _landed_events_stream(spark, folder, ws)
    live.run_append(live.dedup_events(stream), f"{ws}/out", f"{ws}/checkpoint")
    return spark.read.parquet(f"{ws}/out")


def streaming_block_rate_sliding(spark: SparkSession, folder: str) -> DataFrame:
    ws = new_workspace(spark, "streaming_block_rate_sliding")
    live.run_complete(live.block_rate_sliding(_event_stream(spark, folder, ws)), f"{ws}/out", f"{ws}/checkpoint")
    return spark.read.parquet(f"{ws}/out")


def streaming_source_sessions(spark: SparkSession, folder: str) -> DataFrame:
    ws = new_workspace(spark, "streaming_source_sessions")
    live.run_complete(live.source_sessions(_event_stream(spark, folder, ws)), f"{ws}/out", f"{ws}/checkpoint")
    return spark.read.parquet(f"{ws}/out")
