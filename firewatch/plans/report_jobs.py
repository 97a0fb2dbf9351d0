"""Named report jobs over the threat tables: device picks, operational
reports, approximate aggregates and contact-graph analytics. Each takes
(spark, folder) with ``fw_events``, ``fw_landing`` and ``fw_devices`` as
``<name>.parquet`` in ``folder``. Bronze rows are the history plus every good
landed line, parsed as the ingest parses them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firewatch.operators import devices as D
from firewatch.operators import graph as G
from firewatch.operators import forecast, patterns, period_users, proximity
from firewatch.operators import reports as R
from firewatch.operators import sketches as S
from firewatch.operators.flatten import flatten_users, flatten_users_outer
from firewatch.operators.quality import failure_counts, split_valid, with_parsed_date
from firewatch.plans.threat_jobs import bronze_rows, flattened_rows, history_bronze, load_inputs
from firewatch.plans.workspace import checkpoint_root, new_workspace
from firewatch.sources import landing as L
from firewatch.streaming.pipeline import StreamLayout, landing_schema, parse_objects, with_event_time

# The stored event history ends before this instant.
HISTORY_END = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)


def _silver(spark: SparkSession, folder: str) -> DataFrame:
    valid, _ = split_valid(flattened_rows(spark, folder))
    return valid


def latest_device_versions(spark: SparkSession, folder: str) -> DataFrame:
    _, _, devices = load_inputs(spark, folder)
    return D.latest_devices(devices, ties="keep")


def latest_device_one_per_key(spark: SparkSession, folder: str) -> DataFrame:
    _, _, devices = load_inputs(spark, folder)
    return D.latest_devices(devices, ties="one")


def device_version_as_of_event(spark: SparkSession, folder: str) -> DataFrame:
    _, _, devices = load_inputs(spark, folder)
    return D.device_as_of_event(bronze_rows(spark, folder).drop("partition_date", "partition_hour"), devices)


def unmatched_firewalls(spark: SparkSession, folder: str) -> DataFrame:
    _, _, devices = load_inputs(spark, folder)
    return D.unmatched_firewalls(bronze_rows(spark, folder), devices)


def expired_device_events(spark: SparkSession, folder: str) -> DataFrame:
    _, _, devices = load_inputs(spark, folder)
    return D.expired_device_events(bronze_rows(spark, folder), devices)


def quarantine_rate_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    valid, bad = split_valid(flattened_rows(spark, folder))
    return R.quarantine_rate_by_hour(valid, bad)


def late_landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    _, lines, _ = load_inputs(spark, folder)
    return R.late_landing_lines(L.good_events(lines, extra=["landed_at"]))


def bookmark_lost_events(spark: SparkSession, folder: str) -> DataFrame:
    events, lines, _ = load_inputs(spark, folder)
    return R.bookmark_lost_events(events, L.good_events(lines))


def duplicate_events(spark: SparkSession, folder: str) -> DataFrame:
    return R.duplicate_events(bronze_rows(spark, folder))


def fan_out_sources(spark: SparkSession, folder: str) -> DataFrame:
    return R.fan_out_sources(bronze_rows(spark, folder))


def rule_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    return R.rule_hit_counts(bronze_rows(spark, folder))


def firewall_hourly_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    return R.firewall_hourly_anomaly(bronze_rows(spark, folder))


def duration_by_application(spark: SparkSession, folder: str) -> DataFrame:
    return R.duration_by_application(bronze_rows(spark, folder))


def threats_by_level_daily(spark: SparkSession, folder: str) -> DataFrame:
    return R.threats_by_level_daily(bronze_rows(spark, folder))


def blocked_traffic_by_application(spark: SparkSession, folder: str) -> DataFrame:
    return R.blocked_traffic_by_application(bronze_rows(spark, folder))


def top_threat_sources(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_threat_sources(bronze_rows(spark, folder))


def location_threat_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily suspicious events per location with a trailing seven-day total."""
    return R.location_threat_trend(bronze_rows(spark, folder))


def allowed_after_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Connections allowed soon after repeated blocks: possible break-ins."""
    return proximity.allowed_after_blocks(bronze_rows(spark, folder))


def users_at_two_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Users active at two sites within ten minutes: possibly shared accounts."""
    return proximity.users_at_two_sites(_silver(spark, folder))


def threat_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute combinations that recur in threats, with their lift."""
    return patterns.threat_patterns(bronze_rows(spark, folder))


def user_threats_weekly(spark: SparkSession, folder: str) -> DataFrame:
    return R.user_threats_weekly(_silver(spark, folder))


def department_threat_share_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return R.department_threat_share_monthly(_silver(spark, folder))


def landing_extra_keys(spark: SparkSession, folder: str) -> DataFrame:
    _, lines, _ = load_inputs(spark, folder)
    return R.landing_extra_keys(lines)


def expectation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Failures per expectation over the outer-flattened rows the streaming
    silver stage sees: landed files read with the schema the streaming job
    infers, malformed lines dropped."""
    _, lines, _ = load_inputs(spark, folder)
    ws = new_workspace(spark, "expectation_counts")
    L.stage_landing_files(lines, f"{ws}/landing")
    layout = StreamLayout(f"{ws}/stream")
    schema = landing_schema(spark, f"{ws}/landing", layout)
    raw = parse_objects(lines, schema)
    return failure_counts(flatten_users_outer(with_event_time(raw)))


def approx_distinct_sources_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return S.approx_distinct_sources_hourly(bronze_rows(spark, folder))


def approx_bytes_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return S.approx_bytes_quantiles(bronze_rows(spark, folder))


def approx_heavy_sources(spark: SparkSession, folder: str) -> DataFrame:
    return S.heavy_sources(bronze_rows(spark, folder))


def approx_distinct_users_daily(spark: SparkSession, folder: str) -> DataFrame:
    return S.approx_distinct_users_daily(_silver(spark, folder))


def host_contact_components(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_root(spark)
    return G.connected_components(bronze_rows(spark, folder))


def host_rank(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_root(spark)
    return G.host_rank(bronze_rows(spark, folder))


def threat_level_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the history, predict the level of every good landed line."""
    from firewatch.operators.models import predict_threat_level, train_threat_level_model

    events, lines, _ = load_inputs(spark, folder)
    model = train_threat_level_model(events)
    return predict_threat_level(model, L.good_events(lines, extra=["file_name", "line_no"]), ["file_name", "line_no"])


def traffic_anomaly_detector(spark: SparkSession, folder: str) -> DataFrame:
    """Score every good landed line against its source's traffic history."""
    from firewatch.operators.models import score_traffic

    events, lines, _ = load_inputs(spark, folder)
    new = L.good_events(lines, extra=["file_name", "line_no"])
    keep = ["file_name", "line_no", "source_ip", "timestamp", "bytes", "packets"]
    return score_traffic(events, new, keep)


def distinct_users_any_period(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users per location and hour, day, week and month, counted from
    stored hourly sets to which the history and then the landed rows are added."""
    events, lines, _ = load_inputs(spark, folder)
    store = new_workspace(spark, "distinct_users_any_period")
    for load in (history_bronze(events), L.good_events(lines)):
        valid, _ = split_valid(with_parsed_date(flatten_users(load)))
        period_users.add_users(valid, store)
    return period_users.users_by_period(spark, store)


def hourly_threat_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Suspicious events to expect at each site in every hour of the week after
    the history ends, and how the week before would have been forecast."""
    events, _, _ = load_inputs(spark, folder)
    return forecast.forecast_with_review(forecast.site_threats(events), HISTORY_END)
