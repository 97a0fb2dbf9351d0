"""Which landed lines count as complete events. All lines are made up, some deliberately broken."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from firewatch.functions.columns import duration_seconds
from firewatch.operators.models import predict_threat_level, train_threat_level_model
from firewatch.operators.reports import landing_extra_keys
from firewatch.plans.stream_jobs import streaming_dedup_events
from firewatch.schemas import BRONZE_SCHEMA
from firewatch.sources.landing import good_events, parse_event_lines, stage_landing_files
from firewatch.streaming.pipeline import StreamLayout, landing_schema, parse_objects, read_stream_table, run_streaming_pipeline

GOOD = ['{"source_port": 5}', ' {"source_port": 6, "x": {"y": [1]}} ', "{}", '\t\r{"source_port": 7}\t']
BAD = ['{"source_port": 5} {"source_port": 6}', '{"source_port": 5}}', "{'source_port': 5}", '[{"source_port": 5}]',
       '{"source_port": 5}, {"source_port": 6}', '{"source_port": 5', "", "7", '{"source_port": 5} x', '{"x": NaN}',
       '{"x": [-Infinity]}']


@pytest.fixture
def lines(spark):
    rows = [(f"f{i}", 1, v) for i, v in enumerate(GOOD + BAD)]
    return spark.createDataFrame(rows, "file_name string, line_no int, value string").withColumn("landed_at", F.current_timestamp())


def test_only_complete_objects_are_good(lines, tmp_path, spark):
    assert sorted(r.value for r in parse_event_lines(lines).filter("is_good").collect()) == sorted(GOOD)
    assert parse_objects(lines, BRONZE_SCHEMA).count() == len(GOOD)
    assert [(r.key_name, r.lines) for r in landing_extra_keys(lines).collect()] == [("x", 1)]


def test_streaming_job_counts_drops_and_keeps_new_keys(spark, tmp_path):
    landing, root = tmp_path / "landing", str(tmp_path / "tables")
    landing.mkdir()
    devices = spark.createDataFrame([], "firewall_name string, firewall_vendor string, firewall_vendor_version string, "
                                        "last_updated_date date, do_not_use_after_date date")
    stamp = '"timestamp": "2024-06-01T07:00:00Z", "firewall_name": "FW1"'
    other = spark.readStream.format("rate").load().writeStream.format("noop").start()  # another query of the session
    try:
        (landing / "a").write_text(f'{{{stamp}, "source_port": 0}}\n{{{stamp}, "source_port": 9}}\n')
        assert run_streaming_pipeline(spark, str(landing), devices, root)["valid_source_port"] == 1
        (landing / "b").write_text(f'{{{stamp}, "source_port": 8, "extra": "new"}}\n')
        assert run_streaming_pipeline(spark, str(landing), devices, root)["valid_source_port"] == 0
    finally:
        other.stop()
    assert "extra" in landing_schema(spark, str(landing), StreamLayout(root)).fieldNames()
    got = read_stream_table(spark, root, "bronze").select("source_port", "extra").collect()
    assert sorted((r.source_port, r.extra) for r in got) == [(0, None), (8, "new"), (9, None)]


def test_durations_end_with_their_unit(spark):
    rows = spark.createDataFrame([("42s",), ("42s\n",), ("42 s",)], "d string")
    assert [r[0] for r in rows.select(duration_seconds("d")).collect()] == [42.0, None, None]


def test_classifier_takes_any_number_of_values(spark):
    columns = "action application protocol direction policy_name".split()
    history = spark.range(3000).select(*[F.lit("x").alias(c) for c in columns], (F.col("id") % 300).alias("destination_port"),
                                       F.when(F.col("id") % 300 < 150, "Low").otherwise("High").alias("threat_level"))
    model = train_threat_level_model(history)
    got = predict_threat_level(model, history, ["threat_level"])
    assert got.filter("threat_level = predicted_level").count() == 3000


def test_dedup_takes_many_small_files_together(spark, tmp_path):
    lines = spark.range(101).selectExpr("concat('f', id) as file_name", "1 as line_no", "current_timestamp() as landed_at",
                                        "'{\"source_port\": 5}' as value")
    for table in ("fw_landing", "fw_events", "fw_devices"):
        lines.coalesce(1).write.parquet(f"{tmp_path}/{table}.parquet")
    kept = streaming_dedup_events(spark, str(tmp_path))
    assert kept.count() == 1
    commits = Path(kept.inputFiles()[0].removeprefix("file://")).parents[1] / "checkpoint" / "commits"
    assert [f.name for f in commits.iterdir() if f.name.isdigit()] == ["0"]


def test_each_line_is_parsed_once_for_its_fields_and_once_for_its_shape(spark):
    lines = spark.createDataFrame([('{"source_port": 1}',), ("none",), (None,)], "value string")
    plan = good_events(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 2
    assert [r.source_port for r in good_events(lines).collect()] == [1]
