"""The streaming threat job: four chained append-only streaming tables, then
a refreshed hourly gold table.

1. ``bronze_raw``  - landed JSON files with a schema inferred before streaming
   and kept with the job; later files may add keys.
   Lines that are not complete JSON objects are dropped.
2. ``bronze``      - the raw table streamed on, with ``timestamp`` converted
   and ``partition_date`` / ``partition_hour`` added.
3. ``silver``      - one row per user, userless events kept; rows breaking the
   ``valid_partition_date`` or ``valid_source_port`` expectation are dropped
   and counted per expectation.
4. ``enriched``    - a stateless stream-to-table join to the current device
   records, adding vendor and version.
5. ``gold``        - described events per location and hour over the whole
   enriched table, late rows included, replaced on every refresh.

Each streaming table has its own checkpoint, so a stopped job resumes where
it left off and no file or row is processed twice.
"""

from __future__ import annotations

import json
import threading
from collections import Counter, defaultdict
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQueryListener

from firewatch.functions.columns import is_json_object, partition_date_of, partition_hour_of
from firewatch.operators.devices import enrich_with_devices, latest_devices
from firewatch.operators.flatten import flatten_users_outer
from firewatch.operators.gold import hourly_described_events
from firewatch.operators.quality import RULE_NAMES, expect_or_drop, failure_metrics
from firewatch.schemas import EVENT_COLUMNS, HOURLY_GOLD_SCHEMA, USER_FIELDS
from firewatch.sources.tables import overwrite_table, read_table, table_exists
from firewatch.streaming.bronze import MAX_BYTES_PER_TRIGGER, read_landing_stream
from firewatch.streaming.drain import drain, few_listing_tasks

CORRUPT = "_corrupt_record"
EXPECTATIONS = RULE_NAMES


@dataclass(frozen=True)
class StreamLayout:
    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    @property
    def schema_file(self) -> str:
        return f"{self.root}/_state/landing_schema"

    @property
    def expectation_log(self) -> str:
        return f"{self.root}/_state/expectation_drops"


# How JSON inference types the known event fields: whole numbers as bigint,
# everything else as text, users as an array of objects of text fields.
_INFERRED_INTS = {"source_port", "destination_port", "bytes", "packets"}


def _known_field(name: str) -> T.StructField:
    if name == "users":
        return T.StructField(name, T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in sorted(USER_FIELDS)])))
    return T.StructField(name, T.LongType() if name in _INFERRED_INTS else T.StringType())


def _with_user_fields(inferred: T.StructField) -> T.StructField:
    """The inferred users field with every known user field present."""
    element = inferred.dataType.elementType if isinstance(inferred.dataType, T.ArrayType) else None
    if not isinstance(element, T.StructType):
        return _known_field("users")
    fields = {f.name: f for f in element.fields}
    for f in USER_FIELDS:
        fields.setdefault(f, T.StructField(f, T.StringType()))
    return T.StructField("users", T.ArrayType(T.StructType([fields[k] for k in sorted(fields)])))


def _ordered_event_schema(inferred: T.StructType) -> T.StructType:
    """The 21 event fields first in their usual order (present even when the
    first files lack some), then any other keys seen, sorted."""
    by_name = {f.name: f for f in inferred.fields if f.name != CORRUPT}
    known = []
    for c in EVENT_COLUMNS:
        f = by_name.pop(c, None) or _known_field(c)
        known.append(_with_user_fields(f) if c == "users" else f)
    return T.StructType(known + sorted(by_name.values(), key=lambda f: f.name))


def landing_schema(spark: SparkSession, landing: str, layout: StreamLayout) -> T.StructType | None:
    """The raw table's schema, inferred from the landed files. Later runs keep
    the types of known keys, look only at files that are new since, and add
    keys that these bring. None while nothing has landed."""
    known, reader = None, spark.read.option("recursiveFileLookup", "true")
    if table_exists(spark, layout.schema_file):
        saved = spark.read.parquet(layout.schema_file).orderBy(F.desc("looked_at")).first()
        known = T.StructType.fromJson(json.loads(saved["schema"]))
        reader = reader.option("modifiedAfter", saved["looked_at"]).option("timeZone", "UTC")
    # A minute's overlap covers clocks that differ; looking at a file twice is harmless.
    now = spark.range(1).select(
        F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()) - F.expr("INTERVAL 1 MINUTE"),
                      "yyyy-MM-dd'T'HH:mm:ss")
    ).first()[0]
    try:
        with few_listing_tasks(spark):
            schema = _ordered_event_schema(reader.json(landing).schema)
    except AnalysisException:
        return known
    if known is not None:
        new = [f for f in schema.fields if f.name not in known.fieldNames()]
        schema = T.StructType([*known.fields, *new])
    row = spark.createDataFrame([(schema.json(), now)], "schema string, looked_at string")
    row.coalesce(1).write.mode("append").parquet(layout.schema_file)
    return schema


def _run(df: DataFrame, layout: StreamLayout, name: str):
    writer = df.writeStream.format("parquet").option("checkpointLocation", layout.checkpoint(name))
    return drain(df.sparkSession, writer, layout.table(name))


def _stream_table(spark: SparkSession, layout: StreamLayout, name: str, schema: T.StructType) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", MAX_BYTES_PER_TRIGGER)
        .parquet(layout.table(name))
    )


def parse_objects(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """The fields of every line that is a complete JSON object; other lines are dropped."""
    return lines.filter(is_json_object("value")).select(F.from_json("value", schema).alias("_o")).select("_o.*")


def bronze_raw_stream(spark: SparkSession, landing: str, schema: T.StructType) -> DataFrame:
    return parse_objects(read_landing_stream(spark, landing, max_bytes=MAX_BYTES_PER_TRIGGER), schema)


def with_event_time(raw: DataFrame) -> DataFrame:
    """Convert the inferred ``timestamp`` text (NULL where it does not parse)
    and add the date and hour partition columns."""
    ts = F.try_to_timestamp(F.col("timestamp").cast("string"))
    return raw.withColumn("timestamp", ts).withColumns(
        {"partition_date": partition_date_of("timestamp"), "partition_hour": partition_hour_of("timestamp")}
    )


def silver_expect(bronze: DataFrame) -> DataFrame:
    """Outer-flatten by user and drop rows breaking either expectation."""
    return expect_or_drop(flatten_users_outer(bronze))


class _DropCounter(StreamingQueryListener):
    """Sums the failure counts observed in each micro-batch, by query run.

    A listener hears every query of the session, so counts are kept apart by
    run id. A run's end is reported after all its batches."""

    def __init__(self, metric: str):
        self.metric = metric
        self.totals: dict[str, Counter] = defaultdict(Counter)
        self.ended: dict[str, threading.Event] = defaultdict(threading.Event)

    def onQueryStarted(self, event):
        pass

    def onQueryProgress(self, event):
        row = event.progress.observedMetrics.get(self.metric)
        if row is not None:
            self.totals[str(event.progress.runId)].update({k: int(v or 0) for k, v in row.asDict().items()})

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        self.ended[str(event.runId)].set()

    def of(self, query) -> Counter:
        """The totals of a query that has ended."""
        self.ended[str(query.runId)].wait()
        return self.totals[str(query.runId)]


def run_streaming_pipeline(
    spark: SparkSession, landing: str, devices: DataFrame, root: str
) -> dict[str, int]:
    """Run the four streaming tables in dependency order until the files
    present are drained, then refresh gold. Returns the rows dropped per
    expectation during this run (also appended to the job's state)."""
    layout = StreamLayout(root)
    schema = landing_schema(spark, landing, layout)
    if schema is None:
        return {name: 0 for name in EXPECTATIONS}
    _run(bronze_raw_stream(spark, landing, schema), layout, "bronze_raw")

    _run(with_event_time(_stream_table(spark, layout, "bronze_raw", schema)), layout, "bronze")

    bronze_schema = with_event_time(spark.createDataFrame([], schema)).schema
    flat = flatten_users_outer(_stream_table(spark, layout, "bronze", bronze_schema))
    observed = flat.observe("expectation_drops", *failure_metrics())
    counter = _DropCounter("expectation_drops")
    spark.streams.addListener(counter)
    try:
        totals = counter.of(_run(expect_or_drop(observed), layout, "silver"))
    finally:
        spark.streams.removeListener(counter)
    drops = {name: totals[name] for name in EXPECTATIONS}
    spark.createDataFrame(
        [(k, v) for k, v in drops.items()], "rule string, dropped_rows long"
    ).withColumn("logged_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(
        layout.expectation_log
    )

    silver_schema = expect_or_drop(flatten_users_outer(spark.createDataFrame([], bronze_schema))).schema
    current = latest_devices(devices)
    enriched = enrich_with_devices(
        _stream_table(spark, layout, "silver", silver_schema),
        current,
        ["firewall_vendor", "firewall_vendor_version"],
    )
    _run(enriched, layout, "enriched")

    refresh_gold(spark, layout)
    return drops


def read_stream_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the job's tables (through its sink log: committed files only),
    with columns that only later files have."""
    return spark.read.option("mergeSchema", "true").parquet(StreamLayout(root).table(name))


def refresh_gold(spark: SparkSession, layout: StreamLayout) -> None:
    """Recompute hourly gold from the whole enriched table and replace it."""
    enriched = read_stream_table(spark, layout.root, "enriched")
    overwrite_table(hourly_described_events(enriched), layout.table("gold"))


def read_gold(spark: SparkSession, root: str) -> DataFrame:
    path = StreamLayout(root).table("gold")
    if not table_exists(spark, path):
        return spark.createDataFrame([], HOURLY_GOLD_SCHEMA)
    return read_table(spark, path, HOURLY_GOLD_SCHEMA)
