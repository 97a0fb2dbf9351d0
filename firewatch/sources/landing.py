"""Landing JSON: parse lines with the fixed event schema, divert bad lines,
stage a table of lines as files, and export events as JSON lines.

A landed line is *good* when it is one complete JSON object whose present
fields all convert to the event types: integers fit 32 bits, ``timestamp`` is
ISO-8601 text naming its zone (fractional seconds kept) and ``users`` is an
array of objects. Unknown keys are ignored; missing keys and JSON nulls give
NULL. Everything else is a bad record.
"""

from __future__ import annotations

import hashlib
import os
import sys
import uuid
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firewatch.functions.columns import is_json_object, partition_date_of, partition_hour_of, zoned_iso_timestamp
from firewatch.schemas import EVENT_COLUMNS, EVENT_SCHEMA
from firewatch.sources.tables import local_path

# Ship this module's functions to Python workers by value, so tasks run
# even where the package is not installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CORRUPT = "_corrupt_record"

# The event schema as parsed from text: the timestamp stays text so that its
# shape can be checked strictly before conversion.
_PARSE_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.StringType()) if f.name == "timestamp" else f
        for f in EVENT_SCHEMA.fields
    ]
    + [T.StructField(CORRUPT, T.StringType())]
)
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}


def parse_event_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Parse each JSON line; keep the line's other columns and add the 21 event
    fields plus ``is_good``. Runs entirely in the JVM (``from_json``)."""
    parsed = F.from_json(F.col(value), _PARSE_SCHEMA, _PARSE_OPTIONS)
    keep = [c for c in lines.columns]
    # Filters on an exploded value stay behind it; otherwise Spark would copy the parser into each condition.
    df = lines.select(*keep, F.explode(F.array(parsed)).alias("_e"))
    ts_text = F.col("_e.timestamp")
    ts = zoned_iso_timestamp(ts_text)
    good: Column = (
        F.col(f"_e.{CORRUPT}").isNull()
        & is_json_object(value)
        & (ts_text.isNull() | ts.isNotNull())
    )
    fields = [ts.alias("timestamp")] + [F.col(f"_e.{c}").alias(c) for c in EVENT_COLUMNS[1:]]
    return df.select(*keep, *fields, F.coalesce(good, F.lit(False)).alias("is_good"))


def with_time_partitions(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Add ``partition_date`` (``MMddyyyy``) and ``partition_hour`` (``HH``)."""
    return df.withColumns(
        {"partition_date": partition_date_of(F.col(ts)), "partition_hour": partition_hour_of(F.col(ts))}
    )


def good_events(lines: DataFrame, value: str = "value", extra: list[str] | None = None) -> DataFrame:
    """Bronze rows of the good lines: the 21 event fields and the two
    partition columns, plus any ``extra`` columns of the line kept in front."""
    parsed = parse_event_lines(lines, value).filter("is_good")
    return with_time_partitions(parsed.select(*(extra or []), *EVENT_COLUMNS))


def bad_lines(lines: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """The lines the ingest rejects, with the given columns of each line."""
    parsed = parse_event_lines(lines, value).filter(~F.col("is_good"))
    return parsed.select(*(keep or [value]))


def stage_landing_files(lines: DataFrame, folder: str) -> None:
    """Write a table of landed lines (``file_name``, ``line_no``, ``value``)
    as text files under ``folder``: one file per landed file holding its lines
    in order. Appends, so files already there stay untouched."""
    ordered = (
        lines.select("file_name", "line_no", "value")
        .repartition("file_name")
        .sortWithinPartitions("file_name", "line_no")
        .select("file_name", "value")
    )
    local = local_path(lines.sparkSession, folder)
    if local is None:
        ordered.write.mode("append").partitionBy("file_name").text(folder)
    else:
        written = ordered.mapInArrow(_local_file_writer(local, uuid.uuid4().hex), "files long")
        written.agg(F.sum("files")).collect()


def _local_file_writer(folder: str, run: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Writes the sorted lines of each landed file, and counts the files.

    On a local disk Hadoop starts processes for each new file and directory to
    set its mode, which takes far longer than writing landed files. A file
    appears once it is complete; a repeated task replaces it."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((name, value) for batch in batches for name, value in zip(*(c.to_pylist() for c in batch.columns)))
        files = 0
        os.makedirs(folder, exist_ok=True)
        for name, of_file in groupby(rows, itemgetter(0)):
            key = hashlib.sha256(repr(name).encode()).hexdigest()[:16]  # a long name is shortened
            target = f"{folder}/{key}-{run[:16]}-{quote(name or '', safe='')[-100:]}"
            hidden = f"{folder}/.{uuid.uuid4().hex}"
            with open(hidden, "wb") as file:
                file.writelines((value or "").encode() + b"\n" for _, value in of_file)
            os.replace(hidden, target)
            files += 1
        yield pa.RecordBatch.from_pydict({"files": pa.array([files], pa.int64())})

    return write


def export_events_json(events: DataFrame, folder: str) -> None:
    """Write events as JSON lines into new files under ``folder``. Never
    overwrites: running twice leaves two copies. Timestamps are written as
    ``yyyy-MM-ddTHH:mm:ssZ`` in UTC (whole seconds, as events carry)."""
    (
        events.select(*EVENT_COLUMNS)
        .write.mode("append")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss'Z'")
        .option("timeZone", "UTC")
        .option("ignoreNullFields", "true")
        .json(folder)
    )
