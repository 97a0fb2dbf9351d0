"""Running a stream over what is there now."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
#: Small files are read together, up to the session's partition size, instead of by all cores. Up to
#: a hundred are looked up without a Spark job, which would take longer than the lookups.
FEW_TASKS = {
    "spark.sql.files.minPartitionNum": "1",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100",
}


@contextmanager
def few_listing_tasks(spark: SparkSession, settings: dict[str, str] | None = None) -> Iterator[None]:
    """Within it, Spark looks up files in no more tasks than run at once, and ``settings`` hold.

    By default each file gets a task, which takes longer than reading a small file."""
    listing = min(int(spark.conf.get(LISTING_TASKS)), spark.sparkContext.defaultParallelism)
    settings = {LISTING_TASKS: str(listing)} | (settings or {})
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def drain(spark: SparkSession, writer: DataStreamWriter, path: str | None = None, settings: dict[str, str] | None = None) -> StreamingQuery:
    """Take all that the stream's sources hold now, in micro-batches, then stop.
    ``settings`` hold in the session while the stream runs."""
    with few_listing_tasks(spark, settings):
        query = writer.trigger(availableNow=True).start(path)
        query.awaitTermination()
    return query
