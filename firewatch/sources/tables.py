"""Stored Parquet tables: read with an explicit schema, append, overwrite,
register in the catalog, and per-stage bookmarks.

Tables are addressed by path. Reads always pass a schema so that partition
values such as ``01012024`` and ``07`` stay strings instead of being inferred
as integers.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firewatch.schemas import BOOKMARK_SCHEMA


def read_input(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<folder>/<table>.parquet``."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def read_table(spark: SparkSession, path: str, schema: T.StructType, merge: bool = False) -> DataFrame:
    """Read a stored table with an explicit schema, columns in schema order.
    ``merge`` reconciles files written with fewer columns (NULL-filled)."""
    reader = spark.read.schema(schema)
    if merge:
        reader = reader.option("mergeSchema", "true")
    return reader.parquet(path).select(*schema.fieldNames())


def local_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as the local file system knows it, or None when Spark finds it in another store."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    uri = hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(hadoop).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable table."""
    try:
        spark.read.format("parquet").load(path).schema
    except AnalysisException:
        return False
    return True


def added_columns(spark: SparkSession, path: str) -> list[T.StructField]:
    """Columns that a stored table gained after it was first written, oldest first."""
    notes = f"{path}_added_columns"
    if not table_exists(spark, notes):
        return []
    rows = spark.read.parquet(notes).groupBy("name").agg(F.min_by("type", "at").alias("type"), F.min("at").alias("at"))
    return [T.StructField(r["name"], T.DataType.fromDDL(r["type"])) for r in rows.orderBy("at", "name").collect()]


def with_added_columns(df: DataFrame, path: str, known: list[str]) -> DataFrame:
    """``df`` with its ``known`` columns first and then those that the table at ``path`` gains by it.

    New columns are noted beside the table, so that reading it needs no look
    into every file. A column keeps the type it came with first.
    """
    before = {f.name: f.dataType for f in added_columns(df.sparkSession, path)}
    more = [f for f in df.schema.fields if f.name not in known]
    if new := [(f.name, f.dataType.simpleString()) for f in more if f.name not in before]:
        rows = df.sparkSession.createDataFrame(new, "name string, type string").withColumn("at", F.current_timestamp())
        rows.coalesce(1).write.mode("append").parquet(f"{path}_added_columns")
    return df.select(*known, *[F.col(f.name).cast(before.get(f.name, f.dataType)) for f in more])


def _rebalanced(df: DataFrame, by: list[str]) -> DataFrame:
    """Rows clustered by the partition columns, so each partition folder gets
    few, evenly sized files. The explicit count (the session's shuffle
    partitions) keeps write parallelism when the data is small; adaptive
    execution still splits a skewed partition value across tasks."""
    if not by:
        return df
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.hint("rebalance", n, *by)


def append_table(df: DataFrame, path: str, by: tuple[str, ...] | list[str] = ()) -> None:
    """Append to a table, creating it on first use."""
    by = list(by)
    writer = _rebalanced(df, by).write.mode("append")
    if by:
        writer = writer.partitionBy(*by)
    writer.parquet(path)


def overwrite_table(df: DataFrame, path: str, by: tuple[str, ...] | list[str] = ()) -> None:
    """Replace a table (or one increment directory) with ``df``."""
    by = list(by)
    writer = _rebalanced(df, by).write.mode("overwrite")
    if by:
        writer = writer.partitionBy(*by)
    writer.parquet(path)


def register_table(
    spark: SparkSession, name: str, path: str, schema: T.StructType, by: list[str] | tuple[str, ...] = ()
) -> DataFrame:
    """Make a partitioned folder an external table of the catalog, with all its
    partitions, and return the ``DESCRIBE EXTENDED`` output.

    Registering the folder again adds partitions that are new. A name that
    stands for something else is left alone and raises an error."""
    if not spark.catalog.tableExists(name) or not _stored_at(spark, name, path):
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        part = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in by)})" if by else ""
        spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet{part} LOCATION '{path}'")
    if by:
        spark.catalog.recoverPartitions(name)
    return spark.sql(f"DESCRIBE EXTENDED {name}")


def _stored_at(spark: SparkSession, name: str, path: str) -> bool:
    """Whether a catalog table lies in the folder ``path``."""
    rows = spark.sql(f"DESCRIBE EXTENDED {name}").filter("col_name = 'Location'").collect()
    plain = lambda p: p.removeprefix("file:").replace("//", "/").rstrip("/")
    return bool(rows) and plain(rows[0]["data_type"]) == plain(path)


class Bookmark:
    """A stage's bookmark: the greatest event time it has processed.

    Each save appends one row, and loading takes the greatest saved value, so
    a half-finished save never corrupts an earlier one. A missing table or a
    NULL value means "no bookmark": the next run is a full load. Values are
    microseconds since 1970 in UTC, so no time zone of a machine alters them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def load(self) -> int | None:
        if not table_exists(self.spark, self.path):
            return None
        return read_table(self.spark, self.path, BOOKMARK_SCHEMA).agg(F.unix_micros(F.max("max_date"))).first()[0]

    def save(self, value: int | None) -> None:
        if value is None:
            return
        row = self.spark.range(1).select(
            F.timestamp_micros(F.lit(value)).alias("max_date"), F.current_timestamp().alias("saved_at")
        )
        row.coalesce(1).write.mode("append").parquet(self.path)


def max_event_time(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """One row, ``max_date``: the greatest non-NULL event time (NULL if none)."""
    return df.agg(F.max(ts).alias("max_date"))
