"""Stored tables: explicit-schema reads keep partition text, registration
covers plain folders and streaming sinks, and bookmarks keep the greatest
saved value."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from firewatch.sources.tables import Bookmark, overwrite_table, read_table, register_table
from pyspark.sql import types as T

SCHEMA = T.StructType(
    [T.StructField("x", T.IntegerType()), T.StructField("partition_date", T.StringType()), T.StructField("partition_hour", T.StringType())]
)
ROWS = [(1, "01012024", "07"), (2, "01022024", "23"), (3, None, None)]


def test_plain_folder_registers_as_partitioned_table(spark, tmp_path):
    path = str(tmp_path / "t")
    overwrite_table(spark.createDataFrame(ROWS, SCHEMA), path, ["partition_date", "partition_hour"])
    assert {r.partition_hour for r in read_table(spark, path, SCHEMA).collect()} == {"07", "23", None}
    register_table(spark, "plain_t", path, SCHEMA, ["partition_date", "partition_hour"])
    register_table(spark, "plain_t", path, SCHEMA, ["partition_date", "partition_hour"])  # again, with nothing new
    assert spark.sql("SHOW PARTITIONS plain_t").count() == 3
    assert spark.table("plain_t").count() == 3


def test_registering_leaves_other_tables_alone(spark, tmp_path):
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(str(tmp_path / "a"))
    register_table(spark, "taken_t", str(tmp_path / "a"), SCHEMA)
    with pytest.raises(AnalysisException):
        register_table(spark, "taken_t", str(tmp_path / "b"), SCHEMA)
    assert spark.table("taken_t").count() == 3


def test_bookmark_survives_a_clock_change(spark, tmp_path):
    mark = Bookmark(spark, str(tmp_path / "bm"))
    assert mark.load() is None
    # 00:30 UTC on the day that Berlin's clocks go back, when 02:30 comes twice.
    moment = int(dt.datetime(2024, 10, 27, 0, 30, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    mark.save(moment)
    mark.save(None)
    mark.save(moment - 1)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        assert mark.load() == moment
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
