"""Exact ranks within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a group that one task ranks; a larger group is dealt into chunks.
CHUNK_ROWS = 1000


def chunk_of(order: Column, size: str) -> Column:
    """The chunk of a row whose group has as many rows as the column ``size`` tells."""
    return F.pmod(F.xxhash64(order), F.ceil(F.col(size) / CHUNK_ROWS))


def ranked(rows: DataFrame, keys: list[str], size: str, order: Column) -> DataFrame:
    """Adds ``rank``, from 0, among the rows with equal ``keys``.

    The column named ``size`` holds the number of rows of the group. ``order``
    is a hash of the row, which deals a large group into chunks: a row's rank
    is its place in its chunk after all rows of the chunks before. Keys must
    not be null.
    """
    rows = rows.withColumn("_order", order).withColumn("_chunk", chunk_of(F.col("_order"), size))
    counts = rows.where(F.col(size) > CHUNK_ROWS).groupBy(*keys, "_chunk").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*keys, "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(*keys, "_chunk").orderBy("_order")) - 1
    placed = rows.withColumn("_place", place).join(starts, [*keys, "_chunk"], "left")
    rank = (F.col("_place") + F.coalesce("_start", F.lit(0))).cast("long")
    return placed.withColumn("rank", rank).drop("_order", "_chunk", "_place", "_start")
