"""Where jobs keep their tables, checkpoints and bookmarks.

Jobs write under the cluster's shared checkpoint folder, read from the
session setting ``spark.checkpoint.dir``. Each run takes a fresh, uniquely
named sub-folder, so runs never share or clobber state. Only a local-mode
session with no such setting gets a temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for job state, from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="firewatch-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def use_utc(spark: SparkSession) -> None:
    """Event dates and hours are defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def numbered(rows: DataFrame) -> DataFrame:
    """Adds ``_row``, a number of its own for each row, which holds once the table is stored."""
    return rows.withColumn("_row", F.monotonically_increasing_id())


class Rounds:
    """Tables that an iterative job writes and reads back, which cuts lineage."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark, self._folder, self._n = spark, new_workspace(spark, name), 0
        self._last: list[str] = []
        self._paths: dict[DataFrame, str] = {}

    def keep(self, df: DataFrame) -> DataFrame:
        """Writes a table that stays for the whole job."""
        self._n += 1
        path = f"{self._folder}/{self._n}"
        df.write.parquet(path)
        out = self._spark.read.schema(df.schema).parquet(path)
        self._paths[out] = path
        return out

    def together(self, tables: list[DataFrame]) -> DataFrame:
        """The rows of several kept tables with the same columns, read as one table."""
        return self._spark.read.schema(tables[0].schema).parquet(*[self._paths[t] for t in tables])

    def next(self, df: DataFrame) -> DataFrame:
        """Writes a round's result and removes the round before the last one."""
        out = self.keep(df)
        self._last.append(f"{self._folder}/{self._n}")
        if len(self._last) > 2:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(self._last.pop(0))
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
        return out
