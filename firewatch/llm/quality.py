"""Quality classifier: kernel ridge regression on document statistics.

Each text is reduced to a few statistics of its characters, words and lines.
Random Fourier features make a linear model on them behave like one with a
Gaussian kernel. The normal equations are summed per partition, so fitting
moves small matrices only, and isotonic regression on rows kept out of the fit
turns raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firewatch.llm.bytespans import IS_SPACE, SpanHasher, mix, rows_of_bytes, runs, text_slices
from firewatch.llm.scoring import in_fold
from firewatch.plans.workspace import new_workspace

#: Bytes of text that are measured at once, which takes some 30 times the memory.
SLICE_BYTES = 1 << 18
#: Byte classes whose share of a text is a statistic.
CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".,;:",
    "shout": b"!?",
    "bar": b"|",
    "symbol": b"#$%&*+<=>@[\\]^_`{}~/",
    "line": b"\n",
}
#: Shares of these classes and of non-ASCII bytes, and nine numbers on words and lines.
N_STATISTICS = len(CLASSES) + 10
_CLASS_OF = np.zeros(256, np.int64)
for _i, _bytes in enumerate(CLASSES.values()):
    _CLASS_OF[list(_bytes)] = _i + 1
_CLASS_OF[128:] = len(CLASSES) + 1


def _share_distinct(row: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """Per row, distinct values over all values; 1 where there are none."""
    keys = np.unique(mix(hashes + mix(row.astype(np.uint64))), return_index=True)[1]
    return (np.bincount(row[keys], minlength=n) + 1e-9) / (np.bincount(row, minlength=n) + 1e-9)


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of N_STATISTICS numbers for each text; all defined for empty texts."""
    out = np.zeros((len(texts), N_STATISTICS))
    for first, data, offsets in text_slices(texts, SLICE_BYTES):
        n, size = len(offsets) - 1, np.maximum(np.diff(offsets), 1)
        classes = len(CLASSES) + 2
        counts = np.bincount(rows_of_bytes(offsets) * classes + _CLASS_OF[data], minlength=n * classes)
        own = out[first : first + n]
        own[:, : classes - 1] = counts.reshape(n, classes)[:, 1:] / size[:, None]
        hasher = SpanHasher(data)
        start, end, row = runs(~IS_SPACE[data], offsets)
        words = np.bincount(row, minlength=n)
        hashes = hasher(start, end)
        again = np.zeros(len(row), bool)
        again[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
        odd_end = np.isin(_CLASS_OF[data[end - 1]], [4, 5, 6]) if len(end) else again
        line_start, line_end, line_row = runs(data != 10, offsets)
        own[:, classes - 1 :] = np.stack(
            [
                np.log1p(words),
                np.log1p(np.bincount(row, end - start, minlength=n) / np.maximum(words, 1)),
                _share_distinct(row, hashes, n),
                np.bincount(row, again, minlength=n) / np.maximum(words, 1),
                np.bincount(row, odd_end, minlength=n) / np.maximum(words, 1),
                np.log1p(np.bincount(line_row, minlength=n)),
                _share_distinct(line_row, hasher(line_start, line_end), n),
                words == 0,
                np.bincount(row, end - start > 30, minlength=n) / np.maximum(words, 1),
            ],
            axis=1,
        )
    return out


@dataclass
class Kernel:
    """Standardises statistics and maps them to random Fourier features."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Cosine features and a constant, one row per text."""
        z = np.clip((stats - self.mean) / self.scale, -8, 8)
        waves = np.cos(z @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(z), 1))])


@dataclass
class QualityModel:
    kernel: Kernel | None
    weights: np.ndarray
    raw_knots: np.ndarray
    probabilities: np.ndarray

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.kernel.features(stats) @ self.weights

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that a text is good, 0 to 1."""
        if self.kernel is None:
            return np.full(len(texts), self.probabilities[0])
        return np.interp(self.raw(statistics(texts)), self.raw_knots, self.probabilities)


def isotonic(values: np.ndarray, positives: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best non-decreasing fit of positives / totals over ascending ``values``.

    Neighbouring blocks merge while they are out of order. Returns the first
    and last value of each block with its share.
    """
    blocks: list[list[float]] = []
    for x, p, n in zip(values, positives, totals):
        blocks.append([x, x, p, n])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][3] >= blocks[-1][2] * blocks[-2][3]:
            _, high, p, n = blocks.pop()
            blocks[-1][1], blocks[-1][2], blocks[-1][3] = high, blocks[-1][2] + p, blocks[-1][3] + n
    knots = np.array([[b[0], b[1]] for b in blocks]).ravel()
    return knots, np.repeat([b[2] / b[3] for b in blocks], 2)


def labelled_statistics(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, stats, label) of the documents with a label; null labels don't count."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = pa.array(list(statistics(batch.column(1))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), stats], ["doc_id", "stats"])

    measured = docs.select("doc_id", "text").mapInArrow(measure, "doc_id long, stats array<double>")
    return measured.join(labels, "doc_id")


def _summed_equations(rows: DataFrame, kernel: Kernel) -> np.ndarray:
    """Sums Z'Z and Z'y over all rows: each partition adds up its own matrix."""
    n = len(kernel.phases) + 1

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n, n + 1))
        for batch in batches:
            z = kernel.features(np.stack(batch.column("stats").to_numpy(zero_copy_only=False)))
            y = batch.column("label").to_numpy(zero_copy_only=False)
            total += z.T @ np.column_stack([z, y])
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(n), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], ["line", "sums"]
        )

    def add(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"line": group["line"][:1], "sums": [np.sum(np.stack(group["sums"]), axis=0)]})

    partial = rows.select("stats", "label").mapInArrow(per_partition, "line int, sums array<double>")
    lines = partial.groupBy("line").applyInPandas(add, "line int, sums array<double>").collect()
    return np.array([line.sums for line in sorted(lines, key=lambda line: line.line)])


def fit_quality(
    docs: DataFrame, labels: DataFrame, n_features: int = 256, width: float = 1.5, ridge: float = 1.0, seed: int = 11
) -> QualityModel:
    """Fits on every labelled document.

    ``labels`` has (doc_id, label) with label 1 for good text. ``width`` scales
    the kernel's width, which is otherwise the square root of the number of
    statistics. A third of the labelled rows calibrates scores and takes no
    part in the ridge fit. Without both kinds of rows every text gets the
    smoothed share of good labels, which is 1 if there are no labels.
    """
    spark = docs.sparkSession
    path = f"{new_workspace(spark, 'quality')}/labelled"
    labels = labels.select("doc_id", F.col("label").cast("double").alias("label")).where("label is not null")
    labelled_statistics(docs, labels).withColumn("calibrates", in_fold(F.col("doc_id"), 3, 0)).write.parquet(path)
    rows = spark.read.parquet(path)
    columns = [F.col("stats")[i] for i in range(N_STATISTICS)]
    sums = rows.where("not calibrates").agg(
        *[F.avg(c) for c in columns], *[F.stddev_pop(c) for c in columns], F.count("*"), F.sum("label")
    ).first()
    n_fit, n_good = sums[-2], sums[-1] or 0
    held = rows.where("calibrates").agg(F.count("*"), F.sum("label")).first()
    if not n_fit or not held[0]:
        share = (n_good + (held[1] or 0) + 1) / (n_fit + held[0] + 1)
        return QualityModel(None, np.zeros(0), np.zeros(1), np.array([share]))

    rng = np.random.default_rng(seed)
    deviation = np.array(sums[N_STATISTICS:-2], float)
    kernel = Kernel(
        np.array(sums[:N_STATISTICS], float),
        np.where(deviation > 1e-9, deviation, 1.0),
        rng.normal(size=(N_STATISTICS, n_features)) / (width * np.sqrt(N_STATISTICS)),
        rng.uniform(0, 2 * np.pi, n_features),
    )
    equations = _summed_equations(rows.where("not calibrates"), kernel)
    penalty = ridge * np.diag([1.0] * n_features + [1e-6])
    model = QualityModel(kernel, np.linalg.solve(equations[:, :-1] + penalty, equations[:, -1]), np.zeros(1), np.zeros(1))

    def raw_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = model.raw(np.stack(batch.column("stats").to_numpy(zero_copy_only=False)))
            # A grid of 1/1000 keeps the number of distinct scores bounded.
            grid = pa.array(np.clip(np.round(raw * 1000), -3000, 4000).astype(np.int32))
            yield pa.RecordBatch.from_arrays([grid, batch.column("label")], ["grid", "label"])

    held_rows = rows.where("calibrates").select("stats", "label").mapInArrow(raw_scores, "grid int, label double")
    points = held_rows.groupBy("grid").agg(F.sum("label"), F.count("*")).orderBy("grid").collect()
    grid, positives, totals = np.array(points, float).T
    model.raw_knots, model.probabilities = isotonic(grid / 1000, positives, totals)
    return model
