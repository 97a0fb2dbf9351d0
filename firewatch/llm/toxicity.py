"""Toxicity classifier learned from confirmed toxic texts and unlabelled text.

Nobody has to confirm that a text is harmless: the risk of a linear scorer is
estimated from toxic examples and from unlabelled text, of which a known share
(the class prior) is toxic too. Where the corrected risk on the harmless part
would turn negative, which signals overfitting, its gradient is reversed.

Features are words and word beginnings, so inflected forms of a rare insult
count together. Only those that occur more often in toxic text are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firewatch.llm.bytespans import IS_LETTER, SpanHasher, runs, text_slices
from firewatch.plans.workspace import new_workspace

#: Bytes of the word beginnings that serve as features beside the whole word.
BEGINNINGS = (4, 6, 8)
#: Bytes of text whose words are hashed and sorted at once, which takes some 100 times the memory.
SLICE_BYTES = 1 << 18
#: Texts that are lower-cased at once.
ROWS = 1_000


def word_features(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yields (first row, rows, row, feature) by slice, for lower-cased words."""
    for begin in range(0, len(texts), ROWS):
        lowered = pc.utf8_lower(texts.slice(begin, ROWS).cast(pa.large_string()))
        for first, data, offsets in text_slices(lowered, SLICE_BYTES):
            start, end, row = runs(IS_LETTER[data], offsets)
            hasher = SpanHasher(data)
            hashes = [hasher(start, end)] + [hasher(start, np.minimum(start + n, end)) for n in BEGINNINGS]
            yield begin + first, len(offsets) - 1, np.tile(row, len(hashes)), np.concatenate(hashes).view(np.int64)


@dataclass
class ToxicityModel:
    """``vocabulary`` holds sorted feature hashes, ``weights`` one number each."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float

    def present(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(row, position in the vocabulary), once for each feature a text has."""
        found = [np.zeros(0, np.int64)]
        if len(self.vocabulary):
            for first, _, row, feature in word_features(texts):
                at = np.minimum(np.searchsorted(self.vocabulary, feature), len(self.vocabulary) - 1)
                hit = self.vocabulary[at] == feature
                found.append(np.unique((row[hit] + first) * len(self.vocabulary) + at[hit]))
        return np.divmod(np.concatenate(found), max(len(self.vocabulary), 1))

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that a text is toxic, 0 to 1. Texts without words get the bias alone."""
        row, at = self.present(texts)
        return 1 / (1 + np.exp(-(self.bias + np.bincount(row, self.weights[at], minlength=len(texts)))))


def _choose_vocabulary(examples: DataFrame, size: int, least: float) -> np.ndarray:
    """The features that set toxic examples apart most, as sorted hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
            for first, rows, row, feature in word_features(batch.column("text")):
                values, at = np.unique(feature, return_inverse=True)
                once = np.unique(at * rows + row)  # a text counts once for a feature
                is_toxic = toxic[first + once % rows]
                counts = [np.bincount(once // rows, w, minlength=len(values)) for w in (is_toxic, ~is_toxic)]
                yield pa.RecordBatch.from_arrays([pa.array(values), *map(pa.array, counts)], ["feature", "p", "u"])

    totals = examples.agg(F.sum(F.col("toxic").cast("int")), F.sum((~F.col("toxic")).cast("int"))).first()
    counts = examples.select("text", "toxic").mapInArrow(count, "feature long, p double, u double")
    # Bound on the chance (as -ln) that a harmless feature occurs in p toxic texts where its rate makes ``due``.
    due = (F.col("u") + 1) * float(totals[0] / (totals[1] + 1))
    surprise = F.col("p") * F.log(F.col("p") / due) - F.col("p") + due
    best = (
        counts.groupBy("feature").agg(F.sum("p").alias("p"), F.sum("u").alias("u"))
        .where((F.col("p") > 2 * due) & (surprise > least))
        .orderBy(surprise.desc(), "feature").limit(size).collect()
    )
    return np.sort(np.array([r.feature for r in best], np.int64))


def train(toxic: list[np.ndarray], unlabelled: list[np.ndarray], size: int, prior: float, steps: int = 400,
          rate: float = 0.05, decay: float = 3e-4) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative positive-unlabelled risk.

    Each example is an array of feature positions; ``prior`` is the toxic share
    of unlabelled text. The loss is logistic and each step takes all examples.
    """
    row = np.repeat(np.arange(len(toxic) + len(unlabelled)), [len(x) for x in (*toxic, *unlabelled)])
    at = np.concatenate([*toxic, *unlabelled, np.zeros(0, np.int64)]).astype(np.int64)
    n, n_toxic = len(toxic) + len(unlabelled), len(toxic)
    is_toxic = np.arange(n) < n_toxic
    parameters = np.zeros(size + 1)
    parameters[-1] = np.log(prior / (1 - prior))
    momentum, variance = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        margin = parameters[-1] + np.bincount(row, parameters[at], minlength=n)
        p = 1 / (1 + np.exp(-margin))
        softplus = np.logaddexp(0, margin)  # the loss of calling an example harmless
        harmless_risk = softplus[~is_toxic].mean() - prior * softplus[is_toxic].mean()
        from_harmless = np.where(is_toxic, -prior * p / n_toxic, p / (n - n_toxic))
        if harmless_risk >= 0:
            slope = from_harmless + np.where(is_toxic, prior * (p - 1) / n_toxic, 0)
        else:
            slope = -from_harmless
        gradient = np.append(np.bincount(at, slope[row], minlength=size), slope.sum()) + decay * parameters
        momentum = 0.9 * momentum + 0.1 * gradient
        variance = 0.999 * variance + 0.001 * gradient**2
        parameters -= rate * (momentum / (1 - 0.9**step)) / (np.sqrt(variance / (1 - 0.999**step)) + 1e-8)
    return parameters[:-1], float(parameters[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, vocabulary_size: int = 4_000,
                 least_surprise: float = 8.0) -> ToxicityModel:
    """Fits on at most about ``max_examples`` toxic and twice as many unlabelled texts.

    ``labels`` has (doc_id, label) with label 1 for toxic text; the class prior
    is the toxic share of the labelled rows. Examples are chosen by a hash of
    the id, so a rerun picks the same. A feature enters the vocabulary if the
    chance that a harmless one looks as toxic is below exp(-``least_surprise``). Without toxic examples, or with nothing
    else, every text scores the prior.
    """
    spark = docs.sparkSession
    labels = labels.select("doc_id", "label").where("label is not null")
    n_labelled, n_toxic = labels.agg(F.count("*"), F.coalesce(F.sum(F.col("label").cast("long")), F.lit(0))).first()
    prior = min(max(n_toxic / max(n_labelled, 1), 1e-4), 0.5)
    none = ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(np.log(prior / (1 - prior))))
    if not 0 < n_toxic < n_labelled:
        return none

    def part(rows: DataFrame, n_rows: int, most: int, seed: int) -> DataFrame:
        share = min(1.0, most / max(n_rows, 1))
        return rows.where(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) < round(share * 1_000_000))

    confirmed = part(labels.where("label = 1"), n_toxic, max_examples, 1).select("doc_id")
    texts = docs.select("doc_id", "text").where("text is not null")
    examples = texts.join(confirmed, "doc_id", "left_semi").select("text", F.lit(True).alias("toxic")).unionByName(
        part(texts, docs.count(), 2 * max_examples, 2).select("text", F.lit(False).alias("toxic")))
    path = f"{new_workspace(spark, 'toxicity')}/examples"
    examples.dropDuplicates().write.parquet(path)  # copies of a text are no further evidence
    examples = spark.read.parquet(path)
    if examples.select("toxic").distinct().count() < 2:
        return none
    model = ToxicityModel(_choose_vocabulary(examples, vocabulary_size, least_surprise), np.zeros(0), 0.0)

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, at = model.present(batch.column("text"))
            lists = np.split(at.astype(np.int32), np.searchsorted(row, np.arange(1, batch.num_rows)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array(lists[: batch.num_rows], pa.list_(pa.int32()))], ["toxic", "present"])

    rows = examples.select("toxic", "text").mapInArrow(present, "toxic boolean, present array<int>").toPandas()
    model.weights, model.bias = train(
        list(rows["present"][rows["toxic"]]), list(rows["present"][~rows["toxic"]]), len(model.vocabulary), prior)
    return model
