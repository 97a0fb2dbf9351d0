"""Mixing sources to target weights by fitting subsets to word budgets.

Each source gets a word budget. Documents are counted by exact length; every
length first gives its even share of documents, and a bounded knapsack over the
lengths left closes the gap to the budget. Which documents of a length are
taken follows from a seeded hash of their ids.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firewatch.llm.ranking import chunk_of, ranked
from firewatch.plans.workspace import Rounds

WEIGHTS = (5, 2, 1)
WORD = r"[^\x20\x09-\x0D]+"


def _size() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def _order(keys: tuple[str, ...], seed: int) -> Column:
    """The order in which documents of equal length are chosen."""
    return F.struct(F.xxhash64(*keys, F.lit(seed)), *keys)


def closest_subset(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many items of each length make the largest sum within ``budget``.

    Bounded knapsack by dynamic programming over sums: copies of a length are
    taken in bundles of 1, 2, 4, ... and each sum remembers the bundle that
    first reached it. Ends as soon as the budget itself is reached.
    """
    reached = np.zeros(budget + 1, bool)
    reached[0] = True
    via = np.zeros(budget + 1, np.int32)
    bundles = [(0, 0)]
    for i in np.argsort(lengths):
        left, size = min(int(counts[i]), budget // int(lengths[i])), 1
        while left and not reached[budget]:
            n = min(size, left)
            weight = n * int(lengths[i])
            new = reached[:-weight] & ~reached[weight:]
            via[weight:][new] = len(bundles)
            reached[weight:] |= new
            bundles.append((int(i), n))
            left, size = left - n, size * 2
    taken, at = np.zeros(len(lengths), np.int64), int(np.flatnonzero(reached)[-1])
    while at:
        i, n = bundles[via[at]]
        taken[i] += n
        at -= n * int(lengths[i])
    return taken


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take for ``budget`` words.

    All lengths give the same share of their documents, rounded down. Longest
    first, further ones are added until the rest is small enough to be fitted
    exactly.
    """
    total = int(lengths @ counts)
    if budget >= total:
        return counts.copy()
    taken = np.array([int(n) * budget // total for n in counts], np.int64)
    rest = budget - int(lengths @ taken)
    room = 2 * int(lengths.max())
    for i in np.argsort(-lengths):
        more = int(min(counts[i] - taken[i], max(rest - room, 0) // lengths[i]))
        taken[i] += more
        rest -= more * int(lengths[i])
    return taken + closest_subset(lengths, counts - taken, rest)


def source_targets(sizes: DataFrame, share: float, most: float) -> DataFrame:
    """Adds ``source_no`` and ``target`` to one row per source with its ``source_size``.

    Sources in code point order, null last, weigh 5, 2, 1 and so on in turn and
    split ``share`` of all words by weight. None gets more than ``most`` times
    its size; what it can't use goes to the others by weight. That is one level
    of words per unit of weight, cut at each source's limit.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*map(F.lit, WEIGHTS))
    rows = sizes.withColumn("source_no", F.row_number().over(by_name) - 1)
    rows = rows.withColumn("_weight", weights[F.col("source_no") % len(WEIGHTS)])
    rows = rows.withColumn("_limit", F.col("source_size") * most).withColumn("_full_at", F.col("_limit") / F.col("_weight"))
    fill = Window.orderBy("_full_at", "source_no")
    used = F.coalesce(F.sum("_limit").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("_weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("_level", (F.sum("source_size").over(everything) * share - used) / weight_left)
    # The first source that isn't full at its level sets the level of all that aren't.
    level = F.min(F.when(F.col("_level") <= F.col("_full_at"), F.struct("_full_at", "source_no", "_level"))).over(everything)
    target = F.least(F.col("_limit"), F.col("_weight") * F.coalesce(level["_level"], F.lit(float("inf"))))
    return rows.withColumn("target", target).select("source", "source_no", "source_size", "target")


def mix_sources(
    docs: DataFrame, share: float = 1.5, most: float = 2.0, seed: int = 17, keys: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """(doc_id, size, source_size, target, times) of every document.

    ``size`` is its number of words, 0 for a null text, and ``times`` how often
    the mix takes it: once for each time the target holds the whole source, and
    once more if it is among those chosen for the rest. A document without
    words adds nothing and is taken only as often as its whole source is.
    ``keys`` name the columns that tell rows apart; ``doc_id`` must be one.
    """
    rounds = Rounds(docs.sparkSession, "mixing")
    rows, _ = _chosen(docs, share, most, seed, keys, rounds)
    times = F.col("times") + (F.col("rank") < F.col("extra")).cast("int")
    return rows.select(*keys, "size", "source_size", "target", times.alias("times"))


def _chosen(
    docs: DataFrame, share: float, most: float, seed: int, keys: tuple[str, ...], rounds: Rounds
) -> tuple[DataFrame, DataFrame]:
    """Every document with its ``rank`` among the ``n`` of its source and length, of
    which the mix takes all ``times`` times and the first ``extra`` once more; and the sources."""
    sizes = rounds.keep(docs.select(*keys, "source", _size().alias("size")))
    by_length = rounds.keep(sizes.groupBy("source", "size").agg(F.count("*").alias("n")))
    sources = by_length.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    sources = rounds.keep(source_targets(sources, share, most))

    def plan(group: pd.DataFrame) -> pd.DataFrame:
        lengths, counts = group["size"].to_numpy(), group["n"].to_numpy()
        target, whole = float(group["target"].iloc[0]), int(group["source_size"].iloc[0])
        times = int(target // whole) if whole else 0
        some = lengths > 0
        extra = np.zeros(len(group), np.int64)
        if whole:
            extra[some] = fit_budget(lengths[some], counts[some], round(target - times * whole))
        return group[["source_no", "size", "n", "source_size", "target"]].assign(times=times, extra=extra)

    named = by_length.join(sources, by_length["source"].eqNullSafe(sources["source"])).drop("source")
    schema = "source_no int, size long, n long, source_size long, target double, times int, extra long"
    plans = rounds.keep(named.groupBy("source_no").applyInPandas(plan, schema))
    placed = sizes.join(sources.select("source", "source_no"), sizes["source"].eqNullSafe(sources["source"]))
    rows = placed.select(*keys, "source_no", "size").join(plans, ["source_no", "size"])
    return ranked(rows, ["source_no", "size"], "n", _order(keys, seed)), sources


def mixed_documents(docs: DataFrame, share: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """The documents of the mix, each as often as it is taken.

    Each source and length has a last document that is taken once more, and every
    document is compared with it, so texts stay where they are. Rows equal in id
    and text are taken alike, also where ids are null.
    """
    rounds = Rounds(docs.sparkSession, "mixed")
    keys = ("doc_id", "_text")
    rows = docs.withColumn("_text", F.xxhash64("text"))
    chosen, sources = _chosen(rows, share, most, seed, keys, rounds)
    place = F.struct(chunk_of(_order(keys, seed), "_n"), _order(keys, seed))
    cuts = rounds.keep(
        chosen.withColumnRenamed("n", "_n").groupBy(F.col("source_no").alias("_source_no"), F.col("size").alias("_size"))
        .agg(F.first("_n").alias("_n"), F.first("times").alias("_times"),
             F.max(F.when(F.col("rank") < F.col("extra"), place)).alias("_last")))
    named = sources.select(F.col("source").alias("_source"), F.col("source_no").alias("_source_no"))
    placed = rows.withColumn("_size", _size()).join(named, F.col("source").eqNullSafe(F.col("_source")))
    times = F.col("_times") + F.coalesce((place <= F.col("_last")).cast("int"), F.lit(0))
    taken = placed.join(cuts, ["_source_no", "_size"]).withColumn("_times", times).where("_times > 0")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(docs.columns)
