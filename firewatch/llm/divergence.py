"""How far the sources of a language differ in their use of words.

Every source has a share of each term, in billionths with one occurrence added,
and so has the whole language. A term's divergence compares two shares p and q as
(p - q)^2 / q, rounded down; all arithmetic is in whole numbers.

Shares follow from counts alone, and few counts occur. So terms are grouped into cells
of equal counts in the source and in the language, the divergence is computed
once per cell, and cells are ranked by the number of terms before them. Only
cells that reach the wanted ranks are turned back into terms.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firewatch.plans.workspace import Rounds

#: ASCII characters that aren't letters; all others belong to terms.
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"


def share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(10^9 * (count + 1) / (total + terms))."""
    whole = lambda c: c.cast("decimal(19,0)")
    return F.call_function("div", whole(F.lit(1_000_000_000)) * whole(count + 1), whole(total + terms)) + 1


def divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def term_counts(docs: DataFrame, least_documents: int) -> DataFrame:
    """(lang, term, total, groups): each term of at least ``least_documents``
    documents of a language, with its occurrences in each source that has it."""
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    terms = docs.select("lang", "source", F.split(lower, BETWEEN_TERMS).alias("all"))
    # Each term occurrence counts once, and each distinct term of a document once more as a document.
    tallied = F.explode(F.array(
        F.struct(F.col("all").alias("terms"), F.lit(1).alias("n"), F.lit(0).alias("documents")),
        F.struct(F.array_distinct("all").alias("terms"), F.lit(0).alias("n"), F.lit(1).alias("documents"))))
    rows = terms.select("lang", "source", tallied.alias("t")).select(
        "lang", "source", "t.n", "t.documents", F.explode("t.terms").alias("term")).where("term != ''")
    by_source = rows.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    return (
        by_source.groupBy("lang", "term")
        .agg(F.sum("documents").alias("documents"), F.sum("n").alias("total"),
             F.collect_list(F.struct("source", "n")).alias("groups"))
        .where(F.col("documents") >= least_documents)
        .drop("documents")
    )


def sums_of_pairs(shares: DataFrame) -> DataFrame:
    """(lang, i, j, value): the divergence of source i from source j, summed over
    terms. ``shares`` has (lang, shares), one share for each source per term."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                own = batch.column(1).filter(pa.array(langs.indices.to_numpy() == code))
                p = own.flatten().to_numpy().reshape(len(own), -1)
                found = [((p[:, i : i + 1] - p) ** 2 // p).sum(axis=0) for i in range(p.shape[1])]
                sums[lang] = sums.get(lang, 0) + np.array(found)
        for lang, values in sums.items():
            i, j = np.indices(values.shape)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * values.size), *(pa.array(x.ravel()) for x in (i, j, values))],
                                             ["lang", "i", "j", "value"])

    return shares.mapInArrow(add, "lang string, i long, j long, value long").groupBy("lang", "i", "j").agg(
        F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, ranks: int = 200, least_documents: int = 3) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Part ``pair`` ranks the other sources by how far this one is from them over
    all terms. Part ``term`` ranks the terms that the source uses more than the
    language does, up to ``ranks``. Ties go by the item's UTF-8 bytes. Terms are
    runs of letters, A-Z in lower case, found in at least ``least_documents``
    documents of the language; without any, pairs have the value 0. Null texts, languages
    and sources count as empty ones. Other columns aren't read, and repeated rows
    count each time. The result grows with the square of the sources of a
    language, as does the work for each term.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    rounds = Rounds(docs.sparkSession, "source_divergence")
    terms = rounds.keep(term_counts(docs, least_documents))
    languages = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_size"))
    counts = terms.select("lang", "term", "total", F.inline("groups"))
    sizes = counts.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    groups = docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(languages, "lang", "left")
    groups = rounds.keep(groups.fillna(0, ["size", "terms", "lang_size"]))

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    before = F.coalesce(F.sum("cell").over(by_value.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
    p = share(F.col("n"), F.col("size"), F.col("terms"))
    q = share(F.col("total"), F.col("lang_size"), F.col("terms"))
    cells = counts.groupBy("lang", "source", "n", "total").agg(F.count("*").alias("cell")).join(groups, ["lang", "source"])
    cells = cells.withColumns({"p": p, "q": q}).where("p > q").withColumn("value", divergence(F.col("p"), F.col("q")))
    reached = cells.withColumn("before", before).where(F.col("before") < ranks)
    reached = rounds.keep(reached.select("lang", "source", "n", "total", "value"))
    top = counts.join(reached, ["lang", "source", "n", "total"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")

    sources = groups.groupBy("lang", "terms").agg(F.sort_array(F.collect_list(F.struct("source", "size"))).alias("sources"))
    used = F.map_from_entries("groups")
    shares = F.transform("sources", lambda s: share(F.coalesce(used[s["source"]], F.lit(0)), s["size"], F.col("terms")))
    sums = sums_of_pairs(terms.join(sources, "lang").select("lang", shares.alias("shares")))
    one = sources.select("lang", "sources", F.posexplode("sources").alias("i", "s"))
    pairs = one.select("lang", "i", F.col("s.source").alias("source"), F.posexplode("sources").alias("j", "o"))
    pairs = pairs.where("i != j").join(sums, ["lang", "i", "j"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), F.col("o.source").alias("item"), F.coalesce("value", F.lit(0)).alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(top.withColumn("rank", rank).where(F.col("rank") <= ranks))
