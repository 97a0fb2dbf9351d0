"""Language identification by prediction by partial matching.

For each language a context tree over bytes is counted once and then frozen.
A byte that was seen after the last three bytes costs its share there; any
other byte costs an escape and is looked up after two bytes, one, none, and at
last among all 256 values. The language that needs the fewest bits for a text
is its prediction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firewatch.llm.bytespans import text_slices
from firewatch.plans.workspace import Rounds

#: Longest context in bytes; a context and the byte after it fit 32 bits.
ORDER = 3
UNKNOWN = "und"


def contexts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields (first row, offsets, for each byte itself and the three before it).

    Texts are lower-cased; what lies before a text counts as zero bytes.
    """
    for first, data, offsets in text_slices(pc.utf8_lower(texts.cast(pa.large_string()))):
        grams = data.astype(np.uint32)
        since = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
        for back in range(1, ORDER + 1):
            before = np.zeros(len(data), np.uint32)
            before[back:] = data[:-back]
            before[since < back] = 0
            grams |= before << np.uint32(8 * back)
        yield first, offsets, grams


def _lookup(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position, found) of each wanted value in sorted keys."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class Level:
    """Code lengths after contexts of one length, a column for each language."""

    grams: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


@dataclass
class LanguageModel:
    languages: list[str]
    levels: list[Level] = field(default_factory=list)

    def code_lengths(self, grams: np.ndarray, level: int) -> np.ndarray:
        """Bits for the last byte of each gram, by language."""
        if level < 0:
            return np.full((len(grams), len(self.languages)), 8.0, np.float32)
        own = self.levels[level]
        at, found = _lookup(own.grams, grams)
        bits = own.bits[at] if len(own.grams) else np.zeros((len(grams), len(self.languages)), np.float32)
        if not found.all():
            rest = grams[~found]
            context, known = _lookup(own.contexts, rest >> np.uint32(8))
            shorter = self.code_lengths(rest & np.uint32((1 << (8 * level)) - 1), level - 1)
            if len(own.contexts):
                shorter = shorter + own.escape_bits[context] * known[:, None]
            bits[~found] = shorter
        return bits

    def add_level(self, grams: np.ndarray, counts: np.ndarray) -> None:
        """Freezes counts (gram by language) as the level above the present ones."""
        level = len(self.levels)
        keys, group = np.unique(grams >> np.uint32(8), return_inverse=True)
        total, kinds = (np.zeros((len(keys), len(self.languages))) for _ in range(2))
        np.add.at(total, group, counts)
        np.add.at(kinds, group, counts > 0)
        seen = np.maximum(total + kinds, 1)
        escape = np.where(kinds > 0, -np.log2(np.maximum(kinds, 1) / seen), 0)
        shorter = self.code_lengths(grams & np.uint32((1 << (8 * level)) - 1), level - 1)
        bits = np.where(counts > 0, -np.log2(np.maximum(counts, 1) / seen[group]), escape[group] + shorter)
        self.levels.append(Level(grams, bits.astype(np.float32), keys, escape.astype(np.float32)))

    def text_bits(self, texts: pa.Array) -> np.ndarray:
        """Bits for each whole text, by language."""
        out = np.zeros((len(texts), len(self.languages)))
        for first, offsets, grams in contexts(texts):
            filled = np.flatnonzero(np.diff(offsets))
            if len(filled):
                bits = self.code_lengths(grams, ORDER)
                out[first + filled] = np.add.reduceat(bits, offsets[filled], axis=0, dtype=np.float64)
        return out


def gram_counts(docs: DataFrame) -> DataFrame:
    """(lang, gram, n) over all texts of ``docs``, which has (lang, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            codes = langs.indices.to_numpy(zero_copy_only=False).astype(np.uint64)
            for first, offsets, grams in contexts(batch.column("text")):
                own = np.repeat(codes[first : first + len(offsets) - 1], np.diff(offsets))
                keys, n = np.unique((own << np.uint64(32)) | grams, return_counts=True)
                names = langs.dictionary.take(pa.array((keys >> np.uint64(32)).astype(np.int64)))
                values = pa.array((keys & np.uint64(0xFFFFFFFF)).astype(np.int64))
                yield pa.RecordBatch.from_arrays([names, values, pa.array(n)], ["lang", "gram", "n"])

    counted = docs.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def tree_nodes(counts: DataFrame, max_nodes: int) -> DataFrame:
    """(lang, level, gram, n): the context tree of each language.

    Nodes of a level have ``level`` bytes of context. They are counted over all
    text first; then a level keeps the largest number of its most frequent nodes that is within
    ``max_nodes``, nodes with equal counts staying or going together.
    """
    level = F.explode(F.array(*[F.struct(F.lit(k).alias("level"), F.lit((1 << 8 * (k + 1)) - 1).cast("long").alias("mask"))
                                for k in range(ORDER + 1)]))
    nodes = counts.select("lang", "gram", "n", level.alias("l"))
    nodes = nodes.groupBy("lang", "l.level", F.col("gram").bitwiseAND(F.col("l.mask")).alias("gram")).agg(F.sum("n").alias("n"))
    by_count = Window.partitionBy("lang", "level").orderBy(F.desc("n"))
    sizes = nodes.groupBy("lang", "level", "n").agg(F.count("*").alias("nodes"))
    kept = sizes.withColumn("upto", F.sum("nodes").over(by_count)).where(F.col("upto") <= max_nodes)
    least = kept.groupBy("lang", "level").agg(F.min("n").alias("least"))
    return nodes.join(least, ["lang", "level"]).where("n >= least").drop("least")


def fit_languages(docs: DataFrame, max_nodes: int = 250_000) -> LanguageModel:
    """Counts the contexts of every text with a language.

    The tree of a language keeps up to ``max_nodes`` nodes with contexts of each length, which
    bounds the model however much text it is learned from; counts are of all
    text. Rows with a null language or text are not learned from.
    """
    rounds = Rounds(docs.sparkSession, "languages")
    counts = rounds.keep(gram_counts(docs.select("lang", "text").where("lang is not null and text is not null")))
    nodes = tree_nodes(counts, max_nodes).toPandas()
    model = LanguageModel(sorted(nodes["lang"].unique()))
    for level in range(ORDER + 1):
        own = nodes[nodes["level"] == level]
        grams, at = np.unique(own["gram"].to_numpy(np.uint32), return_inverse=True)
        table = np.zeros((len(grams), len(model.languages)))
        table[at, np.searchsorted(np.array(model.languages, object), own["lang"].to_numpy(object))] = own["n"]
        model.add_level(grams, table)
    return model


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) of every document.

    ``score`` is the language's probability if all are equally likely at
    first. A null text, or one without a letter, is ``und`` with score 0; so is
    every text if no language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, own = batch.column("text"), shared.value
            spoken = pc.match_substring_regex(texts, r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
            names, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            if own.languages:
                bits = own.text_bits(texts)
                names[spoken] = np.array(own.languages, object)[bits.argmin(axis=1)][spoken]
                odds = np.exp2(-np.minimum(bits - bits.min(axis=1, keepdims=True), 1000))
                score[spoken] = (1 / odds.sum(axis=1))[spoken]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")
