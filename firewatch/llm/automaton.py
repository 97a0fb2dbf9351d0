"""Log-probabilities of whole texts from a weighted backoff automaton.

The states of the automaton are the word sequences seen in the texts it learns
from, up to one word less than ``order``; the root is the empty sequence. A seen
word leads on by an arc that weighs its smoothed log-probability. Where no arc
fits, a failure arc drops the oldest word of the state and weighs the
probability left for words not seen after it. A text is scored in one pass from
left to right that carries the state along.

No worker holds the whole model. Texts lie in blocks, and each block asks for
the counts of its own n-grams only: their hashes go to shards, each of which
counts one range of hashes over all blocks and answers every block. A block
then builds the part of the automaton that its texts can reach. Frequent words
are one entry per block, so no shard grows with them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firewatch.llm.bytespans import IS_SPACE, SpanHasher, mix, runs, text_slices
from firewatch.plans.workspace import Rounds, numbered

#: Bytes of text in a block; only a longer text makes a larger one.
BLOCK_BYTES = 8 << 20
#: Bytes of text for each shard of the counts, which holds up to a sixth as many n-grams of one length.
SHARD_BYTES = 12 << 20

#: Added to each word's count, one unseen word included.
WORD_PRIOR = 0.1
#: A state seen c times keeps NEW_WORDS * c ** NEW_WORDS_GROWTH further
#: observations for words that don't follow it yet.
NEW_WORDS, NEW_WORDS_GROWTH = 2.0, 0.8

#: The end of a text, which also stands before its first word. Hashes of words are odd.
END = np.uint64(1 << 40 | 1)
LONGER = np.uint64(0x9E3779B97F4A7C15)
#: Bits that a key has less than a hash. With 10^12 n-grams, one key in 70,000 still stands for two.
KEY_SHIFT = np.uint64(8)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
#: Stands for an arc that doesn't exist; log-probabilities are never positive.
NO_ARC = 1.0


class Ngrams:
    """The distinct n-grams of a block of texts.

    ``keys[k]`` are the hashes of those of k + 1 words, ascending, and ``at[k][p]``
    tells which of them ends at token p. Token 0 is an end of text; each text's
    words and its end follow, ``ends`` being the positions of the ends.
    """

    def __init__(self, texts: pa.Array, order: int):
        words, rows = [], []
        for first, data, offsets in text_slices(texts):
            data = LOWER[data]
            start, end, row = runs(~IS_SPACE[data], offsets)
            words.append(SpanHasher(data)(start, end) | np.uint64(1))
            rows.append((row + first).astype(np.int32))
        row = np.concatenate([np.zeros(0, np.int32), *rows])
        tokens = np.full(1 + len(row) + len(texts), END)
        tokens[1 + np.arange(len(row)) + row] = np.concatenate([np.zeros(0, np.uint64), *words])
        self.ends = np.cumsum(np.bincount(row, minlength=len(texts)) + 1)
        self.keys, self.at, self._example = [], [], []
        grams = tokens
        for k in range(order):
            if k:
                # No end of text lies between the first and the last word.
                whole = (grams[:-1] > 0) & ((tokens[:-1] != END) | (k == 1))
                grams = np.append(np.uint64(0), np.where(whole, mix(grams[:-1] * LONGER + tokens[1:]), 0))
            self._number(grams >> KEY_SHIFT)

    def _number(self, keys: np.ndarray) -> None:
        order = np.argsort(keys)
        keys = keys[order]
        new = np.append(True, keys[1:] != keys[:-1])
        at = np.empty(len(keys), np.int32)
        at[order] = np.cumsum(new, dtype=np.int32) - 1
        self.keys.append(keys[new])
        self.at.append(at)
        self._example.append(order[new].astype(np.int32))

    def counts(self, learn: np.ndarray) -> list[np.ndarray]:
        """How often each n-gram occurs in the texts marked in ``learn``."""
        learned = np.repeat(learn, np.diff(self.ends, prepend=0))
        counts = [np.bincount(at[1:][learned], minlength=len(keys)) for at, keys in zip(self.at, self.keys)]
        for n, keys in zip(counts, self.keys):
            n[keys == 0] = 0  # no n-gram of this length ends there
        return counts

    def weights(self, counts: list[np.ndarray], n_words: int, n_tokens: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """(weights of the arcs, weights of the failure arcs) for the n-grams of each
        length: as the last step into one, and as the state to leave."""
        probability = (counts[0] + WORD_PRIOR) / (n_tokens + WORD_PRIOR * (n_words + 1))
        arcs, failures = [np.log10(probability)], []
        for k in range(1, len(counts)):
            seen = counts[k - 1]
            left = NEW_WORDS * seen**NEW_WORDS_GROWTH
            failures.append(np.log10(np.divide(left, seen + left, out=np.ones(len(seen)), where=seen > 0)))
            own = np.flatnonzero(counts[k])
            place = self._example[k][own]
            state, shorter = self.at[k - 1][place - 1], self.at[k - 1][place]
            longer = np.zeros(len(counts[k]))
            longer[own] = (counts[k][own] + left[state] * probability[shorter]) / (seen[state] + left[state])
            probability = longer
            arcs.append(np.log10(probability, out=np.full(len(longer), NO_ARC), where=longer > 0))
        return arcs, failures


def traverse(arcs: np.ndarray, failures: np.ndarray) -> float:
    """The log-probability of one text.

    ``arcs[p, n]`` weighs the arc for token p from a state of n words, and
    ``failures[p, n]`` the failure arc of that state.
    """
    total, state, longest = 0.0, 1, arcs.shape[1] - 1
    for arc, failure in zip(arcs.tolist(), failures.tolist()):
        state = min(state, longest)
        while arc[state] > 0:
            total += failure[state]
            state -= 1
        total += arc[state]
        state += 1
    return total


def squeeze(numbers: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes, those of equal weight side by side."""
    planes = numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unsqueeze(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * n, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).reshape(-1).view(np.uint64)


def text_blocks(docs: DataFrame) -> DataFrame:
    """(size, documents): blocks of rows as compressed Arrow streams. The last column is the text."""

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(batch.num_columns - 1)):
                held.append(batch.slice(first, len(offsets) - 1))
                size += len(data)
                if size >= BLOCK_BYTES:
                    yield stored(held, size)
                    held, size = [], 0
        if held:
            yield stored(held, size)

    def stored(held: list[pa.RecordBatch], size: int) -> pa.RecordBatch:
        out, packed = pa.BufferOutputStream(), pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 6))
        with pa.ipc.new_stream(out, held[0].schema, options=packed) as stream:
            for batch in held:
                stream.write_batch(batch)
        return pa.RecordBatch.from_arrays([pa.array([size]), pa.array([out.getvalue().to_pybytes()])],
                                          ["size", "documents"])

    return docs.mapInArrow(group, "size long, documents binary")


def rows_of(block: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(block.as_buffer()).read_all()


def log_probabilities(docs: DataFrame, learn: Column, order: int = 3) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of every row.

    The automaton learns from the rows where ``learn`` holds. Tokens are the
    words between ASCII white space, A-Z in lower case, and one end of text; a
    null text is empty. ``n_known`` tokens occur in the texts learned from,
    which have ``train_tokens`` in all. ``base_score`` takes each token by its own
    frequency, ``score`` by the automaton; both are log10. Repeated rows and
    ids are scored row by row, and other columns aren't read. Needs about 60
    bytes of memory per byte of the longest text.
    """
    rounds = Rounds(docs.sparkSession, "log_probabilities")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    columns = docs.select("doc_id", F.coalesce(learn, F.lit(False)).alias("learn"), "text")
    blocks = rounds.keep(numbered(text_blocks(columns)))
    shards = max(1, (blocks.agg(F.sum("size")).first()[0] or 0) // SHARD_BYTES)
    borders = np.array([(s << 64 - int(KEY_SHIFT)) // shards for s in range(1, shards)], np.uint64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, documents in zip(batch.column(0), batch.column(1)):
                yield from questions(block.as_py(), rows_of(documents))  # a call of its own frees its arrays

    def questions(block: int, table: pa.Table) -> Iterator[pa.RecordBatch]:
        ngrams = Ngrams(table["text"], order)
        for k, (keys, counts) in enumerate(zip(ngrams.keys, ngrams.counts(table["learn"].to_numpy()))):
            cuts = np.searchsorted(keys, borders)
            parts = zip(range(k * shards, (k + 1) * shards), np.split(keys, cuts), np.split(counts, cuts))
            rows = [(block, shard, len(own), squeeze(np.diff(own, prepend=np.uint64(0))), squeeze(n))
                    for shard, own, n in parts if len(own)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["block", "shard", "n", "keys", "counts"])

    def answer(asked: pa.Table) -> pa.Table:
        sizes = asked["n"].to_pylist()
        keys = np.concatenate([np.cumsum(unsqueeze(k.as_py(), n), dtype=np.uint64) for k, n in zip(asked["keys"], sizes)])
        counts = np.concatenate([unsqueeze(c.as_py(), n) for c, n in zip(asked["counts"], sizes)]).astype(np.int64)
        keys, which = np.unique(keys, return_inverse=True)
        totals = np.zeros(len(keys), np.int64)
        np.add.at(totals, which, counts)
        words = totals * (asked["shard"][0].as_py() < shards)
        first = np.arange(len(sizes)) == 0  # a shard's sums stand in one of its rows
        return pa.table({"block": asked["block"], "shard": asked["shard"], "n": asked["n"],
                         "totals": [squeeze(t) for t in np.split(totals[which], np.cumsum(sizes)[:-1])],
                         "words": first * (words > 0).sum(), "tokens": first * words.sum()})

    asked = blocks.select("_row", "documents").mapInArrow(ask, "block long, shard long, n long, keys binary, counts binary")
    answers = rounds.keep(asked.groupBy("shard").applyInArrow(
        answer, "block long, shard long, n long, totals binary, words long, tokens long"))
    n_words, n_tokens = (x or 0 for x in answers.agg(F.sum("words"), F.sum("tokens")).first())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for documents, parts in zip(batch.column(0), batch.column(1)):
                yield block_scores(rows_of(documents), parts.as_py())

    def block_scores(table: pa.Table, parts: list[dict]) -> pa.RecordBatch:
        ngrams = Ngrams(table["text"], order)
        counts = [np.concatenate([unsqueeze(p["totals"], p["n"]) for p in parts if p["shard"] // shards == k])
                  .astype(np.int64) for k in range(order)]
        arcs, failures = ngrams.weights(counts, n_words, n_tokens)
        scores, first = [], 1
        for end in ngrams.ends:
            own, before = slice(first, end + 1), slice(first - 1, end)
            words = ngrams.at[0][own]
            leave = [np.zeros(len(words)), *(f[at[before]] for f, at in zip(failures, ngrams.at))]  # never the root
            score = traverse(np.stack([a[at[own]] for a, at in zip(arcs, ngrams.at)], 1), np.stack(leave, 1))
            scores.append((len(words), (counts[0][words] > 0).sum(), n_tokens, arcs[0][words].sum(), score))
            first = end + 1
        found = [pa.array(c, t) for c, t in zip(zip(*scores), types)]
        return pa.RecordBatch.from_arrays([table["doc_id"].combine_chunks(), *found], names)

    names = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    types = [pa.int64()] * 3 + [pa.float64()] * 2
    parts = F.sort_array(F.collect_list(F.struct("shard", "n", "totals"))).alias("parts")
    by_block = answers.groupBy(F.col("block").alias("_row")).agg(parts)
    return blocks.join(by_block, "_row").select("documents", "parts").mapInArrow(
        score, f"doc_id {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
