"""Best-fit packing of token sequences by bin completion.

Pieces of documents are packed into sequences of a fixed capacity. How they fit
depends on their lengths alone, so the search works on the number of pieces of
each length, at most one entry per token of capacity whatever the input. The
longest piece left opens a sequence and fillings around it are tried, fullest
first; a filling serves as many sequences at once as there are pieces for it.
Spark then hands the places out to the pieces.
"""

from __future__ import annotations

import logging
import os
import string
import unicodedata
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firewatch.llm.bytespans import text_slices
from firewatch.llm.ranking import ranked
from firewatch.plans.workspace import Rounds

log = logging.getLogger(__name__)

#: Memory for encoded words, after which a worker forgets them, and the longest word it keeps.
MEMORY_BYTES, LONGEST_KEPT = 60 << 20, 64
#: Memory that an encoded word takes beside its letters and ids.
WORD_BYTES = 180
#: ASCII characters that are neither letters, digits nor white space.
MARKS = string.punctuation.encode()
#: Counts of pieces, at about 20 bytes each, that are sent to all executors; more are joined by a shuffle.
MOST_SENT = 1_000_000
#: First character after the Latin letters.
LATIN_END = "\u0250"


class WordTokenizer:
    """Encodes each distinct word once.

    For byte-level vocabularies that ignore case and drop white space, and
    whose letters never share a token with what follows them. Words of Latin
    letters go straight to the vocabulary's model, which is faster.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.forget()

    def forget(self) -> None:
        self._ids: dict[bytes, bytes] = {}
        self._held = 0

    def _encode_word(self, word: bytes) -> bytes:
        letters = word.rstrip(MARKS)
        text = unicodedata.normalize("NFC", letters.decode()).lower()
        if text.isalpha() and max(text) < LATIN_END:
            if not text.isascii():
                text = self._as_bytes.pre_tokenize_str(text)[0][0]
            ids = array("I", [t.id for t in self._model.tokenize(text)]).tobytes()
            return ids + self._encode(word[len(letters) :]) if len(letters) < len(word) else ids
        return array("I", self._tokenizer.encode(word.decode(), add_special_tokens=False).ids).tobytes()

    def _encode(self, word: bytes) -> bytes:
        ids = self._ids.get(word)
        if ids is None:
            ids = self._encode_word(word)
            if len(word) <= LONGEST_KEPT:
                if self._held > MEMORY_BYTES:
                    self.forget()
                self._ids[word] = ids
                self._held += len(word) + len(ids) + WORD_BYTES
        return ids

    def encode(self, text: bytes) -> bytes:
        """The ids of a text as unsigned 32-bit numbers."""
        return b"".join(map(self._encode, text.split()))


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this worker."""
    return WordTokenizer(path)


def squeezed_ids(ids: bytes) -> bytes:
    """32-bit token ids in about 12 bits each: bytes of equal weight side by side, compressed."""
    return pa.compress(np.frombuffer(ids, np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def with_token_ids(pieces: DataFrame) -> DataFrame:
    """Pieces with their squeezed ``ids``, the last column, as an array of numbers."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, len(whole), 1000):
                batch = whole.slice(first, 1000)
                sizes = batch.column("length").to_numpy()
                planes = [np.frombuffer(pa.decompress(ids.as_py(), 4 * int(n), "zstd", asbytes=True), np.uint8).reshape(4, -1)
                          for ids, n in zip(batch.column(batch.num_columns - 1), sizes)]
                ids = np.ascontiguousarray(np.concatenate(planes, axis=1).T).reshape(-1).view(np.int32)
                begins = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
                arrays = pa.ListArray.from_arrays(begins, pa.array(ids))
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], arrays], names)

    names = pieces.columns
    types = [f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields[:-1]]
    return pieces.mapInArrow(expand, ", ".join([*types, "ids array<int>"]))


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0, with_ids: bool = True) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, nth, ids) of every piece, ``ids`` as from squeezed_ids, or null unless wanted.

    A document is its token ids and ``end_id``; a null text is empty. Only a
    document longer than ``capacity`` is cut, into full pieces and a last one.
    ``nth`` numbers the pieces of one length within a partition, from 0.
    ``tokenizer_path`` must exist on every worker.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, seen = word_tokenizer(tokenizer_path), [0] * (capacity + 1)
        for batch in batches:
            for first, _, offsets in text_slices(batch.column(1)):
                yield cut_rows(tokenizer, batch.slice(first, len(offsets) - 1), seen)
        tokenizer.forget()

    def cut_rows(tokenizer: WordTokenizer, batch: pa.RecordBatch, seen: list[int]) -> pa.RecordBatch:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary())):
            ids = tokenizer.encode(text.as_py() or b"") + array("I", [end_id]).tobytes()
            for piece, first in enumerate(range(0, len(ids), 4 * capacity)):
                own = ids[first : first + 4 * capacity]
                length = len(own) // 4
                squeezed = squeezed_ids(own) if with_ids else None
                rows.append((doc_id, piece, first // 4, length, zlib.crc32(own), seen[length], squeezed))
                seen[length] += 1
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "nth", "ids"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, nth long, ids binary"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def fewest_bins(counts: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins for ``counts[length]`` pieces of each length.

    For every limit k: pieces over half the capacity need a bin each, and those
    from k on up to half must fit beside the ones that leave room for k.
    """
    lengths = np.arange(capacity + 1)
    number = np.concatenate([[0], np.cumsum(counts)])
    volume = np.concatenate([[0], np.cumsum(counts * lengths)])
    half = capacity // 2
    k = np.arange(1, half + 1)
    big = number[-1] - number[half + 1]
    beside = (number[capacity - k + 1] - number[half + 1]) * capacity - (volume[capacity - k + 1] - volume[half + 1])
    rest = volume[half + 1] - volume[k]
    return int(max(big + np.maximum(0, -(-(rest - beside) // capacity)).max(initial=0), -(-volume[-1] // capacity)))


def fillings(counts: np.ndarray, room: int, most_waste: int) -> Iterator[tuple[int, ...]]:
    """Sets of pieces for ``room`` tokens, fullest first and longest pieces first.

    A single piece that fills the room dominates all other fillings. No other
    filling leaves more than ``most_waste`` or room for a piece that is left.
    """
    if room == 0 or counts[room]:
        yield (room,) * (room > 0)
        return
    first = np.arange(room - 1, room // 2, -1)
    pairs = first[(counts[first] > 0) & (counts[room - first] > 0)] if len(first) else first
    if len(pairs):
        yield int(pairs[0]), room - int(pairs[0])
    lengths = [int(x) for x in np.flatnonzero(counts[: room + 1])]
    # below[i]: bit s is set if the first i lengths can make the sum s.
    below, whole = [1], (1 << (room + 1)) - 1
    for length in lengths:
        sums, left, size = below[-1], min(int(counts[length]), room // length), 1
        while left:
            n = min(size, left)
            sums |= (sums << (n * length)) & whole
            left, size = left - n, size * 2
        below.append(sums)

    def compose(total: int, end: int) -> Iterator[tuple[int, ...]]:
        if total == 0:
            yield ()
        for i in range(end - 1, -1, -1):
            for n in range(min(int(counts[lengths[i]]), total // lengths[i]), 0, -1):
                if below[i] >> (total - n * lengths[i]) & 1:
                    for rest in compose(total - n * lengths[i], i):
                        yield (lengths[i],) * n + rest

    for total in range(room, max(room - most_waste, 0) - 1, -1):
        if below[-1] >> total & 1:
            for filling in compose(total, len(lengths)):
                used = np.bincount(filling, minlength=room - total + 1) if filling else np.zeros(room - total + 1, int)
                if not (counts[1 : room - total + 1] > used[1 : room - total + 1]).any():
                    yield filling


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Puts each piece, longest first, into the fullest bin with room for it.

    Returns (number of bins, lengths in each). Bins with equal contents are
    filled together.
    """
    rooms: dict[int, list[tuple[int, tuple[int, ...]]]] = {capacity: [(int(counts.sum()), ())]}
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        for room in sorted(r for r in rooms if r >= length):
            fit, open_bins = room // length, rooms.pop(room)
            while open_bins and left:
                times, bin_ = open_bins.pop()
                full = min(times, left // fit)
                last = left - full * fit if full < times else 0  # fewer than fill another bin
                for n, added in ((full, fit), (int(last > 0), last), (times - full - (last > 0), 0)):
                    if n:
                        target = rooms.setdefault(room - added * length, []) if added else open_bins
                        target.append((n, bin_ + (length,) * added))
                left -= full * fit + last
            if open_bins:
                rooms.setdefault(room, []).extend(open_bins)
            if not left:
                break
    return [group for groups in rooms.values() for group in groups if group[1]]


def pack_lengths(counts: np.ndarray, capacity: int, more_nodes: int = 2000) -> list[tuple[int, tuple[int, ...]]]:
    """(number of bins, lengths in each) for ``counts[length]`` pieces of each length.

    Branch and bound: the first descent takes the fullest filling each time. It or
    the best-fit packing, whichever has fewer bins, is the first solution. While
    that has more bins than the lower bound, the search goes back to other
    fillings, pruning those that waste more than a better solution could. It ends
    after ``more_nodes`` further fillings, so a result above the lower bound
    may have a bin too many.
    """
    counts, total = counts.astype(np.int64).copy(), int(counts @ np.arange(capacity + 1))
    least = fewest_bins(counts, capacity)
    best: list[tuple[int, tuple[int, ...]]] = []
    best_bins, bins, waste, nodes = None, 0, 0, more_nodes

    def options(longest: int, spare: int) -> Iterator[tuple[int, tuple[int, ...]]]:
        counts[longest] -= 1
        found = fillings(counts.copy(), capacity - longest, spare)
        counts[longest] += 1
        for filling in found:
            bin_ = (longest, *filling)
            lengths, uses = np.unique(bin_, return_counts=True)
            times = int((counts[lengths] // uses).min())
            yield times, bin_
            if times > 1:
                yield 1, bin_

    path: list[tuple[int, tuple[int, ...]]] = []
    stack: list[Iterator[tuple[int, tuple[int, ...]]]] = []
    while True:
        left = np.flatnonzero(counts)
        if not len(left) and best_bins is None:
            best = best_fit(counts_of(path, capacity), capacity)
            best_bins = sum(times for times, _ in best)
        if not len(left) and bins <= best_bins:
            best, best_bins = list(path), bins
        if best_bins is not None and (best_bins <= least or nodes <= 0):
            return best
        spare = capacity if best_bins is None else (best_bins - 1) * capacity - total - waste
        if len(left) and spare >= 0:
            stack.append(options(int(left[-1]), min(spare, capacity)))
        elif path:
            times, bin_ = path.pop()
            np.add.at(counts, list(bin_), times)
            bins, waste = bins - times, waste - times * (capacity - sum(bin_))
        while stack:
            if choice := next(stack[-1], None):
                break
            stack.pop()
            if path:
                times, bin_ = path.pop()
                np.add.at(counts, list(bin_), times)
                bins, waste = bins - times, waste - times * (capacity - sum(bin_))
        else:
            return best
        times, bin_ = choice
        np.subtract.at(counts, list(bin_), times)
        path.append(choice)
        bins, waste = bins + times, waste + times * (capacity - sum(bin_))
        nodes -= best_bins is not None


def counts_of(bins: list[tuple[int, tuple[int, ...]]], capacity: int) -> np.ndarray:
    """The number of pieces of each length in the bins."""
    counts = np.zeros(capacity + 1, np.int64)
    for times, bin_ in bins:
        np.add.at(counts, list(bin_), times)
    return counts


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to stored pieces with a ``length``.

    Pieces of a sequence lie one after another from 0. Needs ``doc_id`` and
    ``piece``; repeated pieces get places of their own. Lengths are from 1 to
    ``capacity``.
    """
    sizes = pieces.groupBy("length").agg(F.count("*").alias("_size"))  # one row per length
    rows = ranked(pieces.join(F.broadcast(sizes), "length").select(*pieces.columns, "_size"), ["length"], "_size",
                  F.struct(F.xxhash64("doc_id", "piece"), "doc_id", "piece"))
    return with_places(rows.select(*pieces.columns, "rank"), sizes, capacity)


def with_places(ranked_pieces: DataFrame, sizes: DataFrame, capacity: int) -> DataFrame:
    """Replaces ``rank``, the last column, by ``sequence_id`` and ``offset``.

    Pieces of one ``length`` have ranks from 0; ``sizes`` tells how many there are.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in sizes.select("length", "_size").collect():
        counts[length] = n
    # Each place of a pattern takes a run of ranks among the pieces of its length.
    places, given, sequences = [], np.zeros(capacity + 1, np.int64), 0
    for times, bin_ in pack_lengths(counts, capacity):
        offset = 0
        for length in bin_:
            places.append((length, given[length], sequences, offset))
            given[length] += times
            offset += length
        sequences += times
    log.info("%d sequences, at least %d needed", sequences, fewest_bins(counts, capacity))
    places = np.array(sorted(places), np.int64).reshape(-1, 4)
    rank_bits = 44
    keys = (places[:, 0] << rank_bits) + places[:, 1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            place = places[np.searchsorted(keys, (length << rank_bits) + rank, "right") - 1]
            sequence = place[:, 2] + rank - place[:, 1]
            kept = [batch.column(c) for c in names[:-2]]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(place[:, 3])], names)

    names = [*ranked_pieces.columns[:-1], "sequence_id", "offset"]
    types = [f"`{f.name}` {f.dataType.simpleString()}" for f in ranked_pieces.schema.fields[:-1]]
    return ranked_pieces.mapInArrow(assign, ", ".join([*types, "sequence_id long", "offset long"]))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, with_ids: bool = True) -> DataFrame:
    """Tokenises whole documents and packs them: one row per piece with its place and, if wanted, its token ids.

    Pieces are numbered while they are cut. A piece's rank among those of its
    length is this number after all of earlier partitions, so only one count per
    partition and length is shuffled, and token ids stay where they are.
    """
    rounds = Rounds(docs.sparkSession, "packing")
    pieces = token_pieces(docs, tokenizer_path, capacity, with_ids=with_ids).withColumn("_part", F.spark_partition_id())
    pieces = rounds.keep(pieces if with_ids else pieces.drop("ids"))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    tally = pieces.groupBy("length", "_part").agg(F.count("*").alias("_n"))
    starts = tally.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    sizes = tally.groupBy("length").agg(F.sum("_n").alias("_size"))
    starts = F.broadcast(starts) if tally.count() <= MOST_SENT else starts
    kept = [c for c in pieces.columns if c not in ("nth", "_part")]
    rows = pieces.join(starts, ["length", "_part"]).select(*kept, (F.col("_start") + F.col("nth")).alias("rank"))
    places = with_places(rows, sizes, capacity)
    if not with_ids:
        return places
    return with_token_ids(places.select(*[c for c in places.columns if c != "ids"], "ids"))
