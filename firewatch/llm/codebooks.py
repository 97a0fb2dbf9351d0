"""Compressing vectors to codes: one index per part of a vector.

Each part position has a codebook of typical parts. The nearest entry is found
on integer Walsh-Hadamard transforms of the parts and entries, padded with zeros
to a power of two. A transform of n components multiplies every squared distance
by n, so sums of squared differences compare exactly without floating point.
Coefficients are added from the smoothest pattern to the busiest, where parts
of real vectors differ most at first, and an entry is out as soon as its sum exceeds
the distance of a nearer one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firewatch.plans.workspace import Rounds

#: Components beyond this size would overflow the exact sums.
LARGEST = 1 << 24


def walsh_hadamard(parts: np.ndarray) -> np.ndarray:
    """The transform of each row, padded with zeros, by rising number of sign changes."""
    n = 1 << max(0, parts.shape[-1] - 1).bit_length()
    out = np.zeros((*parts.shape[:-1], n), np.int64)
    out[..., : parts.shape[-1]] = parts
    step = 1
    while step < n:
        pairs = out.reshape(*out.shape[:-1], -1, 2, step)
        out = np.stack([pairs[..., 0, :] + pairs[..., 1, :], pairs[..., 0, :] - pairs[..., 1, :]], -2).reshape(out.shape)
        step *= 2
    return out[..., sequency_order(n)]


def sequency_order(n: int) -> np.ndarray:
    """Coefficient numbers by their pattern's sign changes: Gray codes with reversed bits."""
    gray = np.arange(n) ^ (np.arange(n) >> 1)
    order = np.zeros(n, np.int64)
    for bit in range(n.bit_length() - 1):
        order = (order << 1) | (gray >> bit & 1)
    return order


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index, squared distance) of the entry nearest to each part, ties to the lower index."""
    parts, entries = walsh_hadamard(parts), walsh_hadamard(entries)
    sums = (parts[:, None, 0] - entries[None, :, 0]) ** 2
    likely = entries[sums.argmin(axis=1)]
    limit = ((parts - likely) ** 2).sum(axis=1)
    row, entry = np.nonzero(sums <= limit[:, None])
    sums = sums[row, entry]
    for i in range(1, parts.shape[1]):
        sums = sums + (parts[row, i] - entries[entry, i]) ** 2
        near = sums <= limit[row]
        row, entry, sums = row[near], entry[near], sums[near]
    # Every part still has the entry that set its limit.
    begins = np.searchsorted(row, np.arange(len(parts)))
    best = np.minimum.reduceat(sums, begins) if len(parts) else sums
    winners = np.flatnonzero(sums == best[row])
    return entry[winners[np.searchsorted(row[winners], np.arange(len(parts)))]], best // parts.shape[1]


def compress(vectors: DataFrame, scale: int = 4096, parts: int = 8, entries: int = 16, rounds: int = 6,
             id_column: str = "vec_id", vector_column: str = "embedding") -> tuple[DataFrame, list[np.ndarray]]:
    """(rows with ``code`` and ``error``, the codebook of each part).

    Components become floor(scale * x), which must stay within LARGEST. Vectors
    that are null or hold null or non-finite components are left out; the rest
    have equal lengths, a multiple of ``parts``. A codebook starts from the vectors with the
    smallest ids (null last, ties by components) and takes the rounded-down mean of
    its parts ``rounds`` times; an entry without parts stays. ``code`` lists the
    indexes, and ``error`` sums the squared distances. Other columns are kept,
    except those named ``code`` and ``error``, which are replaced.
    """
    work = Rounds(vectors.sparkSession, "codebooks")
    others = [c for c in vectors.columns if c not in (vector_column, "code", "error")]
    usable = F.forall(vector_column, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale))
    numbers = work.keep(vectors.where(usable).select(*others, whole.alias("_whole")))
    first = numbers.orderBy(F.col(id_column).asc_nulls_last(), "_whole").limit(entries).select("_whole").collect()
    if not first:
        empty = numbers.select(*others, F.lit(None).cast("array<int>").alias("code"), F.lit(None).cast("long").alias("error"))
        return empty, []
    books = list(np.array([r[0] for r in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2))
    size = books[0].shape[1]

    def split(column: pa.Array) -> np.ndarray:
        """(part, row, component) of a batch of vectors."""
        values = column.flatten().to_numpy()
        if len(values) != len(column) * parts * size or np.abs(values).max(initial=0) > LARGEST:
            raise ValueError(f"vectors need {parts * size} components of at most {LARGEST / scale}")
        return values.reshape(len(column), parts, size).transpose(1, 0, 2)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, len(books[0]), size + 1), np.int64)  # the last place counts
        for batch in batches:
            for p, own in enumerate(split(batch.column(0))):
                code, _ = nearest(own, books[p])
                order = np.argsort(code, kind="stable")
                used, begins, n = np.unique(code[order], return_index=True, return_counts=True)
                sums[p, used, :size] += np.add.reduceat(own[order], begins)
                sums[p, used, size] += n
        yield pa.RecordBatch.from_arrays([pa.array(range(sums.size)), pa.array(sums.ravel())], ["cell", "total"])

    for _ in range(rounds):
        # One row for each component of each entry.
        found = numbers.select("_whole").mapInArrow(totals, "cell long, total long").groupBy("cell").agg(F.sum("total"))
        sums = np.zeros(parts * len(books[0]) * (size + 1), np.int64)
        for cell, total in found.collect():
            sums[cell] = total
        sums = sums.reshape(parts, -1, size + 1)
        n = sums[..., size:]
        books = list(np.where(n > 0, sums[..., :size] // np.maximum(n, 1), np.array(books)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest(own, book) for own, book in zip(split(batch.column(batch.num_columns - 1)), books)]
            codes = np.stack([c for c, _ in found], 1).astype(np.int32)
            begins = pa.array(np.arange(len(codes) + 1, dtype=np.int32) * parts)
            code = pa.ListArray.from_arrays(begins, pa.array(codes.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], code, pa.array(sum(d for _, d in found))], names)

    names = [*others, "code", "error"]
    kept = [f"`{c}` {numbers.schema[c].dataType.simpleString()}" for c in others]
    coded = numbers.select(*others, "_whole").mapInArrow(encode, ", ".join([*kept, "code array<int>", "error long"]))
    return work.keep(coded), books


def digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components by part, entry and position, as decimals with commas."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()
