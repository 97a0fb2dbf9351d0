"""Document fingerprints that can be added and subtracted.

Every paragraph is hashed to a wide vector, and a document's fingerprint is the
sum of its paragraphs' vectors, lane by lane, modulo a power of two. Documents
with the same paragraphs in any order have equal fingerprints; inserting or
deleting a paragraph adds or subtracts its vector without reading the rest.

A vector has two parts. The identity lanes come from a cryptographic digest of
the paragraph. The likeness lanes count its byte windows with random signs, so
the difference of two fingerprints also tells how much two texts have in common.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from firewatch.llm.bytespans import SpanHasher, rows_of_bytes, runs, text_slices

IDENTITY_LANES = 8  # of 64 bits
LIKENESS_LANES = 256  # of 32 bits
WINDOW_BYTES = 12
#: Texts whose lanes and windows a worker holds at once. A window takes some 100 bytes of memory.
ROWS = 100


def fingerprint_arrays(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(identity lanes, likeness lanes), one row per text.

    Paragraphs are the lines that are not empty; a text without any, or a null
    one, has all lanes zero.
    """
    identity = np.zeros((len(texts), IDENTITY_LANES), np.uint64)
    likeness = np.zeros((len(texts), LIKENESS_LANES), np.uint32)
    for first, data, offsets in text_slices(texts):
        start, end, row = runs(data != 10, offsets)
        if not len(start):
            continue
        raw = data.tobytes()
        digests = b"".join(hashlib.blake2b(raw[a:b]).digest() for a, b in zip(start, end))
        np.add.at(identity, first + row, np.frombuffer(digests, "<u8").reshape(-1, IDENTITY_LANES))
        # A window ends at each byte and reaches back no further than its paragraph.
        stop = np.flatnonzero(data != 10) + 1
        begin = np.maximum(stop - WINDOW_BYTES, np.repeat(start, end - start))
        hashes = SpanHasher(data)(begin, stop)
        lane = rows_of_bytes(offsets)[stop - 1] * LIKENESS_LANES + (hashes & np.uint64(LIKENESS_LANES - 1)).astype(np.int64)
        sign = 1.0 - 2.0 * (hashes >> np.uint64(63)).astype(float)
        n = len(offsets) - 1
        sums = np.bincount(lane, sign, minlength=n * LIKENESS_LANES).astype(np.int64)
        likeness[first : first + n] += sums.reshape(n, -1).astype(np.uint32)
    return identity, likeness


def encode(identity: np.ndarray, likeness: np.ndarray) -> list[str]:
    """Fingerprints as text, from rows of lanes."""
    return [base64.b64encode(a.tobytes() + b.tobytes()).decode() for a, b in zip(identity, likeness)]


def decode(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    raw = base64.b64decode(fingerprint)
    return np.frombuffer(raw, "<u8", IDENTITY_LANES), np.frombuffer(raw, "<u4", LIKENESS_LANES, 8 * IDENTITY_LANES)


def insert(fingerprint: str, added: str) -> str:
    """The fingerprint after adding the paragraphs that ``added`` stands for."""
    a, b = decode(fingerprint), decode(added)
    return encode([a[0] + b[0]], [a[1] + b[1]])[0]


def delete(fingerprint: str, removed: str) -> str:
    """The fingerprint after removing the paragraphs that ``removed`` stands for."""
    a, b = decode(fingerprint), decode(removed)
    return encode([a[0] - b[0]], [a[1] - b[1]])[0]


def likeness_of(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of common byte windows, 0 to 1, from rows of likeness lanes.

    Equal lanes give 1, also for two empty texts.
    """
    size = lambda lanes: (lanes.view(np.int32).astype(float) ** 2).sum(axis=1)
    apart, together = size(a - b), size(a) + size(b)
    return np.clip(1 - apart / np.maximum(together, 1), 0, 1)


def with_fingerprints(texts: DataFrame, columns: dict[str, str], compare: dict[str, tuple[str, str]]) -> DataFrame:
    """Replaces text columns by their fingerprints.

    ``columns`` maps each text column to the name of its fingerprint.
    ``compare`` names further columns, each the likeness of two of the text
    columns. Other columns stay as they are.
    """
    rest = [c for c in texts.columns if c not in columns]
    used = sorted({*columns} | {c for pair in compare.values() for c in pair})
    types = [f"`{c}` {texts.schema[c].dataType.simpleString()}" for c in rest]
    kept = {source: name for source, name in columns.items() if name}
    schema = ", ".join([*types, *(f"`{c}` string" for c in kept.values()), *(f"`{c}` double" for c in compare)])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(i, ROWS) for whole in batches for i in range(0, whole.num_rows, ROWS)):
            lanes = {c: fingerprint_arrays(batch.column(c)) for c in used}
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in rest]
                + [pa.array(encode(*lanes[c]), pa.string()) for c in kept]
                + [pa.array(likeness_of(lanes[a][1], lanes[b][1])) for a, b in compare.values()],
                [*rest, *kept.values(), *compare],
            )

    return texts.mapInArrow(compute, schema)
