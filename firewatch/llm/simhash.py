"""Near-duplicate documents by SimHash fingerprints and pivot distances.

Two fingerprints that differ in at most d bits also differ by at most d in
their distance to any third fingerprint. So each fingerprint gets a table of
its distances to many reference fingerprints (pivots); a pair whose tables
differ by more than d anywhere is discarded, and survivors are verified.

Only fingerprints that agree on all but d groups of bits are ever compared:
any true pair agrees on at least one such choice. Choices that collect many
fingerprints are refined by groups of the remaining bits, so no task gets a
large group and no pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firewatch.operators.graph import components
from firewatch.plans.workspace import Rounds, numbered

BITS = 64
SEED = 42
#: Random reference fingerprints.
PIVOTS = np.random.default_rng(5).integers(0, 2**64, 16, dtype=np.uint64)
#: Fingerprints compared in one group at most, unless refined groups are smaller anyway.
GROUP_SIZE = 2048


def simhash(text: bytes, shingle_words: int) -> int:
    """Fingerprint of a text's word shingles, repeats counted; 0 without words.

    A-Z are lower-cased and words split at ASCII white space. A text with fewer
    words than a shingle is a single shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    ones, n = np.zeros(BITS, np.int64), max(len(words) - shingle_words + 1, 1)
    for first in range(0, n, 1 << 16):  # bounds memory for very long texts
        last = min(first + (1 << 16), n)
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), SEED) for i in range(first, last)]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fp) with the fingerprint's 64 bits as a signed long. Null texts count as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            values = np.array([simhash(t.as_py() or b"", shingle_words) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fp"])

    return docs.select("doc_id", "text").mapInArrow(compute, "doc_id long, fp long")


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def block_masks(free: list[int], fixed: int, max_bits: int, groups: int) -> list[tuple[int, list[int]]]:
    """Masks that fix ``fixed`` and all but ``max_bits`` groups of the free bits.

    Each comes with the bits that it leaves free.
    """
    parts = [free[i::groups] for i in range(groups)]
    out = []
    for loose in combinations(range(groups), max_bits):
        bits = [b for i in range(groups) if i not in loose for b in parts[i]]
        out.append((fixed | sum(1 << b for b in bits), [b for i in loose for b in parts[i]]))
    return out


def near_links(members: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect a group's fingerprints exactly as all its near pairs would."""
    table = np.bitwise_count(members[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    order = np.argsort(table[:, 0], kind="stable")
    members, table = members[order], table[order]
    until = np.searchsorted(table[:, 0], table[:, 0] + max_bits, "right")
    root = np.arange(len(members))
    links = []
    for i, end in enumerate(until):
        near = i + 1 + np.flatnonzero(np.abs(table[i + 1 : end] - table[i]).max(axis=1, initial=0) <= max_bits)
        near = near[np.bitwise_count(members[near] ^ members[i]) <= max_bits]
        for r in np.unique(root[near]):
            if r != root[i]:
                j = near[root[near] == r][0]
                links.append((int(members[i]), int(members[j])))
                root[root == r] = root[i]
    return links


def _links_within(rows: DataFrame, max_bits: int) -> DataFrame:
    """(src, dst) links among the fingerprints that share (mask, key)."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x for m in batch.column(0) for x in near_links(np.array(m.as_py(), np.int64).view(np.uint64), max_bits)]
            ends = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["src", "dst"])

    groups = rows.groupBy("mask", "key").agg(F.collect_list("fp").alias("members")).where(F.size("members") > 1)
    return groups.select("members").mapInArrow(link, "src long, dst long")


def similar_fingerprints(distinct: DataFrame, max_bits: int, rounds: Rounds) -> DataFrame:
    """(src, dst) links that connect distinct fingerprints ``fp`` as all pairs
    at ``max_bits`` differing bits or fewer would."""
    coarse = block_masks(list(range(BITS)), 0, max_bits, max_bits + 2)
    fine = {_signed(m): [_signed(x) for x, _ in block_masks(free, m, max_bits, max_bits + 6)] for m, free in coarse}

    def dealt(rows: DataFrame, masks) -> DataFrame:
        rows = rows.select("fp", F.explode(masks).alias("mask"))
        return rows.withColumn("key", F.col("fp").bitwiseAND(F.col("mask")))

    rows = dealt(distinct, F.array(*map(F.lit, fine)))
    large = rounds.keep(rows.groupBy("mask", "key").count().where(F.col("count") > GROUP_SIZE).drop("count"))
    refine = F.create_map(*[x for m, more in fine.items() for x in (F.lit(m), F.array(*map(F.lit, more)))])
    refined = dealt(rows.join(large, ["mask", "key"], "left_semi"), refine[F.col("mask")]).distinct()
    small = rows.join(large, ["mask", "key"], "left_anti")
    return _links_within(small, max_bits).union(_links_within(refined, max_bits))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fp, component_id) of every document.

    ``component_id`` is the smallest doc_id reachable over links between
    fingerprints that differ in at most ``max_bits`` bits. Repeated rows of an
    id stay repeated.
    """
    rounds = Rounds(docs.sparkSession, "near_duplicates")
    hashed = rounds.keep(fingerprints(docs, shingle_words))
    classes = rounds.keep(hashed.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    linked = components(similar_fingerprints(classes.select("fp"), max_bits, rounds))
    classes = classes.join(linked.withColumnRenamed("v", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp"))
    smallest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = classes.join(smallest, "component").select("fp", "component_id")
    return hashed.join(classes, "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id.

    Rows are told apart also where their ids are null or repeated; a null id
    comes last.
    """
    rounds = Rounds(docs.sparkSession, "drop_near_duplicates")
    rows = rounds.keep(numbered(docs))
    found = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), shingle_words, max_bits)
    found = rounds.keep(found.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    kept = found.groupBy("component_id").agg(first.alias("_row")).select("_row")
    dropped = rounds.keep(found.select("_row").join(kept, "_row", "left_anti"))
    return rows.join(dropped, "_row", "left_anti").select(docs.columns)
