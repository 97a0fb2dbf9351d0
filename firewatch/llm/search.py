"""Exact top-k search by inner product with MaxScore pruning.

Each vector component is a term and its values over a shard of vectors are the
term's postings. The largest contribution a term can make bounds it. Terms are
split where the bounds of the rest no longer reach the k-th best score: the
essential terms are traversed for all vectors, and the others are probed only
for vectors that can still compete. Shards are searched on their own and their
best results merged, so no task sees more than one shard and one query block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firewatch.plans.workspace import Rounds

SHARD_ROWS = 50_000
BLOCK_QUERIES = 10_000
#: Terms traversed before the first threshold is set.
FIRST_TERMS = 8


def whole_numbers(vectors: DataFrame, scale: int, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(vec_id, vector) with each component x as floor(scale * x).

    Vectors that are null or hold null, NaN or infinite components are left out.
    """
    usable = F.forall(vector_column, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    scaled = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale))
    return vectors.where(usable).select(F.col(id_column).alias("vec_id"), scaled.alias("vector"))


def best_in_shard(query: np.ndarray, postings: np.ndarray, low: np.ndarray, high: np.ndarray, k: int,
                  own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position, score) of at least the k best vectors of a shard, ties included.

    ``postings`` has a row per term; ``low`` and ``high`` are each term's least
    and greatest value. Positions in ``own`` take no part.
    """
    bounds = np.maximum(query * low, query * high)
    order = np.argsort(-bounds, kind="stable")
    rest = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)  # rest[i]: most that terms from i on can add
    alive = np.delete(np.arange(postings.shape[1]), own)
    if len(alive) <= k:
        return alive, query @ postings[:, alive]
    partial = np.zeros(postings.shape[1], postings.dtype)
    done = min(FIRST_TERMS, len(query))
    for term in order[:done]:
        partial += query[term] * postings[term]
    leading = alive[np.argpartition(partial[alive], -k)[-k:]]
    threshold = (query @ postings[:, leading]).min()
    while done < len(query) and rest[done] >= threshold:  # essential terms
        partial += query[order[done]] * postings[order[done]]
        done += 1
    scores = partial[alive]
    while True:
        near = scores + rest[done] >= threshold
        alive, scores = alive[near], scores[near]
        if done == len(query):
            return alive, scores
        scores = scores + query[order[done]] * postings[order[done], alive]
        done += 1


def _as_matrix(vectors: pa.ChunkedArray, exact_float: bool) -> np.ndarray:
    rows = vectors.combine_chunks()
    matrix = rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
    return matrix.astype(np.float64) if exact_float else matrix


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best other vectors of each query.

    ``vectors`` has (vec_id, vector of whole numbers) and ``is_query`` picks the
    queries. Ties go to the smaller vec_id. Only vectors of equal length are
    compared. A query with fewer than k others gets them all.
    """
    rounds = Rounds(vectors.sparkSession, "top_k")
    stored = rounds.keep(vectors.select("vec_id", "vector", F.size("vector").alias("terms"), is_query.alias("asks")))
    rows, asking = stored.agg(F.count("*"), F.coalesce(F.sum(F.col("asks").cast("int")), F.lit(0))).first()
    shards, blocks = -(-rows // SHARD_ROWS) or 1, -(-asking // BLOCK_QUERIES) or 1

    def dealt(table: DataFrame, own: str, n: int, others: str, n_others: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_others - 1).cast("long"))).alias(others)
        return table.select("vec_id", "vector", "terms", F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias(own), every)

    def search(queries: pa.Table, shard: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(shard) and queries["terms"][0].as_py():
            asked, held = (_as_matrix(t["vector"], False) for t in (queries, shard))
            largest = float(np.abs(asked).max()) * float(np.abs(held).max()) * asked.shape[1]
            asked, held = (_as_matrix(t["vector"], largest < 2**53) for t in (queries, shard))
            ids, postings = shard["vec_id"].to_numpy(), np.ascontiguousarray(held.T)
            low, high = postings.min(axis=1), postings.max(axis=1)
            for query_id, query in zip(queries["vec_id"].to_numpy(), asked):
                at, scores = best_in_shard(query, postings, low, high, k, np.flatnonzero(ids == query_id))
                best = np.lexsort((ids[at], -scores))[:k]
                found.append((np.full(len(best), query_id), ids[at[best]], scores[best].astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(["query_id", "vec_id", "score"], columns)))

    keys = ["terms", "block", "shard"]
    queries = dealt(stored.where("asks"), "block", blocks, "shard", shards).groupBy(*keys)
    found = queries.cogroup(dealt(stored, "shard", shards, "block", blocks).groupBy(*keys)).applyInArrow(
        search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
