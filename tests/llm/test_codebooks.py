"""Vector codes against a plain loop over whole numbers. All vectors are made up."""

import math
import random

import numpy as np

from firewatch.llm.codebooks import compress, nearest, sequency_order, walsh_hadamard


def plain_codes(rows, scale, parts, entries, rounds):
    """(codes and error by id, codebooks), one distance at a time."""
    kept = sorted((i, [math.floor(scale * x) for x in v]) for i, v in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    size = len(kept[0][1]) // parts
    cut = [(i, [v[p * size : (p + 1) * size] for p in range(parts)]) for i, v in kept]
    books = [[v[p] for _, v in cut[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))

    def best(part, book):
        return min((distance(part, entry), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for _, v in cut:
                members.setdefault(best(v[p], books[p])[1], []).append(v[p])
            books[p] = [[sum(c) // len(c) for c in zip(*members[i])] if i in members else entry
                        for i, entry in enumerate(books[p])]
    found = {i: [best(v[p], books[p]) for p in range(parts)] for i, v in cut}
    return {i: ([b[1] for b in f], sum(b[0] for b in f)) for i, f in found.items()}, books


def test_transform_keeps_distances_and_orders_by_sign_changes():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-5000, 5000, (2, 7, 6))
    assert ((walsh_hadamard(a) - walsh_hadamard(b)) ** 2).sum(1).tolist() == (8 * ((a - b) ** 2).sum(1)).tolist()
    patterns = walsh_hadamard(np.eye(16, dtype=np.int64)).T
    assert [int((np.diff(row) != 0).sum()) for row in patterns] == list(range(16))
    assert sorted(sequency_order(1)) == [0]


def test_nearest_entry_takes_the_lower_index_of_ties():
    entries = np.array([[9, 9, 9], [1, 0, 0], [0, 1, 0], [1, 0, 0]])
    index, distance = nearest(np.array([[0, 0, 0], [1, 0, 0], [9, 9, 8]]), entries)
    assert index.tolist() == [1, 1, 0] and distance.tolist() == [1, 0, 1]


def test_codes_match_a_plain_loop(spark):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 1) + i % 5 for _ in range(12)]) for i in range(300)]
    rows += [(400 + i, rows[7][1]) for i in range(20)]
    odd = [(-1, None), (-2, [None] * 12), (-3, [float("nan")] * 12), (-4, [float("inf")] + [0.0] * 11)]
    table = spark.createDataFrame([(i, v, "kept") for i, v in rows + odd], "vec_id long, embedding array<double>, error string")
    coded, books = compress(table.repartition(5), scale=64, parts=4, entries=16, rounds=6)
    expected, expected_books = plain_codes(rows + odd, 64, 4, 16, 6)
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == expected
    assert [b.tolist() for b in books] == expected_books


def test_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    coded, books = compress(spark.createDataFrame([(1, [1.0] * 8, None), (None, [2.0] * 8, 3)], schema))
    assert sorted((r.code, r.error, r.label) for r in coded.collect()) == [([0] * 8, 0, None), ([1] * 8, 0, 3)]
    coded, books = compress(spark.createDataFrame([(1, None, 1)], schema))
    assert coded.count() == 0 and books == []
