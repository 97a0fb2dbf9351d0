"""The backoff automaton against plain counting of n-grams. All texts are made up."""

import math
import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from firewatch.llm import automaton
from firewatch.llm.automaton import log_probabilities, squeeze, unsqueeze

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
END = None


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)) + [END]


def plain_scores(docs, learned, order):
    """(tokens, known tokens, tokens learned, base score, score) of each text, by recursion."""
    counts = Counter()
    for text in (t for t, l in zip(docs, learned) if l):
        line = [END, *tokens(text)]
        for k in range(1, order + 1):
            counts.update(tuple(line[i : i + k]) for i in range(1 if k == 1 else 0, len(line) - k + 1))
    words = {g: n for g, n in counts.items() if len(g) == 1}
    total = sum(words.values())

    def probability(gram):
        if len(gram) == 1:
            return (counts[gram] + 0.1) / (total + 0.1 * (len(words) + 1))
        state = counts[gram[:-1]]
        if not state:
            return probability(gram[1:])
        left = 2 * state**0.8
        return (counts[gram] + left * probability(gram[1:])) / (state + left)

    out = []
    for text in docs:
        line = [END, *tokens(text)]
        base = [math.log10(probability((w,))) for w in line[1:]]
        score = [math.log10(probability(tuple(line[max(0, i - order + 1) : i + 1]))) for i in range(1, len(line))]
        out.append((len(base), sum((w,) in words for w in line[1:]), total, sum(base), sum(score)))
    return out


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_plain_counting(spark, monkeypatch, order):
    monkeypatch.setattr(automaton, "SHARD_BYTES", 2000)
    rng = random.Random(order)
    words = ["The", "the", "é", "É", "a b", "x.", "漢字", "old", "new", "sea"]
    docs = [" ".join(rng.choice(words) for _ in range(rng.randrange(30))) for _ in range(120)]
    docs += [None, "", " \n", "one", "never seen", "the " * 3000, docs[3], docs[3]]
    learned = [i % 5 != 0 for i in range(len(docs))]
    table = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(docs)], "doc_id long, text string, score double")
    got = log_probabilities(table.repartition(4), F.col("doc_id") % 5 != 0, order).orderBy("doc_id").collect()
    assert len(got) == len(docs)
    for row, expected in zip(got, plain_scores(docs, learned, order)):
        assert tuple(row)[1:4] == expected[:3]
        assert tuple(row)[4:] == pytest.approx(expected[3:])


def test_learning_from_nothing(spark):
    schema = "doc_id long, text string"
    row = log_probabilities(spark.createDataFrame([(None, "a b")], schema), F.col("doc_id") > 0).first()
    assert tuple(row) == (None, 3, 0, 0, 0.0, 0.0)
    assert log_probabilities(spark.createDataFrame([], schema), F.lit(True)).count() == 0


def test_numbers_survive_squeezing():
    for numbers in (np.zeros(0, np.uint64), np.array([0, 1, 2**64 - 1, 5], np.uint64)):
        assert unsqueeze(squeeze(numbers), len(numbers)).tolist() == numbers.tolist()
