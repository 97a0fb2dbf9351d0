"""Source divergence against plain counting. All texts are made up."""

import random
import re
import string
from collections import Counter

from firewatch.llm.divergence import source_divergence

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain_divergence(docs, ranks, least_documents):
    """The same result, term by term."""
    groups, documents = {}, {}
    for text, lang, source in docs:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        groups.setdefault((lang or "", source or ""), Counter()).update(found)
        documents.setdefault(lang or "", Counter()).update(set(found))
    rows = []
    for lang, seen in documents.items():
        terms = [t for t, n in seen.items() if n >= least_documents]
        own = {s: c for (l, s), c in groups.items() if l == lang}
        whole = sum(own.values(), Counter())

        def shares(counts):
            size = sum(counts[t] for t in terms)
            return {t: 1 + 10**9 * (counts[t] + 1) // (size + len(terms)) for t in terms}

        p, q = {s: shares(c) for s, c in own.items()}, shares(whole)
        f = lambda a, b: (a - b) ** 2 // b
        for source in own:
            pairs = [(-sum(f(p[source][t], p[o][t]) for t in terms), o.encode()) for o in own if o != source]
            best = [(-f(p[source][t], q[t]), t.encode()) for t in terms if own[source][t] and p[source][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(best)[:ranks])):
                rows += [(lang, source, part, item.decode(), -v, i) for i, (v, item) in enumerate(found, 1)]
    return sorted(rows)


def found(spark, docs, **settings):
    table = spark.createDataFrame(docs, "text string, lang string, source string").selectExpr("*", "1 as value", "'x' as term")
    return sorted(map(tuple, source_divergence(table.repartition(3), **settings).collect()))


def test_matches_plain_counting(spark):
    rng = random.Random(2)
    words = ["Été", "été", "naïve", "zoo", "Zoo", "a1b", "漢字", "x-ray", "don't", "😀"] + [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(9) for j in range(9)]
    docs = [(" ".join(rng.choice(words[i % 7 :]) for _ in range(rng.randrange(40))), rng.choice(["en", "fr", None]),
             rng.choice(["a", "b", "é", None])) for i in range(200)]
    docs += [(None, "de", "a"), ("alone", "de", "b"), ("", None, None), ("zoo " * 2000, "fr", "b"), docs[0], docs[0]]
    assert found(spark, docs, ranks=12, least_documents=3) == plain_divergence(docs, 12, 3)


def test_no_documents_and_no_terms(spark):
    assert found(spark, []) == []
    assert found(spark, [(None, "en", "a"), ("1 2", "en", "b")]) == [("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]
