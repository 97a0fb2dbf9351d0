"""Fingerprints of very long and repetitive texts."""

import pyarrow as pa

from firewatch.llm.fingerprints import fingerprint_arrays, likeness_of


def test_likeness_holds_for_texts_that_repeat_a_lot():
    for n in (30_000, 65_547, 300_000):
        _, lanes = fingerprint_arrays(pa.array(["a" * n, "a" * (n - 9), "word and word\n" * n, "word and word\n" * (n - 9)]))
        assert likeness_of(lanes[:1], lanes[1:2])[0] > 0.99
        assert likeness_of(lanes[2:3], lanes[3:])[0] > 0.99
