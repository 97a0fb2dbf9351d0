"""Memory that measuring texts takes; the texts are made up for the test."""

import tracemalloc

import pyarrow as pa

from firewatch.llm.quality import statistics


def test_statistics_take_little_memory_beside_the_texts():
    texts = pa.array([f"Made-up text {i}, with some words in it. " * 50 for i in range(2_000)])
    statistics(texts[:1])
    tracemalloc.start()
    try:
        statistics(texts)
        assert tracemalloc.get_traced_memory()[1] < 24 << 20
    finally:
        tracemalloc.stop()
