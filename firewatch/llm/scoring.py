"""Applying a text model to a table of documents.

A model has ``score(texts) -> array``, which scores an Arrow column of texts.
Models are bounded in size and travel with the task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Whole documents that a worker selects and returns at once.
ROWS = 1_000


class TextModel(Protocol):
    def score(self, texts: pa.Array) -> np.ndarray: ...


def in_fold(doc_id: Column, parts: int, part: int) -> Column:
    """Whether crc32 of the id written as text leaves remainder ``part``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts == part


def scored(docs: DataFrame, model: TextModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, score) of every document. Other columns are not read."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.score(batch.column(1)), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], [id_column, "score"])

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(score, f"`{id_column}` {id_type}, score double")


def kept(
    docs: DataFrame, model: TextModel, keep: Callable[[np.ndarray], np.ndarray], text_column: str = "text"
) -> DataFrame:
    """The documents whose score ``keep`` accepts, with all their columns.

    Rows are dropped where they are read, so no text is shuffled.
    """
    at = docs.columns.index(text_column)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, len(whole), ROWS):
                batch = whole.slice(first, ROWS)
                yield batch.filter(pa.array(keep(model.score(batch.column(at)))))

    return docs.mapInArrow(select, docs.schema)
