"""From raw documents to packed training sequences.

Toxic and poor documents go first, then all but one of each group of near
duplicates. What is left is mixed by source and packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firewatch.llm.jobs import GOOD, TOXIC, labels_to_learn, table, word_tokenizer_file
from firewatch.llm.mixing import mixed_documents
from firewatch.llm.packing import pack_documents
from firewatch.llm.quality import fit_quality
from firewatch.llm.scoring import kept
from firewatch.llm.simhash import drop_near_duplicates
from firewatch.llm.toxicity import fit_toxicity
from firewatch.plans.workspace import new_workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    model = fit_toxicity(docs, labels_to_learn(spark, folder, "toxic", 5, 0))
    return kept(docs, model, lambda scores: scores < TOXIC)


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier takes for good."""
    model = fit_quality(docs, labels_to_learn(spark, folder, "quality", 4, 2))
    return kept(docs, model, lambda scores: scores >= GOOD)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that each source's share takes, some of them twice."""
    return mixed_documents(docs, share=1.5, most=2.0)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents as token ids and their places in sequences of 2048 tokens."""
    return pack_documents(docs, word_tokenizer_file(), capacity=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near duplicates", drop_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents; each result is stored."""
    docs, workspace = table(spark, folder, "documents"), new_workspace(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{workspace}/{i}")
        docs = spark.read.parquet(f"{workspace}/{i}")
    return docs
