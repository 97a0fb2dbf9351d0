"""Jobs over the text tables of a folder, one function (spark, folder) each.

A folder holds ``documents``, ``labels``, ``pages`` and ``embeddings`` as
``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firewatch.llm.automaton import log_probabilities
from firewatch.llm.codebooks import compress, digest
from firewatch.llm.divergence import source_divergence
from firewatch.llm.language import fit_languages, predict_languages
from firewatch.llm.maintext import extract_main_text
from firewatch.llm.mixing import mix_sources
from firewatch.llm.packing import pack_documents
from firewatch.llm.quality import fit_quality
from firewatch.llm.scoring import in_fold, scored
from firewatch.llm.search import top_k, whole_numbers
from firewatch.llm.simhash import near_duplicates
from firewatch.llm.toxicity import fit_toxicity

#: A text is good from this probability on.
GOOD = 0.7
#: A text is toxic from this probability on.
TOXIC = 0.5


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def labels_to_learn(spark: SparkSession, folder: str, column: str, parts: int, held_out: int) -> DataFrame:
    """(doc_id, label) of the labelled documents outside the held-out fold."""
    labels = table(spark, folder, "labels").where(~in_fold(F.col("doc_id"), parts, held_out))
    return labels.select("doc_id", F.col(column).alias("label"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being good text, learned from three
    quarters of the labels; the rest is marked ``held_out`` for evaluation."""
    docs = table(spark, folder, "documents")
    model = fit_quality(docs, labels_to_learn(spark, folder, "quality", 4, 2))
    return scored(docs, model).select(
        "doc_id", in_fold(F.col("doc_id"), 4, 2).alias("held_out"), "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic, learned from four fifths
    of the toxic labels and unlabelled text; the rest is ``held_out``."""
    docs = table(spark, folder, "documents")
    learned = docs.where(~in_fold(F.col("doc_id"), 5, 0))
    model = fit_toxicity(learned, labels_to_learn(spark, folder, "toxic", 5, 0))
    return scored(docs, model).select(
        "doc_id", in_fold(F.col("doc_id"), 5, 0).alias("held_out"), "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from three quarters of the documents."""
    docs = table(spark, folder, "documents")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    model = fit_languages(docs.where(~held_out))
    return predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest document id of its
    group of near duplicates."""
    found = near_duplicates(table(spark, folder, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def mixed_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of 150 % of all words takes."""
    mix = mix_sources(table(spark, folder, "documents"), share=1.5, most=2.0)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces, packed into sequences of at most 2048 tokens.

    A checksum stands for the token ids of a piece.
    """
    return pack_documents(table(spark, folder, "documents"), word_tokenizer_file(), capacity=2048, with_ids=False)


def word_tokenizer_file() -> str:
    """The vocabulary with word ends in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = whole_numbers(table(spark, folder, "embeddings"), scale=256)
    return top_k(vectors, F.col("vec_id") % 50 == 0, k=5)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_main_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as a code of eight indexes, with its error, that of all
    vectors with its label, and a checksum of the codebooks."""
    coded, books = compress(table(spark, folder, "embeddings"), scale=4096, parts=8, entries=16, rounds=6)
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("code", lambda i: F.lower(F.lpad(F.hex(i), 2, "0"))), "")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256"))


def source_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """How far every source of a language is from each other source, and the
    terms that set it apart from its language."""
    return source_divergence(table(spark, folder, "documents"), ranks=200, least_documents=3)


def text_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log-probability under a model of nine tenths of the
    documents; the rest is ``held_out``."""
    docs = table(spark, folder, "documents")
    scores = log_probabilities(docs, ~in_fold(F.col("doc_id"), 10, 0), order=3)
    return scores.select("doc_id", in_fold(F.col("doc_id"), 10, 0).alias("held_out"), *scores.columns[1:])
