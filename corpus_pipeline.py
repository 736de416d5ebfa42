"""Turns raw documents into packed training sequences.

Each stage takes the documents that the one before kept and returns those it keeps, with the columns of the documents
table; the last one returns the pieces of documents with their places in training sequences.  Between stages the
documents are written and read again, so a lost executor never costs more than a part of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billing_audit.llm import benchmarks, language, packing, private, similar
from billing_audit.llm.frames import read, written


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that read like one of the languages of the corpus."""
    return language.accepted(docs, language.learned_model(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Ids may repeat or be missing, so documents are told apart by id and text.  Of rows equal in both, one stays.
    """
    keyed = docs.withColumn("_key", F.xxhash64("text", "doc_id"))
    groups = similar.similar_groups(keyed.select(F.col("_key").alias("doc_id"), "text"))
    ids = keyed.select("_key", "doc_id").groupBy("_key").agg(F.min("doc_id").alias("id"))
    members = groups.select(F.col("doc_id").alias("_key"), "component_id").distinct().join(ids, "_key")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "_key")).alias("first"))
    kept = first.select("first._key")
    return keyed.join(kept.hint("merge"), "_key", "left_semi").dropDuplicates(["_key"]).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the ``benchmark`` table."""
    found = benchmarks.contaminated(docs, read(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data and secrets; set SURROGATE_KEY to a secret of your own to keep surrogates between runs."""
    anonymous = private.anonymised(docs, private.secret_key())
    return anonymous.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else anonymous


def in_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise and pack into sequences of 4096 tokens."""
    return packing.packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each),
    ("benchmarks", without_benchmarks),
    ("personal data", without_personal_data),
    ("packing", in_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
