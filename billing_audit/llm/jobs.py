"""Ready-to-run text jobs ``(spark, folder) -> DataFrame`` over a folder of Parquet tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billing_audit.llm import (
    alignment,
    benchmarks,
    language,
    lines,
    markov,
    packing,
    passages,
    prefixes,
    private,
    shared_lines,
    similar,
    toxicity,
    warc,
)
from billing_audit.llm.frames import read
from billing_audit.storage import new_folder


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents after removal of every passage of 20 or more words that stands earlier in the corpus."""
    kept = passages.without_repeated_passages(read(spark, folder, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar.similar_groups(read(spark, folder, "documents"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with the share of each item that the document has."""
    return benchmarks.contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document, and whether it stays after removal of lines that its host repeats."""
    return lines.filtered(read(spark, folder, "documents")).drop("text", "n_removed_words")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut and packed into sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.packed_documents(read(spark, folder, "documents"), tokenizer, length=4096, end=2)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all web pages to WARC archives, equal ones once, and list the records read back from there."""
    warc.register(spark)
    archive = new_folder(spark, "warc")
    now = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    warc.archived_pages(read(spark, folder, "pages"), now).write.format("warc").mode("append").save(archive)
    columns = "record_id string, record_type string, payload_digest string, refers_to string, payload_length long"
    records = spark.read.format("warc").schema(columns).option("verify", "true").load(archive)
    page = F.regexp_extract("record_id", r"(-?\d+)$", 1).cast("long")
    holder = F.regexp_extract("refers_to", r"(-?\d+)$", 1).cast("long")
    return records.select(
        page.alias("page_id"),
        F.col("payload_length").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        holder.alias("refers_to"),
    )


def _fold(folds: int) -> Column:
    """The part of the corpus that a document belongs to when models are tested on documents they have not seen."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by models that learned from three quarters of them."""
    docs = read(spark, folder, "documents")
    model = language.learned_model(docs.filter(_fold(4) != 2))
    found = language.identified(docs, model)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "accepted")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, by a classifier that learned from three quarters of the labels."""
    docs = read(spark, folder, "documents")
    model = toxicity.learned_model(docs, read(spark, folder, "labels").filter(_fold(4) != 2))
    return toxicity.scored(docs, model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is by a hidden Markov model that learned from four fifths of them."""
    docs = read(spark, folder, "documents")
    model, rare = markov.learned_model(docs.filter(_fold(5) != 1))
    return markov.scored(docs, model, rare).withColumn("held_out", _fold(5) == 1)


def anonymous_documents(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """All documents with personal data and secrets replaced by surrogates; ``key`` defaults to ``SURROGATE_KEY``."""
    return private.anonymised(read(spark, folder, "documents"), key or private.secret_key())


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer cover every document."""
    first, second = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    return alignment.aligned(read(spark, folder, "documents"), first, second)


def unshared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents after removal of every longer line that three or more of them share."""
    kept = shared_lines.without_shared_lines(read(spark, folder, "documents"), min_length=20, min_documents=3)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The tree of conversation beginnings, with a hash of the conversations that end at each node."""
    nodes, ends = prefixes.prefix_tree(turns, conversations)
    return nodes.join(prefixes.end_digests(ends).hint("merge"), prefixes.NODE, "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
