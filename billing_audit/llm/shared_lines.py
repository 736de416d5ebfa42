"""Removal of lines that several documents share, such as menus, notices and licences.

Each line is normalised (white space stripped at both ends, A-Z in lower case) and hashed, and the documents of each hash
are counted.  A line of at least ``min_length`` characters that ``min_documents`` or more documents have goes everywhere
but in the document with the largest id; each document is put together again from the places of its other lines.
Everything is built of Spark's own functions, and texts are never grouped: only hashes and places are.

Defined cases: a null or empty text is one empty line; rows with equal id count as one document; rows without an id count
for no line, but lose the lines that others share; further columns are ignored.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billing_audit.llm.frames import documents, looked_up, written

WHITE_SPACE = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """What two lines must have in common to be the same line."""
    key = F.btrim(line, F.lit(WHITE_SPACE))
    # `lower` is quicker, and equal where a line has no other letters than A-Z.
    plain = F.octet_length(key) == F.char_length(key)
    return F.when(plain, F.lower(key)).otherwise(F.translate(key, string.ascii_uppercase, string.ascii_lowercase))


def _row_key(doc_id: str = "doc_id", text: str = "text") -> list[Column]:
    """Tells rows apart by id and text; rows equal in both lose the same lines."""
    content = F.xxhash64(text, doc_id)
    return [F.coalesce(doc_id, content).alias("row"), content.alias("content")]


def _long_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Two hashes (128 bits) and the place of every line that is long enough."""
    lines = docs.select("doc_id", *_row_key(), F.posexplode(F.split("text", "\n")).alias("place", "line"))
    return (
        lines.filter(F.char_length("line") >= min_length)
        .select("doc_id", "row", "content", "place", line_key(F.col("line")).alias("line"))
        .filter(F.char_length("line") >= min_length)
        .select("doc_id", "row", "content", "place", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"))
    )


def shared_lines(docs: DataFrame, min_length: int = 20, min_documents: int = 3) -> DataFrame:
    """``h1``, ``h2`` (hashes of a line), ``documents`` (that have it) and ``last`` (the largest id of them)."""
    lines = _long_lines(docs, min_length).filter("doc_id IS NOT NULL")
    return (
        lines.groupBy("h1", "h2")
        .agg(F.count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("last"))
        .filter(F.col("documents") >= min_documents)
    )


def without_shared_lines(docs: DataFrame, min_length: int = 20, min_documents: int = 3) -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_dropped`` and the remaining ``text`` of every row."""
    docs = documents(docs, "doc_id", "text").withColumn("text", F.coalesce("text", F.lit("")))
    shared = written(shared_lines(docs, min_length, min_documents), "shared-lines")
    dropped = (
        looked_up(_long_lines(docs, min_length), shared, ["h1", "h2"], "documents")
        .filter("found IS NOT NULL AND (doc_id IS NULL OR doc_id <> found.last)")
        .groupBy("row", "content")
        .agg(F.sort_array(F.collect_set("place")).alias("dropped"))
    )

    def between(lines: Column, places: Column) -> Column:
        """The runs of lines between the dropped places."""
        starts = F.concat(F.array(F.lit(0)), F.transform(places, lambda p: p + 1))
        return F.flatten(
            F.transform(starts, lambda s, k: F.slice(lines, s + 1, F.coalesce(F.get(places, k), F.size(lines)) - s))
        )

    lines = F.split("text", "\n")
    return (
        docs.select("doc_id", "text", *_row_key())
        .join(dropped.hint("merge"), ["row", "content"], "left")
        .select(
            "doc_id",
            F.size(lines).cast("long").alias("n_lines"),
            F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
            F.when(F.col("dropped").isNull(), F.col("text"))
            .otherwise(F.array_join(between(lines, F.col("dropped")), "\n"))
            .alias("text"),
        )
    )
