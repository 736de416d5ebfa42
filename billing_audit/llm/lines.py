"""Quality rules for web text: per-document measures and lines that too many documents of a host share.

Menus, notices and licences repeat on every page of a host.  Each line is normalised (lower case, digits as 0, single
blanks) and hashed; a line that more than ``max_documents`` documents of one host have is removed everywhere but in the
first of them, so that one copy of the text survives.  A document that loses more than ``max_removed`` of its words
that way is rejected.  Everything is built of Spark's own functions.

Defined cases: a null text counts as empty and fails the base rules; documents without a host form one host; rows with
equal id count as one document, whose lines are taken together; a row without an id keeps its lines; further columns
are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billing_audit.llm.frames import documents

BLANKS = r"[\x20\x09-\x0D]+"
NOT_BLANK = r"[^\x20\x09-\x0D]"
NOT_SYMBOL = r"[^#*$%&|<>]+"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    return F.filter(F.split(text, BLANKS), lambda w: w != "")


def repeated_words(tokens: Column) -> Column:
    """Words that lie in a window of three words which the text has twice or more."""

    def covered(windows: Column) -> Column:
        # Sorted by hash, equal windows are neighbours; sorted by place, each one covers up to the next.
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        places = _let(
            ordered,
            lambda s: F.sort_array(
                F.transform(
                    F.filter(
                        s,
                        lambda x, k: F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False))
                        | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False)),
                    ),
                    lambda x: x["i"],
                )
            ),
        )
        gaps = _let(places, lambda p: F.transform(p, lambda at, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - at, F.lit(3)))))
        return F.aggregate(gaps, F.lit(0), lambda total, x: total + x)

    def count(w: Column) -> Column:
        windows = F.transform(
            F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
        )
        return F.when(F.size(w) < 4, 0).otherwise(
            _let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
        )

    return _let(tokens, count)


def measures(text: Column) -> Column:
    """Word and line counts of a text, as one struct."""
    with_words = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_BLANK))
    return _let(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.char_length(F.regexp_replace(text, NOT_SYMBOL, "")).cast("long").alias("n_symbols"),
            _let(with_words, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
        ),
    )


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.regexp_replace(F.regexp_replace(F.lower(F.btrim(line)), r"\d", "0"), BLANKS, " "))


def _lines(docs: DataFrame) -> DataFrame:
    """The lines with words of each document: ``doc_id``, ``host``, ``line`` (hash), ``n`` (words)."""
    line = F.explode(F.split("text", "\n"))
    return (
        docs.filter("doc_id IS NOT NULL")
        .select("doc_id", "host", line.alias("line"))
        .filter(F.col("line").rlike(NOT_BLANK))
        .select("doc_id", "host", _line_hash(F.col("line")).alias("line"), F.size(words(F.col("line"))).alias("n"))
    )


def filtered(docs: DataFrame, max_documents: int = 20, max_removed: float = 0.7) -> DataFrame:
    """Measures and verdict for every document, and its text without the lines removed.

    Returns ``doc_id``, the columns of :func:`measures`, ``n_removed_words``, ``base_failed`` (under 50 words, or more
    than half of them in repeated windows), ``kept`` and ``text``.
    """
    docs = documents(docs, "doc_id", "text", "source").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("source", F.lit("")).alias("host")
    )
    lines = _lines(docs).groupBy("doc_id", "host", "line").agg(F.sum("n").alias("n"))
    frequent = (
        lines.groupBy("host", "line")
        .agg(F.count(F.lit(1)).alias("documents"), F.min("doc_id").alias("first"))
        .filter(F.col("documents") > max_documents)
    )
    removed = (
        lines.join(frequent.hint("merge"), ["host", "line"])
        .filter("doc_id <> first")
        .groupBy("doc_id")
        .agg(F.sum("n").alias("n_removed_words"), F.collect_set("line").alias("removed"))
    )
    scored = docs.select("doc_id", "text", measures(F.col("text")).alias("m")).select("doc_id", "text", "m.*")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    lost = F.coalesce("n_removed_words", F.lit(0))
    left = F.filter(
        F.split("text", "\n"), lambda line: ~F.coalesce(F.array_contains("removed", _line_hash(line)), F.lit(False))
    )
    return scored.join(removed.hint("merge"), "doc_id", "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        lost.alias("n_removed_words"),
        failed.alias("base_failed"),
        (~failed & (lost <= max_removed * F.col("n_words"))).alias("kept"),
        F.array_join(left, "\n").alias("text"),
    )
