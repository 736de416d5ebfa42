"""Removing passages that an earlier document, or an earlier place of the same document, already has.

Every run of ``window`` words is hashed (Rabin-Karp).  A word goes if some window that covers it also starts earlier:
in a document with a smaller id, or further ahead in the same one.  Overlapping repeated windows merge into maximal
intervals.  The hashes have 64 bits.

Counting a hash for each word of the corpus would shuffle more bytes than the corpus has.  So each window first names
its *anchor*, the smallest hash among its runs of ``ANCHOR`` words.  Equal windows have equal anchors, and neighbours
mostly share theirs, so about a seventh of the hashes tells which windows can repeat at all; only those are counted.
Before each shuffle, equal hashes of one chunk of text are reduced to one row, so a passage that a third of all
documents share reaches its task once per chunk, not once per document.

Defined cases: a null or blank text has no words and stays as it is (as an empty text); texts shorter than a window
lose nothing; rows with equal id and text get equal results; a row without an id is compared with nothing and loses
nothing; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billing_audit.llm.frames import documents, map_batches
from billing_audit.llm.tokens import Words, chunks, mix, window_hashes, window_starts, words_of

#: Words in the runs that windows are anchored by.
ANCHOR = 8


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each ``width`` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the anchor-length runs; start of each window; the anchor of each window."""
    anchor = min(ANCHOR, window)
    runs = window_hashes(words.hashes, anchor)
    starts = window_starts(words.bounds, window)
    if not len(starts):
        return runs, starts, runs[:0]
    return runs, starts, _sliding(runs, window - anchor + 1, np.minimum)[starts]


def _first_of_each(sorted_values: np.ndarray) -> np.ndarray:
    return np.r_[True, sorted_values[1:] != sorted_values[:-1]] if len(sorted_values) else np.zeros(0, bool)


def _anchor_rows(batch: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    """For each anchor in a chunk of text: the documents that have it, and whether it stands there twice already."""
    for chunk in chunks(batch):
        words = words_of(chunk.column("text"))
        runs, starts, anchors = _anchors(words, window)
        if not len(starts):
            continue
        # A run is the anchor of some window if no window over it has a smaller one.
        span = window - min(ANCHOR, window) + 1
        best = np.zeros(len(runs) + 2 * (span - 1), np.uint64)
        best[starts + span - 1] = anchors
        at = np.flatnonzero(_sliding(best, span, np.maximum)[: len(runs)] == runs)
        owners = np.searchsorted(words.bounds, at, side="right") - 1
        order = np.lexsort((owners, runs[at]))
        values, owners = runs[at][order], owners[order]
        first = _first_of_each(values)
        groups = np.cumsum(first) - 1
        fresh = first | _first_of_each(owners)
        ids = chunk.column("doc_id").take(pa.array(owners[fresh]))
        bounds = np.r_[0, np.cumsum(np.bincount(groups[fresh], minlength=groups[-1] + 1))].astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(values[first].view(np.int64)),
                pa.ListArray.from_arrays(pa.array(bounds), ids),
                pa.array(np.bincount(groups) > 1),
            ],
            ["anchor", "doc_ids", "twice"],
        )


def _window_rows(batch: pa.RecordBatch, window: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Windows whose anchor repeats: the earliest of each hash in the chunk, and intervals of all later ones.

    Rows hold all windows of a chunk with one remainder of the hash, so that little but the hashes is shuffled.
    """
    for chunk in chunks(batch):
        words = words_of(chunk.column("text"))
        _, starts, anchors = _anchors(words, window)
        owners = np.searchsorted(words.bounds, starts, side="right") - 1
        marks = chunk.column("anchors")
        marked = np.repeat(np.arange(chunk.num_rows), pc.fill_null(pc.list_value_length(marks), 0).to_numpy())
        marks = marks.flatten().to_numpy().view(np.uint64)
        salt = mix(np.arange(chunk.num_rows, dtype=np.uint64) + np.uint64(1))
        here = np.isin(anchors ^ salt[owners], marks ^ salt[marked])
        starts, owners = starts[here], owners[here]
        if not len(starts):
            continue
        hashes = window_hashes(words.hashes, window)[starts]
        ids = chunk.column("doc_id").to_numpy()
        places = starts - words.bounds[owners]
        order = np.lexsort((places, ids[owners], hashes))
        hashes, places, owners = hashes[order], places[order], owners[order]
        first = _first_of_each(hashes)
        lengths = np.full(first.sum(), window)
        yield _packed(hashes[first], ids[owners[first]], places[first], lengths, False, buckets)
        # Later ones are repeats whatever other chunks hold: merge them now.  Equal rows have no earlier one.
        lead = np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))
        later = (places != places[lead]) | (ids[owners] != ids[owners[lead]])
        order = np.lexsort((places[later], owners[later]))
        places, owners = places[later][order], owners[later][order]
        if len(places):
            begin = np.r_[True, (owners[1:] != owners[:-1]) | (places[1:] > places[:-1] + window)]
            end = np.r_[begin[1:], True]
            ids, lengths = ids[owners[begin]], places[end] + window - places[begin]
            own = mix(ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + places[begin].astype(np.uint64))
            yield _packed(own, ids, places[begin], lengths, True, buckets)


def _packed(
    hashes: np.ndarray, ids: np.ndarray, begins: np.ndarray, lengths: np.ndarray, repeated: bool, buckets: int
) -> pa.RecordBatch:
    bucket = (hashes % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    used, at = np.unique(bucket[order], return_index=True)
    bounds = pa.array(np.r_[at, len(bucket)].astype(np.int32))
    lists = [
        pa.ListArray.from_arrays(bounds, pa.array(values[order].astype(kind)))
        for values, kind in ((hashes.view(np.int64), np.int64), (ids, np.int64), (begins, np.int32), (lengths, np.int32))
    ]
    return pa.RecordBatch.from_arrays(
        [pa.array(used), pa.array(np.full(len(used), repeated)), *lists],
        ["bucket", "repeated", "hash", "doc_id", "begin", "length"],
    )


def repeated_intervals(docs: DataFrame, window: int = 20) -> DataFrame:
    """``doc_id``, ``begins``, ``lengths``: for each document with repeated passages, the runs of words they cover.

    Runs begin at word numbers counted from 0; they may overlap.
    """
    docs = documents(docs, "doc_id", "text").filter("doc_id IS NOT NULL")
    anchors = map_batches(docs, lambda b: _anchor_rows(b, window), "anchor long, doc_ids array<long>, twice boolean")
    repeated = (
        anchors.withColumn("chunks", F.count(F.lit(1)).over(Window.partitionBy("anchor")))
        .filter("twice OR chunks > 1")
        .select("anchor", F.explode("doc_ids").alias("doc_id"))
        .groupBy("doc_id")
        .agg(F.collect_set("anchor").alias("anchors"))
    )
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    windows = map_batches(
        docs.join(repeated.hint("merge"), "doc_id"),
        lambda b: _window_rows(b, window, buckets),
        "bucket int, repeated boolean, hash array<long>, doc_id array<long>, begin array<int>, length array<int>",
    )
    rows = windows.repartition("bucket").select(
        "bucket", "repeated", F.inline(F.arrays_zip("hash", "doc_id", "begin", "length"))
    )
    first = F.min(F.struct("doc_id", "begin")).over(Window.partitionBy("bucket", "hash"))
    return (
        rows.withColumn("first", first)
        .filter("repeated OR first.doc_id < doc_id OR first.begin < begin")
        .groupBy("doc_id")
        .agg(F.collect_list("begin").alias("begins"), F.collect_list("length").alias("lengths"))
    )


def _without_intervals(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batch):
        words = words_of(chunk.column("text"))
        total = len(words.hashes)
        begins, lengths = chunk.column("begins"), chunk.column("lengths").flatten().to_numpy()
        owner = np.repeat(np.arange(chunk.num_rows), pc.fill_null(pc.list_value_length(begins), 0).to_numpy())
        begin = words.bounds[owner] + begins.flatten().to_numpy()
        last = words.bounds[owner + 1]  # rows that share an id may differ in length
        change = np.bincount(np.minimum(begin, last), minlength=total + 1)
        change -= np.bincount(np.minimum(begin + lengths, last), minlength=total + 1)
        keep = np.cumsum(change)[:-1] == 0
        left = np.r_[0, np.cumsum(keep)][words.bounds]
        kept = pa.ListArray.from_arrays(pa.array(left.astype(np.int32)), words.strings().filter(pa.array(keep)))
        yield pa.RecordBatch.from_arrays(
            [
                chunk.column("doc_id"),
                pc.binary_join(kept, " "),
                pa.array(words.counts()),
                pa.array(words.counts() - np.diff(left)),
            ],
            ["doc_id", "text", "n_words", "n_removed"],
        )


def without_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Every document without the words that repeat an earlier passage of ``window`` or more words.

    Returns ``doc_id``, ``text`` (kept words, joined by one blank), ``n_words`` (before) and ``n_removed``.
    """
    docs = documents(docs, "doc_id", "text")
    found = repeated_intervals(docs, window)
    both = docs.filter("doc_id IS NOT NULL").join(found.hint("merge"), "doc_id", "left")
    without_id = docs.filter("doc_id IS NULL").withColumns(
        {c: F.lit(None).cast("array<int>") for c in ("begins", "lengths")}
    )
    return map_batches(
        both.unionByName(without_id), _without_intervals, "doc_id long, text string, n_words long, n_removed long"
    )
