"""Packing tokenised documents into training sequences of equal length with little padding.

Documents longer than a sequence are cut into full ones and a rest.  Random groups of pieces are packed on their own by
first-fit decreasing: the longest piece goes first, each into the first sequence with room for it.  A tournament tree
over the room left in the sequences finds that one in log(n) steps.  Only lengths are shuffled, never token ids.

Defined cases: a null or empty text consists of the end token alone; rows with equal id are packed one by one; further
columns are ignored.
"""

from __future__ import annotations

import functools
import itertools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billing_audit.llm.frames import documents, written
from billing_audit.llm.tokens import WordMemory, chunks, spread, words_of

#: Tokens packed together in one task.
GROUP_TOKENS = 8_000_000


class WordTokenizer:
    """Token ids of texts for a tokenizer that treats words between blanks apart."""

    def __init__(self, definition: str, end: int):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_str(definition)
        self.end = np.array([end], np.uint32)
        self.memory = WordMemory(self._encode)

    def _encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words.to_pylist(), add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(itertools.chain.from_iterable(found), np.uint32, lengths.sum()), lengths

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids and bounds: text i has ids ``bounds[i]`` to ``bounds[i + 1]`` (exclusive), the end token last."""
        words = words_of(texts)
        starts, lengths = self.memory.look_up(words)
        ends = np.r_[0, np.cumsum(lengths)][words.bounds]
        ids = np.insert(self.memory.values[spread(starts, lengths)], ends[1:], self.end[0])
        return ids, ends + np.arange(len(ends))


@functools.lru_cache(maxsize=1)
def _tokenizer(definition: str, end: int) -> WordTokenizer:
    """Kept for all tasks of a Python worker, with the words it has met."""
    return WordTokenizer(definition, end)


def pieces(docs: DataFrame, tokenizer: str, length: int = 4096, end: int = 2, with_ids: bool = False) -> DataFrame:
    """Tokenise all documents and cut them at multiples of ``length``.

    ``tokenizer`` is the path of a tokenizer definition (JSON) on the driver.  Returns per piece ``doc_id``, ``start``
    (ids of the document before it), ``length``, ``ids_crc32``, ``doc_tokens`` and, if asked for, ``ids``.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _tokenizer(definition.value, end)
        for batch in batches:
            for chunk in chunks(batch):
                ids, bounds = encoder.encode(chunk.column("text"))
                total = np.diff(bounds)
                many = -(-total // length)
                owner = np.repeat(np.arange(len(total)), many)
                start = (np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many)) * length
                size = np.minimum(length, total[owner] - start)
                begin = bounds[owner] + start
                raw = memoryview(ids.astype("<u4").tobytes())
                crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(begin.tolist(), (begin + size).tolist())]
                columns = {
                    "doc_id": chunk.column("doc_id").take(pa.array(owner)),
                    "start": pa.array(start),
                    "length": pa.array(size),
                    "ids_crc32": pa.array(crc, pa.int64()),
                    "doc_tokens": pa.array(total[owner]),
                }
                if with_ids:  # pieces lie one after the other
                    cuts = pa.array(np.r_[begin, len(ids)].astype(np.int32))
                    columns["ids"] = pa.ListArray.from_arrays(cuts, pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    return documents(docs, "doc_id", "text").mapInArrow(cut, schema)


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item."""
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    room = [capacity] * (2 * leaves)  # room[1] is the winner of the tournament; the leaves are the bins
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for item in np.argsort(-sizes, kind="stable").tolist():
        size, at = int(sizes[item]), 1
        while at < leaves:
            at *= 2
            if room[at] < size:
                at += 1
        bins[item], offsets[item] = at - leaves, capacity - room[at]
        room[at] -= size
        while at > 1:
            at //= 2
            best = max(room[2 * at], room[2 * at + 1])
            if room[at] == best:
                break
            room[at] = best
    return bins, offsets


def packed(parts: DataFrame, length: int = 4096) -> DataFrame:
    """Give each piece its place: ``parts`` with ``sequence_id`` and ``offset``, the ids before it in its sequence."""
    total = parts.agg(F.sum("length")).first()[0] or 0
    groups = total // GROUP_TOKENS + 1

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("start", "ascending"), ("ids_crc32", "ascending")])
        bins, offsets = first_fit_decreasing(group.column("length").to_numpy(), length)
        ids = group.column("group").to_numpy() * (1 << 32) + bins
        return group.drop("group").append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offsets))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in parts.schema)
    group = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups))
    return parts.withColumn("group", group).groupBy("group").applyInArrow(
        pack, schema + ", sequence_id long, offset long"
    )


def packed_documents(docs: DataFrame, tokenizer: str, length: int = 4096, end: int = 2) -> DataFrame:
    """The pieces of all documents with their places in sequences of ``length`` ids."""
    return packed(written(pieces(docs, tokenizer, length, end), "pieces"), length)


def sequences(docs: DataFrame, tokenizer: str, length: int = 4096, end: int = 2, padding: int = 0) -> DataFrame:
    """``sequence_id``, ``ids``: the training sequences themselves.

    A sequence whose ids fill a power of two stays as short; every other one is padded to ``length``.
    """
    places = packed(written(pieces(docs, tokenizer, length, end, with_ids=True), "pieces"), length)
    ids = F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda x: x["ids"]))
    missing = F.when(F.bit_count(F.size("ids")) == 1, 0).otherwise(length - F.size("ids"))
    return (
        places.groupBy("sequence_id")
        .agg(ids.alias("ids"))
        .select("sequence_id", F.concat("ids", F.array_repeat(F.lit(padding), missing)).alias("ids"))
    )
