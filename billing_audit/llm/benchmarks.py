"""Finding benchmark items inside training documents.

A short test item inside a long document barely moves the documents' overall similarity, so the search asks for
*containment*: the share of the item's five-word shingles that the document has.  Items are partitioned by size.  In
each partition an item is searched by its MinHash sketch, its smallest shingle hashes, with as many of them as make a
miss impossible: an item of n shingles, of which a share t must be found, can lack n - ceil(t * n) of them, so one more
sketch hash than that must occur in every document that contains it.  Documents with a hit are verified against all
shingles of the item.

The items are compared in blocks of bounded size, each sent to all tasks; documents are not shuffled.

An item with fewer than five words between blanks, such as one in Chinese, Japanese or Thai, is one piece: it is found
where it stands whole, with a blank or the text's edge on both sides if it has blanks itself.

Defined cases: such a short item with less than ``LEAST_BYTES`` of text is never found, for it occurs by chance; a
document without text contains nothing; repeated rows are reported as often as they occur; other columns are ignored.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billing_audit.llm.frames import documents, map_batches
from billing_audit.llm.shingles import SHINGLE, shingle_sets
from billing_audit.llm.tokens import chunks

#: Bytes of item text in a block, which every task holds.
BLOCK_BYTES = 16_000_000

#: Bytes of text that an item of fewer than five words needs to be searched.
LEAST_BYTES = 20

#: Bits of a shingle hash that the first, coarse look-up uses.
_COARSE = np.uint64(64 - 22)


def _plain(text: str | None) -> str:
    """A-Z in lower case, and one blank for each run of white space."""
    words = re.split(r"[\x20\x09-\x0D]+", (text or "").strip(" \t\n\x0b\f\r"))
    return re.sub("[A-Z]+", lambda m: m.group().lower(), " ".join(words))


class ItemIndex:
    """Sketches and shingle sets of one block of items."""

    def __init__(self, items: pa.Table, containment: float):
        self.ids = items.column("item_id").combine_chunks()
        texts = items.column("text").combine_chunks()
        hashes, bounds = shingle_sets(texts)
        self.sizes = np.diff(bounds)
        words = np.array([len((t or "").split()) for t in texts.to_pylist()])
        self.sizes[words < SHINGLE] = 0
        plain = [_plain(t) for t in texts.to_pylist()]
        self.whole = [(i, t) for i, t in enumerate(plain) if words[i] < SHINGLE and len(t.encode()) >= LEAST_BYTES]
        self.needed = np.ceil(containment * self.sizes - 1e-9).astype(np.int64)
        owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
        known = self.sizes[owner] > 0
        rank = np.arange(len(hashes)) - bounds[owner]
        # Partitions double in size; the largest item of one sets how many hashes its sketches hold.
        top = 2 ** np.ceil(np.log2(np.maximum(self.sizes, 1))).astype(np.int64)
        sketch = np.minimum(self.sizes, top - np.ceil(containment * top - 1e-9).astype(np.int64) + 1)
        self.sketch = np.unique(hashes[known & (rank < sketch[owner])])
        self.coarse = np.zeros(1 << 22, bool)
        self.coarse[self.sketch >> _COARSE] = True
        order = np.argsort(hashes[known], kind="stable")
        self.hashes, self.owners = hashes[known][order], owner[known][order]

    @functools.cached_property
    def whole_items(self):
        """All short items in one automaton, which reads a text once."""
        from ahocorasick import Automaton

        automaton = Automaton()
        numbers: dict[str, list[int]] = {}
        for i, text in self.whole:
            numbers.setdefault(f" {text} " if " " in text else text, []).append(i)
        for text, items in numbers.items():
            automaton.add_word(text, items)
        automaton.make_automaton()
        return automaton

    def find_whole(self, chunk: pa.RecordBatch) -> pa.RecordBatch:
        """Items of fewer than five words, each of them one piece."""
        pairs = []
        for row, text in enumerate(chunk.column("text").to_pylist()):
            items = {i for _, found in self.whole_items.iter(f" {_plain(text)} ") for i in found}
            pairs += [(row, i) for i in sorted(items)]
        docs, items = np.array(pairs, np.int64).reshape(-1, 2).T
        return self._found(chunk, docs, items, np.ones(len(docs), np.int64), np.ones(len(docs)))

    def _found(self, chunk: pa.RecordBatch, docs, items, shared, containment) -> pa.RecordBatch:
        columns = [chunk.column("doc_id").take(pa.array(docs)), self.ids.take(pa.array(items)), pa.array(shared), pa.array(containment)]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "n_shared", "containment"])

    def find(self, chunk: pa.RecordBatch) -> pa.RecordBatch:
        hashes, bounds = shingle_sets(chunk.column("text"))
        maybe = np.flatnonzero(self.coarse[hashes >> _COARSE])
        maybe = maybe[np.isin(hashes[maybe], self.sketch)]
        hit = np.unique(np.searchsorted(bounds, maybe, side="right") - 1)
        length = np.diff(bounds)[hit]
        at = np.repeat(bounds[hit] - np.r_[0, np.cumsum(length)[:-1]], length) + np.arange(length.sum())
        first = np.searchsorted(self.hashes, hashes[at], side="left")
        many = np.searchsorted(self.hashes, hashes[at], side="right") - first
        of_item = np.repeat(first - np.r_[0, np.cumsum(many)[:-1]], many) + np.arange(many.sum())
        pairs = np.repeat(np.repeat(hit, length), many) * len(self.ids) + self.owners[of_item]
        pairs, shared = np.unique(pairs, return_counts=True)
        docs, items = pairs // max(len(self.ids), 1), pairs % max(len(self.ids), 1)
        found = shared >= self.needed[items]
        docs, items, shared = docs[found], items[found], shared[found]
        return self._found(chunk, docs, items, shared.astype(np.int64), shared / self.sizes[items])


def contaminated(docs: DataFrame, items: DataFrame, containment: float = 0.75) -> DataFrame:
    """Pairs of a document and a benchmark item it contains.

    Returns ``doc_id``, ``item_id``, ``n_shared`` (shingles found) and ``containment`` (their share of the item's).
    """
    docs = documents(docs, "doc_id", "text")
    items = documents(items, "item_id", "text").filter("text IS NOT NULL")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    found = None
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex(rows.toArrow(), containment))

        def search(batch: pa.RecordBatch, index=index) -> Iterator[pa.RecordBatch]:
            for chunk in chunks(batch):
                yield index.value.find(chunk)
                if index.value.whole:
                    yield index.value.find_whole(chunk)

        kind = rows.schema["item_id"].dataType.simpleString()
        part = map_batches(docs, search, f"doc_id long, item_id {kind}, n_shared long, containment double")
        found = part if found is None else found.unionAll(part)
    return found
