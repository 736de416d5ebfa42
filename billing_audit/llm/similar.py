"""Groups of documents whose word shingles largely agree: an exact Jaccard similarity join.

Two documents link when the Jaccard similarity of their five-word shingle sets is ``PERCENT`` percent or more; a group
is what links connect.  No link is estimated and none is lost:

1. Documents with equal shingle sets are one *node*; the rest works on nodes, so copies cost nothing.
2. Two linked nodes share several of their first shingles in any common order (prefix filter).  Shingles that are
   frequent in a sample come last, so that common passages rarely lead documents together.
3. Nodes of fitting size that share a first shingle meet in the *cell* of one of them.  Few cells cover all shared
   shingles of a group of near copies, so a text travels about once, not once per shingle or per pair.
4. In each cell a signature tree is joined with itself.  Its nodes hold the OR-combined token bitmaps and the size range
   of the documents below.  Pairs of tree nodes are followed down only if their largest possible overlap suffices, and
   only the documents left are compared exactly.  Documents that earlier links connect already need no comparison.
   Cells beyond ``BLOCK`` documents are cut, and every pair of their parts becomes a task of its own.

Defined cases: a text without words has no shingle and links with nothing; one to four words are one shingle, the whole
sequence; rows with equal text always share a group; a null id stays null and its group is null unless copies have an
id; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billing_audit.llm.components import components
from billing_audit.llm.frames import documents, map_batches, written
from billing_audit.llm.shingles import shingle_sets
from billing_audit.llm.tokens import chunks, mix

#: Least Jaccard similarity of linked documents, in percent.
PERCENT = 75
#: Documents of a cell compared in one task.
BLOCK = 4000
#: Documents sampled to see which shingles are frequent, and the frequent shingles kept.  They set the order in which
#: shingles are looked at; results do not depend on them.
SAMPLE, FREQUENT = 8000, 200_000


def _extra(n):
    """Shared first shingles asked for beyond one: long documents share a few by chance."""
    return n // 32


def _node_of(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One number for each shingle set."""
    sums = np.r_[np.zeros(1, np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)]
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _nodes(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batch):
        hashes, bounds = shingle_sets(chunk.column("text"))
        sizes = np.diff(bounds)
        node = pa.array(_node_of(hashes, bounds), mask=sizes == 0)
        yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), pa.array(sizes), node], ["doc_id", "n", "node"])


def _shingle_counts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batch):
        values, counts = np.unique(shingle_sets(chunk.column("text"))[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], ["shingle", "n"])


def _frequent_shingles(docs: DataFrame) -> np.ndarray:
    share = min(1.0, SAMPLE / max(docs.count(), 1))
    sample = docs.filter(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000))
    counts = map_batches(sample, _shingle_counts, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counts.filter("n >= 4").orderBy(F.desc("n"), "shingle").limit(FREQUENT).select("shingle")
    return np.sort(top.toArrow().column(0).to_numpy().astype(np.int64).view(np.uint64))


def _first_shingles(batch: pa.RecordBatch, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The first shingles of each node in a chunk: as many as two linked nodes must have in common."""
    for chunk in chunks(batch):
        hashes, bounds = shingle_sets(chunk.column("text"))
        node, sizes = _node_of(hashes, bounds), np.diff(bounds)
        _, at = np.unique(node, return_index=True)
        fresh = np.zeros(len(node), bool)
        fresh[at] = sizes[at] > 2  # smaller sets link with equal ones only
        owner = np.repeat(np.arange(len(node)), sizes)
        hashes, owner = hashes[fresh[owner]], owner[fresh[owner]]
        if not len(owner):
            continue
        late = np.isin(hashes, frequent)
        order = np.lexsort((late, owner))  # stable: hashes stay sorted within both kinds
        hashes, owner = hashes[order], owner[order]
        begin = np.searchsorted(owner, owner, side="left")
        first = sizes - (PERCENT * sizes + 99) // 100 + 1 + _extra(sizes)
        keep = np.arange(len(owner)) - begin < first[owner]
        hashes, owner = hashes[keep], owner[keep]
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashes.view(np.int64)), pa.array(node[owner]), pa.array(sizes[owner].astype(np.int32))],
            ["shingle", "node", "n"],
        )


def _memberships(first: DataFrame) -> DataFrame:
    """``node``, ``cells``: where each node that may have partners meets them."""
    by_size = Window.partitionBy("shingle").orderBy("n", "node")
    apart = F.coalesce(F.lag("n").over(by_size) * 100 < F.col("n") * PERCENT, F.lit(True))
    apart_next = F.coalesce(F.col("n") * 100 < F.lead("n").over(by_size) * PERCENT, F.lit(True))
    cells = first.select("shingle", "node", "n", apart.alias("apart"), apart_next.alias("apart_next")).select(
        "node",
        "n",
        F.last(F.when(F.col("apart"), F.col("node")), ignorenulls=True).over(by_size).alias("cell"),
        (F.col("apart") & F.col("apart_next")).alias("alone"),
    )
    smallest = F.expr(f"CAST(({PERCENT} * n + 99) DIV 100 AS INT)")
    return (
        cells.filter("NOT alone")
        .groupBy("node", "n")
        .agg(F.count(F.lit(1)).alias("shared"), F.collect_set("cell").alias("cells"))
        .filter(F.col("shared") > F.floor(smallest / 32))
        .select("node", "cells")
    )


class SignatureTree:
    """Token bitmaps and size ranges over shingle sets, eight children to a node."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        bits = 64 * 2 ** int(np.ceil(np.log2(max(1, self.sizes.max() / 4))))
        while bits > 64 and bits * len(sets) > 1 << 28:
            bits //= 2
        maps = np.zeros((len(sets), bits // 8), np.uint8)
        for row, values in zip(maps, sets, strict=True):
            flags = np.zeros(bits, np.uint8)
            flags[values & np.uint64(bits - 1)] = 1
            row[:] = np.packbits(flags)
        maps = maps.view(np.uint64)
        hidden = self.sizes - np.bitwise_count(maps).sum(1, dtype=np.int64)  # shingles that share a bit with another
        self.levels = [(maps, self.sizes, self.sizes, hidden)]
        while len(self.levels[-1][0]) > 1:
            maps, least, most, hidden = self.levels[-1]
            at = np.arange(0, len(maps), 8)
            self.levels.append(
                (
                    np.bitwise_or.reduceat(maps, at),
                    np.minimum.reduceat(least, at),
                    np.maximum.reduceat(most, at),
                    np.maximum.reduceat(hidden, at),
                )
            )

    def candidates(self, level: int, a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Follow pairs of tree nodes down to the pairs of sets that may overlap enough."""
        maps, least, most, hidden = self.levels[level]
        step = max(64, (1 << 22) // maps.shape[1])
        for at in range(0, len(a), step):
            x, y = a[at : at + step], b[at : at + step]
            fits = (most[x] * 100 >= least[y] * PERCENT) & (most[y] * 100 >= least[x] * PERCENT)
            x, y = x[fits], y[fits]
            overlap = np.bitwise_count(maps[x] & maps[y]).sum(1, dtype=np.int64) + np.minimum(hidden[x], hidden[y])
            fits = overlap * (100 + PERCENT) >= PERCENT * (least[x] + least[y])
            x, y = x[fits], y[fits]
            if not level:
                yield x[x < y], y[x < y]
                continue
            n = len(self.levels[level - 1][0])
            below = np.arange(8)
            x = np.repeat(x[:, None] * 8 + below, 8, axis=1).ravel()
            y = np.tile(y[:, None] * 8 + below, 8).ravel()
            fits = (x < n) & (y < n) & (x <= y)
            yield from self.candidates(level - 1, x[fits], y[fits])

    def all_candidates(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        root = np.zeros(1, np.int64)
        return self.candidates(len(self.levels) - 1, root, root)


def linked(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all sets which a chain of similar sets connects."""
    order = sorted(range(len(sets)), key=lambda i: (int(sets[i][0]), len(sets[i])))
    sets = [sets[i] for i in order]
    group = np.arange(len(sets))
    links = []

    def compare(i: int, j: int) -> None:
        if group[i] == group[j]:
            return
        both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
        if both * 100 >= PERCENT * (len(sets[i]) + len(sets[j]) - both):
            group[group == group[j]] = group[i]
            links.append((order[i], order[j]))

    if len(sets) == 2:
        compare(0, 1)
        return links
    for i in range(len(sets) - 1):  # sets with equal smallest shingles stand together
        compare(i, i + 1)
    for x, y in SignatureTree(sets).all_candidates():
        apart = group[x] != group[y]
        for i, j in zip(x[apart].tolist(), y[apart].tolist(), strict=True):
            compare(i, j)
    return links


def _cell_links(table: pa.Table) -> pa.Table:
    """Links within the cells of one task."""
    table = table.sort_by("cell").combine_chunks()
    cells = table.column("cell").to_numpy()
    ids = table.column("doc_id").to_numpy()
    sets: list[np.ndarray] = []
    a, b = [], []
    begin = 0
    starts = {0, *(np.flatnonzero(cells[1:] != cells[:-1]) + 1).tolist()}
    for batch in table.to_batches():
        for chunk in chunks(batch):
            hashes, bounds = shingle_sets(chunk.column("text"))
            for i in range(chunk.num_rows):
                if begin + len(sets) in starts and sets:
                    for x, y in linked(sets) if len(sets) > 1 else ():
                        a.append(ids[begin + x])
                        b.append(ids[begin + y])
                    begin += len(sets)
                    sets = []
                sets.append(hashes[bounds[i] : bounds[i + 1]])
    for x, y in linked(sets) if len(sets) > 1 else ():
        a.append(ids[begin + x])
        b.append(ids[begin + y])
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def similar_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id``: the smallest id of each document's group, itself included."""
    docs = documents(docs, "doc_id", "text")
    nodes = written(map_batches(docs, _nodes, "doc_id long, n long, node long"), "shingle-nodes")
    classes = nodes.filter("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("first"))
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent_shingles(docs))
    first = map_batches(docs, lambda b: _first_shingles(b, frequent.value), "shingle long, node long, n int")
    members = (
        _memberships(first)
        .join(classes.filter("first IS NOT NULL"), "node")
        .select(F.col("first").alias("doc_id"), F.explode("cells").alias("cell"))
    )
    in_cell = Window.partitionBy("cell")
    members = written(members.withColumn("size", F.count(F.lit(1)).over(in_cell)).filter("size > 1"), "cells")
    # Small cells share tasks; parts of large ones meet pairwise.
    tasks = members.count() // 500 + 1
    members = members.withColumn("parts", F.ceil(F.col("size") / BLOCK).cast("int"))
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    members = members.withColumn("part", part).select(
        "doc_id", "cell", "parts", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    )
    task = F.when(F.col("parts") == 1, F.pmod(F.xxhash64("cell"), F.lit(tasks))).otherwise(
        F.xxhash64("cell", F.least("part", "other"), F.greatest("part", "other"))
    )
    members = members.withColumn("task", task).select("doc_id", "cell", "task")
    texts = docs.join(members.hint("merge"), "doc_id")
    links = texts.groupBy("task").applyInArrow(_cell_links, "a long, b long")
    roots = components(links)
    roots = roots.withColumnRenamed("node", "first")
    groups = classes.join(roots, "first", "left").select("node", F.coalesce("root", "first").alias("component"))
    return nodes.join(groups, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )
