"""Which tokens of two tokenizers cover the same text, document by document and over a whole corpus.

A document is encoded twice, and both token sequences are cut wherever tokens of both end at the same byte.  Between two
cuts lies a *group*; tokens of one group whose bytes overlap are *linked*.  Most groups hold one token of each side, so
that the two sequences of token ends agree over long stretches once one is shifted against the other.  The search jumps
over such stretches with steps that double, walks through the group where they stop, and goes on with the new shift.

Both tokenizers begin a new token at a single blank between two words.  A word with its blank therefore always gets the
same tokens, and each task aligns every distinct word once.

How many documents link a pair of ids is counted over all documents.  The pairs that most documents share (at most
``COMMON_PAIRS``, see :func:`linked_pairs`) reach every task; documents meet the counts of all other pairs in a join.

Defined cases: a null or empty text, and one that a tokenizer does not give back byte by byte, has no tokens; rows with
equal id are counted as documents of their own; further columns are ignored.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billing_audit.llm.frames import documents, written
from billing_audit.llm.tokens import chunks, spread

#: Pairs whose counts every task holds; a pair belongs to them if it has more than this share of all counts.
COMMON_PAIRS = 1_000_000
#: Distinct words whose alignment a task remembers.
REMEMBERED_WORDS = 500_000
#: Pair counts that a task gathers before it passes them on.
GATHERED_PAIRS = 2_000_000


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of overlapping tokens, in order, of two sequences that cover the same bytes.

    The arguments are the ends of the tokens, strictly increasing and with the same last value.
    """
    raw_a, raw_b = ends_a.astype(np.int64).tobytes(), ends_b.astype(np.int64).tobytes()
    list_a, list_b = ends_a.tolist(), ends_b.tolist()
    n, m = len(list_a), len(list_b)
    runs, alone_a, alone_b = [], [], []
    i = j = 0
    while i < n:
        length, step, growing = 0, 1, True
        while step:  # compare the next `step` ends of both sides at the shift j - i
            a, b = i + length, j + length
            if a + step <= n and b + step <= m and raw_a[8 * a : 8 * (a + step)] == raw_b[8 * b : 8 * (b + step)]:
                length += step
                step = step * 2 if growing else step // 2
            else:
                growing = False
                step //= 2
        if length:
            runs.append((i, j, length))
            i, j = i + length, j + length
        while i < n:  # an irregular group: every step meets one overlapping pair
            alone_a.append(i)
            alone_b.append(j)
            a, b = list_a[i], list_b[j]
            i += a <= b
            j += b <= a
            if a == b:
                break
    start_a, start_b, lengths = np.array(runs, np.int64).reshape(-1, 3).T
    a = np.r_[spread(start_a, lengths), np.array(alone_a, np.int64)]
    b = np.r_[spread(start_b, lengths), np.array(alone_b, np.int64)]
    order = np.argsort(a + b, kind="stable")
    return a[order], b[order]


class ByteLevelTokens:
    """Ids and bytes of a byte-level tokenizer, defined by its ranks: a token in base 64 and its id on each line."""

    #: Where a text is cut before pairs are merged: endings, words, numbers, other signs (each with a blank before it), white space.
    PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, ranks: bytes):
        from tiktoken import Encoding

        numbers = {base64.b64decode(token): int(number) for token, number in map(bytes.split, ranks.splitlines())}
        self.tokenizer = Encoding("ranks", pat_str=self.PATTERN, mergeable_ranks=numbers, special_tokens={})
        entries = [b""] * (max(numbers.values()) + 1)
        for token, number in numbers.items():
            entries[number] = token
        self.entries = pa.array(entries, pa.large_binary())

    def encode(self, words: list[str]) -> list[list[int]]:
        return [self.tokenizer.encode_ordinary(" " + w) for w in words]


class PieceTokens:
    """Ids and bytes of a sentence-piece model that puts a blank before every text."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.tokenizer = SentencePieceProcessor(model_proto=model)
        ids = range(self.tokenizer.get_piece_size())
        pieces = [self.tokenizer.id_to_piece(i) for i in ids]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("this model has pieces that span several words")
        entries = [
            bytes([int(p[3:5], 16)]) if self.tokenizer.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in zip(ids, pieces)
        ]
        self.entries = pa.array(entries, pa.large_binary())

    def encode(self, words: list[str]) -> list[list[int]]:
        return self.tokenizer.encode(words, num_threads=1)


def _bytes_of(entries: pa.Array) -> tuple[bytes, np.ndarray]:
    """The values of a binary array in one piece, and where each of them ends."""
    offsets = np.frombuffer(entries.buffers()[1], np.int64, len(entries) + 1, entries.offset * 8)
    data = entries.buffers()[2]
    return (data.to_pybytes() if data else b"")[offsets[0] : offsets[-1]], offsets[1:] - offsets[0]


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(itertools.chain.from_iterable(lists), np.int64, lengths.sum()), np.r_[0, np.cumsum(lengths)]


def _described(ids_a: np.ndarray, ids_b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> pa.Array:
    """Ids with the mark behind each (, between tokens of a side, | between sides, ; between groups), groups in order."""
    ends_a, ends_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    place = np.r_[np.arange(len(ids_a)) + np.r_[0, ends_b][group_a], np.arange(len(ids_b)) + ends_a[group_b]]
    marks = np.r_[np.where(last_a, "|", ","), np.where(last_b, ";", ",")]
    texts = pc.binary_join_element_wise(pa.array(np.r_[ids_a, ids_b]).cast(pa.string()), pa.array(marks), "")
    return texts.take(pa.array(np.argsort(place))).cast(pa.large_binary())


class WordAlignments:
    """The alignment of every word met so far; word 0 is the empty one, which has no tokens."""

    def __init__(self, first: bytes, second: bytes, with_groups: bool):
        self.a, self.b, self.with_groups = ByteLevelTokens(first), PieceTokens(second), with_groups
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.sizes = np.zeros((0, 5), np.int64)  # tokens of each side, groups, links, and 1 if not given back
        self.links = np.zeros(0, np.int64)  # each the number of a pair
        self.starts = np.zeros(0, np.int64)  # of each word in links
        self.pairs = np.zeros(0, np.int64)  # each pair once: the first id above 32 bits of the second
        self.groups = pa.array([], pa.large_binary())

    def numbers(self, words: list[str]) -> np.ndarray:
        """The number of each of these distinct words, after aligning the new ones."""
        if len(self.number) > REMEMBERED_WORDS:
            self.forget()
        new = [w for w in words if w not in self.number]
        if new:
            self._learn(new)
        return np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))

    def _learn(self, words: list[str]) -> None:
        want = [b" " + w.encode() for w in words]
        encoded = []
        given_back = np.ones(len(words), bool)
        for side in (self.a, self.b):
            lists = side.encode(words)
            ids, bounds = _flat(lists)
            data, ends = _bytes_of(side.entries.take(pa.array(ids)))
            cuts = np.r_[0, ends][bounds].tolist()
            given_back &= [data[i:j] == w for i, j, w in zip(cuts, cuts[1:], want)]
            encoded.append(lists)
        (ids_a, bounds_a), (ids_b, bounds_b) = (
            _flat([x if good else [] for x, good in zip(lists, given_back)]) for lists in encoded
        )
        ends_a = np.cumsum(pc.binary_length(self.a.entries).to_numpy()[ids_a])
        ends_b = np.cumsum(pc.binary_length(self.b.entries).to_numpy()[ids_b])
        a, b = overlaps(ends_a, ends_b)
        last = ends_a[a] == ends_b[b]
        last_a, last_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
        last_a[a[last]] = last_b[b[last]] = 1
        links = np.searchsorted(a, bounds_a)
        sizes = (bounds_a, bounds_b, np.r_[0, np.cumsum(last_a)][bounds_a], links)
        sizes = np.stack([*map(np.diff, sizes), ~given_back], axis=1)
        if self.with_groups:
            data, ends = _bytes_of(_described(ids_a, ids_b, last_a, last_b))
            cuts = np.r_[0, ends][bounds_a + bounds_b]
            groups = pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(cuts), pa.py_buffer(data)])
            self.groups = pa.concat_arrays([self.groups, groups])

        self.number |= zip(words, range(len(self.number), len(self.number) + len(words)))
        self.sizes = np.concatenate([self.sizes, sizes])
        self.starts = np.r_[self.starts, len(self.links) + links[:-1]]
        self.links = np.r_[self.links, self._pair_numbers(ids_a[a] << 32 | ids_b[b])]

    def _pair_numbers(self, pairs: np.ndarray) -> np.ndarray:
        found, which = np.unique(pairs, return_inverse=True)
        order = np.argsort(self.pairs)
        at = np.searchsorted(self.pairs, found, sorter=order)
        known = at < len(order)
        known[known] = self.pairs[order[at[known]]] == found[known]
        numbers = len(self.pairs) + np.cumsum(~known) - 1
        numbers[known] = order[at[known]]
        self.pairs = np.r_[self.pairs, found[~known]]
        return numbers[which]

    def split(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of non-empty texts, and their bounds: text i has words ``bounds[i]`` to ``bounds[i + 1]``.

        Words are cut at single blanks; a blank beside other white space stays inside its word.
        """
        parts = pc.split_pattern(texts.cast(pa.large_string()), " ")
        bounds = parts.offsets.to_numpy() - parts.offsets[0].as_py()
        coded = parts.flatten().dictionary_encode()
        code, words = coded.indices.to_numpy().astype(np.int64), coded.dictionary
        first, last = pc.utf8_slice_codeunits(words, 0, 1), pc.utf8_slice_codeunits(words, -1)
        open_start, open_end = (
            pc.or_(pc.utf8_is_space(c), pc.equal(c, "")).to_numpy(zero_copy_only=False) for c in (first, last)
        )
        begins = np.ones(len(code), bool)
        begins[1:] = ~(open_end[code[:-1]] | open_start[code[1:]])
        begins[bounds[:-1]] = True
        words = words.to_pylist()
        starts = np.flatnonzero(begins)
        lengths = np.diff(np.r_[starts, len(code)])
        whole = code[starts]
        joined = np.flatnonzero(lengths > 1)
        if len(joined):
            known: dict[str, int] = {}
            for k in joined.tolist():
                word = " ".join([words[c] for c in code[starts[k] : starts[k] + lengths[k]].tolist()])
                whole[k] = len(words) + known.setdefault(word, len(known))
            # A joined word holds a blank beside white space, so it differs from every other word.
            words += known
        return self.numbers(words)[whole], np.searchsorted(starts, bounds)


@functools.lru_cache(maxsize=1)
def _alignments(first: bytes, second: bytes, with_groups: bool) -> WordAlignments:
    """Kept for all tasks of a Python worker, with the words it has met."""
    return WordAlignments(first, second, with_groups)


def _per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([np.zeros_like(values[:1], shape=(1, *values.shape[1:])), values.cumsum(0)])[bounds], axis=0)


def _summed(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(pairs, kind="stable")
    pairs, counts = pairs[order], counts[order]
    first = np.flatnonzero(np.r_[True, pairs[1:] != pairs[:-1]][: len(pairs)])
    return pairs[first], np.add.reduceat(counts, first) if len(first) else counts


def _definitions(docs: DataFrame, first: str, second: str):
    contents = []
    for path in (first, second):
        with open(path, "rb") as file:
            contents.append(file.read())
    return docs.sparkSession.sparkContext.broadcast(tuple(contents))


def linked_pairs(docs: DataFrame, first: str, second: str) -> DataFrame:
    """``a``, ``b``, ``documents``, ``best``: how many documents link two ids, and whether no other ``b`` has more with ``a``.

    ``first`` (ranks of a byte-level tokenizer) and ``second`` (sentence-piece model) are paths of tokenizers on the driver.
    """
    definitions = _definitions(docs, first, second)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _alignments(*definitions.value, with_groups=False)
        gathered = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        size = 0
        for batch in batches:
            for chunk in chunks(batch.filter(pc.greater(pc.binary_length(batch.column("text")), 0))):
                words, bounds = known.split(chunk.column("text"))
                good = _per_text(known.sizes[words, 4], bounds) == 0
                text = np.repeat(np.arange(len(good)), np.diff(bounds))
                text, words = text[good[text]], words[good[text]]
                links = known.sizes[words, 3]
                pairs = known.links[spread(known.starts[words], links)]
                in_text = np.repeat(text, links) * len(known.pairs) + pairs
                in_text.sort()
                counts = np.bincount(
                    in_text[np.diff(in_text, prepend=-1) > 0] % max(1, len(known.pairs)), minlength=len(known.pairs)
                )
                gathered.append((known.pairs[counts > 0], counts[counts > 0]))
                size += len(gathered[-1][0])
                if size > GATHERED_PAIRS:
                    gathered = [_summed(*map(np.concatenate, zip(*gathered)))]
                    size = len(gathered[0][0])
                    if size > GATHERED_PAIRS // 2:
                        yield _pair_batch(*gathered.pop())
                        gathered, size = [(np.zeros(0, np.int64), np.zeros(0, np.int64))], 0
        yield _pair_batch(*_summed(*map(np.concatenate, zip(*gathered))))

    counted = (
        documents(docs, "text")
        .mapInArrow(count, "pair long, documents long")
        .groupBy("pair")
        .agg(F.sum("documents").alias("documents"))
        .select(F.shiftright("pair", 32).alias("a"), (F.col("pair").bitwiseAND(2**32 - 1)).alias("b"), "documents")
    )
    counted = written(counted, "pairs")
    highest = F.broadcast(counted.groupBy("a").agg(F.max("documents").alias("highest")))  # as many as the tokenizer has ids
    return counted.join(highest, "a").select("a", "b", "documents", (F.col("documents") == F.col("highest")).alias("best"))


def _pair_batch(pairs: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"pair": pa.array(pairs), "documents": pa.array(counts)})


def aligned(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Size and typicality of every document's alignment.

    Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links that are the most frequent of their
    first id), ``count_sum`` (documents that share a link, summed over links) and ``groups_sha256``, the hash of the groups
    written as ``a1,a2|b1;a3|b2,b3`` (empty without tokens).
    """
    pairs = written(linked_pairs(docs, first, second), "linked-pairs").withColumn(
        "pair", F.shiftleft("a", 32).bitwiseOR(F.col("b"))
    )
    total = pairs.agg(F.sum("documents")).first()[0] or 0
    common = F.col("documents") > total // COMMON_PAIRS  # fewer than COMMON_PAIRS pairs can have more
    table = pairs.filter(common).select("pair", "documents", "best").toArrow().sort_by("pair")
    counts = docs.sparkSession.sparkContext.broadcast(
        (table["pair"].to_numpy(), table["documents"].to_numpy(), table["best"].to_numpy().astype(np.int64))
    )
    definitions = _definitions(docs, first, second)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _alignments(*definitions.value, with_groups=True)
        pair, documents_with, best = counts.value
        seen = number = found = None
        for batch in batches:
            for chunk in chunks(batch):
                texts = pc.fill_null(chunk.column("text"), "")
                some = pc.greater(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
                words, bounds = known.split(texts.filter(pa.array(some)))
                if known.pairs is not seen:  # there are new pairs since the last look
                    seen = known.pairs
                    number = np.searchsorted(pair, known.pairs)
                    number[number == len(pair)] = 0
                    found = pair[number] == known.pairs if len(pair) else np.zeros(len(number), bool)
                used = np.flatnonzero(np.bincount(words))
                links = known.sizes[used, 3]
                each = known.links[spread(known.starts[used], links)]
                ends = np.r_[0, np.cumsum(links)]
                sums = np.zeros((len(known.sizes), 8), np.int64)
                sums[used, :5] = known.sizes[used]
                for k, values in enumerate((best, documents_with)):
                    sums[used, 5 + k] = _per_text(np.where(found[each], values[number[each]], 0) if len(pair) else each * 0, ends)
                sums[used, 7] = _per_text(~found[each] * 1, ends)
                sizes = _per_text(sums[words], bounds)
                good = sizes[:, 4] == 0
                sizes[~good] = 0
                data, cuts = _bytes_of(known.groups.take(pa.array(words)))
                cuts = np.r_[0, cuts][bounds].tolist()
                hashes = [hashlib.sha256(data[i : j - 1]).hexdigest() if ok else "" for i, j, ok in zip(cuts, cuts[1:], good)]
                # Pairs whose counts are not here: the document takes them along.
                lacking = np.flatnonzero((sums[words, 7] > 0) & np.repeat(good, np.diff(bounds)))
                own = words[lacking]
                each = known.links[spread(known.starts[own], known.sizes[own, 3])]
                owner = np.repeat(np.searchsorted(bounds, lacking, side="right") - 1, known.sizes[own, 3])
                rare, owner = known.pairs[each[~found[each]]], owner[~found[each]]
                everywhere = np.zeros((len(some), 8), np.int64)
                everywhere[some] = sizes
                digests = np.full(len(some), "", object)
                digests[some] = hashes
                rare_cuts = np.zeros(len(some) + 1, np.int32)
                rare_cuts[1:][some] = np.bincount(owner, minlength=len(hashes))
                columns = {"doc_id": chunk.column("doc_id")}
                for k, name in ((0, "n_a"), (1, "n_b"), (2, "n_groups"), (3, "n_links"), (5, "n_best"), (6, "count_sum")):
                    columns[name] = pa.array(everywhere[:, k])
                columns["groups_sha256"] = pa.array(digests, pa.string())
                columns["rare"] = pa.ListArray.from_arrays(pa.array(np.cumsum(rare_cuts, dtype=np.int32)), pa.array(rare))
                yield pa.RecordBatch.from_pydict(columns)

    schema = (
        "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long,"
        " groups_sha256 string, rare array<long>"
    )
    rows = documents(docs, "doc_id", "text").mapInArrow(describe, schema)
    rows = written(rows.withColumn("row", F.monotonically_increasing_id()), "aligned")
    added = (
        rows.select("row", F.explode("rare").alias("pair"))
        .join(pairs.filter(~common).hint("merge"), "pair")
        .groupBy("row")
        .agg(F.count_if("best").alias("more_best"), F.sum("documents").alias("more_documents"))
    )
    return rows.join(added.hint("merge"), "row", "left").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_documents", F.lit(0))).alias("count_sum"),
        "groups_sha256",
    )
