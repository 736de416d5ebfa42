"""Words, word hashes and word-window hashes of whole Arrow batches of texts, without a loop over words.

A word is a run of characters other than blank, tab, line feed, vertical tab, form feed and carriage return.  A null
or blank text has no word.  Words and windows are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at a time; a longer text is hashed alone.
CHUNK_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15 | 1
_WINDOW_BASE = 0xD6E8FEB86659FD93
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_CODES = np.random.default_rng(20250115).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base to the powers 0 to n-1, modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        known[0] = 1
        _powers[base] = known = np.multiply.accumulate(known)
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(31))
    x *= np.uint64(0x7FB5D329728EA185)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x81DADEF4BC2DD44D)
    x ^= x >> np.uint64(33)
    return x


@dataclass
class Words:
    """The words of some texts: text i has the words ``bounds[i]`` to ``bounds[i + 1]`` (exclusive)."""

    data: np.ndarray  # bytes of the texts
    starts: np.ndarray  # of each word in data
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def strings(self) -> pa.Array:
        """The words themselves, one after the other."""
        lengths = self.ends - self.starts
        offsets = np.zeros(len(lengths) + 1, np.int32)
        np.cumsum(lengths, out=offsets[1:])
        keep = ~_BLANK[self.data]
        return pa.StringArray.from_buffers(len(lengths), pa.py_buffer(offsets), pa.py_buffer(self.data[keep]))


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """Split and hash the words of all texts at once; ``lower`` hashes A-Z as a-z."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = texts.buffers()[2]
    data = np.zeros(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(data, none, none, none.astype(np.uint64), np.zeros(len(offsets), np.int64))
    blank = np.ones(n + 2, bool)
    blank[1:-1] = _BLANK[data]
    first = ~blank[1:-1] & blank[:-2]
    last = ~blank[1:-1] & blank[2:]
    inner = offsets[(offsets > 0) & (offsets < n)]  # where a text ends and another one begins
    first[inner] = ~blank[1:-1][inner]
    last[inner - 1] = ~blank[1:-1][inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((_LOWER_CODES if lower else _CODES)[data] * _powers_of(_BASE, n), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers_of(pow(_BASE, -1, 2**64), n)[starts])
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp hash of each run of ``length`` word hashes: element i covers i to i + length - 1.

    A window's hash is the polynomial of its words in a fixed base, modulo 2**64.  It is put together from windows of
    half the length, so that all windows take about log2(length) passes over the array.
    """
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    done, total, part, size, left = None, 0, hashes, 1, length
    while left:
        if left & 1:
            if done is None:
                done, total = part, size
            else:
                m = len(hashes) - total - size + 1
                done = done[:m] + part[total : total + m] * np.uint64(pow(_WINDOW_BASE, total, 2**64))
                total += size
        left >>= 1
        if left:
            m = len(part) - size
            part = part[:m] + part[size : size + m] * np.uint64(pow(_WINDOW_BASE, size, 2**64))
            size *= 2
    return mix(done)


def window_starts(bounds: np.ndarray, length: int) -> np.ndarray:
    """Numbers of the words at which a window of ``length`` words of one text begins."""
    valid = np.zeros(int(bounds[-1]) + 1, np.int8)
    counts = np.diff(bounds)
    long_enough = counts >= length
    np.add.at(valid, bounds[:-1][long_enough], 1)
    np.add.at(valid, bounds[1:][long_enough] - length + 1, -1)
    return np.flatnonzero(np.cumsum(valid, dtype=np.int8)[:-1])


def chunks(batch: pa.RecordBatch, column: str | int = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch where its texts exceed ``size`` bytes, so that work arrays stay small; every row stays whole."""
    if not batch.num_rows:
        return
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths)
    at = 0
    while at < batch.num_rows:
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield batch.slice(at, to - at)
        at = to


class WordMemory:
    """Numbers that depend on a word alone, worked out once per word for as long as a task remembers it.

    ``learn`` gets distinct words and returns their numbers, one word after the other, and how many each word has.
    """

    def __init__(self, learn: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], remembered: int = 1_000_000):
        self.learn, self.remembered = learn, remembered
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # sorted word hashes
        self.starts = self.lengths = np.zeros(0, np.int64)
        self.values: np.ndarray | None = None

    def look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Where the numbers of each word begin in ``values``, and how many there are."""
        if len(self.known) > self.remembered:
            self.forget()
        hashes, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        new = ~np.isin(hashes, self.known, assume_unique=True)
        if new.any() or self.values is None:
            values, lengths = self.learn(words.strings().take(pa.array(first[new])))
            held = 0 if self.values is None else len(self.values)
            starts = held + np.cumsum(lengths) - lengths
            self.values = values if self.values is None else np.concatenate([self.values, values])
            known = np.r_[self.known, hashes[new]]
            order = np.argsort(known)
            self.known = known[order]
            self.starts, self.lengths = np.r_[self.starts, starts][order], np.r_[self.lengths, lengths][order]
        at = np.searchsorted(self.known, hashes)
        return self.starts[at][which], self.lengths[at][which]


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start`` to ``start + length - 1`` of each pair, one pair after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
