"""Sets of word shingles: the distinct runs of five words of a text, with A-Z in lower case, as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from billing_audit.llm.tokens import Words, mix, window_hashes, window_starts, words_of

#: Words in a shingle.
SHINGLE = 5


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and bounds: text i has the sorted distinct shingles ``bounds[i]`` to ``bounds[i + 1]`` (exclusive).

    A text of one to four words has one shingle, its whole word sequence; a text without words has none.
    """
    words = words_of(texts, lower=True)
    starts = window_starts(words.bounds, SHINGLE)
    owners = np.searchsorted(words.bounds, starts, side="right") - 1
    short, whole = _short_texts(words)
    owners = np.r_[owners, short]
    hashes = np.r_[window_hashes(words.hashes, SHINGLE)[starts], whole]
    order = np.lexsort((hashes, owners))
    owners, hashes = owners[order], hashes[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return hashes[fresh], np.searchsorted(owners[fresh], np.arange(len(texts) + 1))


def _short_texts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Texts with one to four words and the hash of their word sequence."""
    texts, hashes = [], []
    for n in range(1, SHINGLE):
        at = np.flatnonzero(words.counts() == n)
        if len(at):
            texts.append(at)
            hashes.append(mix(window_hashes(words.hashes, n)[words.bounds[at]] + np.uint64(n)))
    if not texts:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(texts), np.concatenate(hashes)
