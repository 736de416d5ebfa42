"""A hidden Markov language model: how likely each document is, word by word.

Hidden states follow one another and each emits a symbol.  The ``FREQUENT`` most frequent words are symbols of their
own; all other words share a symbol with the words that end alike, within which each has its part by its count.
States and symbols are learned by Baum-Welch: every pass runs the forward-backward recursion over all training
documents where they lie, and only the expected counts are summed across partitions.  Word counts cover all training
documents; they grow with the corpus, so rare words meet theirs in a join, and never travel to the driver.

The likelihood of a document is exact, however long it is: it is cut into windows, the scaled forward recursion runs
through all windows at once from every state, and the windows' results are multiplied in order.

Defined cases: a null or blank text consists of the end token alone; without training documents every token is unknown;
rows with equal id get the sums of their own text plus the known rare words of all of them; a row without an id takes
its rare words as unknown; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billing_audit.llm.frames import documents, written
from billing_audit.llm.tokens import Words, chunks, mix, words_of

STATES = 8
#: Words with a symbol of their own, and symbols for the endings of all others.
FREQUENT, ENDINGS = 12_000, 4096
#: Most words whose counts every task holds.
LOOKED_UP = 1_000_000
#: Tokens the recursion runs through in one go.
WINDOW = 256
#: Documents that the first guess of the states is made from.
SAMPLE = 1000
_END = 1  # stands for the hash of the end token


def _ending(words: Words) -> np.ndarray:
    """The group of words that end with the same three bytes."""
    last = np.zeros(len(words.hashes), np.uint64)
    for back in range(1, 4):
        at = words.ends - back
        byte = words.data[np.maximum(at, 0)].astype(np.uint64)
        byte += np.uint64(32) * ((byte >= 65) & (byte <= 90))
        last = last * np.uint64(257) + np.where(at >= words.starts, byte, 0).astype(np.uint64)
    return (mix(last) % np.uint64(ENDINGS)).astype(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of a partition with their counts, summed as far as memory allows."""
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def summed() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes, ending, n = (np.concatenate(x) for x in zip(*held, strict=True))
        hashes, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        return hashes, ending[first], np.bincount(which, n).astype(np.int64)

    def rows() -> pa.RecordBatch:
        hashes, ending, n = summed()
        return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(ending), pa.array(n)], ["word", "ending", "n"])

    for batch in batches:
        for chunk in chunks(batch):
            words = words_of(chunk.column("text"), lower=True)
            hashes, first, n = np.unique(words.hashes, return_index=True, return_counts=True)
            held.append((np.r_[hashes, np.uint64(_END)], np.r_[_ending(words)[first], 0], np.r_[n, chunk.num_rows]))
            if sum(len(h[0]) for h in held) > 3_000_000:
                held = [summed()]
                if len(held[0][0]) > 2_000_000:
                    yield rows()
                    held = []
    if held:
        yield rows()


@dataclass
class MarkovModel:
    """Word counts that tasks hold, and the states."""

    tokens: int  # all training tokens
    distinct: int
    known: np.ndarray  # sorted hashes of the words looked up here
    counts: np.ndarray
    symbols: np.ndarray  # of each of them; beyond the endings for those with a symbol of their own
    mass: np.ndarray  # tokens of the words that share each ending
    kinds: np.ndarray  # such words
    start: np.ndarray | None = None
    moves: np.ndarray | None = None  # from state to state
    emits: np.ndarray | None = None  # probability of each symbol (row) in each state

    def unknown(self) -> np.ndarray:
        """log10 of the part of an ending that an unknown word takes: half a token for each word known with it."""
        return np.log10((0.5 * self.kinds + 0.5) / (self.mass + 0.5))

    def read(self, texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Words; for each token, ends included: its symbol, its count if looked up here; the texts' bounds in them."""
        words = words_of(texts, lower=True)
        hashes = np.insert(words.hashes, words.bounds[1:], np.uint64(_END))
        symbols = np.insert(_ending(words), words.bounds[1:], 0)
        at = np.minimum(np.searchsorted(self.known, hashes), max(len(self.known) - 1, 0))
        found = self.known[at] == hashes if len(self.known) else np.zeros(len(hashes), bool)
        symbols[found] = self.symbols[at[found]]
        counts = np.zeros(len(hashes), np.int64)
        counts[found] = self.counts[at[found]]
        return words, hashes, symbols, counts, words.bounds + np.arange(len(words.bounds))


def _windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts: text, begin and length of each window, the longest windows first."""
    total = np.diff(bounds)
    many = -(-total // WINDOW)
    owner = np.repeat(np.arange(len(total)), many)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many)
    begin = bounds[owner] + number * WINDOW
    length = np.minimum(WINDOW, bounds[owner + 1] - begin)
    order = np.argsort(-length, kind="stable")
    return owner[order], begin[order], length[order]


def log_likelihood(model: MarkovModel, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Natural log probability of each text's symbols, by the scaled forward recursion."""
    owner, begin, length = _windows(bounds)
    states = len(model.start)
    through = np.tile(np.eye(states), (len(owner), 1, 1))  # from the state before a window to the one at its end
    scale = np.zeros(len(owner))
    for t in range(int(length[0]) if len(length) else 0):
        now = int(np.searchsorted(-length, -t))  # windows longer than t
        step = (through[:now].reshape(-1, states) @ model.moves).reshape(now, states, states)
        step *= model.emits[symbols[begin[:now] + t]][:, None, :]
        total = step.sum((1, 2))
        through[:now] = step / total[:, None, None]
        scale[:now] += np.log(total)
    out = np.zeros(len(bounds) - 1)
    state = np.tile(model.start, (len(out), 1))
    order = np.lexsort((begin, owner))
    number = (begin - bounds[owner]) // WINDOW
    for n in range(int(number.max()) + 1 if len(number) else 0):
        now = order[number[order] == n]
        text = owner[now]
        ahead = np.einsum("ij,ijk->ik", state[text], through[now])
        total = ahead.sum(1)
        state[text] = ahead / total[:, None]
        out[text] += np.log(total) + scale[now]
    return out


def expected_counts(model: MarkovModel, symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch: how often each state is expected to begin, to follow another, and to emit each symbol.

    Windows of a long text are learned from one by one.
    """
    _, begin, length = _windows(bounds)
    states = len(model.start)
    ahead = np.zeros((len(symbols), states))
    emitted = model.emits[symbols]
    counts = [int(np.searchsorted(-length, -t)) for t in range(int(length[0]) if len(length) else 0)]
    scale = np.ones(len(symbols))
    last = np.tile(model.start, (len(begin), 1))
    for t, now in enumerate(counts):
        at = begin[:now] + t
        step = (last[:now] @ model.moves) * emitted[at]
        scale[at] = step.sum(1)
        last[:now] = ahead[at] = step / scale[at][:, None]
    moves = np.zeros((states, states))
    later = np.ones((len(begin), states))
    for t in range(len(counts) - 1, -1, -1):
        now = counts[t]
        at = begin[:now] + t
        weighted = emitted[at] * later[:now] / scale[at][:, None]
        before = ahead[at - 1] if t else np.tile(model.start, (now, 1))
        moves += before.T @ weighted
        ahead[at] *= later[:now]  # now the probability of each state given the whole window
        later[:now] = weighted @ model.moves.T
    start = (model.start * later).sum(0)
    emits = np.stack([np.bincount(symbols, ahead[:, k], minlength=len(model.emits)) for k in range(states)], axis=1)
    return start, moves * model.moves, emits


def _renewed(model: MarkovModel, start: np.ndarray, moves: np.ndarray, emits: np.ndarray) -> None:
    """Set probabilities to expected counts; a little is added to each, so that nothing becomes impossible."""
    usual = emits.sum(1, keepdims=True) + 0.5
    emits = emits + 10 * usual / usual.sum()
    moves = moves + 0.1 + 1e-4 * moves.sum(1, keepdims=True)
    model.start = (start + 0.1) / (start + 0.1).sum()
    model.moves = moves / moves.sum(1, keepdims=True)
    model.emits = emits / emits.sum(0, keepdims=True)


def _guess(model: MarkovModel, symbols: np.ndarray, bounds: np.ndarray, rounds: int = 12) -> None:
    """First states: each resembles some sampled texts; then Baum-Welch over the sample."""
    size = ENDINGS + FREQUENT
    usual = np.bincount(symbols, minlength=size) + 0.5
    emits = np.tile(0.3 * usual[:, None] / usual.sum(), (1, STATES))
    texts = np.arange(len(bounds) - 1)
    for k in range(STATES):
        for text in texts[k::STATES][:3]:
            own = symbols[bounds[text] : bounds[text + 1]]
            emits[:, k] += np.bincount(own, minlength=size) / len(own)
    model.start = np.full(STATES, 1 / STATES)
    model.moves = np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES)
    model.emits = emits / emits.sum(0)
    for _ in range(rounds if len(texts) else 0):
        _renewed(model, *expected_counts(model, symbols, bounds))


def learned_model(docs: DataFrame, passes: int = 2) -> tuple[MarkovModel, DataFrame]:
    """The model, and the counts of the words that tasks do not hold (``word``, ``ending``, ``n``)."""
    docs = documents(docs, "doc_id", "text")
    counts = docs.mapInArrow(_count_words, "word long, ending long, n long")
    counts = written(counts.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n")), "words")
    # How many words have each count tells from which count on all words fit into the look-up.
    by_count = counts.groupBy("n").agg(F.count(F.lit(1)).alias("words")).toArrow().sort_by([("n", "descending")])
    fits = np.cumsum(by_count.column("words").to_numpy()) <= LOOKED_UP
    least = int(by_count.column("n").to_numpy()[fits].min()) if fits.any() else 1 << 62
    top = counts.filter(F.col("n") >= least).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    own = top.column("word").to_numpy()[:FREQUENT]
    is_own = np.arange(top.num_rows) < FREQUENT
    symbols = np.where(is_own, ENDINGS + np.arange(top.num_rows), top.column("ending").to_numpy())
    order = np.argsort(top.column("word").to_numpy().view(np.uint64))
    groups = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).toArrow()
    mass, kinds = np.zeros((2, ENDINGS))
    mass[groups.column("ending").to_numpy()] = groups.column("n").to_numpy()
    kinds[groups.column("ending").to_numpy()] = groups.column("words").to_numpy()
    np.subtract.at(mass, top.column("ending").to_numpy()[: len(own)], top.column("n").to_numpy()[: len(own)])
    np.subtract.at(kinds, top.column("ending").to_numpy()[: len(own)], 1)
    model = MarkovModel(
        tokens=int(groups.column("n").to_numpy().sum()),
        distinct=int(groups.column("words").to_numpy().sum()),
        known=top.column("word").to_numpy().view(np.uint64)[order],
        counts=top.column("n").to_numpy()[order],
        symbols=symbols[order],
        mass=mass,
        kinds=kinds,
    )
    share = int(1_000_000 * min(1.0, SAMPLE / max(docs.count(), 1)))
    sample = docs.filter(F.pmod(F.xxhash64("doc_id", F.lit("states")), F.lit(1_000_000)) < share)
    texts = sample.select("text").toArrow().column("text").combine_chunks()
    _, _, tokens, _, bounds = model.read(texts)
    _guess(model, tokens, bounds)
    for _ in range(passes):
        _renewed(model, *_pass(docs, model))
    return model, counts.filter(F.col("n") < least)


def _pass(docs: DataFrame, model: MarkovModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected counts over all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    columns = [f"s{k}" for k in range(STATES)]

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        total = np.zeros((1 + STATES + ENDINGS + FREQUENT, STATES))
        for batch in batches:
            for chunk in chunks(batch):
                _, _, symbols, _, bounds = model.read(chunk.column("text"))
                start, moves, emits = expected_counts(model, symbols, bounds)
                total += np.concatenate([start[None], moves, emits])
        used = np.flatnonzero(total.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, total[used].T)], ["row", *columns])

    parts = docs.mapInArrow(expect, "row long, " + ", ".join(f"{c} double" for c in columns))
    sums = parts.groupBy("row").agg(*[F.sum(c).alias(c) for c in columns]).toArrow()
    total = np.zeros((1 + STATES + ENDINGS + FREQUENT, STATES))
    for k, column in enumerate(columns):
        total[sums.column("row").to_numpy(), k] = sums.column(column).to_numpy()
    shared.unpersist()
    return total[0], total[1 : 1 + STATES], total[1 + STATES :]


def scored(docs: DataFrame, model: MarkovModel, rare: DataFrame) -> DataFrame:
    """Log10 probability of every text by the model, and by word counts alone.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known``, ``train_tokens``, ``base_score`` and ``score``.
    """
    docs = documents(docs, "doc_id", "text")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        unknown = model.unknown()
        for batch in batches:
            for chunk in chunks(batch):
                _, hashes, symbols, counts, bounds = model.read(chunk.column("text"))
                part = np.zeros(len(symbols))
                shares = symbols < ENDINGS
                part[shares] = unknown[symbols[shares]]
                known = shares & (counts > 0)
                part[known] = np.log10((counts[known] - 0.5) / (model.mass[symbols[known]] + 0.5))
                base = np.log10((counts + 0.5) / (model.tokens + 0.5 * (model.distinct + 1)))
                sums = np.cumsum(np.stack([part, base, counts > 0]), axis=1)
                sums = np.diff(np.concatenate([np.zeros((3, 1)), sums], axis=1)[:, bounds], axis=1)
                total = log_likelihood(model, symbols, bounds) / np.log(10) + sums[0]
                missing = np.flatnonzero(counts == 0)
                owners = np.searchsorted(bounds, missing, side="right") - 1
                order = np.argsort(owners, kind="stable")
                cuts = np.searchsorted(owners[order], np.arange(chunk.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        chunk.column("doc_id"),
                        pa.array(np.diff(bounds)),
                        pa.array(np.rint(sums[2]).astype(np.int64)),
                        pa.array(sums[1]),
                        pa.array(total),
                        pa.ListArray.from_arrays(pa.array(cuts), pa.array(hashes[missing[order]].view(np.int64))),
                    ],
                    ["doc_id", "n_tokens", "n_known", "base_score", "score", "missing"],
                )

    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double, missing array<long>"
    # Ids may repeat or be null, so rows get a key of their own.
    first = written(docs.mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()), "likelihoods")
    # Words taken as unknown so far that do have a count, if a small one.
    unknown = docs.sparkSession.createDataFrame(
        pa.table({"ending": np.arange(ENDINGS), "unknown": model.unknown(), "mass": model.mass})
    )
    gains = rare.join(F.broadcast(unknown), "ending").select(
        "word",
        (F.log10((F.col("n") - 0.5) / (F.col("mass") + 0.5)) - F.col("unknown")).alias("gain"),
        (F.log10(F.col("n") + 0.5) - F.log10(F.lit(0.5))).alias("base_gain"),
    )
    found = (
        first.select("row", F.explode("missing").alias("word"))
        .join(gains.hint("merge"), "word")
        .groupBy("row")
        .agg(F.count(F.lit(1)).alias("known"), F.sum("gain").alias("gain"), F.sum("base_gain").alias("base_gain"))
    )
    return first.drop("missing").join(found, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("base_gain", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("gain", F.lit(0.0))).alias("score"),
    )
