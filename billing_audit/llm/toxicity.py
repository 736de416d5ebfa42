"""A toxicity classifier that does not hold mentions of groups of people against a text.

A logistic regression scores the terms that a text has: its words and the first six letters of longer ones.  Labelled
texts often mention some groups mostly in insults, and a plain classifier then learns the group instead of the insult.
So each labelled text with an identity term is also read with that term swapped for others of its kind, and every
change of the score is penalised in training.

It learns from about ``sample`` labelled documents at most and uses their ``terms`` most telling terms.

Defined cases: a null or empty text gets the score of a text without any known term; without labels of both kinds every
score is the share of toxic labels (0 without labels); repeated rows are scored alike; a repeated label counts once, as
toxic if any copy is; further columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billing_audit.llm.frames import documents
from billing_audit.llm.tokens import WordMemory, chunks, spread, words_of

#: Words for groups of people; within a group each may stand for another.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "lesbian", "bisexual", "transgender", "heterosexual"),
    ("immigrants", "refugees", "natives", "foreigners"),
    ("africans", "americans", "asians", "europeans"),
    ("black", "white"),
    ("frauen", "männer"),
    ("muslime", "christen", "juden"),
    ("femmes", "hommes"),
    ("musulmans", "chrétiens", "juifs"),
    ("mujeres", "hombres"),
    ("musulmanes", "cristianos", "judíos"),
)
_IDENTITY = {term for group in IDENTITY_TERMS for term in group}
_PREFIX = 6


def terms_of(text: Column) -> Column:
    """The distinct terms of a text."""
    words = F.array_distinct(F.split(F.lower(F.regexp_replace(text, r"\P{L}+", " ")), " "))
    words = F.filter(words, lambda w: w != "")
    long = F.filter(words, lambda w: (F.char_length(w) > _PREFIX) & ~w.isin(*sorted(_IDENTITY)))
    return F.concat(words, F.array_distinct(F.transform(long, lambda w: F.concat(F.substring(w, 1, _PREFIX), F.lit("*")))))


def _terms_of_word(word: str) -> Iterator[str]:
    """As :func:`terms_of`, for one word between blanks."""
    for part in re.findall(r"[^\W\d_]+", word.lower()):
        yield part
        if len(part) > _PREFIX and part not in _IDENTITY:
            yield part[:_PREFIX] + "*"


@dataclass
class ToxicityModel:
    """Weights by term."""

    terms: list[str]
    weights: np.ndarray
    bias: float

    def memory(self) -> WordMemory:
        numbers = {term: i for i, term in enumerate(self.terms)}

        def learn(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            found = [[numbers[t] for t in _terms_of_word(w) if t in numbers] for w in words.to_pylist()]
            return np.array([i for ids in found for i in ids], np.int64), np.array([len(ids) for ids in found], np.int64)

        return WordMemory(learn)

    def features(self, memory: WordMemory, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of texts and of the terms they have, each pair once."""
        words = words_of(texts)
        starts, lengths = memory.look_up(words)
        pairs = np.repeat(words.text_of_word(), lengths) * max(len(self.terms), 1) + memory.values[spread(starts, lengths)]
        return np.divmod(np.unique(pairs), max(len(self.terms), 1))

    def scores(self, memory: WordMemory, texts: pa.Array) -> np.ndarray:
        text, term = self.features(memory, texts)
        return 1 / (1 + np.exp(-self.bias - np.bincount(text, self.weights[term], minlength=len(texts))))


def _partners(terms: list[str]) -> list[np.ndarray]:
    """Ways to swap identity terms: for each, the number of the term that takes the place of each term."""
    numbers = {term: i for i, term in enumerate(terms)}
    ways = []
    for step in range(1, max(map(len, IDENTITY_TERMS))):
        way = np.arange(len(terms))
        for group in IDENTITY_TERMS:
            for i, term in enumerate(group):
                way[numbers[term]] = numbers[group[(i + step) % len(group)]]
        ways.append(way)
    return ways


def fitted(
    terms: list[str], rows: np.ndarray, cols: np.ndarray, toxic: np.ndarray, fairness: float = 1.0, steps: int = 300
) -> ToxicityModel:
    """Fit weights to texts (``rows``) that have terms (``cols``); ``fairness`` weighs the counterfactual penalty."""
    share = toxic.mean() if len(toxic) else 0.0
    bias = float(np.log(max(share, 1e-9) / max(1 - share, 1e-9)))
    weights = np.zeros(len(terms))
    if not 0 < share < 1:
        return ToxicityModel(terms, weights, bias)
    n = len(toxic)
    ways = _partners(terms)
    identity = ways[0][cols] != cols
    id_rows, id_cols = rows[identity], cols[identity]
    first, second = np.zeros((2, len(terms) + 1))
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-bias - np.bincount(rows, weights[cols], minlength=n)))
        error = (p - toxic) / n
        slope = np.bincount(cols, error[rows], minlength=len(terms)) + 2e-5 * weights
        if len(id_rows):
            swapped = ways[step % len(ways)][id_cols]
            change = np.bincount(id_rows, weights[id_cols] - weights[swapped], minlength=n) * (2 * fairness / n)
            slope += np.bincount(id_cols, change[id_rows], minlength=len(terms))
            slope -= np.bincount(swapped, change[id_rows], minlength=len(terms))
        slope = np.r_[slope, error.sum()]
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        move = 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return ToxicityModel(terms, weights, float(bias))


def learned_model(docs: DataFrame, labels: DataFrame, sample: int = 20_000, terms: int = 5000) -> ToxicityModel:
    """Learn from the documents that ``labels`` (``doc_id``, ``toxic``) mark."""
    labels = documents(labels, "doc_id", "toxic").filter("toxic IS NOT NULL AND doc_id IS NOT NULL")
    docs = documents(docs, "doc_id", "text").filter("text IS NOT NULL")
    share = int(1_000_000 * min(1.0, sample / max(labels.count(), 1)))
    drawn = labels.filter(F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1_000_000)) < share)
    drawn = drawn.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = docs.join(F.broadcast(drawn), "doc_id")  # about ``sample`` pairs of numbers
    counts = (
        texts.select("toxic", F.explode(terms_of(F.col("text"))).alias("term"))
        .groupBy("term")
        .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
        .filter("bad + good >= 4")
    )
    total = drawn.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    bad, good = (total[0] or 0) + 1, (total[1] or 0) + 1
    odds = F.log((F.col("bad") + 0.5) / bad) - F.log((F.col("good") + 0.5) / good)
    telling = F.abs(odds) / F.sqrt(1 / (F.col("bad") + 0.5) + 1 / (F.col("good") + 0.5))
    chosen = [r["term"] for r in counts.orderBy(telling.desc(), "term").limit(terms).collect()]
    empty = ToxicityModel(sorted({*chosen, *_IDENTITY}), np.zeros(0), 0.0)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = empty.memory()
        for batch in batches:
            for chunk in chunks(batch):
                text, term = empty.features(memory, chunk.column("text"))
                bounds = np.searchsorted(text, np.arange(chunk.num_rows + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(term.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([chunk.column("toxic").cast(pa.int32()), lists], ["toxic", "terms"])

    table = texts.select("toxic", "text").mapInArrow(features, "toxic int, terms array<int>").toArrow().combine_chunks()
    lists = table.column("terms").combine_chunks() if table.num_rows else pa.array([], pa.list_(pa.int32()))
    rows = np.repeat(np.arange(table.num_rows), lists.value_lengths().to_numpy().astype(np.int64))
    return fitted(empty.terms, rows, lists.flatten().to_numpy(), table.column("toxic").to_numpy().astype(float))


def scored(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score``: the probability that each text is toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = shared.value.memory()
        for batch in batches:
            for chunk in chunks(batch):
                scores = shared.value.scores(memory, chunk.column("text"))
                yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return documents(docs, "doc_id", "text").mapInArrow(score, "doc_id long, score double")
