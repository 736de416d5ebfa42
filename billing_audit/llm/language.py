"""Language identification by character models with interpolated Kneser-Ney smoothing.

Each language has a model of the next letter given up to four letters before it in the same word.  All models lie in one
array of sorted n-gram hashes with a column per language, so a look-up serves every language at once.  A text gets the
language with the lowest cross-entropy per letter, over its whole length.

Confidence is calibrated on sampled documents that the models did not learn from: how sharply the difference between
languages separates right from wrong, and how far a language's own texts of similar length scatter above their median
cross-entropy.  Texts far beyond that, and texts without letters, are rejected.  The scatter is a quantile, so a few
documents with a wrong label or odd text do not widen it.

The models learn from at most about ``sample`` documents per language and the about ``vocabulary`` most frequent words of
each language, however large the others are.

Defined cases: a text that is null or has no letter gets ``und`` with score 0, and so does every text if there is
nothing to learn from; rows without a language are not learned from; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billing_audit.llm.frames import documents, map_batches, written
from billing_audit.llm.tokens import WordMemory, chunks, mix, words_of

ORDER = 5
UNKNOWN = "und"
_DISCOUNT = 0.75
_CHARACTERS = 2000  # that an unseen letter is one of
_BASE = 0x9E3779B97F4A7C15
_SCATTER = 0.9  # share of a language's documents that tell how far its texts scatter
_MARGIN = 8  # times that distance from the median is still accepted
_CLASS = 50  # calibration documents in a class of similar length, at least
_CLASSES = 8
_FEW = 4  # fewer calibration documents set no limit of their own


def _letters(words: pa.Array) -> pa.Array:
    """Lower-case letters of each word between blanks; other characters separate words."""
    return pc.replace_substring_regex(pc.binary_join_element_wise(" ", pc.utf8_lower(words), " ", ""), r"\P{L}+", " ")


class Grams:
    """n-grams that end at each letter, or at the blank after a word, of some words."""

    def __init__(self, words: pa.Array):
        text = _letters(words)
        self.owner_lengths = pc.utf8_length(text).to_numpy().astype(np.int64)
        codes = np.frombuffer("".join(text.to_pylist()).encode("utf-32-le"), np.uint32)
        owner = np.repeat(np.arange(len(words)), self.owner_lengths)
        blank = codes == 32
        at = np.arange(len(codes))
        begin = np.maximum.accumulate(np.where(blank, at, 0))  # the blank before the letter
        begin[blank] = np.r_[0, begin[:-1]][blank]
        ends = np.flatnonzero(at > begin) if len(at) else at
        ends = ends[(owner[ends] == owner[begin[ends]])] if len(ends) else ends
        self.owner, self.room = owner[ends], np.minimum(ends - begin[ends] + 1, ORDER)
        self.is_letter = ~blank[ends]
        values = mix(codes.astype(np.uint64) + np.uint64(1))
        self.hashes = [np.zeros(len(ends), np.uint64)]  # by length, ending at the letter
        self.before = [np.zeros(len(ends), np.uint64)]  # ending before it
        for name, last in ((self.hashes, ends), (self.before, ends - 1)):
            total = np.zeros(len(ends), np.uint64)
            for n in range(ORDER):
                total = total + values[np.maximum(last - n, 0)] * np.uint64(pow(_BASE, n, 2**64))
                name.append(mix(total + np.uint64(n + 1)))


def _counted_grams(words: pa.Array, counts: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """For each length, the distinct n-grams of some words: hash, count, context and the n-gram without its first letter."""
    grams = Grams(words)
    weight = counts[grams.owner]
    out = []
    for n in range(1, ORDER + 1):
        there = grams.room >= n
        hashes, first, which = np.unique(grams.hashes[n][there], return_index=True, return_inverse=True)
        # An n-gram counts by the distinct letters before it, unless nothing can stand before it.
        whole = (grams.room[there] == n) | (n == ORDER)
        count = np.bincount(which, weight[there] * whole, minlength=len(hashes))
        if n < ORDER:
            longer = np.unique(grams.hashes[n + 1][grams.room > n], return_index=True)[1]
            at = np.searchsorted(hashes, grams.hashes[n][grams.room > n][longer])
            count += np.bincount(at, minlength=len(hashes))
        out.append((hashes, count, grams.before[n - 1][there][first], grams.hashes[n - 1][there][first]))
    return out


@dataclass
class LanguageModel:
    """Log probabilities by n-gram and back-off weights by context, with a column per language."""

    languages: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    contexts: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    sharpness: float = 1.0
    longest: np.ndarray | None = None  # letters, by language and class of text length
    usual: np.ndarray | None = None  # median letters, median cross-entropy and accepted distance from it, likewise

    @classmethod
    def learned(cls, table: pa.Table) -> LanguageModel:
        """From counted words: ``lang``, ``word``, ``n``."""
        model = cls(sorted(table.column("lang").unique().to_pylist()))
        own = []
        for lang in model.languages:  # one after the other: their letters take far more memory than their n-grams
            mine = table.filter(pc.equal(table.column("lang"), lang)).combine_chunks()
            own.append(_counted_grams(mine.column("word").combine_chunks(), mine.column("n").to_numpy().astype(np.float64)))
        lower = np.full((1, len(own)), 1 / _CHARACTERS)
        lower_hashes = np.zeros(1, np.uint64)
        for n in range(1, ORDER + 1):
            parts = [counted[n - 1] for counted in own]
            union, first = np.unique(np.concatenate([p[0] for p in parts]), return_index=True)
            context = np.concatenate([p[2] for p in parts])[first]
            shorter = np.concatenate([p[3] for p in parts])[first]
            contexts, of = np.unique(context, return_inverse=True)
            counts_of = np.zeros((len(union), len(own)))
            for column, (hashes, count, _, _) in enumerate(parts):
                counts_of[np.searchsorted(union, hashes), column] = count
            columns = counts_of.T
            total = np.stack([np.bincount(of, c, minlength=len(contexts)) for c in columns], axis=1)
            kinds = np.stack([np.bincount(of, c > 0, minlength=len(contexts)) for c in columns], axis=1)
            left = np.where(total > 0, np.minimum(1, _DISCOUNT * kinds / np.maximum(total, 1e-9)), 1.0)
            seen = np.maximum(counts_of - _DISCOUNT, 0) / np.maximum(total[of], 1e-9)
            lower = seen + left[of] * lower[np.searchsorted(lower_hashes, shorter)]
            lower_hashes = union
            model.grams.append((union, np.log(lower)))
            model.contexts.append((contexts, np.log(left)))
        return model

    def log_probabilities(self, words: pa.Array) -> np.ndarray:
        """For each word, its log probability in each language and its number of letters."""
        grams = Grams(words)
        total = np.zeros((len(grams.owner), len(self.languages)))
        open_ = np.arange(len(grams.owner))
        for n in range(ORDER, 0, -1):
            now = open_[grams.room[open_] >= n]
            found, at = _find(self.grams[n - 1][0], grams.hashes[n][now])
            total[now[found]] += self.grams[n - 1][1][at[found]]
            missed = now[~found]
            known, at = _find(self.contexts[n - 1][0], grams.before[n - 1][missed])
            total[missed[known]] += self.contexts[n - 1][1][at[known]]
            left = np.ones(len(grams.owner), bool)
            left[now[found]] = False
            open_ = open_[left[open_]]
        total[open_] += np.log(1 / _CHARACTERS)
        out = np.zeros((len(words), len(self.languages) + 1))
        for column in range(len(self.languages)):
            out[:, column] = np.bincount(grams.owner, total[:, column], minlength=len(words))
        out[:, -1] = np.bincount(grams.owner, grams.is_letter, minlength=len(words))
        return out

    def scorer(self) -> WordMemory:
        def learn(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            return self.log_probabilities(words), np.ones(len(words), np.int64)

        return WordMemory(learn)

    def entropies(self, scorer: WordMemory, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per letter of each text in each language, and its letters."""
        words = words_of(texts)
        starts, _ = scorer.look_up(words)
        sums = np.zeros((len(starts) + 1, len(self.languages) + 1))
        np.cumsum(scorer.values[starts], axis=0, out=sums[1:])
        sums = np.diff(sums[words.bounds], axis=0)
        letters = np.rint(sums[:, -1])
        return -sums[:, :-1] / np.maximum(letters, 1)[:, None], letters

    def confidence(self, entropies: np.ndarray, letters: np.ndarray, sharpness: float | None = None) -> np.ndarray:
        """Probability of each language given the text."""
        weight = (sharpness or self.sharpness) * np.sqrt(letters)[:, None]
        odds = np.exp(-(entropies - entropies.min(1, keepdims=True)) * weight)
        return odds / odds.sum(1, keepdims=True)

    def calibrate(self, table: pa.Table) -> None:
        """Set sharpness and limits by documents with a known language: ``lang``, ``text``-derived ``entropies``, ``letters``."""
        self.longest = np.full((len(self.languages), _CLASSES), np.inf)
        self.usual = np.full((len(self.languages), _CLASSES, 3), np.inf)
        at = {lang: i for i, lang in enumerate(self.languages)}
        rows = [(at[r["lang"]], r["entropies"], r["letters"]) for r in table.to_pylist() if r["lang"] in at and r["letters"]]
        if not rows:
            return
        truth, entropies, letters = (np.array(x) for x in zip(*rows, strict=True))
        tried = 2.0 ** np.arange(-4, 7)
        fit = [np.log(self.confidence(entropies, letters, s)[np.arange(len(truth)), truth] + 1e-9).sum() for s in tried]
        self.sharpness = float(tried[int(np.argmax(fit))])
        own = entropies[np.arange(len(truth)), truth]
        for i in range(len(self.languages)):
            mine = np.flatnonzero(truth == i)
            if len(mine) < _FEW:
                continue
            mine = mine[np.argsort(letters[mine], kind="stable")]
            classes = np.array_split(mine, min(max(len(mine) // _CLASS, 1), _CLASSES))
            for k, some in enumerate(classes):
                usual, high = np.quantile(own[some], [0.5, _SCATTER], method="lower")
                self.usual[i, k] = np.median(letters[some]), usual, _MARGIN * (high - usual)
                if k < len(classes) - 1:
                    self.longest[i, k] = letters[some].max()
        # Languages with too few documents of their own take the limits of the most lenient other one.
        reach = self.usual[:, 0, 1] + self.usual[:, 0, 2]
        known = np.isfinite(reach)
        if known.any():
            lenient = int(np.argmax(np.where(known, reach, -np.inf)))
            self.longest[~known], self.usual[~known] = self.longest[lenient], self.usual[lenient]

    def accepts(self, entropies: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """Whether each text is as likely as texts of its language and length are; shorter texts may scatter more."""
        best = entropies.argmin(1)
        length, usual, distance = self.usual[best, (letters[:, None] > self.longest[best]).sum(1)].T
        limit = usual + distance * np.sqrt(np.maximum(length / np.maximum(letters, 1), 1))
        return (letters > 0) & (entropies.min(1) <= limit)


def _find(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(values, wanted), max(len(values) - 1, 0))
    return (values[at] == wanted if len(values) else np.zeros(len(wanted), bool)), at


def _word_counts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batch):
        words = words_of(chunk.column("text"))
        langs = chunk.column("lang").dictionary_encode()
        code = langs.indices.to_numpy().astype(np.int64)[words.text_of_word()]
        table = pa.table({"lang": code, "word": words.strings().dictionary_encode()})
        counted = table.group_by(["lang", "word"]).aggregate([([], "count_all")]).combine_chunks()
        for part in counted.to_batches():
            yield pa.RecordBatch.from_arrays(
                [
                    langs.dictionary.take(part.column("lang")),
                    part.column("word").cast(pa.string()),
                    part.column("count_all"),
                ],
                ["lang", "word", "n"],
            )


def _most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """About the ``limit`` most frequent words of each language; of the last, equally frequent ones a fixed draw."""
    counts = written(counts, "words")
    before = Window.partitionBy("lang").orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, -1)
    room = F.lit(limit) - F.coalesce(F.sum("words").over(before), F.lit(0))
    levels = counts.groupBy("lang", "n").agg(F.count(F.lit(1)).alias("words")).withColumn("share", room / F.col("words"))
    draw = F.pmod(F.xxhash64("word"), F.lit(1_000_000)) / 1_000_000
    return counts.join(F.broadcast(levels.filter("share > 0")), ["lang", "n"]).filter(draw < F.col("share")).select("lang", "word", "n")


def learned_model(docs: DataFrame, sample: int = 3000, vocabulary: int = 150_000) -> LanguageModel:
    """Learn and calibrate the models from documents whose ``lang`` is known."""
    docs = documents(docs, "doc_id", "text", "lang").filter("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1_000_000))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, int(1_250_000 * min(1, sample / n)))])
    drawn = docs.filter(draw < share[F.col("lang")])
    apart = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(5)) == 0
    counts = map_batches(drawn.filter(~apart), _word_counts, "lang string, word string, n long")
    counts = counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    model = LanguageModel.learned(_most_frequent(counts, vocabulary).toArrow())
    if not model.languages:
        return model

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = model.scorer()
        for batch in batches:
            for chunk in chunks(batch):
                entropies, letters = model.entropies(scorer, chunk.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [chunk.column("lang"), pa.array(list(entropies)), pa.array(letters)], ["lang", "entropies", "letters"]
                )

    model.calibrate(drawn.filter(apart).mapInArrow(score, "lang string, entropies array<double>, letters double").toArrow())
    return model


def identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (confidence, 0 to 1) and ``accepted`` for every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        scorer = model.scorer() if model.languages else None
        for batch in batches:
            for chunk in chunks(batch):
                best = np.full(chunk.num_rows, len(names) - 1)
                score, accepted = np.zeros(chunk.num_rows), np.zeros(chunk.num_rows, bool)
                if scorer:
                    entropies, letters = model.entropies(scorer, chunk.column("text"))
                    some = letters > 0
                    best[some] = entropies.argmin(1)[some]
                    score[some] = model.confidence(entropies, letters).max(1)[some]
                    accepted = model.accepts(entropies, letters)
                yield pa.RecordBatch.from_arrays(
                    [chunk.column("doc_id"), pa.array(names[best].tolist(), pa.string()), pa.array(score), pa.array(accepted)],
                    ["doc_id", "lang_pred", "score", "accepted"],
                )

    return documents(docs, "doc_id", "text").mapInArrow(
        identify, "doc_id long, lang_pred string, score double, accepted boolean"
    )


def accepted(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose text is accepted, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        scorer = model.scorer() if model.languages else None
        for batch in batches:
            for chunk in chunks(batch, place):
                if scorer:
                    fits = model.accepts(*model.entropies(scorer, chunk.column(place)))
                    yield chunk.filter(pa.array(fits))

    return docs.mapInArrow(keep, docs.schema)
