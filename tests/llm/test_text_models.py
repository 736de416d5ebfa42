"""Models that learn from documents: held-out accuracy, exact sums and odd rows."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter

import numpy as np

from billing_audit.llm import jobs, language, markov, toxicity
from tests.llm.rows import SCHEMA, documents, odd_documents


def test_languages_of_unseen_documents(spark, sf01):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang").collect()}
    found = [r for r in jobs.document_languages(spark, sf01).collect() if r.held_out]
    assert sum(r.lang_pred == truth[r.doc_id] for r in found) >= 0.97 * len(found)
    assert sum(r.accepted for r in found) >= 0.97 * len(found)


def test_language_of_odd_documents(spark):
    docs = documents(spark, [(d, t, "xx" if d % 2 else None) for d, t in odd_documents()])
    model = language.learned_model(docs)
    found = {r.doc_id: r for r in language.identified(docs, model).collect()}
    assert {d for d, r in found.items() if r.lang_pred == "und"} == {6, 7, 8}
    assert all(0 <= r.score <= 1 for r in found.values())
    untrained = language.learned_model(spark.createDataFrame([], SCHEMA))
    assert {r.lang_pred for r in language.identified(docs, untrained).collect()} == {"und"}
    assert language.accepted(docs, untrained).count() == 0


def test_a_few_wrong_labels_do_not_let_other_languages_pass(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").select("doc_id", "text", "lang")
    # Made-up texts: random letters under the labels of real languages, and sentences in languages without documents.
    draw = random.Random(3)
    wrong = [
        (10**9 + 100 * i + k, " ".join("".join(draw.choices("bcdfgjkqvwxz", k=6)) for _ in range(20 + 50 * i)), lang)
        for i in range(10)
        for k, lang in enumerate(("de", "en", "es", "fr"))
    ]
    others = [
        "De regering heeft gisteren besloten dat de nieuwe wet volgend jaar wordt ingevoerd, hoewel veel burgers dat niet willen.",
        "Rząd zdecydował wczoraj, że nowa ustawa wejdzie w życie w przyszłym roku, chociaż wielu obywateli tego nie chce.",
        "Penderfynodd y llywodraeth ddoe y bydd y gyfraith newydd yn dod i rym y flwyddyn nesaf, er nad yw pobl yn hapus.",
        "Pemerintah memutuskan kemarin bahwa undang-undang baru akan berlaku tahun depan, meskipun banyak warga tidak senang.",
    ]
    model = language.learned_model(docs.union(spark.createDataFrame(wrong, docs.schema)))
    assert language.accepted(documents(spark, list(enumerate(others))), model).count() == 0
    assert language.accepted(docs, model).count() >= 0.99 * docs.count()


def test_small_languages_keep_their_words_beside_large_ones(spark):
    # Made-up languages: one with many documents, one with few, each with letters of its own.
    draw = random.Random(4)

    def text(letters: str) -> str:
        return " ".join("".join(draw.choices(letters, k=5)) for _ in range(60))

    rows = [(i, text("abcdefgh"), "large") for i in range(300)] + [(1000 + i, text("stuvwxyz"), "small") for i in range(10)]
    model = language.learned_model(documents(spark, rows), vocabulary=200)
    assert model.languages == ["large", "small"]
    asked = documents(spark, [(i, text("stuvwxyz")) for i in range(20)])
    assert {r.lang_pred for r in language.identified(asked, model).collect()} == {"small"}


def test_likelihood_equals_the_sum_over_all_state_paths():
    draw = np.random.default_rng(5)
    model = markov.MarkovModel(1, 1, *[np.zeros(0)] * 5)
    model.start, model.moves, model.emits = draw.dirichlet(np.ones(3)), draw.dirichlet(np.ones(3), 3), draw.random((4, 3))
    symbols = np.array([0, 3, 1, 1, 2, 0, 3])
    total = 0.0
    for path in itertools.product(range(3), repeat=8):  # the first state emits nothing
        p = model.start[path[0]]
        for before, now, symbol in zip(path, path[1:], symbols, strict=False):
            p *= model.moves[before, now] * model.emits[symbol, now]
        total += p
    bounds = np.array([0, 7])
    assert math.isclose(markov.log_likelihood(model, symbols, bounds)[0], math.log(total))
    whole = markov.log_likelihood(model, np.tile(symbols, 100), np.array([0, 700]))[0]
    state, log = model.start, 0.0
    for symbol in np.tile(symbols, 100):
        state = state @ model.moves * model.emits[symbol]
        log, state = log + math.log(state.sum()), state / state.sum()
    assert math.isclose(whole, log)  # windows change nothing


def test_states_help_on_unseen_documents(spark, sf01):
    found = [r for r in jobs.document_likelihoods(spark, sf01).collect() if r.held_out]
    assert sum(r.score for r in found) > sum(r.base_score for r in found) + 0.1 * sum(r.n_tokens for r in found)


def test_rare_words_count_the_same_wherever_they_are_looked_up(spark, monkeypatch):
    # Repeated and missing ids, too: made-up rows beside the odd ones.
    docs = documents(spark, [*odd_documents(), (3, "one two three"), (None, "one two three four"), (None, "again one")])
    results = []
    for held in (1_000_000, 5):
        monkeypatch.setattr(markov, "LOOKED_UP", held)
        monkeypatch.setattr(markov, "FREQUENT", 3)
        rows = markov.scored(docs, *markov.learned_model(docs, passes=1)).collect()
        found = [(r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 5), round(r.score, 5)) for r in rows]
        results.append(sorted(found, key=str))
    assert results[0] == results[1]
    assert {r[1] for r in results[0] if r[0] == 6} == {1}  # a null text is one end token
    # Plain counts: every document of the corpus was learned from.
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m.group().lower(), r.text or "")) for r in docs.collect()]
    counts = Counter(w for t in tokens for w in [*t, None])
    total, kinds = counts.total(), len(counts)
    want = [(len(t) + 1, round(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in [*t, None]), 3)) for t in tokens]
    assert sorted((r[1], round(r[3], 3)) for r in results[0]) == sorted(want)
    assert all(r[1] == r[2] for r in results[0])


def test_random_letters_are_rejected_beside_a_small_language(spark):
    """Made-up languages of 400 and 40 documents, and one of 5."""
    draw = random.Random(2)

    def words(letters, n=60):
        pool = ["".join(draw.choices(letters, k=5)) for _ in range(60)]
        return lambda: " ".join(draw.choices(pool, k=n))

    kinds = {"large": (words("abcdefgh"), 400), "small": (words("stuvwxyz"), 40), "tiny": (words("ijklmnop"), 5)}
    rows = [(1000 * k + i, text(), lang) for k, (lang, (text, n)) in enumerate(kinds.items()) for i in range(n)]
    model = language.learned_model(documents(spark, rows))
    junk = [(i, " ".join("".join(draw.choices("qrstuvwxyzijkl", k=5)) for _ in range(60))) for i in range(50)]
    assert sum(r.accepted for r in language.identified(documents(spark, junk), model).collect()) <= 2
    own = [(i, kinds[lang][0]()) for lang in ("large", "small") for i in range(50)]
    assert sum(r.accepted for r in language.identified(documents(spark, own), model).collect()) >= 95


def test_toxic_documents_that_the_model_has_not_seen(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    found = [(labels[r.doc_id], r.predicted) for r in jobs.toxic_documents(spark, folder).collect() if r.held_out and r.doc_id in labels]
    toxic = [p for t, p in found if t]
    clean = [p for t, p in found if not t]
    assert sum(toxic) >= 0.75 * len(toxic)
    assert sum(clean) <= 0.02 * len(clean)


def test_mentioning_a_group_is_not_toxic(spark):
    # Made-up sentences: insults mostly mention one group, neutral ones mostly another.
    rows, labels = [], []
    for i in range(400):
        toxic = i % 2
        group = "muslims" if (i % 20 < 18) == bool(toxic) else "christians"
        rows.append((i, f"{'awful' if toxic and i % 3 else 'plain'} words about {group} number{i % 7}"))
        labels.append((i, toxic))
    docs, labels = documents(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int")
    asked = documents(spark, [(1, "plain words about muslims"), (2, "plain words about christians"), (3, None), (4, "")])
    scores = {r.doc_id: r.score for r in toxicity.scored(asked, toxicity.learned_model(docs, labels)).collect()}
    assert abs(scores[1] - scores[2]) < 0.1
    assert scores[3] == scores[4]
    untrained = toxicity.learned_model(docs, labels.filter("false"))
    assert {round(r.score, 6) for r in toxicity.scored(asked, untrained).collect()} == {0.0}
