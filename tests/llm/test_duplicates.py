"""Repeated passages, groups of near copies and benchmark items against plain loops over all pairs."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from billing_audit.llm import benchmarks, components, jobs, passages, similar
from tests.llm.rows import SCHEMA, documents, odd_documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")


def shingles(text):
    words = WORD.findall(lower(text))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_passages_match_a_plain_scan(spark):
    rows = dict(odd_documents())
    seen, expected = set(), {}
    for doc, text in sorted(rows.items()):
        words = WORD.findall(text or "")
        keep = [True] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                keep[i : i + 20] = [False] * 20
            seen.add(window)
        expected[doc] = (" ".join(w for w, k in zip(words, keep, strict=True) if k), len(words), keep.count(False))
    found = passages.without_repeated_passages(documents(spark, odd_documents())).collect()
    assert Counter(r.doc_id for r in found) == Counter(d for d, _ in odd_documents())
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected


def test_groups_match_all_pairs(spark):
    rows = dict(odd_documents())
    for i in range(40):  # a family of near copies, each a few words from the next
        words = prose(9, 80)
        words[i % 80] = f"own{i}"
        rows[100 + i] = " ".join(words)
    sets = {d: shingles(t) for d, t in rows.items()}
    group = {d: d for d in rows}
    for a in rows:
        for b in rows:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {d: new if g == old else g for d, g in group.items()}
    found = similar.similar_groups(documents(spark, list(rows.items()))).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {d: (len(sets[d]), group[d]) for d in rows}


def test_large_cells_are_cut_without_losing_links(spark, monkeypatch):
    rows = []
    for i in range(60):
        words = prose(9, 80)
        words[i] = f"own{i}"
        rows.append((i, " ".join(words)))
    monkeypatch.setattr(similar, "BLOCK", 7)
    assert {r.component_id for r in similar.similar_groups(documents(spark, rows)).collect()} == {0}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 60)] + [(100, 102), (102, 101)], "a long, b long")
    found = {r.node: r.root for r in components.components(links).collect()}
    assert found == {**{i: 0 for i in range(1, 61)}, 101: 100, 102: 100}


def test_benchmark_items_match_all_pairs(spark):
    docs = dict(odd_documents())
    long = docs[13].split(" ")
    items = [(1, " ".join(long[500:540])), (2, " ".join(prose(77, 30))), (3, None), (4, "one two"), (5, docs[0][:200])]
    expected = set()
    for d, text in odd_documents():
        for i, item in items:
            own = shingles(item)
            if item and len(item.split()) > 4 and len(own & shingles(text)) >= 0.75 * len(own):
                expected.add((d, i))
    found = benchmarks.contaminated(documents(spark, odd_documents()), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
    assert (13, 1) in expected


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert passages.without_repeated_passages(none).count() == 0
    assert similar.similar_groups(none).count() == 0
    assert benchmarks.contaminated(none, spark.createDataFrame([], "item_id long, text string")).count() == 0


@pytest.mark.parametrize("job", [jobs.repeated_passages, jobs.similar_documents])
def test_every_document_has_one_row(spark, sf001, job):
    ids = [r.doc_id for r in job(spark, sf001).collect()]
    assert sorted(ids) == sorted(r.doc_id for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id").collect())


def test_short_items_and_items_without_blanks(spark):
    """Made-up items of fewer than five words: found whole, unless they are too short to mean anything."""
    items = [("q1", "日本で一番高い山は何ですか"), ("q2", "the CAPITAL of\tFrance"), ("q3", "yes"), ("q4", "incomprehensibilities matter")]
    texts = [
        (1, "序文。日本で一番高い山は何ですか。答え"),
        (2, "He said: name the  capital\nof France and more"),
        (3, "yes it does, and incomprehensibilities matters"),
        (4, None),
        (5, "incomprehensibilities matter"),
    ]
    found = benchmarks.contaminated(documents(spark, texts), spark.createDataFrame(items, "item_id string, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, "q1"), (2, "q2"), (5, "q4")}
