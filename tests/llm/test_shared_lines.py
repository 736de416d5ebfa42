"""Removal of shared lines against plain loops."""

from __future__ import annotations

import random

import pytest

from billing_audit.llm import frames, jobs, shared_lines
from billing_audit.llm.frames import read
from tests.llm.rows import documents, odd_documents


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\f\r"))


def plain(rows, min_length=20, min_documents=3):
    holders = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_length and doc_id is not None:
                holders.setdefault(key(line), set()).add(doc_id)
    last = {k: max(ids) for k, ids in holders.items() if len(ids) >= min_documents}
    found = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if last.get(key(x), doc_id) == doc_id]
        found.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return found


def order(row):
    return (row[0] is not None, row)


@pytest.fixture(scope="module")
def rows():
    """Made-up pages that share menus and notices in different spellings."""
    draw = random.Random(5)
    pool = [f"This is line number {n} of the SHARED notices" for n in range(12)]
    pool += ["Über uns — ÄÖÜ und mehr Text hier", "über uns — ÄÖÜ und mehr Text hier", "nineteen characters", "exactly 20 character", ""]
    forms = [str, str.upper, lambda x: f" \t{x}\r", lambda x: f"{x}\x0b\x0c", lambda x: f"\xa0{x}"]
    made = []
    for doc_id in range(60):
        lines = [draw.choice(forms)(draw.choice(pool)) for _ in range(draw.randrange(12))]
        lines += [f"own line of document {doc_id}, long enough"] * draw.randrange(3)
        draw.shuffle(lines)
        made.append((100 + doc_id, "\n".join(lines)))
    menu = "the menu that every single page has"
    made += [(300 + i, f"{menu}\n{menu}\nx") for i in range(40)]
    return [*[r[:2] for r in odd_documents()], *made, made[3], (made[5][0], made[6][1]), (None, made[7][1]), (None, None)]


@pytest.mark.parametrize("common", [frames.COMMON_KEYS, 2])
def test_lines_equal_the_plain_version(spark, rows, monkeypatch, common):
    """With few common keys, both ways of looking lines up are taken."""
    monkeypatch.setattr(frames, "COMMON_KEYS", common)
    found = shared_lines.without_shared_lines(documents(spark, rows))
    assert sorted(map(tuple, found.collect()), key=order) == sorted(plain(rows), key=order)


def test_other_limits(spark, rows):
    found = shared_lines.without_shared_lines(documents(spark, rows), min_length=1, min_documents=2)
    assert sorted(map(tuple, found.collect()), key=order) == sorted(plain(rows, 1, 2), key=order)


def test_no_rows(spark, rows):
    assert shared_lines.without_shared_lines(documents(spark, rows).limit(0)).count() == 0


def test_no_python_workers(spark, sf001):
    plan = jobs.unshared_lines(spark, sf001)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert read(spark, sf001, "documents").count() == jobs.unshared_lines(spark, sf001).count()
