"""The tree of conversation beginnings against a plain version that lists every beginning."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from billing_audit.llm import frames, jobs, prefixes

SCHEMA = "conv_id long, turn int, role string, text string, depth long, node string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain(rows, silent=()):
    talks = {c: [] for c in silent}
    for conv_id, turn, role, text in rows:
        talks.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in talks.items()}
    members = {}
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
    found = []
    for start, ids in members.items():
        under = [n for n in members if n[: len(start)] == start]
        children = {n[:-1] for n in members if n}
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in under if n)
        ends = ",".join(str(c) for c in sorted(ids) if talks[c] == start)
        found.append(
            (
                min(ids),
                len(start),
                min(members[start[:-1]]) if start else None,
                len(ids),
                sum(len(n) == len(start) + 1 for n in under),
                sum(n not in children for n in under),
                saved,
                hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def rows():
    """Made-up chat turns: shared beginnings, whole copies, a beginning that is a conversation, odd and missing values."""
    draw = random.Random(3)
    made = []
    for conv_id in range(-5, 120):
        place = 0
        while draw.random() < 0.85 or not place:
            text = f"made-up turn {draw.randrange(2)}\tsaid  twice\n" if draw.random() < 0.8 else f"only in {conv_id}"
            made.append((conv_id, place, draw.choice(["user", "user", None]), text))
            place += 1
    made += [(200 + c, t, "user", f"copy {t}") for c in range(70) for t in range(3)]
    made += [(300, t, "user", f"copy {t}") for t in range(40)]
    made += [(301, t, "user", f"copy {t}") for t in range(55)] + [(302, t, "user", f"copy {min(t, 20)}") for t in range(45)]
    made += [(400, None, "user", "no place"), (400, 0, None, None), (401, 1, "", ""), (401, None, "user", "no place")]
    return made


@pytest.mark.parametrize("sizes", [(512, 2048, 10_000), (7, 5, 3), (1, 1, 1)])
def test_tree_equals_the_plain_version(spark, rows, monkeypatch, sizes):
    """Also where conversations, beginnings and common nodes are cut into many small parts."""
    for module, name, value in zip((prefixes, prefixes, frames), ("PIECE_TURNS", "SHARD_PIECES", "COMMON_KEYS"), sizes):
        monkeypatch.setattr(module, name, value)
    turns = spark.createDataFrame([(*r, 9, "x") for r in rows], SCHEMA)
    silent = spark.createDataFrame([(c,) for c in (1, 500, 501, 501, None)], "conv_id long")
    found = jobs.conversation_prefixes(turns, silent)
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect()), key=str) == plain(rows, silent=(500, 501))


def test_repeated_rows_and_no_rows(spark, rows):
    few = [*rows[:30], *rows[:30], *rows[:7]]
    turns = spark.createDataFrame([(*r, 9, "x") for r in few], SCHEMA)
    assert sorted(map(tuple, jobs.conversation_prefixes(turns).collect()), key=str) == plain(few)
    assert jobs.conversation_prefixes(turns.limit(0)).count() == 0
