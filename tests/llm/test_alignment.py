"""Token alignment against a plain version that encodes whole texts and compares all tokens of a document."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from billing_audit.llm import alignment
from tests.llm.rows import documents, odd_documents

NAMES = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
#: Made-up texts with blanks, marks and signs that tokenizers treat in their own ways.
SIGNS = [
    "  two  blanks  inside and after  ",
    "line one\n line two \n\n\tline three\r\n",
    "a literal <|endoftext|> or <s> and <0x0A> here",
    "a lower one eighth block ▁ is no blank",
    "no break space and　more \x1c \x85 x",
    "漢字とかな 混じり文 🙂🙂 done",
    "it's WE'LL they'd 12345 3.14 %%% ((())) x=1;y=2",
    " ",
    "\n",
    "x" * 3000,
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model")


def plain(rows):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    values = {chr(b): b for b in printable}
    values |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}

    found, holders = [], Counter()
    for doc_id, text, *_ in rows:
        a, b, sides = [], [], []
        if text:
            a = first.encode(" " + text, add_special_tokens=False).ids
            b = second.encode(text)
            sides.append([bytes(values[c] for c in first.id_to_token(t)) for t in a])
            pieces = [second.id_to_piece(t) for t in b]
            sides.append(
                [bytes([int(p[3:-1], 16)]) if second.is_byte(t) else p.replace("▁", " ").encode() for t, p in zip(b, pieces)]
            )
            if any(b"".join(side) != b" " + text.encode() for side in sides):
                a, b, sides = [], [], []
        spans = []
        for side in sides:
            ends = np.cumsum([len(t) for t in side]).tolist()
            spans.append(list(zip([0, *ends], ends)))
        links, groups = [], []
        if a:
            common = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
            at = 0
            for end in common:
                groups.append([[t for t, (s, e) in zip(ids, span) if at <= s and e <= end] for ids, span in zip((a, b), spans)])
                at = end
            near = 0
            for t, (s, e) in zip(a, spans[0]):
                while spans[1][near][1] <= s:
                    near += 1
                k = near
                while k < len(b) and spans[1][k][0] < e:
                    links.append((t, b[k]))
                    k += 1
        holders.update(set(links))
        found.append((doc_id, a, b, groups, links))
    highest = {}
    for (t, _), n in holders.items():
        highest[t] = max(n, highest.get(t, 0))
    rows = []
    for doc_id, a, b, groups, links in found:
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        best = sum(holders[link] == highest[link[0]] for link in links)
        digest = hashlib.sha256(text.encode()).hexdigest() if a else ""
        rows.append((doc_id, len(a), len(b), len(groups), len(links), best, sum(holders[x] for x in links), digest))
    return rows


@pytest.fixture(scope="module")
def rows():
    texts = [(i, " ".join(t.split(" ")[:2000]) if t else t) for i, t, *_ in odd_documents()]
    return [*texts, *[(100 + i, t) for i, t in enumerate(SIGNS)], (None, "a text without an id")]


def sort_key(row):
    return tuple((v is not None, v) for v in row)


@pytest.mark.parametrize("common", [alignment.COMMON_PAIRS, 20, 1])
def test_alignment_equals_the_plain_version(spark, files, rows, monkeypatch, common):
    """With few common pairs, documents look up the others in a join."""
    monkeypatch.setattr(alignment, "COMMON_PAIRS", common)
    got = alignment.aligned(documents(spark, rows), *files)
    assert got.columns == NAMES
    assert sorted(map(tuple, got.collect()), key=sort_key) == sorted(plain(rows), key=sort_key)


def test_no_rows(spark, files):
    assert alignment.aligned(documents(spark, [(1, None)]).limit(0), *files).count() == 0
    assert alignment.aligned(documents(spark, [(1, None), (2, "")]), *files).agg({"n_a": "sum"}).first()[0] == 0


@pytest.mark.parametrize("seed", range(5))
def test_overlaps_equal_the_intersection_of_spans(seed):
    draw = np.random.default_rng(seed)
    total = 400
    ends = [np.unique(np.r_[draw.choice(total, draw.integers(1, 300)) + 1, total]) for _ in range(2)]
    spans = [list(zip([0, *e[:-1].tolist()], e.tolist())) for e in ends]
    want = [(i, j) for i, (s, e) in enumerate(spans[0]) for j, (t, f) in enumerate(spans[1]) if s < f and t < e]
    assert [*zip(*(x.tolist() for x in alignment.overlaps(*ends)))] == want
