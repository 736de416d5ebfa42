"""Archives, line rules, surrogates, packing and the pipeline: round trips and plain counts."""

from __future__ import annotations

import os
import re
import string
from collections import Counter, defaultdict

import numpy as np

import corpus_pipeline
from billing_audit.llm import jobs, lines, packing, private, warc
from tests.llm.rows import SCHEMA, documents, odd_documents

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_archives_return_what_was_written(spark, scratch_dir):
    pages = [(1, "u1", "<p>a</p>"), (2, "u2", None), (3, "u3", "<p>a</p>"), (4, None, ""), (5, "u\r\n5", "ü" * 70_000), (6, "u6", "\r\n\r\n")]
    warc.register(spark)
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.archived_pages(frame, "2025-01-01T00:00:00Z").write.format("warc").mode("append").save(f"{scratch_dir}/w")
    for split in (50, 10**9):  # wherever the archive is cut
        read = spark.read.format("warc").option("verify", "true").option("split_bytes", split).load(f"{scratch_dir}/w")
        rows = {int(r.record_id.split(":")[-1]): r for r in read.collect()}
        assert {p: r.refers_to for p, r in rows.items() if r.record_type == "revisit"} == {1: "urn:page:3", 2: "urn:page:4"}
        for page, _, html in pages:
            assert rows[page].payload_length == len((html or "").encode())
            if rows[page].record_type == "response":
                assert bytes(rows[page].payload) == (html or "").encode()
    assert read.filter("record_type = 'revisit' AND payload_digest IS NOT NULL").count() == 2
    assert read.filter("target_uri LIKE 'u3%'").select("record_id").count() == 1
    warc.archived_pages(frame.limit(0), "x").write.format("warc").mode("append").save(f"{scratch_dir}/none")
    assert spark.read.format("warc").load(f"{scratch_dir}/none").count() == 0


def test_measures_match_plain_counts(spark):
    rows = [*odd_documents(), (50, "a b c a b c d\nx\nx\n \n \nx # $"), (51, "a a a a")]
    found = {r.doc_id: r for r in lines.filtered(documents(spark, rows)).collect()}
    for doc, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
        full = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = found[doc]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered)), doc
        assert (r.n_dup_lines, r.n_symbols) == (len(full) - len(set(full)), len(re.findall(r"[#*$%&|<>]", text)))
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_lines_that_a_host_repeats(spark):
    own = lambda i, n: " ".join(f"w{i}x{j}" for j in range(n))
    notice = " ".join(f"legal{i}" for i in range(60))
    rows = [(i, f"{notice} {i}\n{own(i, 100 if i % 2 else 10)}", None, "a") for i in range(10)]
    rows += [(20 + i, f"{notice} 1\n{own(i, 10)}", None, f"host{i}") for i in range(10)]
    found = {r.doc_id: r for r in lines.filtered(documents(spark, rows), max_documents=5).collect()}
    assert {d for d, r in found.items() if not r.kept} == {2, 4, 6, 8}  # the first keeps its copy
    assert "legal1" in found[0].text and found[3].text == own(3, 100)


def test_surrogates(spark):
    # Names, numbers and addresses are made up for the test.
    text = "Mr. Paul Stone met Mrs. Anna Stone, MR. STONE and Госпожа Анна Иванова; 4111-1111-1111-1111 or 4111111111111111, (212) 555-0100, a@b.co A@B.CO 10.1.2.3."
    rows = [(1, text), (2, None), (3, ""), (4, "nothing here, 12 of 1.5"), (1, text), (5, " ".join(f"u{i}@x.org" for i in range(300)))]
    found = private.anonymised(documents(spark, rows), "k")
    assert found.columns == documents(spark, rows).columns
    new = {r.doc_id: r.text for r in found.collect()}
    assert found.count() == len(rows) and new[2] is None and new[3] == "" and new[4] == rows[3][1]
    for old in ("Stone", "STONE", "Paul", "Anna", "Иванова", "4111", "555-0100", "a@b", "10.1.2.3"):
        assert old not in new[1]
    names = re.fullmatch(r"Mr\. (\w+o) (\w+) met Mrs\. (\w+a) (\w+), MR\. (\w+) and Госпожа ([а-яА-Я]+) ([а-яА-Я]+); ([\d-]+) or (\d+), \(\d{3}\) \d{3}-\d{4}, (\w@\w\.co) (\S+) [\d.]+\.", new[1])
    assert names and names[2] == names[4] == names[5].capitalize() and names[10].upper() == names[11]
    card = names[8].replace("-", "")
    assert card == names[9] and sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(card))) % 10 == 0
    assert len(set(new[5].split())) == 300
    assert private.anonymised(spark.createDataFrame([], SCHEMA), "k").count() == 0


def test_names_are_replaced_wherever_their_document_has_them(spark):
    # The people are made up for the test.
    texts = [
        "Mr. Paul Stone arrived. Later Stone said that Paul Stone was ill; STONE'S house, Stone-built, Stones.",
        "Prof. Dr. Ann B. Field wrote to Mrs. Ann Field. Ann's letter: a@b.co",
        "Dr. Kim Park left. Monsieur Le Brun: Le jour de Brun.",
        "Paul Stone and Ann Field have no title here.",
        "Mr. Juan Luis Ortega, Ortega",
    ]
    rows = [*enumerate(texts), (5, None), (0, texts[0]), (6, " ".join(["Mr. Paul Stone.", *["Other Stone Word"] * 20_000]))]
    found = private.anonymised(documents(spark, rows), "k").collect()
    new = {r.doc_id: r.text for r in found}
    assert len(found) == len(rows) and new[3] == texts[3] and new[5] is None
    name = r"([A-Z][a-z]+)"
    first = re.fullmatch(rf"Mr\. {name} {name} arrived\. Later {name} said that {name} {name} was ill; (\w+)'S house, {name}-built, Stones\.", new[0])
    assert first and first[1] == first[4] != "Paul" and {first[2], first[3], first[5], first[7]} == {first[6].capitalize()} != {"Stone"}
    second = re.fullmatch(rf"Prof\. Dr\. {name} B\. {name} wrote to Mrs\. {name} {name}\. {name}'s letter: \w@\w\.co", new[1])
    assert second and second[1] == second[3] == second[5] and second[1][-1] == "a" and second[2] == second[4] != "Field"
    third = re.fullmatch(rf"Dr\. (\w+i) (\w+er) left\. Monsieur {name} {name}: Le jour de {name}\.", new[2])
    assert third and third[4] == third[5] != "Brun"
    assert not {"Juan", "Luis", "Ortega"} & set(re.findall(r"\w+", new[4]))
    assert new[6].count(first[2]) == 20_001 and "Stone" not in new[6] and new[6].count("Other") == 20_000


def test_common_forms_of_numbers_are_replaced(spark):
    # Made-up and specimen numbers.
    numbers = [
        "1-800-555-1234", "555.123.4567", "555 123 4567", "030 1234567", "+1.212.555.1234", "+49 30 1234567",
        "+33 1 23 45 67 89", "01 23 45 67 89", "+44 (0)20 7946 0958", "(030) 1234567", "212-555-0100", "020 7946 0958",
        "NL91 ABNA 0417 1643 00", "NL91ABNA0417164300", "GB29 NWBK 6016 1331 9268 19", "DE89 3704 0044 0532 0130 00",
        "FR14 2004 1010 0505 0001 3M02 606", "BE68 5390 0754 7034",
    ]
    others = ["+12345", "on 01.02.2020", "2020-01-02 10:30", "0.12345678", "300 000 000", "in 1999 2000", "SE12 MODEL", "version 1.20.3"]
    rows = [(i, f"Write to {n}. THEN wait.") for i, n in enumerate(numbers + others)]
    new = {r.doc_id: r.text for r in private.anonymised(documents(spark, rows), "k").collect()}
    for i, old in enumerate(numbers):
        shape = re.sub(r"[A-Z]", "[A-Z]", re.sub(r"\d", "0", re.sub(r"([^A-Z\d])", r"\\\1", old))).replace("0", r"\d")
        assert re.fullmatch(rf"Write to {shape}\. THEN wait\.", new[i]), (old, new[i])
        kept = sum(a == b for a, b in zip(rows[i][1][9:], new[i][9:], strict=True) if a.isdigit())
        assert kept <= 0.6 * sum(c.isdigit() for c in old), (old, new[i])
    assert [new[len(numbers) + i] for i in range(len(others))] == [t for _, t in rows[len(numbers) :]]


def test_clashing_surrogates_are_drawn_again(spark):
    every = spark.createDataFrame([("email", f"{a}@b.co") for a in "abcdefgh"], "kind string, entity string")
    found = private.surrogates(every, "k").collect()
    assert len({r.surrogate for r in found}) == 8 and not {r.surrogate for r in found} & {r.entity for r in found}


def test_surrogates_never_run_out(spark):
    # Made-up addresses and numbers: more of each form than it has surrogates of the same length.
    emails = [("email", f"{a}@{b}.co") for a in string.ascii_lowercase for b in string.ascii_lowercase]
    phones = [("phone", f"1{i:03}") for i in range(1000)]
    found = private.surrogates(spark.createDataFrame(emails + phones, "kind string, entity string"), "k").collect()
    assert len({r.surrogate for r in found}) == len(found) == 1676
    assert not {r.surrogate for r in found} & {r.entity for r in found}
    written = spark.createDataFrame([("phone", "(212) 555-0100", "213444999977"), ("phone", "+1 23", "456")], "k string, t string, s string")
    assert [r[0] for r in written.select(private._as_written(written.k, written.t, written.s)).collect()] == ["(213) 444-999977", "+4 56"]
    names = spark.range(3).selectExpr("'surname-latin' AS kind", "'stone' AS entity", "int(id * 6) AS draw")
    drawn = [r[0] for r in names.select(private._surrogate(names.kind, names.entity, "k", names.draw)).collect()]
    assert [len(x) for x in drawn] == [9, 15, 21]


def test_packing_matches_the_tokenizer(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    rows = dict(odd_documents())
    found = packing.sequences(documents(spark, list(rows.items())), TOKENIZER, length=1024).collect()
    places = packing.packed_documents(documents(spark, list(rows.items())), TOKENIZER, length=1024).collect()
    ids = {r.sequence_id: r.ids for r in found}
    texts = defaultdict(list)
    for r in sorted(places, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(texts[r.doc_id])
        texts[r.doc_id] += ids[r.sequence_id][r.offset : r.offset + r.length]
    assert texts == {d: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for d, t in rows.items()}
    assert all(len(x) == 1024 or len(x).bit_count() == 1 for x in ids.values())
    assert packing.packed_documents(spark.createDataFrame([], SCHEMA), TOKENIZER).count() == 0


def test_first_fit_takes_the_first_bin_with_room():
    sizes = np.random.default_rng(3).integers(1, 100, 500)
    bins, offsets = packing.first_fit_decreasing(sizes, 100)
    room: list[int] = []
    for i in np.argsort(-sizes, kind="stable"):
        at = next((b for b, r in enumerate(room) if r >= sizes[i]), len(room))
        room += [100] * (at == len(room))
        assert (bins[i], offsets[i]) == (at, 100 - room[at])
        room[at] -= sizes[i]


def test_pipeline_keeps_columns_and_clean_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, sf01)
        assert kept.columns == docs.columns
    packed = corpus_pipeline.run(spark, sf01)
    assert 0.8 * docs.count() < packed.select("doc_id").distinct().count() < docs.count()


def test_every_page_has_one_record(spark, sf001):
    assert jobs.archived_pages(spark, sf001).count() == spark.read.parquet(f"{sf001}/pages.parquet").count()


def test_later_writes_add_to_earlier_ones(spark, scratch_dir):
    warc.register(spark)
    pages = spark.createDataFrame([(1, "http://a", "x"), (2, "http://b", "y"), (3, "http://c", "x")], "page_id long, url string, html string")
    for part in (pages.filter("page_id <> 2"), pages.filter("page_id = 2")):
        warc.archived_pages(part, "2025-01-01T00:00:00Z").write.format("warc").mode("append").save(f"{scratch_dir}/parts")
    read = spark.read.format("warc").load(f"{scratch_dir}/parts")
    found = {(r.record_id, r.record_type, r.refers_to) for r in read.collect()}
    assert found == {("urn:page:1", "revisit", "urn:page:3"), ("urn:page:2", "response", None), ("urn:page:3", "response", None)}
