import random

import numpy as np

from lakemill.llm import winnowing
from lakemill.llm.rolling import grams
from lakemill.llm.winnowing import document_fingerprints, likeness, revisions, winnow


def test_windows_choose_the_rightmost_minimum():
    r = random.Random(5)
    for n in (0, 3, 4, 5, 9, 40, 300):
        text = "".join(r.choices("ab", k=n))
        k, w = min(4, n), 6
        hashes = [int(h) >> 32 for h in grams(np.array([ord(c) for c in text]), k)] if n else []
        expected = set()
        for i in range(max(1, len(hashes) - w + 1) if hashes else 0):
            part = hashes[i : i + w]
            expected.add(i + max(j for j, h in enumerate(part) if h == min(part)))
        positions, found = winnow(text, 4, w)
        assert positions.tolist() == sorted(expected) and found.tolist() == [hashes[p] for p in sorted(expected)]


def test_pieces_do_not_change_the_choice(monkeypatch):
    text = "".join(random.Random(6).choices("abcdef ", k=5000))
    whole = winnow(text)
    monkeypatch.setattr(winnowing, "PIECE", 100)
    assert all((a == b).all() for a, b in zip(whole, winnow(text)))


def test_shared_passage_gives_a_shared_hash():
    r = random.Random(7)
    make = lambda n: "".join(r.choices("abcdefgh", k=n))
    for _ in range(50):
        passage = make(winnowing.K + winnowing.WINDOW - 1)
        a, b = make(r.randint(0, 90)) + passage + make(30), make(r.randint(0, 90)) + passage
        assert set(winnow(a)[1]) & set(winnow(b)[1])
    assert likeness(winnow("")[1], winnow(None)[1]) == 1.0


def test_short_texts_are_like_their_edited_copies():
    r = random.Random(10)
    for n in range(15, 64):
        text = "".join(r.choices("abcdefgh ", k=n))
        assert likeness(winnow(text)[1], winnow(text[: n - n // 4] + "z" * (n // 4))[1]) > 0


def test_each_document_meets_the_next(spark):
    r = random.Random(8)
    texts = {i * 3: "".join(r.choices("abcde ", k=r.randint(0, 200))) for i in range(60)}
    texts[9] = None
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, block string")
    rows = revisions(docs, rows_per_block=7).collect()
    ids = sorted(texts)
    assert sorted(x.doc_id for x in rows) == ids
    for x in rows:
        text, after = (texts[ids[(ids.index(x.doc_id) + s) % len(ids)]] or "" for s in (0, 1))
        cut = len(text) // 4
        edited = text[: len(text) - cut] + after[:cut]
        assert x.n_chars == len(text) and x.near_edited == likeness(winnow(text)[1], winnow(edited)[1])
        assert x.near_next == likeness(winnow(text)[1], winnow(after)[1])


def test_large_ids_lose_no_document(spark):
    r = random.Random(9)
    ids = sorted({r.randrange(-(1 << 63), 1 << 63) for _ in range(100)} | {(1 << 63) - 1})
    docs = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string")
    assert sorted(x.doc_id for x in revisions(docs, rows_per_block=7).collect()) == ids


def test_repeated_missing_and_no_ids(spark):
    rows = [(4, "same"), (4, "same"), (None, "x"), (None, None), (4, "more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert revisions(docs).count() == 5
    assert revisions(docs.limit(0)).count() == 0
    assert [len(x.hashes) for x in document_fingerprints(docs.where("text = 'more'")).collect()] == [1]
