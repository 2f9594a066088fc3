import random

import pytest

from lakemill.llm.substrings import repeated_windows, without_repeats


def brute(rows, length):
    first, out = {}, {}
    words = {i: (t or "").split() for i, t in rows}
    for i in sorted(words):
        for p in range(len(words[i]) - length + 1):
            first.setdefault(tuple(words[i][p : p + length]), i)
    for i, w in words.items():
        gone = {q for p in range(len(w) - length + 1) if first[tuple(w[p : p + length])] < i for q in range(p, p + length)}
        out[i] = (len(w), len(gone), " ".join(x for q, x in enumerate(w) if q not in gone))
    return out


@pytest.mark.parametrize("length", [5, 20])
def test_equals_brute_force(spark, length):
    r = random.Random(length)
    make = lambda n: " ".join(r.choices([f"w{i}" for i in range(40)], k=n))
    passages = [make(r.randint(length - 2, 3 * length)) for _ in range(6)]
    rows = []
    for i in range(120):
        parts = [make(r.randint(0, 30))]
        for _ in range(r.randint(0, 3)):
            parts += [r.choice(passages), make(r.randint(0, 9))]
        rows.append((i * 7 % 120, "\n".join(parts)))
    rows += [(200, rows[3][1]), (201, rows[3][1]), (202, None), (203, ""), (204, passages[0] + " " + passages[0])]
    docs = spark.createDataFrame([(*x, "x") for x in rows], "doc_id long, text string, words string")
    found = {x.doc_id: (x.n_words, x.n_removed, x.kept) for x in without_repeats(docs, length).collect()}
    assert found == brute(rows, length)


def test_rows_without_an_id_and_repeated_rows_stay(spark):
    text = " ".join(f"v{i}" for i in range(60))
    docs = spark.createDataFrame([(None, text), (4, text), (4, text), (5, text)], "doc_id long, text string")
    found = sorted((x.doc_id or 0, x.n_removed) for x in without_repeats(docs).collect())
    assert found == [(0, 0), (4, 0), (4, 0), (5, 60)]
    assert without_repeats(docs.limit(0)).count() == 0


def test_a_line_in_every_document_is_split_by_longer_prefixes(spark):
    r = random.Random(3)
    make = lambda n: " ".join(r.choices([f"w{i}" for i in range(500)], k=n))
    line, passage = make(14), make(24)
    rows = [(i, " ".join([make(r.randint(0, 30)), passage if i % 3 == 0 else line, make(r.randint(0, 30))])) for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    starts = lambda n: {x.doc_id: sorted(i for r in x.repeats for i in r.starts) for x in repeated_windows(docs, 20, stretches_per_group=n).collect()}
    assert starts(5) == starts(10_000) != {}
    assert {i for i in starts(5)} == set(range(3, 90, 3))


def test_rows_with_one_id_lose_only_their_own_repeats(spark):
    r = random.Random(8)
    passage, other, new = (" ".join(r.choices([f"w{i}" for i in range(500)], k=80)) for _ in range(3))
    docs = spark.createDataFrame([(1, passage), (2, passage), (2, new), (2, other)], "doc_id long, text string")
    found = sorted((x.doc_id, x.n_removed, x.kept) for x in without_repeats(docs).collect())
    assert found == sorted([(1, 0, passage), (2, 80, ""), (2, 0, new), (2, 0, other)])
