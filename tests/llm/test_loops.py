import hashlib
import random
from fractions import Fraction

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from lakemill.llm.loops import LEAST, document_runs, periodic_runs, run_digests, text_runs


def runs_by_definition(words):
    """Every start and period tried in turn."""
    n, found = len(words), {}
    for q in range(1, n // 3 + 1):
        i = 0
        while i + q < n:
            end = i
            while end + q < n and words[end] == words[end + q]:
                end += 1
            if end + q - i >= max(LEAST, 3 * q):
                if not any(i == s and end + q - i == size and q % p == 0 for s, size, p in found):
                    found[i, end + q - i, q] = None
            i = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@settings(max_examples=400, deadline=None)
@given(st.integers(0, 10**9))
def test_runs_equal_those_by_definition(seed):
    r = random.Random(seed)
    words = []
    for _ in range(r.randint(0, 5)):
        words += [r.randrange(r.choice([2, 3, 50])) for _ in range(r.randint(0, 30))]
        phrase = [r.randrange(r.choice([2, 3, 50])) for _ in range(r.randint(1, 60))]
        size = r.randint(0, 5 * len(phrase))
        words += (phrase * 6)[:size]
    assert periodic_runs(np.array(words, dtype=np.int64)) == runs_by_definition(words)


def test_kept_words_and_strongest_run(spark):
    loop = " ".join(["a b c"] * 9)  # 27 words of period 3
    long = " ".join(f"w{i}" for i in range(200)) + " again" * 30000
    rows = [(1, f"x  y\n{loop}\tz", "q"), (2, None, "q"), (3, "", None), (4, " ".join("abcdefg"), None), (None, loop, "q"), (None, loop, "q"), (5, long, "q")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = {x.doc_id: x for x in document_runs(docs).collect()}
    assert [tuple(r) for r in found[1].runs] == [(2, 27, 3)] and found[1].collapsed == "x y a b c z"
    assert found[1].n_words == 30 and found[2].n_words == found[3].n_words == 0 and found[2].strongest is None
    assert found[5].collapsed.endswith("w199 again") and tuple(found[5].strongest) == (200, 30000, 1)
    digests = {x.doc_id: x for x in run_digests(docs).collect()}
    assert digests[1].runs_sha256 == hashlib.sha256(b"2,27,3\n").hexdigest() and digests[1].exponent_milli == 9000
    assert digests[4].runs_sha256 == hashlib.sha256(b"").hexdigest() and digests[4].start is None
    assert digests[4].collapsed_sha256 == hashlib.sha256(b"a b c d e f g").hexdigest()
    assert run_digests(docs).count() == len(rows) and run_digests(docs.limit(0)).count() == 0


def test_equal_exponents_take_the_first_run():
    rest = b" ".join(b"u%d" % i for i in range(9))
    _, runs, kept = text_runs(b" ".join([b"a b c d e f g h"] * 3 + [rest] + [b"i j k l m n o p"] * 3))
    assert runs == [(0, 24, 8), (33, 24, 8)] and Fraction(24, 8) == 3
    assert kept == b"a b c d e f g h " + rest + b" i j k l m n o p"
