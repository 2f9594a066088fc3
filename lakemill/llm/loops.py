"""Stretches of a text that repeat with a fixed period, such as a phrase a model got stuck in.

A run is a longest stretch of words in which words one period apart are equal, at least
three periods and ``LEAST`` words long.  Words one period apart then agree for at least
``LEAST - LEAST // 3`` words in a row, and for at least two periods.  So it is enough to index
word k-grams, with k from that least overlap upwards in doublings, and to look for
periods of k/2 to k words among neighbouring occurrences of a k-gram: inside a run these
are exactly one period apart.  Each such pair is extended both ways, unless a stretch
found before for the same lag already covers it.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.llm import rolling

LEAST = 24  # words in the shortest run
OVERLAP = LEAST - LEAST // 3  # words that agree with those one period on, at least
BATCH_BYTES = 16 << 20
RUN = "struct<start:long,length:long,period:long>"
SCHEMA = f"doc_id long, n_words long, runs array<{RUN}>, strongest {RUN}, collapsed string"


def ranks(values: np.ndarray) -> np.ndarray:
    """The values numbered from 0, equal ones alike."""
    return np.unique(values, return_inverse=True)[1].astype(np.int64)


def agreement(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the common prefix of two arrays of equal length, read in blocks of growing size."""
    at, step, n = 0, 64, len(a)
    while at < n:
        differ = np.flatnonzero(a[at : at + step] != b[at : at + step])
        if len(differ):
            return at + int(differ[0])
        at, step = min(at + step, n), 2 * step
    return n


def periodic_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs in an array of word numbers, by start and period."""
    n, k, found = len(words), 1, set()
    grams = words.astype(np.int64)
    while k < OVERLAP and n >= LEAST:  # numbers of all k-grams, by doubling k
        grams = ranks(grams[:-k] * (n + 1) + grams[k:])
        k *= 2
    shortest = 1
    while n >= LEAST and 3 * shortest <= n and len(grams):
        order = np.argsort(grams, kind="stable")
        same = grams[order[1:]] == grams[order[:-1]]
        if not same.any():
            break  # longer k-grams don't repeat either
        first, lag = order[:-1][same], np.diff(order)[same]
        near = (lag >= shortest) & (lag <= k)
        covered: dict[int, int] = {}  # end of the furthest stretch extended so far, by lag
        by_place = np.argsort(first[near], kind="stable")
        for i, q in zip(first[near][by_place].tolist(), lag[near][by_place].tolist()):
            if i < covered.get(q, 0):
                continue
            end = i + q + agreement(words[i:-q], words[i + q :])
            start = i - agreement(words[:i][::-1], words[q : i + q][::-1])
            covered[q] = end - q
            if end - start >= max(LEAST, 3 * q):
                found.add((start, end - start, q))
        if len(grams) <= k:
            break
        grams = ranks(grams[:-k] * (n + 1) + grams[k:])
        shortest, k = k + 1, 2 * k
    return sorted(found, key=lambda r: (r[0], r[2]))


def may_repeat(data: bytes) -> bool:
    """Whether any k-gram of the least overlap may occur twice; a quick test that most texts fail."""
    hashes = rolling.words(data)[2]
    if len(hashes) < LEAST:
        return False
    grams = np.sort(rolling.grams(hashes, OVERLAP))
    return bool((grams[1:] == grams[:-1]).any())


def text_runs(data: bytes) -> tuple[int, list[tuple[int, int, int]], bytes]:
    """``(number of words, runs, text with the first period of each run only)`` of a UTF-8 text."""
    words = data.split()
    runs: list[tuple[int, int, int]] = []
    if may_repeat(data):
        number: dict[bytes, int] = {}
        runs = periodic_runs(np.array([number.setdefault(w, len(number)) for w in words], dtype=np.int64))
    if not runs:
        return len(words), runs, b" ".join(words)
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return len(words), runs, b" ".join([words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)])


def strongest(runs: list[tuple[int, int, int]]) -> tuple[int, int, int] | None:
    """The run with the most repeats, compared exactly; then the first, then the shortest period."""
    return max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)


def document_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, strongest, collapsed`` for every row of ``docs``.

    ``collapsed`` is the text's words joined by one space, without what a run repeats.  A NULL
    text counts as empty: no words, no runs, NULL ``strongest``.  Rows may repeat or lack an id.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    types = [("doc_id", pa.int64()), ("n_words", pa.int64()), ("runs", pa.list_(run)), ("strongest", run), ("collapsed", pa.string())]
    names = [f.name for f in run]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size = [], 0
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                n, runs, kept = text_runs(text.as_buffer().to_pybytes() if text.is_valid else b"")
                best = strongest(runs)
                rows.append((doc, n, [dict(zip(names, r)) for r in runs], best and dict(zip(names, best)), kept))
                size += len(kept)
                if size > BATCH_BYTES:
                    yield frame(rows)
                    rows, size = [], 0
            if rows:
                yield frame(rows)

    def frame(rows: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(c, pa.binary()).cast(t) if t == pa.string() else pa.array(c, t) for c, (_, t) in zip(zip(*rows), types)]
        return pa.RecordBatch.from_arrays(columns, schema=pa.schema(types))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, SCHEMA)


def run_digests(docs: DataFrame) -> DataFrame:
    """Runs of each row of ``docs``, with checksums of their list and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    best = F.col("strongest")
    return document_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        *[best[c].alias(c) for c in ("start", "length", "period")],
        F.expr("1000 * strongest.length DIV strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
