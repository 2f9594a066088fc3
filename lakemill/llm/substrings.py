"""Removal of long passages that an earlier document already holds, by ranked suffixes.

A repeat is a run of ``length`` words.  Only suffixes that may start one are ranked:

1. Of the short word runs (grams) inside each window of ``length`` words, the one with the
   smallest hash is its anchor.  Equal windows have equal anchors, so windows whose anchor
   occurs in one document only are settled.
2. The other windows go to the group of their anchor, neighbours with one anchor together
   as one stretch of text, and equal stretches once.  An anchor is the prefix that all
   suffixes cut at it begin with, so no repeat is split between groups.
3. Each group ranks its suffixes by doubling prefixes, up to their first ``length`` words.
   No tree is built: suffixes of one rank are copies of one window.
   Its earliest document keeps it, and all later ones lose the words it covers.
4. An anchor that too many stretches hold, such as that of a line found in every other
   document, is too short a prefix for one group.  Its suffixes are split by all of their
   first ``length`` words instead, and copies meet in an aggregation of any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.llm import rolling
from lakemill.llm.common import spread, stored
from lakemill.sources.tables import read_table

LENGTH = 50
GRAM = 12
LOW = np.uint64(0xFFFFFFFF)


def stretches(line: bytes, length: int) -> tuple[np.ndarray, ...]:
    """``(at, windows, gram, digest)``: stretches of windows with one anchor, in a line of words."""
    starts, ends, hashes = rolling.words(line)
    if len(starts) < length:
        return (np.zeros(0, np.int64),) * 4
    k = min(GRAM, length)
    grams = rolling.grams(hashes, k)
    low = rolling.sliding_min((grams & ~LOW) | (LOW - np.arange(len(grams), dtype=np.uint64)), length - k + 1)
    at = np.flatnonzero(np.diff(low, prepend=~low[:1]))
    windows = np.diff(at, append=len(low))
    anchor = grams[(LOW - (low[at] & LOW)).astype(np.int64)]
    last = at + windows + length - 2
    digest = [xxhash.xxh3_64_intdigest(line[s:e]) for s, e in zip(starts[at].tolist(), ends[last].tolist())]
    return at, windows, anchor.view(np.int64), np.array(digest, dtype=np.uint64).view(np.int64)


def _line(text: str | None) -> bytes:
    return b" ".join((text or "").encode("utf-8").split())


def _all_stretches(length: int):
    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            parts = [stretches(_line(t), length) for t in rows["text"]]
            at, windows, gram, digest = (np.concatenate(x) for x in zip(*parts))
            yield pd.DataFrame({"doc_id": rows["doc_id"].to_numpy().repeat([len(p[0]) for p in parts]), "at": at,
                                "windows": windows, "gram": gram, "digest": digest})

    return found


def _held(words: list[bytes], stretch: dict, length: int) -> bytes | None:
    """The words of a stretch, or None if it is one of another text with the same id."""
    part = b" ".join(words[stretch["at"] : stretch["at"] + stretch["windows"] + length - 1])
    return part if xxhash.xxh3_64_intdigest(part) == stretch["digest"] % (1 << 64) else None


def _wanted_words(rows: pd.DataFrame, length: int) -> Iterator[tuple]:
    """``(gram, digest, doc_id, words)`` of each wanted stretch."""
    for doc, text, wanted in zip(rows["doc_id"], rows["text"], rows["wanted"]):
        words = _line(text).split()
        for w in wanted:
            if (part := _held(words, w, length)) is not None:
                yield w["gram"], w["digest"], doc, part


def _cut(length: int):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame(_wanted_words(rows, length), columns=["gram", "digest", "doc_id", "words"])

    return cut


def _window_hashes(length: int):
    """A hash of each window of the wanted stretches."""

    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = ((gram, digest, doc, rolling.grams(rolling.words(words)[2], length).view(np.int64))
                     for gram, digest, doc, words in _wanted_words(rows, length))
            yield pd.DataFrame(found, columns=["gram", "digest", "doc_id", "hashes"])

    return hashes


def window_ranks(words: np.ndarray, length: int) -> np.ndarray:
    """For each position the rank of the suffix's first ``length`` words; equal ranks, equal words."""
    ranks, n = words, 1
    while n < length:
        step = min(n, length - n)
        pairs = ranks[:-step] * (ranks.max(initial=0) + 1) + ranks[step:]
        ranks, n = pd.factorize(pairs)[0], n + step
    return ranks


def _earliest(length: int):
    """The earliest document of each window, for all stretches of a group."""

    def earliest(group: pd.DataFrame) -> pd.DataFrame:
        parts = [w.split() for w in group["words"]]
        counts = np.array([len(p) for p in parts])
        ranks = window_ranks(pd.factorize(np.array([w for p in parts for w in p], dtype=object))[0], length)
        first = np.cumsum(counts) - counts
        windows = counts - length + 1
        ends = np.cumsum(windows)
        own = np.arange(ends[-1]) + np.repeat(first - (ends - windows), windows)
        low = np.full(ranks.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(low, ranks[own], np.repeat(group["doc_id"].to_numpy(), windows))
        return pd.DataFrame({"gram": group["gram"], "digest": group["digest"],
                             "earliest": np.split(low[ranks[own]], ends[:-1])})

    return earliest


def _with_wanted(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """The documents that stretches are to be read from, with a list of these."""
    return docs.join(distinct.groupBy("f.doc_id").agg(
        F.collect_list(F.struct("gram", "digest", "f.at", "f.windows")).alias("wanted")), "doc_id")


def _earliest_by_hash(docs: DataFrame, distinct: DataFrame, length: int) -> DataFrame:
    """As ``_earliest``, for anchors with any number of stretches."""
    windows = stored(
        _with_wanted(docs, distinct).mapInPandas(_window_hashes(length), "gram long, digest long, doc_id long, hashes array<long>")
        .select("gram", "digest", "doc_id", F.posexplode("hashes").alias("i", "window")), "substrings")
    first = windows.groupBy("gram", "window").agg(F.min("doc_id").alias("first"))
    listed = F.array_sort(F.collect_list(F.struct("i", "first")))
    return windows.join(first, ["gram", "window"]).groupBy("gram", "digest").agg(listed.alias("f")).select(
        "gram", "digest", F.col("f.first").alias("earliest"))


def repeated_windows(docs: DataFrame, length: int = LENGTH, stretches_per_group: int = 10_000) -> DataFrame:
    """``(doc_id, repeats)``: stretches with the word positions at which a window ``starts`` that a smaller ``doc_id`` holds too."""
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    everywhere = stored(docs.mapInPandas(
        _all_stretches(length), "doc_id long, at int, windows int, gram long, digest long"), "substrings")
    # Stored first, so that the join may split a gram that very many documents hold.
    shared = stored(everywhere.groupBy("gram").agg(
        F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), (F.count("*") > stretches_per_group).alias("common"),
    ).where("a < b").select("gram", "common"), "substrings")
    open_ = stored(everywhere.join(shared, "gram"), "substrings")
    distinct = open_.groupBy("gram", "digest", "common").agg(F.min(F.struct("doc_id", "at", "windows")).alias("f"))
    groups = max(1, open_.count() // stretches_per_group)
    trees = (
        _with_wanted(docs, distinct.where("NOT common")).mapInPandas(_cut(length), "gram long, digest long, doc_id long, words binary")
        .groupBy(spread("gram", groups).alias("group")).applyInPandas(_earliest(length), "gram long, digest long, earliest array<long>")
    )
    if not shared.where("common").isEmpty():
        trees = trees.union(_earliest_by_hash(docs, distinct.where("common"), length))
    later = F.filter(F.transform("earliest", lambda d, i: F.when(d < F.col("doc_id"), F.col("at") + i)), lambda i: i.isNotNull())
    found = open_.join(trees, ["gram", "digest"]).select("doc_id", "at", "windows", "digest", later.alias("starts")).where(F.size("starts") > 0)
    return found.groupBy("doc_id").agg(F.collect_list(F.struct("at", "windows", "digest", "starts")).alias("repeats"))


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row of ``docs``.

    ``kept`` has the words that no repeated window covers, joined by one space.  A text that
    is NULL or shorter than ``length`` words, or has no id, keeps all its words.  Rows that
    repeat an id are no copies of each other, and each loses only what its own text repeats.
    """

    def removed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for doc, text, repeats in zip(rows["doc_id"], rows["text"], rows["repeats"]):
                words = (text or "").encode("utf-8").split()
                own = [r["starts"] for r in repeats if _held(words, r, length) is not None] if repeats is not None else []
                if own:
                    edges = np.zeros(len(words) + 1, dtype=np.int64)
                    starts = np.unique(np.concatenate(own))
                    edges[starts] += 1
                    edges[starts + length] -= 1
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                else:
                    kept = words
                out.append((doc, len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8")))
            yield pd.DataFrame(out, columns=["doc_id", "n_words", "n_removed", "kept"]).astype({"doc_id": "Int64"})

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    return docs.join(repeated_windows(docs, length), "doc_id", "left").select("doc_id", "text", "repeats").mapInPandas(
        removed, "doc_id long, n_words long, n_removed long, kept string")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 50-word passages of earlier ones."""
    return without_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
