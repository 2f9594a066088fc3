"""Tokens of two tokenizers aligned on the bytes of each text.

Both token sequences cut the same bytes.  The tokenizers' own spans say where tokens lie;
a span that falls inside a character, as bytes of a rare one do, is refined by the lengths
of the decoded tokens.  Where both sequences cut, a group of aligned tokens ends, and
tokens that share bytes are linked.  How many documents link two ids, counted over the
whole corpus, tells which id of one vocabulary stands for an id of the other.

Neither tokenizer joins a word to the blank after it, so words are aligned once and kept.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lakemill.llm.common import stored
from lakemill.llm.packing import byte_letters
from lakemill.sources.tables import read_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
CACHED_WORDS = 1 << 19
CACHED_LENGTH = 40
BATCH_BYTES = 16 << 20
# A blank between two other characters, where both tokenizers start a new token.
BEFORE_WORD = re.compile(r"(?<=\S)(?= \S)")
LOOSE_BLANK = re.compile(r"\s(?: |$)| \s")
HEX_BYTE = re.compile("<0x([0-9A-F]{2})>")
COLUMNS = "row long, doc_id long, n_a long, n_b long, n_groups long, groups string, pairs array<long>, links array<int>"


def token_ends(starts: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Byte offset at which each token ends, from spans that may round to whole characters.

    A span is exact where it is not empty and the next one starts behind it.  From the last
    exact end on, the decoded tokens' ``sizes`` are added up.
    """
    exact = ends > starts
    exact[:-1] &= starts[1:] >= ends[:-1]
    total = np.cumsum(sizes)
    last = np.maximum.accumulate(np.where(exact, np.arange(len(ends)), -1))
    return np.where(last < 0, total, ends[last] + total - total[last])


class Aligner:
    """Aligns texts by two vocabularies: a byte-level one (A) and one of pieces (B)."""

    def __init__(self, byte_vocabulary: str, piece_vocabulary: bytes):
        self.a = Tokenizer.from_str(byte_vocabulary)
        self.a.encode_special_tokens = True  # their strings in a text are plain text
        self.b = SentencePieceProcessor(model_proto=piece_vocabulary)
        of_letter = {c: b for b, c in byte_letters().items()}
        self.a_bytes = [bytes(of_letter.get(c, 63) for c in self.a.id_to_token(i) or "") for i in range(self.a.get_vocab_size())]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(m[1], 16)]) if self.b.is_byte(i) and (m := HEX_BYTE.fullmatch(p)) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.sizes = [np.array([len(t) for t in table]) for table in (self.a_bytes, self.b_bytes)]
        self.known: dict[str, tuple[str, bytes, int] | None] = {}

    def tokens(self, text: str) -> tuple[list[int], np.ndarray, list[int], np.ndarray] | None:
        """``(ids of A, their ends, ids of B, their ends)``, ends in bytes of ``text``, which starts with a blank.

        None where the tokens don't give the text back.
        """
        data = text.encode("utf-8")
        a = self.a.encode(text, add_special_tokens=False)
        spans = np.fromiter(chain.from_iterable(a.offsets), dtype=np.int64).reshape(-1, 2)
        if len(data) != len(text):  # characters to bytes
            codes = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
            spans = np.concatenate([[0], np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF))])[spans]
        pieces = self.b.encode(text[1:], return_type="proto").pieces
        b_ids = [p.id for p in pieces]
        if b"".join([self.a_bytes[i] for i in a.ids]) != data or b"".join([self.b_bytes[i] for i in b_ids]) != data:
            return None
        b_starts, b_ends = (np.array(x) + 1 for x in ([p.begin for p in pieces], [p.end for p in pieces]))  # B adds the first blank itself
        b_starts[0] = 0
        return (a.ids, token_ends(spans[:, 0], spans[:, 1], self.sizes[0][a.ids]),
                b_ids, token_ends(b_starts, b_ends, self.sizes[1][b_ids]))

    def learn(self, words: list[str]) -> dict[str, tuple[str, bytes, int] | None]:
        """``(groups, linked id pairs, tokens of A)`` of each word, all tokenized as one text."""
        found = self.tokens("".join(words))
        if found is None:
            if len(words) == 1:
                return {words[0]: None}
            half = len(words) // 2
            return self.learn(words[:half]) | self.learn(words[half:])
        a_ids, a_ends, b_ids, b_ends = found
        cuts = np.union1d(a_ends, b_ends)
        pairs = (np.array(a_ids, dtype=np.int64)[np.searchsorted(a_ends, cuts)] << 32) + np.array(b_ids)[np.searchsorted(b_ends, cuts)]
        shared = np.intersect1d(a_ends, b_ends)
        a_at, b_at = (np.searchsorted(e, shared, "right").tolist() for e in (a_ends, b_ends))
        a_text, b_text = list(map(str, a_ids)), list(map(str, b_ids))
        groups, i, j = [], 0, 0
        for k, m in zip(a_at, b_at):
            groups.append(f"{a_text[i]}|{b_text[j]}" if k - i == m - j == 1 else f"{','.join(a_text[i:k])}|{','.join(b_text[j:m])}")
            i, j = k, m
        ends = np.cumsum([len(w.encode("utf-8")) for w in words])
        out, last = {}, (0, 0, 0)
        for word, *at in zip(words, *(np.searchsorted(e, ends, "right").tolist() for e in (shared, cuts, a_ends))):
            out[word] = ";".join(groups[last[0] : at[0]]), pairs[last[1] : at[1]].tobytes(), at[2] - last[2]
            last = at
        return out

    def align(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, str, np.ndarray]]:
        """``(tokens of A, tokens of B, groups, groups as text, linked pairs)`` of each text; zeros where there are none."""
        cut = [(BEFORE_WORD.split(" " + t) if LOOSE_BLANK.search(t) or t[0].isspace() else [" " + w for w in t.split(" ")]) if t else []
               for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = list({w for words in cut for w in words if w not in self.known})
        long = {}
        for at in range(0, len(new), 4096):
            found = self.learn(new[at : at + 4096])
            self.known.update((w, x) for w, x in found.items() if len(w) <= CACHED_LENGTH)
            long.update((w, x) for w, x in found.items() if len(w) > CACHED_LENGTH)
        for words in cut:
            parts = [self.known[w] if w in self.known else long[w] for w in words]
            if not parts or None in parts:
                yield 0, 0, 0, "", np.zeros(0, dtype=np.int64)
                continue
            groups, pairs, n_a = zip(*parts)
            text, links = ";".join(groups), np.frombuffer(b"".join(pairs), dtype=np.int64)
            n_groups = text.count(";") + 1
            yield sum(n_a), len(links) - sum(n_a) + n_groups, n_groups, text, links


_aligners: dict[int, Aligner] = {}  # kept by a worker from one task to the next


def aligned(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: bytes) -> DataFrame:
    """Tokens of each text of ``docs`` in aligned groups, and its linked id pairs.

    ``groups`` reads ``a1,a2|b1;a3|b2``; ``pairs`` holds each linked pair once, as
    ``(id of A << 32) + id of B``, and ``links`` how often.  NULL and empty texts, and those that
    a vocabulary can't give back, have no tokens.  Rows may repeat or lack an id: ``row`` tells them apart.
    """
    shared = docs.sparkSession.sparkContext.broadcast((byte_vocabulary, piece_vocabulary))
    key = hash((byte_vocabulary, piece_vocabulary))
    types = [("row", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
             ("groups", pa.string()), ("pairs", pa.list_(pa.int64())), ("links", pa.list_(pa.int32()))]

    def frame(rows: list[tuple]) -> pa.RecordBatch:
        *plain, pairs, links = zip(*rows)
        at = np.concatenate([[0], np.cumsum([len(p) for p in pairs])]).astype(np.int32)
        lists = [pa.ListArray.from_arrays(pa.array(at), pa.array(np.concatenate(x).astype(t))) for x, t in ((pairs, np.int64), (links, np.int32))]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(plain, types)] + lists, schema=pa.schema(types))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _aligners:
            _aligners.clear()
            _aligners[key] = Aligner(*shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows, size = [], 0
                found = _aligners[key].align(part.column(2).to_pylist())
                for row, doc, (n_a, n_b, n_groups, groups, links) in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), found):
                    rows.append((row, doc, n_a, n_b, n_groups, groups, *np.unique(links, return_counts=True)))
                    size += len(groups)
                    if size > BATCH_BYTES:
                        yield frame(rows)
                        rows, size = [], 0
                if rows:
                    yield frame(rows)

    return docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text").mapInArrow(run, COLUMNS)


def pair_counts(aligned_docs: DataFrame) -> DataFrame:
    """``pair, docs, best``: how many documents link an id pair, and whether no other of its A id has more."""
    counts = stored(aligned_docs.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs")), "pair-counts")
    most = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("docs").alias("most"))
    return counts.join(most, F.shiftright("pair", 32) == F.col("a")).select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))


def link_scores(aligned_docs: DataFrame, counts: DataFrame, common: int = 1 << 19) -> DataFrame:
    """``row, n_links, n_best, count_sum`` of each document that has tokens.

    The ``common`` most frequent pairs, a table of fixed size that covers nearly all links, are
    broadcast.  So only links of rarer pairs are shuffled, and none of these is a hot key.
    """
    top = counts.orderBy(F.desc("docs"), "pair").limit(common)
    links = aligned_docs.select("row", F.explode(F.arrays_zip("pairs", "links")).alias("x")).select("row", "x.pairs", "x.links")
    links = links.withColumnRenamed("pairs", "pair")
    counted = [links.join(F.broadcast(top), "pair"),
               links.join(F.broadcast(top.select("pair")), "pair", "left_anti").join(counts.join(F.broadcast(top), "pair", "left_anti"), "pair")]
    sums = [x.groupBy("row").agg(F.sum("links").alias("n_links"), F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
                                 F.sum(F.col("links") * F.col("docs")).alias("count_sum")) for x in counted]
    return sums[0].unionByName(sums[1]).groupBy("row").agg(*[F.sum(c).alias(c) for c in ("n_links", "n_best", "count_sum")])


def read_vocabularies(folder: str | None = None) -> tuple[str, bytes]:
    """Both tokenizers' files; ``folder`` defaults to the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_VOCABULARY), encoding="utf-8") as a, open(os.path.join(folder, PIECE_VOCABULARY), "rb") as b:
        return a.read(), b.read()


def alignment_summary(docs: DataFrame, vocabulary_dir: str | None = None, common: int = 1 << 19) -> DataFrame:
    """Per row of ``docs``: token, group and link counts, how usual its links are, and a checksum of its groups."""
    found = aligned(docs, *read_vocabularies(vocabulary_dir))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = stored(found.withColumn("groups", digest).withColumnRenamed("groups", "groups_sha256"), "aligned")
    scores = link_scores(found, stored(pair_counts(found), "pairs"), common)
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_links", "n_best", "count_sum")]
    return found.join(scores, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", *counts, "groups_sha256")


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return alignment_summary(read_table(spark, data_dir, "documents"))
