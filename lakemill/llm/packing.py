"""Documents packed into fixed-length token sequences by first-fit decreasing.

Tokenized documents are cut only where they exceed a sequence.  The pieces are dealt into
random groups of bounded size, and each group is packed on its own: the longest pieces
first, each into the first sequence with room, which a tournament tree of free space finds.
Documents that are stored in training order, a random mix already, are grouped as they
follow each other instead, so that the sequences keep that order.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakemill.llm.common import stored
from lakemill.sources.tables import read_table

END = 1  # the id that closes a document
VOCABULARY = "word_bpe_49k.json"
CACHED_WORDS = 1 << 20  # a worker takes about 200 bytes for each
SLICE = 1000  # documents whose ids a task holds at a time
# Words that the tokenizer only lower-cases and splits before the punctuation.
PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")


def byte_letters() -> dict[int, str]:
    """The character by which a byte-level vocabulary writes each byte."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def by_words(vocabulary: str) -> bool:
    """Whether a tokenizer drops white space, ends words there and ignores case, so that words have ids of their own."""
    parts = json.loads(vocabulary)
    cut = json.dumps(parts.get("pre_tokenizer"))
    return (bool(parts["model"].get("end_of_word_suffix")) and "Lowercase" in json.dumps(parts.get("normalizer"))
            and '"behavior": "Removed", "invert": true' in cut and '"use_regex": false' in cut and "[\\\\p{L}]+" in cut)


class WordIds(dict):
    """Token ids by word, as little-endian 32-bit integers; a word is tokenized when first met."""

    def __init__(self, vocabulary: str, most: int = CACHED_WORDS):
        self.most = most
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.letters = byte_letters()
        self.by_words = by_words(vocabulary)

    def __missing__(self, word: bytes) -> bytes:
        plain = PLAIN.fullmatch(text := word.decode("utf-8"))
        if plain is None:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        elif plain[2] or text != text.lower():
            found = self[plain[1].lower().encode()] + (self[plain[2].encode()] if plain[2] else b"")
            self[word] = found
            return found
        else:
            ids = [t.id for t in self.tokenizer.model.tokenize(word.decode("latin-1").translate(self.letters))]
        if len(self) >= self.most:
            self.clear()
        self[word] = found = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def of(self, text: str | None) -> np.ndarray:
        """Ids of a whole text, word by word where the tokenizer allows it."""
        if not self.by_words:
            return np.array(self.tokenizer.encode(text or "", add_special_tokens=False).ids, dtype="<u4")
        return np.frombuffer(b"".join(map(self.__getitem__, (text or "").encode("utf-8").split())), dtype="<u4")


_word_ids: dict[int, WordIds] = {}  # kept by a worker from one task to the next


def token_pieces(docs: DataFrame, vocabulary: str, length: int, deal, cached_words: int = CACHED_WORDS) -> DataFrame:
    """Each document's ids and its end id, in pieces of at most ``length``: ``group, row, doc_id, start, doc_tokens, ids``.

    ``docs`` has ``row, doc_id, text``.  ``deal`` takes the rows and piece counts of some documents
    in turn, and gives the group of each piece.  A worker keeps the ids of at most ``cached_words`` words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    key = hash((vocabulary, cached_words))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if key not in _word_ids:
            _word_ids.clear()
            _word_ids[key] = WordIds(shared.value, cached_words)
        word_ids, groups = _word_ids[key], deal()
        for rows in (batch.iloc[i : i + SLICE] for batch in batches for i in range(0, len(batch), SLICE)):
            out = []
            for row, doc, text in zip(rows["row"], rows["doc_id"], rows["text"]):
                ids = np.append(word_ids.of(text), np.uint32(END)).astype("<u4")
                out += [(row, doc, at, len(ids), ids[at : at + length].tobytes()) for at in range(0, len(ids), length)]
            frame = pd.DataFrame(out, columns=["row", "doc_id", "start", "doc_tokens", "ids"])
            yield frame.assign(group=groups(frame["row"].to_numpy())).astype({"doc_id": "Int64"})

    return docs.select("row", F.col("doc_id").cast("long"), "text").mapInPandas(
        cut, "row long, doc_id long, start long, doc_tokens long, ids binary, group long")


def at_random(groups: int):
    """Deals pieces into random groups."""

    def deal():
        draw = np.random.default_rng(TaskContext.get().partitionId())
        return lambda rows: draw.integers(groups, size=len(rows))

    return deal


def in_order(pieces: int):
    """Deals pieces into groups of about ``pieces`` from rows that follow each other, named by their first row."""

    def deal():
        first, last, held = -1, -2, 0

        def groups(rows: np.ndarray) -> np.ndarray:
            nonlocal first, last, held
            out = np.empty(len(rows), dtype=np.int64)
            for i, row in enumerate(rows.tolist()):
                if row != last and (row != last + 1 or held >= pieces):
                    first, held = row, 0
                out[i], last, held = first, row, held + 1
            return out

        return groups

    return deal


def first_fit(sizes: list[int], capacity: int) -> list[tuple[int, int]]:
    """``(bin, offset)`` of each item, taken in the given order: the first bin with room.

    ``free`` is a tournament tree: a node holds the most free space of the bins below it.
    """
    leaves = 1 << max(len(sizes) - 1, 0).bit_length()
    free, placed = [capacity] * (2 * leaves), []
    for size in sizes:
        node = 1
        while node < leaves:
            node = 2 * node if free[2 * node] >= size else 2 * node + 1
        placed.append((node - leaves, capacity - free[node]))
        free[node] -= size
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return placed


def _packed(pieces: DataFrame, length: int, bits: int) -> DataFrame:
    """Each group packed on its own; its sequences are numbered by the mean row they hold, below ``group << bits``."""

    def fill(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        sizes = pieces["ids"].map(len).to_numpy() // 4
        order = np.lexsort((pieces["start"], pieces["doc_id"].fillna(-1), -sizes))
        placed = np.array(first_fit(sizes[order].tolist(), length), dtype=np.int64)
        rows = pieces["row"].to_numpy()[order] - pieces["row"].min()
        mean = np.bincount(placed[:, 0], rows) / np.bincount(placed[:, 0])
        number = np.empty(len(mean), dtype=np.int64)
        number[np.argsort(mean, kind="stable")] = np.arange(len(mean))
        out = pieces.iloc[order].assign(sequence_id=(key[0] << bits) + number[placed[:, 0]], offset=placed[:, 1])
        return out[["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]].astype({"doc_id": "Int64"})

    return pieces.groupBy("group").applyInPandas(
        fill, "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long")


def pack(docs: DataFrame, vocabulary: str, length: int = 2048, pieces_per_group: int = 4000) -> DataFrame:
    """All documents as pieces of sequences: ``doc_id, start, ids, doc_tokens, sequence_id, offset``.

    ``ids`` are little-endian 32-bit token ids.  A NULL or empty text is its end id alone; a
    repeated row is packed as often as it occurs.  ``vocabulary`` is a tokenizer's JSON text.
    """
    rows, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    groups = max(1, -(-(rows + size // (4 * length)) // pieces_per_group))  # a token has about four bytes
    numbered = docs.select(F.lit(0).alias("row"), "doc_id", "text")
    return _packed(token_pieces(numbered, vocabulary, length, at_random(groups)), length, 32)


def pack_in_order(docs: DataFrame, vocabulary: str, length: int = 2048, pieces_per_group: int = 4000) -> DataFrame:
    """As ``pack``, with sequences numbered in the order in which ``docs`` is stored.

    The order is that of the files' names and of the rows in them.  Frames that were not just read
    from files are stored first.
    """
    path = F.col("_metadata.file_path")
    try:
        files = docs.groupBy(path.alias("path")).agg(F.max("_metadata.row_index").alias("last"))
    except AnalysisException:
        return pack_in_order(stored(docs, "packing"), vocabulary, length, pieces_per_group)
    # One entry per file, as in the listing of files that planning the scan needs anyway.
    listed = files.orderBy("path").collect()
    starts = np.cumsum([0] + [f.last + 1 for f in listed], dtype=np.int64)[:-1]
    # An Arrow table, joined by Spark itself: a list or a function in Python would give executors more Python processes.
    first = docs.sparkSession.createDataFrame(pa.table({"path": pa.array([f.path for f in listed], pa.string()), "first": starts}))
    placed = docs.select(path.alias("path"), F.col("_metadata.row_index").alias("at"), "doc_id", "text").join(F.broadcast(first), "path")
    numbered = placed.select((F.col("first") + F.col("at")).alias("row"), "doc_id", "text")
    # The workers of the steps that made this order may still hold memory, so fewer words are kept, which takes more time.
    return _packed(token_pieces(numbered, vocabulary, length, in_order(pieces_per_group), CACHED_WORDS // 4), length, 22)


def read_vocabulary(folder: str | None = None) -> str:
    """The tokenizer's JSON text; ``folder`` defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


def packed_pieces(docs: DataFrame, vocabulary_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids in place of them."""
    return pack(docs, read_vocabulary(vocabulary_dir)).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return packed_pieces(read_table(spark, data_dir, "documents"))
