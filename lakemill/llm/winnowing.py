"""Document fingerprints by winnowing.

Every run of ``k`` characters is hashed, and of each ``window`` consecutive hashes the
smallest is chosen, the rightmost of equal ones.  Any passage of ``k + window - 1``
characters that two texts share therefore gives both at least one equal hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.llm import rolling
from lakemill.sources.tables import read_table

# Small, so that a short text has several hashes: 11 shared characters are always found.
K = 8
WINDOW = 4
PIECE = 1 << 18  # windows handled at a time, so that a very long text needs little memory
FIRST = -(1 << 63)  # rows without an id come first
LOW = np.uint64(0xFFFFFFFF)


def winnow(text: str | None, k: int = K, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """``(positions, hashes)`` chosen from the whole text, by position.

    A text shorter than ``k`` has one hash, an empty or NULL one has none.
    """
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), dtype="<u4")
    k, chosen = min(k, len(codes)), [np.zeros(0, np.uint64)]
    count = len(codes) - k + 1 if k else 0
    for at in range(0, max(count - window + 1, min(count, 1)), PIECE):
        hashes = rolling.grams(codes[at : at + PIECE + window + k - 2], k) & ~LOW
        low = hashes | (LOW - np.arange(at, at + len(hashes), dtype=np.uint64))  # of equal hashes the last is least
        low = rolling.sliding_min(low, min(window, len(low)))
        chosen.append(low[np.flatnonzero(np.diff(low, prepend=~low[:1]))])
    keys = np.unique(np.concatenate(chosen))
    positions = (LOW - (keys & LOW)).astype(np.int64)
    order = np.argsort(positions)
    return positions[order], (keys >> np.uint64(32)).astype(np.int64)[order]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of distinct hashes that two fingerprints have in common; 1 for two empty texts."""
    a, b = np.unique(a), np.unique(b)
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both) if len(a) or len(b) else 1.0


def document_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", k: int = K,
                          window: int = WINDOW) -> DataFrame:
    """``(id, positions, hashes)`` of every row, as arrays in text order."""

    @F.pandas_udf("positions array<long>, hashes array<long>")
    def chosen(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([winnow(t, k, window) for t in texts], columns=["positions", "hashes"])

    return docs.select(F.col(id_col).alias("id"), chosen(F.col(text_col)).alias("f")).select("id", "f.*")


def with_next(docs: DataFrame, rows_per_block: int = 2000, most_blocks: int = 50_000) -> DataFrame:
    """Rows ``(block, guard, id, text)``, such that the next row of a block is the next document.

    Blocks are ranges of ids, sorted.  The document after a block's last one, the first of
    all documents after the last block, is added to the block as a ``guard``.  The borders go to
    every task, so there are ``most_blocks`` at most; tasks stream their rows, however many a block has.
    """
    rows = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(FIRST)).cast("long").alias("at"))
    blocks = min(max(1, docs.count() // rows_per_block), most_blocks)
    cuts = rows.approxQuantile("at", [i / blocks for i in range(blocks)], 0.2 / blocks)
    cuts = np.array(sorted({min(int(c), (1 << 63) - 1) for c in cuts}), dtype=np.int64)

    @F.pandas_udf("int")
    def part(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids.to_numpy(), side="right"))

    # Quantiles are doubles, which round large ids; a block begins at the least id that it really has.
    least = rows.groupBy(part("at")).agg(F.min("at").alias("at")).collect()
    first = np.array(sorted(x["at"] for x in least) or [0], dtype=np.int64)

    @F.pandas_udf("array<int>")
    def block(ids: pd.Series) -> pd.Series:
        own = np.searchsorted(first, ids.to_numpy(), side="right") - 1
        return pd.Series([[i, (i - 1) % len(first)] if first[i] == x else [i] for i, x in zip(own, ids)])

    return (
        rows.select(F.posexplode(block("at")).alias("guard", "block"), "at", "doc_id", "text")
        .repartition("block").sortWithinPartitions("block", "guard", "at", "text")
    )


def _digest(found: tuple[np.ndarray, np.ndarray]) -> str:
    return hashlib.sha256(b"".join(x.tobytes() for x in found)).hexdigest()[:32]


def _revisions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held = None  # the row whose successor comes next: block, guard, id, text, fingerprint
    for rows in batches:
        out = []
        for block, guard, doc, text in zip(rows["block"], rows["guard"], rows["doc_id"], rows["text"]):
            text = text or ""
            if guard and (held is None or held[0] != block or held[1]):
                continue  # rows that repeat the id of a guard
            now = (block, guard, doc, text, winnow(text))
            if held and held[0] == block:
                _, _, doc, old, found = held
                cut = len(old) // 4
                edited = old[: len(old) - cut] + text[:cut]
                other = winnow(edited)
                sha = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
                out.append((doc, len(old), sha, _digest(found), _digest(other), likeness(found[1], other[1]),
                            likeness(found[1], now[4][1])))
            held = now
        frame = pd.DataFrame(out, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                                           "near_edited", "near_next"])
        yield frame.astype({"doc_id": "Int64"})


def revisions(docs: DataFrame, rows_per_block: int = 2000) -> DataFrame:
    """How like each document is to an edited copy of itself, and to the next document by id.

    The edited copy ends with the start of the next document in place of its last quarter;
    the last document is followed by the first.  Equal texts have equal fingerprints, a NULL
    text counts as empty, documents without an id come first, and rows that repeat an id
    follow each other by text.
    """
    return with_next(docs, rows_per_block).mapInPandas(
        _revisions, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double")


def revision_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint likeness of all documents to their edited copies and successors."""
    return revisions(read_table(spark, data_dir, "documents"))
