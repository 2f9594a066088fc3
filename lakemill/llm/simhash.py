"""SimHash near-duplicate groups by meeting in the middle.

Two fingerprints differ in at most 2r bits exactly when some value lies within r bits of
both.  So every fingerprint emits all values within r bits, and fingerprints that emit the
same value are linked.  The values are shuffled by their leading bits: one row stands for
all values of a fingerprint that share these bits, and the task that gets it lists them.
Where near copies crowd one prefix, it is made longer until each task has few of them.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, repeat
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.llm.common import stored
from lakemill.llm.components import components
from lakemill.sources.tables import read_table

SEED = 42
PIECE = 1 << 18  # shingles hashed at a time, so that a very long text needs little memory
GROUP = 1 << 15  # fingerprints a task gets for one prefix
LISTED = 1 << 20  # values listed at a time, for each of which a task takes about 50 bytes


def fingerprint(text: str | None, words: int) -> int:
    """64 bits; each is 1 if it is set in over half of the shingles' hashes."""
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    line = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(words, len(parts))
    starts, ends = starts[: len(parts) - size + 1], ends[size - 1 :]
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(starts), PIECE):
        cut = [line[s:e] for s, e in zip(starts[i : i + PIECE].tolist(), ends[i : i + PIECE].tolist())]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, cut, repeat(SEED)), "<u8", len(cut))
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fp, text_hash)`` of every row; a NULL text counts as empty, and its fingerprint is 0."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("id"), of(F.col(text_col)).alias("fp"), F.xxhash64(text_col).alias("text_hash"))


def _flips(bits: int, most: int) -> list[int]:
    """All masks of ``bits`` bits with at most ``most`` ones, fewest ones first."""
    return [sum(1 << i for i in c) for n in range(most + 1) for c in combinations(range(bits), n)]


def _ball(bits: int, most: int) -> int:
    return sum(comb(bits, n) for n in range(most + 1))


def _colliding(low: np.ndarray, left: np.ndarray, who: np.ndarray, bits: int):
    """Pairs of ``who`` with a value in common, given the last ``bits`` bits and the flips left."""
    size = sum(int((left == n).sum()) * _ball(bits, n) for n in range(left.max(initial=-1) + 1))
    if size > LISTED and bits > 8:  # list the values prefix by prefix
        top = low >> np.uint64(bits - 3)
        for prefix in range(8):
            d = np.bitwise_count(top ^ np.uint64(prefix)).astype(np.int64)
            ok = d <= left
            yield from _colliding(low[ok] & np.uint64((1 << bits - 3) - 1), (left - d)[ok], who[ok], bits - 3)
        return
    values, owners = [], []
    for n in range(left.max(initial=-1) + 1):
        masks, mine = np.array(_flips(bits, n), dtype=np.uint64), left == n
        values.append((low[mine, None] ^ masks).ravel())
        owners.append(np.repeat(who[mine], len(masks)))
    if values:
        values, owners = np.concatenate(values), np.concatenate(owners)
        order = np.argsort(values)
        same = np.flatnonzero(values[order][1:] == values[order][:-1])
        yield owners[order[same]], owners[order[same + 1]]


def _links(bits: int, radius: int):
    """For the fingerprints of one prefix: each with the first it is linked to, directly or not."""

    def links(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        fp = np.unique(group["fp"].to_numpy()).view(np.uint64)
        left = radius // 2 - np.bitwise_count((fp >> np.uint64(64 - bits)) ^ np.uint64(key[0])).astype(np.int64)
        root = np.arange(len(fp))
        for a, b in _colliding(fp & np.uint64((1 << 64 - bits) - 1), left, root.copy(), 64 - bits):
            near = np.bitwise_count(fp[a] ^ fp[b]) <= radius
            a, b = a[near], b[near]
            while (root[a] != root[b]).any():
                low = np.minimum(root[a], root[b])
                for side in (a, b):
                    np.minimum.at(root, root[side], low)
                    np.minimum.at(root, side, low)
                root = root[root]
        moved = root != np.arange(len(fp))
        return pd.DataFrame({"a": fp[moved].view(np.int64), "b": fp[root[moved]].view(np.int64)})

    return links


def _longer(sent: DataFrame, bits: int, most: int) -> DataFrame:
    """The same values by prefixes of ``bits`` bits, three more than before."""
    longer = sent.select(F.explode(F.transform(F.sequence(F.lit(0), F.lit(7)), lambda i: F.col("prefix") * 8 + i)).alias("prefix"), "fp")
    return longer.where(F.bit_count(F.shiftrightunsigned("fp", 64 - bits).bitwiseXOR(F.col("prefix"))) <= most)


def near_links(prints: DataFrame, radius: int, group: int = GROUP) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints at ``radius`` or fewer differing bits.

    ``prints`` has one long column of distinct fingerprints.  Rather than every pair, a
    chain of links joins those that share a value: any two of them are within ``radius``.
    A prefix has about ``group`` fingerprints; one with over eight times as many is made longer.
    """
    if radius % 2:
        raise ValueError("the radius must be even")
    count, bits = max(prints.count(), 1), 6
    while count * _ball(bits, radius // 2) / 2**bits > group and bits < 40:
        bits += 1
    flips = F.array(*[F.lit(m).cast("long") for m in _flips(bits, radius // 2)])
    fp = F.col(prints.columns[0])
    sent = prints.select(fp.alias("fp"), F.explode(flips).alias("flip")).select(
        F.shiftrightunsigned("fp", 64 - bits).bitwiseXOR(F.col("flip")).alias("prefix"), "fp")
    found = []
    while True:
        crowded = sent.groupBy("prefix").count().where(F.col("count") > 8 * group).select("prefix")
        crowded = stored(crowded, "simhash")
        last = bits > 58 or crowded.isEmpty()  # longer prefixes have few fingerprints each
        rest = sent if last else sent.join(crowded, "prefix", "left_anti")
        found.append(rest.groupBy("prefix").applyInPandas(_links(bits, radius), "a long, b long"))
        if last:
            return reduce(DataFrame.union, found)
        bits += 3
        sent = stored(_longer(sent.join(crowded, "prefix", "left_semi"), bits, radius // 2), "simhash")


def near_groups(docs: DataFrame, words: int, radius: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fp, text_hash, component_id)``: the smallest id reachable over links of near fingerprints.

    One row per input row, repeated rows included.  Equal fingerprints are always linked.
    A row without an id gets the component of its text, NULL if that has no id at all.
    """
    prints = stored(fingerprints(docs, words, id_col, text_col), "simhash")
    classes = prints.groupBy("fp").agg(F.min("id").alias("first"))
    roots = components(near_links(classes.select("fp"), radius))
    rooted = classes.join(roots, classes["fp"] == roots["node"], "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(rooted.join(smallest, "root").select("fp", "component_id"), "fp").select("id", "fp", "text_hash", "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: 4-word shingles, at most 4 differing bits."""
    found = near_groups(read_table(spark, data_dir, "documents"), words=4, radius=4)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def first_of_groups(docs: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that of the smallest id.

    Repeated rows are reduced to one.  If several texts of a group have this id, one of them
    stays.  Rows without an id are kept.
    """
    own = near_groups(docs, words, radius).where(F.col("id") == F.col("component_id"))
    # Texts that share an id may lie in different groups with the same smallest id, but not with the same fingerprint.
    groups = own.groupBy("id", "fp").agg(F.min("text_hash").alias("text_hash"))
    first = groups.select(F.col("id").alias("doc_id"), F.col("text_hash").alias("__text"))
    keyed = docs.withColumn("__text", F.xxhash64("text"))
    kept = keyed.join(first, ["doc_id", "__text"], "left_semi").dropDuplicates(["doc_id", "__text"]).select(*docs.columns)
    return kept.unionByName(docs.where("doc_id IS NULL"))
