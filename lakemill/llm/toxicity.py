"""Toxicity scores from a sparse logistic regression trained with FTRL-proximal.

Features are hashed words, word pairs and pairs with one word skipped, each counted once
per text.  Per-coordinate learning rates suit rare features; the L1 penalty leaves only a
few weights, which go to the executors with the scoring function.
"""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.llm import rolling
from lakemill.sources.tables import read_table

BITS = 20
FOLDS = 5
# ASCII punctuation ends a word, and A-Z count as a-z.
PLAIN = bytes.maketrans((string.ascii_uppercase + string.punctuation).encode(),
                        (string.ascii_lowercase + " " * len(string.punctuation)).encode())


def features(text: str | None) -> np.ndarray:
    """Indices of the whole text's features, repeats included."""
    h = rolling.words((text or "").encode("utf-8", "surrogatepass").translate(PLAIN))[2]
    pairs = [rolling.mixed(h[:-gap] * np.uint64(2 * gap + 1) + h[gap:]) for gap in (1, 2) if len(h) > gap]
    return (np.concatenate([h, *pairs]) >> np.uint64(64 - BITS)).astype(np.int64)


def train(texts, labels, epochs: int = 3, alpha: float = 1.0, beta: float = 1.0, l1: float = 4.0,
          l2: float = 0.0, seed: int = 7) -> np.ndarray:
    """Weights by feature index, the intercept last.  Rows without a label are passed over."""
    rows = [(np.append(np.unique(features(t)), 1 << BITS).astype(np.int32), float(y)) for t, y in zip(texts, labels) if y == y and y is not None]
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(i):
        w = (np.sign(z[i]) * l1 - z[i]) / ((beta + np.sqrt(n[i])) / alpha + l2)
        return np.where(np.abs(z[i]) > l1, w, 0.0)

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            i, y = rows[k][0].astype(np.int64), rows[k][1]
            w = weights(i)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - y
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha * w
            n[i] += g * g
    return weights(slice(None))


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000) -> dict[int, float]:
    """Non-zero weights, learnt from at most ``max_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic``.  The rows are those with the smallest hash of
    their id, so a rerun takes the same ones.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", F.col("toxic").alias("label"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "text", "label")

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "label"], kind="stable")
        w = train(rows["text"], rows["label"])
        i = np.flatnonzero(w)
        return pd.DataFrame({"i": i, "w": w[i]})

    return {r.i: r.w for r in texts.groupBy().applyInPandas(learn, "i long, w double").collect()}


def score(weights: dict[int, float]) -> Column:
    """Toxicity from 0 to 1 of the column ``text``.  An empty or NULL text gets the intercept's score."""

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        table = np.zeros((1 << BITS) + 1)
        table[list(weights)] = list(weights.values())
        sums = []
        for t in texts:
            i = features(t)
            sums.append(table[-1] + table[np.unique(i[table[i] != 0])].sum())
        return pd.Series(1 / (1 + np.exp(-np.clip(np.array(sums, dtype=float), -35, 35))))

    return of(F.col("text"))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids that no training sees."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % FOLDS == 0


def trained_score(docs: DataFrame, labels: DataFrame) -> Column:
    """Score of the column ``text`` by a model of the labelled rows outside the held-out fifth."""
    return score(fit(docs, labels.where(~held_out(F.col("doc_id")))))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, with the fold that shows how well unseen rows do."""
    docs = read_table(spark, data_dir, "documents")
    scores = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), trained_score(docs, read_table(spark, data_dir, "labels")).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
