"""Exact top-k inner-product search with Fagin's threshold algorithm.

Vectors are dealt into blocks of bounded size.  A block keeps one sorted list per
dimension.  A query reads all lists from their favourable end in parallel, scores every
vector it meets in full, and stops once the best score an unread vector could still reach
is below its k-th result.  The few winners of each block are then merged per query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemill.llm.common import spread
from lakemill.sources.tables import read_table

FIRST_DEPTH = 32


def integer_vectors(df: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``(id, v)`` with each component x as ``floor(scale * x)``, one row per id.

    Rows without an id, and vectors that are NULL or hold NULL or non-finite components,
    are left out.  If an id repeats, its smallest vector counts.
    """
    x = F.col(vector_col)
    finite = F.forall(x, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return (
        df.where(F.col(id_col).isNotNull() & x.isNotNull() & finite)
        .select(F.col(id_col).cast("long").alias("id"),
                F.transform(x, lambda c: F.floor(c.cast("double") * scale).cast("long")).alias("v"))
        .groupBy("id").agg(F.min("v").alias("v"))
    )


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows padded with zeros to ``width``; floats where every sum stays exact, as they are faster."""
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    top = np.abs(out).max(initial=0)
    return out.astype(np.float64) if float(top) ** 2 * max(width, 1) < 2**52 else out


def threshold_search(ids, vectors, lists, query_id, query, k: int):
    """The ``k`` best ``(scores, ids)`` for one query, ties to the smaller id.

    ``lists`` holds, per dimension, the row numbers in ascending order of their value.
    """
    n = len(ids)
    used = np.flatnonzero(query)
    reverse = query[used] > 0
    seen = ids == query_id
    best_ids, best = ids[:0], vectors[:0, 0] if vectors.shape[1] else np.zeros(0)
    start, depth = 0, FIRST_DEPTH
    while not seen.all():
        stop = min(n, start + depth)
        if len(used) and start < n:
            rows = np.where(reverse, lists[n - stop : n - start, used][::-1], lists[start:stop, used])
            fresh = np.zeros(n, dtype=bool)
            fresh[rows] = True
            fresh &= ~seen
            bound = query[used] @ vectors[rows[-1], used]
        else:  # a zero query: every vector scores 0
            fresh, bound = ~seen, None
        found = np.flatnonzero(fresh)
        seen |= fresh
        best_ids = np.concatenate([best_ids, ids[found]])
        best = np.concatenate([best, vectors[found] @ query])
        keep = np.lexsort((best_ids, -best))[:k]
        best_ids, best = best_ids[keep], best[keep]
        # An unread vector may equal the bound, and win a tie by its id.
        if bound is None or len(best) == k and bound < best[-1]:
            break
        start, depth = stop, 2 * depth
    return best, best_ids


def _search_block(k: int):
    def search(block: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(block) and len(queries):
            width = max(map(len, [*block["v"], *queries["v"]]))
            both = _matrix(pd.concat([block["v"], queries["v"]]), width)
            vectors, wanted = both[: len(block)], both[len(block) :]
            ids = block["id"].to_numpy()
            lists = np.argsort(vectors, axis=0, kind="stable")
            for query_id, query in zip(queries["id"], wanted):
                scores, found = threshold_search(ids, vectors, lists, query_id, query, k)
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": found, "score": scores.astype(np.int64)}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    return search


def top_k(vectors: DataFrame, queries: DataFrame, k: int, block_rows: int = 8192,
          query_rows: int = 4096) -> DataFrame:
    """The ``k`` largest inner products of each query with all vectors but its own.

    Both inputs have ``id`` and ``v`` (array of long), one row per id; a shorter vector
    counts as padded with zeros.  ``block_rows`` and ``query_rows`` bound what one task
    holds.  Returns ``query_id, rank, vec_id, score``; ties go to the smaller ``vec_id``.
    """
    blocks = max(1, -(-vectors.count() // block_rows))
    chunks = max(1, -(-queries.count() // query_rows))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = vectors.withColumn("block", spread("id", blocks)).withColumn("chunk", each(chunks))
    asked = queries.withColumn("chunk", spread("id", chunks)).withColumn("block", each(blocks))
    found = (
        held.groupBy("block", "chunk").cogroup(asked.groupBy("block", "chunk"))
        .applyInPandas(_search_block(k), "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five nearest vectors, by integer inner product, of every embedding whose id 50 divides."""
    vectors = integer_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", 256)
    return top_k(vectors, vectors.where(F.col("id") % 50 == 0), k=5)
