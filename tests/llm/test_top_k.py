import random

from lakemill.llm.top_k import integer_vectors, top_k


def brute(rows, asked, k):
    out = {}
    for q in asked:
        scores = sorted((-sum(a * b for a, b in zip(v, rows[q])), i) for i, v in rows.items() if i != q)
        out[q] = [(i, -s) for s, i in scores[:k]]
    return out


def test_equals_brute_force_with_ties_and_several_blocks(spark):
    r = random.Random(3)
    rows = {i: [r.randint(-4, 4) for _ in range(6)] for i in range(300)}
    rows |= {i: [3, 3, 0, 0, 1, 0] for i in range(300, 420)}  # one vector held by many rows
    rows[7] = [0] * 6
    df = spark.createDataFrame(list(rows.items()), "id long, v array<long>")
    asked = [i for i in rows if i % 7 == 0]
    found = {}
    for x in top_k(df, df.where("id % 7 = 0"), 5, block_rows=100, query_rows=20).orderBy("query_id", "rank").collect():
        found.setdefault(x.query_id, []).append((x.vec_id, x.score))
    assert found == brute(rows, asked, 5)


def test_vectors_with_gaps_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.001]), (1, [0.5, -0.001]), (2, None), (3, [0.1, None]), (4, [nan, 0.0]), (5, [inf, 0.0]),
            (None, [0.1, 0.1]), (6, []), (7, [0.25])]
    df = spark.createDataFrame([(*x, "y") for x in rows], "vec_id long, embedding array<float>, v string")
    ints = integer_vectors(df, "vec_id", "embedding", 256)
    assert {x.id: x.v for x in ints.collect()} == {1: [128, -1], 6: [], 7: [64]}
    found = top_k(ints, ints, 5).orderBy("query_id", "rank").collect()
    assert [tuple(x) for x in found] == [(1, 1, 7, 8192), (1, 2, 6, 0), (6, 1, 1, 0), (6, 2, 7, 0), (7, 1, 1, 8192), (7, 2, 6, 0)]


def test_no_rows(spark):
    df = spark.createDataFrame([], "id long, v array<long>")
    assert top_k(df, df, 3).collect() == []
