import random

import numpy as np

from lakemill.llm import rolling
from lakemill.llm.toxicity import document_toxicity, held_out, score, train, trained_score
from helpers import SMALL


def made_up_rows(n, seed):
    """Invented texts; those with a word of the set ``bad`` are labelled 1."""
    r = random.Random(seed)
    vocabulary, bad = [f"word{i}" for i in range(200)], ["grumpf", "zonk"]
    rows = []
    for i in range(n):
        words = r.choices(vocabulary, k=r.randint(1, 60))
        toxic = int(r.random() < 0.3)
        words[r.randrange(len(words))] = r.choice(bad) if toxic else "mild"
        rows.append((i, " ".join(words), toxic))
    return rows


def test_held_out_accuracy(spark):
    docs = spark.createDataFrame(made_up_rows(1500, 1), "doc_id long, text string, label int")
    labels = docs.selectExpr("doc_id", "label toxic").union(spark.createDataFrame([(3, None), (None, 1)], "doc_id long, toxic int"))
    docs = docs.withColumnRenamed("label", "toxicity")  # the score leaves such a column alone
    found = docs.withColumn("found", trained_score(docs, labels)).where(held_out(docs["doc_id"])).collect()
    assert len(found) > 200
    assert np.mean([(x.found >= 0.5) == (x.toxicity == 1) for x in found]) > 0.98


def test_odd_texts_get_scores(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (2, ""), (None, "zonk! " * 300_000)], "doc_id long, text string")
    scores = [x.s for x in docs.select(score({}).alias("s")).collect()]
    assert scores == [0.5] * 4
    no_labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [x.s for x in docs.select(trained_score(docs, no_labels).alias("s")).collect()] == [0.5] * 4
    assert docs.limit(0).select(trained_score(docs.limit(0), no_labels)).count() == 0


def test_weights_are_few():
    rows = made_up_rows(1500, 2)
    weights = train([x[1] for x in rows], [x[2] for x in rows])
    assert 0 < np.count_nonzero(weights) < 200


def test_query_columns(spark):
    found = document_toxicity(spark, SMALL)
    assert found.columns == ["doc_id", "held_out", "score", "predicted"] and found.count() == 200


def test_word_hashes_depend_on_the_word_alone():
    rolling.PIECE, before = 64, rolling.PIECE
    try:
        data = b" ".join(random.Random(4).choices([b"a", b"ab", b"b", b"long" * 40], k=500))
        starts, ends, hashes = rolling.words(data)
    finally:
        rolling.PIECE = before
    assert [data[s:e] for s, e in zip(starts, ends)] == data.split()
    assert len(set(zip(hashes.tolist(), data.split()))) == 4 == len(set(hashes.tolist()))
