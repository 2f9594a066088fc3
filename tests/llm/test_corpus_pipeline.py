import os

from pyspark.sql import functions as F

import corpus_pipeline
from helpers import SMALL


def test_stages_keep_columns_and_pack_every_document(spark):
    docs = spark.read.parquet(f"{SMALL}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, SMALL)
        assert docs.columns == columns, name
    packed = corpus_pipeline.run(spark, SMALL)
    assert packed.where("start = 0").count() == docs.count() > before / 2
    held, tokens = packed.select(F.sum(F.octet_length("ids") / 4), F.sum(F.when(F.col("start") == 0, F.col("doc_tokens")))).first()
    assert held == tokens > 0


def test_odd_documents_and_training_order(spark, tmp_path):
    # Made-up documents: two sources of random words, one copy, a toxic text, a password, and rows without id or text.
    words = lambda seed: " ".join(f"w{(seed * 7919 + i * i * 31) % 100003}" for i in range(120))
    rows = [(i, words(i), "ab"[i % 2], "mine") for i in range(1500)]
    rows += [(5000, words(3), "a", "mine"), (5001, "grumpf zonk grumpf " * 9, "a", "mine"), (5002, "my password=hunter2 " + words(9999), "a", "mine"),
             (None, "no id " + words(8888), "b", None), (5003, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, position string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 0) for i in range(1500)] + [(5001, 1)] * 400
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "sequence_id").collect()
    ids = {x.doc_id for x in packed}
    assert None in ids and 5000 not in ids and len(ids) > 900
    order = sorted({x.sequence_id for x in packed})
    third = {s: 3 * i // len(order) for i, s in enumerate(order)}
    even = [sum(x.doc_id % 2 == 0 and third[x.sequence_id] == t for x in packed if x.doc_id is not None) for t in range(3)]
    odd = [sum(x.doc_id % 2 == 1 and third[x.sequence_id] == t for x in packed if x.doc_id is not None) for t in range(3)]
    assert even[0] > 1.4 * even[2] and odd[2] > 2 * odd[0]  # the first source fades out, the second comes in


def test_empty_documents(spark, tmp_path):
    os.makedirs(tmp_path, exist_ok=True)
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
