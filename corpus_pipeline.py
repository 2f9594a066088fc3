"""Raw documents to packed training sequences.

    toxicity     documents that the toxicity model rejects go
    near_dedup   one document of each near-duplicate group stays
    privacy      personal data and secrets are replaced by their kind
    mixing       sources are repeated or thinned out to their weights, in training order
    packing      texts become pieces of token sequences, numbered in training order

Each stage takes all documents that the one before it kept, and writes a table of its own.
Documents without an id or a text pass through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemill.llm.common import stored
from lakemill.llm.mixing import training_order
from lakemill.llm.packing import pack_in_order, read_vocabulary
from lakemill.llm.personal_data import redacted
from lakemill.llm.simhash import first_of_groups
from lakemill.llm.toxicity import trained_score
from lakemill.sources.tables import read_table


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return docs.where(trained_score(docs, read_table(spark, sf_dir, "labels")) < 0.5)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return first_of_groups(docs, words=4, radius=4)


def privacy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return redacted(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return training_order(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_in_order(docs, read_vocabulary())


STAGES = [
    ("toxicity", toxicity),
    ("near_dedup", near_dedup),
    ("privacy", privacy),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packed pieces with their token ids."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
