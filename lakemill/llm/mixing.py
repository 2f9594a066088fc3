"""A training mix of sources whose weights change over time.

Each source has a schedule: its weight in each of several equally long phases.  The mean
over the phases sets how many words the source gives in all; the schedule sets when.  The
documents of a source are taken in random order, again from the start when used up.  A
document's place in the source's demand, put through the inverse of the demand summed over
time, is its training position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemill.llm.common import stored, word_count
from lakemill.operators.windows import global_position
from lakemill.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
# The heaviest sources fade out over the training, the others come in.
PHASES = {5.0: (1.5, 1.0, 0.5), 2.0: (0.5, 1.0, 1.5), 1.0: (0.5, 1.0, 1.5)}
REPEATS = 3


def source_sizes(sized: DataFrame) -> DataFrame:
    """``(source, source_size)``, one row per source; NULL is a source too."""
    return sized.groupBy("source").agg(F.sum("size").alias("source_size"))


def in_turn(sources: DataFrame) -> DataFrame:
    """``sources`` with the weights of WEIGHTS in turn, by the source's code points, NULL last."""
    turn = (F.col("turn") - 1) % len(WEIGHTS)
    return global_position(sources, [F.asc_nulls_last("source")], "turn").withColumn(
        "phases", F.get(F.array(*[F.array(*[F.lit(w * x) for x in PHASES[w]]) for w in WEIGHTS]), turn.cast("int"))).drop("turn")


def with_targets(sources: DataFrame, repeats: int = REPEATS) -> DataFrame:
    """``source, source_size, phases`` with ``target``, the words that each source gives.

    The targets share the words of all sources by mean weight.  None exceeds ``repeats``
    times its source; what that leaves over goes to the others by weight, again and again.
    """
    weight = F.aggregate("phases", F.lit(0.0), lambda a, x: a + x) / F.size("phases")
    sources = stored(sources.withColumn("weight", weight), "mixing")
    most = F.col("source_size") * float(repeats)
    total, rate, full = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0], 0.0, -1
    while True:
        capped = most <= F.col("weight") * rate
        n, taken, open_weight = sources.agg(
            F.count_if(capped), F.sum(F.when(capped, most).otherwise(0.0)), F.sum(F.when(capped, 0.0).otherwise(F.col("weight")))).first()
        if n == full or not open_weight:
            break
        full, rate = n, (total - taken) / open_weight
    return sources.withColumn("target", F.least(most, F.col("weight") * rate)).drop("weight")


def _position(share: Column) -> Column:
    """The time from 0 to 1 by which a source has given this share of its words."""
    weight = F.aggregate("phases", F.lit(0.0), lambda a, x: a + x)
    step = lambda a, x: F.when(a["left"] <= 0, a).otherwise(F.struct(
        (a["time"] + F.when(x > 0, F.least(a["left"] / x, F.lit(1.0))).otherwise(1.0)).alias("time"), (a["left"] - x).alias("left")))
    start = F.struct(F.lit(0.0).alias("time"), (share * weight).alias("left"))
    return F.aggregate("phases", start, step)["time"] / F.size("phases")


def mix(sized: DataFrame, sources: DataFrame, rows_per_bucket: int = 20_000) -> DataFrame:
    """``(doc, source_size, target, positions)``: the training positions of every input row.

    ``sized`` has ``doc_id, source, size`` and maybe more; ``doc`` is the whole row.
    ``positions`` has an entry from 0 to 1 for each time the document is taken, none if it
    isn't.  Each source is cut into buckets of random documents, so that one source may
    hold any part of the rows.
    """
    buckets = max(1, -(-sized.count() // rows_per_bucket))
    rows = sized.select(F.struct("*").alias("doc"), F.xxhash64(F.lit("mix"), "doc_id").alias("draw"), "source", "size").withColumn(
        "bucket", F.pmod(F.shiftright("draw", 20), F.lit(buckets)).cast("int"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("source", "bucket").agg(F.sum("size").alias("held")).select(
        F.col("source").alias("s"), F.col("bucket").alias("b"), F.coalesce(F.sum("held").over(before), F.lit(0)).alias("start"))
    starts = starts.join(sources.withColumnRenamed("source", "t"), F.col("s").eqNullSafe(F.col("t"))).drop("t")
    within = Window.partitionBy("source", "bucket").orderBy("draw", "doc").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("offset", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
    at = F.col("start") + F.col("offset")  # words of the source before this document
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    last = at + F.col("size") / 2 < F.col("target") - rounds * F.col("source_size")
    times = (rounds + last.cast("int")).cast("int")
    spots = F.transform(F.sequence(F.lit(0), times - 1), lambda i: _position(
        F.least((i * F.col("source_size") + at) / F.col("target"), F.lit(1.0))))
    return placed.select("doc", "source_size", "target", F.when(times > 0, spots).otherwise(F.array().cast("array<double>")).alias("positions"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of each document, in the order of its first training position."""
    docs = read_table(spark, data_dir, "documents")
    sized = stored(docs.select("doc_id", "source", word_count("text").alias("size")), "mixing")
    found = mix(sized, with_targets(in_turn(source_sizes(sized))))
    return found.select("doc.doc_id", "doc.size", "source_size", "target", (F.size("positions") * F.col("doc.size")).alias("taken"),
                        "positions").orderBy(F.asc_nulls_last(F.get("positions", F.lit(0))), "doc_id")


def training_order(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: repeated or left out, and sorted by training position."""
    sized = docs.select("doc_id", "source", F.struct("*").alias("row"), word_count("text").alias("size"))
    sources = with_targets(in_turn(source_sizes(docs.select("source", word_count("text").alias("size")))))
    return (
        mix(sized, sources).select(F.explode("positions").alias("position"), "doc.row")
        .repartitionByRange("position").sortWithinPartitions("position").select("row.*")
    )
