"""Personal data and secrets: generous patterns propose spans, boosted trees choose.

Every proposal that passes its kind's own check is taken, and so is any value after a
telling name such as "password=".  A gradient-boosted model learns from these what such data
look like by format and context.  Above a threshold calibrated on rows it has not seen, it
adds codes without such a name.  All steps are built-in column functions: the fitted trees
are turned into one expression.  Found values are never stored, only their places and features.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.llm.common import stored
from lakemill.sources.tables import read_table

# A match may start where the last one ended or where no run of its own characters goes on,
# which spares a search from every character of a long run; ++ never gives characters back.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9_-]{12,}+",
    # A name and its value.  After a colon, words such as "key" also occur in prose, so there a plain word is no value.
    "named": r"""(?i)(?:(?:password|passwd|passphrase|pwd)["']?\s*+[=:]|(?:secret|token|key)["']?\s*+(?:=|:(?=\s*+(?:["']|[A-Za-z]*+[^\sA-Za-z.,;:!?]))))"""
             r"""\s*+(?:"[^"\r\n]++|'[^'\r\n]++|[^\s"']\S*+)""",
}
VALUE = r"""[=:]\s*["']?(.*)$"""  # in a match of "named"
# What a text needs to hold for a search for the kind.
SIGN = {"email": "@", "ip": r"\.", "phone": r"\+", "named": "[=:]"}
BASE = ("email", "ip", "card", "phone")
NAMED = r"(?i)(?:password|passwd|secret|token|key)\s*[=:]\s*[\"']?$"
CONTEXT = 24
PART = 500  # matches listed at a time: a list is copied for each match added to it
FEATURES = {
    "length": lambda value, before: F.length(value),
    "digits": lambda value, before: F.length(F.regexp_replace(value, "[^0-9]", "")) / F.length(value),
    "letters": lambda value, before: F.length(F.regexp_replace(value, "[^A-Za-z]", "")) / F.length(value),
    "dots": lambda value, before: F.length(F.regexp_replace(value, r"[^.]", "")),
    "at": lambda value, before: value.contains("@").cast("int"),
    "plus": lambda value, before: value.startswith("+").cast("int"),
    "luhn": lambda value, before: F.call_function("luhn_check", F.regexp_replace(value, "[^0-9]", "")).cast("int"),
    "assigned": lambda value, before: before.rlike("[=:] ?[\"']?$").cast("int"),
    "wide_part": lambda value, before: value.rlike(r"(?:^|\.)0*(?:25[6-9]|2[6-9][0-9]|[3-9][0-9]{2}|[1-9][0-9]{3,})(?:\.|$)").cast("int"),
}
# ``valid`` spans are taken as they are; ``label`` is what the model learns, NULL for values it doesn't learn from.
SPAN = "array<struct<kind:string,start:int,end:int,valid:boolean,label:boolean,features:array<double>>>"


def _valid(kind: str, value: Column, before: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": lambda: F.lit(True),
        "ip": lambda: value.rlike(r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"),
        "card": lambda: F.length(digits).between(16, 19) & F.call_function("luhn_check", digits),
        "phone": lambda: F.length(digits).between(8, 15),
        "secret": lambda: before.rlike(NAMED),
        "named": lambda: F.lit(None).cast("boolean"),
    }[kind]()


def _matches(text: Column, kind: str) -> Column:
    """All leftmost matches of a kind, with their place in code points and the text before them."""
    pattern = F.lit(PATTERNS[kind])
    both = F.arrays_zip(F.split(text, PATTERNS[kind], -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"))

    def step(a: Column, x: Column) -> Column:
        start = a["at"] + F.length(x["gap"])
        end = start + F.length(x["value"])
        value, before = x["value"], F.right(x["gap"], F.lit(CONTEXT))
        label = _valid(kind, value, before)
        first = end - F.length(F.regexp_extract(value, VALUE, 1)) if kind == "named" else start
        valid = F.lit(kind == "named") if kind not in BASE else label
        span = F.struct(F.lit(kind if kind in BASE else "secret").alias("kind"), first.alias("start"), end.alias("end"), valid.alias("valid"),
                        label.alias("label"), F.array(*[f(value, before).cast("double") for f in FEATURES.values()]).alias("features"))
        return F.when(x["value"].isNull(), a).otherwise(F.struct(end.alias("at"), F.concat(a["spans"], F.array(span)).cast(SPAN).alias("spans")))

    def append(a: Column, part: Column) -> Column:
        moved = F.transform(part["spans"], lambda s: s.withField("start", s["start"] + a["at"]).withField("end", s["end"] + a["at"]))
        return F.struct((a["at"] + part["at"]).alias("at"), F.concat(a["parts"], F.array(moved)).cast(f"array<{SPAN}>").alias("parts"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    parts = lambda b: F.transform(F.sequence(F.lit(1), F.size(b), F.lit(PART)), lambda i: F.aggregate(F.slice(b, i, PART), none, step))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("parts"))
    # As the one entry of a list, the matches are searched for once, not for each part.
    found = F.get(F.transform(F.array(both), lambda b: F.aggregate(parts(b), start, append, lambda a: F.flatten(a["parts"]))), 0)
    return F.when(text.rlike(SIGN.get(kind, "[0-9]")), found).otherwise(F.array().cast(SPAN))


def proposals(text: Column) -> Column:
    """Proposed spans of all kinds, which may overlap; none for a NULL text."""
    text = F.coalesce(text, F.lit(""))
    return F.concat(*[_matches(text, kind) for kind in PATTERNS])


def _tree(node, values: list[Column]) -> Column:
    """A fitted tree as nested conditions."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(values[split.featureIndex()] <= split.threshold(), _tree(node.leftChild(), values)).otherwise(
        _tree(node.rightChild(), values))


def fit(found: DataFrame, max_rows: int = 10_000, precision: float = 0.98):
    """``(model, threshold)``, or None if all proposals to learn from are of one sort.

    ``found`` has the ``doc_id`` and proposed ``spans`` of all documents.  About ``max_rows``
    proposals of each kind, valid and not, are learnt from, so that rare ones count.  A quarter
    of all values is kept apart.  The secrets among them set the threshold, the lowest at which
    ``precision`` of those above it are valid.
    """
    rows = found.select("doc_id", F.explode(F.filter("spans", lambda s: s["label"].isNotNull())).alias("s")).select(
        *[F.get("s.features", i).alias(n) for i, n in enumerate(FEATURES)], F.col("s.kind").alias("kind"), F.col("s.label").cast("double").alias("label"),
        (F.pmod(F.xxhash64("s"), F.lit(4)) == 0).alias("apart"), F.xxhash64("doc_id", "s").alias("draw"))
    sorts = rows.where("NOT apart").groupBy("kind", "label").count().collect()
    if len({x.label for x in sorts}) < 2:
        return None
    drawn = F.lit(False)
    for x in sorts:
        drawn |= (F.col("kind") == x.kind) & (F.col("label") == x.label) & (F.pmod("draw", F.lit(x["count"])) < max_rows)
    sample = stored(rows.where(~F.col("apart") & drawn), "personal")
    model = GBTClassifier(maxIter=8, maxDepth=3, seed=1).fit(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(sample))
    score = F.round(_score(model, [F.col(n) for n in FEATURES]), 2).alias("score")
    above = right = 0
    threshold = 1.01
    secrets = rows.where(F.col("apart") & ~F.col("kind").isin(*BASE))
    for r in sorted(secrets.groupBy(score).agg(F.count("*").alias("n"), F.sum("label").alias("right")).collect(), reverse=True):
        above, right = above + r.n, right + r.right
        if r.score >= 0.5 and right >= precision * above:
            threshold = r.score
    return model, threshold


def _score(model: GBTClassificationModel, values: list[Column]) -> Column:
    total = sum((_tree(t._call_java("rootNode"), values) * w for t, w in zip(model.trees, model.treeWeights)), F.lit(0.0))
    return 1 / (1 + F.exp(-2 * total))


def chosen(spans: Column, fitted) -> Column:
    """The proposals to redact: all valid ones, and further secrets the model is sure of."""
    valid = F.filter(spans, lambda s: s["valid"])
    if fitted is None:
        return valid
    model, threshold = fitted
    sure = lambda s: F.round(_score(model, [F.get(s["features"], i) for i in range(len(FEATURES))]), 2) >= threshold
    apart = lambda s: ~F.exists(valid, lambda v: (v["start"] < s["end"]) & (s["start"] < v["end"]))
    return F.filter(spans, lambda s: s["valid"] | (~s["kind"].isin(*BASE) & sure(s) & apart(s)))


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with each personal datum in ``text`` replaced by its kind in brackets."""

    def step(a: Column, s: Column) -> Column:
        gap = F.substring(F.col("doc.text"), a["at"] + 1, s["start"] - a["at"])
        return F.when(s["start"] < a["at"], F.struct(F.greatest(a["at"], s["end"]).alias("at"), a["out"].alias("out"))).otherwise(
            F.struct(s["end"].alias("at"), F.concat(a["out"], gap, F.lit("["), F.upper(s["kind"]), F.lit("]")).alias("out")))

    rest = lambda a: F.concat(a["out"], F.substr(F.col("doc.text"), a["at"] + 1))
    fitted = fit(stored(docs.select("doc_id", proposals(F.col("text")).alias("spans")), "personal"))
    rows = docs.select(F.struct("*").alias("doc"), chosen(proposals(F.col("text")), fitted).alias("spans"))
    order = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    text = F.aggregate(order, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step, rest)
    return rows.select(F.when(F.size("spans") == 0, F.col("doc.text")).otherwise(text).alias("new"), "doc").select(
        *[F.col("new").alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document; a NULL text has none."""
    docs = read_table(spark, data_dir, "documents")
    found = stored(docs.select("doc_id", proposals(F.col("text")).alias("spans")), "personal")
    found = found.select("doc_id", chosen(F.col("spans"), fit(found)).alias("spans"))
    of = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in BASE],
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*BASE))), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
