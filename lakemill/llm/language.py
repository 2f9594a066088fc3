"""Language of web pages, from the text and from what surrounds it.

Four kinds of evidence are multiplied: how likely each language makes the page's character
trigrams, the language its markup declares, the suffix of its address, and how common each
language is on its host.  The last three are counted over all pages, by what their texts
alone suggest.  A host with few pages leans on its domain, and that on the whole web.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.llm import rolling
from lakemill.llm.common import stored
from lakemill.sources.tables import read_table

BITS = 16
TEMPER = 0.1  # neighbouring trigrams say much the same, so their sum overstates the case
WEIGHT = 10.0  # pages that the level above counts for
HIDDEN = re.compile(r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>|<[^>]*>")


def visible(markup: str | None) -> str:
    """Text between the tags, without scripts, styles and comments."""
    return html.unescape(HIDDEN.sub(" ", markup or ""))


def trigrams(text: str | None) -> np.ndarray:
    """Hashed character trigrams of the whole text, in lower case."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    return (rolling.grams(codes, 3) >> np.uint64(64 - BITS)).astype(np.int64) if len(codes) > 2 else np.zeros(0, np.int64)


def fit(docs: DataFrame, rows_per_language: int = 2000) -> tuple[list[str], np.ndarray]:
    """``(languages, log likelihood of each trigram by language)``.

    Every language that any row with a text has is known, however rare; about
    ``rows_per_language`` rows of each are learnt from.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", "text")
    sizes = known.groupBy("lang").agg(F.count("*").alias("size"))
    drawn = F.pmod(F.xxhash64("doc_id", "text"), F.col("size")) < rows_per_language

    def count(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        grams = np.concatenate([trigrams(t) for t in rows["text"]])
        seen = np.bincount(grams, minlength=1 << BITS)
        return pd.DataFrame({"lang": [key[0]], "seen": [seen]})

    rows = known.join(F.broadcast(sizes), "lang").where(drawn).groupBy("lang").applyInPandas(
        count, "lang string, seen array<long>").orderBy("lang").collect()
    seen = np.array([r.seen for r in rows], dtype=float).reshape(len(rows), 1 << BITS) + 0.5
    return [r.lang for r in rows], np.log(seen / seen.sum(axis=1, keepdims=True))


def _counts(df: DataFrame, key: str, n: int) -> DataFrame:
    """Pages per suggested language, and in all, for each value of ``key``."""
    return df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(f"{key}_")).agg(
        F.count("guess").alias(f"{key}_all"),
        F.array(*[F.count_if(F.col("guess") == i) for i in range(n)]).alias(f"{key}_n"))


def identify(pages: DataFrame, languages: list[str], table: np.ndarray) -> DataFrame:
    """``page_id, language, probability, text_language, declared`` for every row of ``pages``.

    ``pages`` has ``page_id, url, html``.  A missing or empty part is no evidence; with none
    at all the page gets the most common language.  Where no language is known, all are NULL.
    """
    n = len(languages)
    if not n:
        return pages.select("page_id", *[F.lit(None).cast(t).alias(c) for c, t in (
            ("language", "string"), ("probability", "double"), ("text_language", "string"), ("declared", "string"))])

    @F.pandas_udf("array<double>")
    def likelihood(markup: pd.Series) -> pd.Series:
        return pd.Series([(table[:, trigrams(visible(m).strip())].sum(axis=1) * TEMPER).tolist() for m in markup])

    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    declared = F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})\b", 1))
    rows = pages.select("page_id", likelihood("html").alias("likelihood"), F.nullif(host, F.lit("")).alias("host"),
                        F.when(declared.isin(languages), declared).alias("declared"))
    rows = stored(rows.select("*", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1).alias("domain"), F.substring_index("host", ".", -1).alias("suffix"),
                              (F.array_position("likelihood", F.array_max("likelihood")) - 1).cast("int").alias("guess")), "language")
    overall = rows.agg(*[F.count_if(F.col("guess") == i) for i in range(n)]).first()
    prior = [(c + 1) / (sum(overall) + n) for c in overall]
    for key in ("host", "domain", "suffix", "declared"):
        rows = rows.join(_counts(rows, key, n), F.col(key) == F.col(f"{key}_"), "left").drop(f"{key}_")

    def others(key: str, i: int) -> Column:
        """Pages of language ``i`` with the same ``key``, but for this one."""
        return F.coalesce(F.get(f"{key}_n", F.lit(i)) - (F.col("guess") == i).cast("int"), F.lit(0))

    def smoothed(key: str, i: int, above: Column) -> Column:
        return (others(key, i) + WEIGHT * above) / (F.coalesce(F.col(f"{key}_all") - 1, F.lit(0)) + WEIGHT)

    def log_posterior(i: int) -> Column:
        place = smoothed("host", i, smoothed("domain", i, F.lit(prior[i])))
        # By Bayes, P(evidence | language) is in proportion to P(language | evidence) / P(language).
        suffix, markup = (smoothed(key, i, F.lit(prior[i])) / prior[i] for key in ("suffix", "declared"))
        return F.get("likelihood", F.lit(i)) + F.log(place) + F.log(suffix) + F.log(markup)

    scored = rows.select("page_id", "declared", "guess", F.array(*[log_posterior(i) for i in range(n)]).alias("score"))
    best = F.array_max("score")
    total = F.aggregate("score", F.lit(0.0), lambda a, x: a + F.exp(x - best))
    name = lambda i: F.get(F.array(*[F.lit(x) for x in languages]), i.cast("int"))
    return scored.select("page_id", name(F.array_position("score", best) - 1).alias("language"), (1 / total).alias("probability"),
                         name(F.col("guess")).alias("text_language"), "declared")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every web page; the trigrams are learnt from documents of known language."""
    return identify(read_table(spark, data_dir, "pages"), *fit(read_table(spark, data_dir, "documents")))
