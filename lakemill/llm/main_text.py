"""Main text of web pages: the stretch of a page with the highest sum of word and tag scores.

Each word adds one and each tag takes away its cost, so prose outweighs its markup while
menus, link lists and page furniture don't.  What a tag costs is learnt from pages that mark
their article themselves: tags that mostly stand outside it are dear.  One scan finds the best
contiguous stretch, which is then widened to whole blocks.  Elements that never hold main
text, such as navigation, forms, adverts and reader comments, are left out beforehand.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.sources.tables import read_table

# A comment, another declaration, or a tag; only a value after "=" may hold a quoted ">".
MARKUP = re.compile(r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?|<[!?/][^>]*+>?""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
MARKED = re.compile(r"""<(?:article|main)\b|itemprop\s*=\s*["']?articleBody""", re.I)
# Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that start and end a line of text.
BLOCK = set("""address article aside blockquote body br caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre search section
    summary table tbody td tfoot th thead tr ul""".split())
# An element of the first kind ends where one of the second kind starts.
ENDED_BY = {"p": BLOCK - {"br"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option", "optgroup"},
            "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr", "tbody"}, "th": {"td", "th", "tr", "tbody"}, "head": BLOCK}
ARTICLE = {"article", "main"}
# Elements that never hold main text, and words in class, id or role that tell of such.
ASIDE = RAW | set("aside audio button canvas datalist dialog footer form head header map menu nav noscript object search select svg template video".split())
ASIDE_NAMES = set("""ad ads advert advertisement advertising adsense banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies disclaimer disqus footer form gdpr header hidden login masthead menu modal nav navbar navigation
    newsletter notice pagination pager popup promo promoted promotion recommended related respond search share sharing sidebar signup
    skip social sponsor sponsored subscribe toolbar widget""".split())
COMMENT_NAMES = {"comment", "comments"}
FRAME = {"html", "body", "main"}
# Names such as "has-sidebar" or "header-wrapper" speak of what else the element holds.
LAYOUT = re.compile(r"^(has|with|no|without)[-_]|[-_](wrap|wrapper|container|layout|page)$")
PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
UNSEEN = re.compile(r"display\s*:\s*none|(?:^|\s)hidden(?=[\s=/]|$)", re.I)

TAG_COST = 0.2  # in words, for tags that no labelled page shows outside its article
LINK_COST = 1.0
STRENGTHS = (1.0, 4.0, 16.0, 64.0)


class Piece(NamedTuple):
    """A tag, or the text between two tags; ``marked`` within an element that the page names as its article."""

    tag: str
    text: str
    marked: bool


def set_aside(tag: str, attributes: str, within: Counter) -> bool:
    """Whether an element never holds main text.  The header of an article is part of it."""
    own = {"header"} if within["article"] else set()
    if tag in ASIDE and tag not in own:
        return True
    if tag in FRAME or "=" not in attributes and "hidden" not in attributes:
        return False
    telling = COMMENT_NAMES if tag == "article" else ASIDE_NAMES - own
    for found in NAMES.finditer(attributes):
        for name in (found[1] or found[2] or found[3] or "").split():
            if telling.intersection(w.lower() for w in PARTS.findall(name)) and not LAYOUT.search(name):
                return True
    return UNSEEN.search(attributes) is not None


def pieces(page: str) -> Iterator[Piece]:
    """Tags and texts of a page in order, without elements that are set aside."""
    stack: list[tuple[str, bool, bool]] = []  # open blocks and set-aside elements: tag, set aside, marked
    within: Counter = Counter()
    hidden = marks = at = 0

    def close(tag: str) -> None:
        nonlocal hidden, marks
        while within[tag]:
            name, aside, mark = stack.pop()
            within[name] -= 1
            hidden, marks = hidden - aside, marks - mark
            if name == tag:
                break

    while at < len(page):
        found = MARKUP.search(page, at)
        end = found.start() if found else len(page)
        if end > at and not hidden:
            yield Piece("", html.unescape(page[at:end]), marks > 0)
        if not found:
            break
        at, tag = found.end(), (found[2] or "").lower()
        if tag and found[1]:
            if not hidden:
                yield Piece(tag, "", marks > 0 and tag not in ARTICLE)
            close(tag)
        elif tag:
            while stack and tag in ENDED_BY.get(stack[-1][0], ()):
                close(stack[-1][0])
            aside = tag not in VOID and set_aside(tag, found[3], within)
            if aside or tag in BLOCK and tag not in VOID:
                mark = tag in ARTICLE or "articlebody" in found[3].lower()
                stack.append((tag, aside, mark))
                within[tag] += 1
                hidden, marks = hidden + aside, marks + mark
            if tag in RAW:
                stop = re.compile(f"</{tag}", re.I).search(page, at)
                at = stop.start() if stop else len(page)
            if not hidden:
                yield Piece(tag, "", marks > 0 and tag not in ARTICLE)


def best_stretch(scores: np.ndarray) -> tuple[int, int]:
    """``(start, end)`` of the contiguous stretch with the highest sum, the last of equals; empty if none is above 0."""
    total = np.concatenate([[0.0], np.cumsum(scores)])
    lowest = np.minimum.accumulate(total)
    gain = np.round(total - lowest, 6)
    if gain.max() <= 0:
        return 0, 0
    end = len(gain) - 1 - int(np.argmax(gain[::-1]))
    return int(np.argmax(total[: end + 1] <= lowest[end] + 1e-9)), end


def scores(found: list[Piece], costs: dict[str, float]) -> np.ndarray:
    return np.array([-costs.get(p.tag, LINK_COST if p.tag == "a" else TAG_COST) if p.tag else len(p.text.split()) for p in found], dtype=float)


def main_text(page: str | None, costs: dict[str, float]) -> str:
    """The main text of a page, its blocks joined by one space; empty where there is none."""
    found = list(pieces(page or ""))
    start, end = best_stretch(scores(found, costs)) if found else (0, 0)
    if start == end:
        return ""
    while start and found[start - 1].tag not in BLOCK:
        start -= 1
    while end < len(found) and found[end].tag not in BLOCK:
        end += 1
    return " ".join("".join(" " if p.tag in BLOCK else p.text for p in found[start:end]).split())


def learn_costs(pages: list[str]) -> dict[str, float]:
    """Cost of each tag, in words, from pages that mark their article.

    It grows with the odds of finding the tag outside.  Of several strengths, that
    whose stretches agree best with the marked articles is taken, the greatest of equals.
    """
    parsed = [list(pieces(p)) for p in pages]
    inside, outside = (Counter(p.tag for page in parsed for p in page if p.tag and p.marked == side) for side in (True, False))
    odds = {t: math.log((outside[t] + 1) / (inside[t] + 1)) for t in outside}
    best, chosen = -1.0, {}
    for strength in STRENGTHS:
        costs = {t: TAG_COST + strength * o for t, o in odds.items() if o > 0}
        right = 0.0
        for page in parsed:
            start, end = best_stretch(scores(page, costs)) if page else (0, 0)
            words = np.array([len(p.text.split()) for p in page])
            marked = np.array([p.marked for p in page], dtype=bool)
            both = words[start:end][marked[start:end]].sum()
            right += 2 * both / max(words[start:end].sum() + words[marked].sum(), 1)
        if right >= best - 1e-9:
            best, chosen = right, costs
    return chosen


def fit(pages: DataFrame, max_pages: int = 1000) -> dict[str, float]:
    """Tag costs from at most ``max_pages`` pages that mark their article; none where no page does."""
    marked = pages.where(F.col("html").rlike(f"(?i){MARKED.pattern}")).select("html")
    share = 1.2 * max_pages / max(marked.count(), 1)
    drawn = marked.where(F.rand(7) < share).limit(max_pages).coalesce(1)

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        costs = learn_costs([p for rows in batches for p in rows["html"]])
        yield pd.DataFrame({"tag": list(costs), "cost": list(costs.values())}, columns=["tag", "cost"]).astype({"tag": str, "cost": float})

    return {r.tag: r.cost for r in drawn.mapInPandas(learn, "tag string, cost double").collect()}


def extract(pages: DataFrame, costs: dict[str, float]) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages``; a NULL or empty page has an empty text."""

    @F.pandas_udf("string")
    def text(markup: pd.Series) -> pd.Series:
        return markup.map(lambda page: main_text(page, costs))

    return pages.select("page_id", "url", text("html").alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_table(spark, data_dir, "pages")
    return extract(pages, fit(pages)).withColumn("n_chars", F.length("text").cast("long"))
