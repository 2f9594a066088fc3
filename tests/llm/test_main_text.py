import random

import numpy as np
import pytest

from lakemill.llm.main_text import best_stretch, extract, fit, learn_costs, main_text

PROSE = "The river rose in the night and the mill stood still until the morning came."
MENU = "".join(f'<li><a href="/{w}">{w}</a></li>' for w in ("Home", "News", "Sport", "Contact", "About"))


def page(body):
    # Made-up page for the tests.
    return f'<!DOCTYPE html><html><head><title>A title</title><style>p{{}}</style><script>var t="</p><p>no";</script></head><body class="has-sidebar">{body}</body></html>'


@pytest.mark.parametrize("body,expected", [
    (f"<nav>{MENU}</nav><article><h1>Mill</h1><p>{PROSE}</p></article><footer>{PROSE}</footer>", f"Mill {PROSE}"),
    (f"<ul>{MENU}</ul><div><h1>Mill</h1><p>{PROSE}<p>{PROSE}</div><ul>{MENU}</ul>", f"Mill {PROSE} {PROSE}"),
    (f"<p>{PROSE}</p><div class='ad-slot'>{PROSE}</div><p>{PROSE}</p><section id=comments><p>{PROSE}</p></section>", f"{PROSE} {PROSE}"),
    (f"<aside>{PROSE}</aside><form><p>{PROSE}</p></form><div class=cookieNotice>{PROSE}</div><p>{PROSE}</p>", PROSE),
    (f"<article><header><h1>Mill</h1></header><p>{PROSE}</p><ul><li>one</li><li>two</li></ul></article>", f"Mill {PROSE} one two"),
    ("<p>a&amp;b &lt;c&gt; <b>d</b>e<br>f&nbsp;\n g&copy;</p>", "a&b <c> de f g©"),
    (f'<p title="a > b">{PROSE} 1 < 2</p><!-- <p>no</p> --><p>See <a href=x>here</a>.</p>', f"{PROSE} 1 < 2 See here."),
    (f"<p>{PROSE}</p><p hidden>no</p><p style='display: none'>no</p>", PROSE),
    ("", ""),
])
def test_text_without_learnt_costs(body, expected):
    assert main_text(page(body), {}) == expected


def test_broken_pages():
    assert main_text(None, {}) == main_text("", {}) == main_text("<p", {}) == main_text("<!-- open", {}) == ""
    assert main_text("just words", {}) == "just words"
    assert main_text(f"<head><meta charset=utf-8><p>{PROSE}<div>more</di", {}) == f"{PROSE} more"
    assert main_text(f"<script>no end <p>{PROSE}</p>", {}) == ""
    assert main_text("</div></p>" + "<b>" * 50000 + "x z" + "<div>" * 50000 + " y", {}) == "x z"


def test_best_stretch_equals_all_stretches_compared():
    r = random.Random(5)
    for _ in range(300):
        scores = np.array([r.choice([-2, -1, -0.5, 0, 1, 3]) for _ in range(r.randint(1, 12))], dtype=float)
        sums = {(i, j): scores[i:j].sum() for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)}
        start, end = best_stretch(scores)
        assert scores[start:end].sum() == max(0, *sums.values())


def test_marked_pages_teach_what_stands_outside(spark):
    # Long notices stand in plain elements before every article; pages that mark theirs show it.
    notice = f"<center>{PROSE}</center>"
    teachers = [page(f"{notice}<article><h2>Mill {i}</h2><p>{PROSE} {PROSE}</p><p>Yes.</p></article>{notice}") for i in range(60)]
    plain = page(f"{notice}<div><h2>Mill</h2><p>{PROSE} {PROSE} {PROSE}</p><p>Yes.</p></div>{notice}")
    assert "Yes" in main_text(plain, {}) and main_text(plain, {}) != main_text(plain, learn_costs(teachers))
    rows = [(i, None, html, "x") for i, html in enumerate([*teachers, plain, None, ""])] + [(None, "u", plain, None)] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = extract(pages, fit(pages)).collect()
    texts = [x.text for x in found if x.page_id is not None]
    assert len(found) == len(rows) and texts[:60] == [f"Mill {i} {PROSE} {PROSE} Yes." for i in range(60)]
    assert texts[60:] == [f"Mill {PROSE} {PROSE} {PROSE} Yes.", "", ""]
    assert fit(pages.where("page_id > 60")) == {} and extract(pages.limit(0), {}).count() == 0
