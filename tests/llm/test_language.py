import random

from lakemill.llm.language import fit, identify, visible


def test_visible_text():
    assert visible("<p>a&amp;b<!-- x --><script>var t='</p>'</script> c</p>").split() == ["a&b", "c"]


def test_evidence_is_combined(spark):
    r = random.Random(1)
    letters = {"xa": "abcdefg", "yb": "stuvwxyz"}  # two made-up languages
    text = lambda lang, n: " ".join("".join(r.choices(letters[lang], k=5)) for _ in range(n))
    docs = spark.createDataFrame([(i, text(lang, 40), lang) for i, lang in enumerate(["xa", "yb"] * 40)] + [(None, None, None)], "doc_id long, text string, lang string")
    languages, table = fit(docs)
    assert languages == ["xa", "yb"]
    page = lambda lang, n, host, declared: (f"http://{host}/p", f'<html lang="{declared}"><p>{text(lang, n)}</p></html>')
    rows = [page("xa", 30, f"h{i % 3}.site.xx", "xa") for i in range(60)] + [page("yb", 30, "one.place.yy", "yb-YB") for _ in range(60)]
    rows += [("http://h1.site.xx/a", "<p></p>"), ("http://one.place.yy/?q", None), (None, None), (None, f"<p>{text('yb', 20)}"), page("xa", 40, "one.place.yy", "yb")]
    pages = spark.createDataFrame([(i, *x, "x") for i, x in enumerate(rows)], "page_id long, url string, html string, host string")
    found = {x.page_id: x for x in identify(pages, languages, table).collect()}
    assert len(found) == len(rows)
    assert [found[i].language for i in range(120)] == ["xa"] * 60 + ["yb"] * 60
    assert [found[i].language for i in (120, 121, 123, 124)] == ["xa", "yb", "yb", "xa"]
    assert 0.5 <= found[122].probability <= 1
    assert identify(pages.limit(0), languages, table).count() == 0


def test_a_rare_language_is_known(spark):
    # Both languages are made up for the test.
    rows = [(i, f"abc bca cab {i}", "xa") for i in range(3000)] + [(5000, "stu uts tus", "yb")]
    languages, table = fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"), 20)
    assert languages == ["xa", "yb"]
    pages = spark.createDataFrame([(1, None, '<html lang="yb">stu uts tus stu uts')], "page_id long, url string, html string")
    assert [(x.language, x.declared) for x in identify(pages, languages, table).collect()] == [("yb", "yb")]
