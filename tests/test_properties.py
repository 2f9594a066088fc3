"""Property tests: operators against brute-force Python versions on random made-up rows.

Each example is one batch of rows evaluated in a single Spark job.
"""

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakemill.functions.text import csv_fields, words_to_number
from lakemill.operators.windows import global_position, neighbours, rank_within, running_total

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

UNITS = "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen " \
        "fifteen sixteen seventeen eighteen nineteen".split()
TENS = "_ _ twenty thirty forty fifty sixty seventy eighty ninety".split()


def _below_thousand(n, joiner):
    words = []
    if n >= 100:
        words += [UNITS[n // 100], "hundred"]
        n %= 100
        if n:
            words.append("and")
    if n >= 20:
        words.append(TENS[n // 10] + (joiner + UNITS[n % 10] if n % 10 else ""))
    elif n:
        words.append(UNITS[n])
    return words


def to_words(n, joiner="-"):
    """English words for 0 <= n < 10**12, e.g. 20201 -> twenty thousand two hundred and one."""
    if n == 0:
        return "zero"
    words = []
    for scale, name in ((10**9, "billion"), (10**6, "million"), (10**3, "thousand"), (1, "")):
        part, n = divmod(n, scale)
        if part:
            words += _below_thousand(part, joiner) + ([name] if name else [])
    return " ".join(words)


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=10**12 - 1), min_size=1, max_size=40),
       st.sampled_from(["-", " "]))
def test_number_words_round_trip(spark, numbers, joiner):
    rows = [(to_words(n, joiner).upper() if i % 3 == 0 else to_words(n, joiner), n) for i, n in enumerate(numbers)]
    df = spark.createDataFrame(rows, "t string, n bigint")
    bad = df.filter(~words_to_number("t").eqNullSafe(F.col("n"))).collect()
    assert not bad


FIELD = st.text(alphabet=st.sampled_from(list('ab ,"x1')), max_size=6)


def _render(fields):
    out = []
    for f in fields:
        out.append('"' + f.replace('"', '""') + '"' if ("," in f or '"' in f) else f)
    return ",".join(out)


@SETTINGS
@given(st.lists(st.lists(FIELD, min_size=1, max_size=6), min_size=1, max_size=30))
def test_csv_fields_round_trip(spark, records):
    df = spark.createDataFrame([(i, _render(r)) for i, r in enumerate(records)], "i int, line string")
    got = {r["i"]: list(r["f"]) for r in df.select("i", csv_fields(F.col("line")).alias("f")).collect()}
    for i, fields in enumerate(records):
        assert got[i] == fields, (records[i], _render(fields))


ROW = st.tuples(st.integers(0, 3) | st.none(), st.integers(0, 5) | st.none(), st.integers(0, 30))


def _rows(spark, rows):
    data = [(g, v, i, float(v) if v is not None else None) for i, (g, v, _) in enumerate(rows)]
    return spark.createDataFrame(data, "g int, v int, id int, amt double")


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=60), st.integers(1, 4))
def test_rank_within_matches_brute_force(spark, rows, block_size):
    df = _rows(spark, rows)
    got = {r["id"]: (r["rn"], r["rnk"], r["drnk"]) for r in
           rank_within(df, ["g"], "v", ["id"], block=F.floor(F.col("id") / block_size)).collect()}
    groups = defaultdict(list)
    for i, (g, v, _) in enumerate(rows):
        groups[g].append((v, i))
    for members in groups.values():
        key = lambda m: (m[0] is None, -(m[0] or 0), m[1])
        ordered = sorted(members, key=key)
        values = [m[0] for m in ordered]
        for pos, (v, i) in enumerate(ordered, start=1):
            higher = [x for x in values if v is None and x is not None or (v is not None and x is not None and x > v)]
            assert got[i] == (pos, len(higher) + 1, len(set(higher)) + 1)


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=60))
def test_neighbours_and_running_total_match_brute_force(spark, rows):
    df = _rows(spark, rows)
    nb = {r["id"]: r for r in neighbours(df, ["g"], "v", ["id"], "amt").collect()}
    rt = {r["id"]: r["cum"] for r in running_total(df, ["g"], "v", "amt", "cum").collect()}
    rt_blocked = {r["id"]: r["cum"] for r in
                  running_total(df, ["g"], "v", "amt", "cum", block=F.floor(F.col("v") / 2)).collect()}
    assert rt_blocked == rt
    groups = defaultdict(list)
    for i, (g, v, _) in enumerate(rows):
        groups[g].append((v, i))
    amt = {i: (float(v) if v is not None else None) for i, (g, v, _) in enumerate(rows)}
    for members in groups.values():
        ordered = sorted(members, key=lambda m: (m[0] is not None, m[0] or 0, m[1]))
        ids = [i for _, i in ordered]
        for k, i in enumerate(ids):
            at = lambda j: amt[ids[j]] if 0 <= j < len(ids) else None
            r = nb[i]
            assert (r["prev1"], r["prev2"], r["next1"], r["next2"], r["first"]) == \
                (at(k - 1), at(k - 2), at(k + 1), at(k + 2), at(0))
            v = ordered[k][0]
            upto = [amt[j] for vv, j in ordered if (vv is None) or (v is not None and vv <= v)]
            upto = [x for x in upto if x is not None]
            assert rt[i] == (sum(upto) if upto else None)


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=80))
def test_global_position_is_a_total_order(spark, rows):
    df = _rows(spark, rows).repartition(3)
    got = sorted((r["position"], r["id"]) for r in
                 global_position(df, [F.col("v").desc_nulls_last(), F.col("id")]).collect())
    want = sorted(range(len(rows)), key=lambda i: (rows[i][1] is None, -(rows[i][1] or 0), i))
    assert [i for _, i in got] == want
    assert [p for p, _ in got] == list(range(1, len(rows) + 1))


WORDS = ["zero", "one", "five", "nine", "ten", "twelve", "nineteen", "twenty", "forty", "ninety", "hundred",
         "thousand", "million", "billion", "and", "abc", "-", "7", "Five", ""]


@SETTINGS
@given(st.lists(st.lists(st.sampled_from(WORDS), min_size=0, max_size=7), min_size=1, max_size=60),
       st.sampled_from([" ", "-", "  "]))
def test_number_words_agree_with_independent_parser(spark, phrases, sep):
    import number_words

    texts = [sep.join(p) for p in phrases]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["v"] for r in df.select("i", words_to_number("t").alias("v")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == number_words.parse(t), t


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=60), st.integers(1, 3))
def test_top_distinct_values_matches_brute_force(spark, rows, k):
    from lakemill.operators.windows import top_distinct_values

    df = _rows(spark, rows)
    got = sorted((r["id"], r["drnk"]) for r in top_distinct_values(df, ["g"], "v", k).collect())
    want = []
    for g in {r[0] for r in rows}:
        values = sorted({v for gg, v, _ in rows if gg == g and v is not None}, reverse=True)[:k]
        for i, (gg, v, _) in enumerate(rows):
            if gg == g and v in values:
                want.append((i, values.index(v) + 1))
    assert got == sorted(want)
