"""A plain-Python reading of English number phrases, used as an independent check.

Grammar: ``zero`` | group (scale group)* where scales strictly descend, and a group is
[units|teens|tens [units]] [hundred [units|teens|tens [units]]].
"""

import re

UNITS = "zero one two three four five six seven eight nine".split()
TEENS = "ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen".split()
TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
SCALES = {"thousand": 10**3, "million": 10**6, "billion": 10**9}


def _below_hundred(toks, i):
    if i < len(toks) and toks[i] in TENS:
        v = 20 + 10 * TENS.index(toks[i])
        i += 1
        if i < len(toks) and toks[i] in UNITS[1:]:
            v += UNITS.index(toks[i])
            i += 1
        return v, i
    if i < len(toks) and toks[i] in TEENS:
        return 10 + TEENS.index(toks[i]), i + 1
    if i < len(toks) and toks[i] in UNITS[1:]:
        return UNITS.index(toks[i]), i + 1
    return None, i


def _group(toks, i):
    v, j = _below_hundred(toks, i)
    if v is None:
        return None, i
    if j < len(toks) and toks[j] == "hundred":
        v *= 100
        j += 1
        rest, k = _below_hundred(toks, j)
        if rest is not None:
            v += rest
            j = k
    return v, j


def parse(text):
    if text is None:
        return None
    t = text.strip()
    if re.fullmatch(r"-?[0-9]+", t):
        n = int(t)
        return n if -(2**63) <= n < 2**63 else None
    toks = [w for w in re.split(r"[ \-]+", text.lower()) if w and w != "and"]
    if toks == ["zero"]:
        return 0
    if not toks:
        return None
    total, i, cap = 0, 0, None
    while i < len(toks):
        g, j = _group(toks, i)
        if g is None:
            return None
        if j < len(toks) and toks[j] in SCALES:
            s = SCALES[toks[j]]
            if cap is not None and s >= cap:
                return None
            total += g * s
            cap = s
            i = j + 1
        elif j == len(toks):
            return total + g
        else:
            return None
    return total


def register(con):
    """Expose ``words_to_number(text) -> bigint`` in a DuckDB connection."""
    con.create_function("words_to_number", parse, ["VARCHAR"], "BIGINT", null_handling="special")
