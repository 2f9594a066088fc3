"""Text Column expressions.  Everything here is a built-in Spark expression, so it runs
inside whole-stage code generation with no Python worker in the loop."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English number words and their values: zero to nineteen, the tens, and the scale words.
NUMBER_WORDS = {
    "zero": 0, "one": 1, "two": 2, "three": 3, "four": 4, "five": 5, "six": 6,
    "seven": 7, "eight": 8, "nine": 9, "ten": 10, "eleven": 11, "twelve": 12,
    "thirteen": 13, "fourteen": 14, "fifteen": 15, "sixteen": 16, "seventeen": 17,
    "eighteen": 18, "nineteen": 19,
    "twenty": 20, "thirty": 30, "forty": 40, "fifty": 50, "sixty": 60, "seventy": 70,
    "eighty": 80, "ninety": 90,
    "hundred": 100, "thousand": 1_000, "million": 1_000_000, "billion": 1_000_000_000,
}

# Token kinds tracked while reading a number phrase.
_START, _UNIT, _TEEN, _TENS, _HUNDRED, _SCALE, _ZERO = range(7)


def _number_words_sql(column: str) -> str:
    """The number-phrase reader as one SQL expression over ``column``.

    Tokens become values through a literal map; ``aggregate`` then walks them with a
    state of (total, current group, last token kind, last scale, group has hundred,
    well formed).  Built as text, it costs one parse instead of hundreds of Column calls.
    """
    words = ", ".join(f"'{w}', CAST({v} AS BIGINT)" for w, v in NUMBER_WORDS.items())
    c = f"`{column}`"
    allowed = f"""CASE WHEN v IS NULL THEN false
        WHEN v = 0 THEN s.last = {_START}
        WHEN v BETWEEN 1 AND 9 THEN s.last IN ({_START}, {_TENS}, {_HUNDRED}, {_SCALE})
        WHEN v BETWEEN 10 AND 90 THEN s.last IN ({_START}, {_HUNDRED}, {_SCALE})
        WHEN v = 100 THEN s.last IN ({_UNIT}, {_TEEN}, {_TENS}) AND NOT s.hund
        WHEN v >= 1000 THEN s.last IN ({_UNIT}, {_TEEN}, {_TENS}, {_HUNDRED}) AND v < s.cap
        ELSE false END"""
    ok = f"(s.ok AND {allowed})"
    kind = f"""CASE WHEN v = 0 THEN {_ZERO} WHEN v BETWEEN 1 AND 9 THEN {_UNIT}
        WHEN v BETWEEN 10 AND 19 THEN {_TEEN} WHEN v BETWEEN 20 AND 90 THEN {_TENS}
        WHEN v = 100 THEN {_HUNDRED} ELSE {_SCALE} END"""
    step = f"""(s, v) -> named_struct(
        'total', CASE WHEN {ok} AND v >= 1000 THEN s.total + s.cur * v ELSE s.total END,
        'cur', CASE WHEN NOT {ok} THEN CAST(0 AS BIGINT) WHEN v = 100 THEN s.cur * 100
                    WHEN v >= 1000 THEN CAST(0 AS BIGINT) ELSE s.cur + v END,
        'last', {kind},
        'cap', CASE WHEN {ok} AND v >= 1000 THEN v ELSE s.cap END,
        'hund', CASE WHEN v >= 1000 THEN false WHEN v = 100 THEN true ELSE s.hund END,
        'ok', {ok})"""
    init = (f"named_struct('total', CAST(0 AS BIGINT), 'cur', CAST(0 AS BIGINT), 'last', {_START}, "
            f"'cap', CAST(1000000000000 AS BIGINT), 'hund', false, 'ok', true)")
    tokens = f"filter(split(lower({c}), '[ \\\\-]+'), t -> t <> '' AND t <> 'and')"
    values = f"transform({tokens}, t -> try_element_at(map({words}), t))"
    as_words = (f"aggregate({values}, {init}, {step}, "
                f"s -> CASE WHEN s.ok AND s.last <> {_START} THEN s.total + s.cur END)")
    as_digits = f"CASE WHEN trim({c}) RLIKE '^-?[0-9]+$' THEN try_cast(trim({c}) AS BIGINT) END"
    return f"CASE WHEN {c} IS NOT NULL THEN coalesce({as_digits}, {as_words}) END"


def words_to_number(column: str) -> Column:
    """Integer text or an English number phrase in column ``column`` -> bigint, else NULL.

    Trimmed text of an optional minus sign and digits is read as that integer.
    Otherwise the text is lower-cased and split on spaces and hyphens, ``and`` is
    ignored, and the tokens must form a well-formed phrase: ``zero`` alone, or groups
    of (units | teens | tens [units]) [hundred ...] followed by strictly descending
    scale words.  ``twenty thousand two hundred and one`` gives 20201.
    """
    return F.expr(_number_words_sql(column))


def mask_name(c: Column, keep_short: bool = False) -> Column:
    """First two characters, ``****``, last character (code points); NULL stays NULL.

    With ``keep_short`` names under three characters are left as they are.
    """
    masked = F.concat(F.substring(c, 1, 2), F.lit("****"), F.substring(c, -1, 1))
    return F.when(F.length(c) < 3, c).otherwise(masked) if keep_short else masked


def rupee_text(amount: Column) -> Column:
    """``₹`` then the amount with thousands separators and two decimals: ``₹30,695.80``."""
    return F.concat(F.lit("₹"), F.format_number(amount, 2))


def is_plain_digits(c: Column) -> Column:
    """True for non-NULL text made only of ASCII digits (at least one), else false."""
    return F.coalesce(c.rlike(r"^[0-9]+$"), F.lit(False))


def csv_fields(line: Column | str) -> Column:
    """Split one CSV record on commas outside double quotes; strip enclosing quotes.

    Fields are not trimmed; ``""`` inside a quoted field is an escaped quote.  Cut at the
    quotes, every other piece lies outside them; its commas become line breaks, which a
    physical line cannot hold, and the record is split there.  The cost grows with the
    length of the line only.
    """
    pieces = F.transform(F.split(line, '"', -1), lambda p, i: F.when(i % 2 == 0, F.replace(p, F.lit(","), F.lit("\n"))).otherwise(p))
    return F.transform(
        F.split(F.array_join(pieces, '"'), "\n", -1),
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) > 1),
            F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )


def int_text_or_null(c: Column, type_name: str) -> Column:
    """Text of an optional minus and digits, in range for ``type_name``, else NULL."""
    return F.when(c.rlike(r"^-?[0-9]+$"), c.try_cast(type_name))
