"""Text expressions: normalisation, substring and whole-word tests, title case, HTML to text."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import reduce

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.split sees it: Unicode white space plus the four separators
# U+001C..U+001F, which Java's \s does not include.
WS = r"(?U)[\s\x1c-\x1f]+"
# The same characters one by one.
_WS_CHARS = " \t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
# A class of them that tells other characters by two tests: those up to U+00FF are looked up in
# a table, and the rest are compared only within the range that holds them all.
_WS_CLASS = r"[ \t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85\xa0[\u1680-\u3000&&[\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]]]"
# Only the runs that are not one plain space already: most text then passes through without a
# replacement.
_UNEVEN_WS = rf"{_WS_CLASS}(?:(?<! ){_WS_CLASS}*|{_WS_CLASS}+)"


def text(c: Column | str) -> Column:
    """Null as the empty string."""
    return F.coalesce(_col(c), F.lit(""))


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space; null becomes ''."""
    return F.btrim(text(c), F.lit(_WS_CHARS))


def is_blank(c: Column | str) -> Column:
    """True when the value is null or only white space."""
    return ~F.rlike(text(c), F.lit(r"(?U)[^\s\x1c-\x1f]"))


def norm(c: Column | str) -> Column:
    """Collapse white space runs to one space, trim, lower-case; null becomes ''."""
    return F.lower(F.trim(F.regexp_replace(text(c), _UNEVEN_WS, " ")))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once a row however often ``use`` names it.

    An expression that is named in several branches of a condition is otherwise computed
    in each of them.
    """
    return F.get(F.transform(F.array(value), lambda v: use(v)), F.lit(0))


def join_text(*cols: Column | str) -> Column:
    """Concatenate texts with single spaces, nulls as ''."""
    return F.concat_ws(" ", *[text(c) for c in cols])


def literal_pattern(words: Sequence[str]) -> str:
    """A regex matching any of the literal ``words`` anywhere."""
    return _first_letters(words) + "(?:" + "|".join(re.escape(w) for w in words) + ")"


def _first_letters(words: Sequence[str]) -> str:
    """A look-ahead for the first characters of ``words``, so that no word is tried where none can begin."""
    return "(?=[" + "".join(re.escape(x) for x in sorted({w[0] for w in words})) + "])" if words and all(words) else ""


def contains_any(c: Column, words: Sequence[str]) -> Column:
    """True when ``c`` contains any of the literal ``words`` (one regex, ``c`` read once)."""
    if not words:
        return F.lit(False)
    return c.rlike(literal_pattern(words))


def has_part(c: Column, words: Sequence[str]) -> Column:
    """As :func:`contains_any`, but faster where ``c`` is known already: a column or the value that :func:`once` hands on."""
    return reduce(lambda found, w: found | c.contains(w), words, F.lit(False))


def first_contained(c: Column, pairs: Sequence[tuple[str, str]], default: Column | str | None = None) -> Column:
    """Value of the first ``(token, value)`` pair, in list order, whose token ``c`` contains."""
    table = F.array(*[F.struct(F.lit(t).alias("t"), F.lit(v).alias("v")) for t, v in pairs])
    # Named inside the filter, ``c`` would be computed again for every pair.
    hit = once(c, lambda v: F.try_element_at(F.filter(table, lambda e: v.contains(e["t"])), F.lit(1)))["v"]
    if default is None:
        return hit
    return F.coalesce(hit, default if isinstance(default, Column) else F.lit(default))


def word_pattern(words: Sequence[str]) -> str:
    """A Unicode-aware whole-word regex matching any of ``words``."""
    return _first_letters(words) + r"(?U)\b(?:" + "|".join(re.escape(w) for w in words) + r")\b"


def has_word(c: Column, words: Sequence[str]) -> Column:
    """True when ``c`` contains any of ``words`` as a whole word."""
    return c.rlike(word_pattern(words))


def title_runs(c: Column) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    This is Python's ``str.title``: ``Port-harcourt (hq)`` becomes ``Port-Harcourt (Hq)``,
    where ``initcap`` would only split on spaces.
    """
    runs = F.regexp_extract_all(c, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    return F.array_join(F.transform(runs, lambda r: F.initcap(r)), "")


def _named_entities() -> Column:
    """Every named HTML entity and its text, as a map; a non-breaking space counts as a space."""
    known = {f"&{name}": char for name, char in html5.items() if name.endswith(";")}
    return F.from_json(F.lit(json.dumps(known | {"&nbsp;": " "})), "map<string,string>")


_ENTITY = "&(?:[A-Za-z][A-Za-z0-9]*|#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6});"


def decode_entities(c: Column) -> Column:
    """Decode HTML entities: named, decimal and hex numeric. Each is decoded once, where it
    stands, so that '&amp;lt;' becomes the text '&lt;'. Unknown ones stay as they are."""
    parts = F.regexp_extract_all(c, F.lit(f"(?s)({_ENTITY}|&|[^&]+)"), F.lit(1))

    def decoded(part: Column) -> Column:
        decimal, hexadecimal = F.regexp_extract(part, "^&#([0-9]+);", 1), F.regexp_extract(part, "^&#[xX]([0-9a-fA-F]+);", 1)
        code = F.when(decimal != "", F.conv(decimal, 10, 16)).when(hexadecimal != "", hexadecimal)
        char = F.decode(F.unhex(F.lpad(code, 8, "0")), "UTF-32")
        return F.when(part.rlike(f"^{_ENTITY}$"), F.coalesce(F.try_element_at(_named_entities(), part), char, part)).otherwise(part)

    return F.array_join(F.transform(parts, decoded), "")


def strip_html_text(c: Column | str) -> Column:
    """HTML to text: tags to a space, entities decoded, white space collapsed and trimmed,
    and no space before ``. , ; : ! ?``."""
    t = F.regexp_replace(text(c), r"<[^>]*>", " ")
    t = F.when(t.contains("&"), decode_entities(t)).otherwise(t)
    t = F.trim(F.regexp_replace(t, WS, " "))
    return F.regexp_replace(t, r" +([.,;:!?])", "$1")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
