import warnings

import pandas as pd
import pytest
from pyspark.sql import functions as F

from jobsift.functions import dates, text
from jobsift.sources.tables import read_table


def col_values(df, c=0):
    return [r[c] for r in df.collect()]


def test_norm_and_title_case(spark):
    df = spark.createDataFrame([("  Nairobi,\tKE\n",), (None,), ("Port-Harcourt (HQ)",), ("a b\u001cc",)], "v string")
    out = df.select(text.norm("v").alias("n"), text.title_runs(text.norm("v")).alias("t")).collect()
    assert [r.n for r in out] == ["nairobi, ke", "", "port-harcourt (hq)", "a b c"]
    assert out[2].t == "Port-Harcourt (Hq)"


def test_entities_are_decoded_once(spark):
    cases = {"&#38;amp;": "&amp;", "&AMP;lt; &lt;": "&lt; <", "&amp;#60;": "&#60;", "a&b &#x41;&#65; &; &nope;": "a&b AA &; &nope;"}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    assert col_values(df.select(text.strip_html_text("v")), 0) == list(cases.values())


def test_strip_html(spark):
    df = spark.createDataFrame([("<p>Use <strong>SQL</strong>.</p>",), ("Fish &amp;lt; chips &#8364;5 &quot;ok&quot;",),
                                ("plain   text\n here",), (None,)], "v string")
    got = col_values(df.select(text.strip_html_text("v")), 0)
    assert got == ["Use SQL.", 'Fish &lt; chips €5 "ok"', "plain text here", ""]


def test_contains_and_first_contained(spark):
    df = spark.createDataFrame([("usd 500 workshop",), ("junior backend developer",)], "v string")
    got = df.select(text.first_contained(F.col("v"), [("shilling", "KES"), ("ksh", "KES"), ("usd", "USD")], "")).collect()
    assert [r[0] for r in got] == ["KES", ""]


def _pandas_deadline(v):
    import re
    s = str(v or "").strip()
    if not s:
        return None
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        if re.match(r"^\d{4}-\d{2}-\d{2}(?:$|[T ])", s):
            t = pd.to_datetime(s, errors="coerce", format="ISO8601")
        else:
            t = pd.to_datetime(s, errors="coerce", dayfirst=True)
    if pd.isna(t):
        return None
    return t.tz_localize(None) if t.tzinfo else t


def _pandas_post_date(v):
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        t = pd.to_datetime(pd.Series([v]), errors="coerce", format="mixed", utc=True)[0]
    return None if pd.isna(t) else t.tz_localize(None)


@pytest.mark.parametrize("column", ["deadline", "source_post_date"])
def test_dates_agree_with_pandas_on_table_values(spark, data_dir, column):
    values = read_table(spark, data_dir, "postings").select(column).distinct()
    parse = dates.parse_deadline if column == "deadline" else dates.parse_post_date
    rows = values.select(column, parse(column).alias("p")).collect()
    oracle = _pandas_deadline if column == "deadline" else _pandas_post_date
    bad = []
    for r in rows:
        want = oracle(r[0])
        got = pd.Timestamp(r.p) if r.p is not None else None
        if (want is None) != (got is None) or (want is not None and want != got):
            bad.append((r[0], got, want))
    assert not bad, bad[:10]


def test_age_is_floored(spark):
    df = spark.createDataFrame([("2026-07-08T09:00:00",), ("2026-08-09",)], "v string")
    got = col_values(df.select(dates.age_days(dates.parse_post_date("v"), "2026-08-08")), 0)
    assert got == [30, -1]


def test_once_computes_its_value_once(spark):
    """A random value that is computed anew at each use differs from itself."""
    same = spark.range(50).select(text.once(F.rand(), lambda v: F.when(v > 2, v).otherwise(v - v)).alias("d"))
    assert {r.d for r in same.collect()} == {0.0}


def test_norm_collapses_every_kind_of_white_space(spark):
    # Made-up text: each space character alone, doubled and beside a plain space.
    spaces = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0       　"
    raw = [f"A{s}b{s}{s}c {s}d{s} e" for s in spaces]
    got = spark.createDataFrame([(r,) for r in raw], "t string").select(text.norm("t").alias("n")).collect()
    assert {r.n for r in got} == {"a b c d e"}


def test_searched_text_is_computed_once(spark):
    """The text is computed outside the search through the pairs, not once for each of them."""
    df = spark.createDataFrame([("PAID IN KES",), ("unpaid",), (None,)], "t string")
    found = df.select(text.first_contained(F.lower("t"), [("usd", "USD"), ("kes", "KES"), ("paid", "?")], "").alias("v"))
    assert [r.v for r in found.collect()] == ["KES", "?", ""]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "lower(" in plan and "lower(" not in plan.split("lambdafunction", 1)[1]


def test_blank_and_edge_tests_rewrite_no_text(spark):
    """Looking for blanks and cutting edges copy no text by a pattern, and know every white-space character."""
    spaces = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())
    rows = [(0, spaces), (1, f"{spaces}a{spaces}b  c{spaces}"), (2, "a b"), (3, ""), (4, None), (5, "​")]
    df = spark.createDataFrame(rows, "n int, t string").select("n", text.is_blank("t").alias("blank"), text.strip("t").alias("cut"), text.norm("t").alias("norm"))
    got = {r.n: (r.blank, r.cut, r.norm) for r in df.collect()}
    plain = {n: t or "" for n, t in rows}
    assert got == {n: (not t.strip(), t.strip(), " ".join(t.split()).lower()) for n, t in plain.items()}
    assert "regexp_replace" not in df.select("blank", "cut")._jdf.queryExecution().optimizedPlan().toString()


def test_words_are_tried_only_where_they_can_begin(spark):
    df = spark.createDataFrame([("a côte d'ivoire", True), ("lead", True), ("plead", False), ("c lea d", False)], "t string, word boolean")
    words = ["côte d'ivoire", "lead", "10+ years"]
    assert all(r.w == r.word for r in df.select("word", text.has_word(F.col("t"), words).alias("w")).collect())
    assert [r.p for r in df.select(text.contains_any(F.col("t"), words).alias("p")).collect()] == [True, True, True, False]
    assert [r.p for r in df.select(text.has_part(F.col("t"), words).alias("p")).collect()] == [True, True, True, False]
    assert text.word_pattern(words).startswith("(?=[")
