"""The stages of the corpus pipeline on small texts made up for the test."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score double, n_words string"


@pytest.fixture(scope="module")
def docs(spark):
    """Clean texts, and columns named like the stages' own measures."""
    rng = random.Random(6)
    words = {"en": "the of and water stone garden river people under morning".split(),
             "de": "der die und wasser stein garten fluss leute unter morgen".split()}
    prose = lambda lang, n: " ".join(w + "." * (i % 9 == 8) for i, w in enumerate(rng.choices(words[lang], k=n)))
    texts = {i: (prose(lang, 120), lang) for i, lang in enumerate(["en", "de"] * 20)}
    passage = prose("en", 60)
    texts |= {50: (prose("en", 100) + " " + passage, "en"), 51: (prose("en", 100) + " " + passage, "en"), 52: (texts[0][0] + " end", "en"),
              53: (texts[1][0], "de"), 54: (None, "en"), 55: ("", None), 56: ("1234 567 89012 3456 789 01234 5678 901 2345 67890 123 4567", "en"), 57: ("spam " * 50, "en")}
    rows = [(i, t, lang, "s", len(t or ""), 0.5, "x") for i, (t, lang) in texts.items()]
    return spark.createDataFrame(rows, SCHEMA), {i: t for i, (t, _) in texts.items()}, passage


def ids(df):
    return {r.doc_id for r in df.collect()}


def test_each_stage_drops_what_it_should(spark, docs):
    table, texts, passage = docs
    stages = dict(corpus_pipeline.STAGES)
    kept = stages["quality rules"](spark, table, "")
    assert kept.columns == table.columns and set(texts) - ids(kept) == {54, 55, 57}
    named = stages["language"](spark, kept, "")
    assert named.columns == table.columns and ids(kept) - ids(named) == {56}
    assert {r.score for r in named.collect()} == {0.5}
    alone = stages["near-duplicates"](spark, named, "")
    assert alone.columns == table.columns and ids(named) - ids(alone) == {52, 53}
    cut = stages["repeated passages"](spark, alone, "")
    left = {r.doc_id: r for r in cut.collect()}
    assert cut.columns == table.columns and set(left) == ids(alone)
    assert {i for i, r in left.items() if r.text != texts[i]} == {51} and passage not in left[51].text
    assert all(r.n_chars == len(r.text) and r.n_words == "x" for r in left.values())
    packed = stages["packing"](spark, cut, "")
    assert ids(packed) == set(left)


def test_empty_tables_pass_every_stage(spark, docs):
    table = docs[0].limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        table = stage(spark, table, "")
        assert table.columns == docs[0].columns and table.count() == 0
