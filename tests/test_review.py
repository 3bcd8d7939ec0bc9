"""Reviews of the ranking, the market, feeds and replies against plain versions of each.

All posts, profiles, replies and verdicts here are made up for the tests.
"""

import json
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from jobsift.operators import grounding, profiles, quality, rank
from jobsift.operators.contained import with_contained_terms

RAW_PROFILE = ("profile_id bigint, name string, location string, skills string, target_roles string, "
               "location_preference string, preferred_levels string, career_stage string, interests string")
POST = "seq bigint, id string, title string, description string, location string, salary string, source_post_date string"


@pytest.fixture(scope="module")
def people(spark):
    raw = [(1, "A", "Accra", "Python, SQL", "Data Analyst", "Accra, Remote", "junior", "", "music"),
           (2, "B", "Lagos", "Go", "Developer", "Lagos", "senior", "", "Farming, data"),
           (3, "C", "Accra", "sql,R", "", "Accra", "", "student", "")]
    return profiles.normalise_profiles(spark.createDataFrame(raw, RAW_PROFILE)).cache()


@pytest.fixture(scope="module")
def posts(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice([f"p{i}", f"p{i % 40}", "", None]), rng.choice(["Data Analyst", "Senior Developer", "Farm hand"]),
             rng.choice(["Python and SQL", "We use Go", "music data", "SQL", ""]), rng.choice(["Accra", "Ghana", "Lagos", "Remote", None]),
             rng.choice(["", "100"]), rng.choice(["2026-08-01", "2026-01-01", None])) for i in range(150)]
    return spark.createDataFrame(rows, POST).cache()


def ordered(fits):
    """Per profile, its (fit, seq) pairs from best to worst."""
    out = {}
    for (profile, seq), fit in fits.items():
        out.setdefault(profile, []).append((-fit, seq))
    return {p: sorted(rows) for p, rows in out.items()}


@pytest.fixture(scope="module")
def fits(posts, people):
    return {(r.profile_id, r.seq): r.fit_score for r in rank.fit_score(posts, people).collect()}


def test_terms_are_found_as_substrings(spark):
    rng = random.Random(1)
    text = lambda n: "".join(rng.choices("ab é🙂\n", k=n))
    texts, terms = {i: text(rng.randint(0, 12)) for i in range(200)}, {text(rng.randint(1, 5)) for _ in range(60)}
    got = with_contained_terms(spark.createDataFrame(list(texts.items()), "seq long, t string"),
                               spark.createDataFrame([(t,) for t in terms], "term string"), "t", "found")
    assert {r.seq: set(r.found) for r in got.collect()} == {i: {t for t in terms if t in x} for i, x in texts.items()}


@pytest.mark.parametrize("k", [1, 10, 200])
def test_best_posts_equal_a_sort_of_all_pairs(posts, people, fits, k):
    got = sorted((r.profile_id, r["rank"], r.seq, r.fit_score) for r in rank.top_k_pairs(posts, people, k).collect())
    assert got == [(p, i, s, -f) for p, rows in ordered(fits).items() for i, (f, s) in enumerate(rows[:k], 1)]


def verdict_rows(posts):
    """Profile 1 rejects half of the ids, profile 2 is unsure about some, profile 9 is unknown."""
    ids = sorted({r.id for r in posts.collect() if r.id})
    at = datetime(2026, 8, 1)
    return ([(1, x, False, "too far", at) for x in ids[::2]] + [(2, x, None, "", at) for x in ids[::3]]
            + [(3, ids[0], True, "", at), (9, ids[1], False, "", at), (3, "absent", False, "", at), (1, "", False, "", at)])


def test_each_grounding_status(spark):
    evidence = {"role": " data  Analyst ", "level": "data analyst", "skills": "SQL", "salary": None, "location": 5}
    reply = json.dumps({"role": "Analyst", "level": "junior", "skills": ["", "SQL"], "salary": "1", "location": "x",
                        "deadline": " ", "application_link": [], "evidence": evidence})
    replies = [(1, "a", reply), (2, "zz", "```json\n" + reply + "\n```"), (3, None, reply), (4, "a", reply + " {}"),
               (5, "a", '{"role": "x", "evidence": []}'), (6, "a", None)]
    fields = [c for c in grounding.SOURCE_FIELDS]
    rows = [("a", *["" for _ in fields]), ("a", "Our\tdata\nAnalyst", *["SQL" for _ in fields[1:]]), ("", *["SQL" for _ in fields])]
    posts = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ["id", *fields]))
    got = {(r.reply_id, r.fact): r.status for r in
           grounding.check_grounding(spark.createDataFrame(replies, "reply_id long, post_id string, reply string"), posts).collect()}
    known = {"role": "found", "level": "not_found", "skills": "found", "salary": "no_evidence", "location": "no_evidence"}
    unknown = {k: "no_evidence" if v == "no_evidence" else "no_post" for k, v in known.items()}
    assert got == {(i, k): v for i, facts in ((1, known), (2, unknown), (3, unknown)) for k, v in facts.items()}


def test_weeks_are_scored_alone(spark):
    at = lambda d: datetime(2026, d[0], d[1], 12)
    rows = [("s", at((6, 1)), "A", "2026-05-01", "x"), ("s", at((6, 7)), "B", "2026-04-01", ""), ("s", at((6, 22)), "C", "2026-06-28", "x"),
            ("s", at((6, 3)), None, None, "x"), ("S ", at((6, 22)), "A", "", "x")]
    posts = spark.createDataFrame(rows, "source string, collected_at timestamp, title string, source_post_date string, company string")
    posts = posts.withColumns({c: F.lit("") for c in ("location", "salary", "deadline", "description")})
    got = {(r.source, r.week): r for r in quality.weekly_scorecard(posts).collect()}
    assert {k: r["rows"] for k, r in got.items()} == {("s", date(2026, 6, 1)): 3, ("s", date(2026, 6, 22)): 1, ("S ", date(2026, 6, 22)): 1}
    for (source, week), r in got.items():
        alone = posts.filter((F.col("source") == source) & (F.to_date(F.date_trunc("week", "collected_at")) == F.lit(week)))
        card = quality.scorecard(alone, as_of=date.fromordinal(week.toordinal() + 7)).first()
        assert [r[c] for c in quality.SCORE_COLUMNS] == [card[c] for c in quality.SCORE_COLUMNS]
    first, later = got["s", date(2026, 6, 1)], got["s", date(2026, 6, 22)]
    assert first.freshness == 0.5 and first.change is None and later.change == round(later.overall - first.overall, 3)
    assert got["S ", date(2026, 6, 22)].change is None


def test_reasons_of_a_post_are_written_once(posts, people):
    """Place and level texts are columns of the post, which pairs only choose from."""
    texts = rank.with_post_reasons(rank.post_features(posts)).select("p_place_fits", "p_place_unfit", "p_level_fits", "p_level_unfit")
    assert ("location fits (Accra, Ghana)", "location may not fit (Accra, Ghana)", "experience level fits (senior)",
            "experience level may not fit (senior)") in {tuple(r) for r in texts.collect()}
    assert {"p_place_fits", "p_level_fits"} <= set(rank.scored_pairs(posts, people).columns)


def test_few_and_many_terms_are_found_alike(spark):
    texts = spark.createDataFrame([(1, "go and sql"), (2, "digital c"), (3, ""), (4, None)], "seq long, t string")
    terms = spark.createDataFrame([("go",), ("git",), ("c",), ("sql",), ("l c",)], "term string")
    for few in (0, 100):
        got = {r.seq: r.found for r in with_contained_terms(texts, terms, "t", "found", few=few).collect()}
        assert got == {1: ["go", "sql"], 2: ["c", "git", "l c"], 3: [], 4: []}
