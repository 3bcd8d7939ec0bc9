"""Advice, merged posts, suspect labels, feed fields and provider values.

All posts, profiles, labels and provider files here are made up for the tests.
"""

import json
import os
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from jobsift.operators import advice, labels, profiles, reposts
from jobsift.operators.ordering import with_running_total
from jobsift.sources.fields import feed_fields

RAW_PROFILE = ("profile_id bigint, name string, location string, skills string, target_roles string, "
               "location_preference string, preferred_levels string, career_stage string, interests string")
POSTING = ("seq bigint, id string, title string, company string, location string, salary string, deadline string, "
           "description string, source_post_date string, source string, url string, collected_at timestamp_ntz")
FILE = "file_id bigint, file_name string, provider string, board string, source_requested string, collected_at timestamp_ntz, body string"
DAY = datetime(2026, 7, 1)


def test_next_skills_count_posts_that_lack_one(spark):
    people = profiles.normalise_profiles(spark.createDataFrame(
        [(1, "A", "Accra", "SQL", "", "Accra", "junior", "", ""), (2, "B", "Lagos", "Go, sql, C++", "", "Remote", "junior", "", "")], RAW_PROFILE))
    rows = [(1, "Junior analyst", "SQL and Python", "Accra"),      # lacks python
            (2, "Analyst", "python!", "Accra"),                    # level not stated: in reach, lacks python
            (3, "Junior analyst", "SQL, Go and Python", "Accra"),  # lacks two
            (4, "Junior analyst", "Good at C++, SQL", "Accra"),    # 'go' in 'good' isn't asked for; lacks c++
            (5, "Senior analyst", "Python", "Accra"),              # level out of reach
            (6, "Junior analyst", "Python", "Lagos"),              # place out of reach for 1 and, not remote, for 2
            (7, "Junior analyst", "Python, remote", "Lagos"),      # remote: in reach of 2
            (8, None, None, None)]
    posts = spark.createDataFrame([(s, t, d, p, "", None) for s, t, d, p in rows],
                                  "seq long, title string, description string, location string, salary string, source_post_date string")
    skills = spark.createDataFrame([(x,) for x in ("sql", "python", "go", "c++", r"a\eb")], "term string")
    got = advice.next_skills(posts, people, skills).collect()
    assert sorted(map(tuple, got)) == [(1, 1, "python", 2), (1, 2, "c++", 1), (2, 1, "python", 1)]


def test_profiles_with_many_skills_get_advice(spark):
    """Pairs are first told apart by numbers in which the marks of many skills coincide; no advice is lost by that."""
    listed = ",".join(f"skill{i:03}" for i in range(200))
    people = profiles.normalise_profiles(spark.createDataFrame(
        [(1, "A", "Accra", listed, "", "Accra", "junior", "", ""), (2, "B", "Accra", "skill000", "", "Accra", "junior", "", "")], RAW_PROFILE))
    posts = spark.createDataFrame([(i, "Junior analyst", f"skill{i:03} and other{i % 3}", "Accra", "", None) for i in range(200)],
                                  "seq long, title string, description string, location string, salary string, source_post_date string")
    terms = [*listed.split(","), "other0", "other1", "other2"]
    got = advice.next_skills(posts, people, spark.createDataFrame([(x,) for x in terms], "term string"))
    assert sorted(map(tuple, got.collect())) == [(1, 1, "other0", 67), (1, 2, "other1", 67), (1, 3, "other2", 66), (2, 1, "other0", 1)]
    assert "bit_count" in got._jdf.queryExecution().optimizedPlan().toString()


def test_a_term_stands_alone(spark):
    cases = [("we use go", "go", True), ("lagos", "go", False), ("c++11", "c++", False), ("c++, r", "c++", True),
             ("égo", "go", False), ("go2", "go", False), (r"x \E y", r"\E", True), ("go go2", "go", True)]
    df = spark.createDataFrame(cases, "text string, term string, want boolean")
    assert df.filter(advice.stands_alone(F.col("text"), F.col("term")) != F.col("want")).count() == 0


def _posting(seq, **given):
    base = dict.fromkeys(("id", "title", "company", "location", "salary", "deadline", "description", "source_post_date", "url"))
    row = base | {"source": "a"} | given
    return (seq, row["id"], row["title"], row["company"], row["location"], row["salary"], row["deadline"], row["description"],
            row["source_post_date"], row["source"], row["url"], DAY)


def test_reposts_merge_along_chains(spark):
    rng = random.Random(3)
    rows = [_posting(i, id=rng.choice([None, " ", f"p{rng.randint(0, 60)}"]), url=rng.choice(["", f" u{rng.randint(0, 60)}"]),
                     title=rng.choice(["Analyst", "Jr. Dev", "junior dev", ""]), company=rng.choice([None, "X"]),
                     description=rng.choice(["", f"text {rng.randint(0, 40)}"]), source=rng.choice("ab"), salary=rng.choice([None, " ", str(i)]))
            for i in range(120)]
    group = {r[0]: r[0] for r in rows}
    seen = {}
    for r in rows:
        keys = [("id", r[9], r[1].strip())] if r[1] and r[1].strip() else []
        keys += [("url", r[10].strip())] if r[10].strip() else []
        keys += [("text", r[2].lower().replace("jr.", "junior"), r[3], r[7])] if r[2] and r[3] and r[7] else []
        for k in keys:
            a, b = group[seen.setdefault(k, r[0])], group[r[0]]
            group = {s: min(a, b) if g in (a, b) else g for s, g in group.items()}
    got = {r.job_seq: r for r in reposts.merge_reposts(spark.createDataFrame(rows, POSTING)).collect()}
    assert sorted(got) == sorted(set(group.values()))
    for job, r in got.items():
        copies = [x for x in rows if group[x[0]] == job]
        first = lambda i: next((x[i] for x in copies if x[i] and x[i].strip()), None)
        assert (r.copies, r.salary, r.id, r.url, r.company) == (len(copies), first(5), first(1), first(10), first(3))


def test_own_copies_dont_vouch_for_a_label(spark, data_dir):
    posts = spark.read.parquet(os.path.join(data_dir, "labelled_posts.parquet"))
    before = {r.id: r for r in labels.suspect_labels(posts).collect()}
    wrong = sum(r.suspect for r in before.values()) / len(before)
    ones = sum(r.label for r in before.values()) / len(before)
    assert 1 - wrong >= max(ones, 1 - ones) + 0.10
    keyed = posts.withColumn("key", labels.content_key_of())
    key = keyed.groupBy("key").count().orderBy(F.desc("count"), "key").first().key
    turned = keyed.withColumn("is_opportunity", F.when(F.col("key") == key, 1 - F.col("is_opportunity")).otherwise(F.col("is_opportunity")))
    after = {r.id: r for r in labels.suspect_labels(turned).collect()}
    changed = [r.id for r in keyed.filter(F.col("key") == key).collect()]
    assert len(changed) > 1 and all(after[i].probability == before[i].probability and after[i].label != before[i].label for i in changed)
    assert labels.suspect_labels(posts.limit(0)).count() == 0


def _file(i, provider, body, day=1):
    return (i, f"{i}.json", provider, None, provider, datetime(2026, 7, day), body)


def test_feed_fields_list_every_path(spark):
    files = [_file(1, "p", '{"jobs": [{"id": 1, "a.b": null}, {"id": "1", "ok": true}]}', 2), _file(2, "p", '{"jobs": []}'),
             _file(3, "p", '{"jobs": ['), _file(4, "p", ""), _file(5, "p", '{"a": NaN}'), _file(6, "p", "[] []"),
             _file(7, "q", " 12 "), _file(8, "q", '["\\ud800", ' + "9" * 5000 + "]")]
    got = {(r.provider, r.path, r.type): (r.n_values, r.n_files, r.first_seen.day, r.last_seen.day)
           for r in feed_fields(spark.createDataFrame(files, FILE)).collect()}
    assert got == {("p", "$", "object"): (2, 2, 1, 2), ("p", "$.jobs", "array"): (2, 2, 1, 2), ("p", "$.jobs[]", "object"): (2, 1, 2, 2),
                   ("p", "$.jobs[].id", "number"): (1, 1, 2, 2), ("p", "$.jobs[].id", "string"): (1, 1, 2, 2),
                   ("p", "$.jobs[].a.b", "null"): (1, 1, 2, 2), ("p", "$.jobs[].ok", "boolean"): (1, 1, 2, 2),
                   ("q", "$", "number"): (1, 1, 1, 1), ("q", "$", "array"): (1, 1, 1, 1), ("q", "$[]", "string"): (1, 1, 1, 1),
                   ("q", "$[]", "number"): (1, 1, 1, 1)}


def test_running_totals_cross_ranges(spark):
    values = [(i, (i * 7) % 5) for i in range(200)]
    random.Random(1).shuffle(values)
    got = with_running_total(spark.createDataFrame(values, "i long, v long"), ["i"], "v", "before").collect()
    assert all(r.before == sum(v for i, v in values if i < r.i) for r in got) and len(got) == 200
