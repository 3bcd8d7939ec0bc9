import json

from pyspark.sql import functions as F
from jobsift.plans.collect import collect_posts_from
from jobsift.sources import feeds

FILES = "file_id bigint, file_name string, provider string, board string, source_requested string, collected_at timestamp_ntz, body string"


def files(spark, bodies):
    from datetime import datetime
    rows = [(i, f"f{i}.json", p, b, p, datetime(2026, 8, 1, 0, 0, i), body) for i, (p, b, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, FILES)


ENVELOPE = json.dumps({"0-legal-notice": "Invented sample feed.", "job-count": 2, "jobs": [
    {"id": 101, "title": "Junior Data Analyst", "company_name": "Acme", "candidate_required_location": "Nairobi",
     "salary": "KES 50,000", "publication_date": "2026-07-30T10:00:00", "description": "Remote-friendly SQL role", "url": "u1"},
    {"id": 102, "title": "", "company_name": "Acme", "candidate_required_location": "Berlin"}]})
BARE = json.dumps([{"legal": "notice"},
                   {"id": "ro-1", "position": "Developer", "company": "Beta", "location": "Lagos", "salary_min": 0,
                    "salary_max": 0, "tags": ["go", "sql"], "description": "Build things", "url": "u2"},
                   {"id": "ro-2", "position": "Analyst", "company": "Beta", "location": "Accra", "salary_min": "0",
                    "salary_max": "0"}])
GREENHOUSE = json.dumps({"jobs": [{"id": 7, "title": "Engineer", "location": {"name": "Kigali"},
                                   "content": "<p>Use <strong>SQL</strong>.</p>", "updated_at": "2026-08-01T00:00:00+02:00",
                                   "absolute_url": "u3"}]})
LEVER = json.dumps([{"id": "x1", "text": "Technician", "categories": {"location": "Mombasa"}, "descriptionPlain": "Fix kit",
                     "createdAt": 1785542400000, "hostedUrl": "u4"},
                    {"id": "x2", "text": "Clerk", "createdAt": "1785542400000"}])
NESTED = json.dumps([{"job": {"id": "n-1", "title": "Data Analyst"}, "organisation": {"name": "Gamma"},
                      "place": {"city": "Abuja", "country": None}, "application": {"deadline": "2026-09-01", "url": "u5"},
                      "skills": ["Excel", "SQL"], "description": "Spreadsheets"}])


def test_flatteners(spark):
    f = files(spark, [("remotive", None, ENVELOPE), ("remoteok", None, BARE), ("greenhouse", "acme", GREENHOUSE),
                      ("lever", "beta", LEVER), ("nested", None, NESTED), ("remotive", None, '{"jobs": [ {"id": 1'),
                      ("remotive", None, ""), ("remotive", None, '{"jobs": null}')])
    assert [r.id for r in feeds.flatten_remotive(f).orderBy("pos").collect()] == ["101", "102"]
    ok = feeds.flatten_remoteok(f).orderBy("pos").collect()
    assert [(r.pos, r.salary_min, r.tags) for r in ok] == [(1, "0", "go, sql"), (2, "0", None)]
    gh = feeds.flatten_greenhouse(f).collect()[0]
    assert (gh.id, gh.company, gh.location, gh.description) == ("greenhouse-acme-7", "acme", "Kigali", "Use SQL.")
    lv = feeds.flatten_lever(f).orderBy("pos").collect()
    assert [r.source_post_date for r in lv] == ["2026-08-01T00:00:00+00:00", ""]
    assert lv[0].id == "lever-beta-x1"
    ns = feeds.flatten_nested(f).collect()[0]
    assert (ns.location, ns.skills, ns.company) == ("Abuja", "Excel, SQL", "Gamma")
    bad = {r.file_id for r in feeds.unreadable_files(f).collect()}
    assert bad == {5, 6}
    dir_records = feeds.read_feed_records(f, ["file_id"]).groupBy("file_id").count().collect()
    assert {r.file_id: r["count"] for r in dir_records} == {0: 2, 1: 2, 2: 1}
    export = feeds.read_export_records(f, ["file_id"]).groupBy("file_id").count().collect()
    assert {r.file_id: r["count"] for r in export}[1] == 3 and {r.file_id: r["count"] for r in export}[7] == 1


def test_collect_keeps_reachable_titled_posts(spark):
    f = files(spark, [("remotive", None, ENVELOPE), ("remoteok", None, BARE), ("greenhouse", "acme", GREENHOUSE),
                      ("lever", "beta", LEVER), ("nested", None, NESTED)])
    out = collect_posts_from(f).collect()
    titles = sorted(r.title for r in out)
    assert "" not in titles
    assert set(titles) == {"Junior Data Analyst", "Developer", "Analyst", "Engineer", "Technician", "Data Analyst"}
    assert all(r.is_opportunity == "" for r in out)


def test_json_bodies_hold_one_value(spark):
    from pyspark.sql import functions as F

    from jobsift.functions.json import parse_strict
    bodies = ['\n\t{"a": 1}\n', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '[1, 2]', '[]', '{"a":1} x', '', None, '7']
    df = spark.createDataFrame([(b,) for b in bodies], "b string")
    got = [r[0] for r in df.select(F.to_json(parse_strict(F.col("b")))).collect()]
    assert got == ['{"a":1}', None, None, '[1,2]', '[]', None, None, None, None]


def test_every_named_entity_is_decoded(spark):
    from jobsift.functions.text import strip_html_text
    df = spark.createDataFrame([("<p>&uuml;ber &amp;lt; &Zcaron;&#233;&hearts; &nope; R&amp;D</p>",)], "t string")
    assert df.select(strip_html_text("t")).first()[0] == "über &lt; Žé♥ &nope; R&D"
