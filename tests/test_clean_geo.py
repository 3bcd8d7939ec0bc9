from pyspark.sql import functions as F

from jobsift.operators import classify, clean, geo
from jobsift.plans.posts import backfill_ids_of

POSTS = ("seq bigint, id string, title string, company string, location string, salary string, deadline string, "
         "description string, source_post_date string, source string, url string")


def posts(spark, rows):
    return spark.createDataFrame(rows, POSTS)


def test_content_key_ignores_case_space_and_jr(spark):
    df = posts(spark, [
        (1, "a", "Jr. Data Analyst", "Acme", "Nairobi", "", "", "Use  SQL.", "", "csv", ""),
        (2, "b", "junior data analyst", " ACME ", "nairobi", "", "", "use sql.", "", "csv", ""),
        (3, "c", "Data Analyst", "Acme", "Nairobi", "", "", "Use SQL.", "", "csv", ""),
    ])
    keys = [r[1] for r in df.select("seq", clean.content_key_of()).orderBy("seq").collect()]
    assert keys[0] == keys[1] != keys[2]


def test_dedup_keeps_lowest_seq_and_is_idempotent(spark):
    rows = [(5, "x", "T", "C", "L", "", "", "D", "", "csv", ""), (2, "y", "t", "c", "L2", "", "", "d", "", "csv", ""),
            (9, "z", "Other", "C", "", "", "", "", "", "csv", ""), (7, None, None, None, None, None, None, None, None, "csv", None)]
    df = clean.add_content_key(posts(spark, rows))
    once = clean.dedup_first(df)
    twice = clean.dedup_first(once)
    got = sorted((r.seq, r.id) for r in once.collect())
    assert got == [(2, "y"), (7, None), (9, "z")]
    assert sorted(r.seq for r in twice.collect()) == [2, 7, 9]
    later_copy = df.unionByName(df.filter("seq = 2").withColumn("seq", F.lit(100).cast("bigint")))
    assert sorted(r.seq for r in clean.dedup_first(later_copy).collect()) == [2, 7, 9]


def test_clean_location_and_flags(spark):
    df = posts(spark, [
        (1, "a", "t", "c", "Nairobi, KE", "KES 90,000", "2026-09-01", "d", "", "csv", ""),
        (2, "b", "t", "c", "  ", " 45000 ", "01/09/2026", "d", "", "csv", ""),
        (3, "c", "t", "c", "Cape Town, ZA", "25k", "31/02/2026", "d", "", "csv", ""),
        (4, "d", "t", "c", "Port-Harcourt (HQ)", None, "ASAP", "d", "", "csv", ""),
        (5, "e", "t", "c", "Anywhere", "1,500", None, "d", "", "csv", ""),
    ])
    out = clean.parse_deadlines(clean.flag_missing(clean.clean_location(df))).orderBy("seq").collect()
    assert [r.location_clean for r in out] == ["Nairobi", "Unknown", "Cape Town, Za", "Port-Harcourt (Hq)", "Anywhere"]
    assert [r.salary_num for r in out] == [None, 45000.0, None, None, None]
    assert [r.has_salary for r in out] == [1, 1, 1, 0, 1]
    assert [r.has_deadline for r in out] == [1, 1, 1, 1, 0]
    assert [r.deadline_unparseable for r in out] == [0, 0, 1, 1, 0]
    assert out[0].deadline_parsed == out[1].deadline_parsed


def test_cleaning_summary_laws(spark):
    rows = [(1, "a", "Junior Dev", "C", "Nairobi", "1", "", "D", "", "csv", ""),
            (2, "b", "Jr. Dev", "C", "NAIROBI", "", "", "D", "", "csv", ""),
            (3, "c", "Junior Dev", "C", "Nairobi", "1", "", "D", "", "csv", "")]
    s = clean.cleaning_summary(posts(spark, rows)).collect()[0]
    assert (s.rows_in, s.rows_out, s.n_exact, s.n_removed) == (3, 1, 1, 2)
    assert s.n_exact <= s.n_removed
    assert (s.locations_before, s.locations_after) == (2, 1)


def test_geography_examples(spark):
    df = spark.createDataFrame([("nairobi, ke",), ("Fully Remote",), ("Darmstadt",), ("Kenya",), ("berlin",), ("",),
                                ("côte d'ivoire",)], "location string")
    got = [r[0] for r in df.select(geo.canonical_location_of("location")).collect()]
    assert got == ["Nairobi, Kenya", "Remote", "Dar es Salaam, Tanzania", "Kenya", "Berlin", "Unknown", "Côte D'Ivoire"]
    regions = [r[0] for r in df.select(geo.region_of(geo.canonical_location_of("location"))).collect()]
    assert regions[:4] == ["East Africa", "Remote", "East Africa", "Other / non-Africa"]


def test_remote_and_currency(spark):
    df = spark.createDataFrame([("On-site only, no remote",), ("Remote friendly",), ("KES 90,000",),
                                ("junior backend developer",), ("USD 500 workshop",), ("brand",), ("Europe",)], "t string")
    out = df.select(geo.remote_flag(F.col("t")).alias("r"), geo.currency_code(F.col("t")).alias("c")).collect()
    assert [r.r for r in out][:2] == [0, 1]
    assert [r.c for r in out][2:] == ["KES", "", "KES", "ZAR", "EUR"]


def test_reachable_without_remote_is_subset(spark, data_dir):
    from jobsift.sources.tables import read_table
    p = read_table(spark, data_dir, "postings")
    with_remote = {r.seq for r in geo.filter_reachable(p, True).select("seq").collect()}
    without = {r.seq for r in geo.filter_reachable(p, False).select("seq").collect()}
    assert without <= with_remote and len(without) < len(with_remote)


def test_backfill_ids_counts_all_rows(spark):
    df = spark.createDataFrame([(10, "a", "csv"), (11, " ", "csv"), (12, None, "json")], "seq bigint, id string, source string")
    got = [r.id for r in backfill_ids_of(df).orderBy("seq").collect()]
    assert got == ["a", "csv_0001", "json_0002"]


def test_classification_rules(spark):
    rows = [(1, "x", "Junior Data Analyst", "Acme", "", "", "2026-09-01", "We are hiring an analyst.", "", "csv", "https://a"),
            (2, "y", "Opportunity", "", "", "", "", "Something vague.", "", "csv", ""),
            (3, "z", "Data Webinar", "Acme", "", "", "2026-01-10", "The webinar has ended.", "", "csv", "https://a"),
            (4, "w", "Career Fair", "Acme", "", "", "", "The career fair took place.", "", "csv", "https://a"),
            (5, "v", "Developer", "Acme", "", "", "2026-08-08", "Developer role, apply now.", "", "csv", "https://a")]
    out = classify.classify_posts(posts(spark, rows)).orderBy("seq").collect()
    assert [r.opportunity_status for r in out] == ["likely_opportunity", "uncertain", "not_current", "not_current",
                                                   "likely_opportunity"]
    assert out[0].status_why == ("title provided; company provided; source/application link provided; "
                                 "job language: analyst, hiring")
    assert out[1].status_why.endswith("not enough evidence; missing company, source/application link, "
                                      "clear role or application language")
    assert out[2].status_why == "closing date passed (2026-01-10)"
    assert out[3].status_why == "job-related content describes a past event"


def test_infer_level_examples(spark):
    df = spark.createDataFrame([("International Sales", ""), ("Analyst", "13 years of experience"),
                                ("Jr Developer", ""), ("Engineer", "lead the team"), ("Clerk", "")], "title string, description string")
    got = [r[0] for r in df.select(classify.level_of("title", "description")).collect()]
    assert got == ["internship", "mid_level", "junior", "senior", "unknown"]


def test_duplicate_clusters_counts_copies_sources_and_spread(spark):
    from datetime import datetime
    schema = "seq bigint, title string, company string, description string, source string, collected_at timestamp"
    rows = [
        (1, "Jr. Data Analyst", "Acme", "Work on data.", "remotive", datetime(2026, 7, 1, 9)),
        (4, "junior data analyst", " ACME ", "Work  on data.", "lever", datetime(2026, 7, 5, 23)),
        (3, "Junior Data Analyst", "Acme", "work on data.", "remotive", datetime(2026, 7, 2)),
        (2, "Engineer", "Beta", None, "nested", datetime(2026, 7, 1)),
        (5, None, None, None, "nested", datetime(2026, 8, 1)),
        (6, "", "", "", "nested", datetime(2026, 8, 3)),
    ]
    got = {r.first_seq: r for r in clean.duplicate_clusters(spark.createDataFrame(rows, schema)).collect()}
    assert sorted(got) == [1, 5]
    a = got[1]
    assert (a.n_copies, a.n_sources, a.spread_days) == (3, 2, 4)
    assert a.first_collected == datetime(2026, 7, 1, 9) and a.last_collected == datetime(2026, 7, 5, 23)
    assert a.content_key == "junior data analyst|acme|work on data."
    # A null post and a blank one share the empty key.
    assert (got[5].n_copies, got[5].n_sources, got[5].spread_days) == (2, 1, 2)
