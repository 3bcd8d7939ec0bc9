from jobsift.operators import quality

SCHEMA = ("title string, company string, location string, salary string, deadline string, description string, "
          "source_post_date string")
CLEAN = [("Junior Data Analyst", "Acme", "Nairobi", "KES 50,000", "2026-09-01", "Analyse data.", "2026-08-01"),
         ("Backend Developer", "Beta", "Lagos", "NGN 300,000", "01/10/2026", "Build APIs.", "2026-07-20")]


def card(spark, rows):
    return quality.scorecard(spark.createDataFrame(rows, SCHEMA)).collect()[0]


def test_clean_data_scores_high(spark):
    c = card(spark, CLEAN)
    assert (c.completeness, c.validity, c.uniqueness, c.consistency, c.freshness) == (1.0, 1.0, 1.0, 1.0, 1.0)
    assert c.overall >= 0.85 and c.grade == "A"


def test_problems_are_detected(spark):
    blank_deadlines = [r[:4] + ("",) + r[5:] for r in CLEAN]
    assert card(spark, blank_deadlines).completeness == 0.833
    assert card(spark, CLEAN + CLEAN[:1]).uniqueness == 0.667
    stale = [r[:6] + ("2020-01-01",) for r in CLEAN]
    assert card(spark, stale).freshness == 0.0


def test_empty_input(spark):
    c = card(spark, [])
    assert (c.completeness, c.validity, c.uniqueness, c.consistency, c.freshness, c.overall, c.grade) == \
        (0.0, 1.0, 0.0, 1.0, 1.0, 0.45, "F")


def test_issues_and_grouping_agree(spark, data_dir):
    from jobsift.sources.tables import read_table
    p = read_table(spark, data_dir, "postings")
    whole = quality.scorecard(p).collect()[0]
    issues = quality.issues(quality.scorecard(p)).collect()
    assert [i.score for i in issues] == sorted(i.score for i in issues)
    assert all(i.score < 0.85 for i in issues)
    one = p.filter("source = 'lever'")
    by = {r.source: r for r in quality.scorecard(p, by=["source"]).collect()}
    assert by["lever"].overall == quality.scorecard(one).collect()[0].overall
    assert 0 <= whole.overall <= 1


def test_approx_uniqueness_close(spark, data_dir):
    from jobsift.sources.tables import read_table
    p = read_table(spark, data_dir, "postings")
    exact = quality.uniqueness(p).collect()[0]
    approx = quality.approx_uniqueness(p).collect()[0]
    assert abs(approx.approx_distinct - exact.distinct_keys) <= 0.05 * exact.distinct_keys
