"""Per-post jobs over the imported ``postings`` table: keys, cleaning, tags, filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.functions.text import is_blank, join_text, strip_html_text
from jobsift.operators import classify, clean, geo
from jobsift.operators.ordering import with_position
from jobsift.plans.radar import AS_OF
from jobsift.sources.layers import stored, write_apart
from jobsift.sources.tables import read_table


def _postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "postings")


def content_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's content fingerprint (title, company, description; case, space and 'Jr.' ignored)."""
    return _postings(spark, data_dir).select("seq", clean.content_key_of().alias("content_key"))


def dedup_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first post (lowest seq) of each content key."""
    keyed = clean.add_content_key(_postings(spark, data_dir).select("seq", "id", "title", "company", "description"))
    return clean.dedup_first(keyed.select("seq", "id", "content_key"))


def clean_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location cleaned by the short alias list, else title case; blank is 'Unknown'."""
    return _postings(spark, data_dir).select("seq", clean.clean_location_of("location").alias("location_clean"))


def missing_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary and deadline presence flags and the plain numeric salary."""
    return clean.flag_missing(_postings(spark, data_dir)).select("seq", "has_salary", "has_deadline", "salary_num")


def typed_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deadline text typed as a timestamp, with a flag for non-blank text that did not parse."""
    return clean.parse_deadlines(_postings(spark, data_dir)).select("seq", "deadline_parsed", "deadline_unparseable")


def trusted_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trusted layer: first post per content key with cleaned columns."""
    return clean.clean_posts(_postings(spark, data_dir))


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content keys held by several posts, with copy and source counts and date spread."""
    return clean.duplicate_clusters(_postings(spark, data_dir))


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts describing one cleaning run."""
    return clean.cleaning_summary(_postings(spark, data_dir))


def remote_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.tag_remote(_postings(spark, data_dir)).select("seq", "is_remote")


def currency_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.tag_currency(_postings(spark, data_dir)).select("seq", "currency")


def canonical_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.canonical_location(_postings(spark, data_dir)).select("seq", "location_canonical")


def region_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.tag_region(_postings(spark, data_dir)).select("seq", "location_canonical", "region")


def titled_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.filter_titled(_postings(spark, data_dir)).select("seq", "id", "title")


def reachable_posts(spark: SparkSession, data_dir: str, include_remote: bool = True) -> DataFrame:
    df = geo.filter_reachable(_postings(spark, data_dir), include_remote)
    return geo.canonical_location(df).select("seq", "location_canonical")


def keyword_posts(spark: SparkSession, data_dir: str, keyword: str = "data") -> DataFrame:
    return geo.filter_keyword(_postings(spark, data_dir), keyword).select("seq", "id")


def backfill_ids_of(df: DataFrame, order_by: str = "seq", source: str = "source") -> DataFrame:
    """Blank ids become ``{source}_{i:04d}``, ``i`` being the 0-based position of the row
    among all rows in ``order_by`` order."""
    pos = with_position(df, [order_by], name="_i")
    generated = F.concat(F.coalesce(F.col(source), F.lit("")), F.lit("_"), F.format_string("%04d", F.col("_i")))
    return pos.withColumn("id", F.when(is_blank("id"), generated).otherwise(F.col("id"))).drop("_i")


def backfilled_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return backfill_ids_of(_postings(spark, data_dir).select("seq", "id", "source")).select("seq", "id")


def capped_posts(spark: SparkSession, data_dir: str, n: int = 60) -> DataFrame:
    """The first ``n`` posts in feed order (a top-n: the cap is the result)."""
    return _postings(spark, data_dir).select("seq", "id").orderBy("seq").limit(n)


def html_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return _postings(spark, data_dir).select("seq", strip_html_text("description").alias("text"))


def classified_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.classify_posts(_postings(spark, data_dir), AS_OF).select(
        "seq", "opportunity_status", "status_uncertainty", "status_why")


def eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each trusted post may be ranked; those that may not are written apart."""
    trusted = stored(classify.classify_posts(clean.clean_posts(_postings(spark, data_dir)), AS_OF), "classified_posts")
    write_apart(classify.split_eligible(trusted)[1], "excluded")
    return trusted.select("seq", "opportunity_status", (F.col("opportunity_status") != "not_current").alias("eligible"))


def levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.infer_level(_postings(spark, data_dir)).select("seq", "level")


def text_of_post() -> F.Column:
    return join_text("title", "description")


# Reference SQL (DuckDB dialect, tables as views by name) stating what some jobs return.
CAP_RESULTS_SQL = "SELECT seq, id FROM postings ORDER BY seq LIMIT 60"

KEYWORD_POSTS_SQL = """
SELECT seq, id FROM postings
WHERE contains(lower(coalesce(title, '')), 'data') OR contains(lower(coalesce(description, '')), 'data')
"""

REMOTE_TAGS_SQL = """
SELECT seq, CASE WHEN regexp_matches(t, 'remote|work from home|wfh|anywhere|distributed team')
                  AND NOT regexp_matches(t, 'no remote|not remote|on site|on-site|onsite|in office|in-office|inoffice|relocation required')
             THEN 1 ELSE 0 END AS is_remote
FROM (SELECT seq, lower(concat_ws(' ', coalesce(location, ''), coalesce(description, ''), coalesce(title, ''))) AS t
      FROM postings)
"""

CURRENCY_TAGS_SQL = """
SELECT seq, CASE
    WHEN contains(t, 'shilling') THEN 'KES' WHEN contains(t, 'dollar') THEN 'USD'
    WHEN contains(t, 'naira') THEN 'NGN' WHEN contains(t, 'cedi') THEN 'GHS'
    WHEN contains(t, 'rand') THEN 'ZAR' WHEN contains(t, 'ngn') THEN 'NGN'
    WHEN contains(t, 'kes') THEN 'KES' WHEN contains(t, 'ksh') THEN 'KES'
    WHEN contains(t, 'ghs') THEN 'GHS' WHEN contains(t, 'gh₵') THEN 'GHS'
    WHEN contains(t, 'zar') THEN 'ZAR' WHEN contains(t, 'egp') THEN 'EGP'
    WHEN contains(t, 'us$') THEN 'USD' WHEN contains(t, 'usd') THEN 'USD'
    WHEN contains(t, 'eur') THEN 'EUR' WHEN contains(t, '₦') THEN 'NGN'
    WHEN contains(t, '€') THEN 'EUR' WHEN contains(t, '$') THEN 'USD' ELSE '' END AS currency
FROM (SELECT seq, lower(coalesce(salary, '') || ' ' || coalesce(description, '')) AS t FROM postings)
"""

BACKFILLED_IDS_SQL = """
SELECT seq, CASE WHEN regexp_matches(coalesce(id, ''), '^\\s*$')
                 THEN coalesce(source, '') || '_' || printf('%04d', row_number() OVER (ORDER BY seq) - 1)
                 ELSE id END AS id
FROM postings
"""

# norm(x) in DuckDB: null as '', every white-space run (Unicode spaces and the separators
# U+001C..U+001F included) to one space, trimmed, lower-cased.
_WS = r"[\s\x0b\x1c-\x1f\x85\p{Z}]+"


def norm_sql(x: str) -> str:
    return f"trim(lower(regexp_replace(coalesce({x}, ''), '{_WS}', ' ', 'g')))"


def strip_sql(x: str) -> str:
    return f"regexp_replace(coalesce({x}, ''), '^{_WS}|{_WS}$', '', 'g')"


def title_runs_sql(x: str) -> str:
    """Upper-case each letter that starts a run of letters, lower-case the others."""
    return (f"array_to_string(list_transform(range(1, length({x}) + 1), lambda i: "
            f"CASE WHEN regexp_matches(substr({x}, i, 1), '\\p{{L}}') AND "
            f"(i = 1 OR NOT regexp_matches(substr({x}, i - 1, 1), '\\p{{L}}')) "
            f"THEN upper(substr({x}, i, 1)) ELSE lower(substr({x}, i, 1)) END), '')")


CONTENT_KEY_SQL = f"""
SELECT seq, replace({norm_sql('title')}, 'jr.', 'junior') || '|' || {norm_sql('company')} || '|'
            || {norm_sql('description')} AS content_key
FROM postings
"""

DEDUP_POSTS_SQL = f"""
SELECT seq, id, content_key FROM ({CONTENT_KEY_SQL}) JOIN postings USING (seq)
QUALIFY row_number() OVER (PARTITION BY content_key ORDER BY seq) = 1
"""

CLEAN_LOCATION_SQL = f"""
SELECT seq, CASE
    WHEN n = '' THEN 'Unknown'
    WHEN n IN ('nairobi', 'nairobi, ke', 'nairobi, kenya') THEN 'Nairobi'
    WHEN n IN ('remote', 'fully remote', 'remote (africa)') THEN 'Remote'
    WHEN n IN ('lagos', 'lagos, ng', 'lagos, nigeria') THEN 'Lagos'
    WHEN n IN ('accra', 'accra, gh') THEN 'Accra'
    WHEN n IN ('kampala', 'kampala, ug') THEN 'Kampala'
    ELSE {title_runs_sql('n')} END AS location_clean
FROM (SELECT seq, {norm_sql('location')} AS n FROM postings)
"""

MISSING_FLAGS_SQL = f"""
SELECT seq, CASE WHEN {strip_sql('salary')} <> '' THEN 1 ELSE 0 END AS has_salary,
       CASE WHEN {strip_sql('deadline')} <> '' THEN 1 ELSE 0 END AS has_deadline,
       CASE WHEN regexp_matches({strip_sql('salary')}, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
            THEN CAST({strip_sql('salary')} AS DOUBLE) END AS salary_num
FROM postings
"""

TITLED_POSTS_SQL = f"SELECT seq, id, title FROM postings WHERE {strip_sql('title')} <> ''"

_CITY_ALIASES_SQL = """
    WHEN contains(n, 'nairobi') THEN 'Nairobi, Kenya'
    WHEN contains(n, 'lagos') THEN 'Lagos, Nigeria'
    WHEN contains(n, 'abuja') THEN 'Abuja, Nigeria'
    WHEN contains(n, 'accra') THEN 'Accra, Ghana'
    WHEN contains(n, 'kampala') THEN 'Kampala, Uganda'
    WHEN contains(n, 'kigali') THEN 'Kigali, Rwanda'
    WHEN contains(n, 'dar es salaam') OR contains(n, 'dar') THEN 'Dar es Salaam, Tanzania'
    WHEN contains(n, 'addis ababa') OR contains(n, 'addis') THEN 'Addis Ababa, Ethiopia'
    WHEN contains(n, 'cairo') THEN 'Cairo, Egypt'
    WHEN contains(n, 'casablanca') THEN 'Casablanca, Morocco'
    WHEN contains(n, 'dakar') THEN 'Dakar, Senegal'
    WHEN contains(n, 'johannesburg') OR contains(n, 'joburg') OR contains(n, 'jhb') THEN 'Johannesburg, South Africa'
    WHEN contains(n, 'cape town') THEN 'Cape Town, South Africa'
    WHEN contains(n, 'nakuru') THEN 'Nakuru, Kenya'
    WHEN contains(n, 'mombasa') THEN 'Mombasa, Kenya'
"""

CANONICAL_LOCATION_SQL = f"""
SELECT seq, CASE
    WHEN n = '' THEN 'Unknown'
    WHEN regexp_matches(n, 'remote|work from home|wfh|anywhere|distributed team') THEN 'Remote'
    {_CITY_ALIASES_SQL}
    WHEN contains(n, 'kenya') THEN 'Kenya' WHEN contains(n, 'nigeria') THEN 'Nigeria'
    WHEN contains(n, 'ghana') THEN 'Ghana' WHEN contains(n, 'uganda') THEN 'Uganda'
    WHEN contains(n, 'rwanda') THEN 'Rwanda' WHEN contains(n, 'tanzania') THEN 'Tanzania'
    WHEN contains(n, 'ethiopia') THEN 'Ethiopia' WHEN contains(n, 'egypt') THEN 'Egypt'
    WHEN contains(n, 'morocco') THEN 'Morocco' WHEN contains(n, 'senegal') THEN 'Senegal'
    WHEN contains(n, 'south africa') THEN 'South Africa' WHEN contains(n, 'zambia') THEN 'Zambia'
    WHEN contains(n, 'zimbabwe') THEN 'Zimbabwe' WHEN contains(n, 'cameroon') THEN 'Cameroon'
    WHEN contains(n, 'ivory coast') THEN 'Ivory Coast' WHEN contains(n, 'côte d''ivoire') THEN 'Côte D''Ivoire'
    WHEN contains(n, 'tunisia') THEN 'Tunisia' WHEN contains(n, 'angola') THEN 'Angola'
    ELSE {title_runs_sql('s')} END AS location_canonical
FROM (SELECT seq, {norm_sql('location')} AS n, {strip_sql('location')} AS s FROM postings)
"""

REGION_TAGS_SQL = f"""
SELECT seq, location_canonical, CASE
    WHEN location_canonical IN ('Lagos, Nigeria', 'Abuja, Nigeria', 'Accra, Ghana', 'Dakar, Senegal') THEN 'West Africa'
    WHEN location_canonical IN ('Cairo, Egypt', 'Casablanca, Morocco') THEN 'North Africa'
    WHEN location_canonical IN ('Johannesburg, South Africa', 'Cape Town, South Africa') THEN 'Southern Africa'
    WHEN location_canonical IN ('Nairobi, Kenya', 'Nakuru, Kenya', 'Mombasa, Kenya', 'Kampala, Uganda',
                                'Kigali, Rwanda', 'Dar es Salaam, Tanzania', 'Addis Ababa, Ethiopia') THEN 'East Africa'
    WHEN location_canonical = 'Remote' THEN 'Remote'
    ELSE 'Other / non-Africa' END AS region
FROM ({CANONICAL_LOCATION_SQL})
"""

LEVELS_SQL = f"""
SELECT seq, CASE
    WHEN regexp_matches(t, 'intern|trainee') THEN 'internship'
    WHEN regexp_matches(t, 'graduate|new grad') THEN 'graduate'
    WHEN regexp_matches(t, 'junior|jr\\.|jr |entry') THEN 'junior'
    WHEN regexp_matches(t, 'senior|staff|lead|principal|manager|head of|10\\+ years|10 years|6\\+ years|5 years|5\\+ years') THEN 'senior'
    WHEN regexp_matches(x, '3\\+ years|3 years|4\\+ years|4 years|mid-level|mid level') THEN 'mid_level'
    WHEN regexp_matches(x, 'senior|staff|lead|principal|manager|head of|10\\+ years|10 years|6\\+ years|5 years|5\\+ years') THEN 'senior'
    ELSE 'unknown' END AS level
FROM (SELECT seq, {norm_sql('title')} AS t,
             {norm_sql("coalesce(title, '') || ' ' || coalesce(description, '')")} AS x FROM postings)
"""

DUPLICATE_CLUSTERS_SQL = f"""
SELECT content_key, count(*) AS n_copies, count(DISTINCT source) AS n_sources, min(seq) AS first_seq,
       min(collected_at) AS first_collected, max(collected_at) AS last_collected,
       datediff('day', CAST(min(collected_at) AS DATE), CAST(max(collected_at) AS DATE)) AS spread_days
FROM ({CONTENT_KEY_SQL}) JOIN postings USING (seq)
GROUP BY content_key HAVING count(*) > 1
"""
