"""Catalogue reports for readers and for the ingestion team.

``author_bibliography`` rolls works, editions, digital editions and ratings up
to each author. Per-work figures are computed first (one row per wid), so the
hot work's editions and the hot author's links each meet a single row per key
in the joins.

``edition_format_spellings`` shows how each format is spelt across the
subtype tables, so the digital keyword rule can be reviewed before changing it.

``editions_by_year`` shows how many editions each year brought, and in which form.

``stale_ratings`` lists catalogue works whose newest usable rating answer is
missing or older than a given age, measured against the newest answer in the
log, so the report is repeatable for one log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import first_year, strip_unicode_space
from shelfwise.sources.responses import LATEST_GOOD_RESPONSE_SQL
from shelfwise.sources.tables import Catalog


def work_figures(c: Catalog) -> DataFrame:
    """(wid, editions, digital, rating_sum, n_rated) per work present in works."""
    works = c.works.select("wid").distinct()
    digital_isbns = c.digital_editions.select("isbn10").distinct().withColumn("_digital", F.lit(1))
    editions = (
        c.editions.select("wid", "isbn10")
        .join(digital_isbns, "isbn10", "left")
        .groupBy("wid")
        .agg(F.count(F.lit(1)).alias("editions"), F.count("_digital").alias("digital"))
    )
    ratings = c.ratings.groupBy("wid").agg(
        F.sum("avg_rating").alias("rating_sum"), F.count("avg_rating").alias("n_rated")
    )
    return works.join(editions, "wid", "left").join(ratings, "wid", "left").select(
        "wid",
        F.coalesce("editions", F.lit(0)).alias("editions"),
        F.coalesce("digital", F.lit(0)).alias("digital"),
        F.coalesce("rating_sum", F.lit(0)).alias("rating_sum"),
        F.coalesce("n_rated", F.lit(0)).alias("n_rated"),
    )


def author_bibliography(c: Catalog) -> DataFrame:
    """(aid, name, works_count, editions_count, digital_count, mean_rating) per author.

    works_count counts distinct linked works present in works; the edition
    counts are over those works' editions rows, digital ones being those whose
    isbn10 is in digital_editions; mean_rating averages every non-null rating
    row of those works. Namesakes stay apart; an author row repeated with the
    same name counts once.
    """
    links = c.work_authors.select("wid", "aid").distinct()
    per_aid = (
        links.join(work_figures(c), "wid", "inner")
        .groupBy("aid")
        .agg(
            F.count(F.lit(1)).alias("works_count"),
            F.sum("editions").alias("editions_count"),
            F.sum("digital").alias("digital_count"),
            F.sum("rating_sum").alias("rating_sum"),
            F.sum("n_rated").alias("n_rated"),
        )
    )
    return c.authors.select("aid", "name").distinct().join(per_aid, "aid", "inner").select(
        "aid",
        "name",
        "works_count",
        "editions_count",
        "digital_count",
        F.when(F.col("n_rated") > 0, F.col("rating_sum").cast("double") / F.col("n_rated")).alias("mean_rating"),
    )


AUTHOR_BIBLIOGRAPHY_SQL = """
WITH figures AS (
  SELECT w.wid,
         (SELECT count(*) FROM editions e WHERE e.wid = w.wid) AS editions,
         (SELECT count(*) FROM editions e WHERE e.wid = w.wid
            AND e.isbn10 IN (SELECT isbn10 FROM digital_editions)) AS digital,
         (SELECT sum(avg_rating) FROM ratings r WHERE r.wid = w.wid) AS rating_sum,
         (SELECT count(avg_rating) FROM ratings r WHERE r.wid = w.wid) AS n_rated
  FROM (SELECT DISTINCT wid FROM works) w
),
per_aid AS (
  SELECT l.aid, count(*) AS works_count, sum(f.editions) AS editions_count, sum(f.digital) AS digital_count,
         sum(coalesce(f.rating_sum, 0)) AS rating_sum, sum(f.n_rated) AS n_rated
  FROM (SELECT DISTINCT wid, aid FROM work_authors) l JOIN figures f ON l.wid = f.wid
  GROUP BY l.aid
)
SELECT a.aid, a.name, p.works_count, p.editions_count, p.digital_count,
       CASE WHEN p.n_rated > 0 THEN CAST(p.rating_sum AS DOUBLE) / p.n_rated END AS mean_rating
FROM (SELECT DISTINCT aid, name FROM authors) a JOIN per_aid p ON a.aid = p.aid
"""


def stale_ratings(c: Catalog, latest: DataFrame, max_age_days: int = 30) -> DataFrame:
    """(wid, last_fetched_at, age_days) of works whose rating answer is missing or too old.

    ``latest`` is the winning good answer per (request_key, endpoint); the age
    is measured from the newest fetched_at among them. age_days is NULL when
    the work has no usable rating answer.
    """
    newest = latest.select(F.max("fetched_at")).scalar()
    rated = latest.where(F.col("endpoint") == "ratings").select(
        F.col("request_key").alias("wid"), F.col("fetched_at").alias("last_fetched_at")
    )
    age = F.floor((F.unix_micros(newest) - F.unix_micros(F.col("last_fetched_at"))) / F.lit(86_400_000_000)).cast("bigint")
    return (
        c.works.select("wid").distinct()
        .join(rated, "wid", "left")
        .select("wid", "last_fetched_at", age.alias("age_days"))
        .where(F.col("age_days").isNull() | (F.col("age_days") > F.lit(max_age_days)))
    )


STALE_RATINGS_SQL = f"""
WITH latest AS ({LATEST_GOOD_RESPONSE_SQL}),
rated AS (SELECT request_key AS wid, fetched_at AS last_fetched_at FROM latest WHERE endpoint = 'ratings'),
aged AS (
  SELECT w.wid, r.last_fetched_at,
         CAST(floor((epoch_us((SELECT max(fetched_at) FROM latest)) - epoch_us(r.last_fetched_at)) / 86400000000) AS BIGINT) AS age_days
  FROM (SELECT DISTINCT wid FROM works) w LEFT JOIN rated r ON w.wid = r.wid
)
SELECT wid, last_fetched_at, age_days FROM aged WHERE age_days IS NULL OR age_days > 30
"""


def edition_format_spellings(c: Catalog) -> DataFrame:
    """(normalized_format, spelling, subtype, n_rows) over digital forms and physical types.

    normalized_format is the spelling lower-cased with outer white space
    removed; NULL spellings are left out, empty ones kept.
    """
    spelt = c.digital_editions.select(F.col("form").alias("spelling"), F.lit("digital").alias("subtype")).unionByName(
        c.physical_editions.select(F.col("type").alias("spelling"), F.lit("physical").alias("subtype"))
    )
    return (
        spelt.where(F.col("spelling").isNotNull())
        .groupBy("spelling", "subtype")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lower(strip_unicode_space(F.col("spelling"))).alias("normalized_format"), "spelling", "subtype", "n_rows")
    )


FORMAT_SPELLINGS_SQL = """
SELECT lower(trim(spelling)) AS normalized_format, spelling, subtype, count(*) AS n_rows
FROM (SELECT form AS spelling, 'digital' AS subtype FROM digital_editions
      UNION ALL SELECT type, 'physical' FROM physical_editions)
WHERE spelling IS NOT NULL
GROUP BY spelling, subtype
"""


def editions_by_year(c: Catalog) -> DataFrame:
    """(year, n_editions, n_works, n_digital, n_physical) per year of publication, NULL for dates without one.

    All four are numbers of distinct values. ISBNs and work ids of a year are made
    distinct in one shuffle of (year, kind, value), so no year's values need to fit one task.
    """
    rows = c.editions.select(first_year(F.col("publish_date")).alias("year"), "isbn10", "wid")
    values = rows.unpivot(["year"], ["isbn10", "wid"], "kind", "value").distinct()
    forms = c.digital_editions.select("isbn10", F.lit(1).alias("digital"), F.lit(0).alias("physical")).unionByName(
        c.physical_editions.select("isbn10", F.lit(0).alias("digital"), F.lit(1).alias("physical"))
    )
    forms = forms.groupBy(F.lit("isbn10").alias("kind"), F.col("isbn10").alias("value")).agg(F.max("digital").alias("digital"), F.max("physical").alias("physical"))
    number = lambda condition: F.count(F.when(condition, 1))
    return values.join(forms, ["kind", "value"], "left").groupBy("year").agg(
        number(F.col("kind") == "isbn10").alias("n_editions"),
        number(F.col("kind") == "wid").alias("n_works"),
        number(F.col("digital") == 1).alias("n_digital"),
        number(F.col("physical") == 1).alias("n_physical"),
    )


EDITIONS_BY_YEAR_SQL = """
WITH dated AS (
  SELECT try_cast(nullif(regexp_extract(publish_date, '(^|[^0-9])([0-9]{4})([^0-9]|$)', 2), '') AS INTEGER) AS year, isbn10, wid
  FROM editions)
SELECT year, count(DISTINCT isbn10) AS n_editions, count(DISTINCT wid) AS n_works,
  count(DISTINCT isbn10) FILTER (isbn10 IN (SELECT isbn10 FROM digital_editions)) AS n_digital,
  count(DISTINCT isbn10) FILTER (isbn10 IN (SELECT isbn10 FROM physical_editions)) AS n_physical
FROM dated GROUP BY year
"""
