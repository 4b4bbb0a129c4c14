"""Analytical queries over the book catalogue.

Each function takes a :class:`~shelfwise.sources.tables.Catalog` (plus literal
parameters) and returns a lazy DataFrame. Semantics are bag semantics unless a
query says otherwise: repeated input rows repeat output rows, keys compare as
exact text.

Where a join would meet a hot key (one work holds about a tenth of all editions,
one author a few percent of all links), the plan aggregates the many-side per
key first, so only one row per key crosses the join shuffle.

The ``*_SQL`` constants state the same results in DuckDB SQL over views named
like the tables, and serve as reference answers in the tests.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.tables import Catalog

HOT_WORK = "OL100000000000W"
SECOND_WORK = "OL100000000003W"
HOT_AUTHOR = "OL100000000000A"
DIVISOR_NAME = "Chaundra Vellimor"


# --- projections and filters -------------------------------------------------

def filter_text_date(c: Catalog, after: str = "2000-01-01") -> DataFrame:
    """Titles of works whose date text sorts after ``after`` (text order, never parsed)."""
    return c.works.where(F.col("first_publish_date") > F.lit(after)).select("title")


TEXT_DATE_AFTER_SQL = "SELECT title FROM works WHERE first_publish_date > '2000-01-01'"


def filter_point_lookup(c: Catalog, rid: int = 1) -> DataFrame:
    """All columns of the rating(s) with this id."""
    return c.ratings.where(F.col("rid") == F.lit(rid))


RATING_BY_ID_SQL = "SELECT rid, wid, cnt, avg_rating FROM ratings WHERE rid = 1"


def filter_row_is_null(c: Catalog, columns: list[str] | None = None) -> DataFrame:
    """(wid, avg_rating) of ratings whose tested columns are all NULL (default: the whole row)."""
    tested = columns or c.ratings.columns
    cond = F.lit(True)
    for name in tested:
        cond = cond & F.col(name).isNull()
    return c.ratings.where(cond).select("wid", "avg_rating")


WHOLE_ROW_NULL_RATINGS_SQL = (
    "SELECT wid, avg_rating FROM ratings "
    "WHERE rid IS NULL AND wid IS NULL AND cnt IS NULL AND avg_rating IS NULL"
)


def filter_null_joined(c: Catalog) -> DataFrame:
    """Titles of works paired with each of their ratings that lack an average."""
    unrated = c.ratings.where(F.col("avg_rating").isNull()).select("wid")
    return c.works.join(unrated, "wid", "inner").select("title")


TITLES_WITH_NULL_AVERAGE_SQL = (
    "SELECT w.title FROM works w JOIN ratings r ON w.wid = r.wid WHERE r.avg_rating IS NULL"
)


# --- joins ----------------------------------------------------------------------

def _editions_digital(c: Catalog, how: str) -> DataFrame:
    e, d = c.editions.alias("e"), c.digital_editions.alias("d")
    return e.join(d, F.col("e.isbn10") == F.col("d.isbn10"), how).select(
        F.col("e.isbn10").alias("isbn10"), F.col("d.form").alias("form")
    )


def join_inner(c: Catalog) -> DataFrame:
    """(isbn10, form) of editions that have a digital row."""
    return _editions_digital(c, "inner")


def join_left(c: Catalog) -> DataFrame:
    """Every edition, with its digital form or NULL."""
    return _editions_digital(c, "left")


def join_right(c: Catalog) -> DataFrame:
    """Every digital row, with the edition side's isbn10 (NULL for orphans)."""
    return _editions_digital(c, "right")


def join_full(c: Catalog) -> DataFrame:
    """Both sides matched where possible, keeping the edition side's isbn10."""
    return _editions_digital(c, "full")


_EDITION_DIGITAL_SQL = "SELECT e.isbn10, d.form FROM editions e {} JOIN digital_editions d ON e.isbn10 = d.isbn10"
DIGITAL_EDITIONS_INNER_SQL = _EDITION_DIGITAL_SQL.format("INNER")
EDITIONS_LEFT_DIGITAL_SQL = _EDITION_DIGITAL_SQL.format("LEFT")
EDITIONS_RIGHT_DIGITAL_SQL = _EDITION_DIGITAL_SQL.format("RIGHT")
EDITIONS_FULL_DIGITAL_SQL = _EDITION_DIGITAL_SQL.format("FULL")


def _sorted_listing(pairs: DataFrame) -> DataFrame:
    # Binary title order, NULL titles last; wid and isbn10 break ties so the order is total.
    return pairs.orderBy(F.col("title").asc_nulls_last(), F.col("wid").asc_nulls_last(), F.col("isbn10").asc_nulls_last())


def join_explicit_sorted(c: Catalog) -> DataFrame:
    """(title, wid, isbn10) for every work-edition pair, sorted by title."""
    w, e = c.works.alias("w"), c.editions.alias("e")
    pairs = w.join(e, F.col("w.wid") == F.col("e.wid"), "inner").select("w.title", "w.wid", "e.isbn10")
    return _sorted_listing(pairs)


def join_implicit_sorted(c: Catalog) -> DataFrame:
    """The same listing written as a product filtered on equal wids.

    The filter sits on an unconditioned join; Catalyst folds it into the join
    condition, so the physical plan is an equi-join, never a Cartesian product.
    """
    w, e = c.works.alias("w"), c.editions.alias("e")
    pairs = w.join(e).where(F.col("w.wid") == F.col("e.wid")).select("w.title", "w.wid", "e.isbn10")
    return _sorted_listing(pairs)


WORK_EDITIONS_SORTED_SQL = (
    "SELECT w.title, w.wid, e.isbn10 FROM works w JOIN editions e ON w.wid = e.wid "
    "ORDER BY w.title NULLS LAST, w.wid, e.isbn10"
)
WORK_EDITIONS_PRODUCT_SORTED_SQL = (
    "SELECT w.title, w.wid, e.isbn10 FROM works w, editions e WHERE w.wid = e.wid "
    "ORDER BY w.title NULLS LAST, w.wid, e.isbn10"
)


def subtype_overlap(c: Catalog) -> DataFrame:
    """Pairs of digital and physical rows with equal isbn10."""
    d, p = c.digital_editions.alias("d"), c.physical_editions.alias("p")
    return d.join(p, F.col("d.isbn10") == F.col("p.isbn10"), "inner").select(
        F.col("d.isbn10").alias("digital_isbn10"), F.col("p.isbn10").alias("physical_isbn10")
    )


SUBTYPE_OVERLAP_SQL = (
    "SELECT d.isbn10 AS digital_isbn10, p.isbn10 AS physical_isbn10 "
    "FROM digital_editions d JOIN physical_editions p ON d.isbn10 = p.isbn10"
)

EDITION_TYPES = ("Both", "Digital", "Physical", "None")


def _edition_type(has_digital, has_physical):
    return (
        F.when(has_digital & has_physical, "Both")
        .when(has_digital, "Digital")
        .when(has_physical, "Physical")
        .otherwise("None")
    )


def subtype_coverage(c: Catalog) -> DataFrame:
    """Every edition, once per matching digital/physical combination, labelled by coverage."""
    e = c.editions.alias("e")
    d = c.digital_editions.select(F.col("isbn10").alias("d_isbn10"))
    p = c.physical_editions.select(F.col("isbn10").alias("p_isbn10"))
    joined = e.join(d, F.col("e.isbn10") == F.col("d_isbn10"), "left").join(
        p, F.col("e.isbn10") == F.col("p_isbn10"), "left"
    )
    return joined.select(
        F.col("e.isbn10").alias("edition_isbn10"),
        F.col("e.wid").alias("work_id"),
        F.col("e.publish_date").alias("publish_date"),
        _edition_type(F.col("d_isbn10").isNotNull(), F.col("p_isbn10").isNotNull()).alias("edition_type"),
    )


SUBTYPE_COVERAGE_SQL = """
SELECT e.isbn10 AS edition_isbn10, e.wid AS work_id, e.publish_date,
       CASE WHEN d.isbn10 IS NOT NULL AND p.isbn10 IS NOT NULL THEN 'Both'
            WHEN d.isbn10 IS NOT NULL THEN 'Digital'
            WHEN p.isbn10 IS NOT NULL THEN 'Physical'
            ELSE 'None' END AS edition_type
FROM editions e
LEFT JOIN digital_editions d ON e.isbn10 = d.isbn10
LEFT JOIN physical_editions p ON e.isbn10 = p.isbn10
"""


def edition_type_counts(c: Catalog) -> DataFrame:
    """Row counts of :func:`subtype_coverage` per label, all four labels present.

    Subtype rows are counted per isbn10 first, so the edition side never
    multiplies out; each edition contributes max(d,1) * max(p,1) rows.
    """
    d = c.digital_editions.groupBy("isbn10").agg(F.count(F.lit(1)).alias("n_d"))
    p = c.physical_editions.groupBy("isbn10").agg(F.count(F.lit(1)).alias("n_p"))
    per_edition = (
        c.editions.select("isbn10")
        .join(d, "isbn10", "left")
        .join(p, "isbn10", "left")
        .select(
            _edition_type(F.col("n_d").isNotNull(), F.col("n_p").isNotNull()).alias("edition_type"),
            (F.coalesce(F.col("n_d"), F.lit(1)) * F.coalesce(F.col("n_p"), F.lit(1))).alias("n"),
        )
    )
    totals = per_edition.agg(
        *[F.coalesce(F.sum(F.when(F.col("edition_type") == t, F.col("n"))), F.lit(0)).cast("bigint").alias(t) for t in EDITION_TYPES]
    )
    return totals.unpivot([], list(EDITION_TYPES), "edition_type", "n_rows")


EDITION_TYPE_COUNTS_SQL = f"""
WITH labels(edition_type) AS (VALUES ('Both'), ('Digital'), ('Physical'), ('None')),
cov AS ({SUBTYPE_COVERAGE_SQL})
SELECT l.edition_type, count(cov.edition_type) AS n_rows
FROM labels l LEFT JOIN cov ON l.edition_type = cov.edition_type
GROUP BY l.edition_type
"""


# --- subqueries -------------------------------------------------------------------

def subquery_in_correlated(c: Catalog, type: str = "paperback") -> DataFrame:
    """Titles of works with an edition of exactly this physical type (case-sensitive)."""
    typed = c.physical_editions.where(F.col("type") == F.lit(type)).select("isbn10")
    wids = c.editions.join(typed, "isbn10", "left_semi").select("wid")
    return c.works.join(wids, "wid", "left_semi").select("title")


TITLES_WITH_PHYSICAL_TYPE_SQL = """
SELECT w.title FROM works w
WHERE w.wid IN (SELECT e.wid FROM editions e
                WHERE e.isbn10 IN (SELECT p.isbn10 FROM physical_editions p WHERE p.type = 'paperback'))
"""


def subquery_exists(c: Catalog, avg: Decimal | str = Decimal("2.50")) -> DataFrame:
    """Titles of works with a rating whose average equals ``avg``."""
    matching = c.ratings.where(F.col("avg_rating") == F.lit(Decimal(str(avg)))).select("wid")
    return c.works.join(matching, "wid", "left_semi").select("title")


TITLES_WITH_AVERAGE_SQL = """
SELECT w.title FROM works w
WHERE EXISTS (SELECT * FROM ratings r WHERE r.wid = w.wid AND r.avg_rating = 2.50)
"""


# --- set operations and their join twins ----------------------------------------

def _authors_of(c: Catalog, wid: str) -> DataFrame:
    return c.work_authors.where(F.col("wid") == F.lit(wid)).select("aid")


def set_intersect(c: Catalog, wid1: str = HOT_WORK, wid2: str = SECOND_WORK) -> DataFrame:
    return _authors_of(c, wid1).intersect(_authors_of(c, wid2))


def set_union(c: Catalog, wid1: str = HOT_WORK, wid2: str = SECOND_WORK) -> DataFrame:
    return _authors_of(c, wid1).union(_authors_of(c, wid2)).distinct()


def set_except(c: Catalog, aid: str = HOT_AUTHOR, wid: str = HOT_WORK) -> DataFrame:
    mine = c.work_authors.where(F.col("aid") == F.lit(aid)).select("wid")
    given = c.work_authors.where(F.col("wid") == F.lit(wid)).select("wid")
    return mine.subtract(given)


def intersect_via_self_join(c: Catalog, wid1: str = HOT_WORK, wid2: str = SECOND_WORK) -> DataFrame:
    r1 = c.work_authors.where(F.col("wid") == F.lit(wid1)).alias("r1")
    r2 = c.work_authors.where(F.col("wid") == F.lit(wid2)).alias("r2")
    return r1.join(r2, F.col("r1.aid") == F.col("r2.aid"), "inner").select(F.col("r1.aid").alias("aid"))


def union_via_or(c: Catalog, wid1: str = HOT_WORK, wid2: str = SECOND_WORK) -> DataFrame:
    return c.work_authors.where(F.col("wid").isin(wid1, wid2)).select("aid")


def except_via_not_exists(c: Catalog, aid: str = HOT_AUTHOR, wid: str = HOT_WORK) -> DataFrame:
    mine = c.work_authors.where(F.col("aid") == F.lit(aid)).select("wid")
    given = c.work_authors.where(F.col("wid") == F.lit(wid)).select("wid")
    return mine.join(given, "wid", "left_anti")


SHARED_AUTHORS_INTERSECT_SQL = (
    f"SELECT aid FROM work_authors WHERE wid = '{HOT_WORK}' "
    f"INTERSECT SELECT aid FROM work_authors WHERE wid = '{SECOND_WORK}'"
)
AUTHORS_OF_EITHER_UNION_SQL = (
    f"SELECT aid FROM work_authors WHERE wid = '{HOT_WORK}' "
    f"UNION SELECT aid FROM work_authors WHERE wid = '{SECOND_WORK}'"
)
OTHER_WORKS_EXCEPT_SQL = (
    f"SELECT wid FROM work_authors WHERE aid = '{HOT_AUTHOR}' "
    f"EXCEPT SELECT wid FROM work_authors WHERE wid = '{HOT_WORK}'"
)
SHARED_AUTHORS_SELF_JOIN_SQL = (
    "SELECT r1.aid FROM work_authors r1 JOIN work_authors r2 ON r1.aid = r2.aid "
    f"WHERE r1.wid = '{HOT_WORK}' AND r2.wid = '{SECOND_WORK}'"
)
AUTHORS_OF_EITHER_OR_SQL = (
    f"SELECT aid FROM work_authors WHERE wid = '{HOT_WORK}' OR wid = '{SECOND_WORK}'"
)
OTHER_WORKS_NOT_EXISTS_SQL = f"""
SELECT w1.wid FROM work_authors w1
WHERE w1.aid = '{HOT_AUTHOR}'
  AND NOT EXISTS (SELECT 1 FROM work_authors w2 WHERE w2.wid = '{HOT_WORK}' AND w2.wid = w1.wid)
"""


# --- aggregates ---------------------------------------------------------------

def count_editions_per_work(c: Catalog) -> DataFrame:
    """(wid, title, isbn10_count): work-edition pairs per works row group.

    Editions are counted per wid before the join (map-side partial counts
    collapse the hot work), then each works row picks up its wid's count.
    """
    per_wid = c.editions.groupBy("wid").agg(F.count(F.lit(1)).alias("n"))
    return (
        c.works.select("wid", "title")
        .join(per_wid, "wid", "inner")
        .groupBy("wid", "title")
        .agg(F.sum("n").alias("isbn10_count"))
    )


EDITIONS_PER_WORK_SQL = """
SELECT w.wid, w.title, count(*) AS isbn10_count
FROM works w JOIN editions e ON w.wid = e.wid
GROUP BY w.wid, w.title
"""


def count_works_having(c: Catalog, min_works: int = 2) -> DataFrame:
    """(name, works_count) of authors rows groups with at least ``min_works`` joined works rows."""
    works_per_wid = c.works.groupBy("wid").agg(F.count(F.lit(1)).alias("n_w"))
    per_aid = (
        c.work_authors.join(works_per_wid, "wid", "inner")
        .groupBy("aid")
        .agg(F.sum("n_w").alias("n"))
    )
    return (
        c.authors.select("aid", "name")
        .join(per_aid, "aid", "inner")
        .groupBy("aid", "name")
        .agg(F.sum("n").alias("works_count"))
        .where(F.col("works_count") >= F.lit(min_works))
        .select("name", "works_count")
    )


AUTHORS_WITH_WORKS_SQL = """
SELECT a.name, count(*) AS works_count
FROM authors a JOIN work_authors wa ON a.aid = wa.aid JOIN works w ON wa.wid = w.wid
GROUP BY a.aid, a.name
HAVING count(*) >= 2
"""


def approx_editions_per_work(c: Catalog, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct isbn10 per wid from mergeable HLL sketches.

    ``lg_config_k`` 14 gives about 0.8% relative standard error, so every
    estimate stays well inside 5%; small groups are counted exactly by the
    sketch's list mode. Partial sketches merge per key, so the hot work never
    gathers its rows in one task.
    """
    return c.editions.groupBy("wid").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("isbn10", lg_config_k)).cast("double").alias("approx_isbn10")
    )


DISTINCT_ISBNS_PER_WORK_SQL = (
    "SELECT wid, CAST(count(DISTINCT isbn10) AS DOUBLE) AS approx_isbn10 FROM editions GROUP BY wid"
)


# --- relational division ----------------------------------------------------------

def _division_parts(c: Catalog, name: str):
    divisor = c.authors.where(F.col("name") == F.lit(name)).select("aid").distinct()
    divisor_size = divisor.select(F.count(F.lit(1))).scalar()
    linked = c.work_authors.select("wid").distinct()
    # Divisor links per work, after dropping repeated links; small when the divisor is.
    matched = (
        c.work_authors.join(divisor, "aid", "left_semi")
        .select("wid", "aid")
        .distinct()
        .groupBy("wid")
        .agg(F.count(F.lit(1)).alias("matched"))
    )
    per_work = linked.join(matched, "wid", "left").select(
        "wid", F.coalesce(F.col("matched"), F.lit(0)).alias("matched")
    )
    return per_work, divisor_size


def division_not_in(c: Catalog, name: str = DIVISOR_NAME) -> DataFrame:
    """Titles of works linked to every author named ``name``.

    Stated as: linked works, minus works missing some divisor author. The
    missing set is found by counting divisor links per work, never by
    pairing every work with every divisor author.
    """
    per_work, divisor_size = _division_parts(c, name)
    missing_some = per_work.where(F.col("matched") < divisor_size).select("wid")
    qualifying = per_work.select("wid").join(missing_some, "wid", "left_anti")
    return c.works.join(qualifying, "wid", "left_semi").select("title")


def division_not_exists(c: Catalog, name: str = DIVISOR_NAME) -> DataFrame:
    """Same division, as: no divisor author is absent from the work's links."""
    per_work, divisor_size = _division_parts(c, name)
    qualifying = per_work.where(F.col("matched") == divisor_size).select("wid")
    return c.works.join(qualifying, "wid", "left_semi").select("title")


DIVISION_NOT_IN_SQL = f"""
SELECT title FROM works
WHERE wid NOT IN (
    SELECT wid FROM (
        SELECT wid, aid FROM (SELECT DISTINCT wid FROM work_authors) ws
        CROSS JOIN (SELECT aid FROM authors WHERE name = '{DIVISOR_NAME}') d
        EXCEPT SELECT wid, aid FROM work_authors) missing)
  AND wid IN (SELECT wid FROM work_authors)
"""
DIVISION_NOT_EXISTS_SQL = f"""
SELECT w.title FROM works w
WHERE w.wid IN (SELECT wid FROM work_authors)
  AND NOT EXISTS (
    SELECT aid FROM authors WHERE name = '{DIVISOR_NAME}'
    EXCEPT SELECT wa.aid FROM work_authors wa WHERE wa.wid = w.wid)
"""
