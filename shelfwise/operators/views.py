"""Named catalogue views, registered as session temp views.

Views stay lazy: reading one re-reads the tables, so it always reflects the
snapshot it was built on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.queries import HOT_AUTHOR
from shelfwise.sources.tables import Catalog


def view_author_works(c: Catalog, aid: str = HOT_AUTHOR, name: str = "db_workauthors") -> DataFrame:
    """The (wid, aid) links of one author, registered as ``db_workauthors``."""
    view = c.work_authors.where(F.col("aid") == F.lit(aid)).select("wid", "aid")
    view.createOrReplaceTempView(name)
    return view


AUTHOR_WORKS_VIEW_SQL = f"SELECT wid, aid FROM work_authors WHERE aid = '{HOT_AUTHOR}'"


def works_with_editions(c: Catalog) -> DataFrame:
    """Works left-joined with their editions.

    Works without editions are added apart: the other join is then an inner one,
    where Spark can split the rows of a work that has very many editions.
    """
    editions = c.editions.select("wid", "isbn10", F.col("wid").alias("edition_wid"))
    without = c.works.join(editions.select("wid").distinct(), "wid", "left_anti")
    return c.works.join(editions, "wid").unionByName(without, allowMissingColumns=True)


def view_admin(c: Catalog, name: str = "admin_view") -> DataFrame:
    """Every work with its ratings and, independently, its editions."""
    ratings = c.ratings.select("wid", "avg_rating", "cnt")
    view = works_with_editions(c).join(ratings, "wid", "left").select(
        "wid", "title", "first_publish_date", "avg_rating", "cnt", "isbn10"
    )
    view.createOrReplaceTempView(name)
    return view


ADMIN_VIEW_SQL = """
SELECT w.wid, w.title, w.first_publish_date, r.avg_rating, r.cnt, e.isbn10
FROM works w LEFT JOIN ratings r ON w.wid = r.wid LEFT JOIN editions e ON w.wid = e.wid
"""


def view_user(c: Catalog, name: str = "user_view") -> DataFrame:
    """Title, date and average once per edition; the rating is reached through the edition."""
    ratings = c.ratings.select(F.col("wid").alias("edition_wid"), "avg_rating")
    view = works_with_editions(c).join(ratings, "edition_wid", "left").select("title", "first_publish_date", "avg_rating")
    view.createOrReplaceTempView(name)
    return view


USER_VIEW_SQL = """
SELECT w.title, w.first_publish_date, r.avg_rating
FROM works w LEFT JOIN editions e ON w.wid = e.wid LEFT JOIN ratings r ON e.wid = r.wid
"""
