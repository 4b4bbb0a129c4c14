"""Works stored under several ids: find them and merge each group into one.

Works match through shared keys: an ISBN that editions give to both, or an
author and a title that both have. A key links all its works to the smallest
of them, not each to each, so a key that thousands of works share costs
thousands of rows. Groups are what these links connect, over chains of any
length.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import folded_text, is_stored_isbn10
from shelfwise.sources.tables import Catalog

#: Tables that a merge changes.
MERGED = ("works", "work_authors", "ratings", "editions")

Persist = Callable[[str, DataFrame], DataFrame]


def matching_keys(c: Catalog) -> DataFrame:
    """(wid, kind, key, by): what a stored work may share with another; ``by`` is the author of a title."""
    wids = c.works.select("wid").distinct()
    isbns = c.editions.where(is_stored_isbn10(F.col("isbn10"))).select("wid", F.lit("isbn").alias("kind"), F.col("isbn10").alias("key"), F.lit("").alias("by"))
    titles = c.works.select("wid", folded_text(F.col("title")).alias("key")).where(F.length("key") > 0).distinct()
    titled = titles.join(c.work_authors.distinct(), "wid").select("wid", F.lit("title").alias("kind"), "key", F.col("aid").alias("by"))
    return isbns.distinct().join(wids, "wid", "left_semi").unionByName(titled)


def matching_works(keys: DataFrame) -> DataFrame:
    """(a, b): each work with the smallest one that shares a key with it."""
    shared = ["kind", "key", "by"]
    least = keys.groupBy(*shared).agg(F.min("wid").alias("b"), F.max("wid").alias("last")).where("b < last")
    return keys.join(least, shared).select(F.col("wid").alias("a"), "b").where("a <> b").distinct()


def connected_groups(links: DataFrame, persist: Persist) -> DataFrame:
    """(node, least): every node of the links (a, b) with the smallest one that it is connected to.

    Each round first ties a node's larger neighbours, then its smaller ones, to the
    smallest node it knows. Chains shrink by half or more, until each group is one
    star. ``persist`` stores the links of a round, so no round depends on the plans before it.
    """
    links = persist("links-0", links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before = None
    for turn in count(1):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        known = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        upper = both.where("b > a").join(known, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        known = upper.groupBy("a").agg(F.min("b").alias("least"))
        tied = upper.join(known, "a")
        lower = tied.select("a", F.col("least").alias("b")).unionByName(tied.select(F.col("b").alias("a"), F.col("least").alias("b")))
        links = persist(f"links-{turn}", lower.where("a <> b").distinct())
        # Two numbers tell whether a round changed anything.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("least"))
    return stars.unionByName(stars.select(F.col("least").alias("node"), "least").distinct())


def duplicate_works(c: Catalog, persist: Persist) -> DataFrame:
    """(wid, kept_wid, group_size) for each work in a group of two or more; the smallest id is kept."""
    keys = persist("keys", matching_keys(c))
    groups = persist("groups", connected_groups(matching_works(keys), persist))
    sizes = groups.groupBy("least").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "least").select(F.col("node").alias("wid"), F.col("least").alias("kept_wid"), "group_size")


def merge_works(c: Catalog, duplicates: DataFrame) -> Catalog:
    """The catalogue with each group's links, ratings and editions under its kept work.

    Of the works rows, those of the other ids go. A merged work has each of its authors once.
    """
    ids = duplicates.select("wid", "kept_wid")

    def moved(df: DataFrame) -> DataFrame:
        return df.join(ids, "wid", "left").withColumn("wid", F.coalesce("kept_wid", "wid"))

    links = moved(c.work_authors)
    merged = links.where("kept_wid is not null").select("wid", "aid").distinct()
    return c.replace(
        works=c.works.join(ids.where("wid <> kept_wid"), "wid", "left_anti"),
        work_authors=links.where("kept_wid is null").select("wid", "aid").unionByName(merged),
        ratings=moved(c.ratings).select(c.ratings.columns),
        editions=moved(c.editions).select(c.editions.columns),
    )
