"""Word index over titles and author names, and searches in it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.tables import Catalog

#: Keys with more than one in this many rows are joined apart from the others; there can be no more of them than this.
HOT_SHARE = 1000


def terms(text: Column) -> Column:
    """The distinct words of a text: unbroken runs of letters, combining marks and decimal digits, in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0)), F.lower))


def join_by_key(rows: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Inner join of stored ``rows`` with ``facts``, which has one row per key, where few keys may hold most rows.

    The facts of such keys, at most ``HOT_SHARE``, go to the rows; only rows of the other keys are shuffled.
    """
    sizes = rows.groupBy(key).agg(F.count("*").alias("n"))
    hot = F.broadcast(sizes.where(F.col("n") * HOT_SHARE > rows.select(F.count("*")).scalar()).select(key))
    few = F.broadcast(facts.join(hot, key, "left_semi"))
    return rows.join(few, key).unionByName(rows.join(hot, key, "left_anti").join(facts, key))


def search_index(c: Catalog, persist: Callable[[str, DataFrame], DataFrame]) -> DataFrame:
    """(term, wid, in_title, in_author, n_works) per word and work that has it in a title or an author's name.

    ``n_works`` is the number of works with the word. ``persist`` stores the postings before they are counted.
    """
    works = c.works.select("wid").distinct()
    titles = c.works.select("wid", F.explode(terms(F.col("title"))).alias("term"), F.lit(True).alias("in_title"), F.lit(False).alias("in_author"))
    named = c.authors.select("aid", F.explode(terms(F.col("name"))).alias("term")).groupBy("aid").agg(F.collect_set("term").alias("terms"))
    linked = join_by_key(c.work_authors, named, "aid").join(works, "wid", "left_semi")
    names = linked.select("wid", F.explode("terms").alias("term"), F.lit(False).alias("in_title"), F.lit(True).alias("in_author"))
    postings = titles.unionByName(names).groupBy("term", "wid").agg(F.max("in_title").alias("in_title"), F.max("in_author").alias("in_author"))
    postings = persist("postings", postings)
    counts = postings.groupBy("term").agg(F.count("*").alias("n_works"))
    return join_by_key(postings, counts, "term").select("term", "wid", "in_title", "in_author", "n_works")


def find_works(index: DataFrame, words: str) -> DataFrame:
    """(wid, n_found, rarity) of works with any of ``words``; those with most words, then with the rarest, come first."""
    wanted = index.sparkSession.range(1).select(terms(F.lit(words))).first()[0]
    found = index.where(F.col("term").isin(wanted)).groupBy("wid").agg(F.count("*").alias("n_found"), F.sum(1 / F.col("n_works")).alias("rarity"))
    return found.orderBy(F.desc("n_found"), F.desc("rarity"), "wid")
