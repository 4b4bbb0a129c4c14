"""API lookups that a batch needs and that no saved answer settles yet.

Each answer opens the next lookups: a work names its authors, an author's
name is searched, and a search hit names a page. So the list holds what can
be asked now; once all of it is answered, it is empty or has moved on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.ingest import Ingestion
from shelfwise.sources import responses as R
from shelfwise.sources.tables import Batch


def needed_lookups(ing: Ingestion) -> DataFrame:
    """(endpoint, request_key): every distinct lookup that the batch needs, answered or not."""
    names = ing.accepted_authors.where(F.length("name") > 0).select("name").distinct()
    pages = R.source_search_top_hit(ing.latest).join(names.withColumnRenamed("name", "request_key"), "request_key", "left_semi")
    wids = ing.accepted_wids.select("wid")
    lookups = {
        "works": ing.requests.select("request_key"),
        "ratings": wids,
        "editions": wids,
        "authors": ing.listings.select("aid"),
        "search": names,
        "extract": pages.select("title"),
    }
    every = [df.toDF("request_key").select(F.lit(endpoint).alias("endpoint"), "request_key") for endpoint, df in lookups.items()]
    return reduce(DataFrame.unionByName, every).distinct()


def open_lookups(ing: Ingestion, batch: Batch) -> DataFrame:
    """(endpoint, request_key, attempts, last_status) per needed lookup without a good answer."""
    key = ["endpoint", "request_key"]
    missing = needed_lookups(ing).join(ing.latest.select(*key), key, "left_anti")
    # Only rows of open lookups are compared with one another, which leaves out works polled all the time.
    tried = batch.openlib_responses.unionByName(batch.wiki_responses).join(missing, key, "left_semi").distinct()
    tried = tried.groupBy(*key).agg(F.count("*").alias("attempts"), F.max(F.struct("fetched_at", "status")).alias("last"))
    return missing.join(tried, key, "left").select(*key, F.coalesce("attempts", F.lit(0)).alias("attempts"), F.col("last.status").alias("last_status"))
