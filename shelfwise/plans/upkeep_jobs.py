"""Jobs that keep a stored catalogue in order: merge duplicates, refresh and compare rows, plan fetches, follow ratings.

Those that change the catalogue write a new snapshot under ``<out>/snapshot``, which
shares the tables that they don't touch, and return their report, read back from ``out``.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import bio_review, search_index
from shelfwise.operators import duplicates as D
from shelfwise.operators.compaction import compact
from shelfwise.operators.comparison import changed_lines
from shelfwise.operators.history import rating_history as history
from shelfwise.operators.lookups import open_lookups
from shelfwise.operators.refresh import REFRESHED, refresh
from shelfwise.plans.ingest_jobs import prepare, stage_documents, staging
from shelfwise.schema import BATCH_SCHEMAS, CATALOG_TABLES
from shelfwise.session import work_path
from shelfwise.sources import responses as R
from shelfwise.sources.copy_text import encode_rows
from shelfwise.sources.snapshot import replace_tables, run_concurrently, write_clustered, write_parts, write_table
from shelfwise.sources.tables import read_batch, read_catalog, read_table, table_parts, table_path


def merge_duplicate_works(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Merge works that share an ISBN, or an author and a title; return each merged id with the kept one."""
    out = out or work_path(spark, "merge-works")
    catalog = read_catalog(spark, path)
    D.duplicate_works(catalog, staging(spark, out)).write.mode("errorifexists").parquet(table_path(out, "merged"))
    merged = spark.read.parquet(table_path(out, "merged"))
    after = D.merge_works(catalog, merged)
    replace_tables(spark, path, {name: after.get(name) for name in D.MERGED}, f"{out}/snapshot")
    return merged


def refresh_catalog(spark: SparkSession, path: str, out: str | None = None, answers: str | None = None) -> DataFrame:
    """Give stored rows the values of the newest answers (in ``answers``, or beside the catalogue); return the changes."""
    out = out or work_path(spark, "refresh")
    batch = read_batch(spark, answers or path)
    latest = stage_documents(spark, batch.openlib_responses, batch.wiki_responses, out)
    catalog, changes = refresh(read_catalog(spark, path), latest, staging(spark, out))
    changes.write.mode("errorifexists").parquet(table_path(out, "changes"))
    replace_tables(spark, path, {name: catalog.get(name) for name in REFRESHED}, f"{out}/snapshot")
    return spark.read.parquet(table_path(out, "changes"))


def plan_next_fetches(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Every lookup that the batch still needs, with its attempts so far."""
    ing = prepare(spark, path, out or work_path(spark, "fetch-plan"))
    return open_lookups(ing, read_batch(spark, path))


def rating_history(spark: SparkSession, path: str) -> DataFrame:
    """Periods in which each work's rating stayed the same, from all saved polls."""
    return history(read_table(spark, path, "openlib_responses"))


def review_wiki_bios(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Encyclopedia biographies that probably describe someone else, with the reasons to think so."""
    batch = read_batch(spark, path)
    return bio_review.review_wiki_bios(stage_documents(spark, batch.openlib_responses, batch.wiki_responses, out or work_path(spark, "bio-review")))


def compact_response_log(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write the folder ``out``, which serves every job like ``path`` but has a shorter log; return that log.

    It holds the requests and the thinned-out log, and shares the files of the catalogue.
    """
    out = out or work_path(spark, "compacted")

    def write_log(name: str) -> None:
        log = read_table(spark, path, name)
        winners = staging(spark, out)(f"{name}-winners", R.latest_documents(log).select("request_key", "endpoint", "fetched_at", "body"))
        write_table(compact(log, winners), out, name)

    logs = [name for name in BATCH_SCHEMAS if name != "work_requests"]
    run_concurrently([lambda name=name: write_log(name) for name in logs] + [lambda: write_table(read_table(spark, path, "work_requests"), out, "work_requests")])
    write_parts(spark, out, table_parts(spark, path))
    return reduce(DataFrame.unionByName, [read_table(spark, out, name) for name in logs])


def table_lines(spark: SparkSession, parts: dict[str, Counter]) -> DataFrame:
    """(table_name, line): every row of the datasets in ``parts`` as a line of COPY text."""
    lines = spark.range(0).selectExpr("'' as table_name", "'' as line")
    for name, paths in parts.items():
        if paths:
            rows = read_table(spark, "", name, {name: list(paths.elements())})
            lines = lines.unionByName(encode_rows(rows, name).select(F.lit(name).alias("table_name"), "line"))
    return lines


def compare_snapshots(spark: SparkSession, before: str, after: str, out: str | None = None) -> DataFrame:
    """Write and return the rows that the snapshots ``before`` and ``after`` hold a different number of times.

    Datasets that both share are the same on either side, so their rows are only read to count those that differ elsewhere.
    """
    out = out or work_path(spark, "comparison")
    old, new = [{name: Counter(paths) for name, paths in table_parts(spark, base).items()} for base in (before, after)]
    both = {name: old[name] & new[name] for name in CATALOG_TABLES}
    only = lambda parts: table_lines(spark, {name: parts[name] - both[name] for name in CATALOG_TABLES})
    changes = changed_lines(only(old), only(new), table_lines(spark, both) if any(both.values()) else None)
    changes.write.mode("errorifexists").parquet(table_path(out, "changes"))
    return spark.read.parquet(table_path(out, "changes"))


def build_search_index(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write the word index of titles and authors' names, in order of words, so that a search reads little of it."""
    out = out or work_path(spark, "search-index")
    index = search_index.search_index(read_catalog(spark, path), staging(spark, out))
    return spark.read.parquet(write_clustered(index, out, "search_index", ("term", "wid")))
