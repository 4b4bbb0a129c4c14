"""Ingestion jobs: read a batch and a stored catalogue, write a new snapshot.

The winning response documents feed every table, so a run parses them once
and stages them as Parquet (Variant kept) beside its output. The stored
snapshot is only read; the new one shares its files, so a batch writes no more
than its own rows.

Layout of a run folder ``out``::

    out/_staging/latest_documents.parquet   winning documents, parsed
    out/added/<table>.parquet               rows this batch adds
    out/snapshot/_parts                     the stored tables' files and the added ones
    out/rejects.parquet                     what the batch could not use
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import merge as M
from shelfwise.operators import normalize as N
from shelfwise.operators import reports
from shelfwise.operators.ingest import Ingestion
from shelfwise.schema import CATALOG_ORDER
from shelfwise.session import work_path
from shelfwise.sources import responses as R
from shelfwise.sources.snapshot import conform, extend_snapshot, run_concurrently, table_counts, write_table
from shelfwise.sources.tables import Catalog, read_batch, read_catalog, read_table, table_path


def stage_documents(spark: SparkSession, openlib: DataFrame, wiki: DataFrame, out: str) -> DataFrame:
    """Write the winning documents once, partitioned by endpoint, and read them back.

    Each typed source filters on one endpoint, which then prunes to that
    endpoint's files instead of scanning every document.
    """
    path = table_path(f"{out}/_staging", "latest_documents")
    R.latest_documents(openlib, wiki).write.mode("errorifexists").partitionBy("endpoint").parquet(path)
    return spark.read.parquet(path)


def staging(spark: SparkSession, out: str):
    """A materialize hook writing each shared intermediate once under ``out/_staging``."""

    def persist(name: str, df: DataFrame) -> DataFrame:
        path = table_path(f"{out}/_staging", name)
        df.write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)

    return persist


def prepare(spark: SparkSession, path: str, out: str, stored: Catalog | None = None, requests: DataFrame | None = None) -> Ingestion:
    batch = read_batch(spark, path)
    latest = stage_documents(spark, batch.openlib_responses, batch.wiki_responses, out)
    return Ingestion(
        requests if requests is not None else batch.work_requests,
        latest,
        stored or read_catalog(spark, path),
        materialize=staging(spark, out),
    )


def write_run(spark: SparkSession, ing: Ingestion, out: str, stored: str, tables=CATALOG_ORDER) -> DataFrame:
    """Write the rows added to ``tables``, the rejects, and a snapshot that extends that at ``stored``; return per-table counts.

    The shared intermediates are staged first; the tables and the reject
    report then write as concurrent jobs.
    """
    added_dir, snap_dir = f"{out}/added", f"{out}/snapshot"
    ing.stage_shared()

    def write_rejects() -> None:
        ing.rejects().write.mode("errorifexists").parquet(table_path(out, "rejects"))

    writes = [lambda name=name: write_table(conform(name, ing.addition(name)), added_dir, name) for name in tables]
    paths = run_concurrently([write_rejects, *writes])[1:]
    extend_snapshot(spark, stored, dict(zip(tables, paths, strict=True)), snap_dir)
    frames = [
        read_table(spark, added_dir, name).agg(F.count(F.lit(1)).alias("rows_added")).select(F.lit(name).alias("table_name"), "rows_added")
        for name in tables
    ]
    added = reduce(lambda a, b: a.unionByName(b), frames)
    if tuple(tables) != tuple(CATALOG_ORDER):
        return added
    totals = table_counts(spark, snap_dir, "rows_total")
    return added.join(totals, "table_name")


def ingest_catalog(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Ingest the batch at ``path`` into the catalogue stored there; write all eight tables.

    Returns (table_name, rows_added, rows_total) of the new snapshot.
    """
    out = out or work_path(spark, "ingest")
    return write_run(spark, prepare(spark, path, out), out, path)


def _ingest_one(spark: SparkSession, path: str, name: str, out: str | None) -> DataFrame:
    out = out or work_path(spark, f"ingest-{name}")
    write_run(spark, prepare(spark, path, out), out, path, tables=[name])
    return read_table(spark, f"{out}/added", name)


def ingest_works(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    return _ingest_one(spark, path, "works", out)


def ingest_authors(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    return _ingest_one(spark, path, "authors", out)


def ingest_work_authors(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    return _ingest_one(spark, path, "work_authors", out)


def ingest_bios(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    return _ingest_one(spark, path, "bios", out)


def ingest_ratings(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    return _ingest_one(spark, path, "ratings", out)


def ingest_editions(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    return _ingest_one(spark, path, "editions", out)


def ingest_digital_editions(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    return _ingest_one(spark, path, "digital_editions", out)


def ingest_physical_editions(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    return _ingest_one(spark, path, "physical_editions", out)


def ingest_rejects(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """The reject report of one batch, written beside the run's snapshot."""
    out = out or work_path(spark, "ingest-rejects")
    prepare(spark, path, out).rejects().write.mode("errorifexists").parquet(table_path(out, "rejects"))
    return spark.read.parquet(table_path(out, "rejects"))


def insert_if_absent(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """The works table merged with the batch's new works, written as a new snapshot."""
    out = out or work_path(spark, "merge-works")
    ing = prepare(spark, path, out)
    batch = ing.accepted.select("wid", "title", "first_publish_date", "request_pos")
    _, merged = M.insert_if_absent(ing.stored.works, batch, ["wid"], ["request_pos"])
    write_table(conform("works", merged), f"{out}/snapshot", "works")
    return read_table(spark, f"{out}/snapshot", "works")


def assign_surrogate_keys(spark: SparkSession, path: str) -> DataFrame:
    """(aid, source, bid) of the batch's new biographies."""
    batch = read_batch(spark, path)
    ing = Ingestion.from_batch(batch, read_catalog(spark, path))
    return ing.bio_keys().select("aid", "source", "bid")


# --- read-only views of the batch's documents --------------------------------------

def _latest(spark: SparkSession, path: str) -> DataFrame:
    batch = read_batch(spark, path)
    return R.latest_documents(batch.openlib_responses, batch.wiki_responses)


def latest_good_response(spark: SparkSession, path: str) -> DataFrame:
    batch = read_batch(spark, path)
    return R.latest_good_response(batch.openlib_responses, batch.wiki_responses)


def source_works(spark: SparkSession, path: str) -> DataFrame:
    return R.source_works(_latest(spark, path))


def source_authors(spark: SparkSession, path: str) -> DataFrame:
    return R.source_authors(_latest(spark, path))


def source_ratings(spark: SparkSession, path: str) -> DataFrame:
    return R.source_ratings(_latest(spark, path))


def source_editions(spark: SparkSession, path: str) -> DataFrame:
    return R.source_editions(_latest(spark, path))


def source_search_top_hit(spark: SparkSession, path: str) -> DataFrame:
    return R.source_search_top_hit(_latest(spark, path))


def source_page_extract(spark: SparkSession, path: str) -> DataFrame:
    return R.source_page_extract(_latest(spark, path))


def normalize_works(spark: SparkSession, path: str) -> DataFrame:
    return N.normalize_works(read_table(spark, path, "work_requests"), _latest(spark, path))


def explode_work_authors(spark: SparkSession, path: str) -> DataFrame:
    return N.explode_work_authors(read_table(spark, path, "work_requests"), _latest(spark, path))


def normalize_authors(spark: SparkSession, path: str) -> DataFrame:
    return N.normalize_authors(read_table(spark, path, "work_requests"), _latest(spark, path))


def extract_bio(spark: SparkSession, path: str) -> DataFrame:
    return N.extract_bio(_latest(spark, path))


def enrich_author_bio(spark: SparkSession, path: str) -> DataFrame:
    return N.enrich_author_bio(_latest(spark, path))


def unpivot_bio_sources(spark: SparkSession, path: str) -> DataFrame:
    return N.unpivot_bio_sources(_latest(spark, path))


def normalize_ratings(spark: SparkSession, path: str) -> DataFrame:
    return N.normalize_ratings(_latest(spark, path))


def apply_defaults(spark: SparkSession, path: str) -> DataFrame:
    return N.apply_defaults(_latest(spark, path))


def explode_edition_isbns(spark: SparkSession, path: str) -> DataFrame:
    return N.explode_edition_isbns(_latest(spark, path))


def clean_isbn10(spark: SparkSession, path: str) -> DataFrame:
    return N.clean_isbn10(N.explode_edition_isbns(_latest(spark, path))).select("wid", "entry_pos", "isbn_pos", "isbn10")


def classify_format(spark: SparkSession, path: str) -> DataFrame:
    return N.classify_format(_latest(spark, path))


def route_edition_subtypes(spark: SparkSession, path: str) -> DataFrame:
    routed = N.route_edition_subtypes(N.explode_edition_isbns(_latest(spark, path)))
    return routed.select("wid", "entry_pos", "isbn_pos", "isbn10", "subtype", "format")


def stale_ratings(spark: SparkSession, path: str, max_age_days: int = 30) -> DataFrame:
    """Catalogue works whose newest usable rating answer is missing or older than ``max_age_days``."""
    return reports.stale_ratings(read_catalog(spark, path), _latest(spark, path), max_age_days)
