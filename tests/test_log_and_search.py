"""Compacted logs, fetch figures, doubtful biographies, snapshot changes and the word index against plain Python."""

from __future__ import annotations

import tempfile
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

import plain_upkeep as plain
from conftest import as_multiset, assert_same_bag
from sequential_loader import load
from shelfwise.operators import bio_review, search_index
from shelfwise.plans import export, ingest_jobs, upkeep_jobs
from shelfwise.schema import CATALOG_TABLES, RESPONSE_SCHEMA
from shelfwise.sources import responses as R
from shelfwise.sources.snapshot import extend_snapshot, write_catalog
from shelfwise.sources.tables import Catalog, read_catalog, table_path
from shelfwise.streaming import fetch_monitor

FOLDERS = pytest.mark.parametrize("folder_name", ["sf001", "odd"])


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"


def catalog_of(spark, **rows) -> Catalog:
    return Catalog(**{name: spark.createDataFrame(rows.get(name, []), t.schema) for name, t in CATALOG_TABLES.items()})


def responses_of(spark, rows):
    return spark.createDataFrame([(k, e, t.replace(tzinfo=timezone.utc), s, b) for k, e, t, s, b in rows], RESPONSE_SCHEMA)


@FOLDERS
def test_compacted_log_serves_every_job_alike(spark, request, folder_name):
    folder, out = request.getfixturevalue(folder_name), fresh()
    want = plain.kept_responses(folder)
    assert_same_bag(upkeep_jobs.compact_response_log(spark, folder, out), want)
    if folder_name == "odd":
        assert_same_bag(upkeep_jobs.compact_response_log(spark, out), want)
        return
    for job in (ingest_jobs.latest_good_response, upkeep_jobs.plan_next_fetches, upkeep_jobs.refresh_catalog, ingest_jobs.ingest_catalog):
        assert as_multiset(job(spark, out).collect()) == as_multiset(job(spark, folder).collect())
    periods = [upkeep_jobs.rating_history(spark, f).drop("n_answers").collect() for f in (out, folder)]
    assert as_multiset(periods[0]) == as_multiset(periods[1])


@FOLDERS
def test_fetch_figures_of_a_stream_in_small_batches_with_a_restart(spark, request, folder_name):
    folder, logs, out = request.getfixturevalue(folder_name), fresh(), fresh()
    openlib, wiki = [spark.read.schema(RESPONSE_SCHEMA).parquet(table_path(folder, f"{name}_responses")) for name in ("openlib", "wiki")]
    openlib.repartition(3).write.parquet(f"{logs}/openlib")
    wiki.write.parquet(f"{logs}/wiki")
    run = lambda: fetch_monitor.monitor_fetches(spark, folder, out, f"{logs}/openlib", f"{logs}/wiki", files_per_trigger=2)
    first = plain.hourly_figures(load(folder, "openlib_responses") + load(folder, "wiki_responses"))
    assert_same_bag(run(), first)
    # Rows that came before arrive again, with one much older than all others.
    late = [("w", "works", datetime(2001, 1, 1, 5, 59, 59), 503, None)]
    responses_of(spark, late).unionByName(openlib.limit(50)).write.mode("append").parquet(f"{logs}/openlib")
    assert_same_bag(run(), [*first, ("works", datetime(2001, 1, 1, 5), 1, 0, 0, 1, 0)])


@FOLDERS
def test_doubtful_bios_of_stored_answers(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    assert_same_bag(upkeep_jobs.review_wiki_bios(spark, folder), plain.doubtful_bios(folder))


def test_reasons_to_doubt_a_page(spark):
    """Made-up authors, pages and texts."""
    at = datetime(2026, 3, 1)
    cases = {
        "Ann  Lee": ("ann lee (poet)", "A poet.", []),
        "Bo": ("Bo (a) b)", "x", []),
        "Cy": ("Cy )", "x", ["other_name"]),
        "Di": ("Di (Disambiguation)", "x", ["disambiguation"]),
        "Ed": ("Ed", "Ed  May refer to: \nEd Smith", ["disambiguation"]),
        "Flo": ("Flo", "A singer.\nFlo may refer to:", []),
        "José": ("Jose", "x", ["other_name"]),
        "Gus": ("Gus (actor)", "", []),
        "Hal": ("Both", "x", ["other_name", "shared_page"]),
        "both": ("Both", "x", ["shared_page"]),
    }
    rows = []
    for name, (page, text, _) in cases.items():
        rows += [(f"id of {name}", "authors", at, 200, f'{{"name": "{name}"}}'), (name, "search", at, 200, f'{{"query": {{"search": [{{"title": "{page}"}}]}}}}')]
        text = text.replace("\n", "\\n")
        rows += [(page, "extract", at, 200, f'{{"query": {{"pages": {{"1": {{"extract": "{text}"}}}}}}}}')] * 2
    found = bio_review.review_wiki_bios(R.latest_documents(responses_of(spark, rows))).collect()
    assert {(r.name, r.page_title, r.reason) for r in found} == {(n, page, reason) for n, (page, _, reasons) in cases.items() for reason in reasons}


@FOLDERS
def test_changes_between_snapshots(spark, request, folder_name):
    """One snapshot shares files with the stored one and repeats some of its rows; the other stands alone."""
    folder, out = request.getfixturevalue(folder_name), fresh()
    c = read_catalog(spark, folder)
    c.works.limit(5).unionByName(catalog_of(spark, works=[("new", None, "")]).works).write.parquet(f"{out}/more")
    extend_snapshot(spark, folder, {"works": f"{out}/more"}, f"{out}/shared")
    write_catalog(c.replace(works=c.works.where("title is not null"), bios=c.bios.limit(0)), f"{out}/alone")
    lines = lambda path: Counter((r.table_name, r.line) for r in export.dump_lines(read_catalog(spark, path)).collect())
    shared, alone = f"{out}/shared", f"{out}/alone"
    held = {f: lines(f) for f in (folder, shared, alone)}
    for before, after in ((folder, shared), (shared, folder), (alone, shared), (folder, folder)):
        a, b = held[before], held[after]
        want = [(*k, a[k], b[k]) for k in a.keys() | b.keys() if a[k] != b[k]]
        assert bool(want) == (before != after)
        assert_same_bag(upkeep_jobs.compare_snapshots(spark, before, after), want)


@FOLDERS
def test_word_index_of_the_stored_catalogue(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    assert_same_bag(upkeep_jobs.build_search_index(spark, folder), plain.search_index(*(load(folder, t) for t in ("works", "authors", "work_authors"))))


def test_words_and_searches(spark, monkeypatch):
    """Made-up titles and names, with few keys hot and then with all of them."""
    works = [(f"w{i}", f"The {i % 7} café_CAFÉ é x²½", None) for i in range(40)] + [("w1", "Ночь 夜 ٣", None), ("w2", None, None), ("w3", " ,", None), ("rare", "Moby-Dick", None)]
    authors = [("hot", "The Author"), ("hot", "O'Neil"), ("cold", "Dick"), ("none", None)]
    links = [(f"w{i}", "hot") for i in range(30)] + [("w5", "hot"), ("w9", "cold"), ("gone", "cold"), ("w9", "unknown"), ("w9", "none")]
    c = catalog_of(spark, works=works, authors=authors, work_authors=links)
    want = plain.search_index(*([r.asDict() for r in c.get(t).collect()] for t in ("works", "authors", "work_authors")))
    for share in (2, 1000):
        monkeypatch.setattr(search_index, "HOT_SHARE", share)
        index = search_index.search_index(c, lambda name, df: df)
        assert_same_bag(index, want)
    assert [r.wid for r in search_index.find_works(index, "DICK, moby!").collect()] == ["rare", "w9"]
    assert search_index.find_works(index, "?").count() == 0
    assert search_index.search_index(catalog_of(spark), lambda name, df: df).count() == 0
