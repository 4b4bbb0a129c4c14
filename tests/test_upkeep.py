"""Duplicates, rating history, refreshes, fetch plans and dumps against plain Python on made-up and stored rows."""

from __future__ import annotations

import json
import random
import tempfile
from datetime import datetime, timedelta, timezone

import pytest

import plain_upkeep as plain
from conftest import as_multiset, assert_same_bag, duck, norm_rows
from sequential_loader import load
from shelfwise.operators import duplicates, history, reports
from shelfwise.plans import export, restore, upkeep_jobs
from shelfwise.schema import CATALOG_TABLES, RESPONSE_SCHEMA
from shelfwise.sources.tables import Catalog, read_catalog

FOLDERS = pytest.mark.parametrize("folder_name", ["sf001", "odd"])


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"


def catalog_of(spark, **rows) -> Catalog:
    return Catalog(**{name: spark.createDataFrame(rows.get(name, []), t.schema) for name, t in CATALOG_TABLES.items()})


def persist_in(spark):
    folder = fresh()

    def persist(name, df):
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    return persist


def test_duplicates_over_long_chains_and_a_hot_author(spark):
    """Made-up works: a chain of 150 that share an ISBN two by two, and 200 of one author with few titles."""
    draw = random.Random(2)
    ids = [f"OL{n}W" for n in draw.sample(range(10_000), 400)]
    works = [(w, f" Title  {draw.randrange(25)}" if 150 <= i < 350 else f"t{i}" if i % 3 else None, None) for i, w in enumerate(ids)]
    works += [works[0], (ids[360], "title 1 ", None), (ids[361], "  ", None), (ids[362], "", None)]
    editions = [(f"{i:09d}X", ids[i + k], None) for i in range(149) for k in (0, 1)] + [("12345678x", ids[1], None), ("12345678x", ids[390], None), ("000000000X", "OL0W", None)]
    links = [(w, "hot") for w in ids[150:364]] + [("OL0W", "hot"), (ids[150], "hot"), (ids[0], "a"), (ids[1], "a"), (ids[2], "b"), (ids[399], "c"), (ids[399], "c")]
    ratings = [(i, w, 1, None) for i, w in enumerate(ids)]
    c = catalog_of(spark, works=works, editions=editions, work_authors=links, ratings=ratings)
    rows = {t: [r.asDict() for r in c.get(t).collect()] for t in ("works", "work_authors", "editions")}
    want = plain.groups(rows["works"], rows["work_authors"], rows["editions"])
    merged = persist_in(spark)("merged", duplicates.duplicate_works(c, persist_in(spark)))
    assert {tuple(r) for r in merged.collect()} == want and max(r[2] for r in want) >= 150

    kept = {w: k for w, k, _ in want}
    after = duplicates.merge_works(c, merged)
    assert as_multiset(after.works.collect()) == as_multiset(r for r in works if kept.get(r[0], r[0]) == r[0])
    assert as_multiset(after.editions.collect()) == as_multiset((i, kept.get(w, w), d) for i, w, d in editions)
    assert as_multiset(after.ratings.collect()) == as_multiset((i, kept.get(w, w), n, a) for i, w, n, a in ratings)
    moved = {(kept[w], a) for w, a in links if w in kept}
    assert as_multiset(after.work_authors.collect()) == as_multiset([*moved, *(link for link in links if link[0] not in kept)])


@FOLDERS
def test_merging_stored_duplicates(spark, request, folder_name):
    folder, out = request.getfixturevalue(folder_name), fresh()
    want = plain.groups(*(load(folder, t) for t in ("works", "work_authors", "editions")))
    assert_same_bag(upkeep_jobs.merge_duplicate_works(spark, folder, out), want)
    before, after = read_catalog(spark, folder), read_catalog(spark, f"{out}/snapshot")
    for name in ("editions", "ratings", "authors", "bios", "digital_editions", "physical_editions"):
        assert before.get(name).count() == after.get(name).count()
    assert after.works.select("wid").distinct().count() == before.works.select("wid").distinct().count() - sum(w != k for w, k, _ in want)


def test_rating_history_of_a_work_polled_all_the_time(spark):
    """Made-up answers: one work polled every few minutes for weeks, with values that stay for days or change at once."""
    draw, start = random.Random(5), datetime(2026, 3, 1)
    rows, value = [], (1, 4.5)
    for i in range(3_000):
        if draw.random() < 0.01 or 1000 < i < 1100:
            value = (draw.choice([1, 2, None]), draw.choice([4.5, 4.504, None, 3]))
        at = start + timedelta(minutes=7 * i)
        rows.append(("hot", "ratings", at, 200, json.dumps({"summary": {"count": value[0], "average": value[1]}})))
        if i % 50 == 0:
            rows += [rows[-1], ("hot", "ratings", at, 200, '{"summary": {"count": 9}}'), ("hot", "ratings", at, 500, None)]
            rows.append(("hot", "ratings", at + timedelta(seconds=1), 200, '{"summary": {"count": "many"}}'))
    rows += [(f"w{i % 40}", "ratings", start + timedelta(hours=draw.randrange(900)), 200, f'{{"summary": {{"count": {draw.randrange(2)}}}}}') for i in range(300)]
    rows += [("w0", "works", start, 200, "{}"), ("w0 ", "ratings", start, 200, '{"summary": {}}')]
    draw.shuffle(rows)
    table = spark.createDataFrame([(k, e, t.replace(tzinfo=timezone.utc), s, b) for k, e, t, s, b in rows], RESPONSE_SCHEMA)
    want = plain.history([dict(zip(RESPONSE_SCHEMA.names, r, strict=True)) for r in rows])
    for unit in ("hour", "month"):
        assert_same_bag(history.rating_history(table, unit), want)


@FOLDERS
def test_rating_history_of_stored_answers(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    assert_same_bag(upkeep_jobs.rating_history(spark, folder), plain.history(load(folder, "openlib_responses")))


@FOLDERS
def test_refresh(spark, request, folder_name):
    folder, out = request.getfixturevalue(folder_name), fresh()
    changes, tables = plain.refreshed(folder)
    assert changes
    assert_same_bag(upkeep_jobs.refresh_catalog(spark, folder, out), changes)
    after = read_catalog(spark, f"{out}/snapshot")
    for name, rows in tables.items():
        assert_same_bag(after.get(name), rows)
    assert_same_bag(after.editions, read_catalog(spark, folder).editions.collect())
    assert upkeep_jobs.refresh_catalog(spark, f"{out}/snapshot", answers=folder).count() == 0


@FOLDERS
def test_open_lookups(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    assert_same_bag(upkeep_jobs.plan_next_fetches(spark, folder), plain.open_lookups(folder))


@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
def test_editions_by_year(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    assert_same_bag(reports.editions_by_year(read_catalog(spark, folder)), duck(folder, reports.EDITIONS_BY_YEAR_SQL))


def test_years_in_odd_dates(spark):
    dates = {"c1987": 1987, "[1987]": 1987, "06/05/1987": 1987, "12345 1987": 1987, "0000": 0, "x9999y1": 9999, "12345": None, "١٩٨٧": None, "": None, None: None, "19871988": None, "1\n1999": 1999}
    c = catalog_of(spark, editions=[(str(i), "w", d) for i, d in enumerate(dates)])
    got = {r.year: (r.n_editions, r.n_works, r.n_digital) for r in reports.editions_by_year(c).collect()}
    years = list(dates.values())
    assert got == {y: (years.count(y), 1, 0) for y in years}


@FOLDERS
def test_exported_script_restores_the_same_rows(spark, request, folder_name):
    folder, out = request.getfixturevalue(folder_name), fresh()
    lines = export.export_catalog_dump(spark, folder, out).collect()
    restore.restore_catalog_dump(spark, f"{out}/script", f"{out}/restored")
    before, after = read_catalog(spark, folder), read_catalog(spark, f"{out}/restored/snapshot")
    for name in CATALOG_TABLES:
        assert as_multiset(before.get(name).collect()) == as_multiset(after.get(name).collect())
    script = [r.value for r in spark.read.option("lineSep", "\n").text(f"{out}/script").collect()]
    assert not {r.line for r in lines} - set(script)
    tops = [f"{before.bios.agg({'bid': 'max'}).first()[0]}, true", f"{before.ratings.agg({'rid': 'max'}).first()[0]}, true"]
    assert all(any("setval" in s and top in s for s in script) for top in tops)


def test_exported_values_are_escaped(spark):
    """Made-up texts with every character that COPY text treats on its own."""
    texts = [None, "", "\\N", "\\", "a\tb\nc\rd", "\\t", "\b\f\v", "COPY works (wid) FROM stdin;", "\\.", "é x"]
    c = catalog_of(spark, bios=[("a", i, t, "OpenLib") for i, t in enumerate(texts)], ratings=[])
    lines = {r.line.split("\t")[1]: r.line for r in export.dump_lines(c).collect()}
    assert lines["0"] == "a\t0\t\\N\tOpenLib" and lines["2"] == "a\t2\t\\\\N\tOpenLib" and lines["4"] == "a\t4\ta\\tb\\nc\\rd\tOpenLib"
    out = fresh()
    export.dump_script(c).write.option("lineSep", "\n").text(out)
    restored = restore.decode_script(spark, out, fresh())
    assert norm_rows(restored.bios.orderBy("bid").collect()) == [("a", i, t, "OpenLib") for i, t in enumerate(texts)]
    assert restored.works.count() == 0
