"""Ingestion rules on a small batch of made-up API answers, one case per rule."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

from shelfwise.operators.ingest import Ingestion
from shelfwise.schema import BATCH_SCHEMAS, CATALOG_TABLES
from shelfwise.sources import responses as R
from shelfwise.sources.tables import Catalog

T0 = datetime(2026, 3, 1, 12, 0, 0)


def at(minutes: int) -> datetime:
    return T0.replace(minute=minutes)


def work(wid, title, authors, date=None):
    doc = {"key": f"/works/{wid}", "title": title, "authors": [{"author": {"key": f"/authors/{a}"}} for a in authors]}
    if date is not None:
        doc["first_publish_date"] = date
    return json.dumps(doc)


def build(spark):
    # Made-up answers of the book and encyclopedia APIs, covering one rule each.
    openlib = [
        ("W1", "works", at(1), 200, work("W1", "First", ["A1", "A2", "A3", "A4", "A5"], "1987")),
        ("W2", "works", at(1), 200, work("W2", "Second", ["A1"])),
        ("W3", "works", at(1), 500, None),
        ("W3", "works", at(2), 200, '{"key": "/works/W3", "title": "Thi'),
        ("W3", "works", at(3), 200, work("W3", "Third", [])),
        ("A1", "authors", at(1), 200, json.dumps({"name": "Ann", "bio": "text A1"})),
        ("A2", "authors", at(1), 404, '{"error": "notfound"}'),
        ("A3", "authors", at(1), 200, '{"name": "Broken'),
        ("A4", "authors", at(1), 200, "{}"),
        ("A5", "authors", at(1), 200, json.dumps({"name": "Bo", "bio": {"type": "/type/text"}})),
        ("W1", "ratings", at(1), 200, json.dumps({"summary": {"average": 3.625}})),
        ("W2", "ratings", at(1), 200, json.dumps({"summary": {"average": 10.0, "count": 5}})),
        ("W1", "editions", at(1), 200, json.dumps({"entries": [
            {"isbn_10": ["0000000001"], "physical_format": "audio cd", "publish_date": "May 1990"},
            {"isbn_10": ["123456789x", "123-456789", None], "physical_format": "Epub"},
            {"publish_date": "no isbn here"},
        ]})),
        ("W2", "editions", at(1), 200, json.dumps({"entries": [{"isbn_10": ["0000000001"], "physical_format": "Hardcover"}]})),
    ]
    wiki = [
        ("Ann", "search", at(1), 200, json.dumps({"query": {"search": [{"title": "Ann (writer)"}, {"title": "Ann"}]}})),
        ("Ann (writer)", "extract", at(1), 200, json.dumps({"query": {"pages": {"9": {"extract": "  intro\n"}}}})),
        ("Bo", "search", at(1), 200, json.dumps({"query": {"search": []}})),
    ]
    requests = [(0, "W1"), (1, "W2"), (2, "W3"), (3, "W4")]
    empty = Catalog(**{name: spark.createDataFrame([], t.schema) for name, t in CATALOG_TABLES.items()})
    ol = spark.createDataFrame(openlib, BATCH_SCHEMAS["openlib_responses"])
    wk = spark.createDataFrame(wiki, BATCH_SCHEMAS["wiki_responses"])
    req = spark.createDataFrame(requests, BATCH_SCHEMAS["work_requests"])
    return Ingestion(req, R.latest_documents(ol, wk), empty)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_each_rule(spark):
    ing = build(spark)
    assert rows(ing.works()) == sorted([("W1", "First", "1987"), ("W2", "Second", None), ("W3", "Third", None)], key=repr)
    assert rows(ing.authors()) == [("A1", "Ann"), ("A5", "Bo")]
    assert rows(ing.work_authors()) == sorted([("W1", "A1"), ("W1", "A5"), ("W2", "A1")], key=repr)
    assert rows(ing.bios()) == [("A1", 1, "text A1", "OpenLib"), ("A1", 2, "intro", "Wikipedia")]
    assert rows(ing.ratings()) == [(1, "W1", 0, Decimal("3.63"))]
    assert rows(ing.editions()) == [("0000000001", "W1", "May 1990"), ("123456789X", "W1", None)]
    assert rows(ing.digital_editions()) == [("0000000001", "audio cd")]
    assert rows(ing.physical_editions()) == [("0000000001", "Hardcover"), ("123456789X", "Epub")]
    assert set(map(tuple, ing.rejects().collect())) == {
        ("request", "W4", "no_response"),
        ("author", "A2", "no_response"),
        ("author", "A3", "no_response"),
        ("author", "A4", "invalid"),
        ("rating", "W2", "invalid"),
        ("rating", "W3", "no_response"),
        ("edition", "W3", "no_response"),
        ("isbn", "123-456789", "invalid"),
        ("isbn", None, "invalid"),
    }
