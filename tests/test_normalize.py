"""Document-to-row transforms against plain-Python readings of the same documents."""

from __future__ import annotations

import re

import pytest

from conftest import as_multiset, spark_rows
from sequential_loader import KEYWORDS, first_extract, is_int, last_segment, latest_good, load, string, summary_values, top_hit
from shelfwise.operators import normalize as N
from shelfwise.sources import responses as R
from shelfwise.sources.tables import read_batch, read_table

LOADER_ISBN = re.compile(r"[0-9]{9}[0-9Xx]")


@pytest.fixture(scope="module")
def docs(odd):
    best = latest_good(load(odd, "openlib_responses") + load(odd, "wiki_responses"))
    return {k: v[1] for k, v in best.items()}


@pytest.fixture(scope="module")
def latest(spark, odd):
    batch = read_batch(spark, odd)
    df = R.latest_documents(batch.openlib_responses, batch.wiki_responses).cache()
    yield df
    df.unpersist()


def of(docs, endpoint):
    return [(k, d) for (k, e), d in docs.items() if e == endpoint]


def author_keys(d):
    authors = d.get("authors")
    if not isinstance(authors, list):
        return None
    return [string(e["author"].get("key")) if isinstance(e, dict) and isinstance(e.get("author"), dict) else None for e in authors]


def test_source_works(latest, docs):
    want = [(k, string(d.get("key")), string(d.get("title")), string(d.get("first_publish_date")), author_keys(d)) for k, d in of(docs, "works")]
    assert as_multiset(spark_rows(R.source_works(latest))) == as_multiset(want)


def test_search_and_extract(latest, docs):
    hits = [(k, top_hit(d)) for k, d in of(docs, "search") if top_hit(d) is not None]
    assert as_multiset(spark_rows(R.source_search_top_hit(latest))) == as_multiset(hits)
    extracts = [(k, first_extract(d)) for k, d in of(docs, "extract") if first_extract(d)]
    assert as_multiset(spark_rows(R.source_page_extract(latest))) == as_multiset(extracts)


def test_works_and_author_links(spark, odd, latest, docs):
    requests = load(odd, "work_requests")
    works = dict(of(docs, "works"))
    norm, links = [], []
    for r in requests:
        d = works.get(r["request_key"])
        if d is None:
            continue
        wid = last_segment(string(d.get("key"))) or ""
        norm.append((r["request_pos"], r["request_key"], wid, string(d.get("title")), string(d.get("first_publish_date"))))
        for pos, key in enumerate(author_keys(d) or []):
            if key is not None and (last_segment(key), "authors") in docs:
                links.append((r["request_pos"], pos, wid, last_segment(key)))
    req = read_table(spark, odd, "work_requests")
    assert as_multiset(spark_rows(N.normalize_works(req, latest))) == as_multiset(norm)
    assert as_multiset(spark_rows(N.explode_work_authors(req, latest))) == as_multiset(links)
    names = {aid: string(docs[(aid, "authors")].get("name")) for _, _, _, aid in links}
    assert as_multiset(spark_rows(N.normalize_authors(req, latest))) == as_multiset(names.items())


def own_bio(bio):
    if isinstance(bio, str):
        return bio
    return string(bio.get("value")) if isinstance(bio, dict) else None


def wiki_bio(docs, name):
    sd = docs.get((name, "search"))
    title = top_hit(sd) if sd is not None else None
    ed = docs.get((title, "extract")) if title is not None else None
    return first_extract(ed) if ed is not None else None


def test_bios(latest, docs):
    authors = of(docs, "authors")
    assert as_multiset(spark_rows(N.extract_bio(latest))) == as_multiset([(k, own_bio(d.get("bio"))) for k, d in authors])
    named = [(k, string(d.get("name"))) for k, d in authors if string(d.get("name")) is not None]
    enriched = [(k, n, wiki_bio(docs, n) or None) for k, n in named]
    assert as_multiset(spark_rows(N.enrich_author_bio(latest))) == as_multiset(enriched)
    rows = []
    for k, d in authors:
        if own_bio(d.get("bio")):
            rows.append((k, "OpenLib", own_bio(d.get("bio"))))
        name = string(d.get("name"))
        text = wiki_bio(docs, name) if name is not None else None
        if text:
            rows.append((k, "Wikipedia", text))
    assert as_multiset(spark_rows(N.unpivot_bio_sources(latest))) == as_multiset(rows)


def test_ratings(latest, docs):
    full, counts = [], []
    for k, d in of(docs, "ratings"):
        s = d.get("summary")
        ok, cnt, avg = summary_values(s)
        if ok:
            full.append((k, cnt, avg))
        if isinstance(s, dict):
            c = s.get("count", 0) if "count" in s else 0
            if "count" not in s or s["count"] is None or (is_int(c) and -(2**31) <= c < 2**31):
                counts.append((k, None if "count" in s and s["count"] is None else c))
    assert as_multiset(spark_rows(N.normalize_ratings(latest))) == as_multiset(full)
    assert as_multiset(spark_rows(N.apply_defaults(latest))) == as_multiset(counts)


def test_edition_occurrences(latest, docs):
    occ, formats = [], set()
    for k, d in of(docs, "editions"):
        entries = d.get("entries")
        if not isinstance(entries, list):
            continue
        for ep, e in enumerate(entries):
            if not isinstance(e, dict):
                continue
            fmt = string(e.get("physical_format"))
            if fmt is not None:
                formats.add(fmt)
            if isinstance(e.get("isbn_10"), list):
                for ip, c in enumerate(e["isbn_10"]):
                    occ.append((k, ep, ip, string(c), string(e.get("publish_date")), fmt))
    exploded = N.explode_edition_isbns(latest)
    assert as_multiset(spark_rows(exploded)) == as_multiset(occ)
    clean = [(w, ep, ip, c.upper()) for w, ep, ip, c, _, _ in occ if c is not None and LOADER_ISBN.fullmatch(c)]
    assert as_multiset(spark_rows(N.clean_isbn10(exploded).select("wid", "entry_pos", "isbn_pos", "isbn10"))) == as_multiset(clean)

    def klass(f):
        return None if f == "" else "digital" if any(w in f.lower() for w in KEYWORDS) else "physical"

    assert as_multiset(spark_rows(N.classify_format(latest))) == as_multiset([(f, klass(f)) for f in formats])
    routed = [
        (w, ep, ip, c.upper(), klass(f), f)
        for w, ep, ip, c, _, f in occ
        if c is not None and LOADER_ISBN.fullmatch(c) and f
    ]
    got = N.route_edition_subtypes(exploded).select("wid", "entry_pos", "isbn_pos", "isbn10", "subtype", "format")
    assert as_multiset(spark_rows(got)) == as_multiset(routed)
