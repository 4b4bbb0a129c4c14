"""A plain-Python, one-request-at-a-time loader that tests compare ingestion with.

It walks requests in order and applies the first-wins rules directly, so it is
slow but easy to check by eye. Only tests use it.
"""

from __future__ import annotations

import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

KEYWORDS = ("audio", "digital", "ebook", "electronic")
LOADER_ISBN = re.compile(r"[0-9]{9}[0-9Xx]")


def load(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def parse_object(body):
    if body is None:
        return None
    try:
        doc = json.loads(body, parse_float=Decimal)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def latest_good(rows: list[dict]) -> dict:
    best: dict = {}
    for r in rows:
        if r["status"] != 200:
            continue
        doc = parse_object(r["body"])
        if doc is None:
            continue
        k = (r["request_key"], r["endpoint"])
        rank = (r["fetched_at"], r["body"])
        if k not in best or rank > best[k][0]:
            best[k] = (rank, doc, r)
    return best


def last_segment(key):
    return key.rsplit("/", 1)[-1] if isinstance(key, str) else None


def string(v):
    return v if isinstance(v, str) else None


def is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def first_extract(doc):
    pages = doc.get("query", {}).get("pages") if isinstance(doc.get("query"), dict) else None
    if not isinstance(pages, dict) or not pages:
        return None
    page = next(iter(pages.values()))
    text = page.get("extract") if isinstance(page, dict) else None
    return text.strip() if isinstance(text, str) else None


def top_hit(doc):
    q = doc.get("query")
    hits = q.get("search") if isinstance(q, dict) else None
    if not isinstance(hits, list) or not hits or not isinstance(hits[0], dict):
        return None
    return string(hits[0].get("title"))


def summary_values(summary):
    """(ok, cnt, avg) for a rating summary."""
    if not isinstance(summary, dict):
        return False, None, None
    if "count" not in summary:
        cnt = 0
    elif summary["count"] is None:
        cnt = None
    elif is_int(summary["count"]) and -(2**31) <= summary["count"] < 2**31:
        cnt = summary["count"]
    else:
        return False, None, None
    avg = summary.get("average")
    if avg is not None:
        if not (is_int(avg) or isinstance(avg, Decimal)):
            return False, None, None
        avg = Decimal(avg).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        if abs(avg) > Decimal("9.99"):
            return False, None, None
    return True, cnt, avg


def ingest(folder: str) -> dict[str, list[tuple]]:
    requests = sorted(load(folder, "work_requests"), key=lambda r: r["request_pos"])
    best = latest_good(load(folder, "openlib_responses") + load(folder, "wiki_responses"))
    doc = {k: v[1] for k, v in best.items()}
    stored = {t: load(folder, t) for t in ("works", "authors", "work_authors", "bios", "ratings", "editions", "digital_editions", "physical_editions")}
    out: dict[str, list[tuple]] = {t: [] for t in stored}
    rejects: set[tuple] = set()

    known_wids = {r["wid"] for r in stored["works"]}
    accepted = []
    for req in requests:
        d = doc.get((req["request_key"], "works"))
        if d is None:
            rejects.add(("request", req["request_key"], "no_response"))
            continue
        wid, title, date = last_segment(string(d.get("key"))), string(d.get("title")), string(d.get("first_publish_date"))
        if not (wid and len(wid) <= 20 and title is not None and len(title) <= 255 and (date is None or len(date) <= 50)):
            rejects.add(("request", req["request_key"], "invalid"))
            continue
        accepted.append((req["request_pos"], wid, d))
        if wid not in known_wids:
            known_wids.add(wid)
            out["works"].append((wid, title, date))

    known_aids = {r["aid"] for r in stored["authors"]}
    known_links = {(r["wid"], r["aid"]) for r in stored["work_authors"]}
    author_order: list[str] = []
    seen_authors: set[str] = set()
    for _, wid, d in accepted:
        authors = d.get("authors")
        if not isinstance(authors, list):
            continue
        for e in authors:
            a = e.get("author") if isinstance(e, dict) else None
            key = string(a.get("key")) if isinstance(a, dict) else None
            if key is None:
                continue
            aid = last_segment(key)
            ad = doc.get((aid, "authors"))
            if ad is None:
                rejects.add(("author", aid, "no_response"))
                continue
            name = string(ad.get("name"))
            if name is None or len(name) > 255:
                rejects.add(("author", aid, "invalid"))
                continue
            if aid not in seen_authors:
                seen_authors.add(aid)
                author_order.append(aid)
            if aid not in known_aids:
                known_aids.add(aid)
                out["authors"].append((aid, name))
            if (wid, aid) not in known_links:
                known_links.add((wid, aid))
                out["work_authors"].append((wid, aid))

    known_bios = {(r["aid"], r["source"]) for r in stored["bios"]}
    bid = max([r["bid"] for r in stored["bios"]], default=0)
    for aid in author_order:
        ad = doc[(aid, "authors")]
        bio = ad.get("bio")
        texts = []
        own = bio if isinstance(bio, str) else string(bio.get("value")) if isinstance(bio, dict) else None
        texts.append(("OpenLib", own))
        wiki = None
        sd = doc.get((ad["name"], "search"))
        title = top_hit(sd) if sd is not None else None
        if title is not None:
            ed = doc.get((title, "extract"))
            wiki = first_extract(ed) if ed is not None else None
        texts.append(("Wikipedia", wiki))
        for source, text in texts:
            if text and (aid, source) not in known_bios:
                known_bios.add((aid, source))
                bid += 1
                out["bios"].append((aid, bid, text, source))

    wid_order: list[str] = []
    for _, wid, _ in accepted:
        if wid not in wid_order:
            wid_order.append(wid)
    rated = {r["wid"] for r in stored["ratings"]}
    rid = max([r["rid"] for r in stored["ratings"]], default=0)
    for wid in wid_order:
        rd = doc.get((wid, "ratings"))
        if rd is None:
            rejects.add(("rating", wid, "no_response"))
            continue
        ok, cnt, avg = summary_values(rd.get("summary"))
        if not ok:
            rejects.add(("rating", wid, "invalid"))
            continue
        if wid not in rated:
            rated.add(wid)
            rid += 1
            out["ratings"].append((rid, wid, cnt, avg))

    known = {
        "editions": {r["isbn10"] for r in stored["editions"]},
        "digital_editions": {r["isbn10"] for r in stored["digital_editions"]},
        "physical_editions": {r["isbn10"] for r in stored["physical_editions"]},
    }
    for wid in wid_order:
        ed = doc.get((wid, "editions"))
        if ed is None:
            rejects.add(("edition", wid, "no_response"))
            continue
        entries = ed.get("entries")
        if not isinstance(entries, list):
            continue
        for e in entries:
            if not isinstance(e, dict) or not isinstance(e.get("isbn_10"), list):
                continue
            date, fmt = string(e.get("publish_date")), string(e.get("physical_format"))
            for cand in e["isbn_10"]:
                cand = string(cand)
                if cand is None or not LOADER_ISBN.fullmatch(cand):
                    rejects.add(("isbn", cand, "invalid"))
                    continue
                if date is not None and len(date) > 50:
                    continue
                isbn = cand.upper()
                if isbn not in known["editions"]:
                    known["editions"].add(isbn)
                    out["editions"].append((isbn, wid, date))
                if not fmt:
                    continue
                table = "digital_editions" if any(k in fmt.lower() for k in KEYWORDS) else "physical_editions"
                if len(fmt) > 30:
                    rejects.add(("format", fmt, "invalid"))
                    continue
                if isbn not in known[table]:
                    known[table].add(isbn)
                    out[table].append((isbn, fmt))
    out["rejects"] = sorted(rejects, key=repr)
    return out
