"""Plain-Python versions of the upkeep jobs, straight from their definitions, over a folder's tables."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from itertools import groupby

from sequential_loader import first_extract, last_segment, latest_good, load, parse_object, string, summary_values, top_hit

ISBN = re.compile(r"[0-9]{9}[0-9X]")


def groups(works, links, editions) -> set[tuple]:
    """(wid, kept_wid, group_size) by merging one matching pair after the other."""
    of = {r["wid"]: r["wid"] for r in works}
    shared: dict = {}
    for r in editions:
        if r["wid"] in of and r["isbn10"] and ISBN.fullmatch(r["isbn10"]):
            shared.setdefault(r["isbn10"], set()).add(r["wid"])
    for r in works:
        if title := " ".join((r["title"] or "").lower().split()):
            for link in links:
                if link["wid"] == r["wid"]:
                    shared.setdefault((link["aid"], title), set()).add(r["wid"])
    for wids in shared.values():
        for other in wids:
            a, b = sorted((of[other], of[min(wids)]))
            of = {w: a if g == b else g for w, g in of.items()} if a != b else of
    sizes = Counter(of.values())
    return {(w, g, sizes[g]) for w, g in of.items() if sizes[g] > 1}


def history(rows) -> list[tuple]:
    """(wid, valid_from, valid_to, cnt, avg_rating, n_answers) by one loop over each work's answers."""
    best: dict = {}
    for r in rows:
        if r["endpoint"] == "ratings" and r["status"] == 200 and (doc := parse_object(r["body"])) is not None:
            ok, cnt, avg = summary_values(doc.get("summary"))
            key = r["request_key"], r["fetched_at"]
            if ok and (key not in best or r["body"] > best[key][0]):
                best[key] = r["body"], cnt, avg
    found = []
    for wid, answers in groupby(sorted(best), key=lambda k: k[0]):
        periods: list = []
        for _, at in answers:
            value = best[wid, at][1:]
            if periods and periods[-1][1] == value:
                periods[-1][2] += 1
            else:
                periods.append([at, value, 1])
        ends = [p[0] for p in periods[1:]] + [None]
        found += [(wid, at, end, *value, n) for (at, value, n), end in zip(periods, ends, strict=True)]
    return found


def refreshed(folder: str) -> tuple[set[tuple], dict[str, list[tuple]]]:
    """All changes, and the four tables as they are afterwards."""
    docs = {k: v[1] for k, v in latest_good(load(folder, "openlib_responses") + load(folder, "wiki_responses")).items()}

    def work(r):
        d = docs.get((r["wid"], "works"))
        if d and last_segment(string(d.get("key"))) == r["wid"]:
            title, date = string(d.get("title")), string(d.get("first_publish_date"))
            if title is not None and len(title) <= 255 and (date is None or len(date) <= 50) and 0 < len(r["wid"]) <= 20:
                return {"title": title, "first_publish_date": date}

    def author(r):
        name = string((docs.get((r["aid"], "authors")) or {}).get("name"))
        return None if name is None or len(name) > 255 else {"name": name}

    def rating(r):
        ok, cnt, avg = summary_values((docs.get((r["wid"], "ratings")) or {}).get("summary"))
        return {"cnt": cnt, "avg_rating": avg} if ok else None

    def bio(r):
        d = docs.get((r["aid"], "authors"))
        if d is None:
            return None
        own = d.get("bio")
        text = string(own) if not isinstance(own, dict) else string(own.get("value"))
        if r["source"] != "OpenLib":
            hit = top_hit(docs.get((string(d.get("name")), "search")) or {})
            text = first_extract(docs.get((hit, "extract")) or {}) if r["source"] == "Wikipedia" else None
        return {"b_text": text} if text else None

    count, tables = Counter(), {}
    for table, key, answer in (("works", "wid", work), ("authors", "aid", author), ("ratings", "rid", rating), ("bios", "bid", bio)):
        tables[table] = []
        for r in load(folder, table):
            for column, new in (answer(r) or {}).items():
                if r[column] != new:
                    count[table, str(r[key]), column, *(None if v is None else str(v) for v in (r[column], new))] += 1
                r[column] = new
            tables[table].append(tuple(r.values()))
    return {(*change, n) for change, n in count.items()}, tables


def open_lookups(folder: str) -> set[tuple]:
    """(endpoint, request_key, attempts, last_status) by following each request from answer to answer."""
    log = load(folder, "openlib_responses") + load(folder, "wiki_responses")
    docs = {k: v[1] for k, v in latest_good(log).items()}
    needed = set()
    for request in load(folder, "work_requests"):
        needed.add(("works", request["request_key"]))
        d = docs.get((request["request_key"], "works")) or {}
        wid, title, date = last_segment(string(d.get("key"))), string(d.get("title")), string(d.get("first_publish_date"))
        if not wid or len(wid) > 20 or title is None or len(title) > 255 or len(date or "") > 50:
            continue
        needed |= {("ratings", wid), ("editions", wid)}
        for entry in d.get("authors") or []:
            if not (aid := last_segment(string((entry.get("author") or {}).get("key")))):
                continue
            needed.add(("authors", aid))
            name = string((docs.get((aid, "authors")) or {}).get("name"))
            if name and len(name) <= 255:
                needed.add(("search", name))
                if (hit := top_hit(docs.get((name, "search")) or {})) is not None:
                    needed.add(("extract", hit))
    tried: dict = {}
    for r in log:
        tried.setdefault((r["endpoint"], r["request_key"]), set()).add((r["fetched_at"], r["status"], r["body"]))
    missing = {(e, k) for e, k in needed if (k, e) not in docs}
    return {(*m, len(tried.get(m, ())), max(tried[m], key=lambda t: t[:2])[1] if m in tried else None) for m in missing}


def kept_responses(folder: str) -> set[tuple]:
    """The rows of the log that a later job may still need, by one look at each lookup's rows."""
    by_lookup: dict = {}
    openlib = load(folder, "openlib_responses")
    for r in openlib + load(folder, "wiki_responses"):
        by_lookup.setdefault((r["endpoint"], r["request_key"]), set()).add(tuple(r.values()))
    starts = {(wid, at) for wid, at, *_ in history(openlib)}
    kept = set()
    for (endpoint, key), rows in by_lookup.items():
        good = [r for r in rows if r[3] == 200 and parse_object(r[4]) is not None]
        kept |= {max(good, key=lambda r: (r[2], r[4]))} if good else rows
        if endpoint == "ratings":
            usable = [r for r in good if summary_values(parse_object(r[4]).get("summary"))[0]]
            last = max((r[2] for r in usable), default=None)
            for at in {r[2] for r in usable}:
                if at == last or (key, at) in starts:
                    kept.add(max((r for r in usable if r[2] == at), key=lambda r: r[4]))
    return kept


def search_index(works, authors, links) -> set[tuple]:
    """(term, wid, in_title, in_author, n_works), word by word."""

    def words(text):
        kept = "".join(ch if unicodedata.category(ch)[0] in "LM" or unicodedata.category(ch) == "Nd" else " " for ch in text or "")
        return {w.lower() for w in kept.split(" ") if w}

    wids, names = {r["wid"] for r in works}, {}
    for r in authors:
        names.setdefault(r["aid"], set()).update(words(r["name"]))
    in_title = {(t, r["wid"]) for r in works for t in words(r["title"])}
    in_author = {(t, r["wid"]) for r in links if r["wid"] in wids for t in names.get(r["aid"], ())}
    count = Counter(t for t, _ in in_title | in_author)
    return {(*p, p in in_title, p in in_author, count[p[0]]) for p in in_title | in_author}


def doubtful_bios(folder: str) -> set[tuple]:
    """(aid, name, page_title, reason), from each author's name to the page found for it."""
    docs = {k: v[1] for k, v in latest_good(load(folder, "openlib_responses") + load(folder, "wiki_responses")).items()}
    fold = lambda text: " ".join(text.lower().split())
    found = []
    for (aid, endpoint), d in docs.items():
        if endpoint == "authors" and (name := string(d.get("name"))) is not None:
            page = top_hit(docs.get((name, "search")) or {})
            if page is not None and (text := first_extract(docs.get((page, "extract")) or {})):
                found.append((aid, name, page, text))
    pages, reasons = Counter(r[2] for r in found), set()
    for aid, name, page, text in found:
        title = fold(page)
        plain = title[: title.rindex("(")].strip() if title.endswith(")") and "(" in title else title
        if title.endswith("(disambiguation)") or fold(text.split("\n")[0]).endswith("may refer to:"):
            reasons.add((aid, name, page, "disambiguation"))
        if fold(name) not in (title, plain):
            reasons.add((aid, name, page, "other_name"))
        if pages[page] > 1:
            reasons.add((aid, name, page, "shared_page"))
    return reasons


def hourly_figures(rows) -> list[tuple]:
    """(endpoint, hour_start, n_responses, n_good, n_limited, n_server_errors, n_broken) by one loop over distinct rows."""
    count: dict = {}
    for endpoint, _, at, status, body in {tuple(r[c] for c in ("endpoint", "request_key", "fetched_at", "status", "body")) for r in rows}:
        good = status == 200 and parse_object(body) is not None
        figures = count.setdefault((endpoint, at.replace(minute=0, second=0, microsecond=0)), [0] * 5)
        for i, holds in enumerate((True, good, status == 429, 500 <= status < 600, status == 200 and not good)):
            figures[i] += holds
    return [(*k, *v) for k, v in count.items()]
