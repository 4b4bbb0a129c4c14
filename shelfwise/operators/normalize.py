"""Document-to-row transforms: from parsed API answers to catalogue-shaped rows.

Inputs are the per-key winning documents (``latest``, see
:mod:`shelfwise.sources.responses`) and the ordered work requests. Nothing
here applies first-wins or stored-row rules; :mod:`shelfwise.operators.ingest`
does that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import json as J
from shelfwise.functions.text import format_class, is_loader_isbn10, last_path_segment
from shelfwise.schema import BIO_SOURCES, DIGITAL_KEYWORDS
from shelfwise.sources import responses as R


def normalize_works(requests: DataFrame, latest: DataFrame) -> DataFrame:
    """(request_pos, request_key, wid, title, first_publish_date) per request with a work document.

    wid is the last path segment of the document's own key, which may name
    another work than the one requested.
    """
    works = R.source_works(latest)
    return requests.join(works, "request_key", "inner").select(
        "request_pos",
        "request_key",
        F.coalesce(last_path_segment(F.col("key")), F.lit("")).alias("wid"),
        "title",
        "first_publish_date",
    )


def work_author_listings(requests: DataFrame, latest: DataFrame) -> DataFrame:
    """(request_pos, author_pos, wid, aid) for every listed author key, found or not."""
    works = R.source_works(latest)
    listed = requests.join(works, "request_key", "inner").select(
        "request_pos",
        F.coalesce(last_path_segment(F.col("key")), F.lit("")).alias("wid"),
        F.posexplode("author_keys").alias("author_pos", "author_key"),
    )
    return listed.where(F.col("author_key").isNotNull()).select(
        "request_pos", F.col("author_pos").cast("int").alias("author_pos"), "wid", last_path_segment(F.col("author_key")).alias("aid")
    )


def explode_work_authors(requests: DataFrame, latest: DataFrame) -> DataFrame:
    """(request_pos, author_pos, wid, aid) for listed authors whose document was found."""
    found = R.source_authors(latest).select(F.col("request_key").alias("aid"))
    return work_author_listings(requests, latest).join(found, "aid", "left_semi").select(
        "request_pos", "author_pos", "wid", "aid"
    )


def normalize_authors(requests: DataFrame, latest: DataFrame) -> DataFrame:
    """(aid, name) for each distinct author some requested work lists."""
    aids = explode_work_authors(requests, latest).select("aid").distinct()
    docs = R.source_authors(latest).select(F.col("request_key").alias("aid"), "name")
    return aids.join(docs, "aid", "inner")


def openlib_bio(bio):
    """Biography text: the value itself when a string, its ``value`` when an object holding a string."""
    return F.coalesce(J.string_at(bio), F.when(J.is_object(bio), J.string_at(bio, "$.value")))


def extract_bio(latest: DataFrame) -> DataFrame:
    """(aid, openlib_bio) per author document; not trimmed, empty text kept."""
    return R.source_authors(latest).select(F.col("request_key").alias("aid"), openlib_bio(F.col("bio")).alias("openlib_bio"))


def wiki_lookup(names: DataFrame, latest: DataFrame) -> DataFrame:
    """Adds ``page_title`` and ``wiki_bio`` to rows with a ``name``: name -> first search hit -> page extract."""
    hits = R.source_search_top_hit(latest).select(F.col("request_key").alias("name"), F.col("title").alias("page_title"))
    extracts = R.source_page_extract(latest).select(F.col("request_key").alias("page_title"), F.col("extract").alias("wiki_bio"))
    return names.join(hits, "name", "left").join(extracts, "page_title", "left")


def author_pages(latest: DataFrame) -> DataFrame:
    """(aid, name, page_title, wiki_bio) per author document with a name; a miss at either step is NULL."""
    authors = R.source_authors(latest).where(F.col("name").isNotNull()).select(F.col("request_key").alias("aid"), "name")
    return wiki_lookup(authors, latest).select("aid", "name", "page_title", "wiki_bio")


def enrich_author_bio(latest: DataFrame) -> DataFrame:
    """(aid, name, wiki_bio) per author document with a name; a miss at either step is NULL."""
    return author_pages(latest).drop("page_title")


def bio_rows(texts: DataFrame, ids: list[str] | None = None) -> DataFrame:
    """Unpivot (aid, openlib_bio, wiki_bio) into (aid, source, b_text), dropping NULL and empty texts.

    Columns named in ``ids`` (besides aid) are kept on every row.
    """
    long = texts.unpivot(["aid", *(ids or [])], [F.col("openlib_bio").alias(BIO_SOURCES[0]), F.col("wiki_bio").alias(BIO_SOURCES[1])], "source", "b_text")
    return long.where(F.col("b_text").isNotNull() & (F.length("b_text") > 0))


def unpivot_bio_sources(latest: DataFrame) -> DataFrame:
    """(aid, source, b_text): up to one OpenLib and one Wikipedia row per author document."""
    texts = extract_bio(latest).join(enrich_author_bio(latest).select("aid", "wiki_bio"), "aid", "left")
    return bio_rows(texts).select("aid", "source", "b_text")


def parse_summary(summary) -> dict:
    """Columns of a rating summary: count and average with their defaults and validity."""
    count = J.at(summary, "$.count")
    average = J.at(summary, "$.average")
    is_obj = J.is_object(summary)
    cnt_int = F.try_variant_get(count, "$", "int")
    cnt = F.when(count.isNull(), F.lit(0)).when(J.is_json_null(count), F.lit(None).cast("int")).otherwise(cnt_int)
    cnt_ok = count.isNull() | J.is_json_null(count) | (J.is_integer(count) & cnt_int.isNotNull())
    avg_rounded = J.number_text(average).try_cast("decimal(3,2)")
    avg = F.when(average.isNull() | J.is_json_null(average), F.lit(None).cast("decimal(3,2)")).otherwise(avg_rounded)
    avg_ok = average.isNull() | J.is_json_null(average) | (J.is_number(average) & avg_rounded.isNotNull())
    return {"is_object": is_obj, "cnt": cnt, "cnt_ok": cnt_ok, "avg": avg, "avg_ok": avg_ok}


def normalize_ratings(latest: DataFrame) -> DataFrame:
    """(wid, cnt, avg_rating) per valid rating summary; averages round half away from zero."""
    s = parse_summary(F.col("summary"))
    return (
        R.source_ratings(latest)
        .where(s["is_object"] & s["cnt_ok"] & s["avg_ok"])
        .select(F.col("request_key").alias("wid"), s["cnt"].alias("cnt"), s["avg"].alias("avg_rating"))
    )


def apply_defaults(latest: DataFrame) -> DataFrame:
    """(wid, cnt) per object summary: the count, NULL for JSON null, 0 when absent."""
    s = parse_summary(F.col("summary"))
    return (
        R.source_ratings(latest)
        .where(s["is_object"] & s["cnt_ok"])
        .select(F.col("request_key").alias("wid"), s["cnt"].alias("cnt"))
    )


def explode_entries(editions: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """(wid, entry_pos, isbn_pos, isbn_candidate, publish_date, physical_format) from (request_key, entries).

    Columns named in ``keep`` are carried along unchanged.
    """
    keep = keep or []
    entries = editions.select(
        F.col("request_key").alias("wid"), *keep, F.posexplode("entries").alias("entry_pos", "entry")
    )
    return entries.select(
        "wid",
        *keep,
        F.col("entry_pos").cast("int").alias("entry_pos"),
        F.posexplode("entry.isbn_10").alias("isbn_pos", "isbn_candidate"),
        F.col("entry.publish_date").alias("publish_date"),
        F.col("entry.physical_format").alias("physical_format"),
    ).withColumn("isbn_pos", F.col("isbn_pos").cast("int"))


def explode_edition_isbns(latest: DataFrame) -> DataFrame:
    """One row per edition entry and listed ISBN-10 candidate, uncleaned."""
    return explode_entries(R.source_editions(latest))


def clean_isbn10(occurrences: DataFrame) -> DataFrame:
    """Candidates of ISBN-10 shape, upper-cased, as ``isbn10``."""
    return occurrences.where(is_loader_isbn10(F.col("isbn_candidate"))).withColumn("isbn10", F.upper("isbn_candidate"))


def classify_format(latest: DataFrame, keywords=DIGITAL_KEYWORDS) -> DataFrame:
    """(physical_format, format_class) per distinct non-null format text."""
    formats = R.source_editions(latest).select(F.explode("entries.physical_format").alias("physical_format"))
    return (
        formats.where(F.col("physical_format").isNotNull())
        .distinct()
        .select("physical_format", format_class(F.col("physical_format"), keywords).alias("format_class"))
    )


def route_edition_subtypes(occurrences: DataFrame, keywords=DIGITAL_KEYWORDS) -> DataFrame:
    """Valid ISBN occurrences with a non-empty format, tagged with their subtype."""
    return (
        clean_isbn10(occurrences)
        .where(F.col("physical_format").isNotNull() & (F.length("physical_format") > 0))
        .withColumn("subtype", format_class(F.col("physical_format"), keywords))
        .withColumn("format", F.col("physical_format"))
    )
