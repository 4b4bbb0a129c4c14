"""Batch ingestion: saved API answers plus ordered requests into catalogue rows.

Every output is a lazy DataFrame of rows to add to the stored catalogue.
The rules, in order of the catalogue's tables:

* works: a request is accepted when its work document yields a wid of 1-20
  characters, a non-null title of at most 255 and a date of at most 50; the
  earliest accepted request per wid wins, stored wids are skipped.
* authors: each author listed by an accepted work whose document exists and
  has a string name of at most 255 characters.
* work_authors: distinct (wid, aid) of accepted works and accepted authors.
* bios: per accepted author, the document's bio and the encyclopedia
  extract found by name; ids continue after the stored maximum, following
  the author's first listing, OpenLib before Wikipedia.
* ratings: per distinct accepted wid without a stored rating, a valid
  summary; ids continue after the stored maximum in first-request order.
* editions, digital and physical editions: ISBN occurrences in (request,
  entry, list) order; the earliest per isbn10 wins in each table separately.

Lookups that a row-at-a-time loader would repeat per work (author documents,
searches) are joins, done once per distinct key.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import format_class, is_loader_isbn10, last_path_segment
from shelfwise.operators import merge as M
from shelfwise.operators import normalize as N
from shelfwise.schema import BIO_SOURCES, CATALOG_TABLES, DIGITAL_KEYWORDS
from shelfwise.sources import responses as R
from shelfwise.sources.tables import Batch, Catalog

MAX_WID = CATALOG_TABLES["works"].columns[0].max_len
MAX_TITLE = CATALOG_TABLES["works"].columns[1].max_len
MAX_DATE = CATALOG_TABLES["works"].columns[2].max_len
MAX_NAME = CATALOG_TABLES["authors"].columns[1].max_len
MAX_FORMAT = CATALOG_TABLES["digital_editions"].columns[1].max_len


@dataclass
class Ingestion:
    """One batch against one stored catalogue.

    ``latest`` is the winning document per (request_key, endpoint), usually
    materialized once by the caller since every table reads it.
    ``materialize`` ((name, DataFrame) -> DataFrame), when given, persists
    the intermediate results that several tables read (parsed requests,
    author listings, ISBN occurrences), so each is computed once per run.
    """

    requests: DataFrame
    latest: DataFrame
    stored: Catalog
    keywords: tuple[str, ...] = DIGITAL_KEYWORDS
    materialize: Callable[[str, DataFrame], DataFrame] | None = None

    def _shared(self, name: str, df: DataFrame) -> DataFrame:
        return self.materialize(name, df) if self.materialize else df

    def _request_positions(self, name: str) -> DataFrame:
        """Request positions under ``name``: a cheap source of id bucket bounds."""
        return self.requests.select(F.col("request_pos").alias(name))

    def stage_shared(self) -> None:
        """Build the shared intermediates now, before tables are computed concurrently."""
        for name in ("request_payloads", "accepted", "accepted_wids", "listings", "accepted_listings",
                     "accepted_authors", "rating_payloads", "edition_documents", "occurrences",
                     "valid_occurrences", "routed"):
            getattr(self, name)

    @classmethod
    def from_batch(cls, batch: Batch, stored: Catalog, latest: DataFrame | None = None, **kw) -> "Ingestion":
        latest = latest if latest is not None else R.latest_documents(batch.openlib_responses, batch.wiki_responses)
        return cls(batch.work_requests, latest, stored, **kw)

    # --- requests ------------------------------------------------------------

    @cached_property
    def request_payloads(self) -> DataFrame:
        """Every request with its work document fields (NULL when there is none)."""
        works = R.source_works(self.latest).withColumn("_found", F.lit(True))
        payloads = self.requests.join(works, "request_key", "left").select(
            "request_pos",
            "request_key",
            F.coalesce(F.col("_found"), F.lit(False)).alias("found"),
            last_path_segment(F.col("key")).alias("wid"),
            "title",
            "first_publish_date",
            "author_keys",
        )
        return self._shared("request_payloads", payloads)

    @cached_property
    def accepted(self) -> DataFrame:
        ok = (
            F.col("found")
            & F.length("wid").between(1, MAX_WID)
            & F.col("title").isNotNull()
            & (F.length("title") <= MAX_TITLE)
            & F.coalesce(F.length("first_publish_date") <= MAX_DATE, F.lit(True))
        )
        return self.request_payloads.where(ok)

    @cached_property
    def accepted_wids(self) -> DataFrame:
        """(wid, first_pos): distinct wids of accepted requests with their first request_pos."""
        return self.accepted.groupBy("wid").agg(F.min("request_pos").alias("first_pos"))

    def works(self) -> DataFrame:
        batch = self.accepted.select("wid", "title", "first_publish_date", "request_pos")
        added, _ = M.insert_if_absent(self.stored.works, batch, ["wid"], ["request_pos"])
        return added.select("wid", "title", "first_publish_date")

    # --- authors, links, bios ------------------------------------------------------

    @cached_property
    def listings(self) -> DataFrame:
        """(request_pos, author_pos, wid, aid, found, name) per author key listed by an accepted work."""
        listed = self.accepted.select("request_pos", "wid", F.posexplode("author_keys").alias("author_pos", "author_key"))
        docs = R.source_authors(self.latest).select(
            F.col("request_key").alias("aid"), "name", F.lit(True).alias("_found")
        )
        listings = (
            listed.where(F.col("author_key").isNotNull())
            .select("request_pos", F.col("author_pos").cast("int").alias("author_pos"), "wid", last_path_segment(F.col("author_key")).alias("aid"))
            .join(docs, "aid", "left")
            .select("request_pos", "author_pos", "wid", "aid", F.coalesce("_found", F.lit(False)).alias("found"), "name")
        )
        return self._shared("listings", listings)

    @cached_property
    def accepted_listings(self) -> DataFrame:
        return self.listings.where(F.col("found") & F.col("name").isNotNull() & (F.length("name") <= MAX_NAME))

    @cached_property
    def accepted_authors(self) -> DataFrame:
        """(aid, name, bio, first_pos, first_author_pos) per accepted author."""
        first = F.min(F.struct("request_pos", "author_pos")).alias("first")
        per_aid = self.accepted_listings.groupBy("aid").agg(first)
        docs = R.source_authors(self.latest).select(F.col("request_key").alias("aid"), "name", "bio")
        return per_aid.join(docs, "aid", "inner").select(
            "aid", "name", "bio", F.col("first.request_pos").alias("first_pos"), F.col("first.author_pos").alias("first_author_pos")
        )

    def authors(self) -> DataFrame:
        batch = self.accepted_authors.select("aid", "name", "first_pos", "first_author_pos")
        added, _ = M.insert_if_absent(self.stored.authors, batch, ["aid"], ["first_pos", "first_author_pos"])
        return added.select("aid", "name")

    def work_authors(self) -> DataFrame:
        pairs = self.accepted_listings.select("wid", "aid").distinct()
        return pairs.join(self.stored.work_authors.select("wid", "aid"), ["wid", "aid"], "left_anti")

    def bio_candidates(self) -> DataFrame:
        """(aid, source, b_text, first_pos, first_author_pos, source_rank) not yet stored."""
        texts = N.wiki_lookup(self.accepted_authors.withColumn("openlib_bio", N.openlib_bio(F.col("bio"))), self.latest)
        rows = N.bio_rows(texts, ["first_pos", "first_author_pos"])
        ranked = rows.withColumn("source_rank", F.when(F.col("source") == BIO_SOURCES[0], 0).otherwise(1))
        return ranked.join(self.stored.bios.select("aid", "source"), ["aid", "source"], "left_anti")

    def bio_keys(self) -> DataFrame:
        """(aid, source, bid, b_text): new biographies numbered after the stored maximum."""
        start = M.high_water_mark(self.stored.bios, "bid")
        return M.assign_surrogate_keys(
            self.bio_candidates(), "bid", ["first_pos", "first_author_pos", "source_rank"], start,
            bounds_from=self._request_positions("first_pos"),
        )

    def bios(self) -> DataFrame:
        return self.bio_keys().select("aid", "bid", "b_text", "source")

    # --- ratings ------------------------------------------------------------------

    @cached_property
    def rating_payloads(self) -> DataFrame:
        """(wid, first_pos, found, valid, cnt, avg_rating) per accepted wid."""
        docs = R.source_ratings(self.latest).select(F.col("request_key").alias("wid"), "summary", F.lit(True).alias("_found"))
        s = N.parse_summary(F.col("summary"))
        return self.accepted_wids.join(docs, "wid", "left").select(
            "wid",
            "first_pos",
            F.coalesce("_found", F.lit(False)).alias("found"),
            (s["is_object"] & s["cnt_ok"] & s["avg_ok"]).alias("valid"),
            s["cnt"].alias("cnt"),
            s["avg"].alias("avg_rating"),
        )

    def ratings(self) -> DataFrame:
        fresh = self.rating_payloads.where(F.col("found") & F.col("valid")).join(
            self.stored.ratings.select("wid"), "wid", "left_anti"
        )
        start = M.high_water_mark(self.stored.ratings, "rid")
        return M.assign_surrogate_keys(
            fresh, "rid", ["first_pos"], start, bounds_from=self._request_positions("first_pos")
        ).select("rid", "wid", "cnt", "avg_rating")

    # --- editions -----------------------------------------------------------------

    @cached_property
    def edition_documents(self) -> DataFrame:
        docs = R.source_editions(self.latest).withColumnRenamed("request_key", "wid")
        return self.accepted_wids.join(docs, "wid", "left")

    @cached_property
    def occurrences(self) -> DataFrame:
        """(first_pos, wid, entry_pos, isbn_pos, isbn_candidate, publish_date, physical_format)."""
        entries = self.edition_documents.where(F.col("entries").isNotNull()).select(
            F.col("wid").alias("request_key"), "entries", "first_pos"
        )
        return self._shared("occurrences", N.explode_entries(entries, keep=["first_pos"]))

    @cached_property
    def valid_occurrences(self) -> DataFrame:
        """Occurrences of ISBN-10 shape with an acceptable date, ``isbn10`` upper-cased."""
        return (
            self.occurrences.where(is_loader_isbn10(F.col("isbn_candidate")))
            .where(F.coalesce(F.length("publish_date") <= MAX_DATE, F.lit(True)))
            .withColumn("isbn10", F.upper("isbn_candidate"))
        )

    def editions(self) -> DataFrame:
        batch = self.valid_occurrences.select("isbn10", "wid", "publish_date", "first_pos", "entry_pos", "isbn_pos")
        added, _ = M.insert_if_absent(self.stored.editions, batch, ["isbn10"], ["first_pos", "entry_pos", "isbn_pos"])
        return added.select("isbn10", "wid", "publish_date")

    @cached_property
    def routed(self) -> DataFrame:
        return (
            self.valid_occurrences.where(F.col("physical_format").isNotNull() & (F.length("physical_format") > 0))
            .withColumn("subtype", format_class(F.col("physical_format"), self.keywords))
        )

    def _subtype(self, subtype: str, stored: DataFrame, column: str) -> DataFrame:
        batch = self.routed.where((F.col("subtype") == subtype) & (F.length("physical_format") <= MAX_FORMAT)).select(
            "isbn10", F.col("physical_format").alias(column), "first_pos", "entry_pos", "isbn_pos"
        )
        added, _ = M.insert_if_absent(stored, batch, ["isbn10"], ["first_pos", "entry_pos", "isbn_pos"])
        return added.select("isbn10", column)

    def digital_editions(self) -> DataFrame:
        return self._subtype("digital", self.stored.digital_editions, "form")

    def physical_editions(self) -> DataFrame:
        return self._subtype("physical", self.stored.physical_editions, "type")

    # --- rejects -------------------------------------------------------------------

    def rejects(self) -> DataFrame:
        """(stage, item_key, reason) of everything the batch could not use."""
        p = self.request_payloads
        accepted_keys = self.accepted.select("request_key").distinct()
        request_rows = p.select(
            "request_key", F.when(F.col("found"), "invalid").otherwise("no_response").alias("reason")
        ).join(accepted_keys, "request_key", "left_anti")
        requests = request_rows.select(F.lit("request").alias("stage"), F.col("request_key").alias("item_key"), "reason")

        listed = self.listings
        author_ok = F.col("found") & F.col("name").isNotNull() & (F.length("name") <= MAX_NAME)
        authors = listed.where(~author_ok).select(
            F.lit("author").alias("stage"), F.col("aid").alias("item_key"),
            F.when(F.col("found"), "invalid").otherwise("no_response").alias("reason"),
        )

        rp = self.rating_payloads
        ratings = rp.where(~(F.col("found") & F.col("valid"))).select(
            F.lit("rating").alias("stage"), F.col("wid").alias("item_key"),
            F.when(F.col("found"), "invalid").otherwise("no_response").alias("reason"),
        )

        ed_docs = R.source_editions(self.latest).select(F.col("request_key").alias("wid"))
        editions = self.accepted_wids.join(ed_docs, "wid", "left_anti").select(
            F.lit("edition").alias("stage"), F.col("wid").alias("item_key"), F.lit("no_response").alias("reason")
        )

        isbns = self.occurrences.where(~is_loader_isbn10(F.col("isbn_candidate"))).select(
            F.lit("isbn").alias("stage"), F.col("isbn_candidate").alias("item_key"), F.lit("invalid").alias("reason")
        )

        formats = self.routed.where(F.length("physical_format") > MAX_FORMAT).select(
            F.lit("format").alias("stage"), F.col("physical_format").alias("item_key"), F.lit("invalid").alias("reason")
        )
        return reduce(lambda a, b: a.unionByName(b), [requests, authors, ratings, editions, isbns, formats]).distinct()

    # --- everything -------------------------------------------------------------------

    def addition(self, name: str) -> DataFrame:
        """Rows this batch adds to the catalogue table ``name``."""
        return getattr(self, name)()

    def additions(self) -> dict[str, DataFrame]:
        return {
            "works": self.works(),
            "authors": self.authors(),
            "work_authors": self.work_authors(),
            "bios": self.bios(),
            "ratings": self.ratings(),
            "editions": self.editions(),
            "digital_editions": self.digital_editions(),
            "physical_editions": self.physical_editions(),
        }
