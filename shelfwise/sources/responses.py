"""Saved API responses: pick the usable answer per request, then parse it.

The responses log holds retries, failures, repeats and late arrivals. A
response is good when its status is 200 and its body is one complete JSON
object. Per (request_key, endpoint) the good response with the latest
``fetched_at`` wins, the larger body breaking ties; the choice is an
aggregate, so it is partial per map task and a key polled very often (the
hot work's ratings) never gathers its rows in one task.

Winning bodies become a Variant column ``doc``, which the typed sources below
read field by field.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import json as J
from shelfwise.functions.text import strip_unicode_space

JSON_SPACE = " \t\r\n"


def may_be_good() -> Column:
    """Whether a response has status 200 and a body shaped like one JSON object."""
    trimmed = F.btrim(F.col("body"), F.lit(JSON_SPACE))
    return (F.col("status") == 200) & F.col("body").isNotNull() & trimmed.startswith("{") & trimmed.endswith("}")


def candidate_responses(responses: DataFrame) -> DataFrame:
    """Responses that may be good, without their status."""
    return responses.where(may_be_good()).select("request_key", "endpoint", "fetched_at", "body")


def complete_document(body: Column) -> Column:
    """The body as a Variant if all of it is one JSON object, else NULL.

    The parser stops after the first value, so the body is parsed as the first of two
    list items; the second, its hash, is only found if nothing else stands between.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), body, F.lit(","), F.xxhash64(body).cast("string"), F.lit("]")))
    whole = F.try_variant_get(pair, "$[1]", "bigint") == F.xxhash64(body)
    return F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))


def allow_repeated_keys(spark: SparkSession) -> None:
    """An object that repeats a key is still complete JSON; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def with_good_flag(responses: DataFrame) -> DataFrame:
    """All responses, with ``good`` telling which are."""
    allow_repeated_keys(responses.sparkSession)
    return responses.withColumn("good", F.coalesce(F.when(may_be_good(), complete_document(F.col("body")).isNotNull()), F.lit(False)))


def with_good_document(responses: DataFrame) -> DataFrame:
    """Good responses only, with the parsed body as ``doc``."""
    allow_repeated_keys(responses.sparkSession)
    parsed = candidate_responses(responses).select("*", complete_document(F.col("body")).alias("doc"))
    return parsed.where(F.col("doc").isNotNull())


def latest_documents(*logs: DataFrame) -> DataFrame:
    """(request_key, endpoint, fetched_at, body, doc): the winning good response per key.

    Only the winning body of each key and task is shuffled; winners are parsed again.
    """
    good = reduce(DataFrame.unionByName, map(with_good_document, logs))
    return (
        good.groupBy("request_key", "endpoint")
        .agg(F.max(F.struct("fetched_at", "body")).alias("w"))
        .select("request_key", "endpoint", "w.fetched_at", "w.body", F.parse_json("w.body").alias("doc"))
    )


def latest_good_response(openlib: DataFrame, wiki: DataFrame) -> DataFrame:
    """(request_key, endpoint, fetched_at, body) of the usable response per key and endpoint."""
    return latest_documents(openlib, wiki).select("request_key", "endpoint", "fetched_at", "body")


def _endpoint(latest: DataFrame, name: str) -> DataFrame:
    return latest.where(F.col("endpoint") == name)


def source_works(latest: DataFrame) -> DataFrame:
    """(request_key, key, title, first_publish_date, author_keys) of work documents."""
    doc = F.col("doc")
    author_keys = F.transform(J.array_at(doc, "$.authors"), lambda e: J.string_at(e, "$.author.key"))
    return _endpoint(latest, "works").select(
        "request_key",
        J.string_at(doc, "$.key").alias("key"),
        J.string_at(doc, "$.title").alias("title"),
        J.string_at(doc, "$.first_publish_date").alias("first_publish_date"),
        author_keys.alias("author_keys"),
    )


def source_authors(latest: DataFrame) -> DataFrame:
    """(request_key, name, bio): bio keeps whatever JSON type it has."""
    doc = F.col("doc")
    return _endpoint(latest, "authors").select(
        "request_key", J.string_at(doc, "$.name").alias("name"), J.at(doc, "$.bio").alias("bio")
    )


def source_ratings(latest: DataFrame) -> DataFrame:
    """(request_key, summary) with summary as a variant."""
    return _endpoint(latest, "ratings").select("request_key", J.at(F.col("doc"), "$.summary").alias("summary"))


def source_editions(latest: DataFrame) -> DataFrame:
    """(request_key, entries) with entries typed as array<struct<isbn_10, publish_date, physical_format>>."""
    entries = F.transform(
        J.array_at(F.col("doc"), "$.entries"),
        lambda e: F.struct(
            F.transform(J.array_at(e, "$.isbn_10"), lambda x: J.string_at(x)).alias("isbn_10"),
            J.string_at(e, "$.publish_date").alias("publish_date"),
            J.string_at(e, "$.physical_format").alias("physical_format"),
        ),
    )
    return _endpoint(latest, "editions").select("request_key", entries.alias("entries"))


def source_search_top_hit(latest: DataFrame) -> DataFrame:
    """(request_key, title) of the first search hit, for searches with one."""
    title = J.string_at(F.col("doc"), "$.query.search[0].title")
    return _endpoint(latest, "search").select("request_key", title.alias("title")).where(F.col("title").isNotNull())


PAGES_SCHEMA = "struct<query:struct<pages:map<string,struct<extract:variant>>>>"


def source_page_extract(latest: DataFrame) -> DataFrame:
    """(request_key, extract): first page's extract in document order, trimmed, non-empty.

    Variant objects order their keys by name, so the pages map is read with
    ``from_json``, whose maps keep document order.
    """
    pages = F.from_json(F.col("body"), PAGES_SCHEMA)
    first = F.get(F.map_values(pages.getField("query").getField("pages")), 0)
    extract = strip_unicode_space(J.string_at(first.getField("extract")))
    return (
        _endpoint(latest, "extract")
        .select("request_key", extract.alias("extract"))
        .where(F.col("extract").isNotNull() & (F.length("extract") > 0))
    )


LATEST_GOOD_RESPONSE_SQL = """
WITH logged AS (
  SELECT request_key, endpoint, fetched_at, body FROM openlib_responses
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
  UNION
  SELECT request_key, endpoint, fetched_at, body FROM wiki_responses
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
)
SELECT request_key, endpoint, fetched_at, body FROM (
  SELECT *, row_number() OVER (PARTITION BY request_key, endpoint ORDER BY fetched_at DESC, body DESC) AS rn
  FROM logged)
WHERE rn = 1
"""
