"""Bring stored rows up to date with the newest answers, and report each change.

First-wins ingestion never touches a stored row. A refresh does: every row
whose id has an accepted answer takes the answer's values, NULL included. Ids,
row counts and rows without an answer stay as they are, so a second refresh
from the same answers finds nothing to change.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import last_path_segment
from shelfwise.operators import normalize as N
from shelfwise.operators.ingest import MAX_DATE, MAX_NAME, MAX_TITLE, MAX_WID
from shelfwise.sources import responses as R
from shelfwise.sources.tables import Catalog

#: By table: the columns that find an answer, those it updates, and the one that names a row in the report.
REFRESHED = {
    "works": (["wid"], ["title", "first_publish_date"], "wid"),
    "authors": (["aid"], ["name"], "aid"),
    "ratings": (["wid"], ["cnt", "avg_rating"], "rid"),
    "bios": (["aid", "source"], ["b_text"], "bid"),
}


def accepted_answers(latest: DataFrame) -> dict[str, DataFrame]:
    """Per table, the newest accepted values by id; an answer about another work than asked for counts for neither."""
    works = R.source_works(latest).where(last_path_segment(F.col("key")) == F.col("request_key"))
    accepted = F.length("request_key").between(1, MAX_WID) & (F.length("title") <= MAX_TITLE) & F.coalesce(F.length("first_publish_date") <= MAX_DATE, F.lit(True))
    authors = R.source_authors(latest).where(F.length("name") <= MAX_NAME)
    return {
        "works": works.where(accepted).select(F.col("request_key").alias("wid"), "title", "first_publish_date"),
        "authors": authors.select(F.col("request_key").alias("aid"), "name"),
        "ratings": N.normalize_ratings(latest),
        "bios": N.unpivot_bio_sources(latest),
    }


def compare(stored: DataFrame, answers: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Stored rows with ``new``, the values of their answer, or NULL without one."""
    return stored.join(answers.select(*keys, F.struct(*columns).alias("new")), keys, "left").select(*stored.columns, "new")


def updated(compared: DataFrame, columns: list[str]) -> DataFrame:
    """The rows with their answers' values in place."""
    take = {c: F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(c)) for c in columns}
    return compared.select(*[take.get(c, F.col(c)).alias(c) for c in compared.columns if c != "new"])


def changes(compared: DataFrame, table: str, columns: list[str], row_key: str) -> DataFrame:
    """(table_name, row_key, column_name, old_value, new_value, n_rows) per value that an answer changes."""
    text = lambda c: F.col(c).cast("string")
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), text(c).alias("old_value"), text(f"new.{c}").alias("new_value")) for c in columns]))
    found = compared.where("new is not null").select(F.lit(table).alias("table_name"), text(row_key).alias("row_key"), each.alias("change"))
    found = found.select("table_name", "row_key", "change.*").where("not (old_value <=> new_value)")
    return found.groupBy(*found.columns).agg(F.count("*").alias("n_rows"))


def refresh(c: Catalog, latest: DataFrame, persist: Callable[[str, DataFrame], DataFrame]) -> tuple[Catalog, DataFrame]:
    """The refreshed catalogue and the report of all changes; ``persist`` stores rows beside their answers once."""
    answers, tables, report = accepted_answers(latest), {}, None
    for name, (keys, columns, row_key) in REFRESHED.items():
        compared = persist(f"compared-{name}", compare(c.get(name), answers[name], keys, columns))
        tables[name] = updated(compared, columns)
        found = changes(compared, name, columns, row_key)
        report = found if report is None else report.unionByName(found)
    return c.replace(**tables), report
