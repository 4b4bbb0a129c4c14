"""Cascading deletes over a catalogue snapshot.

Deleting a work removes its links, ratings and editions, and the subtype rows
of those editions unless another remaining edition row carries the same isbn10.
Deleting an author removes their links and biographies; works stay.

Both return the removed-rows report and the remaining catalogue; the caller
writes the remaining tables into a new snapshot, never over the one being read.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.integrity import quarantine_row_key
from shelfwise.sources.tables import Catalog


def _keys(spark: SparkSession, values, column: str) -> DataFrame:
    if isinstance(values, DataFrame):
        return values.select(F.col(values.columns[0]).alias(column)).distinct()
    values = list(dict.fromkeys(values))
    # Spark knows the size of an Arrow table, and picks the join by it.
    return spark.createDataFrame(pa.table({column: pa.array(values, pa.string())}))


def removal_report(removed: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_key, n_rows) of removed rows per table and key."""
    frames = [
        df.groupBy(F.lit(name).alias("table_name"), quarantine_row_key(name).alias("row_key")).agg(
            F.count(F.lit(1)).alias("n_rows")
        )
        for name, df in removed.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


def delete_work_cascade(spark: SparkSession, c: Catalog, wids) -> tuple[DataFrame, Catalog]:
    """Remove works in ``wids`` (a list or a one-column DataFrame) and their dependants."""
    keys = _keys(spark, wids, "wid")
    removed: dict[str, DataFrame] = {}
    remaining: dict[str, DataFrame] = {}
    for name in ("works", "work_authors", "ratings", "editions"):
        df = c.get(name)
        removed[name] = df.join(keys, "wid", "left_semi")
        remaining[name] = df.join(keys, "wid", "left_anti")
    _remove_subtypes(c, removed, remaining)
    return removal_report(removed), c.replace(**remaining)


def _remove_subtypes(c: Catalog, removed: dict[str, DataFrame], remaining: dict[str, DataFrame]) -> None:
    """Take out the subtype rows of removed editions whose isbn10 no remaining edition has."""
    gone_isbns = (
        removed["editions"].select("isbn10").distinct()
        .join(remaining["editions"].select("isbn10"), "isbn10", "left_anti")
    )
    for name in ("digital_editions", "physical_editions"):
        df = c.get(name)
        removed[name] = df.join(gone_isbns, "isbn10", "left_semi")
        remaining[name] = df.join(gone_isbns, "isbn10", "left_anti")


def delete_edition_cascade(spark: SparkSession, c: Catalog, isbn10s, wid: str | None = None) -> tuple[DataFrame, Catalog]:
    """Remove editions in ``isbn10s``, of one work if ``wid`` is given, with their subtype rows; works stay."""
    listed = c.editions.join(_keys(spark, isbn10s, "isbn10").withColumn("listed", F.lit(True)), "isbn10", "left")
    gone = F.coalesce(F.col("listed"), F.lit(False))
    if wid is not None:
        gone = gone & F.col("wid").eqNullSafe(F.lit(wid))
    removed = {"editions": listed.where(gone).select(*c.editions.columns)}
    remaining = {"editions": listed.where(~gone).select(*c.editions.columns)}
    _remove_subtypes(c, removed, remaining)
    return removal_report(removed), c.replace(**remaining)


def delete_author_cascade(spark: SparkSession, c: Catalog, aids) -> tuple[DataFrame, Catalog]:
    """Remove authors in ``aids`` with their links and biographies; works stay."""
    keys = _keys(spark, aids, "aid")
    removed: dict[str, DataFrame] = {}
    remaining: dict[str, DataFrame] = {}
    for name in ("authors", "work_authors", "bios"):
        df = c.get(name)
        removed[name] = df.join(keys, "aid", "left_semi")
        remaining[name] = df.join(keys, "aid", "left_anti")
    return removal_report(removed), c.replace(**remaining)


def delete_cascade(spark: SparkSession, c: Catalog, table: str, predicate) -> tuple[DataFrame, Catalog]:
    """Delete the rows of ``works``, ``authors`` or ``editions`` matching ``predicate`` (a Column), with their dependants."""
    if table == "works":
        return delete_work_cascade(spark, c, c.works.where(predicate).select("wid"))
    if table == "authors":
        return delete_author_cascade(spark, c, c.authors.where(predicate).select("aid"))
    if table == "editions":
        removed = {"editions": c.editions.where(predicate)}
        remaining = {"editions": c.editions.where(~F.coalesce(predicate, F.lit(False)))}
        _remove_subtypes(c, removed, remaining)
        return removal_report(removed), c.replace(**remaining)
    raise ValueError(f"cascading delete starts from works, authors or editions, not {table}")
