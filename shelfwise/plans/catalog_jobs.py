"""Catalogue queries as jobs over a snapshot folder.

Each job takes a SparkSession and the folder holding the catalogue tables,
scans them with their declared schemas and returns the lazy result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import queries as Q
from shelfwise.operators import reports
from shelfwise.operators import views as V
from shelfwise.sources.tables import read_catalog, scan_table as _scan


def scan_table(spark: SparkSession, path: str) -> DataFrame:
    """The works table with wid renamed to work_id."""
    return _scan(spark, path, "works", ["wid", "title", "first_publish_date"], {"wid": "work_id"})


WORKS_RENAMED_SQL = "SELECT wid AS work_id, title, first_publish_date FROM works"


def filter_text_date(spark: SparkSession, path: str, after: str = "2000-01-01") -> DataFrame:
    return Q.filter_text_date(read_catalog(spark, path), after)


def filter_point_lookup(spark: SparkSession, path: str, rid: int = 1) -> DataFrame:
    return Q.filter_point_lookup(read_catalog(spark, path), rid)


def count_editions_per_work(spark: SparkSession, path: str) -> DataFrame:
    return Q.count_editions_per_work(read_catalog(spark, path))


def count_works_having(spark: SparkSession, path: str, min_works: int = 2) -> DataFrame:
    return Q.count_works_having(read_catalog(spark, path), min_works)


def join_explicit_sorted(spark: SparkSession, path: str) -> DataFrame:
    return Q.join_explicit_sorted(read_catalog(spark, path))


def join_implicit_sorted(spark: SparkSession, path: str) -> DataFrame:
    return Q.join_implicit_sorted(read_catalog(spark, path))


def join_inner(spark: SparkSession, path: str) -> DataFrame:
    return Q.join_inner(read_catalog(spark, path))


def join_left(spark: SparkSession, path: str) -> DataFrame:
    return Q.join_left(read_catalog(spark, path))


def join_right(spark: SparkSession, path: str) -> DataFrame:
    return Q.join_right(read_catalog(spark, path))


def join_full(spark: SparkSession, path: str) -> DataFrame:
    return Q.join_full(read_catalog(spark, path))


def filter_row_is_null(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    return Q.filter_row_is_null(read_catalog(spark, path), columns)


def filter_null_joined(spark: SparkSession, path: str) -> DataFrame:
    return Q.filter_null_joined(read_catalog(spark, path))


def subquery_in_correlated(spark: SparkSession, path: str, type: str = "paperback") -> DataFrame:
    return Q.subquery_in_correlated(read_catalog(spark, path), type)


def subquery_exists(spark: SparkSession, path: str, avg: str = "2.50") -> DataFrame:
    return Q.subquery_exists(read_catalog(spark, path), avg)


def set_intersect(spark: SparkSession, path: str, wid1: str = Q.HOT_WORK, wid2: str = Q.SECOND_WORK) -> DataFrame:
    return Q.set_intersect(read_catalog(spark, path), wid1, wid2)


def set_union(spark: SparkSession, path: str, wid1: str = Q.HOT_WORK, wid2: str = Q.SECOND_WORK) -> DataFrame:
    return Q.set_union(read_catalog(spark, path), wid1, wid2)


def set_except(spark: SparkSession, path: str, aid: str = Q.HOT_AUTHOR, wid: str = Q.HOT_WORK) -> DataFrame:
    return Q.set_except(read_catalog(spark, path), aid, wid)


def intersect_via_self_join(spark: SparkSession, path: str, wid1: str = Q.HOT_WORK, wid2: str = Q.SECOND_WORK) -> DataFrame:
    return Q.intersect_via_self_join(read_catalog(spark, path), wid1, wid2)


def union_via_or(spark: SparkSession, path: str, wid1: str = Q.HOT_WORK, wid2: str = Q.SECOND_WORK) -> DataFrame:
    return Q.union_via_or(read_catalog(spark, path), wid1, wid2)


def except_via_not_exists(spark: SparkSession, path: str, aid: str = Q.HOT_AUTHOR, wid: str = Q.HOT_WORK) -> DataFrame:
    return Q.except_via_not_exists(read_catalog(spark, path), aid, wid)


def view_author_works(spark: SparkSession, path: str, aid: str = Q.HOT_AUTHOR) -> DataFrame:
    return V.view_author_works(read_catalog(spark, path), aid)


def subtype_overlap(spark: SparkSession, path: str) -> DataFrame:
    return Q.subtype_overlap(read_catalog(spark, path))


def subtype_coverage(spark: SparkSession, path: str) -> DataFrame:
    return Q.subtype_coverage(read_catalog(spark, path))


def edition_type_counts(spark: SparkSession, path: str) -> DataFrame:
    return Q.edition_type_counts(read_catalog(spark, path))


def division_not_in(spark: SparkSession, path: str, name: str = Q.DIVISOR_NAME) -> DataFrame:
    return Q.division_not_in(read_catalog(spark, path), name)


def division_not_exists(spark: SparkSession, path: str, name: str = Q.DIVISOR_NAME) -> DataFrame:
    return Q.division_not_exists(read_catalog(spark, path), name)


def view_admin(spark: SparkSession, path: str) -> DataFrame:
    return V.view_admin(read_catalog(spark, path))


def view_user(spark: SparkSession, path: str) -> DataFrame:
    return V.view_user(read_catalog(spark, path))


def approx_editions_per_work(spark: SparkSession, path: str) -> DataFrame:
    return Q.approx_editions_per_work(read_catalog(spark, path))


def author_bibliography(spark: SparkSession, path: str) -> DataFrame:
    return reports.author_bibliography(read_catalog(spark, path))


def edition_format_spellings(spark: SparkSession, path: str) -> DataFrame:
    return reports.edition_format_spellings(read_catalog(spark, path))


def editions_by_year(spark: SparkSession, path: str) -> DataFrame:
    return reports.editions_by_year(read_catalog(spark, path))
