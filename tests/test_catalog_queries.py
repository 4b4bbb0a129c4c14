"""Catalogue queries against their DuckDB reference SQL on the clean and odd tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_bag, duck, norm_rows, spark_rows
from shelfwise.operators import queries as Q
from shelfwise.operators import views as V
from shelfwise.sources.tables import read_catalog

CASES = [
    (Q.filter_text_date, Q.TEXT_DATE_AFTER_SQL),
    (Q.filter_point_lookup, Q.RATING_BY_ID_SQL),
    (Q.filter_row_is_null, Q.WHOLE_ROW_NULL_RATINGS_SQL),
    (Q.filter_null_joined, Q.TITLES_WITH_NULL_AVERAGE_SQL),
    (Q.join_inner, Q.DIGITAL_EDITIONS_INNER_SQL),
    (Q.join_left, Q.EDITIONS_LEFT_DIGITAL_SQL),
    (Q.join_right, Q.EDITIONS_RIGHT_DIGITAL_SQL),
    (Q.join_full, Q.EDITIONS_FULL_DIGITAL_SQL),
    (Q.subtype_overlap, Q.SUBTYPE_OVERLAP_SQL),
    (Q.subtype_coverage, Q.SUBTYPE_COVERAGE_SQL),
    (Q.edition_type_counts, Q.EDITION_TYPE_COUNTS_SQL),
    (Q.subquery_in_correlated, Q.TITLES_WITH_PHYSICAL_TYPE_SQL),
    (Q.subquery_exists, Q.TITLES_WITH_AVERAGE_SQL),
    (Q.set_intersect, Q.SHARED_AUTHORS_INTERSECT_SQL),
    (Q.set_union, Q.AUTHORS_OF_EITHER_UNION_SQL),
    (Q.set_except, Q.OTHER_WORKS_EXCEPT_SQL),
    (Q.intersect_via_self_join, Q.SHARED_AUTHORS_SELF_JOIN_SQL),
    (Q.union_via_or, Q.AUTHORS_OF_EITHER_OR_SQL),
    (Q.except_via_not_exists, Q.OTHER_WORKS_NOT_EXISTS_SQL),
    (Q.count_editions_per_work, Q.EDITIONS_PER_WORK_SQL),
    (Q.count_works_having, Q.AUTHORS_WITH_WORKS_SQL),
    (Q.division_not_in, Q.DIVISION_NOT_IN_SQL),
    (Q.division_not_exists, Q.DIVISION_NOT_EXISTS_SQL),
    (V.view_author_works, V.AUTHOR_WORKS_VIEW_SQL),
    (V.view_admin, V.ADMIN_VIEW_SQL),
    (V.view_user, V.USER_VIEW_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, request, folder_name, query, sql):
    folder = request.getfixturevalue(folder_name)
    assert_same_bag(query(read_catalog(spark, folder)), duck(folder, sql))


@pytest.mark.parametrize("query,sql", [(Q.join_explicit_sorted, Q.WORK_EDITIONS_SORTED_SQL), (Q.join_implicit_sorted, Q.WORK_EDITIONS_PRODUCT_SORTED_SQL)])
def test_sorted_listings_keep_order(spark, odd, query, sql):
    got = norm_rows(spark_rows(query(read_catalog(spark, odd))))
    assert got == norm_rows(duck(odd, sql))


def test_product_form_plans_as_equi_join(spark, sf001):
    plan = Q.join_implicit_sorted(read_catalog(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_paired_forms_agree(spark, odd):
    c = read_catalog(spark, odd)
    assert sorted(spark_rows(Q.set_intersect(c))) == sorted(set(spark_rows(Q.intersect_via_self_join(c))))
    assert sorted(spark_rows(Q.set_union(c))) == sorted(set(spark_rows(Q.union_via_or(c))))
    assert sorted(spark_rows(Q.set_except(c))) == sorted(set(spark_rows(Q.except_via_not_exists(c))))
    assert sorted(spark_rows(Q.division_not_in(c)), key=repr) == sorted(spark_rows(Q.division_not_exists(c)), key=repr)


def test_division_with_unknown_name_returns_every_linked_work(spark, odd):
    c = read_catalog(spark, odd)
    got = Q.division_not_exists(c, "no such author name").count()
    want = duck(odd, "SELECT count(*) FROM works WHERE wid IN (SELECT wid FROM work_authors)")[0][0]
    assert got == want


def test_views_are_registered(spark, sf001):
    c = read_catalog(spark, sf001)
    V.view_admin(c)
    V.view_user(c)
    V.view_author_works(c)
    for name in ("admin_view", "user_view", "db_workauthors"):
        assert spark.catalog.tableExists(name)


def test_text_date_edge_cases(spark):
    # Made-up dates covering text order traps.
    from shelfwise.sources.tables import Catalog

    works = spark.createDataFrame(
        [("W1", "a", "May 1950"), ("W2", "b", "2001"), ("W3", "c", "2000"), ("W4", "d", "1999-12-31"), ("W5", "e", None), ("W6", "f", "[1999]"), ("W7", "g", "2000?")],
        "wid string, title string, first_publish_date string",
    )
    empty = spark.createDataFrame([], "x string")
    c = Catalog(works, empty, empty, empty, empty, empty, empty, empty)
    assert sorted(r.title for r in Q.filter_text_date(c).collect()) == ["a", "b", "f", "g"]


def test_approx_distinct_within_five_percent(spark):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    exact = dict(duck(folder, Q.DISTINCT_ISBNS_PER_WORK_SQL))
    got = dict(spark_rows(Q.approx_editions_per_work(read_catalog(spark, folder))))
    assert set(got) == set(exact)
    assert max(exact.values()) > 1000
    for wid, n in exact.items():
        assert abs(got[wid] - n) <= 0.05 * n, wid
