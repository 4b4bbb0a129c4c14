"""Catalogue reports against their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from conftest import assert_same_bag, duck
from shelfwise.operators import reports
from shelfwise.sources import responses as R
from shelfwise.sources.tables import read_batch, read_catalog


@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
def test_author_bibliography(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    assert_same_bag(reports.author_bibliography(read_catalog(spark, folder)), duck(folder, reports.AUTHOR_BIBLIOGRAPHY_SQL))


@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
def test_stale_ratings(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    batch = read_batch(spark, folder)
    latest = R.latest_documents(batch.openlib_responses, batch.wiki_responses)
    got = reports.stale_ratings(read_catalog(spark, folder), latest, 30)
    want = duck(folder, reports.STALE_RATINGS_SQL)
    assert len(want) > 0
    assert_same_bag(got, want)


@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
def test_edition_format_spellings(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    got = reports.edition_format_spellings(read_catalog(spark, folder))
    assert_same_bag(got, duck(folder, reports.FORMAT_SPELLINGS_SQL))
