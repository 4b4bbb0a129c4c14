"""Batch ingestion against the one-request-at-a-time reference loader."""

from __future__ import annotations

import pytest

from conftest import as_multiset, spark_rows
from sequential_loader import ingest as sequential_ingest
from shelfwise.operators.ingest import Ingestion
from shelfwise.sources import responses as R
from shelfwise.sources.tables import read_batch, read_catalog

TABLES = ["works", "authors", "work_authors", "bios", "ratings", "editions", "digital_editions", "physical_editions"]


@pytest.fixture(scope="module", params=["sf01", "odd"])
def pair(request, spark):
    folder = request.getfixturevalue(request.param)
    batch = read_batch(spark, folder)
    latest = R.latest_documents(batch.openlib_responses, batch.wiki_responses).cache()
    ing = Ingestion(batch.work_requests, latest, read_catalog(spark, folder))
    yield ing, sequential_ingest(folder)
    latest.unpersist()


@pytest.mark.parametrize("table", TABLES)
def test_added_rows_match_reference(pair, table):
    ing, ref = pair
    got = as_multiset(spark_rows(ing.additions()[table]))
    assert got == as_multiset(ref[table])


def test_rejects_match_reference(pair):
    ing, ref = pair
    assert as_multiset(spark_rows(ing.rejects())) == as_multiset(ref["rejects"])


def test_latest_response_against_duckdb(spark, odd):
    from conftest import duck

    batch = read_batch(spark, odd)
    got = R.latest_good_response(batch.openlib_responses, batch.wiki_responses)
    want = duck(odd, R.LATEST_GOOD_RESPONSE_SQL)
    assert as_multiset(spark_rows(got)) == as_multiset(want)


def test_results_do_not_depend_on_partitioning(spark, sf01):
    ref = sequential_ingest(sf01)
    batch = read_batch(spark, sf01)
    stored = read_catalog(spark, sf01)
    shuffled = stored.replace(**{name: df.repartition(5) for name, df in stored.items()})
    latest = R.latest_documents(batch.openlib_responses.repartition(7), batch.wiki_responses.repartition(3, "request_key"))
    ing = Ingestion(batch.work_requests.repartition(4), latest, shuffled)
    for table in ("bios", "ratings", "editions"):
        assert as_multiset(spark_rows(ing.addition(table))) == as_multiset(ref[table]), table
