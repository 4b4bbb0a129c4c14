"""Snapshots that share files: a batch writes only its rows, many batches are written together again."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from conftest import as_multiset
from sequential_loader import ingest as sequential_ingest
from shelfwise.plans.ingest_jobs import ingest_catalog
from shelfwise.plans.resume import ingest_from_last_commit, resume_ingest_after_stop
from shelfwise.schema import BATCH_SCHEMAS, CATALOG_TABLES
from shelfwise.sources import snapshot
from shelfwise.sources.tables import read_catalog, table_parts


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"


def test_a_batch_writes_only_its_own_rows(spark, odd):
    out = fresh()
    ingest_catalog(spark, odd, out)
    assert [name for name in os.listdir(f"{out}/snapshot") if not name.startswith(".")] == ["_parts"]
    before, after, want = read_catalog(spark, odd), read_catalog(spark, f"{out}/snapshot"), sequential_ingest(odd)
    for name in CATALOG_TABLES:
        assert as_multiset(after.get(name).collect()) == as_multiset([*before.get(name).collect(), *want[name]])


def test_many_parts_become_one(spark, odd, monkeypatch):
    monkeypatch.setattr(snapshot, "MOST_PARTS", 2)
    out = fresh()
    for until in (10, 30, None):
        path = ingest_from_last_commit(spark, odd, out, until_pos=until)
    parts = table_parts(spark, path)
    # The second batch made three datasets, which were written together; the third added one.
    assert all(len(p) == 2 for p in parts.values()) and sum(p.endswith("/snapshot/works.parquet") for p in parts["works"]) == 1
    once = fresh()
    ingest_catalog(spark, odd, once)
    for name in CATALOG_TABLES:
        assert as_multiset(read_catalog(spark, path).get(name).collect()) == as_multiset(read_catalog(spark, f"{once}/snapshot").get(name).collect())


@pytest.fixture
def without_requests(odd):
    """The tables of ``odd`` with an empty request table."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in [*CATALOG_TABLES, *BATCH_SCHEMAS]:
        table = pq.read_table(f"{odd}/{name}.parquet")
        pq.write_table(table.slice(0, 0) if name == "work_requests" else table, f"{folder}/{name}.parquet")
    return folder


def test_restart_without_requests_adds_nothing(spark, without_requests):
    found = resume_ingest_after_stop(spark, without_requests, out=fresh()).collect()
    assert {r.table_name: r.rows_added for r in found} == dict.fromkeys(CATALOG_TABLES, 0)
