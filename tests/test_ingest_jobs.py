"""Ingestion jobs that write snapshots: full run, rerun, resume after a stop, streaming."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sequential_loader import ingest as sequential_ingest
from shelfwise.operators.ingest import Ingestion
from shelfwise.plans import ingest_jobs as J
from shelfwise.plans.resume import resume_ingest_after_stop
from shelfwise.schema import CATALOG_ORDER
from shelfwise.sources.tables import read_batch, read_catalog, read_table
from shelfwise.streaming.ingest_stream import answers_since, consume_responses, stream_ingest_responses


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="module")
def expected(odd):
    ref = sequential_ingest(odd)
    return {name: len(ref[name]) for name in CATALOG_ORDER}


def test_ingest_catalog_writes_merged_snapshot(spark, odd, expected):
    out = fresh_dir() + "/run"
    summary = {r.table_name: (r.rows_added, r.rows_total) for r in J.ingest_catalog(spark, odd, out).collect()}
    stored = read_catalog(spark, odd)
    for name in CATALOG_ORDER:
        added, total = summary[name]
        assert added == expected[name], name
        assert total == stored.get(name).count() + added, name
    rejects = spark.read.parquet(f"{out}/rejects.parquet")
    assert rejects.count() > 0

    # A second run against the new snapshot adds nothing.
    again = Ingestion.from_batch(read_batch(spark, odd), read_catalog(spark, f"{out}/snapshot"))
    for name in CATALOG_ORDER:
        assert again.addition(name).count() == 0, name


@pytest.mark.parametrize("stop_pos", [None, 0, 10_000_000])
def test_resume_after_stop_equals_one_run(spark, odd, expected, stop_pos):
    got = {r.table_name: r.rows_added for r in resume_ingest_after_stop(spark, odd, stop_pos, fresh_dir() + "/r").collect()}
    assert got == expected


def split_log(src: str, dst: str, parts: int) -> None:
    """Write a response table as several files in row order; the late rows logged at its end land in the last file."""
    os.makedirs(dst)
    table = pq.read_table(src)
    n = table.num_rows
    size = max(1, n // parts)
    for i, start in enumerate(range(0, n, size)):
        pq.write_table(table.slice(start, size), f"{dst}/part-{i:04d}.parquet")


@pytest.mark.parametrize("files_per_trigger", [1, 3])
def test_stream_final_state_equals_batch(spark, odd, expected, files_per_trigger):
    base = fresh_dir()
    split_log(f"{odd}/openlib_responses.parquet", f"{base}/openlib", 5)
    split_log(f"{odd}/wiki_responses.parquet", f"{base}/wiki", 3)
    summary = stream_ingest_responses(
        spark, odd, f"{base}/out", openlib_path=f"{base}/openlib", wiki_path=f"{base}/wiki", files_per_trigger=files_per_trigger
    )
    assert {r.table_name: r.rows_added for r in summary.collect()} == expected


def test_stream_reads_single_file_tables(spark, sf001):
    ref = sequential_ingest(sf001)
    summary = stream_ingest_responses(spark, sf001, fresh_dir() + "/out")
    assert {r.table_name: r.rows_added for r in summary.collect()} == {n: len(ref[n]) for n in CATALOG_ORDER}


def test_stream_restart_from_checkpoint(spark, odd, expected):
    """A restart merges new answers with the winners kept, rereads no older batch, and adds the batch run's rows."""
    import shutil

    base = fresh_dir()
    split_log(f"{odd}/openlib_responses.parquet", f"{base}/all_openlib", 6)
    split_log(f"{odd}/wiki_responses.parquet", f"{base}/wiki", 2)
    os.makedirs(f"{base}/openlib")
    parts = sorted(os.listdir(f"{base}/all_openlib"))
    for p in parts[:3]:
        shutil.copy(f"{base}/all_openlib/{p}", f"{base}/openlib/{p}")
    kwargs = dict(openlib_path=f"{base}/openlib", wiki_path=f"{base}/wiki", files_per_trigger=2)
    stream_ingest_responses(spark, odd, f"{base}/out", **kwargs).collect()
    older = set(os.listdir(f"{base}/out/response_log"))
    for p in parts[3:]:
        shutil.copy(f"{base}/all_openlib/{p}", f"{base}/openlib/{p}")

    consume_responses(spark, kwargs["openlib_path"], kwargs["wiki_path"], f"{base}/out", 2)
    files = {r[0] for r in answers_since(spark, f"{base}/out")[0].select(F.input_file_name()).distinct().collect()}
    assert any("/response_log/" in f for f in files) and any("/winners/" in f for f in files)
    assert not any(f"/response_log/{batch}/" in f for f in files for batch in older)

    summary = stream_ingest_responses(spark, odd, f"{base}/out", **kwargs)
    assert {r.table_name: r.rows_added for r in summary.collect()} == expected
    assert answers_since(spark, f"{base}/out")[1] is None

    J.ingest_catalog(spark, odd, f"{base}/batch").collect()
    run = max((f"{base}/out/catalog/{r}" for r in os.listdir(f"{base}/out/catalog")), key=os.path.getmtime)
    for name in CATALOG_ORDER:
        streamed, batch = (read_table(spark, f"{d}/added", name) for d in (run, f"{base}/batch"))
        assert streamed.exceptAll(batch).isEmpty() and batch.exceptAll(streamed).isEmpty(), name


def test_stream_refreshes_while_answers_arrive(spark, odd, expected):
    import glob

    base = fresh_dir()
    split_log(f"{odd}/openlib_responses.parquet", f"{base}/openlib", 4)
    split_log(f"{odd}/wiki_responses.parquet", f"{base}/wiki", 2)
    summary = stream_ingest_responses(
        spark, odd, f"{base}/out", openlib_path=f"{base}/openlib", wiki_path=f"{base}/wiki", files_per_trigger=1, refresh_every=2
    )
    assert {r.table_name: r.rows_added for r in summary.collect()} == expected
    refreshed = glob.glob(f"{base}/out/catalog/batch-*/snapshot/_parts")
    assert len(refreshed) >= 1
