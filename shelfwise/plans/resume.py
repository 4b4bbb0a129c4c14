"""Restartable ingestion: commit tables and progress together, resume from the last commit.

A run writes its snapshot first and then appends one progress record (run
folder, last committed request_pos) to a progress log. A record exists only
for a complete snapshot, so a restart reads the newest record, treats that
snapshot as stored and ingests the requests after its position. Requests
processed again add nothing, because their keys are stored by then; new ids
continue from the stored high-water marks without gaps.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans.ingest_jobs import prepare, write_run
from shelfwise.schema import CATALOG_ORDER
from shelfwise.session import work_path
from shelfwise.sources.tables import read_catalog, read_table


def record_progress(spark: SparkSession, out: str, run_dir: str, committed_pos: int) -> None:
    spark.createDataFrame([(run_dir, int(committed_pos))], "run_dir string, committed_pos bigint").write.mode("append").json(
        f"{out}/_progress"
    )


def last_commit(spark: SparkSession, out: str) -> tuple[str, int] | None:
    """(snapshot folder, committed request_pos) of the newest complete run, if any."""
    try:
        log = spark.read.schema("run_dir string, committed_pos bigint").json(f"{out}/_progress")
        row = log.orderBy(F.col("committed_pos").desc()).first()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return (row.run_dir, row.committed_pos) if row else None


def ingest_from_last_commit(spark: SparkSession, path: str, out: str, until_pos: int | None = None) -> str:
    """Ingest requests after the last commit (up to ``until_pos``), commit, return the newest snapshot's folder."""
    requests = read_table(spark, path, "work_requests")
    previous = last_commit(spark, out)
    stored = f"{previous[0]}/snapshot" if previous else path
    pending = requests if previous is None else requests.where(F.col("request_pos") > F.lit(previous[1]))
    if until_pos is not None:
        pending = pending.where(F.col("request_pos") <= F.lit(until_pos))
    last = pending.agg(F.max("request_pos")).first()[0]
    if last is None:
        return stored
    # A run that was stopped before its commit leaves a folder behind, so each attempt has its own.
    run_dir = f"{out}/run-{last}-{uuid.uuid4().hex[:8]}"
    write_run(spark, prepare(spark, path, run_dir, stored=read_catalog(spark, stored), requests=pending), run_dir, stored)
    record_progress(spark, out, run_dir, last)
    return f"{run_dir}/snapshot"


def middle_request(spark: SparkSession, path: str) -> int:
    return read_table(spark, path, "work_requests").agg(F.percentile_approx("request_pos", 0.5)).first()[0]


def resume_ingest_after_stop(spark: SparkSession, path: str, stop_pos: int | None = None, out: str | None = None) -> DataFrame:
    """Ingest up to ``stop_pos``, stop, restart from the last commit; report rows added per table."""
    out = out or work_path(spark, "resumable-ingest")
    # Without requests there is no middle, and nothing is ingested.
    stop = middle_request(spark, path) if stop_pos is None else stop_pos
    ingest_from_last_commit(spark, path, out, until_pos=stop)
    final = ingest_from_last_commit(spark, path, out)
    before, after = read_catalog(spark, path), read_catalog(spark, final)
    rows = [(name, after.get(name).count() - before.get(name).count()) for name in CATALOG_ORDER]
    return spark.createDataFrame(rows, "table_name string, rows_added bigint")
