"""Streaming ingestion of saved responses as they arrive.

Both response logs are read as file streams. Each micro-batch keeps its good
responses reduced to the best one per (request_key, endpoint) and appends
them to a response log under its batch id; a replayed batch only repeats
rows, which cannot change a per-key maximum. Late rows are not dropped:
winners are chosen over the whole log by fetched_at, so a late arrival
competes like any other row, whatever micro-batch it lands in.

The winners are kept: each derivation merges the last ones with the
micro-batches logged since, so the log's age and its repeated polls cost
nothing. Log and checkpoint belong together, as both count the batches.

When the stream has consumed what is available, the catalogue is derived
from the winning documents with the batch rules, so its final state equals
the batch ingestion's and does not depend on how the stream was split.
Inserting rows micro-batch by micro-batch would instead freeze values taken
from answers that a newer answer, possibly arriving late, supersedes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.ingest import Ingestion
from shelfwise.plans.ingest_jobs import staging, write_run
from shelfwise.plans.resume import last_commit, record_progress
from shelfwise.schema import RESPONSE_SCHEMA
from shelfwise.session import work_path
from shelfwise.sources import responses as R
from shelfwise.sources.tables import read_catalog, read_table, table_path


def as_glob(path: str) -> str:
    """The same path written as a glob, so a single file works as a stream source too.

    A file stream source needs a folder or a glob; wrapping the last character
    in a one-character class matches exactly the same file or folder.
    """
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def response_stream(spark: SparkSession, source: str, files_per_trigger: int = 1000) -> DataFrame:
    """A streaming DataFrame over a response log (a Parquet file or folder)."""
    return (
        spark.readStream.schema(RESPONSE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(as_glob(source))
    )


def log_best_responses(log_dir: str, after_batch=None):
    """foreachBatch sink: write the micro-batch's best good response per key.

    Each attempt writes a folder of its own under the batch id; a replayed
    batch adds a second copy of the same rows, which cannot change a
    maximum, so nothing is ever overwritten or deleted. ``after_batch``
    (batch_id -> None), when given, runs once the batch is logged.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex[:12]
        R.latest_documents(batch).write.mode("errorifexists").parquet(f"{log_dir}/batch_id={batch_id}/attempt={attempt}")
        if after_batch is not None:
            after_batch(batch_id)

    return sink


def consume_responses(
    spark: SparkSession, openlib_path: str, wiki_path: str, out: str, files_per_trigger: int = 1000, after_batch=None
) -> str:
    """Run the stream until all available files are consumed; return the response log folder."""
    log_dir = f"{out}/response_log"
    stream = response_stream(spark, openlib_path, files_per_trigger).unionByName(
        response_stream(spark, wiki_path, files_per_trigger)
    )
    query = (
        stream.writeStream.foreachBatch(log_best_responses(log_dir, after_batch))
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return log_dir


def answers_since(spark: SparkSession, out: str) -> tuple[DataFrame, int | None]:
    """The winners kept last and all answers logged after them, with the newest batch that logged any."""
    log = spark.read.parquet(f"{out}/response_log").drop("attempt")
    kept = last_commit(spark, f"{out}/winners")
    fresh = log.where(F.col("batch_id") > kept[1]) if kept else log
    newest = fresh.agg(F.max("batch_id")).first()[0]
    answers = fresh.drop("batch_id")
    if kept:
        winners = spark.read.schema(answers.schema).parquet(kept[0])
        answers = winners if newest is None else winners.unionByName(answers)
    return answers, newest


def keep_winners(spark: SparkSession, out: str) -> DataFrame:
    """The winning document per key over every logged micro-batch, stored for the next time."""
    answers, newest = answers_since(spark, out)
    if newest is None:
        return answers
    order = F.struct("fetched_at", "body")
    winners = (
        answers.groupBy("request_key", "endpoint")
        .agg(F.max(order).alias("w"), F.max_by("doc", order).alias("doc"))
        .select("request_key", "endpoint", "w.fetched_at", "w.body", "doc")
    )
    path = table_path(f"{out}/winners", f"until-{newest}-{uuid.uuid4().hex[:8]}")
    winners.write.mode("errorifexists").partitionBy("endpoint").parquet(path)
    record_progress(spark, f"{out}/winners", path, newest)
    return spark.read.schema(answers.schema).parquet(path)


def derive_catalog(spark: SparkSession, path: str, out: str, run: str) -> DataFrame:
    """Ingest the winners logged under ``out`` so far into the catalogue stored at ``path``, writing under ``run``."""
    ing = Ingestion(
        read_table(spark, path, "work_requests"), keep_winners(spark, out), read_catalog(spark, path), materialize=staging(spark, run)
    )
    return write_run(spark, ing, run, path).select("table_name", "rows_added")


def stream_ingest_responses(
    spark: SparkSession,
    path: str,
    out: str | None = None,
    openlib_path: str | None = None,
    wiki_path: str | None = None,
    files_per_trigger: int = 1000,
    refresh_every: int | None = None,
) -> DataFrame:
    """Stream the response logs, then write the catalogue; return (table_name, rows_added).

    ``path`` holds the requests and the stored catalogue; the response logs
    default to the tables there and may be any folders of Parquet files.
    With ``refresh_every`` N, the catalogue is also derived from the winners
    seen so far after every N-th micro-batch, into ``out/catalog/batch-<id>-*``,
    so readers can follow ingestion while answers still arrive. Calling again
    with the same ``out`` resumes the stream from its checkpoint, consumes
    only new files, and derives the final catalogue into a new run folder.
    """
    out = out or work_path(spark, "stream-ingest")

    def refresh(batch_id: int) -> None:
        if refresh_every and (batch_id + 1) % refresh_every == 0:
            derive_catalog(spark, path, out, f"{out}/catalog/batch-{batch_id}-{uuid.uuid4().hex[:8]}").collect()

    consume_responses(
        spark,
        openlib_path or table_path(path, "openlib_responses"),
        wiki_path or table_path(path, "wiki_responses"),
        out,
        files_per_trigger,
        after_batch=refresh if refresh_every else None,
    )
    return derive_catalog(spark, path, out, f"{out}/catalog/run-{uuid.uuid4().hex[:12]}")
