"""Health of the two web APIs per endpoint and hour, kept current while responses arrive.

Repeated rows are dropped by the stream's own state, which holds a digest of
every response seen; so they count once however far apart they arrive, and no
row is ever too late. On large logs, let the session keep that state in RocksDB
(``spark.sql.streaming.stateStore.providerClass``).

Each micro-batch appends the new figures of the hours that it touched. Figures
only grow, so the largest of each is the current one, even if a batch is
written twice around a restart.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import work_path
from shelfwise.sources import responses as R
from shelfwise.sources.tables import table_path
from shelfwise.streaming.ingest_stream import response_stream

FIGURES_SCHEMA = (
    "endpoint string, hour_start timestamp, n_responses bigint, n_good bigint, n_limited bigint, n_server_errors bigint, n_broken bigint"
)
FIGURES = ("n_responses", "n_good", "n_limited", "n_server_errors", "n_broken")


def hourly_figures(responses: DataFrame) -> DataFrame:
    """The figures per endpoint and full hour in UTC, of a stream or a table; repeated rows count once."""
    judged = R.with_good_flag(responses).select("endpoint", "request_key", "fetched_at", "status", "good", F.unhex(F.sha2("body", 256)).alias("digest"))
    distinct = judged.dropDuplicates(["endpoint", "request_key", "fetched_at", "status", "digest"])
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("fetched_at") / 3600) * 3600)
    number = lambda condition: F.count(F.when(condition, 1))
    status, good = F.col("status"), F.col("good")
    return distinct.groupBy("endpoint", hour.alias("hour_start")).agg(
        F.count("*").alias("n_responses"),
        number(good).alias("n_good"),
        number(status == 429).alias("n_limited"),
        number(status.between(500, 599)).alias("n_server_errors"),
        number((status == 200) & ~good).alias("n_broken"),
    )


def current_figures(spark: SparkSession, out: str) -> DataFrame:
    """The result table as of the last finished micro-batch; it can be read while the stream runs."""
    versions = spark.read.schema(FIGURES_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{out}/figures")
    return versions.groupBy("endpoint", "hour_start").agg(*[F.max(c).alias(c) for c in FIGURES])


def monitor_fetches(
    spark: SparkSession,
    path: str,
    out: str | None = None,
    openlib_path: str | None = None,
    wiki_path: str | None = None,
    files_per_trigger: int = 1000,
) -> DataFrame:
    """Read both response logs as streams until all of their files are counted; return the figures.

    The logs default to the tables at ``path``. Calling again with the same ``out`` goes on from the
    checkpoint there and reads only new files.
    """
    out = out or work_path(spark, "fetch-monitor")
    logs = [openlib_path or table_path(path, "openlib_responses"), wiki_path or table_path(path, "wiki_responses")]
    openlib, wiki = [response_stream(spark, log, files_per_trigger) for log in logs]

    def append(figures: DataFrame, batch_id: int) -> None:
        figures.write.mode("errorifexists").parquet(f"{out}/figures/{batch_id}-{uuid.uuid4().hex[:12]}")

    query = (
        hourly_figures(openlib.unionByName(wiki)).writeStream.outputMode("update").foreachBatch(append)
        .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return current_figures(spark, out)
