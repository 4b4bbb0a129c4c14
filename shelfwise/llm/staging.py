"""Intermediate tables that outlive a lost executor."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import work_path

#: Spark's switch for removing a query's shuffle files at its end.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


#: Tables of each open :func:`staged_for_now`, innermost last.
_open: list[list[str]] = []


@contextmanager
def staged_for_now(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that :func:`stage` writes inside, at the end. Results that read them must be written by then."""
    _open.append([])
    try:
        yield
    finally:
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, _open.pop()):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Give ``key`` another value while a job runs."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def stage(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared work folder and read it back, which also cuts its lineage.

    Nothing needs its shuffle files after that, so they go at once.
    """
    spark = df.sparkSession
    path = work_path(spark, kind)
    with setting(spark, CLEANUP, "true"):
        df.write.parquet(path)
    for tables in _open[-1:]:
        tables.append(path)
    return spark.read.schema(df.schema).parquet(path)
