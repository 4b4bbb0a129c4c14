"""Snapshot sinks: typed catalogue tables written into fresh folders.

A snapshot is never written over: every write goes to a new folder, so plans
that are still reading an older snapshot are unaffected. A snapshot that differs
little from the one before shares its files: it stores only new datasets and a
list of all. It needs the folders it names; :func:`write_catalog` makes a copy
that stands alone.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.schema import CATALOG_TABLES
from shelfwise.sources.tables import PARTS_SCHEMA, Catalog, parts_path, read_catalog, read_table, table_parts, table_path

#: Datasets that a table may consist of before its rows are written together again.
MOST_PARTS = 50


def apply_defaults(df: DataFrame, name: str) -> DataFrame:
    """Add the declared columns ``df`` lacks, each holding its declared default.

    Only absent columns are filled: an explicit NULL in a present column
    stays NULL (ratings.cnt defaults to 0, other columns to NULL).
    """
    present = set(df.columns)
    missing = [col for col in CATALOG_TABLES[name].columns if col.name not in present]
    return df.select("*", *[F.lit(col.default).cast(col.dtype).alias(col.name) for col in missing])


def conform(name: str, df: DataFrame) -> DataFrame:
    """Select a table's declared columns in order, cast to their declared types; absent columns get defaults."""
    df = apply_defaults(df, name)
    return df.select(*[F.col(col.name).cast(col.dtype).alias(col.name) for col in CATALOG_TABLES[name].columns])


def write_table(df: DataFrame, base: str, name: str) -> str:
    path = table_path(base, name)
    df.write.mode("errorifexists").parquet(path)
    return path


def run_concurrently(tasks) -> list:
    """Run independent Spark actions (zero-argument callables) as concurrent jobs.

    The jobs share the executors, so small tables no longer leave them idle
    while a large one writes; the first failure is raised.
    """
    tasks = list(tasks)
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def write_catalog(c: Catalog, base: str) -> str:
    """Write the eight tables with their declared types into the new folder ``base``."""
    run_concurrently(lambda name=name, df=df: write_table(conform(name, df), base, name) for name, df in c.items())
    return base


def write_parts(spark: SparkSession, base: str, parts: dict[str, list[str]]) -> None:
    """List the datasets of every table of the snapshot ``base``; once this is written, the snapshot is whole."""
    rows = [(name, path) for name, paths in parts.items() for path in paths]
    spark.createDataFrame(rows, PARTS_SCHEMA).coalesce(1).write.mode("errorifexists").json(parts_path(base))


def extend_snapshot(spark: SparkSession, stored: str, added: dict[str, str], base: str) -> None:
    """Write the snapshot ``base``: that at ``stored`` and, by table, the datasets ``added``, without copying either.

    A table of more than ``MOST_PARTS`` datasets is written anew, so that reading it stays cheap.
    """
    parts = table_parts(spark, stored)
    for name, path in added.items():
        parts[name] = [*parts[name], path]
        if len(parts[name]) > MOST_PARTS:
            parts[name] = [write_table(read_table(spark, stored, name, parts), base, name)]
    write_parts(spark, base, parts)


def replace_tables(spark: SparkSession, stored: str, tables: dict[str, DataFrame], base: str) -> None:
    """Write the snapshot ``base``: ``tables`` anew, and all others as they are at ``stored``."""
    parts = table_parts(spark, stored)
    run_concurrently(lambda name=name, df=df: write_table(conform(name, df), base, name) for name, df in tables.items())
    write_parts(spark, base, parts | {name: [table_path(base, name)] for name in tables})


def table_counts(spark: SparkSession, base: str, column: str = "rows_written") -> DataFrame:
    """(table_name, <column>) row counts of a written snapshot, read from its files."""
    frames = [
        df.agg(F.count(F.lit(1)).alias(column)).select(F.lit(name).alias("table_name"), column)
        for name, df in read_catalog(spark, base).items()
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


def sink_tables(spark: SparkSession, c: Catalog, base: str) -> DataFrame:
    """Persist the catalogue into the new folder ``base``; report rows per table."""
    write_catalog(c, base)
    return table_counts(spark, base)


# Lookup columns each table is clustered by; a trailing column lets the range
# partitioner split a hot leading value over several files.
CLUSTER_KEYS = {
    "work_authors": ("wid", "aid"),
    "bios": ("aid", "bid"),
    "works": ("title", "wid"),
}


def write_clustered(df: DataFrame, base: str, name: str, keys: tuple[str, ...], partitions: int | None = None) -> str:
    """Range-partition by ``keys`` and sort within files, so each file and row group
    covers a narrow key range and selective reads skip the rest by statistics."""
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    clustered = ranged.sortWithinPartitions(*keys)
    return write_table(clustered, base, name)


def sink_clustered(spark: SparkSession, c: Catalog, base: str, partitions: int | None = None) -> DataFrame:
    """Write links by wid, bios by aid and works by title; return the links read back."""
    run_concurrently(
        lambda name=name, keys=keys: write_clustered(conform(name, c.get(name)), base, name, keys, partitions)
        for name, keys in CLUSTER_KEYS.items()
    )
    return read_table(spark, base, "work_authors")
