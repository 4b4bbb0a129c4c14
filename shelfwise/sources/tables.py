"""Typed scans of catalogue snapshots and ingestion batches.

A snapshot is a folder holding one Parquet dataset per table, named
``<table>.parquet``, or a list of the datasets that make up each table, which
other snapshots may share. Every scan uses the declared schema, so nothing is inferred
and Catalyst can push filters and column selection into the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.schema import BATCH_SCHEMAS, CATALOG_TABLES


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


PARTS_SCHEMA = "table_name string, path string"


def parts_path(base: str) -> str:
    """Where a snapshot lists the datasets of its tables, if it shares any."""
    return f"{base.rstrip('/')}/_parts"


def table_parts(spark: SparkSession, base: str) -> dict[str, list[str]]:
    """The datasets that hold each catalogue table's rows: those listed in the snapshot, else one of its own."""
    own = {name: [table_path(base, name)] for name in CATALOG_TABLES}
    try:
        # As a pattern, a missing list is no more than an empty match; as a plain path, Spark would log a warning.
        listed = spark.read.schema(PARTS_SCHEMA).json(f"{parts_path(base)[:-1]}[s]").collect()  # a few rows per table
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return own
    return own | {name: sorted(r.path for r in listed if r.table_name == name) for name in {r.table_name for r in listed}}


def read_table(spark: SparkSession, base: str, name: str, parts: dict[str, list[str]] | None = None) -> DataFrame:
    """Scan one catalogue or batch table with its declared schema; ``parts`` saves looking them up."""
    if name in BATCH_SCHEMAS:
        return spark.read.schema(BATCH_SCHEMAS[name]).parquet(table_path(base, name))
    return spark.read.schema(CATALOG_TABLES[name].schema).parquet(*(parts or table_parts(spark, base))[name])


@dataclass(frozen=True)
class Catalog:
    """The eight catalogue tables as DataFrames."""

    works: DataFrame
    authors: DataFrame
    work_authors: DataFrame
    bios: DataFrame
    ratings: DataFrame
    editions: DataFrame
    digital_editions: DataFrame
    physical_editions: DataFrame

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self)]

    def replace(self, **tables: DataFrame) -> "Catalog":
        current = dict(self.items())
        current.update(tables)
        return Catalog(**current)


def read_catalog(spark: SparkSession, base: str) -> Catalog:
    parts = table_parts(spark, base)
    return Catalog(**{name: read_table(spark, base, name, parts) for name in CATALOG_TABLES})


@dataclass(frozen=True)
class Batch:
    """One ingestion run: ordered requests and the saved API answers."""

    work_requests: DataFrame
    openlib_responses: DataFrame
    wiki_responses: DataFrame


def read_batch(spark: SparkSession, base: str) -> Batch:
    return Batch(**{name: read_table(spark, base, name) for name in BATCH_SCHEMAS})


def scan_table(
    spark: SparkSession,
    base: str,
    name: str,
    columns: list[str] | None = None,
    aliases: dict[str, str] | None = None,
) -> DataFrame:
    """Scan a table keeping ``columns`` (all when None), renaming per ``aliases``."""
    df = read_table(spark, base, name)
    wanted = columns or df.columns
    aliases = aliases or {}
    return df.select(*[F.col(c).alias(aliases.get(c, c)) for c in wanted])
