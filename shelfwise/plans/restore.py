"""Restore the catalogue from one dump script: split blocks, decode, validate, write.

Blocks load in whatever order the script has them (children may come before
parents); validation runs once all tables are loaded, so block order alone
never causes a reject.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.integrity import validate_catalog
from shelfwise.schema import CATALOG_TABLES
from shelfwise.session import work_path
from shelfwise.sources.copy_text import decode_rows, find_blocks, script_lines, with_block
from shelfwise.sources.snapshot import table_counts, write_catalog
from shelfwise.sources.tables import Catalog, read_catalog, table_path


def decode_script(spark: SparkSession, script_path: str, staging: str) -> Catalog:
    """All COPY blocks of the script as typed tables (empty for tables it lacks).

    Data lines are written once, partitioned by block, so each table's decode
    reads only its own block's files.
    """
    lines = script_lines(spark, script_path)
    blocks = find_blocks(lines)
    with_block(lines, blocks).write.mode("errorifexists").partitionBy("block").parquet(staging)
    tagged = spark.read.parquet(staging) if blocks else None
    tables: dict[str, DataFrame] = {}
    for i, b in enumerate(blocks):
        if b.table not in CATALOG_TABLES:
            continue
        rows = decode_rows(tagged.where(F.col("block") == i), b.table, b.columns)
        tables[b.table] = tables[b.table].unionByName(rows) if b.table in tables else rows
    for name, t in CATALOG_TABLES.items():
        tables.setdefault(name, spark.createDataFrame([], t.schema))
    return Catalog(**tables)


def restore_catalog_dump(spark: SparkSession, script_path: str, out: str | None = None) -> DataFrame:
    """Decode the script into ``<out>/snapshot``, write its integrity report, return rows per table."""
    out = out or work_path(spark, "restore")
    catalog = decode_script(spark, script_path, f"{out}/_staging/lines.parquet")
    write_catalog(catalog, f"{out}/snapshot")
    restored = read_catalog(spark, f"{out}/snapshot")
    validate_catalog(restored).write.mode("errorifexists").parquet(table_path(out, "validation_report"))
    return table_counts(spark, f"{out}/snapshot", "rows_loaded")
