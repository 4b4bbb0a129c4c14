"""Write a catalogue as one database dump script, the form that :mod:`shelfwise.plans.restore` reads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.schema import CATALOG_TABLES
from shelfwise.session import work_path
from shelfwise.sources.copy_text import TERMINATOR, encode_rows
from shelfwise.sources.tables import Catalog, read_catalog

#: The columns whose ids a database hands out itself.
COUNTERS = (("bios", "bid"), ("ratings", "rid"))


def dump_lines(c: Catalog) -> DataFrame:
    """(table_name, line): every stored row as a line of COPY text."""
    return reduce(DataFrame.unionByName, [encode_rows(c.get(name), name).select(F.lit(name).alias("table_name"), "line") for name in sorted(CATALOG_TABLES)])


def counter_line(c: Catalog, name: str, column: str) -> DataFrame:
    """The statement that lets new ids go on after the highest stored one."""
    top = F.max(column)
    call: Column = F.format_string(f"SELECT pg_catalog.setval('public.{name}_{column}_seq', %d, %s);", F.coalesce(top, F.lit(1)), F.when(top.isNull(), "false").otherwise("true"))
    return c.get(name).agg(call.alias("line"))


def dump_script(c: Catalog) -> DataFrame:
    """All lines of the script, in order of partitions: a block per table by name, then the id counters."""
    spark = c.works.sparkSession
    text = lambda *lines: spark.range(0, 1, 1, 1).select(F.explode(F.array(*map(F.lit, lines))).alias("line"))
    parts = []
    for name in sorted(CATALOG_TABLES):
        header = f"COPY public.{name} ({', '.join(CATALOG_TABLES[name].column_names)}) FROM stdin;"
        parts += [text(header), encode_rows(c.get(name), name), text(TERMINATOR, "")]
    parts += [counter_line(c, name, column) for name, column in COUNTERS]
    return reduce(DataFrame.union, parts)


def export_catalog_dump(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write ``<out>/script``, whose parts in order of their names are one script; return its data lines with their table.

    A union keeps its inputs' partitions in order and each is written by a task of its own, so
    the script is written in parallel and never sorted.
    """
    catalog = read_catalog(spark, path)
    dump_script(catalog).write.mode("errorifexists").option("lineSep", "\n").text(f"{out or work_path(spark, 'export')}/script")
    return dump_lines(catalog)
