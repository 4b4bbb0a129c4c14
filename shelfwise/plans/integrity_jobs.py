"""Integrity, quarantine, cascade and sink jobs over a snapshot folder.

Jobs that write take an output folder; when it is omitted they write into a
fresh folder beside the session's checkpoint folder. Reports are read back
from what was written, so the returned DataFrame reflects the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import cascade as C
from shelfwise.operators import integrity as I
from shelfwise.session import work_path
from shelfwise.sources import snapshot as S
from shelfwise.sources.tables import Catalog, read_catalog, table_path

HOT_WORK = "OL100000000000W"
NAMESAKE_AUTHOR = "OL100000000001A"


def enforce_types(spark: SparkSession, path: str) -> DataFrame:
    return I.enforce_types(read_catalog(spark, path))


def check_not_null(spark: SparkSession, path: str) -> DataFrame:
    return I.check_not_null(read_catalog(spark, path))


def check_unique(spark: SparkSession, path: str) -> DataFrame:
    return I.check_unique(read_catalog(spark, path))


def check_foreign_keys(spark: SparkSession, path: str) -> DataFrame:
    return I.check_foreign_keys(read_catalog(spark, path))


def validate_isbn10(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    return I.validate_isbn10(read_catalog(spark, path), strict)


def validate_catalog(spark: SparkSession, path: str, report_dir: str | None = None) -> DataFrame:
    """Integrity report over the snapshot at ``path``, written into ``report_dir``."""
    out = report_dir or work_path(spark, "validation")
    I.validate_catalog(read_catalog(spark, path)).write.mode("errorifexists").parquet(table_path(out, "validation_report"))
    return spark.read.parquet(table_path(out, "validation_report"))


def quarantine_invalid_rows(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Split the snapshot into ``<out>/clean`` and ``<out>/quarantine``; return the report.

    The distinct rows and the values that condemn some of them are written once under
    ``<out>/_staging``; both outputs read those files, and the report reads the quarantine.
    """
    out = out or work_path(spark, "quarantine")

    def persist(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("errorifexists").parquet(table_path(f"{out}/_staging", name))
        return spark.read.schema(df.schema).parquet(table_path(f"{out}/_staging", name))

    def set_apart(name: str, df: DataFrame) -> DataFrame:
        target = table_path(f"{out}/quarantine", name)
        df.where(F.col("status") != "kept").withColumnRenamed("status", "reason").write.mode("errorifexists").parquet(target)
        return spark.read.parquet(target).withColumnRenamed("reason", "status")

    judged = I.classify_rows(read_catalog(spark, path), materialize=persist)
    S.write_catalog(Catalog(**{name: df.where(F.col("status") == "kept").drop("status") for name, df in judged.items()}), f"{out}/clean")
    apart = S.run_concurrently(lambda name=name, df=df: set_apart(name, df) for name, df in judged.items())
    return I.quarantine_report(dict(zip(judged, apart)))


def delete_work_cascade(spark: SparkSession, path: str, wids: list[str] | None = None, out: str | None = None) -> DataFrame:
    """Delete works with their dependants; write the remaining tables to a new snapshot."""
    report, remaining = C.delete_work_cascade(spark, read_catalog(spark, path), wids or [HOT_WORK])
    out = out or work_path(spark, "after-work-delete")
    S.write_catalog(remaining, out)
    return report


def delete_author_cascade(spark: SparkSession, path: str, aids: list[str] | None = None, out: str | None = None) -> DataFrame:
    """Delete authors with their links and bios; write the remaining tables to a new snapshot."""
    report, remaining = C.delete_author_cascade(spark, read_catalog(spark, path), aids or [NAMESAKE_AUTHOR])
    out = out or work_path(spark, "after-author-delete")
    S.write_catalog(remaining, out)
    return report


def delete_edition_cascade(
    spark: SparkSession, path: str, isbn10s: tuple[str, ...] = ("0000000001", "000000001X", "0000000028"), wid: str | None = None, out: str | None = None
) -> DataFrame:
    """Delete editions with their subtype rows; write the remaining tables to a new snapshot."""
    report, remaining = C.delete_edition_cascade(spark, read_catalog(spark, path), isbn10s, wid)
    S.write_catalog(remaining, out or work_path(spark, "after-edition-delete"))
    return report


def sink_tables(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Copy the snapshot's eight tables into a new folder; report rows written."""
    return S.sink_tables(spark, read_catalog(spark, path), out or work_path(spark, "snapshot"))


def sink_clustered(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Rewrite links, bios and works clustered by lookup column; return the links read back."""
    return S.sink_clustered(spark, read_catalog(spark, path), out or work_path(spark, "clustered"))
