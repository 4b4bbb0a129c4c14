"""Row-level differences between two catalogue snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["table_name", "line"]


def count_lines(lines: DataFrame, before: int, after: int) -> DataFrame:
    """``lines`` with what each adds to the first and to the second snapshot's number of such rows."""
    return lines.select(*KEY, F.lit(before).cast("bigint").alias("n_before"), F.lit(after).cast("bigint").alias("n_after"))


def total(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*KEY).agg(F.sum("n_before").alias("n_before"), F.sum("n_after").alias("n_after"))


def changed_lines(before: DataFrame, after: DataFrame, shared: DataFrame | None = None) -> DataFrame:
    """(table_name, line, n_before, n_after) of the rows that two snapshots hold a different number of times.

    All inputs are (table_name, line). ``shared`` holds rows that are in both snapshots besides those of
    ``before`` and ``after``: they can't make a difference, so they are only counted where there is one.
    """
    changed = total(count_lines(before, 1, 0).unionByName(count_lines(after, 0, 1))).where("n_before <> n_after")
    if shared is None:
        return changed
    same = count_lines(shared.join(changed, KEY, "left_semi"), 1, 1)
    return total(changed.unionByName(same))
