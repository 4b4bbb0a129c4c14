"""Insert-if-absent merges and dense surrogate ids.

``insert_if_absent`` keeps stored rows as they are and adds, per key, the
earliest batch row whose key no stored row holds. The earliest row is found
with a ``min`` over a struct led by the order columns: an ordinary aggregate
that combines partially on the map side, so a key repeated by a third of the
batch still ships one row per map task.

``assign_surrogate_keys`` numbers rows densely in a total order without a
single-partition window. Rows are cut into buckets by approximate quantiles of
the leading order column (the bounds are a handful of literals), numbered
within each bucket, and shifted by the sizes of the earlier buckets, which
come from a table with one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def first_per_key(batch: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row that sorts first by ``order`` (a total order within the key)."""
    values = [c for c in batch.columns if c not in keys and c not in order]
    earliest = F.min(F.struct(*[F.col(c) for c in order + values])).alias("_first")
    return batch.groupBy(*keys).agg(earliest).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order + values])


def insert_if_absent(stored: DataFrame, batch: DataFrame, keys: list[str], order: list[str]) -> tuple[DataFrame, DataFrame]:
    """(added, merged): batch rows new by ``keys``, earliest by ``order``; merged = stored + added."""
    candidates = first_per_key(batch, keys, order)
    added = candidates.join(stored.select(*keys), keys, "left_anti")
    merged = stored.unionByName(added.select(*stored.columns))
    return added, merged


def high_water_mark(stored: DataFrame, column: str) -> Column:
    """Highest stored id (0 when there is none), as a scalar subquery."""
    return stored.select(F.coalesce(F.max(column), F.lit(0)).cast("bigint")).scalar()


def assign_surrogate_keys(
    df: DataFrame,
    column: str,
    order: list[str],
    start: Column | int = 0,
    buckets: int | None = None,
    bounds_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``column`` = start + 1, 2, ... following ``order``, which must be total.

    The leading order column must be numeric. Ids depend only on the rows and
    the order, not on partitioning, file order or reruns. Bucket bounds only
    balance the work: ``bounds_from``, a cheaper DataFrame holding the leading
    column with a similar spread, may supply them instead of ``df``.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    lead = order[0]
    source = bounds_from if bounds_from is not None else df
    low, high = source.select(F.min(lead).cast("double"), F.max(lead).cast("double")).first()
    if n > 1 and low is not None and low < high:
        bucket = F.width_bucket(F.col(lead).cast("double"), F.lit(low), F.lit(high), F.lit(n))
    else:
        bucket = F.lit(0)
    keyed = df.withColumn("_bucket", bucket)
    sizes = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    # One row per bucket, so this window and the broadcast stay small.
    offsets = sizes.select(
        "_bucket",
        (F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    numbered = keyed.withColumn("_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order)))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        numbered.join(F.broadcast(offsets), "_bucket")
        .withColumn(column, (start_col + F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_rn")).cast("bigint"))
        .drop("_bucket", "_offset", "_rn")
    )
