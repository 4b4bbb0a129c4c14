"""Mix sources to target weights with a low-discrepancy schedule of equal blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.staging import stage

#: Words in one block of the schedule.
BLOCK_WORDS = 128
#: Weights of the sources in code point order, repeating.
WEIGHTS = (3, 1, 2)
#: Words in the mix as a share of all words, and how often a source may be repeated.
SHARE, EPOCHS = 1.5, 2
#: Parts of a running total that are summed apart; a fixed number of rows per source.
PARTS = 4096
#: The golden ratio's fractional part: its multiples fill the unit interval evenly.
GOLDEN = 0.6180339887498949


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def running_total(df: DataFrame, value: str, order: list[str]) -> DataFrame:
    """Add ``before``: the sum of ``value`` over earlier rows of the same ``source``.

    Rows carry a ``part`` that follows ``order``. Totals per part are summed first,
    so one source with most rows is still split over tasks.
    """
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base = df.groupBy("source", "part").agg(F.sum(value).alias("sum")).select(
        F.col("source").alias("s"), F.col("part").alias("p"), F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("base")
    )
    within = Window.partitionBy("source", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn("inner", F.coalesce(F.sum(value).over(within), F.lit(0))).join(
        base.hint("merge"), F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p"))
    ).withColumn("before", F.col("base") + F.col("inner")).drop("s", "p", "base", "inner")


def source_targets(sized: DataFrame) -> DataFrame:
    """One row per source: ``source, source_size, target``, and its share ``low`` to ``high`` of the unit interval.

    Sources share the mix by weight; none gets more than ``EPOCHS`` times its size,
    and what it can't take goes to the others by weight. Sorted by size per weight,
    the sources that fill up come first, so running sums give the common level.
    """
    every = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_fill = Window.orderBy("fill", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.row_number().over(by_name) - 1) % len(WEIGHTS) + 1)
    s = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    s = s.withColumn("cap", EPOCHS * F.col("source_size")).withColumn("fill", F.col("cap") / F.col("weight"))
    left = SHARE * F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(by_fill), F.lit(0))
    level = left / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(by_fill), F.lit(0)))
    s = s.withColumn("level", level).withColumn("target", F.least(F.col("cap").cast("double"), F.col("weight") * F.max("level").over(every)))
    total = F.sum("target").over(every)
    s = s.withColumn("low", F.coalesce(F.sum("target").over(by_name.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)) / F.greatest(total, F.lit(1.0)))
    return s.select("source", "source_size", "target", "low", (F.col("low") + F.col("target") / F.greatest(total, F.lit(1.0))).alias("high"))


def mix_sources(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix as pieces of documents in training order.

    Returns ``doc_id, source, size, source_size, target, slot, epoch, first_word,
    end_word``. A document that the mix leaves out has one row with a null ``slot``.

    Slot ``i`` of the schedule takes the fractional part of ``i`` golden ratios and
    falls to the source whose share of the unit interval holds it, so every stretch
    of the schedule has nearly the target weights. The k-th slot of a source takes
    the k-th block of its shuffled words; after its last word a source starts again,
    at most ``EPOCHS`` times. Reruns give the same mix, as the shuffle is a hash of ids.

    Null sources form one source, last in order. Null and empty texts have no words
    and are never taken. Rows that repeat an id are shuffled together and each is
    taken in its turn. An empty table gives no rows; other columns are ignored.
    """
    spark = docs.sparkSession
    sized = stage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    targets = source_targets(sized)
    shuffled = sized.withColumn("at", F.xxhash64("doc_id", F.lit("mix"))).withColumn("part", F.pmod("at", F.lit(PARTS)))
    placed = running_total(shuffled, "size", ["at", "doc_id", "size"]).drop("at", "part")
    mixed = targets.select(F.col("source").alias("s"), "source_size", "target")
    placed = placed.join(mixed, F.col("source").eqNullSafe(F.col("s"))).drop("s")
    epochs = placed.withColumn("epoch", F.explode(F.array(*[F.lit(e) for e in range(EPOCHS)])))
    epochs = epochs.withColumn("before", F.col("before") + F.col("epoch") * F.col("source_size"))
    blocks = F.when(F.col("size") > 0, F.sequence(
        F.floor(F.col("before") / block_words), F.floor((F.col("before") + F.col("size") - 1) / block_words)
    ))
    pieces = epochs.withColumn("block", F.explode_outer(blocks))

    slots = sized.agg(F.ceil(SHARE * F.sum("size") / block_words).alias("n")).select(F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / PARTS))).alias("part"), "n")
    # Few rows become very many here, so their partitions must not be merged by their present size.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    slots = slots.where("n > 0").repartition(tasks, "part").select("part", F.explode(F.sequence(F.col("part") * PARTS, F.least("n", (F.col("part") + 1) * PARTS) - 1)).alias("slot"))
    point = F.col("slot") * GOLDEN
    slots = slots.withColumn("point", point - F.floor(point)).withColumn("cell", F.floor(F.col("point") * PARTS))
    shares = targets.where("high > low").select("source", "low", "high", F.explode(F.sequence(F.floor(F.col("low") * PARTS), F.floor(F.col("high") * PARTS))).alias("cell"))
    # A row per cell, and two more per source at most.
    slots = slots.join(F.broadcast(shares), "cell").where("point >= low and point < high").select("source", "slot", "part", F.lit(1).alias("one"))
    ranked = running_total(slots, "one", ["slot"]).select(F.col("source").alias("s"), F.col("before").alias("rank"), "slot")

    start, end = F.col("block") * block_words, (F.col("block") + 1) * block_words
    return pieces.join(ranked.hint("merge"), F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("rank")), "left").select(
        "doc_id", "source", "size", "source_size", "target", "slot", "epoch",
        (F.greatest(start, "before") - F.col("before")).alias("first_word"),
        (F.least(end, F.col("before") + F.col("size")) - F.col("before")).alias("end_word"),
    )


def taken_words(mix: DataFrame) -> DataFrame:
    """Words that :func:`mix_sources` takes from each document, repeats counted."""
    words = F.when(F.col("slot").isNotNull(), F.col("end_word") - F.col("first_word")).otherwise(0)
    return mix.groupBy("doc_id", "source", "size", "source_size", "target").agg(F.sum(words).alias("taken"))
