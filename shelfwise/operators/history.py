"""History of each work's rating: the periods in which count and average stayed the same.

One work may be polled so often that its answers don't fit one task. Its
time is therefore cut into slices. Answers are compared with their neighbours
inside a slice; a table with one row per work and slice then carries the last
value into the next slice, and the end of a period back to where it began.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import json as J
from shelfwise.operators.normalize import parse_summary
from shelfwise.sources.responses import with_good_document


def rating_answers(openlib: DataFrame) -> DataFrame:
    """(wid, at, body, value) of all usable rating answers, one per work and time; the largest body wins."""
    good = with_good_document(openlib.where("endpoint = 'ratings'"))
    s = parse_summary(F.col("summary"))
    usable = good.withColumn("summary", J.at(F.col("doc"), "$.summary")).where(s["is_object"] & s["cnt_ok"] & s["avg_ok"])
    answer = F.struct("body", F.struct(s["cnt"].alias("cnt"), s["avg"].alias("avg_rating")).alias("value"))
    best = usable.groupBy(F.col("request_key").alias("wid"), F.col("fetched_at").alias("at")).agg(F.max(answer).alias("best"))
    return best.select("wid", "at", "best.body", "best.value")


def with_period_starts(answers: DataFrame, slice_by: str) -> DataFrame:
    """``answers`` with their ``slice`` of time, and ``begins`` = 1 where the value differs from the one before, else 0."""
    answers = answers.withColumn("slice", F.date_trunc(slice_by, "at"))
    own = Window.partitionBy("wid", "slice")
    by_slice = Window.partitionBy("wid").orderBy("slice")
    last = answers.groupBy("wid", "slice").agg(F.max_by("value", "at").alias("value"))
    carried = last.select("wid", "slice", F.lag("value").over(by_slice).alias("carried"))
    before = F.coalesce(F.lag("value").over(own.orderBy("at")), "carried")
    begins = before.isNull() | ~before.eqNullSafe(F.col("value"))
    return answers.join(carried, ["wid", "slice"]).withColumn("begins", begins.cast("int")).drop("carried")


def rating_history(openlib: DataFrame, slice_by: str = "hour") -> DataFrame:
    """(wid, valid_from, valid_to, cnt, avg_rating, n_answers) per period of equal answers.

    ``slice_by`` is the unit of time whose answers for one work share a task.
    """
    own = Window.partitionBy("wid", "slice")
    by_slice = Window.partitionBy("wid").orderBy("slice")
    numbered = with_period_starts(rating_answers(openlib).drop("body"), slice_by)
    # Run 0 of a slice goes on with the last period of an earlier one.
    numbered = numbered.withColumn("run", F.sum("begins").over(own.orderBy("at")))
    runs = numbered.groupBy("wid", "slice", "run").agg(F.min("at").alias("valid_from"), F.min_by("value", "at").alias("value"), F.count("*").alias("n"))

    slices = runs.groupBy("wid", "slice").agg(
        F.max("run").alias("last_run"), F.min(F.when(F.col("run") > 0, F.col("valid_from"))).alias("first"), F.coalesce(F.sum(F.when(F.col("run") == 0, F.col("n"))), F.lit(0)).alias("more")
    )
    opened = F.coalesce(F.sum(F.when(F.col("last_run") > 0, 1)).over(by_slice.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    slices = slices.withColumn("opened", opened)
    later = by_slice.rowsBetween(1, Window.unboundedFollowing)
    ends = slices.select("wid", "slice", "last_run", "opened", F.min("first").over(later).alias("next"))
    # What later slices add to the period that was open when they began.
    added = slices.groupBy("wid", (F.col("opened") - 1).alias("opened")).agg(F.sum("more").alias("more"))
    ends = ends.where("last_run > 0").join(added, ["wid", "opened"], "left").drop("opened")
    is_last = F.col("run") == F.col("last_run")
    following = F.lead("valid_from").over(own.orderBy("run"))
    return runs.where("run > 0").join(ends, ["wid", "slice"]).select(
        "wid", "valid_from", F.when(is_last, F.col("next")).otherwise(following).alias("valid_to"), "value.cnt", "value.avg_rating",
        (F.col("n") + F.when(is_last, F.coalesce("more", F.lit(0))).otherwise(0)).alias("n_answers"),
    )
