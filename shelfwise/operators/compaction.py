"""Thin out the log of saved API responses without changing what is read from it.

Most of an old log is answers that newer ones replaced. What later jobs still
need is the newest good answer of each lookup, every attempt at a lookup that
never succeeded, and the rating answers at which a period of the history begins
or that came last.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.history import rating_answers, with_period_starts
from shelfwise.schema import RESPONSE_SCHEMA
from shelfwise.sources import responses as R

def telling_ratings(log: DataFrame, slice_by: str = "hour") -> DataFrame:
    """(request_key, fetched_at, body) of the rating answers that begin a period, and of each work's newest."""
    answers = rating_answers(log)
    begins = with_period_starts(answers, slice_by).where("begins = 1").select("wid", "at", "body")
    newest = answers.groupBy("wid").agg(F.max(F.struct("at", "body")).alias("last")).select("wid", "last.*")
    return begins.unionByName(newest).toDF("request_key", "fetched_at", "body")


def unanswered(log: DataFrame, answered: DataFrame) -> DataFrame:
    """All attempts at lookups that are not in ``answered``.

    Good answers are left out first: they are most of the log, and a lookup without one has none to lose.
    """
    failed = R.with_good_flag(log).where("not good").drop("good")
    return failed.join(answered.select("endpoint", "request_key"), ["endpoint", "request_key"], "left_anti")


def compact(log: DataFrame, winners: DataFrame) -> DataFrame:
    """The rows of ``log`` worth keeping, each once; ``winners`` is its newest good answer per lookup, stored.

    Only rows that stay are shuffled to drop repeats, so a lookup repeated all the time costs little.
    """
    good = F.lit(200).alias("status")
    kept = [winners.select("*", good), telling_ratings(log).select("*", F.lit("ratings").alias("endpoint"), good), unanswered(log, winners)]
    return reduce(DataFrame.unionByName, kept).select(*RESPONSE_SCHEMA.names).distinct()
