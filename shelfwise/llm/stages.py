"""Operators as steps of a corpus pipeline: ``(spark, docs, folder) -> DataFrame``.

All but the last give the columns of ``docs``, whatever their names, for the documents they keep. A null
or empty text is a document without words. The first step treats all of these alike, by what the labels make likely; the
next one keeps one of them, and the mix has nothing to take from it. Rows that repeat an id stay or go together,
and rows without an id go at the first step that looks for duplicates. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import bpe, exact_dedup, mixing, near_dedup, queries


def plainly_named(docs: DataFrame) -> DataFrame:
    """``docs`` with names for its further columns that no operator uses or stumbles over."""
    return docs.toDF(*[c if c in ("doc_id", "text") else f"column_{i}" for i, c in enumerate(docs.columns)])


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are likely good prose and not toxic, by the labels in ``folder``."""
    plain = plainly_named(docs)
    scored = queries.quality_grades(plain, queries.table(spark, folder, "labels"))
    return scored.where("kept").select(*plain.columns).toDF(*docs.columns)


def keep_one_of_equals(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of equal texts."""
    kept = exact_dedup.group_equal_texts(docs).where("kept").select(F.col("doc_id").alias("id"))
    return docs.join(kept, docs["doc_id"] == kept["id"], "left_semi")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each class of similar texts."""
    kept = near_dedup.near_duplicate_classes(docs).where("doc_id = class_id").select(F.col("doc_id").alias("id"))
    return docs.join(kept, docs["doc_id"] == kept["id"], "left_semi")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Whole documents by the weights of their sources, one row for each time the mix comes to a document's start."""
    begun = F.col("slot").isNotNull() & (F.col("first_word") == 0)
    times = mixing.mix_sources(docs).where(begun).select(F.col("doc_id").alias("id"))
    return docs.join(times, docs["doc_id"] == times["id"]).drop(times["id"])


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids instead of the texts, in the column ``ids``, which replaces one of that name."""
    docs = docs.drop("ids")
    return bpe.encode_text(plainly_named(docs), queries.word_bpe()).toDF(*[c for c in docs.columns if c != "text"], "ids")
