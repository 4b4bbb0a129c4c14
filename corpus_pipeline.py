"""From raw documents to token ids, in five stages that each keep a table of documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm import stages
from shelfwise.llm.staging import staged_for_now
from shelfwise.session import work_path

#: In order; each takes ``(spark, docs, folder)`` and gives the documents that it keeps.
STAGES = [
    ("quality", stages.keep_good),
    ("exact duplicates", stages.keep_one_of_equals),
    ("near duplicates", stages.keep_one_of_similar),
    ("source mix", stages.mix),
    ("tokens", stages.tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``folder/documents.parquet``; each one's result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        with staged_for_now(spark):
            stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
