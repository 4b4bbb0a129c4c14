"""The operators over a folder of Parquet tables, with production settings: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import bpe, exact_dedup, mixing, near_dedup, neighbours, ngram_join, quality, token_files
from shelfwise.llm import repeated_spans as spans
from shelfwise.session import work_path

#: Least chance of the best grade, and of not being toxic, for a document to stay; on labels
#: left out of the fit, it rejects nearly all junk and toxic texts and hardly any others.
SURE = 0.6


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_bpe(tokenizers: str | None = None) -> str:
    """The word-level BPE's definition, from the folder of tokenizer files (``TOKENIZER_DIR`` by default)."""
    return Path(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.group_equal_texts(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of sources takes."""
    mix = mixing.mix_sources(table(spark, folder, "documents"))
    return mixing.taken_words(mix).select("doc_id", "size", "source_size", "target", "taken", "source")


def encoded_texts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts, and digests of each text's ids and of the text that they decode to."""
    file = word_bpe(tokenizers)
    ids = bpe.encode_text(table(spark, folder, "documents").select("doc_id", "text"), file)
    digests = ids.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), "ids"
    )
    return bpe.decode_ids(digests, file).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )


def token_file_checksums(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Each document's place, length and checksum in token files, as read back from them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    file = word_bpe(tokenizers)
    packed = bpe.packed_type(file)
    ids = token_files.stage_ids(bpe.encode_text(docs, file, end_id=1, library=True, packed=packed))
    path = work_path(spark, "token-files")
    token_files.write_token_files(ids, path, packed)
    return token_files.checksums(token_files.read_token_files(spark, path, packed=True))


def quality_grades(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score ``docs`` by ratings from 0 to 2: a point for good prose, and one for text that isn't toxic.

    Few words make good prose toxic, so ``clean_probability`` comes from a model of that
    label alone. ``kept`` needs both chances to reach ``SURE``.
    """
    ratings = labels.select("doc_id", (F.col("quality") + 1 - F.col("toxic")).alias("grade"))
    clean = labels.select("doc_id", (1 - F.col("toxic")).alias("grade"))
    graded = quality.fit_ratings(docs, ratings, grades=3)
    scored = quality.score_documents(docs, graded, clean_probability=quality.fit_ratings(docs, clean, grades=2, by_terms=True))
    return scored.withColumn("kept", F.least("top_probability", "clean_probability") >= SURE)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, the chances that it is of the best grade and not toxic, and whether they make it stay."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = quality_grades(docs, table(spark, folder, "labels"))
    return scored.select("doc_id", "expected_grade", "top_probability", "clean_probability", "kept")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of similar texts that each document is in."""
    return near_dedup.near_duplicate_classes(table(spark, folder, "documents"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that an earlier one has."""
    cut = spans.cut_repeated_spans(table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The group of texts that share most of their four-word runs, directly or through others, for every document."""
    return ngram_join.link_similar_texts(table(spark, folder, "documents"))
