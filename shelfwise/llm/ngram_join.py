"""Texts that share most of their word n-grams, by a blocked product of the text-by-n-gram matrix with itself."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.graph import connected_components
from shelfwise.llm.hashing import Texts, mix, stretches
from shelfwise.llm.staging import stage

#: Words in an n-gram, and the least share in percent of two texts' n-grams that both have.
WORDS, PERCENT = 4, 85
#: Cells in which n-grams are counted over all texts, to tell common ones from rare ones.
CELLS = 1 << 20
#: Bits that sum up a text's n-grams.
BITS = 2048
#: Rows of a column that are multiplied at a time.
BLOCK = 1_024


def ngrams(texts: Texts, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``words`` words without A-Z, and the text of each; a shorter text is one run."""
    starts, ends, doc = texts.words()
    word, n = texts.hashes(starts, ends), len(starts)
    factor = mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    total, last = word * factor[0], np.zeros(n, np.int64)
    for k in range(1, min(words, n)):
        same = doc[k:] == doc[:-k]
        total[:-k] += np.where(same, word[k:] * factor[k], np.uint64(0))
        last[:-k] += same
    first = np.r_[True, doc[1:] != doc[:-1]] if n else np.zeros(0, bool)
    keep = (last == words - 1) | first
    return mix(total[keep]), doc[keep]


def rows_of_matrix(texts: pa.Array, words: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Each stretch of texts: its rows, their distinct n-grams, the row of each, and the number in each row."""
    for rows, stretch in stretches(texts):
        stretch = Texts(LOWER[stretch.data], stretch.offsets)
        gram, doc = ngrams(stretch, words)
        order = np.lexsort((gram, doc))
        gram, doc = gram[order], doc[order]
        new = np.ones(len(gram), bool)
        new[1:] = (gram[1:] != gram[:-1]) | (doc[1:] != doc[:-1])
        yield rows, gram[new], doc[new], np.bincount(doc[new], minlength=len(stretch.offsets) - 1)


#: Bytes with A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def least_common(size_a, size_b, percent: int):
    """How many n-grams two sets of these sizes have in common at least, to share ``percent`` of their union."""
    return -(-percent * (size_a + size_b) // (100 + percent))


def link_similar_texts(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each text; a component is all that links of similar texts reach.

    A text is the set of its distinct runs of ``words`` words, A-Z in lower case; one of fewer
    words is a single run. Two texts link when they share ``percent`` of the union of
    their sets. ``component_id`` is the smallest ``doc_id`` of the component. No link is lost:

    * Texts with equal sets are one row of the matrix.
    * A row keeps only its rarest n-grams, so many that similar rows have one in common.
    * In each column, all rows are multiplied with one of them, which joins large
      groups of near copies. Where a column still holds several components, rows outside the largest
      are multiplied with all others, in blocks.
    * Products that sizes, or parity bits of the sets, prove too small are discarded. For the others
      the whole texts' overlaps are counted.

    Null and empty texts have no n-grams and link with nothing. Ids must be unique; rows without an
    id are left out. An empty table gives no rows; other columns are ignored.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, gram, doc, size in rows_of_matrix(batch["text"], words):
                ends = np.r_[0, np.cumsum(size)]
                digests = [np.r_[np.uint64(0), np.cumsum(mix(gram * np.uint64(salt)), dtype=np.uint64)] for salt in (3, 5)]
                sums = [pa.array((d[ends[1:]] - d[ends[:-1]]).view(np.int64)) for d in digests]
                bits, place = [], (gram % np.uint64(BITS)).astype(np.int64)
                for at in range(0, len(size), 256):
                    to = min(at + 256, len(size))
                    part = slice(ends[at], ends[to])
                    odd = np.bincount((doc[part] - at) * BITS + place[part], minlength=(to - at) * BITS) % 2
                    bits += [b.tobytes() for b in np.packbits(odd.astype(np.uint8).reshape(-1, BITS), axis=1)]
                yield pa.record_batch([batch["doc_id"][rows], pa.array(size), *sums, pa.array(bits, pa.binary())], ["doc_id", "size", "d1", "d2", "bits"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.int64)
        for batch in batches:
            for _, stretch in stretches(batch["text"]):
                gram, _ = ngrams(Texts(LOWER[stretch.data], stretch.offsets), words)
                total += np.bincount((gram % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
        cell = np.flatnonzero(total)
        yield pa.record_batch([pa.array(cell, pa.int32()), pa.array(total[cell])], ["cell", "n"])

    same = ["size", "d1", "d2"]
    described = stage(docs.mapInArrow(describe, f"doc_id {kind}, size bigint, d1 bigint, d2 bigint, bits binary"), "text-rows")
    firsts = stage(described.where("size > 0").groupBy(*same).agg(F.min("doc_id").alias("first")), "distinct-rows")
    chosen = docs.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    # At most one row per cell comes to the driver, and a byte per cell goes out.
    counted = docs.select("text").mapInArrow(count, "cell int, n bigint").groupBy("cell").agg(F.log2(F.sum("n")).cast("int").alias("n")).toArrow()
    level = np.zeros(CELLS, np.uint8)
    level[counted["cell"].to_numpy()] = counted["n"].to_numpy()

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, gram, doc, size in rows_of_matrix(batch["text"], words):
                order = np.lexsort((gram, level[(gram % np.uint64(CELLS)).astype(np.int64)], doc))
                place = np.arange(len(gram)) - np.repeat(np.cumsum(size) - size, size)
                kept = place < (size + percent * size // -100 + 1)[doc]
                gram, doc = gram[order][kept], doc[kept]
                yield pa.record_batch([pa.array(gram.view(np.int64)), batch["doc_id"][rows].take(pa.array(doc)), pa.array(size[doc])], ["gram", "doc_id", "size"])

    def overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, parts, at = len(batch), [], 0
            for _, gram, doc, size in rows_of_matrix(pa.concat_arrays([batch["text_a"], batch["text_b"]]), words):
                parts.append((gram, doc + at, size))
                at += len(size)
            if not n:
                continue
            gram, doc, size = (np.concatenate(x) for x in zip(*parts, strict=True))
            order = np.lexsort((gram, doc % n))
            gram, pair = gram[order], doc[order] % n
            both = np.bincount(pair[1:][(gram[1:] == gram[:-1]) & (pair[1:] == pair[:-1])], minlength=n)
            keep = pa.array(both >= least_common(size[:n], size[n:], percent))
            yield pa.record_batch([batch["a"].filter(keep), batch["b"].filter(keep)], ["a", "b"])

    def links(pairs: DataFrame) -> DataFrame:
        """Of the pairs ``a, b``, those whose whole texts have enough in common."""
        for side in "ab":
            pairs = pairs.join(docs.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")), side)
        return stage(pairs.select("a", "b", "text_a", "text_b").mapInArrow(overlap, f"a {kind}, b {kind}"), "links")

    placed = stage(chosen.mapInArrow(rarest, f"gram bigint, doc_id {kind}, size bigint"), "rare-ngrams")
    columns = placed.groupBy("gram").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "size")).alias("p")).where("n > 1")
    placed = stage(placed.join(columns.select("gram", F.col("p.doc_id").alias("pivot"), F.col("p.size").alias("pivot_size")), "gram"), "shared-ngrams")
    near = F.least("size", "pivot_size") * 100 >= F.greatest("size", "pivot_size") * percent
    found = links(placed.where((F.col("doc_id") != F.col("pivot")) & near).select(F.col("doc_id").alias("a"), F.col("pivot").alias("b")).distinct())
    classes = connected_components(found)

    rest = open_rows(placed, classes, described)
    late = blocked_products(rest, kind, percent)
    if not late.isEmpty():
        classes = connected_components(found.unionByName(links(late)))
    named = firsts.join(classes.withColumnRenamed("node", "first"), "first", "left").select(*same, F.coalesce("component", "first").alias("component_id"))
    return described.join(named, same, "left").select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def open_rows(placed: DataFrame, classes: DataFrame, described: DataFrame) -> DataFrame:
    """Rows of columns with several components: ``gram, part, parts, stray``, and what decides about a product."""
    sizes = classes.groupBy("component").agg(F.count("*").alias("members"))
    known = classes.join(sizes, "component").select(F.col("node").alias("doc_id"), "component", "members")
    member = placed.join(known, "doc_id", "left").select(
        "gram", "doc_id", "size", F.coalesce("component", "doc_id").alias("of"), F.coalesce("members", F.lit(1)).alias("members")
    )
    split = member.groupBy("gram").agg(F.count("*").alias("n"), F.min("of").alias("x"), F.max("of").alias("y"), F.max(F.struct("members", "of")).alias("m"))
    # Two rows have been multiplied already.
    split = split.where("n > 2 and x < y").select("gram", F.ceil(F.col("n") / BLOCK).alias("parts"), F.col("m.of").alias("main"))
    rows = member.join(split, "gram").select(
        "gram", F.pmod(F.xxhash64("doc_id"), "parts").alias("part"), "parts", (F.col("of") != F.col("main")).alias("stray"), "doc_id", "of", "size"
    )
    return stage(rows.join(described.select("doc_id", "bits"), "doc_id"), "open-columns")


def blocked_products(rest: DataFrame, kind: str, percent: int) -> DataFrame:
    """Pairs ``a, b`` from different components that sizes and parity bits don't rule out."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read(block: pa.Array) -> tuple:
            words = np.frombuffer(b"".join(block.field("bits").to_pylist()), np.uint64).reshape(len(block), -1)
            of = block.field("of").to_numpy(zero_copy_only=False)
            return block.field("doc_id"), of, block.field("size").to_numpy(), words

        for batch in batches:
            a, b = [], []
            for strays, others in zip(batch["strays"], batch["others"], strict=True):
                ids, of, size, bits = read(strays.values)
                other_ids, other_of, other_size, other_bits = read(others.values)
                for i in range(len(ids)):
                    union = size[i] + other_size
                    most = union - 2 * least_common(size[i], other_size, percent)
                    # Each n-gram of one set alone turns one bit, so at least so many differ.
                    apart = np.bitwise_count(bits[i] ^ other_bits).sum(axis=1, dtype=np.int64)
                    hits = np.flatnonzero((of[i] != other_of) & (apart <= most) & (np.abs(size[i] - other_size) <= most))
                    a.append(ids.take(pa.array(np.full(len(hits), i))))
                    b.append(other_ids.take(pa.array(hits)))
            if a:
                yield pa.record_batch([pa.concat_arrays(a), pa.concat_arrays(b)], ["a", "b"])

    def packed(rows: DataFrame, name: str, *by: str) -> DataFrame:
        return rows.groupBy("gram", "part", *by).agg(F.collect_list(F.struct("doc_id", "of", "size", "bits")).alias(name))

    # Every block of strays goes to every block of its column, each of which has a key of its own.
    strays = packed(rest.where("stray").withColumnRenamed("part", "own").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))), "strays", "own")
    pairs = strays.join(packed(rest, "others"), ["gram", "part"]).select("strays", "others").mapInArrow(multiply, f"a {kind}, b {kind}")
    return stage(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "candidates")
