"""Token files: ids as canonical Huffman codes in blocks that are read on their own."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.staging import setting
from shelfwise.session import work_path

#: Longest code in bits; the decoding table has two to this power entries.
LONGEST = 18
#: A block is closed after the text that fills it; so often it notes a bit offset.
BLOCK_IDS, CHECKPOINT_IDS = 1 << 20, 256
#: Texts, or documents' ids, that pass between Spark and a Python worker at a time.
ROWS = 1_000


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Bits for each id under the best prefix code with no code over ``longest``; 0 for unused ids.

    The package-merge method: a list for each bit, of single ids and of pairs of the
    list before; what the last list's cheapest entries contain gets one bit more each time.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    coins, packages, single = counts[used].astype(np.int64), np.empty(0, np.int64), []
    for _ in range(longest):
        weights = np.concatenate([coins, packages])
        order = np.argsort(weights, kind="stable")
        single.append(order < len(coins))
        weights = weights[order]
        packages = weights[: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * len(used) - 2
    for flags in reversed(single):
        n = int(flags[:take].sum())
        lengths[used[:n]] += 1
        take = 2 * (take - n)
    return lengths


def canonical_codes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes by id, from the top bit of 64 on, and the table from the next ``LONGEST`` bits to ``32 * id + length``."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    spans = 1 << (LONGEST - lengths[order].astype(np.int64))
    codes = np.zeros(len(lengths), np.uint64)
    codes[order] = (np.cumsum(spans) - spans).astype(np.uint64) << np.uint64(64 - LONGEST)
    table = np.ones(1 << LONGEST, np.uint32)
    table[: spans.sum()] = np.repeat(order << 5 | lengths[order], spans)
    return codes, table


def pack(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The codes of ``ids`` as one string of bits, and the bit offset of every ``CHECKPOINT_IDS``-th."""
    if not len(ids):
        return bytes(16), np.empty(0, np.int64)
    n = lengths[ids]
    at = np.cumsum(n, dtype=np.int64) - n
    code, word, shift = codes[ids], at >> 6, (at & 63).astype(np.uint64)
    # Codes are short, so one starts in every word; only a word's last can go on in the next.
    starts = np.append(0, np.flatnonzero(word[1:] != word[:-1]) + 1)
    last = np.append(starts[1:], len(ids)) - 1
    words = np.zeros(int(at[-1] + n[-1]) // 64 + 2, np.uint64)
    words[: len(starts)] = np.bitwise_or.reduceat(code >> shift, starts)
    words[1 : len(starts) + 1] |= code[last] << np.uint64(1) << (63 - shift[last])
    return words.astype(">u8").tobytes(), at[::CHECKPOINT_IDS]


def unpack(data: bytes, offsets: np.ndarray, count: int, table: np.ndarray) -> np.ndarray:
    """The ``count`` ids of a block: all stretches between checkpoints are decoded side by side."""
    windows = np.ndarray(len(data) + 1, ">u8", data + bytes(8), strides=(1,))
    at, out = offsets.astype(np.int64), np.zeros((CHECKPOINT_IDS, len(offsets)), np.uint32)
    for i, row in enumerate(out):
        if i % 3 == 0:  # 64 bits less a started byte hold three of the longest codes
            bits = windows[np.minimum(at >> 3, len(data))].astype(np.uint64) << (at & 7).astype(np.uint64)
        row[:] = table[bits >> np.uint64(64 - LONGEST)]
        n = row & 31
        bits <<= n
        at += n
    return (out >> 5).astype(np.int32).T.ravel()[:count]


def id_lists(column: pa.Array, packed: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all rows, and where each row's begin; ``packed`` is the type of numbers in a binary column."""
    if packed is None:
        offsets = column.offsets.to_numpy()
        return column.flatten().to_numpy(), offsets - offsets[0]
    _, offsets, data = column.buffers()
    size = np.dtype(packed).itemsize
    offsets = np.frombuffer(offsets, np.int32, len(column) + 1, 4 * column.offset)
    n = int(offsets[-1] - offsets[0]) // size
    return np.frombuffer(data, packed, n, offsets[0]) if n else np.empty(0, packed), (offsets - offsets[0]) // size


def stage_ids(texts: DataFrame) -> DataFrame:
    """Keep ids in the shared work folder, as they are read for the counts and again for the codes."""
    path = work_path(texts.sparkSession, "ids")
    with setting(texts.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS)):
        texts.write.option("compression", "zstd").parquet(path)
    return texts.sparkSession.read.schema(texts.schema).parquet(path)


def id_counts(texts: DataFrame, packed: str | None = None) -> np.ndarray:
    """How often each id occurs in the column ``ids``; one row per id and task is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            found = np.bincount(id_lists(batch["ids"], packed)[0])
            if len(found) > len(total):
                found, total = total, found.astype(np.int64)
            total[: len(found)] += found
        ids = np.flatnonzero(total)
        yield pa.record_batch([pa.array(ids, pa.int32()), pa.array(total[ids])], ["id", "n"])

    # As many rows as the vocabulary has ids.
    found = texts.select("ids").mapInArrow(count, "id int, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(found["id"].max()) + 1 if len(found) else 1, np.int64)
    counts[found["id"]] = found["n"]
    return counts


def write_token_files(texts: DataFrame, path: str, packed: str | None = None) -> None:
    """Write ``doc_id, ids`` under ``path``, in ascending order of ``doc_id``.

    ``path/code`` holds the bits for each id, ``path/blocks`` the blocks: their place
    (``part``, ``block``), their documents' ids and lengths, the bits, and the bit offset of
    every ``CHECKPOINT_IDS``-th id. Codes are the same for all blocks, from the counts
    over all texts. A document lies in one block.

    ``ids`` is an array, or with ``packed`` binary: numbers of that numpy type.
    Null ids count as no ids. Null document ids come first. Rows that repeat a document id
    are all written. An empty table gives files without blocks.
    """
    lengths = code_lengths(id_counts(texts, packed))
    texts.sparkSession.createDataFrame(pa.table({"id": np.arange(len(lengths), dtype=np.int32), "bits": lengths.astype(np.int32)})).write.parquet(f"{path}/code")
    kind = texts.schema["doc_id"].dataType.simpleString()
    names = ["part", "block", "doc_ids", "lengths", "data", "offsets"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, _ = canonical_codes(lengths)
        part, block, held, n = TaskContext.get().partitionId(), 0, [], 0

        def close() -> pa.RecordBatch:
            docs = pa.chunked_array([d for d, _, _ in held]).combine_chunks()
            sizes = np.concatenate([s for _, s, _ in held]).astype(np.int64)
            data, offsets = pack(np.concatenate([i for _, _, i in held]), codes, lengths)
            lists = [pa.ListArray.from_arrays([0, len(x)], x) for x in (docs, pa.array(sizes), pa.array(offsets))]
            return pa.record_batch([pa.array([part], pa.int32()), pa.array([block]), *lists[:2], pa.array([data], pa.binary()), lists[2]], names)

        for batch in batches:
            docs, (ids, ends), at = batch["doc_id"], id_lists(batch["ids"], packed), 0
            while at < len(docs):
                to = min(max(int(np.searchsorted(ends, ends[at] + BLOCK_IDS - n)), at + 1), len(docs))
                held.append((docs.slice(at, to - at), np.diff(ends[at : to + 1]), ids[ends[at] : ends[to]]))
                n += int(ends[to] - ends[at])
                at = to
                if n >= BLOCK_IDS:
                    yield close()
                    block, held, n = block + 1, [], 0
        if held:
            yield close()

    rows = texts.select("doc_id", F.coalesce("ids", F.lit(b"") if packed else F.array().cast("array<int>")).alias("ids"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(
        write, f"part int, block bigint, doc_ids array<{kind}>, lengths array<bigint>, data binary, offsets array<bigint>"
    ).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """What :func:`write_token_files` wrote: ``doc_id, start, ids``; ``start`` counts the ids of all documents before.

    With ``packed``, ``ids`` is binary: little-endian 32-bit integers.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    code = spark.read.parquet(f"{path}/code").orderBy("id").toPandas()  # one row per id of the vocabulary
    lengths = code["bits"].to_numpy().astype(np.uint8)
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, table = canonical_codes(lengths)
        for batch in batches:
            for i in range(len(batch)):
                docs, sizes, offsets = (batch[c][i].values for c in ("doc_ids", "lengths", "offsets"))
                ends = np.cumsum(np.r_[0, sizes.to_numpy()])
                found = unpack(batch["data"][i].as_py(), offsets.to_numpy(), int(ends[-1]), table)
                if packed:
                    lists = pa.Array.from_buffers(pa.binary(), len(docs), [None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(found.astype("<i4"))])
                else:
                    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found))
                yield pa.record_batch([docs, pa.array(ends[:-1] + batch["first"][i].as_py()), lists], ["doc_id", "start", "ids"])

    sizes = blocks.select("part", "block", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    earlier = lambda by: by.rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier(Window.orderBy("part"))), F.lit(0)).alias("base"))
    within = F.coalesce(F.sum("n").over(earlier(Window.partitionBy("part").orderBy("block"))), F.lit(0))
    first = sizes.withColumn("within", within).join(parts, "part").select("part", "block", (F.col("base") + F.col("within")).alias("first"))
    return blocks.join(first, ["part", "block"]).select("doc_ids", "lengths", "data", "offsets", "first").mapInArrow(
        read, f"doc_id {kind}, start bigint, ids {'binary' if packed else 'array<int>'}"
    )


def checksums(texts: DataFrame) -> DataFrame:
    """Replace ``ids``, little-endian 32-bit integers as binary, by ``n_tokens`` and ``ids_crc32``."""
    kept = [F.col(f"`{c}`") for c in texts.columns if c != "ids"]
    return texts.select(*kept, (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
