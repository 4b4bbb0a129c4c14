"""Exact duplicates by sorting contents: equal texts become neighbours."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.staging import stage

#: Leading bytes of a text that the range splitters see; ties are split by digest and id.
SPLITTER_BYTES = 32


def normalised(text: Column) -> Column:
    """Each run of ASCII white space as one space; a null text as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def mark_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare neighbouring texts of one sorted partition and label each run of equal ones.

    Only the ids of the run that is still open are kept between batches. The first
    and the last run of the partition carry their text in ``edge``, as equal texts
    may go on in the next partition.
    """
    ids, text, digest, first = [], None, None, True

    def closed(last: bool) -> pa.RecordBatch:
        run = pa.chunked_array(ids).combine_chunks()
        n = len(run)
        edge = pa.array([text.as_py() if first or last else None] + [None] * (n - 1), pa.string())
        return pa.record_batch(
            [run, pa.repeat(digest, n), pa.repeat(run[0], n), pa.repeat(pa.scalar(n, pa.int64()), n), edge],
            ["doc_id", "digest", "leader", "n", "edge"],
        )

    for batch in batches:
        t, i, d = batch["content"], batch["doc_id"], batch["digest"]
        if not len(t):
            continue
        if text is not None and t[0] != text:
            yield closed(last=False)
            ids, first, text = [], False, None
        differs = pc.invert(pc.equal(t.slice(1), t.slice(0, len(t) - 1)))
        starts = [0] + pc.add(pc.indices_nonzero(differs), 1).to_pylist()
        if len(starts) > 1:
            ids.append(i.slice(0, starts[1]))
            text, digest = t[0], d[0]
            yield closed(last=False)
            ids, first = [], False
            inner = pa.array(starts[1:], pa.int64())
            sizes = pc.subtract(inner.slice(1), inner.slice(0, len(inner) - 1))
            run = pa.array(range(len(sizes)), pa.int64())
            of = pc.list_parent_indices(pa.ListArray.from_arrays(
                pa.array([s - starts[1] for s in starts[1:]], pa.int32()), i.slice(starts[1], starts[-1] - starts[1])
            )) if len(sizes) else run
            if len(of):
                rows = slice(starts[1], starts[-1])
                yield pa.record_batch(
                    [i[rows], d[rows], i.take(inner.take(of)), sizes.take(of), pa.nulls(len(of), pa.string())],
                    ["doc_id", "digest", "leader", "n", "edge"],
                )
        ids.append(i.slice(starts[-1]))
        text, digest = t[starts[-1]], d[starts[-1]]
    if ids:
        yield closed(last=True)


def group_equal_texts(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they match after :func:`normalised`. ``keep_id`` is the
    smallest id among equal texts and the only one ``kept``. Documents are range
    partitioned by content (sampled splitters), sorted within partitions, and every
    text is compared in full with its neighbour. The id is part of the sort key, so
    many copies of one text spread over partitions; their runs are joined afterwards
    by the two edge texts of each partition.

    A null text counts as empty. A null id sorts last, and is kept when no equal
    text has an id. Rows that repeat an id with an equal text count as copies and
    each stays marked as kept. An empty table gives no rows; other columns are ignored.
    """
    content = normalised(F.col("text"))
    rows = docs.select("doc_id", content.alias("content")).withColumn("digest", F.sha2("content", 256))
    order = [F.substring(F.encode("content", "utf-8"), 1, SPLITTER_BYTES), F.col("digest"), F.col("doc_id").asc_nulls_last()]
    kind = docs.schema["doc_id"].dataType.simpleString()
    runs = stage(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
            mark_runs, f"doc_id {kind}, digest string, leader {kind}, n bigint, edge string"
        ),
        "equal-texts",
    )
    # Two rows a partition at most, so the joined runs may be broadcast.
    edges = runs.where("edge is not null").groupBy("edge").agg(
        F.min("leader").alias("keep_id"), F.sum("n").alias("total"), F.collect_set(F.struct("leader", "digest")).alias("runs")
    ).select("keep_id", "total", F.explode("runs").alias("run")).select("keep_id", "total", "run.*")
    keep = F.coalesce("keep_id", "leader")
    return runs.drop("edge").join(F.broadcast(edges), ["leader", "digest"], "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("total", "n").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
