"""Approximate nearest neighbours by p-stable hashing that probes several buckets."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.hashing import mix
from shelfwise.llm.staging import stage

#: Hash tables, projections in each, width of a cell in typical neighbour distances, and buckets probed a table.
#: On isotropic unit vectors of 64 dimensions these find over 0.9 of the true ten nearest.
TABLES, PROJECTIONS, WIDTH, PROBES = 10, 6, 1.5, 48
#: Vectors that the cell width is estimated on, at most.
SAMPLE = 2_000
#: Vectors of one bucket that are compared at a time.
BLOCK = 4_096


class Hashes:
    """Cells of random Gaussian projections; ``width`` is the cells' size."""

    def __init__(self, dimensions: int, width: float):
        draw = np.random.default_rng(7)
        self.lines = draw.normal(size=(TABLES, dimensions, PROJECTIONS)) / width
        self.shifts = draw.random((TABLES, PROJECTIONS))
        self.factors = mix(np.arange(1, TABLES * PROJECTIONS + 1, dtype=np.uint64)).reshape(TABLES, PROJECTIONS)

    def places(self, vectors: np.ndarray, table: int) -> tuple[np.ndarray, np.ndarray]:
        """The bucket of each vector, and how far into its cell it lies along each projection."""
        at = vectors @ self.lines[table] + self.shifts[table]
        cell = np.floor(at)
        return (cell.astype(np.int64).view(np.uint64) * self.factors[table]).sum(axis=1), at - cell

    def probes(self, bucket: int, inside: np.ndarray, table: int) -> Iterator[int]:
        """The own bucket, then its neighbours, nearest first: those whose walls are closest by sum of squares."""
        cost = np.concatenate([inside**2, (1 - inside) ** 2])
        order = np.argsort(cost, kind="stable")
        cost, line = cost[order].tolist(), (order % PROJECTIONS).tolist()
        step = [int(f) * (1 if o >= PROJECTIONS else -1) for o, f in zip(order, self.factors[table][order % PROJECTIONS], strict=True)]
        yield bucket
        sets = [(cost[0], (0,))]
        while sets:
            total, walls = heapq.heappop(sets)
            if len({line[w] for w in walls}) == len(walls):
                yield (bucket + sum(step[w] for w in walls)) % (1 << 64)
            last = walls[-1]
            if last + 1 < len(cost):
                heapq.heappush(sets, (total - cost[last] + cost[last + 1], (*walls[:-1], last + 1)))
                heapq.heappush(sets, (total + cost[last + 1], (*walls, last + 1)))


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(float).reshape(len(column), -1)


def usual_distance(vectors: DataFrame, k: int) -> float:
    """Median distance to the ``k``-th neighbour within a sample of at most ``SAMPLE`` vectors."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").collect()
    x = np.array([r[0] for r in rows], float)
    if len(x) < 2:
        return 1.0
    some = x[:200]
    squares = np.maximum((some**2).sum(1)[:, None] + (x**2).sum(1) - 2 * some @ x.T, 0)
    return float(np.sqrt(np.median(np.sort(squares, axis=1)[:, min(k, len(x) - 1)]))) or 1.0


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found for each query, nearest first.

    Both tables have ``vec_id, embedding``; a query's own ``vec_id`` is no candidate. The
    score is the Euclidean distance of the given vectors in double precision; ties go to the
    smaller id. Every vector is in one bucket of each hash table, and a query probes
    ``PROBES`` buckets a table. Buckets are compared in blocks of bounded size, and
    only the nearest of a block are passed on. A query that finds fewer than ``k`` is
    copied to blocks of all vectors, each of which may be in a task of its own.

    Of equal vectors, the ``k + 1`` with the smallest ids can be among the nearest, so
    only they are indexed. Vectors that are null, zero, or hold a null or non-finite
    component take no part; all others must have one length. Ids must be unique. Empty
    tables give no rows; other columns are ignored.
    """
    whole = "embedding is not null and vec_id is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)"
    vectors, queries = (t.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(whole) for t in (vectors, queries))
    one = vectors.first()
    kind = vectors.schema["vec_id"].dataType.simpleString()
    if one is None:
        return vectors.selectExpr("vec_id as query_id", "0 as `rank`", "vec_id", "0d as score")
    hashes = Hashes(len(one["embedding"]), WIDTH * usual_distance(vectors, k))
    copies = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    points = vectors.withColumn("copy", copies).where(F.col("copy") <= k + 1).drop("copy")

    def hashed(rows: DataFrame, probes: int, slim: bool = False) -> DataFrame:
        """A row for each table and probed bucket."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not len(batch):
                    continue
                x = matrix(batch["embedding"])
                for t in range(TABLES):
                    buckets, inside = hashes.places(x, t)
                    if probes > 1:
                        found = [list(islice(hashes.probes(int(b), i, t), probes)) for b, i in zip(buckets, inside, strict=True)]
                        of = np.repeat(np.arange(len(x)), [len(f) for f in found])
                        buckets = np.array([b for f in found for b in f], np.uint64)
                    else:
                        of = np.arange(len(x))
                    keys = pa.array(mix(buckets + np.uint64(t)).view(np.int64))
                    columns = [pa.array(np.full(len(of), t, np.int32)), keys]
                    yield pa.record_batch(columns if slim else [*columns, *(batch[c].take(pa.array(of)) for c in ("vec_id", "embedding"))], names)

        names = ["table", "bucket"] if slim else ["table", "bucket", "vec_id", "embedding"]
        return rows.mapInArrow(run, "table int, bucket bigint" + ("" if slim else f", vec_id {kind}, embedding array<double>"))

    def packed(rows: DataFrame, sizes: DataFrame, name: str) -> DataFrame:
        """Blocks of at most about ``BLOCK`` rows of one bucket; only full buckets are in ``sizes``."""
        part = F.pmod(F.xxhash64("vec_id"), F.coalesce("parts", F.lit(1)))
        rows = rows.join(sizes, ["table", "bucket"], "left").withColumn("part", part).repartition("table", "bucket", "part")
        return gathered(rows, name, "table", "bucket", "part").drop("part")

    def gathered(rows: DataFrame, name: str, *by: str) -> DataFrame:
        return rows.groupBy(*by).agg(F.collect_list("vec_id").alias(f"{name}_ids"), F.flatten(F.collect_list("embedding")).alias(name))

    def full(slim: DataFrame) -> DataFrame:
        return slim.groupBy("table", "bucket").agg(F.ceil(F.count("*") / BLOCK).alias("parts")).where("parts > 1")

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                ids, asked = batch["point_ids"][i].values, batch["query_ids"][i].values
                x, q = (batch[c][i].values.to_numpy().reshape(len(n), -1) for c, n in (("point", ids), ("query", asked)))
                squares = (q**2).sum(1)[:, None] + (x**2).sum(1) - 2 * q @ x.T
                most = np.partition(squares, k, axis=1)[:, k] if len(ids) > k else np.full(len(q), np.inf)
                # The product rounds, so near ties stay until exact distances decide.
                row, column = np.nonzero(squares <= (most + 1e-9 * (q**2).sum(1) + 1e-9 * np.abs(most))[:, None])
                score = np.sqrt(((q[row] - x[column]) ** 2).sum(axis=1))
                found = pa.record_batch([asked.take(pa.array(row)), ids.take(pa.array(column)), pa.array(score)], ["query_id", "vec_id", "score"])
                yield found

    def compare(points: DataFrame, queries: DataFrame, on: list[str]) -> DataFrame:
        pairs = points.hint("merge").join(queries, on).select("point_ids", "point", "query_ids", "query")
        return pairs.mapInArrow(nearest, f"query_id {kind}, vec_id {kind}, score double").where("query_id <> vec_id")

    blocks = packed(hashed(points, 1), full(hashed(points, 1, slim=True)), "point")
    asking = packed(hashed(queries, PROBES), full(hashed(queries, PROBES, slim=True)), "query")
    by_score = Window.partitionBy("query_id").orderBy("score", "vec_id")

    def best(found: DataFrame) -> DataFrame:
        return found.distinct().withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)

    found = stage(best(compare(blocks, asking, ["table", "bucket"])), "neighbours")
    enough = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = stage(queries.join(enough, "vec_id", "left_anti"), "short-queries")
    if not short.isEmpty():
        def dealt(rows: DataFrame, parts: int, name: str) -> DataFrame:
            return gathered(rows.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts))), name, "part")

        parts = points.count() // BLOCK + 1
        asked = dealt(short, short.count() // BLOCK + 1, "query").withColumn("part", F.explode(F.expr(f"sequence(0L, {parts - 1}L)")))
        late = best(compare(dealt(points, parts, "point"), asked, ["part"]))
        found = found.join(enough.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi").unionByName(late)
    return found.select("query_id", "rank", "vec_id", "score")
