"""Hard negatives for contrastive training, streamed from a secondary sort of pair scores."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.staging import stage

#: Steps that a unit of a component is cut into, so that scores are whole numbers and ties are real ones.
STEPS = 256
#: Positives of an anchor, negatives of a positive, and a negative's score in percent of its positive's.
POSITIVES, NEGATIVES, LEAST, MOST = 5, 10, 30, 90
#: Vectors and anchors that are multiplied at a time.
BLOCK, ANCHORS = 8_192, 1_024
#: Vectors without a null or non-finite component.
WHOLE = "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"


def pair_scores(points: pa.Table, anchors: pa.Table, steps: int) -> np.ndarray:
    """Inner products of all ``anchors`` with all ``points``, components rounded down to whole ``steps``."""
    x, q = (np.floor(steps * t["embedding"].combine_chunks().flatten().to_numpy().reshape(len(t), -1)) for t in (points, anchors))
    if max(np.abs(x).max(initial=0), 1) * max(np.abs(q).max(initial=0), 1) * max(x.shape[1], 1) < 2**53:
        return (q @ x.T).astype(np.int64)
    exact = [np.array([[int(c) for c in row] for row in m], object) for m in (x, q)]
    return (exact[1] @ exact[0].T).astype(np.int64)


def best(scores: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """The first ``k`` of ``rows`` by falling score; ties keep the rows' order."""
    return rows[np.argsort(-scores[rows], kind="stable")[:k]]


def mine_hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES, least: int = LEAST, most: int = MOST, steps: int = STEPS
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Both tables have ``vec_id, embedding, label``. An anchor's positives are the ``positives``
    other rows of its label with the highest scores. A positive's negatives are the first ``negatives``
    rows of other labels that score from ``least`` to ``most`` percent of it. Ties go to the smaller id.
    The score is the inner product of the components in whole ``steps``; one that exceeds 64 bits is an error.

    Blocks of anchors meet blocks of vectors, and of each meeting only rows that can be in the
    result are passed on. They are sorted by anchor, falling score and id, and one
    pass over them opens a window at each positive and fills it with the negatives that follow.

    Rows with a null id or label, a null vector, or a null or non-finite component take no part; all others must
    have vectors of one length. Of rows that repeat an id the smallest counts. Empty tables give no rows; other
    columns are ignored.
    """
    kind = vectors.schema["vec_id"].dataType.simpleString()

    def whole(rows: DataFrame) -> DataFrame:
        rows = rows.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
        rows = rows.where(WHOLE).where("vec_id is not null and label is not null")
        return rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("v")).select("vec_id", "v.*")

    points, anchors = stage(whole(vectors), "vectors"), stage(whole(anchors), "anchors")
    across, down = (-(-t.count() // size) or 1 for t, size in ((points, BLOCK), (anchors, ANCHORS)))

    def blocks(rows: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        return rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts))).withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    found = "anchor_id, score, positive, vec_id".split(", ")
    schema = f"anchor_id {kind}, score bigint, positive boolean, vec_id {kind}"

    def meet(asked: DataFrame, choose) -> DataFrame:
        """What ``choose`` takes of each block's rows for each anchor."""

        def run(x: pa.Table, q: pa.Table) -> pa.Table:
            x = x.sort_by("vec_id")
            ids, labels = x["vec_id"].combine_chunks(), x["label"].to_numpy()
            anchor, point, score = [], [], []
            if len(x) and len(q):
                other = ids.to_numpy(zero_copy_only=False)
                for i, (scores, row) in enumerate(zip(pair_scores(x, q, steps), q.drop(["embedding"]).to_pylist(), strict=True)):
                    taken = choose(scores, labels == row["label"], other != row["vec_id"], row)
                    anchor.append(np.full(len(taken), i))
                    point.append(taken)
                    score.append(scores[taken])
            anchor, point, score = (np.concatenate(c) if c else np.empty(0, np.int64) for c in (anchor, point, score))
            same = labels[point] == q["label"].to_numpy()[anchor]
            return pa.table([q["vec_id"].combine_chunks().take(pa.array(anchor)), pa.array(score), pa.array(same), ids.take(pa.array(point))], found)

        left = blocks(points, "column", across, "row", down).groupBy("column", "row")
        return left.cogroup(blocks(asked, "row", down, "column", across).groupBy("column", "row")).applyInArrow(run, schema)

    def first_positives(scores, same, other, row) -> np.ndarray:
        return best(scores, np.flatnonzero(same & other), positives)

    def in_windows(scores, same, other, row) -> np.ndarray:
        ranges = {(-(-least * s // 100), most * s // 100) for s in row["positive_scores"]}
        taken = [best(scores, np.flatnonzero(~same & (scores >= low) & (scores <= high)), negatives) for low, high in ranges]
        return np.unique(np.concatenate(taken))

    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    near = meet(anchors, first_positives).withColumn("n", F.row_number().over(order)).where(F.col("n") <= positives).drop("n")
    near = stage(near, "positives")
    windows = near.groupBy("anchor_id").agg(F.collect_set("score").alias("positive_scores")).withColumnRenamed("anchor_id", "vec_id")
    far = meet(anchors.join(windows, "vec_id"), in_windows)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by anchor, falling score and id; open windows hold a positive and how many negatives it has."""
        anchor, windows = None, []
        for batch in batches:
            rows = []
            for of, score, positive, i in zip(*(batch[c].to_pylist() for c in found), strict=True):
                if of != anchor:
                    anchor, windows = of, []
                if positive:
                    windows.append([i, score, 0])
                    continue
                for window in windows:
                    if window[2] < negatives and least * window[1] <= 100 * score <= most * window[1]:
                        window[2] += 1
                        rows.append((of, window[0], window[2], i, window[1], score))
            kinds = [batch.schema.field(c).type for c in ("anchor_id", "vec_id")]
            types = [kinds[0], kinds[1], pa.int32(), kinds[1], pa.int64(), pa.int64()]
            columns = zip(*rows, strict=True) if rows else [[]] * 6
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    # A positive stands before negatives of the same score, which can be in its window if both are 0.
    keyed = near.unionByName(far).repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), F.desc("positive"), "vec_id")
    return keyed.mapInArrow(fill, f"anchor_id {kind}, positive_id {kind}, rank int, negative_id {kind}, positive_score bigint, negative_score bigint")
