"""Near duplicates by weighted Jaccard similarity of word windows, found with BagMinHash."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.graph import connected_components
from shelfwise.llm.hashing import Texts, mix, stretches
from shelfwise.llm.staging import stage

#: Words in a window, and the least share of common windows, repeats counted.
WINDOW, SIMILAR = 5, 0.8
#: A pair at the least similarity shares no band once in 16,000 cases.
BANDS, ROWS = 32, 6
SIZE = BANDS * ROWS
#: Four standard deviations of a similarity that signatures estimate.
DOUBT = 4 * (SIMILAR * (1 - SIMILAR) / SIZE) ** 0.5
#: Documents of one bucket, and about how many bytes of text, that are compared with one another at a time.
BLOCK, BYTES = 1_024, 4 << 20
ORDER = mix(np.arange(1, WINDOW + 1, dtype=np.uint64)) | np.uint64(1)


def windows(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``WINDOW`` words, and the text of each; a shorter text is one window."""
    starts, ends, doc = texts.words()
    word = texts.hashes(starts, ends)
    n = len(word)
    total, same = np.zeros(n, np.uint64), np.ones(n, bool)
    for k in range(min(WINDOW, n)):
        same = np.zeros(n, bool)
        same[: n - k] = doc[k:] == doc[: n - k]
        total[: n - k] += np.where(same[: n - k], word[k:] * ORDER[k], np.uint64(0))
    if n < WINDOW:
        same = np.zeros(n, bool)
    first = np.ones(n, bool)
    first[1:] = doc[1:] != doc[:-1]
    short = np.bincount(doc, minlength=len(texts.offsets) - 1) < WINDOW
    keep = same | (first & short[doc])
    return mix(total[keep]), doc[keep]


def bag(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct windows of each text: hash, text and count."""
    found, doc = windows(texts)
    order = np.lexsort((found, doc))
    found, doc = found[order], doc[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (doc[1:] != doc[:-1])
    at = np.flatnonzero(new)
    return found[at], doc[at], np.diff(np.append(at, len(found)))


def signatures(found: np.ndarray, doc: np.ndarray, count: np.ndarray, docs: int) -> np.ndarray:
    """BagMinHash: ``SIZE`` registers a text; two agree in one as often as their bags overlap.

    A window's weight is cut into unit cells, grouped into intervals [0, 1), [1, 2),
    [2, 4), ... Each interval has a Poisson process, the same in every text, whose
    points carry a time, a register and a cell. A register keeps the earliest time
    of a point whose cell lies under the text's own weight. Points come in order of
    time, so a process stops once it is later than all of its text's registers.
    """
    earliest = np.full((docs, SIZE), np.inf)
    flat = earliest.ravel()
    level = np.ceil(np.log2(np.maximum(count, 1))).astype(np.int64) + 1
    of = np.repeat(np.arange(len(found)), level)
    k = np.arange(len(of)) - np.repeat(np.cumsum(level) - level, level)
    low = np.where(k > 0, 1 << np.maximum(k - 1, 0), 0)
    width = np.maximum(low, 1)
    seed, doc, count = mix(found[of] + k.astype(np.uint64)), doc[of], count[of]
    time, turn = np.zeros(len(of)), 0
    while len(doc):
        turn += 1
        draw = mix(seed + np.uint64(turn))
        time = time - np.log(((draw >> np.uint64(11)).astype(float) + 1) / 2**53) / width
        place = mix(draw)
        register = (place >> np.uint64(32)).astype(np.int64) * SIZE >> 32
        cell = low + ((place & np.uint64(0xFFFFFFFF)).astype(np.int64) * width >> 32)
        fits = cell < count
        np.minimum.at(flat, doc[fits] * SIZE + register[fits], time[fits])
        if turn < 4 or turn % 4 == 0:
            live = time < earliest.max(axis=1)[doc]
            seed, doc, count, low, width, time = (x[live] for x in (seed, doc, count, low, width, time))
    return earliest


def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id``, a digest and the size of its bag, its bands, a byte for each register, and the text's bytes."""
    for batch in batches:
        for rows, texts in stretches(batch["text"]):
            docs = len(texts.offsets) - 1
            found, doc, count = bag(texts)
            size = np.bincount(doc, weights=count, minlength=docs).astype(np.int64)
            digests = []
            for salt in (1, 2):
                total = np.zeros(docs, np.uint64)
                np.add.at(total, doc, mix(found * np.uint64(2 * salt + 1) + count.astype(np.uint64)))
                digests.append(pa.array(total.view(np.int64)))
            registers = mix(signatures(found, doc, count, docs).view(np.uint64))
            bands = registers.reshape(docs, BANDS, ROWS).copy()
            bands *= ORDER[0] ** np.arange(1, ROWS + 1, dtype=np.uint64)
            keys = mix(bands.sum(axis=2) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(docs + 1, dtype=np.int32) * BANDS), pa.array(keys.ravel()))
            sketch = (registers >> np.uint64(56)).astype(np.uint8)
            yield pa.record_batch(
                [batch["doc_id"][rows], *digests, pa.array(size), lists, pa.array([x.tobytes() for x in sketch], pa.binary()), pa.array(np.diff(texts.offsets).astype(np.int64))],
                ["doc_id", "d1", "d2", "size", "bands", "sketch", "bytes"],
            )


def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Similarity of pairs by their sketches."""
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, SIZE) for c in ("sketch_a", "sketch_b"))
        yield pa.record_batch([batch["a"], batch["b"], pa.array((a == b).mean(axis=1))], ["a", "b", "estimate"])


def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose whole texts share enough windows."""
    for batch in batches:
        n = len(batch)
        sides = pa.concat_arrays([batch["text_a"], batch["text_b"]])
        at, parts = 0, []
        for _, texts in stretches(sides):
            found, doc, count = bag(texts)
            parts.append((found, doc + at, count))
            at += len(texts.offsets) - 1
        found, doc, count = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (np.empty(0, np.int64),) * 3
        total = np.bincount(doc, weights=count, minlength=2 * n)
        order = np.lexsort((found, doc % max(n, 1)))
        found, doc, count = found[order], doc[order], count[order]
        both = np.flatnonzero((found[1:] == found[:-1]) & (doc[1:] % n == doc[:-1] % n)) if len(found) else np.empty(0, np.int64)
        common = np.bincount(doc[both] % max(n, 1), weights=np.minimum(count[both], count[both + 1]), minlength=n)
        union = total[:n] + total[n:] - common
        keep = pa.array(common >= SIMILAR * union - 1e-9)
        yield pa.record_batch([batch["a"].filter(keep), batch["b"].filter(keep)], ["a", "b"])


def join_strays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of a stray and another document that join two classes, likeliest first."""

    def read(block: pa.Array) -> tuple:
        """Ids, classes, sketches, bands, and a function to a text's bag; a window's repeats differ by their number."""
        sketches = np.frombuffer(b"".join(block.field("sketch").to_pylist()), np.uint8).reshape(-1, SIZE)
        bands = block.field("bands").flatten().to_numpy().reshape(-1, BANDS)
        found: list[np.ndarray] = []
        for _, texts in stretches(block.field("text")):
            window, doc, count = bag(texts)
            turn = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            numbered = mix(np.repeat(window, count) + turn.astype(np.uint64))
            found += np.split(numbered, np.searchsorted(np.repeat(doc, count), np.arange(1, len(texts.offsets) - 1)))
        bags: dict[int, set[int]] = {}

        def bag_of(i: int) -> set[int]:
            if i not in bags:
                bags[i] = set(found[i].tolist())
            return bags[i]

        return block.field("doc_id").to_pylist(), block.field("of").to_pylist(), sketches, bands, bag_of

    for batch in batches:
        for row in range(len(batch)):
            a, of_a, sketch_a, bands_a, bag_a = read(batch["strays"][row].values)
            b, of_b, sketch_b, bands_b, bag_b = read(batch["others"][row].values)
            # A pair may meet in several buckets; the one of its first common band compares it.
            # Bands tell which that is: the sketches' bytes can agree where the bands differ.
            common_bands = (np.concatenate([bands_a, bands_b]) == bands_b[0]).all(axis=0)
            apart = np.unique(of_a + of_b, return_inverse=True)[1]
            alike = np.zeros((len(a), len(b)))
            for i, sketch in enumerate(sketch_a):
                first = (bands_a[i] == bands_b).argmax(axis=1)
                here = (first == common_bands.argmax()) & (apart[i] != apart[len(a) :])
                alike[i] = (sketch == sketch_b).mean(axis=1) * here
            left, right = np.nonzero(alike >= SIMILAR - DOUBT)
            joined: dict = {}

            def top(c):
                while (up := joined.get(c, c)) != c:
                    joined[c] = joined.get(up, up)
                    c = up
                return c

            pairs = []
            for k in np.argsort(-alike[left, right], kind="stable"):
                i, j = int(left[k]), int(right[k])
                x, y = top(of_a[i]), top(of_b[j])
                if x != y and (common := len(bag_a(i) & bag_b(j))) >= SIMILAR * (len(bag_a(i)) + len(bag_b(j)) - common) - 1e-9:
                    joined[x] = y
                    pairs.append((a[i], b[j]))
            kind = batch["strays"].type.value_type.field("doc_id").type
            yield pa.record_batch([pa.array([p[s] for p in pairs], kind) for s in (0, 1)], ["a", "b"])


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id, class_id``: documents in one class are linked by pairs of at least ``SIMILAR`` similarity.

    Similarity is the weighted Jaccard one of the bags of ``WINDOW``-word windows.
    ``class_id`` is the smallest id of the class. Texts with equal bags stand for each
    other, so copies cost nothing further. The others meet in buckets of equal bands.
    In each bucket all are compared with one of them, which joins large groups
    without listing their pairs. Where a bucket still holds several classes, documents
    outside the largest are compared with all others, in blocks that pass on only
    the pairs that join two classes.
    Sketches rule out most pairs; whole texts decide about the rest.

    A text without words is in a class of its own; one of fewer than ``WINDOW`` words
    is one window. Ids must be unique and not null; rows without an id are left out.
    An empty table gives no rows; other columns are ignored.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = stage(docs.mapInArrow(sign, f"doc_id {kind}, d1 bigint, d2 bigint, size bigint, bands array<bigint>, sketch binary, bytes bigint"), "signatures")
    same = ["d1", "d2", "size"]
    firsts = signed.where("size > 0").groupBy(*same).agg(F.min("doc_id").alias("first"))
    firsts = stage(firsts, "bags")
    chosen = signed.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    placed = chosen.select(F.explode("bands").alias("bucket"), "doc_id", "bytes")
    pivots = placed.groupBy("bucket").agg(F.count("*").alias("n"), F.min(F.struct(F.xxhash64("bucket", "doc_id"), "doc_id")).alias("p")).where("n > 1")
    placed = stage(placed.join(pivots.select("bucket", F.col("p.doc_id").alias("pivot")), "bucket"), "buckets")

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Pairs ``a, b`` that whole texts confirm."""
        sketches = signed.select("doc_id", "sketch")
        for side in "ab":
            pairs = pairs.join(sketches.select(F.col("doc_id").alias(side), F.col("sketch").alias(f"sketch_{side}")), side)
        rated = pairs.select("a", "b", "sketch_a", "sketch_b").mapInArrow(estimate, f"a {kind}, b {kind}, estimate double")
        near = rated.where(F.col("estimate") >= SIMILAR - DOUBT).select("a", "b")
        for side in "ab":
            near = near.join(docs.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")), side)
        return stage(near.select("a", "b", "text_a", "text_b").mapInArrow(verify, f"a {kind}, b {kind}"), "links")

    links = confirmed(placed.where("doc_id <> pivot").select(F.col("doc_id").alias("a"), F.col("pivot").alias("b")).distinct())
    classes = connected_components(links)
    sizes = classes.groupBy("component").agg(F.count("*").alias("members"))
    known = classes.join(sizes, "component").select(F.col("node").alias("doc_id"), "component", "members")
    member = placed.join(known, "doc_id", "left").select(
        "bucket", "doc_id", "bytes", F.coalesce("component", "doc_id").alias("of"), F.coalesce("members", F.lit(1)).alias("members")
    )
    parts = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("bytes") / BYTES)).alias("parts")
    split = member.groupBy("bucket").agg(F.count("*").alias("n"), parts, F.min("of").alias("x"), F.max("of").alias("y"), F.max(F.struct("members", "of")).alias("m"))
    open_buckets = split.where("n > 2 and x < y").select("bucket", "parts", F.col("m.of").alias("main"))
    part = F.pmod(F.xxhash64("doc_id"), "parts").alias("part")
    rest = member.join(open_buckets, "bucket").select("bucket", "parts", part, "doc_id", "of", (F.col("of") != F.col("main")).alias("stray"))
    rest = stage(rest.join(signed.select("doc_id", "sketch", "bands"), "doc_id").join(docs, "doc_id"), "open-buckets")

    def packed(side: str, rows: DataFrame) -> DataFrame:
        rows = rows.repartition("bucket", "part").groupBy("bucket", "part")
        return rows.agg(F.first("parts").alias("parts"), F.collect_list(F.struct("doc_id", "of", "sketch", "bands", "text")).alias(side))

    # Strays go to every block of their bucket, so that a crowded one is shared out among tasks.
    strays = packed("strays", rest.where("stray")).select("bucket", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"), "strays")
    # Blocks hold whole texts, so neither side is to be broadcast.
    blocks = strays.hint("merge").join(packed("others", rest), ["bucket", "part"]).select("strays", "others")
    late = stage(blocks.mapInArrow(join_strays, f"a {kind}, b {kind}"), "links")

    classes = connected_components(links.unionByName(late)).select(F.col("node").alias("first"), "component")
    named = firsts.join(classes, "first", "left").select(*same, F.coalesce("component", "first").alias("class_id"))
    return signed.join(named, same, "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
