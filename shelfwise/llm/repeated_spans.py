"""Cut passages that an earlier document already has, by passes that group windows of bytes."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.hashing import Texts, mix, stretches
from shelfwise.llm.staging import stage

#: Bytes of a window, and of the digit that each pass groups by; the last one is the whole window.
LENGTH, DIGITS = 50, (20, 40, 50)
#: What is known of a block of windows: nothing, an earlier document has it, an earlier one may have
#: part of it; or the row only tells that its digit goes on in several ways.
OPEN, REPEATED, SPLIT, SIGN = range(4)
NAMES = ["key", "block", "doc_id", "at", "n", "state"]


def later(doc: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort rows by ``keys`` and ``doc``: the order, where groups start, and which rows come from
    a later document than their group's first."""
    order = np.lexsort((doc, *reversed(keys)))
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.logical_or.reduce([k[order][1:] != k[order][:-1] for k in keys])
    d = doc[order]
    first = d[new][np.cumsum(new) - 1]
    return order, new, d > first


def blocks(texts: Texts, width: int, undecided: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut each text's undecided windows into blocks: neighbours that agree on their digit.

    The digit of a window is the string of ``width`` bytes in it with the smallest
    hash, so equal windows have equal digits wherever they stand. A digit as long as the
    window leaves each window by itself. Returns digit, hash of the whole block, text,
    first window and number of windows.
    """
    size = len(texts.data)
    if size < LENGTH:
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 3
    starts = np.arange(size - width + 1)
    least, span = texts.hashes(starts, starts + width), 1
    wide = LENGTH - width + 1
    while span < wide:
        step = min(span, wide - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    doc = np.repeat(np.arange(len(texts.offsets) - 1), np.diff(texts.offsets))
    whole = np.flatnonzero((doc[: size - LENGTH + 1] == doc[LENGTH - 1 :]) & undecided[: size - LENGTH + 1])
    digit, doc = least[whole], doc[whole]
    new = np.ones(len(whole), bool)
    if width < LENGTH:
        new[1:] = (digit[1:] != digit[:-1]) | (doc[1:] != doc[:-1]) | (whole[1:] != whole[:-1] + 1)
    at = np.flatnonzero(new)
    n = np.diff(np.append(at, len(whole)))
    first = whole[at]
    return digit[at], texts.hashes(first, first + n - 1 + LENGTH), doc[at], first - texts.offsets[doc[at]], n


def rows(ids: pa.Array, key: np.ndarray, block: np.ndarray, doc: np.ndarray, at: np.ndarray, n: np.ndarray, state: np.ndarray) -> pa.RecordBatch:
    arrays = [key.view(np.int64), block.view(np.int64), at.astype(np.int32), n.astype(np.int32), state.astype(np.int8)]
    key, block, at, n, state = map(pa.array, arrays)
    return pa.record_batch([key, block, ids.take(pa.array(doc)), at, n, state], NAMES)


def by_digit(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Blocks of the windows that earlier passes left split, by digit; before the first pass, of all.

    What a stretch of documents settles by itself isn't sent to its digit's task, so a
    passage that is everywhere costs a row or two a stretch there.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in stretches(batch["text"]):
                ids = batch["doc_id"][part]
                rank = np.unique(ids.to_numpy(), return_inverse=True)[1]
                undecided = np.ones(len(texts.data), bool)
                if "found" in batch.schema.names:
                    found = batch["found"][part]
                    doc = np.repeat(np.arange(len(found)), np.diff(found.offsets.to_numpy()))
                    at, n, state = (found.flatten().field(c).to_numpy() for c in ("at", "n", "state"))
                    done = state == REPEATED
                    where = mix(at[done].astype(np.uint64) + mix(doc[done].astype(np.uint64)))
                    yield rows(ids, where, where, doc[done], at[done], n[done], state[done])
                    start, change = texts.offsets[doc[~done]] + at[~done], np.zeros(len(texts.data) + 1, np.int64)
                    np.add.at(change, start, 1)
                    np.add.at(change, start + n[~done], -1)
                    undecided = np.cumsum(change[:-1]) > 0
                key, block, doc, at, n = blocks(texts, width, undecided)
                if not len(key):
                    continue
                order, new, repeated = later(rank[doc], key, block)
                key, block, doc, at, n = (x[order] for x in (key, block, doc, at, n))
                state = np.where(repeated, REPEATED, OPEN)
                ways, new = new, np.ones(len(key), bool)
                new[1:] = key[1:] != key[:-1]
                starts, group = np.flatnonzero(new), np.cumsum(new) - 1
                several = np.add.reduceat(ways.astype(int), starts) > 1
                several &= np.minimum.reduceat(rank[doc], starts) < np.maximum.reduceat(rank[doc], starts)
                state[several[group] & ~repeated] = SPLIT
                told = starts[several]
                spread = np.where(state == OPEN, key, mix(block + doc.astype(np.uint64) + at.astype(np.uint64)))
                yield rows(ids, spread, block, doc, at, n, state)
                yield rows(ids, key[told], block[told], doc[told], at[told], n[told], np.full(len(told), SIGN))

    return run


def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply ``sift_blocks`` to sorted rows so that all rows of a ``key`` are in one call."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        key = batch["key"].to_numpy()
        cut = int(np.searchsorted(key, key[-1]))
        if cut or (held and held[-1]["key"][-1].as_py() != key[0]):
            yield sift_blocks(pa.Table.from_batches([*held, batch.slice(0, cut)]).combine_chunks())
            held = []
        held.append(batch.slice(cut))
    if held:
        yield sift_blocks(pa.Table.from_batches(held).combine_chunks())


def chosen(table: pa.Table, keep: np.ndarray, state: np.ndarray) -> pa.RecordBatch:
    at = pa.array(np.flatnonzero(keep))
    columns = [table[c].combine_chunks().take(at) for c in ("doc_id", "at", "n")]
    return pa.record_batch([*columns, pa.array(state[keep].astype(np.int8))], ["doc_id", "at", "n", "state"])


def sift_blocks(table: pa.Table) -> pa.RecordBatch:
    """Of the blocks of each digit: repeated ones, and those that other blocks may share in part."""
    key, block, doc, state = (table[c].to_numpy() for c in ("key", "block", "doc_id", "state"))
    if not len(key):
        return chosen(table, np.zeros(0, bool), state)
    mine = state == OPEN
    new = np.ones(len(key), bool)
    new[1:] = key[1:] != key[:-1]
    starts, group = np.flatnonzero(new), np.cumsum(new) - 1
    way = new.copy()
    way[1:] |= block[1:] != block[:-1]
    first = doc[way][np.cumsum(way) - 1]
    several = np.add.reduceat(way.astype(int), starts) > 1
    several &= np.minimum.reduceat(doc, starts) < np.maximum.reduceat(doc, starts)
    several |= np.maximum.reduceat(state, starts) == SIGN
    state = np.where(mine & (doc > first), REPEATED, np.where(mine & several[group], SPLIT, state))
    return chosen(table, (state == REPEATED) | (state == SPLIT), state)


def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the found windows out of each text."""
    for batch in batches:
        out = []
        for text, found in zip(batch["text"], batch["found"], strict=True):
            data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            change = np.zeros(len(data) + 1, np.int64)
            if found.is_valid:
                at, n = (found.values.field(c).to_numpy() for c in ("at", "n"))
                np.add.at(change, at, 1)
                np.add.at(change, at + n - 1 + LENGTH, -1)
            gone = np.cumsum(change[:-1]) > 0
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            out.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
        n, removed, spans, kept = zip(*out, strict=True) if out else ((),) * 4
        columns = [pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())]
        yield pa.record_batch([batch["doc_id"], *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def cut_repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every document.

    A byte goes if a window of ``LENGTH`` bytes around it also starts in a document with
    a smaller id. Texts are judged as they came, as UTF-8; ``kept`` holds the other
    bytes, which may begin or end within a character. ``n_spans`` counts the runs removed.

    Windows are grouped in passes, not sorted by their leading bytes. Each pass goes by a
    digit of each window, the string in it with the smallest hash, for whole blocks of neighbouring windows at once: most are
    alone with their digit, or equal to an earlier document's block, and are done.
    The next pass groups the windows of the other blocks anew by a longer digit, the last one by all bytes
    of each window. Strings are compared by 64-bit hashes. Each pass writes what it
    found, so that its shuffle files can go before the next one begins.

    A null text is empty, and texts shorter than a window stay whole. Ids must be unique
    and not null; rows without an id are left out. An empty table gives no rows; other
    columns are ignored.
    """
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    kind = docs.schema["doc_id"].dataType.simpleString()
    row = f"key bigint, block bigint, doc_id {kind}, at int, n int, state tinyint"
    result = f"doc_id {kind}, at int, n int, state tinyint"

    rest = texts
    for width in DIGITS:
        sorted_blocks = rest.mapInArrow(by_digit(width), row).repartition("key").sortWithinPartitions("key", "block", "doc_id")
        found = sorted_blocks.mapInArrow(sift, result).groupBy("doc_id").agg(F.collect_list(F.struct("at", "n", "state")).alias("found"))
        # What is found grows with the texts, so it is not to be broadcast.
        found = stage(found, "blocks").hint("merge")
        rest = texts.join(found, "doc_id").select("doc_id", "text", "found")
    return texts.join(found, "doc_id", "left").select("doc_id", "text", "found").mapInArrow(
        cut, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    )
