"""Chat training text from reply trees."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.staging import stage

#: The template: ``<|role|>`` opens a turn and ``<|end|>`` closes it.
END = "<|end|>"
TURN = re.compile(r"<\|(.*?)\|>(.*?)<\|end\|>", re.S)
OPENING, OPENING_ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
CLOSING, CLOSING_ESCAPED = re.compile(r"\|(\\*)>"), re.compile(r"\|\\(\\*)>")
#: A conversation longer than this many characters goes on in a further row.
PART_CHARS = 8_000_000


def escape(text: str) -> str:
    """Put a backslash into each ``<|`` and ``|>``, and one more where backslashes already stand there."""
    return CLOSING.sub(r"|\\\1>", OPENING.sub(r"<\\\1|", text))


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return OPENING_ESCAPED.sub(r"<\1|", CLOSING_ESCAPED.sub(r"|\1>", text))


def thread_messages(turns: DataFrame) -> DataFrame:
    """Flat conversations as reply trees: each turn answers the one before it.

    Takes ``conv_id, turn, role, text``; returns ``tree, id, parent, score, role, text``.
    Null turns come first; equal turns are ordered by role and text. Null roles and
    texts count as empty.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    n = F.row_number().over(order).cast("long")
    return turns.withColumn("n", n).select(
        F.col("conv_id").alias("tree"), F.col("n").alias("id"), F.when(F.col("n") > 1, F.col("n") - 1).alias("parent"), F.lit(0.0).alias("score"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )


def reply_paths(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """Root-to-leaf paths: ``tree, branch, depth`` (0 at the leaf) and the ``id`` there.

    Branches are ranked within a tree by the summed score of their messages, best
    first, ties to the smaller leaf id; ``branches`` keeps the best ones only.

    The first self-joins double how far up a table of ancestors reaches; the second
    ones walk it down again, so that a leaf gathers all its ancestors in as many
    joins as its depth has binary digits. Only ids travel.
    """
    links = messages.select("tree", "id", "parent", F.coalesce("score", F.lit(0.0)).alias("score"))
    most = links.count()
    hops = [links.where("parent is not null").select("tree", "id", F.col("parent").alias("up"))]
    while not hops[-1].isEmpty():
        if 2 ** (len(hops) - 1) > most:
            raise ValueError("some replies answer each other in a circle")
        h = hops[-1]
        far = h.select("tree", F.col("id").alias("up"), F.col("up").alias("next"))
        hops.append(stage(h.join(far, ["tree", "up"]).select("tree", "id", F.col("next").alias("up")), "ancestors"))
    parents = links.where("parent is not null").select("tree", F.col("parent").alias("id")).distinct()
    leaves = links.join(parents, ["tree", "id"], "left_anti")
    paths = leaves.select("tree", F.col("id").alias("leaf"), "id", F.lit(0).alias("depth"))
    for k in reversed(range(len(hops) - 1)):
        above = paths.join(hops[k], ["tree", "id"]).select("tree", "leaf", F.col("up").alias("id"), (F.col("depth") + 2**k).alias("depth"))
        # Each step reads the paths twice, so without a table of its own the plan would double.
        paths = stage(paths.unionByName(above), "paths")
    scores = paths.join(links.select("tree", "id", "score"), ["tree", "id"]).groupBy("tree", "leaf").agg(F.sum("score").alias("total"))
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("total"), "leaf")) - 1
    ranked = scores.select("tree", "leaf", rank.alias("branch"))
    if branches is not None:
        ranked = ranked.where(F.col("branch") < branches)
    return paths.join(ranked, ["tree", "leaf"]).select("tree", "branch", "depth", "id")


def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write sorted turns as formatted text, one row a conversation, or more if it is very long."""
    key, part, text, loss, at = None, 0, [], [], 0

    def row() -> pa.RecordBatch:
        spans = pa.array([loss], pa.list_(pa.list_(pa.int64())))
        return pa.record_batch([pa.array([key[0]], kind), pa.array([key[1]], pa.int32()), pa.array([part], pa.int32()), pa.array(["".join(text)]), spans], names)

    names = ["tree", "branch", "part", "formatted", "loss"]
    for batch in batches:
        kind = batch.schema.field("tree").type
        for tree, branch, role, said in zip(*(batch[c].to_pylist() for c in ("tree", "branch", "role", "text")), strict=True):
            if key != (tree, branch) or at > PART_CHARS:
                if key is not None:
                    yield row()
                part = part + 1 if key == (tree, branch) else 0
                key, text, loss, at = (tree, branch), [], [], 0
            head, body = f"<|{escape(role)}|>", escape(said)
            if role == "assistant":
                loss.append([at + len(head), at + len(head) + len(body)])
            text += (head, body, END)
            at += len(head) + len(body) + len(END)
    if key is not None:
        yield row()


def format_conversations(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """Each chosen path as one conversation: ``tree, branch, part, formatted, loss``.

    ``messages`` has ``tree, id, parent, score, role, text``; a null ``parent`` starts a
    tree. ``loss`` lists the spans of assistant texts, in characters of ``formatted``.
    Control strings inside texts are escaped reversibly. A conversation fills one row;
    one of more than ``PART_CHARS`` characters goes on in the next ``part``, so that no
    row outgrows a task's memory.

    Null scores count as 0, null roles and texts as empty. Messages without a tree or
    an id are left out, and of rows that repeat an id in a tree the smallest counts.
    Where a parent is missing, the path begins below it; replies in a circle are an
    error. An empty table gives no rows; other columns are ignored.
    """
    said = F.struct("parent", F.coalesce("score", F.lit(0.0)).alias("score"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    once = messages.where("tree is not null and id is not null").groupBy("tree", "id").agg(F.min(said).alias("said"))
    messages = stage(once.select("tree", "id", "said.*"), "replies")
    turns = messages.select("tree", "id", "role", "text")
    kind = messages.schema["tree"].dataType.simpleString()
    return (
        reply_paths(messages, branches).join(turns, ["tree", "id"])
        .repartition("tree", "branch").sortWithinPartitions("tree", "branch", F.desc("depth"))
        .select("tree", "branch", "role", "text")
        .mapInArrow(render, f"tree {kind}, branch int, part int, formatted string, loss array<array<bigint>>")
    )


def digest_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse formatted conversations again and sum up their turns and loss spans."""
    key = state = None
    names = ["tree", "branch", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def row() -> pa.RecordBatch:
        n, turns, chars, loss, length = state
        values = [key[0], key[1], n, turns.hexdigest(), chars, loss.hexdigest(), length]
        return pa.record_batch([pa.array([v], t) for v, t in zip(values, [kind, pa.int32(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()], strict=True)], names)

    for batch in batches:
        kind = batch.schema.field("tree").type
        for tree, branch, text, spans in zip(*(batch[c].to_pylist() for c in ("tree", "branch", "formatted", "loss")), strict=True):
            if key != (tree, branch):
                if key is not None:
                    yield row()
                key, state = (tree, branch), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, said in TURN.findall(text):
                state[0] += 1
                state[1].update(f"{unescape(role)}\n{unescape(said)}\n".encode())
            for start, end in spans:
                said = unescape(text[start:end])
                state[2] += len(said)
                state[3].update(said.encode())
            state[4] += len(text)
    if key is not None:
        yield row()


def read_back(formatted: DataFrame) -> DataFrame:
    """One row per formatted conversation, read from its text alone: turns, loss text, lengths and digests."""
    kind = formatted.schema["tree"].dataType.simpleString()
    return formatted.repartition("tree", "branch").sortWithinPartitions("tree", "branch", "part").mapInArrow(
        digest_turns,
        f"tree {kind}, branch int, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint",
    )
