"""Database COPY text: decode dump blocks into typed catalogue rows.

A dump script holds statements and, per table, a block::

    COPY public.works (wid, title, first_publish_date) FROM stdin;
    <row>\\t<row fields ...>
    \\.

Rows are tab-separated; ``\\N`` is NULL and backslash escapes (``\\\\``, ``\\t``,
``\\n``, ``\\r``, ``\\b``, ``\\f``, ``\\v``) stand for the characters they name.
The script is read with Spark's text source, so it is split across tasks.
Each line keeps its position in the script (file, split start, id taken at the
scan); only the few header and terminator lines are brought to the driver to
find the block boundaries, and every line then gets its block from a literal
expression. Fields are decoded JVM-side: a field equal to ``\\N`` is NULL,
otherwise it is split on escaped backslashes, each piece is unescaped and the
pieces are joined with a single backslash.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.schema import CATALOG_TABLES
from shelfwise.session import work_path

HEADER_PATTERN = r"^COPY\s+(?:[\w\"]+\.)?\"?(\w+)\"?\s*\(([^)]*)\)\s+FROM\s+stdin;\s*$"
HEADER = re.compile(HEADER_PATTERN)
TERMINATOR = "\\."
NULL_MARK = "\\N"
# Escape sequences of COPY text and the characters they stand for.
ESCAPES = (("\\t", "\t"), ("\\n", "\n"), ("\\r", "\r"), ("\\b", "\b"), ("\\f", "\f"), ("\\v", "\v"))


@dataclass(frozen=True)
class Block:
    table: str
    columns: tuple[str, ...]
    start: tuple  # position of the header line
    end: tuple  # position of the terminator line


def script_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a script (a file or a folder of parts ordered by name) with their position.

    Positions follow from how one scan splits the script, so lines are stored with
    theirs, and both finding the blocks and reading them use the stored copy.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"),
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("row"),
        ).alias("pos"),
    )
    stored = work_path(spark, "script-lines")
    lines.write.parquet(stored)
    return spark.read.parquet(stored)


def find_blocks(lines: DataFrame) -> list[Block]:
    """Pair COPY headers with their terminators, in script order.

    Candidates are lines shaped exactly like a header or a terminator, so only
    a few lines per block reach the driver; a header-shaped line inside an
    open block is data and is skipped by the walk.
    """
    candidates = (
        lines.where(F.col("line").rlike(HEADER_PATTERN) | (F.col("line") == TERMINATOR))
        .orderBy("pos")
        .select("line", "pos")
        .collect()
    )
    blocks, open_header = [], None
    for row in candidates:
        if open_header is None:
            m = HEADER.match(row.line)
            if m:
                cols = tuple(c.strip().strip('"') for c in m.group(2).split(","))
                open_header = (m.group(1), cols, tuple(row.pos))
        elif row.line == TERMINATOR:
            blocks.append(Block(open_header[0], open_header[1], open_header[2], tuple(row.pos)))
            open_header = None
    if open_header is not None:
        raise ValueError(f"COPY block for {open_header[0]} has no terminator")
    return blocks


def _pos_literal(pos: tuple) -> Column:
    file, split, row = pos
    return F.struct(F.lit(file).alias("file"), F.lit(split).cast("bigint").alias("split"), F.lit(row).cast("bigint").alias("row"))


def with_block(lines: DataFrame, blocks: list[Block]) -> DataFrame:
    """Data lines with the index of the block they belong to; other lines dropped."""
    block = F.lit(None).cast("int")
    for i, b in reversed(list(enumerate(blocks))):
        inside = (F.col("pos") > _pos_literal(b.start)) & (F.col("pos") < _pos_literal(b.end))
        block = F.when(inside, F.lit(i)).otherwise(block)
    return lines.select(block.alias("block"), "line").where(F.col("block").isNotNull())


def decode_field(field: Column) -> Column:
    """COPY text field to its value: NULL marker, then backslash escapes."""
    pieces = F.split(field, r"\\\\", -1)

    def unescape(piece: Column) -> Column:
        for seq, ch in ESCAPES:
            piece = F.replace(piece, F.lit(seq), F.lit(ch))
        return piece

    return F.when(field == F.lit(NULL_MARK), F.lit(None).cast("string")).otherwise(
        F.array_join(F.transform(pieces, unescape), "\\")
    )


def decode_rows(lines: DataFrame, table: str, columns: tuple[str, ...]) -> DataFrame:
    """Typed rows of ``table`` from its data lines, columns as the header lists them."""
    declared = {c.name: c.dtype for c in CATALOG_TABLES[table].columns}
    fields = F.split(F.col("line"), "\t", -1)
    decoded = lines.select(*[decode_field(F.get(fields, i)).alias(c) for i, c in enumerate(columns)])
    return decoded.select(*[F.col(c).cast(declared[c]).alias(c) for c in CATALOG_TABLES[table].column_names])


def encode_field(value: Column) -> Column:
    """A value as COPY text: the NULL marker, or its text with backslashes and line and field ends escaped."""
    text = F.replace(value.cast("string"), F.lit("\\"), F.lit("\\\\"))
    for seq, ch in ESCAPES[:3]:
        text = F.replace(text, F.lit(ch), F.lit(seq))
    return F.coalesce(text, F.lit(NULL_MARK))


def encode_rows(rows: DataFrame, table: str) -> DataFrame:
    """``line``: each row of ``table`` as a line of COPY text, in the declared order of columns."""
    return rows.select(F.concat_ws("\t", *[encode_field(F.col(c)) for c in CATALOG_TABLES[table].column_names]).alias("line"))


def read_copy_text(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Rows of every COPY block for ``table`` in the script at ``path``."""
    lines = script_lines(spark, path)
    blocks = find_blocks(lines)
    chosen = [i for i, b in enumerate(blocks) if b.table == table]
    if not chosen:
        return spark.createDataFrame([], CATALOG_TABLES[table].schema)
    tagged = with_block(lines, blocks)
    frames = [decode_rows(tagged.where(F.col("block") == i), table, blocks[i].columns) for i in chosen]
    out = frames[0]
    for more in frames[1:]:
        out = out.unionByName(more)
    return out
