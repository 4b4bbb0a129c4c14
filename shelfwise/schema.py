"""Declared shape of the book catalogue and of the ingestion batch.

One piece of metadata per table drives everything that depends on the
declared schema: typed reads (no inference), string length rules, required
columns, primary and unique keys, and the foreign keys between tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    max_len: int | None = None  # limit in characters (code points) for strings
    required: bool = False
    default: object = None  # value a row gets when its source omits the column


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Column, ...]
    keys: tuple[tuple[str, ...], ...]  # primary key first, then other unique keys
    parents: tuple[tuple[str, str, str], ...] = field(default_factory=tuple)  # (column, parent table, parent column)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def first_column(self) -> str:
        return self.columns[0].name


S = T.StringType()
RATING = T.DecimalType(3, 2)

# The eight catalogue tables. Lengths follow the declared VARCHAR/CHAR sizes.
CATALOG_TABLES: dict[str, Table] = {
    t.name: t
    for t in (
        Table(
            "works",
            (Column("wid", S, 20, True), Column("title", S, 255, True), Column("first_publish_date", S, 50)),
            (("wid",),),
        ),
        Table(
            "authors",
            (Column("aid", S, 20, True), Column("name", S, 255, True)),
            (("aid",),),
        ),
        Table(
            "work_authors",
            (Column("wid", S, 20, True), Column("aid", S, 20, True)),
            (("wid", "aid"),),
            (("wid", "works", "wid"), ("aid", "authors", "aid")),
        ),
        Table(
            "bios",
            (
                Column("aid", S, 20, True),
                Column("bid", T.LongType(), None, True),
                Column("b_text", S),
                Column("source", S, 10, True),
            ),
            (("aid", "bid"), ("aid", "source")),
            (("aid", "authors", "aid"),),
        ),
        Table(
            "ratings",
            (
                Column("rid", T.LongType(), None, True),
                Column("wid", S, 20, True),
                Column("cnt", T.IntegerType(), default=0),
                Column("avg_rating", RATING),
            ),
            (("rid",),),
            (("wid", "works", "wid"),),
        ),
        Table(
            "editions",
            (Column("isbn10", S, 10, True), Column("wid", S, 20, True), Column("publish_date", S, 50)),
            (("isbn10",),),
            (("wid", "works", "wid"),),
        ),
        Table(
            "digital_editions",
            (Column("isbn10", S, 10, True), Column("form", S, 30)),
            (("isbn10",),),
            (("isbn10", "editions", "isbn10"),),
        ),
        Table(
            "physical_editions",
            (Column("isbn10", S, 10, True), Column("type", S, 30)),
            (("isbn10",),),
            (("isbn10", "editions", "isbn10"),),
        ),
    )
}

CATALOG_ORDER = tuple(CATALOG_TABLES)

# Parents before children: the order in which cascades and quarantine settle.
TOPOLOGICAL_ORDER = (
    "works",
    "authors",
    "work_authors",
    "bios",
    "ratings",
    "editions",
    "digital_editions",
    "physical_editions",
)

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("request_key", S, True),
        T.StructField("endpoint", S, True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("body", S, True),
    ]
)

BATCH_SCHEMAS: dict[str, T.StructType] = {
    "work_requests": T.StructType(
        [T.StructField("request_pos", T.LongType(), True), T.StructField("request_key", S, True)]
    ),
    "openlib_responses": RESPONSE_SCHEMA,
    "wiki_responses": RESPONSE_SCHEMA,
}

# Source tags of biography rows, in the order new ids are handed out.
BIO_SOURCES = ("OpenLib", "Wikipedia")

# Lower-case substrings that make an edition format digital.
DIGITAL_KEYWORDS = ("audio", "digital", "ebook", "electronic")


def table(name: str) -> Table:
    return CATALOG_TABLES[name]
