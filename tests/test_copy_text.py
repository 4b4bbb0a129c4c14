"""COPY text decoding and dump restore on small hand-written scripts."""

from __future__ import annotations

import tempfile

from shelfwise.plans.restore import restore_catalog_dump
from shelfwise.sources.copy_text import read_copy_text
from shelfwise.sources.tables import read_catalog

# Made-up biography rows covering the COPY text escapes.
BIOS_BLOCK = (
    "COPY bios (aid, bid, b_text, source) FROM stdin;\n"
    "OL1A\t1\t\\N\tOpenLib\n"
    "OL1A\t2\t\\\\N\tWikipedia\n"
    "OL2A\t3\t\tOpenLib\n"
    "OL2A\t4\tline one\\r\\nline two\\ttabbed \\\\ back\tWikipedia\n"
    "OL3A\t5\t  \"quoted\" text  \tOpenLib\n"
    "COPY works (wid) FROM stdin;\t6\t\\N\tOpenLib\n"
    "\\.\n"
)


def write(text: str) -> str:
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/script.sql"
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_copy_block_decodes_escapes(spark):
    rows = {r.bid: r for r in read_copy_text(spark, write(BIOS_BLOCK), "bios").collect()}
    assert len(rows) == 6
    assert rows[1].b_text is None
    assert rows[2].b_text == "\\N"
    assert rows[3].b_text == ""
    assert rows[4].b_text == "line one\r\nline two\ttabbed \\ back"
    assert rows[5].b_text == '  "quoted" text  '
    assert rows[6].aid.startswith("COPY works")
    assert isinstance(rows[1].bid, int)


def test_restore_splits_blocks_in_any_order(spark):
    script = (
        "SET client_encoding = 'UTF8';\n\n"
        "COPY public.digital_editions (isbn10, form) FROM stdin;\n0000000001\teBook\n\\.\n\n"
        "COPY public.editions (isbn10, wid, publish_date) FROM stdin;\n0000000001\tOL1W\t\\N\n\\.\n\n"
        "COPY public.ratings (rid, wid, cnt, avg_rating) FROM stdin;\n1\tOL1W\t\\N\t2.50\n\\.\n\n"
        "COPY public.works (wid, title, first_publish_date) FROM stdin;\nOL1W\tA title\t1987\n\\.\n"
        "-- done\n"
    )
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/restore"
    counts = {r.table_name: r.rows_loaded for r in restore_catalog_dump(spark, write(script), out).collect()}
    assert counts == {"works": 1, "authors": 0, "work_authors": 0, "bios": 0, "ratings": 1, "editions": 1, "digital_editions": 1, "physical_editions": 0}
    restored = read_catalog(spark, f"{out}/snapshot")
    r = restored.ratings.first()
    assert (r.rid, r.cnt, str(r.avg_rating)) == (1, None, "2.50")
    assert spark.read.parquet(f"{out}/validation_report.parquet").count() == 0
