"""Deleting editions, strict checks, and runs that were stopped or split anew."""

from __future__ import annotations

import tempfile

import pytest

from shelfwise.operators.cascade import delete_edition_cascade
from shelfwise.operators.integrity import validate_isbn10
from shelfwise.plans import resume
from shelfwise.schema import CATALOG_TABLES
from shelfwise.sources.copy_text import find_blocks, script_lines, with_block
from shelfwise.sources.tables import Catalog, read_catalog


@pytest.fixture
def catalog(spark):
    rows = {
        "editions": [("0000000001", "OL1W", None), ("0000000001", "OL2W", None), ("000000001X", "OL1W", "1987")],
        "digital_editions": [("0000000001", "eBook"), ("000000001X", "eBook"), ("0000000028", "eBook")],
        "works": [("OL1W", "One", None)],
    }
    return Catalog(**{name: spark.createDataFrame(rows.get(name, []), t.schema) for name, t in CATALOG_TABLES.items()})


def test_subtypes_go_with_their_last_edition(spark, catalog):
    report, left = delete_edition_cascade(spark, catalog, ["0000000001", "000000001X", "0000000028"], wid="OL1W")
    assert {tuple(r) for r in report.collect()} == {
        ("editions", "0000000001", 1), ("editions", "000000001X", 1), ("digital_editions", "000000001X", 1)
    }
    assert {r.isbn10 for r in left.digital_editions.collect()} == {"0000000001", "0000000028"}
    assert left.editions.count() == 1 and left.works.count() == 1


def test_strict_isbn_check_fails_without_reading_rows(spark, catalog):
    bad = catalog.replace(editions=spark.createDataFrame([("x", "OL1W", None)], CATALOG_TABLES["editions"].schema))
    with pytest.raises(ValueError, match="invalid ISBN-10"):
        validate_isbn10(bad, strict=True)


def test_script_lines_keep_their_block_when_the_scan_splits_anew(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/script.sql"
    with open(path, "w", encoding="utf-8") as f:
        for table, column in (("works", "wid"), ("authors", "aid")):
            f.write(f"COPY {table} ({column}) FROM stdin;\n" + "".join(f"OL{i}\n" for i in range(20_000)) + "\\.\n")
    lines = script_lines(spark, path)
    blocks = find_blocks(lines)
    spark.conf.set("spark.sql.files.minPartitionNum", "7")
    try:
        tagged = with_block(lines, blocks)
        assert {tuple(r) for r in tagged.groupBy("block").count().collect()} == {(0, 20_000), (1, 20_000)}
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_restart_after_a_stop_before_the_commit(spark, odd, monkeypatch):
    out, whole = (tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ingest" for _ in range(2))
    with monkeypatch.context() as m:
        m.setattr(resume, "record_progress", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            resume.ingest_from_last_commit(spark, odd, out)
    again = read_catalog(spark, resume.ingest_from_last_commit(spark, odd, out))
    once = read_catalog(spark, resume.ingest_from_last_commit(spark, odd, whole))
    for name in CATALOG_TABLES:
        assert again.get(name).exceptAll(once.get(name)).isEmpty() and once.get(name).exceptAll(again.get(name)).isEmpty()
