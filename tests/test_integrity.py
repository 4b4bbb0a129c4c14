"""Integrity checks against reference SQL; quarantine, cascade and sink laws."""

from __future__ import annotations

import random
import re
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_bag, duck, spark_rows
from shelfwise.operators import integrity as I
from shelfwise.plans import integrity_jobs as J
from shelfwise.schema import CATALOG_TABLES
from shelfwise.sources.snapshot import write_catalog
from shelfwise.sources.tables import Catalog, read_catalog

CHECKS = [
    (I.enforce_types, I.TOO_LONG_VALUES_SQL),
    (I.check_not_null, I.REQUIRED_NULLS_SQL),
    (I.check_unique, I.REPEATED_KEYS_SQL),
    (I.check_foreign_keys, I.ORPHAN_VALUES_SQL),
    (I.validate_isbn10, I.BAD_ISBN10_SQL),
    (I.validate_catalog, I.CATALOG_REPORT_SQL),
]


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
@pytest.mark.parametrize("check,sql", CHECKS, ids=[c.__name__ for c, _ in CHECKS])
def test_check_matches_reference_sql(spark, request, folder_name, check, sql):
    folder = request.getfixturevalue(folder_name)
    assert_same_bag(check(read_catalog(spark, folder)), duck(folder, sql))


def test_checks_find_planted_violations(spark, odd):
    report = read_catalog(spark, odd)
    rules = {r.rule for r in I.validate_catalog(report).select("rule").distinct().collect()}
    assert rules == {"too_long", "not_null", "unique", "foreign_key", "isbn_format"}


def test_strict_isbn_check_fails_the_job(spark, odd):
    with pytest.raises(Exception, match="invalid ISBN-10"):
        I.validate_isbn10(read_catalog(spark, odd), strict=True).collect()


def test_isbn_rule_edge_cases(spark):
    # Made-up ISBN candidates around the stored-table rule.
    from shelfwise.functions.text import is_loader_isbn10, is_stored_isbn10

    rows = ["0000000001", "123456789X", "123456789x", "123-456789", "123456789", "1234567890123", "123456789X\n", "１２３４５６７８９0", "", None, " 123456789X"]
    df = spark.createDataFrame([(r,) for r in rows], "s string")
    got = {r.s: (r.stored, r.loader) for r in df.select("s", is_stored_isbn10(F.col("s")).alias("stored"), is_loader_isbn10(F.col("s")).alias("loader")).collect()}
    assert got["0000000001"] == (True, True)
    assert got["123456789X"] == (True, True)
    assert got["123456789x"] == (False, True)
    for bad in ["123-456789", "123456789", "1234567890123", "123456789X\n", "１２３４５６７８９0", "", None, " 123456789X"]:
        assert got[bad] == (False, False), bad


def test_quarantine_leaves_a_clean_snapshot(spark, odd):
    out = fresh_dir() + "/q"
    report = J.quarantine_invalid_rows(spark, odd, out)
    assert report.count() > 0
    clean = read_catalog(spark, f"{out}/clean")
    assert I.validate_catalog(clean).count() == 0
    source = read_catalog(spark, odd)
    for name in CATALOG_TABLES:
        kept = clean.get(name).count()
        quarantined = spark.read.parquet(f"{out}/quarantine/{name}.parquet").count()
        assert kept + quarantined == source.get(name).distinct().count(), name
    reasons = {r.reason for r in report.select("reason").distinct().collect()}
    assert reasons == {"invalid", "dependant"}


def test_quarantine_dependants_follow_parents(spark):
    # Made-up rows: one work with a too-long title, its edition and that edition's subtype row.
    c = Catalog(
        works=spark.createDataFrame([("W1", "x" * 300, None), ("W2", "ok", None)], CATALOG_TABLES["works"].schema),
        authors=spark.createDataFrame([("A1", "n")], CATALOG_TABLES["authors"].schema),
        work_authors=spark.createDataFrame([("W1", "A1"), ("W2", "A1")], CATALOG_TABLES["work_authors"].schema),
        bios=spark.createDataFrame([], CATALOG_TABLES["bios"].schema),
        ratings=spark.createDataFrame([], CATALOG_TABLES["ratings"].schema),
        editions=spark.createDataFrame([("0000000001", "W1", None), ("0000000002", "W2", None)], CATALOG_TABLES["editions"].schema),
        digital_editions=spark.createDataFrame([("0000000001", "eBook")], CATALOG_TABLES["digital_editions"].schema),
        physical_editions=spark.createDataFrame([("0000000002", "paperback")], CATALOG_TABLES["physical_editions"].schema),
    )
    report = {tuple(r) for r in I.quarantine_report(I.classify_rows(c)).collect()}
    assert report == {
        ("works", "W1", "invalid", 1),
        ("work_authors", "W1\tA1", "dependant", 1),
        ("editions", "0000000001", "dependant", 1),
        ("digital_editions", "0000000001", "dependant", 1),
    }


def plain_quarantine(tables: dict[str, set[tuple]]) -> dict[tuple, int]:
    """The report of quarantined rows, by repeating the rules in plain Python until nothing changes."""

    def at(name, row, column):
        return row[CATALOG_TABLES[name].column_names.index(column)]

    status = {}
    for name, rows in tables.items():
        t = CATALOG_TABLES[name]
        held = {key: Counter(tuple(at(name, r, c) for c in key) for r in rows) for key in t.keys}
        for r in rows:
            broken = any((c.required and v is None) or (c.max_len and v is not None and len(v) > c.max_len) for c, v in zip(t.columns, r))
            broken |= name == "editions" and r[0] is not None and not re.fullmatch("[0-9]{9}[0-9X]", r[0])
            broken |= any(n[tuple(at(name, r, c) for c in key)] > 1 for key, n in held.items())
            for col, parent, pcol in t.parents:
                broken |= at(name, r, col) is not None and at(name, r, col) not in {at(parent, p, pcol) for p in tables[parent]}
            status[name, r] = "invalid" if broken else "kept"
    changed = True
    while changed:
        changed = False
        kept = {(n, c): {at(n, r, c) for r in rows if status[n, r] == "kept"} for n, rows in tables.items() for c in CATALOG_TABLES[n].column_names}
        for (name, r), s in status.items():
            if s == "kept" and any(at(name, r, col) not in kept[parent, pcol] for col, parent, pcol in CATALOG_TABLES[name].parents):
                status[name, r], changed = "dependant", True
    key = {n: (lambda r: "\t".join(v for v in r if v is not None)) if n == "work_authors" else (lambda r: None if r[0] is None else str(r[0])) for n in tables}
    return Counter((name, key[name](r), s) for (name, r), s in status.items() if s != "kept")


def test_quarantine_matches_plain_rules(spark):
    # Made-up rows: a hot work, works that share an id, repeated rows, nulls, orphans and chains of dependants.
    draw = random.Random(5)
    isbns = [f"{i:010d}" for i in range(300)] + ["12345", None]
    some = {
        "works": [(f"W{i}", f"t{i}" if i % 9 else None, None) for i in range(40)] * 2 + [("W1", "another", None), (None, "t", None)],
        "authors": [(f"A{i}", "n" * (300 if i == 3 else 5)) for i in range(12)] + [("A5", "other")],
        "work_authors": [(f"W{draw.randrange(44)}", f"A{draw.randrange(14)}") for _ in range(90)] + [(None, "A1"), ("W2", None)],
        "bios": [(f"A{draw.randrange(14)}", i, None, draw.choice(["OpenLib", "Wikipedia"])) for i in range(15)] + [("A2", None, "b", "OpenLib")],
        "ratings": [(i % 30, f"W{draw.randrange(44)}", 1, None) for i in range(35)],
        "editions": [(i, draw.choice(["W2", "W2", "W2", f"W{draw.randrange(44)}"]), None) for i in isbns] + [("0000000007", "W2", "2001"), ("0000000008", None, None)],
        "digital_editions": [(f"{i:010d}", "eBook") for i in range(0, 320, 3)] + [("0000000009", "audio")],
        "physical_editions": [(f"{i:010d}", "paper" if i else "p" * 31) for i in range(0, 320, 4)],
    }
    c = Catalog(**{name: spark.createDataFrame(rows, CATALOG_TABLES[name].schema) for name, rows in some.items()})
    expected = plain_quarantine({name: set(rows) for name, rows in some.items()})
    out = fresh_dir()
    write_catalog(c, f"{out}/from")
    report = J.quarantine_invalid_rows(spark, f"{out}/from", f"{out}/to")
    assert {(r.table_name, r.row_key, r.reason): r.n_rows for r in report.collect()} == expected
    assert {s for _, _, s in expected} == {"invalid", "dependant"}


def test_quarantine_of_an_empty_catalogue(spark):
    out = fresh_dir()
    write_catalog(Catalog(**{name: spark.createDataFrame([], t.schema) for name, t in CATALOG_TABLES.items()}), f"{out}/from")
    assert J.quarantine_invalid_rows(spark, f"{out}/from", f"{out}/to").count() == 0
    assert read_catalog(spark, f"{out}/to/clean").works.count() == 0


def test_quarantine_moves_no_rows_to_their_parents(spark, sf01):
    """The rows of a hot work stay where they are: bad values come to them, in broadcasts."""
    out = fresh_dir()

    def persist(name, df):
        df.write.parquet(f"{out}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out}/{name}")

    judged = I.classify_rows(read_catalog(spark, sf01), persist)
    plan = judged["editions"]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 2 and "hashpartitioning" not in plan


def test_work_delete_cascades_without_new_orphans(spark, odd):
    out = fresh_dir() + "/after"
    report = J.delete_work_cascade(spark, odd, ["OL100000000000W"], out)
    removed = {r.table_name: r.n for r in report.groupBy("table_name").agg(F.sum("n_rows").alias("n")).collect()}
    source, after = read_catalog(spark, odd), read_catalog(spark, out)
    assert set(removed) <= {"works", "work_authors", "ratings", "editions", "digital_editions", "physical_editions"}
    assert removed["editions"] > 0
    for name in CATALOG_TABLES:
        assert after.get(name).count() == source.get(name).count() - removed.get(name, 0), name
    before_orphans = set(spark_rows(I.check_foreign_keys(source).select("child_table", "key_value")))
    after_orphans = set(spark_rows(I.check_foreign_keys(after).select("child_table", "key_value")))
    assert after_orphans <= before_orphans


def test_author_delete_keeps_works(spark, odd):
    out = fresh_dir() + "/after"
    report = J.delete_author_cascade(spark, odd, ["OL100000000001A"], out)
    tables = {r.table_name for r in report.collect()}
    assert tables <= {"authors", "work_authors", "bios"} and "authors" in tables
    source, after = read_catalog(spark, odd), read_catalog(spark, out)
    assert after.works.count() == source.works.count()
    assert after.work_authors.where(F.col("aid") == "OL100000000001A").count() == 0
    before_orphans = set(spark_rows(I.check_foreign_keys(source).select("child_table", "key_value")))
    after_orphans = set(spark_rows(I.check_foreign_keys(after).select("child_table", "key_value")))
    assert after_orphans <= before_orphans


def test_sinks_round_trip(spark, odd):
    out = fresh_dir() + "/snap"
    counts = {r.table_name: r.rows_written for r in J.sink_tables(spark, odd, out).collect()}
    source, copy = read_catalog(spark, odd), read_catalog(spark, out)
    for name in CATALOG_TABLES:
        assert counts[name] == source.get(name).count()
        assert copy.get(name).exceptAll(source.get(name)).count() == 0
        assert source.get(name).exceptAll(copy.get(name)).count() == 0
    clustered = J.sink_clustered(spark, odd, fresh_dir() + "/clu")
    assert clustered.exceptAll(source.work_authors).count() == 0
    assert source.work_authors.exceptAll(clustered).count() == 0


def test_defaults_fill_only_absent_columns(spark):
    from shelfwise.sources.snapshot import conform

    # Made-up rating rows: one without a count column at all, one with an explicit NULL count.
    absent = conform("ratings", spark.createDataFrame([(1, "W1")], "rid bigint, wid string"))
    explicit = conform("ratings", spark.createDataFrame([(2, "W2", None)], "rid bigint, wid string, cnt int"))
    assert [tuple(r) for r in absent.collect()] == [(1, "W1", 0, None)]
    assert [tuple(r) for r in explicit.collect()] == [(2, "W2", None, None)]


def test_delete_by_predicate_matches_delete_by_keys(spark, odd):
    from shelfwise.operators.cascade import delete_cascade, delete_work_cascade

    c = read_catalog(spark, odd)
    by_predicate, _ = delete_cascade(spark, c, "works", F.col("wid") == "OL100000000000W")
    by_keys, _ = delete_work_cascade(spark, c, ["OL100000000000W"])
    assert sorted(map(tuple, by_predicate.collect())) == sorted(map(tuple, by_keys.collect()))
