"""Integrity checks over a catalogue snapshot, and the quarantine split.

Spark's Parquet tables do not enforce keys, NOT NULL or string lengths, so the
rules of the catalogue are checked by jobs that return the violating rows. All
checks are driven by the table metadata in :mod:`shelfwise.schema`.

Scale notes: each rule reads a table once. Key and foreign-key checks group
the many-side per key value before joining, so a hot key contributes one row
per map task to the shuffle, not all of its rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import is_stored_isbn10, key_text
from shelfwise.schema import CATALOG_TABLES, TOPOLOGICAL_ORDER, Table
from shelfwise.sources.snapshot import run_concurrently
from shelfwise.sources.tables import Catalog


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _row_key(t: Table) -> Column:
    return key_text(F.col(t.first_column))


def _long_columns(t: Table):
    return [c for c in t.columns if c.max_len is not None]


def enforce_types(c: Catalog) -> DataFrame:
    """(table_name, column_name, row_key, char_length, n_rows) of over-long strings."""
    frames = []
    for name, t in CATALOG_TABLES.items():
        cols = _long_columns(t)
        df = c.get(name)
        any_long = reduce(lambda a, b: a | b, [F.length(col.name) > col.max_len for col in cols])
        hits = F.array(
            *[
                F.when(F.length(col.name) > col.max_len, F.struct(F.lit(col.name).alias("column_name"), F.length(col.name).alias("char_length")))
                for col in cols
            ]
        )
        frames.append(
            df.where(any_long)
            .select(_row_key(t).alias("row_key"), F.explode(F.filter(hits, lambda h: h.isNotNull())).alias("h"))
            .groupBy(F.lit(name).alias("table_name"), F.col("h.column_name").alias("column_name"), "row_key", F.col("h.char_length").alias("char_length"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
        )
    return _union(frames).select("table_name", "column_name", "row_key", "char_length", "n_rows")


def check_not_null(c: Catalog) -> DataFrame:
    """(table_name, column_name, row_key, n_rows) of NULLs in required columns."""
    frames = []
    for name, t in CATALOG_TABLES.items():
        required = [col.name for col in t.columns if col.required]
        df = c.get(name)
        any_null = reduce(lambda a, b: a | b, [F.col(r).isNull() for r in required])
        hits = F.array(*[F.when(F.col(r).isNull(), F.lit(r)) for r in required])
        frames.append(
            df.where(any_null)
            .select(_row_key(t).alias("row_key"), F.explode(F.filter(hits, lambda h: h.isNotNull())).alias("column_name"))
            .groupBy(F.lit(name).alias("table_name"), "column_name", "row_key")
            .agg(F.count(F.lit(1)).alias("n_rows"))
        )
    return _union(frames).select("table_name", "column_name", "row_key", "n_rows")


def check_unique(c: Catalog) -> DataFrame:
    """(table_name, key_columns, key_values, n_rows) of key values held by several rows.

    Every table's key tuples (as text) are unioned and counted in one
    aggregation, so all nine keys share one shuffle.
    """
    tuples = [
        c.get(name).select(
            F.lit(name).alias("table_name"),
            F.lit(",".join(key)).alias("key_columns"),
            F.array(*[key_text(F.col(k)) for k in key]).alias("key_values"),
        )
        for name, t in CATALOG_TABLES.items()
        for key in t.keys
    ]
    return (
        _union(tuples)
        .groupBy("table_name", "key_columns", "key_values")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def foreign_keys():
    """(child table, column, parent table, parent column) for every declared foreign key."""
    return [(name, col, parent, pcol) for name, t in CATALOG_TABLES.items() for col, parent, pcol in t.parents]


def check_foreign_keys(c: Catalog) -> DataFrame:
    """(child_table, column_name, key_value, n_rows) of child values with no parent row.

    Child values of all seven keys are counted per value in one aggregation
    (a hot value becomes one row per map task), then checked against the
    union of the parent keys in one anti join.
    """
    children = [
        c.get(child).where(F.col(col).isNotNull()).select(
            F.lit(child).alias("child_table"), F.lit(col).alias("column_name"),
            F.lit(parent).alias("parent_table"), F.lit(pcol).alias("parent_column"),
            F.col(col).alias("key_value"),
        )
        for child, col, parent, pcol in foreign_keys()
    ]
    per_value = _union(children).groupBy("child_table", "column_name", "parent_table", "parent_column", "key_value").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    parent_keys = sorted({(parent, pcol) for _, _, parent, pcol in foreign_keys()})
    parents = _union([
        c.get(parent).select(F.lit(parent).alias("parent_table"), F.lit(pcol).alias("parent_column"), F.col(pcol).alias("key_value"))
        for parent, pcol in parent_keys
    ])
    return per_value.join(parents, ["parent_table", "parent_column", "key_value"], "left_anti").select(
        "child_table", "column_name", "key_value", "n_rows"
    )


def validate_isbn10(c: Catalog, strict: bool = False) -> DataFrame:
    """(isbn10, wid, n_rows) of editions whose isbn10 breaks the stored ISBN-10 rule.

    With ``strict`` one such row makes the call fail, before it returns anything.
    """
    bad = (
        c.editions.where(F.col("isbn10").isNotNull() & ~is_stored_isbn10(F.col("isbn10")))
        .groupBy("isbn10", "wid")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    if strict and (row := bad.first()):
        raise ValueError(f"invalid ISBN-10 in editions: {row.isbn10}")
    return bad


def row_rule_violations(c: Catalog) -> DataFrame:
    """(table_name, rule, column_name, row_key, n_rows) of the row-level rules.

    Lengths, required values and the ISBN format are checked in one scan per
    table: each row yields an array of its breaches, which is exploded only
    for rows with at least one.
    """
    frames = []
    for name, t in CATALOG_TABLES.items():
        checks = [(col.name, "too_long", F.length(col.name) > col.max_len) for col in _long_columns(t)]
        checks += [(col.name, "not_null", F.col(col.name).isNull()) for col in t.columns if col.required]
        if name == "editions":
            checks.append(("isbn10", "isbn_format", F.col("isbn10").isNotNull() & ~is_stored_isbn10(F.col("isbn10"))))
        hits = F.array(
            *[F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"))) for col, rule, cond in checks]
        )
        any_hit = reduce(lambda a, b: a | b, [F.coalesce(cond, F.lit(False)) for _, _, cond in checks])
        frames.append(
            c.get(name)
            .where(any_hit)
            .select(_row_key(t).alias("row_key"), F.explode(F.filter(hits, lambda h: h.isNotNull())).alias("h"))
            .groupBy(F.lit(name).alias("table_name"), F.col("h.rule").alias("rule"), F.col("h.column_name").alias("column_name"), "row_key")
            .agg(F.count(F.lit(1)).alias("n_rows"))
        )
    return _union(frames)


def validate_catalog(c: Catalog) -> DataFrame:
    """One report (table_name, rule, column_name, row_key, n_rows) over all five rules."""
    unique = check_unique(c).select(
        "table_name", F.lit("unique").alias("rule"), F.col("key_columns").alias("column_name"),
        F.array_join("key_values", "\t").alias("row_key"), "n_rows",
    )
    orphans = check_foreign_keys(c).select(
        F.col("child_table").alias("table_name"), F.lit("foreign_key").alias("rule"), "column_name",
        F.col("key_value").alias("row_key"), "n_rows",
    )
    return (
        _union([row_rule_violations(c), unique, orphans])
        .groupBy("table_name", "rule", "column_name", "row_key")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


# --- quarantine ----------------------------------------------------------------

def quarantine_row_key(name: str) -> Column:
    """The reported key of a row: its first column, or wid and aid for links."""
    if name == "work_authors":
        return F.concat_ws("\t", F.col("wid"), F.col("aid"))
    return key_text(F.col(CATALOG_TABLES[name].first_column))


def _rule_breach(t: Table) -> Column:
    conds = [F.coalesce(F.length(col.name) > col.max_len, F.lit(False)) for col in _long_columns(t)]
    conds += [F.col(col.name).isNull() for col in t.columns if col.required]
    if t.name == "editions":
        conds.append(~is_stored_isbn10(F.col("isbn10")))
    return reduce(lambda a, b: a | b, conds)


def dependency_waves() -> list[list[str]]:
    """Catalogue tables grouped by depth in the foreign-key graph, parents first."""
    depth: dict[str, int] = {}
    for name in TOPOLOGICAL_ORDER:
        parents = [parent for _, parent, _ in CATALOG_TABLES[name].parents]
        depth[name] = 1 + max((depth[p] for p in parents), default=-1)
    return [[n for n in TOPOLOGICAL_ORDER if depth[n] == d] for d in range(max(depth.values()) + 1)]


def _key_value(columns) -> Column:
    return F.array(*[key_text(F.col(c)) for c in columns])


def _bad_values(name: str, rows: DataFrame, judged: dict[str, DataFrame]) -> DataFrame:
    """(rule, value, status) of key and parent values that condemn the rows of ``name`` which hold them.

    Rules are numbered as in :func:`_judge`: first the table's keys, then its parents. Values
    are counted before they meet their parents, so a hot value is one row per map task.
    """
    t = CATALOG_TABLES[name]
    found = [
        rows.groupBy(_key_value(key).alias("value")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        .select(F.lit(i).alias("rule"), "value", F.lit("invalid").alias("status"))
        for i, key in enumerate(t.keys)
    ]
    for i, (col, parent, pcol) in enumerate(t.parents, len(t.keys)):
        standing = judged[parent].groupBy(_key_value([pcol]).alias("value")).agg(F.max(F.col("status") == "kept").alias("kept"))
        values = rows.where(F.col(col).isNotNull()).select(_key_value([col]).alias("value")).distinct()
        found.append(
            values.join(standing, "value", "left").where(~F.coalesce("kept", F.lit(False)))
            .select(F.lit(i).alias("rule"), "value", F.when(F.col("kept").isNull(), "invalid").otherwise("dependant").alias("status"))
        )
    return _union(found)


def _judge(name: str, rows: DataFrame, bad: DataFrame) -> DataFrame:
    """``rows`` with their ``status``, by their own rules and the values in ``bad``.

    Few values are bad, so as a rule Spark broadcasts them and no row moves. Beyond its
    limit for broadcasts, adaptive execution splits the rows of a hot value.
    """
    t = CATALOG_TABLES[name]
    verdicts = [F.when(F.col("broken"), "invalid")]
    for i, columns in enumerate([*t.keys, *[(col,) for col, _, _ in t.parents]]):
        of_rule = bad.where(F.col("rule") == i).select(F.col("value").alias(f"value{i}"), F.col("status").alias(f"status{i}"))
        rows = rows.join(of_rule, _key_value(columns) == F.col(f"value{i}"), "left")
        verdicts.append(F.col(f"status{i}"))
    found = F.array_compact(F.array(*verdicts))
    status = F.when(F.array_contains(found, "invalid"), "invalid").when(F.size(found) > 0, "dependant").otherwise("kept")
    return rows.select(*t.column_names, status.alias("status"))


def classify_rows(c: Catalog, materialize=None) -> dict[str, DataFrame]:
    """Each table's distinct rows with a ``status`` of kept, invalid or dependant.

    Rows are invalid when they break a length, required or ISBN rule, are
    orphans, or share a key with a different row. A valid row whose parent
    value survives in no kept parent row is a dependant. Tables are judged in
    waves, parents before children, which reaches the fixed point in one pass
    because the foreign keys form no cycle.

    ``materialize`` ((name, DataFrame) -> DataFrame), when given, persists each
    table's distinct rows, and the bad values found in it before its children
    are judged, cutting the lineage; tables of one wave are concurrent jobs.
    """
    keep = materialize or (lambda _, df: df)

    def distinct_rows(name: str) -> DataFrame:
        return keep(f"{name}_rows", c.get(name).distinct().withColumn("broken", _rule_breach(CATALOG_TABLES[name])))

    rows = dict(zip(CATALOG_TABLES, run_concurrently(lambda name=name: distinct_rows(name) for name in CATALOG_TABLES)))
    judged: dict[str, DataFrame] = {}
    for wave in dependency_waves():
        bad = run_concurrently(lambda name=name: keep(f"{name}_bad_values", _bad_values(name, rows[name], judged)) for name in wave)
        judged |= {name: _judge(name, rows[name], values) for name, values in zip(wave, bad)}
    return {name: judged[name] for name in TOPOLOGICAL_ORDER}


def quarantine_report(classified: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_key, reason, n_rows) of quarantined distinct rows."""
    frames = [
        df.where(F.col("status") != "kept")
        .groupBy(F.lit(name).alias("table_name"), quarantine_row_key(name).alias("row_key"), F.col("status").alias("reason"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        for name, df in classified.items()
    ]
    return _union(frames)


# --- reference SQL (DuckDB), built from the same metadata ---------------------------

def _sql_key(t: Table) -> str:
    return f"CAST({t.first_column} AS VARCHAR)"


TOO_LONG_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t.name}' AS table_name, '{col.name}' AS column_name, {_sql_key(t)} AS row_key, "
    f"CAST(length({col.name}) AS INTEGER) AS char_length, count(*) AS n_rows FROM {t.name} "
    f"WHERE length({col.name}) > {col.max_len} GROUP BY ALL"
    for t in CATALOG_TABLES.values()
    for col in t.columns
    if col.max_len is not None
)

REQUIRED_NULLS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t.name}' AS table_name, '{col.name}' AS column_name, {_sql_key(t)} AS row_key, count(*) AS n_rows "
    f"FROM {t.name} WHERE {col.name} IS NULL GROUP BY ALL"
    for t in CATALOG_TABLES.values()
    for col in t.columns
    if col.required
)

REPEATED_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t.name}' AS table_name, '{','.join(key)}' AS key_columns, "
    f"[{', '.join(f'CAST({k} AS VARCHAR)' for k in key)}] AS key_values, count(*) AS n_rows "
    f"FROM {t.name} GROUP BY {', '.join(key)} HAVING count(*) > 1"
    for t in CATALOG_TABLES.values()
    for key in t.keys
)

ORPHAN_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS child_table, '{col}' AS column_name, {col} AS key_value, count(*) AS n_rows "
    f"FROM {child} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL) "
    f"GROUP BY {col}"
    for child, col, parent, pcol in foreign_keys()
)

BAD_ISBN10_SQL = (
    "SELECT isbn10, wid, count(*) AS n_rows FROM editions "
    "WHERE NOT regexp_full_match(isbn10, '[0-9]{9}[0-9X]') GROUP BY isbn10, wid"
)

CATALOG_REPORT_SQL = f"""
SELECT table_name, rule, column_name, row_key, sum(n_rows) AS n_rows FROM (
  SELECT table_name, 'too_long' AS rule, column_name, row_key, n_rows FROM ({TOO_LONG_VALUES_SQL})
  UNION ALL SELECT table_name, 'not_null', column_name, row_key, n_rows FROM ({REQUIRED_NULLS_SQL})
  UNION ALL SELECT table_name, 'unique', key_columns, array_to_string(key_values, chr(9)), n_rows FROM ({REPEATED_KEYS_SQL})
  UNION ALL SELECT child_table, 'foreign_key', column_name, key_value, n_rows FROM ({ORPHAN_VALUES_SQL})
  UNION ALL SELECT 'editions', 'isbn_format', 'isbn10', isbn10, n_rows FROM ({BAD_ISBN10_SQL})
) GROUP BY ALL
"""
