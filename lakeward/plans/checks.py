"""The source's declared integrity rules, checked over raw tables as Spark jobs.

The source database enforced NOT NULL, keys, references, the property-type labels, lengths and
numeric types on insert; lake files enforce nothing, so these jobs find what breaks them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions import fit_decimal
from lakeward.operators.quality import (
    breaks_any, broken_rules, count_row_rules, domain_violations, duplicate_keys, orphan_references_sharing_parent,
    row_rules,
)
from lakeward.plans.model import INT_COLUMNS_TYPE, PROPERTY_TYPES, REFERENCES, TABLE_ORDER, TABLES
from lakeward.plans.raw import RawTables, raw
from lakeward.session import shared_dir
from lakeward.sources.lake import snapshot_overwrite

# Tables loaded at the same time by the typed load; each load is itself a distributed job.
PARALLEL_TABLES = 4


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _row_rule_counts(spark: SparkSession, source_dir: str, kinds: set[str], tables: RawTables | None = None) -> DataFrame:
    tables = tables if tables is not None else RawTables(spark, source_dir)
    frames = []
    for name in TABLE_ORDER:
        rules = [r for r in row_rules(TABLES[name]) if r.rule in kinds]
        if rules:
            frames.append(count_row_rules(tables[name], rules))
    return _union(frames)


def check_required_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of every column the source declares NOT NULL, one row per rule (41)."""
    return _row_rule_counts(spark, source_dir, {"not_null"}).select(
        "table_name", F.col("columns").alias("column_name"), F.col("violations").alias("null_rows"))


def check_text_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values longer than their declared maximum, in characters, one row per rule (27)."""
    return _row_rule_counts(spark, source_dir, {"length"}).select(
        "table_name", F.col("columns").alias("column_name"), F.col("detail").cast("int").alias("max_length"),
        F.col("violations").alias("over_rows"))


def check_declared_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values that do not fit their declared decimal or int type, one row per rule (8)."""
    return _row_rule_counts(spark, source_dir, {"type"}).select(
        "table_name", F.col("columns").alias("column_name"), F.col("detail").alias("declared_type"),
        F.col("violations").alias("bad_rows"))


def check_property_type_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Properties whose type is not exactly one of the declared labels, as stored."""
    return domain_violations(raw(spark, source_dir, "imovel"), ["id_imovel"], "tipo", PROPERTY_TYPES)


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values of declared primary and unique keys held by more than one row."""
    tables = RawTables(spark, source_dir)
    return _union([duplicate_keys(tables[name], name, list(key))
                   for name in TABLE_ORDER for key in TABLES[name].keys])


def _orphans_by_parent(tables: RawTables) -> DataFrame:
    """Orphans of every declared reference, one aggregation per referenced parent key."""
    groups: dict[tuple, list] = {}
    for ref in REFERENCES:
        groups.setdefault((ref.parent, ref.parent_columns), []).append(ref)
    frames = []
    for (parent, parent_cols), refs in groups.items():
        children = [(tables[r.child], r.child, list(r.child_columns)) for r in refs]
        frames.append(orphan_references_sharing_parent(children, tables[parent], list(parent_cols)))
    return _union(frames)


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child values, single or composite, that match no parent row, with their child row counts."""
    return _orphans_by_parent(RawTables(spark, source_dir))


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every declared rule with its violation count (98 rows, zeros included), as a plan."""
    tables = RawTables(spark, source_dir)
    row_level = _row_rule_counts(spark, source_dir, {"not_null", "domain", "length", "type"}, tables).select(
        "rule", "table_name", "columns", "violations")
    zero = F.lit(0).cast("bigint")
    unique = [duplicate_keys(tables[name], name, list(key))
              .agg(F.coalesce(F.sum("copies"), zero).cast("bigint").alias("violations"))
              .select(F.lit("unique").alias("rule"), F.lit(name).alias("table_name"),
                      F.lit(",".join(key)).alias("columns"), "violations")
              for name in TABLE_ORDER for key in TABLES[name].keys]
    declared = tables.spark.createDataFrame(
        [(r.child, ",".join(r.child_columns)) for r in REFERENCES], "table_name string, columns string")
    per_ref = (_orphans_by_parent(tables).groupBy(F.col("child_table").alias("table_name"), F.col("fk_columns").alias("columns"))
               .agg(F.sum("child_rows").alias("n")))
    refs = declared.join(per_ref, ["table_name", "columns"], "left").select(
        F.lit("foreign_key").alias("rule"), "table_name", "columns",
        F.coalesce(F.col("n"), zero).cast("bigint").alias("violations"))
    return _union([row_level] + unique + [refs])


def data_quality_report(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """The integrity report written as a lake table (``reports/data_quality``) and read back."""
    root = lake_root or shared_dir(spark, "lake")
    snap = snapshot_overwrite(quality_report(spark, source_dir).coalesce(1), root, "reports", "data_quality")
    return spark.read.parquet(snap.path)


def typed_table(df: DataFrame, table) -> DataFrame:
    """Casts a raw table to its declared types: amounts rounded to their declared decimal, int columns as int."""
    casts = {c: fit_decimal(c, p, s) for c, p, s in table.decimals}
    casts.update({c: F.col(c).cast(INT_COLUMNS_TYPE) for c in table.ints})
    return df.withColumns(casts) if casts else df


def typed_load_with_quarantine(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Loads each raw table into its declared types, routing rows that break a row-level rule to
    a quarantine table with the rules they broke.

    Writes ``typed/<table>`` for the clean rows and ``quarantine/<table>`` holding, per rejected
    row, its table, the broken rules and the row as JSON.  Returns per table the rows read,
    loaded and quarantined.
    """
    root = lake_root or shared_dir(spark, "lake")

    def load(name: str) -> tuple[str, int, int, int]:
        table = TABLES[name]
        rules = row_rules(table)
        rows = raw(spark, source_dir, name)
        clean = typed_table(rows.where(~breaks_any(rules)), table)
        rejected = rows.where(breaks_any(rules)).select(
            F.lit(name).alias("table_name"), broken_rules(rules).alias("broken_rules"),
            F.to_json(F.struct(*table.column_names)).alias("row_json"))
        loaded = snapshot_overwrite(clean, root, "typed", name)
        quarantined = snapshot_overwrite(rejected, root, "quarantine", name)
        return name, loaded.rows + quarantined.rows, loaded.rows, quarantined.rows

    with ThreadPoolExecutor(max_workers=PARALLEL_TABLES) as pool:
        counts = list(pool.map(load, TABLE_ORDER))
    return spark.createDataFrame(
        counts, "table_name string, rows_read bigint, rows_loaded bigint, rows_quarantined bigint")


# Reference SQL (DuckDB dialect), generated from the declared model so that rules and checks
# cannot drift apart.
def _sql_key_text(cols) -> str:
    return " || '|' || ".join(f"CAST({c} AS VARCHAR)" for c in cols)


def _sql_decimal_bad(c, p, s) -> str:
    return f"{c} IS NOT NULL AND TRY_CAST(round({c}, {s}) AS DECIMAL({p},{s})) IS NULL"


def _sql_int_bad(c) -> str:
    return f"{c} < -2147483648 OR {c} > 2147483647"


def _required_sql() -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{n}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {n}"
        for n in TABLE_ORDER for c in TABLES[n].required)


def _lengths_sql() -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{n}' AS table_name, '{c}' AS column_name, CAST({m} AS INTEGER) AS max_length, "
        f"count(*) FILTER (WHERE length({c}) > {m}) AS over_rows FROM {n}"
        for n in TABLE_ORDER for c, m in TABLES[n].lengths)


def _types_sql() -> str:
    parts = []
    for n in TABLE_ORDER:
        for c, p, s in TABLES[n].decimals:
            parts.append(f"SELECT '{n}' AS table_name, '{c}' AS column_name, 'decimal({p},{s})' AS declared_type, "
                         f"count(*) FILTER (WHERE {_sql_decimal_bad(c, p, s)}) AS bad_rows FROM {n}")
        for c in TABLES[n].ints:
            parts.append(f"SELECT '{n}' AS table_name, '{c}' AS column_name, 'int' AS declared_type, "
                         f"count(*) FILTER (WHERE {_sql_int_bad(c)}) AS bad_rows FROM {n}")
    return "\nUNION ALL ".join(parts)


def _unique_sql() -> str:
    parts = []
    for n in TABLE_ORDER:
        for key in TABLES[n].keys:
            nn = " AND ".join(f"{c} IS NOT NULL" for c in key)
            parts.append(f"SELECT '{n}' AS table_name, '{','.join(key)}' AS key_columns, {_sql_key_text(key)} AS key_value, "
                         f"count(*) AS copies FROM {n} WHERE {nn} GROUP BY {', '.join(key)} HAVING count(*) > 1")
    return "\nUNION ALL ".join(parts)


def _fk_sql() -> str:
    parts = []
    for r in REFERENCES:
        nn = " AND ".join(f"c.{c} IS NOT NULL" for c in r.child_columns)
        match = " AND ".join(f"p.{pc} = c.{cc}" for cc, pc in zip(r.child_columns, r.parent_columns))
        text = " || '|' || ".join(f"CAST(c.{c} AS VARCHAR)" for c in r.child_columns)
        parts.append(f"SELECT '{r.child}' AS child_table, '{','.join(r.child_columns)}' AS fk_columns, {text} AS fk_value, "
                     f"count(*) AS child_rows FROM {r.child} c WHERE {nn} AND NOT EXISTS "
                     f"(SELECT 1 FROM {r.parent} p WHERE {match}) GROUP BY {', '.join('c.' + c for c in r.child_columns)}")
    return "\nUNION ALL ".join(parts)


_LABELS = ", ".join(f"'{t}'" for t in PROPERTY_TYPES)


def _report_sql() -> str:
    parts = [f"SELECT 'not_null' AS rule, '{n}' AS table_name, '{c}' AS columns, "
             f"count(*) FILTER (WHERE {c} IS NULL) AS violations FROM {n}"
             for n in TABLE_ORDER for c in TABLES[n].required]
    for n in TABLE_ORDER:
        for key in TABLES[n].keys:
            nn = " AND ".join(f"{c} IS NOT NULL" for c in key)
            parts.append(f"SELECT 'unique', '{n}', '{','.join(key)}', CAST(coalesce(sum(k), 0) AS BIGINT) FROM "
                         f"(SELECT count(*) AS k FROM {n} WHERE {nn} GROUP BY {', '.join(key)} HAVING count(*) > 1)")
    for r in REFERENCES:
        nn = " AND ".join(f"c.{c} IS NOT NULL" for c in r.child_columns)
        match = " AND ".join(f"p.{pc} = c.{cc}" for cc, pc in zip(r.child_columns, r.parent_columns))
        parts.append(f"SELECT 'foreign_key', '{r.child}', '{','.join(r.child_columns)}', count(*) FROM {r.child} c "
                     f"WHERE {nn} AND NOT EXISTS (SELECT 1 FROM {r.parent} p WHERE {match})")
    parts.append(f"SELECT 'domain', 'imovel', 'tipo', count(*) FILTER (WHERE tipo IS NOT NULL AND tipo NOT IN ({_LABELS})) "
                 "FROM imovel")
    parts += [f"SELECT 'length', '{n}', '{c}', count(*) FILTER (WHERE length({c}) > {m}) FROM {n}"
              for n in TABLE_ORDER for c, m in TABLES[n].lengths]
    for n in TABLE_ORDER:
        parts += [f"SELECT 'type', '{n}', '{c}', count(*) FILTER (WHERE {_sql_decimal_bad(c, p, s)}) FROM {n}"
                  for c, p, s in TABLES[n].decimals]
        parts += [f"SELECT 'type', '{n}', '{c}', count(*) FILTER (WHERE {_sql_int_bad(c)}) FROM {n}"
                  for c in TABLES[n].ints]
    return "\nUNION ALL ".join(parts)


CHECK_REQUIRED_COLUMNS_SQL = _required_sql()
CHECK_TEXT_LENGTHS_SQL = _lengths_sql()
CHECK_DECLARED_TYPES_SQL = _types_sql()
CHECK_UNIQUE_KEYS_SQL = _unique_sql()
CHECK_FOREIGN_KEYS_SQL = _fk_sql()
CHECK_PROPERTY_TYPE_DOMAIN_SQL = (
    f"SELECT DISTINCT id_imovel, tipo FROM imovel WHERE tipo IS NOT NULL AND tipo NOT IN ({_LABELS})")
DATA_QUALITY_REPORT_SQL = _report_sql()


def _typed_load_sql() -> str:
    parts = []
    for n in TABLE_ORDER:
        t = TABLES[n]
        bad = [f"{c} IS NULL" for c in t.required]
        bad += [f"coalesce(length({c}) > {m}, false)" for c, m in t.lengths]
        bad += [f"coalesce({c} NOT IN ({', '.join(repr(v) for v in labels)}), false)" for c, labels in t.domains]
        bad += [f"coalesce({_sql_decimal_bad(c, p, s)}, false)" for c, p, s in t.decimals]
        bad += [f"coalesce({_sql_int_bad(c)}, false)" for c in t.ints]
        cond = " OR ".join(bad) if bad else "false"
        parts.append(f"SELECT '{n}' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT ({cond})) AS rows_loaded, "
                     f"count(*) FILTER (WHERE {cond}) AS rows_quarantined FROM {n}")
    return "\nUNION ALL ".join(parts)


TYPED_LOAD_WITH_QUARANTINE_SQL = _typed_load_sql()
