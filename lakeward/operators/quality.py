"""Integrity checks over raw tables, driven by a declared table model.

Row-level rules (required columns, text lengths, property-type labels, numeric types) are
evaluated together: each table is scanned once and every rule becomes one conditional count of a
single aggregate.  Key and reference rules need a shuffle each; both are aggregations, so a key
value held by a third of the rows is shuffled as one row per task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


@dataclass(frozen=True)
class RowRule:
    """A rule judged on one row: the SQL predicate ``broken`` is true exactly when the row breaks it.

    Rules are SQL text so that a table with dozens of rules becomes one expression per rule.
    """

    rule: str          # not_null | length | domain | type
    table: str
    columns: str
    broken: str
    detail: str = ""   # declared maximum length or declared type


def _quote(label: str) -> str:
    return "'" + label.replace("\\", "\\\\").replace("'", "\\'") + "'"


def row_rules(table) -> list[RowRule]:
    """Every row-level rule a declared table carries, in the order of its declarations."""
    rules = [RowRule("not_null", table.name, c, f"`{c}` IS NULL") for c in table.required]
    rules += [RowRule("length", table.name, c, f"char_length(`{c}`) > {n}", str(n)) for c, n in table.lengths]
    for c, labels in table.domains:
        rules.append(RowRule("domain", table.name, c,
                             f"`{c}` IS NOT NULL AND `{c}` NOT IN ({', '.join(_quote(v) for v in labels)})"))
    for c, p, s in table.decimals:
        rules.append(RowRule("type", table.name, c,
                             f"`{c}` IS NOT NULL AND try_cast(round(`{c}`, {s}) AS DECIMAL({p},{s})) IS NULL",
                             f"decimal({p},{s})"))
    for c in table.ints:
        rules.append(RowRule("type", table.name, c, f"`{c}` < {INT_MIN} OR `{c}` > {INT_MAX}", "int"))
    return rules


def count_row_rules(df: DataFrame, rules: list[RowRule]) -> DataFrame:
    """Counts the rows breaking each rule in one pass over ``df``.

    Returns ``(rule, table_name, columns, detail, violations)`` with one row per rule, zeros included.
    """
    counted = df.agg(*[F.expr(f"count_if(coalesce({r.broken}, false)) AS r{i}") for i, r in enumerate(rules)])
    entries = ", ".join(
        f"named_struct('rule', {_quote(r.rule)}, 'table_name', {_quote(r.table)}, 'columns', {_quote(r.columns)}, "
        f"'detail', {_quote(r.detail)}, 'violations', CAST(r{i} AS BIGINT))" for i, r in enumerate(rules))
    return counted.selectExpr(f"inline(array({entries}))")


def breaks_any(rules: list[RowRule]) -> Column:
    """True when a row breaks at least one of ``rules``: one plain predicate, kept in generated code."""
    if not rules:
        return F.lit(False)
    return F.expr(" OR ".join(f"coalesce({r.broken}, false)" for r in rules))


def broken_rules(rules: list[RowRule]) -> Column:
    """An array naming the rules a row breaks (``rule:column``); meant for rows that break one.

    Names are joined skipping the rules kept and split again, which avoids a per-row lambda.
    """
    if not rules:
        return F.expr("CAST(array() AS array<string>)")
    names = ", ".join(f"CASE WHEN coalesce({r.broken}, false) THEN {_quote(r.rule + ':' + r.columns)} END"
                      for r in rules)
    return F.expr(f"split(concat_ws('|', {names}), '[|]')")


def _key_text(cols: list[str]) -> str:
    """SQL text of a key's parts as text (integers in plain decimal) joined by ``|``."""
    return "concat_ws('|', " + ", ".join(f"CAST(`{c}` AS STRING)" for c in cols) + ")"


def _all_present(cols: list[str]) -> str:
    return " AND ".join(f"`{c}` IS NOT NULL" for c in cols)


def duplicate_keys(df: DataFrame, table: str, key: list[str]) -> DataFrame:
    """Key values held by two or more rows: ``(table_name, key_columns, key_value, copies)``.

    Rows with any NULL key part are ignored; exact repeated rows count as copies.
    """
    g = df.where(_all_present(key)).groupBy(*key).count().where("`count` > 1")
    return g.selectExpr(f"{_quote(table)} AS table_name", f"{_quote(','.join(key))} AS key_columns",
                        f"{_key_text(key)} AS key_value", "`count` AS copies")


def orphan_references(child: DataFrame, child_table: str, child_cols: list[str],
                      parent: DataFrame, parent_cols: list[str]) -> DataFrame:
    """Child key values matching no parent row: ``(child_table, fk_columns, fk_value, child_rows)``.

    A composite value is an orphan unless one parent row holds all parts together.  Child rows with
    a NULL part are ignored.
    """
    return orphan_references_sharing_parent([(child, child_table, child_cols)], parent, parent_cols)


def orphan_references_sharing_parent(children: list[tuple[DataFrame, str, list[str]]], parent: DataFrame,
                                     parent_cols: list[str]) -> DataFrame:
    """Orphans of several references to the same parent key, found with a single aggregation.

    ``children`` holds ``(child_df, child_table, child_cols)``.  Parent and child rows are counted
    together per key value, so each task holds one small row per value however many tables refer to
    it, and a value shared by many rows is summed up before it is shuffled.  Output as
    ``orphan_references``.
    """
    keys = [f"_k{i}" for i in range(len(parent_cols))]

    def held(df: DataFrame, cols: list[str], reference: str) -> DataFrame:
        return df.where(_all_present(cols)).selectExpr(*[f"`{c}` AS {k}" for c, k in zip(cols, keys)], f"{reference} AS _ref")

    rows = held(parent, parent_cols, "-1")
    for i, (child, _, cols) in enumerate(children):
        rows = rows.unionByName(held(child, cols, str(i)))
    orphans = rows.groupBy(*keys).agg(F.expr("bool_or(_ref = -1) AS _known"),
                                      *[F.expr(f"count_if(_ref = {i}) AS _n{i}") for i in range(len(children))]).where("NOT _known")
    entries = ", ".join(f"named_struct('child_table', {_quote(table)}, 'fk_columns', {_quote(','.join(cols))}, "
                        f"'fk_value', {_key_text(keys)}, 'child_rows', _n{i})" for i, (_, table, cols) in enumerate(children))
    return orphans.selectExpr(f"inline(array({entries}))").where("child_rows > 0")


def domain_violations(df: DataFrame, key: list[str], column: str, labels: tuple[str, ...]) -> DataFrame:
    """Distinct ``key + column`` rows whose non-NULL value is not exactly one of ``labels``."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(*labels)).select(*key, column).distinct()
