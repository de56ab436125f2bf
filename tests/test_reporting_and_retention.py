"""Property documents, the star schema, and the erasure of people whose business ended long ago."""

from __future__ import annotations

import datetime as dt
import glob
from decimal import Decimal

import pytest

from conftest import assert_same, duck, rows_of_df
from lakeward.plans import reporting, retention
from lakeward.plans.model import SUPPLEMENTS, TABLES
from lakeward.plans.raw import RawTables, raw
from lakeward.sources.lake import lake_scan, snapshot_overwrite

D = dt.date
PERSON = ("Ana", "1", "2", "a@b", D(1980, 1, 1), "R", 1, "B", "C", "S", "0")


def _source(spark, folder, **tables) -> str:
    for name, table in (TABLES | SUPPLEMENTS).items():
        spark.createDataFrame(tables.get(name, []), table.schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def _plain(value):
    """Rows and DuckDB's structs alike as tuples, without their names."""
    if isinstance(value, dict):
        return tuple(_plain(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_plain(v) for v in value)
    return value


def test_documents_hold_every_row_of_a_known_property_once(spark, sf001, odd):
    for folder in (sf001, odd):
        got = reporting.property_dossier(spark, folder)
        want = duck(folder).execute(reporting.PROPERTY_DOSSIER_SQL).fetchall()
        assert sorted(map(repr, (_plain(r) for r in got.collect()))) == sorted(map(repr, (_plain(r) for r in want)))


def test_documents_without_rows_have_empty_lists(spark, tmp_path):
    empty = _source(spark, tmp_path / "none")
    assert reporting.property_dossier(spark, empty).collect() == []
    claims = [(2, 1, None, None, None), (1, 1, None, "", Decimal(-1)), (1, 1, None, "", Decimal(-1)), (3, None, None, None, None), (4, 9, None, None, None)]
    row = reporting.property_dossier(spark, _source(spark, tmp_path / "one", imovel=[(1, *[None] * 12)] * 2, sinistro=claims)).collect()
    assert [_plain(r) for r in row] == [(1, None, None, "", None, None, (), ((1, None, "", None), (2, None, None, None)), (), (), ())]


def test_facts_keep_only_ids_that_their_dimension_has(spark, sf001, odd, lake):
    for n, folder in enumerate((sf001, odd)):
        root = f"{lake}{n}"
        facts = reporting.reporting_star_schema(spark, folder, root)
        assert_same(facts, duck(folder), reporting.REPORTING_FACTS_SQL)
        for name, key in reporting.DIMENSIONS.items():
            dimension = reporting.read_star(spark, root, f"dim_{name}")
            assert dimension.count() == dimension.select(key).distinct().count()
            assert facts.where(f"{key} IS NOT NULL").join(dimension.select(key), key).count() == facts.where(f"{key} IS NOT NULL").count()
        assert sum(reporting.read_star(spark, root, f"fact_{f}").count() for f in reporting.FACTS) == facts.count()


def test_dimensions_hold_each_id_once_and_move_persons_once(spark, tmp_path):
    source = _source(
        spark, tmp_path, pessoa=[(1, *PERSON), (1, *PERSON), (2, None, *PERSON[1:]), (3, *PERSON)], cliente=[(10, 1), (11, 1), (12, 9), (13, None)],
        corretor=[(1, 2), (1, 2), (2, 2), (1, 8)], imovel=[(i, "Casa", None, None, None, 1, owner, *[None] * 6) for i, owner in ((1, 10), (1, 10), (2, 12), (3, None))])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        dimensions = reporting._dimensions(RawTables(spark, source), D(2025, 12, 31))
        assert rows_of_df(dimensions["cliente"].select("id_cliente", "id_pessoa", "nome")) == {(10, 1, "Ana"): 1, (11, 1, "Ana"): 1, (12, None, None): 1, (13, None, None): 1}
        assert rows_of_df(dimensions["corretor"].select("id_corretor", "id_pessoa", "nome", "cpf")) == {(2, 2, None, "1"): 1, (8, None, None, None): 1}
        assert rows_of_df(dimensions["imovel"].select("id_imovel", "nome_cliente")) == {(1, "Ana"): 1, (2, None): 1, (3, None): 1}
        plans = {name: rows._jdf.queryExecution().executedPlan().toString() for name, rows in dimensions.items()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Customers move to lose repeats and to meet their persons, who move once.
    assert plans["cliente"].count("Exchange hashpartitioning") == 3
    assert "data_nasc" not in plans["imovel"]


def test_failed_build_leaves_the_star_schema_before(spark, sf001, tmp_path, lake):
    before = reporting.reporting_star_schema(spark, sf001, lake).count()
    broken = _source(spark, tmp_path / "broken")
    for part in glob.glob(f"{broken}/sinistro.parquet/part-*"):
        with open(part, "wb") as f:
            f.write(b"this file is damaged on purpose, to make the build fail")
    with pytest.raises(Exception):
        reporting.reporting_star_schema(spark, broken, lake).count()
    assert sum(reporting.read_star(spark, lake, f"fact_{f}").count() for f in reporting.FACTS) == before
    assert len(glob.glob(f"{lake}/gold/star/snap-*")) == 1


def test_erased_persons_match_reference_sql(spark, sf001, odd, lake):
    for n, folder in enumerate((sf001, odd)):
        assert_same(retention.erase_expired_persons(spark, folder, f"{lake}{n}"), duck(folder), retention.ERASED_PERSONS_SQL)


def test_people_are_erased_only_when_everything_has_ended(spark, tmp_path, lake):
    old, new = (D(2019, 1, 1), D(2020, 12, 31)), (D(2019, 1, 1), D(2021, 1, 1))
    # Person 1: all ended.  2: a claim still open.  3: no policy.  4: sold one that ended late.  5: sold one that ended in time.  6: an end before its start.
    source = _source(
        spark, tmp_path / "in", pessoa=[(i, *PERSON) for i in range(1, 7)] + [(1, *PERSON)], cliente=[(i * 10, i) for i in (1, 2, 3, 6)],
        imovel=[(i, "Casa", None, None, None, 1, i * 10, *[None] * 6) for i in (1, 2, 3, 6)], corretor=[(1, 4), (1, 5)],
        apolice=[(1, 1, 4, 1, *old, None), (2, 2, 5, 1, *old, None), (3, 9, 4, 1, *new, None), (4, 6, 9, 1, D(2020, 1, 1), D(2019, 1, 1), None)],
        sinistro=[(1, 1, None, None, None), (2, 2, None, None, None), (3, 3, None, None, None)], encerramento=[(1, D(2020, 1, 1)), (3, D(2020, 1, 1))])
    snapshot_overwrite(raw(spark, source, "pessoa"), lake, "bronze", "pessoa")
    got = retention.erase_expired_persons(spark, source, lake)
    assert {r.id_pessoa for r in got.where("erased").collect()} == {1, 5}
    assert rows_of_df(got.where("erased").drop("id_pessoa", "erased")) == {(None,) * 11: 2}
    assert rows_of_df(got.where("NOT erased").drop("id_pessoa", "erased")) == {PERSON: 4}
    assert lake_scan(spark, lake, "silver", "cliente").where("id_cliente = 10").first().nome is None
    assert lake_scan(spark, lake, "silver", "imovel").where("id_imovel = 1").first().nome_cliente is None

    assert len(retention.older_copies(spark, lake)) == 1
    assert not retention.expired_persons({n: raw(spark, source, n) for n in TABLES | SUPPLEMENTS}, D(2019, 1, 1)).collect()
    for name in TABLES | SUPPLEMENTS:
        rows = got.drop("erased") if name == "pessoa" else raw(spark, source, name)
        rows.write.parquet(str(tmp_path / "erased" / f"{name}.parquet"))
    assert rows_of_df(retention.erase_expired_persons(spark, str(tmp_path / "erased"), str(tmp_path / "again"))) == rows_of_df(got)
