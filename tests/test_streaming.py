"""Streaming jobs over files arriving in several drops, with a restart between drops."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from conftest import rows_of_df
from lakeward.plans.curated import build_claims
from lakeward.plans.model import TABLES
from lakeward.sources.parts import read_parts
from lakeward.streaming.claims import (
    claim_daily_totals, claims_to_silver, read_daily_totals, stream_claim_daily_totals, stream_claims_to_silver,
)
from lakeward.streaming.history import history_to_bronze, stream_history_to_bronze
from lakeward.streaming.inspections import latest_inspection_upsert, stream_latest_inspection_upsert


def _drop(spark, landing, table, name, rows):
    """Lands one Parquet file named ``<table>-<name>.parquet`` holding ``rows``."""
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    os.makedirs(landing, exist_ok=True)
    cols = list(zip(*rows)) if rows else [[] for _ in TABLES[table].column_names]
    arrays = {c: list(v) for c, v in zip(TABLES[table].column_names, cols)}
    types = {"bigint": pa.int64(), "string": pa.string(), "date": pa.date32(), "decimal": pa.decimal128(38, 18)}
    schema = pa.schema([(c, types[t]) for c, t in TABLES[table].columns])
    pq.write_table(pa.table(arrays, schema=schema), f"{landing}/{table}-{name}.parquet")


def test_history_appended_exactly_once_across_restarts(spark, tmp_path):
    landing, lake = str(tmp_path / "landing"), str(tmp_path / "lake")
    a = [(1, 10, dt.date(2024, 1, 1), "a"), (1, 10, dt.date(2024, 1, 1), "a")]
    b = [(2, 11, dt.date(2019, 5, 5), None), (3, None, None, "late")]
    c = [(1, 10, dt.date(2024, 1, 1), "a")]
    _drop(spark, landing, "historico", "1", a)
    _drop(spark, landing, "historico", "2", b)
    path = history_to_bronze(spark, landing, lake)
    _drop(spark, landing, "historico", "3", c)
    history_to_bronze(spark, landing, lake)
    history_to_bronze(spark, landing, lake)
    assert rows_of_df(spark.read.parquet(path)) == Counter(a + b + c)


def test_claims_curated_and_totalled_across_restarts(spark, tmp_path):
    landing, lake = str(tmp_path / "landing"), str(tmp_path / "lake")
    d1, d2 = dt.date(2024, 3, 1), dt.date(2020, 1, 1)
    first = [(1, 5, d1, "x", Decimal("10.005")), (2, 5, d1, "y", Decimal("-3")), (3, 6, None, "z", Decimal("1"))]
    late = [(1, 5, d1, "x", Decimal("10.005")), (4, 7, d2, "keyed late", Decimal("2.5")), (5, 7, d2, "", None)]
    _drop(spark, landing, "sinistro", "1", first)
    claims_to_silver(spark, landing, lake)
    claim_daily_totals(spark, landing, lake)
    _drop(spark, landing, "sinistro", "2", late)
    path = claims_to_silver(spark, landing, lake)
    totals_path = claim_daily_totals(spark, landing, lake)
    claim_daily_totals(spark, landing, lake)
    whole = spark.createDataFrame(first + late, TABLES["sinistro"].schema)
    assert rows_of_df(spark.read.parquet(path)) == rows_of_df(build_claims(whole))
    totals = {r.day: (r.claims, r.total_prejuizo) for r in read_daily_totals(spark, totals_path).collect()}
    assert totals == {d1: (2, Decimal("10.01")), d2: (2, Decimal("2.50"))}


def test_claims_of_a_table_in_many_files(spark, tmp_path):
    source, day = str(tmp_path / "source"), dt.date(2024, 3, 1)
    rows = [(i, 5, day, "x", Decimal("1.005")) for i in range(20)]
    table = spark.createDataFrame(rows, TABLES["sinistro"].schema)
    table.repartition(3).write.parquet(f"{source}/sinistro.parquet")
    assert rows_of_df(stream_claims_to_silver(spark, source, str(tmp_path / "lake"))) == rows_of_df(build_claims(table))
    assert rows_of_df(stream_claim_daily_totals(spark, source, str(tmp_path / "lake"))) == Counter([(day, 20, Decimal("20.1"))])


def test_history_and_inspections_of_tables_in_many_files(spark, tmp_path):
    source, lake = str(tmp_path / "source"), str(tmp_path / "lake")
    rows = [(i, i % 4, dt.date(2024, 3, 1), "x") for i in range(20)]
    for table in ("historico", "vistoria"):
        spark.createDataFrame(rows, TABLES[table].schema).repartition(3).write.parquet(f"{source}/{table}.parquet")
    assert rows_of_df(stream_history_to_bronze(spark, source, lake)) == Counter(rows)
    assert {r.id_imovel: r.id_vistoria for r in stream_latest_inspection_upsert(spark, source, lake).collect()} == {0: 16, 1: 17, 2: 18, 3: 19}


def test_late_old_inspection_never_replaces_newer(spark, tmp_path):
    landing, lake = str(tmp_path / "landing"), str(tmp_path / "lake")
    _drop(spark, landing, "vistoria", "1", [(1, 9, dt.date(2024, 5, 1), "new"), (2, 8, dt.date(2024, 1, 1), "b")])
    latest_inspection_upsert(spark, landing, lake)
    _drop(spark, landing, "vistoria", "2", [(3, 9, dt.date(2023, 1, 1), "old, late"), (4, 8, dt.date(2024, 1, 1), "tie"),
                                           (5, None, dt.date(2024, 1, 1), "no property")])
    path = latest_inspection_upsert(spark, landing, lake)
    got = {r.id_imovel: (r.id_vistoria, r.descricao) for r in read_parts(spark, path).collect()}
    assert got == {9: (1, "new"), 8: (4, "tie")}


def test_daily_totals_replay_after_a_failed_batch_counts_once(spark, tmp_path, monkeypatch):
    import pytest

    from lakeward.streaming import claims as claims_stream

    landing, lake = str(tmp_path / "landing"), str(tmp_path / "lake")
    d = dt.date(2024, 2, 2)
    rows = [(1, 5, d, "a", Decimal("1.00")), (2, 5, d, "b", Decimal("2.00")), (2, 5, d, "b", Decimal("2.00"))]
    _drop(spark, landing, "sinistro", "1", rows)
    real = claims_stream.merge_into

    def stop_before_totals(*args, **kwargs):
        raise RuntimeError("stopped after writing the seen rows")

    monkeypatch.setattr(claims_stream, "merge_into", stop_before_totals)
    with pytest.raises(Exception):
        claim_daily_totals(spark, landing, lake)
    monkeypatch.setattr(claims_stream, "merge_into", real)
    path = claim_daily_totals(spark, landing, lake)
    assert [(r.day, r.claims, r.total_prejuizo) for r in read_daily_totals(spark, path).collect()] == [(d, 2, Decimal("3.00"))]
