"""Lake job behaviour: safe replacement, reruns, resumption, pushdown, layouts, appends, merges."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import rows_of_df
from lakeward.plans import curated, jobs
from lakeward.plans.model import TABLES
from lakeward.sources.database import FolderSource
from lakeward.sources.parts import read_parts
from lakeward.sources.lake import current_snapshot, file_manifest, lake_scan, snapshot_overwrite


def test_failed_write_keeps_previous_snapshot(spark, lake):
    good = spark.range(5)
    first = snapshot_overwrite(good, lake, "bronze", "t")
    bad = spark.range(5).select(F.when(F.col("id") == 3, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        snapshot_overwrite(bad, lake, "bronze", "t")
    assert current_snapshot(spark, lake, "bronze", "t") == first.path
    assert sorted(r.id for r in lake_scan(spark, lake, "bronze", "t").collect()) == [0, 1, 2, 3, 4]


def test_skip_empty_leaves_previous_snapshot(spark, lake):
    snapshot_overwrite(spark.range(3), lake, "bronze", "t")
    before = current_snapshot(spark, lake, "bronze", "t")
    snap = snapshot_overwrite(spark.range(0), lake, "bronze", "t", skip_empty=True)
    assert not snap.written and current_snapshot(spark, lake, "bronze", "t") == before
    empty = snapshot_overwrite(spark.range(0), lake, "bronze", "t")
    assert empty.rows == 0
    assert lake_scan(spark, lake, "bronze", "t").schema.simpleString() == spark.range(0).schema.simpleString()


def test_bronze_copies_whole_tables_and_reruns_identically(spark, sf001, lake):
    first = sorted(jobs.bronze_snapshot_all(spark, sf001, lake, tables=TABLES).collect())
    snaps1 = {t: rows_of_df(lake_scan(spark, lake, "bronze", t)) for t in TABLES}
    second = sorted(jobs.bronze_snapshot_all(spark, sf001, lake, tables=TABLES).collect())
    assert first == second and len(first) == 10
    for t in TABLES:
        assert rows_of_df(lake_scan(spark, lake, "bronze", t)) == snaps1[t] == rows_of_df(FolderSource(spark, sf001).read(t))
        assert lake_scan(spark, lake, "bronze", t).schema.simpleString() == TABLES[t].schema.simpleString()


def test_empty_source_table_gets_typed_snapshot_with_all_null_column(spark, tmp_path, lake):
    src = str(tmp_path / "src")
    schema = TABLES["historico"].schema
    spark.createDataFrame([], schema).write.parquet(f"{src}/historico.parquet")
    spark.createDataFrame([(1, None, None, None)], TABLES["vistoria"].schema).write.parquet(f"{src}/vistoria.parquet")
    out = {r.table_name: r.row_count for r in jobs.bronze_snapshot_all(spark, src, lake, tables=TABLES).collect()}
    assert out["historico"] == 0 and out["vistoria"] == 1
    assert lake_scan(spark, lake, "bronze", "vistoria").schema["data_vistoria"].dataType.simpleString() == "date"
    skipped = {r.table_name: r.written for r in jobs.snapshot_skip_empty(spark, src, lake, tables=TABLES).collect()}
    assert skipped["historico"] is False and skipped["vistoria"] is True


def test_daily_refresh_resumes_after_a_stop(spark, sf001, lake, monkeypatch):
    real = jobs.build_curated

    def stop_at_brokers(table, inputs, as_of):
        if table == "corretor":
            raise RuntimeError("stopped")
        return real(table, inputs, as_of)

    monkeypatch.setattr(jobs, "build_curated", stop_at_brokers)
    with pytest.raises(RuntimeError):
        jobs.daily_lake_refresh(spark, sf001, lake, run_id="day1", tables=TABLES)
    done_before = {t: current_snapshot(spark, lake, "silver", t) for t in ("apolice", "cliente")}
    bronze_before = current_snapshot(spark, lake, "bronze", "pessoa")
    monkeypatch.setattr(jobs, "build_curated", real)
    resumed = sorted(jobs.daily_lake_refresh(spark, sf001, lake, run_id="day1", tables=TABLES).collect())
    assert {t: current_snapshot(spark, lake, "silver", t) for t in done_before} == done_before
    assert current_snapshot(spark, lake, "bronze", "pessoa") == bronze_before
    fresh = sorted(jobs.daily_lake_refresh(spark, sf001, lake + "-fresh", run_id="day1", tables=TABLES).collect())
    assert resumed == fresh and len(resumed) == 18


def test_each_daily_run_reads_the_source_anew_unless_the_last_one_stopped(spark, sf001, tmp_path, lake, monkeypatch):
    src = str(tmp_path / "src")
    for t in TABLES:
        spark.read.parquet(f"{sf001}/{t}.parquet").write.parquet(f"{src}/{t}.parquet")

    def history_rows():
        rows = jobs.daily_lake_refresh(spark, src, lake, tables=TABLES).collect()
        return next(r.row_count for r in rows if (r.layer, r.table_name) == ("bronze", "historico"))

    def add_history():
        FolderSource(spark, src).append("historico", spark.createDataFrame([(1, 2, None, "new")], TABLES["historico"].schema))

    first = history_rows()
    add_history()
    assert history_rows() == first + 1
    with monkeypatch.context() as stopped:
        stopped.setattr(jobs, "refresh_silver", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            history_rows()
    add_history()
    assert history_rows() == first + 1
    assert history_rows() == first + 2


def test_snapshots_hold_undeclared_columns_and_tables(spark, sf001, tmp_path, lake):
    src = str(tmp_path / "src")
    cliente = spark.read.parquet(f"{sf001}/cliente.parquet").withColumn("canal", F.lit("web"))
    cliente.write.parquet(f"{src}/cliente.parquet")
    spark.range(3).write.parquet(f"{src}/agencia.parquet")
    snaps = jobs.snapshot_tables(FolderSource(spark, src), lake)
    assert {s.table: s.rows for s in snaps} == {"agencia": 3, "cliente": cliente.count()}
    assert rows_of_df(lake_scan(spark, lake, "bronze", "cliente")) == rows_of_df(cliente)


def test_silver_refresh_counts_match_curated_tables(spark, sf001, lake):
    counts = {r.table_name: r.row_count for r in jobs.silver_refresh_all(spark, sf001, lake).collect()}
    assert counts["imovel"] == curated.properties_view(spark, sf001).count()
    assert set(counts) == {"apolice", "sinistro", "mobilia", "vistoria", "seguradora", "cliente", "corretor", "imovel"}


def test_source_reads_are_pushed_into_the_scan(spark, sf001):
    period = jobs.read_claims_in_period(spark, sf001)
    plan = period._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(data_ocorrencia), GreaterThanOrEqual(data_ocorrencia" in plan
    contacts = jobs.read_person_contacts(spark, sf001)
    plan = contacts._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id_pessoa:bigint,nome:string,email:string>" in plan


def test_catalog_lists_declared_columns_in_order(spark, sf001):
    cat = jobs.source_catalog(spark, sf001, tables=TABLES)
    assert cat.count() == 65
    apolice = [r.column_name for r in cat.where("table_name = 'apolice'").orderBy("ordinal").collect()]
    assert apolice == TABLES["apolice"].column_names


def test_clustered_reads_touch_one_folder(spark, sf001, lake):
    jobs.cluster_policies_by_start(spark, sf001, lake)
    path = os.path.join(lake, "clustered", "apolice")
    one = jobs.read_policies_started_in(spark, path, 2020, 3)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "(inicio_ano#" in plan and "(inicio_mes#" in plan
    src = FolderSource(spark, sf001).read("apolice")
    assert rows_of_df(one) == rows_of_df(src.where((F.year("data_inicio") == 2020) & (F.month("data_inicio") == 3)))
    jobs.cluster_persons_by_state(spark, sf001, lake)
    ppath = os.path.join(lake, "clustered", "pessoa")
    for estado in ("SP", None):
        got = jobs.read_persons_in_state(spark, ppath, estado)
        plan = got._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [" in plan and "estado_part#" in plan
        want = FolderSource(spark, sf001).read("pessoa").where(
            F.col("estado").isNull() if estado is None else F.col("estado") == estado)
        assert rows_of_df(got) == rows_of_df(want)


def test_append_stores_values_exactly(spark, tmp_path):
    # made-up history rows with awkward text for the test
    rows = [(1, 2, dt.date(2024, 1, 1), "O'Neil"), (1, 2, dt.date(2024, 1, 1), "O'Neil"), (2, None, None, None),
            (3, 4, dt.date(2020, 2, 29), ""), (4, 5, dt.date(2021, 1, 1), ' "quoted" ; DROP TABLE x; ção ')]
    src = str(tmp_path / "src")
    spark.createDataFrame(rows, TABLES["historico"].schema).write.parquet(f"{src}/historico.parquet")
    target = str(tmp_path / "db")
    once = jobs.append_rows_to_source(spark, src, target)
    assert rows_of_df(once) == Counter(rows)
    twice = jobs.append_rows_to_source(spark, src, target)
    assert rows_of_df(twice) == Counter(rows + rows)


def test_upsert_is_idempotent(spark, sf001, lake):
    first = rows_of_df(jobs.upsert_curated_policies(spark, sf001, lake))
    again = rows_of_df(jobs.upsert_curated_policies(spark, sf001, lake))
    assert first == rows_of_df(read_parts(spark, os.path.join(lake, "merged", "apolice")))
    assert first == again and max(first.values()) == 1


def test_incremental_refresh_equals_full_rebuild_after_changes(spark, sf001, lake):
    src = FolderSource(spark, sf001)
    v1 = {n: src.read(n) for n in ("imovel", "cliente", "pessoa", "seguradora")}
    jobs.incremental_property_refresh(spark, sf001, lake, inputs=v1)
    v2 = dict(v1)
    v2["pessoa"] = v1["pessoa"].withColumn("nome", F.when(F.col("id_pessoa") < 40, F.upper("nome")).otherwise(F.col("nome")))
    v2["imovel"] = v1["imovel"].where(F.col("id_imovel") != 5).unionByName(
        v1["imovel"].where(F.col("id_imovel") == 6).withColumn("id_imovel", F.lit(999999).cast("bigint")))
    v2["seguradora"] = v1["seguradora"].withColumn("nome", F.concat(F.col("nome"), F.lit(" (novo)")))
    got = jobs.incremental_property_refresh(spark, sf001, lake, inputs=v2)
    assert rows_of_df(got) == rows_of_df(curated.build_properties(v2["imovel"], v2["cliente"], v2["pessoa"], v2["seguradora"]))
    same = jobs.incremental_property_refresh(spark, sf001, lake, inputs=v2)
    assert rows_of_df(same) == rows_of_df(got)


def test_file_manifest(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        file_manifest(spark, str(tmp_path / "missing"))
    (tmp_path / "empty").mkdir()
    with pytest.raises(FileNotFoundError):
        file_manifest(spark, str(tmp_path / "empty"))
    (tmp_path / "d").mkdir()
    (tmp_path / "d" / "b.txt").write_text("bb")
    (tmp_path / "d" / "a.txt").write_text("a")
    (tmp_path / "d" / "_SUCCESS").write_text("")
    got = [(os.path.basename(r.path), r.length) for r in file_manifest(spark, str(tmp_path / "d")).collect()]
    assert got == [("a.txt", 1), ("b.txt", 2)]


def test_silver_failure_keeps_later_tables_previous(spark, sf001, lake, monkeypatch):
    jobs.silver_refresh_all(spark, sf001, lake)
    before = {t: current_snapshot(spark, lake, "silver", t) for t in ("apolice", "corretor", "imovel")}
    real = jobs.build_curated

    def fail_brokers(table, inputs, as_of):
        if table == "corretor":
            raise RuntimeError("broken input")
        return real(table, inputs, as_of)

    monkeypatch.setattr(jobs, "build_curated", fail_brokers)
    with pytest.raises(RuntimeError):
        jobs.silver_refresh_all(spark, sf001, lake)
    assert current_snapshot(spark, lake, "silver", "apolice") != before["apolice"]
    assert current_snapshot(spark, lake, "silver", "corretor") == before["corretor"]
    assert current_snapshot(spark, lake, "silver", "imovel") == before["imovel"]
    imovel_dirs = [d for d in os.listdir(os.path.join(lake, "silver", "imovel")) if d.startswith("snap-")]
    assert len(imovel_dirs) == 1


def test_seed_roundtrip_keeps_declared_types(spark, lake):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("ID_CLIENTE", T.StringType()), T.StructField("NOME_CLIENTE", T.StringType()),
                           T.StructField("UF", T.StringType()), T.StructField("STATUS", T.StringType()),
                           T.StructField("LIMITE_CREDITO", T.FloatType())])
    # made-up seed rows for the test
    rows = [("1", "Ana", "SP", "ativo", 1500.5), ("2", None, "RJ", "inativo", None), ("3", "José", None, "", 0.0)]
    back = jobs.seed_roundtrip(spark, rows, schema, lake)
    assert back.schema.simpleString() == schema.simpleString()
    assert sorted(back.collect(), key=lambda r: r.ID_CLIENTE) == [tuple(r) for r in rows]


def test_silver_rerun_gives_identical_tables(spark, sf001, lake):
    jobs.silver_refresh_all(spark, sf001, lake)
    first = {t: rows_of_df(lake_scan(spark, lake, "silver", t)) for t in ("apolice", "cliente", "imovel")}
    jobs.silver_refresh_all(spark, sf001, lake)
    assert {t: rows_of_df(lake_scan(spark, lake, "silver", t)) for t in first} == first
