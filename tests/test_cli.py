"""The command line writes reports and runs the lake jobs."""

from __future__ import annotations

import os

from lakeward.__main__ import REPORTS, main
from lakeward.plans import jobs
from lakeward.plans.model import TABLES
from lakeward.sources.lake import lake_scan


def test_report_is_written_as_parquet(spark, sf001, tmp_path):
    out = str(tmp_path / "loss_ratio")
    main(["report", "--source", sf001, "--name", "loss_ratio_by_insurer", "--out", out])
    assert spark.read.parquet(out).count() == REPORTS["loss_ratio_by_insurer"](spark, sf001).count()


def test_silver_job_writes_the_curated_tables(spark, sf001, tmp_path, capsys):
    lake = str(tmp_path / "lake")
    main(["silver", "--source", sf001, "--lake", lake, "--as-of", "2025-12-31"])
    assert sorted(os.listdir(os.path.join(lake, "silver"))) == sorted(
        ["apolice", "sinistro", "mobilia", "vistoria", "seguradora", "cliente", "corretor", "imovel"])
    assert "imovel" in capsys.readouterr().out


def test_silver_reads_the_raw_layer(spark, sf001, tmp_path, capsys):
    lake = str(tmp_path / "lake")
    main(["bronze", "--source", sf001, "--lake", lake, "--tables", *TABLES])
    main(["silver", "--lake", lake, "--as-of", "2025-12-31"])
    capsys.readouterr()
    assert sorted(os.listdir(os.path.join(lake, "bronze"))) == sorted(TABLES)
    want = {r.table_name: r.row_count for r in jobs.silver_refresh_all(spark, sf001).collect()}
    assert {t: lake_scan(spark, lake, "silver", t).count() for t in want} == want
