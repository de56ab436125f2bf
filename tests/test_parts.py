"""Tables in parts: what a merge, an incremental refresh and a daily snapshot rewrite, and what a stop leaves."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import rows_of_df
from lakeward.plans import curated, jobs
from lakeward.plans.raw import raw
from lakeward.sources import parts
from lakeward.sources.parts import current_parts, merge_into, read_parts


def test_merge_rewrites_only_touched_key_ranges(spark, tmp_path):
    path = str(tmp_path / "target")
    merge_into(spark, spark.createDataFrame([(k, f"v{k}") for k in range(30)], "k long, v string"), path, "k", range_width=10)
    first = current_parts(spark, path).folders
    batch = spark.createDataFrame([(12, "new"), (12, "new"), (15, "x"), (40, "y"), (None, "z")], "k long, v string")
    got = rows_of_df(merge_into(spark, batch, path, "k", range_width=10))
    want = {k: f"v{k}" for k in range(30)} | {12: "new", 15: "x", 40: "y"}
    assert got == dict.fromkeys(want.items(), 1)
    after = current_parts(spark, path).folders
    assert {p for p in after if after[p] == first.get(p)} == {"0", "2"} and set(after) == {"0", "1", "2", "4"}
    assert rows_of_df(merge_into(spark, batch.limit(0), path, "k", range_width=10)) == got and current_parts(spark, path).folders == after


def _stopped(*_):
    raise RuntimeError("stopped before the commit")


def test_a_stopped_merge_leaves_the_table(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "target")
    rows = spark.createDataFrame([(k, "old") for k in range(30)], "k long, v string")
    before = rows_of_df(merge_into(spark, rows, path, "k", range_width=10))
    with monkeypatch.context() as stop, pytest.raises(RuntimeError):
        stop.setattr(parts.fs, "write_text", _stopped)
        merge_into(spark, rows.withColumn("v", F.lit("new")), path, "k", range_width=10)
    assert rows_of_df(read_parts(spark, path)) == before


def test_refresh_writes_nothing_unless_inputs_change(spark, sf001, lake, monkeypatch):
    inputs = {n: raw(spark, sf001, n) for n in jobs.PROPERTY_INPUTS}
    path = os.path.join(lake, "keyed", "imovel")
    before = rows_of_df(jobs.incremental_property_refresh(spark, sf001, lake, inputs))
    files = sorted(os.listdir(path))
    assert rows_of_df(jobs.incremental_property_refresh(spark, sf001, lake, inputs)) == before
    assert sorted(os.listdir(path)) == files
    changed = inputs | {"seguradora": inputs["seguradora"].withColumn("nome", F.upper("nome"))}
    with monkeypatch.context() as stop, pytest.raises(RuntimeError):
        stop.setattr(parts.fs, "write_text", _stopped)
        jobs.incremental_property_refresh(spark, sf001, lake, changed)
    assert rows_of_df(read_parts(spark, path)) == before
    # The stopped run's change is still seen as one.
    want = rows_of_df(curated.build_properties(*(changed[t] for t in jobs.PROPERTY_INPUTS)))
    assert rows_of_df(jobs.incremental_property_refresh(spark, sf001, lake, changed)) == want


def test_history_keeps_every_version(spark, tmp_path):
    path, days = str(tmp_path / "history"), [dt.date(2024, 1, d) for d in range(1, 6)]
    # Made-up persons: one changes and changes back, one vanishes and returns, one moves a value to the next column.
    snapshots = [
        [(1, "a", None), (2, "b", None), (2, "b", None), (3, "x", None)],
        [(1, "A", None), (3, None, "x")],
        [(1, "A", None), (3, None, "x")],
        [(1, "a", None), (2, "b", None), (3, None, "x"), (4, None, None)],
        [],
    ]
    frames = [spark.createDataFrame(rows, "k long, v string, w string") for rows in snapshots]
    for i, (day, frame) in enumerate(zip(days, frames, strict=True)):
        folders = current_parts(spark, path).folders if i else None
        history = jobs.take_in_snapshot(frame, path, "k", day)
        if i == 2:
            assert current_parts(spark, path).folders == folders
        for past, rows in zip(days[: i + 1], snapshots, strict=False):
            assert rows_of_df(jobs._valid_on(history, past).drop("valid_from", "valid_to")) == dict.fromkeys(rows, 1)
    assert sorted((r.k, r.valid_from.day, r.valid_to.day) for r in history.collect()) == [(1, 1, 2), (1, 2, 4), (1, 4, 5), (2, 1, 2), (2, 4, 5), (3, 1, 2), (3, 2, 5), (4, 4, 5)]
    with pytest.raises(ValueError):
        jobs.take_in_snapshot(frames[0], path, "k", days[2])


def test_person_history_holds_both_snapshots(spark, sf001, odd, tmp_path):
    for name, folder in (("plain", sf001), ("odd", odd)):
        history = jobs.person_version_history(spark, folder, str(tmp_path / name))
        for day, table in ((30, "pessoa_anterior"), (31, "pessoa")):
            valid = jobs._valid_on(history, dt.date(2025, 12, day)).drop("valid_from", "valid_to")
            assert rows_of_df(valid) == rows_of_df(raw(spark, folder, table).distinct())
        changes = jobs.person_changes(spark, folder)
        assert {r[0] for r in changes.select("change").distinct().collect()} == {"insert", "delete", "update"}
        assert changes.where("change <> 'delete'").count() == history.where("valid_from = DATE '2025-12-31'").count()
