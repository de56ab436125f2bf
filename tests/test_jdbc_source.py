"""JdbcSource read planning, with the JDBC reader replaced by a recording stub (no database runs)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from lakeward.plans.model import TABLES
from lakeward.sources.database import JdbcSource


class _RecordingReader:
    """Stands in for ``spark.read.format('jdbc')``: records options, loads prepared rows."""

    def __init__(self, spark, rows, schema, log):
        self.spark, self.rows, self.schema, self.log = spark, rows, schema, log

    def option(self, key, value):
        self.log[key] = value
        return self

    def load(self):
        return self.spark.createDataFrame(self.rows, self.schema)


def test_read_splits_on_the_key_and_applies_declared_types(spark, monkeypatch):
    # made-up connection options and rows for the test
    src = JdbcSource(spark, {"url": "jdbc:postgresql://db.invalid/insurance", "user": "reader"}, num_partitions=4)
    rows = [(1, 7, 2, 3, dt.date(2024, 1, 1), dt.date(2024, 12, 31), Decimal("10.50")),
            (9, 8, 2, 3, dt.date(2020, 1, 1), None, None)]
    schema = "id_apolice int, id_imovel int, id_corretor_pessoa int, id_corretor_seguradora int, " \
             "data_inicio date, data_fim date, valor_cobertura decimal(10,2)"
    log: dict = {}
    monkeypatch.setattr(src, "_reader", lambda: _RecordingReader(spark, rows, schema, log))
    monkeypatch.setattr(src, "bounds", lambda table, column: (1, 9))
    df = src.read("apolice", columns=["id_apolice", "valor_cobertura"], where=F.col("id_imovel") == 7)
    assert log["dbtable"] == "public.apolice" and log["partitionColumn"] == "id_apolice"
    assert (log["lowerBound"], log["upperBound"], log["numPartitions"]) == ("1", "10", "4")
    assert df.schema.simpleString() == "struct<id_apolice:bigint,valor_cobertura:decimal(38,18)>"
    assert [(r.id_apolice, r.valor_cobertura) for r in df.collect()] == [(1, Decimal("10.5"))]
    full = src.read("apolice")
    assert full.schema.simpleString() == TABLES["apolice"].schema.simpleString()


def test_single_row_table_is_read_without_splitting(spark, monkeypatch):
    src = JdbcSource(spark, {"url": "jdbc:postgresql://db.invalid/insurance"}, num_partitions=4)
    log: dict = {}
    monkeypatch.setattr(src, "_reader", lambda: _RecordingReader(spark, [(5, 6)], "id_seguradora long, id_pessoa long", log))
    monkeypatch.setattr(src, "bounds", lambda table, column: (5, 5))
    assert src.read("corretor").count() == 1 and "partitionColumn" not in log


def test_single_transaction_reads_in_one_query(spark, monkeypatch):
    src = JdbcSource(spark, {"url": "jdbc:postgresql://db.invalid/insurance"}, num_partitions=16, single_transaction=True)
    log: dict = {}
    monkeypatch.setattr(src, "_reader", lambda: _RecordingReader(spark, [(1, 2)], "id_cliente long, id_pessoa long", log))
    monkeypatch.setattr(src, "bounds", lambda table, column: (1, 1000))
    src.read("cliente").count()
    assert "partitionColumn" not in log and "numPartitions" not in log
