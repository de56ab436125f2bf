"""Edge cases of the column functions, on rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from lakeward.functions import (
    calendar_age, clean_amount, digits_only, full_address, normalized_email, null_if_before, null_if_negative,
    round_amount, tax_id_key,
)


def test_digits_only_keeps_ascii_digits(spark):
    df = spark.createDataFrame([("012.345.678-90",), ("n/a",), ("01.2-٣x",), (None,), ("０１２",)], "v string")
    assert [r[0] for r in df.select(digits_only("v")).collect()] == ["01234567890", "", "012", None, ""]


def test_tax_id_key_needs_eleven_real_digits(spark):
    df = spark.createDataFrame([("012.345.678-90",), (" 01234567890",), ("000.000.000-00",), ("123",), (None,)], "v string")
    assert [r[0] for r in df.select(tax_id_key("v")).collect()] == ["01234567890", "01234567890", None, None, None]


def test_full_address_skips_nulls_keeps_empty(spark):
    df = spark.createDataFrame([("a", 7, None, "", "z", None), (None, None, None, None, None, None)],
                               "rua string, numero long, bairro string, cidade string, estado string, cep string")
    assert [r[0] for r in df.select(full_address()).collect()] == ["a, 7, , z", ""]


def test_calendar_age_ignores_birthday(spark):
    df = spark.createDataFrame([(dt.date(2000, 12, 31),), (dt.date(2025, 1, 1),), (None,)], "d date")
    assert [r[0] for r in df.select(calendar_age("d", dt.date(2024, 6, 23))).collect()] == [24, -1, None]


def test_round_amount_halves_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("1.005"),), (Decimal("-1.005"),), (Decimal("2.344"),),
                                (Decimal("99999999.994"),), (Decimal("99999999.995"),)], "v decimal(38,18)")
    got = [r[0] for r in df.select(round_amount("v", 10)).collect()]
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("2.34"), Decimal("99999999.99"), None]


def test_null_if_negative_keeps_zero(spark):
    df = spark.createDataFrame([(Decimal("-0.01"),), (Decimal("0"),), (None,)], "v decimal(38,18)")
    assert [r[0] for r in df.select(null_if_negative("v")).collect()] == [None, Decimal("0E-18"), None]


def test_clean_amount_is_idempotent(spark):
    df = spark.createDataFrame([(Decimal("-3.2"),), (Decimal("0.125"),), (Decimal("1e12"),), (None,)], "v decimal(38,18)")
    once = df.select(clean_amount("v", 10).alias("v"))
    twice = once.select(clean_amount("v", 10).alias("v"))
    assert once.collect() == twice.collect()
    assert [r[0] for r in once.collect()] == [None, Decimal("0.13"), None, None]


def test_null_if_before(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 2), dt.date(2024, 1, 1)), (dt.date(2024, 1, 1), dt.date(2024, 1, 1)),
                                (None, dt.date(2024, 1, 1))], "s date, e date")
    got = [r[0] for r in df.select(null_if_before("e", "s")).collect()]
    assert got == [None, dt.date(2024, 1, 1), dt.date(2024, 1, 1)]


def test_normalized_email(spark):
    # made-up addresses for the test
    df = spark.createDataFrame([(" ANDRÉ@X.example ",), ("",), ("  ",), (None,)], "e string")
    assert [r[0] for r in df.select(normalized_email("e")).collect()] == ["andré@x.example", None, None, None]


def test_expressions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("1.2",)], "v string").select(digits_only("v"), F.lit(1))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
