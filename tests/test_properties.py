"""Property tests: column functions against Python references on generated values, and laws that
must hold for any input (idempotence, partition independence)."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from lakeward.functions import clean_amount, digits_only, null_if_negative, round_amount
from lakeward.operators.keys import assign_dense_ids

AMOUNTS = st.lists(st.one_of(st.none(), st.decimals(min_value=Decimal("-1e12"), max_value=Decimal("1e12"),
                                                    places=3, allow_nan=False, allow_infinity=False)),
                   min_size=1, max_size=40)
TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet="0123456789.-/ ０１٣abcÉ", max_size=20)), min_size=1, max_size=40)


def _round_ref(v: Decimal | None, precision: int) -> Decimal | None:
    if v is None:
        return None
    r = v.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return r if abs(r) < Decimal(10) ** (precision - 2) else None


@settings(max_examples=8, deadline=None)
@given(AMOUNTS)
def test_round_amount_matches_half_away_from_zero(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v decimal(38,18)")
    got = [r[0] for r in df.select(round_amount("v", 10)).collect()]
    assert got == [_round_ref(v, 10) for v in values]


@settings(max_examples=8, deadline=None)
@given(AMOUNTS)
def test_curated_amounts_are_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v decimal(38,18)")
    once = df.select(clean_amount("v", 15).alias("v"), null_if_negative("v").alias("n"))
    twice = once.select(clean_amount("v", 15).alias("v"), null_if_negative("n").alias("n"))
    assert once.collect() == twice.collect()


@settings(max_examples=8, deadline=None)
@given(TEXTS)
def test_digits_only_keeps_exactly_ascii_digits(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(digits_only("v")).collect()]
    assert got == [None if v is None else "".join(ch for ch in v if ch in "0123456789") for v in values]
    again = df.select(digits_only(digits_only("v"))).collect()
    assert [r[0] for r in again] == got


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(min_value=-5, max_value=40)), min_size=1, max_size=60),
       st.integers(min_value=1, max_value=6))
def test_dense_ids_are_a_gapless_run_in_key_order(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(parts)
    rows = sorted((r.new_id, r.k) for r in assign_dense_ids(df, ["k"], base=100, partitions=3).collect())
    assert [i for i, _ in rows] == list(range(101, 101 + len(keys)))
    assert [k for _, k in rows] == sorted(keys, key=lambda k: (k is None, k if k is not None else 0))
