"""Operators against brute-force answers on rows built here, including a hot key and odd rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

from lakeward.operators.graph import connected_components
from lakeward.operators.intervals import as_of_latest, ordered_chain, overlapping_pairs, range_anti_join, range_join
from lakeward.operators.keys import assign_dense_ids
from lakeward.operators.quality import (
    count_row_rules, duplicate_keys, orphan_references, orphan_references_sharing_parent, row_rules,
)
from lakeward.plans.jobs import change_capture
from lakeward.plans.model import TABLES

D0 = dt.date(2020, 1, 1)


def _day(i: int) -> dt.date:
    return D0 + dt.timedelta(days=i)


def _intervals(seed: int = 1, hot: int = 7):
    rnd = random.Random(seed)
    rows = []
    for i in range(400):
        key = hot if rnd.random() < 0.4 else rnd.randint(1, 30)
        s = rnd.randint(0, 1500)
        e = s + rnd.choice([0, 30, 364, 365, -5, 900, 3000, 2_900_000])
        rows.append((i, key, _day(s), _day(e)))
    rows.append((400, None, _day(10), _day(20)))
    rows.append((401, 3, None, _day(20)))
    return rows


def _points(seed: int = 2, hot: int = 7):
    rnd = random.Random(seed)
    rows = [(i, hot if rnd.random() < 0.4 else rnd.randint(1, 35), _day(rnd.randint(-10, 1600))) for i in range(300)]
    return rows + [(300, None, _day(5)), (301, 4, None)]


def test_range_join_and_anti_join_partition_the_points(spark):
    iv, pts = _intervals(), _points()
    ivdf = spark.createDataFrame(iv, "iid long, k long, s date, e date")
    pdf = spark.createDataFrame(pts, "pid long, k long, at date")
    got = Counter((r.pid, r.iid) for r in range_join(pdf, ivdf, "k", "at", "s", "e", width=40, max_buckets=12).collect())
    want = Counter((p, i) for p, pk, at in pts for i, ik, s, e in iv
                   if pk is not None and at is not None and ik == pk and s is not None and e is not None and s <= at <= e)
    assert got == want
    anti = {r.pid for r in range_anti_join(pdf, ivdf, "k", "at", "s", "e", width=40, max_buckets=12).collect()}
    covered = {p for p, _ in want}
    assert anti == {p for p, k, at in pts if k is not None and at is not None} - covered


def test_overlapping_pairs_each_once(spark):
    iv = _intervals(3)
    df = spark.createDataFrame(iv, "iid long, k long, s date, e date")
    got = Counter((r.iid_a, r.iid_b, r.overlap_days)
                  for r in overlapping_pairs(df, "k", "iid", "s", "e", width=30, max_buckets=12).collect())
    valid = [r for r in iv if r[1] is not None and r[2] is not None and r[3] is not None and r[3] >= r[2]]
    want = Counter()
    for a in valid:
        for b in valid:
            if a[1] == b[1] and a[0] < b[0] and a[2] <= b[3] and b[2] <= a[3]:
                want[(a[0], b[0], (min(a[3], b[3]) - max(a[2], b[2])).days + 1)] += 1
    assert got == want


def _rows_moved(node) -> int:
    """Rows that the exchanges of a finished plan wrote."""
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        return _rows_moved(node.executedPlan())
    if name.endswith("QueryStage"):
        return _rows_moved(node.plan())
    own = node.metrics().apply("shuffleRecordsWritten").value() if name == "Exchange" else 0
    return own + sum(_rows_moved(node.children().apply(i)) for i in range(node.children().size()))


def test_overlapping_pairs_moves_a_yearly_term_thrice_at_most(spark):
    df = spark.createDataFrame([(i, i // 2, _day(i), _day(i + 364)) for i in range(200)], "iid long, k long, s date, e date")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pairs = overlapping_pairs(df, "k", "iid", "s", "e")
        assert {tuple(r) for r in pairs.collect()} == {(i // 2, i, i + 1, 364) for i in range(0, 200, 2)}
        assert 200 < _rows_moved(pairs._jdf.queryExecution().executedPlan()) <= 600
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_overlapping_pairs_keeps_repeats_and_one_id_apart(spark):
    rows = [(1, 1, _day(0), _day(400)), (1, 1, _day(0), _day(400)), (1, 1, _day(30), _day(60)), (2, 1, _day(0), _day(0)), (3, 1, _day(400), _day(900)), (None, 1, _day(0), _day(9))]
    df = spark.createDataFrame(rows, "iid long, k long, s date, e date")
    for dedupe, copies in ((True, 1), (False, 2)):
        got = Counter(tuple(r) for r in overlapping_pairs(df, "k", "iid", "s", "e", dedupe=dedupe).collect())
        assert got == {(1, 1, 2, 1): copies, (1, 1, 3, 1): copies}


def test_as_of_latest_matches_brute_force(spark):
    rnd = random.Random(5)
    looks = [(i, 7 if rnd.random() < 0.5 else rnd.randint(1, 20), _day(rnd.randint(0, 300))) for i in range(500)]
    looks += [(500, None, _day(3)), (501, 2, None)]
    pts = _points(6)
    ldf = spark.createDataFrame(looks, "lid long, k long, ld date")
    pdf = spark.createDataFrame(pts, "pid long, k long, at date")
    got = {r.pid: (r.lid, r.ld) for r in as_of_latest(pdf, ldf, "k", "at", "ld", "lid", []).collect()}
    for pid, k, at in pts:
        cands = [(d, i) for i, lk, d in looks if k is not None and at is not None and lk == k and d is not None and d <= at]
        best = max(cands) if cands else None
        assert got[pid] == ((best[1], best[0]) if best else (None, None))


def test_ordered_chain_numbers_and_links(spark):
    rnd = random.Random(9)
    rows = [(i, 1 if rnd.random() < 0.5 else rnd.randint(2, 9), None if rnd.random() < 0.05 else _day(rnd.randint(0, 40)))
            for i in range(600)]
    df = spark.createDataFrame(rows, "id long, k long, d date")
    got = {r.id: (r.seq, r.prev_id) for r in ordered_chain(df, "k", "d", "id", ["id"]).collect()}
    by_key = defaultdict(list)
    for i, k, d in rows:
        by_key[k].append((d is None, d, i))
    for k, items in by_key.items():
        items.sort()
        for n, (_, _, i) in enumerate(items):
            assert got[i] == (n + 1, items[n - 1][2] if n else None)


def test_ordered_chain_splits_one_hot_day(spark):
    rows = [(i, 1, None) for i in range(0, 900, 3)] + [(i, 1, _day(2)) for i in range(1, 900, 3)] + [(5000, 2, None)]
    df = spark.createDataFrame(rows, "id long, k long, d date")
    got = {r.id: (r.seq, r.prev_id) for r in ordered_chain(df, "k", "d", "id", ["id"], tie_bucket=16).collect()}
    order = sorted((d is None, d, i) for i, k, d in rows if k == 1)
    for n, (_, _, i) in enumerate(order):
        assert got[i] == (n + 1, order[n - 1][2] if n else None)
    assert got[5000] == (1, None)


def test_dense_ids_do_not_depend_on_partitioning(spark):
    rows = [(7,)] * 300 + [(i,) for i in range(1, 200)] + [(None,)] * 3 + [(42,)] * 4
    expect = sorted(zip(range(11, 11 + len(rows)), sorted(rows, key=lambda r: (r[0] is None, r[0] or 0))))
    for parts in (1, 5):
        df = spark.createDataFrame(rows, "k long").repartition(parts)
        got = sorted((r.new_id, (r.k,)) for r in assign_dense_ids(df, ["k"], base=10, partitions=4).collect())
        assert got == expect


def test_connected_components_follow_chains(spark):
    # ids 1..6 chained through alternating keys; 10-11 share one key; 20 stands alone
    pairs = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (3, "c"), (4, "c"), (4, "d"), (5, "d"), (5, "e"), (6, "e"),
             (10, "x"), (11, "x"), (20, "z"), (None, "a"), (6, None)]
    df = spark.createDataFrame(pairs, "id long, key string")
    got = {r.id: r.component for r in connected_components(df).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 1, 10: 10, 11: 10, 20: 20}


def test_row_rules_count_injected_violations(spark):
    imovel = TABLES["imovel"]
    rows = [(1, "Casa", Decimal("99999999.99"), Decimal("1"), "x" * 256, 1, 1, "r", 2147483648, "b", "c", "e", "1"),
            (2, "Deposito", Decimal("100000000.00"), Decimal("1"), None, 1, 1, None, 5, None, None, None, None),
            (3, "Depósito", Decimal("99999999.995"), None, "ok", None, 1, None, -2147483649, None, None, None, None),
            (4, None, Decimal("1"), Decimal("1"), "ok", 1, 1, None, None, None, None, None, None),
            (5, "casa", Decimal("1"), Decimal("1"), "ok", 1, 1, None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, imovel.schema)
    got = {(r.rule, r.columns): r.violations for r in count_row_rules(df, row_rules(imovel)).collect()}
    assert got[("domain", "tipo")] == 2
    assert got[("type", "area")] == 2
    assert got[("type", "numero")] == 2
    assert got[("length", "descricao")] == 1
    assert got[("not_null", "tipo")] == 1 and got[("not_null", "valor")] == 1 and got[("not_null", "id_seguradora")] == 1


def test_intervals_without_points_are_dropped_before_they_are_cut(spark):
    day = dt.date(2024, 1, 1)
    points = spark.createDataFrame([(1, 1, day)], "k long, pid long, at date")
    intervals = spark.createDataFrame([(k, k, day, day + dt.timedelta(365)) for k in (1, 2, 3)], "k long, iid long, s date, e date")
    joined = range_join(points, intervals, "k", "at", "s", "e")
    assert [(r.pid, r.iid) for r in joined.collect()] == [(1, 1)]
    assert range_anti_join(points, intervals.where("k > 1"), "k", "at", "s", "e").count() == 1
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan.partition("Generate explode")[2]


def test_composite_reference_needs_both_parts_together(spark):
    parent = spark.createDataFrame([(1, 10), (2, 20)], "id_seguradora long, id_pessoa long")
    child = spark.createDataFrame([(1, 10), (1, 20), (1, 20), (None, 20), (3, 30)], "s long, p long")
    got = {(r.fk_value, r.child_rows) for r in orphan_references(child, "apolice", ["s", "p"], parent,
                                                                   ["id_seguradora", "id_pessoa"]).collect()}
    assert got == {("1|20", 2), ("3|30", 1)}


def test_references_to_one_parent_take_one_small_row_per_value(spark):
    parent = spark.createDataFrame([(1,), (1,), (2,), (None,)], "id long")
    a = spark.createDataFrame([(1,), (3,), (3,), (None,)], "x long")
    b = spark.createDataFrame([(2,), (3,), (4,)], "y long")
    orphans = orphan_references_sharing_parent([(a, "a", ["x"]), (b, "b", ["y"])], parent, ["id"])
    assert {tuple(r) for r in orphans.collect()} == {("a", "x", "3", 2), ("b", "y", "3", 1), ("b", "y", "4", 1)}
    plan = orphans._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan and plan.count("HashAggregate(") == 2


def test_duplicate_keys_count_copies(spark):
    df = spark.createDataFrame([("12.345",), ("12345",), ("12.345",), (None,), (None,)], "cnpj string")
    assert [(r.key_value, r.copies) for r in duplicate_keys(df, "seguradora", ["cnpj"]).collect()] == [("12.345", 2)]


def test_change_capture_by_key(spark):
    old = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (3, "c")], "k long, v string")
    new = spark.createDataFrame([(1, "a"), (2, "B"), (4, "d")], "k long, v string")
    got = {(r.change, r.k) for r in change_capture(old, new, "k").collect()}
    assert got == {("update", 2), ("delete", 3), ("insert", 4)}


def test_quarantine_routing_names_every_broken_rule(spark):
    from lakeward.operators.quality import breaks_any, broken_rules

    rules = row_rules(TABLES["mobilia"])
    rows = [(1, 2, "sofá", Decimal("10.00")), (2, None, "x" * 300, Decimal("100000000.00")), (3, 4, None, None)]
    df = spark.createDataFrame(rows, TABLES["mobilia"].schema)
    flagged = {r.id_mobilia: sorted(r.b) for r in df.where(breaks_any(rules)).select("id_mobilia", broken_rules(rules).alias("b")).collect()}
    assert flagged == {2: ["length:nome", "not_null:id_imovel", "type:valor"], 3: ["not_null:nome", "not_null:valor"]}
    assert [r.id_mobilia for r in df.where(~breaks_any(rules)).collect()] == [1]
    plan = df.where(~breaks_any(rules))._jdf.queryExecution().executedPlan().toString()
    assert "*(1) Filter" in plan


def test_serial_keys_continue_after_the_largest_id(spark):
    from lakeward.operators.keys import assign_serial_keys

    existing = spark.createDataFrame([(3,), (41,), (None,)], "id_imovel long")
    new = spark.createDataFrame([("b",), ("a",), ("c",)], "descricao string")
    got = sorted((r.id_imovel, r.descricao) for r in assign_serial_keys(new, existing, "id_imovel", ["descricao"]).collect())
    assert got == [(42, "a"), (43, "b"), (44, "c")]
    empty = spark.createDataFrame([], "id_imovel long")
    assert sorted(r.id_imovel for r in assign_serial_keys(new, empty, "id_imovel", ["descricao"]).collect()) == [1, 2, 3]
