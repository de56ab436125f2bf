"""Claims against insured time, claim risk, and merged and pseudonymised persons."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import assert_same, duck, rows_of_df
from lakeward.plans import claims, curated, identity, jobs, profile, reports, temporal
from lakeward.plans.model import SUPPLEMENTS, TABLES
from lakeward.plans.raw import raw
from lakeward.sources.lake import lake_scan

D = dt.date


def _source(spark, folder, **tables) -> str:
    for name, rows in tables.items():
        spark.createDataFrame(rows, (TABLES | SUPPLEMENTS)[name].schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_splitting_a_policy_changes_no_frequency(spark, tmp_path):
    house = [(1, "Casa", *[None] * 11)]
    losses = [(1, 1, D(2023, 3, 1), None, Decimal("10.005")), (2, 1, D(2024, 6, 1), None, Decimal(-5)), (3, 1, D(2025, 1, 1), None, Decimal(7)), (4, 9, D(2023, 3, 1), None, Decimal(7))]
    whole = [(1, 1, 0, 0, D(2023, 1, 1), D(2024, 12, 31), None), (2, 1, 0, 0, D(2023, 2, 1), D(2023, 2, 3), None)]
    split = [(1, 1, 0, 0, D(2023, 1, 1), D(2023, 7, 9), None), (3, 1, 0, 0, D(2023, 7, 10), D(2024, 12, 31), None), (4, 1, 0, 0, D(2024, 5, 1), D(2023, 5, 1), None)]
    got = [rows_of_df(claims.claim_frequency_by_year(spark, _source(spark, tmp_path / n, apolice=p, imovel=house, sinistro=losses))) for n, p in (("a", whole), ("b", split))]
    assert got[0] == got[1]
    assert sorted(r[:5] for r in got[0]) == [("Casa", 2023, 365, 1, Decimal("10.01")), ("Casa", 2024, 366, 1, Decimal(0))]


def test_insured_days_count_once_across_years(spark, tmp_path):
    # Terms that repeat, overlap, lie within another, leave a gap, end late, lack a date or a property.
    terms = [(D(2022, 12, 30), D(2024, 1, 2)), (D(2022, 12, 30), D(2024, 1, 2)), (D(2022, 12, 30), D(2023, 1, 5)), (D(2023, 6, 1), D(2024, 1, 3)),
             (D(2024, 1, 5), D(2024, 1, 5)), (D(2025, 12, 31), D(2027, 1, 1)), (D(2026, 1, 1), D(2027, 1, 1)), (D(2024, 2, 1), None), (None, D(2024, 2, 1)), (D(2024, 2, 2), D(2024, 2, 1))]
    policies = [(i, 1, 0, 0, *term, None) for i, term in enumerate(terms)] + [(0, 1, 0, 0, *terms[0], None), (20, None, 0, 0, *terms[0], None), (21, 2, 0, 0, D(2024, 1, 1), D(2024, 1, 1), None)]
    days = [D(2022, 12, 29), D(2022, 12, 30), D(2023, 12, 31), D(2023, 12, 31), D(2024, 1, 3), D(2024, 1, 4), D(2024, 1, 5), D(2025, 12, 31), D(2026, 1, 1), None]
    losses = [(i, 1, day, None, Decimal(1)) for i, day in enumerate(days)] + [(1, 1, days[1], None, Decimal(1)), (20, None, days[1], None, Decimal(1)), (21, 2, D(2024, 1, 1), None, None)]
    source = _source(spark, tmp_path, apolice=policies, imovel=[(1, "Casa", *[None] * 11)] * 2, sinistro=losses)
    got = claims.claim_frequency_by_year(spark, source)
    assert sorted((r[:5] for r in got.collect()), key=str) == [
        ("Casa", 2022, 2, 1, Decimal(1)), ("Casa", 2023, 365, 2, Decimal(2)), ("Casa", 2024, 4, 2, Decimal(2)), ("Casa", 2025, 1, 1, Decimal(1)), (None, 2024, 1, 1, Decimal(0))]
    # Repeated policies insure no more days, so nothing moves to find them.
    assert "id_apolice" not in got._jdf.queryExecution().executedPlan().toString()


def test_shares_add_up_to_what_is_payable(spark, odd, tmp_path):
    cover = [(i, 1, 0, i, D(2024, 1, 1), D(2024, 12, 31), Decimal(c)) for i, c in enumerate(("100", "100", "100", "0.000000000000000001", "-1", "0"))]
    losses = [(1, 1, D(2024, 5, 5), None, Decimal("100")), (2, 1, D(2024, 5, 5), None, Decimal("900.5")), (3, 1, D(2024, 5, 5), None, Decimal("0.01")), (4, 1, D(2024, 5, 5), None, Decimal(0))]
    for folder in (_source(spark, tmp_path, apolice=cover, sinistro=losses), odd):
        shares = defaultdict(list)
        for r in claims.claim_loss_allocation(spark, folder).collect():
            shares[r.id_sinistro].append(r)
        pairs = 0
        for rows in shares.values():
            covers, payable = sum(r.valor_cobertura for r in rows), rows[0].payable
            assert sum(r.share for r in rows) == payable and abs(payable - min(rows[0].valor_prejuizo, covers)) <= Decimal("0.005")
            assert all(r.share >= 0 and abs(r.share - payable * r.valor_cobertura / covers) <= Decimal("0.01") for r in rows)
            pairs += len(rows)
        assert pairs >= 12
    assert shares.keys() <= {r[0] for r in duck(odd).execute("SELECT id_sinistro FROM sinistro WHERE valor_prejuizo > 0").fetchall()}


def test_later_closings_leave_a_month_s_reserve(spark, tmp_path):
    losses = [(1, 1, D(2024, 1, 5), None, Decimal(10)), (2, 1, D(2024, 1, 9), None, Decimal(-5)), (3, 1, D(2024, 3, 1), None, None), (4, 1, D(2024, 3, 31), None, Decimal(2)), (5, 1, None, None, Decimal(2))]
    closings = [(1, D(2024, 2, 1)), (3, D(2023, 1, 1)), (4, None), (9, D(2024, 1, 1)), (5, D(2024, 1, 1))]
    want = {(D(2024, 1, 1), 2, Decimal(10)): 1, (D(2024, 3, 1), 2, Decimal(2)): 1}
    assert rows_of_df(claims.claim_reserve_by_month(spark, _source(spark, tmp_path, sinistro=losses, encerramento=closings))) == want


@pytest.mark.parametrize("day", [D(2024, 12, 31), D(2022, 12, 31)])
def test_claim_risk_beats_the_usual_share(spark, sf01, odd, day):
    for folder in (sf01, odd):
        con = duck(folder)
        later, earlier = ({r[0] for r in con.execute(f"SELECT id_imovel FROM sinistro WHERE data_ocorrencia > DATE '{a}' AND data_ocorrencia <= DATE '{b}'").fetchall()}
                          for a, b in ((day, day + dt.timedelta(365)), (day - dt.timedelta(365), day)))
        rows = claims.property_claim_risk(spark, folder, day).collect()
        assert len({r.id_imovel for r in rows}) == len(rows) == con.execute("SELECT count(DISTINCT id_imovel) FROM imovel").fetchone()[0]
        usual = sum(r.id_imovel in earlier for r in rows) / len(rows)
        error, plain = (sum((guess - (r.id_imovel in later)) ** 2 for r in rows for guess in (r.risk if own else usual,)) for own in (True, False))
        assert error <= 0.92 * plain and all(0 <= r.risk <= 1 for r in rows)


def test_claim_risk_ignores_later_claims(spark, sf001, tmp_path):
    early = raw(spark, sf001, "sinistro").where("data_ocorrencia <= DATE '2024-12-31'")
    early.write.parquet(str(tmp_path / "sinistro.parquet"))
    raw(spark, sf001, "imovel").write.parquet(str(tmp_path / "imovel.parquet"))
    assert rows_of_df(claims.property_claim_risk(spark, str(tmp_path))) == rows_of_df(claims.property_claim_risk(spark, sf001))


def test_merged_persons_take_the_newest_values(spark, tmp_path, lake):
    # Made-up persons: 1, 2 and 5 share tax ids or e-mails, 3 is alone.
    people = [
        (1, "Ana", "123.456.789-01", "1", "a@x", D(1980, 1, 1), "Rua A", 1, "B", "C", "SP", "1"), (2, " ", "12345678901", None, "B@x ", None, None, None, None, None, None, None),
        (5, "Ana B", None, " \t", "b@x", None, None, None, None, None, "", None), (5, "Ana B", None, " \t", "b@x", None, None, None, None, None, "", None), (3, None, *[None] * 10)]
    policies = [(i, 1, p, 1, None, None, None) for i, p in enumerate((1, 2, 5, 3, 99, None))]
    folder = _source(spark, tmp_path, pessoa=people, cliente=[(1, 2), (2, 5), (3, 3), (4, None)], corretor=[(1, 1), (1, 5), (2, 5), (2, 5)], apolice=policies + policies[:1])
    rows = {r.id_pessoa: tuple(r)[1:] for r in identity.merge_person_registrations(spark, folder, lake).collect()}
    assert rows == {1: (3, "Ana B", "12345678901", "1", "b@x", D(1980, 1, 1), None, None, None, None, "", None, 2, 2, 3), 3: (1, *[None] * 11, 1, 0, 1)}
    assert rows_of_df(lake_scan(spark, lake, "master", "pessoa_id")) == dict.fromkeys([(1, 1), (2, 1), (5, 1), (3, 3)], 1)
    assert rows_of_df(lake_scan(spark, lake, "master", "cliente")) == dict.fromkeys([(1, 1), (2, 1), (3, 3), (4, None)], 1)
    assert sorted(r.id_corretor_pessoa or 0 for r in lake_scan(spark, lake, "master", "apolice").collect()) == [0, 1, 1, 1, 1, 3, 99]
    assert rows_of_df(lake_scan(spark, lake, "master", "corretor")) == {(1, 1): 2, (2, 1): 2}


def test_tokens_stand_for_values_and_hide_the_key(spark, odd):
    key = b"a made-up key for this test"
    table = identity.pseudonymised_persons(spark, odd, key)
    plan = table._jdf.queryExecution().toString()
    assert key.decode() not in plan and key.hex() not in plan
    rows = {r.id_pessoa: r for r in table.collect()}
    values = raw(spark, odd, "pessoa").select("id_pessoa", identity.tax_id_key("cpf").alias("c"), identity.normalized_email("email").alias("e")).distinct().collect()
    assert len(rows) == len(values)
    for value, token in (("c", "cpf_token"), ("e", "email_token")):
        pairs = {(v[value], rows[v.id_pessoa][token]) for v in values}
        assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs}) > 100 and (None, None) in pairs
    again, other = ({r.id_pessoa: r for r in identity.pseudonymised_persons(spark, odd, k).collect()} for k in (key, b"another"))
    assert again == rows and not {r.cpf_token for r in other.values() if r.cpf_token} & {r.cpf_token for r in rows.values()}


def test_each_of_four_lookups_skips_most_policy_files(spark, sf01, lake):
    table = jobs.cluster_policies_for_all_lookups(spark, sf01, lake, tasks=300)
    assert_same(table, duck(sf01), jobs.CLUSTER_POLICIES_FOR_ALL_LOOKUPS_SQL)
    ranges = []
    for name in glob.glob(os.path.join(lake, "clustered", "apolice_all", "*.parquet")):
        file = pq.read_table(name)
        ranges.append({c: (min(v), max(v)) for c in file.column_names for v in [[x for x in file[c].to_pylist() if x is not None]] if v})
    assert len(ranges) >= 256
    hot = {"id_corretor_seguradora": 3, "id_corretor_pessoa": 17}
    some = table.where(F.col("id_imovel").isNotNull() & F.col("data_inicio").isNotNull() & F.col("data_fim").isNotNull() & F.col("id_corretor_pessoa").isNotNull()).limit(40).collect()
    for columns in (["id_imovel"], ["data_inicio"], ["data_fim"], list(hot)):
        for wanted in [*({c: r[c] for c in columns} for r in some), *([hot] if columns == list(hot) else [])]:
            read = sum(all(c in r and r[c][0] <= v <= r[c][1] for c, v in wanted.items() if v is not None) for r in ranges)
            assert read < len(ranges) / 2, (wanted, read)


def test_differences_keep_all_places(spark, tmp_path):
    house = [(1, "Casa", Decimal(1), Decimal("100.000000000000000001"), *[None] * 9), (2, "Casa", Decimal(1), Decimal("-99999999999.999999999999999999"), *[None] * 9)]
    covers = [(1, 1, 0, 0, D(2024, 1, 1), None, Decimal("100.000000000000000003")), (2, 2, 0, 0, D(2024, 1, 1), None, Decimal("0.000000000000000002")), (3, 1, 0, 0, D(2025, 1, 1), None, Decimal("99.1"))]
    folder = _source(spark, tmp_path, imovel=house, apolice=covers)
    assert {r.id_apolice: r.excess for r in reports.over_insured_policies(spark, folder).collect()} == {1: Decimal("2E-18"), 2: Decimal("100000000000.000000000000000001")}
    assert [r.change for r in temporal.policy_cover_history(spark, folder).collect()] == [Decimal("-0.900000000000000003")]


def test_estimates_stay_within_their_allowed_errors(spark, sf01, odd):
    for folder in (sf01, odd):
        con = duck(folder)
        for r in profile.approx_column_profile(spark, folder).collect():
            rows, nulls, distinct = con.execute(f"SELECT count(*), count(*) - count({r.column_name}), count(DISTINCT {r.column_name}) FROM {r.table_name}").fetchone()
            assert (r.rows, r.nulls) == (rows, nulls) and abs(r.approx_distinct - distinct) <= (0.05 * distinct if distinct >= 20 else 1)
        losses = defaultdict(list)
        for tipo, loss in con.execute("""SELECT tipo, CAST(valor_prejuizo AS DOUBLE) FROM (SELECT DISTINCT * FROM sinistro) s
                                         LEFT JOIN (SELECT DISTINCT id_imovel, tipo FROM imovel) USING (id_imovel) WHERE valor_prejuizo >= 0 ORDER BY 2""").fetchall():
            losses[tipo].append(loss)
        found = {r.tipo: r for r in profile.approx_claim_quantiles(spark, folder).collect()}
        assert found.keys() == losses.keys()
        for tipo, values in losses.items():
            n = len(values)
            assert found[tipo].claims == n
            for q, value in ((0.5, found[tipo].p50), (0.9, found[tipo].p90), (0.99, found[tipo].p99)):
                assert any(values[i] == value for i in range(n) if abs(i + 1 - -(-n * q // 1)) <= max(1, 0.01 * n))


def test_preview_shows_the_first_properties(spark, sf01, odd):
    for folder in (sf01, odd):
        whole = [tuple(r) for r in curated.properties_view(spark, folder).orderBy("id_imovel").limit(60).collect()]
        got = [tuple(r) for r in curated.preview_properties(spark, folder).collect()]
        assert [r[0] for r in got] == [r[0] for r in whole[:5]] and set(got) <= set(whole)


def test_causes_are_whole_words_in_any_spelling(spark, tmp_path):
    # Made-up claim texts.
    texts = ["INCENDIO apos furto", "infiltração", "Curto-Circuito.", "xfurto furtos 1granizo", "vendavál, granizo", None, ""]
    rows = [(i, 1, D(2024, 1, 1), t, Decimal(1)) for i, t in enumerate(texts)]
    got = {r.cause: r.claims for r in claims.claim_causes_by_year(spark, _source(spark, tmp_path, sinistro=rows)).collect()}
    assert got == {"fire": 2, "water": 1, "storm": 1, None: 3}


def test_every_claim_is_in_one_loss_event(spark, sf01, odd):
    for folder in (sf01, odd):
        con, places = duck(folder), defaultdict(list)
        homes = {i: tuple(" ".join((p or "").split()).upper() for p in parts) for i, *parts in con.execute("SELECT DISTINCT id_imovel, estado, cidade FROM imovel").fetchall()}
        for _, home, day, loss in con.execute("SELECT DISTINCT id_sinistro, id_imovel, data_ocorrencia, valor_prejuizo FROM sinistro WHERE data_ocorrencia IS NOT NULL ORDER BY 3").fetchall():
            if all(homes.get(home, ("",))):
                events = places[homes[home]]
                if not events or (day - events[-1][0][0]).days >= 3:
                    events.append([])
                events[-1].append((day, home, max(loss or 0, Decimal(0))))
        want = {(*place, e[0][0], e[-1][0], len(e), len({h for _, h, _ in e}), float(round(sum(x for *_, x in e), 1))) for place, events in places.items() for e in events}
        got = claims.claim_loss_events(spark, folder).collect()
        assert {(*tuple(r)[:6], float(round(r.total_prejuizo, 1))) for r in got} == want and len(got) == len(want)


def test_settled_losses_grow_like_earlier_years(spark, tmp_path):
    losses = [(1, 1, D(2023, 5, 1), None, Decimal(100)), (2, 1, D(2023, 6, 1), None, Decimal(50)), (3, 1, D(2024, 5, 1), None, Decimal(10)), (4, 1, D(2025, 5, 1), None, Decimal(8)),
              (5, 1, D(2025, 5, 1), None, Decimal(-8)), (6, 1, D(2026, 5, 1), None, Decimal(8)), (7, 1, D(2024, 7, 1), None, Decimal(5))]
    closings = [(1, D(2022, 1, 1)), (2, D(2024, 1, 1)), (3, D(2024, 9, 1)), (4, D(2025, 9, 1)), (7, D(2026, 1, 1)), (6, D(2026, 6, 1))]
    got = {(r.loss_year, r.lag): (r.settled, r.projected) for r in claims.claim_ultimate_losses(spark, _source(spark, tmp_path, sinistro=losses, encerramento=closings)).collect()}
    growth = 160 / 110
    assert got == {(2023, 0): (100, False), (2023, 1): (150, False), (2023, 2): (150, False), (2024, 0): (10, False), (2024, 1): (10, False), (2024, 2): (10, True),
                   (2025, 0): (8, False), (2025, 1): (pytest.approx(8 * growth), True), (2025, 2): (pytest.approx(8 * growth), True)}
