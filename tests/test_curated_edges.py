"""Curated tables on rows built here: orphans, repeated parents, reversed terms, rounding ties."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from lakeward.plans.curated import build_brokers, build_customers, build_policies, build_properties
from lakeward.plans.model import TABLES

AS_OF = dt.date(2025, 12, 31)


def _df(spark, table, rows):
    return spark.createDataFrame(rows, TABLES[table].schema)


def _person(i, nome="Ana", cpf="012.345.678-90", born=dt.date(1990, 7, 1), rua="Rua A", numero=10, estado="SP"):
    # made-up person for the test
    return (i, nome, cpf, "(11) 9999-0000", f"p{i}@example.com", born, rua, numero, None, "", estado, "01000-000")


def test_customer_without_person_keeps_row_with_nulls(spark):
    cliente = _df(spark, "cliente", [(1, 10), (2, 99), (3, None)])
    pessoa = _df(spark, "pessoa", [_person(10)])
    got = {r.id_cliente: r for r in build_customers(cliente, pessoa, AS_OF).collect()}
    assert got[1].id_pessoa == 10 and got[1].cpf == "01234567890" and got[1].idade == 35
    assert got[1].endereco_completo == "Rua A, 10, , SP, 01000-000"
    for orphan in (2, 3):
        assert got[orphan].id_pessoa is None and got[orphan].idade is None and got[orphan].endereco_completo == ""


def test_repeated_person_rows_repeat_the_customer(spark):
    cliente = _df(spark, "cliente", [(1, 10)])
    pessoa = _df(spark, "pessoa", [_person(10), _person(10)])
    assert build_customers(cliente, pessoa, AS_OF).count() == 2


def test_broker_selling_for_two_insurers_gives_two_rows(spark):
    corretor = _df(spark, "corretor", [(1, 10), (2, 10), (3, 77)])
    pessoa = _df(spark, "pessoa", [_person(10, born=None)])
    got = sorted((r.id_seguradora, r.id_pessoa, r.idade) for r in build_brokers(corretor, pessoa, AS_OF).collect())
    assert got == [(1, 10, None), (2, 10, None), (3, None, None)]


def test_property_keeps_its_own_keys_and_punctuated_tax_ids(spark):
    imovel = _df(spark, "imovel", [
        (1, "Casa", Decimal("100.005"), Decimal("250000.125"), None, 1, 5, None, None, None, None, None, None),
        (2, "casa", Decimal("-1.005"), Decimal("99999999999999.999"), "d", 9, 6, "R", 1, "B", "C", "sp ", "1"),
    ])
    cliente = _df(spark, "cliente", [(5, 10)])
    pessoa = _df(spark, "pessoa", [_person(10)])
    seguradora = _df(spark, "seguradora", [(1, "Seg", "12.345.678/0001-90", "Seg S.A.", None, None,
                                            None, None, None, None, None, None)])
    got = {r.id_imovel: r for r in build_properties(imovel, cliente, pessoa, seguradora).collect()}
    assert got[1].cpf == "012.345.678-90" and got[1].cnpj == "12.345.678/0001-90"
    assert got[1].area == Decimal("100.01") and got[1].valor == Decimal("250000.13") and got[1].endereco_completo == ""
    assert got[2].imovel_id_cliente == 6 and got[2].nome_cliente is None and got[2].imovel_id_seguradora == 9
    assert got[2].area == Decimal("-1.01") and got[2].valor is None


def test_policy_terms_and_covers(spark):
    d = dt.date(2024, 1, 10)
    apolice = _df(spark, "apolice", [
        (1, 1, 1, 1, d, d - dt.timedelta(days=1), Decimal("-0.01")),
        (2, 1, 1, 1, d, d, Decimal("0")),
        (3, 1, 1, 1, None, d, Decimal("1.005")),
        (4, 1, 1, 1, d, None, Decimal("100000000.00")),
        (4, 1, 1, 1, d, None, Decimal("100000000.00")),
    ])
    got = [(r.id_apolice, r.data_fim, r.valor_cobertura) for r in build_policies(apolice).orderBy("id_apolice").collect()]
    assert got == [(1, None, None), (2, d, Decimal("0.00")), (3, d, Decimal("1.01")), (4, None, None), (4, None, None)]
    once = build_policies(apolice)
    assert sorted(build_policies(once).collect()) == sorted(once.collect())
