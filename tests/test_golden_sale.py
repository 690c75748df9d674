"""One sale followed from its instalments to the sales fact, plus edge cases of the sale rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from lotwise.config import Settings
from lotwise.sources.landed import FrameTables
from lotwise.warehouse import Warehouse
from tests.frames import d, frame

SETTINGS = Settings(as_of=dt.date(2020, 10, 1))
ZERO_ENTRY = dict(codcoligada=1, pagrec=1, codtdo="0001", codaplicacao="F", valorjuros=0, valordesconto=0,
                  valoracrescimoacordo=0, valorjurosacordo=0, valorop1=0, valorop3=0, baixapendente=0)
PAYMENT = dict(codcoligada=1, idbaixa=1, status=0, valormulta=0, valorjuros=0, valordesconto=0, valorvinculado=0,
               valornotacreditoadiantamento=0, valordevolucao=0, valornotacredito=0, valorperdafinanceira=0,
               codcolxcx=1)
CLEARED = dict(codcoligada=1, codcolcxa=1, codcxa="0001", tipo=1, compensado=1, reconciliado=1, tipocustodia=0)


def _tables(spark, sales, instalments, entries, payments, lines, rules=(), sellers=(), parties=()):
    raw = {
        "xempreendimento": frame(spark, "xempreendimento", [{"cod_pess_empr": 3, "codcoligada": 1, "uf": "SP"}]),
        "xsubunidade": frame(spark, "xsubunidade", [
            {"cod_pess_empr": 3, "num_unid": "1", "num_sub_unid": n, "area": 200} for n in ("1", "2")]),
        "xvenda": frame(spark, "xvenda", sales),
        "xitemvenda": frame(spark, "xitemvenda", [
            {"num_venda": 100, "cod_pess_empr": 3, "num_unid": "1", "num_sub_unid": "1", "vr_item": 2000, "vr_desc": 100},
            {"num_venda": 100, "cod_pess_empr": 3, "num_unid": "1", "num_sub_unid": "2", "vr_item": 1100}]),
        "xvendaparcela": frame(spark, "xvendaparcela", instalments),
        "flan": frame(spark, "flan", entries),
        "flanbaixa": frame(spark, "flanbaixa", payments),
        "fxcx": frame(spark, "fxcx", lines),
        "xregracomponentevenda": frame(spark, "xregracomponentevenda", list(rules)),
        "xvendedor": frame(spark, "xvendedor", list(sellers)),
        "fcfo": frame(spark, "fcfo", list(parties)),
    }
    return Warehouse(FrameTables(spark, raw, SETTINGS), SETTINGS)


@pytest.fixture(scope="module")
def one_sale(spark):
    sale = dict(num_venda=100, codcoligada=1, num_cont=7, cod_pess_empr=3, dat_venda=d("2020-01-10"),
                codcfo="00000001", cod_sit_venda=40)
    inst = [dict(codcoligada=1, numvenda=100, codgrupo=1, numparc=n, codtipoparc=2, codcollan=1, idlan=100 + n)
            for n in (1, 2, 3)]
    entries = [
        {**ZERO_ENTRY, "idlan": 101, "statuslan": 1, "datavencimento": d("2020-01-15"), "valororiginal": 1000},
        {**ZERO_ENTRY, "idlan": 102, "statuslan": 0, "datavencimento": d("2020-09-30"), "valororiginal": 1000},
        {**ZERO_ENTRY, "idlan": 103, "statuslan": 0, "datavencimento": d("2020-10-01"), "valororiginal": 1000},
    ]
    payments = [
        {**PAYMENT, "idlan": 101, "databaixa": d("2020-01-20"), "valorbaixa": 1000, "idxcx": 1},
        {**PAYMENT, "idlan": 102, "databaixa": d("2020-09-01"), "valorbaixa": 400, "idxcx": 2},
    ]
    lines = [{**CLEARED, "idxcx": 1, "datacompensacao": d("2020-01-20")},
             {**CLEARED, "idxcx": 2, "datacompensacao": d("2020-09-01")}]
    rules = [dict(num_venda=100, cod_compn=3, cod_grupo=1, vr_tx_per=0.5)]
    return _tables(spark, [sale], inst, entries, payments, lines, rules)


def test_fact_has_one_row_per_lot_with_sale_values(one_sale):
    rows = sorted(one_sale.fact_sales.collect(), key=lambda r: r["lote_id"])
    assert [r["valor_venda"] for r in rows] == [Decimal(1900), Decimal(1100)]
    expected = dict(valor_recebido=1400, recebido_a_vista=1000, valor_a_receber=1600, valor_em_atraso=600,
                    valor_em_atraso_financeiro=600, valor_em_atraso_permuta=0, parcelas_em_atraso=1, juros_fixos=6)
    for r in rows:
        for k, v in expected.items():
            assert r[k] == v, k
        assert r["data_ultimo_pagamento"] == d("2020-09-01")
        assert r["parcelas_fixas"] == "Não"
        assert r["venda_a_vista"] == "Não"
        assert r["situacao_financeira"] == "Inadimplente"
        assert r["corretor_id"] == r["gerente_id"] == "00000000"
        assert r["tipo_venda"] == "Venda Normal"
        assert r["local_venda_id"] == "SP|"


def test_overdue_split_law(one_sale):
    for r in one_sale.sale_balances.collect():
        assert r["valor_em_atraso"] == r["valor_em_atraso_financeiro"] + r["valor_em_atraso_permuta"]


@pytest.mark.parametrize("payoff_days,expected", [(31, "Sim"), (32, "ND")])
def test_upfront_payoff_class(spark, payoff_days, expected):
    sale = dict(num_venda=100, codcoligada=1, cod_pess_empr=3, dat_venda=d("2020-01-10"), cod_sit_venda=50,
                dat_quit=d("2020-01-10") + dt.timedelta(days=payoff_days))
    inst = [dict(codcoligada=1, numvenda=100, codgrupo=1, numparc=n, codtipoparc=2, codcollan=1, idlan=100 + n)
            for n in (1, 2)]
    entries = [{**ZERO_ENTRY, "idlan": 100 + n, "statuslan": 1, "datavencimento": d("2020-02-01"),
                "valororiginal": 10} for n in (1, 2)]
    wh = _tables(spark, [sale], inst, entries, [], [])
    (row,) = wh.sales.collect()
    assert row["venda_a_vista"] == expected


def test_sale_without_instalments(spark):
    sale = dict(num_venda=100, codcoligada=1, cod_pess_empr=3, dat_venda=d("2020-01-10"), cod_sit_venda=40)
    wh = _tables(spark, [sale], [], [], [], [])
    (row,) = wh.sales.collect()
    assert row["valor_em_atraso"] == 0 and row["valor_a_receber"] == 0
    assert row["situacao_financeira"] == "Adimplente"
    assert row["juros_fixos"] is None and row["parcelas_fixas"] is None


def test_broker_and_manager_credit(spark):
    sale = dict(num_venda=100, codcoligada=1, cod_pess_empr=3, dat_venda=d("2020-01-10"), cod_sit_venda=40)
    parties = [dict(codcoligada=0, codcfo=c, grpven=g) for c, g in
               (("00000011", "1"), ("00000012", "1"), ("00000013", "3"), ("00008551", "3"))]
    sellers = [dict(codcoligada=1, num_venda=100, idvendedor=i, codcolcfo=0, codcfo=c) for i, c in
               ((1, "00000011"), (2, "00000012"), (3, "00000013"), (4, "00008551"))]
    wh = _tables(spark, [sale], [], [], [], [], sellers=sellers, parties=parties)
    (broker,) = wh.sale_broker.collect()
    (manager,) = wh.sale_manager.collect()
    assert (broker["idvendedor"], broker["codcfo"]) == (2, "00000012")
    assert (manager["idvendedor"], manager["codcfo"]) == (3, "00000013")
