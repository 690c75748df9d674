"""Hand-derived cases of the settlement, receivable and payable rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from lotwise.config import Settings
from lotwise.plans import extract, ledger
from tests.frames import d, frame

AS_OF = dt.date(2020, 10, 1)
SETTINGS = Settings(as_of=AS_OF)

SETTLEMENT = dict(codcoligada=1, status=0, valorbaixa=110, valormulta=4, valorjuros=8, valordesconto=2,
                  valorvinculado=0, valornotacreditoadiantamento=0, valordevolucao=0, valornotacredito=0,
                  valorperdafinanceira=0, databaixa=d("2020-01-05"))
LINE = dict(codcoligada=1, codcolcxa=1, codcxa="0001", tipo=1, compensado=1, reconciliado=1, tipocustodia=0,
            valor=100, data=d("2020-01-05"), datacompensacao=d("2020-01-06"), datavencimento=d("2020-01-06"))

# (case id, cash line changes or None for no line, settlement changes, expected value or None for no row)
CASES = [
    (1, {}, {}, 100),
    (2, {"compensado": 0, "data": d("2015-12-31")}, {}, 100),
    (3, {"compensado": 0, "data": d("2016-01-01")}, {}, 0),
    (4, {"compensado": 0, "codcxa": "0013"}, {}, 100),
    (5, {"tipocustodia": 1, "datavencimento": d("2020-10-01")}, {}, 100),
    (6, {"tipocustodia": 1, "datavencimento": d("2020-10-02")}, {}, 0),
    (7, None, {}, 0),
    (8, None, {"valorvinculado": 50}, 50),
    (9, None, {"valorvinculado": 50, "valorbaixa": 0}, 30),
    (10, None, {"valornotacreditoadiantamento": 1, "valordevolucao": 2, "valornotacredito": 3}, 6),
    (11, None, {"valorperdafinanceira": 30}, 20),
    (12, {}, {"valordesconto": 25, "valorbaixa": 0, "valormulta": 0, "valorjuros": 0}, 50),
    (13, {}, {"status": 1}, None),
]


@pytest.fixture(scope="module")
def valued(spark):
    settlements, lines = [], []
    for case, line, change, _ in CASES:
        row = {**SETTLEMENT, "idlan": case, "idbaixa": 1, **change}
        if line is not None:
            lines.append({**LINE, "idxcx": case, **line})
            row.update(codcolxcx=1, idxcx=case)
        settlements.append(row)
    landed = extract.extract_settlements(frame(spark, "flanbaixa", settlements))
    all_lines = extract.cash_lines_all(frame(spark, "fxcx", lines))
    rows = ledger.settlement_values(landed, all_lines, SETTINGS).collect()
    return {r["idlan"]: r for r in rows}


@pytest.mark.parametrize("case,line,change,expected", CASES)
def test_settlement_terms(valued, case, line, change, expected):
    if expected is None:
        assert case not in valued
    else:
        assert valued[case]["valor"] == Decimal(expected)


def test_settlement_date_follows_cleared_line(valued):
    assert valued[1]["data_baixa"] == d("2020-01-06")
    assert valued[7]["data_baixa"] == d("2020-01-05")


ENTRY = dict(codcoligada=1, statuslan=0, datavencimento=d("2020-01-01"), valororiginal=1000, valorjuros=7,
             valordesconto=5, valorop1=-10, valorop3=-20, valoracrescimoacordo=3, valorjurosacordo=2, baixapendente=0)

# (idlan, pagrec, codtdo, codaplicacao, component total or None, expected amount due)
ENTRIES = [
    (1, 1, "0001", "X", "900.005", "930.01"),
    (2, 1, "0102", "X", "900.005", "1900.01"),
    (3, 1, "0001", "X", None, "1015"),
    (4, 1, "0001", "F", "900.005", "1015"),
    (5, 1, "9999", "X", "900.005", "1022"),
    (6, 1, None, "X", "900.005", "930.01"),
]


def _ledger(spark, extra=()):
    rows = [
        {**ENTRY, "idlan": i, "pagrec": p, "codtdo": t, "codaplicacao": a} for i, p, t, a, _, _ in ENTRIES
    ] + list(extra)
    comps = [
        {"codcoligada": 1, "idcampo": 1, "idlan": i, "codcompn": 1, "valor": c} for i, _, _, _, c, _ in ENTRIES if c
    ]
    flan = frame(spark, "flan", rows)
    return extract.extract_ledger(flan), extract.extract_ledger_components(frame(spark, "flanintegracao", comps), flan)


def test_receivable_amount_due(spark):
    flan, comps = _ledger(spark)
    empty = ledger.settlement_values(
        extract.extract_settlements(frame(spark, "flanbaixa", [])), extract.extract_cash_lines(frame(spark, "fxcx", []))
    )
    got = {r["idlan"]: r["valor"] for r in ledger.receivables(flan, comps, empty, SETTINGS).collect()}
    assert got == {i: Decimal(v) for i, _, _, _, _, v in ENTRIES}


def test_receivable_open_amount_may_be_negative_and_closes(spark):
    extra = [
        {**ENTRY, "idlan": 7, "pagrec": 1, "codtdo": "0001", "codaplicacao": "X", "statuslan": 1},
        {**ENTRY, "idlan": 8, "pagrec": 1, "codtdo": "0001", "codaplicacao": "X", "baixapendente": 8},
    ]
    flan, comps = _ledger(spark, extra)
    paid = [{**SETTLEMENT, "idlan": i, "idbaixa": 1, "valorbaixa": 1100, "valormulta": 0, "valorjuros": 0,
             "valordesconto": 0, "codcolxcx": 1, "idxcx": 1} for i in (3, 7, 8)]
    lines = [{**LINE, "idxcx": 1}]
    values = ledger.settlement_values(
        extract.extract_settlements(frame(spark, "flanbaixa", paid)), extract.extract_cash_lines(frame(spark, "fxcx", lines)), SETTINGS
    )
    got = {r["idlan"]: r for r in ledger.receivables(flan, comps, values, SETTINGS).collect()}
    assert got[3]["valor_recebido"] == Decimal(1100)
    assert got[3]["valor_aberto"] == Decimal(-85)
    assert got[7]["valor_aberto"] == 0
    assert got[8]["valor_aberto"] == 0


def test_payable_uses_signed_operation_value(spark):
    flan = extract.extract_ledger(frame(spark, "flan", [{**ENTRY, "idlan": 9, "pagrec": 2, "codtdo": "0001", "codaplicacao": "F"}]))
    empty = ledger.settlement_values(
        extract.extract_settlements(frame(spark, "flanbaixa", [])), extract.extract_cash_lines(frame(spark, "fxcx", []))
    )
    (row,) = ledger.payables(flan, empty, SETTINGS).collect()
    assert row["valor"] == Decimal(997)
    assert row["valor_aberto"] == Decimal(997)
