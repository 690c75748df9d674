"""Joins the reference SQL of the exact queries into runnable DuckDB statements.

Each query's reference SQL lives beside its Spark code as a top-level
constant named for what it computes (``RECEIVABLES_SQL`` in
``plans/ledger.py``, ``SALES_SQL`` in ``plans/sales.py``, ...).  Those
statements read the raw tables (registered as views under their own names)
and each other by short names: ``l_<table>`` for a landed table, ``sv`` for
settlement values, ``rec`` for receivables and so on.  This module fills the
placeholders from the settings and gathers the statements a query needs into
one ``WITH`` statement.  The tests run both the Spark job and the statement and
compare the rows, so a change to a job that alters its result is caught.
"""

from __future__ import annotations

from lotwise import warehouse
from lotwise.config import DEFAULT, Settings
from lotwise.functions.masking import COMPANY_FORMS, COMPANY_TRADES, FIRST_NAMES, SURNAMES
from lotwise.plans import extract, ledger, marts, parties, property, reports, sales, segment
from lotwise.streaming import receipts

def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _in(values) -> str:
    return ", ".join(_q(v) if isinstance(v, str) else str(v) for v in values)


def _clean(col: str) -> str:
    return f"replace(nullif({col}, ''), '''', ' ')"


def _list(words) -> str:
    return "[" + ", ".join(_q(w) for w in words) + "]"


def _pick(words, digest: str, slot: int) -> str:
    return f"{_list(words)}[(('0x' || substr({digest}, {1 + 8 * slot}, 8))::UBIGINT % {len(words)})::BIGINT + 1]"


def _mask(column: str, s: Settings) -> str:
    digest = f"sha256(concat_ws('|', {_q(s.mask_salt)}, {_q(column)}, CAST(codcoligada AS VARCHAR), codcfo))"
    person = f"concat_ws(' ', {_pick(FIRST_NAMES, digest, 0)}, {_pick(SURNAMES, digest, 1)}, {_pick(SURNAMES, digest, 2)})"
    company = (
        f"concat_ws(' ', {_pick(SURNAMES, digest, 3)}, {_pick(COMPANY_TRADES, digest, 4)}, "
        f"{_pick(COMPANY_FORMS, digest, 5)})"
    )
    return f"CASE WHEN pessoafisoujur = 'J' THEN {company} ELSE {person} END"


def _dev_label(s: Settings) -> str:
    whens = " ".join(f"WHEN {k} THEN {_q(v)}" for k, v in sorted(s.development_names.items()))
    return f"replace(nullif(CASE cod_pess_empr {whens} END, ''), '''', ' ')"


def params(s: Settings) -> dict[str, object]:
    """Values of the placeholders in the reference statements."""
    lo, hi = s.development_code_range
    return {
        "as_of": s.as_of,
        "uncleared_cutoff": s.uncleared_cutoff,
        "early_receipt_days": s.early_receipt_days,
        "upfront_payoff_days": s.upfront_payoff_days,
        "min_sale_value": s.min_sale_value,
        "excluded_development": s.excluded_development,
        "lot_description_length": s.lot_description_length,
        "special_cash_accounts": _in(s.special_cash_accounts),
        "barter_components": _in(s.barter_components),
        "barter_instalment_types": _in(s.barter_instalment_types),
        "closing_pending_codes": _in(s.closing_pending_codes),
        "development_code_min": lo,
        "development_code_max": hi,
        "development_code_exceptions": _in(s.development_code_exceptions),
        "broker_groups": _in(s.broker_groups),
        "manager_groups": _in(s.manager_groups),
        "sales_director": _q(s.sales_director),
        "excluded_customers": _in(s.excluded_customers),
        "masked_nome": _mask("nome", s),
        "masked_nomefantasia": _mask("nomefantasia", s),
        "development_name": _dev_label(s),
    }


# Named statements that other statements read, by the name they are read under.
NAMED = {
    "l_xempreendimento": extract.LANDED_DEVELOPMENTS_SQL,
    "l_fcfo": extract.LANDED_PARTIES_SQL,
    "l_xsubunidade": extract.LANDED_LOTS_SQL,
    "l_xvenda": extract.LANDED_SALES_SQL,
    "l_xitemvenda": extract.LANDED_SALE_ITEMS_SQL,
    "l_xvendedor": extract.LANDED_SELLERS_SQL,
    "l_xregracomponentevenda": extract.LANDED_INTEREST_RULES_SQL,
    "l_xvendaparcela": extract.LANDED_INSTALMENTS_SQL,
    "l_flan": extract.LANDED_LEDGER_SQL,
    "l_flanintegracao": extract.LANDED_LEDGER_COMPONENTS_SQL,
    "l_flanbaixa": extract.LANDED_SETTLEMENTS_SQL,
    "l_fxcx": extract.LANDED_CASH_LINES_SQL,
    "all_fxcx": extract.ALL_CASH_LINES_SQL,
    "comp": ledger.COMPONENTS_BY_ENTRY_SQL,
    "recv": ledger.RECEIVED_BY_ENTRY_SQL,
    "rec0": ledger.RECEIVABLE_AMOUNTS_SQL,
    "rec": ledger.RECEIVABLES_SQL,
    "pay": ledger.PAYABLE_AMOUNTS_SQL,
    "si": ledger.SALE_INSTALMENTS_SQL,
    "er": ledger.EARLY_RECEIPTS_SQL,
    "plan": ledger.CURRENT_PAYMENT_PLAN_SQL,
    "ci": ledger.CONTRACT_INTEREST_SQL,
    "sb0": ledger.SALE_BALANCE_TOTALS_SQL,
    "sb": ledger.SALE_BALANCES_SQL,
    "sales": sales.SALES_SQL,
    "devs": property.DEVELOPMENTS_SQL,
    "lots": property.LOTS_SQL,
    "items": property.SALE_ITEMS_SQL,
    "broker": parties.SALE_BROKER_SQL,
    "manager": parties.SALE_MANAGER_SQL,
    "managers": parties.MANAGERS_SQL,
    "fact": marts.FACT_SALES_SQL,
}


def named_statements(s: Settings) -> dict[str, str]:
    """Every named statement with its placeholders filled."""
    p = params(s)
    out = {name: sql.format(**p) for name, sql in NAMED.items()}
    out["sv"] = ledger.SETTLEMENT_VALUES_SQL.format(**p, cash_lines="l_fxcx")
    out["sv_all"] = ledger.SETTLEMENT_VALUES_SQL.format(**p, cash_lines="all_fxcx")
    return out


def _with(ctes: dict[str, str], names: list[str], body: str) -> str:
    if not names:
        return body
    return "WITH " + ",\n".join(f"{n} AS ({ctes[n]})" for n in names) + "\n" + body


LEDGER = ["l_flanbaixa", "l_fxcx", "sv", "l_flan", "l_flanintegracao", "comp", "recv", "rec0", "rec"]
SALES = LEDGER + ["l_xvendaparcela", "si", "l_xvenda", "er", "plan", "l_xregracomponentevenda", "ci", "sb0", "sb", "sales"]
PROPERTY = ["l_xempreendimento", "devs", "l_xsubunidade", "lots", "l_xitemvenda", "items"]
SELLERS = ["l_fcfo", "l_xvendedor", "broker", "manager"]
PAYABLES = ["l_flanbaixa", "l_fxcx", "sv", "l_flan", "recv", "pay"]
FACT = SALES + PROPERTY + SELLERS + ["fact"]

# Each query: the named statements it reads and its own statement.
QUERIES: dict[str, tuple[list[str], str]] = {
    "extract_developments": (["l_xempreendimento"], "SELECT * FROM l_xempreendimento"),
    "extract_parties": (["l_fcfo"], "SELECT * FROM l_fcfo"),
    "extract_lots": (["l_xsubunidade"], "SELECT * FROM l_xsubunidade"),
    "extract_sales": (["l_xvenda"], "SELECT * FROM l_xvenda"),
    "extract_sale_items": (["l_xitemvenda"], "SELECT * FROM l_xitemvenda"),
    "extract_sellers": (["l_xvendedor"], "SELECT * FROM l_xvendedor"),
    "extract_interest_rules": (["l_xregracomponentevenda"], "SELECT * FROM l_xregracomponentevenda"),
    "extract_instalments": (["l_xvendaparcela"], "SELECT * FROM l_xvendaparcela"),
    "extract_ledger": (["l_flan"], "SELECT * FROM l_flan"),
    "extract_ledger_components": (["l_flanintegracao"], "SELECT * FROM l_flanintegracao"),
    "extract_settlements": (["l_flanbaixa"], "SELECT * FROM l_flanbaixa"),
    "extract_cash_lines": (["l_fxcx"], "SELECT * FROM l_fxcx"),
    "interest_rules": (["l_xregracomponentevenda"], "SELECT * FROM l_xregracomponentevenda"),
    "cash_lines": (["l_fxcx"], "SELECT * FROM l_fxcx"),
    "settlement_values": (["l_flanbaixa", "l_fxcx", "sv"], "SELECT * FROM sv"),
    "settlement_values_all_lines": (["l_flanbaixa", "all_fxcx", "sv_all"], "SELECT * FROM sv_all"),
    "receivables": (LEDGER, "SELECT * FROM rec"),
    "payables": (PAYABLES, ledger.PAYABLES_SQL),
    "sale_instalments": (LEDGER + ["l_xvendaparcela", "si"], "SELECT * FROM si"),
    "early_receipts": (LEDGER + ["l_xvendaparcela", "si", "l_xvenda", "er"], "SELECT * FROM er"),
    "contract_interest": (
        ["l_flan", "l_xvendaparcela", "l_xvenda", "plan", "l_xregracomponentevenda", "ci"],
        "SELECT num_venda, juros_fixos, parcelas_fixas FROM ci",
    ),
    "sale_balances": (SALES[:-1], """
        SELECT codcoligada, num_venda, quantidade_parcelas, valor_recebido, valor_a_receber, valor_em_atraso,
               parcelas_em_atraso, valor_em_atraso_financeiro, valor_em_atraso_permuta, recebido_a_vista,
               data_ultimo_pagamento, parcelas_fixas, juros_fixos FROM sb"""),
    "sales": (SALES, "SELECT * FROM sales"),
    "sales_with_cancellations": (SALES, sales.SALES_WITH_CANCELLATIONS_SQL),
    "customer_purchases": ([], segment.CUSTOMER_PURCHASES_SQL),
    "lot_stock_by_development": (["l_xsubunidade"], reports.LOT_STOCK_BY_DEVELOPMENT_SQL),
    "cash_reconciliation": (["l_flanbaixa", "l_fxcx"], "SELECT * FROM (" + reports.CASH_RECONCILIATION_SQL + ")"),
    "overdue_by_development": (SALES, sales.OVERDUE_BY_DEVELOPMENT_SQL),
    "top_overdue_sales": (SALES, sales.TOP_OVERDUE_SALES_SQL),
    "monthly_receipts": (["l_flanbaixa", "l_fxcx", "sv"], reports.MONTHLY_RECEIPTS_SQL),
    "receivables_aging": (LEDGER, reports.RECEIVABLES_AGING_SQL),
    "receipts_forecast": (LEDGER + ["l_xvendaparcela", "si", "l_xvenda"], reports.RECEIPTS_FORECAST_SQL),
    "receipt_punctuality": (LEDGER, reports.RECEIPT_PUNCTUALITY_SQL),
    "aging_by_development": (LEDGER + ["l_xvendaparcela", "si", "l_xvenda"], reports.AGING_BY_DEVELOPMENT_SQL),
    "payables_open_by_company": (PAYABLES, reports.PAYABLES_OPEN_BY_COMPANY_SQL),
    "cancellation_rate_by_development": (["l_xvenda"], sales.CANCELLATION_RATE_BY_DEVELOPMENT_SQL),
    "developments": (["l_xempreendimento", "devs"], "SELECT * FROM devs"),
    "lots": (["l_xsubunidade", "lots"], "SELECT * FROM lots"),
    "sale_items": (PROPERTY, "SELECT * FROM items"),
    "sale_broker": (SELLERS, "SELECT * FROM broker"),
    "sale_manager": (SELLERS, "SELECT * FROM manager"),
    "managers": (SELLERS + ["managers"], "SELECT * FROM managers"),
    "dim_development": (["l_xempreendimento", "devs"], property.DIM_DEVELOPMENT_SQL),
    "dim_lot": (["l_xsubunidade", "lots"], property.DIM_LOT_SQL),
    "dim_manager": (SELLERS + ["managers"], parties.DIM_MANAGER_SQL),
    "fact_sales": (FACT, "SELECT * FROM fact"),
    "fact_orphan_keys": (FACT + ["managers"], marts.ORPHAN_KEYS_SQL),
    "collection_rate_by_development": (
        LEDGER + ["l_xvendaparcela", "l_xvenda"], reports.COLLECTION_RATE_BY_DEVELOPMENT_SQL
    ),
    "sale_vintages": (LEDGER + ["l_xvendaparcela", "l_xvenda"], reports.SALE_VINTAGES_SQL),
    "sales_by_development_month": (FACT, reports.SALES_BY_DEVELOPMENT_MONTH_SQL),
    "top_brokers_by_development": (["l_xvenda"] + SELLERS, reports.TOP_BROKERS_BY_DEVELOPMENT_SQL),
    "settlement_receipts_stream": (["l_flanbaixa", "l_fxcx", "sv"], receipts.SETTLEMENT_RECEIPTS_SQL),
    "cleared_cash_daily_stream": (["l_fxcx"], receipts.CLEARED_CASH_DAILY_SQL),
}


def statements(s: Settings = DEFAULT) -> dict[str, str]:
    """Reference SQL per query name, for the given settings."""
    ctes = named_statements(s)
    p = params(s)
    out = {name: _with(ctes, names, body.format(**p)) for name, (names, body) in QUERIES.items()}
    out["customer_features"] = segment.CUSTOMER_FEATURES_SQL.format(
        development_filter=f"AND v.cod_pess_empr <> {s.excluded_development}", **p
    )
    out["customer_features_study"] = segment.CUSTOMER_FEATURES_SQL.format(development_filter="", **p)
    out["null_counts"] = warehouse.NULL_COUNTS_SQL
    out["table_shape"] = warehouse.TABLE_SHAPE_SQL
    out["describe_table"] = warehouse.DESCRIBE_SETTLEMENTS_SQL
    return out


def all_sql(s: Settings = DEFAULT) -> dict[str, str]:
    """Every reference statement with the default settings."""
    return statements(s)
