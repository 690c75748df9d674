"""The money chain: settlement -> receivable or payable -> instalment -> sale balance.

``settlement_values`` recognises how much of each settlement counts as money
received, ``receivables`` and ``payables`` roll settlements up to ledger
entries, ``sale_instalments`` attaches entries to instalments, and
``sale_balances`` rolls instalments up to sales together with early receipts
and contract interest.  Children are always aggregated before they meet their
parent, so no join fans out, and each aggregate is keyed the way the next
join needs it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.config import DEFAULT, Settings
from lotwise.functions.columns import money, zero_if_null
from lotwise.operators.joins import salted_lookup_join

ENTRY_KEY = ["codcoligada", "idlan"]
SALE_KEY = ["codcoligada", "num_venda"]


def _charges() -> Column:
    return F.col("valormulta") + F.col("valorjuros") - F.col("valordesconto")


def settlement_values(
    settlements: DataFrame,
    cash_lines: DataFrame,
    settings: Settings = DEFAULT,
    hot_source: DataFrame | None = None,
    drop_repeats: bool = False,
) -> DataFrame:
    """Recognised receipt and effective date of each landed settlement.

    The settlement is matched to its cash line (company ``codcolxcx``, line
    ``idxcx``).  The date is the line's clearing date when a line matched.
    The value adds seven terms, each 0 unless its condition holds: the first
    four recognise the principal (paid amount less fine and interest, plus
    discount) for cleared lines, old uncleared lines, special accounts and
    matured custody; the last three add linked values, credit notes and
    financial losses.

    ``hot_source`` is any relation with the settlements' cash-line columns
    (for instance the raw rows before repeats are removed) on which the
    frequency of each cash line is counted cheaply.  ``drop_repeats`` values
    exact repeats of a settlement once.
    """
    joined = salted_lookup_join(
        settlements, _line_columns(cash_lines), ["codcolxcx", "idxcx"], ["codcolxcx", "idxcx"],
        rows_per_bucket=settings.hot_rows_per_bucket,
        hot_source=hot_source,
        drop_repeats=drop_repeats,
    )
    return value_settlements(joined, settings)


def _line_columns(cash_lines: DataFrame) -> DataFrame:
    """Cash-line columns the valuation needs, keyed like the settlement's reference."""
    return cash_lines.select(
        F.col("codcoligada").alias("codcolxcx"),
        "idxcx",
        F.lit(True).alias("cx_matched"),
        F.col("codcxa").alias("cx_codcxa"),
        F.col("compensado").alias("cx_compensado"),
        F.col("tipocustodia").alias("cx_tipocustodia"),
        F.col("data").alias("cx_data"),
        F.col("datacompensacao").alias("cx_datacompensacao"),
        F.col("datavencimento").alias("cx_datavencimento"),
    )


def value_settlements(joined: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Apply the valuation rule to settlements already joined to their cash line."""
    charges = _charges()
    principal = F.col("valorbaixa") - charges
    special = F.coalesce(F.col("cx_codcxa"), F.lit("")).isin(*settings.special_cash_accounts)
    cleared = F.col("cx_compensado") == 1
    uncleared = F.col("cx_compensado") == 0
    no_custody = F.col("cx_tipocustodia") == 0

    def term(cond: Column, amount: Column) -> Column:
        return F.when(cond, amount).otherwise(F.lit(0))

    credits = F.col("valornotacreditoadiantamento") + F.col("valordevolucao") + F.col("valornotacredito")
    valor = (
        term(cleared & no_custody & ~special, principal)
        + term(uncleared & no_custody & ~special & (F.col("cx_data") < F.lit(settings.uncleared_cutoff)), principal)
        + term(no_custody & special, principal)
        + term(cleared & (F.col("cx_tipocustodia") != 0) & (F.col("cx_datavencimento") <= F.lit(settings.as_of)), principal)
        + term(
            F.col("valorvinculado") > 0,
            F.col("valorvinculado") - F.when(F.col("valorbaixa") > 0, F.lit(0)).otherwise(charges),
        )
        + term(
            (F.col("valornotacreditoadiantamento") > 0) | (F.col("valordevolucao") > 0) | (F.col("valornotacredito") > 0),
            credits,
        )
        + term(
            (F.col("valorperdafinanceira") > 0) | ((F.col("valordesconto") > 0) & (F.col("valorbaixa") == 0)),
            F.col("valorperdafinanceira") - charges,
        )
    )
    data_baixa = F.when(F.col("cx_matched"), F.col("cx_datacompensacao")).otherwise(F.col("databaixa"))
    return joined.select(
        "codcoligada",
        "idlan",
        "idbaixa",
        F.coalesce(data_baixa, F.col("databaixa")).alias("data_baixa"),
        money(valor).alias("valor"),
    )


def received_by_day(values: DataFrame) -> DataFrame:
    """Recognised receipts per ledger entry and day, partitioned by entry.

    Whatever needs receipts of entries starts from these same rows and columns,
    so Spark values and shuffles the settlements once for all of it.
    """
    return values.repartition(*ENTRY_KEY).groupBy(*ENTRY_KEY, "data_baixa").agg(F.sum("valor").alias("valor"))


def received_by_entry(values: DataFrame) -> DataFrame:
    """Total recognised receipts per ledger entry."""
    return received_by_day(values).groupBy(*ENTRY_KEY).agg(F.sum("valor").alias("recebido"))


def components_by_entry(components: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Component total and barter flag per ledger entry, in one pass."""
    return components.groupBy(*ENTRY_KEY).agg(
        F.sum("valor").alias("componentes"),
        F.bool_or(F.col("codcompn").isin(*settings.barter_components)).alias("barter"),
    )


def receivables(
    ledger: DataFrame, components: DataFrame, values: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """Per receivable entry: barter flag, amount due, received and still open.

    The amount due depends on the document type and application code: entries
    with components add them to their operation values (rounded to cents),
    document type '9999' adds interest, and everything else uses the original
    value plus agreement surcharges.  An entry settled, cancelled or with a
    closing pending code has nothing open; otherwise open = due - received,
    which may be negative.
    """
    entries = ledger.filter(F.col("pagrec") == 1)
    df = entries.join(components_by_entry(components, settings), ENTRY_KEY, "left").join(
        received_by_entry(values), ENTRY_KEY, "left"
    )
    t = F.coalesce(F.col("codtdo"), F.lit(""))
    a = F.coalesce(F.col("codaplicacao"), F.lit(""))
    c = zero_if_null(F.col("componentes"))
    base = (
        F.col("valororiginal") + F.abs(F.col("valorop1")) + F.col("valoracrescimoacordo") + F.col("valorjurosacordo")
    )
    valor = (
        F.when(~t.isin("9999", "0102") & (a == "X") & (c > 0), F.round(F.abs(F.col("valorop1")) + F.abs(F.col("valorop3")) + c, 2))
        .when((t == "0102") & (a == "X") & (c > 0), F.round(F.col("valororiginal") + c, 2))
        .when(t != "9999", base)
        .otherwise(base + F.col("valorjuros"))
    )
    valor = money(valor)
    recebido = money(zero_if_null(F.col("recebido")))
    closed = F.col("statuslan").isin(1, 2) | F.col("baixapendente").isin(*settings.closing_pending_codes)
    return df.select(
        "codcoligada",
        "idlan",
        "statuslan",
        "codaplicacao",
        "codtdo",
        "datavencimento",
        F.when(F.coalesce(F.col("barter"), F.lit(False)), F.lit("Sim")).otherwise(F.lit("Não")).alias("permuta"),
        valor.alias("valor"),
        recebido.alias("valor_recebido"),
        money(F.when(closed, F.lit(0)).otherwise(valor - recebido)).alias("valor_aberto"),
    )


def payables(ledger: DataFrame, values: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per payable entry: amount due (signed operation value), paid and still open."""
    entries = ledger.filter(F.col("pagrec") == 2)
    df = entries.join(received_by_entry(values), ENTRY_KEY, "left")
    valor = money(
        F.col("valororiginal") + F.col("valorjuros") + F.col("valorop1") + F.col("valoracrescimoacordo")
        + F.col("valorjurosacordo") - F.col("valordesconto")
    )
    pago = money(zero_if_null(F.col("recebido")))
    return df.select(
        "codcoligada",
        "idlan",
        "statuslan",
        "codaplicacao",
        "codtdo",
        "datavencimento",
        valor.alias("valor"),
        pago.alias("valor_pago"),
        money(F.when(F.col("statuslan").isin(1, 2), F.lit(0)).otherwise(valor - pago)).alias("valor_aberto"),
    )


def sale_instalments(instalments: DataFrame, receivable: DataFrame) -> DataFrame:
    """Instalments with their receivable entry's status, due date, barter flag and amounts.

    The entry is found by the instalment's ledger company ``codcollan``;
    instalments whose entry is a payable or absent drop.
    """
    rec = receivable.withColumnRenamed("codcoligada", "codcollan").drop("codaplicacao")
    return instalments.join(rec, ["codcollan", "idlan"], "inner").select(
        "codcoligada", "numvenda", "codgrupo", "numparc", "codtipoparc", "numnotapromissoria", "idlan",
        "statuslan", "codtdo", "datavencimento", "permuta", "valor", "valor_recebido", "valor_aberto",
    )


def _sales_key(sales: DataFrame) -> DataFrame:
    return sales.select("codcoligada", F.col("num_venda").alias("numvenda"), "dat_venda")


def _of_known_sales(totals: DataFrame, sales: DataFrame) -> DataFrame:
    """Totals per sale, of landed sales only.

    An inner join to distinct keys stays above the totals, while Spark would move
    a semi join down to the instalments and shuffle them once more for it.
    """
    return totals.join(_sales_key(sales).drop("dat_venda").distinct(), ["codcoligada", "numvenda"], "inner")


def early_receipts(
    sales: DataFrame, instalments: DataFrame, values: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """Per sale: receipts within the early window of the sale date, and the last payment date.

    Settlements are found by the instalment's own company and entry id.  Only
    money instalments count towards the early receipts; any settlement, even
    one worth 0, counts for the last payment date.  Sales come last, as the
    totals need the rows partitioned by sale.
    """
    inst = instalments.select("codcoligada", "numvenda", "codtipoparc", "idlan")
    df = inst.join(received_by_day(values), ENTRY_KEY, "inner").join(
        _sales_key(sales), ["codcoligada", "numvenda"], "inner"
    )
    window_end = F.date_add(F.col("dat_venda"), settings.early_receipt_days)
    early = (
        F.col("data_baixa").between(F.col("dat_venda"), window_end)
        & ~F.col("codtipoparc").isin(*settings.barter_instalment_types)
    )
    return df.groupBy(F.col("codcoligada"), F.col("numvenda").alias("num_venda")).agg(
        money(F.coalesce(F.sum(F.when(early, F.col("valor")).otherwise(F.lit(0))), F.lit(0))).alias("recebido_a_vista"),
        F.max("data_baixa").alias("data_ultimo_pagamento"),
    )


def contract_interest(
    sales: DataFrame,
    instalments: DataFrame,
    ledger: DataFrame,
    rules: DataFrame,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Per sale: yearly interest of its current payment plan and whether instalments are fixed.

    The current plan is the highest plan number among the sale's regular
    instalments whose entry has no closing pending code.  The monthly rate is
    the largest interest-component rate of that plan.  ``ledger`` may hold
    repeats.  Instalments of all kinds are read, since the balances need them as well.
    """
    open_entries = ledger.filter(~F.col("baixapendente").isin(*settings.closing_pending_codes)).select(
        F.col("codcoligada").alias("codcollan"), "idlan"
    ).distinct()
    newest = (
        instalments.join(open_entries, ["codcollan", "idlan"], "inner")
        .groupBy("codcoligada", "numvenda")
        .agg(F.max(F.when(F.col("codtipoparc") == 2, F.col("codgrupo"))).alias("cod_grupo"))
    )
    plans = _of_known_sales(newest, sales).select(F.col("numvenda").alias("num_venda"), "cod_grupo")
    df = rules.join(plans, ["num_venda", "cod_grupo"], "inner")
    agg = df.groupBy("num_venda").agg(
        F.max(F.when(F.col("cod_compn") == 3, F.col("vr_tx_per")).otherwise(F.lit(0))).alias("rate"),
        F.bool_or(F.col("cod_compn").isin(3, 4)).alias("indexed"),
    )
    return agg.select(
        "num_venda",
        money(F.col("rate") * 12).alias("juros_fixos"),
        F.when(F.col("indexed") & (F.col("rate") > 0), F.lit("Não")).otherwise(F.lit("Sim")).alias("parcelas_fixas"),
    )


def sale_balances(
    sales: DataFrame,
    instalments: DataFrame,
    early: DataFrame,
    interest: DataFrame,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Per sale: instalment count, received, open and overdue amounts, early receipts and interest.

    Overdue means due strictly before ``as_of``; the 1900-01-01 placeholder
    due date is therefore always overdue.  Overdue amounts are split by the
    barter flag of the instalment's entry.
    """
    # Plain instalments are narrower than partial totals, of which few would combine before the shuffle.
    inst = instalments.filter(F.col("statuslan") != 2).repartition("codcoligada", "numvenda")
    overdue = F.col("datavencimento") < F.lit(settings.as_of)
    aberto = zero_if_null(F.col("valor_aberto"))

    def total(c: Column) -> Column:
        return money(F.coalesce(F.sum(c), F.lit(0)))

    totals = inst.groupBy("codcoligada", "numvenda").agg(
        F.count(F.lit(1)).alias("quantidade_parcelas"),
        total(zero_if_null(F.col("valor_recebido"))).alias("valor_recebido"),
        total(aberto).alias("valor_a_receber"),
        total(F.when(overdue, aberto).otherwise(F.lit(0))).alias("valor_em_atraso"),
        F.count_if(overdue & (aberto > 0)).alias("parcelas_em_atraso"),
        total(F.when(overdue & (F.col("permuta") == "Não"), aberto).otherwise(F.lit(0))).alias("valor_em_atraso_financeiro"),
        total(F.when(overdue & (F.col("permuta") == "Sim"), aberto).otherwise(F.lit(0))).alias("valor_em_atraso_permuta"),
    )
    agg = _of_known_sales(totals, sales).withColumnRenamed("numvenda", "num_venda")
    df = agg.join(early, SALE_KEY, "left").join(interest, "num_venda", "left")
    return df.select(
        "codcoligada",
        "num_venda",
        "quantidade_parcelas",
        "valor_recebido",
        "valor_a_receber",
        "valor_em_atraso",
        "parcelas_em_atraso",
        "valor_em_atraso_financeiro",
        "valor_em_atraso_permuta",
        money(F.coalesce(F.col("recebido_a_vista"), F.lit(0))).alias("recebido_a_vista"),
        "data_ultimo_pagamento",
        F.coalesce(F.col("parcelas_fixas"), F.lit("Sim")).alias("parcelas_fixas"),
        money(F.coalesce(F.col("juros_fixos"), F.lit(0))).alias("juros_fixos"),
    )


# Reference SQL for DuckDB over the raw extracts (registered as views under their
# names).  Placeholders in braces are filled from the settings; names such as
# ``l_flan`` or ``sv`` are the statements above or in sibling modules, joined into
# one statement by ``lotwise.plans.oracles``.

# Recognised receipt and effective date of each landed settlement against {cash_lines}.
SETTLEMENT_VALUES_SQL = """
SELECT b.codcoligada, b.idlan, b.idbaixa,
       CASE WHEN x.idxcx IS NOT NULL THEN x.datacompensacao ELSE b.databaixa END AS data_baixa,
       CAST(
         CASE WHEN x.compensado = 1 AND x.tipocustodia = 0 AND NOT (coalesce(x.codcxa, '') IN ({special_cash_accounts})) THEN (b.valorbaixa - (b.valormulta + b.valorjuros - b.valordesconto)) ELSE 0 END
       + CASE WHEN x.compensado = 0 AND x.tipocustodia = 0 AND NOT (coalesce(x.codcxa, '') IN ({special_cash_accounts}))
                   AND x.data < DATE '{uncleared_cutoff}' THEN (b.valorbaixa - (b.valormulta + b.valorjuros - b.valordesconto)) ELSE 0 END
       + CASE WHEN x.tipocustodia = 0 AND (coalesce(x.codcxa, '') IN ({special_cash_accounts})) THEN (b.valorbaixa - (b.valormulta + b.valorjuros - b.valordesconto)) ELSE 0 END
       + CASE WHEN x.compensado = 1 AND x.tipocustodia <> 0 AND x.datavencimento <= DATE '{as_of}'
              THEN (b.valorbaixa - (b.valormulta + b.valorjuros - b.valordesconto)) ELSE 0 END
       + CASE WHEN b.valorvinculado > 0
              THEN b.valorvinculado - CASE WHEN b.valorbaixa > 0 THEN 0 ELSE (b.valormulta + b.valorjuros - b.valordesconto) END ELSE 0 END
       + CASE WHEN b.valornotacreditoadiantamento > 0 OR b.valordevolucao > 0 OR b.valornotacredito > 0
              THEN b.valornotacreditoadiantamento + b.valordevolucao + b.valornotacredito ELSE 0 END
       + CASE WHEN b.valorperdafinanceira > 0 OR (b.valordesconto > 0 AND b.valorbaixa = 0)
              THEN b.valorperdafinanceira - (b.valormulta + b.valorjuros - b.valordesconto) ELSE 0 END
       AS DECIMAL(38,4)) AS valor
FROM l_flanbaixa b LEFT JOIN {cash_lines} x ON b.codcolxcx = x.codcoligada AND b.idxcx = x.idxcx
"""


# Component total and barter flag per ledger entry.
COMPONENTS_BY_ENTRY_SQL = """
SELECT codcoligada, idlan, sum(valor) AS c, bool_or(codcompn IN ({barter_components})) AS barter
FROM l_flanintegracao GROUP BY codcoligada, idlan
"""


# Recognised receipts per ledger entry (from sv).
RECEIVED_BY_ENTRY_SQL = """
SELECT codcoligada, idlan, sum(valor) AS r FROM sv GROUP BY codcoligada, idlan
"""


# Amount due and received per receivable entry.
RECEIVABLE_AMOUNTS_SQL = """
SELECT f.codcoligada, f.idlan, f.statuslan, f.codaplicacao, f.codtdo, f.datavencimento, f.baixapendente,
       CASE WHEN coalesce(comp.barter, false) THEN 'Sim' ELSE 'Não' END AS permuta,
       CAST(CASE
         WHEN coalesce(f.codtdo, '') NOT IN ('9999', '0102') AND coalesce(f.codaplicacao, '') = 'X' AND coalesce(comp.c, 0) > 0
           THEN round(abs(f.valorop1) + abs(f.valorop3) + coalesce(comp.c, 0), 2)
         WHEN coalesce(f.codtdo, '') = '0102' AND coalesce(f.codaplicacao, '') = 'X' AND coalesce(comp.c, 0) > 0 THEN round(f.valororiginal + coalesce(comp.c, 0), 2)
         WHEN coalesce(f.codtdo, '') <> '9999' THEN (f.valororiginal + abs(f.valorop1) + f.valoracrescimoacordo + f.valorjurosacordo)
         ELSE (f.valororiginal + abs(f.valorop1) + f.valoracrescimoacordo + f.valorjurosacordo) + f.valorjuros END AS DECIMAL(38,4)) AS valor,
       CAST(coalesce(recv.r, 0) AS DECIMAL(38,4)) AS valor_recebido
FROM l_flan f LEFT JOIN comp USING (codcoligada, idlan) LEFT JOIN recv USING (codcoligada, idlan)
WHERE f.pagrec = 1
"""


# Receivables with the amount still open.
RECEIVABLES_SQL = """
SELECT codcoligada, idlan, statuslan, codaplicacao, codtdo, datavencimento, permuta, valor, valor_recebido,
       CAST(CASE WHEN statuslan IN (1, 2) OR baixapendente IN ({closing_pending_codes}) THEN 0
            ELSE valor - valor_recebido END AS DECIMAL(38,4)) AS valor_aberto
FROM rec0
"""


# Amount due and paid per payable entry.
PAYABLE_AMOUNTS_SQL = """
SELECT f.codcoligada, f.idlan, f.statuslan, f.codaplicacao, f.codtdo, f.datavencimento,
       CAST(f.valororiginal + f.valorjuros + f.valorop1 + f.valoracrescimoacordo + f.valorjurosacordo
            - f.valordesconto AS DECIMAL(38,4)) AS valor,
       CAST(coalesce(recv.r, 0) AS DECIMAL(38,4)) AS valor_pago
FROM l_flan f LEFT JOIN recv USING (codcoligada, idlan) WHERE f.pagrec = 2
"""


# Payables with the amount still open (from pay).
PAYABLES_SQL = """
SELECT *, CAST(CASE WHEN statuslan IN (1, 2) THEN 0 ELSE valor - valor_pago END AS DECIMAL(38,4)) AS valor_aberto
FROM pay
"""


# Instalments with their receivable entry's amounts.
SALE_INSTALMENTS_SQL = """
SELECT p.codcoligada, p.numvenda, p.codgrupo, p.numparc, p.codtipoparc, p.numnotapromissoria, p.idlan,
       r.statuslan, r.codtdo, r.datavencimento, r.permuta, r.valor, r.valor_recebido, r.valor_aberto
FROM l_xvendaparcela p JOIN rec r ON r.codcoligada = p.codcollan AND r.idlan = p.idlan
"""


# Per sale: receipts in the early window and the last settlement date.
EARLY_RECEIPTS_SQL = """
SELECT v.codcoligada, v.num_venda,
       CAST(coalesce(sum(CASE WHEN sv.data_baixa BETWEEN v.dat_venda
                                   AND CAST(v.dat_venda + INTERVAL {early_receipt_days} DAY AS DATE)
                              AND i.codtipoparc NOT IN ({barter_instalment_types})
                         THEN sv.valor ELSE 0 END), 0) AS DECIMAL(38,4)) AS recebido_a_vista,
       max(sv.data_baixa) AS data_ultimo_pagamento
FROM l_xvenda v
JOIN si i ON i.codcoligada = v.codcoligada AND i.numvenda = v.num_venda
JOIN sv ON sv.codcoligada = i.codcoligada AND sv.idlan = i.idlan
GROUP BY v.codcoligada, v.num_venda
"""


# Per sale: the current payment plan (highest group of regular instalments).
CURRENT_PAYMENT_PLAN_SQL = """
SELECT p.numvenda AS num_venda, max(p.codgrupo) AS cod_grupo
FROM l_xvendaparcela p JOIN l_xvenda v ON v.codcoligada = p.codcoligada AND v.num_venda = p.numvenda
WHERE p.codtipoparc = 2
  AND EXISTS (SELECT 1 FROM l_flan f WHERE f.codcoligada = p.codcollan AND f.idlan = p.idlan
              AND f.baixapendente NOT IN ({closing_pending_codes}))
GROUP BY p.codcoligada, p.numvenda
"""


# Per sale: yearly interest of the current plan and whether instalments are fixed.
CONTRACT_INTEREST_SQL = """
SELECT r.num_venda, CAST(max(CASE WHEN r.cod_compn = 3 THEN r.vr_tx_per ELSE 0 END) * 12 AS DECIMAL(38,4)) AS juros_fixos,
       CASE WHEN bool_or(r.cod_compn IN (3, 4)) AND max(CASE WHEN r.cod_compn = 3 THEN r.vr_tx_per ELSE 0 END) > 0 THEN 'Não' ELSE 'Sim' END AS parcelas_fixas
FROM l_xregracomponentevenda r JOIN plan p ON p.num_venda = r.num_venda AND p.cod_grupo = r.cod_grupo
GROUP BY r.num_venda
"""


# Per sale: instalment count, received, open and overdue amounts.
SALE_BALANCE_TOTALS_SQL = """
SELECT v.codcoligada, v.num_venda, count(*) AS quantidade_parcelas,
       CAST(sum(coalesce(i.valor_recebido, 0)) AS DECIMAL(38,4)) AS valor_recebido,
       CAST(sum(coalesce(i.valor_aberto, 0)) AS DECIMAL(38,4)) AS valor_a_receber,
       CAST(sum(CASE WHEN i.datavencimento < DATE '{as_of}' THEN coalesce(i.valor_aberto, 0) ELSE 0 END)
            AS DECIMAL(38,4)) AS valor_em_atraso,
       count(*) FILTER (WHERE i.datavencimento < DATE '{as_of}' AND coalesce(i.valor_aberto, 0) > 0)
            AS parcelas_em_atraso,
       CAST(sum(CASE WHEN i.datavencimento < DATE '{as_of}' AND i.permuta = 'Não'
                     THEN coalesce(i.valor_aberto, 0) ELSE 0 END) AS DECIMAL(38,4)) AS valor_em_atraso_financeiro,
       CAST(sum(CASE WHEN i.datavencimento < DATE '{as_of}' AND i.permuta = 'Sim'
                     THEN coalesce(i.valor_aberto, 0) ELSE 0 END) AS DECIMAL(38,4)) AS valor_em_atraso_permuta
FROM l_xvenda v JOIN si i ON i.codcoligada = v.codcoligada AND i.numvenda = v.num_venda
WHERE i.statuslan <> 2
GROUP BY v.codcoligada, v.num_venda
"""


# Per sale: balances with early receipts and contract interest.
SALE_BALANCES_SQL = """
SELECT sb0.*, CAST(coalesce(er.recebido_a_vista, 0) AS DECIMAL(38,4)) AS recebido_a_vista,
       er.data_ultimo_pagamento, coalesce(ci.parcelas_fixas, 'Sim') AS parcelas_fixas,
       CAST(coalesce(ci.juros_fixos, 0) AS DECIMAL(38,4)) AS juros_fixos
FROM sb0 LEFT JOIN er USING (codcoligada, num_venda) LEFT JOIN ci USING (num_venda)
"""
