"""Sale-level models and reports: classification, delinquency and development summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lotwise.config import DEFAULT, SENTINEL_DATE, Settings
from lotwise.functions.columns import money

# Sale type labels by the sale-type code (a missing code reads '1').
SALE_TYPE_LABELS = {
    "1": "Venda Normal",
    "7": "Venda Normal",
    "2": "Desmembramento",
    "3": "Unificação",
    "4": "Troca de Lote",
    "5": "Troca de Lote",
    "6": "Doação",
    "8": "Parceria (Permuta)",
}
OTHER_SALE_TYPE = "Outros Fins"

BALANCE_MEASURES = (
    "valor_recebido", "valor_a_receber", "valor_em_atraso", "parcelas_em_atraso",
    "recebido_a_vista", "valor_em_atraso_financeiro", "valor_em_atraso_permuta",
)


def sale_type_label(tipven) -> F.Column:
    expr = None
    for code, label in SALE_TYPE_LABELS.items():
        cond = tipven == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(OTHER_SALE_TYPE))


def sales(
    landed_sales: DataFrame,
    balances: DataFrame,
    settings: Settings = DEFAULT,
    statuses: DataFrame | None = None,
    cancellations: DataFrame | None = None,
) -> DataFrame:
    """Every landed sale with type label, balances, status flags, pay-off class and delinquency.

    ``statuses`` (cod_sit_venda, dsc_sit_venda) labels the status and
    ``cancellations`` (numvenda, codmotivodistrato) gives the reason of a
    cancelled sale; without them the label is NULL and the reason 0.
    """
    df = landed_sales.join(balances, ["codcoligada", "num_venda"], "left")
    if statuses is not None:
        df = df.join(statuses.select("cod_sit_venda", "dsc_sit_venda"), "cod_sit_venda", "left")
    else:
        df = df.withColumn("dsc_sit_venda", F.lit(None).cast("string"))
    if cancellations is not None:
        reasons = cancellations.select(F.col("numvenda").alias("num_venda"), F.col("codmotivodistrato").alias("_motivo"))
        df = df.join(reasons, "num_venda", "left")
    else:
        df = df.withColumn("_motivo", F.lit(None).cast("int"))
    tipven = F.coalesce(F.col("tipven"), F.lit("1"))
    status = F.col("cod_sit_venda")
    last = F.col("data_ultimo_pagamento")
    a_vista = (
        F.when(F.col("dat_quit").isNull(), F.lit("Não"))
        .when((F.datediff("dat_quit", "dat_venda") <= settings.upfront_payoff_days) | (F.col("quantidade_parcelas") <= 1), F.lit("Sim"))
        .otherwise(F.lit("ND"))
    )
    measures = {
        m: (F.coalesce(F.col(m), F.lit(0)).cast("bigint") if m == "parcelas_em_atraso" else money(F.coalesce(F.col(m), F.lit(0))))
        for m in BALANCE_MEASURES
    }
    return df.select(
        "num_venda", "codcoligada", "num_cont", "cod_pess_empr", "dat_venda", "dat_cancela", "dat_quit",
        "codcfo", "cod_sit_venda", "cod_mod_venda", "dsc_sit_venda",
        tipven.alias("tipven"),
        F.coalesce(F.col("cod_mod_venda"), F.lit(0)).alias("modalidade_id"),
        sale_type_label(tipven).alias("dsc_tipo_venda"),
        F.when(status >= 60, F.coalesce(F.col("_motivo"), F.lit(0))).otherwise(F.lit(0)).cast("int").alias("motivo_distrato_id"),
        *[measures[m].alias(m) for m in BALANCE_MEASURES],
        "parcelas_fixas",
        "juros_fixos",
        F.when(last == F.lit(SENTINEL_DATE), F.lit(None)).otherwise(last).alias("data_ultimo_pagamento"),
        (status == 40).alias("venda_ativa"),
        (status == 50).alias("venda_quitada"),
        (status >= 60).alias("venda_distratada"),
        a_vista.alias("venda_a_vista"),
        F.when(F.coalesce(F.col("valor_em_atraso"), F.lit(0)) > 0, F.lit("Inadimplente")).otherwise(F.lit("Adimplente")).alias("situacao_financeira"),
    )


def overdue_by_development(sale_rows: DataFrame) -> DataFrame:
    """Overdue and open amounts per development, counting each sale once."""
    def total(c: str) -> F.Column:
        return money(F.sum(c)).alias(c)

    return sale_rows.groupBy("cod_pess_empr").agg(
        F.count(F.lit(1)).alias("sales"),
        F.count_if(F.col("valor_em_atraso") > 0).alias("overdue_sales"),
        total("valor_em_atraso"),
        total("valor_em_atraso_financeiro"),
        total("valor_em_atraso_permuta"),
        total("valor_a_receber"),
    )


def top_overdue_sales(sale_rows: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` sales with the largest overdue amount, ranked 1..n.

    ``orderBy(...).limit(n)`` runs as a per-partition top-n followed by one
    merge of at most n rows per partition.
    """
    top = (
        sale_rows.filter(F.col("valor_em_atraso") > 0)
        .select("num_venda", "codcoligada", "cod_pess_empr", "codcfo", "valor_em_atraso", "parcelas_em_atraso")
        .orderBy(F.col("valor_em_atraso").desc(), F.col("num_venda").asc())
        .limit(n)
    )
    rank = F.row_number().over(Window.orderBy(F.col("valor_em_atraso").desc(), F.col("num_venda").asc()))
    return top.select(rank.cast("int").alias("rank"), *top.columns)


def cancellation_rate_by_development(landed_sales: DataFrame) -> DataFrame:
    """Share of non-draft sales cancelled, per development and year of sale."""
    counted = F.col("cod_sit_venda").isNotNull() & (F.col("cod_sit_venda") != 10)
    agg = landed_sales.groupBy("cod_pess_empr", F.year("dat_venda").alias("year")).agg(
        F.count_if(counted).alias("sales"),
        F.count_if(counted & (F.col("cod_sit_venda") >= 60)).alias("cancelled"),
    )
    return agg.select(
        "cod_pess_empr",
        F.col("year").cast("int").alias("year"),
        "sales",
        "cancelled",
        F.when(F.col("sales") > 0, F.col("cancelled") / F.col("sales")).cast("double").alias("rate"),
    )


def approx_distinct_buyers_by_development(landed_sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buyers per development, from mergeable HyperLogLog++ sketches."""
    return landed_sales.groupBy("cod_pess_empr").agg(
        F.approx_count_distinct("codcfo", rsd).cast("bigint").alias("buyers")
    )


# Reference SQL for DuckDB over the raw extracts (registered as views under their
# names).  Placeholders in braces are filled from the settings; names such as
# ``l_flan`` or ``sv`` are the statements above or in sibling modules, joined into
# one statement by ``lotwise.plans.oracles``.

# Every landed sale with labels, balances, flags and delinquency.
SALES_SQL = """
SELECT v.num_venda, v.codcoligada, v.num_cont, v.cod_pess_empr, v.dat_venda, v.dat_cancela, v.dat_quit,
       v.codcfo, v.cod_sit_venda, v.cod_mod_venda, CAST(NULL AS VARCHAR) AS dsc_sit_venda,
       coalesce(v.tipven, '1') AS tipven, CAST(coalesce(v.cod_mod_venda, 0) AS INTEGER) AS modalidade_id,
       CASE WHEN coalesce(v.tipven, '1') IN ('1', '7') THEN 'Venda Normal'
            WHEN coalesce(v.tipven, '1') = '2' THEN 'Desmembramento'
            WHEN coalesce(v.tipven, '1') = '3' THEN 'Unificação'
            WHEN coalesce(v.tipven, '1') IN ('4', '5') THEN 'Troca de Lote'
            WHEN coalesce(v.tipven, '1') = '6' THEN 'Doação'
            WHEN coalesce(v.tipven, '1') = '8' THEN 'Parceria (Permuta)'
            ELSE 'Outros Fins' END AS dsc_tipo_venda,
       CAST(0 AS INTEGER) AS motivo_distrato_id,
       CAST(coalesce(sb.valor_recebido, 0) AS DECIMAL(38,4)) AS valor_recebido,
       CAST(coalesce(sb.valor_a_receber, 0) AS DECIMAL(38,4)) AS valor_a_receber,
       CAST(coalesce(sb.valor_em_atraso, 0) AS DECIMAL(38,4)) AS valor_em_atraso,
       CAST(coalesce(sb.parcelas_em_atraso, 0) AS BIGINT) AS parcelas_em_atraso,
       CAST(coalesce(sb.recebido_a_vista, 0) AS DECIMAL(38,4)) AS recebido_a_vista,
       CAST(coalesce(sb.valor_em_atraso_financeiro, 0) AS DECIMAL(38,4)) AS valor_em_atraso_financeiro,
       CAST(coalesce(sb.valor_em_atraso_permuta, 0) AS DECIMAL(38,4)) AS valor_em_atraso_permuta,
       sb.parcelas_fixas, sb.juros_fixos,
       CASE WHEN sb.data_ultimo_pagamento = DATE '1900-01-01' THEN NULL ELSE sb.data_ultimo_pagamento END
            AS data_ultimo_pagamento,
       v.cod_sit_venda = 40 AS venda_ativa, v.cod_sit_venda = 50 AS venda_quitada,
       v.cod_sit_venda >= 60 AS venda_distratada,
       CASE WHEN v.dat_quit IS NULL THEN 'Não'
            WHEN (v.dat_quit - v.dat_venda) <= {upfront_payoff_days} OR sb.quantidade_parcelas <= 1
            THEN 'Sim' ELSE 'ND' END AS venda_a_vista,
       CASE WHEN coalesce(sb.valor_em_atraso, 0) > 0 THEN 'Inadimplente' ELSE 'Adimplente' END
            AS situacao_financeira
FROM l_xvenda v LEFT JOIN sb ON sb.codcoligada = v.codcoligada AND sb.num_venda = v.num_venda
"""


# Overdue amounts and sales per development (from sales).
OVERDUE_BY_DEVELOPMENT_SQL = """
SELECT cod_pess_empr, count(*) AS sales, count(*) FILTER (WHERE valor_em_atraso > 0) AS overdue_sales,
       CAST(sum(valor_em_atraso) AS DECIMAL(38,4)) AS valor_em_atraso,
       CAST(sum(valor_em_atraso_financeiro) AS DECIMAL(38,4)) AS valor_em_atraso_financeiro,
       CAST(sum(valor_em_atraso_permuta) AS DECIMAL(38,4)) AS valor_em_atraso_permuta,
       CAST(sum(valor_a_receber) AS DECIMAL(38,4)) AS valor_a_receber
FROM sales GROUP BY cod_pess_empr
"""


# The twenty sales with the largest overdue amount (from sales).
TOP_OVERDUE_SALES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY valor_em_atraso DESC, num_venda) AS INTEGER) AS rank,
       num_venda, codcoligada, cod_pess_empr, codcfo, valor_em_atraso, parcelas_em_atraso
FROM sales WHERE valor_em_atraso > 0 ORDER BY valor_em_atraso DESC, num_venda LIMIT 20
"""


# Share of sales cancelled per development and year.
CANCELLATION_RATE_BY_DEVELOPMENT_SQL = """
SELECT cod_pess_empr, CAST(year(dat_venda) AS INTEGER) AS year,
       count(*) FILTER (WHERE cod_sit_venda IS NOT NULL AND cod_sit_venda <> 10) AS sales,
       count(*) FILTER (WHERE cod_sit_venda IS NOT NULL AND cod_sit_venda <> 10 AND cod_sit_venda >= 60)
           AS cancelled,
       CAST(CASE WHEN count(*) FILTER (WHERE cod_sit_venda IS NOT NULL AND cod_sit_venda <> 10) > 0
            THEN count(*) FILTER (WHERE cod_sit_venda IS NOT NULL AND cod_sit_venda <> 10
                                  AND cod_sit_venda >= 60)
                 / count(*) FILTER (WHERE cod_sit_venda IS NOT NULL AND cod_sit_venda <> 10)
            END AS DOUBLE) AS rate
FROM l_xvenda GROUP BY 1, 2
"""


# Sales with the reason from their cancellation record (from sales).
SALES_WITH_CANCELLATIONS_SQL = """
SELECT s.* REPLACE (CAST(CASE WHEN s.cod_sit_venda >= 60 THEN coalesce(d.codmotivodistrato, 0) ELSE 0 END AS INTEGER)
                    AS motivo_distrato_id)
FROM sales s LEFT JOIN (SELECT DISTINCT numvenda, codmotivodistrato FROM xdistrato) d ON d.numvenda = s.num_venda
"""
