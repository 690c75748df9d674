"""Operational reports built on the staging models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lotwise.config import SENTINEL_DATE
from lotwise.functions.columns import money, month_start
from lotwise.operators.joins import DEFAULT_ROWS_PER_BUCKET, salted_lookup_join


def monthly_receipts(values: DataFrame) -> DataFrame:
    """Money recognised per company and calendar month of settlement."""
    return values.groupBy("codcoligada", month_start("data_baixa").alias("month")).agg(
        F.count(F.lit(1)).alias("settlements"),
        money(F.sum("valor")).alias("valor"),
    )


AGING_BUCKETS = (
    (0, "not_due"),
    (30, "001-030"),
    (90, "031-090"),
    (180, "091-180"),
    (365, "181-365"),
)
AGING_BEYOND = "366+"


def aging_bucket(days) -> F.Column:
    expr = None
    for upper, label in AGING_BUCKETS:
        cond = days <= upper
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(AGING_BEYOND))


def receivables_aging(receivable: DataFrame, as_of: dt.date) -> DataFrame:
    """Open receivable amounts per company by days overdue on ``as_of``."""
    days = F.datediff(F.lit(as_of), F.col("datavencimento"))
    return (
        receivable.filter(F.col("valor_aberto") != 0)
        .groupBy("codcoligada", aging_bucket(days).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("entries"), money(F.sum("valor_aberto")).alias("valor_aberto"))
    )


def receipts_forecast(instalments: DataFrame, sales: DataFrame, as_of: dt.date) -> DataFrame:
    """Money still expected per company and month of due date, from open sale instalments.

    It takes the instalments the sale balances count (entry not cancelled,
    sale landed), so a company's months add up to its sales' amount still to
    receive and their ``valor_vencido`` (due strictly before ``as_of``) to
    its overdue amount.  The 1900-01-01 placeholder due date keeps its own
    month rather than being guessed.  All amounts are sums, so the few
    (company, month) groups combine on each partition before the shuffle.
    """
    sale_keys = sales.select("codcoligada", F.col("num_venda").alias("numvenda"))
    aberto = F.col("valor_aberto")
    open_instalments = instalments.filter(
        (F.col("statuslan") != 2) & aberto.isNotNull() & (aberto != 0)
    ).join(sale_keys, ["codcoligada", "numvenda"], "left_semi")
    overdue = F.col("datavencimento") < F.lit(as_of)

    def total(cond: F.Column) -> F.Column:
        return money(F.coalesce(F.sum(F.when(cond, aberto).otherwise(F.lit(0))), F.lit(0)))

    return open_instalments.groupBy("codcoligada", month_start("datavencimento").alias("month")).agg(
        F.count(F.lit(1)).alias("instalments"),
        money(F.sum(aberto)).alias("valor_aberto"),
        total(F.col("permuta") == "Não").alias("valor_aberto_financeiro"),
        total(F.col("permuta") == "Sim").alias("valor_aberto_permuta"),
        total(overdue).alias("valor_vencido"),
        total(~overdue | F.col("datavencimento").isNull()).alias("valor_a_vencer"),
    )


def aging_by_development(instalments: DataFrame, sales: DataFrame, as_of: dt.date) -> DataFrame:
    """Open instalment amounts per development by how long they are overdue on ``as_of``.

    It takes the instalments the sale balances count (entry not cancelled,
    sale landed), so a development's buckets add up to its sales' amount
    still to receive and every bucket but ``not_due`` to their overdue amount.
    The join is on the sale key, never on the development, so a development
    holding a large share of the sales does not load one task; the grouping by
    development is a sum that combines on each partition first.
    """
    sale_dev = sales.select("codcoligada", F.col("num_venda").alias("numvenda"), "cod_pess_empr")
    aberto = F.col("valor_aberto")
    open_instalments = instalments.filter(
        (F.col("statuslan") != 2) & aberto.isNotNull() & (aberto != 0)
    ).join(sale_dev, ["codcoligada", "numvenda"], "inner")
    days = F.datediff(F.lit(as_of), F.col("datavencimento"))
    return open_instalments.groupBy("cod_pess_empr", aging_bucket(days).alias("bucket")).agg(
        F.count(F.lit(1)).alias("instalments"),
        money(F.sum(aberto)).alias("valor_aberto"),
    )


def receipt_punctuality(
    receivable: DataFrame,
    values: DataFrame,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    hot_source: DataFrame | None = None,
) -> DataFrame:
    """Money received on time and late per company and month of due date.

    A settlement is on time when its effective date is on or before its
    entry's due date.  Each settlement meets its entry's due date through the
    skew-safe lookup join (``hot_source`` holds the settlements' entry keys for
    counting), then everything is summed per (company, month), so the two
    received columns of a group add up to its entries' amount received.
    """
    keys = ["codcoligada", "idlan"]
    due = receivable.select(*keys, "datavencimento")
    timed = salted_lookup_join(
        values.select(*keys, "data_baixa", "valor"), due, keys, keys, how="inner",
        rows_per_bucket=rows_per_bucket, hot_source=hot_source,
    )
    on_time = F.col("data_baixa") <= F.col("datavencimento")
    month = month_start("datavencimento").alias("month")
    paid = timed.groupBy("codcoligada", month).agg(
        F.sum(F.when(on_time, F.col("valor")).otherwise(F.lit(0))).alias("_no_prazo"),
        F.sum(F.when(on_time, F.lit(0)).otherwise(F.col("valor"))).alias("_com_atraso"),
    )
    owed = receivable.groupBy("codcoligada", month).agg(
        F.count(F.lit(1)).alias("entries"),
        money(F.sum("valor")).alias("valor"),
        money(F.sum("valor_aberto")).alias("valor_aberto"),
    )
    return owed.join(paid, ["codcoligada", "month"], "left").select(
        "codcoligada",
        "month",
        "entries",
        "valor",
        money(F.coalesce(F.col("_no_prazo"), F.lit(0))).alias("valor_recebido_no_prazo"),
        money(F.coalesce(F.col("_com_atraso"), F.lit(0))).alias("valor_recebido_com_atraso"),
        "valor_aberto",
    )


def payables_open_by_company(payable: DataFrame) -> DataFrame:
    """Open payables per company: entries, open entries and amounts."""
    return payable.groupBy("codcoligada").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("valor_aberto") != 0).alias("open_entries"),
        money(F.sum("valor")).alias("valor"),
        money(F.sum("valor_pago")).alias("valor_pago"),
        money(F.sum("valor_aberto")).alias("valor_aberto"),
    )


def top_brokers_by_development(landed_sales: DataFrame, broker: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` brokers credited with the most non-draft sales in each development.

    Counts are aggregated first, so the ranking window sees one row per
    development and broker, never one per sale.
    """
    s = landed_sales.filter((F.col("cod_sit_venda") != 10) & F.col("cod_pess_empr").isNotNull()).select(
        "codcoligada", "num_venda", "cod_pess_empr"
    )
    counts = (
        s.join(broker.select("codcoligada", "num_venda", "codcfo"), ["codcoligada", "num_venda"], "inner")
        .groupBy("cod_pess_empr", "codcfo")
        .agg(F.count(F.lit(1)).alias("sales"))
    )
    w = Window.partitionBy("cod_pess_empr").orderBy(F.col("sales").desc(), F.col("codcfo").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.select("cod_pess_empr", F.col("rank").cast("int").alias("rank"), "codcfo", "sales")


def sales_by_development_month(fact: DataFrame) -> DataFrame:
    """Sold lots and sale value per development and month of sale."""
    return fact.groupBy("empreendimento_id", month_start("data_venda").alias("month")).agg(
        F.count_distinct("venda_id").alias("sales"),
        F.count(F.lit(1)).alias("lots"),
        money(F.sum("valor_venda")).alias("valor_venda"),
    )


def lot_stock_by_development(lots: DataFrame, prices: DataFrame) -> DataFrame:
    """Lots, area and list value per development and sales status.

    A lot's price comes from the price table that it points at; a lot without
    one counts as unpriced.
    """
    listed = prices.select(
        F.col("codcoltabpreco").alias("codcoltabprecosubunid"),
        F.col("numtabpreco").alias("numtabprecosubunid"),
        F.col("codpessempr").alias("cod_pess_empr"),
        F.col("numunid").alias("num_unid"),
        F.col("numsubunid").alias("num_sub_unid"),
        "precosubunid",
    )
    price = F.coalesce("precosubunid", F.lit(0))
    return (
        lots.join(listed, listed.columns[:-1], "left")
        .groupBy("cod_pess_empr", "cod_sit_sub_unid")
        .agg(
            F.count(F.lit(1)).alias("lots"),
            money(F.sum("area")).alias("area"),
            money(F.sum(price)).alias("list_value"),
            F.count_if(price == 0).alias("unpriced_lots"),
        )
    )


def cash_reconciliation(lines: DataFrame, settlements: DataFrame) -> DataFrame:
    """Cash statement lines against the settlements booked on them, one row per line found on either side.

    Settlements are summed per line before the join, so a line that very many
    of them name costs no more than any other.
    """
    key = ["codcoligada", "idxcx"]
    stated = lines.select(*key, F.coalesce(F.abs("valor"), F.lit(0)).alias("_stated"))
    booked = settlements.groupBy(F.col("codcolxcx").alias("codcoligada"), "idxcx").agg(
        F.count(F.lit(1)).alias("_count"), F.sum(F.coalesce("valorbaixa", F.lit(0))).alias("_booked")
    )
    amount, settled = money(F.coalesce("_stated", F.lit(0))), money(F.coalesce("_booked", F.lit(0)))
    status = (
        F.when(F.col("_stated").isNull(), "no_line")
        .when(F.col("_count").isNull(), "no_settlement")
        .when(amount == settled, "matched")
        .otherwise("different")
    )
    return stated.join(booked, key, "full").select(
        *key,
        amount.alias("statement_amount"),
        F.coalesce("_count", F.lit(0)).alias("settlements"),
        settled.alias("settled_amount"),
        money(amount - settled).alias("difference"),
        status.alias("status"),
    )


def sale_vintages(
    landed_sales: DataFrame, instalments: DataFrame, receivable: DataFrame, values: DataFrame, as_of: dt.date
) -> DataFrame:
    """How much of the money due from each month's sales was received by each month after it.

    Every age from 0 to the month of ``as_of`` has a row, also without receipts.
    Receipts of unknown date or after ``as_of`` are left out; those before the
    month of sale count at age 0.
    """
    months = lambda later, earlier: (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)
    last = F.lit(as_of)
    sold = landed_sales.filter(F.col("dat_venda") < F.add_months(F.trunc(last, "month"), 1))
    sold = sold.select("codcoligada", F.col("num_venda").alias("numvenda"), month_start("dat_venda").alias("vintage"))
    entry = ["codcollan", "idlan"]
    owed = (
        instalments.select("codcoligada", "numvenda", *entry)
        .join(receivable.select(F.col("codcoligada").alias("codcollan"), "idlan", F.col("valor").alias("due")), entry)
        .join(sold, ["codcoligada", "numvenda"])
    )
    # Receipts are summed per entry and month before they meet the instalments.
    received = (
        values.filter((F.col("data_baixa") > F.lit(SENTINEL_DATE)) & (F.col("data_baixa") <= last))
        .groupBy(F.col("codcoligada").alias("codcollan"), "idlan", month_start("data_baixa").alias("month"))
        .agg(F.sum("valor").alias("received"))
    )
    by_age = owed.join(received, entry).groupBy(
        "vintage", F.greatest(months(F.col("month"), F.col("vintage")), F.lit(0)).alias("age")
    ).agg(F.sum("received").alias("received"))
    ages = owed.groupBy("vintage").agg(F.sum("due").alias("due")).select(
        "vintage", "due", F.explode(F.sequence(F.lit(0), months(last, F.col("vintage")))).alias("age")
    )
    # One row per month and age by now, a few hundred for each vintage.
    so_far = Window.partitionBy("vintage").orderBy("age")
    due = money(F.coalesce("due", F.lit(0)))
    total = money(F.sum(F.coalesce("received", F.lit(0))).over(so_far))
    return ages.join(by_age, ["vintage", "age"], "left").select(
        "vintage", "age", due.alias("due"), total.alias("received")
    ).withColumn("share", F.when(F.col("due") != 0, F.col("received").cast("double") / F.col("due").cast("double")))


def collection_rate_by_development(
    landed_sales: DataFrame, instalments: DataFrame, receivable: DataFrame, values: DataFrame, as_of: dt.date
) -> DataFrame:
    """Share of the money due each month that was received by its due date, per development.

    Only instalments due before ``as_of`` count.  Receipts of unknown date have a
    column of their own, since nobody can tell whether they were on time.  The
    rate can exceed 1, when more was paid than was due.
    """
    entry = ["codcollan", "idlan"]
    terms = receivable.filter(F.col("datavencimento") < F.lit(as_of)).select(
        F.col("codcoligada").alias("codcollan"), "idlan", "datavencimento", F.col("valor").alias("due")
    )
    sold = landed_sales.select("codcoligada", F.col("num_venda").alias("numvenda"), "cod_pess_empr")
    owed = (
        instalments.select("codcoligada", "numvenda", *entry)
        .join(terms, entry)
        .join(sold, ["codcoligada", "numvenda"])
        .withColumn("month", month_start("datavencimento"))
    )
    # Receipts are summed per entry and day before they meet the instalments.
    received = values.groupBy(F.col("codcoligada").alias("codcollan"), "idlan", "data_baixa").agg(F.sum("valor").alias("paid"))
    undated = F.col("data_baixa") == F.lit(SENTINEL_DATE)
    on_time = ~undated & (F.col("data_baixa") <= F.col("datavencimento"))
    none = F.lit(0).cast("decimal(38,4)")
    group = ["cod_pess_empr", "month"]
    # Money due and money received are added up side by side, so several receipts never repeat what is due.
    due = owed.select(*group, money("due").alias("due"), none.alias("on_time"), none.alias("undated"))
    paid = owed.join(received, entry).select(
        *group,
        none.alias("due"),
        money(F.when(on_time, F.col("paid"))).alias("on_time"),
        money(F.when(undated, F.col("paid"))).alias("undated"),
    )
    total = lambda name: money(F.coalesce(F.sum(name), F.lit(0)))
    return due.union(paid).groupBy(*group).agg(
        total("due").alias("due"), total("on_time").alias("received_on_time"), total("undated").alias("received_undated")
    ).withColumn("rate", F.when(F.col("due") != 0, F.col("received_on_time").cast("double") / F.col("due").cast("double")))


# Reference SQL for DuckDB over the raw extracts (registered as views under their
# names).  Placeholders in braces are filled from the settings; names such as
# ``l_flan`` or ``sv`` are the statements above or in sibling modules, joined into
# one statement by ``lotwise.plans.oracles``.

# Money recognised per company and month of settlement (from sv).
MONTHLY_RECEIPTS_SQL = """
SELECT codcoligada, CAST(date_trunc('month', data_baixa) AS DATE) AS month, count(*) AS settlements,
       CAST(sum(valor) AS DECIMAL(38,4)) AS valor
FROM sv GROUP BY 1, 2
"""


# Open receivables per company by days overdue (from rec).
RECEIVABLES_AGING_SQL = """
SELECT codcoligada, bucket, count(*) AS entries, CAST(sum(valor_aberto) AS DECIMAL(38,4)) AS valor_aberto FROM (
  SELECT codcoligada, valor_aberto,
         CASE WHEN d <= 0 THEN 'not_due' WHEN d <= 30 THEN '001-030' WHEN d <= 90 THEN '031-090'
              WHEN d <= 180 THEN '091-180' WHEN d <= 365 THEN '181-365' ELSE '366+' END AS bucket
  FROM (SELECT *, DATE '{as_of}' - datavencimento AS d FROM rec WHERE valor_aberto <> 0))
GROUP BY 1, 2
"""


# Money still expected per company and month of due date (from si).
RECEIPTS_FORECAST_SQL = """
SELECT codcoligada, CAST(date_trunc('month', datavencimento) AS DATE) AS month, count(*) AS instalments,
       CAST(sum(valor_aberto) AS DECIMAL(38,4)) AS valor_aberto,
       CAST(sum(CASE WHEN permuta = 'Não' THEN valor_aberto ELSE 0 END) AS DECIMAL(38,4))
           AS valor_aberto_financeiro,
       CAST(sum(CASE WHEN permuta = 'Sim' THEN valor_aberto ELSE 0 END) AS DECIMAL(38,4)) AS valor_aberto_permuta,
       CAST(sum(CASE WHEN datavencimento < DATE '{as_of}' THEN valor_aberto ELSE 0 END) AS DECIMAL(38,4))
           AS valor_vencido,
       CAST(sum(CASE WHEN datavencimento < DATE '{as_of}' THEN 0 ELSE valor_aberto END) AS DECIMAL(38,4))
           AS valor_a_vencer
FROM si WHERE statuslan <> 2 AND valor_aberto <> 0
  AND EXISTS (SELECT 1 FROM l_xvenda v WHERE v.codcoligada = si.codcoligada AND v.num_venda = si.numvenda)
GROUP BY 1, 2
"""


# Open instalment amounts per development by days overdue (from si and l_xvenda).
AGING_BY_DEVELOPMENT_SQL = """
SELECT cod_pess_empr, bucket, count(*) AS instalments, CAST(sum(valor_aberto) AS DECIMAL(38,4)) AS valor_aberto FROM (
  SELECT v.cod_pess_empr, i.valor_aberto,
         CASE WHEN d <= 0 THEN 'not_due' WHEN d <= 30 THEN '001-030' WHEN d <= 90 THEN '031-090'
              WHEN d <= 180 THEN '091-180' WHEN d <= 365 THEN '181-365' ELSE '366+' END AS bucket
  FROM (SELECT *, DATE '{as_of}' - datavencimento AS d FROM si WHERE statuslan <> 2 AND valor_aberto <> 0) i
  JOIN l_xvenda v ON v.codcoligada = i.codcoligada AND v.num_venda = i.numvenda)
GROUP BY 1, 2
"""


# Money received on time and late per company and month of due date (from sv and rec).
RECEIPT_PUNCTUALITY_SQL = """
SELECT r.codcoligada, CAST(date_trunc('month', r.datavencimento) AS DATE) AS month, count(*) AS entries,
       CAST(sum(r.valor) AS DECIMAL(38,4)) AS valor,
       CAST(coalesce(sum(t.no_prazo), 0) AS DECIMAL(38,4)) AS valor_recebido_no_prazo,
       CAST(coalesce(sum(t.com_atraso), 0) AS DECIMAL(38,4)) AS valor_recebido_com_atraso,
       CAST(sum(r.valor_aberto) AS DECIMAL(38,4)) AS valor_aberto
FROM rec r LEFT JOIN (
  SELECT s.codcoligada, s.idlan,
         sum(CASE WHEN s.data_baixa <= x.datavencimento THEN s.valor ELSE 0 END) AS no_prazo,
         sum(CASE WHEN s.data_baixa <= x.datavencimento THEN 0 ELSE s.valor END) AS com_atraso
  FROM sv s JOIN rec x ON x.codcoligada = s.codcoligada AND x.idlan = s.idlan
  GROUP BY s.codcoligada, s.idlan) t ON t.codcoligada = r.codcoligada AND t.idlan = r.idlan
GROUP BY 1, 2
"""


# Money due per development and month, and what came in by the due date (from sv and rec).
COLLECTION_RATE_BY_DEVELOPMENT_SQL = """
SELECT *, CASE WHEN due <> 0 THEN CAST(received_on_time AS DOUBLE) / CAST(due AS DOUBLE) END AS rate FROM (
  SELECT v.cod_pess_empr, CAST(date_trunc('month', r.datavencimento) AS DATE) AS month,
         CAST(coalesce(sum(r.valor), 0) AS DECIMAL(38,4)) AS due,
         CAST(coalesce(sum(t.on_time), 0) AS DECIMAL(38,4)) AS received_on_time,
         CAST(coalesce(sum(t.undated), 0) AS DECIMAL(38,4)) AS received_undated
  FROM l_xvendaparcela p
  JOIN rec r ON r.codcoligada = p.codcollan AND r.idlan = p.idlan
  JOIN l_xvenda v ON v.codcoligada = p.codcoligada AND v.num_venda = p.numvenda
  LEFT JOIN (
    SELECT s.codcoligada, s.idlan,
           sum(s.valor) FILTER (WHERE s.data_baixa = DATE '1900-01-01') AS undated,
           sum(s.valor) FILTER (WHERE s.data_baixa <> DATE '1900-01-01' AND s.data_baixa <= x.datavencimento) AS on_time
    FROM sv s JOIN rec x ON x.codcoligada = s.codcoligada AND x.idlan = s.idlan
    GROUP BY 1, 2) t ON t.codcoligada = r.codcoligada AND t.idlan = r.idlan
  WHERE r.datavencimento < DATE '{as_of}'
  GROUP BY 1, 2)
"""


# Open payables per company (from pay).
PAYABLES_OPEN_BY_COMPANY_SQL = """
SELECT codcoligada, count(*) AS entries,
       count(*) FILTER (WHERE va <> 0) AS open_entries, CAST(sum(valor) AS DECIMAL(38,4)) AS valor,
       CAST(sum(valor_pago) AS DECIMAL(38,4)) AS valor_pago, CAST(sum(va) AS DECIMAL(38,4)) AS valor_aberto
FROM (SELECT *, CASE WHEN statuslan IN (1, 2) THEN 0 ELSE valor - valor_pago END AS va FROM pay)
GROUP BY codcoligada
"""


# The three brokers with most non-draft sales per development.
TOP_BROKERS_BY_DEVELOPMENT_SQL = """
SELECT cod_pess_empr, CAST(rank AS INTEGER) AS rank, codcfo, sales FROM (
  SELECT cod_pess_empr, codcfo, sales,
         row_number() OVER (PARTITION BY cod_pess_empr ORDER BY sales DESC, codcfo) AS rank
  FROM (SELECT v.cod_pess_empr, b.codcfo, count(*) AS sales
        FROM l_xvenda v JOIN broker b ON b.codcoligada = v.codcoligada AND b.num_venda = v.num_venda
        WHERE v.cod_sit_venda <> 10 AND v.cod_pess_empr IS NOT NULL
        GROUP BY 1, 2))
WHERE rank <= 3
"""


# Sold lots and sale value per development and month (from fact).
SALES_BY_DEVELOPMENT_MONTH_SQL = """
SELECT empreendimento_id, CAST(date_trunc('month', data_venda) AS DATE) AS month,
       count(DISTINCT venda_id) AS sales, count(*) AS lots, CAST(sum(valor_venda) AS DECIMAL(38,4)) AS valor_venda
FROM fact GROUP BY 1, 2
"""


# Lots, area and list value per development and sales status.
LOT_STOCK_BY_DEVELOPMENT_SQL = """
SELECT l.cod_pess_empr, l.cod_sit_sub_unid, count(*) AS lots, CAST(sum(l.area) AS DECIMAL(38,4)) AS area,
       CAST(sum(coalesce(p.precosubunid, 0)) AS DECIMAL(38,4)) AS list_value,
       count(*) FILTER (WHERE coalesce(p.precosubunid, 0) = 0) AS unpriced_lots
FROM l_xsubunidade l
LEFT JOIN (SELECT DISTINCT * FROM xtabprecosubunidade) p
  ON p.codcoltabpreco = l.codcoltabprecosubunid AND p.numtabpreco = l.numtabprecosubunid
 AND p.codpessempr = l.cod_pess_empr AND p.numunid = l.num_unid AND p.numsubunid = l.num_sub_unid
GROUP BY l.cod_pess_empr, l.cod_sit_sub_unid
"""


# Cash statement lines against the settlements booked on them.
CASH_RECONCILIATION_SQL = """
WITH b AS (SELECT codcolxcx, idxcx, count(*) AS n, sum(coalesce(valorbaixa, 0)) AS v FROM l_flanbaixa GROUP BY ALL),
     j AS (SELECT coalesce(x.codcoligada, b.codcolxcx) AS codcoligada, coalesce(x.idxcx, b.idxcx) AS idxcx,
                  x.idxcx IS NOT NULL AS line, coalesce(abs(x.valor), 0) AS s, coalesce(b.n, 0) AS n, coalesce(b.v, 0) AS v
           FROM l_fxcx x FULL JOIN b ON b.codcolxcx = x.codcoligada AND b.idxcx = x.idxcx)
SELECT codcoligada, idxcx, CAST(s AS DECIMAL(38,4)) AS statement_amount, n AS settlements,
       CAST(v AS DECIMAL(38,4)) AS settled_amount, CAST(s - v AS DECIMAL(38,4)) AS difference,
       CASE WHEN NOT line THEN 'no_line' WHEN n = 0 THEN 'no_settlement' WHEN s = v THEN 'matched' ELSE 'different' END AS status
FROM j
"""


# Money due and received per month of sale and age in months.
SALE_VINTAGES_SQL = """
SELECT vintage, age, due, received, CAST(received AS DOUBLE) / nullif(CAST(due AS DOUBLE), 0) AS share
FROM (
  WITH owed AS (
    SELECT CAST(date_trunc('month', v.dat_venda) AS DATE) AS vintage, p.codcollan, p.idlan, r.valor
    FROM l_xvenda v JOIN l_xvendaparcela p ON p.codcoligada = v.codcoligada AND p.numvenda = v.num_venda
    JOIN rec r ON r.codcoligada = p.codcollan AND r.idlan = p.idlan
    WHERE date_trunc('month', v.dat_venda) <= DATE '{as_of}'
  ), paid AS (
    SELECT o.vintage, greatest(0, date_diff('month', o.vintage, s.data_baixa)) AS age, s.valor
    FROM owed o JOIN sv s ON s.codcoligada = o.codcollan AND s.idlan = o.idlan
    WHERE s.data_baixa <> DATE '1900-01-01' AND s.data_baixa <= DATE '{as_of}'
  ), ages AS (
    SELECT vintage, CAST(unnest(range(0, date_diff('month', vintage, DATE '{as_of}') + 1)) AS INTEGER) AS age, due
    FROM (SELECT vintage, CAST(coalesce(sum(valor), 0) AS DECIMAL(38,4)) AS due FROM owed GROUP BY vintage)
  )
  SELECT a.vintage, a.age, a.due, CAST(coalesce(sum(p.valor), 0) AS DECIMAL(38,4)) AS received
  FROM ages a LEFT JOIN paid p ON p.vintage = a.vintage AND p.age <= a.age GROUP BY ALL)
"""
