"""Laws that hold on any input, checked on the odd sample (nulls, repeats, repeated keys)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lotwise import warehouse
from tests.rows import canon_rows


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_fact_unique_on_sale_and_lot(spark, odd):
    fact = warehouse.fact_sales(spark, odd)
    assert fact.groupBy("venda_id", "lote_id").count().filter("count > 1").count() == 0


def test_one_broker_and_one_manager_per_sale(spark, odd):
    for df in (warehouse.sale_broker(spark, odd), warehouse.sale_manager(spark, odd)):
        assert df.groupBy("codcoligada", "num_venda").count().filter("count > 1").count() == 0
    assert warehouse.sale_manager(spark, odd).filter(F.col("codcfo") == "00008551").count() == 0


def test_overdue_split_and_totals(spark, odd):
    sales = warehouse.sales(spark, odd)
    assert sales.filter(F.col("valor_em_atraso") != F.col("valor_em_atraso_financeiro") + F.col("valor_em_atraso_permuta")).count() == 0
    by_dev = warehouse.overdue_by_development(spark, odd).agg(F.sum("valor_em_atraso")).first()[0]
    assert by_dev == sales.agg(F.sum("valor_em_atraso")).first()[0]


def test_receipts_forecast_adds_up_to_sale_balances(spark, odd):
    months = warehouse.receipts_forecast(spark, odd).groupBy("codcoligada").agg(
        F.sum("valor_aberto").alias("aberto"), F.sum("valor_vencido").alias("vencido"),
        F.sum(F.col("valor_aberto") - F.col("valor_vencido") - F.col("valor_a_vencer")).alias("gap"),
        F.sum(F.col("valor_aberto") - F.col("valor_aberto_financeiro") - F.col("valor_aberto_permuta")).alias("split"),
    )
    balances = warehouse.sale_balances(spark, odd).groupBy("codcoligada").agg(
        F.sum("valor_a_receber").alias("aberto"), F.sum("valor_em_atraso").alias("vencido")
    )
    def nonzero(df):
        return df.select("codcoligada", "aberto", "vencido").filter((F.col("aberto") != 0) | (F.col("vencido") != 0))

    assert canon_rows(nonzero(months).collect()) == canon_rows(nonzero(balances).collect())
    assert all(r["gap"] == 0 and r["split"] == 0 for r in months.collect())


def test_receipt_punctuality_splits_what_was_received(spark, odd):
    months = warehouse.receipt_punctuality(spark, odd).groupBy("codcoligada").agg(
        F.sum(F.col("valor_recebido_no_prazo") + F.col("valor_recebido_com_atraso")).alias("recebido"),
        F.sum("entries").alias("entries"),
    )
    entries = warehouse.receivables(spark, odd).groupBy("codcoligada").agg(
        F.sum("valor_recebido").alias("recebido"), F.count(F.lit(1)).alias("entries")
    )
    assert canon_rows(months.collect()) == canon_rows(entries.collect())


def test_aging_by_development_adds_up_to_overdue_by_development(spark, odd):
    buckets = warehouse.aging_by_development(spark, odd).groupBy("cod_pess_empr").agg(
        F.sum("valor_aberto").alias("aberto"),
        F.sum(F.when(F.col("bucket") != "not_due", F.col("valor_aberto")).otherwise(F.lit(0))).alias("vencido"),
    )
    devs = warehouse.overdue_by_development(spark, odd).select(
        "cod_pess_empr", F.col("valor_a_receber").alias("aberto"), F.col("valor_em_atraso").alias("vencido")
    )

    def nonzero(df):
        return df.filter((F.col("aberto") != 0) | (F.col("vencido") != 0))

    assert canon_rows(nonzero(buckets).collect()) == canon_rows(nonzero(devs).collect())


def test_collection_rate_counts_each_instalment_once(spark, odd):
    """Several receipts of an instalment must not repeat what is due."""
    wh = warehouse.Warehouse.from_dir(spark, odd)
    sold = wh.landed("xvenda").select("codcoligada", F.col("num_venda").alias("numvenda"))
    due = wh.sale_instalments.filter(F.col("datavencimento") < F.lit(wh.settings.as_of)).join(sold, ["codcoligada", "numvenda"])
    rates = warehouse.collection_rate_by_development(spark, odd)
    assert rates.agg(F.sum("due")).first()[0] == due.agg(F.sum("valor")).first()[0]
    assert rates.groupBy("cod_pess_empr", "month").count().filter("count > 1").isEmpty()


def test_monthly_receipts_total(spark, odd):
    total = warehouse.monthly_receipts(spark, odd).agg(F.sum("valor")).first()[0]
    assert total == warehouse.settlement_values(spark, odd).agg(F.sum("valor")).first()[0]


def test_results_do_not_depend_on_partitioning(spark, odd):
    before = canon_rows(warehouse.sale_balances(spark, odd).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = canon_rows(warehouse.sale_balances(spark, odd).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after


def test_tiers_do_not_overlap(spark, odd):
    tiers = sorted((float(r.valor_minimo), float(r.valor_maximo)) for r in warehouse.customer_tiers(spark, odd).collect())
    for (a, b), (c, d) in zip(tiers, tiers[1:]):
        assert b < c
