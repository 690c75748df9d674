"""Jobs keep their outputs in one place: a rerun replaces them, a failed run leaves them."""

from __future__ import annotations

import os

import pytest

from lotwise import warehouse
from lotwise.plans import jobs
from tests.rows import canon_rows


@pytest.fixture(scope="module")
def base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_staging_tables_are_read_by_name_and_replaced(spark, base):
    report = {r.model: r.rows for r in warehouse.staging_tables(spark, base).collect()}
    assert len(report) == 19
    assert all(spark.table(name).count() == rows for name, rows in report.items())
    for table in ("stg_vendas_valores", "stg_lancamentos_receber", "stg_itens_venda"):
        expected = getattr(warehouse, jobs.STAGING[table])(spark, base)
        assert canon_rows(spark.table(table).select(expected.columns).collect()) == canon_rows(expected.collect())
    first = spark.table("stg_vendas").inputFiles()
    assert {r.model: r.rows for r in warehouse.staging_tables(spark, base).collect()} == report
    assert not set(first) & set(spark.table("stg_vendas").inputFiles())
    assert spark.table("stg_vendas").count() == report["stg_vendas"]


def test_segmentation_replaces_its_table_and_the_marts_read_it(spark, base, monkeypatch):
    rows = warehouse.customer_segmentation(spark, base)
    assert canon_rows(spark.table("clientes_clustering").collect()) == canon_rows(rows.collect())
    before = spark.table("clientes_clustering").inputFiles()
    warehouse.customer_segmentation(spark, base)
    after = spark.table("clientes_clustering").inputFiles()
    assert not set(before) & set(after)

    def stopped(*_args):
        raise RuntimeError("no fit")

    monkeypatch.setattr(jobs.segment, "segment_customers", stopped)
    with pytest.raises(RuntimeError):
        warehouse.customer_segmentation(spark, base)
    assert spark.table("clientes_clustering").inputFiles() == after
    # The marts use the published clusters instead of fitting new ones.
    report = {r.mart: r.rows for r in warehouse.build_warehouse(spark, base).collect()}
    assert spark.table("dim_customer_tier").count() == report["dim_customer_tier"] == 4


@pytest.mark.parametrize("stream", [warehouse.cleared_cash_daily_stream, warehouse.settlement_receipts_stream])
def test_streams_go_on_where_they_ended(spark, base, stream):
    assert canon_rows(stream(spark, base).collect()) == canon_rows(stream(spark, base).collect())
