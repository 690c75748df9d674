"""Physical plans: no Python on the row path, no Cartesian products, pruned and filtered scans."""

from __future__ import annotations

import os
import re

import pytest

from lotwise import warehouse

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["overdue_by_development", "fact_sales", "customer_features", "receivables_aging", "describe_table"],
)
def test_no_python_or_cartesian(spark, name):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = _plan(getattr(warehouse, name)(spark, base))
    for op in FORBIDDEN:
        assert op not in plan, op


def test_filters_reach_the_scan_and_columns_are_pruned(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = _plan(warehouse.settlement_values(spark, base))
    assert "PushedFilters: [IsNotNull(status), Not(EqualTo(status,1))]" in plan
    assert "PushedFilters: [IsNotNull(compensado), EqualTo(compensado,1)" in plan
    features = _plan(warehouse.customer_features(spark, base))
    assert "ReadSchema: struct<num_venda:bigint,cod_pess_empr:int,codcfo:string,codcolcfo:int,valor_venda:decimal(15,4)>" in features


@pytest.mark.parametrize("name", ["sale_balances", "sales", "fact_sales"])
def test_ledger_is_scanned_at_most_three_times(spark, name):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = getattr(warehouse, name)(spark, base)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("statuslan#") > 0
    scans = [line for line in _plan(getattr(warehouse, name)(spark, base)).splitlines() if "/flan.parquet" in line and "FileScan" in line]
    assert 1 <= len(scans) <= 3


@pytest.mark.parametrize("name", ["sale_balances", "sales", "sales_with_cancellations", "fact_sales"])
def test_repeats_are_dropped_without_a_shuffle_of_their_own(spark, name):
    df = getattr(warehouse, name)(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    df.collect()
    keys = " ".join(re.findall(r"Exchange hashpartitioning\((.*?)\)", _plan(df).split("== Initial Plan ==")[0]))
    assert "idlan" in keys
    for column in ("valorbaixa", "valororiginal", "codcompn", "numnotapromissoria"):
        assert column not in keys
