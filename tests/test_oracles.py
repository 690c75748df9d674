"""Every query with reference SQL returns exactly the rows of that SQL."""

from __future__ import annotations

import os

import pytest

from lotwise import warehouse
from lotwise.plans import oracles
from tests.rows import canon_rows, diff, duck_rows

STATEMENTS = oracles.all_sql()



@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, name, folder):
    root = os.environ["TEST_DATA_DIR"]
    base = os.path.join(root, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} folder")
    df = getattr(warehouse, name)(spark, base)
    got = df.collect()
    cols, expected = duck_rows(base, STATEMENTS[name])
    assert df.columns == cols
    assert canon_rows(got) == canon_rows(expected), diff(got, expected)


DATE_SENSITIVE = ["settlement_values", "receivables", "sale_balances", "sales", "overdue_by_development",
                  "receivables_aging", "receipts_forecast", "receipt_punctuality", "aging_by_development", "managers", "fact_sales"]


@pytest.mark.parametrize("name", DATE_SENSITIVE)
def test_other_reporting_date(spark, name):
    import datetime as dt

    from lotwise.config import Settings

    as_of = dt.date(2019, 6, 30)
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = getattr(warehouse, name)(spark, base, as_of).collect()
    cols, expected = duck_rows(base, oracles.statements(Settings(as_of=as_of))[name])
    assert canon_rows(got) == canon_rows(expected), diff(got, expected)


@pytest.mark.parametrize("name", ["settlement_values", "sale_broker", "sale_manager", "fact_sales"])
def test_salted_joins_on_real_hot_keys(spark, name):
    """A low threshold makes the placeholder cash line and busy sellers hot, so the salted path runs."""
    from lotwise.config import Settings
    from lotwise.warehouse import Warehouse

    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    settings = Settings(hot_rows_per_bucket=50)
    df = getattr(Warehouse.from_dir(spark, base, settings), name)
    assert "_salt" in df._jdf.queryExecution().optimizedPlan().toString()
    cols, expected = duck_rows(base, STATEMENTS[name])
    got = df.collect()
    assert canon_rows(got) == canon_rows(expected), diff(got, expected)


def test_receipt_punctuality_with_hot_entries(spark):
    """Entries with more than one settlement count as hot, so their settlements are spread over salts."""
    from lotwise.plans import reports
    from lotwise.warehouse import Warehouse

    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    wh = Warehouse.from_dir(spark, base)
    refs = wh.tables.counting_rows("flanbaixa").select("codcoligada", "idlan")
    df = reports.receipt_punctuality(wh.receivables, wh.settlement_values, rows_per_bucket=1, hot_source=refs)
    assert "_salt" in df._jdf.queryExecution().optimizedPlan().toString()
    cols, expected = duck_rows(base, STATEMENTS["receipt_punctuality"])
    got = df.collect()
    assert canon_rows(got) == canon_rows(expected), diff(got, expected)
