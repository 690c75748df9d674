"""Column helpers, cleansing and masking."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lotwise.config import Settings
from lotwise.functions.cleanse import clean_text
from lotwise.functions.columns import age_years, composite_key, pad_code
from lotwise.functions.masking import masked_name
from lotwise.plans.property import development_code


def test_composite_key_keeps_separator_for_null(spark):
    row = spark.createDataFrame([("SP", None), (None, None)], "uf string, m string").select(
        composite_key("uf", "m").alias("k")
    ).collect()
    assert [r.k for r in row] == ["SP|", "|"]


def test_pad_code_keeps_last_three(spark):
    rows = spark.createDataFrame([("7 ",), ("1234",), (None,)], "c string").select(pad_code("c").alias("p")).collect()
    assert [r.p for r in rows] == ["007", "234", "000"]


def test_age_of_leap_day_birth(spark):
    df = spark.createDataFrame([(dt.date(2000, 2, 29),)], "b date")
    a = df.select(age_years("b", dt.date(2021, 2, 28)).alias("a"), age_years("b", dt.date(2021, 3, 1)).alias("c")).first()
    assert (a.a, a.c) == (20, 21)


def test_clean_text(spark):
    rows = spark.createDataFrame([("D'Oeste",), ("",), (" ",)], "c string").select(clean_text(F.col("c")).alias("x")).collect()
    assert [r.x for r in rows] == ["D Oeste", None, " "]


def test_development_codes(spark):
    rows = spark.createDataFrame([(3,), (17,), (35,)], "id int").select(
        development_code(F.col("id"), Settings()).alias("s")
    ).collect()
    assert [r.s for r in rows] == ["EMP 03", "Outros", "Outros"]


def test_masking_is_deterministic_and_typed(spark):
    # Invented party rows for the test.
    df = spark.createDataFrame([(1, "00000001", "J"), (1, "00000002", "F"), (1, "00000003", None)], "c int, k string, t string")
    key = [F.col("c"), F.col("k")]
    out = df.select(
        masked_name(key, "nome", F.col("t"), "s1").alias("a"),
        masked_name(key, "nome", F.col("t"), "s1").alias("b"),
        masked_name(key, "nomefantasia", F.col("t"), "s1").alias("c"),
    ).collect()
    company_forms = ("Ltda.", "S.A.", "ME", "EIRELI", "e Filhos", "S/A")
    for r in out:
        assert r.a == r.b and r.a
    assert out[0].a.endswith(company_forms)
    assert len(out[1].a.split(" ")) == 3
    assert len({r.a for r in out} | {r.c for r in out}) > 3
