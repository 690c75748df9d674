"""Skew-safe joins, per-group picks and exact percentiles against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotwise.operators.groups import latest_per_group
from lotwise.operators.joins import distinct_partitioned, hot_keys, salted_lookup_join


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_equals_plain_join(spark, how):
    rnd = random.Random(7)
    # One key holds most rows; some rows point to no right row.
    left = [(i, 1 if i % 3 else rnd.randint(0, 40), float(i)) for i in range(3000)]
    right = [(k, f"v{k}") for k in range(0, 30)]
    ldf = spark.createDataFrame(left, "id long, k int, x double")
    rdf = spark.createDataFrame(right, "k int, label string")
    salted = salted_lookup_join(ldf, rdf, ["k"], ["k"], how=how, rows_per_bucket=100)
    assert "_salt" in salted._jdf.queryExecution().optimizedPlan().toString()
    plain = ldf.join(rdf, "k", how).select("id", "k", "x", "label")
    assert sorted(salted.select("id", "k", "x", "label").collect()) == sorted(plain.collect())


def test_hot_keys_found_on_a_sample_with_exact_counts(spark):
    # Key 1 holds 30,000 rows, key 2 holds 12,000, key 3 holds 5,000 (below the
    # threshold of 10,000); every other key is unique.
    rows = [(1,)] * 30_000 + [(2,)] * 12_000 + [(3,)] * 5_000 + [(k,) for k in range(100, 40_100)]
    df = spark.createDataFrame(rows, "k int").repartition(8)
    assert sorted(map(tuple, hot_keys(df, ["k"], hot_rows=10_000).collect())) == [(1, 30_000), (2, 12_000)]
    exact = sorted(
        (r["k"], r["n"])
        for r in df.groupBy("k").agg(F.count(F.lit(1)).alias("n")).filter("n > 4000").collect()
    )
    assert sorted(map(tuple, hot_keys(df, ["k"], hot_rows=4_000).collect())) == exact
    assert hot_keys(df, ["k"], hot_rows=50_000).isEmpty()


def test_join_with_thousands_of_hot_keys(spark):
    ldf = spark.range(12_000).selectExpr("id", "id % 3000 as k")
    rdf = spark.range(2_900).selectExpr("id as k", "id * 7 as v")
    assert hot_keys(ldf, ["k"], hot_rows=2).count() == 3_000
    got = salted_lookup_join(ldf, rdf, ["k"], ["k"], how="inner", rows_per_bucket=2)
    assert sorted(got.collect()) == sorted(ldf.join(rdf, "k").select("id", "k", "v").collect())


def test_latest_per_group(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 3, "b"), (1, 2, "c"), (2, 5, "d")], "g int, o int, v string")
    got = {r.g: (r.o, r.v) for r in latest_per_group(df, ["g"], "o", ["v"]).collect()}
    assert got == {1: (3, "b"), 2: (5, "d")}


@pytest.mark.parametrize("hot_rows, keys", [(1_000_000, "k"), (50, "k, v")])
def test_repeats_meet_by_key_unless_one_key_is_hot(spark, hot_rows, keys):
    rows = spark.range(300).selectExpr("if(id < 100, 0, id div 2) k", "if(id < 100, 7, id % 2) v")
    rows = rows.union(rows)
    got = distinct_partitioned(rows, ["k"], rows, hot_rows)
    assert sorted(map(tuple, got.collect())) == sorted({tuple(r) for r in rows.collect()})
    shuffled = re.search(r"Exchange hashpartitioning\((.*?), \d+\)", got._jdf.queryExecution().executedPlan().toString())[1]
    assert re.sub(r"#\d+L?", "", shuffled) == keys


@pytest.mark.parametrize("rows_per_bucket", [100, 1_000_000])
def test_lookup_join_drops_repeats(spark, rows_per_bucket):
    left = spark.range(1_000).selectExpr("if(id < 600, 0, id) k", "id v")
    right = spark.range(0, 1_000, 3).selectExpr("id k", "id * 2 w")
    once = left.join(right, "k", "left").select("k", "v", "w").collect()
    got = salted_lookup_join(left.union(left), right, ["k"], ["k"], rows_per_bucket=rows_per_bucket, drop_repeats=True)
    assert sorted(map(str, got.collect())) == sorted(map(str, once))
