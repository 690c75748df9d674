"""K-means segmentation: tiers, laws of the split and the elbow curve."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lotwise import warehouse
from lotwise.config import Settings
from lotwise.plans import segment


def best_contiguous_sse(values, k):
    """Smallest within-group sum of squares over splits of the sorted values into k runs."""
    xs = sorted(values)
    n = len(xs)
    pre = [0.0]
    pre2 = [0.0]
    for x in xs:
        pre.append(pre[-1] + x)
        pre2.append(pre2[-1] + x * x)

    def cost(i, j):
        s, s2, m = pre[j] - pre[i], pre2[j] - pre2[i], j - i
        return s2 - s * s / m

    inf = float("inf")
    dp = [[inf] * (n + 1) for _ in range(k + 1)]
    dp[0][0] = 0.0
    for c in range(1, k + 1):
        for j in range(c, n + 1):
            dp[c][j] = min(dp[c - 1][i] + cost(i, j) for i in range(c - 1, j))
    return dp[k][n]


def test_small_known_split(spark):
    vals = [1, 2, 3, 50, 51, 52, 100, 101, 102]
    df = spark.createDataFrame([(f"{i:08d}", Decimal(v)) for i, v in enumerate(vals)], "codcfo string, valorm2 decimal(38,2)")
    labelled = segment.segment_customers(df, Settings())
    tiers = {r.categoria_id: (float(r.valor_minimo), float(r.valor_maximo)) for r in segment.customer_tiers(labelled).collect()}
    assert tiers == {1: (100, 102), 2: (50, 52), 3: (1, 3)}
    dim = {r.categoria_id: r.descricao for r in segment.dim_customer_tier(segment.customer_tiers(labelled)).collect()}
    assert dim == {0: "Não Classificado", 1: "Ouro", 2: "Prata", 3: "Bronze"}
    elbow = {r.k: r.inertia for r in segment.kmeans_elbow(df, range(1, 4)).collect()}
    assert elbow[3] == pytest.approx(6.0)


def test_fewer_distinct_values_than_clusters(spark):
    df = spark.createDataFrame([("a", Decimal(5)), ("b", Decimal(5)), ("c", Decimal(9))], "codcfo string, valorm2 decimal(38,2)")
    labelled = segment.segment_customers(df, Settings()).collect()
    assert len({r.clusters for r in labelled}) == 2


def test_fits_read_full_partitions(spark, monkeypatch):
    read, fit = [], segment.fit_best_kmeans
    monkeypatch.setattr(segment, "fit_best_kmeans", lambda v, *more: read.append(v.rdd.getNumPartitions()) or fit(v, *more))
    df = spark.range(0, 900, 1, 40).selectExpr("cast(id as string) codcfo", "cast(id as decimal(38,2)) valorm2")
    assert segment.segment_customers(df).count() == 900
    monkeypatch.setattr(segment, "FIT_ROWS", 300)
    assert segment.segment_customers(df).count() == 900
    assert read == [1, 3]


@pytest.fixture(scope="module")
def clusters(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return warehouse.customer_clusters(spark, base).collect()


def test_segmentation_laws(clusters):
    by = {}
    for r in clusters:
        by.setdefault(r.clusters, []).append(float(r.valorm2))
    assert len(by) == min(3, len({float(r.valorm2) for r in clusters}))
    ranges = sorted((min(v), max(v)) for v in by.values())
    for (a, b), (c, _) in zip(ranges, ranges[1:]):
        assert b < c
    means = {c: sum(v) / len(v) for c, v in by.items()}
    for c, vs in by.items():
        for x in vs:
            assert all(abs(x - means[c]) <= abs(x - m) + 1e-9 for m in means.values())
    sse = sum(sum((x - means[c]) ** 2 for x in vs) for c, vs in by.items())
    best = best_contiguous_sse([float(r.valorm2) for r in clusters], len(by))
    assert sse <= best * 1.01 + 1e-9


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_elbow_within_one_percent(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} folder")
    feats = [float(r.valorm2) for r in warehouse.customer_features(spark, base).collect()]
    rows = {r.k: r.inertia for r in warehouse.kmeans_elbow(spark, base).collect()}
    assert sorted(rows) == list(range(1, 11))
    mean = sum(feats) / len(feats)
    assert rows[1] == pytest.approx(sum((x - mean) ** 2 for x in feats), rel=1e-9)
    for k in rows:
        best = best_contiguous_sse(feats, k)
        assert best * (1 - 1e-6) <= rows[k] <= best * 1.01 + 1e-9


def test_elbow_of_many_prices(spark):
    # Skewed prices, more than there are bins.
    df = spark.range(5_000).selectExpr("cast(id as string) codcfo", "cast(exp(id / 700) * 10 as decimal(38,2)) valorm2")
    feats = [float(r.valorm2) for r in df.collect()]
    rows = {r.k: r.inertia for r in segment.kmeans_elbow(df, range(1, 11)).collect()}
    for k in (2, 4):
        assert rows[k] <= best_contiguous_sse(feats, k) * 1.01


def test_tier_results_add_up(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    wh = warehouse.Warehouse.from_dir(spark, base)
    rows = warehouse.customer_tier_results(spark, base).collect()
    assert {r.categoria_id for r in rows} == {0, 1, 2, 3}
    sold = wh.sales.filter("cod_sit_venda <> 10")
    value = wh.sale_items.join(sold.select("num_venda"), "num_venda").agg(F.sum(F.expr("vr_item - vr_desc + vr_acrescimo"))).first()[0]
    all_sales = sold.agg(
        F.count_distinct("codcfo"), F.count("num_venda"), F.lit(value), F.sum("valor_em_atraso"), F.count_if(F.col("valor_em_atraso") > 0)
    ).first()
    assert [sum(r[i] for r in rows) for i in range(1, 6)] == list(all_sales)
    assert all(r.overdue_share == r.overdue_sales / r.sales for r in rows)
