"""Customer segmentation by price paid per m2.

``customer_features`` computes, per buyer, the sale value per m2 of land
bought.  ``segment_customers`` splits customers into tiers with MLlib k-means
(distributed Lloyd iterations; only the centres reach the driver), fitting
several seeded restarts concurrently and keeping the lowest-cost fit.  The
tier table, tier dimension and per-cluster statistics are built from the
labelled rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lotwise.config import DEFAULT, Settings
from lotwise.functions.columns import money
from lotwise.operators.joins import salted_lookup_join
from lotwise.operators.quantiles import exact_percentiles

FEATURE = "valorm2"
# Quantiles, and equal steps of the price range, that border the bins of the elbow curve.
ELBOW_BINS = 1_000
# Customers that one task of a k-means fit goes through.
FIT_ROWS = 500_000
LOT_KEY = ["cod_pess_empr", "num_unid", "num_sub_unid"]
TIER_NAMES = {1: "Ouro", 2: "Prata", 3: "Bronze"}


def _bought_lots(
    xvenda: DataFrame,
    xitemvenda: DataFrame,
    xsubunidade: DataFrame,
    xempreendimento: DataFrame,
    settings: Settings,
    keep_excluded_development: bool = False,
    more: tuple[str, ...] = (),
) -> DataFrame:
    """Sales above the minimum value with each lot bought; ``more`` names further sale columns."""
    sales = xvenda.select("num_venda", "cod_pess_empr", "codcolcfo", "codcfo", "valor_venda", *more).dropDuplicates()
    sales = sales.filter(F.col("valor_venda") > settings.min_sale_value)
    if not keep_excluded_development:
        sales = sales.filter(F.col("cod_pess_empr") != settings.excluded_development)
    # Sales per development can be very uneven, so busy developments are spread over tasks.
    devs, dev = xempreendimento.select("cod_pess_empr").dropDuplicates(), ["cod_pess_empr"]
    sales = salted_lookup_join(sales, devs, dev, dev, "inner", settings.hot_rows_per_bucket, xvenda.select(*dev))
    items = xitemvenda.select("num_venda", *LOT_KEY).dropDuplicates()
    lots = xsubunidade.select(*LOT_KEY, "area").dropDuplicates().filter(F.col("area") > 0)
    return sales.drop("cod_pess_empr").join(items, "num_venda", "inner").join(lots, LOT_KEY, "inner")


def _known_customers(per_customer: DataFrame, fcfo: DataFrame, settings: Settings) -> DataFrame:
    """Rows of registered parties that are not left out of the segmentation."""
    parties = fcfo.select(F.col("codcoligada").alias("codcolcfo"), "codcfo")
    return per_customer.join(parties, ["codcolcfo", "codcfo"], "left_semi").filter(
        ~F.col("codcfo").isin(*settings.excluded_customers)
    )


def customer_features(
    xvenda: DataFrame,
    xitemvenda: DataFrame,
    xsubunidade: DataFrame,
    xempreendimento: DataFrame,
    fcfo: DataFrame,
    settings: Settings = DEFAULT,
    keep_excluded_development: bool = False,
) -> DataFrame:
    """Price paid per m2 per customer, from the raw extracts.

    Sales above the minimum value are joined to their lots; a sale's header
    value counts once per joined lot, as in the published segmentation.  The
    study variant (``keep_excluded_development``) keeps every development.
    """
    bought = _bought_lots(xvenda, xitemvenda, xsubunidade, xempreendimento, settings, keep_excluded_development)
    per_customer = bought.groupBy("codcolcfo", "codcfo").agg(
        F.sum("valor_venda").alias("_valor"), F.sum("area").alias("_area")
    )
    return _known_customers(per_customer, fcfo, settings).select(
        "codcfo", F.round(F.col("_valor") / F.col("_area"), 2).cast("decimal(38,2)").alias(FEATURE)
    )


def customer_purchases(
    xvenda: DataFrame,
    xitemvenda: DataFrame,
    xsubunidade: DataFrame,
    xempreendimento: DataFrame,
    fcfo: DataFrame,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Area bought, amount spent and days since the latest purchase, for the customers of ``customer_features``.

    The days are counted up to ``as_of`` and negative for a later purchase.
    """
    bought = _bought_lots(xvenda, xitemvenda, xsubunidade, xempreendimento, settings, more=("dat_venda",))
    totals = bought.groupBy("codcolcfo", "codcfo").agg(
        F.round(F.sum("area"), 2).cast("decimal(38,2)").alias("area_comprada"),
        F.round(F.sum("valor_venda"), 2).cast("decimal(38,2)").alias("valor_compra"),
        F.datediff(F.lit(settings.as_of), F.max("dat_venda")).alias("dias_ult_compra"),
    )
    return _known_customers(totals, fcfo, settings)


def _vectors(features: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=["_x"], outputCol="features").transform(
        features.withColumn("_x", F.col(FEATURE).cast("double"))
    )


def _fit(vectors: DataFrame, k: int, seed: int, settings: Settings) -> tuple[KMeansModel, float]:
    km = KMeans(
        k=k,
        seed=seed,
        maxIter=settings.kmeans_max_iter,
        tol=settings.kmeans_tol,
        initMode="k-means||",
        featuresCol="features",
        predictionCol="_cluster",
    )
    model = km.fit(vectors)
    return model, model.summary.trainingCost


def fit_best_kmeans(
    vectors: DataFrame, k: int, settings: Settings = DEFAULT, restarts: int | None = None
) -> tuple[KMeansModel, float]:
    """Fit ``restarts`` seeded k-means runs concurrently and keep the lowest cost."""
    restarts = restarts or settings.kmeans_restarts
    with ThreadPoolExecutor(max_workers=min(restarts, 4)) as pool:
        fits = list(pool.map(lambda i: _fit(vectors, k, settings.kmeans_seed + i, settings), range(restarts)))
    return min(fits, key=lambda mc: mc[1])


def segment_customers(features: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Label each feature row with a cluster 0..k-1 of the best k-means fit.

    The features are cached for the fits and released afterwards.  A fit runs two
    stages for each iteration and every task of them reports to the driver, so
    the fits read full partitions, as many as the customers need.  Fewer
    distinct values than ``k`` give that many clusters.
    """
    vectors = _vectors(features).cache()
    packed = None
    try:
        rows = vectors.count()
        if rows == 0:
            return features.select("codcfo", FEATURE, F.lit(None).cast("int").alias("clusters")).limit(0)
        packed = vectors.select("features").coalesce(-(-rows // FIT_ROWS)).cache()
        model, _ = fit_best_kmeans(packed, settings.clusters, settings)
        labelled = model.transform(vectors).select(
            "codcfo", FEATURE, F.col("_cluster").cast("int").alias("clusters")
        )
        return _materialize(labelled)
    finally:
        if packed is not None:
            packed.unpersist()
        vectors.unpersist()


def _materialize(df: DataFrame) -> DataFrame:
    """Cut lineage through a reliable checkpoint in the session's shared folder."""
    from lotwise.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def kmeans_elbow(features: DataFrame, ks=range(1, 11), settings: Settings = DEFAULT) -> DataFrame:
    """Within-cluster sum of squares of the best split of the prices into k clusters, for each k.

    Clusters of single numbers are ranges, so the best ones need no random
    starts.  The executors sum the prices in some thousands of narrow bins,
    each with at most about a thousandth of the rows and of the price range;
    the best split at borders of bins is then found exactly.  Few distinct
    prices have a bin each.
    """
    spark = features.sparkSession
    prices = features.select(F.col(FEATURE).cast("double").alias("_x")).filter("_x is not null").cache()
    try:
        stats = prices.agg(F.avg("_x"), F.count_distinct("_x"), F.min("_x"), F.max("_x")).first()
        mean, distinct, low, high = stats
        if not distinct:
            return spark.createDataFrame([(int(k), 0.0) for k in ks], "k int, inertia double")
        steps = np.linspace(0, 1, ELBOW_BINS + 1)
        quantiles = prices.approxQuantile("_x", steps.tolist(), 0.25 / ELBOW_BINS)
        borders = np.unique(np.concatenate([quantiles, low + steps * (high - low)]))
        bins = Bucketizer(splits=[-np.inf, *borders.tolist(), np.inf], inputCol="_x", outputCol="_bin").transform(prices)
        x = F.col("_x") - mean
        sums = bins.groupBy("_bin").agg(F.count(x), F.sum(x), F.sum(x * x)).orderBy("_bin").collect()
    finally:
        prices.unpersist()
    best = _best_splits(np.array([r[1:] for r in sums], float), max(ks))
    rows = [(int(k), 0.0 if k >= distinct else float(best[k])) for k in ks]
    return spark.createDataFrame(rows, "k int, inertia double")


def _best_splits(bins: np.ndarray, most: int) -> list[float]:
    """Smallest sum of squares for up to ``most`` runs of bins, given as rows of count, sum and sum of squares."""
    before = np.vstack([np.zeros(3), bins.cumsum(axis=0)])
    count, total, squares = (before[None, :, i] - before[:, None, i] for i in range(3))
    cost = np.where(count > 0, np.maximum(squares - total**2 / np.maximum(count, 1), 0), np.inf)
    reached = np.append(0.0, np.full(len(bins), np.inf))
    best = [np.inf]
    for _ in range(most):
        reached = (reached[:, None] + cost).min(axis=0)
        best.append(min(best[-1], reached[-1]))
    return best


def customer_tiers(clustering: DataFrame) -> DataFrame:
    """Price range of each cluster; tier 1 is the cluster with the highest minimum.

    The ranking window runs over one row per cluster.
    """
    ranges = clustering.groupBy("clusters").agg(
        F.min(FEATURE).alias("valor_minimo"), F.max(FEATURE).alias("valor_maximo")
    )
    rank = F.row_number().over(Window.orderBy(F.col("valor_minimo").desc()))
    return ranges.select(
        rank.cast("int").alias("categoria_id"),
        F.col("clusters").alias("cluster_id"),
        F.col("valor_minimo").cast("decimal(38,2)").alias("valor_minimo"),
        F.col("valor_maximo").cast("decimal(38,2)").alias("valor_maximo"),
    )


def dim_customer_tier(tiers: DataFrame) -> DataFrame:
    """Tier dimension: range and name of each tier, plus the unclassified member."""
    name = F.col("categoria_id")
    label = F.when(name == 1, TIER_NAMES[1]).when(name == 2, TIER_NAMES[2]).when(name == 3, TIER_NAMES[3]).otherwise("Não Definido")
    dim = tiers.select(
        "categoria_id",
        F.col("valor_minimo").alias("faixa_m2_minimo"),
        F.col("valor_maximo").alias("faixa_m2_maximo"),
        label.alias("descricao"),
    )
    unclassified = dim.sparkSession.createDataFrame([(0, 0, 0, "Não Classificado")], "a int, b int, c int, d string").select(
        F.col("a").alias("categoria_id"),
        F.col("b").cast("decimal(38,2)").alias("faixa_m2_minimo"),
        F.col("c").cast("decimal(38,2)").alias("faixa_m2_maximo"),
        F.col("d").alias("descricao"),
    )
    return dim.union(unclassified)


def customer_tier_results(sales: DataFrame, items: DataFrame, clustering: DataFrame, tiers: DataFrame) -> DataFrame:
    """Customers, non-draft sales, their value and their arrears per tier.

    A customer belongs to the lowest tier number of its clusters, and to 0
    without one.  Everything is summed per customer first: that leaves one row
    for each to count, whose tier then has only to be looked up once.
    """
    value = items.groupBy("num_venda").agg(F.sum(F.col("vr_item") - F.col("vr_desc") + F.col("vr_acrescimo")).alias("value"))
    late = F.col("valor_em_atraso")
    per_customer = sales.filter("cod_sit_venda <> 10").join(value, "num_venda", "left").groupBy("codcfo").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("value").alias("value"), F.sum(late).alias("late"), F.count_if(late > 0).alias("overdue")
    )
    ranks = F.broadcast(tiers.select(F.col("cluster_id").alias("clusters"), "categoria_id"))
    ranked = clustering.join(ranks, "clusters").groupBy("codcfo").agg(F.min("categoria_id").alias("categoria_id"))
    placed = per_customer.join(ranked, "codcfo", "left").withColumn("categoria_id", F.coalesce("categoria_id", F.lit(0)))
    return placed.groupBy("categoria_id").agg(
        F.count("codcfo").alias("customers"),
        F.sum("sales").alias("sales"),
        money(F.coalesce(F.sum("value"), F.lit(0))).alias("valor_venda"),
        money(F.coalesce(F.sum("late"), F.lit(0))).alias("valor_em_atraso"),
        F.sum("overdue").alias("overdue_sales"),
        (F.sum("overdue") / F.sum("sales")).alias("overdue_share"),
    )


def cluster_describe(clustering: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact quartiles per cluster."""
    x = F.col(FEATURE).cast("double")
    basic = clustering.groupBy("clusters").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
    )
    quart = exact_percentiles(clustering.select("clusters", x.alias("_v")), ["clusters"], "_v", (0.25, 0.5, 0.75))
    return basic.join(quart, "clusters", "left").select(
        "clusters", "count", "mean", "std", "min",
        F.col("p0").alias("p25"), F.col("p1").alias("p50"), F.col("p2").alias("p75"), "max",
    )


def cluster_means(clustering: DataFrame) -> DataFrame:
    """Mean price per m2 per cluster."""
    return clustering.groupBy("clusters").agg(F.avg(F.col(FEATURE).cast("double")).alias(FEATURE))


def cluster_preview(clustering: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` rows of the cluster table in a repeatable order."""
    return clustering.orderBy("codcfo", FEATURE, "clusters").limit(n)


def approx_cluster_quartiles(clustering: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per cluster from mergeable quantile sketches."""
    q = F.percentile_approx(F.col(FEATURE).cast("double"), [0.25, 0.5, 0.75], accuracy)
    return clustering.groupBy("clusters").agg(q.alias("_q")).select(
        "clusters",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
    )


# Reference SQL for DuckDB over the raw extracts (registered as views under their
# names).  Placeholders in braces are filled from the settings; names such as
# ``l_flan`` or ``sv`` are the statements above or in sibling modules, joined into
# one statement by ``lotwise.plans.oracles``.

# Price paid per m2 per customer; {development_filter} leaves out the excluded development or nothing.
# Both sums are positive with 4 decimals; cents = floor((200 v + a) / 2 a) rounds half up exactly.
CUSTOMER_FEATURES_SQL = """
SELECT codcfo, CAST(valorm2 AS DECIMAL(38,2)) AS valorm2 FROM (
  SELECT codcfo, CAST((200 * _v + _a) // (2 * _a) AS DECIMAL(38,0)) / 100 AS valorm2
  FROM (
    WITH v AS (SELECT DISTINCT num_venda, cod_pess_empr, codcolcfo, codcfo, valor_venda FROM xvenda),
         i AS (SELECT DISTINCT num_venda, cod_pess_empr, num_unid, num_sub_unid FROM xitemvenda),
         l AS (SELECT DISTINCT cod_pess_empr, num_unid, num_sub_unid, area FROM xsubunidade),
         e AS (SELECT DISTINCT cod_pess_empr FROM xempreendimento),
         g AS (
           SELECT v.codcolcfo, v.codcfo, sum(v.valor_venda) AS valor, sum(l.area) AS area
           FROM v JOIN i ON i.num_venda = v.num_venda
                  JOIN l ON l.cod_pess_empr = i.cod_pess_empr AND l.num_unid = i.num_unid
                        AND l.num_sub_unid = i.num_sub_unid
                  JOIN e ON e.cod_pess_empr = v.cod_pess_empr
           WHERE v.valor_venda > {min_sale_value} AND l.area > 0 {development_filter}
           GROUP BY v.codcolcfo, v.codcfo)
    SELECT g.codcfo, CAST(g.valor * 10000 AS HUGEINT) AS _v, CAST(g.area * 10000 AS HUGEINT) AS _a
    FROM g
    WHERE EXISTS (SELECT 1 FROM fcfo f WHERE f.codcoligada = g.codcolcfo AND f.codcfo = g.codcfo)
      AND g.codcfo NOT IN ({excluded_customers})))
"""


# Area bought, amount spent and days since the latest purchase per customer.
CUSTOMER_PURCHASES_SQL = """
WITH v AS (SELECT DISTINCT num_venda, cod_pess_empr, codcolcfo, codcfo, valor_venda, dat_venda FROM xvenda),
     i AS (SELECT DISTINCT num_venda, cod_pess_empr, num_unid, num_sub_unid FROM xitemvenda),
     l AS (SELECT DISTINCT cod_pess_empr, num_unid, num_sub_unid, area FROM xsubunidade)
SELECT v.codcolcfo, v.codcfo, CAST(round(sum(l.area), 2) AS DECIMAL(38,2)) AS area_comprada,
       CAST(round(sum(v.valor_venda), 2) AS DECIMAL(38,2)) AS valor_compra,
       CAST(date_diff('day', max(v.dat_venda), DATE '{as_of}') AS INTEGER) AS dias_ult_compra
FROM v JOIN i ON i.num_venda = v.num_venda
       JOIN l ON l.cod_pess_empr = i.cod_pess_empr AND l.num_unid = i.num_unid AND l.num_sub_unid = i.num_sub_unid
WHERE v.valor_venda > {min_sale_value} AND l.area > 0 AND v.cod_pess_empr <> {excluded_development}
  AND v.cod_pess_empr IN (SELECT cod_pess_empr FROM xempreendimento) AND v.codcfo NOT IN ({excluded_customers})
  AND EXISTS (SELECT 1 FROM fcfo f WHERE f.codcoligada = v.codcolcfo AND f.codcfo = v.codcfo)
GROUP BY v.codcolcfo, v.codcfo
"""
