"""The three nightly jobs: land the extracts, segment customers, build the marts.

Each job reads its inputs, runs the models as one Spark plan per output, and
publishes its outputs so readers switch to them only when they are complete.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from lotwise.config import DEFAULT, Settings
from lotwise.plans import lookups, parties, property, segment
from lotwise.plans.validate import land_validation
from lotwise.schemas import RAW_TABLES, REGISTER_DDL
from lotwise.sources import publish
from lotwise.sources.landed import LandedTables, SnapshotTables

CLUSTER_TABLE = "clientes_clustering"
MARTS = ("dim_development", "dim_lot", "dim_customer_tier", "dim_manager", "fact_sales")

# Staging results by table name, in an order in which each one only needs those before it.
STAGING = {
    "stg_empreendimentos": "developments",
    "stg_lotes": "lots",
    "stg_itens_venda": "sale_items",
    "stg_corretores_venda": "sale_broker",
    "stg_gerentes_venda": "sale_manager",
    "stg_gerentes": "managers",
    "stg_categorias_clientes": "customer_tiers",
    "stg_clientes": "customers",
    "stg_lancamentos_baixas": "settlement_values",
    "stg_lancamentos_receber": "receivables",
    "stg_lancamentos_pagar": "payables",
    "stg_vendas_parcelas": "sale_instalments",
    "stg_vendas_valores": "sale_balances",
    "stg_vendas": "sales_with_cancellations",
}
# Staging tables that are landed tables as they are.
STAGED_LANDED = {"stg_vendas_regras_componentes": "xregracomponentevenda", "stg_extratos_caixa": "fxcx"}
STAGED_REGISTERS = {
    "stg_motivos_distrato": "xmotivodistrato", "stg_distratos": "xdistrato", "stg_tabelas_preco_lote": "xtabprecosubunidade",
}

# Landed tables stored bucketed by the ledger-entry key the receivables chain
# joins and aggregates on.  The keys are entry ids, never hot, so the buckets
# are even.  Tables keyed by cash line or development are left unbucketed:
# one placeholder line or one development can hold a third of their rows.
SNAPSHOT_BUCKETING = {
    "flan": ("codcoligada", "idlan"),
    "flanintegracao": ("codcoligada", "idlan"),
    "xvendaparcela": ("codcollan", "idlan"),
}


class LandingError(RuntimeError):
    """A landed table broke its declared schema; nothing was published."""


class BuildError(RuntimeError):
    """One or more marts failed to build; they keep their earlier contents."""


def nightly_extract(
    spark: SparkSession,
    raw_dir: str,
    snapshot_root: str,
    settings: Settings = DEFAULT,
    tables: Iterable[str] = RAW_TABLES,
) -> DataFrame:
    """Land every raw extract, validate it and publish all tables as one snapshot.

    The landed tables are written once into a new, unpublished run folder;
    validation reads them back from there (cheap columnar scans), and only a
    clean run gets the marker that makes it current.  Returns rows landed per
    table.
    """
    source = LandedTables(spark, raw_dir, settings)
    return _publish_landed(spark, snapshot_root, {name: source.landed(name) for name in tables}, settings)


def registers_extract(
    spark: SparkSession, raw_dir: str, registers_root: str, settings: Settings = DEFAULT
) -> DataFrame:
    """Land, validate and publish the buyer, cancellation, reason and price registers as one snapshot.

    They come with every row and column; a missing or repeated key keeps the
    previous snapshot.  Returns rows landed per table.
    """
    source = LandedTables(spark, raw_dir, settings)
    plans = {name: lookups.register_rows(name, source.raw(name)) for name in REGISTER_DDL}
    return _publish_landed(spark, registers_root, plans, settings)


def _publish_landed(
    spark: SparkSession, snapshot_root: str, plans: Mapping[str, DataFrame], settings: Settings
) -> DataFrame:
    """Write the landed tables under a new run, validate what was written and make it current; rows per table."""
    run = publish.new_run_name()
    run_dir = os.path.join(snapshot_root, run)
    buckets = settings.snapshot_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def land(name: str) -> int:
        path = os.path.join(run_dir, name)
        if name in SNAPSHOT_BUCKETING:
            return publish.write_bucketed(plans[name], path, SNAPSHOT_BUCKETING[name], buckets)
        return publish.write_counted(plans[name], path, mode="errorifexists")

    # The tables are independent, so their writes run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=min(4, len(plans))) as pool:
        rows = dict(zip(plans, pool.map(land, plans)))
    written = {name: spark.read.parquet(os.path.join(run_dir, name)) for name in rows}
    bad = land_validation(written).collect()
    if bad:
        failed = sorted({r["table_name"] for r in bad})
        detail = "; ".join(f"{r['table_name']}.{r['column_name']} {r['rule']} ({r['bad_rows']} rows)" for r in bad)
        raise LandingError(f"landing rejected for {', '.join(failed)}: {detail}")
    publish.mark_published(spark, snapshot_root, run)
    return spark.createDataFrame(sorted(rows.items()), "table_name string, rows bigint")


def customer_segmentation(
    spark: SparkSession, raw_dir: str, cluster_root: str, settings: Settings = DEFAULT
) -> DataFrame:
    """Compute the price-per-m2 feature, fit k-means and replace the table ``clientes_clustering``.

    Prints the per-cluster statistics as the run report and returns the
    published cluster rows.
    """
    t = LandedTables(spark, raw_dir, settings)
    features = segment.customer_features(
        t.raw("xvenda"), t.raw("xitemvenda"), t.raw("xsubunidade"), t.raw("xempreendimento"), t.raw("fcfo"), settings
    )
    labelled = segment.segment_customers(features, settings)
    publish.materialize(spark, cluster_root, CLUSTER_TABLE, labelled)
    published = publish.read_published(spark, os.path.join(cluster_root, CLUSTER_TABLE))
    for row in segment.cluster_describe(published).orderBy("clusters").collect():
        print("cluster", row.asDict())
    return published


def staging_tables(
    spark: SparkSession,
    snapshot_root: str,
    registers_root: str,
    cluster_root: str,
    staging_root: str,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Store every staging result as a named table, for marts, later jobs and analysts.

    Each result is stored before the next one is computed, which reads it from
    there.  Landed tables are not copied: their staging names stand for the
    published snapshots.  A rerun replaces the contents.  Returns rows per table.
    """
    from lotwise.warehouse import Warehouse

    snapshot, registers = (publish.current_run(spark, root) for root in (snapshot_root, registers_root))
    if snapshot is None or registers is None:
        raise FileNotFoundError(f"no published snapshot under {registers_root if snapshot else snapshot_root}")
    clustering = publish.read_published(spark, os.path.join(cluster_root, CLUSTER_TABLE))
    wh = Warehouse(SnapshotTables(spark, snapshot, registers, settings), settings, clustering=clustering)
    rows = {}
    for table, result in STAGING.items():
        rows[table] = publish.materialize(spark, staging_root, table, getattr(wh, result))
        wh.replace(result, publish.read_published(spark, os.path.join(staging_root, table)))
    for folder, names in ((snapshot, STAGED_LANDED), (registers, STAGED_REGISTERS)):
        for table, landed in names.items():
            path = os.path.join(folder, landed)
            publish.name_table(spark, table, path)
            rows[table] = spark.read.parquet(path).count()
    return spark.createDataFrame(sorted(rows.items()), "model string, rows bigint")


def build_warehouse(
    spark: SparkSession,
    snapshot_root: str,
    cluster_root: str,
    marts_root: str,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Build the staging models from the published snapshot and publish each mart.

    Each mart is laid out for lookup by its first column and replaces its
    earlier contents only when its own write succeeds.  Returns rows per mart.
    """
    from lotwise.warehouse import Warehouse

    snapshot = publish.current_run(spark, snapshot_root)
    if snapshot is None:
        raise FileNotFoundError(f"no published snapshot under {snapshot_root}")
    clustering = publish.read_published(spark, os.path.join(cluster_root, CLUSTER_TABLE))
    wh = Warehouse(SnapshotTables(spark, snapshot, settings=settings), settings, clustering=clustering)
    builders = {
        "dim_development": lambda: property.dim_development(wh.developments),
        "dim_lot": lambda: property.dim_lot(wh.lots),
        "dim_customer_tier": lambda: segment.dim_customer_tier(wh.customer_tiers),
        "dim_manager": lambda: parties.dim_manager(wh.managers),
        "fact_sales": lambda: wh.fact_sales,
    }
    planned, failed = {}, {}
    for mart in MARTS:
        try:
            planned[mart] = builders[mart]()
        except Exception as exc:  # a failed mart must not stop the others
            failed[mart] = exc

    def write(mart: str):
        df = planned[mart]
        try:
            return publish.materialize(spark, marts_root, mart, df, key=df.columns[0]), None
        except Exception as exc:  # a failed mart must not stop the others
            return None, exc

    # Marts are independent outputs, so they are written as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=max(1, min(4, len(planned)))) as pool:
        results = dict(zip(planned, pool.map(write, planned)))
    rows = {m: r for m, (r, e) in results.items() if e is None}
    failed.update({m: e for m, (r, e) in results.items() if e is not None})
    if failed:
        raise BuildError("marts failed: " + ", ".join(f"{m} ({e.__class__.__name__}: {e})" for m, e in failed.items()))
    return spark.createDataFrame(sorted(rows.items()), "mart string, rows bigint")
