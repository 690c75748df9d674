"""The warehouse models wired to a folder of raw extracts.

``Warehouse`` builds every staging model once per instance from the landed
tables, so a report that needs settlement values three times plans them once
and Spark can reuse the exchange.  The module-level functions take a Spark
session and the folder of raw extracts and return one model or report each;
they are the entry points of the command line and of scheduled jobs.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lotwise.config import DEFAULT, Settings
from lotwise.operators import profile
from lotwise.plans import jobs, ledger, lookups, marts, parties, property, reports, segment
from lotwise.plans import sales as sales_plans
from lotwise.plans.validate import land_validation as validate_landed
from lotwise.schemas import RAW_TABLES, raw_schema
from lotwise.session import lasting_dir
from lotwise.sources import publish
from lotwise.sources.landed import LandedTables
from lotwise.streaming import receipts


class Warehouse:
    """Staging models over one set of landed tables and one ``as_of`` date."""

    def __init__(
        self,
        tables: LandedTables,
        settings: Settings | None = None,
        clustering: DataFrame | None = None,
    ):
        self.tables = tables
        self.settings = settings or tables.settings
        self._clustering = clustering

    @classmethod
    def from_dir(cls, spark: SparkSession, base_dir: str, settings: Settings = DEFAULT) -> "Warehouse":
        return cls(LandedTables(spark, base_dir, settings), settings)

    def landed(self, name: str) -> DataFrame:
        return self.tables.landed(name)

    def replace(self, model: str, stored: DataFrame) -> None:
        """Let the models that need ``model`` read its stored rows from now on."""
        self.__dict__[model] = stored

    # ledger chain
    def _settlement_refs(self) -> DataFrame:
        """Cash-line references of the settlements, counted before repeats are removed."""
        return self.tables.counting_rows("flanbaixa").select("codcolxcx", "idxcx")

    @cached_property
    def settlement_values(self) -> DataFrame:
        rows, repeats = self.tables.settlements()
        return ledger.settlement_values(rows, self.landed("fxcx"), self.settings, self._settlement_refs(), repeats)

    @cached_property
    def settlement_values_all_lines(self) -> DataFrame:
        rows, repeats = self.tables.settlements()
        return ledger.settlement_values(rows, self.tables.all_cash_lines(), self.settings, self._settlement_refs(), repeats)

    @cached_property
    def receivables(self) -> DataFrame:
        return ledger.receivables(
            self.tables.entry_rows("flan"), self.tables.entry_rows("flanintegracao"), self.settlement_values, self.settings
        )

    @cached_property
    def payables(self) -> DataFrame:
        return ledger.payables(self.tables.entry_rows("flan"), self.settlement_values, self.settings)

    @cached_property
    def sale_instalments(self) -> DataFrame:
        return ledger.sale_instalments(self.tables.entry_rows("xvendaparcela"), self.receivables)

    @cached_property
    def early_receipts(self) -> DataFrame:
        return ledger.early_receipts(
            self.landed("xvenda"), self.sale_instalments, self.settlement_values, self.settings
        )

    @cached_property
    def contract_interest(self) -> DataFrame:
        return ledger.contract_interest(
            self.landed("xvenda"), self.tables.entry_rows("xvendaparcela"), self.tables.counting_rows("flan"),
            self.landed("xregracomponentevenda"), self.settings,
        )

    @cached_property
    def sale_balances(self) -> DataFrame:
        return ledger.sale_balances(
            self.landed("xvenda"), self.sale_instalments, self.early_receipts, self.contract_interest, self.settings
        )

    @cached_property
    def sales(self) -> DataFrame:
        return sales_plans.sales(self.landed("xvenda"), self.sale_balances, self.settings)

    @cached_property
    def sales_with_cancellations(self) -> DataFrame:
        return sales_plans.sales(
            self.landed("xvenda"), self.sale_balances, self.settings, cancellations=self.cancellations
        )

    # property
    @cached_property
    def developments(self) -> DataFrame:
        return property.developments(self.landed("xempreendimento"), self.settings)

    @cached_property
    def lots(self) -> DataFrame:
        return property.lots(self.landed("xsubunidade"))

    @cached_property
    def sale_items(self) -> DataFrame:
        return property.sale_items(
            self.landed("xitemvenda"), self.landed("xempreendimento"), self.landed("xsubunidade"), self.settings,
            self.tables.counting_rows("xitemvenda").select("cod_pess_empr"),
        )

    # parties
    @cached_property
    def sale_broker(self) -> DataFrame:
        return parties.sale_broker(
            self.landed("xvendedor"), self.landed("fcfo"), self.settings, self.tables.counting_rows("xvendedor")
        )

    @cached_property
    def sale_manager(self) -> DataFrame:
        return parties.sale_manager(
            self.landed("xvendedor"), self.landed("fcfo"), self.settings, self.tables.counting_rows("xvendedor")
        )

    @cached_property
    def brokers(self) -> DataFrame:
        return parties.brokers(self.landed("fcfo"), self.sale_broker, self.settings)

    @cached_property
    def managers(self) -> DataFrame:
        return parties.managers(self.landed("fcfo"), self.sale_manager, self.settings)

    # marts
    @cached_property
    def fact_sales(self) -> DataFrame:
        return marts.fact_sales(
            self.sales, self.sale_items, self.developments, self.sale_broker, self.sale_manager, self.settings,
            self.tables.counting_rows("xvenda").select("cod_pess_empr"),
        )

    # segmentation
    def features(self, study: bool = False) -> DataFrame:
        t = self.tables
        return segment.customer_features(
            t.raw("xvenda"), t.raw("xitemvenda"), t.raw("xsubunidade"), t.raw("xempreendimento"),
            t.raw("fcfo"), self.settings, keep_excluded_development=study,
        )

    @cached_property
    def cancellations(self) -> DataFrame:
        return lookups.cancellations(lookups.extract_cancellations(self.tables.raw("xdistrato")))

    @cached_property
    def clustering(self) -> DataFrame:
        """Published cluster rows when given, else a fresh segmentation."""
        if self._clustering is not None:
            return self._clustering
        return segment.segment_customers(self.features(), self.settings)

    @cached_property
    def customer_tiers(self) -> DataFrame:
        return segment.customer_tiers(self.clustering)

    @cached_property
    def customers(self) -> DataFrame:
        return parties.customers(
            self.landed("fcfo"), self.tables.raw("xcomprador"), self.clustering, self.customer_tiers, self.settings
        )


def _wh(spark: SparkSession, base_dir: str, as_of=None, settings: Settings = DEFAULT) -> Warehouse:
    return Warehouse.from_dir(spark, base_dir, settings.with_as_of(as_of))


def settlement_values(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Recognised receipt and effective date of each landed settlement."""
    return _wh(spark, base_dir, as_of).settlement_values


def settlement_values_all_lines(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Settlement values against every cash line, cleared or not."""
    return _wh(spark, base_dir, as_of).settlement_values_all_lines


def receivables(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Per receivable entry: barter flag, amount due, received and open."""
    return _wh(spark, base_dir, as_of).receivables


def payables(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Per payable entry: amount due, paid and open."""
    return _wh(spark, base_dir, as_of).payables


def sale_instalments(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Each landed instalment with its receivable entry's amounts."""
    return _wh(spark, base_dir, as_of).sale_instalments


def early_receipts(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Per sale: receipts in the early window and the last payment date."""
    return _wh(spark, base_dir, as_of).early_receipts


def contract_interest(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Per sale: yearly interest of the current plan and whether instalments are fixed."""
    return _wh(spark, base_dir, as_of).contract_interest


def sale_balances(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Per sale: instalment count, received, open and overdue amounts."""
    return _wh(spark, base_dir, as_of).sale_balances


def sales(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Every landed sale with labels, balances, flags and delinquency."""
    return _wh(spark, base_dir, as_of).sales


def overdue_by_development(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """How much is overdue in each development on ``as_of``, and on how many sales."""
    return sales_plans.overdue_by_development(_wh(spark, base_dir, as_of).sales)


def top_overdue_sales(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """The twenty sales with the largest overdue amount on ``as_of``."""
    return sales_plans.top_overdue_sales(_wh(spark, base_dir, as_of).sales)


def payables_open_by_company(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Open payables per company."""
    return reports.payables_open_by_company(_wh(spark, base_dir, as_of).payables)


def monthly_receipts(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Money recognised per company and month of settlement."""
    return reports.monthly_receipts(_wh(spark, base_dir, as_of).settlement_values)


def receivables_aging(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Open receivables per company by days overdue."""
    wh = _wh(spark, base_dir, as_of)
    return reports.receivables_aging(wh.receivables, wh.settings.as_of)


def receipts_forecast(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Money still expected per company and month of due date."""
    wh = _wh(spark, base_dir, as_of)
    return reports.receipts_forecast(wh.sale_instalments, wh.landed("xvenda"), wh.settings.as_of)


def aging_by_development(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Open instalment amounts per development by days overdue."""
    wh = _wh(spark, base_dir, as_of)
    return reports.aging_by_development(wh.sale_instalments, wh.landed("xvenda"), wh.settings.as_of)


def receipt_punctuality(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Money received on time and late per company and month of due date."""
    wh = _wh(spark, base_dir, as_of)
    return reports.receipt_punctuality(
        wh.receivables,
        wh.settlement_values,
        wh.settings.hot_rows_per_bucket,
        hot_source=wh.tables.counting_rows("flanbaixa").select("codcoligada", "idlan"),
    )


def cancellation_rate_by_development(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Share of sales cancelled per development and year of sale."""
    return sales_plans.cancellation_rate_by_development(_wh(spark, base_dir, as_of).landed("xvenda"))


def approx_distinct_buyers_by_development(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Estimated distinct buyers per development."""
    return sales_plans.approx_distinct_buyers_by_development(_wh(spark, base_dir, as_of).landed("xvenda"))


def interest_rules(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Staging view of the landed interest rules."""
    return _wh(spark, base_dir, as_of).landed("xregracomponentevenda")


def cash_lines(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Staging view of the landed cleared cash lines."""
    return _wh(spark, base_dir, as_of).landed("fxcx")


def developments(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Landed developments with location key and short code."""
    return _wh(spark, base_dir, as_of).developments


def lots(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Landed lots with block and lot keys and padded numbers."""
    return _wh(spark, base_dir, as_of).lots


def sale_items(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Sold lots whose development and lot exist."""
    return _wh(spark, base_dir, as_of).sale_items


def sale_broker(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """The broker credited with each sale."""
    return _wh(spark, base_dir, as_of).sale_broker


def sale_manager(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """The manager credited with each sale."""
    return _wh(spark, base_dir, as_of).sale_manager


def managers(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Parties credited as manager, with age."""
    return _wh(spark, base_dir, as_of).managers


def brokers(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Parties credited as broker, with type and age."""
    return _wh(spark, base_dir, as_of).brokers


def dim_development(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Development dimension."""
    return property.dim_development(_wh(spark, base_dir, as_of).developments)


def dim_lot(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Lot dimension (no price tables in this source: list price 0)."""
    return property.dim_lot(_wh(spark, base_dir, as_of).lots)


def dim_manager(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Manager dimension with the unknown member."""
    return parties.dim_manager(_wh(spark, base_dir, as_of).managers)


def dim_broker(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Broker dimension with the unknown member."""
    return parties.dim_broker(_wh(spark, base_dir, as_of).brokers)


def fact_sales(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Sales fact: one row per non-draft sale and sold lot."""
    return _wh(spark, base_dir, as_of).fact_sales


def top_brokers_by_development(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """The three brokers with most non-draft sales per development."""
    wh = _wh(spark, base_dir, as_of)
    return reports.top_brokers_by_development(wh.landed("xvenda"), wh.sale_broker)


def sales_by_development_month(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Sold lots and sale value per development and month."""
    return reports.sales_by_development_month(_wh(spark, base_dir, as_of).fact_sales)


def customer_features(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Price paid per m2 per customer."""
    return _wh(spark, base_dir, as_of).features()


def customer_features_study(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Study variant of the price-per-m2 feature, keeping every development."""
    return _wh(spark, base_dir, as_of).features(study=True)


def customer_purchases(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Area bought, amount spent and days since the latest purchase per customer."""
    wh = _wh(spark, base_dir, as_of)
    names = ("xvenda", "xitemvenda", "xsubunidade", "xempreendimento", "fcfo")
    return segment.customer_purchases(*[wh.tables.raw(n) for n in names], wh.settings)


def cancellations(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Contract cancellations with type and reason."""
    return _wh(spark, base_dir, as_of).cancellations


def dim_cancel_reason(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Cancellation reason dimension with the unknown member."""
    reasons = _wh(spark, base_dir, as_of).tables.raw("xmotivodistrato")
    return lookups.dim_cancel_reason(lookups.extract_cancel_reasons(reasons))


def sales_with_cancellations(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Every landed sale, with the reason from its cancellation record."""
    return _wh(spark, base_dir, as_of).sales_with_cancellations


def lot_stock_by_development(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Lots, area and list value per development and sales status."""
    wh = _wh(spark, base_dir, as_of)
    prices = lookups.extract_lot_prices(wh.tables.raw("xtabprecosubunidade"))
    return reports.lot_stock_by_development(wh.landed("xsubunidade"), prices)


def cash_reconciliation(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Cash statement lines against the settlements booked on them."""
    wh = _wh(spark, base_dir, as_of)
    return reports.cash_reconciliation(wh.landed("fxcx"), wh.landed("flanbaixa"))


def customer_clusters(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Customers labelled with their k-means cluster."""
    return _wh(spark, base_dir, as_of).clustering


def kmeans_elbow(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Within-cluster sum of squares for k = 1..10."""
    wh = _wh(spark, base_dir, as_of)
    return segment.kmeans_elbow(wh.features(), range(1, 11), wh.settings)


def customer_tiers(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Price range of each customer cluster, ranked into tiers."""
    return _wh(spark, base_dir, as_of).customer_tiers


def dim_customer_tier(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Customer tier dimension."""
    return segment.dim_customer_tier(_wh(spark, base_dir, as_of).customer_tiers)


def cluster_describe(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Summary statistics of price per m2 per cluster."""
    return segment.cluster_describe(_wh(spark, base_dir, as_of).clustering)


def cluster_means(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Mean price per m2 per cluster."""
    return segment.cluster_means(_wh(spark, base_dir, as_of).clustering)


def cluster_preview(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """First five rows of the cluster table."""
    return segment.cluster_preview(_wh(spark, base_dir, as_of).clustering)


def approx_cluster_quartiles(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Approximate quartiles of price per m2 per cluster."""
    return segment.approx_cluster_quartiles(_wh(spark, base_dir, as_of).clustering)


def customers(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Buyers with tier, average price per m2 and age."""
    return _wh(spark, base_dir, as_of).customers


def dim_customer(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Customer dimension (no person-details extract in this source: attributes default)."""
    return parties.dim_customer(_wh(spark, base_dir, as_of).customers)


def describe_table(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Numeric summary of every numeric column of the raw settlements extract."""
    return profile.describe_table(_wh(spark, base_dir, as_of).tables.raw("flanbaixa"))


def null_counts(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """NULLs per column of every raw extract."""
    t = _wh(spark, base_dir, as_of).tables
    return profile.null_counts({n: t.raw(n) for n in RAW_TABLES})


def table_shape(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Shape of every raw extract."""
    t = _wh(spark, base_dir, as_of).tables
    return profile.table_shape({n: t.raw(n) for n in RAW_TABLES})


def land_validation(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Landing-rule violations of every extract; empty when all may land."""
    t = _wh(spark, base_dir, as_of).tables
    return validate_landed({n: t.landed(n) for n in RAW_TABLES})


def _landed(name: str):
    def run(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
        return _wh(spark, base_dir, as_of).landed(name)

    run.__name__ = f"landed_{name}"
    run.__doc__ = f"The landed {name} table."
    return run


extract_developments = _landed("xempreendimento")
extract_parties = _landed("fcfo")
extract_lots = _landed("xsubunidade")
extract_sales = _landed("xvenda")
extract_sale_items = _landed("xitemvenda")
extract_sellers = _landed("xvendedor")
extract_interest_rules = _landed("xregracomponentevenda")
extract_instalments = _landed("xvendaparcela")
extract_ledger = _landed("flan")
extract_ledger_components = _landed("flanintegracao")
extract_settlements = _landed("flanbaixa")
extract_cash_lines = _landed("fxcx")


def _stream_source(base_dir: str, table: str) -> str:
    # The extract may be a single file or a folder of files; a glob covers both.
    return os.path.join(base_dir, f"{table}.parquet*")


def _stream_totals(
    spark: SparkSession, base_dir: str, table: str, new_rows, contributions, keys: list[str], merge: dict[str, str], as_of
) -> DataFrame:
    """Totals after all files that arrived since the last call; the checkpoint remembers what was read."""
    run = lasting_dir(spark, f"stream-{table}", base_dir, as_of)
    output = os.path.join(run, "output")
    stream = receipts.read_stream(spark, _stream_source(base_dir, table), table, max_files_per_trigger=1000)
    query = receipts.start(new_rows(stream), contributions, os.path.join(run, "checkpoint"), output)
    query.awaitTermination()
    return receipts.current_totals(spark, output, keys, merge)


def settlement_receipts_stream(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Receipts per ledger entry kept up to date from the settlements read as a stream.

    Every call goes on where the last one for this folder and date ended.
    """
    settings = DEFAULT.with_as_of(as_of)
    lines = LandedTables(spark, base_dir, settings).landed("fxcx")
    return _stream_totals(
        spark, base_dir, "flanbaixa", receipts.new_settlements,
        lambda batch: receipts.entry_contributions(batch, lines, settings),
        ["codcoligada", "idlan"], receipts.ENTRY_TOTALS, settings.as_of,
    )


def cleared_cash_daily_stream(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Daily cleared cash per company kept up to date from the cash statement read as a stream.

    Every call goes on where the last one for this folder and date ended.
    """
    return _stream_totals(
        spark, base_dir, "fxcx", receipts.new_cleared_lines, receipts.day_contributions,
        ["codcoligada", "day"], receipts.DAY_TOTALS, DEFAULT.with_as_of(as_of).as_of,
    )


class NightlyJobs:
    """The jobs over one folder of extracts and one date, with their outputs under the checkpoint folder.

    Outputs keep their place, so a job replaces what its last run published and
    reads what the jobs before it published; those that never ran are run first.
    """

    def __init__(self, spark: SparkSession, base_dir: str, as_of=None):
        self.spark, self.base_dir, self.settings = spark, base_dir, DEFAULT.with_as_of(as_of)

    def root(self, purpose: str) -> str:
        return lasting_dir(self.spark, purpose, self.base_dir, self.settings.as_of)

    def run(self, job, purpose: str) -> DataFrame:
        """A job that reads the extracts."""
        return job(self.spark, self.base_dir, self.root(purpose), self.settings)

    def published(self, job, purpose: str, table: str = "") -> str:
        """Where ``job`` publishes, after a first run if there was none."""
        if publish.current_run(self.spark, os.path.join(self.root(purpose), table)) is None:
            self.run(job, purpose)
        return self.root(purpose)

    def snapshot(self) -> str:
        return self.published(jobs.nightly_extract, "snapshots")

    def clusters(self) -> str:
        return self.published(jobs.customer_segmentation, "clusters", jobs.CLUSTER_TABLE)


def nightly_extract(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Land, validate and publish all extracts as the current snapshot."""
    return NightlyJobs(spark, base_dir, as_of).run(jobs.nightly_extract, "snapshots")


def registers_extract(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Land, validate and publish the buyer, cancellation, reason and price registers as the current snapshot."""
    return NightlyJobs(spark, base_dir, as_of).run(jobs.registers_extract, "registers")


def customer_segmentation(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Segment customers and replace the table ``clientes_clustering``."""
    return NightlyJobs(spark, base_dir, as_of).run(jobs.customer_segmentation, "clusters")


def staging_tables(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Store the staging results as named tables, from the published snapshots and the cluster table."""
    night = NightlyJobs(spark, base_dir, as_of)
    registers = night.published(jobs.registers_extract, "registers")
    return jobs.staging_tables(spark, night.snapshot(), registers, night.clusters(), night.root("staging"), night.settings)


def build_warehouse(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Build the marts from the published snapshot and the cluster table, and report rows per mart."""
    night = NightlyJobs(spark, base_dir, as_of)
    return jobs.build_warehouse(spark, night.snapshot(), night.clusters(), night.root("marts"), night.settings)


def sale_vintages(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Share of each month's sales that was paid by each month after it."""
    wh = _wh(spark, base_dir, as_of)
    return reports.sale_vintages(
        wh.landed("xvenda"), wh.tables.entry_rows("xvendaparcela"), wh.receivables, wh.settlement_values, wh.settings.as_of
    )


def collection_rate_by_development(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Share of the money due each month that came in by its due date, per development."""
    wh = _wh(spark, base_dir, as_of)
    return reports.collection_rate_by_development(
        wh.landed("xvenda"), wh.tables.entry_rows("xvendaparcela"), wh.receivables, wh.settlement_values, wh.settings.as_of
    )


def fact_orphan_keys(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Sales fact rows that point at a member their dimension lacks, per column."""
    wh = _wh(spark, base_dir, as_of)
    wh.replace("sales", wh.sales_with_cancellations)
    buyers = wh.landed("fcfo").join(wh.tables.raw("xcomprador"), "codcfo", "left_semi")
    reasons = lookups.dim_cancel_reason(wh.tables.raw("xmotivodistrato"))
    return marts.orphan_keys(wh.fact_sales, {
        "cliente_id": buyers.select("codcfo"),
        "gerente_id": parties.dim_manager(wh.managers).select("gerente_id"),
        "lote_id": wh.lots.select("lote_id"),
        "motivo_distrato_id": reasons.select("motivo_distrato_id"),
    })


def customer_tier_results(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Customers, sales, sales value and arrears per customer tier."""
    wh = _wh(spark, base_dir, as_of)
    return segment.customer_tier_results(wh.sales, wh.sale_items, wh.clustering, wh.customer_tiers)


def _null_counts_sql() -> str:
    parts = []
    for table in RAW_TABLES:
        for f in raw_schema(table).fields:
            parts.append(
                f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, "
                f"count(*) FILTER (WHERE {f.name} IS NULL) AS nulls FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


def _table_shape_sql() -> str:
    parts = []
    for table in RAW_TABLES:
        schema = raw_schema(table)
        types = ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in schema.fields)
        parts.append(
            f"SELECT '{table}' AS table_name, count(*) AS row_count, CAST({len(schema.fields)} AS INTEGER) "
            f"AS column_count, '{types}' AS column_types FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


def _describe_sql() -> str:
    parts = []
    for f in raw_schema("flanbaixa").fields:
        if f.dataType.simpleString() in ("int", "bigint", "decimal(15,4)"):
            x = f"CAST({f.name} AS DOUBLE)"
            parts.append(
                f"SELECT '{f.name}' AS column_name, count({x}) AS count, avg({x}) AS mean, stddev_samp({x}) AS std, "
                f"min({x}) AS min, quantile_cont({x}, 0.25) AS p25, quantile_cont({x}, 0.5) AS p50, "
                f"quantile_cont({x}, 0.75) AS p75, max({x}) AS max FROM flanbaixa"
            )
    return "\nUNION ALL\n".join(parts)


# Reference SQL for DuckDB over the raw extracts (registered as views under their names).
# NULLs per column of every raw extract.
NULL_COUNTS_SQL = _null_counts_sql()
# Row count, column count and column types of every raw extract.
TABLE_SHAPE_SQL = _table_shape_sql()
# Count, mean, deviation, extremes and quartiles of each numeric settlement column.
DESCRIBE_SETTLEMENTS_SQL = _describe_sql()
