"""Parties in their roles: buyers, brokers and managers credited on sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.config import DEFAULT, Settings
from lotwise.functions.columns import age_years
from lotwise.operators.groups import latest_per_group
from lotwise.operators.joins import salted_lookup_join

SALE = ["codcoligada", "num_venda"]
UNKNOWN_PARTY = "00000000"
UNDEFINED = "Não Definido"


def _credited(
    sellers: DataFrame,
    parties: DataFrame,
    groups: tuple[str, ...],
    hot_source: DataFrame | None = None,
    rows_per_bucket: int = DEFAULT.hot_rows_per_bucket,
) -> DataFrame:
    """Sellers whose party exists and has one of the role codes ``groups``.

    ``hot_source`` (with ``codcolcfo`` and ``codcfo``) is where party
    frequencies are counted, for instance the sellers before repeats are removed.
    """
    role = parties.filter(F.col("grpven").isin(*groups)).select(
        F.col("codcoligada").alias("codcolcfo"), "codcfo", "grpven"
    )
    # A party credited on many sales (the sales director, a top broker) is a hot
    # key of this join; the salted join spreads its sellers over many tasks.
    return salted_lookup_join(
        sellers.select(*SALE, "idvendedor", "codcolcfo", "codcfo"),
        role,
        ["codcolcfo", "codcfo"],
        ["codcolcfo", "codcfo"],
        how="inner",
        rows_per_bucket=rows_per_bucket,
        hot_source=None if hot_source is None else hot_source.select("codcolcfo", "codcfo"),
    )


def sale_broker(
    sellers: DataFrame, parties: DataFrame, settings: Settings = DEFAULT, hot_source: DataFrame | None = None
) -> DataFrame:
    """The broker credited with each sale: its highest seller id among brokers."""
    df = _credited(sellers, parties, settings.broker_groups, hot_source, settings.hot_rows_per_bucket)
    return latest_per_group(df, SALE, "idvendedor", ["codcfo", "grpven"])


def sale_manager(
    sellers: DataFrame, parties: DataFrame, settings: Settings = DEFAULT, hot_source: DataFrame | None = None
) -> DataFrame:
    """The manager credited with each sale, never the sales director."""
    df = _credited(sellers, parties, settings.manager_groups, hot_source, settings.hot_rows_per_bucket).filter(
        F.col("codcfo") != F.lit(settings.sales_director)
    )
    return latest_per_group(df, SALE, "idvendedor", ["codcfo", "grpven"])


PARTY_COLUMNS = [
    "codcoligada", "codcfo", "nome", "nomefantasia", "bairro", "cidade", "codetd", "cep",
    "codmunicipio", "dtnascimento",
]


def managers(parties: DataFrame, credited: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Parties credited as manager on some sale (matched on the code alone), with age."""
    # Distinct codes first: partial aggregation collapses a party credited on
    # many sales before the shuffle, so the semi join sees each code once.
    codes = credited.select("codcfo").distinct()
    return (
        parties.filter(F.col("codcfo") != F.lit(settings.sales_director))
        .join(codes, "codcfo", "left_semi")
        .select(*PARTY_COLUMNS, age_years("dtnascimento", settings.as_of).alias("idade"))
    )


def brokers(
    parties: DataFrame,
    credited: DataFrame,
    settings: Settings = DEFAULT,
    broker_types: DataFrame | None = None,
) -> DataFrame:
    """Parties credited as broker on some sale, with broker type and age.

    ``broker_types`` (codcliente, descricao) names the role codes; brokers with
    a code that it lacks drop.  Without it the type is the code itself.
    """
    df = parties.join(credited.select("codcfo").distinct(), "codcfo", "left_semi")
    if broker_types is not None:
        labels = broker_types.select(F.col("codcliente").alias("grpven"), F.col("descricao").alias("_tipo"))
        df = df.join(labels, "grpven", "inner")
    else:
        df = df.withColumn("_tipo", F.col("grpven"))
    return df.select(
        *PARTY_COLUMNS,
        age_years("dtnascimento", settings.as_of).alias("idade"),
        F.coalesce(F.col("_tipo"), F.lit(UNDEFINED)).alias("tipo_corretor"),
    )


def dim_broker(broker_rows: DataFrame) -> DataFrame:
    """Broker dimension with the unknown member, duplicates removed."""
    dim = broker_rows.select(
        F.col("codcfo").alias("corretor_id"), "nome", F.col("nomefantasia").alias("nome_fantasia"),
        "bairro", "cidade", F.col("codetd").alias("estado"), "tipo_corretor",
    )
    unknown = dim.sparkSession.createDataFrame(
        [(UNKNOWN_PARTY, UNDEFINED, UNDEFINED, UNDEFINED, UNDEFINED, "ND", UNDEFINED)], dim.schema
    )
    return dim.unionByName(unknown).distinct()


def dim_manager(manager_rows: DataFrame) -> DataFrame:
    """Manager dimension with the unknown member, duplicates removed."""
    dim = manager_rows.select(
        F.col("codcfo").alias("gerente_id"), "nome", F.col("nomefantasia").alias("nome_fantasia"),
        "cidade", F.col("codetd").alias("estado"),
    )
    unknown = dim.sparkSession.createDataFrame(
        [(UNKNOWN_PARTY, UNDEFINED, UNDEFINED, UNDEFINED, "ND")], dim.schema
    )
    return dim.unionByName(unknown).distinct()


def customers(
    parties: DataFrame,
    buyers: DataFrame,
    clustering: DataFrame,
    tiers: DataFrame,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Parties that appear as a buyer, with tier, average price per m2 and age.

    ``buyers`` has a ``codcfo`` column (buyer codes of sales); a party is
    matched on its code alone.  ``clustering`` is the segmentation output and
    ``tiers`` maps each cluster to its tier; a customer without a cluster has
    tier 0 and price 0.
    """
    tiered = clustering.join(
        tiers.select(F.col("cluster_id").alias("clusters"), "categoria_id"), "clusters", "inner"
    ).select("codcfo", "categoria_id", F.col("valorm2").alias("_valorm2"))
    codes = buyers.select("codcfo").filter(F.col("codcfo").isNotNull()).distinct()
    df = parties.join(codes, "codcfo", "left_semi")
    df = df.join(tiered, "codcfo", "left")
    return df.select(
        *PARTY_COLUMNS,
        "grpven",
        F.coalesce(F.col("categoria_id"), F.lit(0)).cast("int").alias("categoria_id"),
        F.coalesce(F.col("_valorm2"), F.lit(0)).cast("decimal(38,2)").alias("valor_medio_m2"),
        age_years("dtnascimento", settings.as_of).alias("idade"),
    )


def dim_customer(customer_rows: DataFrame, details: DataFrame | None = None) -> DataFrame:
    """Customer dimension: tier, price per m2, age and decoded personal attributes.

    ``details`` has the person-details shape (codcoligada, codcfo, nom_prof,
    dsc_est_civ, cod_sexo, nat_cfo, pg_aluguel, empr_renda); missing details
    read 'Não Definido', 'ND' or 0.
    """
    from lotwise.functions.columns import upper_decode

    df = customer_rows
    detail_cols = ["nom_prof", "dsc_est_civ", "cod_sexo", "nat_cfo", "pg_aluguel", "empr_renda"]
    if details is not None:
        df = df.join(details.select("codcoligada", "codcfo", *detail_cols), ["codcoligada", "codcfo"], "left")
    else:
        df = df.withColumns(
            {c: F.lit(None).cast("decimal(15,4)" if c == "empr_renda" else "string") for c in detail_cols}
        )
    return df.select(
        F.col("codcfo").alias("cliente_id"),
        "nome",
        F.col("nomefantasia").alias("nome_fantasia"),
        "bairro",
        "cidade",
        F.col("codetd").alias("estado"),
        "cep",
        F.col("dtnascimento").alias("data_nascimento"),
        "idade",
        "categoria_id",
        "valor_medio_m2",
        F.coalesce("nom_prof", F.lit(UNDEFINED)).alias("profissao"),
        F.coalesce("dsc_est_civ", F.lit(UNDEFINED)).alias("estado_civil"),
        F.coalesce("nat_cfo", F.lit(UNDEFINED)).alias("naturalidade"),
        F.coalesce("empr_renda", F.lit(0)).cast("decimal(15,4)").alias("renda"),
        upper_decode("cod_sexo", {"M": "Masculino", "F": "Feminino"}, UNDEFINED).alias("sexo"),
        upper_decode("pg_aluguel", {"S": "Sim", "N": "Não"}, "ND").alias("paga_aluguel"),
    )


# Reference SQL for DuckDB over the raw extracts (registered as views under their
# names).  Placeholders in braces are filled from the settings; names such as
# ``l_flan`` or ``sv`` are the statements above or in sibling modules, joined into
# one statement by ``lotwise.plans.oracles``.

# Broker credited with each sale: highest seller id among brokers.
SALE_BROKER_SQL = """
SELECT codcoligada, num_venda, idvendedor, codcfo, grpven FROM (
  SELECT s.codcoligada, s.num_venda, s.idvendedor, p.codcfo, p.grpven,
         row_number() OVER (PARTITION BY s.codcoligada, s.num_venda ORDER BY s.idvendedor DESC) AS rn
  FROM l_xvendedor s JOIN l_fcfo p ON p.codcoligada = s.codcolcfo AND p.codcfo = s.codcfo
  WHERE p.grpven IN ({broker_groups})) WHERE rn = 1
"""


# Manager credited with each sale, the sales director left out.
SALE_MANAGER_SQL = """
SELECT codcoligada, num_venda, idvendedor, codcfo, grpven FROM (
  SELECT s.codcoligada, s.num_venda, s.idvendedor, p.codcfo, p.grpven,
         row_number() OVER (PARTITION BY s.codcoligada, s.num_venda ORDER BY s.idvendedor DESC) AS rn
  FROM l_xvendedor s JOIN l_fcfo p ON p.codcoligada = s.codcolcfo AND p.codcfo = s.codcfo
  WHERE p.grpven IN ({manager_groups}) AND s.codcfo <> {sales_director}) WHERE rn = 1
"""


# Parties credited as manager, with their age.
MANAGERS_SQL = """
SELECT codcoligada, codcfo, nome, nomefantasia, bairro, cidade, codetd, cep, codmunicipio, dtnascimento,
       CAST(date_part('year', DATE '{as_of}') - date_part('year', dtnascimento)
            - CASE WHEN (date_part('month', DATE '{as_of}'), date_part('day', DATE '{as_of}'))
                        < (date_part('month', dtnascimento), date_part('day', dtnascimento))
                   THEN 1 ELSE 0 END AS INTEGER) AS idade
FROM l_fcfo p
WHERE p.codcfo <> {sales_director} AND EXISTS (SELECT 1 FROM manager m WHERE m.codcfo = p.codcfo)
"""


# Manager dimension with an unknown member (from managers).
DIM_MANAGER_SQL = """
SELECT DISTINCT * FROM (
  SELECT codcfo AS gerente_id, nome, nomefantasia AS nome_fantasia, cidade, codetd AS estado FROM managers
  UNION ALL SELECT '00000000', 'Não Definido', 'Não Definido', 'Não Definido', 'ND')
"""
