"""The sales fact: one row per non-draft sale and sold lot."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.config import DEFAULT, Settings
from lotwise.functions.columns import money
from lotwise.operators.joins import salted_lookup_join
from lotwise.plans.parties import UNKNOWN_PARTY

FACT_COLUMNS = [
    "venda_id", "coligada_id", "contrato", "empreendimento_id", "cliente_id", "situacao",
    "data_venda", "data_distrato", "data_quitacao", "tipo_venda", "situacao_financeira",
    "modalidade_id", "motivo_distrato_id", "quadra_id", "lote_id", "corretor_id", "gerente_id",
    "local_venda_id", "valor_venda", "valor_recebido", "valor_a_receber", "valor_em_atraso",
    "recebido_a_vista", "parcelas_em_atraso", "valor_em_atraso_financeiro", "valor_em_atraso_permuta",
    "parcelas_fixas", "juros_fixos", "data_ultimo_pagamento", "venda_a_vista",
]


def fact_sales(
    sale_rows: DataFrame,
    items: DataFrame,
    devs: DataFrame,
    broker: DataFrame,
    manager: DataFrame,
    settings: Settings = DEFAULT,
    hot_source: DataFrame | None = None,
) -> DataFrame:
    """Sales fact of the star schema.

    The sale's balances, flags and classification repeat on every lot of the
    sale, so they must be totalled from the sales model, not from this fact.
    ``hot_source`` has the development of each sale, for counting sales cheaply.
    """
    s = sale_rows.filter(F.col("cod_sit_venda") != 10)
    # Sales per development can be very uneven, so busy developments are spread over tasks.
    loc = devs.select("cod_pess_empr", F.col("localizacao_id").alias("local_venda_id"))
    dev = ["cod_pess_empr"]
    located = salted_lookup_join(s, loc, dev, dev, "inner", settings.hot_rows_per_bucket, hot_source)
    b = broker.select("codcoligada", "num_venda", F.col("codcfo").alias("corretor_id"))
    m = manager.select("codcoligada", "num_venda", F.col("codcfo").alias("gerente_id"))
    df = (
        located.join(items, "num_venda", "inner")
        .join(b, ["codcoligada", "num_venda"], "left")
        .join(m, ["codcoligada", "num_venda"], "left")
    )
    return df.select(
        F.col("num_venda").alias("venda_id"),
        F.col("codcoligada").alias("coligada_id"),
        F.col("num_cont").alias("contrato"),
        F.col("cod_pess_empr").alias("empreendimento_id"),
        F.col("codcfo").alias("cliente_id"),
        F.col("dsc_sit_venda").alias("situacao"),
        F.col("dat_venda").alias("data_venda"),
        F.col("dat_cancela").alias("data_distrato"),
        F.col("dat_quit").alias("data_quitacao"),
        F.col("dsc_tipo_venda").alias("tipo_venda"),
        "situacao_financeira", "modalidade_id", "motivo_distrato_id", "quadra_id", "lote_id",
        F.coalesce("corretor_id", F.lit(UNKNOWN_PARTY)).alias("corretor_id"),
        F.coalesce("gerente_id", F.lit(UNKNOWN_PARTY)).alias("gerente_id"),
        "local_venda_id",
        money(F.col("vr_item") - F.col("vr_desc") + F.col("vr_acrescimo")).alias("valor_venda"),
        "valor_recebido", "valor_a_receber", "valor_em_atraso", "recebido_a_vista", "parcelas_em_atraso",
        "valor_em_atraso_financeiro", "valor_em_atraso_permuta", "parcelas_fixas", "juros_fixos",
        "data_ultimo_pagamento", "venda_a_vista",
    )


def orphan_keys(fact: DataFrame, members: Mapping[str, DataFrame]) -> DataFrame:
    """How many rows and values of each fact column in ``members`` are missing from its dimension.

    ``members`` gives the known values per column, repeated ones included.  One
    pass over the fact counts its values per column first, so a common value
    meets the members as a single row.  NULL is never a member.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("key")) for c in members]))
    used = fact.select(cells.alias("cell")).groupBy("cell.column_name", "cell.key").agg(F.count(F.lit(1)).alias("rows"))
    known = reduce(DataFrame.union, [
        df.select(F.lit(c).alias("column_name"), F.col(df.columns[0]).cast("string").alias("key")) for c, df in members.items()
    ])
    found = used.join(known.distinct().withColumn("known", F.lit(True)), ["column_name", "key"], "left")
    missing = F.col("known").isNull()
    totals = found.groupBy("column_name").agg(
        F.sum("rows").alias("fact_rows"),
        F.sum(F.when(missing, F.col("rows"))).alias("orphan_rows"),
        F.count_if(missing & F.col("key").isNotNull()).alias("orphan_keys"),
    )
    names = fact.sparkSession.createDataFrame([(c,) for c in members], "column_name string")
    return names.join(totals, "column_name", "left").fillna(0).select("column_name", "fact_rows", "orphan_rows", "orphan_keys")


# Reference SQL for DuckDB over the raw extracts (registered as views under their
# names).  Placeholders in braces are filled from the settings; names such as
# ``l_flan`` or ``sv`` are the statements above or in sibling modules, joined into
# one statement by ``lotwise.plans.oracles``.

# Sales fact: one row per non-draft sale and sold lot.
FACT_SALES_SQL = """
SELECT s.num_venda AS venda_id, s.codcoligada AS coligada_id, s.num_cont AS contrato,
       s.cod_pess_empr AS empreendimento_id, s.codcfo AS cliente_id, s.dsc_sit_venda AS situacao,
       s.dat_venda AS data_venda, s.dat_cancela AS data_distrato, s.dat_quit AS data_quitacao,
       s.dsc_tipo_venda AS tipo_venda, s.situacao_financeira, s.modalidade_id, s.motivo_distrato_id,
       i.quadra_id, i.lote_id, coalesce(b.codcfo, '00000000') AS corretor_id,
       coalesce(m.codcfo, '00000000') AS gerente_id, d.localizacao_id AS local_venda_id,
       CAST(i.vr_item - i.vr_desc + i.vr_acrescimo AS DECIMAL(38,4)) AS valor_venda,
       s.valor_recebido, s.valor_a_receber, s.valor_em_atraso, s.recebido_a_vista, s.parcelas_em_atraso,
       s.valor_em_atraso_financeiro, s.valor_em_atraso_permuta, s.parcelas_fixas, s.juros_fixos,
       s.data_ultimo_pagamento, s.venda_a_vista
FROM sales s
JOIN items i ON i.num_venda = s.num_venda
JOIN devs d ON d.cod_pess_empr = s.cod_pess_empr
LEFT JOIN broker b ON b.codcoligada = s.codcoligada AND b.num_venda = s.num_venda
LEFT JOIN manager m ON m.codcoligada = s.codcoligada AND m.num_venda = s.num_venda
WHERE s.cod_sit_venda <> 10
"""


def _orphan_keys_sql() -> str:
    members = {
        "cliente_id": "SELECT codcfo FROM l_fcfo WHERE codcfo IN (SELECT codcfo FROM xcomprador)",
        "gerente_id": "SELECT codcfo FROM managers UNION ALL SELECT '00000000'",
        "lote_id": "SELECT lote_id FROM lots",
        "motivo_distrato_id": "SELECT codmotivodistrato FROM xmotivodistrato UNION ALL SELECT 0",
    }
    # The reason comes from the cancellation records instead of the sale.
    reason = (
        "SELECT CASE WHEN s.cod_sit_venda >= 60 THEN coalesce(d.codmotivodistrato, 0) ELSE 0 END AS motivo_distrato_id "
        "FROM fact f JOIN sales s ON s.num_venda = f.venda_id LEFT JOIN xdistrato d ON d.numvenda = f.venda_id"
    )
    parts = []
    for column, known in members.items():
        source = f"({reason})" if column == "motivo_distrato_id" else "fact"
        parts.append(
            f"SELECT '{column}' AS column_name, count(*) AS fact_rows, count(*) FILTER (WHERE NOT known) AS orphan_rows, "
            f"count(DISTINCT {column}) FILTER (WHERE NOT known) AS orphan_keys "
            f"FROM (SELECT {column}, coalesce({column} IN ({known}), false) AS known FROM {source})"
        )
    return "\nUNION ALL\n".join(parts)


# Fact rows and values that a dimension lacks, per column.
ORPHAN_KEYS_SQL = _orphan_keys_sql()
