"""Developments, blocks and lots: keys, short codes and the lot dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.config import DEFAULT, Settings
from lotwise.functions.columns import composite_key, pad_code
from lotwise.operators.joins import salted_lookup_join

LOT_KEY = ["cod_pess_empr", "num_unid", "num_sub_unid"]


def development_code(dev_id, settings: Settings = DEFAULT) -> F.Column:
    """'EMP nn' for published development ids, 'Outros' for the rest."""
    low, high = settings.development_code_range
    coded = dev_id.between(low, high) & ~dev_id.isin(*settings.development_code_exceptions)
    return F.when(coded, F.format_string("EMP %02d", dev_id)).otherwise(F.lit("Outros"))


def developments(landed: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Landed developments with a location key ('state|municipality') and a short code."""
    return landed.select(
        "*",
        composite_key("uf", "codmunicipio").alias("localizacao_id"),
        development_code(F.col("cod_pess_empr"), settings).alias("sigla"),
    )


def lots(landed: DataFrame) -> DataFrame:
    """Landed lots with block and lot keys and three-character block and lot numbers."""
    return landed.select(
        "cod_pess_empr",
        composite_key("cod_pess_empr", "num_unid").alias("quadra_id"),
        composite_key("cod_pess_empr", "num_unid", "num_sub_unid").alias("lote_id"),
        pad_code("num_unid").alias("num_unid"),
        pad_code("num_sub_unid").alias("num_sub_unid"),
        "descricao", "area", "cod_sit_sub_unid", "dsc_sit_sub_unid", "cod_prefeitura",
        "codcoltabprecosubunid", "numtabprecosubunid",
    )


def sale_items(
    items: DataFrame,
    landed_developments: DataFrame,
    landed_lots: DataFrame,
    settings: Settings = DEFAULT,
    hot_source: DataFrame | None = None,
) -> DataFrame:
    """Sold lots whose development and lot exist, with keys, development name and amounts.

    Many items can share a development, so busy developments are spread over
    tasks; ``hot_source`` has the development of each item, for counting items
    cheaply.  The lot join is a shuffle on the lot key.
    """
    devs = landed_developments.select("cod_pess_empr", F.col("nomefantasia").alias("empreendimento"))
    dev = ["cod_pess_empr"]
    lot_keys = landed_lots.select(*LOT_KEY)
    named = salted_lookup_join(items, devs, dev, dev, "inner", settings.hot_rows_per_bucket, hot_source)
    df = named.join(lot_keys, LOT_KEY, "inner")
    return df.select(
        "num_venda",
        composite_key("cod_pess_empr", "num_unid").alias("quadra_id"),
        composite_key("cod_pess_empr", "num_unid", "num_sub_unid").alias("lote_id"),
        "empreendimento",
        pad_code("num_unid").alias("quadra"),
        pad_code("num_sub_unid").alias("lote"),
        F.coalesce("vr_item", F.lit(0)).cast("decimal(15,4)").alias("vr_item"),
        F.coalesce("vr_desc", F.lit(0)).cast("decimal(15,4)").alias("vr_desc"),
        F.coalesce("vr_acrescimo", F.lit(0)).cast("decimal(15,4)").alias("vr_acrescimo"),
    )


def dim_development(devs: DataFrame) -> DataFrame:
    """Development dimension of the sales star schema."""
    return devs.select(
        F.col("cod_pess_empr").alias("empreendimento_id"),
        F.col("codcoligada").alias("coligada_id"),
        F.col("nomefantasia").alias("nome_fantasia"),
        "nome",
        "sigla",
        F.coalesce(F.col("localizacao_id"), F.lit("00|00000")).alias("localizacao_id"),
    )


def dim_lot(lot_rows: DataFrame, lot_prices: DataFrame | None = None) -> DataFrame:
    """Lot dimension with area, status and the list price of the lot's price table (0 if none).

    ``lot_prices`` has the price-table shape (codcoltabpreco, numtabpreco,
    codpessempr, numunid, numsubunid, precosubunid).
    """
    df = lot_rows
    if lot_prices is not None:
        prices = lot_prices.select(
            F.col("codcoltabpreco").alias("codcoltabprecosubunid"),
            F.col("numtabpreco").alias("numtabprecosubunid"),
            composite_key("codpessempr", "numunid", "numsubunid").alias("lote_id"),
            F.col("precosubunid").alias("_preco"),
        )
        df = df.join(prices, ["codcoltabprecosubunid", "numtabprecosubunid", "lote_id"], "left")
    else:
        df = df.withColumn("_preco", F.lit(None).cast("decimal(15,4)"))
    return df.select(
        "lote_id",
        F.col("cod_pess_empr").alias("empreendimento_id"),
        "quadra_id",
        F.col("num_unid").alias("quadra"),
        F.col("num_sub_unid").alias("lote"),
        "descricao",
        F.col("area").alias("area_lote"),
        F.col("dsc_sit_sub_unid").alias("situacao_lote"),
        F.coalesce(F.col("_preco"), F.lit(0)).cast("decimal(15,4)").alias("preco_venda"),
    )


def blocks(block_register: DataFrame) -> DataFrame:
    """Blocks with key 'development|block' and a three-character block number.

    ``block_register`` has the block-extract shape (cod_pess_empr, num_unid,
    dsc_local, qtd_sub_unid).
    """
    return block_register.select(
        composite_key("cod_pess_empr", "num_unid").alias("quadra_id"),
        "cod_pess_empr",
        pad_code("num_unid").alias("num_unid"),
        "dsc_local",
        F.coalesce(F.col("qtd_sub_unid"), F.lit(0)).alias("qtd_sub_unid"),
    )


# Reference SQL for DuckDB over the raw extracts (registered as views under their
# names).  Placeholders in braces are filled from the settings; names such as
# ``l_flan`` or ``sv`` are the statements above or in sibling modules, joined into
# one statement by ``lotwise.plans.oracles``.

# Developments with location key and short code.
DEVELOPMENTS_SQL = """
SELECT *, concat_ws('|', coalesce(uf, ''), coalesce(codmunicipio, '')) AS localizacao_id,
       CASE WHEN cod_pess_empr BETWEEN {development_code_min} AND {development_code_max}
                 AND cod_pess_empr NOT IN ({development_code_exceptions})
            THEN 'EMP ' || lpad(CAST(cod_pess_empr AS VARCHAR), 2, '0') ELSE 'Outros' END AS sigla
FROM l_xempreendimento
"""


# Lots with block and lot keys and padded numbers.
LOTS_SQL = """
SELECT cod_pess_empr,
       concat_ws('|', CAST(cod_pess_empr AS VARCHAR), num_unid) AS quadra_id,
       concat_ws('|', CAST(cod_pess_empr AS VARCHAR), num_unid, num_sub_unid) AS lote_id,
       right('000' || rtrim(coalesce(num_unid, '')), 3) AS num_unid,
       right('000' || rtrim(coalesce(num_sub_unid, '')), 3) AS num_sub_unid,
       descricao, area, cod_sit_sub_unid, dsc_sit_sub_unid, cod_prefeitura,
       codcoltabprecosubunid, numtabprecosubunid
FROM l_xsubunidade
"""


# Sold lots whose development and lot exist.
SALE_ITEMS_SQL = """
SELECT i.num_venda,
       concat_ws('|', CAST(i.cod_pess_empr AS VARCHAR), i.num_unid) AS quadra_id,
       concat_ws('|', CAST(i.cod_pess_empr AS VARCHAR), i.num_unid, i.num_sub_unid) AS lote_id,
       e.nomefantasia AS empreendimento,
       right('000' || rtrim(i.num_unid), 3) AS quadra, right('000' || rtrim(i.num_sub_unid), 3) AS lote,
       CAST(coalesce(i.vr_item, 0) AS DECIMAL(15,4)) AS vr_item, CAST(coalesce(i.vr_desc, 0) AS DECIMAL(15,4)) AS vr_desc,
       CAST(coalesce(i.vr_acrescimo, 0) AS DECIMAL(15,4)) AS vr_acrescimo
FROM l_xitemvenda i
JOIN l_xempreendimento e ON e.cod_pess_empr = i.cod_pess_empr
JOIN l_xsubunidade l ON l.cod_pess_empr = i.cod_pess_empr AND l.num_unid = i.num_unid
                     AND l.num_sub_unid = i.num_sub_unid
"""


# Development dimension (from devs).
DIM_DEVELOPMENT_SQL = """
SELECT cod_pess_empr AS empreendimento_id, codcoligada AS coligada_id, nomefantasia AS nome_fantasia,
       nome, sigla, localizacao_id FROM devs
"""


# Lot dimension (from lots).
DIM_LOT_SQL = """
SELECT lote_id, cod_pess_empr AS empreendimento_id, quadra_id, num_unid AS quadra, num_sub_unid AS lote,
       descricao, area AS area_lote, dsc_sit_sub_unid AS situacao_lote, CAST(0 AS DECIMAL(15,4)) AS preco_venda
FROM lots
"""
