"""Small reference tables: companies, locations, blocks, sale modes and cancellations.

Each ``extract_*`` applies the landing rule of a lookup extract, the staging
function shapes it, and ``dim_*`` publishes it as a dimension, adding the
unknown member that facts point to when a code is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.config import DEFAULT, Settings
from lotwise.functions.cleanse import blank_to_null, clean_text, fill_defaults, zero_to_null
from lotwise.functions.columns import composite_key, cast_code
from lotwise.functions.masking import masked_name
from lotwise.plans.property import blocks as block_rows

UNDEFINED = "Não Definido"


def extract_companies(gcoligada: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Published group companies, names masked as company names, blank codes as NULL."""
    key = [F.col("codcoligada")]
    company = F.lit("J")
    df = gcoligada.filter(F.col("codcoligada").isin(*settings.allowed_companies))
    return df.select(
        "codcoligada",
        masked_name(key, "nome", company, settings.mask_salt).alias("nome"),
        masked_name(key, "nomefantasia", company, settings.mask_salt).alias("nomefantasia"),
        blank_to_null(F.col("cidade")).alias("cidade"),
        blank_to_null(F.col("estado")).alias("estado"),
        blank_to_null(F.col("cep")).alias("cep"),
    ).dropDuplicates()


def dim_company(companies: DataFrame) -> DataFrame:
    """Company dimension."""
    return companies.select(
        F.col("codcoligada").alias("coligada_id"),
        F.col("nome").alias("nome_coligada"),
        F.col("nomefantasia").alias("nome_fantasia"),
        "cidade",
        "estado",
        "cep",
    )


def extract_municipalities(gmunicipio: DataFrame) -> DataFrame:
    """ERP municipalities with cleaned names."""
    return gmunicipio.select(
        "codmunicipio", "codetdmunicipio", clean_text(F.col("nomemunicipio")).alias("nomemunicipio"),
        clean_text(F.col("codibge")).alias("codibge"),
    ).dropDuplicates()


def municipalities(municipios: DataFrame, estados: DataFrame, gmunicipio: DataFrame) -> DataFrame:
    """Geocoded ERP municipalities keyed 'state|municipality'.

    The geocoding list meets the state list on the state code and the ERP list
    on the 7-character IBGE code; both lookups are small and fixed.
    """
    ibge = cast_code(F.col("codibge"), 7)
    geo = municipios.select(ibge.alias("codibge"), "nome", "codigo_uf", "latitude", "longitude")
    st = estados.select("codigo_uf", "uf", F.col("nome").alias("uf_nome"))
    erp = gmunicipio.select("codibge", "codetdmunicipio", "codmunicipio")
    df = geo.join(st, "codigo_uf", "inner").join(erp, "codibge", "inner")
    return df.select(
        composite_key("codetdmunicipio", "codmunicipio").alias("municipio_id"),
        "codibge", "nome", "uf", "uf_nome", "latitude", "longitude",
    )


def dim_location(municipality_rows: DataFrame) -> DataFrame:
    """Location dimension with the unknown member, duplicates removed."""
    dim = municipality_rows.select(
        F.col("municipio_id").alias("localizacao_id"),
        F.col("codibge").alias("codigo_ibge"),
        F.col("nome").alias("nome_municipio"),
        F.col("uf").alias("sigla_estado"),
        F.col("uf_nome").alias("nome_estado"),
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
    )
    unknown = dim.sparkSession.createDataFrame(
        [("00|00000", UNDEFINED, UNDEFINED, "ND", UNDEFINED, 0.0, 0.0)], dim.schema
    )
    return dim.unionByName(unknown).distinct()


def extract_blocks(xunidade: DataFrame) -> DataFrame:
    """Blocks outside development 0 with the lot count defaulted to 0 and a cleaned description."""
    df = xunidade.filter(F.col("cod_pess_empr") != 0)
    df = fill_defaults(df, {"qtd_sub_unid": 0}).withColumn("dsc_local", clean_text(F.col("dsc_local")))
    return df.select("cod_pess_empr", "num_unid", "dsc_local", "qtd_sub_unid").dropDuplicates()


def dim_block(landed_blocks: DataFrame) -> DataFrame:
    """Block dimension with description and number of lots."""
    b = block_rows(landed_blocks)
    return b.select(
        "quadra_id",
        F.col("cod_pess_empr").alias("empreendimento_id"),
        F.col("num_unid").alias("quadra"),
        F.col("dsc_local").alias("descricao"),
        F.col("qtd_sub_unid").alias("qtd_lotes"),
    )


def extract_sale_modes(xmodalidadevenda: DataFrame) -> DataFrame:
    """Sale modes with an empty label as NULL."""
    return xmodalidadevenda.select(
        "cod_mod_venda", blank_to_null(F.col("dsc_mod_venda")).alias("dsc_mod_venda")
    ).dropDuplicates()


def dim_sale_mode(modes: DataFrame) -> DataFrame:
    """Sale mode dimension with the unknown member 0."""
    dim = modes.select(F.col("cod_mod_venda").alias("modalidade_id"), F.col("dsc_mod_venda").alias("descricao"))
    unknown = dim.sparkSession.createDataFrame([(0, "Não Definida")], dim.schema)
    return dim.unionByName(unknown).distinct()


def extract_cancellations(xdistrato: DataFrame) -> DataFrame:
    """Cancellations with zero type and reason as NULL."""
    return xdistrato.select(
        "numvenda", "databasedistrato",
        zero_to_null(F.col("codtipodistrato")).alias("codtipodistrato"),
        zero_to_null(F.col("codmotivodistrato")).alias("codmotivodistrato"),
    ).dropDuplicates()


def cancellations(landed: DataFrame) -> DataFrame:
    """Contract cancellations with type and reason defaulted to 0."""
    return fill_defaults(landed, {"codtipodistrato": 0, "codmotivodistrato": 0})


def extract_cancel_reasons(xmotivodistrato: DataFrame) -> DataFrame:
    """Cancellation reasons with an empty label as NULL."""
    return xmotivodistrato.select(
        "codmotivodistrato", blank_to_null(F.col("dscmotivodistrato")).alias("dscmotivodistrato")
    ).dropDuplicates()


def dim_cancel_reason(reasons: DataFrame) -> DataFrame:
    """Cancellation reason dimension with the unknown member 0."""
    dim = reasons.select(
        F.col("codmotivodistrato").alias("motivo_distrato_id"), F.col("dscmotivodistrato").alias("descricao")
    )
    unknown = dim.sparkSession.createDataFrame([(0, UNDEFINED)], dim.schema)
    return dim.unionByName(unknown).distinct()


def extract_person_details(
    xclientepessoafisica: DataFrame, xprofissao: DataFrame, xestadocivil: DataFrame
) -> DataFrame:
    """Personal details of customers with profession and marital status decoded.

    The placeholder party '00000000' is dropped, text is cleaned and a
    missing income reads 0.
    """
    df = (
        xclientepessoafisica.filter(F.col("codcfo") != "00000000")
        .join(xprofissao.select("cod_prof", "nom_prof"), "cod_prof", "left")
        .join(xestadocivil.select("cod_est_civ", "dsc_est_civ"), "cod_est_civ", "left")
    )
    text = ("nom_prof", "dsc_est_civ", "cod_sexo", "nat_cfo", "pg_aluguel", "casa_propria")
    return df.select(
        "codcoligada", "codcfo", *[clean_text(F.col(c)).alias(c) for c in text],
        F.coalesce(F.col("empr_renda"), F.lit(0)).cast("decimal(15,4)").alias("empr_renda"),
    ).dropDuplicates()


def extract_code_lookups(gconsist: DataFrame) -> DataFrame:
    """The generic code table with its five text columns cleaned."""
    text = ("aplicacao", "codtabela", "codcliente", "codinterno", "descricao")
    return gconsist.select("codcoligada", *[clean_text(F.col(c)).alias(c) for c in text]).dropDuplicates()


def broker_types(code_lookups: DataFrame) -> DataFrame:
    """Broker type label per seller-group code, from the shared code table."""
    return code_lookups.filter(
        (F.col("codcoligada") == 0) & (F.col("codtabela") == "GrpVen") & F.col("codinterno").isin("1", "2")
    ).select("codcliente", "descricao")


def extract_lot_prices(xtabprecosubunidade: DataFrame) -> DataFrame:
    """List price per price table and lot."""
    return xtabprecosubunidade.select(
        "codcoltabpreco", "numtabpreco", "codpessempr", "numunid", "numsubunid", "precosubunid"
    ).dropDuplicates()


def lot_prices(landed_prices: DataFrame) -> DataFrame:
    """Price per price table and lot key."""
    return landed_prices.select(
        "codcoltabpreco", "numtabpreco",
        composite_key("codpessempr", "numunid", "numsubunid").alias("lote_id"),
        "precosubunid",
    )


def extract_sale_statuses(xsituacaovenda: DataFrame) -> DataFrame:
    """Sale status codes and labels."""
    return xsituacaovenda.select("cod_sit_venda", "dsc_sit_venda").dropDuplicates()


def extract_buyers(xcomprador: DataFrame) -> DataFrame:
    """Buyers of each sale with zero main-buyer flag and share as NULL."""
    return xcomprador.select(
        "codcoligada", "num_venda", "idcomprador", "codcolcfo", "codcfo",
        zero_to_null(F.col("principal")).alias("principal"),
        zero_to_null(F.col("participacao")).alias("participacao"),
        "dataentradaplano", "datasaidaplano",
    ).dropDuplicates()


def register_rows(name: str, raw: DataFrame) -> DataFrame:
    """One register with the placeholders of its source as NULL, and every row and column it had."""
    cleaned = {
        "xcomprador": {"principal": zero_to_null, "participacao": zero_to_null},
        "xdistrato": {"codtipodistrato": zero_to_null, "codmotivodistrato": zero_to_null},
        "xmotivodistrato": {"dscmotivodistrato": blank_to_null},
    }
    return raw.withColumns({c: rule(F.col(c)) for c, rule in cleaned.get(name, {}).items()})


def with_seller_groups(parties: DataFrame, fcfocompl: DataFrame) -> DataFrame:
    """Parties with their seller-group code taken from the party complement table."""
    groups = fcfocompl.select("codcoligada", "codcfo", F.col("grpven").alias("_grpven"))
    return (
        parties.drop("grpven")
        .join(groups, ["codcoligada", "codcfo"], "left")
        .withColumnRenamed("_grpven", "grpven")
    )
