"""Landing rules for the twelve ERP extracts, and their validation.

Each ``extract_*`` function takes raw DataFrames and returns the landed table:
rows filtered, text cleaned, names masked and defaults filled as the source
loader did.  Exact repeated rows, which come from reading the source without
locks, are counted once.  Repeats are removed by an aggregate over all
columns, which Spark runs partially on each input partition before the
shuffle, so even a very large group of copies collapses map-side instead of
landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.config import DEFAULT, Settings
from lotwise.functions.cleanse import (
    blank_to_null,
    clean_text,
    fill_defaults,
    fill_sentinel_dates,
    relabel,
    with_columns,
    zero_to_null,
)
from lotwise.functions.masking import masked_name
from lotwise.schemas import RAW_DDL


def distinct_by_key(df: DataFrame, table: str) -> DataFrame:
    """Drop exact repeats of a table's rows (map-side first, then across partitions)."""
    return df.dropDuplicates()


def _columns_of(table: str, drop: tuple[str, ...] = ()) -> list[str]:
    return [item.split(" ")[0] for item in RAW_DDL[table].split(", ") if item.split(" ")[0] not in drop]


def extract_developments(xempreendimento: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Developments without the placeholder id 0, named from the published list."""
    df = xempreendimento.filter(F.col("cod_pess_empr") != 0)
    name = clean_text(relabel(F.col("cod_pess_empr"), settings.development_names))
    df = df.withColumns(
        {"nome": name, "nomefantasia": name, "cidade": clean_text(F.col("cidade"))}
    )
    df = with_columns(df, ("uf", "cep", "codmunicipio"), blank_to_null)
    return distinct_by_key(df.select(_columns_of("xempreendimento")), "xempreendimento")


def extract_parties(fcfo: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Parties with masked names, cleaned free text and blank codes as NULL."""
    df = distinct_by_key(fcfo, "fcfo")
    key = [F.col("codcoligada"), F.col("codcfo")]
    kind = F.col("pessoafisoujur")
    df = df.withColumns(
        {
            "nome": masked_name(key, "nome", kind, settings.mask_salt),
            "nomefantasia": masked_name(key, "nomefantasia", kind, settings.mask_salt),
        }
    )
    df = with_columns(df, ("bairro", "cidade", "grpven"), clean_text)
    df = with_columns(df, ("codetd", "cep", "codmunicipio"), blank_to_null)
    return df.select(_columns_of("fcfo"))


def extract_lots(xsubunidade: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Lots outside development 0, descriptions cut, area and price table defaulted."""
    df = xsubunidade.filter(F.col("cod_pess_empr") != 0)
    df = df.withColumn("descricao", F.substring("descricao", 1, settings.lot_description_length))
    df = with_columns(df, ("descricao", "dsc_sit_sub_unid", "cod_prefeitura"), clean_text)
    df = fill_defaults(df, {"area": 0, "codcoltabprecosubunid": 0, "numtabprecosubunid": 0})
    return distinct_by_key(df.select(_columns_of("xsubunidade")), "xsubunidade")


def extract_sales(xvenda: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Sale contracts: zero codes to NULL, buyer code and sale type cleaned."""
    df = with_columns(xvenda, ("num_cont", "cod_pess_empr", "cod_sit_venda", "cod_mod_venda"), zero_to_null)
    df = with_columns(df, ("codcfo", "tipven"), clean_text)
    cols = _columns_of("xvenda", drop=("codcolcfo", "valor_venda"))
    return distinct_by_key(df.select(cols), "xvenda")


def extract_sale_items(xitemvenda: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Lots of each sale with missing amounts as 0.

    Development 0 and empty block or lot codes become NULL, which the key
    check then rejects.
    """
    df = fill_defaults(xitemvenda, {"vr_item": 0, "vr_desc": 0, "vr_acrescimo": 0})
    df = df.withColumns(
        {
            "cod_pess_empr": zero_to_null(F.col("cod_pess_empr")),
            "num_unid": blank_to_null(F.col("num_unid")),
            "num_sub_unid": blank_to_null(F.col("num_sub_unid")),
        }
    )
    return distinct_by_key(df.select(_columns_of("xitemvenda")), "xitemvenda")


def seller_rows(xvendedor: DataFrame) -> DataFrame:
    """Row rules of the seller landing, without removing repeats."""
    df = fill_defaults(xvendedor, {"codcolcfo": 0})
    return df.withColumn("codcfo", blank_to_null(F.col("codcfo"))).select(_columns_of("xvendedor"))


def extract_sellers(xvendedor: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Sellers per sale; missing party company 0, empty party code NULL."""
    return distinct_by_key(seller_rows(xvendedor), "xvendedor")


def extract_interest_rules(xregracomponentevenda: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Interest rules with missing rate and reference plan 0 and missing dates 1900-01-01."""
    df = fill_defaults(xregracomponentevenda, {"vr_tx_per": 0, "cod_grupo_ref": 0})
    df = fill_sentinel_dates(df, ("data_base", "dat_reaj_ind"))
    return distinct_by_key(df.select(_columns_of("xregracomponentevenda")), "xregracomponentevenda")


def live_entries(flan: DataFrame) -> DataFrame:
    """Keys of ledger entries that are not cancelled (a NULL status does not qualify)."""
    return flan.filter(F.col("statuslan") != 2).select("codcoligada", "idlan")


def instalment_rows(xvendaparcela: DataFrame) -> DataFrame:
    """Instalments whatever became of their ledger entry, without removing repeats."""
    return fill_defaults(xvendaparcela, {"numnotapromissoria": ""}).select(_columns_of("xvendaparcela"))


def extract_instalments(
    xvendaparcela: DataFrame, flan: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """Instalments whose ledger entry exists and is not cancelled."""
    live = live_entries(flan).withColumnRenamed("codcoligada", "codcollan")
    rows = distinct_by_key(instalment_rows(xvendaparcela), "xvendaparcela")
    return rows.join(live, ["codcollan", "idlan"], "left_semi").select(_columns_of("xvendaparcela"))


def ledger_rows(flan: DataFrame) -> DataFrame:
    """Row rules of the ledger landing, without removing repeats."""
    df = flan.filter(F.col("statuslan") != 2)
    df = fill_sentinel_dates(df, ("datavencimento",))
    df = fill_defaults(df, {"baixapendente": 0})
    return df.select(_columns_of("flan"))


def extract_ledger(flan: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Ledger entries that are not cancelled, due date and pending flag defaulted."""
    return distinct_by_key(ledger_rows(flan), "flan")


def component_rows(flanintegracao: DataFrame) -> DataFrame:
    """Positive components whatever became of their ledger entry, without removing repeats."""
    return flanintegracao.filter(F.col("valor") > 0).select(_columns_of("flanintegracao"))


def extract_ledger_components(
    flanintegracao: DataFrame, flan: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """Positive components of ledger entries that are not cancelled."""
    rows = distinct_by_key(component_rows(flanintegracao), "flanintegracao")
    live = rows.join(live_entries(flan), ["codcoligada", "idlan"], "left_semi")
    return live.select(_columns_of("flanintegracao"))


def settlement_rows(flanbaixa: DataFrame) -> DataFrame:
    """Row rules of the settlement landing, without removing repeats (usable on a stream)."""
    df = flanbaixa.filter(F.col("status") != 1)
    df = fill_sentinel_dates(df, ("databaixa",))
    df = fill_defaults(df, {"codcolxcx": 0, "idxcx": 0})
    return df.select(_columns_of("flanbaixa"))


def extract_settlements(flanbaixa: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Settlements that are not reversed; missing date 1900-01-01, missing cash line 0."""
    return distinct_by_key(settlement_rows(flanbaixa), "flanbaixa")


def cash_line_rows(fxcx: DataFrame) -> DataFrame:
    """Row rules of the cash-line landing (missing dates 1900-01-01), without removing repeats."""
    df = fill_sentinel_dates(fxcx, ("data", "datacompensacao", "datavencimento"))
    return df.select(_columns_of("fxcx"))


def cash_lines_all(fxcx: DataFrame) -> DataFrame:
    """Every cash line, cleared or not, with missing dates as 1900-01-01."""
    return distinct_by_key(cash_line_rows(fxcx), "fxcx")


def extract_cash_lines(fxcx: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Cleared cash statement lines with missing dates as 1900-01-01."""
    return cash_lines_all(fxcx.filter(F.col("compensado") == 1))


# Landing rule of each raw table, and the other raw tables it reads.
EXTRACTS = {
    "xempreendimento": (extract_developments, ()),
    "fcfo": (extract_parties, ()),
    "xsubunidade": (extract_lots, ()),
    "xvenda": (extract_sales, ()),
    "xitemvenda": (extract_sale_items, ()),
    "xvendedor": (extract_sellers, ()),
    "xregracomponentevenda": (extract_interest_rules, ()),
    "xvendaparcela": (extract_instalments, ("flan",)),
    "flan": (extract_ledger, ()),
    "flanintegracao": (extract_ledger_components, ("flan",)),
    "flanbaixa": (extract_settlements, ()),
    "fxcx": (extract_cash_lines, ()),
}


def land(raw: dict[str, DataFrame], table: str, settings: Settings = DEFAULT) -> DataFrame:
    """Apply one table's landing rule to the raw tables."""
    rule, extra = EXTRACTS[table]
    return rule(raw[table], *[raw[t] for t in extra], settings=settings)


# Reference SQL for DuckDB over the raw extracts (registered as views under their
# names).  Placeholders in braces are filled from the settings; names such as
# ``l_flan`` or ``sv`` are the statements above or in sibling modules, joined into
# one statement by ``lotwise.plans.oracles``.

# Developments as landed.
LANDED_DEVELOPMENTS_SQL = """
SELECT DISTINCT cod_pess_empr, codcoligada, {development_name} AS nome, {development_name} AS nomefantasia,
       replace(nullif(cidade, ''), '''', ' ') AS cidade, nullif(uf, '') AS uf, nullif(cep, '') AS cep,
       nullif(codmunicipio, '') AS codmunicipio
FROM xempreendimento WHERE cod_pess_empr <> 0
"""


# Parties as landed; {masked_nome} and {masked_nomefantasia} stand for the masking expression.
LANDED_PARTIES_SQL = """
SELECT DISTINCT codcoligada, codcfo, {masked_nome} AS nome, {masked_nomefantasia} AS nomefantasia,
       replace(nullif(bairro, ''), '''', ' ') AS bairro, replace(nullif(cidade, ''), '''', ' ') AS cidade, nullif(codetd, '') AS codetd,
       nullif(cep, '') AS cep, nullif(codmunicipio, '') AS codmunicipio, dtnascimento,
       replace(nullif(grpven, ''), '''', ' ') AS grpven, pessoafisoujur
FROM fcfo
"""


# Lots as landed.
LANDED_LOTS_SQL = """
SELECT DISTINCT cod_pess_empr, num_unid, num_sub_unid,
       replace(nullif(substr(descricao, 1, {lot_description_length}), ''), '''', ' ') AS descricao,
       CAST(coalesce(area, 0) AS DECIMAL(15,4)) AS area, cod_sit_sub_unid,
       replace(nullif(dsc_sit_sub_unid, ''), '''', ' ') AS dsc_sit_sub_unid, replace(nullif(cod_prefeitura, ''), '''', ' ') AS cod_prefeitura,
       CAST(coalesce(codcoltabprecosubunid, 0) AS INTEGER) AS codcoltabprecosubunid,
       CAST(coalesce(numtabprecosubunid, 0) AS INTEGER) AS numtabprecosubunid
FROM xsubunidade WHERE cod_pess_empr <> 0
"""


# Sale contracts as landed.
LANDED_SALES_SQL = """
SELECT DISTINCT num_venda, codcoligada, nullif(num_cont, 0) AS num_cont,
       nullif(cod_pess_empr, 0) AS cod_pess_empr, dat_venda, dat_cancela, dat_quit,
       replace(nullif(codcfo, ''), '''', ' ') AS codcfo, nullif(cod_sit_venda, 0) AS cod_sit_venda,
       replace(nullif(tipven, ''), '''', ' ') AS tipven, nullif(cod_mod_venda, 0) AS cod_mod_venda
FROM xvenda
"""


# Sold lots as landed.
LANDED_SALE_ITEMS_SQL = """
SELECT DISTINCT num_venda, nullif(cod_pess_empr, 0) AS cod_pess_empr, nullif(num_unid, '') AS num_unid,
       nullif(num_sub_unid, '') AS num_sub_unid, CAST(coalesce(vr_item, 0) AS DECIMAL(15,4)) AS vr_item,
       CAST(coalesce(vr_desc, 0) AS DECIMAL(15,4)) AS vr_desc, CAST(coalesce(vr_acrescimo, 0) AS DECIMAL(15,4)) AS vr_acrescimo
FROM xitemvenda
"""


# Sellers credited on each sale as landed.
LANDED_SELLERS_SQL = """
SELECT DISTINCT codcoligada, num_venda, idvendedor, CAST(coalesce(codcolcfo, 0) AS INTEGER) AS codcolcfo,
       nullif(codcfo, '') AS codcfo
FROM xvendedor
"""


# Interest rules as landed.
LANDED_INTEREST_RULES_SQL = """
SELECT DISTINCT num_venda, cod_compn, cod_grupo, CAST(coalesce(vr_tx_per, 0) AS DECIMAL(15,4)) AS vr_tx_per,
       coalesce(data_base, DATE '1900-01-01') AS data_base, coalesce(dat_reaj_ind, DATE '1900-01-01') AS dat_reaj_ind,
       CAST(coalesce(cod_grupo_ref, 0) AS INTEGER) AS cod_grupo_ref
FROM xregracomponentevenda
"""


# Instalments whose ledger entry is live, as landed.
LANDED_INSTALMENTS_SQL = """
SELECT DISTINCT p.codcoligada, p.numvenda, p.codgrupo, p.numparc, p.codtipoparc, p.codcollan, p.idlan,
       coalesce(p.numnotapromissoria, '') AS numnotapromissoria
FROM xvendaparcela p
WHERE EXISTS (SELECT 1 FROM flan f WHERE f.codcoligada = p.codcollan AND f.idlan = p.idlan
              AND f.statuslan <> 2)
"""


# Ledger entries that are not cancelled, as landed.
LANDED_LEDGER_SQL = """
SELECT DISTINCT codcoligada, idlan, pagrec, statuslan, codaplicacao, codtdo,
       coalesce(datavencimento, DATE '1900-01-01') AS datavencimento, valororiginal, valorjuros, valordesconto,
       valoracrescimoacordo, valorjurosacordo, valorop1, valorop3,
       CAST(coalesce(baixapendente, 0) AS INTEGER) AS baixapendente
FROM flan WHERE statuslan <> 2
"""


# Positive components of live ledger entries, as landed.
LANDED_LEDGER_COMPONENTS_SQL = """
SELECT DISTINCT i.codcoligada, i.idcampo, i.idlan, i.codcompn, i.valor
FROM flanintegracao i
WHERE i.valor > 0 AND EXISTS (SELECT 1 FROM flan f WHERE f.codcoligada = i.codcoligada
                              AND f.idlan = i.idlan AND f.statuslan <> 2)
"""


# Settlements that are not reversed, as landed.
LANDED_SETTLEMENTS_SQL = """
SELECT DISTINCT codcoligada, idlan, idbaixa, coalesce(databaixa, DATE '1900-01-01') AS databaixa,
       CAST(coalesce(codcolxcx, 0) AS INTEGER) AS codcolxcx, CAST(coalesce(idxcx, 0) AS BIGINT) AS idxcx,
       status, valorbaixa, valormulta, valorjuros, valordesconto, valorvinculado,
       valornotacreditoadiantamento, valordevolucao, valornotacredito, valorperdafinanceira
FROM flanbaixa WHERE status <> 1
"""


# Cleared cash statement lines as landed.
LANDED_CASH_LINES_SQL = """
SELECT DISTINCT codcoligada, idxcx, codcolcxa, codcxa, tipo, compensado, reconciliado, tipocustodia, valor,
       coalesce(data, DATE '1900-01-01') AS data, coalesce(datacompensacao, DATE '1900-01-01') AS datacompensacao,
       coalesce(datavencimento, DATE '1900-01-01') AS datavencimento
FROM fxcx WHERE compensado = 1
"""


# Every cash statement line, cleared or not, with sentinel dates.
ALL_CASH_LINES_SQL = """
SELECT DISTINCT codcoligada, idxcx, codcolcxa, codcxa, tipo, compensado, reconciliado, tipocustodia, valor,
       coalesce(data, DATE '1900-01-01') AS data, coalesce(datacompensacao, DATE '1900-01-01') AS datacompensacao,
       coalesce(datavencimento, DATE '1900-01-01') AS datavencimento
FROM fxcx
"""
