"""Declared schemas of the twelve ERP extracts.

``RAW`` is the shape each extract has at the source; reading with it (never
with inference) keeps zero-padded codes as text.  ``LANDED`` gives each landed
table's key and the declared maximum length of its strings, which the landing
validation enforces before anything is published.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

DEC = "decimal(15,4)"

RAW_DDL: dict[str, str] = {
    "xempreendimento": (
        "cod_pess_empr int, codcoligada int, nome string, nomefantasia string, cidade string, "
        "uf string, cep string, codmunicipio string"
    ),
    "fcfo": (
        "codcoligada int, codcfo string, nome string, nomefantasia string, bairro string, "
        "cidade string, codetd string, cep string, codmunicipio string, dtnascimento date, "
        "grpven string, pessoafisoujur string"
    ),
    "xsubunidade": (
        f"cod_pess_empr int, num_unid string, num_sub_unid string, descricao string, area {DEC}, "
        "cod_sit_sub_unid int, dsc_sit_sub_unid string, cod_prefeitura string, "
        "codcoltabprecosubunid int, numtabprecosubunid int"
    ),
    "xvenda": (
        "num_venda bigint, codcoligada int, num_cont int, cod_pess_empr int, dat_venda date, "
        "dat_cancela date, dat_quit date, codcfo string, cod_sit_venda int, tipven string, "
        f"cod_mod_venda int, codcolcfo int, valor_venda {DEC}"
    ),
    "xitemvenda": (
        "num_venda bigint, cod_pess_empr int, num_unid string, num_sub_unid string, "
        f"vr_item {DEC}, vr_desc {DEC}, vr_acrescimo {DEC}"
    ),
    "xvendedor": "codcoligada int, num_venda bigint, idvendedor bigint, codcolcfo int, codcfo string",
    "xregracomponentevenda": (
        f"num_venda bigint, cod_compn int, cod_grupo int, vr_tx_per {DEC}, data_base date, "
        "dat_reaj_ind date, cod_grupo_ref int"
    ),
    "xvendaparcela": (
        "codcoligada int, numvenda bigint, codgrupo int, numparc int, codtipoparc int, "
        "codcollan int, idlan bigint, numnotapromissoria string"
    ),
    "flan": (
        "codcoligada int, idlan bigint, pagrec int, statuslan int, codaplicacao string, "
        f"codtdo string, datavencimento date, valororiginal {DEC}, valorjuros {DEC}, "
        f"valordesconto {DEC}, valoracrescimoacordo {DEC}, valorjurosacordo {DEC}, "
        f"valorop1 {DEC}, valorop3 {DEC}, baixapendente int"
    ),
    "flanintegracao": f"codcoligada int, idcampo int, idlan bigint, codcompn int, valor {DEC}",
    "flanbaixa": (
        "codcoligada int, idlan bigint, idbaixa int, databaixa date, codcolxcx int, idxcx bigint, "
        f"status int, valorbaixa {DEC}, valormulta {DEC}, valorjuros {DEC}, valordesconto {DEC}, "
        f"valorvinculado {DEC}, valornotacreditoadiantamento {DEC}, valordevolucao {DEC}, "
        f"valornotacredito {DEC}, valorperdafinanceira {DEC}"
    ),
    "fxcx": (
        "codcoligada int, idxcx bigint, codcolcxa int, codcxa string, tipo int, compensado int, "
        f"reconciliado int, tipocustodia int, valor {DEC}, data date, datacompensacao date, "
        "datavencimento date"
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_DDL)

# Registers that single reports read beside the main extracts.
REGISTER_DDL: dict[str, str] = {
    "xtabprecosubunidade": (
        f"codcoltabpreco int, numtabpreco int, codpessempr int, numunid string, numsubunid string, precosubunid {DEC}"
    ),
    "xcomprador": (
        "codcoligada int, num_venda bigint, idcomprador bigint, codcolcfo int, codcfo string, principal int, "
        f"participacao {DEC}, dataentradaplano date, datasaidaplano date"
    ),
    "xdistrato": "numvenda bigint, databasedistrato date, codtipodistrato int, codmotivodistrato int",
    "xmotivodistrato": "codmotivodistrato int, dscmotivodistrato string",
}


_SIMPLE_TYPES: dict[str, DataType] = {
    "int": IntegerType(),
    "bigint": LongType(),
    "string": StringType(),
    "date": DateType(),
    "decimal(15,4)": DecimalType(15, 4),
}


def raw_schema(name: str) -> StructType:
    """The declared source schema of one extract."""
    fields = []
    for item in (RAW_DDL | REGISTER_DDL)[name].split(", "):
        col, typ = item.split(" ")
        fields.append(StructField(col, _SIMPLE_TYPES[typ], True))
    return StructType(fields)


@dataclass(frozen=True)
class LandedTable:
    """Key and string limits of a landed table."""

    key: tuple[str, ...]
    max_length: dict[str, int]
    # Columns that must never be NULL besides the key.
    required: tuple[str, ...] = ()


LEDGER_AMOUNTS = (
    "valororiginal", "valorjuros", "valordesconto", "valoracrescimoacordo",
    "valorjurosacordo", "valorop1", "valorop3",
)

LANDED: dict[str, LandedTable] = {
    "xempreendimento": LandedTable(
        ("cod_pess_empr",),
        {"nome": 45, "nomefantasia": 45, "cidade": 32, "uf": 2, "cep": 9, "codmunicipio": 20},
    ),
    "fcfo": LandedTable(
        ("codcoligada", "codcfo"),
        {"codcfo": 25, "nome": 100, "nomefantasia": 100, "bairro": 80, "cidade": 32,
         "codetd": 2, "cep": 9, "codmunicipio": 20, "grpven": 10, "pessoafisoujur": 1},
    ),
    "xsubunidade": LandedTable(
        ("cod_pess_empr", "num_unid", "num_sub_unid"),
        {"num_unid": 6, "num_sub_unid": 6, "descricao": 255, "dsc_sit_sub_unid": 30,
         "cod_prefeitura": 30},
    ),
    "xvenda": LandedTable(("num_venda",), {"codcfo": 25, "tipven": 10}),
    "xitemvenda": LandedTable(
        ("num_venda", "cod_pess_empr", "num_unid", "num_sub_unid"),
        {"num_unid": 6, "num_sub_unid": 6},
    ),
    "xvendedor": LandedTable(("codcoligada", "num_venda", "idvendedor"), {"codcfo": 25}),
    "xregracomponentevenda": LandedTable(("num_venda", "cod_compn", "cod_grupo"), {}),
    "xvendaparcela": LandedTable(
        ("codcoligada", "numvenda", "codgrupo", "numparc", "codtipoparc"),
        {"numnotapromissoria": 25},
    ),
    "flan": LandedTable(
        ("codcoligada", "idlan"), {"codaplicacao": 2, "codtdo": 10}, required=LEDGER_AMOUNTS
    ),
    "flanintegracao": LandedTable(("codcoligada", "idcampo", "idlan", "codcompn"), {}),
    "flanbaixa": LandedTable(("codcoligada", "idlan", "idbaixa"), {}),
    "fxcx": LandedTable(("codcoligada", "idxcx"), {"codcxa": 10}),
}

# Keys of the landed registers; their strings have no declared limits.
LANDED_REGISTERS: dict[str, LandedTable] = {
    "xtabprecosubunidade": LandedTable(("codcoltabpreco", "numtabpreco", "codpessempr", "numunid", "numsubunid"), {}),
    "xcomprador": LandedTable(("codcoligada", "num_venda", "idcomprador"), {}),
    "xdistrato": LandedTable(("numvenda",), {}),
    "xmotivodistrato": LandedTable(("codmotivodistrato",), {}),
}
