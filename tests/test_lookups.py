"""Lookup extracts and the dimensions that use them, on small hand-built tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from lotwise.config import Settings
from lotwise.plans import lookups, parties, property
from tests.frames import frame


def test_person_details_decode_into_customer_dimension(spark):
    # Invented customer details for the test.
    details = spark.createDataFrame(
        [(1, "00000001", 1, 2, "m", "Goiânia", "s", "N", None), (1, "00000000", 1, 2, "F", "", "n", "S", Decimal(10))],
        "codcoligada int, codcfo string, cod_prof int, cod_est_civ int, cod_sexo string, nat_cfo string, "
        "pg_aluguel string, casa_propria string, empr_renda decimal(15,4)",
    )
    profs = spark.createDataFrame([(1, "Engenheira D'Água")], "cod_prof int, nom_prof string")
    civil = spark.createDataFrame([(9, "Casado")], "cod_est_civ int, dsc_est_civ string")
    landed = lookups.extract_person_details(details, profs, civil)
    (row,) = landed.collect()
    assert row["nom_prof"] == "Engenheira D Água" and row["dsc_est_civ"] is None and row["empr_renda"] == 0

    party = frame(spark, "fcfo", [dict(codcoligada=1, codcfo="00000001", dtnascimento=dt.date(1980, 5, 1))])
    sale = spark.createDataFrame([("00000001",)], "codcfo string")
    clusters = spark.createDataFrame([], "codcfo string, valorm2 decimal(38,2), clusters int")
    tiers = spark.createDataFrame([], "categoria_id int, cluster_id int")
    cust = parties.customers(party, sale, clusters, tiers, Settings(as_of=dt.date(2020, 1, 1)))
    (dim,) = parties.dim_customer(cust, landed).collect()
    assert (dim["sexo"], dim["paga_aluguel"], dim["estado_civil"]) == ("Masculino", "Sim", "Não Definido")
    assert (dim["categoria_id"], dim["valor_medio_m2"], dim["idade"]) == (0, 0, 39)


def test_broker_types_label_brokers(spark):
    codes = spark.createDataFrame(
        [(0, "X", "GrpVen", "1", "1", "Corretor"), (0, "X", "GrpVen", "2", "3", "Gerente"), (1, "X", "GrpVen", "2", "2", "Outro")],
        "codcoligada int, aplicacao string, codtabela string, codcliente string, codinterno string, descricao string",
    )
    types = lookups.broker_types(lookups.extract_code_lookups(codes))
    party = frame(spark, "fcfo", [dict(codcoligada=0, codcfo="00000011", grpven="1"), dict(codcoligada=0, codcfo="00000012", grpven="2")])
    credited = spark.createDataFrame([("00000011",), ("00000012",)], "codcfo string")
    got = {r.codcfo: r.tipo_corretor for r in parties.brokers(party, credited, Settings(), types).collect()}
    assert got == {"00000011": "Corretor"}
    plain = {r.codcfo: r.tipo_corretor for r in parties.brokers(party, credited, Settings()).collect()}
    assert plain == {"00000011": "1", "00000012": "2"}


def test_lot_price_from_its_price_table(spark):
    lots = frame(spark, "xsubunidade", [
        dict(cod_pess_empr=3, num_unid="1", num_sub_unid="1", codcoltabprecosubunid=1, numtabprecosubunid=7, area=100),
        dict(cod_pess_empr=3, num_unid="1", num_sub_unid="2", codcoltabprecosubunid=1, numtabprecosubunid=8, area=100),
    ])
    prices = spark.createDataFrame(
        [(1, 7, 3, "1", "1", Decimal("55000.0000")), (1, 7, 3, "1", "2", Decimal("1.0000"))],
        "codcoltabpreco int, numtabpreco int, codpessempr int, numunid string, numsubunid string, precosubunid decimal(15,4)",
    )
    got = {r.lote_id: r.preco_venda for r in property.dim_lot(property.lots(lots), lookups.extract_lot_prices(prices)).collect()}
    assert got == {"3|1|1": Decimal("55000.0000"), "3|1|2": Decimal(0)}
