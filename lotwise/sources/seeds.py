"""Lookup files shipped with the library and typed readers for CSV lookups.

``estados.csv`` lists the Brazilian states with their IBGE codes.  CSV
lookups are always read with an explicit schema so codes keep their type and
no inference pass runs; a UTF-8 byte-order mark at the start is ignored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SEED_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "seeds")
STATES_SCHEMA = "codigo_uf int, uf string, nome string"


def read_csv_seed(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """A headed UTF-8 CSV lookup read with ``schema``."""
    return spark.read.csv(path, header=True, schema=schema, encoding="UTF-8")


def read_csv_with_types(spark: SparkSession, path: str, overrides: dict[str, str]) -> DataFrame:
    """A CSV with inferred types, except that ``overrides`` pins chosen columns (e.g. codes as text)."""
    inferred = spark.read.csv(path, header=True, inferSchema=True, encoding="UTF-8").schema
    ddl = ", ".join(f"`{f.name}` {overrides.get(f.name, f.dataType.simpleString())}" for f in inferred.fields)
    return spark.read.csv(path, header=True, schema=ddl, encoding="UTF-8")


def states(spark: SparkSession) -> DataFrame:
    """The state list shipped with the library."""
    return read_csv_seed(spark, os.path.join(SEED_DIR, "estados.csv"), STATES_SCHEMA)
