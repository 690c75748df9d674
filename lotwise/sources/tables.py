"""Reading the raw ERP extracts.

Each extract is read with its declared schema, so codes stay text and no
inference pass runs over the data.  Parquet column pruning and predicate
pushdown apply to everything downstream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lotwise.schemas import RAW_TABLES, raw_schema


def table_path(base_dir: str, name: str) -> str:
    """Location of one extract under ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One raw extract with its declared schema."""
    return spark.read.schema(raw_schema(name)).parquet(table_path(base_dir, name))


def read_raw_tables(spark: SparkSession, base_dir: str, names=RAW_TABLES) -> dict[str, DataFrame]:
    """Every raw extract by name."""
    return {n: read_raw(spark, base_dir, n) for n in names}
