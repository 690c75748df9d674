"""Small hand-built tables in the shape of the raw extracts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType

from lotwise.schemas import raw_schema


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def frame(spark: SparkSession, table: str, rows: list[dict], defaults: dict | None = None) -> DataFrame:
    """Rows of ``table``; columns not given are ``defaults`` or NULL; numbers become Decimals."""
    schema = raw_schema(table)
    defaults = defaults or {}
    data = []
    for r in rows:
        values = []
        for f in schema.fields:
            v = r.get(f.name, defaults.get(f.name))
            if v is not None and isinstance(f.dataType, DecimalType):
                v = Decimal(str(v))
            values.append(v)
        data.append(tuple(values))
    return spark.createDataFrame(data, schema)
