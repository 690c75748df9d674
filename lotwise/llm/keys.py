"""Joins on keys that may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 16


def join_spread(many: DataFrame, few: DataFrame, key: str, how: str = "inner", salts: int = SALTS) -> DataFrame:
    """``many`` joined to ``few``, which has one row per ``key``.

    Each row of ``few`` is copied once per salt, and the rows of ``many`` take a
    salt by their hash, so those of one key go to ``salts`` tasks instead of one.
    """
    salted = many.withColumn("_salt", F.pmod(F.xxhash64(*many.columns), F.lit(salts)).cast("int"))
    copies = few.withColumn("_salt", F.explode(F.lit(list(range(salts))).cast("array<int>")))
    return salted.join(copies, [key, "_salt"], how).drop("_salt")
