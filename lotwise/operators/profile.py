"""Table profiling: shape, NULL counts and numeric summaries.

Each profile is one aggregation pass per table; wide results are reshaped
with ``stack`` so only the small summary leaves the executors.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType, ShortType, ByteType

from lotwise.operators.quantiles import exact_percentiles

NUMERIC = (IntegerType, LongType, ShortType, ByteType, DecimalType)


def _stack(df: DataFrame, pairs: list[tuple[str, str]], names: str) -> DataFrame:
    args = ", ".join(f"'{label}', `{col}`" for label, col in pairs)
    return df.selectExpr(f"stack({len(pairs)}, {args}) as ({names})")


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULLs per column of every table (empty strings are not NULL)."""
    parts = []
    for name, df in tables.items():
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        stacked = _stack(counts, [(c, c) for c in df.columns], "column_name, nulls")
        parts.append(stacked.select(F.lit(name).alias("table_name"), "column_name", F.col("nulls").cast("bigint")))
    return reduce(DataFrame.unionByName, parts)


def table_shape(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count, column count and 'name:type' list of every table."""
    parts = []
    for name, df in tables.items():
        types = ",".join(f"{c}:{t}" for c, t in df.dtypes)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                "row_count",
                F.lit(len(df.columns)).cast("int").alias("column_count"),
                F.lit(types).alias("column_types"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def describe_table(df: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact quartiles of every numeric column."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC)]
    long = _stack(df.select([F.col(c).cast("double").alias(c) for c in numeric]), [(c, c) for c in numeric], "column_name, _v")
    basic = long.groupBy("column_name").agg(
        F.count("_v").alias("count"),
        F.avg("_v").alias("mean"),
        F.stddev_samp("_v").alias("std"),
        F.min("_v").alias("min"),
        F.max("_v").alias("max"),
    )
    quart = exact_percentiles(long, ["column_name"], "_v", (0.25, 0.5, 0.75))
    return basic.join(quart, "column_name", "left").select(
        "column_name", F.col("count").cast("bigint").alias("count"), "mean", "std", "min",
        F.col("p0").alias("p25"), F.col("p1").alias("p50"), F.col("p2").alias("p75"), "max",
    )
