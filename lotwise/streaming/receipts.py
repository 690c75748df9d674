"""Running totals maintained from extracts read as a stream.

Both jobs read new extract files as they arrive and apply the same row rules
as the batch landing.  Rows whose key was already seen are dropped by a
streaming deduplication whose key state lives in the state store, so a repeat
is dropped however late it arrives.

Each micro-batch is then processed as an ordinary batch job: settlements are
valued with the skew-safe cash-line join, and the batch's contribution to
every total (counts, sums, latest date - all mergeable) is written to its own
folder ``batch=<id>``.  A replayed batch rewrites the same folder, and the
checkpoint commits the deduplication state only after the folder is written,
so nothing is counted twice.  ``current_totals`` merges the contributions of
all batches with a partial aggregation.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotwise.config import DEFAULT, Settings
from lotwise.functions.columns import money
from lotwise.plans.extract import cash_line_rows, settlement_rows
from lotwise.plans.ledger import settlement_values
from lotwise.schemas import LANDED, raw_schema

BATCH = "batch"

ENTRY_TOTALS = {"settlements": "sum", "received": "sum", "last_data_baixa": "max"}
DAY_TOTALS = {"lines": "sum", "inflow": "sum", "outflow": "sum", "net": "sum"}


def read_stream(spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw extract as a stream: ``source`` is a folder of Parquet files or a glob.

    A glob needs the folder it lies in as ``basePath``, which is set here.
    """
    reader = spark.readStream.schema(raw_schema(table))
    if any(ch in source for ch in "*?["):
        reader = reader.option("basePath", os.path.dirname(source))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def new_settlements(stream: DataFrame) -> DataFrame:
    """Landed settlement rows of a raw settlement stream, each key once."""
    return settlement_rows(stream).dropDuplicates(list(LANDED["flanbaixa"].key))


def new_cleared_lines(stream: DataFrame) -> DataFrame:
    """Landed cleared cash lines of a raw cash-statement stream, each key once."""
    rows = cash_line_rows(stream.filter(F.col("compensado") == 1))
    return rows.dropDuplicates(list(LANDED["fxcx"].key))


def entry_contributions(settlements: DataFrame, cash_lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """What a set of new settlements adds to each ledger entry's totals."""
    values = settlement_values(settlements, cash_lines, settings)
    return values.groupBy("codcoligada", "idlan").agg(
        F.count(F.lit(1)).alias("settlements"),
        money(F.sum("valor")).alias("received"),
        F.max("data_baixa").alias("last_data_baixa"),
    )


def day_contributions(lines: DataFrame) -> DataFrame:
    """What a set of new cleared lines adds to each company's daily cash."""
    v = F.col("valor")
    return lines.groupBy("codcoligada", F.col("datacompensacao").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"),
        money(F.coalesce(F.sum(F.when(v > 0, v)), F.lit(0))).alias("inflow"),
        money(F.coalesce(F.sum(F.when(v < 0, v)), F.lit(0))).alias("outflow"),
        money(F.coalesce(F.sum(v), F.lit(0))).alias("net"),
    )


def start(
    new_rows: DataFrame,
    contributions: Callable[[DataFrame], DataFrame],
    checkpoint_dir: str,
    output_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Run a deduplicated stream, writing each micro-batch's contributions to its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            contributions(batch).write.mode("overwrite").parquet(os.path.join(output_dir, f"{BATCH}={batch_id}"))
        finally:
            batch.unpersist()

    writer = new_rows.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_totals(spark: SparkSession, output_dir: str, keys: list[str], merge: Mapping[str, str]) -> DataFrame:
    """Totals per key merged from the contributions of every written micro-batch."""
    df = spark.read.parquet(output_dir)
    aggs = []
    for col, how in merge.items():
        agg = F.sum(col) if how == "sum" else F.max(col)
        aggs.append((money(agg) if dict(df.dtypes)[col].startswith("decimal") else agg).alias(col))
    return df.groupBy(*keys).agg(*aggs)


# Reference SQL for DuckDB over the raw extracts (registered as views under their
# names).  Placeholders in braces are filled from the settings; names such as
# ``l_flan`` or ``sv`` are the statements above or in sibling modules, joined into
# one statement by ``lotwise.plans.oracles``.

# Receipt totals per ledger entry (from sv).
SETTLEMENT_RECEIPTS_SQL = """
SELECT codcoligada, idlan, count(*) AS settlements, CAST(sum(valor) AS DECIMAL(38,4)) AS received,
       max(data_baixa) AS last_data_baixa
FROM sv GROUP BY codcoligada, idlan
"""


# Cleared cash per company and day.
CLEARED_CASH_DAILY_SQL = """
SELECT codcoligada, datacompensacao AS day, count(*) AS lines,
       CAST(coalesce(sum(valor) FILTER (WHERE valor > 0), 0) AS DECIMAL(38,4)) AS inflow,
       CAST(coalesce(sum(valor) FILTER (WHERE valor < 0), 0) AS DECIMAL(38,4)) AS outflow,
       CAST(coalesce(sum(valor), 0) AS DECIMAL(38,4)) AS net
FROM l_fxcx GROUP BY codcoligada, datacompensacao
"""
