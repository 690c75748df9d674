"""Streaming totals survive a stop and a restart without counting a row twice."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lotwise import warehouse
from lotwise.sources.landed import LandedTables
from lotwise.streaming import receipts
from tests.rows import canon_rows


def _split(src: str, folder: str, parts: int) -> list[str]:
    table = pq.read_table(src)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def _run(spark, source, lines, ckpt, out):
    stream = receipts.read_stream(spark, source, "flanbaixa")
    query = receipts.start(
        receipts.new_settlements(stream), lambda b: receipts.entry_contributions(b, lines), ckpt, out
    )
    query.awaitTermination()
    return receipts.current_totals(spark, out, ["codcoligada", "idlan"], receipts.ENTRY_TOTALS)


def test_settlement_receipts_restart(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    work = tempfile.mkdtemp(prefix="lotwise-stream-")
    staged, incoming = os.path.join(work, "staged"), os.path.join(work, "incoming")
    os.makedirs(incoming)
    os.makedirs(staged)
    parts = _split(os.path.join(base, "flanbaixa.parquet"), staged, 4)
    lines = LandedTables(spark, base).landed("fxcx")
    ckpt, out = os.path.join(work, "ckpt"), os.path.join(work, "out")
    keys = ["codcoligada", "idlan"]

    for p in parts[:2]:
        os.link(p, os.path.join(incoming, os.path.basename(p)))
    first = _run(spark, incoming, lines, ckpt, out).count()
    assert first > 0
    # The rest arrives later, with a repeated copy of an early file.
    for p in parts[2:]:
        os.link(p, os.path.join(incoming, os.path.basename(p)))
    os.link(parts[0], os.path.join(incoming, "repeat-part-0.parquet"))
    final = _run(spark, incoming, lines, ckpt, out)

    values = warehouse.settlement_values(spark, base)
    batch = values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("settlements"),
        F.sum("valor").cast("decimal(38,4)").alias("received"),
        F.max("data_baixa").alias("last_data_baixa"),
    )
    assert canon_rows(final.select(*batch.columns).collect()) == canon_rows(batch.collect())


def test_cleared_cash_stream_matches_batch(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    got = warehouse.cleared_cash_daily_stream(spark, base)
    lines = LandedTables(spark, base).landed("fxcx")
    v = F.col("valor")
    batch = lines.groupBy("codcoligada", F.col("datacompensacao").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.when(v > 0, v)), F.lit(0)).cast("decimal(38,4)").alias("inflow"),
        F.coalesce(F.sum(F.when(v < 0, v)), F.lit(0)).cast("decimal(38,4)").alias("outflow"),
        F.coalesce(F.sum(v), F.lit(0)).cast("decimal(38,4)").alias("net"),
    )
    assert canon_rows(got.select(*batch.columns).collect()) == canon_rows(batch.collect())
