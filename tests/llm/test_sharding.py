import itertools
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lotwise.llm import sharding


@pytest.mark.parametrize("dims, bits", [(2, 4), (3, 3), (4, 2)])
def test_curve_visits_every_point_by_single_steps(spark, dims, bits):
    names = [f"c{i}" for i in range(dims)]
    grid = spark.createDataFrame(list(itertools.product(range(1 << bits), repeat=dims)), [f"{n}" for n in names])
    rows = grid.select("*", sharding.hilbert_index([F.col(n) for n in names], bits).alias("at")).orderBy("at").collect()
    assert [r["at"] for r in rows] == list(range(1 << bits * dims))
    for a, b in itertools.pairwise(rows):
        assert sum(abs(a[n] - b[n]) for n in names) == 1


def test_shards_are_even_and_narrow(spark):
    # A third of the rows share one point; some values are missing.
    rows = [(i, "hot" if i % 3 == 0 else f"s{i % 17}" if i % 17 else None, 5 if i % 3 == 0 else i * 37 % 1000) for i in range(3001)]
    df = spark.createDataFrame(rows, "id long, source string, size long")
    placed = sharding.assign_shards(df.repartition(7), ["source", "size"], 24, ["id"])
    found = placed.collect()
    assert sorted(r.id for r in found) == list(range(3001))
    sizes = Counter(r.shard for r in found)
    assert sorted(sizes) == list(range(24)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(size))
    # A filter on either column reads far fewer shards than there are.
    by_shard = placed.join(df, "id").groupBy("shard").agg(F.min("size").alias("a"), F.max("size").alias("b"))
    assert by_shard.filter("a <= 700 and b >= 690").count() <= 12


def test_few_rows_no_rows_and_repeated_rows(spark):
    df = spark.createDataFrame([(1, None), (1, None), (None, 3)], "id long, size long")
    assert sorted(r.shard for r in sharding.assign_shards(df, ["size"], 24, ["id"]).collect()) == [0, 8, 16]
    assert sharding.assign_shards(df.limit(0), ["size"], 24, ["id"]).count() == 0


def test_written_shards_hold_their_rows(spark, tmp_path):
    df = spark.createDataFrame([(i, i * 7 % 50, f"text {i}") for i in range(100)], "id long, size long, text string")
    placed = sharding.assign_shards(df, ["size"], 4, ["id"])
    sharding.write_shards(df, placed, ["id"], str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert {(r.id, r.text) for r in back.collect()} == {(i, f"text {i}") for i in range(100)}
    assert back.filter("shard = 2").count() == 25


def test_texts_with_a_common_start_get_bins_in_their_order(spark):
    names = [f"https://example.org/{i:02}" for i in range(16)]
    df = spark.createDataFrame([(n,) for n in names * 3] + [(None,)], "source string")
    bins = {r.source: r.bin for r in df.select("source", sharding.quantise(df, ["source"])[0].alias("bin")).collect()}
    assert bins.pop(None) == 0
    assert [bins[n] for n in names] == list(range(16))
