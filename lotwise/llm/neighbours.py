"""Nearest neighbours by cosine, searched with multi-index hashing.

Vectors are turned into binary codes by rotations learned on a sample, such that
the signs of the rotated components lose little.  Each code is split into eight
parts of 16 bits, and each part has an index of its own.  Two codes within a
Hamming radius r must agree in some part up to about r / 8 bits, so probing all
parts up to that distance finds every code within the radius.  These vectors are
then ranked by their exact cosine.  The radius is learned as well: it holds 98 %
of the true neighbours in the sample.

An index is dealt into cells by the first bits of its part, and a query visits
only the cells that can hold codes close enough to its own.  Large cells are cut
into blocks, so a task holds a bounded number of vectors and queries.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.session import stored

# Vectors that rotations and radius are learned on, at most.
SAMPLE = 4_000
BITS, PARTS = 128, 8
# Vectors and queries in a block, on average, and the most bits of a part that tell cells apart.
VECTORS, QUERIES = 16_384, 2_048
MOST_CELL_BITS = 10


def usable(vector: Column) -> Column:
    """True for vectors of finite components that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


@dataclass
class Codes:
    """Maps vectors to codes of 128 bits; neighbours lie within ``radius``."""

    centre: np.ndarray
    rotations: np.ndarray
    radius: int = BITS

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Codes as rows of 16-bit parts."""
        unit = vectors / _norms(vectors)[:, None] - self.centre
        return np.packbits(unit @ self.rotations > 0, axis=1).view(np.uint16)


def learn(sample: np.ndarray, neighbours: int, seed: int = 3) -> Codes:
    """Rotations by alternating between signs and the rotation that fits them best."""
    unit = sample / _norms(sample)[:, None]
    centre, dims = unit.mean(axis=0), unit.shape[1]
    rng, rotations = np.random.default_rng(seed), []
    for _ in range(-(-BITS // dims)):
        rotation = np.linalg.qr(rng.normal(size=(dims, dims)))[0]
        for _ in range(20):
            left, _, right = np.linalg.svd((unit - centre).T @ np.sign((unit - centre) @ rotation))
            rotation = left @ right
        rotations.append(rotation)
    codes = Codes(centre, np.concatenate(rotations, axis=1)[:, :BITS])
    own = codes.of(sample)
    apart = []
    for i in range(min(len(unit), 400)):
        cosines = unit @ unit[i]
        cosines[i] = -2
        near = np.argsort(-cosines)[: min(neighbours, len(unit) - 1)]
        apart.extend(np.bitwise_count(own[near] ^ own[i]).sum(axis=1))
    codes.radius = int(np.quantile(apart, 0.98)) if apart else BITS
    return codes


def reach(radius: int) -> list[int]:
    """For each part, how many bits may differ in it; -1 leaves the part out.

    Codes within ``radius`` keep to this in one part at least.
    """
    each, more = divmod(radius, PARTS)
    return [each if part <= more else each - 1 for part in range(PARTS)]


class Cell:
    """Vectors indexed by one part of their codes."""

    def __init__(self, part: int, codes: np.ndarray, radius: int):
        self.part, self.radius, self.reach = part, radius, np.array(reach(radius))
        self.order = np.argsort(codes[:, part], kind="stable")
        self.codes = codes[self.order]
        self.values, self.starts, self.counts = np.unique(self.codes[:, part], return_index=True, return_counts=True)

    def probed(self, code: np.ndarray) -> np.ndarray:
        """Places in ``codes`` whose part is close enough to that of ``code``."""
        near = np.bitwise_count(self.values ^ code[self.part]) <= self.reach[self.part]
        starts, counts = self.starts[near], self.counts[near]
        return np.arange(counts.sum()) + np.repeat(starts - counts.cumsum() + counts, counts)

    def within(self, code: np.ndarray) -> np.ndarray:
        """Rows within the radius of ``code`` that no earlier part finds."""
        found = self.probed(code)
        apart = np.bitwise_count(self.codes[found] ^ code)
        earlier = (apart[:, : self.part] <= self.reach[: self.part]).any(axis=1)
        return self.order[found[(apart.sum(axis=1) <= self.radius) & ~earlier]]


def _one_per_id(df: DataFrame) -> DataFrame:
    rows = df.filter(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    return rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("embedding").alias("embedding"))


def _search(vectors: DataFrame, queries: DataFrame, radius: int, cell_bits: int, count: int) -> DataFrame:
    """The ``count`` nearest vectors within ``radius`` of each query; both tables have codes."""
    limits = reach(radius)

    def close(part: Column) -> Column:
        """Differences in the first bits of ``part`` that its limit allows."""
        allowed = F.element_at(F.lit(limits), part + 1)
        return F.filter(F.sequence(F.lit(0), F.lit(2**cell_bits - 1)), lambda bits: F.bit_count(bits) <= allowed)

    def by_part(df: DataFrame) -> DataFrame:
        parts = df.select("*", F.posexplode("code").alias("part", "value"))
        return parts.withColumn("cell", F.shiftright("value", BITS // PARTS - cell_bits)).drop("value")

    held = by_part(vectors)
    asked = by_part(queries).withColumn("bits", F.explode(close(F.col("part"))))
    asked = asked.withColumn("cell", F.col("cell").bitwiseXOR(F.col("bits"))).drop("bits")

    def blocks(df: DataFrame, size: int, name: str) -> DataFrame:
        return df.groupBy("part", "cell").agg(F.ceil(F.count("*") / size).cast("int").alias(name))

    # At most one row for each part and cell.
    cut = F.broadcast(blocks(held, VECTORS, "rows").join(blocks(asked, QUERIES, "columns"), ["part", "cell"]))

    def placed(df: DataFrame, own: str, own_place: str, other: str, other_place: str) -> DataFrame:
        each = df.join(cut, ["part", "cell"]).withColumns({
            own_place: F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int"),
            other_place: F.explode(F.sequence(F.lit(0), F.col(other) - 1)),
        })
        return each.select("part", "cell", "row", "column", "vec_id", "embedding", "code")

    def compare(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            codes, own_codes = (np.stack(side.code.to_numpy()).astype(np.uint16) for side in (left, right))
            ids, data = left.vec_id.to_numpy(), np.stack(left.embedding.to_numpy()).astype(np.float64)
            cell, norms = Cell(key[0], codes, radius), _norms(data)
            for query, own, code in zip(right.vec_id, right.embedding, own_codes):
                near, own = cell.within(code), np.asarray(own, np.float64)
                near = near[ids[near] != query]
                cosines = (data[near] * own).sum(axis=1) / (norms[near] * np.sqrt((own * own).sum()))
                best = np.lexsort((ids[near], -cosines))[:count]
                found += zip([query] * len(best), ids[near][best].tolist(), cosines[best].tolist())
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    key = ["part", "cell", "row", "column"]
    left, right = placed(held, "rows", "row", "columns", "column"), placed(asked, "columns", "column", "rows", "row")
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(compare, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 5) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of the ``count`` nearest vectors of each query.

    Both tables have ``vec_id`` and ``embedding``; a query is not its own
    neighbour, and equal scores rank by the smaller id.  Vectors that are NULL, zero
    or not finite, and rows without an id, take no part; nor do vectors of another
    length than most.  Of rows that share an id, the smallest vector counts.

    Queries that find too few vectors within the learned radius search again
    within larger ones, in the end among all vectors.
    """
    spark = vectors.sparkSession
    lengths = vectors.filter(usable(F.col("embedding"))).groupBy(F.size("embedding").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), "length").first()
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    ready, asked = (_one_per_id(df.filter(F.size("embedding") == usual.length)) for df in (vectors, queries))
    # Of equal vectors, those with the smallest ids are nearest to any query.
    equal = Window.partitionBy("embedding").orderBy("vec_id")
    ready = ready.withColumn("copy", F.row_number().over(equal)).filter(F.col("copy") <= count + 1).drop("copy")
    ready = stored(ready, "vectors")
    sample = ready.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).collect()
    if not sample:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    codes = learn(np.array([r.embedding for r in sample], np.float64), count)
    shared = spark.sparkContext.broadcast(codes)

    @F.pandas_udf("array<int>")
    def code(batch: pd.Series) -> pd.Series:
        return pd.Series(list(shared.value.of(np.stack(batch.to_numpy()).astype(np.float64)).astype(np.int32)))

    ready, asked = (stored(df.withColumn("code", code("embedding")), "codes") for df in (ready, asked))
    cell_bits = min(MOST_CELL_BITS, (ready.count() // VECTORS).bit_length())
    radius, results = codes.radius, []
    while True:
        found = stored(_search(ready, asked, radius, cell_bits, count), "neighbours")
        if radius == BITS:
            return reduce(DataFrame.union, [*results, found])
        full = found.filter(F.col("rank") == count).select("query_id")
        results.append(found.join(full, "query_id", "left_semi"))
        asked = asked.join(full, asked.vec_id == full.query_id, "left_anti")
        if asked.isEmpty():
            return reduce(DataFrame.union, results)
        radius = min(BITS, radius + BITS // 4)
