"""Cutting a corpus into shards of equal size along a Hilbert curve.

Each row's metadata (say source, language and length) is quantised to a point
on a grid, and rows are ordered by where a Hilbert curve passes that point.
Neighbours on the curve are neighbours in every dimension, so a shard cut from
the order holds a narrow range of each column, and a reader that filters on any
of them can skip most files by their Parquet statistics.

Bin borders are quantiles over all rows; texts are ranked over their whole length.  Rows are numbered by one range sort
that carries no text; no task sees more than its range, however many rows share
a point.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.session import checkpoint_root

# Bits per dimension: 32 bins.
BITS = 5


def curve_states(dims: int) -> tuple[list[int], list[int]]:
    """Digit and next state of a Hilbert curve for each (state, cell) of one level.

    A state is the orientation of the curve in a cube: its entry corner and its
    main direction.  The entry for a state and one of its 2^dims cells is at
    ``state * 2^dims + cell``.
    """
    size = 1 << dims
    gray = [i ^ (i >> 1) for i in range(size)]

    def turn(bits: int, by: int) -> int:
        by %= dims
        return ((bits << by) | (bits >> (dims - by))) & (size - 1)

    def trailing_ones(i: int) -> int:
        return (~i & (i + 1)).bit_length() - 1

    digits, states = [], []
    for state in range(size * dims):
        corner, direction = divmod(state, dims)
        for cell in range(size):
            digit = gray.index(turn(cell ^ corner, -(direction + 1)))
            enter = gray[2 * ((digit - 1) // 2)] if digit else 0
            along = 0 if digit == 0 else trailing_ones(digit if digit % 2 else digit - 1) % dims
            digits.append(digit)
            states.append((corner ^ turn(enter, direction + 1)) * dims + (direction + along + 1) % dims)
    return digits, states


def hilbert_index(coordinates: list[Column], bits: int = BITS) -> Column:
    """Position on the Hilbert curve of a grid point with ``bits`` bits per coordinate."""
    dims = len(coordinates)
    digits, states = (F.lit(table) for table in curve_states(dims))

    def descend(at: Column, level: Column) -> Column:
        cell = reduce(
            lambda x, y: x + y,
            [F.call_function("shiftright", c, level).bitwiseAND(F.lit(1)) * (1 << i) for i, c in enumerate(coordinates)],
        )
        entry = at["state"] * (1 << dims) + cell + 1
        return F.struct(
            F.element_at(states, entry.cast("int")).cast("int").alias("state"),
            (at["position"] * (1 << dims) + F.element_at(digits, entry.cast("int"))).cast("bigint").alias("position"),
        )

    start = F.struct(F.lit(0).cast("int").alias("state"), F.lit(0).cast("bigint").alias("position"))
    return F.aggregate(F.lit(list(range(bits - 1, -1, -1))), start, descend)["position"]


def _text_borders(df: DataFrame, name: str, shares: list[float]) -> list[str]:
    """The values of a text column at the given shares of its rows, in order of the whole texts."""
    counts = df.filter(F.col(name).isNotNull()).groupBy(F.col(name).cast("string").alias("value")).count()
    ordered = counts.repartitionByRange("value").withColumn("range", F.spark_partition_id()).checkpoint()
    before, total = {}, 0
    for number, rows in ordered.groupBy("range").agg(F.sum("count")).orderBy("range").collect():
        before[number], total = total, total + rows
    if not total:
        return []
    starts = df.sparkSession.createDataFrame(list(before.items()), "range int, before bigint")
    within = F.sum("count").over(Window.partitionBy("range").orderBy("value"))
    ranked = ordered.join(F.broadcast(starts), "range").select("value", (F.col("before") + within).alias("rank"))
    return list(ranked.agg(*[F.min(F.when(F.col("rank") >= s * total, F.col("value"))) for s in shares]).first())


def quantise(df: DataFrame, dimensions: list[str], bits: int = BITS) -> list[Column]:
    """A bin from 0 to 2^bits - 1 for each dimension, by its quantiles over all rows; NULL is in bin 0."""
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    texts = [d for d in dimensions if df.schema[d].dataType.typeName() in ("string", "varchar", "char")]
    borders = {d: _text_borders(df, d, shares) for d in texts}
    numbers = [d for d in dimensions if d not in borders]
    if numbers:
        found = df.agg(*[F.percentile_approx(F.col(d).cast("double"), shares, 1000) for d in numbers]).first()
        borders |= dict(zip(numbers, found))
    bins = []
    for name in dimensions:
        value = F.col(name) if name in texts else F.col(name).cast("double")
        above = [F.when(value > F.lit(b), 1).otherwise(0) for b in sorted(set(borders[name] or ()))]
        bins.append(reduce(lambda x, y: x + y, above, F.lit(0)))
    return bins


def assign_shards(df: DataFrame, dimensions: list[str], shards: int, tie_breakers: list[str], bits: int = BITS) -> DataFrame:
    """``tie_breakers`` of every row with its ``shard`` and its ``slot`` there, from 0 without gaps.

    Rows are ordered by curve position, then by ``tie_breakers``, which should
    tell rows apart; shard sizes differ by one row at most.  Equal rows take
    neighbouring slots.  An empty table gives no rows.
    """
    checkpoint_root(df.sparkSession)
    order = ["_position", *tie_breakers]
    points = df.select(*tie_breakers, hilbert_index(quantise(df, dimensions, bits), bits).alias("_position"))
    # The id's upper bits number the range, its lower 33 bits the row within it.
    ordered = (
        points.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint()
    )
    ranges = ordered.groupBy(F.shiftright("_row", 33).alias("_range")).count().orderBy("_range").collect()
    before, total = {}, 0
    for number, count in ranges:
        before[number], total = total, total + count
    starts = df.sparkSession.createDataFrame(list(before.items()), "_range bigint, _before bigint")
    rank = F.col("_before") + F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        ordered.withColumn("_range", F.shiftright("_row", 33))
        .join(F.broadcast(starts), "_range")  # one row for each range of the sort
        .select(*tie_breakers, rank.alias("_rank"))
        .withColumn("shard", F.expr(f"(_rank * {shards}) div {max(total, 1)}").cast("int"))
        .withColumn("slot", F.col("_rank") - F.expr(f"(shard * {total}L + {shards - 1}) div {shards}"))
        .drop("_rank")
    )


def write_shards(df: DataFrame, assigned: DataFrame, keys: list[str], path: str) -> None:
    """Write the rows of ``df`` into one folder per shard, in curve order, by the shards ``assigned`` to their ``keys``."""
    placed = df.join(assigned.dropDuplicates(keys), keys)
    placed.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
