"""Joins that stay balanced when one key holds a large share of the rows.

A lookup join (many rows on the left, at most one row per key on the right)
sends every left row of a key to one task.  When a key is hot - a placeholder
cash line shared by migrated settlements, say, or the sales director among
sellers - that task receives a large share of the whole table.

``salted_lookup_join`` first finds the hot keys on the key columns only (a
pruned scan when ``hot_source`` is given).  Without hot keys it is a plain
equi-join.  Otherwise each hot key's left rows are spread, by a deterministic
hash of the row, over as many salts as it needs to give every task about
``rows_per_bucket`` rows, and only the matching right rows are copied once per
salt.  Only the hot keys are broadcast; as each holds more than
``rows_per_bucket`` rows, they are at most that fraction of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.session import stored

SALT = "_salt"
BUCKETS = "_buckets"

DEFAULT_ROWS_PER_BUCKET = 1_000_000

# A key at the hot threshold is expected to leave this many rows in the sample
# that finds candidates; keys with fewer than half of that are not candidates.
SAMPLED_ROWS_AT_THRESHOLD = 100


def _count_over(keyed: DataFrame, keys: Sequence[str], floor: int) -> DataFrame:
    return keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") > floor)


def hot_keys(df: DataFrame, keys: Sequence[str], hot_rows: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """All keys holding more than ``hot_rows`` rows, with their exact row count ``_rows``.

    Grouping the whole key column would shuffle one partial count per distinct
    key and task, which for mostly unique keys is as large as the column.
    Candidates are therefore found on a seeded sample sized so that a key at
    the threshold leaves about ``SAMPLED_ROWS_AT_THRESHOLD`` rows, and only the
    candidates are counted exactly.  A key the sample misses is only left
    unsalted; join results never depend on which keys are hot.  When the
    threshold is so low that the sample would be the whole table, every key is
    counted exactly.  The result is stored, so that both sides of a join see
    the same keys even if a task is run again.
    """
    keyed = df.select(*keys)
    fraction = SAMPLED_ROWS_AT_THRESHOLD / hot_rows
    if fraction < 1.0:
        sampled = keyed.sample(fraction=fraction, seed=17)
        candidates = stored(_count_over(sampled, keys, SAMPLED_ROWS_AT_THRESHOLD // 2 - 1), "hot-candidates")
        if candidates.isEmpty():
            return candidates.limit(0)
        keyed = keyed.join(F.broadcast(candidates.drop("_rows")), list(keys), "left_semi")
    return stored(_count_over(keyed, keys, hot_rows), "hot-keys")


def distinct_partitioned(
    df: DataFrame, keys: Sequence[str], hot_source: DataFrame, hot_rows: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """``df`` without exact repeats, partitioned by ``keys`` for the joins and aggregates that follow.

    One shuffle serves both.  If ``hot_source`` has a key with more than
    ``hot_rows`` rows, such as a huge group of copies, repeats are removed where
    they are read instead, so that they never meet in one task.
    """
    if hot_keys(hot_source, keys, hot_rows).isEmpty():
        df = df.repartition(*keys)
    return df.dropDuplicates()


def salted_lookup_join(
    left: DataFrame,
    right: DataFrame,
    left_on: Sequence[str],
    right_on: Sequence[str],
    how: str = "left",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    hot_source: DataFrame | None = None,
    drop_repeats: bool = False,
) -> DataFrame:
    """``left`` joined to ``right`` (unique on ``right_on``), balanced on hot keys.

    Returns the columns of ``left`` followed by the non-key columns of
    ``right``; ``how`` is ``"left"`` or ``"inner"``.  ``hot_source`` (with the
    ``left_on`` columns) is where key frequencies are counted; it defaults to
    ``left`` and may be any cheaper relation with the same key distribution.
    ``drop_repeats`` joins each distinct row of ``left`` once; repeats already
    lie together after the shuffle for the join, so they cost no other one.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"unsupported join type {how!r}")
    right_cols = [c for c in right.columns if c not in right_on]
    hot = hot_keys(hot_source if hot_source is not None else left, left_on, rows_per_bucket)
    if hot.isEmpty():
        if drop_repeats:
            left = left.repartition(*left_on).dropDuplicates()
        joined = left.join(
            right.select(*[F.col(r).alias(l) for l, r in zip(left_on, right_on)], *right_cols), list(left_on), how
        )
        return joined.select(*left.columns, *right_cols)

    hot_df = hot.select(*left_on, F.ceil(F.col("_rows") / rows_per_bucket).cast("int").alias(BUCKETS))
    row_hash = F.xxhash64(*[F.col(c) for c in left.columns])
    salted_left = (
        left.join(F.broadcast(hot_df), list(left_on), "left")
        .withColumn(SALT, F.coalesce(F.pmod(row_hash, F.col(BUCKETS)), F.lit(0)).cast("int"))
        .drop(BUCKETS)
    )
    if drop_repeats:
        salted_left = salted_left.repartition(*left_on, SALT).dropDuplicates()
    hot_right = hot_df.select(*[F.col(l).alias(r) for l, r in zip(left_on, right_on)], BUCKETS)
    salted_right = (
        right.join(F.broadcast(hot_right), list(right_on), "left")
        .withColumn(
            SALT,
            F.explode(
                F.when(F.col(BUCKETS).isNotNull(), F.sequence(F.lit(0), F.col(BUCKETS) - 1)).otherwise(F.array(F.lit(0)))
            ),
        )
        .drop(BUCKETS)
    )
    cond = [salted_left[l] == salted_right[r] for l, r in zip(left_on, right_on)]
    cond.append(salted_left[SALT] == salted_right[SALT])
    return salted_left.join(salted_right, cond, how).select(
        *[salted_left[c] for c in left.columns], *[salted_right[c] for c in right_cols]
    )
