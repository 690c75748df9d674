"""Per-group picks and unions with constant members."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_group(
    df: DataFrame, keys: Sequence[str], order_col: str, carry: Sequence[str]
) -> DataFrame:
    """The row with the highest ``order_col`` in each group, with ``carry`` columns.

    Written as ``max`` of a struct led by the ordering column, so the pick is
    an ordinary aggregate: partial maxima are combined before the shuffle and a
    large group never has to be sorted or held in one task.
    """
    picked = df.groupBy(*keys).agg(F.max(F.struct(order_col, *carry)).alias("_top"))
    return picked.select(*keys, *[F.col(f"_top.{c}").alias(c) for c in (order_col, *carry)])
