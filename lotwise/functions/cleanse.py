"""Cleansing rules applied while landing raw extracts.

The source loader wrote every value into SQL text, so the landed data follows
three conventions: an empty string became NULL, an apostrophe became a space,
and chosen numeric codes of 0 became NULL.  Missing dates are stored as
1900-01-01 and some missing numbers as 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.config import SENTINEL_DATE


def strip_quotes(c: Column) -> Column:
    """Replace each apostrophe with one space."""
    return F.translate(c, "'", " ")


def blank_to_null(c: Column) -> Column:
    """Empty string becomes NULL; whitespace-only strings survive."""
    return F.nullif(c, F.lit(""))


def clean_text(c: Column) -> Column:
    """Empty string to NULL, then apostrophes to spaces."""
    return strip_quotes(blank_to_null(c))


def zero_to_null(c: Column) -> Column:
    """Numeric 0 becomes NULL."""
    return F.nullif(c, F.lit(0))


def with_columns(df: DataFrame, cols: Iterable[str], rule) -> DataFrame:
    """Apply a column rule to several columns, keeping column order."""
    return df.withColumns({c: rule(F.col(c)) for c in cols})


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL with a default of the column's own type."""
    types = dict(df.dtypes)
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(v).cast(types[c])) for c, v in defaults.items()}
    )


def fill_sentinel_dates(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Missing dates are stored as 1900-01-01."""
    return fill_defaults(df, {c: SENTINEL_DATE for c in cols})


def relabel(key: Column, mapping: Mapping[int, str]) -> Column:
    """Label from a fixed id list; NULL for an unlisted id.

    The list is a literal map inside the expression, so no join is needed.
    """
    pairs = []
    for k, v in sorted(mapping.items()):
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), key)
