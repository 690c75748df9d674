"""Scalar column helpers used by the models.

Each helper returns a native Column expression, so it runs inside Spark's
generated code with no Python on the row path.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwise.config import SENTINEL_DATE

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def composite_key(*cols: ColumnLike, sep: str = "|") -> Column:
    """Join parts with ``sep``; a NULL part reads as empty and keeps its separator.

    ``composite_key('SP', NULL)`` is ``'SP|'`` and the result is never NULL.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols]
    return F.concat_ws(sep, *parts)


def pad_code(c: ColumnLike, width: int = 3) -> Column:
    """Trim trailing blanks, left-pad with zeros and keep the last ``width`` characters.

    ``'7 '`` gives ``'007'`` and ``'1234'`` gives ``'234'``; NULL reads as empty.
    """
    text = F.rtrim(F.coalesce(_col(c), F.lit("")))
    padded = F.concat(F.lit("0" * width), text)
    return F.substring(padded, -width, width)


def truncate_text(c: ColumnLike, n: int) -> Column:
    """First ``n`` characters."""
    return F.substring(_col(c), 1, n)


def upper_decode(c: ColumnLike, mapping: dict[str, str], default: str) -> Column:
    """Decode a flag regardless of case; unknown or NULL values read ``default``."""
    u = F.upper(_col(c))
    expr = None
    for code, label in mapping.items():
        cond = u == F.lit(code.upper())
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def cast_code(c: ColumnLike, n: int) -> Column:
    """Number as text, cut to ``n`` characters."""
    return F.substring(_col(c).cast("string"), 1, n)


def age_years(birth: ColumnLike, as_of: dt.date) -> Column:
    """Completed years from ``birth`` to ``as_of``; NULL when ``birth`` is NULL.

    A 29 February birth completes its year on 1 March of a common year.
    """
    b = _col(birth)
    a = F.lit(as_of)
    before_birthday = (F.month(a) < F.month(b)) | (
        (F.month(a) == F.month(b)) & (F.dayofmonth(a) < F.dayofmonth(b))
    )
    return (F.year(a) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def days_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Whole days from ``start`` to ``end``."""
    return F.datediff(_col(end), _col(start))


def is_due(c: ColumnLike, as_of: dt.date, inclusive: bool = False) -> Column:
    """True when the date has passed ``as_of`` (strictly unless ``inclusive``)."""
    return _col(c) <= F.lit(as_of) if inclusive else _col(c) < F.lit(as_of)


def sentinel_to_null(c: ColumnLike, value: dt.date = SENTINEL_DATE) -> Column:
    """Turn the stored placeholder date back into NULL."""
    return F.nullif(_col(c), F.lit(value))


def money(c: ColumnLike, scale: int = 4) -> Column:
    """Cast an amount to the reporting decimal type (38 digits, ``scale`` places)."""
    return _col(c).cast(f"decimal(38,{scale})")


def zero_if_null(c: ColumnLike) -> Column:
    """NULL amounts count as 0."""
    return F.coalesce(_col(c), F.lit(0))


def month_start(c: ColumnLike) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(c), "month")
