"""Helpers to compare Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

from lotwise.schemas import RAW_TABLES, REGISTER_DDL


def canon(v):
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, Decimal):
        return ("num", format(v.normalize(), "f") if v == v.to_integral_value() else str(v.normalize()))
    if isinstance(v, float):
        return ("num", f"{v:.9g}")
    if isinstance(v, int):
        return ("num", str(v))
    if isinstance(v, (dt.date, dt.datetime)):
        return ("date", v.isoformat())
    return ("str", str(v))


def canon_rows(rows) -> Counter:
    return Counter(tuple(canon(v) for v in r) for r in rows)


def duck_rows(base_dir: str, sql: str):
    con = duckdb.connect()
    for t in (*RAW_TABLES, *REGISTER_DDL):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def diff(spark_rows, duck_rows_, limit: int = 5) -> str:
    a, b = canon_rows(spark_rows), canon_rows(duck_rows_)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only in Spark: {only_a}\nonly in DuckDB: {only_b}"
