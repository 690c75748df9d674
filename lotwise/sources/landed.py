"""Landed tables computed from a folder of raw extracts.

``LandedTables`` applies each landing rule on demand and keeps the resulting
DataFrame (a plan, not data), so models built in one process share the same
landed inputs.  A published snapshot can be read instead with ``from_snapshot``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lotwise.config import DEFAULT, Settings
from lotwise.operators.joins import distinct_partitioned, hot_keys
from lotwise.plans import extract
from lotwise.schemas import REGISTER_DDL, raw_schema
from lotwise.sources.publish import read_table
from lotwise.sources.tables import read_raw


# Tables joined by ledger entry: their row rules and the columns with the entry's key.
ENTRY_RULES = {
    "flan": (extract.ledger_rows, ("codcoligada", "idlan")),
    "flanintegracao": (extract.component_rows, ("codcoligada", "idlan")),
    "xvendaparcela": (extract.instalment_rows, ("codcollan", "idlan")),
}


class LandedTables:
    """Lazy access to raw and landed tables of one source folder."""

    def __init__(self, spark: SparkSession, base_dir: str, settings: Settings = DEFAULT):
        self.spark = spark
        self.base_dir = base_dir
        self.settings = settings
        self._raw: dict[str, DataFrame] = {}
        self._landed: dict[str, DataFrame] = {}
        self._entries: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_raw(self.spark, self.base_dir, name)
        return self._raw[name]

    def landed(self, name: str) -> DataFrame:
        if name not in self._landed:
            rule, extra = extract.EXTRACTS[name]
            self._landed[name] = rule(
                self.raw(name), *[self.raw(t) for t in extra], settings=self.settings
            )
        return self._landed[name]

    def counting_rows(self, name: str) -> DataFrame:
        """Rows of a table for cheap frequency counts: the row rules without removing repeats.

        Selecting a few columns from it reads only those columns from storage.
        """
        if name == "flanbaixa":
            return extract.settlement_rows(self.raw(name))
        if name == "xvendedor":
            return extract.seller_rows(self.raw(name))
        if name == "flan":
            return extract.ledger_rows(self.raw(name))
        return self.raw(name)

    def entry_rows(self, name: str) -> DataFrame:
        """Ledger entries, their components or instalments, partitioned by the entry's key for the joins between them.

        Components and instalments of cancelled entries are included, since the ledger leaves those out.
        """
        if name not in self._entries:
            rule, key = ENTRY_RULES[name]
            raw = self.raw(name)
            self._entries[name] = distinct_partitioned(rule(raw), key, raw, self.settings.hot_rows_per_bucket)
        return self._entries[name]

    def settlements(self) -> tuple[DataFrame, bool]:
        """The landed settlements, and whether exact repeats are still to be dropped from them.

        The join to the cash lines can drop repeats without a shuffle of their
        own, unless there are so many of one settlement that they would fill a task.
        """
        rows = self.counting_rows("flanbaixa")
        many = hot_keys(rows, ["codcoligada", "idlan"], self.settings.hot_rows_per_bucket)
        return (rows, True) if many.isEmpty() else (self.landed("flanbaixa"), False)

    def all_cash_lines(self) -> DataFrame:
        """Every raw cash line, cleared or not, with sentinel dates."""
        return extract.cash_lines_all(self.raw("fxcx"))

    __getitem__ = landed


class SnapshotTables(LandedTables):
    """Landed tables read from a published snapshot folder instead of raw extracts.

    Tables the snapshot stored bucketed come back with their bucketing, so the
    ledger chain joins them on the entry key without shuffling them again.
    """

    def __init__(self, spark: SparkSession, snapshot_dir: str, registers_dir: str | None = None,
                 settings: Settings = DEFAULT):
        super().__init__(spark, snapshot_dir, settings)
        self.snapshot_dir = snapshot_dir
        self.registers_dir = registers_dir

    def raw(self, name: str) -> DataFrame:
        """A register from its own snapshot; the extracts themselves are not part of a snapshot."""
        if name not in REGISTER_DDL or self.registers_dir is None:
            raise KeyError(f"{name} is not in the published registers")
        return self.spark.read.schema(raw_schema(name)).parquet(os.path.join(self.registers_dir, name))

    def landed(self, name: str) -> DataFrame:
        if name not in self._landed:
            self._landed[name] = read_table(self.spark, os.path.join(self.snapshot_dir, name))
        return self._landed[name]

    def counting_rows(self, name: str) -> DataFrame:
        return self.landed(name)

    def entry_rows(self, name: str) -> DataFrame:
        return self.landed(name)

    def settlements(self) -> tuple[DataFrame, bool]:
        return self.landed("flanbaixa"), False

    __getitem__ = landed


class FrameTables(LandedTables):
    """Landed tables computed from raw DataFrames held in memory (e.g. read elsewhere)."""

    def __init__(self, spark: SparkSession, raw: dict[str, DataFrame], settings: Settings = DEFAULT):
        super().__init__(spark, "", settings)
        self._raw = dict(raw)

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = self.spark.createDataFrame([], raw_schema(name))
        return self._raw[name]
