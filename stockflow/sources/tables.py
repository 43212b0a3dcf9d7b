"""Typed readers for the twelve warehouse tables.

Each table is one Parquet file or folder named ``<table>.parquet`` below a
base folder. Tables are always read with their declared schema, never an
inferred one, so a malformed file fails at the scan instead of changing a
column's type downstream. Catalyst prunes columns and pushes filters into
these scans.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ..functions.codes import norm_code, norm_warehouse
from ..schema import DECLARED, TABLES


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table as stored, with its declared schema."""
    return spark.read.schema(DECLARED[name].schema).parquet(table_path(base, name))


def normalise(df: DataFrame, name: str) -> DataFrame:
    """Codes trimmed of trailing blanks and upper-cased; a null or empty
    warehouse becomes the default store in the fact tables that declare it."""
    t = DECLARED[name]
    cols = []
    for c in df.columns:
        if c == "warehouse_id" and t.defaults_warehouse:
            cols.append(norm_warehouse(c).alias(c))
        elif c in t.codes:
            cols.append(norm_code(c).alias(c))
        else:
            cols.append(c)
    return df.select(*cols)


class Tables:
    """Lazily read tables below one base folder, raw or normalised.

    ``Tables(spark, base).mb51`` is the normalised movements table;
    ``.raw("mb51")`` the table as stored.
    """

    def __init__(self, spark: SparkSession, base: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base = base
        self._overrides = dict(overrides or {})

    def raw(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        return read_table(self.spark, self.base, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in DECLARED:
            raise AttributeError(name)
        return normalise(self.raw(name), name)

    def with_tables(self, **frames: DataFrame) -> Tables:
        """A view of the same tables with some replaced by given frames (raw form)."""
        return Tables(self.spark, self.base, {**self._overrides, **frames})

    def all_raw(self, names: Iterable[str] = TABLES) -> dict[str, DataFrame]:
        return {n: self.raw(n) for n in names}
