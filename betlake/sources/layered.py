"""Stored tables whose latest days lie in a small part of their own.

A daily load changes the last days only, so it should not rewrite years of rows. The table has a large base and a
small recent part. The recent part holds all rows after its cut-off day and hides the base's rows after that day, as
well as every base row whose key it has ever held. Readers join the two; a load writes a new recent part and leaves
the base's files alone. Folding the parts together, once in a while, makes a new base.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from betlake.sources.store import StoredTable

LIVE = "_live"


class LayeredTable(StoredTable):
    """A stored table with a recent part; ``keys`` tell its rows apart and ``day`` is the date column it is cut by."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], day: str):
        super().__init__(spark, path)
        self.keys, self.day = keys, day
        self.recent = StoredTable(spark, f"{self.path}/recent")

    def _layer(self) -> tuple[dt.date, str] | None:
        """(cut-off day, tag) of the recent part, if there is one for the current base."""
        base, _, rest = (self.recent.tag() or "").partition(" ")
        if not base or int(base) != self.version():
            return None
        cut, _, tag = rest.partition(" ")
        return dt.date.fromisoformat(cut), tag

    def cut(self) -> dt.date | None:
        """The day after which the recent part holds all rows."""
        layer = self._layer()
        return layer[0] if layer else None

    def tag(self) -> str | None:
        layer = self._layer()
        return layer[1] if layer else super().tag()

    def read(self, version: int | None = None) -> DataFrame:
        base, layer = super().read(version), self._layer()
        if version is not None or not layer:
            return base
        recent = self.recent.read()
        return self.without_keys(base.where(~self.after(layer[0])), recent).unionByName(recent.where(LIVE).drop(LIVE))

    def after(self, day: dt.date) -> Column:
        """Whether a row is dated after ``day``; undated ones are not."""
        return F.coalesce(F.col(self.day) > F.lit(day), F.lit(False))

    def without_keys(self, rows: DataFrame, others: DataFrame) -> DataFrame:
        """The rows whose key is not among those of ``others``; nulls equal nulls."""
        named = others.select(*[F.col(k).alias(f"_{k}") for k in self.keys])
        return rows.join(named, [rows[k].eqNullSafe(named[f"_{k}"]) for k in self.keys], "left_anti")

    def commit(self, df: DataFrame, tag: str = "", partition_by: list[str] | None = None) -> int:
        """Write ``df`` as the whole table. Rows lie in order of the day, so a reader of a few days skips most files."""
        order = [self.day, *self.keys]
        return super().commit(df.repartitionByRange(*order).sortWithinPartitions(*order), tag, partition_by)

    def commit_recent(self, rows: DataFrame, cut: dt.date, tag: str = "") -> int:
        """Make ``rows`` all that the table holds after ``cut``; they also replace older rows with their keys."""
        rows = rows.withColumn(LIVE, F.lit(True))
        if self._layer():
            hidden = self.recent.read().select(*self.keys).distinct().withColumn(LIVE, F.lit(False))
            rows = rows.unionByName(hidden, allowMissingColumns=True)
        return self.recent.commit(rows, f"{self.version()} {cut.isoformat()} {tag}")
