"""Reading the landing tables.

``Lake`` binds a session to one landing folder holding ``<table>.parquet`` per table. Tables are
read lazily with their declared schema, so Catalyst prunes columns and pushes filters into the
parquet scan. Replicated legacy tables arrive as one table with a ``dw`` column; when they arrive
as one folder per replica, ``read_replicas`` unions them by name and adds that column.

Hand-kept lists may arrive as ``<table>.csv`` (header line, ``;``-separated) instead of parquet;
they are read with the same declared schema. A history table stored in ``Year=<y>`` folders can be
limited to the current period with ``period_year``: the filter on the partition column prunes the
other years' folders before any file is opened.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from betlake.sources.schemas import SCHEMAS, check_schema


class Lake:
    """Lazy, schema-checked access to the landing tables under ``base``.

    ``period_year``, when given, limits every table partitioned by ``Year`` to that year.
    """

    def __init__(self, spark: SparkSession, base: str, period_year: int | None = None):
        self.spark = spark
        self.base = base.rstrip("/")
        self.period_year = period_year
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.base}/{name}.parquet"

    def _exists(self, path: str) -> bool:
        jpath = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(jpath)

    def _raw(self, name: str) -> DataFrame:
        if self._exists(self.path(name)):
            raw = self.spark.read.parquet(self.path(name))
            if self.period_year is not None and PERIOD_COLUMN in raw.columns:
                raw = raw.where(F.col(PERIOD_COLUMN) == self.period_year)
            return raw
        csv = f"{self.base}/{name}.csv"
        if self._exists(csv):
            return read_delimited(self.spark, csv, name)
        return self.spark.read.parquet(self.path(name))

    def table(self, name: str) -> DataFrame:
        """The table with its declared columns, checked against the declared schema."""
        if name not in self._cache:
            raw = self._raw(name)
            check_schema(name, raw.schema)
            self._cache[name] = raw.select(*[f.name for f in SCHEMAS[name].fields])
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


class CatalogLake(Lake):
    """The landing tables as tables of a catalog's ``database``, read by name."""

    def _raw(self, name: str) -> DataFrame:
        return self.spark.read.table(f"{self.base}.{name}")


class ReplicaLake(Lake):
    """Replicated tables in one folder per replica (``folders`` by its number), all others under ``base``."""

    def __init__(self, spark: SparkSession, base: str, folders: dict[int, str], period_year: int | None = None):
        super().__init__(spark, base, period_year)
        self.folders = folders

    def _raw(self, name: str) -> DataFrame:
        if "dw" not in SCHEMAS[name].fieldNames():
            return super()._raw(name)
        return read_replicas(self.spark, name, {dw: f"{folder}/{name}.parquet" for dw, folder in self.folders.items()})


PERIOD_COLUMN = "Year"


def read_delimited(spark: SparkSession, path: str, name: str, sep: str = ";") -> DataFrame:
    """A delimited text table with a header line, parsed with the table's declared schema.

    The header must name the declared columns in order, and a value that does not parse as its
    declared type fails the read instead of silently becoming null.
    """
    return (spark.read.schema(SCHEMAS[name]).option("header", True).option("enforceSchema", False)
            .option("sep", sep).option("mode", "FAILFAST").csv(path))


def read_replicas(spark: SparkSession, name: str, paths_by_dw: dict[int, str]) -> DataFrame:
    """One logical table from per-replica folders: union by name, tagged with ``dw``."""
    cols = [f.name for f in SCHEMAS[name].fields if f.name != "dw"]
    parts = []
    for dw, p in sorted(paths_by_dw.items()):
        df = spark.read.parquet(p)
        check_schema_without_dw(name, df)
        parts.append(df.select(*cols).withColumn("dw", F.lit(dw).cast("int")))
    return reduce(lambda a, b: a.unionByName(b), parts)


def check_schema_without_dw(name: str, df: DataFrame) -> None:
    from pyspark.sql import types as T
    fields = [f for f in SCHEMAS[name].fields if f.name != "dw"]
    have = {f.name.lower(): f.dataType for f in df.schema.fields}
    for f in fields:
        if have.get(f.name.lower()) != f.dataType:
            check_schema(name, T.StructType(df.schema.fields + [T.StructField("dw", T.IntegerType())]))


def read_optional(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a parquet folder that may be absent; None when it does not exist."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return None
        raise
