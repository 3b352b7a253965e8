"""Row-set operators: copies, keyed picks, duplicate reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_copies(df: DataFrame, *columns: str) -> DataFrame:
    """Remove verbatim repeated rows (all columns equal).

    With ``columns``, only these are kept and shuffled. The table's row id must be among them, so that no rows but
    copies are equal.
    """
    return (df.select(*columns) if columns else df).distinct()


ROWS_PER_TASK = 100_000


def tasks_for(df: DataFrame) -> int:
    """Into how many tasks to deal the rows of ``df``, so that a task's memory doesn't grow with the table.

    Adaptive execution merges small shuffle partitions by their compressed size. Where many joins, windows and
    aggregates follow on one shuffle, each holds the merged rows, which takes some thirty times that size.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_TASK))


def drop_copies_by(df: DataFrame, *keys: str, tasks: int | None = None) -> DataFrame:
    """Remove verbatim repeated rows and leave the rest partitioned by ``keys``, ready for joins and windows on them.

    One shuffle serves the copies and what follows. All rows of a key go to one task, so the keys must be ids of
    which none has very many rows. Tables that are joined where they lie need the same number of ``tasks``.
    """
    return (df.repartition(tasks, *keys) if tasks else df.repartition(*keys)).distinct()


def one_row_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key, deterministically the smallest row by its remaining columns.

    Under the promise that rows equal in the key are copies this equals dropping copies; when the
    promise is broken the choice is still reproducible. It is a partial aggregate, so a hot key is
    combined map-side before the shuffle.
    """
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    return (df.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("_row"))
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]))


def first_by(cond, order_cols: list, value_cols: list[str]):
    """Aggregate expression: the struct of ``order_cols + value_cols`` of the earliest row
    satisfying ``cond`` (ties broken by the later order columns). Null when no row qualifies."""
    fields = list(order_cols) + [F.col(c) for c in value_cols]
    return F.min(F.when(cond, F.struct(*fields)))


def duplicate_keys(df: DataFrame, keys: list[str], count_col: str = "n") -> DataFrame:
    """Keys occurring in more than one row, with their row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)


def exclude_duplicate_keys(df: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split into (rows whose key is unique, report of duplicated keys with their count).

    The exclusion is an anti join on the report, so no key list ever reaches the driver.
    """
    report = duplicate_keys(df, keys)
    return df.join(report.select(*keys), on=keys, how="left_anti"), report
