"""Gap-free month spines and run lengths over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from betlake.functions.keys import month_key, month_start


def month_spine(df: DataFrame, start_period_col: str, end_month_start, out_col: str = "periodo") -> DataFrame:
    """One row per input row and month from its 'yyyy-MM' start period to the month of
    ``end_month_start`` (a date; inclusive). Rows whose start is after the end produce no rows.

    Generated with ``sequence`` + ``explode``: linear in the output, no range join.
    """
    start = month_start(F.col(start_period_col))
    end = F.lit(end_month_start).cast("date")
    months = F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 MONTH")))
    return (df.withColumn("_m", F.explode(months))
            .withColumn(out_col, month_key(F.col("_m"))).drop("_m"))


def run_lengths(df: DataFrame, keys: list[str], order_col: str, active_col: str,
                out_col: str = "inactive_run") -> DataFrame:
    """Consecutive inactive rows up to and including each row (0 for active rows).

    A gaps-and-islands computation: the position of the latest active row so far, subtracted
    from the row's own position. Windows are per key over a month spine, so partitions hold at
    most one row per month whatever the data volume.
    """
    w = Window.partitionBy(*keys).orderBy(order_col)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pos = F.row_number().over(w)
    df = df.withColumn("_pos", pos)
    last_active = F.max(F.when(F.col(active_col), F.col("_pos"))).over(upto)
    return (df.withColumn(out_col, (F.col("_pos") - F.coalesce(last_active, F.lit(0))).cast("int"))
            .drop("_pos"))
