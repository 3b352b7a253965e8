"""Exact top-k per group that stays parallel when one group is huge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    rank_col: str = "rank", tiebreak_col: str | None = None, buckets: int = 16) -> DataFrame:
    """Rows ranked 1..k per group by ``order`` (which must be a total order).

    Two phases: rows are first split into ``buckets`` sub-groups by a hash of ``tiebreak_col``
    and the top k of each sub-group kept; the global top k is among those, so the second ranking
    sees at most buckets x k rows per group. A group with a third of all rows is thus ranked by
    ``buckets`` tasks instead of one.
    """
    salted = df
    if tiebreak_col is not None and buckets > 1:
        salt = F.pmod(F.xxhash64(F.col(tiebreak_col)), F.lit(buckets))
        w1 = Window.partitionBy(*group_cols, salt).orderBy(*order)
        salted = df.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k).drop("_r1")
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    return salted.withColumn(rank_col, F.row_number().over(w2).cast("int")).where(F.col(rank_col) <= k)
