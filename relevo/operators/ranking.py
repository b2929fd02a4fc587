"""Ranked top-k per group.

``row_number() <= k`` over a window lets Spark insert a group limit on both
sides of the shuffle, so only the k best rows of each group and map task
travel, even when one group holds most of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """The first k rows of each group in the given order, with a 1-based rank."""
    window = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(window).cast("int"))
            .where(F.col(rank_col) <= k))


def rank_all(df: DataFrame, group_cols: list[str], order: list[Column],
             rank_col: str = "rank") -> DataFrame:
    """A gapless 1-based rank of every row within its group."""
    window = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window).cast("int"))
