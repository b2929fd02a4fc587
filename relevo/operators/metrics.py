"""Exact ranking metrics computed without forming pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_auc(scored: DataFrame, group_cols: list[str], score: str = "probability",
              positive=None, weight=None) -> DataFrame:
    """Area under the ROC curve per group, ties counting one half.

    Scores are first collapsed to distinct values with their class counts (a
    partial aggregation), then a running count of negatives below each value
    gives every positive's wins.  Returns positives, negatives and auc for
    groups holding both classes; ``weight`` counts a row as that many rows.
    """
    is_pos = positive if positive is not None else F.col("label") == 1.0
    w = weight if weight is not None else F.lit(1)
    by_value = scored.groupBy(*group_cols, score).agg(
        F.sum(F.when(is_pos, w).otherwise(0)).alias("pos"),
        F.sum(F.when(~is_pos, w).otherwise(0)).alias("neg"))
    below = Window.partitionBy(*group_cols).orderBy(score).rowsBetween(
        Window.unboundedPreceding, -1)
    wins = by_value.withColumn("neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    agg = wins.groupBy(*group_cols).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
        F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("u"))
    return (agg.where((F.col("positives") > 0) & (F.col("negatives") > 0))
            .select(*group_cols, F.col("positives").cast("bigint").alias("positives"),
                    F.col("negatives").cast("bigint").alias("negatives"),
                    (F.col("u") / (F.col("positives") * F.col("negatives"))).alias("auc")))
