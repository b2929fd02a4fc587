"""Size-checked broadcasting and partition spreading.

A side is broadcast only after its row count is checked against a bound;
above the bound the join is left to the planner, whose adaptive execution
still switches to a broadcast when the runtime size turns out small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is broadcast on purpose (a catalog, per-collection
# counts, a grid of thresholds).
MAX_BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast when ``df`` holds at most ``max_rows`` rows."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Give CPU-heavy row work enough tasks.

    Large inputs already arrive in many file splits and are left alone; only an
    input with fewer partitions than the cluster's default parallelism (a single
    small file) is redistributed, round robin.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
