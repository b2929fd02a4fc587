"""Settings of the per-collection relevance classifier and its cross-validation folds.

The classifier is a TF-IDF elastic-net logistic regression per collection,
tuned over hash widths and regularisation strengths by 5-fold
cross-validation (see :mod:`relevo.operators.relevance`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relevo.functions.text import uniform_hash

NUM_FOLDS = 5
FOLD_SEED = 7
WIDTHS = (10, 100, 1000, 10000)
REG_PARAMS = (0.1, 0.01)
ELASTIC_NET = 0.8
MAX_ITER = 10
DEFAULT_WIDTH = 262144
DEFAULT_REG = 0.3
# Ranges of the id hash in which the ids of a class are ranked, each in a task of its own.
HASH_RANGES = 1024


def assign_folds(training: DataFrame, k: int = NUM_FOLDS, seed: int = FOLD_SEED) -> DataFrame:
    """Add a ``fold`` column: disjoint, covering, reproducible, stratified by label.

    Rows sharing an id share a fold.  Within each (collection, label) class the
    distinct ids are dealt round robin in the order of u(seed, id), so a class
    with at least k ids reaches every fold.  The place of an id in that order is its
    place within its range of the hash plus the ids of all lower ranges, so no
    task ranks a whole class.
    """
    keys = ["collection_id", "label"]
    ids = training.select(*keys, "id").distinct().withColumn("u", uniform_hash(seed, F.col("id")))
    ids = ids.withColumn("range", F.floor(F.col("u") * HASH_RANGES))
    lower = Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ids.groupBy(*keys, "range").agg(F.count(F.lit(1)).alias("n")).select(
        *keys, "range", F.coalesce(F.sum("n").over(lower), F.lit(0)).alias("before"))
    order = Window.partitionBy(*keys, "range").orderBy("u", "id")
    folds = (ids.withColumn("place", F.row_number().over(order) - 1).join(offsets, [*keys, "range"])
             .select(*keys, "id", ((F.col("before") + F.col("place")) % k).cast("int").alias("fold")))
    return training.join(folds, [*keys, "id"])
