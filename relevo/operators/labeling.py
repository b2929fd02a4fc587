"""Pattern labelling: positives, negative candidates, sampled negatives.

A post is positive when every word of its collection's chosen pattern is among
its filtered tokens.  Negatives are drawn from the other posts with the
order-free hash ``u(seed, id)``, so the draw is the same on any partitioning
and rows that share an id share their fate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relevo.functions.text import uniform_hash
from relevo.operators.posts import flag_positives
from relevo.operators.ranking import top_k

NEGATIVE_SEED = 12345
AUDIT_SEED = 99


def per_collection(df: DataFrame) -> DataFrame:
    """Broadcast a table keyed by collection_id.

    Such tables hold at most one row per catalog entry, and the catalog's size
    is checked when it is joined (``bounded_broadcast``), so the broadcast is
    bounded by the catalog and never grows with the posts.
    """
    return F.broadcast(df)


def positive_counts(flagged: DataFrame) -> DataFrame:
    """Per collection: post rows, positive rows and their fraction."""
    return (flagged.groupBy("collection_id")
            .agg(F.count(F.lit(1)).alias("posts"), F.count_if("positive").alias("positives"))
            .withColumn("fraction", F.col("positives") / F.col("posts")))


def sample_negatives(flagged: DataFrame, counts: DataFrame, balanced: bool = False,
                     seed: int = NEGATIVE_SEED) -> DataFrame:
    """Candidates kept when u(seed, id) is below the collection's rate; label 0.0.

    The default rate is the positive fraction P/N; ``balanced`` uses
    min(1, P / (N - P)), which gives about as many negatives as positives.
    """
    if balanced:
        rate = F.least(F.lit(1.0), F.try_divide(F.col("positives"),
                                                F.col("posts") - F.col("positives")))
    else:
        rate = F.col("fraction")
    rates = per_collection(counts.select("collection_id", rate.alias("rate")))
    return (flagged.where(~F.col("positive"))
            .join(rates, "collection_id")
            .where(uniform_hash(seed, F.col("id")) < F.col("rate"))
            .drop("rate")
            .withColumn("label", F.lit(0.0)))


def positives(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.col("positive")).withColumn("label", F.lit(1.0))


def training_set(posts: DataFrame, catalog: DataFrame, seed: int = NEGATIVE_SEED) -> DataFrame:
    """Pattern positives (label 1.0) plus sampled negatives (label 0.0) of every collection.

    ``posts`` are read twice: once to count the positives, once for the rows of both classes.
    """
    flagged = flag_positives(posts, catalog)
    rates = per_collection(positive_counts(flagged).select("collection_id", F.col("fraction").alias("rate")))
    drawn = ~F.col("positive") & (uniform_hash(seed, F.col("id")) < F.col("rate"))
    return (flagged.join(rates, "collection_id").where(F.col("positive") | drawn).drop("rate")
            .withColumn("label", F.col("positive").cast("double")))


def audit_sample(training: DataFrame, n: int = 20, seed: int = AUDIT_SEED) -> DataFrame:
    """Per collection and class, the first n distinct training posts by u(seed, id)."""
    rows = training.select("collection_id", "label", "id", "text").distinct()
    ranked = top_k(rows.withColumn("u", uniform_hash(seed, F.col("id"))), ["collection_id", "label"],
                   [F.asc("u"), F.asc("id"), F.asc("text")], n, "draw_rank")
    return ranked.select("collection_id", "label", "draw_rank", "id", "text")


def class_counts(training: DataFrame) -> DataFrame:
    """Per collection: training rows and distinct ids of each class."""
    return training.groupBy("collection_id").agg(
        F.count_if(F.col("label") == 1.0).alias("positives"),
        F.count_if(F.col("label") == 0.0).alias("negatives"),
        F.countDistinct(F.when(F.col("label") == 1.0, F.col("id"))).alias("positive_ids"),
        F.countDistinct(F.when(F.col("label") == 0.0, F.col("id"))).alias("negative_ids"))


def untrainable(catalog: DataFrame, line_counts: DataFrame, training: DataFrame,
                min_ids: int = 5) -> DataFrame:
    """Catalog entries no classifier can be trained for, with the first reason."""
    counts = class_counts(training)
    joined = (catalog.select("collection_id", "pattern")
              .join(line_counts, "collection_id", "left")
              .join(counts, "collection_id", "left"))
    zero = F.lit(0).cast("bigint")
    pos = F.coalesce("positives", zero)
    neg = F.coalesce("negatives", zero)
    no_data = F.coalesce(F.col("lines"), zero) == 0
    reason = (F.when(no_data, "no_data")
              .when(F.col("pattern").isNull(), "no_pattern")
              .when(pos == 0, "no_positives")
              .when(neg == 0, "no_negatives")
              .when((F.coalesce("positive_ids", zero) < min_ids)
                    | (F.coalesce("negative_ids", zero) < min_ids), "too_few"))
    known = no_data | F.col("pattern").isNull()
    return (joined.select(
        "collection_id", reason.alias("reason"),
        F.when(~known, pos).alias("positives"), F.when(~known, neg).alias("negatives"))
        .where(F.col("reason").isNotNull()))


def trainable_ids(catalog: DataFrame, line_counts: DataFrame, training: DataFrame,
                  min_ids: int = 5) -> DataFrame:
    """Collections with enough distinct ids in both classes to cross-validate."""
    bad = untrainable(catalog, line_counts, training, min_ids).select("collection_id")
    return catalog.select("collection_id").join(bad, "collection_id", "left_anti")
