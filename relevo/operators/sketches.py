"""Estimates with stated error bounds: sampled mining, top terms, vocabulary size.

Sampling (for itemsets only) is Bernoulli per post at a per-collection rate chosen so that a
collection contributes at most ``sample_size`` posts on average.  By
Hoeffding's inequality with a union bound over ``candidates`` estimates, every
estimated share is within ``epsilon`` of the exact share with probability at
least ``1 - delta`` once the sample holds ln(2 * candidates / delta) /
(2 * epsilon^2) posts.  Collections smaller than that are not sampled at all,
so their estimates are exact.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relevo.functions.text import uniform_hash
from relevo.operators import itemsets as IS
from relevo.operators.ranking import top_k
from relevo.session import checkpoint_root

SAMPLE_SEED = 2024


def hoeffding_sample_size(epsilon: float, delta: float, candidates: int) -> int:
    return math.ceil(math.log(2 * candidates / delta) / (2 * epsilon * epsilon))


def bernoulli_sample(baskets: DataFrame, sample_size: int, seed: int = SAMPLE_SEED) -> DataFrame:
    """Posts kept at rate min(1, sample_size / N) per collection, with that N and rate.

    The draw hashes the post's id and text, so it does not depend on
    partitioning; identical rows share their fate.
    """
    sizes = baskets.groupBy("collection_id").agg(F.count(F.lit(1)).alias("n"))
    rates = sizes.select("collection_id", "n",
                         F.least(F.lit(1.0), F.lit(float(sample_size)) / F.col("n")).alias("rate"))
    key = F.concat_ws("\t", F.col("id"), F.array_join("basket", " "))
    return (baskets.join(F.broadcast(rates), "collection_id")
            .where(uniform_hash(seed, key) < F.col("rate")))


def sampled_itemsets(baskets: DataFrame, min_support: float = 0.02, epsilon: float = 0.005,
                     delta: float = 0.001, candidates: int = 1_000_000) -> DataFrame:
    """Itemsets whose estimated support reaches ``min_support``, mined from a sample."""
    checkpoint_root(baskets.sparkSession)
    size = hoeffding_sample_size(epsilon, delta, candidates)
    sample = bernoulli_sample(baskets, size).select("collection_id", "id", "basket").checkpoint()
    drawn = sample.groupBy("collection_id").agg(F.count(F.lit(1)).alias("m"))
    found = IS.mine(sample, min_support)
    return (found.join(F.broadcast(drawn), "collection_id")
            .select("collection_id", "items", (F.col("freq") / F.col("m")).alias("est_support")))


def approx_top_terms(baskets: DataFrame, k: int = 20) -> DataFrame:
    """The k most widespread terms per collection, in one pass over all posts.

    Terms are counted before the shuffle, so each task sends a term once and the
    counts need no allowance for error.
    """
    counts = (baskets.select("collection_id", F.explode("basket").alias("term"))
              .groupBy("collection_id", "term").agg(F.count(F.lit(1)).alias("est_posts")))
    return top_k(counts, ["collection_id"], [F.desc("est_posts"), F.asc("term")], k).select(
        "collection_id", "rank", "term", "est_posts")


def approx_vocabulary_size(baskets: DataFrame, lg_k: int = 16) -> DataFrame:
    """Distinct terms per collection from mergeable HLL sketches (about 0.4% error)."""
    return (baskets.select("collection_id", F.explode_outer("basket").alias("term"))
            .groupBy("collection_id")
            .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("term", lg_k)), F.lit(0))
                 .cast("bigint").alias("terms")))
