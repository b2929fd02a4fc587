"""Frequent itemset mining per collection, level by level, as DataFrame jobs.

Every collection has its own threshold ``max(ceil(s * N), min_count)``, so all
collections are mined together in one plan per level instead of one model fit
per collection:

1. baskets are written once, as columns whose tokens are stored as places in a
   dictionary, and are not moved before they are cut down;
2. single tokens are counted, the baskets are cut down to frequent tokens, and
   identical ones (retweets and repeated lines make many of them) are collapsed into
   one weighted row;
3. from then on a token is its place among the frequent tokens of its collection, so
   that baskets are short lists of integers in the order of the tokens;
4. level k keeps, for every basket, the frequent k-sets it contains, each with the
   tokens that sort after its last item.  These extend it; the extensions are counted
   with a partial (map-side) aggregation, and only the frequent ones survive to the
   next level.

Every k-set is generated once per basket, from its (k-1)-prefix, which is
itself frequent by downward closure, so counts are exact.  Frequent sets are
broadcast while they are few, so occurrences are not moved.  Occurrences of every
second level are checkpointed; those between, pairs among them, are made anew when
they are read, which takes less than to write them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relevo.operators.sizing import bounded_broadcast
from relevo.session import checkpoint_root, scratch_path

DEFAULT_SUPPORT = 0.02
# Bytes of distinct tokens up to which a written file stores each token once.
DICTIONARY_BYTES = 8 << 20
PAIRS_PER_TASK = 200_000
MAX_TASKS = 20_000


def collection_sizes(baskets: DataFrame) -> DataFrame:
    """Per collection: N, the number of baskets (empty ones included)."""
    return baskets.groupBy("collection_id").agg(F.count(F.lit(1)).alias("n"))


def thresholds(sizes: DataFrame, min_support: float, min_count: int = 1) -> DataFrame:
    need = F.greatest(F.ceil(F.col("n") * F.lit(min_support)).cast("bigint"),
                      F.lit(min_count).cast("bigint"))
    return sizes.select("collection_id", "n", need.alias("threshold"))


def _frequent(counts: DataFrame, limits: DataFrame) -> DataFrame:
    return (counts.join(F.broadcast(limits.select("collection_id", "threshold")),
                        "collection_id")
            .where(F.col("freq") >= F.col("threshold"))
            .drop("threshold"))


def mine(baskets: DataFrame, min_support: float = DEFAULT_SUPPORT, min_count: int = 1,
         max_len: int | None = None, sizes: DataFrame | None = None) -> DataFrame:
    """All itemsets of up to ``max_len`` tokens found in at least the threshold of baskets.

    ``baskets`` has ``collection_id`` and ``basket`` (distinct tokens, sorted).
    ``sizes`` may give N per collection when it differs from the basket count.
    Returns ``collection_id, items, freq`` with items sorted ascending.
    """
    checkpoint_root(baskets.sparkSession)
    baskets = _written(baskets.select("collection_id", "basket"))
    if sizes is None:
        sizes = collection_sizes(baskets)
    # One row per collection: bounded by the catalog, so broadcast below is safe.
    limits = thresholds(sizes, min_support, min_count).checkpoint()
    singles = _frequent(
        baskets.select("collection_id", F.explode("basket").alias("item"))
        .groupBy("collection_id", "item").agg(F.count(F.lit(1)).alias("freq")),
        limits).checkpoint()
    levels = [singles.select("collection_id", F.array("item").alias("items"), "freq")]
    if max_len is not None and max_len <= 1:
        return levels[0]

    # Cut every basket down to its frequent tokens and collapse identical ones.
    frequent_items = F.broadcast(singles.groupBy("collection_id")
                                 .agg(F.array_sort(F.collect_list("item")).alias("keep")))
    places = F.transform("basket", lambda t: F.array_position("keep", t).cast("int"))
    reduced = (baskets.join(frequent_items, "collection_id")
               .select("collection_id", F.filter(places, lambda i: i > 0).alias("basket"))
               .where(F.size("basket") >= 2)
               .groupBy("collection_id", "basket").agg(F.count(F.lit(1)).alias("w"))
               .checkpoint())
    occurrences = _extended(_spread_by_pairs(reduced).select("collection_id", "w", F.array().cast("array<int>").alias("items"),
                                           F.col("basket").alias("later")))

    size = 1
    while True:
        counts = (occurrences.select("collection_id", "w", "items", F.explode("later").alias("next"))
                  .groupBy("collection_id", "items", "next").agg(F.sum("w").alias("freq")))
        found = _frequent(counts, limits).select(
            "collection_id", F.concat("items", F.array("next")).alias("items"), "freq").checkpoint()
        if found.isEmpty():
            break
        levels.append(found.join(frequent_items, "collection_id").select(
            "collection_id", F.transform("items", lambda i: F.element_at("keep", i)).alias("items"), "freq"))
        size += 1
        if size == max_len:
            break
        occurrences = _extended(occurrences).where(F.size("later") > 0).join(
            bounded_broadcast(found.select("collection_id", "items")), ["collection_id", "items"], "left_semi")
        if size % 2:
            occurrences = occurrences.checkpoint()
    result = levels[0]
    for level in levels[1:]:
        result = result.unionByName(level)
    return result


def _written(baskets: DataFrame) -> DataFrame:
    """``baskets`` as a compact table, so that the texts behind them are read and cleaned once."""
    path = scratch_path(baskets.sparkSession, "baskets")
    (baskets.write.option("compression", "zstd").option("parquet.dictionary.page.size", DICTIONARY_BYTES)
     .parquet(path))
    return baskets.sparkSession.read.schema(baskets.schema).parquet(path)


def _spread_by_pairs(baskets: DataFrame) -> DataFrame:
    """Long baskets hold many more sets than their bytes tell, so tasks are cut by pairs of tokens.

    A task gets baskets of one collection or a few, so that it counts few different sets.
    """
    size = F.size("basket").cast("double")
    pairs = baskets.agg(F.sum(size * (size - 1) / 2)).first()[0] or 0
    tasks = min(int(pairs / PAIRS_PER_TASK) + 1, MAX_TASKS)
    if tasks <= baskets.rdd.getNumPartitions():
        return baskets
    return baskets.repartitionByRange(tasks, "collection_id", F.xxhash64("basket")).checkpoint()


def _extended(occurrences: DataFrame) -> DataFrame:
    """Each occurrence with each of its later tokens as a further item."""
    return (occurrences.select("collection_id", "w", "items", "later", F.posexplode("later").alias("at", "next"))
            .select("collection_id", "w", F.concat("items", F.array("next")).alias("items"),
                    F.slice("later", F.col("at") + 2, F.size("later")).alias("later")))


def rank(itemsets: DataFrame) -> DataFrame:
    """Rank per collection by freq descending, then items descending; gapless from 1."""
    from relevo.operators.ranking import rank_all
    return rank_all(itemsets, ["collection_id"], [F.desc("freq"), F.desc("items")])


def shortlist(ranked: DataFrame, min_len: int = 2, max_len: int = 4, k: int = 20) -> DataFrame:
    """The first k ranked itemsets per collection with min_len..max_len tokens."""
    from relevo.operators.ranking import top_k
    sized = ranked.where(F.size("items").between(min_len, max_len))
    return top_k(sized, ["collection_id"], [F.desc("freq"), F.desc("items")], k,
                 "shortlist_rank")


def association_rules(itemsets: DataFrame, sizes: DataFrame,
                      min_confidence: float = 0.8) -> DataFrame:
    """Rules X -> y from each frequent Z = X + {y} of two or more tokens."""
    multi = itemsets.where(F.size("items") >= 2)
    rules = multi.select("collection_id", F.col("freq").alias("freq_z"), "items",
                         F.explode("items").alias("consequent"))
    rules = rules.withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    antecedents = itemsets.select("collection_id", F.col("items").alias("antecedent"),
                                  F.col("freq").alias("freq_x"))
    singles = itemsets.where(F.size("items") == 1).select(
        "collection_id", F.col("items")[0].alias("consequent"), F.col("freq").alias("freq_y"))
    joined = (rules.join(antecedents, ["collection_id", "antecedent"])
              .join(singles, ["collection_id", "consequent"])
              .join(F.broadcast(sizes), "collection_id"))
    confidence = F.col("freq_z") / F.col("freq_x")
    return (joined.withColumn("confidence", confidence)
            .where(F.col("confidence") >= min_confidence)
            .select("collection_id", "antecedent", "consequent", "confidence",
                    (F.col("confidence") / (F.col("freq_y") / F.col("n"))).alias("lift"),
                    (F.col("freq_z") / F.col("n")).alias("support")))
