"""Reviewers' verdicts: settling, agreement, and checks of labels and scores against them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relevo.functions.text import strip_line, uniform_hash
from relevo.operators.metrics import exact_auc as exact_auc_by
from relevo.operators.ranking import top_k
from relevo.operators.scores import fixed_bin


def reviewer_key(col):
    """A reviewer is the handle trimmed of white space and lower-cased."""
    return F.lower(strip_line(col))


def kept_verdicts(verdicts: DataFrame) -> DataFrame:
    """Per (post_id, reviewer): the latest verdict, ties by the larger verdict_id."""
    latest = F.max(F.struct("reviewed_at", "verdict_id", "relevant"))
    return (verdicts.withColumn("reviewer", reviewer_key(F.col("reviewer")))
            .groupBy("post_id", "reviewer").agg(latest.alias("v"))
            .select("post_id", "reviewer", F.col("v.relevant").alias("relevant")))


def post_collections(verdicts: DataFrame) -> DataFrame:
    """The collection of each post, from its latest verdict row."""
    latest = F.max(F.struct("reviewed_at", "verdict_id", "collection_id"))
    return (verdicts.groupBy("post_id").agg(latest.alias("v"))
            .select("post_id", F.col("v.collection_id").alias("collection_id")))


def settle(verdicts: DataFrame) -> DataFrame:
    """One verdict per post: the majority of its reviewers' latest verdicts, null on a tie."""
    kept = kept_verdicts(verdicts)
    votes = kept.groupBy("post_id").agg(
        F.count(F.lit(1)).cast("int").alias("reviewers"),
        F.count_if(F.col("relevant")).cast("int").alias("yes"),
        F.count_if(~F.col("relevant")).cast("int").alias("no"))
    relevant = (F.when(F.col("yes") > F.col("no"), True)
                .when(F.col("no") > F.col("yes"), False))
    return (votes.join(post_collections(verdicts), "post_id")
            .select("post_id", "collection_id", "reviewers", "yes", "no",
                    relevant.alias("relevant")))


def agreement(verdicts: DataFrame) -> DataFrame:
    """Per collection: posts with 2+ non-abstaining reviewers and the unanimous share."""
    kept = kept_verdicts(verdicts).where(F.col("relevant").isNotNull())
    per_post = kept.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("relevant").alias("yes"))
    per_post = per_post.join(post_collections(verdicts), "post_id")
    multi = F.col("n") >= 2
    unanimous = multi & ((F.col("yes") == 0) | (F.col("yes") == F.col("n")))
    agg = (post_collections(verdicts).select("collection_id").distinct()
           .join(per_post.groupBy("collection_id").agg(
               F.count_if(multi).alias("multi_reviewed"),
               F.count_if(unanimous).alias("unanimous")), "collection_id", "left"))
    zero = F.lit(0).cast("bigint")
    return agg.select(
        "collection_id", F.coalesce("multi_reviewed", zero).alias("multi_reviewed"),
        F.coalesce("unanimous", zero).alias("unanimous"),
        F.try_divide(F.col("unanimous"), F.col("multi_reviewed")).alias("share"))


def settled_labels(verdicts: DataFrame) -> DataFrame:
    """Settled, non-null verdicts keyed for joining: (collection_id, id, verdict)."""
    return (settle(verdicts).where(F.col("relevant").isNotNull())
            .select("collection_id", F.col("post_id").alias("id"),
                    F.col("relevant").alias("verdict")))


def confusion(labels: DataFrame, settled: DataFrame) -> DataFrame:
    """Training labels against settled verdicts, per collection."""
    joined = labels.select("collection_id", "id", "label").distinct().join(
        settled, ["collection_id", "id"])
    positive = F.col("label") == 1.0
    agg = joined.groupBy("collection_id").agg(
        F.count_if(positive & F.col("verdict")).alias("tp"),
        F.count_if(positive & ~F.col("verdict")).alias("fp"),
        F.count_if(~positive & ~F.col("verdict")).alias("tn"),
        F.count_if(~positive & F.col("verdict")).alias("fn"))
    total = F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")
    return agg.select("collection_id", "tp", "fp", "tn", "fn",
                      ((F.col("tp") + F.col("tn")) / total).alias("accuracy"),
                      F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"))


def scored_verdicts(latest: DataFrame, settled: DataFrame) -> DataFrame:
    return latest.select("collection_id", "id", "probability").join(
        settled, ["collection_id", "id"])


def threshold_sweep(joined: DataFrame, thresholds=None) -> DataFrame:
    """Precision, recall and F1 of ``probability > t`` against verdicts per threshold."""
    ts = thresholds or [round(0.1 * i, 1) for i in range(1, 10)]
    grid = joined.withColumn("threshold", F.explode(F.array(*[F.lit(t) for t in ts])))
    predicted = F.col("probability") > F.col("threshold")
    agg = grid.groupBy("collection_id", "threshold").agg(
        F.count_if(predicted & F.col("verdict")).alias("tp"),
        F.count_if(predicted & ~F.col("verdict")).alias("fp"),
        F.count_if(~predicted & F.col("verdict")).alias("fn"))
    p = F.try_divide(F.col("tp"), F.col("tp") + F.col("fp"))
    r = F.try_divide(F.col("tp"), F.col("tp") + F.col("fn"))
    out = agg.select("collection_id", "threshold", "tp", "fp", "fn",
                     p.alias("precision"), r.alias("recall"))
    f1 = F.try_divide(2 * F.col("precision") * F.col("recall"),
                      F.col("precision") + F.col("recall"))
    return out.withColumn("f1", f1)


def calibration(joined: DataFrame) -> DataFrame:
    """Per collection and fixed bin: posts, mean probability and observed relevant share."""
    return (joined.groupBy("collection_id", fixed_bin(F.col("probability")).alias("bin"))
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.avg("probability").alias("mean_probability"),
                 F.avg(F.col("verdict").cast("double")).alias("observed")))


def exact_auc(joined: DataFrame) -> DataFrame:
    """Area under the ROC curve of probabilities against verdicts, per collection."""
    return exact_auc_by(joined, ["collection_id"], "probability", F.col("verdict"))


def prediction_sample(latest: DataFrame, settled_ids: DataFrame, n: int = 20,
                      seed: int = 99) -> DataFrame:
    """Per collection and predicted class, the first n unsettled posts by u(seed, id)."""
    pending = latest.join(settled_ids, "id", "left_anti").withColumn(
        "predicted", (F.col("probability") > 0.5).cast("int"))
    ranked = top_k(pending.withColumn("u", uniform_hash(seed, F.col("id"))),
                   ["collection_id", "predicted"], [F.asc("u"), F.asc("id")], n, "draw_rank")
    return ranked.select("collection_id", "predicted", "draw_rank", "id", "probability")


def reviewer_activity(verdicts: DataFrame) -> DataFrame:
    """Per reviewer: verdicts, posts, corrections, abstentions, relevant share, active span."""
    rows = verdicts.withColumn("reviewer", reviewer_key(F.col("reviewer")))
    agg = rows.groupBy("reviewer").agg(
        F.count(F.lit(1)).alias("verdicts"),
        F.countDistinct("post_id").alias("posts"),
        F.count_if(F.col("relevant").isNull()).alias("abstentions"),
        F.min("reviewed_at").alias("first_at"), F.max("reviewed_at").alias("last_at"))
    share = (kept_verdicts(verdicts).where(F.col("relevant").isNotNull())
             .groupBy("reviewer").agg(F.avg(F.col("relevant").cast("double"))
                                      .alias("relevant_share")))
    return (agg.join(share, "reviewer", "left")
            .select("reviewer", "verdicts", "posts",
                    (F.col("verdicts") - F.col("posts")).alias("corrections"),
                    "abstentions", "relevant_share", "first_at", "last_at"))
