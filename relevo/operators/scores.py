"""Score files of earlier runs: parsing, latest values, histograms, drift, publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A probability as written by the model: digits, optional fraction, optional exponent.
DECIMAL = r"^[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
STAMP_FORMAT = "yyyyMMdd-HHmmss"


def stamp_time(stamp):
    """The UTC time that a run stamp tells; null if it is none."""
    return F.try_to_timestamp(F.concat(stamp, F.lit("+0000")), F.lit(STAMP_FORMAT + "Z"))


def tag_score_files(lines: DataFrame) -> DataFrame:
    """Add run_stamp and collection_id from a score file's name."""
    name = F.regexp_extract("path", r"[^/]*\z", 0)
    return lines.select(
        F.substring_index(name, "_", 1).alias("run_stamp"),
        F.get(F.split(name, "_", 3), 1).alias("collection_id"),
        "path", "value")


def valid_score(fields):
    return ((F.size(fields) == 2) & (F.get(fields, 0) != "")
            & F.get(fields, 1).rlike(DECIMAL)
            & F.get(fields, 1).try_cast("double").between(0.0, 1.0))


def parse_scores(lines: DataFrame) -> DataFrame:
    """Valid score lines as (run_stamp, collection_id, id, probability)."""
    tagged = tag_score_files(lines).withColumn("fields", F.split("value", "\t", -1))
    return (tagged.where(valid_score(F.col("fields")))
            .select("run_stamp", "collection_id", F.get("fields", 0).alias("id"),
                    F.get("fields", 1).try_cast("double").alias("probability")))


def score_runs(lines: DataFrame) -> DataFrame:
    """One row per score file: line, valid-row, dropped and distinct-id counts."""
    tagged = tag_score_files(lines).withColumn("fields", F.split("value", "\t", -1))
    valid = valid_score(F.col("fields"))
    agg = tagged.groupBy("run_stamp", "collection_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(valid).alias("valid"),
        F.countDistinct(F.when(valid, F.get("fields", 0))).alias("distinct_ids"))
    return agg.select(
        "run_stamp", "collection_id",
        stamp_time(F.col("run_stamp")).alias("run_time"),
        "lines", "valid", (F.col("lines") - F.col("valid")).alias("dropped"), "distinct_ids")


def latest_scores(scores: DataFrame) -> DataFrame:
    """Per (collection_id, id): the latest run's probability, the largest on a tie."""
    best = F.max(F.struct("run_stamp", "probability"))
    return (scores.groupBy("collection_id", "id").agg(best.alias("b"))
            .select("collection_id", "id", "b.run_stamp", "b.probability"))


def equal_bins(df: DataFrame, group_cols: list[str], value: str = "probability",
               bins: int = 10) -> DataFrame:
    """Counts in ``bins`` equal bins from each group's minimum to its maximum.

    A group whose values are all equal uses value - 0.5 to value + 0.5.  Every
    bin appears, empty ones with count 0, and the maximum falls in the last bin.
    """
    ranges = (df.groupBy(*group_cols).agg(F.min(value).alias("lo0"), F.max(value).alias("hi0"))
              .select(*group_cols,
                      F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5)
                      .otherwise(F.col("lo0")).alias("lo"),
                      F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5)
                      .otherwise(F.col("hi0")).alias("hi")))
    width = F.col("hi") - F.col("lo")
    binned = (df.join(F.broadcast(ranges), group_cols)
              .select(*group_cols, F.least(F.floor((F.col(value) - F.col("lo")) / width * bins),
                                           F.lit(bins - 1)).cast("int").alias("bin")))
    counts = binned.groupBy(*group_cols, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.select(*group_cols, "lo", "hi",
                         F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (grid.join(counts, [*group_cols, "bin"], "left")
            .select(*group_cols, "bin",
                    (F.col("lo") + F.col("bin") * width / bins).alias("bin_lo"),
                    (F.col("lo") + (F.col("bin") + 1) * width / bins).alias("bin_hi"),
                    F.coalesce("count", F.lit(0).cast("bigint")).alias("count")))


def fixed_bin(value, bins: int = 10):
    """Bins [0, 0.1), ..., [0.9, 1] with 1 in the last."""
    return F.least(F.floor(value * bins), F.lit(bins - 1)).cast("int")


def combine(scores: DataFrame) -> DataFrame:
    """One averaged probability per post over the runs that scored it."""
    per_run = (scores.groupBy("collection_id", "id", "run_stamp")
               .agg(F.max("probability").alias("p")))
    return per_run.groupBy("collection_id", "id").agg(
        F.count(F.lit(1)).cast("int").alias("runs"),
        F.avg("p").alias("mean_probability"),
        F.min("p").alias("min_probability"),
        F.max("p").alias("max_probability"))


def drift(scores: DataFrame, bins: int = 10, floor_share: float = 0.0001) -> DataFrame:
    """Population stability index and mean shift between consecutive runs."""
    runs = scores.groupBy("collection_id", "run_stamp").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("probability").alias("mean"))
    order = Window.partitionBy("collection_id").orderBy("run_stamp")
    pairs = (runs.withColumn("run_to", F.lead("run_stamp").over(order))
             .where(F.col("run_to").isNotNull())
             .select("collection_id", F.col("run_stamp").alias("run_from"), "run_to",
                     F.col("rows").alias("rows_from"), F.col("mean").alias("mean_from")))
    counts = (scores.groupBy("collection_id", "run_stamp",
                             fixed_bin(F.col("probability"), bins).alias("bin"))
              .agg(F.count(F.lit(1)).alias("n")))
    shares = (runs.select("collection_id", "run_stamp", "rows",
                          F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
              .join(counts, ["collection_id", "run_stamp", "bin"], "left")
              .select("collection_id", "run_stamp", "bin",
                      (F.coalesce("n", F.lit(0)) / F.col("rows")).alias("share0"))
              .withColumn("share", F.when(F.col("share0") == 0, F.lit(floor_share))
                          .otherwise(F.col("share0"))))
    a = shares.select("collection_id", F.col("run_stamp").alias("run_from"), "bin",
                      F.col("share").alias("a"))
    b = shares.select("collection_id", F.col("run_stamp").alias("run_to"), "bin",
                      F.col("share").alias("b"))
    psi = (pairs.join(a, ["collection_id", "run_from"])
           .join(b, ["collection_id", "run_to", "bin"])
           .groupBy("collection_id", "run_from")
           .agg(F.sum((F.col("b") - F.col("a")) * F.log(F.col("b") / F.col("a"))).alias("psi")))
    to_runs = runs.select("collection_id", F.col("run_stamp").alias("run_to"),
                          F.col("rows").alias("rows_to"), F.col("mean").alias("mean_to"))
    return (pairs.join(to_runs, ["collection_id", "run_to"])
            .join(psi, ["collection_id", "run_from"])
            .select("collection_id", "run_from", "run_to", "rows_from", "rows_to", "psi",
                    (F.col("mean_to") - F.col("mean_from")).alias("mean_shift")))


def newest_per_key(latest: DataFrame) -> DataFrame:
    """One new score per post id: the greatest run_stamp, then the largest probability."""
    best = F.max(F.struct("run_stamp", "probability", "collection_id"))
    return (latest.groupBy("id").agg(best.alias("b"))
            .select(F.col("id").alias("row_key"), F.col("b.run_stamp").alias("run_stamp"),
                    F.col("b.probability").alias("probability"),
                    F.col("b.collection_id").alias("score_collection")))


def publish(store: DataFrame, new_scores: DataFrame, published_at=None, always: bool = False) -> DataFrame:
    """Upsert new scores into the store, keeping every other column of existing rows.

    A new score replaces the stored one unless the stored run is later, or ``always``.  Rows
    whose relevance value changes get ``published_at`` (by default the run time
    of the new score) as ``updated_at``; publishing the same scores twice
    changes nothing.
    """
    s = store.alias("s")
    n = new_scores.alias("n")
    joined = s.join(n, F.col("s.row_key") == F.col("n.row_key"), "full_outer")
    take_new = (F.col("n.row_key").isNotNull()
                & (F.lit(always) | F.col("s.relevance_run").isNull()
                   | (F.col("s.relevance_run") <= F.col("n.run_stamp"))))
    relevance = F.when(take_new, F.col("n.probability")).otherwise(F.col("s.relevance"))
    run = F.when(take_new, F.col("n.run_stamp")).otherwise(F.col("s.relevance_run"))
    stamp = (published_at if published_at is not None
             else stamp_time(F.col("n.run_stamp")))
    changed = take_new & ~F.col("s.relevance").eqNullSafe(F.col("n.probability"))
    return joined.select(
        F.coalesce("s.row_key", "n.row_key").alias("row_key"),
        F.when(F.col("s.row_key").isNotNull(), F.col("s.collection_id"))
        .otherwise(F.col("n.score_collection")).alias("collection_id"),
        F.col("s.doc_kind").alias("doc_kind"),
        relevance.alias("relevance"),
        run.alias("relevance_run"),
        F.when(changed | F.col("s.row_key").isNull(), stamp)
        .otherwise(F.col("s.updated_at")).alias("updated_at"),
        F.col("s.tags").alias("tags"))


def changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Scored rows of ``new`` that ``old`` lacks or gives another relevance."""
    before = old.select(F.col("row_key").alias("_key"), F.col("relevance").alias("old_relevance"))
    return (new.join(before, F.col("row_key") == F.col("_key"), "left")
            .where(F.col("relevance").isNotNull() & (F.col("_key").isNull() | ~F.col("relevance").eqNullSafe(F.col("old_relevance"))))
            .select("row_key", F.col("_key").isNull().alias("is_new"), "old_relevance", "relevance"))


def coverage(store: DataFrame) -> DataFrame:
    """Per collection of the store: rows, scored rows, share, runs and mean relevance."""
    agg = store.groupBy("collection_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("relevance").alias("scored"),
        F.countDistinct("relevance_run").cast("int").alias("runs"),
        F.avg("relevance").alias("mean_relevance"))
    return agg.select("collection_id", "rows", "scored",
                      (F.col("scored") / F.col("rows")).alias("share"), "runs",
                      "mean_relevance")
