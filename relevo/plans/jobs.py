"""Whole-catalog jobs with their files: posts, mining, labelling, classification, publishing.

One entry point, :func:`run`, takes the mode, a run id and the catalog.  All modes of a run
share its stamp, which the first of them notes under ``<out>/runs/<run id>``, so files keep
their names when a job is started again.  Output appears under ``<out>/<kind>/run_id=<run id>/``
one collection at a time, each complete at once (:mod:`relevo.sinks.files`); a job that is
started again only works on the collections that are missing there.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relevo.operators import itemsets as IS
from relevo.operators import labeling as LB
from relevo.operators import relevance as RV
from relevo.operators import reviews as R
from relevo.operators import scores as S
from relevo.operators.posts import build_posts, with_basket
from relevo.session import checkpoint_root
from relevo.sinks import files, versions
from relevo.sources import lines as L
from relevo.sources.tables import read_table, table_path

MODES = ("posts", "FPM", "training", "predict", "publish", "audit", "histograms")
STAMP = "%Y%m%d-%H%M%S"


@dataclass(frozen=True)
class Run:
    """One run of the jobs: where it writes and the stamp in the names of its files."""
    spark: SparkSession
    out: str
    run_id: str
    stamp: str

    def folder(self, kind: str) -> str:
        return f"{self.out}/{kind}/run_id={self.run_id}"

    def report(self, name: str, rows: DataFrame) -> DataFrame:
        return files.write_table_once(rows, f"{self.folder('reports')}/{name}")


def open_run(spark: SparkSession, out: str, run_id: str, stamp: str | None = None) -> Run:
    """Begin a run or go on with it; the stamp of its first job stays."""
    checkpoint_root(spark)
    now = dt.datetime.now(dt.timezone.utc).strftime(STAMP)
    return Run(spark, out, run_id, files.write_note_once(spark, f"{out}/runs/{run_id}/stamp", stamp or now))


def collection_posts(catalog: DataFrame, lines: DataFrame) -> DataFrame:
    return build_posts(L.parse_records(L.scan_collections(lines, catalog)))


def missing(rows: DataFrame, run: Run, kind: str) -> DataFrame:
    """Rows of the collections whose output of ``kind`` is not complete yet."""
    names = files.names(run.spark, run.folder(kind))
    done = [n.partition("=")[2] if n.startswith("collection_id=") else n.split("_", 2)[1] for n in names]
    return rows.where(~F.col("collection_id").isin(done)) if done else rows


def _named(rows: DataFrame, run: Run, catalog: DataFrame, ending: str = "") -> DataFrame:
    """Add ``file``: run stamp, collection id and collection name."""
    name = F.translate(F.coalesce("name", F.lit("")), "/", "_")
    named = catalog.select("collection_id", F.concat(F.lit(run.stamp + "_"), "collection_id", F.lit("_"), name, F.lit(ending)).alias("file"))
    return rows.join(LB.per_collection(named), "collection_id")


def write_posts(run: Run, catalog: DataFrame, lines: DataFrame) -> str:
    """The validated posts table, partitioned by collection, with rejected lines quarantined."""
    run.report("missing_collections", L.missing_collections(lines, catalog))
    run.report("quarantine", L.line_rejects(lines, catalog))
    posts = collection_posts(catalog, lines).select("collection_id", "id", "text", "words", "filtered")
    files.write_partitions(missing(posts, run, "posts"), run.folder("posts"), "collection_id")
    return run.folder("posts")


def mine(run: Run, catalog: DataFrame, lines: DataFrame, min_support: float = IS.DEFAULT_SUPPORT) -> str:
    """Phase one: a pattern file for each collection, its frequent word sets in rank order."""
    run.report("missing_collections", L.missing_collections(lines, catalog))
    baskets = with_basket(collection_posts(catalog, lines)).select("collection_id", "basket")
    ranked = IS.rank(IS.mine(missing(baskets, run, "patterns"), min_support))
    line = F.concat_ws(" ", F.col("freq").cast("string"), F.array_join("items", " "))
    files.write_text_files(_named(ranked, run, catalog, ".txt").withColumn("line", line), run.folder("patterns"), ["rank"])
    return run.folder("patterns")


def _line_counts(lines: DataFrame) -> DataFrame:
    return L.tag_folders(lines).groupBy(F.col("folder_id").alias("collection_id")).agg(F.count(F.lit(1)).alias("lines"))


def _labelled(run: Run, catalog: DataFrame, line_counts: DataFrame, posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training rows of all collections, and the report of those that cannot be trained."""
    training = LB.training_set(posts, catalog)
    return training, run.report("untrainable_collections", LB.untrainable(catalog, line_counts, training))


def write_training_sets(run: Run, catalog: DataFrame, lines: DataFrame) -> str:
    """Labelled training rows of every collection, partitioned by collection."""
    training, _ = _labelled(run, catalog, _line_counts(lines), collection_posts(catalog, lines))
    rows = training.select("collection_id", "id", "text", "words", "filtered", "label")
    files.write_partitions(missing(rows, run, "training"), run.folder("training"), "collection_id")
    return run.folder("training")


def write_scores(run: Run, posts: DataFrame, training: DataFrame, catalog: DataFrame) -> None:
    """Tune, refit and save the models of the collections of ``training``; report errors, score ``posts``.

    Collections whose score file is complete are left out.
    """
    training = missing(training, run, "predictions").checkpoint()
    if training.isEmpty():
        return
    models = RV.tune(training)
    RV.save(models, run.folder("models"))
    judged = RV.score(models, training, key="label")
    errors = (judged.groupBy("collection_id")
              .agg(F.count(F.lit(1)).alias("training_rows"), F.count_if(F.col("prediction") != F.col("label")).alias("wrong"))
              .join(posts.groupBy("collection_id").agg(F.count(F.lit(1)).alias("posts")), "collection_id")
              .withColumn("error_over_training", F.col("wrong") / F.col("training_rows"))
              .withColumn("error_over_collection", F.col("wrong") / F.col("posts")))
    files.write_partitions(errors, f"{run.folder('reports')}/training_error", "collection_id")
    line = F.concat_ws("\t", "id", F.col("probability").cast("string"))
    scored = _named(RV.score(models, posts.select("collection_id", "id", "words")), run, catalog).withColumn("line", line)
    files.write_text_files(scored, run.folder("predictions"), ["id"])


def classify(run: Run, catalog: DataFrame, lines: DataFrame) -> str:
    """Phase two: tune, refit and score every trainable collection; one score file each."""
    run.report("missing_collections", L.missing_collections(lines, catalog))
    return _classify_posts(run, catalog, _line_counts(lines), collection_posts(catalog, lines).checkpoint())


def _classify_posts(run: Run, catalog: DataFrame, line_counts: DataFrame, posts: DataFrame) -> str:
    training, untrainable = _labelled(run, catalog, line_counts, posts)
    write_scores(run, posts, training.join(LB.per_collection(untrainable), "collection_id", "left_anti"), catalog)
    return run.folder("predictions")


def retrain(run: Run, catalog: DataFrame, lines: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Phase two over the collected posts and the tweets (arrivals) that came since.

    Returns every post row of the collections trained, with ``arrived``.  The models and scores
    of other runs stay as they are.
    """
    records = L.parse_records(L.scan_collections(lines, catalog)).withColumn("arrived", F.lit(False))
    new = (arrivals.where("text is not null").join(LB.per_collection(catalog.select("collection_id")), "collection_id", "left_semi")
           .select("collection_id", F.col("tweet_id").alias("id"), F.col("text").alias("raw_text"), F.lit(True).alias("arrived")))
    posts = build_posts(records.unionByName(new)).checkpoint()
    counts = _line_counts(lines).unionByName(new.groupBy("collection_id").agg(F.count(F.lit(1)).alias("lines")))
    _classify_posts(run, catalog, counts.groupBy("collection_id").agg(F.sum("lines").alias("lines")), posts)
    rows = posts.select("collection_id", F.struct("id", "arrived").alias("post"), "words")
    return RV.score(RV.load(run.spark, run.folder("models")), rows, key="post").select("collection_id", "post.*", "prediction", "probability")


def pattern_lines(run: Run) -> DataFrame:
    """collection_id, rank and line of the run's pattern files."""
    read = files.read_text_files(run.spark, run.folder("patterns"))
    return read.select(F.get(F.split("file", "_", 3), 1).alias("collection_id"),
                       F.expr("row_number() over (partition by file order by place)").alias("rank"), "line")


def score_lines(run: Run) -> DataFrame:
    """The run's score files as (path, value) lines."""
    read = files.read_text_files(run.spark, run.folder("predictions"))
    return read.select(F.concat(F.lit("predictions/"), "file").alias("path"), F.col("line").alias("value"))


def ledger(run: Run, catalog: DataFrame) -> DataFrame:
    """mode, collection_id, reason and rows: what mining, labelling and classification wrote, or why not.

    Counts what stands in the run's files; a collection that has been worked on may have no rows.
    """
    patterns = pattern_lines(run).select(F.lit("FPM").alias("mode"), "collection_id")
    scores = score_lines(run).select(F.lit("predict").alias("mode"), F.get(F.split("path", "_", 3), 1).alias("collection_id"))
    training = (run.spark.read.schema("label double, collection_id string").parquet(run.folder("training"))
                .select(F.lit("training").alias("mode"), "collection_id"))
    rows = patterns.unionByName(scores).unionByName(training).groupBy("mode", "collection_id").agg(F.count(F.lit(1)).alias("rows"))
    skipped = run.spark.read.parquet(f"{run.folder('reports')}/untrainable_collections").select("collection_id", F.col("reason").alias("why"))
    counts_for = (F.when(F.col("mode") == "FPM", F.col("why") == "no_data")
                  .when(F.col("mode") == "training", F.col("why").isin("no_data", "no_pattern")).otherwise(True))
    modes = F.explode(F.array(*[F.lit(m) for m in ("FPM", "training", "predict")])).alias("mode")
    return (catalog.select("collection_id", modes).join(skipped, "collection_id", "left").join(rows, ["mode", "collection_id"], "left")
            .select("mode", "collection_id", F.when(counts_for, F.col("why")).alias("reason"), F.coalesce("rows", F.lit(0).cast("long")).alias("rows")))


def write_audit_samples(run: Run, catalog: DataFrame, lines: DataFrame, scores: DataFrame, verdicts: DataFrame) -> str:
    """Samples for reviewers: training posts per class and unsettled scored posts per prediction."""
    training = LB.training_set(collection_posts(catalog, lines), catalog)
    files.write_table_once(LB.audit_sample(training), f"{run.folder('audit')}/training_sample")
    settled = R.settled_labels(verdicts).select("id")
    latest = S.latest_scores(S.parse_scores(scores)).join(LB.per_collection(catalog.select("collection_id")), "collection_id", "left_semi")
    files.write_table_once(R.prediction_sample(latest, settled), f"{run.folder('audit')}/prediction_sample")
    return run.folder("audit")


def write_histograms(run: Run, lines: DataFrame) -> str:
    """Ten-bin histograms of every score file of ``lines``."""
    path = f"{run.folder('reports')}/score_histograms"
    files.write_table_once(S.equal_bins(S.parse_scores(lines), ["run_stamp", "collection_id"]), path)
    return path


def publish(spark: SparkSession, root: str, store: DataFrame, lines: DataFrame, always: bool = False) -> str:
    """Upsert score files into the versioned store at ``root``, one version for each run of them.

    ``store`` is the first version of a new store.  A run that has been published before makes
    no further version.  Values that a later run has set stay, unless ``always``.
    """
    versions.add(spark, root, None, lambda _: store)
    scores = S.parse_scores(lines)
    for stamp in sorted(r[0] for r in scores.select("run_stamp").distinct().collect()):  # one for each run
        new = S.newest_per_key(scores.where(F.col("run_stamp") == stamp))
        versions.add(spark, root, stamp, lambda last, new=new: S.publish(last, new, always=always))
    return root


def read_lines(spark: SparkSession, data: str) -> DataFrame:
    """Raw lines of ``data``: its table ``tweet_lines``, or the text files in its folders ``z_<id>``."""
    if files.exists(spark, table_path(data, "tweet_lines")):
        return read_table(spark, data, "tweet_lines")
    return L.read_collection_folders(spark, data)


def run(spark: SparkSession, mode: str, run_id: str, catalog: DataFrame, data: str, out: str, stamp: str | None = None) -> str:
    """Run one mode over the catalog and the inputs in ``data``; returns where its output is.

    ``publish``, ``audit`` and ``histograms`` take the score files of the same run, or the table
    ``score_lines`` if the run has none.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    job = open_run(spark, out, run_id, stamp)
    if mode in ("posts", "FPM", "training", "predict"):
        step = {"posts": write_posts, "FPM": mine, "training": write_training_sets, "predict": classify}[mode]
        return step(job, catalog, read_lines(spark, data))
    own = files.names(spark, job.folder("predictions"))
    scores = score_lines(job) if own else read_table(spark, data, "score_lines")
    if mode == "audit":
        return write_audit_samples(job, catalog, read_lines(spark, data), scores, read_table(spark, data, "verdicts"))
    if mode == "histograms":
        return write_histograms(job, scores)
    return publish(spark, f"{out}/store", read_table(spark, data, "relevance_store"), scores)
