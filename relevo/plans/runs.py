"""Queries that run whole jobs and read back what they wrote.

A session runs each mode of the jobs once for a data folder and reads its files in every
query that needs them; it runs the mode again if the catalog or the raw lines have changed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relevo.operators import recommend as RC
from relevo.operators import scores as S
from relevo.plans import inputs, jobs, patterns
from relevo.plans.mining import MINE_COLLECTIONS_SQL
from relevo.plans.posts import POSTS_SQL_CTE
from relevo.plans.scores import SCORES_SQL_CTE, latest
from relevo.session import scratch_path
from relevo.sinks import files, versions
from relevo.sources.tables import read_table, table_path
from relevo.streaming.arrivals import first_deliveries

_RUNS: dict[tuple, jobs.Run] = {}
_FINISHED: set[tuple] = set()


def inputs_state(spark: SparkSession, data_dir: str) -> tuple:
    """Names this session, the data folder and the present state of its catalog and raw lines."""
    return (spark.sparkContext.applicationId, data_dir,
            *(files.state(spark, table_path(data_dir, name)) for name in ("collections", "tweet_lines")))


def finished(spark: SparkSession, data_dir: str, mode: str) -> jobs.Run:
    """This session's run over ``data_dir``, with ``mode`` done."""
    key = inputs_state(spark, data_dir)
    if key not in _RUNS:
        _RUNS[key] = jobs.open_run(spark, scratch_path(spark, "run"), "session")
    run = _RUNS[key]
    if (key, mode) not in _FINISHED:
        jobs.run(spark, mode, run.run_id, inputs.catalog(spark, data_dir), data_dir, run.out)
        _FINISHED.add((key, mode))
    return run


def pattern_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the pattern files of one mining run, with its place in its file."""
    return jobs.pattern_lines(finished(spark, data_dir, "FPM"))


PATTERN_FILES_SQL = f"SELECT collection_id, rank, line FROM ({MINE_COLLECTIONS_SQL})"


def mine_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phase one end to end: the ranked word sets in the pattern files of every collection."""
    words = F.split("line", " ")
    return pattern_files(spark, data_dir).select(
        "collection_id", "rank", F.get(words, 0).cast("long").alias("freq"), F.slice(words, 2, F.size(words)).alias("items"), "line")


def label_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every collection's written training set: pattern positives plus sampled negatives."""
    run = finished(spark, data_dir, "training")
    schema = "id string, text string, words array<string>, filtered array<string>, label double, collection_id string"
    return spark.read.schema(schema).parquet(run.folder("training")).select("collection_id", "id", "text", "words", "filtered", "label")


def score_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the score files of one classification run."""
    fields = F.split("value", "\t")
    return jobs.score_lines(finished(spark, data_dir, "predict")).select(
        F.get(F.split("path", "_", 3), 1).alias("collection_id"), F.get(fields, 0).alias("id"), F.get(fields, 1).cast("double").alias("probability"))


def classify_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phase two end to end: the written scores of every post of each trainable collection."""
    return score_files(spark, data_dir).select(
        "collection_id", "id", (F.col("probability") > 0.5).cast("double").alias("prediction"), "probability")


def retrain_with_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post and arrival, scored by models retrained on both together."""
    run = jobs.open_run(spark, scratch_path(spark, "run"), "grown")
    arrivals = first_deliveries(read_table(spark, data_dir, "tweet_stream"))
    return jobs.retrain(run, inputs.catalog(spark, data_dir), inputs.lines(spark, data_dir), arrivals)


def replace_poor_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post, scored by models of the patterns that reviewers' verdicts favour."""
    run = jobs.open_run(spark, scratch_path(spark, "run"), "better-patterns")
    reviewed = patterns.reviewed(spark, data_dir)
    chosen = run.report("patterns", RC.choose(inputs.catalog(spark, data_dir), patterns.recommend_patterns(spark, data_dir), reviewed))
    jobs.classify(run, chosen.select("collection_id", "name", "kind", "pattern"), inputs.lines(spark, data_dir))
    scores = S.parse_scores(jobs.score_lines(run))
    return scores.join(F.broadcast(chosen.select("collection_id", "pattern")), "collection_id").select(
        "collection_id", "id", "pattern", (F.col("probability") > 0.5).cast("double").alias("prediction"), "probability")


def run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """What mining, labelling and classification wrote for each catalog entry, or why it was skipped."""
    for mode in ("FPM", "training", "predict"):
        run = finished(spark, data_dir, mode)
    return jobs.ledger(run, inputs.catalog(spark, data_dir))


def relevant_subset(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The posts classified as relevant, also written to ``folder`` as collections that the jobs can load."""
    folder = folder or scratch_path(spark, "relevant")
    wanted = latest(spark, data_dir).where("probability > 0.5").select("collection_id", "id", "probability")
    posts = inputs.parsed(spark, data_dir).join(wanted, ["collection_id", "id"]).select("collection_id", "id", "raw_text", "probability")
    files.write_text_files(posts.select(F.concat(F.lit("z_"), "collection_id", F.lit("/relevant.txt")).alias("file"),
                                        F.concat_ws("\t", "id", "raw_text").alias("line")), folder, [])
    return posts


RELEVANT_SUBSET_SQL = f"""
WITH {POSTS_SQL_CTE}, {SCORES_SQL_CTE}
SELECT p.collection_id, p.id, p.raw_text, l.probability
FROM parsed p JOIN latest l USING (collection_id, id) WHERE l.probability > 0.5
"""


def _published(spark: SparkSession, data_dir: str) -> str:
    """A versioned store in which the runs of the folder's score files are published one by one."""
    return jobs.publish(spark, scratch_path(spark, "store"), read_table(spark, data_dir, "relevance_store"), read_table(spark, data_dir, "score_lines"))


def store_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The versions of the store with their row and scored counts, all read back after the last publish."""
    root = _published(spark, data_dir)
    counts = [versions.read(spark, root, v.number).select(
        F.lit(v.number).alias("version"), F.lit(v.run).cast("string").alias("run_stamp"), "relevance") for v in versions.versions(spark, root)]
    return reduce(DataFrame.unionByName, counts).groupBy("version", "run_stamp").agg(
        F.count(F.lit(1)).alias("rows"), F.count("relevance").alias("scored"))


_LAST_SCORES_SQL = """
valid AS (SELECT split_part(split_part(path, '/', -1), '_', 1) AS run_stamp, string_split(value, chr(9)) AS f FROM score_lines),
new AS (SELECT run_stamp, f[1] AS row_key, max(CAST(f[2] AS DOUBLE)) AS probability FROM valid
        WHERE len(f) = 2 AND f[1] <> '' AND regexp_full_match(f[2], '[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?')
              AND TRY_CAST(f[2] AS DOUBLE) BETWEEN 0 AND 1 GROUP BY ALL),
runs AS (SELECT run_stamp, CAST(row_number() OVER (ORDER BY run_stamp) AS INTEGER) AS version FROM (SELECT DISTINCT run_stamp FROM new)),
keys AS (SELECT row_key FROM new UNION SELECT row_key FROM relevance_store),
-- what a key holds after each version: the newest run up to it, unless the given value is newer
held AS (
    SELECT v.version, v.run_stamp, k.row_key,
           arg_max(n.probability, n.run_stamp) FILTER (WHERE s.relevance_run IS NULL OR s.relevance_run <= n.run_stamp) AS fresh,
           any_value(s.relevance) AS given, count(n.row_key) + count(s.row_key) > 0 AS there
    FROM (SELECT 0 AS version, NULL AS run_stamp UNION ALL SELECT version, run_stamp FROM runs) v
    CROSS JOIN keys k
    LEFT JOIN new n ON n.row_key = k.row_key AND n.run_stamp <= v.run_stamp
    LEFT JOIN relevance_store s ON s.row_key = k.row_key
    GROUP BY ALL)"""

STORE_VERSIONS_SQL = f"""
WITH {_LAST_SCORES_SQL}
SELECT version, run_stamp, count(*) AS rows, count(coalesce(fresh, given)) AS scored FROM held WHERE there GROUP BY ALL
"""


def store_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows that each publish added or whose relevance it changed, for indexes that follow the store."""
    root = _published(spark, data_dir)
    known = versions.versions(spark, root)
    changes = [S.changes(versions.read(spark, root, old.number), versions.read(spark, root, new.number)).select(
        F.lit(new.number).alias("version"), F.lit(new.run).alias("run_stamp"), "row_key", "is_new", "old_relevance", "relevance")
        for old, new in zip(known, known[1:])]
    first = versions.read(spark, root, 0)
    none = S.changes(first, first).where("false").select(F.lit(0).alias("version"), F.lit("").alias("run_stamp"), "row_key", "is_new", "old_relevance", "relevance")
    return files.write_table_once(reduce(DataFrame.unionByName, changes, none), f"{root}/changes")


STORE_CHANGES_SQL = f"""
WITH {_LAST_SCORES_SQL},
steps AS (SELECT version, run_stamp, row_key, there, coalesce(fresh, given) AS relevance,
                 lag(there) OVER w AS was_there, lag(coalesce(fresh, given)) OVER w AS old_relevance
          FROM held WINDOW w AS (PARTITION BY row_key ORDER BY version))
SELECT version, run_stamp, row_key, NOT was_there AS is_new, old_relevance, relevance FROM steps
WHERE version > 0 AND there AND relevance IS NOT NULL AND (NOT was_there OR relevance IS DISTINCT FROM old_relevance)
"""
