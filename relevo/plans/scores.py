"""Queries over the score files of earlier runs and the keyed relevance store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relevo.operators import scores as S
from relevo.plans import inputs
from relevo.plans.posts import POSTS_SQL_CTE
from relevo.sources.tables import read_table


def score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.parse_scores(read_table(spark, data_dir, "score_lines"))


def latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.latest_scores(score_rows(spark, data_dir))


# Valid score rows and the latest score per post, in DuckDB.
SCORES_SQL_CTE = r"""
files AS (
    SELECT regexp_extract(path, '[^/]*$') AS fname, value FROM score_lines
),
tagged AS (
    SELECT split_part(fname, '_', 1) AS run_stamp, split_part(fname, '_', 2) AS collection_id,
           value, string_split(value, chr(9)) AS fields
    FROM files
),
checked AS (
    SELECT *, len(fields) = 2 AND fields[1] <> ''
              AND regexp_full_match(fields[2], '[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
              AND TRY_CAST(fields[2] AS DOUBLE) BETWEEN 0 AND 1 AS valid
    FROM tagged
),
scores AS (
    SELECT run_stamp, collection_id, fields[1] AS id, TRY_CAST(fields[2] AS DOUBLE) AS probability
    FROM checked WHERE valid
),
latest AS (
    SELECT collection_id, id, run_stamp, probability FROM (
        SELECT *, row_number() OVER (PARTITION BY collection_id, id
                                     ORDER BY run_stamp DESC, probability DESC) AS rn
        FROM scores) WHERE rn = 1
)"""


def read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid score lines of earlier runs as typed rows."""
    return score_rows(spark, data_dir)


READ_PREDICTIONS_SQL = f"WITH {SCORES_SQL_CTE} SELECT * FROM scores"


def score_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per run and collection: lines, valid rows, dropped lines, distinct ids."""
    return S.score_runs(read_table(spark, data_dir, "score_lines"))


SCORE_RUNS_SQL = f"""
WITH {SCORES_SQL_CTE}
SELECT run_stamp, collection_id, strptime(run_stamp, '%Y%m%d-%H%M%S') AS run_time,
       count(*) AS lines, count(*) FILTER (WHERE valid) AS valid,
       count(*) - count(*) FILTER (WHERE valid) AS dropped,
       count(DISTINCT fields[1]) FILTER (WHERE valid) AS distinct_ids
FROM checked GROUP BY run_stamp, collection_id
"""


def latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scored post, the probability of the latest run that scored it."""
    return latest(spark, data_dir)


LATEST_SCORES_SQL = f"WITH {SCORES_SQL_CTE} SELECT * FROM latest"


def _bins_sql(source: str, groups: str) -> str:
    return f"""
ranges AS (
    SELECT {groups},
           CASE WHEN min(probability) = max(probability) THEN min(probability) - 0.5
                ELSE min(probability) END AS lo,
           CASE WHEN min(probability) = max(probability) THEN max(probability) + 0.5
                ELSE max(probability) END AS hi
    FROM {source} GROUP BY {groups}
),
binned AS (
    SELECT {', '.join('s.' + g.strip() for g in groups.split(','))},
           CAST(least(floor((s.probability - r.lo) / (r.hi - r.lo) * 10), 9) AS INTEGER) AS bin
    FROM {source} s JOIN ranges r USING ({groups})
),
counts AS (SELECT {groups}, bin, count(*) AS n FROM binned GROUP BY ALL),
grid AS (SELECT {groups}, lo, hi, CAST(unnest(range(10)) AS INTEGER) AS bin FROM ranges)
SELECT {', '.join('g.' + g.strip() for g in groups.split(','))}, g.bin,
       g.lo + g.bin * (g.hi - g.lo) / 10 AS bin_lo,
       g.lo + (g.bin + 1) * (g.hi - g.lo) / 10 AS bin_hi,
       coalesce(c.n, 0) AS count
FROM grid g LEFT JOIN counts c USING ({groups}, bin)"""


def probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current probabilities per collection in ten equal bins from min to max."""
    return S.equal_bins(latest(spark, data_dir), ["collection_id"])


PROBABILITY_HISTOGRAM_SQL = f"WITH {SCORES_SQL_CTE}, {_bins_sql('latest', 'collection_id')}"


def score_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each score file's probabilities in ten equal bins."""
    return S.equal_bins(score_rows(spark, data_dir), ["run_stamp", "collection_id"])


SCORE_HISTOGRAMS_SQL = (f"WITH {SCORES_SQL_CTE}, "
                        f"{_bins_sql('scores', 'run_stamp, collection_id')}")


def collection_precision(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Share of each collection's scored posts classified relevant."""
    agg = latest(spark, data_dir).groupBy("collection_id").agg(
        F.count(F.lit(1)).alias("scored"),
        F.count_if(F.col("probability") > threshold).alias("relevant"))
    return agg.withColumn("share", F.col("relevant") / F.col("scored"))


COLLECTION_PRECISION_SQL = f"""
WITH {SCORES_SQL_CTE}
SELECT collection_id, count(*) AS scored, count(*) FILTER (WHERE probability > 0.5) AS relevant,
       count(*) FILTER (WHERE probability > 0.5) / count(*) AS share
FROM latest GROUP BY collection_id
"""


def combine_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One averaged probability per post over all runs that scored it."""
    return S.combine(score_rows(spark, data_dir))


COMBINE_SCORES_SQL = f"""
WITH {SCORES_SQL_CTE},
per_run AS (SELECT collection_id, id, run_stamp, max(probability) AS p FROM scores GROUP BY ALL)
SELECT collection_id, id, CAST(count(*) AS INTEGER) AS runs, avg(p) AS mean_probability,
       min(p) AS min_probability, max(p) AS max_probability
FROM per_run GROUP BY collection_id, id
"""


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each collection's score distribution moved between consecutive runs."""
    return S.drift(score_rows(spark, data_dir))


SCORE_DRIFT_SQL = f"""
WITH {SCORES_SQL_CTE},
runs AS (SELECT collection_id, run_stamp, count(*) AS rows, avg(probability) AS mean
         FROM scores GROUP BY ALL),
pairs AS (
    SELECT * FROM (
        SELECT collection_id, run_stamp AS run_from,
               lead(run_stamp) OVER (PARTITION BY collection_id ORDER BY run_stamp) AS run_to,
               rows AS rows_from, mean AS mean_from
        FROM runs) WHERE run_to IS NOT NULL
),
counts AS (SELECT collection_id, run_stamp, CAST(least(floor(probability * 10), 9) AS INTEGER) AS bin,
                  count(*) AS n FROM scores GROUP BY ALL),
shares AS (
    SELECT r.collection_id, r.run_stamp, g.bin,
           CASE WHEN coalesce(c.n, 0) = 0 THEN 0.0001 ELSE c.n / r.rows END AS share
    FROM runs r CROSS JOIN (SELECT CAST(unnest(range(10)) AS INTEGER) AS bin) g
    LEFT JOIN counts c ON c.collection_id = r.collection_id AND c.run_stamp = r.run_stamp
                      AND c.bin = g.bin
),
psi AS (
    SELECT p.collection_id, p.run_from, sum((b.share - a.share) * ln(b.share / a.share)) AS psi
    FROM pairs p
    JOIN shares a ON a.collection_id = p.collection_id AND a.run_stamp = p.run_from
    JOIN shares b ON b.collection_id = p.collection_id AND b.run_stamp = p.run_to AND b.bin = a.bin
    GROUP BY p.collection_id, p.run_from
)
SELECT p.collection_id, p.run_from, p.run_to, p.rows_from, t.rows AS rows_to, s.psi,
       t.mean - p.mean_from AS mean_shift
FROM pairs p JOIN runs t ON t.collection_id = p.collection_id AND t.run_stamp = p.run_to
JOIN psi s ON s.collection_id = p.collection_id AND s.run_from = p.run_from
"""


def unscored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts of catalogued collections that no run has scored."""
    posts = inputs.parsed(spark, data_dir).select("collection_id", "id")
    scored = score_rows(spark, data_dir).select("collection_id", "id")
    return posts.join(scored, ["collection_id", "id"], "left_anti").distinct()


UNSCORED_POSTS_SQL = f"""
WITH {POSTS_SQL_CTE}, {SCORES_SQL_CTE}
SELECT DISTINCT collection_id, id FROM parsed p
WHERE NOT EXISTS (SELECT 1 FROM scores s WHERE s.collection_id = p.collection_id AND s.id = p.id)
"""


def approx_score_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Deciles of current probabilities per collection, rank error at most n / accuracy."""
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    agg = latest(spark, data_dir).groupBy("collection_id").agg(
        F.percentile_approx("probability", qs, accuracy).alias("values"))
    return agg.select("collection_id", F.posexplode("values").alias("i", "value")).select(
        "collection_id", F.round((F.col("i") + 1) * 0.1, 1).alias("q"), "value")


def publish_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store after upserting the latest score of every post."""
    store = read_table(spark, data_dir, "relevance_store")
    return S.publish(store, S.newest_per_key(latest(spark, data_dir)))


PUBLISH_RELEVANCE_SQL = f"""
WITH {SCORES_SQL_CTE},
new AS (
    SELECT id AS row_key, run_stamp, probability, collection_id AS score_collection FROM (
        SELECT *, row_number() OVER (PARTITION BY id
                                     ORDER BY run_stamp DESC, probability DESC, collection_id DESC) rn
        FROM latest) WHERE rn = 1
),
j AS (
    SELECT s.*, n.row_key AS n_key, n.run_stamp, n.probability, n.score_collection,
           n.row_key IS NOT NULL AND (s.relevance_run IS NULL OR s.relevance_run <= n.run_stamp)
               AS take_new
    FROM relevance_store s FULL OUTER JOIN new n ON s.row_key = n.row_key
)
SELECT coalesce(row_key, n_key) AS row_key,
       CASE WHEN row_key IS NOT NULL THEN collection_id ELSE score_collection END AS collection_id,
       doc_kind,
       CASE WHEN take_new THEN probability ELSE relevance END AS relevance,
       CASE WHEN take_new THEN run_stamp ELSE relevance_run END AS relevance_run,
       CASE WHEN (take_new AND relevance IS DISTINCT FROM probability) OR row_key IS NULL
            THEN strptime(run_stamp, '%Y%m%d-%H%M%S') ELSE updated_at END AS updated_at,
       tags
FROM j
"""


def store_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store collection: rows, scored rows, share, runs and mean relevance."""
    return S.coverage(read_table(spark, data_dir, "relevance_store"))


STORE_COVERAGE_SQL = """
SELECT collection_id, count(*) AS rows, count(relevance) AS scored,
       count(relevance) / count(*) AS share, CAST(count(DISTINCT relevance_run) AS INTEGER) AS runs,
       avg(relevance) AS mean_relevance
FROM relevance_store GROUP BY collection_id
"""
