"""Queries that label posts from each collection's chosen pattern."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relevo.functions.text import (ENGLISH_STOP_WORDS, STRIP_PATTERN, SQL_STOP_LIST,
                                   sql_strip, sql_uniform_hash)
from relevo.operators import labeling as LB
from relevo.operators.posts import flag_positives
from relevo.plans import inputs
from relevo.plans.posts import POSITIVE_SQL, POSTS_SQL_CTE
from relevo.sources.lines import FOLDER_ID, tag_folders

# Posts of collections with a non-null pattern, flagged positive or not, with
# per-collection counts and the sampled negatives, in DuckDB.
LABELS_SQL_CTE = f"""{POSTS_SQL_CTE},
flagged AS (
    SELECT p.*, c.pattern, {POSITIVE_SQL} AS positive
    FROM posts p JOIN collections c USING (collection_id)
    WHERE c.pattern IS NOT NULL
),
counts AS (
    SELECT collection_id, count(*) AS posts, count(*) FILTER (WHERE positive) AS positives,
           count(*) FILTER (WHERE positive) / count(*) AS fraction
    FROM flagged GROUP BY collection_id
),
negatives AS (
    SELECT f.* FROM flagged f JOIN counts c USING (collection_id)
    WHERE NOT f.positive AND {sql_uniform_hash(LB.NEGATIVE_SEED, 'f.id')} < c.fraction
),
training AS (
    SELECT collection_id, id, text, words, filtered, 1.0::DOUBLE AS label FROM flagged WHERE positive
    UNION ALL
    SELECT collection_id, id, text, words, filtered, 0.0::DOUBLE AS label FROM negatives
),
line_counts AS (
    SELECT regexp_extract(path, '{FOLDER_ID}', 1) AS collection_id, count(*) AS lines
    FROM tweet_lines GROUP BY 1
)"""


def _flagged(spark, data_dir):
    return flag_positives(inputs.posts(spark, data_dir), inputs.catalog(spark, data_dir))


def positive_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts holding every word of their collection's pattern, label 1.0."""
    return LB.positives(_flagged(spark, data_dir)).select(
        "collection_id", "id", "text", "filtered", "label")


POSITIVE_EXAMPLES_SQL = f"""
WITH {LABELS_SQL_CTE}
SELECT collection_id, id, text, filtered, 1.0::DOUBLE AS label FROM flagged WHERE positive
"""


def negative_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts lacking at least one word of their collection's pattern."""
    return (_flagged(spark, data_dir).where(~F.col("positive"))
            .select("collection_id", "id", "text", "filtered"))


NEGATIVE_CANDIDATES_SQL = f"""
WITH {LABELS_SQL_CTE}
SELECT collection_id, id, text, filtered FROM flagged WHERE NOT positive
"""


def positive_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per collection: posts, positives and the positive fraction."""
    return LB.positive_counts(_flagged(spark, data_dir))


POSITIVE_FRACTION_SQL = f"WITH {LABELS_SQL_CTE} SELECT * FROM counts"


def sample_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible sample of non-matching posts at the positive fraction, label 0.0."""
    flagged = _flagged(spark, data_dir)
    return (LB.sample_negatives(flagged, LB.positive_counts(flagged))
            .select("collection_id", "id", "text", "filtered", "label"))


SAMPLE_NEGATIVES_SQL = f"""
WITH {LABELS_SQL_CTE}
SELECT collection_id, id, text, filtered, 0.0::DOUBLE AS label FROM negatives
"""


def balanced_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-matching posts drawn at min(1, P / (N - P)), about as many as positives."""
    flagged = _flagged(spark, data_dir)
    return (LB.sample_negatives(flagged, LB.positive_counts(flagged), balanced=True)
            .select("collection_id", "id", "text", "filtered", "label"))


BALANCED_NEGATIVES_SQL = f"""
WITH {LABELS_SQL_CTE}
SELECT f.collection_id, f.id, f.text, f.filtered, 0.0::DOUBLE AS label
FROM flagged f JOIN counts c USING (collection_id)
WHERE NOT f.positive AND c.posts > c.positives
  AND {sql_uniform_hash(LB.NEGATIVE_SEED, 'f.id')}
      < least(1.0, c.positives / (c.posts - c.positives))
"""


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return LB.training_set(inputs.posts(spark, data_dir), inputs.catalog(spark, data_dir))


LABEL_COLLECTIONS_SQL = f"WITH {LABELS_SQL_CTE} SELECT * FROM training"


def scoring_input(spark: SparkSession, data_dir: str, feature_col: str = "words") -> DataFrame:
    """Every post, training posts included, as (collection_id, id, feature tokens)."""
    return inputs.posts(spark, data_dir).select("collection_id", "id", feature_col)


SCORING_INPUT_SQL = f"WITH {POSTS_SQL_CTE} SELECT collection_id, id, words FROM posts"


def line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return (tag_folders(inputs.lines(spark, data_dir))
            .groupBy(F.col("folder_id").alias("collection_id"))
            .agg(F.count(F.lit(1)).alias("lines")))


def untrainable_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog entries for which no classifier can be trained, with the reason."""
    return LB.untrainable(inputs.catalog(spark, data_dir), line_counts(spark, data_dir),
                          training_set(spark, data_dir))


UNTRAINABLE_COLLECTIONS_SQL = f"""
WITH {LABELS_SQL_CTE},
classes AS (
    SELECT collection_id,
           count(*) FILTER (WHERE label = 1.0) AS positives,
           count(*) FILTER (WHERE label = 0.0) AS negatives,
           count(DISTINCT id) FILTER (WHERE label = 1.0) AS positive_ids,
           count(DISTINCT id) FILTER (WHERE label = 0.0) AS negative_ids
    FROM training GROUP BY collection_id
),
judged AS (
    SELECT c.collection_id,
           CASE WHEN coalesce(l.lines, 0) = 0 THEN 'no_data'
                WHEN c.pattern IS NULL THEN 'no_pattern'
                WHEN coalesce(k.positives, 0) = 0 THEN 'no_positives'
                WHEN coalesce(k.negatives, 0) = 0 THEN 'no_negatives'
                WHEN coalesce(k.positive_ids, 0) < 5 OR coalesce(k.negative_ids, 0) < 5
                    THEN 'too_few' END AS reason,
           CASE WHEN coalesce(l.lines, 0) > 0 AND c.pattern IS NOT NULL
                THEN coalesce(k.positives, 0) END AS positives,
           CASE WHEN coalesce(l.lines, 0) > 0 AND c.pattern IS NOT NULL
                THEN coalesce(k.negatives, 0) END AS negatives
    FROM collections c
    LEFT JOIN line_counts l USING (collection_id)
    LEFT JOIN classes k USING (collection_id)
)
SELECT * FROM judged WHERE reason IS NOT NULL
"""


def pattern_word_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pattern word: how many posts hold it, in filtered, in words and case-folded."""
    catalog = inputs.catalog(spark, data_dir)
    words = (catalog.where(F.size("pattern") > 0)
             .select("collection_id", F.posexplode("pattern").alias("pos", "word")))
    folded = F.lower(F.regexp_replace("word", STRIP_PATTERN, ""))
    words = words.select("collection_id", (F.col("pos") + 1).cast("int").alias("position"),
                         "word", folded.alias("folded_word"))
    posts = inputs.posts(spark, data_dir).select("collection_id", "words", "filtered")
    checks = posts.join(LB.per_collection(words), "collection_id")
    agg = checks.groupBy("collection_id", "position", "word", "folded_word").agg(
        F.count_if(F.array_contains("filtered", F.col("word"))).alias("in_filtered"),
        F.count_if(F.array_contains("words", F.col("word"))).alias("in_words"),
        F.count_if(F.array_contains("words", F.col("folded_word"))).alias("folded"))
    result = words.join(agg, ["collection_id", "position", "word", "folded_word"], "left")
    zero = F.lit(0).cast("bigint")
    return result.select(
        "collection_id", "position", "word",
        F.coalesce("in_filtered", zero).alias("in_filtered"),
        F.coalesce("in_words", zero).alias("in_words"),
        F.coalesce("folded", zero).alias("folded"),
        F.col("folded_word").isin(list(ENGLISH_STOP_WORDS)).alias("is_stop_word"))


PATTERN_WORD_CHECK_SQL = f"""
WITH {POSTS_SQL_CTE},
words AS (
    SELECT collection_id, CAST(pos AS INTEGER) AS position, pattern[pos] AS word,
           lower({sql_strip('pattern[pos]')}) AS folded_word
    FROM (SELECT collection_id, pattern, generate_subscripts(pattern, 1) AS pos
          FROM collections WHERE len(pattern) > 0)
)
SELECT w.collection_id, w.position, w.word,
       count(p.id) FILTER (WHERE list_contains(p.filtered, w.word)) AS in_filtered,
       count(p.id) FILTER (WHERE list_contains(p.words, w.word)) AS in_words,
       count(p.id) FILTER (WHERE list_contains(p.words, w.folded_word)) AS folded,
       list_contains({SQL_STOP_LIST}, w.folded_word) AS is_stop_word
FROM words w LEFT JOIN posts p USING (collection_id)
GROUP BY w.collection_id, w.position, w.word, w.folded_word
"""


def audit_sample(spark: SparkSession, data_dir: str, n: int = 20,
                 seed: int = LB.AUDIT_SEED) -> DataFrame:
    """Per collection and class, the first n distinct training posts by u(seed, id)."""
    return LB.audit_sample(training_set(spark, data_dir), n, seed)


AUDIT_SAMPLE_SQL = f"""
WITH {LABELS_SQL_CTE},
rows AS (SELECT DISTINCT collection_id, label, id, text FROM training)
SELECT * FROM (
    SELECT collection_id, label,
           CAST(row_number() OVER (PARTITION BY collection_id, label
                ORDER BY {sql_uniform_hash(LB.AUDIT_SEED, 'id')}, id, text) AS INTEGER) AS draw_rank,
           id, text
    FROM rows) WHERE draw_rank <= 20
"""
