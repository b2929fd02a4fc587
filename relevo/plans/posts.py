"""Queries over raw lines and posts: catalog, scanning, parsing, cleaning, tokens.

Each query function takes ``(spark, data_dir)`` and returns a DataFrame.  The
``*_SQL`` constants state the same results in DuckDB SQL over the input
tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relevo.functions.text import (basket, clean_text as clean_expr, post_text,
                                   sql_basket, sql_clean_text, sql_post_text,
                                   sql_remove_stop_words, sql_strip, sql_tokenize)
from relevo.operators import posts as P
from relevo.operators.ranking import top_k
from relevo.plans import inputs
from relevo.sources import lines as L
from relevo.sources.lines import FOLDER_ID

# Posts of catalogued folders in DuckDB: parse, clean, tokenise, drop stop words.
POSTS_SQL_CTE = f"""
scanned AS (
    SELECT regexp_extract(path, '{FOLDER_ID}', 1) AS collection_id, path, value
    FROM tweet_lines
    WHERE regexp_extract(path, '{FOLDER_ID}', 1) IN (SELECT collection_id FROM collections)
),
parsed AS (
    SELECT collection_id, fields[1] AS id, fields[2] AS raw_text
    FROM (SELECT collection_id, string_split({sql_strip('value')}, chr(9)) AS fields
          FROM scanned)
    WHERE len(fields) = 2
),
posts AS (
    SELECT collection_id, id, raw_text, text, words,
           {sql_remove_stop_words('words')} AS filtered
    FROM (SELECT *, {sql_tokenize('text')} AS words
          FROM (SELECT *, {sql_post_text('raw_text')} AS text FROM parsed))
)"""


def collection_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog exactly as stored, read with a declared schema."""
    return inputs.catalog(spark, data_dir)


COLLECTION_CATALOG_SQL = "SELECT collection_id, name, kind, pattern FROM collections"


def scan_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of catalogued folders, tagged with the folder's collection id."""
    return inputs.scanned(spark, data_dir)


SCAN_COLLECTIONS_SQL = f"WITH {POSTS_SQL_CTE} SELECT collection_id, path, value FROM scanned"


def parse_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed two-field lines as (collection_id, id, raw_text)."""
    return inputs.parsed(spark, data_dir)


PARSE_RECORDS_SQL = f"WITH {POSTS_SQL_CTE} SELECT collection_id, id, raw_text FROM parsed"


def line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line that cannot become a post, with its reason."""
    return L.line_rejects(inputs.lines(spark, data_dir), inputs.catalog(spark, data_dir))


LINE_REJECTS_SQL = f"""
WITH tagged AS (
    SELECT regexp_extract(path, '{FOLDER_ID}', 1) AS folder_id, path, value,
           {sql_strip('value')} AS stripped
    FROM tweet_lines
)
SELECT folder_id, path, value,
       CASE WHEN folder_id NOT IN (SELECT collection_id FROM collections) THEN 'unknown_collection'
            WHEN stripped = '' THEN 'blank'
            WHEN len(string_split(stripped, chr(9))) = 1 THEN 'one_field'
            ELSE 'extra_tab' END AS reason
FROM tagged
WHERE folder_id NOT IN (SELECT collection_id FROM collections)
   OR len(string_split(stripped, chr(9))) <> 2 OR stripped = ''
"""


def missing_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog entries without lines and folders without a catalog entry."""
    return L.missing_collections(inputs.lines(spark, data_dir), inputs.catalog(spark, data_dir))


MISSING_COLLECTIONS_SQL = f"""
WITH folders AS (
    SELECT regexp_extract(path, '{FOLDER_ID}', 1) AS collection_id, count(*) AS line_count
    FROM tweet_lines GROUP BY 1
)
SELECT c.collection_id, c.name, 'no_data' AS reason, 0::BIGINT AS line_count
FROM collections c WHERE c.collection_id NOT IN (SELECT collection_id FROM folders)
UNION ALL
SELECT f.collection_id, NULL::VARCHAR AS name, 'not_in_catalog' AS reason, f.line_count
FROM folders f WHERE f.collection_id NOT IN (SELECT collection_id FROM collections)
"""


def misfiled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed posts whose id names another collection or is malformed."""
    return P.misfiled_lines(inputs.parsed(spark, data_dir))


MISFILED_LINES_SQL = f"""
WITH {POSTS_SQL_CTE},
checked AS (
    SELECT collection_id, id,
           CASE WHEN strpos(id, '-') > 0 THEN split_part(id, '-', 1) END AS id_collection,
           regexp_full_match(id, '[0-9]+-[0-9]+') AS well_formed
    FROM parsed
)
SELECT collection_id, id, id_collection,
       CASE WHEN well_formed AND id_collection <> collection_id THEN 'other_collection'
            WHEN id_collection IS NULL THEN 'no_prefix'
            WHEN NOT well_formed THEN 'bad_form' END AS issue
FROM checked
WHERE (well_formed AND id_collection <> collection_id) OR NOT well_formed
"""


def duplicate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids held by several post rows of one collection."""
    return P.duplicate_posts(inputs.parsed(spark, data_dir))


DUPLICATE_POSTS_SQL = f"""
WITH {POSTS_SQL_CTE}
SELECT collection_id, id, count(*) AS copies, count(DISTINCT raw_text) AS distinct_texts
FROM parsed GROUP BY collection_id, id HAVING count(*) >= 2
"""


def collection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog entry: lines, posts, rejects, repeats, empty posts and positives."""
    catalog = inputs.catalog(spark, data_dir)
    line_counts = (L.tag_folders(inputs.lines(spark, data_dir))
                   .groupBy(F.col("folder_id").alias("collection_id"))
                   .agg(F.count(F.lit(1)).alias("lines")))
    posts = inputs.posts(spark, data_dir)
    flagged = posts.join(F.broadcast(catalog.select("collection_id", "pattern")),
                         "collection_id", "left")
    positive = P.pattern_flag(F.col("filtered"), F.col("pattern"))
    post_counts = (flagged.groupBy("collection_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.countDistinct("id").alias("distinct_ids"),
        F.countDistinct("id", "raw_text").alias("pairs"),
        F.count_if(F.col("text") == "").alias("empty_posts"),
        F.count_if(positive).alias("positives")))
    joined = (catalog.select("collection_id", "pattern")
              .join(line_counts, "collection_id", "left")
              .join(post_counts, "collection_id", "left"))
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "collection_id",
        F.coalesce("lines", zero).alias("lines"),
        F.coalesce("posts", zero).alias("posts"),
        (F.coalesce("lines", zero) - F.coalesce("posts", zero)).alias("rejected"),
        F.coalesce("distinct_ids", zero).alias("distinct_ids"),
        (F.coalesce("posts", zero) - F.coalesce("pairs", zero)).alias("repeated_rows"),
        F.coalesce("empty_posts", zero).alias("empty_posts"),
        F.when(F.col("pattern").isNotNull(), F.coalesce("positives", zero))
        .alias("positives"))


POSITIVE_SQL = "(len(list_filter(list_distinct(pattern), lambda w: NOT list_contains(filtered, w))) = 0)"

COLLECTION_SUMMARY_SQL = f"""
WITH {POSTS_SQL_CTE},
line_counts AS (
    SELECT regexp_extract(path, '{FOLDER_ID}', 1) AS collection_id, count(*) AS lines
    FROM tweet_lines GROUP BY 1
),
post_counts AS (
    SELECT p.collection_id, count(*) AS posts, count(DISTINCT p.id) AS distinct_ids,
           count(DISTINCT (p.id, p.raw_text)) AS pairs,
           count(*) FILTER (WHERE p.text = '') AS empty_posts,
           count(*) FILTER (WHERE {POSITIVE_SQL}) AS positives
    FROM posts p JOIN collections c USING (collection_id)
    GROUP BY p.collection_id
)
SELECT c.collection_id, coalesce(l.lines, 0) AS lines, coalesce(p.posts, 0) AS posts,
       coalesce(l.lines, 0) - coalesce(p.posts, 0) AS rejected,
       coalesce(p.distinct_ids, 0) AS distinct_ids,
       coalesce(p.posts, 0) - coalesce(p.pairs, 0) AS repeated_rows,
       coalesce(p.empty_posts, 0) AS empty_posts,
       CASE WHEN c.pattern IS NOT NULL THEN coalesce(p.positives, 0) END AS positives
FROM collections c
LEFT JOIN line_counts l USING (collection_id)
LEFT JOIN post_counts p USING (collection_id)
"""


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts with mentions, links and non-ASCII characters removed."""
    return inputs.parsed(spark, data_dir).withColumn("cleaned", clean_expr(F.col("raw_text")))


CLEAN_TEXT_SQL = f"""
WITH {POSTS_SQL_CTE}
SELECT collection_id, id, raw_text, {sql_clean_text('raw_text')} AS cleaned FROM parsed
"""


def drop_short_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned posts keeping only terms of three or more characters."""
    return inputs.parsed(spark, data_dir).select(
        "collection_id", "id", post_text(F.col("raw_text")).alias("text"))


DROP_SHORT_TERMS_SQL = f"WITH {POSTS_SQL_CTE} SELECT collection_id, id, text FROM posts"


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case word lists of the cleaned posts."""
    return inputs.posts(spark, data_dir).select("collection_id", "id", "text", "words")


TOKENIZE_SQL = f"WITH {POSTS_SQL_CTE} SELECT collection_id, id, text, words FROM posts"


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word lists with English stop words removed, order and repeats kept."""
    return inputs.posts(spark, data_dir).select("collection_id", "id", "words", "filtered")


REMOVE_STOP_WORDS_SQL = f"WITH {POSTS_SQL_CTE} SELECT collection_id, id, words, filtered FROM posts"


def unique_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's basket: distinct non-empty filtered tokens, sorted."""
    return inputs.posts(spark, data_dir).select(
        "collection_id", "id", "text", basket(F.col("filtered")).alias("basket"))


UNIQUE_TOKENS_SQL = f"""
WITH {POSTS_SQL_CTE}
SELECT collection_id, id, text, {sql_basket('filtered')} AS basket FROM posts
"""


def load_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated posts table of all catalogued collections."""
    return inputs.posts(spark, data_dir).select(
        "collection_id", "id", "text", "words", "filtered")


LOAD_POSTS_SQL = f"WITH {POSTS_SQL_CTE} SELECT collection_id, id, text, words, filtered FROM posts"


def cleaning_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much raw text the ASCII-only cleaning throws away, per collection."""
    posts = inputs.posts(spark, data_dir)
    agg = posts.groupBy("collection_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum(F.length("raw_text")).cast("bigint").alias("raw_chars"),
        F.sum(F.length("text")).cast("bigint").alias("kept_chars"),
        F.count_if(F.col("raw_text").rlike(r"[^\x00-\x7F]")).alias("non_ascii_posts"),
        F.count_if(F.col("raw_text").rlike(r"[\p{L}\p{N}]") & (F.col("text") == ""))
        .alias("emptied"))
    lost = F.when(F.col("raw_chars") > 0, 1 - F.col("kept_chars") / F.col("raw_chars"))
    return agg.select("collection_id", "posts", "raw_chars", "kept_chars",
                      lost.alias("lost_share"), "non_ascii_posts", "emptied")


CLEANING_LOSS_SQL = f"""
WITH {POSTS_SQL_CTE}
SELECT collection_id, count(*) AS posts, sum(length(raw_text)) AS raw_chars,
       sum(length(text)) AS kept_chars,
       CASE WHEN sum(length(raw_text)) > 0
            THEN 1 - sum(length(text)) / sum(length(raw_text)) END AS lost_share,
       count(*) FILTER (WHERE regexp_matches(raw_text, '[^\\x00-\\x7F]')) AS non_ascii_posts,
       count(*) FILTER (WHERE regexp_matches(raw_text, '[\\p{{L}}\\p{{N}}]') AND text = '')
           AS emptied
FROM posts GROUP BY collection_id
"""

RETWEET_HANDLE = r"^RT @([A-Za-z0-9_]+)"


def retweet_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per collection: posts, retweets, their share and distinct retweeted sources."""
    parsed = inputs.parsed(spark, data_dir)
    is_rt = F.col("raw_text").startswith("RT @")
    handle = F.lower(F.regexp_extract("raw_text", RETWEET_HANDLE, 1))
    agg = parsed.groupBy("collection_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(is_rt).alias("retweets"),
        F.countDistinct(F.when(is_rt & (handle != ""), handle)).alias("distinct_sources"))
    return agg.select("collection_id", "posts", "retweets",
                      (F.col("retweets") / F.col("posts")).alias("share"),
                      "distinct_sources")


RETWEET_SHARE_SQL = f"""
WITH {POSTS_SQL_CTE}
SELECT collection_id, count(*) AS posts,
       count(*) FILTER (WHERE starts_with(raw_text, 'RT @')) AS retweets,
       count(*) FILTER (WHERE starts_with(raw_text, 'RT @')) / count(*) AS share,
       count(DISTINCT lower(regexp_extract(raw_text, '{RETWEET_HANDLE}', 1)))
           FILTER (WHERE regexp_extract(raw_text, '{RETWEET_HANDLE}', 1) <> '') AS distinct_sources
FROM parsed GROUP BY collection_id
"""

RETWEET_CONTENT = r"(?s)^RT @[A-Za-z0-9_]*.*?: (.*)\z"


def viral_texts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most retweeted texts of each collection."""
    parsed = inputs.parsed(spark, data_dir)
    retweets = (parsed.where(F.col("raw_text").startswith("RT @")
                             & F.col("raw_text").rlike(RETWEET_CONTENT))
                .select("collection_id", "id",
                        F.regexp_extract("raw_text", RETWEET_CONTENT, 1).alias("content")))
    counts = retweets.groupBy("collection_id", "content").agg(
        F.count(F.lit(1)).alias("retweets"), F.countDistinct("id").alias("distinct_ids"))
    return top_k(counts, ["collection_id"], [F.desc("retweets"), F.asc("content")], k,
                 "rank").select("collection_id", "rank", "content", "retweets", "distinct_ids")


VIRAL_TEXTS_SQL = f"""
WITH {POSTS_SQL_CTE},
rt AS (
    SELECT collection_id, id, regexp_extract(raw_text, '{RETWEET_CONTENT}', 1) AS content
    FROM parsed
    WHERE starts_with(raw_text, 'RT @') AND regexp_matches(raw_text, '{RETWEET_CONTENT}')
),
counts AS (
    SELECT collection_id, content, count(*) AS retweets, count(DISTINCT id) AS distinct_ids
    FROM rt GROUP BY ALL
)
SELECT * FROM (
    SELECT collection_id,
           CAST(row_number() OVER (PARTITION BY collection_id
                                   ORDER BY retweets DESC, content) AS INTEGER) AS rank,
           content, retweets, distinct_ids
    FROM counts) WHERE rank <= 10
"""
