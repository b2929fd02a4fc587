"""Queries over the web pages linked from posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relevo.operators import itemsets as IS
from relevo.operators import pages as PG
from relevo.operators import relevance as RV
from relevo.operators.posts import build_posts, with_basket
from relevo.plans.models import relevance_models
from relevo.sources.tables import read_table


def web_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_pages")


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable text of every fetched page that has a body."""
    return PG.page_text(web_pages(spark, data_dir))


def page_fetch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per collection: pages, distinct addresses, successes, redirects, failures and sizes."""
    return PG.fetch_summary(web_pages(spark, data_dir))


PAGE_FETCH_SUMMARY_SQL = r"""
SELECT collection_id, count(*) AS pages,
       count(DISTINCT regexp_replace(lower(url), '/$', '')) AS distinct_urls,
       count(*) FILTER (WHERE http_status = 200) AS ok,
       count(*) FILTER (WHERE http_status = 301) AS redirects,
       count(*) FILTER (WHERE http_status = 204) AS empty,
       count(*) FILTER (WHERE http_status IN (404, 500) OR http_status IS NULL) AS failed,
       coalesce(sum(length(html)), 0) AS html_chars
FROM web_pages GROUP BY collection_id
"""


def latest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One usable fetch per page address: the latest successful one."""
    return PG.latest_usable(web_pages(spark, data_dir))


LATEST_PAGES_SQL = r"""
SELECT url_key, page_id, fetched_at, collection_id, tweet_id FROM (
    SELECT regexp_replace(lower(url), '/$', '') AS url_key, *,
           row_number() OVER (PARTITION BY regexp_replace(lower(url), '/$', '')
                              ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM web_pages WHERE http_status = 200 AND html IS NOT NULL AND html <> '')
WHERE rn = 1
"""


def page_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest usable pages with their text cleaned and tokenised as posts are."""
    latest = PG.latest_usable(web_pages(spark, data_dir)).select("page_id")
    text = page_text(spark, data_dir).join(latest, "page_id", "left_semi")
    parsed = text.select("collection_id", F.col("page_id").alias("id"),
                         F.coalesce("text", F.lit("")).alias("raw_text"))
    return build_posts(parsed)


def classify_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relevance of linked pages under the model of the collection whose post linked them."""
    docs = page_documents(spark, data_dir).select("collection_id", "id", "words")
    scored = RV.score(relevance_models(spark, data_dir), docs)
    return scored.select(F.col("id").alias("page_id"), "collection_id", "prediction", "probability")


def mine_pages(spark: SparkSession, data_dir: str, min_support: float = IS.DEFAULT_SUPPORT,
               min_count: int = 2, max_len: int = 3) -> DataFrame:
    """Frequent word sets of at most three words in each collection's linked pages."""
    baskets = with_basket(page_documents(spark, data_dir)).select("collection_id", "basket")
    return IS.mine(baskets, min_support, min_count, max_len)
