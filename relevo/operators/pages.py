"""Linked web pages: readable text, fetch summaries and the latest usable fetch."""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

COMMENT = r"(?s)<!--.*?-->"
SCRIPT_OR_STYLE = r"(?is)<(script|style)\b[^>]*>.*?</\1\s*>"
TAG = r"(?s)<[^>]*>"
# Characters with the Unicode White_Space property.
WHITE_SPACE = (r"[\t\n\x0B\f\r\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
               r"\x{202F}\x{205F}\x{3000}]+")


@pandas_udf(T.StringType())
def unescape_references(texts: pd.Series) -> pd.Series:
    """Decode named and numeric character references (``&amp;``, ``&#8217;``, ``&#x2F;``)."""
    return texts.map(lambda t: None if t is None else (html.unescape(t) if "&" in t else t))


def markup_to_text(body):
    """HTML to text: comments, scripts and styles out, tags to spaces."""
    no_comments = F.regexp_replace(body, COMMENT, "")
    no_code = F.regexp_replace(no_comments, SCRIPT_OR_STYLE, "")
    return F.regexp_replace(no_code, TAG, " ")


def collapse_space(text):
    return F.regexp_replace(F.regexp_replace(text, WHITE_SPACE, " "), r"^ | \z", "")


def page_text(pages: DataFrame) -> DataFrame:
    """Readable text of each page with a body: HTML stripped and decoded, plain text as is."""
    ctype = F.lower(F.coalesce(F.col("content_type"), F.lit("")))
    is_html = ctype.startswith("text/html")
    is_plain = ctype.startswith("text/plain")
    raw = (F.when(is_html, markup_to_text(F.col("html")))
           .when(is_plain, F.col("html")))
    decoded = (pages.where(F.col("html").isNotNull())
               .select("page_id", "url", "collection_id", is_html.alias("_html"), raw.alias("_raw")))
    decoded = decoded.withColumn(
        "_text", F.when(F.col("_html"), unescape_references(F.col("_raw"))).otherwise(F.col("_raw")))
    text = collapse_space(F.col("_text"))
    return decoded.select("page_id", "url", "collection_id", text.alias("text"),
                          F.char_length(text).cast("bigint").alias("chars"))


def url_key(url):
    """The URL lower-cased, with one trailing slash removed."""
    return F.regexp_replace(F.lower(url), r"/\z", "")


def fetch_summary(pages: DataFrame) -> DataFrame:
    status = F.col("http_status")
    return pages.groupBy("collection_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.countDistinct(url_key(F.col("url"))).alias("distinct_urls"),
        F.count_if(status == 200).alias("ok"),
        F.count_if(status == 301).alias("redirects"),
        F.count_if(status == 204).alias("empty"),
        F.count_if(status.isin(404, 500) | status.isNull()).alias("failed"),
        F.coalesce(F.sum(F.char_length("html")), F.lit(0)).cast("bigint").alias("html_chars"))


def latest_usable(pages: DataFrame) -> DataFrame:
    """Per URL key, the latest successful fetch with a body; ties by the larger page_id."""
    usable = pages.where((F.col("http_status") == 200) & F.col("html").isNotNull()
                         & (F.col("html") != ""))
    latest = F.max(F.struct("fetched_at", "page_id", "collection_id", "tweet_id"))
    return (usable.groupBy(url_key(F.col("url")).alias("url_key")).agg(latest.alias("p"))
            .select("url_key", "p.page_id", "p.fetched_at", "p.collection_id", "p.tweet_id"))
