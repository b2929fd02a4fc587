"""Declared schemas of the input tables and a reader for them.

Every table is read with its schema declared up front, so ids stay text
(a catalog id such as ``017`` keeps its leading zero) and no job depends on
schema inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COLLECTIONS = T.StructType([
    T.StructField("collection_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("pattern", T.ArrayType(T.StringType())),
])

TWEET_LINES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("value", T.StringType()),
])

TWEET_STREAM = T.StructType([
    T.StructField("offset", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("collection_id", T.StringType()),
    T.StructField("tweet_id", T.StringType()),
    T.StructField("user_handle", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
    T.StructField("is_retweet", T.BooleanType()),
])

SCORE_LINES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("value", T.StringType()),
])

RELEVANCE_STORE = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("collection_id", T.StringType()),
    T.StructField("doc_kind", T.StringType()),
    T.StructField("relevance", T.DoubleType()),
    T.StructField("relevance_run", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
])

VERDICTS = T.StructType([
    T.StructField("verdict_id", T.LongType()),
    T.StructField("post_id", T.StringType()),
    T.StructField("collection_id", T.StringType()),
    T.StructField("reviewer", T.StringType()),
    T.StructField("relevant", T.BooleanType()),
    T.StructField("sample_kind", T.StringType()),
    T.StructField("reviewed_at", T.TimestampType()),
])

WEB_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("tweet_id", T.StringType()),
    T.StructField("collection_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("html", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "collections": COLLECTIONS,
    "tweet_lines": TWEET_LINES,
    "tweet_stream": TWEET_STREAM,
    "score_lines": SCORE_LINES,
    "relevance_store": RELEVANCE_STORE,
    "verdicts": VERDICTS,
    "web_pages": WEB_PAGES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
