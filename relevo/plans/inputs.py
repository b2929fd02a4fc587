"""Shared inputs of the query functions: each takes a data folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relevo.operators.posts import build_posts
from relevo.operators.sizing import spread
from relevo.sources.lines import parse_records, scan_collections
from relevo.sources.tables import read_table


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "collections")


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines, spread over the cluster when they come in a few large splits."""
    return spread(read_table(spark, data_dir, "tweet_lines"))


def scanned(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_collections(lines(spark, data_dir), catalog(spark, data_dir))


def parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_records(scanned(spark, data_dir))


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts of all catalogued collections: id, raw_text, text, words, filtered."""
    return build_posts(parsed(spark, data_dir))
