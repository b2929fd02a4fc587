"""Posts: cleaned text, token lists and per-collection checks of the raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relevo.functions.text import (ENGLISH_STOP_WORDS, basket, post_text,
                                   remove_stop_words, tokenize)
from relevo.operators.sizing import bounded_broadcast


def build_posts(parsed: DataFrame, stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """From parsed records to posts with ``text``, ``words`` and ``filtered``.

    One row per parsed line: repeated lines, repeated ids and posts whose
    text cleans to nothing all stay.
    """
    with_text = parsed.withColumn("text", post_text(F.col("raw_text")))
    with_words = with_text.withColumn("words", tokenize(F.col("text")))
    return with_words.withColumn("filtered", remove_stop_words(F.col("words"), stop_words))


def with_basket(posts: DataFrame) -> DataFrame:
    return posts.withColumn("basket", basket(F.col("filtered")))


def pattern_flag(filtered, pattern):
    """True when every pattern word is among the filtered tokens; null for a null pattern."""
    return F.size(F.array_except(pattern, filtered)) == 0


def flag_positives(posts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach each post's pattern and ``positive`` flag; null-pattern collections are dropped."""
    patterns = bounded_broadcast(catalog.where(F.col("pattern").isNotNull())
                                 .select("collection_id", "pattern"))
    return (posts.join(patterns, "collection_id")
            .withColumn("positive", pattern_flag(F.col("filtered"), F.col("pattern"))))


ID_FORM = r"^[0-9]+-[0-9]+\z"


def misfiled_lines(parsed: DataFrame) -> DataFrame:
    """Posts whose id does not belong to the folder's collection, with the issue."""
    well_formed = F.col("id").rlike(ID_FORM)
    has_dash = F.instr(F.col("id"), "-") > 0
    id_collection = F.when(has_dash, F.substring_index(F.col("id"), "-", 1))
    issue = (F.when(well_formed & (id_collection != F.col("collection_id")), "other_collection")
             .when(~has_dash, "no_prefix")
             .when(~well_formed, "bad_form"))
    return (parsed.select("collection_id", "id", id_collection.alias("id_collection"),
                          issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def duplicate_posts(parsed: DataFrame) -> DataFrame:
    """Ids held by two or more post rows of a collection, with copy and text counts."""
    return (parsed.groupBy("collection_id", "id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.countDistinct("raw_text").alias("distinct_texts"))
            .where(F.col("copies") >= 2))
