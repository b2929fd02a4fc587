"""Raw collection lines: folder tagging, record parsing and rejects.

A collection is a folder ``z_<collection_id>`` of text files whose lines are
``<post id><TAB><raw text>``.  The lines arrive either as a ``(path, value)``
table or straight from the folders (:func:`read_collection_folders`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relevo.functions.text import strip_line
from relevo.operators.sizing import bounded_broadcast

FOLDER_ID = r"^z_([^/]*)/"


def folder_id(path):
    """The collection id of a line: the text between ``z_`` and the first ``/``."""
    return F.regexp_extract(path, FOLDER_ID, 1)


def read_collection_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read every line under ``root/z_*/`` as ``(path, value)``, path relative to root."""
    root = root.rstrip("/")
    lines = (spark.read.option("recursiveFileLookup", "false").text(f"{root}/z_*/")
             .select(F.col("_metadata.file_path").alias("full_path"), "value"))
    return lines.select(
        F.regexp_extract("full_path", r"(z_[^/]*/[^/]*)$", 1).alias("path"), "value")


def tag_folders(lines: DataFrame) -> DataFrame:
    return lines.withColumn("folder_id", folder_id(F.col("path")))


def scan_collections(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines of catalogued folders, tagged with their collection, unchanged otherwise."""
    ids = bounded_broadcast(catalog.select(F.col("collection_id").alias("folder_id")))
    return (tag_folders(lines).join(ids, "folder_id", "left_semi")
            .select(F.col("folder_id").alias("collection_id"), "path", "value"))


def _split_fields(value):
    return F.split(strip_line(value), "\t", -1)


def parse_records(scanned: DataFrame) -> DataFrame:
    """Keep lines with exactly two tab-separated fields after the edge strip."""
    fields = _split_fields(F.col("value"))
    return (scanned.select("collection_id", fields.alias("fields"))
            .where(F.size("fields") == 2)
            .select("collection_id",
                    F.get("fields", 0).alias("id"),
                    F.get("fields", 1).alias("raw_text")))


def line_rejects(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every line that cannot become a post, with the first reason that applies."""
    ids = bounded_broadcast(catalog.select(F.col("collection_id").alias("folder_id"),
                                           F.lit(True).alias("known")))
    stripped = strip_line(F.col("value"))
    fields = F.split(stripped, "\t", -1)
    reason = (F.when(F.col("known").isNull(), "unknown_collection")
              .when(stripped == "", "blank")
              .when(F.size(fields) == 1, "one_field")
              .when(F.size(fields) >= 3, "extra_tab"))
    return (tag_folders(lines).join(ids, "folder_id", "left")
            .select("folder_id", "path", "value", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def missing_collections(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog entries naming no folder, and folders absent from the catalog, with line counts."""
    folders = (tag_folders(lines).groupBy("folder_id")
               .agg(F.count(F.lit(1)).alias("line_count"))
               .select(F.col("folder_id").alias("collection_id"), "line_count"))
    entries = catalog.select("collection_id", "name")
    no_data = (entries.join(folders, "collection_id", "left_anti")
               .select("collection_id", "name", F.lit("no_data").alias("reason"),
                       F.lit(0).cast("bigint").alias("line_count")))
    unknown = (folders.join(entries, "collection_id", "left_anti")
               .select("collection_id", F.lit(None).cast("string").alias("name"),
                       F.lit("not_in_catalog").alias("reason"), "line_count"))
    return no_data.unionByName(unknown)
