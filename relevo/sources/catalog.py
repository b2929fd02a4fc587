"""The collection catalog, from a table or from its JSON configuration file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# {"collections": [{"Id": "602", "name": "...", "type": "binary", "FP": ["word", ...]}, ...]}
CATALOG_JSON = T.StructType([
    T.StructField("collections", T.ArrayType(T.StructType([
        T.StructField("Id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("FP", T.ArrayType(T.StringType())),
    ]))),
])


def read_catalog_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a multi-line JSON catalog file; ids stay text."""
    doc = spark.read.schema(CATALOG_JSON).option("multiLine", True).json(path)
    return doc.select(F.inline("collections")).select(
        F.col("Id").alias("collection_id"), "name", F.col("type").alias("kind"),
        F.col("FP").alias("pattern"))


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """A catalog from a ``.json`` file or from a parquet table with the catalog's columns."""
    from relevo.sources.tables import COLLECTIONS
    if path.endswith(".json"):
        return read_catalog_json(spark, path)
    return spark.read.schema(COLLECTIONS).parquet(path)
