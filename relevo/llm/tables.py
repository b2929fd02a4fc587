"""Reading input tables and writing the intermediate tables of the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relevo.session import scratch_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def written(df: DataFrame, name: str, **options: int) -> DataFrame:
    """``df`` written once as Parquet in the shared checkpoint folder and read back.

    Cuts the lineage, so that a lost executor costs only the tasks that run, and
    lets several later steps read what one pass over the texts found.  ``options`` are
    those of the Parquet writer.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key() -> Column:
    """A key for the rows of a table of documents: equal ids with different texts differ, and so do texts without an id."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def free_names(df: DataFrame, *names: str) -> list[str]:
    """Names for further columns that no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    return [next(n for n in (name + "_" * k for k in range(len(taken) + 1)) if n not in taken) for name in names]


def uniform(seed: int, *keys: Column) -> Column:
    """A number in [0, 1) that depends on the seed and the keys alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / F.lit(float(1 << 53))
