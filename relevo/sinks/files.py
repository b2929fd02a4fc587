"""Files that appear whole or not at all.

Spark writes into a staging folder first; each finished file or partition folder is then
renamed to its place.  What stands there is complete, so a job that is started again only
has to look which names are missing, and a stop at any moment neither doubles nor loses a
line.  A staging folder left by a stopped job is hidden from readers and may be deleted.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _at(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    fs, place = _at(spark, path)
    return fs.exists(place)


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``, hidden ones left out; none if it does not exist."""
    fs, place = _at(spark, folder)
    found = [s.getPath().getName() for s in fs.listStatus(place)] if fs.exists(place) else []
    return sorted(n for n in found if n[0] not in "_.")


def state(spark: SparkSession, path: str) -> tuple[int, int]:
    """Size and time of change of a file, or of everything in a folder."""
    fs, place = _at(spark, path)
    return fs.getContentSummary(place).getLength(), fs.getFileStatus(place).getModificationTime()


def _move_if_new(spark: SparkSession, source: str, target: str) -> None:
    fs, place = _at(spark, target)
    if not fs.exists(place):
        fs.mkdirs(place.getParent())
        if not fs.rename(_at(spark, source)[1], place) and not fs.exists(place):
            raise OSError(f"{source} could not be renamed to {target}")


def read_note(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, place = _at(spark, path)
    stream = fs.open(place)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_note_once(spark: SparkSession, path: str, text: str) -> str:
    """Create a small file unless it exists; the text that it holds."""
    fs, place = _at(spark, path)
    if not fs.exists(place):
        draft = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        stream = fs.create(_at(spark, draft)[1])
        stream.write(text.encode())
        stream.close()
        _move_if_new(spark, draft, path)
        fs.delete(_at(spark, draft)[1], False)
    return read_note(spark, path)


def write_text_files(rows: DataFrame, folder: str, order: list[str]) -> None:
    """One UTF-8 file for each value of ``file`` with its values of ``line``, sorted by ``order``.

    Each file is written by one task as a stream; different files are written side by side.
    Files that ``folder`` has already stay as they are.
    """
    spark = rows.sparkSession
    staging = f"{folder}/_staging-{uuid.uuid4().hex}"
    (rows.repartition("file").sortWithinPartitions("file", *order).select("file", F.col("line").alias("value"))
     .write.option("maxRecordsPerFile", 0).partitionBy("file").text(staging))
    for part in names(spark, staging):
        [written] = names(spark, f"{staging}/{part}")
        _move_if_new(spark, f"{staging}/{part}/{written}", f"{folder}/{unquote(part.partition('=')[2])}")
    fs, place = _at(spark, staging)
    fs.delete(place, True)


def write_partitions(rows: DataFrame, folder: str, column: str) -> None:
    """Parquet with one folder for each value of ``column``; folders that exist already stay as they are.

    A large partition is split over several files and tasks.
    """
    spark = rows.sparkSession
    staging = f"{folder}/_staging-{uuid.uuid4().hex}"
    rows.hint("rebalance", column).write.partitionBy(column).parquet(staging)
    for part in names(spark, staging):
        _move_if_new(spark, f"{staging}/{part}", f"{folder}/{part}")
    fs, place = _at(spark, staging)
    fs.delete(place, True)


def write_table_once(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` as a Parquet table at ``path``, unless it exists; the table read back."""
    spark = rows.sparkSession
    if not exists(spark, path):
        parent, _, name = path.rpartition("/")
        draft = f"{parent}/_staging-{name}-{uuid.uuid4().hex}"
        rows.write.parquet(draft)
        _move_if_new(spark, draft, path)
    return spark.read.parquet(path)


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """file and line of every file in ``folder``, and ``place``, which ascends within a file."""
    if not names(spark, folder):
        return spark.createDataFrame([], "file string, line string, place long")
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return spark.read.text(folder).select(name.alias("file"), F.col("value").alias("line"),
                                          F.monotonically_increasing_id().alias("place"))
