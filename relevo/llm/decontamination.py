"""Benchmark items that stand inside training documents.

An item may be far shorter than the document that holds it, so the share of the
item's own shingles that the document has (its containment) counts, not their
similarity.  Items are partitioned by size.  Each partition keeps, as the MinHash
sketch of an item, its shingles with the smallest hashes: as many as the largest
item of the partition may miss, and one more.  A document that contains enough of an
item therefore shares at least one shingle of the sketch, whatever its length, and
no match is lost.  Candidates are verified on all shingles of the item.

Defined cases: texts are compared in lower case without punctuation; a text with
fewer words than a shingle is one shingle; null and empty texts match nothing;
repeated rows are matched alike; a null id is no document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relevo.llm import tables
from relevo.operators.sizing import bounded_broadcast

SHINGLE = 5
MIN_CONTAINMENT = 0.8
SIZE_STEP = 1.25  # the largest item of a partition is at most so many times the smallest
SEPARATORS = r"[\x20\x09-\x0D.,;:!?\"'()\[\]{}]+"


def shingle_rows(texts: DataFrame, key: str, size: int = SHINGLE) -> DataFrame:
    """One row (key, shingle) for the hash of each run of ``size`` words of each text.

    The word hashes are laid beside themselves, moved by one word each time, so that
    every run is hashed in one generated expression instead of a loop over the array.
    """
    words = F.filter(F.split(F.lower("text"), SEPARATORS), lambda w: w != "")
    hashed = texts.select(key, F.transform(words, lambda w: F.xxhash64(w)).alias("h")).where(F.size("h") > 0)
    padded = F.concat("h", F.array_repeat(F.lit(0).cast("long"), F.greatest(size - F.size("h"), F.lit(0))))
    moved = [F.slice("p", k + 1, F.size("p")).alias(f"w{k}") for k in range(size)]
    return (hashed.select(key, padded.alias("p")).select(key, F.explode(F.arrays_zip(*moved)).alias("run"))
            .where(F.col(f"run.w{size - 1}").isNotNull())
            .select(key, F.xxhash64(*[F.col(f"run.w{k}") for k in range(size)]).alias("shingle")))


def sketches(items: DataFrame, containment: float = MIN_CONTAINMENT) -> DataFrame:
    """item_id, item_size, item (all distinct shingles) and sketch of every item with words."""
    sized = (shingle_rows(items, "item_id").groupBy("item_id").agg(F.array_sort(F.collect_set("shingle")).alias("item"))
             .withColumn("item_size", F.size("item")))
    partition = F.ceil(F.log(F.col("item_size")) / F.log(F.lit(SIZE_STEP)))
    largest = F.floor(F.pow(F.lit(SIZE_STEP), partition) + 1e-6)
    may_miss = F.floor(largest * (1 - containment) + 1e-6).cast("int")
    return sized.withColumn("sketch", F.slice("item", 1, may_miss + 1))


def contained_items(documents: DataFrame, items: DataFrame, containment: float = MIN_CONTAINMENT) -> DataFrame:
    """doc_id, item_id and containment of every item that a document holds."""
    known = tables.written(sketches(items, containment), "sketches")
    whole = known.select("item_id", "item_size", F.explode("item").alias("shingle"))
    # what documents share with any item is little: one pass over the texts finds it
    shared = tables.written(
        shingle_rows(documents, "doc_id").join(bounded_broadcast(whole.select("shingle").distinct()), "shingle").distinct(),
        "shared")
    sketch = bounded_broadcast(known.select("item_id", F.explode("sketch").alias("shingle")))
    candidates = shared.join(sketch, "shingle").select("doc_id", "item_id").distinct()
    return (shared.join(bounded_broadcast(whole), "shingle").join(candidates, ["doc_id", "item_id"])
            .groupBy("doc_id", "item_id").agg((F.count("*") / F.first("item_size")).alias("containment"))
            .where(F.col("containment") >= containment - 1e-9))


def without_benchmark(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; those without an id are searched, too."""
    keyed = documents.select(tables.row_key().alias("doc_id"), "text")
    leaked = tables.written(contained_items(keyed, items).select(F.col("doc_id").alias("_row")).distinct(), "leaked")
    return documents.withColumn("_row", tables.row_key()).join(bounded_broadcast(leaked), "_row", "left_anti").select(documents.columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return contained_items(tables.read(spark, data_dir, "documents"), tables.read(spark, data_dir, "benchmark"))
