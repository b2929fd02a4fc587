from pathlib import Path

import pytest
from pyspark.sql import functions as F

from relevo.operators import itemsets as IS


def _baskets(spark, rows):
    return spark.createDataFrame([("c", b) for b in rows], "collection_id string, basket array<string>")


def test_small_support_cases(spark):
    rows = [["alps", "crash", "plane"], ["crash", "plane"], ["crash", "pilot"], ["happy"], []]
    got = {(tuple(r["items"]), r["freq"]) for r in IS.mine(_baskets(spark, rows), 0.4).collect()}
    assert got == {(("crash",), 3), (("plane",), 2), (("crash", "plane"), 2)}
    got = {(tuple(r["items"]), r["freq"]) for r in IS.mine(_baskets(spark, rows), 0.5).collect()}
    assert got == {(("crash",), 3)}


def test_long_baskets_take_little_disk(spark):
    """Word sets of long texts are counted without writing a basket for each of them."""
    words = [f"word{i:03}" for i in range(80)]
    baskets = _baskets(spark, [words[:i] + words[i + 1:] for i in range(80)])
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))

    def written():
        return sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())

    before = written()
    found = IS.mine(baskets, 0.5, max_len=2)
    assert written() - before < 1_000_000
    assert {(len(r["items"]), r["freq"]) for r in found.collect()} == {(1, 79), (2, 78)}
    assert found.count() == 80 + 80 * 79 // 2


def test_rare_words_take_little_disk(spark):
    """Baskets are kept as places in a dictionary of words, not word by word."""
    word = F.md5((F.xxhash64("id", "place") % 5000).cast("string"))
    baskets = (spark.range(2000, numPartitions=1).select("id", F.explode(F.sequence(F.lit(1), F.lit(30))).alias("place"))
               .select("id", word.alias("word")).groupBy("id").agg(F.array_sort(F.collect_set("word")).alias("basket"))
               .select(F.lit("c").alias("collection_id"), "basket").coalesce(1))
    folder = Path(spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir().removeprefix("file:"))

    def written():
        return sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())

    before = written()
    assert IS.mine(baskets, 0.5).count() == 0
    assert written() - before < 800_000
