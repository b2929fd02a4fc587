"""Near-duplicate documents by weighted MinHash.

A document is the multiset of its five-word runs.  BagMinHash turns it into a
signature of ``SIGNATURE`` minima whose agreement estimates the weighted Jaccard
similarity.  The weight axis of each run is cut at 1, 2, 4, 8, ... and further into
halves; every interval holds a Poisson process, the same in every document, whose
points below the run's weight fall on random components of the signature.  Points come in ascending order, so a process ends
as soon as its next point lies above all minima, and a long text costs little
more than one point for each of its runs.

Documents that agree in a band of the signature are compared on their multisets; those
with a similarity of at least ``MIN_SIMILARITY`` are linked, and linked documents form
a class.  Exact copies count as one text.  In a band's bucket the texts are not paired with
each other: they are compared with a few pivots, until one class is left in the bucket or
every text has been a pivot.

Defined cases: a text without words (null, empty) is in no class but its own; a shorter text is
one run; repeated rows with the same id give one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relevo.llm import arrays, tables
from relevo.llm.components import components
from relevo.operators.sizing import bounded_broadcast

SHINGLE = 5
MIN_SIMILARITY = 0.8
BANDS, ROWS = 20, 4
SIGNATURE = BANDS * ROWS
SKETCH = 16  # 64-bit words of an odd sketch


def multisets(words: np.ndarray, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs of all texts, in ascending order within a text: hash, weight and text."""
    runs, bounds = arrays.shingle_hashes(words, ranges, SHINGLE)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((runs, owner))
    runs, owner = runs[order], owner[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    return runs[first], np.diff(np.concatenate((first, [len(runs)]))), owner[first]


_STEP = np.uint64(0x9E3779B97F4A7C15)
_SLOT = np.uint64(0xA0761D6478BD642F)
_HEIGHT = np.uint64(0xE7037ED1A0B428DB)
_HALVES = (np.uint64(0xD1342543DE82EF95), np.uint64(0x8BB84B93962EACC9))


def _wait(seeds: np.ndarray, rate: float) -> np.ndarray:
    """Exponential waiting times drawn from hashes."""
    return -np.log(((seeds >> np.uint64(11)).astype(float) + 1) * 2.0 ** -53) / rate


class _Minima:
    """The earliest point on every component of every text's signature."""

    def __init__(self, texts: int):
        self.time = np.full(texts * SIGNATURE, np.inf)
        self.name = np.zeros(texts * SIGNATURE, np.uint64)

    def add(self, point: np.ndarray, time: np.ndarray, text: np.ndarray) -> None:
        at = text * SIGNATURE + (arrays.mix(point ^ _SLOT) % np.uint64(SIGNATURE)).astype(np.int64)
        new = np.flatnonzero(time < self.time[at])
        new = new[np.argsort(-time[new], kind="stable")]  # of several points on one component the earliest is written last
        self.time[at[new]], self.name[at[new]] = time[new], point[new]

    def limit(self, text: np.ndarray) -> np.ndarray:
        """The time from which no point of a text can be a minimum."""
        return self.time.reshape(-1, SIGNATURE).max(1)[text]


def signatures(runs: np.ndarray, weights: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """BagMinHash signatures: texts x SIGNATURE names of the points that came first on each component.

    A process over a wide interval of weights gives its first point and then splits into
    its halves, so that heavier and lighter multisets see the same points in the part
    of the weight axis that they share.
    """
    minima, leaves, level = _Minima(texts), [], 0
    while True:
        low = 1 << level >> 1  # this level's interval goes from low to 2 ** level
        here = weights > low
        if not here.any():
            break
        seed = arrays.mix(runs[here] ^ arrays.mix(np.full(1, level + 1, np.uint64)))
        text, weight, start, width = owner[here], weights[here], np.full(here.sum(), low), max(low, 1)
        time = _wait(arrays.mix(seed), width)
        while width > 1 and len(seed):
            below = start + (arrays.mix(seed ^ _HEIGHT) % np.uint64(width)).astype(np.int64) < weight
            minima.add(seed[below], time[below], text[below])
            width //= 2
            seed = np.concatenate([arrays.mix(seed ^ half) for half in _HALVES])
            start = np.concatenate((start, start + width))
            time, text, weight = np.tile(time, 2) + _wait(arrays.mix(seed), width), np.tile(text, 2), np.tile(weight, 2)
            on = (start < weight) & (time < minima.limit(text))
            seed, start, time, text, weight = seed[on], start[on], time[on], text[on], weight[on]
        leaves.append((seed, time, text))
        level += 1

    seed, time, text = (np.concatenate(x) for x in zip(*leaves)) if leaves else (runs, weights, owner)
    made = 0
    while len(seed):
        some = min(64, max(1, 20_000 // len(seed)))  # points of each process in this turn
        point = arrays.mix(seed[:, None] + np.arange(made, made + some + 1, dtype=np.uint64) * _STEP)
        times = np.cumsum(np.concatenate((time[:, None], _wait(point[:, 1:], 1)), 1), 1)
        minima.add(point[:, :-1].ravel(), times[:, :-1].ravel(), np.repeat(text, some))
        made += some
        on = times[:, -1] < minima.limit(text)
        seed, time, text = seed[on], times[on, -1], text[on]
    return minima.name.reshape(texts, SIGNATURE)


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, a 128-bit digest of the word sequence and the band hashes; both null without words."""
    for batch in batches:
        for a, b, data, offsets in arrays.blocks(batch.column("text")):
            starts, ends, ranges = arrays.word_bounds(data, offsets)
            words = arrays.span_hashes(data, starts, ends)
            names = signatures(*multisets(words, ranges), b - a).reshape(-1, BANDS, ROWS)
            bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (b - a, BANDS))
            for r in range(ROWS):
                bands = arrays.mix(bands * np.uint64(3) + names[:, :, r])
            place = (np.arange(len(words)) - np.repeat(ranges[:-1], np.diff(ranges))).astype(np.uint64)
            digest = []
            for salt in (1, 1 << 40):
                sums = np.zeros(len(words) + 1, np.uint64)
                np.cumsum(arrays.mix(words ^ arrays.mix(place + np.uint64(salt))), out=sums[1:])
                digest.append(sums[ranges[1:]] - sums[ranges[:-1]])
            digest, full = np.stack(digest, 1), np.diff(ranges) > 0
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").slice(a, b - a),
                "digest": pa.array([x.tobytes() if f else None for x, f in zip(digest, full)], pa.binary()),
                "bands": pa.array([x if f else None for x, f in zip(bands.astype(np.int64), full)], pa.list_(pa.int64()))})


def odd_sketches(runs: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """Texts x SKETCH words of bits; a bit says whether an odd number of the text's runs fall on it.

    Bits that differ between two texts come from runs that only one of them has, a run for each bit at least.
    """
    odd = np.zeros((texts, SKETCH), np.uint64)
    place = arrays.mix(runs)
    np.bitwise_xor.at(odd, (owner, ((place >> np.uint64(6)) % np.uint64(SKETCH)).astype(np.int64)),
                      np.uint64(1) << (place & np.uint64(63)))
    return odd


def _with_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id and the multiset of runs of every text, as a sorted set: the k-th copy of a run has a hash of its own.

    With it go its size and its odd sketch.
    """
    for batch in batches:
        for a, b, data, offsets in arrays.blocks(batch.column("text")):
            starts, ends, ranges = arrays.word_bounds(data, offsets)
            runs, weights, owner = multisets(arrays.span_hashes(data, starts, ends), ranges)
            copy = np.arange(weights.sum()) - np.repeat(np.cumsum(weights) - weights, weights)
            runs, owner = np.repeat(runs, weights), np.repeat(owner, weights)
            runs = np.where(copy > 0, arrays.mix(runs + copy.astype(np.uint64)), runs)
            runs = runs[np.lexsort((runs, owner))]
            bounds = np.searchsorted(owner, np.arange(b - a + 1))
            odd = odd_sketches(runs, owner, b - a).view(np.int64)
            short = (runs >> np.uint64(32)).astype(np.uint32)  # enough to tell the runs of two texts apart
            yield pa.record_batch({"text_id": batch.column("doc_id").slice(a, b - a),
                                   "size": pa.array(np.diff(bounds), pa.int64()),
                                   "odd": pa.array(list(odd), pa.list_(pa.int64())),
                                   "runs": pa.array([np.unique(short[s:e]).tobytes() for s, e in zip(bounds, bounds[1:])], pa.binary())})


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two multisets in the form of ``_with_runs``."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        alike = [similarity(np.frombuffer(x.as_buffer(), np.uint32), np.frombuffer(y.as_buffer(), np.uint32))
                 for x, y in zip(batch.column("runs"), batch.column("pivot_runs"))]
        yield pa.record_batch({"a": batch.column("a"), "b": batch.column("b"), "alike": pa.array(alike, pa.float64())})


def _compare(pairs: DataFrame, multiset: DataFrame) -> DataFrame:
    """Similarity (alike) of pairs of texts (a, b)."""
    pairs = tables.written(pairs, "pairs")
    named = tables.written(pairs.select(F.col("b").alias("text_id")).distinct(), "named")
    pivots = multiset.join(bounded_broadcast(named), "text_id").select(F.col("text_id").alias("b"), F.col("runs").alias("pivot_runs"))
    return tables.written(
        multiset.select(F.col("text_id").alias("a"), "runs").join(bounded_broadcast(pairs), "a").join(pivots, "b")
        .select("a", "b", "runs", "pivot_runs").mapInArrow(_compared, "a long, b long, alike double"), "compared")


def _may_link(size: Column, odd: Column, other_size: Column, other_odd: Column) -> Column:
    """False only where two texts are surely less alike than MIN_SIMILARITY.

    Of two multisets with n runs in all, d of them in one text only, the similarity is (n - d) / (n + d).
    """
    bits = sum((F.bit_count(odd[k].bitwiseXOR(other_odd[k])) for k in range(1, SKETCH)),
               F.bit_count(odd[0].bitwiseXOR(other_odd[0])))
    alone = F.greatest(F.abs(size - other_size), bits)
    return alone * (1 + MIN_SIMILARITY) <= (size + other_size) * (1 - MIN_SIMILARITY) + 1e-6


def linked_texts(members: DataFrame, multiset: DataFrame) -> DataFrame:
    """node and component of all texts that are like another.

    ``members`` says which texts (text_id) share a bucket, and how many texts (weight)
    all buckets of a text hold.  In a group of copies the original has the fullest buckets, so
    it is the pivot: first each text is compared with the heaviest pivot of its buckets.
    Buckets in which more than one class is left go on with up to 16 pivots, which gather further groups
    of copies, and then with all that are left.  These pivots come from the texts outside the class of the
    bucket's heaviest text; a pivot that has been compared with its whole bucket leaves it.  Odd sketches
    rule out most pairs inside the join already.
    """
    heaviest = F.struct("weight", (-F.col("text_id")).alias("id"))
    pivots = tables.written(members.groupBy("bucket").agg(F.max(heaviest).alias("pivot")), "pivots")
    first = (members.join(pivots, "bucket").groupBy("text_id").agg((-F.max("pivot").id).alias("b"))
             .select(F.col("text_id").alias("a"), "b").where("a <> b"))
    links = _compare(first, multiset).where(F.col("alike") >= MIN_SIMILARITY).select("a", "b")
    classes = components(links)
    left = (members.join(classes.withColumnRenamed("node", "text_id"), "text_id", "left")
            .select("text_id", "bucket", "weight", F.coalesce("component", "text_id").alias("class")))
    sketches = multiset.select("text_id", "size", "odd")
    each = 16
    while True:
        mixed = (left.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.max_by("class", heaviest).alias("main"))
                 .where("low < high").select("bucket", "main"))
        left = tables.written(left.drop("main").join(tables.written(mixed, "mixed"), "bucket"), "left")
        if left.isEmpty():
            return classes
        sketched = left.join(sketches, "text_id")
        pivot = F.max_by(F.struct("text_id", "class", "size", "odd"), heaviest)
        pivots = tables.written(sketched.where("class <> main").groupBy("bucket", F.pmod(F.xxhash64("text_id"), F.lit(each)).alias("part"))
                                .agg(pivot.alias("p")), "pivots")
        pairs = (sketched.join(pivots, "bucket")
                 .where((F.col("class") != F.col("p.class")) & _may_link(F.col("size"), F.col("odd"), F.col("p.size"), F.col("p.odd")))
                 .select(F.greatest("text_id", "p.text_id").alias("a"), F.least("text_id", "p.text_id").alias("b")).distinct())
        more = _compare(pairs, multiset).where(F.col("alike") >= MIN_SIMILARITY).select("a", "b")
        left = left.join(pivots.select("bucket", F.col("p.text_id").alias("text_id")), ["bucket", "text_id"], "left_anti")
        if not more.isEmpty():
            links = links.unionByName(more)
            classes = components(links)
            left = left.drop("class").join(classes.withColumnRenamed("node", "text_id"), "text_id", "left").withColumn(
                "class", F.coalesce("component", "text_id")).drop("component")
        each = 1 << 40


def duplicate_classes(documents: DataFrame) -> DataFrame:
    """doc_id and class_id, the smallest doc_id of its class, of every document."""
    documents = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    described = tables.written(documents.mapInArrow(_described, "doc_id long, digest binary, bands array<long>"), "described")
    texts = tables.written(described.where("digest is not null").groupBy("digest")
                           .agg(F.min("doc_id").alias("text_id"), F.min("bands").alias("bands")), "texts")
    placed = texts.select("text_id", F.explode("bands").alias("bucket"))
    shared = tables.written(placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "shared")
    # a text is in BANDS buckets at most
    placed = placed.join(shared, "bucket").distinct().groupBy("text_id").agg(F.sum("n").alias("weight"), F.collect_list("bucket").alias("buckets"))
    placed = tables.written(placed, "placed")
    members = placed.select("text_id", "weight", F.explode("buckets").alias("bucket"))
    candidates = bounded_broadcast(placed.select(F.col("text_id").alias("doc_id")))
    multiset = tables.written(documents.join(candidates, "doc_id").mapInArrow(_with_runs, "text_id long, size long, odd array<long>, runs binary"), "multisets")

    classes = linked_texts(members, multiset).withColumnRenamed("node", "text_id")
    texts = texts.join(classes, "text_id", "left").select("digest", F.coalesce("component", "text_id").alias("class_id"))
    return (described.join(tables.written(texts.select("digest", "class_id"), "classes"), "digest", "left")
            .groupBy("doc_id").agg(F.coalesce(F.min("class_id"), "doc_id").alias("class_id")))


def without_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each class, that with the smallest id; texts without an id come after all others.

    Rows with one id but different texts are different documents, and are judged each for itself.
    """
    [key] = tables.free_names(documents, "key")
    full = F.col("text").rlike(r"[^\x20\x09-\x0D]")  # texts without words stay
    made = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1))
    shared = tables.written(documents.where("doc_id is not null").groupBy(F.col("doc_id").alias(key))
                            .agg(F.count_distinct("text").alias("n")).where("n > 1").select(key, F.lit(True).alias("shared")), "shared")
    named = documents.select(*[F.col(c) for c in documents.columns], F.col("doc_id").cast("long").alias(key))
    alone = named.join(bounded_broadcast(shared.select(key)), key, "left_anti").withColumn(
        key, F.coalesce(key, F.when(full, made + F.lit(1 << 62))))
    # of the rows that share an id, each text has a key of its own, below those of rows without an id
    apart = named.join(bounded_broadcast(shared.select(key)), key, "left_semi").withColumn(key, F.when(full, -made - 1))
    keyed = alone.unionByName(apart)
    classes = tables.written(duplicate_classes(keyed.select(F.col(key).alias("doc_id"), "text")), "classes")
    others = bounded_broadcast(classes.where("class_id <> doc_id").select(F.col("doc_id").alias(key)))
    kept = keyed.join(others, key, "left_anti").select(keyed.columns)
    # rows that share a key are copies, too: one of them stays
    again = tables.written(keyed.groupBy(key).count().where(F.col(key).isNotNull() & (F.col("count") > 1)).select(key), "again")
    once = kept.join(bounded_broadcast(again), key, "left_anti").select(documents.columns)
    return once.unionByName(kept.join(bounded_broadcast(again), key).dropDuplicates([key]).select(documents.columns))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near-duplicates of every document."""
    return duplicate_classes(tables.read(spark, data_dir, "documents"))
