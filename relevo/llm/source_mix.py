"""Mixing overlapping sources to target weights.

Documents are added up by membership pattern (the set of sources they belong to).
A minimum-cost flow routes the words of each pattern to the quotas of its sources;
taking a document once is free, each further copy costs more, so repetition is used
only where a quota needs it.  Within a pattern the documents are ordered by a
seeded hash and taken from the front until the pattern's flow is reached.

The driver holds one row for each pattern and hash digit, never a document; the
number of distinct patterns must fit it.

Defined cases: a null or empty text has size 0, documents without a source form
their own source, which comes last; rows with equal ids are taken together; an
empty table gives an empty mix.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relevo.llm import tables

WORD = r"[^\x20\x09-\x0D]+"
DIGITS, DIGIT_SIZE = 3, 64  # the hash order is resolved to 64 ** 3 positions of a pattern


def quotas(sizes: dict[str | None, int], share: float = 1.5, weights: tuple[int, ...] = (3, 1, 2),
           most_copies: float = 2.0) -> dict[str | None, float]:
    """Target words of each source: ``share`` of all words by weight, at most ``most_copies`` times the source.

    What a source cannot take is dealt again to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    target, left, open_ = {}, share * sum(sizes.values()), set(order)
    while open_:
        each = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if each * weight[s] > most_copies * sizes[s]}
        if not full:
            return target | {s: each * weight[s] for s in open_}
        target |= {s: most_copies * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        open_ -= full
    return target


def route(patterns: dict[tuple, int], target: dict[str | None, float], copies: int = 2) -> dict[tuple, float]:
    """Words to take from each pattern: a minimum-cost flow with convex repetition costs.

    Words flow from a pattern, copy by copy (copy k costs k), to the sources it is a
    member of.  Augmenting along cheapest paths: a source that still lacks words takes
    them from a pattern with free capacity, or from a source that can be served
    by another pattern instead.
    """
    used = {p: [0.0] * copies for p in patterns}
    flow: dict[tuple, dict] = {p: defaultdict(float) for p in patterns}
    members = defaultdict(list)
    for p in patterns:
        for s in p:
            members[s].append(p)
    tiny = 1e-6 * max(1.0, sum(target.values()))
    for k in range(copies):  # costs rise with k: exhaust all paths that end in copy k before the next
        for goal in target:
            while (lack := target[goal] - sum(flow[p][goal] for p in members[goal])) > tiny:
                came: dict = {goal: None}
                queue, found = [goal], None
                while queue and found is None:
                    source = queue.pop(0)
                    for p in members[source]:
                        if patterns[p] - used[p][k] > tiny:
                            found = (source, p)
                            break
                        for other, words in flow[p].items():
                            if other not in came and words > tiny:
                                came[other] = (source, p)
                                queue.append(other)
                if found is None:
                    break
                source, end = found
                steps, at = [], source
                while came[at]:
                    steps.append((at, *came[at]))
                    at = came[at][0]
                amount = min([lack, patterns[end] - used[end][k], *(flow[p][other] for other, _, p in steps)])
                used[end][k] += amount
                flow[end][source] += amount
                for other, taker, p in steps:
                    flow[p][other] -= amount
                    flow[p][taker] += amount
    return {p: sum(used[p]) for p in patterns}


def choose_copies(sized: DataFrame, share: float = 1.5, seed: int = 3) -> DataFrame:
    """members, whole and cut: how many copies each pattern gives of all its documents, and up to
    which place in the seeded order it gives one more.

    ``sized`` has doc_id, members (a sorted array of sources) and size (in words).
    """
    copies = 2
    sized = sized.withColumn("u", tables.uniform(seed, F.col("doc_id")))
    totals = {tuple(r.members): r.size or 0 for r in sized.groupBy("members").agg(F.sum("size").alias("size")).collect()}
    sizes: dict = defaultdict(int)
    for pattern, words in totals.items():
        for source in pattern:
            sizes[source] += words
    wanted = route(totals, quotas(sizes, share), copies)

    # u < cut[pattern] takes one copy more than the whole copies: find the cut digit by digit
    whole = {p: int(wanted[p] // totals[p]) if totals[p] else 0 for p in totals}
    rest = {p: wanted[p] - whole[p] * totals[p] for p in totals}
    cut = dict.fromkeys(totals, 0.0)
    cuts = _cut_table(sized, cut, whole)
    for digit in range(1, DIGITS + 1):
        width = float(DIGIT_SIZE) ** -digit
        near = sized.join(F.broadcast(cuts), "members").where(
            (F.col("u") >= F.col("cut")) & (F.col("u") < F.col("cut") + width * DIGIT_SIZE))
        found = defaultdict(dict)
        for r in (near.groupBy("members", F.floor((F.col("u") - F.col("cut")) / width).alias("step"))
                  .agg(F.sum("size").alias("size")).collect()):
            found[tuple(r.members)][r.step] = r.size
        for p in totals:
            for step in range(DIGIT_SIZE):
                words = found[p].get(step, 0)
                if words > rest[p]:
                    nearer = digit == DIGITS and words <= 2 * rest[p]
                    cut[p] += (step + nearer) * width
                    break
                rest[p] -= words
            else:
                cut[p] += DIGIT_SIZE * width
        cuts = _cut_table(sized, cut, whole)
    return cuts


def with_copies(documents: DataFrame, chosen: DataFrame, seed: int = 3) -> DataFrame:
    """``documents`` with a column ``copies``: how often the mix takes each, from ``choose_copies``."""
    extra = F.when(tables.uniform(seed, F.col("doc_id")) < F.col("cut"), 1).otherwise(0)
    return documents.join(F.broadcast(chosen), "members").withColumn("copies", F.col("whole") + extra).drop("whole", "cut")


def _cut_table(like: DataFrame, cut: dict[tuple, float], whole: dict[tuple, int]) -> DataFrame:
    rows = [(list(p), cut[p], whole[p]) for p in cut]
    kind = like.schema["members"].dataType.simpleString()
    return like.sparkSession.createDataFrame(rows, f"members {kind}, cut double, whole int")


def _sized(documents: DataFrame) -> DataFrame:
    """doc_id, members and size of documents that have one source each; written, so that texts are read once."""
    size = F.coalesce(F.regexp_count(F.col("text"), F.lit(WORD)), F.lit(0)).cast("long")
    return tables.written(documents.select(
        F.col("doc_id").cast("long"), F.array("source").alias("members"), size.alias("size")), "sized")


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The documents of the mix, with how many copies of each it holds in ``mix_copies``.

    Documents without an id are drawn by their texts.
    """
    key, choice = tables.free_names(documents, "key", "choice")
    keyed = documents.withColumn(key, F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")))
    sized = _sized(keyed.select(F.col(key).alias("doc_id"), "source", "text"))
    chosen = choose_copies(sized).select(F.struct("members", "whole", "cut").alias(choice))
    extra = F.when(tables.uniform(3, F.col(key)) < F.col(choice)["cut"], 1).otherwise(0)
    return (keyed.join(F.broadcast(chosen), F.array("source") == F.col(choice)["members"])
            .withColumn("mix_copies", F.col(choice)["whole"] + extra).where("mix_copies > 0").drop(key, choice))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, beside its source's target."""
    sized = _sized(tables.read(spark, data_dir, "documents"))
    sizes = {r.source: r.size for r in sized.groupBy(F.col("members")[0].alias("source")).agg(F.sum("size").alias("size")).collect()}
    target = quotas(sizes)
    facts = spark.createDataFrame([([s], sizes[s], float(target[s])) for s in sizes],
                                  "members array<string>, source_size long, target double")
    return with_copies(sized, choose_copies(sized)).join(F.broadcast(facts), "members").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken"))
