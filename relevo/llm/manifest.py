"""A Merkle tree over a table of documents: proofs that a document is unchanged.

The rows of each partition of the dataset are the leaves of a tree, in order of their ids;
the roots of these trees are the leaves of one more tree, whose root names the whole
dataset.  A parent is the hash of the concatenated hex digests of its two children, or of
an only child.

Leaves are cut into aligned blocks of ``BLOCK``.  A block keeps each level of its part of
the tree as one string of hex digests, so that fixed-width substrings are the nodes: two
neighbours side by side hash to a parent, and what stands beside a node in its run of two
is the next segment of its proof.  The roots of the blocks are the leaves of the next,
``BLOCK`` times smaller, table of blocks, until one node of each tree is left.

Defined cases: a null field counts as ``-``; rows without an id come first; rows with equal
ids are ordered by their digest; each row is a leaf of its own; an empty table has no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relevo.llm.tables import written
from relevo.operators.sizing import bounded_broadcast

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
LEVELS = 8
BLOCK = 1 << LEVELS
DIGEST = 64  # hex digits of a digest

# one level of a block from the level below
_PARENTS = f"""array_join(transform(sequence(0, (length(level) - 1) div {2 * DIGEST}),
    i -> sha2(substring(level, i * {2 * DIGEST} + 1, {2 * DIGEST}), 256)), '')"""
# the levels of a block from its leaves to its root
_LEVELS = f"""aggregate(sequence(1, height), array(leaves), (levels, h) -> if(height = 0, levels,
    concat(levels, transform(slice(levels, -1, 1), level -> {_PARENTS}))))"""
# what stands left and right of node `at` in its run of two, from its leaf to the root of its block
_PROOF = f"""slice(transform(levels, (level, h) -> named_struct(
    'left', if(shiftright(at, h) % 2 = 1, substring(level, (shiftright(at, h) - 1) * {DIGEST} + 1, {DIGEST}), ''),
    'right', if(shiftright(at, h) % 2 = 0, substring(level, (shiftright(at, h) + 1) * {DIGEST} + 1, {DIGEST}), ''))),
    1, size(levels) - 1)"""
_NO_PROOF = "filter(array(named_struct('left', '', 'right', '')), step -> false)"


def leaf(**changed: Column) -> Column:
    """The digest of a document's fields; ``changed`` names other columns to take a field from."""
    parts = []
    for name in FIELDS:
        value = changed.get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def folded(node: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, node, lambda n, step: F.sha2(F.concat(step["left"], n, step["right"]), 256))


def proof_text(proof: Column) -> Column:
    """All digests of a proof, from the leaf to the root, in one string."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with ``at``, the place of each row in its ``tree``.

    Rows are sorted over the whole cluster and written.  A row's place follows from its
    place in its file and from how many rows of the tree stand in earlier ones.
    """
    by_order = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered = written(by_order.withColumn("_row", F.monotonically_increasing_id()), "leaves")
    part = F.shiftrightunsigned("_row", 33)
    runs = ordered.groupBy("tree", part.alias("_part")).agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    earlier = F.coalesce(F.expr("sum(_n) over (partition by tree order by _part rows between unbounded preceding and 1 preceding)"), F.lit(0))
    starts = bounded_broadcast(runs.select(F.col("tree").alias("_tree"), "_part", (earlier - F.col("_first")).alias("_shift")))
    return (ordered.join(starts, (part == F.col("_part")) & F.col("tree").eqNullSafe(F.col("_tree")))
            .withColumn("at", F.col("_row") + F.col("_shift")).drop("_row", "_part", "_tree", "_shift"))


def _proven(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, at, node and others) with the root of their tree and the proof of each."""
    others = [c for c in nodes.columns if c not in ("tree", "at")]
    sizes = nodes.groupBy(F.col("tree").alias("_tree")).agg(F.max("at").alias("last"))
    blocks = (nodes.groupBy("tree", F.shiftright("at", LEVELS).alias("block"))
              .agg(F.array_sort(F.collect_list(F.struct((F.col("at") % BLOCK).cast("int").alias("at"), *others))).alias("rows"))
              .join(bounded_broadcast(sizes), F.col("tree").eqNullSafe(F.col("_tree"))))
    # a tree of one block ends at its only node; other blocks go up a whole number of levels
    height = F.when(F.col("last") >= BLOCK, LEVELS).when(F.col("last") == 0, 0).otherwise(F.length(F.bin("last")))
    levelled = written(
        blocks.select("tree", "block", "rows", height.alias("height"), F.array_join("rows.node", "").alias("leaves"))
        .select("tree", "block", "rows", F.expr(_LEVELS).alias("levels")), "levels")
    tops = levelled.select("tree", F.col("block").alias("at"), F.element_at("levels", -1).alias("node"))
    if sizes.where(F.col("last") >= BLOCK).isEmpty():
        above = tops.select("tree", "at", F.col("node").alias("root"), F.expr(_NO_PROOF).alias("proof"))
    else:
        above = _proven(tops)
    above = above.select(F.col("tree").alias("_tree"), F.col("at").alias("_block"), "root", F.col("proof").alias("rest"))
    rows = (levelled.join(above, (F.col("block") == F.col("_block")) & F.col("tree").eqNullSafe(F.col("_tree")))
            .select("tree", "block", "levels", "root", "rest", F.explode("rows").alias("row"))
            .select("tree", "block", "levels", "root", "rest", "row.*"))
    return rows.select("tree", (F.col("block") * BLOCK + F.col("at")).alias("at"), *others, "root",
                       F.concat(F.expr(_PROOF), "rest").alias("proof"))


def manifest(documents: DataFrame, partition: str = "lang", carried: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, leaf, subroot, root and proof of every document, and the columns ``carried`` along.

    ``subroot`` is the root of the document's partition.  A proof is an array of what stands
    left and right of each node on the way up; ``folded`` leads it from a leaf to the root.
    """
    leaves = documents.select(F.col(partition).alias("tree"), F.col("doc_id").cast("long"), leaf().alias("node"), *carried)
    inner = _proven(_numbered(leaves, "doc_id", "node"))
    trees = inner.groupBy("tree").agg(F.first("root").alias("node")).select(F.lit(0).alias("tree"), F.col("tree").alias("name"), "node")
    outer = _proven(_numbered(trees, "name")).select("name", F.col("root").alias("_root"), F.col("proof").alias("_rest"))
    return (inner.join(bounded_broadcast(outer), F.col("tree").eqNullSafe(F.col("name")))
            .select("doc_id", F.col("node").alias("leaf"), *carried, F.col("root").alias("subroot"),
                    F.col("_root").alias("root"), F.concat("proof", "_rest").alias("proof")))
