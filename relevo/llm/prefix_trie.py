"""The trie of beginnings that conversations share.

A node is a distinct sequence of first turns, the root the empty one; the conversations that
start with it are its members.  It tells what a model could compute once for all of them.

Turns are compared by blocks of ``BLOCK`` turns.  The digest of a block, chained to that of
the blocks before it, groups the conversations that agree up to its end.  Inside a block
whose beginning leads to one block only, each turn is a node with the members of the block.
Only where different blocks follow the same beginning are they taken apart turn by turn, and
equal turns grouped again.

Sums over subtrees go the same way: each block adds up what lies in it, the sums of blocks go
to all blocks above them, and within a block to the nodes above.  A conversation of n blocks
adds n * n / 2 rows to the second step.

Defined cases: a null role or text is empty; turns are ordered by ``turn``, null first, ties by
their digest; a row without a conversation id belongs to no conversation; equal conversations
share all their nodes; without conversations there is no root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relevo.llm.tables import written

BLOCK = 8
SEGMENT = 4096  # conversation ids per piece of a list of ids

_DIGEST = "unhex(md5(concat(octet_length(role), ':', role, text)))"
# per block of a conversation: its turns, and the nodes from which all blocks up to it start
_BLOCKS = f"""transform(sequence(0, greatest((size(turns) - 1) div {BLOCK}, 0)),
    b -> slice(turns, b * {BLOCK} + 1, {BLOCK}))"""
_STARTS = """aggregate(slice(blocks, 1, size(blocks) - 1), array(root), (starts, block) -> concat(starts,
    array(unhex(md5(aggregate(block.digest, element_at(starts, -1), (all, turn) -> concat(all, turn)))))))"""
# the nodes of a block, one for each turn
_NODES = """transform(turns, (t, k) -> unhex(md5(aggregate(slice(turns.digest, 1, k + 1), start, (all, turn) -> concat(all, turn)))))"""


def _ends(last: DataFrame) -> DataFrame:
    """node and ends_sha256: the hash of all ids (node, conv_id) of a node, ascending, joined by commas.

    Pieces of the list are put together first, so that the one task that must hash a long
    list in order reads few rows and keeps one of them at a time.
    """
    pieces = (last.groupBy("node", F.floor(F.col("conv_id") / SEGMENT).alias("piece"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
              .repartition("node").sortWithinPartitions("node", "piece"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for here, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if here != node:
                    if state:
                        done.append((node, state.hexdigest()))
                    node, state = here, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield _ended(done)
        if state:
            yield _ended([(node, state.hexdigest())])

    return pieces.mapInArrow(hashed, "node binary, ends_sha256 string")


def _ended(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.record_batch({"node": pa.array([r[0] for r in rows], pa.binary()), "ends_sha256": pa.array([r[1] for r in rows], pa.string())})


def _nodes(blocks: DataFrame) -> DataFrame:
    """node, parent, start (the node at the start of its block), up (the nodes of its block down to it),
    depth, n_bytes, conv_id and n_convs of every node but the root."""
    alike = blocks.groupBy("start", "turns").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("depth").alias("depth"))
    alike = written(alike.where("size(turns) > 0").withColumn("nodes", F.expr(_NODES)), "blocks")
    ways = alike.groupBy("start").count()
    apart = (alike.join(ways.where("count > 1"), "start", "left_semi"))
    alone = (alike.join(ways.where("count = 1"), "start", "left_semi"))

    def by_turn(rows: DataFrame) -> DataFrame:
        return (rows.select("start", "nodes", "turns", "depth", "conv_id", "n_convs", F.posexplode("nodes").alias("k", "node"))
                .select("node", F.when(F.col("k") == 0, F.col("start")).otherwise(F.expr("get(nodes, k - 1)")).alias("parent"), "start",
                        F.expr("slice(nodes, 1, k + 1)").alias("up"), (F.col("depth") + F.col("k") + 1).alias("depth"),
                        F.expr("get(turns, k).n_bytes").alias("n_bytes"), "conv_id", "n_convs"))

    same = ("parent", "start", "up", "depth", "n_bytes")
    merged = by_turn(apart).groupBy("node").agg(*[F.first(c).alias(c) for c in same], F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))
    return merged.unionByName(by_turn(alone))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations ``turns`` (conv_id, turn, role, text).

    ``conversations`` names all of them (conv_id), if some may have no turns.  Columns: node and
    parent (their digests), depth, conv_id (the smallest member), parent_conv_id, n_convs,
    n_children, n_leaves (childless nodes of the subtree), saved_bytes (of the last turn, for
    every member but one, summed over the subtree) and ends_sha256 (of the ids of the members
    that end here).
    """
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("conv_id", F.struct("turn", F.expr(_DIGEST).alias("digest"), F.octet_length("text").alias("n_bytes")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    whole = (rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
             .select("conv_id", F.expr("transform(turns, t -> named_struct('digest', t.digest, 'n_bytes', t.n_bytes))").alias("turns"), F.unhex(F.lit("")).alias("root")))
    blocks = written(whole.withColumn("blocks", F.expr(_BLOCKS)).withColumn("starts", F.expr(_STARTS))
                     .select("conv_id", "starts", F.posexplode("blocks").alias("at", "turns"))
                     .select("conv_id", "turns", (F.col("at") * BLOCK).alias("depth"), F.expr("get(starts, at)").alias("start"),
                             F.expr("slice(starts, 1, at + 1)").alias("above"), (F.col("at") == F.size("starts") - 1).alias("last")), "conversations")
    root = blocks.where("depth = 0").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        F.unhex(F.lit("")).alias("node"), F.lit(0).alias("depth"), F.lit(0).alias("n_bytes"), "conv_id", "n_convs")
    nodes = written(_nodes(blocks).unionByName(root, allowMissingColumns=True), "nodes")

    last = blocks.where("last").withColumn("nodes", F.expr(_NODES)).select(
        F.when(F.size("turns") == 0, F.col("start")).otherwise(F.element_at(F.concat(F.array("start"), "nodes"), -1)).alias("node"), "conv_id")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    own = written(nodes.join(children, "node", "left").join(_ends(last), "node", "left")
                  .withColumn("n_children", F.coalesce("n_children", F.lit(0)))
                  .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
                  .withColumn("leaves", (F.col("n_children") == 0).cast("long"))
                  .withColumn("saved", (F.col("n_convs") - 1) * F.col("n_bytes")), "nodes")

    sums = [F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")]
    chains = blocks.groupBy("start").agg(F.first("above").alias("above"))
    in_blocks = own.where("start is not null").groupBy("start").agg(*sums).join(chains, "start")
    below = in_blocks.select(F.explode("above").alias("node"), "leaves", "saved").groupBy("node").agg(*sums)
    # a node has what the nodes of its block below it have, and what all blocks below those have
    parts = own.select("node", F.coalesce("up", F.array("node")).alias("up"), "leaves", "saved")
    full = parts.select("up", "leaves", "saved").unionByName(below.join(parts.select("node", "up"), "node").select("up", "leaves", "saved"))
    subtrees = full.select(F.explode("up").alias("node"), "leaves", "saved").groupBy("node").agg(*sums)

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (own.drop("leaves", "saved").join(subtrees, "node").join(parents, "parent", "left")
            .select("node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children",
                    F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_bytes"), "ends_sha256"))
