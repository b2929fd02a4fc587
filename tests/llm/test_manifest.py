"""The Merkle manifest against a plain tree, on small made-up documents."""

import hashlib

import pytest
from pyspark.sql import functions as F

from relevo.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, at int"  # the last two clash with inner names


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(row):
    doc_id, text, lang, source, n_chars = row[:5]
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def plain_tree(nodes):
    """The root of the nodes and the siblings of each, by halving level after level."""
    siblings, at, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        for k, a in enumerate(at):
            siblings[k].append(level[a ^ 1] if a ^ 1 < len(level) else "")
            at[k] = a // 2
        level = [sha("".join(level[i:i + 2])) for i in range(0, len(level), 2)]
    return level[0], ["".join(s) for s in siblings]


def made_up(n, languages):
    rows = [(i * 3, f"téxt {i}" if i % 11 else None, languages[i % len(languages)], None if i % 5 else "s", i, "x", 1) for i in range(n)]
    return [*rows, (None, "", None, None, None, "x", 1), (None, "y", "en", "s", 2, "x", 1), (6, "again", "en", "s", 2, "x", 1), *rows[:2]]


@pytest.mark.parametrize("n,languages", [(0, ["en"]), (40, ["en", "de", None]), (1100, ["en", "en", "en", "fr", "é"])])
def test_roots_and_proofs_match_a_plain_tree(spark, n, languages):
    rows = made_up(n, languages) if n else [(1, "only", "en", "s", 4, "x", 1)]
    expected, trees = {}, {}
    for lang in sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode())):
        leaves = sorted(((r[0] is not None, r[0] or 0, plain_leaf(r)) for r in rows if r[2] == lang))
        trees[lang] = leaves, *plain_tree([x[2] for x in leaves])
    root, outer = plain_tree([t[1] for t in trees.values()])
    for (leaves, subroot, proofs), rest in zip(trees.values(), outer):
        for (known, doc_id, leaf), proof in zip(leaves, proofs):
            expected.setdefault((doc_id if known else None, leaf), []).append((subroot, root, proof + rest))
    found = manifest.manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), carried=("n_chars",))
    got = found.select("doc_id", "leaf", "subroot", "root", manifest.proof_text(F.col("proof")).alias("text"),
                       manifest.folded(F.col("leaf"), F.col("proof")).alias("folded")).collect()
    assert len(got) == len(rows)
    for r in got:
        expected[r.doc_id, r.leaf].remove((r.subroot, r.root, r.text))
        assert r.folded == root
    assert not any(expected.values())


def test_a_changed_field_breaks_the_proof(spark):
    documents = spark.createDataFrame(made_up(20, ["en", None]), SCHEMA)
    received = documents.withColumn("received", manifest.leaf(text=F.when(F.col("doc_id") == 9, "forged").otherwise(F.col("text"))))
    checked = manifest.manifest(received, carried=("received",)).where(manifest.folded(F.col("received"), F.col("proof")) != F.col("root"))
    assert [r.doc_id for r in checked.collect()] == [9]


def test_an_empty_table_has_no_rows(spark):
    assert manifest.manifest(spark.createDataFrame([], SCHEMA)).count() == 0
